"""Customer churn: association analysis of subscriber features, and churn prediction."""
