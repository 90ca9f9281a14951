"""Employee attrition: data profiling, feature engineering, feature selection and prediction."""
