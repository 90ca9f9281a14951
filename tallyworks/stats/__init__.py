"""Hypothesis tests. Each test processes all columns or column pairs together in a fixed number of passes."""
