"""Ensemble voting and model evaluation on the logged scores of five classifiers."""
