"""Classifiers, ensembles, cross-validation, tuning and evaluation."""
