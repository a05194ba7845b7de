"""Regression, classification and model evaluation."""
