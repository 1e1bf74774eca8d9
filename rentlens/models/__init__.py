"""Regression models that are tuned, fitted and scored separately for every city."""
