"""Spark jobs that load, profile and model short-term rental markets, all cities at once."""

__version__ = "0.1.0"
