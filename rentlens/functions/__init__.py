"""Column expressions for parsing string fields in rental data."""
