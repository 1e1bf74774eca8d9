"""Listing curation and rental market analytics."""
