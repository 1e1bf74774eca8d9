"""Readers and writers: download pages, CSV files and the per-city store."""
