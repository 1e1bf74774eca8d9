"""Predefined queries. Each takes (spark, data_dir), where data_dir holds the raw Parquet tables.

Queries that write output use a new store in the shared checkpoint folder. To keep the output,
call the job in ``rentlens.plans`` or ``rentlens.streaming`` with your own output folder.
"""
