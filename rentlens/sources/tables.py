"""Readers for the raw input tables, stored as <name>.parquet files or folders in one directory."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.schemas import Columns, to_ddl


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Columns | None = None
) -> DataFrame:
    """Read a table with ``columns`` as its schema, or infer the schema if none is given."""
    reader = spark.read.schema(to_ddl(columns)) if columns else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that also picks up part files added later."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source requires a folder or a glob; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
