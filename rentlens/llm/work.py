"""Shared helpers for corpus operators: intermediate tables, chunked Arrow UDFs and row keys."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.scratch import dropping_shuffles, materialize_steps
from rentlens.shipping import raise_malloc_threshold, ship_package

CHUNK_BYTES = 2**20
ROW_KEY = ["doc", "version"]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "4m"
_LARGEST_LONG = 2**63 - 1

Kernel = Callable[[pa.RecordBatch], Mapping[str, object]]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    return stored_steps(df.sparkSession, lambda: df, label)


def stored_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``steps`` and clean up its shuffle files and temporary tables."""
    with dropping_shuffles(spark):
        return materialize_steps(spark, steps, label)


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    payload_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of rows and return its output columns.

    A chunk holds about ``chunk_bytes`` of the string or binary column ``payload_col``, or a
    single larger value.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(kernel(chunk), arrow_schema)

    return _map_in_chunks(df, apply_kernel, schema, payload_col, chunk_bytes)


def add_columns(
    df: DataFrame, kernel: Kernel, schema: str, payload_col: str, *drop_cols: str
) -> DataFrame:
    """Append the output columns of a row-wise ``kernel``, replacing columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    base_schema = df.drop(*added_schema.names, *drop_cols).schema
    arrow_schema = to_arrow_schema(added_schema)

    def apply_kernel(chunk: pa.RecordBatch) -> pa.RecordBatch:
        added_batch = pa.RecordBatch.from_pydict(kernel(chunk), arrow_schema)
        columns = chunk.select(base_schema.names).columns + added_batch.columns
        return pa.RecordBatch.from_arrays(
            columns, base_schema.names + added_schema.names
        )

    return _map_in_chunks(
        df,
        apply_kernel,
        StructType([*base_schema, *added_schema]),
        payload_col,
        CHUNK_BYTES,
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to ``df`` despite key skew.

    Adaptive query execution splits a hot key only if both sides of the join are plain shuffles.
    The keys are returned as aggregates too, so that the join cannot reuse this partitioning.
    """
    key_by_alias = {f"group_{key}": key for key in keys}
    grouped = df.groupBy(*[col(key).alias(name) for name, key in key_by_alias.items()])
    return grouped.agg(*[F.max(key).alias(key) for key in keys], *aggregates).drop(
        *key_by_alias
    )


def hash_sample(df: DataFrame, rows: int, hash_cols: Sequence[str]) -> DataFrame:
    """Return a deterministic sample of at most ``rows`` rows, based on a hash of ``hash_cols``."""
    score = uniform(*hash_cols)
    # Filter first so that each partition does not send its own ``rows`` candidates.
    return (
        df.where(score < (2 * rows + 50) / max(df.count(), 1))
        .orderBy(score)
        .limit(rows)
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def row_key() -> list[Column]:
    """Build non-null ROW_KEY columns that distinguish texts sharing an id. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_LARGEST_LONG))
    return [doc_id.alias("doc"), F.hash(text_column()).alias("version")]


def text_column(name: str = "text") -> Column:
    """Cast the column to string, since an all-null column may have another type."""
    return col(name).cast("string").alias(name)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def _map_in_chunks(
    df: DataFrame,
    chunk_fn: Callable,
    schema: StructType | str,
    payload_col: str,
    chunk_bytes: int,
) -> DataFrame:
    spark, column_names = df.sparkSession, df.columns
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_threshold()
        for batch in (raw.rename_columns(column_names) for raw in batches if len(raw)):
            row_bytes = pc.binary_length(batch[payload_col]).fill_null(0).to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(np.cumsum(row_bytes) // chunk_bytes)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield chunk_fn(batch.slice(start, end - start))

    # Use positional names because mapInArrow parses a dot in a column name as field access.
    return df.toDF(*[f"_{i}" for i in range(len(column_names))]).mapInArrow(
        process_batches, schema
    )
