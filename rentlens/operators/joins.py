"""Skew-tolerant joins between large DataFrames and lookup tables."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from rentlens.session import task_count
from rentlens.shipping import arrow_schema, raise_malloc_threshold, ship_package

SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` ('inner', 'left', 'left_semi' or 'left_anti').

    Lookup tables grow with the number of cities or files, so they are broadcast only when within
    the session's broadcast threshold. Otherwise each key is salted into ``SALT_BUCKETS`` buckets
    by a hash of ``spread_by``. Both sides of the salted join are plain shuffles, which lets
    adaptive query execution (AQE) split a partition further, or switch to a broadcast join once
    it knows the lookup table's actual size.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Check if the planner's size estimate is within ``multiplier`` times the broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= multiplier * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def cogroup(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], n_partitions: int
):
    """Cogroup two DataFrames using a fixed partition count that AQE will not coalesce."""
    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    right_df = right_df.toDF(*right_df.columns)
    left_df, right_df = (
        df.repartition(n_partitions, *join_keys).groupBy(*join_keys)
        for df in (left_df, right_df)
    )
    return left_df.cogroup(right_df)


def cogroup_in_batches(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    batch_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of about ``batch_size`` rows of one key, with all its lookup rows.

    Large keys are split into many batches. Their lookup rows are replicated to each batch, so
    there must be few of them. Rows are assigned by a hash of their position, which also spreads
    exact duplicates. ``df`` must therefore be read directly from a stored table, so that
    positions are stable across task retries.
    """
    ship_package(df.sparkSession)
    batch_counts_df = df.groupBy(*join_keys).agg(
        ceil(count("*") / batch_size).alias("_batches")
    )
    indexed_df = df.withColumn("_position", monotonically_increasing_id())
    batched_df = lookup_join(
        indexed_df, batch_counts_df, join_keys, spread_by=["_position"]
    ).select(*df.columns, pmod(xxhash64("_position"), "_batches").alias("_batch"))
    replicated_df = lookup_df.join(batch_counts_df, list(join_keys)).select(
        *lookup_df.columns,
        explode(sequence(lit(0), col("_batches") - 1)).alias("_batch")
    )
    empty_table = arrow_schema(schema).empty_table()

    def process_batch(batch: pa.Table, lookup_table: pa.Table) -> pa.Table:
        raise_malloc_threshold()
        return (
            func(batch.drop_columns("_batch"), lookup_table)
            if batch.num_rows
            else empty_table
        )

    n_partitions = task_count(df.sparkSession)
    return cogroup(
        batched_df, replicated_df, [*join_keys, "_batch"], n_partitions
    ).applyInArrow(process_batch, schema)
