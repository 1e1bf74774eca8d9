"""Exact summary statistics from value counts.

The input has one row per group and distinct ``value``, with its count ``n``. Pre-aggregating
collapses frequent values before any shuffle. The counts are then sorted in range partitions,
whereas Spark's exact ``percentile`` would keep a group's distinct values in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from rentlens.functions.parsing import zero_if_negligible
from rentlens.operators.running import sort_into_range_partitions, with_running_sum

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the number of smaller values (``below``), and the group's ``total`` and ``mean``.

    Rows with a null value are kept with n = 0, so that all-null groups are not dropped.
    """
    value, n = col("value"), col("n")
    weighted = counts.withColumn("n", when(value.isNull(), 0).otherwise(n))
    ordered = sort_into_range_partitions(weighted, by, ["value"])
    totals = with_running_sum(
        ordered, by, ["value"], n, "below", total=n, value_sum=value * n
    )
    return totals.withColumn("mean", try_divide("value_sum", "total")).drop(
        "slice", "value_sum"
    )


def quantile(probability: float) -> Column:
    """Return a linearly interpolated quantile aggregate for ``with_cumulative_counts`` output."""
    position = (col("total") - 1) * probability
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def sample_stddev() -> Column:
    """Return a sample standard deviation aggregate for value counts.

    Requires the group's ``mean`` on each row. The result is null for fewer than two values.
    """
    deviation = col("value") - col("mean")
    return sqrt(try_divide(F.sum(col("n") * deviation * deviation), F.sum("n") - 1))


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group."""
    return (
        with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.max("mean").alias("mean"),
            sample_stddev().alias("std"),
            F.min("value").alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").alias("max_value"),
        )
        .withColumn("std", zero_if_negligible(col("std")))
    )
