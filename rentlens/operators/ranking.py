"""Value counts, means and rankings within groups. Ties are broken by ascending label."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    row_number,
)

from rentlens.operators.columns import melt
from rentlens.operators.joins import lookup_join
from rentlens.operators.running import (
    Order,
    sort_into_range_partitions,
    with_running_sum,
)

# Means are compared at this many decimals, so summation order cannot affect a ranking.
MEAN_DECIMALS = 6


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in every partition before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_all(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``. ``group_cols`` may be empty."""
    ranked_df = with_running_sum(
        sort_into_range_partitions(df, group_cols, order_by),
        group_cols,
        order_by,
        lit(1),
        "rank",
    )
    return ranked_df.select(*df.columns, (col("rank") + 1).cast("int").alias("rank"))


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value_cols: Iterable[str]
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group and column, including nulls."""
    return (
        melt(df, group_cols, value_cols)
        .groupBy(*group_cols, "column_name", "value")
        .agg(count("*").alias("n"))
    )


def most_frequent_values(
    counts_df: DataFrame, group_cols: Sequence[str], limits: Mapping[str, int]
) -> DataFrame:
    """Return each column's most frequent non-null values from value counts, up to its limit."""
    limit_map = map_from_arrays(lit(list(limits)), lit(list(limits.values())))
    non_null_df = counts_df.filter(col("value").isNotNull())
    ranked_df = top_k(
        non_null_df,
        [*group_cols, "column_name"],
        [desc("n"), "value"],
        max(limits.values()),
    )
    return ranked_df.filter(col("rank") <= limit_map[col("column_name")])


def with_shares(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the non-null value counts with each value's ``share_percent`` of its column total."""
    join_keys = [*group_cols, "column_name"]
    non_null_df = counts_df.filter(col("value").isNotNull())
    totals_df = non_null_df.groupBy(*join_keys).agg(F.sum("n").alias("total"))
    joined_df = lookup_join(non_null_df, totals_df, join_keys, spread_by=["value"])
    return joined_df.withColumn("share_percent", 100.0 * col("n") / col("total")).drop(
        "total"
    )


def group_means(
    df: DataFrame, group_cols: Sequence[str], key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean of each measure, as ``mean_<measure>``, per non-null ``key``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(*group_cols, key)
        .agg(*[avg(measure).alias(f"mean_{measure}") for measure in measures])
    )


def top_by_mean(
    df: DataFrame, group_cols: Sequence[str], key: str, measure: str, k: int
) -> DataFrame:
    """Return the top ``k`` values of ``key`` by mean ``measure``, regardless of row count."""
    mean_col = f"mean_{measure}"
    order_by = [F.round(mean_col, MEAN_DECIMALS).desc_nulls_last(), key]
    return top_k(
        group_means(df, group_cols, key, [measure]), group_cols, order_by, k
    ).select(*group_cols, "rank", key, mean_col)
