"""Running aggregates over groups of any size.

A plain window sorts a whole group in one task. Here each group is range-partitioned into slices
that are scanned independently, and only one subtotal per slice is shuffled to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, spark_partition_id, zeroifnull

from rentlens.scratch import materialize

Order = Sequence[str | Column]
Named = Mapping[str, Column]


def sort_into_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition by ``group_cols`` and ``order_by``, adding the partition ID as ``slice``.

    The result is materialized because range bounds are resampled on each evaluation.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    return materialize(
        partitioned_df.withColumn("slice", spark_partition_id()), "slices"
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    sums: Named | None = None,
    maxima: Named | None = None,
    totals: Named | None = None,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` over a group's preceding rows, and ``totals`` over all its rows.

    If no preceding row has a non-null value, the sum is 0 and the maximum is null.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    agg_funcs = {name: (F.sum if name in sums else F.max) for name in [*sums, *maxima]}
    partial_aggs = {
        name: agg_funcs[name](value) for name, value in {**sums, **maxima}.items()
    }
    subtotals_df = sliced_df.groupBy(*group_cols, "slice").agg(
        *[agg.alias(name) for name, agg in partial_aggs.items()],
        *[F.sum(value).alias(name) for name, value in totals.items()],
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        "slice",
        *[
            func(name)
            .over(_preceding_rows_window(group_cols, ["slice"]))
            .alias(f"_{name}")
            for name, func in agg_funcs.items()
        ],
        *[
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(name)
            for name in totals
        ],
    )
    window_aggs = {
        name: agg.over(_preceding_rows_window([*group_cols, "slice"], order_by))
        for name, agg in partial_aggs.items()
    }
    # The window already partitioned the rows by slice; a shuffle hash join moves only the offsets.
    joined_df = sliced_df.withColumns(window_aggs).join(
        offsets_df.hint("shuffle_hash"), [*group_cols, "slice"]
    )
    running_cols = {name: zeroifnull(name) + zeroifnull(f"_{name}") for name in sums}
    running_cols |= {name: greatest(name, f"_{name}") for name in maxima}
    return joined_df.withColumns(running_cols).drop(*[f"_{name}" for name in agg_funcs])


def with_running_sum(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    **totals: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the group's preceding rows (0 for the first).

    Each extra keyword argument adds the sum of its expression over the whole group.
    """
    return with_running_aggregates(
        sliced_df, group_cols, order_by, {output_col: value}, totals=totals
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Order
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
