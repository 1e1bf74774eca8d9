"""Bootstrap confidence intervals for group means, computed from value counts (value, n)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rentlens.operators.joins import lookup_join
from rentlens.scratch import materialize
from rentlens.session import task_count

VALUES_PER_SLICE = 2048


def bootstrap_confidence_interval(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 1000,
    seed: int = 2022,
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and 95% percentile bootstrap confidence interval.

    A resample only needs the frequency of each value, which is one multinomial draw. It runs in
    two stages: across slices of about ``values_per_slice`` distinct values, then within each
    slice. This resamples every value without loading a whole group into one task. Seeds derive
    from the group key, so reruns are reproducible. The interval is null when ``n`` is below 2.
    """
    value, n = col("value"), col("n")
    stats_df = counts_df.groupBy(*group_cols).agg(
        F.sum(when(value.isNotNull(), n).otherwise(0)).alias("n"),
        F.sum(value * n).alias("value_sum"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        ceil(count(value) / values_per_slice).alias("slices"),
    )
    stats_df = materialize(stats_df, "groups")
    eligible_df = stats_df.filter(n > 1).select(*group_cols, "slices")
    sliced_df = lookup_join(
        counts_df.filter(value.isNotNull()),
        eligible_df,
        group_cols,
        spread_by=["value"],
    )
    sliced_df = sliced_df.withColumn("slice", pmod(xxhash64(value), "slices"))

    def collect_counts_with_seed(
        df: DataFrame, keys: list[str], label_col: str
    ) -> DataFrame:
        label_counts = sort_array(collect_list(struct(label_col, "n"))).alias("parts")
        group_seed = shiftrightunsigned(xxhash64(*keys, lit(seed)), 1)
        partitioned_df = df.repartition(task_count(counts_df.sparkSession), *keys)
        return (
            partitioned_df.groupBy(*keys)
            .agg(label_counts)
            .withColumn("seed", group_seed)
        )

    def draw_resamples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(len(batch))):
                labels, counts = map(np.asarray, row["parts"].flatten().flatten())
                n_trials = (
                    row["draws"].flatten()
                    if "draws" in row.column_names
                    else counts.sum()
                )
                rng = np.random.default_rng(row["seed"][0].as_py())
                draws = rng.multinomial(
                    np.asarray(n_trials), counts / counts.sum(), n_resamples
                )
                yield row.select(group_cols), labels, draws

    def resample_across_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, slices, draws in draw_resamples(batches):
            slice_rows = key.take([0] * len(slices)).append_column(
                "slice", pa.array(slices)
            )
            yield slice_rows.append_column("draws", pa.array(draws.T.tolist()))

    def resample_within_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, values, draws in draw_resamples(batches):
            yield key.append_column("sums", pa.array([draws @ values]))

    key_ddl = counts_df.select(*group_cols).schema.toDDL()
    slice_key = [*group_cols, "slice"]
    slice_counts_df = collect_counts_with_seed(
        sliced_df.groupBy(*slice_key).agg(F.sum(n).alias("n")),
        list(group_cols),
        "slice",
    )
    slice_draws_df = slice_counts_df.mapInArrow(
        resample_across_slices, f"{key_ddl}, slice bigint, draws array<bigint>"
    )
    percentiles_df = (
        collect_counts_with_seed(sliced_df, slice_key, "value")
        .join(slice_draws_df.hint("merge"), slice_key)
        .mapInArrow(resample_within_slice, f"{key_ddl}, sums array<double>")
        .select(*group_cols, posexplode("sums").alias("resample", "sum"))
        .groupBy(*group_cols, "resample")
        .agg(F.sum("sum").alias("sum"))
        .groupBy(*group_cols)
        .agg(percentile("sum", [0.025, 0.975]).alias("edges"))
    )
    bounds = [
        when(n > 1, least(greatest(col("edges")[i] / n, "lowest"), "highest")).alias(
            name
        )
        for i, name in enumerate(("band_low", "band_high"))
    ]
    mean = try_divide("value_sum", n).alias("mean")
    return stats_df.join(percentiles_df, list(group_cols), "left").select(
        *group_cols, n, mean, *bounds
    )
