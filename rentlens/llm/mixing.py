"""Upsampling and downsampling of documents so each source reaches its target share of words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rentlens.llm.words import WORD_PATTERN
from rentlens.llm.work import materialize, text_column, uniform, pack_row
from rentlens.operators.joins import lookup_join
from rentlens.operators.running import sort_into_range_partitions, with_running_sum


def word_count() -> Column:
    return zeroifnull(regexp_count(text_column(), lit(WORD_PATTERN))).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (word count by default) per ``source`` as ``source_size``."""
    size = word_count() if size is None else size
    sizes = docs.groupBy(text_column("source")).agg(
        zeroifnull(F.sum(size)).alias("source_size")
    )
    return materialize(sizes, "sources")


def with_cycling_weights(
    sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    order = [col("source").asc_nulls_last()]
    partitioned = sort_into_range_partitions(
        sources.withColumn("corpus", lit(0)), ["corpus"], order
    )
    indexed = with_running_sum(partitioned, ["corpus"], order, lit(1), "place")
    weight = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    return materialize(
        indexed.select(*sources.columns, weight.alias("weight")), "sources"
    )


def with_target_sizes(
    sources: DataFrame, fraction: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` size and sampling ``rate`` based on ``source_size`` and ``weight``.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed until no target exceeds
    its cap. Null weights count as zero. Only a few aggregates are collected to the driver, so
    sources can have high cardinality, such as one per web domain.
    """
    size = col("source_size")
    weight = zeroifnull("weight").cast("double")
    cap = size * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining = F.sum(size) * float(fraction) - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(weight * size_per_weight, cap)
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability rate - floor(rate).

    ``rates`` has one ``rate`` per ``source``. Sampling uses a hash of ``seed`` and ``doc_id``, so
    it is deterministic across reruns and task retries. Rows keep their columns and gain a 1-based
    ``copy`` number, which overwrites any existing column of that name.

    Null is treated as a regular source, and sources without a rate are dropped. Text is not
    inspected, so null, empty and very long texts are sampled like any other. Rows with the same id
    (including null) get the same random value, and each is replicated separately.
    """
    random_value = uniform(lit(seed), "doc_id").alias("draw")
    packed = docs.select("source", random_value, pack_row())
    with_rates = join_sources(packed, rates.select("source", "rate"), spread_by="draw")
    n_copies = floor("rate").cast("int") + (col("draw") < col("rate") % 1).cast("int")
    exploded = with_rates.filter(n_copies > 0).withColumn(
        "copy", explode(sequence(lit(1), n_copies))
    )
    row = col("row").withField("copy", col("copy"))
    return exploded.select(row.alias("row")).select("row.*")


def join_sources(df: DataFrame, sources: DataFrame, spread_by: str) -> DataFrame:
    """Add the columns of ``sources`` with a null-safe, skew-tolerant join on ``source``."""
    join_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    lookup = sources.withColumn("source_key", join_key).drop("source")
    joined = lookup_join(
        df.withColumn("source_key", join_key), lookup, ["source_key"], [spread_by]
    )
    return joined.drop("source_key")
