"""Nightly price distributions per city. Only unparseable prices are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    regr_count,
    struct,
    when,
)

from rentlens.functions.parsing import parse_flag, parse_money
from rentlens.operators.columns import melt
from rentlens.operators.correlation import pearson
from rentlens.operators.distribution import density, histogram
from rentlens.operators.ranking import value_counts
from rentlens.operators.summary import (
    QUARTILES,
    describe,
    quantile,
    with_cumulative_counts,
)
from rentlens.scratch import materialize

PRICE_BINS = 500
PRICE_COLUMNS = ("price", "adjusted_price")
CALENDAR_MEASURES = (*PRICE_COLUMNS, "available")


def count_calendar_values(
    calendar: DataFrame, columns: Sequence[str] = CALENDAR_MEASURES
) -> DataFrame:
    """Count parsed values per city and column, producing ``counts`` for the functions below.

    Raw strings are counted before parsing because a city has far fewer distinct prices than rows.
    The result is materialized so that reusing it does not rescan the calendar.
    """
    raw_value = col("value")
    flag_expr = when(
        col("column_name") == "available", parse_flag(raw_value, otherwise=0)
    )
    counts = (
        value_counts(calendar, ["city"], columns)
        .groupBy(
            "city",
            "column_name",
            flag_expr.otherwise(parse_money(raw_value)).alias("value"),
        )
        .agg(F.sum("n").alias("n"))
    )
    return materialize(counts, "calendar-counts")


def calendar_statistics(counts: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per city and column."""
    return describe(counts, ["city", "column_name"])


def price_histogram(counts: DataFrame) -> DataFrame:
    return histogram(_filter_price_counts(counts), ["city"], PRICE_BINS)


def price_density(counts: DataFrame) -> DataFrame:
    """Estimate the density curve that overlays the price histogram."""
    return density(_filter_price_counts(counts), ["city"], PRICE_BINS)


def typical_price(counts: DataFrame) -> DataFrame:
    """Compute the mode (lowest value on ties), median and maximum price per city."""
    mode = F.min(struct(-col("n"), "value"))
    return (
        with_cumulative_counts(_filter_price_counts(counts), ["city"])
        .groupBy("city")
        .agg(
            mode["value"].alias("mode_price"),
            F.max("n").alias("mode_nights"),
            quantile(0.5).alias("median_price"),
            F.max("value").alias("max_price"),
        )
    )


def price_correlation(calendar: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between ``price`` and ``adjusted_price`` per city."""
    return (
        _with_parsed_prices(calendar)
        .groupBy("city")
        .agg(
            regr_count(*PRICE_COLUMNS).alias("pairs"),
            pearson(col("price"), col("adjusted_price")).alias("correlation"),
        )
    )


def approximate_quartiles(
    calendar: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate price quartiles in one scan, shuffling a mergeable sketch per city and column.

    Each quartile is an observed price with a rank error of at most ``relative_error * count``.
    """
    prices = melt(_with_parsed_prices(calendar), ["city"], PRICE_COLUMNS)
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return prices.groupBy("city", "column_name").agg(
        count("value").alias("n"),
        *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
    )


def _with_parsed_prices(calendar: DataFrame) -> DataFrame:
    return calendar.withColumns(
        {name: parse_money(col(name)) for name in PRICE_COLUMNS}
    )


def _filter_price_counts(counts: DataFrame) -> DataFrame:
    is_valid_price = (col("column_name") == "price") & col("value").isNotNull()
    return counts.filter(is_valid_price).select("city", "value", "n")
