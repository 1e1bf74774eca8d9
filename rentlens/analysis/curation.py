"""Build the curated table used by all insights and models from raw listings and calendars.

By default, a night whose ``available`` flag is 't' counts as booked. The booking rate is the
percentage of such nights, and revenue is a mean per night rather than a total. Pass
``booked_flag='f'`` to count blocked nights instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from rentlens.functions.parsing import (
    finite_or_null_sql,
    month_label,
    parse_date,
    parse_money,
    parse_percent,
    weekday_name,
    weekday_number,
)
from rentlens.operators.impute import FillRules, describe_imputation, impute_nulls
from rentlens.schemas import CURATED_FIELDS, CURATED_NUMERIC_COLUMNS, require_columns
from rentlens.scratch import materialize

BOOKED_FLAG = "t"

# Per-city null imputation rules for the curated columns.
MODE_FILL_COLUMNS = ("host_is_superhost", "bathrooms_text")
FILL_LABELS = {
    "host_location": "host location not available",
    "host_response_time": "response not available",
    "host_neighbourhood": "host neighbourhood not available",
    "neighbourhood": "neighbourhood not available",
}
FILL_RULES = FillRules(
    means=CURATED_NUMERIC_COLUMNS, modes=MODE_FILL_COLUMNS, labels=FILL_LABELS
)

_PERCENT_COLUMNS = ("host_response_rate", "host_acceptance_rate")
_ROLLUP_COLUMNS = ("price", "revenue", "booking_rate", "price_avg", "price_std")

# A ratio is null if an operand is null or the divisor is 0. Unpriced nights count as 0 in price
# but are excluded from price_avg, so the surge equals 100 * unpriced / priced nights.
_RATIOS = {
    "price_per_person": "try_divide(price, accommodates)",
    "accom_per_bed": "try_divide(accommodates, beds)",
    "price_surge_percent": "(try_divide(price_avg, price) - 1) * 100",
    "price_std_percent": "try_divide(price_std, price) * 100",
}
RATIO_COLUMNS = tuple(_RATIOS)


def clean_calendar(calendar: DataFrame, booked_flag: str = BOOKED_FLAG) -> DataFrame:
    """Parse calendar rows and add month, weekday and revenue. Unparseable prices become 0."""
    parsed = calendar.select(
        "city",
        "listing_id",
        parse_date(col("date")).alias("night"),
        _booked_indicator(booked_flag).alias("booked"),
        _price_or_zero("price").alias("price"),
        _price_or_zero("adjusted_price").alias("adjusted_price"),
    )
    return parsed.select(
        "city",
        "listing_id",
        "night",
        month_label(col("night")).alias("month_label"),
        weekday_name(weekday_number(col("night"))).alias("weekday"),
        "booked",
        "price",
        "adjusted_price",
        _revenue().alias("revenue"),
        (col("price") != 0).alias("priced"),
    )


def aggregate_calendar(
    calendar: DataFrame, booked_flag: str = BOOKED_FLAG, also_by: Sequence[str] = ()
) -> DataFrame:
    """Reduce a batch or streaming calendar to one row per listing in a single aggregation.

    ``price`` and ``revenue`` are averaged over all nights, treating missing prices as 0.
    ``price_avg`` and ``price_std`` cover priced nights only. ``also_by`` lists additional
    grouping columns.
    """
    require_columns(calendar, ["city", "listing_id", "available", "price"], "calendar")
    nights = calendar.select(
        "city",
        "listing_id",
        *also_by,
        _booked_indicator(booked_flag).alias("booked"),
        _price_or_zero("price").alias("price"),
    )
    nonzero_price = when(col("price") != 0, col("price"))
    is_constant = (count(nonzero_price) > 1) & (
        F.min(nonzero_price) == F.max(nonzero_price)
    )
    return nights.groupBy("city", "listing_id", *also_by).agg(
        count("*").alias("nights"),
        (F.sum("price") / count("*")).alias("price"),
        (F.sum(_revenue()) / count("*")).alias("revenue"),
        (F.sum("booked") * 100.0 / count("*")).alias("booking_rate"),
        try_divide(F.sum("price"), count(nonzero_price)).alias("price_avg"),
        when(is_constant, 0.0).otherwise(stddev_samp(nonzero_price)).alias("price_std"),
    )


def join_listings_with_calendar(
    listings: DataFrame,
    calendar: DataFrame | None,
    columns: Sequence[str] = tuple(CURATED_FIELDS),
    booked_flag: str = BOOKED_FLAG,
) -> DataFrame:
    """Left join listings to the calendar rollup, returning city, id and unimputed ``columns``.

    Listings without calendar rows are kept and unmatched calendar rows are dropped. ``price`` is
    the calendar mean, not the listed price. The calendar is only scanned if a column needs it.
    """
    rollup = None if calendar is None else aggregate_calendar(calendar, booked_flag)
    return join_calendar_rollup(listings, rollup, columns)


def join_calendar_rollup(
    listings: DataFrame,
    rollup: DataFrame | None,
    columns: Sequence[str] = tuple(CURATED_FIELDS),
) -> DataFrame:
    """Join listings to a pre-aggregated calendar. See ``join_listings_with_calendar``."""
    exprs = {name: _RATIOS.get(name, name) for name in columns}
    referenced = set(re.findall(r"\w+", " ".join(exprs.values())))
    listing_cols = [
        name
        for name in CURATED_FIELDS
        if name in referenced and name not in _ROLLUP_COLUMNS
    ]
    require_columns(listings, ["city", "id", *listing_cols], "listings")
    percents = {
        name: parse_percent(col(name))
        for name in listing_cols
        if name in _PERCENT_COLUMNS
    }
    joined = listings.withColumns(percents).selectExpr(
        "city", "id", *map(_cast_column_sql, listing_cols)
    )
    if rollup_cols := [name for name in _ROLLUP_COLUMNS if name in referenced]:
        rollup = rollup.selectExpr(
            "city", "listing_id AS id", *map(_cast_column_sql, rollup_cols)
        )
        joined = joined.join(rollup, ["city", "id"], "left")
    select_exprs = [
        f"{finite_or_null_sql(expr)} AS {name}" if name in _RATIOS else name
        for name, expr in exprs.items()
    ]
    return joined.selectExpr("city", "id", *select_exprs)


def curate_listings(
    listings: DataFrame,
    calendar: DataFrame | None,
    columns: Sequence[str] = tuple(CURATED_FIELDS),
    booked_flag: str = BOOKED_FLAG,
) -> DataFrame:
    """Build the requested curated columns, with one row per listing and nulls imputed per city.

    Ratios are derived before imputation, then imputed like any other numeric column.
    """
    return impute_listings(
        join_listings_with_calendar(listings, calendar, columns, booked_flag)
    )


def impute_listings(joined: DataFrame) -> DataFrame:
    """Impute nulls per city, materializing the input since computing fill values also scans it."""
    rules = FILL_RULES.limited_to(joined.columns)
    return impute_nulls(
        materialize(joined, "combined"), ["city"], rules, spread_by=["id"]
    )


def summarize_imputation(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the null count and fill value of each curated column per city."""
    return describe_imputation(
        join_listings_with_calendar(listings, calendar), ["city"], FILL_RULES
    )


def _booked_indicator(booked_flag: str) -> Column:
    return col("available").eqNullSafe(booked_flag).cast("int")


def _price_or_zero(name: str) -> Column:
    return coalesce(parse_money(col(name)), lit(0.0))


def _revenue() -> Column:
    return when(col("booked") == 1, col("price")).otherwise(0.0)


def _cast_column_sql(name: str) -> str:
    return (
        f"{finite_or_null_sql(f'double({name})')} AS {name}"
        if name in CURATED_NUMERIC_COLUMNS
        else name
    )
