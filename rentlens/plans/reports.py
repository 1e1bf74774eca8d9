"""Jobs that write the insight report and the raw data exploration report."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from rentlens.analysis import (
    insights,
    listing_profile,
    nightly_prices,
    quality,
    seasonality,
)
from rentlens.operators.columns import array_of, string_array_literal
from rentlens.plans.layout import INSIGHT_SECTIONS
from rentlens.plans.store import MarketStore
from rentlens.scratch import materialize, working_tables
from rentlens.session import run_concurrently
from rentlens.sources.city_table import Cities, filter_cities


@working_tables()
def write_insight_report(store: MarketStore, cities: Cities = None) -> None:
    """Overwrite the insights, statistics and index for the given stored cities."""
    curated = store.curated.read(cities)
    builders = {
        name: partial(getattr(insights, name), curated) for name in INSIGHT_SECTIONS
    }
    tables = _compute_tables(store, builders)
    titles = string_array_literal(
        section.title for section in INSIGHT_SECTIONS.values()
    )
    notes = tables["verification_effect"].select(
        "city", lit("verification_effect").alias("name"), col("verdict").alias("note")
    )
    index = (
        _row_counts(tables)
        .join(notes.distinct(), ["city", "name"], "left")
        .withColumn("title", titles[col("pos") - 1])
    )
    store.insights.replace({**tables, "index": index})
    store.mark_finished(
        "insights", tables["listing_statistics"].select("city").distinct()
    )


@working_tables()
def write_exploration_report(
    store: MarketStore,
    listings: DataFrame,
    calendar: DataFrame,
    location_fixes: DataFrame,
    cities: Cities = None,
) -> None:
    """Overwrite the exploration tables and index for the cities in the raw tables.

    Nine of the report tables are derived from just two scans of the calendar.
    """
    listings, calendar = filter_cities(listings, cities), filter_cities(
        calendar, cities
    )
    daily_stats, value_counts = run_concurrently(
        store.spark,
        {
            "days": lambda: materialize(seasonality.daily_summary(calendar), "days"),
            "prices": lambda: nightly_prices.count_calendar_values(calendar),
        },
    ).values()
    builders = {
        "raw_null_profile": partial(quality.raw_null_profile, listings, calendar),
        "calendar_statistics": partial(
            nightly_prices.calendar_statistics, value_counts
        ),
        "calendar_price_correlation": partial(
            nightly_prices.price_correlation, calendar
        ),
        "daily_price_trend": partial(seasonality.daily_price_trend, daily_stats),
        "monthly_price_trend": partial(seasonality.monthly_price_trend, daily_stats),
        "monthly_availability_trend": partial(
            seasonality.monthly_availability_trend, daily_stats
        ),
        "weekday_price": partial(seasonality.weekday_price, daily_stats),
        "weekday_revenue": partial(seasonality.weekday_revenue, daily_stats),
        "nightly_price_histogram": partial(
            nightly_prices.price_histogram, value_counts
        ),
        "nightly_price_density": partial(nightly_prices.price_density, value_counts),
        "typical_nightly_price": partial(nightly_prices.typical_price, value_counts),
        "top_host_locations": partial(
            listing_profile.top_host_locations, listings, location_fixes
        ),
        "top_listing_values": partial(listing_profile.top_values, listings),
        "listing_value_shares": partial(listing_profile.value_shares, listings),
        "distinct_acceptance_rates": partial(
            listing_profile.distinct_acceptance_rates, listings
        ),
        "largest_host_locations_price": partial(
            listing_profile.largest_host_locations_price, listings, location_fixes
        ),
        "beds_vs_bedrooms": partial(listing_profile.beds_vs_bedrooms, listings),
        "review_price_correlations": partial(
            listing_profile.review_price_correlations, listings
        ),
        "rating_distribution": partial(listing_profile.rating_distribution, listings),
        "rating_frequencies": partial(listing_profile.rating_frequencies, listings),
    }
    tables = _compute_tables(store, builders)
    store.exploration.replace({**tables, "index": _row_counts(tables)})


def _compute_tables(
    store: MarketStore, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def compute(name: str) -> DataFrame:
        return materialize(builders[name](), name)

    return run_concurrently(
        store.spark, {name: partial(compute, name) for name in builders}
    )


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (city, pos, name, row_count) for each table and each city found in any table."""
    tagged = [
        table.selectExpr("city", f"'{name}' AS name") for name, table in tables.items()
    ]
    counts = array_of(
        f"struct({pos} AS pos, '{name}' AS name, count_if(name = '{name}') AS row_count)"
        for pos, name in enumerate(tables, start=1)
    )
    per_city = (
        reduce(DataFrame.union, tagged).groupBy("city").agg(counts.alias("counts"))
    )
    return per_city.select("city", inline("counts"))
