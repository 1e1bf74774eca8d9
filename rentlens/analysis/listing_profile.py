"""Per-city data profiling of raw listings, before curation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, desc

from rentlens.functions.parsing import finite_or_null, parse_money, parse_percent
from rentlens.operators.columns import columns_matching, filter_missing
from rentlens.operators.correlation import correlation_matrix, pearson
from rentlens.operators.distribution import histogram_with_curve
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import (
    most_frequent_values,
    rank_all,
    top_k,
    value_counts,
    with_shares,
)
from rentlens.scratch import materialize

RATING_BINS = 30

# Placeholder labels for counting nulls. Nulls in other columns are excluded.
MISSING_LABELS = {
    "host_response_time": "Not available",
    "host_response_rate": "unknown",
    "host_acceptance_rate": "Not available",
}

# Number of most frequent values to report per column.
TOP_VALUE_LIMITS = {
    "host_response_rate": 5,
    "host_acceptance_rate": 5,
    "host_neighbourhood": 5,
    "property_type": 10,
}

SHARE_COLUMNS = (
    "host_is_superhost",
    "host_verifications",
    "host_identity_verified",
    "room_type",
    "host_response_time",
)


def correct_values(listings: DataFrame, fixes: DataFrame, column: str) -> DataFrame:
    """Replace values matching (city, bad_value) in ``fixes`` with good_value, without chaining."""
    lookup = fixes.select("city", col("bad_value").alias(column), "good_value")
    joined = lookup_join(
        listings, lookup, ["city", column], spread_by=["id"], how="left"
    )
    return joined.withColumn(column, coalesce("good_value", column)).select(
        listings.columns
    )


def top_host_locations(listings: DataFrame, fixes: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent host locations per city, after manual corrections."""
    locations = _aggregate_host_locations(listings, fixes)
    ranked = top_k(locations, ["city"], [desc("listings"), "host_location"], k)
    return ranked.select("city", "rank", "host_location", "listings")


def largest_host_locations_price(
    listings: DataFrame, fixes: DataFrame, k: int = 5
) -> DataFrame:
    """Return the mean listed price of corrected host locations with the most priced listings."""
    locations = _aggregate_host_locations(listings, fixes)
    ranked = top_k(locations, ["city"], [desc("priced_listings"), "host_location"], k)
    return ranked.select(
        "city", "rank", "host_location", "priced_listings", "mean_price"
    )


def top_values(listings: DataFrame) -> DataFrame:
    """Return the most frequent raw host rates, host neighbourhoods and property types per city."""
    counts = _count_labels(listings, TOP_VALUE_LIMITS)
    ranked = most_frequent_values(counts, ["city"], TOP_VALUE_LIMITS)
    return ranked.select(
        "city", "column_name", "rank", "value", col("n").alias("listings")
    )


def value_shares(listings: DataFrame) -> DataFrame:
    """Compute counts and percentages of the host and room categories per city."""
    counts = _count_labels(listings, SHARE_COLUMNS)
    return with_shares(counts, ["city"]).withColumnRenamed("n", "listings")


def distinct_acceptance_rates(listings: DataFrame) -> DataFrame:
    """Return the distinct raw acceptance rates per city, including null, with parsed values."""
    raw_rates = listings.select("city", "host_acceptance_rate").distinct()
    return raw_rates.withColumn("rate", parse_percent(col("host_acceptance_rate")))


def beds_vs_bedrooms(listings: DataFrame) -> DataFrame:
    """Count listings per (beds, bedrooms) pair and add the per-city Pearson correlation."""
    columns = ["beds", "bedrooms"]
    valid = filter_missing(listings, columns)
    counts = valid.groupBy("city", *columns).agg(count("*").alias("listings"))
    correlations = valid.groupBy("city").agg(
        pearson(*map(col, columns)).alias("correlation")
    )
    return lookup_join(counts, correlations, ["city"], spread_by=columns)


def review_price_correlations(listings: DataFrame) -> DataFrame:
    """Compute the per-city correlation matrix of all review metrics and the listed price."""
    metrics = {
        name: finite_or_null(col(name))
        for name in columns_matching(listings, "^review")
    }
    metrics["price"] = parse_money(col("price"))
    return correlation_matrix(listings, ["city"], metrics)


def rating_distribution(listings: DataFrame) -> DataFrame:
    """Compute a histogram and density curve of review ratings per city."""
    counts = materialize(_count_ratings(listings), "ratings")
    return histogram_with_curve(counts, ["city"], RATING_BINS)


def rating_frequencies(listings: DataFrame) -> DataFrame:
    """Rank all review ratings in each city by listing count."""
    ranked = rank_all(_count_ratings(listings), ["city"], [desc("n"), "value"])
    return ranked.select(
        "city", "rank", col("value").alias("rating"), col("n").alias("listings")
    )


def _count_labels(listings: DataFrame, columns: Collection[str]) -> DataFrame:
    fill_labels = {
        name: label for name, label in MISSING_LABELS.items() if name in columns
    }
    return value_counts(listings.fillna(fill_labels), ["city"], columns)


def _aggregate_host_locations(listings: DataFrame, fixes: DataFrame) -> DataFrame:
    price = parse_money(col("price")).alias("price")
    with_location = listings.filter(col("host_location").isNotNull())
    listing_prices = with_location.select("city", "id", "host_location", price)
    return (
        correct_values(listing_prices, fixes, "host_location")
        .groupBy("city", "host_location")
        .agg(
            count("*").alias("listings"),
            count("price").alias("priced_listings"),
            avg("price").alias("mean_price"),
        )
    )


def _count_ratings(listings: DataFrame) -> DataFrame:
    return (
        filter_missing(listings, ["review_scores_rating"])
        .groupBy("city", col("review_scores_rating").alias("value"))
        .agg(count("*").alias("n"))
    )
