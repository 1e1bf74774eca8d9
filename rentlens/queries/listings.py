"""Queries that explore the raw listings."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis import listing_profile
from rentlens.queries import raw


def top_host_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five most common host locations, after manual corrections."""
    fixes = raw.location_fixes(spark, data_dir)
    return listing_profile.top_host_locations(raw.listings(spark, data_dir), fixes)


def largest_host_locations_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean listed price for each city's top five host locations by priced listing count."""
    fixes = raw.location_fixes(spark, data_dir)
    return listing_profile.largest_host_locations_price(
        raw.listings(spark, data_dir), fixes
    )


def top_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most common host rates, host neighbourhoods and property types."""
    return listing_profile.top_values(raw.listings(spark, data_dir))


def listing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages of the host and room categories per city."""
    return listing_profile.value_shares(raw.listings(spark, data_dir))


def distinct_acceptance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's distinct host acceptance rate strings and their parsed values."""
    return listing_profile.distinct_acceptance_rates(raw.listings(spark, data_dir))


def beds_vs_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint frequencies and correlation of beds and bedrooms per city."""
    return listing_profile.beds_vs_bedrooms(raw.listings(spark, data_dir))


def review_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among review metrics and listed price per city."""
    return listing_profile.review_price_correlations(raw.listings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and density curve of review ratings per city."""
    return listing_profile.rating_distribution(raw.listings(spark, data_dir))


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's review ratings by listing count."""
    return listing_profile.rating_frequencies(raw.listings(spark, data_dir))
