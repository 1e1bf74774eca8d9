"""Queries for the market insights and statistics of the curated listings."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis import insights
from rentlens.models import scoring
from rentlens.queries import raw
from rentlens.schemas import (
    CURATED_NUMERIC_COLUMNS,
    MODEL_FEATURES,
    SCORING_REQUESTS,
    TARGETS,
)
from rentlens.sources.tables import read_table


def top_property_types_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five property types by mean nightly revenue."""
    curated = raw.curated(spark, data_dir, "property_type", "revenue")
    return insights.top_property_types_by_revenue(curated)


def top_property_types_by_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five property types by mean booking rate."""
    curated = raw.curated(spark, data_dir, "property_type", "booking_rate")
    return insights.top_property_types_by_booking_rate(curated)


def top_neighbourhoods_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five neighbourhoods by mean nightly revenue."""
    curated = raw.curated(spark, data_dir, "neighbourhood", "revenue")
    return insights.top_neighbourhoods_by_revenue(curated)


def top_neighbourhoods_by_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five neighbourhoods by mean booking rate."""
    curated = raw.curated(spark, data_dir, "neighbourhood", "booking_rate")
    return insights.top_neighbourhoods_by_booking_rate(curated)


def top_host_locations_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five host locations by mean price."""
    curated = raw.curated(spark, data_dir, "host_location", "price_avg")
    return insights.top_host_locations_by_price(curated)


def verification_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes of verified and unverified hosts per city, with a verdict on revenue."""
    curated = raw.curated(spark, data_dir, "host_identity_verified", *TARGETS)
    return insights.verification_effect(curated)


def capacity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean booking rate and revenue by city and guest capacity."""
    curated = raw.curated(spark, data_dir, "accommodates", *TARGETS)
    return insights.capacity_effect(curated)


def superhost_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean booking rate of superhosts and other hosts per city."""
    curated = raw.curated(spark, data_dir, "host_is_superhost", "booking_rate")
    return insights.superhost_effect(curated)


def room_type_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean booking rate and revenue by city and room type."""
    curated = raw.curated(spark, data_dir, "room_type", *TARGETS)
    return insights.room_type_effect(curated)


def rating_vs_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's review rating, revenue and booking rate."""
    curated = raw.curated(spark, data_dir, "review_scores_rating", *TARGETS)
    return insights.rating_vs_outcomes(curated)


def response_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by city and host response time."""
    curated = raw.imputed_listings(spark, data_dir, "host_response_time")
    return insights.response_time_counts(curated)


def response_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and density curve of host response rates per city."""
    curated = raw.imputed_listings(spark, data_dir, "host_response_rate")
    return insights.response_rate_distribution(curated)


def listing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of every numeric curated column per city."""
    curated = raw.curated(spark, data_dir, *CURATED_NUMERIC_COLUMNS)
    return insights.listing_statistics(curated)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the eight model features per city."""
    curated = raw.curated(spark, data_dir, *MODEL_FEATURES)
    return insights.feature_correlations(curated)


def feature_input_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, default and maximum of each prediction form input per city."""
    curated = raw.curated(spark, data_dir, *MODEL_FEATURES)
    return scoring.feature_input_ranges(insights.listing_statistics(curated))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring request inputs that are invalid for their city's prediction form."""
    requests = read_table(spark, data_dir, "scoring_requests", SCORING_REQUESTS)
    return scoring.validate_requests(requests, feature_input_ranges(spark, data_dir))
