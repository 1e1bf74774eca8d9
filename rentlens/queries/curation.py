"""Queries for raw data quality checks and each curation step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rentlens.analysis import curation, quality
from rentlens.queries import raw


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of every raw column per city."""
    return quality.raw_null_profile(
        raw.listings(spark, data_dir), raw.calendar(spark, data_dir)
    )


def validate_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable raw values, which fail a strict load and become null otherwise."""
    return quality.unreadable_values(
        raw.listings(spark, data_dir), raw.calendar(spark, data_dir)
    )


def calendar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five raw calendar rows of each city."""
    return quality.calendar_preview(raw.calendar(spark, data_dir))


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the calendar into typed columns and add revenue, month and weekday."""
    return curation.clean_calendar(raw.calendar(spark, data_dir))


def listing_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price, revenue, booking rate and price standard deviation per listing."""
    return curation.aggregate_calendar(raw.calendar(spark, data_dir))


def listing_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's calendar prices and four price ratios, before imputation."""
    listings = raw.listings(spark, data_dir)
    calendar = raw.calendar(spark, data_dir)
    columns = ("price", "price_avg", "price_std", *curation.RATIO_COLUMNS)
    return curation.join_listings_with_calendar(listings, calendar, columns)


def city_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and imputation value of each curated column per city."""
    return curation.summarize_imputation(
        raw.listings(spark, data_dir), raw.calendar(spark, data_dir)
    )


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table partitioned by city and read it back."""
    return raw.create_loaded_store(spark, data_dir).curated.read()


def store_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table as CSV partitioned by city and read it back losslessly."""
    return raw.create_loaded_store(spark, data_dir, curated_format="csv").curated.read()


def read_city_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the largest city's listings from a store that holds all cities."""
    listing_counts = raw.listings(spark, data_dir).groupBy("city").count()
    largest = [
        row.city for row in listing_counts.orderBy(desc("count"), "city").take(1)
    ]
    return raw.create_loaded_store(spark, data_dir).curated.read(largest)
