"""Queries on nightly prices and availability."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis import nightly_prices, seasonality
from rentlens.queries import raw


def calendar_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of prices and availability per city, with exact quartiles."""
    counts = nightly_prices.count_calendar_values(raw.calendar(spark, data_dir))
    return nightly_prices.calendar_statistics(counts)


def approx_calendar_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per city in a single scan."""
    return nightly_prices.approximate_quartiles(raw.calendar(spark, data_dir))


def calendar_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between adjusted and unadjusted nightly prices per city."""
    return nightly_prices.price_correlation(raw.calendar(spark, data_dir))


def nightly_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's nightly price histogram with 500 equal-width bins."""
    return nightly_prices.price_histogram(_price_counts(spark, data_dir))


def nightly_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve that overlays each city's price histogram."""
    return nightly_prices.price_density(_price_counts(spark, data_dir))


def typical_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode, median and maximum of nightly prices per city."""
    return nightly_prices.typical_price(_price_counts(spark, data_dir))


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nightly price by city and day, with a 95% confidence interval."""
    return seasonality.daily_price_trend(_daily_summary(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nightly price by city and month, with a 95% confidence interval."""
    return seasonality.monthly_price_trend(_daily_summary(spark, data_dir))


def monthly_price_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nightly price by city and month, with a 95% bootstrap confidence interval."""
    return seasonality.monthly_price_bootstrap_band(raw.calendar(spark, data_dir))


def monthly_availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of available nights by city and month, with a 95% confidence interval."""
    return seasonality.monthly_availability_trend(_daily_summary(spark, data_dir))


def weekday_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nightly price by city and day of the week."""
    return seasonality.weekday_price(_daily_summary(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nightly revenue by city and day of the week."""
    return seasonality.weekday_revenue(_daily_summary(spark, data_dir))


def _price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly_prices.count_calendar_values(
        raw.calendar(spark, data_dir), ["price"]
    )


def _daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.daily_summary(raw.calendar(spark, data_dir))
