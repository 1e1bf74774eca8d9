"""Input tables and stores shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.analysis.curation import curate_listings
from rentlens.plans.load import load_tables
from rentlens.plans.store import MarketStore
from rentlens.schemas import CURATED_FIELDS
from rentlens.scratch import create_scratch_folder
from rentlens.sources.tables import read_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings_raw")


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_raw")


def location_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_fixes")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_pages")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_records")


def curated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read, aggregate and impute only the requested curated columns (all by default)."""
    selected_columns = columns or tuple(CURATED_FIELDS)
    return curate_listings(
        listings(spark, data_dir), calendar(spark, data_dir), selected_columns
    )


def imputed_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return curated columns that do not depend on the calendar."""
    return curate_listings(listings(spark, data_dir), None, columns)


def create_empty_store(
    spark: SparkSession, curated_format: str = "parquet"
) -> MarketStore:
    return MarketStore(spark, create_scratch_folder(spark, "store"), curated_format)


def create_loaded_store(
    spark: SparkSession, data_dir: str, curated_format: str = "parquet"
) -> MarketStore:
    """Create a store and load the curated listings of all cities into it."""
    store = create_empty_store(spark, curated_format)
    load_tables(store, listings(spark, data_dir), calendar(spark, data_dir))
    return store
