"""Queries on download pages, downloaded CSV files and the metrics ledger."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.queries import raw
from rentlens.sources import catalog
from rentlens.sources.csv_records import parse_files
from rentlens.sources.ledger import parse_ledger
from rentlens.sources.tables import read_table


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the saved download pages, in page order."""
    return catalog.extract_links(raw.read_pages(spark, data_dir))


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available source files with their country, state, city and file type."""
    return catalog.source_catalog(raw.read_pages(spark, data_dir))


def resolve_city_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listings file and the calendar file to load for each city."""
    return catalog.resolve_sources(source_catalog(spark, data_dir))


def pending_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities in the source catalog that have no listings yet."""
    return catalog.pending_cities(
        source_catalog(spark, data_dir), raw.listings(spark, data_dir)
    )


def ingest_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded listings files into one typed table, regardless of column order."""
    return parse_files(raw.read_records(spark, data_dir), "listings").accepted


def ingest_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded calendar files into one table, regardless of column order."""
    return parse_files(raw.read_records(spark, data_dir), "calendar").accepted


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings and calendar records rejected at ingestion, each with its reason."""
    records = raw.read_records(spark, data_dir)
    listings = parse_files(records, "listings")
    calendars = parse_files(records, "calendar")
    return listings.rejected.union(calendars.rejected)


def read_metrics_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of past training metrics as a typed table."""
    return parse_ledger(read_table(spark, data_dir, "ledger_lines")).accepted


def rejected_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed ledger lines, each with its position and rejection reason."""
    return parse_ledger(read_table(spark, data_dir, "ledger_lines")).rejected
