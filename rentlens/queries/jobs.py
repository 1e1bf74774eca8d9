"""Queries that run an end-to-end job on a new store and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit

from rentlens.operators.joins import lookup_join
from rentlens.plans import build, score
from rentlens.plans.bundles import bundle_measures, open_bundle, publish_bundles
from rentlens.plans.load import load_cities
from rentlens.plans.reports import write_exploration_report, write_insight_report
from rentlens.plans.store import MarketStore
from rentlens.plans.train import train_models
from rentlens.queries import downloads, raw
from rentlens.schemas import CALENDAR, CSV_RECORDS, SCORING_REQUESTS
from rentlens.scratch import create_scratch_folder
from rentlens.session import run_concurrently
from rentlens.sources.tables import read_table, stream_table
from rentlens.streaming.ingest import CalendarFileStream
from rentlens.streaming.rollup import RollupStream
from rentlens.streaming.scoring import ScoringStream


def city_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's files on the pages, read and curate them, and store the listings."""
    store = raw.create_empty_store(spark)
    _load_downloads(store, data_dir)
    return store.curated.read()


def city_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded listing count or skip reason for each city in the source catalog."""
    return _load_downloads(raw.create_empty_store(spark), data_dir)


def refresh_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated table's city partitions from the downloaded files."""
    store = raw.create_loaded_store(spark, data_dir)
    loaded = _load_downloads(store, data_dir).filter("listings > 0")
    action = coalesce("outcome", lit("kept")).alias("action")
    curated = lookup_join(
        store.curated.read(), loaded, ["city"], spread_by=["id"], how="left"
    )
    return curated.select("city", "id", action, "price", "revenue", "booking_rate")


def built_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, then the downloaded files, and return the stored cities."""
    store = raw.create_loaded_store(spark, data_dir)
    _load_downloads(store, data_dir)
    return store.built_cities()


def train_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate and store both models for every city, and log their metrics."""
    return train_models(raw.create_loaded_store(spark, data_dir))


def build_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's twelve insights and its statistics, and return the report index."""
    store = raw.create_loaded_store(spark, data_dir)
    write_insight_report(store)
    return store.insights.read()["index"]


def build_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's twenty raw data exploration tables and return the report index."""
    store = raw.create_empty_store(spark)
    listings = raw.listings(spark, data_dir)
    calendar = raw.calendar(spark, data_dir)
    write_exploration_report(
        store, listings, calendar, raw.location_fixes(spark, data_dir)
    )
    return store.exploration.read()["index"]


def publish_city_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle each city's stored report and models, and return the bundle summaries."""
    store = _build_serving_store(spark, data_dir)
    publish_bundles(store)
    return store.bundles.read()["summary"]


def open_city_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics for the explore and statistics pages from the largest city's bundle."""
    store = raw.create_loaded_store(spark, data_dir)
    write_insight_report(store)
    publish_bundles(store)
    largest = store.built_cities().orderBy(desc("listings"), "city").first()
    return bundle_measures(open_bundle(store, largest.city if largest else ""))


def rebuild_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all cities, then rebuild those with newer downloads and return their summaries."""
    store = _build_serving_store(spark, data_dir)
    publish_bundles(store)
    return build.rebuild_cities(
        store, raw.read_pages(spark, data_dir), raw.read_records(spark, data_dir)
    )


def build_pending_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages for the cities in the source catalog that have no listings yet."""
    pages = raw.read_pages(spark, data_dir)
    records = raw.read_records(spark, data_dir)
    pending = downloads.pending_cities(spark, data_dir)
    return build.build_cities(raw.create_empty_store(spark), pages, records, pending)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue, booking rate and market band for each request using the stored models."""
    requests = read_table(spark, data_dir, "scoring_requests", SCORING_REQUESTS)
    return score.score_requests(_build_serving_store(spark, data_dir), requests)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream and return the stored predictions."""
    requests = stream_table(spark, data_dir, "scoring_requests", SCORING_REQUESTS)
    stream = ScoringStream(spark, create_scratch_folder(spark, "scoring"))
    stream.start(
        requests, score.load_scorer(_build_serving_store(spark, data_dir))
    ).awaitTermination()
    return stream.answers.read()


def stream_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the calendar as a stream and return the stored listing rollups."""
    stream = RollupStream(spark, create_scratch_folder(spark, "rollup"))
    stream.start(
        stream_table(spark, data_dir, "calendar_raw", CALENDAR)
    ).awaitTermination()
    return stream.read()


def stream_ingest_calendar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded files as a stream and return the stored calendar rows."""
    stream = CalendarFileStream(spark, create_scratch_folder(spark, "ingest"))
    stream.start(
        stream_table(spark, data_dir, "csv_records", CSV_RECORDS)
    ).awaitTermination()
    return stream.nights.read()


def _load_downloads(store: MarketStore, data_dir: str) -> DataFrame:
    return load_cities(
        store,
        raw.read_pages(store.spark, data_dir),
        raw.read_records(store.spark, data_dir),
    )


def _build_serving_store(spark: SparkSession, data_dir: str) -> MarketStore:
    """Create a store with curated listings, models and the insight report for all cities."""
    store = raw.create_loaded_store(spark, data_dir)
    stages = {"models": train_models, "insights": write_insight_report}
    run_concurrently(
        spark, {name: partial(stage, store) for name, stage in stages.items()}
    )
    return store
