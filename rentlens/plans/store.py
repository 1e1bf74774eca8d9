"""The market store, which holds all job outputs under one root folder."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from rentlens.models.stored_trees import TREE
from rentlens.plans.layout import BUNDLE_SUMMARY, EXPLORATION_REPORT, INSIGHT_REPORT
from rentlens.schemas import CURATED, Columns, to_ddl
from rentlens.scratch import exists
from rentlens.sources.city_table import CityTable, CityTableSet
from rentlens.sources.csv_records import REJECTED_RECORDS
from rentlens.sources.ledger import Ledger

# Maps each stage of a city's pipeline to its upstream dependencies.
STAGES = {
    "load": (),
    "models": ("load",),
    "insights": ("load",),
    "bundle": ("models", "insights"),
    # Marker stage with no output. Records that the latest load was part of a rebuild.
    "reload": ("load",),
}

_SKIPPED_CITIES: Columns = {"city": "string", "outcome": "string"}
_TREES_DDL = f"target string, {to_ddl(TREE)}"
_MODEL_TABLES = {
    "trees": _TREES_DDL,
    "candidates": "target string, max_depth int, n_trees int, learning_rate double, cv_r2 double",
    "readiness": "n_train bigint, n_test bigint, obstacle string",
}


class AppendOnlyLog:
    """An append-only Parquet table that tags each batch with a sequence number, ``entry``.

    The number exceeds those of all previously completed appends, regardless of clock skew.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns

    def append(self, df: DataFrame) -> None:
        """Write rows to a new subfolder, since jobs cannot append to one folder concurrently."""
        latest = (
            exists(self.spark, self.path) and self.read().agg(F.max("entry")).first()[0]
        )
        entry = lit((latest or 0) + 1).cast("bigint").alias("entry")
        df.select(*self.columns, entry).write.parquet(f"{self.path}/{uuid4().hex}")

    def read(self) -> DataFrame:
        paths = [self.path] if exists(self.spark, self.path) else []
        reader = self.spark.read.schema(f"{to_ddl(self.columns)}, entry bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)


class MarketStore:
    """A set of tables under one root folder, on any storage that Spark can write to.

    Jobs overwrite whole cities and mark a stage as finished only after its output is written, so
    an interrupted job is safe to rerun. Only one job should write to a store at a time.
    """

    def __init__(self, spark: SparkSession, root: str, curated_format: str = "parquet"):
        self.spark = spark
        self.curated = CityTable(spark, f"{root}/curated", CURATED, curated_format)
        self.models = CityTableSet(spark, f"{root}/models", _MODEL_TABLES)
        self.insights = CityTableSet(spark, f"{root}/insights", INSIGHT_REPORT)
        self.exploration = CityTableSet(
            spark, f"{root}/exploration", EXPLORATION_REPORT
        )
        self.bundles = CityTableSet(
            spark,
            f"{root}/bundles",
            {"summary": BUNDLE_SUMMARY, "trees": _TREES_DDL, **INSIGHT_REPORT},
        )
        self.ledger = Ledger(spark, f"{root}/ledger")
        self.rejected_records = AppendOnlyLog(
            spark, f"{root}/rejected_records", REJECTED_RECORDS
        )
        self.skipped_cities = AppendOnlyLog(
            spark, f"{root}/skipped_cities", _SKIPPED_CITIES
        )
        self._stages = AppendOnlyLog(
            spark, f"{root}/stages", {"city": "string", "stage": "string"}
        )

    def mark_finished(self, stage: str, cities: DataFrame) -> None:
        self._stages.append(cities.withColumn("stage", lit(stage)))

    def progress(self) -> DataFrame:
        """Return each stage's up-to-date flag and latest log entry (``<stage>_at``) per city.

        A stage is up to date if it finished after its upstream stages and they are up to date.
        """

        def latest_entry(stage: str) -> Column:
            return zeroifnull(F.max(when(col("stage") == stage, col("entry"))))

        current = {}
        for stage, dependencies in STAGES.items():
            current[stage] = latest_entry(stage) > 0
            for upstream in dependencies:
                current[stage] &= current[upstream] & (
                    latest_entry(stage) > latest_entry(upstream)
                )
        flags = [flag.alias(stage) for stage, flag in current.items()]
        entries = [latest_entry(stage).alias(f"{stage}_at") for stage in STAGES]
        return self._stages.read().groupBy("city").agg(*flags, *entries)

    def built_cities(self) -> DataFrame:
        """Return the cities with a completed load, each with its number of ``listings``."""
        listing_counts = (
            self.curated.read().groupBy("city").agg(count("*").alias("listings"))
        )
        return listing_counts.join(self.progress().filter("load"), "city", "left_semi")

    def published_cities(self) -> DataFrame:
        """Return the cities whose bundle is up to date."""
        return self.progress().filter("bundle").select("city")
