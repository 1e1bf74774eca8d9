"""Spark session defaults and helpers for parallelism and concurrent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Calendars compress to about two bytes a row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The streaming jobs keep state for every listing or request, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A job has hundreds of distinct stages, and iterative fits rerun theirs on every iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Stages over all curated columns can generate methods too large for HotSpot to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every expression is slow on tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these defaults.

    Both ``settings`` and options passed to spark-submit override the defaults.
    """
    overrides = list(
        {**(settings or {}), **({"spark.master": master} if master else {})}.items()
    )
    # A new SparkConf only picks up spark-submit options once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName("rentlens").setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage with little data.

    Without an explicit count, adaptive execution would coalesce such a stage into a few tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    cores = spark.sparkContext.defaultParallelism
    return max(int(shuffle_partitions), cores) if shuffle_partitions else 2 * cores


def run_concurrently[T](
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps in separate threads, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
