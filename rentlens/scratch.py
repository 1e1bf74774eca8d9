"""Temporary tables in the cluster's shared checkpoint folder.

A reused result is written there and read back. This truncates its lineage, protects it from
executor loss, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_block", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rentlens-"))
    return context.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, outlasts_blocks: bool = False
) -> str:
    """Create a unique scratch folder under the checkpoint folder.

    It is deleted when the enclosing ``working_tables`` block exits. If there is no such block,
    or ``outlasts_blocks`` is set, it is deleted when the application exits.
    """
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/rentlens-{label}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (created_folders := _scoped_folders.get()) is not None and not outlasts_blocks:
        created_folders.append((file_system, path))
    return file_system.makeQualified(path).toString()


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits.

    Without this, a streaming query would accumulate temporary tables for as long as it runs.
    """
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in created_folders:
            _remove(file_system, path)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle file cleanup, unless it is explicitly configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch folder and read it back, so it is computed only once."""
    return _materialize_to_parquet(
        create_scratch_folder(df.sparkSession, label), lambda: df, options
    )


def materialize_steps(
    spark: SparkSession, steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate tables."""
    return _materialize_to_parquet(create_scratch_folder(spark, label), steps)


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    label: str,
    options: Mapping[str, str] | None = None,
) -> Iterator[DataFrame]:
    """Apply ``step`` to the state for iterations 0, 1, ... and yield each materialized state.

    Each result is deleted once the next is written, so at most two are stored at a time.
    """
    spark, previous_folder = state.sparkSession, None
    for iteration in count():
        folder = create_scratch_folder(spark, label)
        state = _materialize_to_parquet(
            folder, partial(step, state, iteration), options
        )
        if previous_folder:
            _remove(*resolve_hadoop_path(spark, previous_folder))
        previous_folder = folder
        yield state


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location on any supported storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _materialize_to_parquet(
    folder: str,
    steps: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    with working_tables():
        result = steps()
        result.write.options(**(options or {})).parquet(folder, mode="append")
    return result.sparkSession.read.schema(result.schema).parquet(folder)


def _remove(file_system, path) -> None:
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
