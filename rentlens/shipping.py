"""Package distribution, memory tuning and Arrow conversion for Python workers."""

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlens.scratch import resolve_hadoop_path, create_scratch_folder

_shipped_contexts = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, so they need not install it."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        folder = create_scratch_folder(spark, "package", outlasts_blocks=True)
        location = f"{folder}/{__package__}-sources.zip"
        file_system, path = resolve_hadoop_path(spark, location)
        stream = file_system.create(path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(location)
        _shipped_contexts.add(spark.sparkContext)


def raise_malloc_threshold() -> None:
    """Stop glibc from releasing NumPy's temporary arrays to the OS after every step.

    glibc retains blocks up to the size of the largest one freed so far (its dynamic mmap
    threshold). Without this, page faults take up to half the runtime of an iterative fit.
    """
    np.empty(30 * 2**20, np.uint8)


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a 2D NumPy array."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), width)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
