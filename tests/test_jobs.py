"""Tests for store jobs: loading, refreshing, training, reporting, bundling, scoring, resuming."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from rentlens.plans.load import load_cities
from rentlens.plans.store import MarketStore
from rentlens.queries import raw
from rentlens.schemas import InputError
from rentlens.sources.tables import read_table
from tests.compare import to_pandas_df

SMALL_PARAM_GRID = {"max_depth": (2, 3), "n_trees": (10,), "learning_rate": (0.3,)}


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("store")


def part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def assert_index_counts(tables: dict, table_names):
    index = to_pandas_df(tables["index"]).set_index(["name", "city"]).row_count
    assert len(index) == len(table_names) * len(index.index.unique("city"))
    for name in table_names:
        counts = to_pandas_df(tables[name]).groupby("city").size()
        assert index[name][index[name] > 0].to_dict() == counts.to_dict()


def test_strict_load_writes_nothing_on_malformed_input(spark, odd_dir, tmp_path):
    records = raw.read_records(spark, odd_dir)
    # Inject a synthetic truncated record.
    malformed_df = records.withColumn(
        "record", expr("if(record_no = 1, '\"cut', record)")
    )
    with pytest.raises(InputError, match="unclosed quote"):
        load_cities(
            MarketStore(spark, str(tmp_path)),
            raw.read_pages(spark, odd_dir),
            malformed_df,
            strict=True,
        )
    assert not list(tmp_path.iterdir())
