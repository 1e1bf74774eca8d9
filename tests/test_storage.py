"""Tests for lossless table round trips and for the data preserved by an overwrite."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr
from rentlens.schemas import to_ddl
from rentlens.scratch import (
    exists,
    iterate,
    materialize,
    create_scratch_folder,
    get_checkpoint_folder,
    working_tables,
)
from rentlens.session import run_concurrently
from rentlens.sources import city_table
from rentlens.sources.city_table import CityTable, CityTableSet, city_folder_name
from rentlens.sources.ledger import LEDGER, Ledger
from tests.compare import to_sorted_tuples
from tests.market import EDGE_CASE_CITIES, EDGE_CASE_LABELS, create_df

COLUMNS = {"city": "string", "id": "bigint", "value": "double", "label": "string"}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_city_table_round_trip_and_partition_overwrite(
    spark, tmp_path, file_format, monkeypatch
):
    labels = [
        *EDGE_CASE_LABELS,
        None,
        '"',
        '""',
        '\\"',
        "\n",
        "\r",
        "\t",
        "\0",
        "\ufeffa",
        "z" * 40_000,
    ]
    cities = [*EDGE_CASE_CITIES, "#1", "..", "__HIVE_DEFAULT_PARTITION__", "long" * 100]
    rows = [
        (city, 2**62 + i, 0.1 * i or None, text)
        for city in cities
        for i, text in enumerate(labels)
    ]
    table = CityTable(spark, str(tmp_path / "table"), COLUMNS, file_format)
    assert table.read().isEmpty()
    table.replace(create_df(spark, to_ddl(COLUMNS), rows))
    assert to_sorted_tuples(table.read()) == sorted(rows)

    table.replace(create_df(spark, to_ddl(COLUMNS), [("söl", 1, 1e-300, "new")]))
    unchanged_rows = [row for row in rows if row[0] != "söl"]
    assert to_sorted_tuples(table.read()) == sorted(
        [*unchanged_rows, ("söl", 1, 1e-300, "new")]
    )

    city_df = table.read(["söl", "unknown"])
    assert to_sorted_tuples(city_df) == [("söl", 1, 1e-300, "new")]
    assert [city_folder_name("söl") in file for file in city_df.inputFiles()] == [True]
    assert table.read(["unknown"]).isEmpty()
    assert table.read(cities).count() == len(unchanged_rows) + 1
    monkeypatch.setattr(city_table, "_MAX_OPENED_BY_NAME", 0)
    assert to_sorted_tuples(table.read(city_df)) == to_sorted_tuples(city_df)


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = CityTable(spark, str(tmp_path), COLUMNS)
    df = create_df(spark, to_ddl(COLUMNS), [("a", 1, 1.0, "old"), ("b", 2, 2.0, "old")])
    table.replace(df)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            df.withColumn("label", expr("if(id = 1, 'new', raise_error('stop'))"))
        )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)


def test_overwrite_with_empty_table_removes_stale_rows(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, "city string, n int", list(rows))

    tables = CityTableSet(spark, str(tmp_path), {"first": "n int", "second": "n int"})
    tables.replace(
        {"first": make_df(("a", 1), ("b", 2)), "second": make_df(("a", 3), ("b", None))}
    )
    tables.replace({"first": make_df(("a", 5)), "second": make_df()})
    stored = {name: to_sorted_tuples(table) for name, table in tables.read().items()}
    assert stored == {"first": [("a", 5), ("b", 2)], "second": [("b", None)]}


def test_table_set_is_copied_in_one_scan(spark, tmp_path, monkeypatch):
    def make_df(*rows):
        return create_df(spark, "city string, n int", list(rows))

    shared_schemas = {"first": "n int", "second": "n int"}
    written_dfs = []
    source = CityTableSet(spark, str(tmp_path / "source"), shared_schemas)
    source.replace(
        {"first": make_df(("a", 1)), "second": make_df(("a", 3), ("b", None))}
    )
    target = CityTableSet(
        spark, str(tmp_path / "target"), {"own": "n int", **shared_schemas}
    )
    write = target.storage.replace
    monkeypatch.setattr(
        target.storage, "replace", lambda df: written_dfs.append(df) or write(df)
    )
    target.replace({"own": make_df(("b", 7))}, source.storage.read())
    stored = {name: to_sorted_tuples(table) for name, table in target.read().items()}
    assert stored == {
        "own": [("b", 7)],
        "first": [("a", 1)],
        "second": [("a", 3), ("b", None)],
    }
    assert (
        written_dfs[0]._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        == 1
    )


def test_ledger_append_preserves_history_and_is_idempotent_per_run(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    first = ("a,b", "revenue", 1.5, 1e-9, None)
    second = ("c", "revenue", 2.0, 3.0, -0.5)
    for run, scores in [(1, [first]), (1, [first, second]), (2, [second])]:
        ledger.append(
            create_df(
                spark, f"{to_ddl(LEDGER)}, run bigint", [(*row, run) for row in scores]
            )
        )
    assert to_sorted_tuples(ledger.read().accepted) == [
        ("a%2Cb", *first[1:]),
        second,
        second,
    ]


def test_ledger_reads_a_single_headerless_file(spark, tmp_path):
    (tmp_path / "scores.csv").write_text("\na,revenue,1,2,nan\na,revenue,1,2,3,4")
    ledger = Ledger(spark, str(tmp_path / "scores.csv")).read()
    assert to_sorted_tuples(ledger.accepted) == [("a", "revenue", 1, 2, None)]
    assert [row.line for row in ledger.rejected.collect()] == ["a,revenue,1,2,3,4"]


def test_working_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dir = create_scratch_folder(spark, "earlier")
    with working_tables():
        file = materialize(spark.range(1), "block").inputFiles()[0]
        assert str(checkpoint_dir) in file and exists(spark, file)
    assert exists(spark, existing_dir) and not exists(spark, file)


def test_working_tables_from_concurrent_steps_and_iterations_are_cleaned_up(spark):
    with working_tables():
        results = run_concurrently(
            spark, {"step": lambda: materialize(spark.range(1), "step")}
        )
    assert not exists(spark, results["step"].inputFiles()[0])
    states = iterate(
        spark.range(1), lambda df, i: df.selectExpr(f"id + {i} id"), "loop"
    )
    first, _, third = (next(states) for _ in range(3))
    assert to_sorted_tuples(third) == [(3,)] and not exists(
        spark, first.inputFiles()[0]
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
