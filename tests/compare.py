"""Helpers for comparing tables regardless of row order."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def to_arrow_table(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def to_pandas_df(table: DataFrame | pa.Table) -> pd.DataFrame:
    return to_arrow_table(table).to_pandas()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    tuples = [tuple(row.values()) for row in to_arrow_table(table).to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match: floats within ``tolerance``, other types exactly."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                _to_object_array(actual_col),
                _to_object_array(expected_col),
                err_msg=name,
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.cast(column, "float32")
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _to_object_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), object)
