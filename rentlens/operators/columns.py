"""Helpers for selecting, adding and reshaping columns."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import DataType, DoubleType, FloatType

from rentlens.functions.parsing import finite_or_null_sql


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns of the given type, such as NumericType or StringType."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression."""
    return [name for name in df.columns if re.search(pattern, name)]


def present_value_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column that converts NaN and infinite values to null."""
    is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return finite_or_null_sql(f"`{name}`") if is_float else f"`{name}`"


def filter_missing(
    df: DataFrame, required_cols: Sequence[str], keep_missing: bool = False
) -> DataFrame:
    """Drop rows missing any required value, or return only those rows if ``keep_missing``."""
    is_complete = " AND ".join(
        f"{present_value_sql(df, name)} IS NOT NULL" for name in required_cols
    )
    return df.filter(f"NOT ({is_complete})" if keep_missing else is_complete)


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array from any number of column names or SQL expressions in one ``expr`` call."""
    return F.expr(f"array({', '.join(expressions)})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from any number of strings in one ``expr`` call."""
    return array_of("'" + re.sub(r"(['\\])", r"\\\1", value) + "'" for value in values)


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Iterable[str]) -> DataFrame:
    """Unpivot ``value_cols`` into (column_name, value) rows, including nulls."""
    return df.unpivot(list(id_cols), list(value_cols), "column_name", "value")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so they are evaluated once per row.

    Catalyst pushes a filter on a plain derived column below aggregates and projections by
    inlining the expression, which repeats the parsing. It does not do this for generator output.
    """
    new_cols = struct(*[expr.alias(name) for name, expr in columns.items()])
    replaced_cols = [df[name] for name in columns if name in df.columns]
    return df.select("*", inline(array(new_cols))).drop(*replaced_cols)


def with_codegen_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``with_pushdown_barrier``, and start a new method in the generated code.

    HotSpot never JIT-compiles a method over 8,000 bytes. An operator gets its own method if it
    uses all its input columns, so these pass through the generator and cannot be pruned.
    """
    new_cols = [expr.alias(name) for name, expr in columns.items()]
    return df.select(inline(array(struct(*df.drop(*columns).columns, *new_cols))))
