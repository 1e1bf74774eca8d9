"""Looking at the physical plans behind a result."""

import re
from collections.abc import Callable
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


def final_plan(df: DataFrame) -> str:
    df.collect()
    return _executed_plan(df).split("== Initial Plan ==")[0]


def capture_plans(build: Callable[[], DataFrame]) -> list[str]:
    """The plans of the Parquet tables that ``build`` writes, followed by that of its result."""
    plans, write = [], DataFrameWriter.parquet

    def record(writer: DataFrameWriter, *arguments, **options) -> None:
        if _recorded_plans.get() is plans:
            plans.append(_executed_plan(writer._df))
        write(writer, *arguments, **options)

    _recorded_plans.set(plans)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record)
        result = build()
    return [*plans, final_plan(result)]


def max_codegen_method_size(df: DataFrame) -> int:
    """The bytes of the longest method in the code that is generated for the result."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    code = explain(df._jdf.queryExecution(), "codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def _executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
