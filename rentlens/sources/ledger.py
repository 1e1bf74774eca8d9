"""The ledger of training metrics: headerless, unquoted CSV lines of city,target,MAE,RMSE,R2."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    replace,
    size,
    split,
    trim,
    when,
)

from rentlens.functions.parsing import parse_number
from rentlens.schemas import Columns
from rentlens.scratch import exists
from rentlens.sources.parsed import Parsed

LEDGER: Columns = {
    "city": "string",
    "target": "string",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
}

# Fields are unquoted, so delimiters in a city name are percent-encoded.
_ESCAPES = {",": "%2C", "\n": "%0A", "\r": "%0D"}


def parse_ledger(lines: DataFrame) -> Parsed:
    """Parse ``line`` into typed columns. Skip blank lines and reject lines with extra fields."""
    fields = col("fields")
    split_df = lines.filter(trim("line") != "").withColumn("fields", split("line", ","))

    def parse_field(position: int, dtype: str) -> Column:
        text = get(fields, position)
        return parse_number(text) if dtype == "double" else nullif(text, lit(""))

    values = {
        name: parse_field(i, dtype) for i, (name, dtype) in enumerate(LEDGER.items())
    }
    rejection_reason = when(size(fields) > len(LEDGER), "too many fields")
    rows = split_df.withColumns({**values, "problem": rejection_reason})
    return Parsed(rows, tuple(LEDGER), (*lines.columns, "problem"))


def escape_city_name(city: Column) -> Column:
    """Percent-encode commas and line breaks in a city name for the ledger."""
    for character, escape in _ESCAPES.items():
        city = replace(city, lit(character), lit(escape))
    return city


class Ledger:
    """An append-only metrics log, stored as a single file or a folder partitioned by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> Parsed:
        return parse_ledger(self._lines())

    def append(self, scores: DataFrame) -> None:
        """Append one line per row, skipping (run, city, target) keys that are already logged."""
        escaped_scores = scores.withColumn("city", escape_city_name(col("city")))
        new_scores = escaped_scores.join(
            self.read().rows, ["run", "city", "target"], "left_anti"
        )
        fields = [coalesce(col(name).cast("string"), lit("nan")) for name in LEDGER]
        lines = new_scores.select(concat_ws(",", *fields), "run")
        lines.write.partitionBy("run").mode("append").text(self.path)

    def _lines(self) -> DataFrame:
        paths = [self.path] if exists(self.spark, self.path) else []
        lines = self.spark.read.schema("line string").format("text").load(paths)
        run = col("run") if "run" in lines.columns else lit(None)
        return lines.withColumn("run", run.cast("bigint"))
