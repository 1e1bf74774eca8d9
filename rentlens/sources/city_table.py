"""Tables partitioned by city, so that each city can be read and overwritten independently."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType

from rentlens.operators.joins import lookup_join
from rentlens.schemas import Columns, to_ddl
from rentlens.scratch import exists, materialize

# A city filter: a sequence of names, a DataFrame with a city column, or None for all cities.
Cities = Sequence[str] | DataFrame | None

FOLDER = "city_folder"

_UNSAFE_IN_FOLDER = "[^A-Za-z0-9-]"
_READABLE_LENGTH, _DIGEST_LENGTH = 48, 20

# Up to this many cities are read directly by partition path, to avoid listing the whole table.
_MAX_OPENED_BY_NAME = 200

# Narrow columns that distinguish rows within a city, used to mitigate join skew.
_SPREADING_COLUMNS = ("city", "id", "listing_id", "record_no", "tree")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# Null is written as an empty field and an empty string as "". The reader parses both as null
# unless nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
}


def city_folder(city: Column) -> Column:
    """Build a partition folder name that is unique per city and safe on any file system."""
    slug = substring(regexp_replace(city, _UNSAFE_IN_FOLDER, "_"), 1, _READABLE_LENGTH)
    return concat(slug, lit("-"), substring(md5(city), 1, _DIGEST_LENGTH))


def city_folder_name(city: str) -> str:
    """Return the same folder name as ``city_folder`` for a Python string."""
    slug = re.sub(_UNSAFE_IN_FOLDER, "_", city)[:_READABLE_LENGTH]
    return f"{slug}-{hashlib.md5(city.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def cities_to_df(spark: SparkSession, cities: Sequence[str] | DataFrame) -> DataFrame:
    """Return a DataFrame with one row per distinct city."""
    if not isinstance(cities, DataFrame):
        names = lit(list(cities)).cast("array<string>")
        cities = spark.range(1).select(explode(names).alias("city"))
    return cities.select("city").distinct()


def filter_cities(df: DataFrame, cities: Cities) -> DataFrame:
    """Filter ``df`` to the given cities."""
    if cities is None:
        return df
    if isinstance(cities, DataFrame):
        spread_by = [name for name in _SPREADING_COLUMNS if name in df.columns]
        filtered_df = lookup_join(
            df, cities.select("city"), ["city"], spread_by, "left_semi"
        )
        return filtered_df.select(df.columns)
    return df.filter(col("city").isin(list(cities)))


class CityTable:
    """A Parquet or CSV table with an explicit schema, partitioned by city."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.file_format = file_format

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions of the cities in ``rows`` and leave all others untouched.

        Rebalancing gives a small city one file and splits a large city across many tasks.
        """
        (
            rows.selectExpr(*[f"`{name}`" for name in self.columns])
            .withColumn(FOLDER, city_folder(col("city")))
            .hint("rebalance", FOLDER)
            .write.format(self.file_format)
            .options(
                partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[self.file_format]
            )
            .save(self.path, mode="overwrite", partitionBy=FOLDER)
        )

    def read(self, cities: Cities = None) -> DataFrame:
        """Read the rows of the given cities. Unknown cities return no rows."""
        if isinstance(cities, DataFrame):
            names = [
                row.city for row in cities.select("city").take(_MAX_OPENED_BY_NAME + 1)
            ]
            if len(names) > _MAX_OPENED_BY_NAME:
                return self._read_many(cities)
            cities = names
        if cities is None:
            folders = [self.path]
        else:
            folders = sorted(
                {f"{self.path}/{FOLDER}={city_folder_name(city)}" for city in cities}
            )
        return self._load(folders, self.columns, recursiveFileLookup="true")

    def _read_many(self, cities: DataFrame) -> DataFrame:
        """Read with a semi join on the partition column, so that Spark can prune other cities."""
        folders = materialize(
            cities.select(city_folder(col("city")).alias(FOLDER)), "folders"
        )
        # Dynamic partition pruning applies only if the joined side has a filter.
        folders = folders.filter(col(FOLDER) > "")
        rows = self._load([self.path], {**self.columns, FOLDER: "string"})
        spread_by = ["_metadata.file_name", "_metadata.file_block_start"]
        return lookup_join(rows, folders, [FOLDER], spread_by, "left_semi").drop(FOLDER)

    def _load(
        self, folders: Sequence[str], columns: Columns, **options: str
    ) -> DataFrame:
        return (
            self.spark.read.format(self.file_format)
            .schema(to_ddl(columns))
            .options(**options, **_READ_OPTIONS[self.file_format])
            .load([folder for folder in folders if exists(self.spark, folder)])
        )


class CityTableSet:
    """Several tables that share each city's partition, with one struct column per table.

    A city's tables are overwritten together, so no stale rows remain from an earlier run, even
    if a table is now empty. This also needs one file per city instead of one per city and
    table. Parquet's column pruning keeps reading a single table cheap.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, str]):
        """``tables`` maps each table name to its DDL schema, excluding the city column."""
        self.types = {name: f"struct<{schema}>" for name, schema in tables.items()}
        self.storage = CityTable(
            spark, path, {"city": "string", "name": "string", **self.types}
        )

    def replace(
        self, tables: Mapping[str, DataFrame], copied: DataFrame | None = None
    ) -> None:
        """Overwrite all tables for every city that appears in the input.

        ``copied`` holds rows from another set's ``storage``, whose tables are added in one scan.
        """
        rows = reduce(
            DataFrame.union, [self._pack(name, table) for name, table in tables.items()]
        )
        if copied is not None:
            rows = rows.unionByName(copied, allowMissingColumns=True)
        self.storage.replace(rows)

    def read(self, cities: Cities = None) -> dict[str, DataFrame]:
        """Read all tables for the given cities, keyed by table name."""
        return self.unpack(self.storage.read(cities))

    def unpack(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Split ``storage`` rows into one DataFrame per table, keyed by table name."""
        return {
            name: rows.filter(col("name") == name).select("city", f"{name}.*")
            for name in self.types
        }

    def _pack(self, name: str, table: DataFrame) -> DataFrame:
        fields = ", ".join(
            f"`{column}`" for column in StructType.fromDDL(self.types[name]).names
        )
        structs = [
            f"CAST({f'struct({fields})' if column == name else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in self.types.items()
        ]
        return table.selectExpr("city", f"'{name}' AS name", *structs)
