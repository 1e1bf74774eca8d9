"""Read and write feature matrices as CSV, with a separate schema per city.

Spark's CSV writer has one schema for all files, so the lines are rendered here and all cities
are written in a single job. Feature names are URL-encoded in the header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substring_index,
    transform,
    url_decode,
    url_encode,
    xxhash64,
)

from rentlens.features.encoding import FeatureMatrix
from rentlens.operators.joins import lookup_join
from rentlens.scratch import materialize
from rentlens.session import task_count
from rentlens.sources.city_table import FOLDER, city_folder

_HEADER_PREFIX = "id,"


def write_matrices(
    matrix: FeatureMatrix, path: str, rows_per_file: int = 500_000
) -> None:
    """Overwrite the cities' partitions in <path>/matrices and record their names in <path>/cities.

    A large city is written by several tasks, and each of its files starts with the header.
    """
    file_counts = matrix.rows.groupBy("city").agg(
        ceil(count("*") / rows_per_file).alias("files")
    )
    cities = materialize(
        file_counts.withColumn(FOLDER, city_folder(col("city"))), "matrix-sizes"
    )
    num_tasks = max(
        task_count(cities.sparkSession), cities.agg(F.max("files")).first()[0] or 0
    )
    task_id = (
        pmod(F.hash("city") + col("file"), lit(num_tasks)).cast("int").alias("task")
    )

    names = array_join(transform("features", lambda name: url_encode(name)), ",")
    headers = (
        matrix.names.join(cities, "city")
        .withColumn("file", explode(sequence(lit(0), col("files") - 1)))
        .select(FOLDER, task_id, concat(lit(_HEADER_PREFIX), names).alias("line"))
    )
    cells = array_join(col("x").cast("array<string>"), ",", "")
    data_rows = (
        lookup_join(matrix.rows, cities, ["city"], spread_by=["id"])
        .withColumn("file", pmod(xxhash64("id"), "files"))
        .select(
            FOLDER,
            task_id,
            concat_ws(",", "id", regexp_replace(cells, r"\.0(?=,|$)", "")),
        )
    )
    (
        headers.union(data_rows)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(FOLDER, ~col("line").startswith(_HEADER_PREFIX))
        .drop("task")
        .write.options(partitionOverwriteMode="dynamic", sep="\t")
        .partitionBy(FOLDER)
        .csv(f"{path}/matrices", mode="overwrite")
    )
    cities.select(FOLDER, "city").write.mode("append").parquet(f"{path}/cities")


def read_matrix_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored matrices in long format: (city, id, feature, value)."""
    files = spark.read.schema("line string").text(
        f"{path}/matrices", recursiveFileLookup=True
    )
    lines = files.withColumn(
        FOLDER, regexp_extract("_metadata.file_path", f"{FOLDER}=([^/]+)", 1)
    )
    is_header = col("line").startswith(_HEADER_PREFIX)
    fields = split("line", ",")
    cities = spark.read.schema(f"{FOLDER} string, city string").parquet(
        f"{path}/cities"
    )
    headers = (
        lines.filter(is_header)
        .join(cities, FOLDER)
        .distinct()
        .select(
            FOLDER,
            "city",
            transform(fields, lambda name: url_decode(name)).alias("names"),
        )
    )
    rows = lookup_join(
        lines.filter(~is_header), materialize(headers, "headers"), [FOLDER], ["line"]
    )
    return (
        rows.withColumn("id", substring_index("line", ",", 1).cast("bigint"))
        .select("city", "id", "names", posexplode(fields).alias("pos", "cell"))
        .filter(col("pos") > 0)
        .select(
            "city",
            "id",
            col("names")[col("pos")].alias("feature"),
            nullif("cell", lit("")).cast("double").alias("value"),
        )
    )
