"""Test data builders. All rows defined here, including the malformed text, are synthetic."""

import random
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rentlens.models.examples import Examples
from rentlens.queries import sql
from rentlens.schemas import MODEL_FEATURES
from rentlens.scratch import materialize
from rentlens.shipping import arrow_schema

RAW_TABLES = (
    "listings_raw",
    "calendar_raw",
    "csv_records",
    "link_pages",
    "scoring_requests",
    "ledger_lines",
    "location_fixes",
)

EDGE_CASE_CITIES = ["", " a/b=c%20:*? ", "007", "Söl", "söl", "so\u0308l", '北,"京"\n']
EDGE_CASE_LABELS = [
    "",
    " ",
    " x ",
    "X",
    "x",
    "N/A",
    "null",
    'a,"b"',
    "c\\",
    "d\r\ne\nf\r",
    "#g",
    "😀",
    "￮",
]
EDGE_CASE_PRICES = [
    "$1,250.50",
    "$$5",
    "85",
    " $85",
    "$ 85 ",
    "$-5.00",
    "$0",
    "1e2",
    "1e999",
    "nan",
]
EDGE_CASE_PRICES += ["Infinity", "$12d", "0x1p3", "$", "", "٣", None]
EDGE_CASE_PERCENTS = ["95%", "90 %", "100", "%", "1%0%", "nan%", None]
EDGE_CASE_FLAGS = ["t", "f", "t", "f", "T", " t", "", None]
EDGE_CASE_DATES = [
    "2023-06-30",
    "2024-06-30",
    "2024-02-29",
    "2023-02-29",
    "2023-7-4",
    "2023-07-04 ",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    0.0,
    1.0,
    2.0,
    4.5,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table)


@cache
def run_sql(folder: Path, name: str) -> pa.Table:
    """Run the named DuckDB statement against the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def write_edge_case_market(source_dir: Path, target_dir: Path) -> None:
    """Copy the raw tables, adding cities with edge-case names, edge-case values or no variance."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in RAW_TABLES
    }
    rng = random.Random(7)
    template = (
        tables["listings_raw"]
        .drop_columns(["bathrooms", "calendar_updated"])
        .drop_null()
    )
    listings, nights = [], []
    for city, size in zip(EDGE_CASE_CITIES, [30, 3, 2, 1, 4, 5, 24]):
        for i in range(size):
            listing_id = 2**62 + i if i % 3 else -i
            listings.append(
                {
                    **_edge_case_listing(template.schema, rng),
                    "city": city,
                    "id": listing_id,
                }
            )
            nights += [
                _edge_case_night(city, listing_id, rng) for _ in range(rng.randrange(6))
            ]
    for i in range(30):
        overrides = {"city": "uniform", "host_response_rate": "97.3%", "bedrooms": None}
        listings.append({**template.slice(0, 1).to_pylist()[0], **overrides, "id": i})
        night = {"date": "2023-08-01", "available": "t", "price": "$0.10"}
        nights += 3 * [{"city": "uniform", "listing_id": i, **night}]
        listings.append({"city": "blank", "id": i})
    nights.append({"city": "nights-only", "listing_id": 1})
    requests = [
        {
            "request_id": -i,
            "city": rng.choice([*EDGE_CASE_CITIES, "uniform", "blank", None]),
        }
        | {
            name: rng.choice(EDGE_CASE_NUMBERS[: 4 if i % 2 else 8])
            for name in MODEL_FEATURES
        }
        for i in range(1, 60)
    ]
    lines = [
        "  ",
        ",",
        "a,b,1e3,nan,-2",
        'a,"b,c",1,2,3',
        " a ,, 1 ,1e999",
        "a,b,1,2,3,",
    ]
    extra_rows = {
        "listings_raw": listings,
        "calendar_raw": nights + nights[:20],
        "scoring_requests": requests + requests[:9],
        "ledger_lines": [
            {"line_no": -1 - i, "line": line} for i, line in enumerate(lines)
        ],
        "location_fixes": [
            {"city": "", "bad_value": "X", "good_value": "x"},
            {"city": "", "bad_value": "x", "good_value": ""},
        ],
    }
    for name, table in tables.items():
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )


def generate_regression_data(
    city_sizes: dict[str, int], n_features: int = 4, seed: int = 0
) -> pd.DataFrame:
    """Generate examples with feature-dependent labels, ties, duplicates and an outlier per city."""
    rng = np.random.default_rng(seed)
    city_dfs = []
    for city, size in city_sizes.items():
        x = rng.normal(size=(size, n_features))
        x[:, 1], x[1:4] = np.round(x[:, 1]), x[0]
        y = 50 + 20 * x[:, 0] + 10 * x[:, 1] * x[:, 2] + rng.normal(size=size)
        y[-1] += 40
        columns = {
            "id": rng.permutation(size) * 10**14,
            "fold": np.arange(size, dtype="int32") % 6 - 1,
        }
        city_dfs.append(
            pd.DataFrame(
                {"city": city, "target": "revenue", **columns, "x": list(x), "y": y}
            )
        )
    return pd.concat(city_dfs, ignore_index=True)


def create_examples(spark: SparkSession, pdf: pd.DataFrame) -> Examples:
    examples_df = materialize(
        spark.createDataFrame(pa.Table.from_pandas(pdf)), "examples"
    )
    return Examples(examples_df, width=len(pdf.x.iloc[0]))


def _edge_case_listing(schema: pa.Schema, rng: random.Random) -> dict:
    by_type = {
        pa.string(): [*EDGE_CASE_LABELS, None],
        pa.float64(): EDGE_CASE_NUMBERS,
        pa.int64(): [0, 7, 30, None],
    }
    by_name = {
        "price": EDGE_CASE_PRICES,
        "host_response_rate": EDGE_CASE_PERCENTS,
        "host_acceptance_rate": EDGE_CASE_PERCENTS,
        "host_is_superhost": EDGE_CASE_FLAGS,
        "host_identity_verified": EDGE_CASE_FLAGS,
    }
    return {
        field.name: rng.choice(by_name.get(field.name, by_type[field.type]))
        for field in schema
    }


def _edge_case_night(city: str, listing_id: int, rng: random.Random) -> dict:
    choices = {
        "date": EDGE_CASE_DATES,
        "available": EDGE_CASE_FLAGS,
        "price": EDGE_CASE_PRICES,
        "adjusted_price": EDGE_CASE_PRICES,
    }
    values = {name: rng.choice(options) for name, options in choices.items()}
    return {"city": city, "listing_id": listing_id, **values}
