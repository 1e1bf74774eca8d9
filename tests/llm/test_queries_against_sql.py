"""Compare the corpus queries that have SQL equivalents against DuckDB on the sample tables."""

import duckdb
import pytest

from rentlens.llm import queries, statements
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["embedding_neighbours", "near_duplicates", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    data_dir = sample_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(
        getattr(queries, name)(spark, str(data_dir)), expected, tolerance=1e-12
    )
