"""Tests for the block matrix nearest-neighbour join against a brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm.neighbours import Quantised, nearest_neighbours
from tests.compare import to_sorted_tuples
from tests.llm.corpus import add_colliding_columns
from tests.market import create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    def filter_valid_vectors(rows):
        complete_rows = [
            (key, x) for key, x in rows if key is not None and x and None not in x
        ]
        return [(key, x) for key, x in complete_rows if any(x) and np.isfinite(x).all()]

    distances_by_query = {}
    for query_id, query in filter_valid_vectors(queries):
        for vec_id, vector in filter_valid_vectors(candidates):
            if vec_id != query_id and len(vector) == len(query):
                distances = distances_by_query.setdefault(query_id, {})
                distance = math.sqrt(np.square(np.subtract(query, vector)).cumsum()[-1])
                distances[vec_id] = min(distances.get(vec_id, math.inf), distance)
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for query_id, distances in sorted(distances_by_query.items())
        for rank, vec_id in enumerate(
            sorted(
                distances,
                key=lambda candidate_id: (distances[candidate_id], candidate_id),
            )[:k],
            start=1,
        )
    ]


@pytest.mark.parametrize("block_values", [600, 2**20])
def test_search_is_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, block_values
):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(1200, 6)) * rng.choice([1e-3, 1, 1e3], (1200, 1))
    clustered = 5 + 1e-5 * rng.normal(size=(80, 6))
    vectors = [
        *scattered,
        *clustered,
        *rng.integers(-1, 2, (150, 6)) * 1.0,
        *np.ones((60, 6)),
    ]
    edge_cases = [None, [], [0.0] * 6, [1.0, 2.0], [2.0, 1.0], [3.0]]
    edge_cases += [
        [1.0] * 5 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [*enumerate([vector.tolist() for vector in vectors] + edge_cases, start=-20)]
    rows += [rows[40], (20, [1.0] * 6), (None, [1.0] * 6), (2**63 - 1, [5.0] * 6)]
    queries = rows[::40] + rows[-14:]
    input_dfs = [
        add_colliding_columns(create_df(spark, SCHEMA, input_rows), "score", "width")
        for input_rows in (queries, rows)
    ]
    result_df = nearest_neighbours(*input_dfs, k=10, block_values=block_values)
    assert to_sorted_tuples(result_df) == brute_force(queries, rows, k=10)


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = create_df(spark, SCHEMA, [(1, [1.0])])
    empty_df = create_df(spark, SCHEMA, [])
    for input_dfs in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(*input_dfs).collect() == []


@settings(max_examples=50, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 64, 1500]),
    st.sampled_from([1e-30, 1, 1e30]),
)
def test_quantised_bounds_contain_exact_distances(seed, dim, scale):
    vectors = np.random.default_rng(seed).standard_t(2, (20, dim)) * scale
    quantised = Quantised.of(vectors)
    lower, upper = quantised.distance_bounds(quantised)
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        quantised.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert np.median(upper - lower) < 0.5 * np.median(exact)
