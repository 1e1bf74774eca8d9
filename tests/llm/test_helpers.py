"""Tests for shared operator helpers: tokenization, tiling and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rentlens.llm.components import connected_components
from rentlens.llm.tiles import TILE_COLUMNS, assign_tiles
from rentlens.llm.words import TokenizedTexts
from tests.compare import to_sorted_tuples
from tests.llm.corpus import smallest_reachable, words_of
from tests.market import create_df


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("ab \t\n\r\x0b\0é😀 ", max_size=60), min_size=1))
def test_tokenization_matches_regex_and_hashes_by_content(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert tokenized.strings().to_pylist() == expected
    assert (
        len({*zip(expected, tokenized.hashes)})
        == len({*expected})
        == len({*tokenized.hashes})
    )
    bigrams = [*zip(expected, expected[1:])]
    bigram_hashes = tokenized.phrase_hashes(np.arange(len(expected) - 1), 2)
    assert (
        len({*zip(bigrams, bigram_hashes)}) == len({*bigrams}) == len({*bigram_hashes})
    )


def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(spark):
    df = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id")
    left_df, right_df = assign_tiles(
        df.filter("id % 2 = 0"), df, "key", "id", lit(1 / 20)
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed("id", "other"), ["key", *TILE_COLUMNS]
    ).select("id", "other")
    expected_df = (
        df.filter("id % 2 = 0").join(df.toDF("key", "other"), "key").drop("key")
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(expected_df)
    assert (
        right_df.groupBy("key", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
        < 40
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 800)],
        (2**63 - 1, 2**62),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    degenerate_edges = [(1000, 1000), (None, 1), (1001, None), *edges[:5]]
    result_df = connected_components(
        create_df(spark, "a long, b long", edges + degenerate_edges)
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert to_sorted_tuples(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert connected_components(create_df(spark, "a long, b long", [])).isEmpty()
