"""Test data and reference helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.market import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\0",
    "É é É 😀 北京\x1f\x85",
    "y" * 70_000,
]

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = [
    "id",
    "doc",
    "version",
    "row",
    "size",
    "count",
    "rate",
    "removed",
    "spans",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", list(rows))


def add_colliding_columns(df: DataFrame, *output_names: str) -> DataFrame:
    """Add columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *output_names]}
    )


def check_and_drop_colliding_columns(df: DataFrame) -> DataFrame:
    """Assert that the columns from ``add_colliding_columns`` were preserved, then drop them."""
    distinct_rows = (
        df.select(*[f"`{name}`" for name in INTERNAL_COLUMN_NAMES]).distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"extra"}]
    return df.drop(*INTERNAL_COLUMN_NAMES)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    letters = "abcdefghijklmnoé"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = prose(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_all_pairs(nodes: Iterable[Hashable], is_match: Callable) -> dict:
    nodes = list(nodes)
    return smallest_reachable(
        nodes, (pair for pair in combinations(nodes, 2) if is_match(*pair))
    )
