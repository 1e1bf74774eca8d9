"""Distributed union-find implemented with DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from rentlens.llm.work import materialize, stored_steps, aggregate_for_skew_join

# Edges are far fewer and smaller than the texts that the session's partitions are sized for.
_EDGES_PER_TASK = 100_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the smallest id reachable via edges (``a``, ``b``).

    The root (smallest id) of each component is omitted. Duplicate edges, self-loops and edges with
    a null endpoint do not affect the result.

    Each iteration hooks every node to its smallest neighbour, shortcuts it to its grandparent, and
    rewires its other edges to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths
    halve on each iteration, and a node's neighbours are only aggregated, never collected.
    """

    def run_until_converged() -> DataFrame:
        edges = materialize(
            _orient_edges(pairs.select("a", "b", lit(True).alias("moved"))), "edges"
        )
        n_partitions = edges.count() // _EDGES_PER_TASK + 1
        while not edges.filter("moved").isEmpty():
            edges = materialize(_hook_and_shortcut(edges, n_partitions), "edges")
        return edges.select("high", "low").toDF("id", "component")

    return stored_steps(pairs.sparkSession, run_until_converged, "components")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``id`` for roots and isolated nodes."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _hook_and_shortcut(edges: DataFrame, n_partitions: int) -> DataFrame:
    parents = aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("parent")
    ).coalesce(n_partitions)
    with_parents = edges.join(parents, "high").join(
        parents.toDF("low", "beyond"), "low", "left"
    )
    is_parent_edge = col("low") == col("parent")
    rewired = with_parents.select(
        when(is_parent_edge, col("high")).otherwise(col("parent")).alias("a"),
        coalesce("beyond", "low").alias("b"),
        (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
    )
    deduplicated = (
        _orient_edges(rewired)
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
    return deduplicated.coalesce(n_partitions)


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "moved"
    )
