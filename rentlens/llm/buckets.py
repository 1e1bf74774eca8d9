"""Cluster near-duplicates from hash buckets without comparing all pairs in each bucket.

Each bucket member is first compared with one representative, the pivot. This links a group of
duplicates with one comparison per member. Only members still in different components are then
compared, so the clusters match an all-pairs comparison of each bucket for any choice of pivots.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
)

from rentlens.llm.components import connected_components, with_component
from rentlens.llm.tiles import assign_tiles
from rentlens.llm.work import materialize, aggregate_for_skew_join, uniform

BLOCK_ROWS = 1024

_SAMPLE_EVERY = 256
_MIN_SAMPLED = 4
_MAX_HOT_BUCKETS = 50_000


def find_shared_buckets(postings: DataFrame) -> DataFrame:
    """Filter postings (``bucket``, ``id``, ``copies``) to buckets with multiple members, adding
    each bucket's ``size`` and ``pivot`` (the member with the most copies).

    A bounded number of hot buckets is detected by sampling. Their pivots and estimated sizes come
    from the sample and are broadcast, so their members need no shuffle. Only the remaining buckets
    are shuffled.
    """
    size = count("*")
    pivot = max_by("id", "copies")
    sample_rate = least(col("copies") / _SAMPLE_EVERY, lit(1.0))
    hot_buckets = (
        postings.filter(uniform("id") < sample_rate)
        .groupBy("bucket")
        .agg(
            size.alias("sampled"),
            ceil(F.sum(1 / sample_rate)).alias("size"),
            pivot.alias("pivot"),
        )
        .filter((col("sampled") >= _MIN_SAMPLED) & (col("size") >= BLOCK_ROWS))
        .orderBy(desc("size"))
        .limit(_MAX_HOT_BUCKETS)
    )
    hot_buckets = broadcast(materialize(hot_buckets.drop("sampled"), "hot"))
    window = Window.partitionBy("bucket")
    cold_postings = postings.join(hot_buckets, "bucket", "left_anti").withColumns(
        {"size": size.over(window), "pivot": pivot.over(window)}
    )
    members = cold_postings.filter("size > 1").unionByName(
        postings.join(hot_buckets, "bucket")
    )
    return materialize(members.drop("copies"), "members")


def with_central_pivots(members: DataFrame) -> DataFrame:
    """Set each bucket's ``pivot`` to the member with the largest total bucket size.

    In a cluster of edited copies this selects the original, even if it occurs only once.
    """
    centrality = F.sum("size").over(Window.partitionBy("id")) + uniform("id")
    members = materialize(
        members.drop("pivot").withColumn("centrality", centrality), "members"
    )
    pivots = aggregate_for_skew_join(
        members, ["bucket"], max_by("id", "centrality").alias("pivot")
    )
    return materialize(members.drop("centrality").join(pivots, "bucket"), "members")


def cluster_bucket_members(
    members: DataFrame,
    compute_sketches: Callable[[DataFrame], DataFrame],
    generate_pairs: Callable[[DataFrame, DataFrame], DataFrame],
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``connected_components`` of all verified pairs within each shared bucket.

    ``members`` comes from ``find_shared_buckets``. ``verify_pairs`` filters candidate pairs
    (``a``, ``b``) to true matches. ``generate_pairs`` builds candidates from two tiled inputs: the
    members outside their bucket's largest component, and all members. Both inputs include
    ``component`` and the columns that ``compute_sketches`` adds to a DataFrame of distinct ids.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return verify_pairs(ordered.distinct()).select("a", "b")

    non_pivots = members.filter(col("id") != col("pivot"))
    components = connected_components(
        build_edges(non_pivots.select("id", "pivot").toDF("a", "b"))
    )

    unmerged = _filter_unmerged_buckets(
        non_pivots.filter("size > 2").select("bucket", "id"), components
    )
    if unmerged.isEmpty():
        return components
    sketches = materialize(
        compute_sketches(unmerged.select("id").distinct()), "sketches"
    )
    unmerged = materialize(unmerged.join(sketches, "id"), "apart")
    outside_largest = unmerged.filter(col("component") != col("largest"))
    join_sides = assign_tiles(
        outside_largest, unmerged, "bucket", "id", lit(1 / BLOCK_ROWS)
    )
    new_edges = materialize(build_edges(generate_pairs(*join_sides)), "links")
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _filter_unmerged_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, adding the ``largest`` component."""
    labelled = with_component(members, components)
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest = max_by("component", col("count") + uniform("component")).alias("largest")
    buckets = aggregate_for_skew_join(
        component_sizes, ["bucket"], largest, count("*").alias("parts")
    )
    return materialize(
        labelled.join(buckets.filter("parts > 1").drop("parts"), "bucket"), "apart"
    )
