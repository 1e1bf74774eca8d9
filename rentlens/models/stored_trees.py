"""Tabular storage and batch inference for tree models."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    greatest,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from rentlens.models.examples import MODEL_KEY
from rentlens.operators.joins import cogroup_in_batches
from rentlens.schemas import Columns, to_ddl
from rentlens.shipping import as_matrix

# Each tree is stored as one row of per-node arrays. A listing is routed to node ``left`` if its
# ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise. A leaf points to itself.
TREE: Columns = {
    "tree": "int",
    "weight": "double",
    "feature": "array<int>",
    "threshold": "array<double>",
    "left": "array<int>",
    "value": "array<double>",
    "gain": "array<double>",
}

_LEAF_DEFAULTS = {"feature": 0, "threshold": np.inf, "gain": 0.0}
_PREDICTION_BATCH_ROWS = 20_000


def assemble_trees(nodes_df: DataFrame) -> DataFrame:
    """Aggregate one row per ``node`` into one row per tree.

    In the input, node i has children 2i and 2i + 1. A node without children becomes a leaf.
    """
    node_struct = struct("node", "feature", "threshold", "value", "gain")
    trees_df = nodes_df.groupBy(*MODEL_KEY, "tree", "weight").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )

    def find_left_children(node_ids: Column) -> Column:
        return transform(
            node_ids, lambda node_id: array_position(node_ids, 2 * node_id) - 1
        )

    # Bind the node IDs to a lambda variable so the array is not rebuilt for every node.
    trees_df = trees_df.withColumn(
        "children", transform(array("nodes.node"), find_left_children)[0]
    )

    def extract_split_field(name: str, leaf_default: float) -> Column:
        return zip_with(
            "children",
            "nodes",
            lambda child, node: when(child > 0, node[name]).otherwise(leaf_default),
        )

    left = transform("children", lambda child, i: greatest(child, i).cast("int"))
    columns = {
        name: extract_split_field(name, leaf_default)
        for name, leaf_default in _LEAF_DEFAULTS.items()
    }
    columns |= {"left": left, "value": col("nodes.value")}
    return trees_df.withColumns(columns).select(*MODEL_KEY, *TREE)


def weighted_sum(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum strictly in tree order, so a prediction does not depend on other rows in its batch."""
    return np.cumsum(values * weights[:, None], axis=0)[-1]


def weighted_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    mean = weighted_sum(values, weights) / weights.sum()
    return np.clip(mean, values.min(axis=0), values.max(axis=0))


def weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    order = np.argsort(values, axis=0)
    median_idx = (np.cumsum(weights[order], axis=0) >= weights.sum() / 2).argmax(axis=0)
    columns = np.arange(values.shape[1])
    return values[order[median_idx, columns], columns]


def predict_with_trees(
    df: DataFrame,
    trees_df: DataFrame,
    output_cols: Mapping[str, str],
    combine: Callable = weighted_sum,
) -> DataFrame:
    """Replace each row's feature vector ``x`` with predictions from its city's trees.

    ``output_cols`` maps each target to its output column name. Every city must have trained trees.
    """

    def predict_batch(batch: pa.Table, models: pa.Table) -> pa.Table:
        x = as_matrix(batch["x"], len(batch["x"][0]))
        batch = batch.drop_columns("x")
        for target, name in output_cols.items():
            model = models.filter(pc.field("target") == target).sort_by("tree")
            batch = batch.append_column(name, [_predict(model, x, combine)])
        return batch

    prediction_ddl = to_ddl(dict.fromkeys(output_cols.values(), "double"))
    schema = f"{df.drop('x').schema.toNullable().toDDL()}, {prediction_ddl}"
    return cogroup_in_batches(
        df,
        trees_df.drop("gain"),
        ["city"],
        _PREDICTION_BATCH_ROWS,
        predict_batch,
        schema,
    )


def _predict(
    model: pa.Table, x: np.ndarray, combine: Callable, chunk_size: int = 256
) -> np.ndarray:
    node_counts = pc.list_value_length(model["left"]).to_numpy()
    roots = np.cumsum(node_counts) - node_counts
    feature, threshold, left, value = (
        pc.list_flatten(model[name]).to_numpy()
        for name in ("feature", "threshold", "left", "value")
    )
    left = left + roots.repeat(node_counts)
    depth, frontier = 0, roots
    while len(frontier := left[frontier[left[frontier] != frontier]]):
        depth = depth + 1
        frontier = np.append(frontier, frontier + 1)
    predictions = []
    for chunk in np.split(x, range(chunk_size, len(x), chunk_size)):
        nodes = roots[:, None]
        row_offsets = np.arange(len(chunk)) * x.shape[1]
        for _ in range(max(depth, 1)):
            goes_right = chunk.take(feature.take(nodes) + row_offsets) > threshold.take(
                nodes
            )
            nodes = left.take(nodes) + goes_right
        predictions.append(combine(value[nodes], model["weight"].to_numpy()))
    return np.concatenate(predictions)
