"""A single regression tree per city, tuned over all listings.

A tree of unlimited depth is as large as its city's data, so it is never built in full. Nodes
over the per-task row limit are split by Spark aggregations. Each smaller node's rows are shuffled
to one task, which grows that subtree (Panda et al., 2009). Both phases evaluate every split.

Each row stores only the ``means`` and ``sizes`` of the nodes on its decision path. These determine
its prediction for any maximum depth or minimum split size, so one tree per fold and minimum leaf
size covers all candidates.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from rentlens.functions.parsing import ZERO_TOLERANCE
from rentlens.models.blocks import get_max_task_rows
from rentlens.models.ensembles import Grid
from rentlens.models.evaluation import (
    select_best_candidates,
    residuals,
    score_candidates,
    with_errors,
)
from rentlens.models.examples import MODEL_KEY, TEST_FOLD, Examples
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import top_k
from rentlens.operators.running import (
    with_running_aggregates,
    sort_into_range_partitions,
)
from rentlens.scratch import materialize, materialize_steps
from rentlens.session import task_count
from rentlens.shipping import as_matrix, raise_malloc_threshold, ship_package

# Hyperparameter search grid. A max_depth of None is limited only by MAX_TREE_DEPTH.
TREE_GRID: Grid = {
    "max_depth": (3, 5, 7, None),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 3, 10),
}
MAX_TREE_DEPTH = 30

_MAX_SUBTREE_ROWS = 100_000
_NODE_KEY = (*MODEL_KEY, "held_out", "min_leaf", "node")


def score_decision_trees(examples: Examples, grid: Grid = TREE_GRID) -> DataFrame:
    """Return the cross-validated R-squared (``cv_r2``) of each candidate in the grid."""
    fits = _parameter_grid_array(
        held_out=examples.train_folds, min_leaf=grid["min_leaf"]
    )
    pruning_params = _parameter_grid_array(
        max_depth=grid["max_depth"], min_split=grid["min_split"]
    )
    predictions_df = (
        _grow(examples.train.withColumn("fits", fits))
        .select("*", inline(pruning_params))
        .withColumn("predicted", _pruned_prediction())
    )
    scores_df = score_candidates(with_errors(predictions_df), examples, list(grid))
    return scores_df.select(*MODEL_KEY, *grid, "cv_r2")


def decision_tree_predictions(
    examples: Examples, candidates_df: DataFrame
) -> DataFrame:
    """Refit each city's best candidate and predict the leaf mean for each training example."""
    best_df = materialize(
        select_best_candidates(candidates_df, list(TREE_GRID)), "chosen"
    )
    fits = array(struct(lit(TEST_FOLD).alias("held_out"), "min_leaf"))
    train_df = lookup_join(
        examples.train, best_df, MODEL_KEY, spread_by=["id"]
    ).withColumn("fits", fits)
    predictions_df = _grow(train_df.drop("min_leaf")).withColumn(
        "predicted", _pruned_prediction()
    )
    return residuals(predictions_df, *TREE_GRID, "cv_r2").drop("residual")


def _parameter_grid_array(**grid) -> Column:
    fields = [
        [lit(value).cast("int").alias(name) for value in grid[name]] for name in grid
    ]
    return array(*[struct(*combination) for combination in product(*fields)])


def _pruned_prediction() -> Column:
    num_splittable = F.size(F.filter("sizes", lambda size: size >= col("min_split")))
    return col("means")[least("max_depth", num_splittable, F.size("means") - 1)]


def _grow(train_df: DataFrame) -> DataFrame:
    """Grow one tree per model key and (held_out, min_leaf) entry in the ``fits`` column.

    Returns the decision paths of each tree's held-out rows, or of all rows if none are held out.
    """
    spark = train_df.sparkSession
    max_rows = get_max_task_rows(train_df.sparkSession, _MAX_SUBTREE_ROWS)
    ship_package(spark)
    root_cols = {
        "x": col("x").cast("array<float>"),
        "node": lit(1).cast("bigint"),
        "means": array().cast("array<double>"),
        "sizes": array().cast("array<bigint>"),
    }
    df, leaf_dfs = train_df.withColumns(root_cols), []
    large_keys_df = materialize(
        train_df.groupBy(*MODEL_KEY).count().filter(col("count") > max_rows), "large"
    )
    if not large_keys_df.isEmpty():
        large_key_rows_df = lookup_join(
            df, large_keys_df, MODEL_KEY, ["id"], "left_semi"
        )
        exploded_df = large_key_rows_df.select("*", inline("fits")).drop("fits")
        subtree_df, leaf_dfs = _split_large_nodes(exploded_df, max_rows)
        subtree_df = subtree_df.withColumn(
            "fits", array(struct("held_out", "min_leaf"))
        )
        df = lookup_join(df, large_keys_df, MODEL_KEY, ["id"], "left_anti")
        df = df.union(subtree_df.select(df.columns))
    added_ddl = "held_out int, min_leaf int, lower_means array<double>, lower_sizes array<bigint>"
    subtree_key = [*MODEL_KEY, "fits", "node"]
    paths_df = (
        df.repartition(task_count(spark), *subtree_key)
        .groupBy(*subtree_key)
        .applyInArrow(
            _grow_subtrees, f"{df.drop('x', 'fits').schema.toDDL()}, {added_ddl}"
        )
        .withColumns(
            {name: concat(name, f"lower_{name}") for name in ("means", "sizes")}
        )
        .drop("lower_means", "lower_sizes")
    )
    for leaf_df in leaf_dfs:
        paths_df = paths_df.union(
            leaf_df.filter(f"held_out IN (fold, {TEST_FOLD})").select(paths_df.columns)
        )
    return paths_df


def _split_large_nodes(
    df: DataFrame, max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split level by level. Return the rows of nodes that fit in a task and of oversized leaves."""
    subtree_df = df.limit(0)
    leaf_dfs = []
    columns = df.columns
    label = when(col("fold") != col("held_out"), col("y"))
    may_split = (F.min(label) < F.max(label)) & (
        F.max(F.size("means")) < MAX_TREE_DEPTH
    )
    child_id = 2 * col("node") + (col("x")[col("feature")] > col("threshold")).cast(
        "int"
    )
    while True:
        df = materialize(df, "tree-rows")
        node_stats_df = df.groupBy(*_NODE_KEY).agg(
            count("*").alias("rows"),
            count(label).alias("size"),
            avg(label).alias("mean"),
            may_split.alias("may_split"),
        )
        large_nodes_df = materialize(
            node_stats_df.filter(col("rows") > max_rows), "large-nodes"
        )
        subtree_df = subtree_df.union(
            lookup_join(df, large_nodes_df, _NODE_KEY, ["id"], "left_anti").select(
                columns
            )
        )
        if large_nodes_df.isEmpty():
            return subtree_df, leaf_dfs
        large_node_rows_df = lookup_join(
            df, large_nodes_df, _NODE_KEY, ["id"]
        ).withColumns(
            {
                f"{name}s": array_append(f"{name}s", col(name))
                for name in ("mean", "size")
            }
        )
        splits_df = _find_best_splits(
            large_node_rows_df.filter(label.isNotNull() & col("may_split"))
        )
        joined_df = lookup_join(
            large_node_rows_df, splits_df, _NODE_KEY, ["id"], "left"
        )
        leaf_dfs.append(joined_df.filter("feature IS NULL"))
        df = (
            joined_df.filter("feature IS NOT NULL")
            .withColumn("node", child_id)
            .select(columns)
        )


def _find_best_splits(train_df: DataFrame) -> DataFrame:
    """Find the ``feature`` and ``threshold`` that most reduce each node's squared error."""
    feature_key = [*_NODE_KEY, "feature"]
    value = col("value")
    left_residual_sum = col("excess")
    n_left = col("n_left")
    n_right = col("size") - col("n_left")
    value_stats_df = (
        train_df.select(
            *_NODE_KEY, "size", "mean", "y", posexplode("x").alias("feature", "value")
        )
        .groupBy(*feature_key, "size", value.cast("double").alias("value"))
        .agg(count("*").alias("n"), F.sum(col("y") - col("mean")).alias("own"))
    )

    def select_splits() -> DataFrame:
        sorted_df = sort_into_range_partitions(value_stats_df, feature_key, ["value"])
        sums = {"n_left": col("n"), "excess": col("own")}
        splits_df = with_running_aggregates(
            sorted_df, feature_key, ["value"], sums, {"previous": value}
        )
        splits_df = splits_df.filter(
            _is_valid_split(left_residual_sum, n_left, n_right, col("min_leaf"))
        )
        gain = _split_gain(left_residual_sum, n_left, n_right).cast("float")
        best_df = top_k(splits_df, _NODE_KEY, [gain.desc(), "feature", "value"], 1)
        return best_df.select(
            *feature_key, ((col("previous") + value) / 2).alias("threshold")
        )

    return materialize_steps(train_df.sparkSession, select_splits, "splits")


def _split_gain(left_residual_sum, n_left, n_right):
    """Compute a split's gain from the sum of (label - node mean) over its left child.

    Gains are compared in single precision so that equal gains tie regardless of summation order.
    """
    return left_residual_sum * left_residual_sum / n_left / n_right


def _is_valid_split(left_residual_sum, n_left, n_right, min_leaf):
    exceeds_tolerance = (
        left_residual_sum * left_residual_sum > (n_left * ZERO_TOLERANCE) ** 2
    )
    return exceeds_tolerance & (n_left >= min_leaf) & (n_right >= min_leaf)


def _grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow one node's subtree for each fit and yield the rows to score with their subtree paths."""
    raise_malloc_threshold()
    table = pa.Table.from_batches(batches).sort_by("id")
    x = as_matrix(table["x"], len(table["x"][0])).astype(float)
    y = table["y"].to_numpy()
    for fit in table["fits"][0].as_py():
        train_mask = table["fold"].to_numpy() != fit["held_out"]
        depth = len(table["means"][0])
        paths = _compute_exact_paths(
            x, y, np.flatnonzero(train_mask), MAX_TREE_DEPTH - depth, fit["min_leaf"]
        )
        is_new_node = np.diff(paths, prepend=-1) > 0
        output_mask = ~train_mask | (fit["held_out"] == TEST_FOLD)
        path_lengths = is_new_node.sum(axis=1)
        sums = np.bincount(paths[is_new_node], (y * train_mask).repeat(path_lengths))
        sizes = np.bincount(paths[is_new_node], train_mask.repeat(path_lengths))
        path_nodes = paths[output_mask][is_new_node[output_mask]]
        offsets = np.append(0, np.cumsum(path_lengths[output_mask]))
        output = table.drop_columns(["x", "fits"]).filter(output_mask)
        for name, param_value in fit.items():
            output = output.append_column(
                name, [np.full(len(output), param_value, np.int32)]
            )
        for name, node_values in (
            ("means", sums / np.maximum(sizes, 1)),
            ("sizes", sizes.astype(int)),
        ):
            path_values = pa.ListArray.from_arrays(offsets, node_values[path_nodes])
            output = output.append_column(f"lower_{name}", path_values)
        yield from output.to_batches()


def _compute_exact_paths(
    x, y, train_indices, max_depth: int, min_leaf: int
) -> np.ndarray:
    """Return each row's node id at every depth. Ids follow creation order, with 0 for the root.

    For each feature, ``order`` holds the active nodes' training rows, sorted by node and value.
    """
    levels = [np.zeros(len(x), np.int64)]
    node_count = 1
    order = train_indices[np.argsort(x[train_indices].T, kind="stable")]
    while order.size and len(levels) <= max_depth:
        nodes = levels[-1].copy()
        values = np.take_along_axis(x.T, order, axis=1)
        parents, features, thresholds = _find_exact_splits(
            nodes[order[0]], values, y[order], min_leaf
        )
        rows = np.flatnonzero(np.isin(nodes, parents))
        split_indices = np.searchsorted(parents, nodes[rows])
        nodes[rows] = (
            node_count
            + 2 * split_indices
            + (x[rows, features[split_indices]] > thresholds[split_indices])
        )
        order = order[nodes[order] >= node_count].reshape(len(order), -1)
        order = np.take_along_axis(
            order, np.argsort(nodes[order], kind="stable"), axis=1
        )
        levels.append(nodes)
        node_count += 2 * len(parents)
    return np.column_stack(levels)


def _find_exact_splits(
    nodes: np.ndarray, values: np.ndarray, y: np.ndarray, min_leaf: int
):
    """Return the nodes that have a positive-gain split, with their best features and thresholds."""
    node_ids, starts, sizes = np.unique(nodes, return_index=True, return_counts=True)
    n_left = np.arange(1, len(nodes) + 1) - starts.repeat(sizes)
    n_right = sizes.repeat(sizes) - n_left
    y_centred = y - (np.add.reduceat(y[0], starts) / sizes).repeat(sizes)
    prefix_sums = np.cumulative_sum(y_centred, axis=1, include_initial=True)
    left_residual_sum = prefix_sums[:, 1:] - prefix_sums[:, starts].repeat(
        sizes, axis=1
    )
    is_valid = _is_valid_split(left_residual_sum, n_left, n_right, min_leaf)
    is_valid &= values < np.roll(values, -1, axis=1)
    gains = (
        is_valid * _split_gain(left_residual_sum, n_left, np.maximum(n_right, 1))
    ).astype(np.float32)

    feature_gains = np.maximum.reduceat(gains, starts, axis=1)
    features = feature_gains.argmax(axis=0)
    best_gains = feature_gains.max(axis=0)
    is_best = gains[features.repeat(sizes), np.arange(len(nodes))] == best_gains.repeat(
        sizes
    )
    best_indices = np.flatnonzero(is_best)
    features = features[best_gains > 0]
    split_indices = best_indices[np.searchsorted(best_indices, starts[best_gains > 0])]
    return (
        node_ids[best_gains > 0],
        features,
        (values[features, split_indices] + values[features, split_indices + 1]) / 2,
    )
