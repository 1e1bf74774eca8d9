"""Shared tree ensemble logic: binning, iterative training, cross-validation, and test scoring.

Each training step adds the next trees for every candidate and fold. Values that later trees need
from earlier ones, such as residuals, are kept as block state. Training is parallelized in two ways:

- Task-parallel, when a city's binned listings fit in one task. Each task runs all steps for a few
  hyperparameter settings (fewer for larger cities), and no state is materialized.
- Data-parallel, for larger cities. Each step is one pass over the city's blocks and materializes
  their state.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    pi,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rentlens.models.blocks import (
    BLOCK_ROWS,
    LARGE_ROW_WRITE_OPTIONS,
    Block,
    pack_blocks,
    concat_blocks,
    map_block_groups,
    map_blocks,
    get_max_task_rows,
)
from rentlens.models.cuts import SplitCandidates
from rentlens.models.evaluation import (
    select_best_candidates,
    score_candidates,
    with_errors,
)
from rentlens.models.examples import MODEL_KEY, TEST_FOLD, Examples
from rentlens.models.growing import Sample, Trees, with_distributed_splits
from rentlens.models.stored_trees import predict_with_trees, assemble_trees
from rentlens.operators.joins import lookup_join
from rentlens.operators.running import sort_into_range_partitions, with_running_sum
from rentlens.operators.summary import with_cumulative_counts
from rentlens.scratch import iterate, materialize, materialize_steps

Grid = Mapping[str, Sequence]

# Maximum number of bins per feature. Any tree may split at any bin edge.
MAX_BINS = 64

_NODES_SCHEMA = (
    "grown array<struct<fit: int, tree: int, node: int, feature: int, cut: int, n: double,"
    " value: double, gain: double>>"
)
# Nodes of finished trees are buffered in their block and flushed to a table after this many trees.
_TREES_PER_TABLE = 10

_ERRORS_SCHEMA = (
    "errors array<struct<candidate: int, fold: int, squared: double, absolute: double>>"
)
# Maximum number of listings and of binned feature values per task.
_TASK_ROWS, _TASK_BINS = 2**20, 2**26
# Searching a tree's histograms for splits costs about as much as aggregating this many listings.
_SEARCH_ROWS = 2000


@dataclass(frozen=True)
class TunedEnsemble:
    """Tuning result: cv_r2 of all ``candidates``, the ``chosen`` one per key, and its ``trees``."""

    candidates: DataFrame
    chosen: DataFrame
    trees: DataFrame


class Ensemble(ABC):
    """Training logic for one ensemble type over a parameter grid. Immutable and holds no data.

    Models with smaller ``nested`` parameters can be derived from the largest one, so there is one
    fit per held-out fold and ``setting`` of the other parameters. ``each`` maps those parameter
    names, and ``fold``, to an array with one value per fit.
    """

    nested: tuple[str, ...]
    # Schema of the columns returned by ``advance``.
    state: str
    trees_per_step = 1
    # Target task size (listings times fits), which determines the number of settings per task.
    task_entries = 2**17
    steps: int
    depth: int

    def __init__(self, grid: Grid, folds: Sequence[int]):
        self.grid = grid
        self._set_fits(
            expand_grid({key: grid[key] for key in grid if key not in self.nested}),
            folds,
        )

    def _set_fits(self, settings: list[dict], folds: Sequence[int]) -> None:
        self.settings, self.folds = settings, folds
        self.fits = [
            {**setting, "fold": fold} for setting in settings for fold in folds
        ]
        self.each = {
            name: np.array([fit[name] for fit in self.fits]) for name in self.fits[0]
        }

    def part(self, settings_slice: slice, folds: Sequence[int], num_rows: int) -> Self:
        """Return a copy limited to the given settings and folds, for a task with ``num_rows``."""
        subset = copy(self)
        subset._set_fits(self.settings[settings_slice], folds)
        return subset

    @abstractmethod
    def sample(self, number: int, block: Block) -> Sample:
        """Return the training sample for this step's trees, ``trees_per_step`` for each fit."""

    @abstractmethod
    def advance(self, number: int, block: Block, trees: Trees) -> Block:
        """Return the updated block state after this step's trees are grown."""

    @abstractmethod
    def candidates(self, number: int) -> list[dict]:
        """Return the candidates that finish training at this step."""

    @abstractmethod
    def predict(self, block: Block) -> np.ndarray:
        """Return every listing's out-of-fold prediction for each candidate that just finished."""

    @abstractmethod
    def nodes_of_choice(self, nodes: DataFrame) -> DataFrame:
        """Filter nodes, already joined to their key's best parameters, to those of that model."""

    @abstractmethod
    def tree_weight(self) -> Column:
        """Return the weight of a node's ``tree``, based on its ``setting`` and block state."""

    def start(self, blocks: DataFrame) -> DataFrame:
        """Add any columns required by all steps. Array columns have one element per listing."""
        return blocks

    def settle(self, blocks: DataFrame) -> DataFrame:
        """Finalize the materialized state with values that depend on all blocks of a model key."""
        return blocks

    def settle_alone(self, block: Block) -> Block:
        """Return the values ``settle`` would add to a block holding all listings of its key."""
        return {}

    def fills_table(self, number: int) -> bool:
        steps_done = number + 1
        return (
            steps_done * self.trees_per_step % _TREES_PER_TABLE == 0
            or steps_done == self.steps
        )

    def training(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the training listings for each fit."""
        return block["fold"] != self.each["fold"][:, None]

    def held_out(self, block: Block, fit_values: np.ndarray) -> np.ndarray:
        """Select the out-of-fold value for each setting and listing.

        If there is only a final fit, its values are used for all folds.
        """
        row_idx = np.arange(len(block["fold"]))
        folds = block["fold"] % len(self.folds)
        by_fold = np.broadcast_to(fit_values, (len(fit_values), len(row_idx)))
        return by_fold.reshape(-1, len(self.folds), len(row_idx))[:, folds, row_idx]


def expand_grid(grid: Grid) -> list[dict]:
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def compute_bin_edges(train: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Compute ``edges`` per city: each non-constant ``feature`` index with its sorted ``cuts``.

    Edges come from exact ranks, so they are deterministic. They are denser in the tails, where
    a few expensive listings account for much of the variance. Values are compared in single
    precision so that floating-point noise never separates two listings.
    """
    group_cols = ["city", "feature"]
    values = posexplode(col("x").cast("array<float>")).alias("feature", "value")
    counts = (
        train.select("city", values)
        .groupBy(*group_cols, col("value").cast("double").alias("value"))
        .agg(count("*").alias("n"))
    )
    quantile = (col("below") + col("n") / 2) / col("total")
    next_low = lead("low").over(Window.partitionBy(*group_cols).orderBy("bin"))
    features = sort_array(collect_list(struct("feature", "cuts")))
    non_constant = F.filter(features, lambda feature: size(feature.cuts) > 0)
    return (
        with_cumulative_counts(counts, group_cols)
        .groupBy(
            *group_cols, floor(acos(1 - 2 * quantile) / pi() * max_bins).alias("bin")
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .repartition("city")
        .withColumn("edge", (col("high") + next_low) / 2)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("edge")).alias("cuts"))
        .groupBy("city")
        .agg(
            when(size(non_constant) > 0, non_constant)
            .otherwise(features)
            .alias("edges")
        )
    )


def score_ensemble(
    examples: Examples,
    ensemble_cls: type[Ensemble],
    grid: Grid,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Return the cv_r2 of every candidate in the grid, without refitting."""
    ensemble = ensemble_cls(grid, examples.train_folds)
    edges = materialize(compute_bin_edges(examples.train, max_bins), "edges")
    return _cross_validate(
        examples, ensemble, _build_binned_blocks(examples, ensemble, edges, max_bins)
    )[0]


def tune_ensemble(
    examples: Examples,
    ensemble_cls: type[Ensemble],
    grid: Grid,
    max_bins: int = MAX_BINS,
) -> TunedEnsemble:
    """Cross-validate every candidate and fit the best one per model key on all training folds.

    Data-parallel training builds the final fits for all settings during cross-validation, which
    halves the number of passes.
    """
    ensemble = ensemble_cls(grid, [*examples.train_folds, TEST_FOLD])
    train = examples.train
    edges = materialize(compute_bin_edges(train, max_bins), "edges")
    blocks = _build_binned_blocks(examples, ensemble, edges, max_bins)
    candidates, nodes = _cross_validate(examples, ensemble, blocks)
    y_ranges = train.groupBy(*MODEL_KEY).agg(
        F.min("y").alias("y_min"), F.max("y").alias("y_max")
    )
    best = select_best_candidates(candidates, list(grid)).join(
        y_ranges, list(MODEL_KEY)
    )
    best = materialize(best, "chosen")

    nodes.append(
        materialize(_refit(ensemble, blocks.filter("fits_task"), best), "nodes")
    )
    nodes = lookup_join(
        reduce(DataFrame.union, nodes), best, MODEL_KEY, spread_by=["tree"]
    )
    is_best_setting = col("setting") == struct(*ensemble.settings[0])
    nodes = ensemble.nodes_of_choice(nodes.filter(is_best_setting))
    feature_edges = col("edges")[col("feature")]
    nodes = lookup_join(nodes, edges, ["city"], spread_by=["tree"]).withColumns(
        {
            "feature": feature_edges["feature"],
            "threshold": get(feature_edges["cuts"], "cut"),
        }
    )
    trees = materialize(assemble_trees(nodes), "trees")
    return TunedEnsemble(candidates, best.select(candidates.columns), trees)


def clip_to_label_range(nodes: DataFrame) -> DataFrame:
    """Clip node values to the training label range, since rounding can push a mean outside it."""
    return nodes.withColumn("value", least(greatest("value", "y_min"), "y_max"))


def predict_examples(
    df: DataFrame, tuned: TunedEnsemble, target: str, combine: Callable
) -> DataFrame:
    """Return one target's examples with their ``predicted`` value and the best candidate."""
    df = df.filter(col("target") == target)
    predictions = predict_with_trees(df, tuned.trees, {target: "predicted"}, combine)
    return lookup_join(predictions, tuned.chosen, MODEL_KEY, spread_by=["id"])


def score_on_test(
    examples: Examples,
    tuned: TunedEnsemble,
    combine: Callable,
    targets: Sequence[str] = ("revenue",),
) -> DataFrame:
    """Return each model key's best candidate and cv_r2, with the final fit's test scores."""

    def predict_target(target: str) -> DataFrame:
        test, trees = (
            df.filter(col("target") == target) for df in (examples.test, tuned.trees)
        )
        return predict_with_trees(test, trees, {target: "predicted"}, combine)

    predictions = reduce(DataFrame.union, map(predict_target, targets))
    scores = score_candidates(with_errors(predictions), examples, [])
    return tuned.chosen.join(scores.drop("cv_r2", "cv_mae"), list(MODEL_KEY))


def _build_binned_blocks(
    examples: Examples, ensemble: Ensemble, edges: DataFrame, max_bins: int
) -> DataFrame:
    """Materialize blocks with ``x`` replaced by ``bins``, the number of edges below each value.

    ``fits_task`` indicates whether all blocks of the model key fit in a single task.
    """
    spark = edges.sparkSession
    bin_type = "smallint" if max_bins < 2**15 else "int"

    def bin_features(block: Block) -> Iterator[Block]:
        cuts = np.split(block["cuts"], np.cumsum(block["sizes"])[:-1])
        columns = [
            np.searchsorted(col_cuts, block["x"][:, i])
            for i, col_cuts in zip(block["used"], cuts)
        ]
        yield {"bins": np.column_stack(columns)}

    edge_exprs = ("edges.feature AS used", "flatten(edges.cuts) AS cuts")
    blocks = lookup_join(
        pack_blocks(examples.train), edges, ["city"], spread_by=["block"]
    )
    blocks = blocks.selectExpr(
        "*", *edge_exprs, "transform(edges, it -> size(it.cuts)) AS sizes"
    )
    keep_cols = [*MODEL_KEY, "blocks", "block", "id", "fold", "y"]
    blocks = map_blocks(
        blocks.drop("edges"), bin_features, f"bins array<array<{bin_type}>>", keep_cols
    )
    max_rows = least(
        lit(get_max_task_rows(spark, _TASK_ROWS)), _TASK_BINS / size(col("bins")[0])
    )
    fits_task = (col("blocks") == 1) | (
        col("blocks") * get_max_task_rows(spark, BLOCK_ROWS) <= max_rows
    )
    blocks = ensemble.start(blocks).withColumn("fits_task", fits_task)
    return materialize(blocks, "blocks", LARGE_ROW_WRITE_OPTIONS)


def _cross_validate(
    examples: Examples, ensemble: Ensemble, blocks: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return all candidate scores, plus node tables for any final fits trained alongside them."""
    oversized = blocks.filter("NOT fits_task").drop("id", "fits_task")
    errors, nodes = (
        ([], []) if oversized.isEmpty() else _train_data_parallel(ensemble, oversized)
    )
    errors.append(
        _train_task_parallel(ensemble, examples.train_folds, blocks.filter("fits_task"))
    )
    scores = score_candidates(
        reduce(DataFrame.unionByName, errors), examples, list(ensemble.grid)
    )
    return (
        materialize(scores.select(*MODEL_KEY, *ensemble.grid, "cv_r2"), "scores"),
        nodes,
    )


def _train_task_parallel(
    ensemble: Ensemble, folds: list[int], blocks: DataFrame
) -> DataFrame:
    """Train up to ``share`` settings per task and return error sums per candidate and fold."""
    candidates = [
        params for step in range(ensemble.steps) for params in ensemble.candidates(step)
    ]

    def cross_validate_group(blocks: list[Block]) -> Block:
        block, error_sums = _concat_binned_blocks(blocks), []
        settings_slice = slice(block["first"], block["first"] + block["share"])
        subset = ensemble.part(settings_slice, folds, len(block["y"]))
        fold_ids = np.unique(block["fold"])
        for step, _, block in _iter_training_steps(subset, block):
            if completed := subset.candidates(step):
                for candidate, errors in zip(
                    completed, block["y"] - subset.predict(block)
                ):
                    fold_sums = [
                        np.bincount(block["fold"], loss)
                        for loss in (errors**2, abs(errors))
                    ]
                    candidate_idx = np.full(len(fold_ids), candidates.index(candidate))
                    error_sums.append(
                        [
                            candidate_idx,
                            fold_ids,
                            *[sums[fold_ids] for sums in fold_sums],
                        ]
                    )
        return {
            "errors": dict(
                zip(("candidate", "fold", "squared", "absolute"), np.hstack(error_sums))
            )
        }

    task_blocks = lookup_join(
        blocks, _allocate_work(ensemble, folds, blocks), MODEL_KEY, spread_by=["block"]
    )
    setting_offsets = sequence(lit(0), lit(len(ensemble.settings) - 1), "share")
    task_blocks = task_blocks.withColumn("first", explode(setting_offsets))
    work_offset = expr(
        f"(work_before + work * first / {len(ensemble.settings)}) / all_work"
    )
    errors = map_block_groups(
        task_blocks,
        [*MODEL_KEY, "first"],
        cross_validate_group,
        _ERRORS_SCHEMA,
        work_offset,
    )
    errors = materialize(errors.select(*MODEL_KEY, inline("errors")), "errors")
    return _with_parameters(errors, candidates)


def _allocate_work(
    ensemble: Ensemble, folds: list[int], blocks: DataFrame
) -> DataFrame:
    """Compute settings per task (``share``) and estimated cost (``work``) for each model key.

    ``work_before`` is the cumulative cost of the preceding keys, ordered largest first.
    """
    num_rows = F.sum(size("fold"))
    order_by = [desc("work"), *MODEL_KEY]
    workloads = blocks.groupBy(*MODEL_KEY).agg(
        ceil(ensemble.task_entries / (num_rows * len(folds))).alias("share"),
        (num_rows + _SEARCH_ROWS).alias("work"),
    )
    work = col("work")
    partitioned = sort_into_range_partitions(workloads, [], order_by)
    allocations = with_running_sum(
        partitioned, [], order_by, work, "work_before", all_work=work
    )
    return materialize(allocations.drop("slice"), "shares")


def _refit(ensemble: Ensemble, blocks: DataFrame, best: DataFrame) -> DataFrame:
    """Refit each model key's best candidate on all its training listings and return the nodes."""

    def fit_group(blocks: list[Block]) -> Block:
        block, node_batches = _concat_binned_blocks(blocks), []
        grid = {**ensemble.grid, **{name: [block[name]] for name in ensemble.nested}}
        settings_slice = slice(block["first"], block["first"] + 1)
        subset = type(ensemble)(grid, [TEST_FOLD]).part(
            settings_slice, [TEST_FOLD], len(block["y"])
        )
        for step, trees, block in _iter_training_steps(subset, block):
            node_batches.append(_get_final_fit_nodes(subset, step, block, trees))
        nodes = {
            name: np.hstack([batch[name] for batch in node_batches])
            for name in node_batches[0]
        }
        return {"grown": nodes, "says": block.get("says", np.zeros((0, 0)))}

    position = array_position(
        _struct_array_literal(ensemble.settings), struct(*ensemble.settings[0])
    )
    best_settings = best.select(
        *MODEL_KEY, *ensemble.nested, (position - 1).cast("int").alias("first")
    )
    task_blocks = lookup_join(blocks, best_settings, MODEL_KEY, spread_by=["block"])
    schema = f"{_NODES_SCHEMA}, says array<array<double>>"
    fitted = map_block_groups(task_blocks, [*MODEL_KEY, "first"], fit_group, schema)
    return _extract_nodes(
        ensemble, col("first"), fitted.withColumnRenamed("grown", "nodes")
    )


def _concat_binned_blocks(blocks: list[Block]) -> Block:
    """Concatenate a model key's blocks in id order and add the split candidates as ``cuts``."""
    array_cols = [
        name for name, value in blocks[0].items() if isinstance(value, np.ndarray)
    ]
    block = concat_blocks(blocks, array_cols)
    return {**block, "cuts": SplitCandidates(block["bins"])}


def _iter_training_steps(
    ensemble: Ensemble, block: Block
) -> Iterator[tuple[int, Trees, Block]]:
    """Train on a concatenated block, yielding each step's index, trees, and updated block."""
    for step in range(ensemble.steps):
        trees = Trees(block, ensemble.sample(step, block))
        block = {**block, **ensemble.advance(step, block, trees)}
        block |= ensemble.settle_alone(block)
        yield step, trees, block


def _train_data_parallel(
    ensemble: Ensemble, initial_blocks: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Train with one pass per step and return tables of error sums and of any final-fit nodes."""
    spark = initial_blocks.sparkSession
    errors = []
    nodes = []
    setting_idx = expr(f"int(fit div {len(ensemble.folds)})")

    def run_step(blocks: DataFrame, number: int) -> DataFrame:
        blocks = ensemble.settle(blocks) if number else blocks
        with_splits = with_distributed_splits(
            blocks, partial(ensemble.sample, number), ensemble.depth
        )
        kernel = partial(_add_trees, ensemble, number)
        blocks = map_blocks(
            with_splits, kernel, f"{ensemble.state}, {_NODES_SCHEMA}", blocks.columns
        )
        if ensemble.fills_table(number - 1):
            return blocks.drop("nodes").withColumnRenamed("grown", "nodes")
        return blocks.withColumn("nodes", concat("nodes", "grown")).drop("grown")

    def materialize_output(
        extract: Callable, blocks: DataFrame, label: str
    ) -> DataFrame:
        return materialize_steps(spark, lambda: extract(ensemble.settle(blocks)), label)

    states = iterate(initial_blocks, run_step, "blocks", LARGE_ROW_WRITE_OPTIONS)
    for step, blocks in zip(range(ensemble.steps), states):
        if completed := ensemble.candidates(step):
            errors.append(
                materialize_output(
                    partial(_compute_error_sums, ensemble, completed), blocks, "errors"
                )
            )
        if TEST_FOLD in ensemble.folds and ensemble.fills_table(step):
            nodes.append(
                materialize_output(
                    partial(_extract_nodes, ensemble, setting_idx), blocks, "nodes"
                )
            )
    return errors, nodes


def _add_trees(ensemble: Ensemble, number: int, block: Block) -> Iterator[Block]:
    trees = Trees(block, ensemble.sample(number, block))
    new_nodes = _get_final_fit_nodes(ensemble, number, block, trees)
    yield {**ensemble.advance(number, block, trees), "grown": new_nodes}


def _get_final_fit_nodes(
    ensemble: Ensemble, number: int, block: Block, trees: Trees
) -> Block:
    """Return the nodes a step adds to the final fits. Only a key's first block emits them."""
    is_final = np.tile(ensemble.each["fold"] == TEST_FOLD, ensemble.trees_per_step)
    idx = np.nonzero((trees.sums[0] > 0) & is_final[:, None] & (block["block"] == 0))
    tree, fit = np.divmod(idx[0], len(ensemble.fits))
    nodes = {
        "fit": fit,
        "tree": tree + number * ensemble.trees_per_step,
        "node": idx[1],
    }
    nodes |= {
        "feature": trees.feature[idx],
        "cut": trees.cut[idx],
        "gain": trees.gain[idx],
    }
    return nodes | {"n": trees.sums[0][idx], "value": trees.values[idx]}


def _extract_nodes(ensemble: Ensemble, setting: Column, blocks: DataFrame) -> DataFrame:
    nodes = blocks.select("*", inline("nodes"))
    nodes = nodes.withColumn(
        "setting", _struct_array_literal(ensemble.settings)[setting]
    )
    block_cols = [name for name in blocks.columns if name not in MODEL_KEY]
    return nodes.withColumn("weight", ensemble.tree_weight()).drop("fit", *block_cols)


def _compute_error_sums(
    ensemble: Ensemble, candidates: list[dict], blocks: DataFrame
) -> DataFrame:
    predictions = map_blocks(
        blocks,
        lambda block: [{"predicted": ensemble.predict(block)}],
        "predicted array<array<double>>",
        keep=[*MODEL_KEY, "fold", "y"],
    )
    listings = predictions.select(
        *MODEL_KEY, "fold", "y", posexplode("predicted").alias("candidate", "predicted")
    ).select(*MODEL_KEY, "candidate", inline(arrays_zip("fold", "y", "predicted")))
    by_fold = with_errors(listings).groupBy(*MODEL_KEY, "candidate", "fold")
    error_sums = by_fold.agg(
        F.sum("squared").alias("squared"), F.sum("absolute").alias("absolute")
    )
    return _with_parameters(error_sums, candidates)


def _with_parameters(error_sums: DataFrame, candidates: list[dict]) -> DataFrame:
    with_params = error_sums.withColumn(
        "candidate", _struct_array_literal(candidates)[col("candidate")]
    )
    return with_params.select(*MODEL_KEY, "candidate.*", "fold", "squared", "absolute")


def _struct_array_literal(rows: list[dict]) -> Column:
    """Build a literal array of structs with numeric fields."""
    is_integer = {
        name: all(isinstance(row[name], int) for row in rows) for name in rows[0]
    }
    fields = ", ".join(
        f"{name}: {'int' if is_integer[name] else 'double'}" for name in is_integer
    )
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")
