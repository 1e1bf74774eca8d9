"""Level-wise training of many regression trees at once from histograms of binned features.

Each block emits partial histograms for the active nodes as rows. Spark aggregates them across a
city's blocks, selects each node's best split, and joins the splits back for the next level. A task
that holds all of a city's blocks has the full histograms, so it applies the same split criterion
locally (Panda et al., 2009).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lead, least, struct, when

from rentlens.models.blocks import (
    LARGE_ROW_WRITE_OPTIONS,
    Block,
    map_blocks,
    join_on_model_key,
)
from rentlens.models.cuts import (
    SplitCandidates,
    pack_bits,
    unpack_bits,
    node_membership_mask,
    pack_complex,
)
from rentlens.models.examples import MODEL_KEY
from rentlens.operators.ranking import top_k
from rentlens.scratch import materialize

# Sufficient statistics for a set of listings: count, sum of weights and sum of weighted labels.
SUM_FIELDS = ("n", "weight", "total")

# Scores within this ratio count as tied, so summation order never affects the chosen split.
_TIE_TOLERANCE_FACTOR = 1 + 1e-12
_SPLIT_FIELDS = (
    "tree",
    "node",
    "feature",
    "cut",
    "gain",
    *SUM_FIELDS,
    *[f"left_{name}" for name in SUM_FIELDS],
)
_HISTOGRAM_SCHEMA = (
    "penalty double, cells array<struct<tree: int, node: int, min_leaf: double, place: int,"
    " feature: int, bin: int, n: double, weight: double, total: double>>"
)
_CELLS_PER_BATCH = 2**17
_CUTS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Sample:
    """Training data and hyperparameters for one block. Arrays have shape (trees, listings).

    Listings with weight 0 are excluded; all others count once towards ``min_leaf``. ``penalty`` is
    an L2 penalty on leaf values. ``features`` lists the candidate features for each tree's nodes.
    Trees with the same ``origin`` have the same weights and labels.
    """

    weights: np.ndarray
    labels: np.ndarray
    max_depth: np.ndarray | int
    min_leaf: np.ndarray | float = 1
    penalty: float = 0.0
    features: np.ndarray | None = None
    origin: np.ndarray | None = None

    def distinct(self) -> tuple["Sample", np.ndarray]:
        """Return the sample deduplicated by origin, and each tree's row index into it."""
        if self.origin is None:
            return self, np.arange(len(self.weights))
        _, unique_idx, inverse_idx = np.unique(
            self.origin, return_index=True, return_inverse=True
        )
        labels = self.labels[unique_idx] if self.labels.ndim > 1 else self.labels
        return (
            replace(self, weights=self.weights[unique_idx], labels=labels),
            inverse_idx,
        )


class Trees:
    """A batch of trees, one per array row. Node 1 is the root; node i has children 2i and 2i + 1.

    ``leaves`` holds the current node of each listing in the block.
    """

    def __init__(self, block: Block, sample: Sample):
        self.bins = block["bins"]
        self.sample = sample
        depth = np.max(sample.max_depth)
        shape = (len(sample.weights), 2 ** (depth + 1))
        self.feature, self.cut = np.zeros((2, *shape), int)
        self.gain = np.zeros(shape)
        self.sums = np.zeros((len(SUM_FIELDS), *shape))
        self.leaves = np.ones(sample.weights.shape, np.min_scalar_type(shape[1] - 1))
        if "cuts" in block:
            self._grow(block["cuts"], depth)
        elif splits := block.get("splits"):
            for level in range(depth):
                self._follow(
                    {
                        name: splits[name][splits["node"] >> level == 1]
                        for name in splits
                    }
                )

    @property
    def values(self) -> np.ndarray:
        return self.sums[2] / np.maximum(self.sums[1] + self.sample.penalty, 1e-300)

    def at_leaves(
        self, node_values: np.ndarray, trees: np.ndarray | slice = slice(None)
    ):
        """Look up ``node_values`` at each listing's current node in each of the given trees."""
        tree_offsets = np.arange(0, node_values.size, node_values.shape[1])
        return node_values.take(self.leaves[trees] + tree_offsets[trees, None])

    def histograms(self, level: int) -> Iterator["Histograms"]:
        """Yield histograms for the active nodes at ``level``, one batch of trees at a time."""
        sample, (n_rows, n_features), span = (
            self.sample,
            self.bins.shape,
            int(self.bins.max()) + 2,
        )
        min_leaf = np.broadcast_to(sample.min_leaf, len(self.gain))
        is_active = (self.sums[0] >= 2 * min_leaf[:, None]) | (level == 0)
        is_active &= np.outer(
            level < sample.max_depth, np.arange(is_active.shape[1]) >> level == 1
        )
        slots = np.cumsum(is_active).reshape(is_active.shape) * is_active
        batch_size = _CELLS_PER_BATCH // (n_features * (n_rows + span)) + 1
        for trees in map(
            np.array, batched(np.flatnonzero(is_active.any(axis=1)), batch_size)
        ):
            tree, node = np.nonzero(is_active[trees])
            tree, slot, weights = (
                trees[tree],
                self.at_leaves(slots, trees),
                sample.weights[trees],
            )
            active_idx = np.flatnonzero((slot > 0) & (weights > 0))
            slot, weights = slot.take(active_idx) - slots[
                tree[0], node[0]
            ], weights.take(active_idx)
            labels = np.broadcast_to(sample.labels, self.leaves.shape)[trees]
            weighted_labels = weights * labels.take(active_idx)
            if sample.features is None:
                features = np.tile(np.arange(n_features), (len(node), 1))
                bins = self.bins.take(active_idx % n_rows, axis=0)
            else:
                features = sample.features[tree, node]
                bins = self.bins.take(
                    features.take(slot, axis=0)
                    + active_idx[:, None] % n_rows * n_features
                )
            offsets = np.arange(features.size).reshape(features.shape) * span
            cells, cell_idx = _compact_cell_indices(
                (offsets + 1).take(slot, axis=0) + bins, offsets, span
            )
            bincount_weights = [
                None,
                *[
                    arr.astype(float).repeat(bins.shape[1])
                    for arr in (weights, weighted_labels)
                ],
            ]
            sums = np.array(
                [np.bincount(cell_idx, w, len(cells)) for w in bincount_weights], float
            )
            yield Histograms(tree, node, min_leaf[tree], features, span, cells, sums)

    def _record(self, tree, node, feature, cut, gain, node_sums, left_sums) -> None:
        self.feature[tree, node], self.cut[tree, node] = feature, cut
        self.gain[tree, node], self.sums[:, tree, node] = gain, node_sums
        self.sums[:, tree, 2 * node] = left_sums * (gain > 0)
        self.sums[:, tree, 2 * node + 1] = (node_sums - left_sums) * (gain > 0)

    def _follow(self, splits: Block) -> None:
        """Record one level's splits and route the listings to their child nodes."""
        tree, node, feature, cut, gain, *sums = (splits[name] for name in _SPLIT_FIELDS)
        self._record(tree, node, feature, cut, gain, *np.split(np.array(sums), 2))
        trees = np.unique(tree)
        row_offsets = np.arange(0, self.bins.size, self.bins.shape[1])
        bins = self.bins.take(self.at_leaves(self.feature, trees) + row_offsets)
        child_offsets = self.leaves[trees] + (bins > self.at_leaves(self.cut, trees))
        self.leaves[trees] += child_offsets * (self.at_leaves(self.gain, trees) > 0)

    def _grow(self, cuts: SplitCandidates, depth: int) -> None:
        """Grow all levels, summing the lower-weight child and deriving its sibling by subtraction.

        The last array in ``sums`` packs weight + 1j * total so one pass accumulates both. A counts
        array precedes it unless the counts equal the weights. Trees with the same origin share
        histograms while their splits match; ``hist_idx`` maps each node to its histogram row.
        """
        sample, (n_trees, n_rows) = self.sample, self.leaves.shape
        min_leaf = np.broadcast_to(
            np.minimum(sample.min_leaf, n_rows).astype(np.int32), n_trees
        )
        max_depth = np.broadcast_to(sample.max_depth, n_trees)
        distinct_sample, origin = sample.distinct()
        weights = distinct_sample.weights
        weighted_labels = _quantise_weighted_labels(distinct_sample)
        in_sample = weights.astype(bool, copy=False)
        if weights.dtype == bool:
            sums = [
                pack_complex(
                    cuts.root_counts(in_sample), cuts.root_sums(weighted_labels)
                )
            ]
        else:
            sums = [
                cuts.root_counts(in_sample),
                cuts.root_sums(pack_complex(weights, weighted_labels)),
            ]
        tree, node, hist_idx = np.arange(n_trees), np.ones(n_trees, int), origin
        in_sample = pack_bits(in_sample)[origin]
        members = np.full_like(in_sample, 2**64 - 1)[:, None]
        is_unconstrained = (
            weights.dtype == bool
            and min_leaf.max() <= 1 < n_rows
            and sample.penalty >= 1
        )
        for level in range(depth):
            if is_unconstrained and sample.features is None and sample.origin is None:
                self._choose_freely(cuts, tree, node, sums[0][: len(hist_idx)])
            else:
                self._choose(
                    cuts, tree, node, hist_idx, sums[0].real, sums[-1], min_leaf[tree]
                )
            level_start = 2**level
            level_nodes = slice(2**level, 2 * 2**level)
            members[self.gain[:, level_nodes] <= 0] = 0
            cut_idx = (
                cuts.first[self.feature[:, level_nodes]] + self.cut[:, level_nodes]
            )
            right_members = members & cuts.right.take(cut_idx, axis=0)
            self.leaves += self.leaves * node_membership_mask(
                members, n_rows
            ) + node_membership_mask(right_members, n_rows)

            node = 2 * node + (
                self.sums[1, tree, 2 * node + 1] < self.sums[1, tree, 2 * node]
            )
            is_active = self.sums[0, tree, [node, node ^ 1]] >= 2 * min_leaf[tree]
            is_active &= level + 1 < max_depth[tree]
            # Lower-weight children that cannot split go last, to be dropped after the subtraction.
            parents = np.nonzero([is_active[0], is_active[1] & ~is_active[0]])[1]
            if not len(parents):
                return
            tree, node, hist_idx, can_split = (
                arr[parents] for arr in (tree, node, hist_idx, is_active[0])
            )
            unique_idx = inverse_idx = np.arange(len(hist_idx))
            if sample.origin is not None:
                split_keys = (
                    hist_idx * len(cuts.right) + cut_idx[tree, node // 2 - level_start]
                )
                _, unique_idx, inverse_idx = np.unique(
                    split_keys, return_index=True, return_inverse=True
                )
            smaller_ids = tree[unique_idx], node[unique_idx]
            members = np.stack(
                [members ^ right_members, right_members], axis=2
            ).reshape(n_trees, 2 * level_start, -1)
            smaller_members = np.zeros_like(right_members)
            smaller_members[smaller_ids[0], smaller_ids[1] // 2 - level_start] = (
                members[smaller_ids[0], smaller_ids[1] - 2 * level_start]
            )
            row_mask = unpack_bits(
                np.bitwise_or.reduce(smaller_members, axis=1) & in_sample, n_rows
            )
            child_sums = [
                np.empty((2 * len(unique_idx), arr.shape[1]), arr.dtype) for arr in sums
            ]
            smaller_sums = [arr[len(unique_idx) :] for arr in child_sums]
            self._sum_nodes(
                cuts,
                *smaller_ids,
                row_mask,
                origin,
                weights,
                weighted_labels,
                smaller_sums,
            )
            for parent_hist, child_hist, smaller_hist in zip(
                sums, child_sums, smaller_sums
            ):
                larger_hist = parent_hist.take(
                    hist_idx[unique_idx],
                    axis=0,
                    out=child_hist[: len(unique_idx)],
                    mode="clip",
                )
                larger_hist -= smaller_hist
            sums, hist_idx = child_sums, np.append(
                inverse_idx, inverse_idx[can_split] + len(unique_idx)
            )
            tree, node = np.append(tree, tree[can_split]), np.append(
                node ^ 1, node[can_split]
            )

    def _sum_nodes(
        self,
        cuts: SplitCandidates,
        tree,
        node,
        row_mask,
        origin,
        weights,
        weighted_labels,
        sums,
    ) -> None:
        """Fill ``sums`` in place for the given leaves, whose listings ``row_mask`` selects."""
        (n_trees, n_rows), flat_idx = row_mask.shape, np.flatnonzero(row_mask)
        slots = np.zeros(self.gain.shape, int)
        trees = np.arange(n_trees)
        slots[tree, node] = np.arange(len(node))
        rows_per_tree = np.diff(
            np.searchsorted(flat_idx, np.arange(n_trees + 1) * n_rows)
        )
        slot = slots.take(
            (trees * slots.shape[1]).repeat(rows_per_tree) + self.leaves.take(flat_idx)
        )
        row_idx = flat_idx - (trees * n_rows).repeat(rows_per_tree)
        if self.sample.origin is not None:
            flat_idx = row_idx + (origin * n_rows).repeat(rows_per_tree)
        packed = pack_complex(
            1 if weights.dtype == bool else weights.take(flat_idx),
            weighted_labels.take(flat_idx),
        )
        values = (
            [np.ones(len(flat_idx), np.int32), packed] if len(sums) > 1 else [packed]
        )
        cuts.left_sums(slot, row_idx, values, sums)

    def _choose_freely(self, cuts: SplitCandidates, tree, node, packed_sums) -> None:
        """Fast path of ``_choose`` for unit weights, an L2 penalty and no minimum leaf size.

        Candidates need no filtering: a cut with an empty side has no gain, and one after an empty
        bin ties with the previous cut. Cuts are ranked by how far the left total deviates from its
        proportional share, which needs one division and is an affine transform of the score.
        """
        (n_nodes, n_cuts), penalty = packed_sums.shape, self.sample.penalty
        node_sums = np.array(
            [packed_sums[:, -1].real, packed_sums[:, -1].real, packed_sums[:, -1].imag]
        )
        floor = _denominator_floor(node_sums[1], penalty)
        cut_idx = np.empty(n_nodes, int)
        regularised_weight = node_sums[1] + 2 * floor
        mean = node_sums[2] / regularised_weight
        batch_size = _CUTS_PER_BATCH // (2 * n_cuts) + 1
        for batch in (
            slice(start, start + batch_size) for start in range(0, n_nodes, batch_size)
        ):
            weight = packed_sums[batch].real + floor[batch, None]
            scores = weight * mean[batch, None]
            scores -= packed_sums[batch].imag
            scores *= scores
            weight *= regularised_weight[batch, None] - weight
            scores /= weight
            best_score = scores[np.arange(len(scores)), scores.argmax(axis=1)]
            tie_threshold = best_score - (best_score + mean[batch] ** 2) * (
                1 - 1 / _TIE_TOLERANCE_FACTOR
            )
            cut_idx[batch] = (scores < tie_threshold[:, None]).argmin(axis=1)

        flat_idx = np.arange(n_nodes) * n_cuts + cut_idx
        best_sums = packed_sums.take(flat_idx)
        empty_bins = np.zeros(n_nodes, int)
        left_sums = np.array([best_sums.real, best_sums.real, best_sums.imag])
        gap_idx = np.flatnonzero(
            packed_sums.take(flat_idx + 1, mode="clip").real == best_sums.real
        )
        next_sums = packed_sums.take(
            flat_idx[gap_idx, None] + np.arange(1, cuts.sizes.max() + 1), mode="clip"
        )
        empty_bins[gap_idx] = (next_sums.real != left_sums[0, gap_idx, None]).argmax(
            axis=1
        )
        self._record_cuts(cuts, tree, node, cut_idx, empty_bins, node_sums, left_sums)

    def _choose(
        self, cuts: SplitCandidates, tree, node, hist_idx, counts, packed_sums, min_leaf
    ) -> None:
        """Record the same splits as ``choose_splits``, using each node's cumulative histograms."""
        sample = self.sample
        n_nodes = len(hist_idx)
        n_cuts = counts.shape[1]
        max_cuts = cuts.sizes.max()
        is_nonempty = np.ones(n_nodes * n_cuts + max_cuts, bool)
        batch_size = _CUTS_PER_BATCH // n_cuts + 1
        floor = _denominator_floor(packed_sums[hist_idx, -1].real, sample.penalty)
        ties = []
        if sample.features is not None:
            sampled_features = sample.features[tree, node]
            is_sampled = np.zeros((n_nodes, len(cuts.sizes)), bool)
            is_sampled[np.arange(n_nodes)[:, None], sampled_features] = True
        for batch in (
            slice(start, min(start + batch_size, n_nodes))
            for start in range(0, n_nodes, batch_size)
        ):
            hist_rows = batch if sample.origin is None else hist_idx[batch]
            n_left = counts[hist_rows].astype(np.int32, copy=False)
            min_count = min_leaf[batch, None]
            batch_nonempty = is_nonempty[: n_nodes * n_cuts].reshape(n_nodes, n_cuts)[
                batch
            ]
            np.not_equal(
                n_left.ravel()[1:], n_left.ravel()[:-1], out=batch_nonempty.ravel()[1:]
            )
            batch_nonempty[:, 0] = True
            is_valid = (
                batch_nonempty
                & (n_left >= min_count)
                & (n_left <= n_left[:, -1:] - min_count)
            )
            if sample.features is not None:
                is_valid &= is_sampled[batch].repeat(cuts.sizes, axis=1)
            # The last cut has no gain and acts as the "no split" sentinel.
            is_valid[:, -1] = True
            cut_idx = np.flatnonzero(is_valid)
            bounds = np.searchsorted(cut_idx, np.arange(0, n_left.size + 1, n_cuts))
            left_sums = packed_sums[hist_rows].take(cut_idx)
            n_valid = bounds[1:] - bounds[:-1]
            right_sums = packed_sums[hist_rows, -1].repeat(n_valid) - left_sums
            floors = floor[batch].repeat(n_valid)
            scores = _explained_sum_of_squares(left_sums.real, left_sums.imag, floors)
            scores += _explained_sum_of_squares(
                right_sums.real, right_sums.imag, floors
            )
            tie_threshold = (
                np.fmax.reduceat(scores, bounds[:-1]) / _TIE_TOLERANCE_FACTOR
            )
            ties.append(
                cut_idx[~(scores < tie_threshold.repeat(n_valid))]
                + batch.start * n_cuts
            )

        tie_nodes, cut_idx = np.divmod(np.concatenate(ties), n_cuts)
        if sample.features is not None:
            feature_pos = (
                sampled_features[tie_nodes] == cuts.feature[cut_idx, None]
            ).argmax(axis=1)
            cut_idx = cut_idx[
                np.argsort(
                    tie_nodes * sampled_features.shape[1] + feature_pos, kind="stable"
                )
            ]
        node_idx = np.arange(n_nodes)
        cut_idx = cut_idx[np.searchsorted(tie_nodes, node_idx)]
        left_sums, node_sums = (
            np.array(
                [
                    arr[hist_idx, cut]
                    for arr in (counts, packed_sums.real, packed_sums.imag)
                ]
            )
            for cut in (cut_idx, -1)
        )
        empty_bins = sliding_window_view(is_nonempty, max_cuts)[
            node_idx * n_cuts + cut_idx + 1
        ].argmax(axis=1)
        self._record_cuts(cuts, tree, node, cut_idx, empty_bins, node_sums, left_sums)

    def _record_cuts(
        self,
        cuts: SplitCandidates,
        tree,
        node,
        cut_idx,
        empty_bins,
        node_sums,
        left_sums,
    ) -> None:
        """Split nodes whose best cut has positive gain, centring it in any empty bins after it."""
        score, parent_score = _split_scores(left_sums, node_sums, self.sample.penalty)
        feature = cuts.feature[cut_idx]
        has_gain = score > parent_score * _TIE_TOLERANCE_FACTOR
        cut = cut_idx - cuts.first[feature] + empty_bins // 2
        self._record(
            tree,
            node,
            feature,
            cut * has_gain,
            (score - parent_score) * has_gain,
            node_sums,
            left_sums,
        )


@dataclass(frozen=True)
class Histograms:
    """Sparse histograms for a batch of nodes: the ``sums`` of their non-empty ``cells``.

    Each of a node's ``features`` has ``span`` cells: an empty sentinel followed by its bins.
    """

    tree: np.ndarray
    node: np.ndarray
    min_leaf: np.ndarray
    features: np.ndarray
    span: int
    cells: np.ndarray
    sums: np.ndarray

    def rows(self, mask: np.ndarray) -> Block:
        node_idx, feature_pos, bins = np.unravel_index(
            self.cells[mask], (*self.features.shape, self.span)
        )
        node_cols = {
            "tree": self.tree[node_idx],
            "node": self.node[node_idx],
            "min_leaf": self.min_leaf[node_idx],
        }
        cell_cols = {
            "place": feature_pos,
            "feature": self.features[node_idx, feature_pos],
            "bin": bins - 1,
        }
        return node_cols | cell_cols | dict(zip(SUM_FIELDS, self.sums[:, mask]))


def with_distributed_splits(
    blocks_df: DataFrame, sample: Callable[[Block], Sample], depth: int
):
    """Compute each model's ``splits`` in one pass per level and join them to its blocks."""
    model_splits_df, result_df = None, blocks_df
    for level in range(depth):
        compute_histograms = partial(_iter_histogram_rows, sample, level)
        histograms_df = map_blocks(result_df, compute_histograms, _HISTOGRAM_SCHEMA)
        splits_df = choose_splits(
            histograms_df.select(*MODEL_KEY, "penalty", inline("cells"))
        )
        if model_splits_df is not None:
            splits_df = splits_df.union(
                model_splits_df.select(*MODEL_KEY, inline("splits"))
            )
        model_splits_df = splits_df.groupBy(*MODEL_KEY).agg(
            collect_list(struct(*_SPLIT_FIELDS)).alias("splits")
        )
        model_splits_df = materialize(
            model_splits_df, "splits", LARGE_ROW_WRITE_OPTIONS
        )
        result_df = join_on_model_key(blocks_df, model_splits_df)
    return result_df


def choose_splits(histograms_df: DataFrame) -> DataFrame:
    """Select each node's ``feature`` and ``cut`` by highest ``gain`` (reduction in squared error).

    Ties go to the first feature and bin. The cut is centred in any empty bins that follow.
    """
    node_key = [*MODEL_KEY, "tree", "node"]
    running_window = Window.partitionBy(*node_key, "place").orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_sums, node_sums = (
        [col(prefix + name) for name in SUM_FIELDS] for prefix in ("left_", "")
    )
    score, parent_score = _split_scores(left_sums, node_sums, col("penalty"))
    is_valid = least(left_sums[0], node_sums[0] - left_sums[0]) >= col("min_leaf")
    midpoint = (col("bin") + lead("bin", default=0).over(running_window) - 1) / 2
    candidates_df = (
        histograms_df.groupBy(
            *node_key, "penalty", "min_leaf", "place", "feature", "bin"
        )
        .agg(*[F.sum(name).alias(name) for name in SUM_FIELDS])
        .repartition(*node_key)
        .withColumns(
            {f"left_{name}": F.sum(name).over(running_window) for name in SUM_FIELDS}
        )
        .withColumns(
            {
                "cut": midpoint.cast("int"),
                **{name: F.sum(name).over(full_window) for name in SUM_FIELDS},
            }
        )
        .withColumn("score", when(is_valid, score).otherwise(0.0))
        .withColumn("best", F.max("score").over(Window.partitionBy(*node_key)))
    )
    best_df = top_k(
        candidates_df.filter(col("score") >= col("best") / _TIE_TOLERANCE_FACTOR),
        node_key,
        ["place", "bin"],
        1,
    )
    gain = when(
        col("score") > parent_score * _TIE_TOLERANCE_FACTOR, col("score") - parent_score
    ).otherwise(0.0)
    return best_df.withColumn("gain", gain).select(*MODEL_KEY, *_SPLIT_FIELDS)


def _split_scores(left_sums, node_sums, penalty):
    """Return a node's explained sum of squares with and without a split.

    The sums follow ``SUM_FIELDS`` order and may be NumPy arrays or Spark columns.
    """
    (_, left_weight, left_total), (_, weight, total) = left_sums, node_sums
    floor = _denominator_floor(weight, penalty)
    left_score = _explained_sum_of_squares(left_weight, left_total, floor)
    right_score = _explained_sum_of_squares(
        weight - left_weight, total - left_total, floor
    )
    return left_score + right_score, _explained_sum_of_squares(weight, total, floor)


def _explained_sum_of_squares(weight, total, floor):
    return total * total / (weight + floor)


def _denominator_floor(weight, penalty):
    """Return the penalty plus an epsilon that prevents division by zero.

    A child may be empty, or its weight may be below its sibling's rounding error.
    """
    return penalty + weight * 1e-15 + 1e-300


def _quantise_weighted_labels(sample: Sample) -> np.ndarray:
    """Return the weighted labels without the low-order bits that summing over a tree would lose.

    With integer weights all sums and differences are then exact, so equivalent splits stay tied.
    """
    weights = sample.weights.astype(float, copy=False)
    shift = np.ldexp(3.0, np.frexp(np.vecdot(weights, abs(sample.labels)))[1])[:, None]
    quantised = sample.labels + shift
    quantised -= shift
    quantised *= weights
    return quantised


def _compact_cell_indices(
    cells: np.ndarray, offsets: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of ``cells`` and ``offsets``, and each cell's position in it."""
    is_used = np.zeros(offsets.size * span, bool)
    positions = np.empty(offsets.size * span, int)
    is_used[cells.ravel()] = is_used[offsets] = True
    used_cells = np.flatnonzero(is_used)
    positions[used_cells] = np.arange(len(used_cells))
    return used_cells, positions.take(cells.ravel())


def _iter_histogram_rows(sample: Callable[[Block], Sample], level: int, block: Block):
    trees = Trees(block, sample(block))
    for histograms in trees.histograms(level):
        yield {
            "penalty": trees.sample.penalty,
            "cells": histograms.rows(histograms.sums[0] > 0),
        }
