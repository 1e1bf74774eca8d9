"""Tests for how training cost (Spark jobs, working tables) scales with tree and city size."""

import re
import tracemalloc
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from rentlens.models import cuts, stored_trees
from rentlens.models.blocks import BLOCK_ROWS, pack_blocks
from rentlens.models.cuts import SplitCandidates
from rentlens.models.growing import Sample, Trees
from rentlens.models.stored_trees import assemble_trees
from tests import plain_models
from tests.market import create_examples, generate_regression_data
from tests.plans import final_plan


@pytest.fixture(scope="module")
def two_blocks():
    rows = generate_regression_data({"large": 27_000, "small": 60})
    assert len(rows.query("city == 'large' and fold >= 0")) > BLOCK_ROWS
    return rows


@pytest.fixture
def summed(monkeypatch) -> list[int]:
    """Record the number of values accumulated in each histogram pass."""
    sizes = []

    def spy_add_at(histograms, indices, values):
        sizes.append(len(indices))
        np.add.at(histograms, indices, values)

    add = SimpleNamespace(at=spy_add_at, accumulate=np.add.accumulate)
    monkeypatch.setattr(cuts, "np", SimpleNamespace(**vars(np) | {"add": add}))
    return sizes


def test_trees_on_bundled_one_hot_features_match_exhaustive_search():
    rng = np.random.default_rng(7)
    category, level = rng.integers(0, 12, (2, 300))
    bins = np.column_stack(
        [category[:, None] == np.arange(12), level, 0 * level, level % 3]
    )
    y = category % 5 + level / 3 + rng.random(300)
    weights = rng.random((3, 300)) ** 8
    trees = Trees(
        {"bins": bins, "cuts": SplitCandidates(bins)}, Sample(weights, y, 4, min_leaf=3)
    )
    for fitted, sample_weights in zip(trees.at_leaves(trees.values), weights):
        assert fitted == pytest.approx(
            plain_models.tree(bins, y, 4, min_leaf=3, weights=sample_weights)
        )


def test_large_node_sums_two_features_per_histogram_pass(summed):
    rng = np.random.default_rng(8)
    n_bins = (40, 64, 30, 50, 20)
    bins = rng.integers(0, n_bins, (5000, 5))
    values = rng.random((2, 5000))
    is_left = np.hstack(
        [column[:, None] <= np.arange(n) for column, n in zip(bins.T, n_bins)]
    )
    assert SplitCandidates(bins).root_sums(values) == pytest.approx(values @ is_left)
    assert summed == [5000] * 3


def test_assemble_trees_extracts_node_ids_once(spark):
    key = ["'city' AS city", "'revenue' AS target", "0 AS tree", "1d AS weight"]
    fields = [
        "int(id) AS node",
        "0 AS feature",
        "0d AS threshold",
        "0d AS value",
        "1d AS gain",
    ]
    trees = assemble_trees(
        spark.range(1, 8).where("id NOT IN (4, 5)").selectExpr(*key, *fields)
    )
    assert trees.first().left == [1, 1, 3, 3, 4]
    assert len(re.findall(r"\.node\b", final_plan(trees))) == 1


def test_pack_blocks_sorts_each_block_once(spark):
    rows = generate_regression_data({"city": 30})
    blocks = pack_blocks(create_examples(spark, rows).rows)
    assert blocks.first().y == rows.sort_values("id").y.tolist()
    assert (
        blocks._jdf.queryExecution().optimizedPlan().toString().count("sort_array") == 1
    )


def test_prediction_reads_one_feature_per_level():
    comparison_sizes = []

    class SpyArray(np.ndarray):
        def __gt__(self, thresholds):
            comparison_sizes.append(self.size)
            return np.asarray(self) > thresholds

    stump = {
        "feature": [1, 0, 0],
        "threshold": [0.5, np.inf, np.inf],
        "left": [1, 1, 2],
    }
    model = pa.Table.from_pylist([{**stump, "value": [0.0, 3.0, 5.0], "weight": 2.0}])
    predicted = stored_trees._predict(
        model, np.eye(2).view(SpyArray), stored_trees.weighted_sum
    )
    assert predicted.tolist() == [6, 10] and comparison_sizes == [2]


def test_small_node_sums_all_features_in_one_histogram_pass(summed):
    rng = np.random.default_rng(12)
    n_bins = (40, 2, 2, 2, 64, 30, 1, 50, 2, 2)
    bins = rng.integers(0, n_bins, (900, len(n_bins)))
    values = rng.random((2, 900))
    is_left = np.hstack(
        [column[:, None] <= np.arange(n) for column, n in zip(bins.T, n_bins)]
    )
    assert SplitCandidates(bins).root_sums(values) == pytest.approx(values @ is_left)
    assert len(summed) == 1


def test_boosted_trees_skip_candidate_filtering_without_changing_splits(monkeypatch):
    rng = np.random.default_rng(10)
    bins = rng.integers(0, (40, 2, 1, 9), (400, 4)) * (1, 1, 1, 5)
    block = {"bins": bins, "cuts": SplitCandidates(bins)}
    y = bins[:, 3] + rng.integers(0, 9, (6, 400))
    train_mask = rng.random((6, 400)) < np.linspace(0, 1, 6)[:, None]
    filtered = Trees(block, Sample(train_mask.astype(float), y, 6, penalty=1.0))
    monkeypatch.delattr(Trees, "_choose")
    unfiltered = Trees(block, Sample(train_mask, y, 6, penalty=1.0))
    for name in ("cut", "gain", "sums", "leaves"):
        assert np.array_equal(getattr(unfiltered, name), getattr(filtered, name)), name
    assert np.array_equal(
        unfiltered.feature[unfiltered.gain > 0], filtered.feature[unfiltered.gain > 0]
    )


@pytest.mark.parametrize("offset", [0, -20, 1000])
def test_unfiltered_split_ranking_builds_same_trees_across_target_offsets(offset):
    rng = np.random.default_rng(13)
    bins = rng.integers(0, (60, 3, 12), (700, 3))[:, [0, 1, 2, 2]] * (1, 1, 5, 2)
    block = {"bins": bins, "cuts": SplitCandidates(bins)}
    train_mask = rng.random((20, 700)) < 0.8
    y = offset + 9 * bins[:, 2] + rng.integers(-50, 50, train_mask.shape)
    unfiltered, filtered = (
        Trees(block, Sample(weights, y, 6, penalty=1.0))
        for weights in (train_mask, train_mask.astype(float))
    )
    assert unfiltered.gain.any()
    for name in ("cut", "gain", "sums", "leaves"):
        assert np.array_equal(getattr(unfiltered, name), getattr(filtered, name)), name
