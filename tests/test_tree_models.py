"""Test tree models against exhaustive split search, across blocks, and on held-out listings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import arrays_zip, posexplode

from rentlens.models import decision_tree
from rentlens.models.stored_trees import weighted_mean, weighted_median, weighted_sum
from tests import plain_models
from tests.compare import to_pandas_df, assert_same_rows
from tests.market import create_examples, create_df, generate_regression_data

CANDIDATE_SCHEMA = "city string, target string, max_depth int, min_split int, min_leaf int, cv_r2 double"
EXACT_SPLIT_BINS = 1024
PREDICTION_QUERIES = (
    "boosted_trees_predictions",
    "random_forest_predictions",
    "decision_tree_predictions",
    "adaboost_predictions",
)
COMBINERS = {
    "boosting": weighted_sum,
    "forest": weighted_mean,
    "adaboost": weighted_median,
}


def explode_nodes(trees):
    nodes = posexplode(arrays_zip("feature", "threshold", "left", "value", "gain"))
    return (
        trees.select("city", "tree", "weight", nodes).select("*", "col.*").drop("col")
    )


def r2_by_city(predictions: pd.DataFrame) -> pd.Series:
    mse = (
        ((predictions.actual - predictions.predicted) ** 2)
        .groupby(predictions.city)
        .mean()
    )
    return 1 - mse / predictions.groupby("city").actual.var(ddof=0)


@pytest.mark.sample_results(*PREDICTION_QUERIES)
@pytest.mark.parametrize("name", PREDICTION_QUERIES)
def test_tuned_models_beat_mean_baseline_in_most_cities(sample_results, name):
    predictions = to_pandas_df(sample_results[name])
    assert (
        predictions.city.nunique() > 10
        and not predictions.duplicated(["city", "id"]).any()
    )
    assert (r2_by_city(predictions) > 0.3).mean() > 0.5
    assert (predictions.groupby("city").cv_r2.first() > 0).mean() > 0.5


@pytest.mark.sample_results("select_features_by_importance")
def test_price_and_availability_rank_high_in_feature_importance(sample_results):
    ranking = to_pandas_df(sample_results["select_features_by_importance"])
    both_in_top = []
    assert not ranking.feature.isin(["revenue", "booking_rate"]).any()
    for _, rows in ranking.groupby("city"):
        rows = rows.sort_values(["importance", "feature"], ascending=[False, True])
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1))
        assert rows.selected.tolist() == (rows["rank"] <= 20).tolist()
        assert rows.importance.sum() == pytest.approx(1) and rows.importance.min() >= 0
        top_features = rows.feature.head(5).str
        both_in_top.append(
            top_features.startswith("price").any()
            and top_features.startswith("availability").any()
        )
    assert np.mean(both_in_top) > 0.5


def test_decision_tree_matches_exhaustive_search(spark):
    city_params = {"shallow": (3, 2, 3), "pruned": (None, 10, 1), "full": (None, 2, 1)}
    rows = generate_regression_data(dict.fromkeys(city_params, 90))
    candidates = create_df(
        spark,
        CANDIDATE_SCHEMA,
        [(city, "revenue", *params, 0.5) for city, params in city_params.items()],
    )
    predictions = to_pandas_df(
        decision_tree.decision_tree_predictions(
            create_examples(spark, rows), candidates
        )
    )
    for city, (depth, *min_samples) in city_params.items():
        train = rows[(rows.city == city) & (rows.fold >= 0)].sort_values("id")
        expected = plain_models.tree(
            np.stack(train.x), train.y.to_numpy(), depth or 30, *min_samples
        )
        actual = predictions[predictions.city == city].sort_values("id").predicted
        assert actual.tolist() == pytest.approx(expected)


def test_distributed_splits_match_single_task_splits_with_many_duplicates(spark):
    rows = generate_regression_data({"varied": 1300, "copies": 1300})
    rows["x"] = [np.full(4, 9.0) if i > 1700 else x for i, x in enumerate(rows.x)]
    small_task_session = spark.newSession()
    small_task_session.conf.set("spark.rentlens.taskRows", "500")
    single_task, distributed = (
        create_examples(session, rows) for session in (spark, small_task_session)
    )
    candidates = decision_tree.score_decision_trees(single_task).toArrow()
    assert_same_rows(decision_tree.score_decision_trees(distributed), candidates)
    assert_same_rows(
        decision_tree.decision_tree_predictions(
            distributed, small_task_session.createDataFrame(candidates)
        ),
        decision_tree.decision_tree_predictions(
            single_task, spark.createDataFrame(candidates)
        ),
    )


def test_weighted_median():
    values = np.array([[1.0, 9.0], [2.0, 8.0], [3.0, 7.0]])
    assert weighted_median(values, np.array([1, 1, 3])).tolist() == [3, 7]
    assert weighted_median(values, np.array([2, 1, 2])).tolist() == [2, 8]
