"""Tests for the model leaderboard and model selection study on tiny and degenerate cities."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.compare import to_pandas_df
from tests.market import run_sql

CANDIDATE_COUNTS = {
    "boosted_trees": 50,
    "random_forest": 81,
    "decision_tree": 36,
    "adaboost": 6,
}
BEST_CANDIDATE_FILTERS = {
    "ridge": "is_best",
    "lasso": "is_best",
    "linear_svr": "is_best",
    "poly_ridge": "best_by_r2",
    "knn": "k == 3",
    "poly_lasso": "is_best and metric == 'r2'",
}
PREDICTION_QUERIES = {
    "linear": "linear_regression_residuals",
    "boosted_trees": "boosted_trees_predictions",
    "random_forest": "random_forest_predictions",
}

pytestmark = pytest.mark.odd_results(
    "model_leaderboard",
    "model_selection_study",
    "study_residuals",
    "selected_feature_correlations",
    "linear_regression_residuals",
    *[f"{model}_search" for model in BEST_CANDIDATE_FILTERS],
    *[
        f"{model}_{table}"
        for model in CANDIDATE_COUNTS
        for table in ("candidates", "predictions")
    ],
)


def expected_r2(predictions: pd.DataFrame) -> dict:
    variance = predictions.groupby("city").actual.var(ddof=0)
    mse = (predictions.residual**2).groupby(predictions.city).mean()
    return pytest.approx(
        (1 - mse / variance.where(variance >= 1e-18)).to_dict(), nan_ok=True
    )


def test_leaderboard_matches_individual_model_searches(odd_results):
    leaderboard = to_pandas_df(odd_results["model_leaderboard"])
    for _, rows in leaderboard.groupby("city"):
        ranks = rows.sort_values(["test_r2", "model"], ascending=[False, True])["rank"]
        assert ranks.tolist() == list(range(1, 10))
    scores = leaderboard.set_index(["model", "city"]).test_r2.sort_index()
    for model, condition in BEST_CANDIDATE_FILTERS.items():
        best = to_pandas_df(odd_results[f"{model}_search"]).query(condition)
        best = best.rename(columns={"test_score": "test_r2"})
        pd.testing.assert_series_equal(
            scores[model], best.set_index("city").test_r2.sort_index()
        )
    for model, name in PREDICTION_QUERIES.items():
        assert scores[model].to_dict() == expected_r2(to_pandas_df(odd_results[name]))
    assert set(leaderboard.model) == {*BEST_CANDIDATE_FILTERS, *PREDICTION_QUERIES}


def test_study_compares_nine_models_on_twenty_features(odd_results, odd_dir):
    study = to_pandas_df(odd_results["model_selection_study"])
    inputs = to_pandas_df(run_sql(odd_dir, "model_inputs"))
    assert study.groupby("city").model.nunique().to_dict() == dict.fromkeys(
        inputs.city, 9
    )
    n_test = inputs[inputs.split == "test"].groupby("city").size()
    assert study.n_test.tolist() == n_test[study.city].tolist()
    for features in map(json.loads, study.features):
        assert len(set(features) - {"revenue", "booking_rate"}) == 20


def test_study_residuals_reproduce_study_scores(odd_results):
    study = to_pandas_df(odd_results["model_selection_study"]).set_index(
        ["model", "city"]
    )
    for model, rows in to_pandas_df(odd_results["study_residuals"]).groupby("model"):
        assert rows.notna().all(axis=None) and not rows.duplicated(["city", "id"]).any()
        summary = study.loc[model.removesuffix("_tuned")]
        by_city = rows.groupby("city")
        assert by_city.size().to_dict() == summary.n_test.to_dict()
        assert (
            by_city.features.first().map(list).to_dict()
            == summary.features.map(json.loads).to_dict()
        )
        if model != "knn_tuned":
            assert summary.test_r2.to_dict() == expected_r2(rows)
            assert summary.parameters.to_dict() == by_city.parameters.first().to_dict()


def test_study_knn_matches_brute_force_on_selected_features(odd_results, odd_dir):
    residuals = to_pandas_df(odd_results["study_residuals"]).query(
        "model == 'knn_tuned'"
    )
    city = residuals.query("city > 'a' and city != 'uniform'").city.mode()[0]
    inputs = to_pandas_df(run_sql(odd_dir, "model_inputs"))
    train = inputs[(inputs.city == city) & (inputs.split == "train")].sort_values("id")
    cells = to_pandas_df(run_sql(odd_dir, "export_feature_matrix"))
    matrix = cells[cells.city == city].pivot(
        index="id", columns="feature", values="value"
    )
    scaled = matrix / matrix.loc[train.id].std(ddof=0).where(lambda std: std >= 1e-9, 1)
    for row in residuals[residuals.city == city].itertuples():
        x = scaled[row.features]
        order = np.argsort(
            ((x.loc[train.id] - x.loc[row.id]) ** 2).sum(axis=1).to_numpy()
        )
        nearest = train.revenue.to_numpy()[order[: json.loads(row.parameters)["k"]]]
        assert row.predicted == pytest.approx(nearest.mean())


def test_selected_feature_correlations_match_pandas_by_feature_name(
    odd_results, odd_dir
):
    cells = to_pandas_df(run_sql(odd_dir, "export_feature_matrix"))
    study = (
        to_pandas_df(odd_results["model_selection_study"])
        .groupby("city")
        .features.first()
    )
    for city, rows in to_pandas_df(
        odd_results["selected_feature_correlations"]
    ).groupby("city"):
        actual = rows.pivot(
            index="feature_a", columns="feature_b", values="correlation"
        )
        assert set(actual.index) == set(json.loads(study[city]))
        matrix = cells[cells.city == city].pivot(
            index="id", columns="feature", values="value"
        )
        expected = matrix.loc[:, matrix.std() >= 1e-9].corr().reindex_like(actual)
        assert actual.to_numpy() == pytest.approx(
            expected.to_numpy(), abs=1e-9, nan_ok=True
        )


@pytest.mark.parametrize("model", CANDIDATE_COUNTS)
def test_predictions_use_best_candidate(odd_results, model):
    candidates = to_pandas_df(odd_results[f"{model}_candidates"])
    predictions = to_pandas_df(odd_results[f"{model}_predictions"])
    assert set(candidates.groupby("city").size()) == {CANDIDATE_COUNTS[model]}
    selected = predictions[candidates.columns].drop_duplicates()
    assert (
        len(selected.round(9).merge(candidates.round(9))) == candidates.city.nunique()
    )
    best_cv_r2 = candidates.groupby("city").cv_r2.max()[selected.city]
    assert selected.cv_r2.tolist() == pytest.approx(best_cv_r2.tolist(), nan_ok=True)
    uniform = predictions[predictions.city == "uniform"]
    assert uniform.predicted.tolist() == pytest.approx(uniform.actual.tolist())
