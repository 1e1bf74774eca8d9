"""Compare linear, polynomial and support vector regression against reference solvers."""

from functools import partial

import numpy as np
import pytest
from hypothesis import settings
from rentlens.schemas import MODEL_FEATURES, TARGETS
from tests import plain_models
from tests.compare import to_pandas_df

pytestmark = pytest.mark.odd_results(
    "linear_regression_fit",
    "linear_regression_residuals",
    "regression_metrics",
    "ridge_search",
    "poly_ridge_search",
    "lasso_search",
    "poly_lasso_search",
    "linear_svr_search",
    "rbf_svr_search",
)


@pytest.fixture(scope="module")
def result(odd_results):
    return lambda name: to_pandas_df(odd_results[name])


@pytest.fixture(scope="module")
def cities(odd_dir):
    return plain_models.load_scaled_examples_by_city(odd_dir)


def close(expected, tolerance=1e-6):
    return pytest.approx(expected, rel=tolerance, abs=tolerance, nan_ok=True)


def assert_only_best_is_flagged(candidates, flag_column, sort_columns, ascending):
    for _, city_df in candidates.groupby("city"):
        flags = city_df.sort_values(sort_columns, ascending=ascending)[
            flag_column
        ].tolist()
        assert flags == [True] + [False] * (len(city_df) - 1)


def test_least_squares_fit_and_residuals(result, cities):
    coefs = result("linear_regression_fit").set_index(["city", "term"]).coefficient
    residuals = result("linear_regression_residuals").set_index(["city", "id"])
    assert len(coefs) == 9 * len(cities) and "uniform" in cities
    assert (coefs["uniform"].drop("intercept") == 0).all()
    for city, city_df in cities.items():
        train = city_df[city_df.fold >= 0]
        test = city_df[city_df.fold < 0]
        predict = plain_models.ridge(np.stack(train.x), train.y.to_numpy())
        assert coefs[city, "intercept"] == close(train.y.mean())
        expected_coefs = predict(np.eye(8)) - predict(np.zeros(8))
        assert coefs[city][list(MODEL_FEATURES)].tolist() == close(expected_coefs)
        expected_residuals = test.y.to_numpy() - predict(np.stack(test.x))
        assert residuals.loc[city].residual[test.id].tolist() == close(
            expected_residuals
        )


@pytest.mark.parametrize("target", TARGETS)
def test_regression_metrics(result, odd_dir, target):
    metrics = result("regression_metrics").set_index(["target", "city"]).loc[target]
    for city, city_df in plain_models.load_scaled_examples_by_city(
        odd_dir, target
    ).items():
        expected = plain_models.evaluate_model(city_df, plain_models.ridge)
        for name in ("test_mae", "test_mse", "test_r2", "cv_r2", "cv_mae"):
            assert metrics.loc[city, name.removeprefix("test_")] == close(
                expected[name]
            )


@pytest.mark.parametrize(
    ("name", "count"), [("ridge_search", 10), ("poly_ridge_search", 38)]
)
def test_ridge_search_metrics_match_reference(result, cities, name, count):
    candidates = result(name)
    assert len(candidates) == count * len(cities)
    for row in candidates.to_dict("records"):
        fit = partial(plain_models.ridge, alpha=row["alpha"])
        expected = plain_models.evaluate_model(
            cities[row["city"]], fit, row.get("degree", 1)
        )
        for metric in expected.keys() & row.keys():
            assert row[metric] == close(expected[metric])


def test_best_candidates_follow_tie_breaking_rules(result):
    assert_only_best_is_flagged(
        result("ridge_search").round(9), "is_best", ["cv_r2", "alpha"], [0, 1]
    )
    assert_only_best_is_flagged(
        result("lasso_search"), "is_best", ["cv_r2", "alpha"], [0, 1]
    )
    ridge_df = result("poly_ridge_search").round(9)
    lasso_df = result("poly_lasso_search")
    assert_only_best_is_flagged(
        ridge_df, "best_by_r2", ["cv_r2", "degree", "alpha"], [0, 1, 1]
    )
    assert_only_best_is_flagged(
        ridge_df, "best_by_mae", ["cv_mae", "degree", "alpha"], True
    )
    for metric, candidates in lasso_df.groupby("metric"):
        sort_columns = ["cv_score", "alpha", "degree"]
        assert_only_best_is_flagged(
            candidates, "is_best", sort_columns, [metric == "mae", 1, 1]
        )
    for name in ("linear_svr_search", "rbf_svr_search"):
        assert_only_best_is_flagged(
            result(name), "is_best", ["cv_r2", "c", "epsilon"], [0, 1, 1]
        )


def test_lasso_search_objectives_match_reference(result, cities):
    linear_df = result("lasso_search")
    poly_df = result("poly_lasso_search")
    assert (len(linear_df), len(poly_df)) == (10 * len(cities), 67 * len(cities))
    degree_one_objectives = (
        poly_df[poly_df.degree == 1].set_index(["city", "alpha"]).objective
    )
    for row in linear_df[linear_df.alpha.isin([0.1, 1.9])].itertuples():
        train = cities[row.city].query("fold >= 0")
        reference = plain_models.fit_lasso(
            np.stack(train.x), train.y.to_numpy(), row.alpha
        )
        assert row.objective == close(reference.objective)
        assert degree_one_objectives[row.city, row.alpha] == close(reference.objective)


def optimal_svr_objective(df, is_linear, c, epsilon):
    train = df[df.fold >= 0]
    x = np.stack(train.x)
    gamma = None if is_linear else 1 / max((np.ptp(x, axis=0) > 0).sum(), 1)
    return plain_models.fit_svr(x, train.y.to_numpy(), c, epsilon, gamma).objective


@pytest.mark.parametrize("name", ["linear_svr_search", "rbf_svr_search"])
def test_svr_search_objectives_are_within_tolerance_of_optimum(result, cities, name):
    candidates = result(name)
    assert len(candidates) == 25 * len(cities)
    for row in candidates.itertuples():
        minimum = optimal_svr_objective(
            cities[row.city], "linear" in name, row.c, row.epsilon
        )
        assert minimum * (1 - 1e-6) - 1e-9 <= row.objective <= minimum * 1.003 + 1e-9
