"""Queries that tune, fit and compare revenue models in every city that can be modelled."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.features.inputs import standardize
from rentlens.models import (
    adaboost,
    boosting,
    comparison,
    decision_tree,
    forest,
    knn,
    linear,
    polynomial,
    svr,
)
from rentlens.models.ensembles import score_ensemble
from rentlens.models.evaluation import residuals
from rentlens.models.examples import Examples, to_examples
from rentlens.queries import raw
from rentlens.queries.features import model_inputs
from rentlens.schemas import MODEL_FEATURES, TARGETS
from rentlens.session import run_concurrently

_TWO_METRIC_SEARCH = (
    "cv_r2",
    "cv_mae",
    "test_r2",
    "test_mae",
    "best_by_r2",
    "best_by_mae",
)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of each city's least-squares model."""
    return linear.coefficients(
        linear.fit_linear(_scaled_examples(spark, data_dir)), MODEL_FEATURES
    )


def linear_regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test set revenue for the least-squares models."""
    examples = _scaled_examples(spark, data_dir)
    models = linear.fit_linear(examples)
    return residuals(linear.predict_linear(examples.test, models, examples.width))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test and cross-validation metrics of the least-squares models for both targets."""
    examples = to_examples(standardize(model_inputs(spark, data_dir)), targets=TARGETS)
    return linear.score_linear(examples, linear.fit_linear(examples)).selectExpr(
        "city",
        "target",
        "n_test",
        "test_mae AS mae",
        "test_mse AS mse",
        "sqrt(test_mse) AS rmse",
        "test_r2 AS r2",
        "cv_r2",
        "cv_mae",
    )


def ridge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ridge regression by cross-validation."""
    scores = linear.ridge_search(_scaled_examples(spark, data_dir))
    return scores.select("city", "alpha", "cv_r2", "test_r2", "is_best")


def lasso_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune lasso regression by cross-validation."""
    scores = linear.lasso_search(_scaled_examples(spark, data_dir))
    return scores.select("city", "alpha", "objective", "cv_r2", "test_r2", "is_best")


def poly_ridge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune polynomial ridge regression by R2 and by mean absolute error (MAE)."""
    scores = polynomial.poly_ridge_search(_scaled_examples(spark, data_dir))
    return scores.select("city", "degree", "alpha", *_TWO_METRIC_SEARCH)


def poly_lasso_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune polynomial lasso regression with separate searches for R2 and MAE."""
    inputs = standardize(model_inputs(spark, data_dir))

    def run_search(metric: str) -> DataFrame:
        examples = to_examples(inputs, fold_count=polynomial.POLY_LASSO_FOLDS[metric])
        return polynomial.poly_lasso_search(examples, metric)

    searches = {metric: partial(run_search, metric) for metric in ("r2", "mae")}
    by_r2, by_mae = run_concurrently(spark, searches).values()
    score_columns = ("n_train", "objective", "cv_score", "test_score", "is_best")
    return by_r2.unionByName(by_mae).select(
        "city", "metric", "degree", "alpha", *score_columns
    )


def linear_svr_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune linear support vector regression by cross-validation."""
    scores = svr.linear_svr_search(_scaled_examples(spark, data_dir))
    return scores.select(
        "city", "c", "epsilon", "objective", "cv_r2", "test_r2", "is_best"
    )


def rbf_svr_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune support vector regression with an RBF kernel by cross-validation."""
    return svr.rbf_svr_search(_scaled_examples(spark, data_dir)).select(
        "city", "c", "epsilon", "n_train", "objective", "cv_r2", "test_r2", "is_best"
    )


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test listing's revenue from its three nearest neighbours in the training set."""
    return residuals(knn.knn_predictions(_scaled_examples(spark, data_dir))).drop(
        "residual"
    )


def approx_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours and the prediction for each test listing."""
    return knn.approximate_knn_predictions(_scaled_examples(spark, data_dir))


def knn_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KNN test error for each k from 1 to 29 and flag the best k."""
    scores = knn.knn_sweep(_scaled_examples(spark, data_dir))
    return scores.select("city", "k", "test_mse", "test_r2", "is_best")


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the number of neighbours by cross-validated R2 and MAE."""
    return knn.knn_search(_scaled_examples(spark, data_dir)).select(
        "city", "k", *_TWO_METRIC_SEARCH
    )


def knn_tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test set revenue for KNN with k tuned by MAE."""
    return residuals(knn.tuned_knn_predictions(_scaled_examples(spark, data_dir)), "k")


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient-boosted trees and evaluate them on the test set."""
    examples = to_examples(model_inputs(spark, data_dir))
    return boosting.boosted_trees_predictions(
        examples, boosting.tune_boosted_trees(examples)
    )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest and evaluate it on the test set."""
    examples = to_examples(model_inputs(spark, data_dir))
    return forest.random_forest_predictions(
        examples, forest.tune_random_forest(examples)
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and apply a decision tree on all listings, as a sanity check of the features."""
    examples = to_examples(model_inputs(spark, data_dir), hold_out_test=False)
    candidates = decision_tree.score_decision_trees(examples)
    return decision_tree.decision_tree_predictions(examples, candidates)


def adaboost_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and apply AdaBoost on all listings, using all encoded features."""
    examples = comparison.selection_examples(
        comparison.encode_inputs(raw.curated(spark, data_dir))
    )
    return adaboost.adaboost_predictions(examples, adaboost.tune_adaboost(examples))


def boosted_trees_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation scores of the 50 gradient boosting candidates."""
    examples = to_examples(model_inputs(spark, data_dir))
    return score_ensemble(examples, boosting.Boosting, boosting.BOOSTING_GRID).drop(
        "target"
    )


def random_forest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation scores of the 81 random forest candidates."""
    examples = to_examples(model_inputs(spark, data_dir))
    return score_ensemble(examples, forest.Forest, forest.FOREST_GRID).drop("target")


def decision_tree_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation scores of the 36 decision tree candidates."""
    examples = to_examples(model_inputs(spark, data_dir), hold_out_test=False)
    return decision_tree.score_decision_trees(examples).drop("target")


def adaboost_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation scores of the six AdaBoost candidates."""
    examples = comparison.selection_examples(
        comparison.encode_inputs(raw.curated(spark, data_dir))
    )
    return score_ensemble(examples, adaboost.AdaBoost, adaboost.ADABOOST_GRID).drop(
        "target"
    )


def select_features_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's encoded features by importance for revenue and flag the top 20."""
    matrix = comparison.encode_inputs(raw.curated(spark, data_dir))
    tuned = adaboost.tune_adaboost(comparison.selection_examples(matrix))
    return adaboost.rank_features(tuned.trees, matrix.names).drop("position")


def selected_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of each city's 20 most important features."""
    selection = comparison.select_features(raw.curated(spark, data_dir))
    return comparison.selected_feature_correlations(selection)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train nine model types on the eight features and rank them on the same test set."""
    ranked = comparison.model_leaderboard(model_inputs(spark, data_dir))
    return ranked.select("city", "model", "n_test", "test_r2", "rank")


def model_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study: encode, select 20 features, split, scale, tune and compare nine models."""
    selection = comparison.select_features(raw.curated(spark, data_dir))
    return comparison.model_selection_study(selection)


def study_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted test set revenue for four of the study's 20-feature models."""
    return comparison.study_residuals(
        comparison.select_features(raw.curated(spark, data_dir))
    )


def _scaled_examples(spark: SparkSession, data_dir: str) -> Examples:
    return to_examples(standardize(model_inputs(spark, data_dir)))
