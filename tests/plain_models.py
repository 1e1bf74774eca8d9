"""Reference implementations of the models and cross-validation, used as test oracles."""

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from rentlens.schemas import MODEL_FEATURES
from tests.market import run_sql


def load_scaled_examples_by_city(
    data_dir, target: str = "revenue"
) -> dict[str, pd.DataFrame]:
    """Return the (id, fold, x, y) rows for each modelled city, computed with DuckDB."""
    scaled = run_sql(data_dir, "standardize_features").to_pandas()
    scaled["x"] = list(scaled[list(MODEL_FEATURES)].to_numpy())
    df = (
        run_sql(data_dir, "model_inputs").to_pandas().merge(scaled[["city", "id", "x"]])
    )
    df = df.assign(fold=df.fold5.where(df.split == "train", -1), y=df[target])
    return dict(list(df.groupby("city")))


def build_design_matrix(df: pd.DataFrame, degree: int = 1) -> np.ndarray:
    x = np.stack(df.x)
    degrees = range(1, degree + 1)
    terms = [term for d in degrees for term in combinations_with_replacement(x.T, d)]
    return np.column_stack([np.prod(term, axis=0) for term in terms])


def evaluate_model(
    df: pd.DataFrame, fit: Callable, degree: int = 1
) -> dict[str, float]:
    """Compute test and cross-validation metrics. ``fit(x, y)`` must return a predict function."""
    x = build_design_matrix(df, degree)
    y = df.y.to_numpy()
    folds = df.fold.to_numpy()
    metrics_by_fold = {}
    for fold in np.unique(folds):
        train = (folds >= 0) & (folds != fold)
        held_out = folds == fold
        errors = y[held_out] - fit(x[train], y[train])(x[held_out])
        mse, y_std = np.mean(errors**2), y[held_out].std()
        r2 = 1 - mse / y_std**2 if y_std >= 1e-9 else np.nan
        metrics_by_fold[fold] = {"mae": np.mean(abs(errors)), "mse": mse, "r2": r2}
    metrics = pd.DataFrame(metrics_by_fold).T
    test_metrics = metrics[metrics.index < 0].mean()
    cv_metrics = metrics[metrics.index >= 0].mean()
    return {**test_metrics.add_prefix("test_"), **cv_metrics.add_prefix("cv_")}


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> Callable:
    x_mean = x.mean(axis=0)
    x_centred = np.where(np.ptp(x, axis=0) > 0, x - x_mean, 0)
    x_augmented = np.vstack([x_centred, np.sqrt(alpha) * np.eye(x.shape[1])])
    coefs = np.linalg.lstsq(
        x_augmented, np.append(y - y.mean(), 0 * x_mean), rcond=1e-10
    )[0]
    return lambda x_new: y.mean() + (x_new - x_mean) @ coefs


def fit_lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> Callable:
    """Fit a lasso by coordinate descent and return a predictor with an ``objective`` attribute."""
    x_mean = x.mean(axis=0)
    x_centred = x - x_mean
    coefs = np.zeros(x.shape[1])
    residual = y - y.mean()
    variances = x_centred.var(axis=0)
    for _ in range(20_000):
        prev_coefs = coefs.copy()
        for j in np.flatnonzero(variances > 1e-12):
            rho = x_centred[:, j] @ residual / len(y) + variances[j] * coefs[j]
            coefs[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / variances[j]
            residual = residual - x_centred[:, j] * (coefs[j] - prev_coefs[j])
        if abs(coefs - prev_coefs).max() < 1e-9:
            break

    def predict(x_new):
        return y.mean() + (x_new - x_mean) @ coefs

    predict.objective = np.mean(residual**2) / 2 + alpha * abs(coefs).sum()
    return predict


def fit_svr(
    x: np.ndarray, y: np.ndarray, c: float, epsilon: float, gamma: float | None
) -> Callable:
    """Fit an SVR by sequential minimal optimisation (RBF kernel, or linear without ``gamma``).

    The returned function exposes the dual optimum as ``objective``, which is a lower bound on
    the primal objective of any fit.
    """

    def compute_kernel(x_new):
        return (
            np.exp(-gamma * ((x_new[:, None] - x) ** 2).sum(axis=2))
            if gamma
            else x_new @ x.T
        )

    kernel = compute_kernel(x)
    duals = np.zeros(len(y))
    gradient = y.astype(float)
    for _ in range(200_000):
        grad_up = np.where(
            duals < c - 1e-15,
            gradient - np.where(duals >= 0, epsilon, -epsilon),
            -np.inf,
        )
        grad_down = np.where(
            duals > 1e-15 - c, gradient - np.where(duals > 0, epsilon, -epsilon), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-4:
            break
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_steps = [
            (c if duals[i] >= 0 else 0) - duals[i],
            duals[j] + (c if duals[j] <= 0 else 0),
        ]
        step = min((grad_up[i] - grad_down[j]) / curvature, *max_steps)
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])

    def predict(x_new):
        return compute_kernel(x_new) @ duals + (grad_up[i] + grad_down[j]) / 2

    predict.objective = (
        duals @ y - epsilon * abs(duals).sum() - duals @ kernel @ duals / 2
    )
    return predict


def tree(
    x, y, max_depth, min_split=2, min_leaf=1, l2_penalty=0, weights=None
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its fitted values.

    ``min_split`` and ``min_leaf`` are unweighted row counts.
    """
    weights = np.ones(len(y)) if weights is None else weights

    def score_node(mask):
        return (weights * y)[mask].sum() ** 2 / (weights[mask].sum() + l2_penalty)

    fitted = np.full(len(y), weights @ y / (weights.sum() + l2_penalty))
    splits = [column <= value for column in x.T for value in np.unique(column)]
    splits = [left for left in splits if min_leaf <= left.sum() <= len(y) - min_leaf]
    if max_depth > 0 and len(y) >= min_split and splits:
        left = max(splits, key=lambda mask: score_node(mask) + score_node(~mask))
        if score_node(left) + score_node(~left) > score_node(...):
            child_params = (max_depth - 1, min_split, min_leaf, l2_penalty)
            for mask in (left, ~left):
                fitted[mask] = tree(x[mask], y[mask], *child_params, weights[mask])
    return fitted
