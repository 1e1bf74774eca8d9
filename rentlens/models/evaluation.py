"""Cross-validation metrics, test metrics, and model selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from rentlens.functions.parsing import ZERO_TOLERANCE
from rentlens.models.examples import MODEL_KEY, TEST_FOLD, Examples
from rentlens.operators.ranking import top_k

# Scores that are equal when rounded to this many decimal places are treated as tied.
SCORE_DECIMALS = 9

# Schema of a fit's error sums over its held-out rows.
ERROR_SUMS_SCHEMA = "fold int, squared double, absolute double"


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the ``squared`` and ``absolute`` errors between ``predicted`` and ``y``."""
    error = col("y") - col("predicted")
    return predictions.withColumns({"squared": error * error, "absolute": F.abs(error)})


def residuals(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each listing's actual value, prediction, and residual, followed by ``extra_cols``."""
    residual = (col("y") - col("predicted")).alias("residual")
    actual = col("y").alias("actual")
    return predictions.select("city", "id", actual, "predicted", residual, *extra_cols)


def score_candidates(
    errors: DataFrame, examples: Examples, param_cols: Sequence[str]
) -> DataFrame:
    """Aggregate errors into one row of scores per model key and candidate.

    ``errors`` contains the model key, ``param_cols``, the held-out ``fold``, and its ``squared``
    and ``absolute`` errors, either per listing or as partial sums. It may also contain partial
    sums of an ``objective``, which is reported for the final fit.

    The output includes n_train, n_test, test_mae, test_mse, test_r2, cv_r2 and cv_mae. R2 is null
    when the labels are constant, and the CV scores are unweighted means over the training folds.
    """
    sum_cols = [
        name for name in ("squared", "absolute", "objective") if name in errors.columns
    ]
    totals = errors.groupBy(*MODEL_KEY, *param_cols, "fold").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    is_test = col("fold") == TEST_FOLD
    n = col("n")
    variance = col("variance")
    fold_stats = (
        examples.rows.groupBy(*MODEL_KEY, "fold")
        .agg(count("*").alias("n"), var_pop("y").alias("variance"))
        .withColumn(
            "n_train", F.sum(when(~is_test, n)).over(Window.partitionBy(*MODEL_KEY))
        )
        .filter(is_test | (n < col("n_train")))
    )
    mae = col("absolute") / n
    mse = col("squared") / n
    r2 = when(sqrt(variance) >= ZERO_TOLERANCE, 1 - try_divide(mse, variance))
    test_metrics = {"n_test": n, "test_mae": mae, "test_mse": mse, "test_r2": r2}
    if "objective" in sum_cols:
        test_metrics["objective"] = col("objective")
    return (
        totals.join(fold_stats, [*MODEL_KEY, "fold"], "left")
        .repartition(*MODEL_KEY)
        .groupBy(*MODEL_KEY, *param_cols)
        .agg(
            F.max("n_train").alias("n_train"),
            *[
                F.max(when(is_test, value)).alias(name)
                for name, value in test_metrics.items()
            ],
            _ordered_mean(when(~is_test, r2)).alias("cv_r2"),
            _ordered_mean(when(~is_test, mae)).alias("cv_mae"),
        )
    )


def score_desc(score_col: str, decimals: int | None = SCORE_DECIMALS) -> Column:
    return _round_score(score_col, decimals).desc_nulls_last()


def score_asc(score_col: str, decimals: int | None = SCORE_DECIMALS) -> Column:
    return _round_score(score_col, decimals).asc_nulls_last()


def is_top_ranked(*order_by: Column | str) -> Column:
    """Flag the single candidate per model key that ranks first by ``order_by``."""
    return row_number().over(Window.partitionBy(*MODEL_KEY).orderBy(*order_by)) == 1


def select_best_candidates(scores: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Select the highest-cv_r2 candidate per model key, breaking ties by smaller parameters."""
    order_by = [score_desc("cv_r2"), *[asc_nulls_last(name) for name in param_cols]]
    return top_k(scores, MODEL_KEY, order_by, 1).drop("rank")


def _round_score(score_col: str, decimals: int | None) -> Column:
    return col(score_col) if decimals is None else F.round(score_col, decimals)


def _ordered_mean(fold_score: Column) -> Column:
    """Average the few fold scores in sorted order so equal candidates get bit-identical means."""
    scores = sort_array(collect_list(fold_score))
    return try_divide(aggregate(scores, lit(0.0), lambda acc, x: acc + x), size(scores))
