"""Common input format for all models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, when

from rentlens.operators.columns import array_of
from rentlens.schemas import MODEL_FEATURES
from rentlens.scratch import materialize

# A separate model is trained for each city and target.
MODEL_KEY = ("city", "target")
MODEL_KEY_SCHEMA = "city string, target string"

# Fold id of test listings. Each fold's fit is trained on the other training folds and scored on
# that fold, so the fit for TEST_FOLD is the final one: it is trained on all training listings.
TEST_FOLD = -1


@dataclass(frozen=True)
class Examples:
    """Materialized examples with columns (city, target, id, fold, x, y).

    ``x`` is an array of ``width`` features; ``width`` is None if it differs between cities.
    Training listings have a fold from 0 to ``fold_count - 1``.
    """

    rows: DataFrame
    width: int | None
    fold_count: int = 5

    @property
    def train_folds(self) -> list[int]:
        return list(range(self.fold_count))

    @property
    def all_folds(self) -> list[int]:
        return [TEST_FOLD, *self.train_folds]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("fold") != TEST_FOLD)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("fold") == TEST_FOLD)


def to_examples(
    inputs: DataFrame,
    features: Sequence[str] | Column = MODEL_FEATURES,
    targets: Sequence[str] = ("revenue",),
    fold_count: int = 5,
    hold_out_test: bool = True,
) -> Examples:
    """Convert model inputs to examples. ``features`` is a list of column names or an array column.

    If ``hold_out_test`` is False, test listings are treated as training listings.
    """
    fold = col(f"fold{fold_count}")
    if hold_out_test:
        fold = when(col("split") == "test", TEST_FOLD).otherwise(fold)
    num_features = None if isinstance(features, Column) else len(features)
    x = features if isinstance(features, Column) else array_of(features)
    labels = array_of(f"struct('{name}' AS target, {name} AS y)" for name in targets)
    df = inputs.select("city", "id", fold.alias("fold"), x.alias("x"), inline(labels))
    return Examples(materialize(df, "examples"), num_features, fold_count)
