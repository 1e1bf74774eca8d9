"""Train/test splitting, cross-validation folds and feature scaling."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, count_if, lit, when

from rentlens.functions.parsing import ZERO_TOLERANCE
from rentlens.operators.columns import array_of
from rentlens.operators.joins import lookup_join
from rentlens.schemas import MODEL_FEATURES, TARGETS

SEED = 2022
TEST_PERCENT = 30
MIN_TRAIN_LISTINGS = 10

MODEL_COLUMNS = (*MODEL_FEATURES, *TARGETS)
SPLIT_COLUMNS = ("split", "fold5", "fold3")


def assign_split(
    listings: DataFrame, seed: int = SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add ``split``, ``fold5`` and ``fold3`` from a deterministic hash of the seed and listing id.

    Assignments are unaffected by partitioning or by adding or removing other listings.
    """

    def build_hash_sql(salt: str) -> str:
        return (
            f"bigint(conv(left(md5(concat('{seed}:{salt}:', string(id))), 8), 16, 10))"
        )

    return listings.selectExpr(
        "*",
        f"if({build_hash_sql('split')} % 100 < {test_percent}, 'test', 'train') AS split",
        f"int({build_hash_sql('fold')} % 5) AS fold5",
        f"int({build_hash_sql('fold')} % 3) AS fold3",
    )


def check_city_readiness(curated: DataFrame) -> DataFrame:
    """Return each city's n_train, n_test and ``obstacle`` (why it cannot be modelled, or null)."""
    n_train, n_test = (count_if(col("split") == split) for split in ("train", "test"))
    null_cols = array_of(
        f"if(count({name}) < count(*), '{name}', NULL)" for name in MODEL_COLUMNS
    )
    null_cols_text = array_join(null_cols, ", ")
    skip_reason = (
        when(
            n_train < MIN_TRAIN_LISTINGS,
            f"fewer than {MIN_TRAIN_LISTINGS} train listings",
        )
        .when(n_test == 0, "no test listing")
        .when(null_cols_text != "", concat(lit("no values for "), null_cols_text))
    )
    return (
        assign_split(curated)
        .groupBy("city")
        .agg(
            n_train.alias("n_train"),
            n_test.alias("n_test"),
            skip_reason.alias("obstacle"),
        )
    )


def model_inputs(
    curated: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Return the split, folds and ``columns`` for listings in cities that pass the readiness check.

    ``curated`` is scanned more than once, so it should be materialized.
    """
    ready_cities = (
        check_city_readiness(curated).filter("obstacle IS NULL").select("city")
    )
    eligible = lookup_join(
        curated, ready_cities, ["city"], spread_by=["id"], how="left_semi"
    )
    return assign_split(eligible).selectExpr("city", "id", *SPLIT_COLUMNS, *columns)


def standardize(
    inputs: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Scale features to z-scores using each city's training mean and population standard deviation.

    Features that are constant in the city's training set are centred but not scaled.
    """
    means = array_of(f"avg({name})" for name in features).alias("means")
    stddevs = array_of(f"stddev_pop({name})" for name in features).alias("deviations")
    train_stats = inputs.filter("split = 'train'").groupBy("city").agg(means, stddevs)

    def build_z_score_sql(name: str) -> str:
        i = features.index(name)
        z = f"({name} - means[{i}]) / if(deviations[{i}] < {ZERO_TOLERANCE}, 1, deviations[{i}])"
        return f"if(abs({z}) < {ZERO_TOLERANCE}, 0, {z}) AS {name}"

    return lookup_join(inputs, train_stats, ["city"], spread_by=["id"]).selectExpr(
        *[
            build_z_score_sql(name) if name in features else name
            for name in inputs.columns
        ]
    )


def polynomial_terms(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Return the feature indices of every polynomial term up to ``degree``, lowest degree first."""
    return [
        factors
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(range(n_features), term_degree)
    ]


def polynomial_features(
    scaled: DataFrame, features: Sequence[str] = MODEL_FEATURES, degree: int = 3
) -> DataFrame:
    """Return one (city, id, term, degree, value) row per listing and polynomial term."""
    terms = ", ".join(
        f"struct('{'*'.join(features[i] for i in factors)}' AS term,"
        f" array({', '.join(map(str, factors))}) AS factors)"
        for factors in polynomial_terms(len(features), degree)
    )
    product = " * ".join(f"coalesce(x[get(factors, {i})], 1)" for i in range(degree))
    return (
        scaled.select("city", "id", array_of(features).alias("x"))
        .selectExpr("*", f"inline(array({terms}))")
        .selectExpr(
            "city", "id", "term", "size(factors) AS degree", f"{product} AS value"
        )
    )
