"""Market insights and statistics. Each function takes curated listings and returns chart data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DoubleType

from rentlens.functions.parsing import ZERO_TOLERANCE
from rentlens.operators.columns import columns_of_type
from rentlens.operators.correlation import correlation_matrix
from rentlens.operators.distribution import histogram_with_curve
from rentlens.operators.joins import lookup_join
from rentlens.operators.ranking import (
    MEAN_DECIMALS,
    group_means,
    top_by_mean,
    value_counts,
)
from rentlens.operators.summary import describe
from rentlens.schemas import MODEL_FEATURES
from rentlens.scratch import materialize

RESPONSE_RATE_BINS = 10


def top_property_types_by_revenue(curated: DataFrame, k: int = 5) -> DataFrame:
    return top_by_mean(curated, ["city"], "property_type", "revenue", k)


def top_property_types_by_booking_rate(curated: DataFrame, k: int = 5) -> DataFrame:
    return top_by_mean(curated, ["city"], "property_type", "booking_rate", k)


def top_neighbourhoods_by_revenue(curated: DataFrame, k: int = 5) -> DataFrame:
    return top_by_mean(curated, ["city"], "neighbourhood", "revenue", k)


def top_neighbourhoods_by_booking_rate(curated: DataFrame, k: int = 5) -> DataFrame:
    return top_by_mean(curated, ["city"], "neighbourhood", "booking_rate", k)


def top_host_locations_by_price(curated: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's top ``k`` host locations by mean price, excluding unpriced nights."""
    ranked = top_by_mean(curated, ["city"], "host_location", "price_avg", k)
    return ranked.withColumnRenamed("mean_price_avg", "mean_price")


def verification_effect(curated: DataFrame) -> DataFrame:
    """Compare mean revenue and booking rate between verified and unverified hosts per city.

    ``verdict`` is based on revenue and is null unless the city has revenue for both groups.
    """
    key = "host_identity_verified"
    means = materialize(
        group_means(curated, ["city"], key, ["revenue", "booking_rate"]), "means"
    )

    def get_mean_revenue(flag: str) -> Column:
        return F.round(
            F.max(when(col(key) == flag, col("mean_revenue"))), MEAN_DECIMALS
        )

    unverified_higher = get_mean_revenue("f") > get_mean_revenue("t")
    verdict = when(unverified_higher, "might not increase").when(
        ~unverified_higher, "might increase"
    )
    verdicts = means.groupBy("city").agg(verdict.alias("verdict"))
    return lookup_join(means, verdicts, ["city"], spread_by=[key])


def capacity_effect(curated: DataFrame) -> DataFrame:
    """Average booking rate and revenue by capacity. Fractional imputed values group separately."""
    rounded = curated.withColumn("accommodates", F.round("accommodates", MEAN_DECIMALS))
    return group_means(rounded, ["city"], "accommodates", ["booking_rate", "revenue"])


def superhost_effect(curated: DataFrame) -> DataFrame:
    return group_means(curated, ["city"], "host_is_superhost", ["booking_rate"])


def room_type_effect(curated: DataFrame) -> DataFrame:
    return group_means(curated, ["city"], "room_type", ["booking_rate", "revenue"])


def rating_vs_outcomes(curated: DataFrame) -> DataFrame:
    """Select each listing's rating, revenue and booking rate for a scatter plot."""
    return curated.select(
        "city", "id", "review_scores_rating", "revenue", "booking_rate"
    )


def response_time_counts(curated: DataFrame) -> DataFrame:
    return curated.groupBy("city", "host_response_time").agg(
        count("*").alias("listings")
    )


def response_rate_distribution(curated: DataFrame) -> DataFrame:
    """Compute a histogram and density curve of host response rates per city."""
    grouped = curated.groupBy("city", col("host_response_rate").alias("value"))
    counts = materialize(grouped.agg(count("*").alias("n")), "response-rates")
    return histogram_with_curve(counts, ["city"], RESPONSE_RATE_BINS)


def listing_statistics(curated: DataFrame) -> DataFrame:
    """Compute per-city summary statistics for every double column, flagging the model features."""
    numeric_cols = columns_of_type(curated, DoubleType)
    group_cols = ["city", "column_name"]
    summary = describe(value_counts(curated, ["city"], numeric_cols), group_cols)
    is_feature = col("column_name").isin(*MODEL_FEATURES).alias("is_feature")
    return summary.select(*group_cols, is_feature, *summary.columns[len(group_cols) :])


def feature_correlations(
    curated: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute pairwise feature correlations per city to help identify redundant features."""
    feature_exprs = {name: col(name) for name in features}
    return correlation_matrix(curated, ["city"], feature_exprs, ZERO_TOLERANCE).select(
        "city",
        col("column_a").alias("feature_a"),
        col("column_b").alias("feature_b"),
        "correlation",
    )
