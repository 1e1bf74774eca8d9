"""Feature engineering queries that turn listings into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.features import encoding, inputs
from rentlens.queries import raw
from rentlens.schemas import MODEL_FEATURES
from rentlens.scratch import materialize, create_scratch_folder
from rentlens.sources.matrix_files import read_matrix_cells, write_matrices


def top_label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the five high-cardinality columns as indicators of each city's most common labels."""
    listings = raw.imputed_listings(spark, data_dir, *encoding.TOP_LABEL_LIMITS)
    return encoding.indicators(listings, encoding.top_labels(listings))


def dummy_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode the other seven categorical columns, dropping each column's first level."""
    listings = raw.imputed_listings(spark, data_dir, *encoding.DUMMY_COLUMNS)
    return encoding.indicators(listings, encoding.dummy_labels(listings))


def export_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each city's numeric feature matrix as CSV and read it back, one row per cell."""
    folder = create_scratch_folder(spark, "matrices")
    curated = materialize(raw.curated(spark, data_dir), "curated")
    write_matrices(encoding.feature_matrix(curated), folder)
    return read_matrix_cells(spark, folder)


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's deterministic train/test split and cross-validation folds."""
    assignments = inputs.assign_split(raw.listings(spark, data_dir))
    return assignments.select("city", "id", *inputs.SPLIT_COLUMNS)


def unmodelled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that cannot be modelled, with their train/test counts and the reason."""
    curated = raw.curated(spark, data_dir, *inputs.MODEL_COLUMNS)
    return inputs.check_city_readiness(curated).filter("obstacle IS NOT NULL")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features, targets, split and folds for every city that can be modelled."""
    curated = raw.curated(spark, data_dir, *inputs.MODEL_COLUMNS)
    return inputs.model_inputs(materialize(curated, "curated"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the eight features to z-scores using each city's training set statistics."""
    scaled = inputs.standardize(model_inputs(spark, data_dir))
    return scaled.select("city", "id", "split", *MODEL_FEATURES)


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the standardized features into polynomial terms up to degree three."""
    return inputs.polynomial_features(standardize_features(spark, data_dir))
