"""Schemas of the input tables and the curated listings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# Fields of a downloaded calendar file. The first field is the record key.
CALENDAR_FIELDS: Columns = {
    "listing_id": "bigint",
    "date": "string",
    "available": "string",
    "price": "string",
    "adjusted_price": "string",
}

# Fields of a downloaded listings file. The first field is the record key.
LISTING_FIELDS: Columns = {
    "id": "bigint",
    "price": "string",
    "host_location": "string",
    "host_response_time": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_is_superhost": "string",
    "host_neighbourhood": "string",
    "host_total_listings_count": "double",
    "host_verifications": "string",
    "host_identity_verified": "string",
    "neighbourhood": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "double",
    "bathrooms_text": "string",
    "bedrooms": "double",
    "beds": "double",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "has_availability": "string",
    "availability_30": "bigint",
    "availability_60": "bigint",
    "availability_90": "bigint",
    "availability_365": "bigint",
    "number_of_reviews": "bigint",
    "number_of_reviews_ltm": "bigint",
    "number_of_reviews_l30d": "bigint",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "instant_bookable": "string",
    "reviews_per_month": "double",
}

# The 44 columns of a curated listing, in table order. City and id come before them.
CURATED_FIELDS: Columns = {
    "host_location": "string",
    "host_response_time": "string",
    "host_response_rate": "double",
    "host_acceptance_rate": "double",
    "host_is_superhost": "string",
    "host_neighbourhood": "string",
    "host_total_listings_count": "double",
    "host_verifications": "string",
    "host_identity_verified": "string",
    "neighbourhood": "string",
    "property_type": "string",
    "room_type": "string",
    "bedrooms": "double",
    "minimum_nights": "double",
    "maximum_nights": "double",
    "has_availability": "string",
    "availability_30": "double",
    "number_of_reviews": "double",
    "number_of_reviews_ltm": "double",
    "number_of_reviews_l30d": "double",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "instant_bookable": "string",
    "price": "double",
    "price_avg": "double",
    "price_std": "double",
    "beds": "double",
    "accommodates": "double",
    "reviews_per_month": "double",
    "availability_60": "double",
    "availability_90": "double",
    "availability_365": "double",
    "revenue": "double",
    "booking_rate": "double",
    "bathrooms_text": "string",
    "price_per_person": "double",
    "accom_per_bed": "double",
    "price_surge_percent": "double",
    "price_std_percent": "double",
}

CURATED: Columns = {"city": "string", "id": "bigint", **CURATED_FIELDS}
CURATED_NUMERIC_COLUMNS = tuple(
    name for name, dtype in CURATED_FIELDS.items() if dtype == "double"
)

# The input features of the stored models, in order, and their two targets.
MODEL_FEATURES = (
    "price",
    "availability_365",
    "beds",
    "accommodates",
    "availability_60",
    "review_scores_rating",
    "reviews_per_month",
    "availability_30",
)
TARGETS = ("revenue", "booking_rate")

CALENDAR: Columns = {"city": "string", **CALENDAR_FIELDS}
CSV_RECORDS: Columns = {"link": "string", "record_no": "bigint", "record": "string"}
SCORING_REQUESTS: Columns = {
    "request_id": "bigint",
    "city": "string",
    **dict.fromkeys(MODEL_FEATURES, "double"),
}


class InputError(ValueError):
    """Raised when a required column is missing or a value cannot be parsed in strict mode."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Fail fast with InputError if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")
