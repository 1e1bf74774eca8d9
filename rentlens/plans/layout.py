"""Table schemas for the insight and exploration reports, in report order.

Each schema omits the leading ``city`` column.
"""

from typing import NamedTuple


class Section(NamedTuple):
    title: str
    schema: str


_SUMMARY_DDL = (
    "n bigint, mean double, std double, min_value double, q1 double, median double, q3 double,"
    " max_value double"
)
_DISTRIBUTION_DDL = "series string, pos int, x double, y double"
_CONFIDENCE_BAND_DDL = "band_low double, band_high double"

# The explore page shows these twelve insights.
INSIGHTS = {
    "top_property_types_by_revenue": Section(
        "Property types that earn the most",
        "rank int, property_type string, mean_revenue double",
    ),
    "verification_effect": Section(
        "Verified and unverified hosts",
        "host_identity_verified string, mean_revenue double, mean_booking_rate double,"
        " verdict string",
    ),
    "top_neighbourhoods_by_revenue": Section(
        "Neighbourhoods that earn the most",
        "rank int, neighbourhood string, mean_revenue double",
    ),
    "top_neighbourhoods_by_booking_rate": Section(
        "Neighbourhoods that are booked the most",
        "rank int, neighbourhood string, mean_booking_rate double",
    ),
    "capacity_effect": Section(
        "Booking rate and revenue by number of guests",
        "accommodates double, mean_booking_rate double, mean_revenue double",
    ),
    "top_property_types_by_booking_rate": Section(
        "Property types that are booked the most",
        "rank int, property_type string, mean_booking_rate double",
    ),
    "superhost_effect": Section(
        "Superhosts and other hosts",
        "host_is_superhost string, mean_booking_rate double",
    ),
    "top_host_locations_by_price": Section(
        "Host locations that charge the most",
        "rank int, host_location string, mean_price double",
    ),
    "room_type_effect": Section(
        "Booking rate and revenue by room type",
        "room_type string, mean_booking_rate double, mean_revenue double",
    ),
    "rating_vs_outcomes": Section(
        "Ratings against revenue and booking rate",
        "id bigint, review_scores_rating double, revenue double, booking_rate double",
    ),
    "response_time_counts": Section(
        "How fast hosts respond",
        "host_response_time string, listings bigint",
    ),
    "response_rate_distribution": Section("How often hosts respond", _DISTRIBUTION_DDL),
}

INSIGHT_SECTIONS = {
    **INSIGHTS,
    "listing_statistics": Section(
        "Summary statistics", f"column_name string, is_feature boolean, {_SUMMARY_DDL}"
    ),
}

INSIGHT_REPORT = {
    **{name: section.schema for name, section in INSIGHT_SECTIONS.items()},
    "index": "pos int, name string, title string, row_count bigint, note string",
}

EXPLORATION_REPORT = {
    "raw_null_profile": (
        "table_name string, column_name string, data_type string, nulls bigint, non_nulls bigint"
    ),
    "calendar_statistics": f"column_name string, {_SUMMARY_DDL}",
    "calendar_price_correlation": "pairs bigint, correlation double",
    "daily_price_trend": f"night date, n bigint, mean_price double, {_CONFIDENCE_BAND_DDL}",
    "monthly_price_trend": (
        f"month_start date, month_label string, n bigint, mean_price double, {_CONFIDENCE_BAND_DDL}"
    ),
    "monthly_availability_trend": (
        f"month_start date, month_label string, n bigint, available_share double, {_CONFIDENCE_BAND_DDL}"
    ),
    "weekday_price": "weekday_no int, weekday string, n bigint, mean_price double",
    "weekday_revenue": "weekday_no int, weekday string, n bigint, mean_revenue double",
    "nightly_price_histogram": "bin int, low double, high double, n bigint",
    "nightly_price_density": "pos int, x double, height double",
    "typical_nightly_price": (
        "mode_price double, mode_nights bigint, median_price double, max_price double"
    ),
    "top_host_locations": "rank int, host_location string, listings bigint",
    "top_listing_values": "column_name string, rank int, value string, listings bigint",
    "listing_value_shares": (
        "column_name string, value string, listings bigint, share_percent double"
    ),
    "distinct_acceptance_rates": "host_acceptance_rate string, rate double",
    "largest_host_locations_price": (
        "rank int, host_location string, priced_listings bigint, mean_price double"
    ),
    "beds_vs_bedrooms": "beds double, bedrooms double, listings bigint, correlation double",
    "review_price_correlations": (
        "column_a string, column_b string, pairs bigint, correlation double"
    ),
    "rating_distribution": _DISTRIBUTION_DDL,
    "rating_frequencies": "rank int, rating double, listings bigint",
    "index": "name string, row_count bigint",
}

BUNDLE_SUMMARY = (
    "listings bigint, insights int, ready boolean, booking_rate_q1 double, booking_rate_q3 double,"
    " default_revenue double, default_booking_rate double"
)
