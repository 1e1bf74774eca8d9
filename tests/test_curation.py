"""Tests for listing curation on a dataset small enough to verify by hand."""

import pytest

from rentlens.analysis.curation import (
    RATIO_COLUMNS,
    curate_listings,
    aggregate_calendar,
)
from rentlens.queries import markets
from rentlens.schemas import InputError
from tests.compare import to_sorted_tuples, assert_same_rows
from tests.market import create_df, run_sql


@pytest.fixture
def calendar(spark):
    nights = [
        (1, "t", "$100.00"),
        (1, "f", "$200.00"),
        (1, "t", None),
        (1, "t", "$300.00"),
        (2, "f", "$1,200.00"),
        (3, "t", "$0.00"),
        (3, None, None),
        (9, "t", "$50.00"),
    ]
    schema = "city string, listing_id bigint, available string, price string"
    return create_df(spark, schema, [("a", *night) for night in nights])


@pytest.fixture
def listings(spark):
    rows = [
        ("a", 1, 2, 1),
        ("a", 2, 4, None),
        ("a", 3, 3, 3),
        ("a", 4, 6, 2),
        ("b", 1, 2, 0),
    ]
    return create_df(
        spark, "city string, id bigint, accommodates double, beds double", rows
    )


def test_computes_aggregates_and_ratios_and_imputes_nulls(listings, calendar):
    columns = (
        "price",
        "revenue",
        "booking_rate",
        "price_avg",
        "price_std",
        *RATIO_COLUMNS,
    )
    expected = [
        ("a", 1, 150, 100, 75, 200, 100, 75, 2, 100 / 3, 200 / 3),
        ("a", 2, 1200, 0, 0, 1200, 100, 300, 2, 0, 200 / 3),
        ("a", 3, 0, 0, 50, 700, 100, 0, 1, 50 / 3, 200 / 3),
        ("a", 4, 450, 100 / 3, 125 / 3, 700, 100, 125, 3, 50 / 3, 200 / 3),
        ("b", 1, *[None] * 9),
    ]
    assert to_sorted_tuples(curate_listings(listings, calendar, columns)) == list(
        map(pytest.approx, expected)
    )


def test_blocked_nights_can_count_as_booked(calendar):
    row = aggregate_calendar(calendar, booked_flag="f").filter("listing_id = 1").first()
    assert (row.revenue, row.booking_rate) == (50, 25)


def test_error_lists_missing_columns(listings, calendar):
    with pytest.raises(InputError, match="listings lacks required columns: room_type"):
        curate_listings(listings, calendar, ["room_type"])
    with pytest.raises(InputError, match="calendar lacks required columns: price"):
        curate_listings(listings, calendar.drop("price"), ["revenue"])


def test_every_city_is_modelled_or_reported_as_unmodelled(odd_results, odd_dir):
    modelled = set(run_sql(odd_dir, "model_inputs")["city"].to_pylist())
    cities = set(run_sql(odd_dir, "split_and_folds")["city"].to_pylist())
    assert sorted(odd_results["unmodelled_cities"]["city"].to_pylist()) == sorted(
        cities - modelled
    )


def test_statistics_match_sql_without_broadcasts_and_with_many_partitions(
    cramped, odd_dir
):
    statistics = markets.listing_statistics(cramped, odd_dir)
    assert_same_rows(statistics, run_sql(odd_dir, "listing_statistics"))
