"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from rentlens.plans.load import load_cities
from rentlens.queries import calendars, curation, downloads, markets, raw
from rentlens.sources.city_table import CityTable
from tests.plans import capture_plans, final_plan


def calendar_scans(plan: str) -> list[set[str]]:
    """Return the columns read by each calendar scan in the plan."""
    scans = [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    return [columns for columns in scans if columns & {"listing_id", "date"}]


@pytest.mark.parametrize(
    "query",
    [
        raw.curated,
        curation.city_fill_values,
        markets.top_property_types_by_revenue,
        markets.top_host_locations_by_price,
        markets.superhost_effect,
        markets.capacity_effect,
        markets.feature_correlations,
        calendars.monthly_price_trend,
        calendars.weekday_price,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_calendar_is_scanned_once_and_stays_in_the_jvm(
    request, session, odd_dir, query
):
    plan = "".join(
        capture_plans(lambda: query(request.getfixturevalue(session), odd_dir))
    )
    assert len(calendar_scans(plan)) == 1
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_insight_query_prunes_unused_columns(cramped, odd_dir):
    plan = "".join(
        capture_plans(
            lambda: markets.top_neighbourhoods_by_booking_rate(cramped, odd_dir)
        )
    )
    assert calendar_scans(plan) == [{"city", "listing_id", "available"}]
    assert "Broadcast" not in plan and re.search("WindowGroupLimit.*Partial", plan)


def test_records_are_parsed_without_a_shuffle(spark, odd_dir):
    assert "hashpartitioning" not in final_plan(
        downloads.ingest_calendar_csv(spark, odd_dir)
    )


def test_load_scans_headers_once_and_does_not_materialize_calendar_rows(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "9999")
    pages = raw.read_pages(session, odd_dir)
    records = raw.read_records(session, odd_dir)
    plans = capture_plans(
        lambda: load_cities(raw.create_empty_store(session), pages, records)
    )
    scans = re.findall(
        r"FileScan parquet \[[^]]*record#.*csv_records.*", "".join(plans)
    )
    assert sorted("NOT (record_no" in scan for scan in scans) == [False, True, True]
    (calendar_plan,) = [
        plan for plan in plans if re.search(r"calendar\.csv.*csv_records", plan)
    ]
    assert "stddev_samp" in calendar_plan


def test_fill_values_are_broadcast_when_listings_exceed_broadcast_threshold(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    plan = final_plan(raw.curated(session, sample_dir / "sf0.01"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_reading_many_cities_prunes_other_partitions(spark, tmp_path):
    df = spark.range(230).selectExpr("concat('city-', id) AS city", "id")
    table = CityTable(spark, str(tmp_path), {"city": "string", "id": "bigint"})
    table.replace(df.filter("id % 10 = 0"))
    # Corrupt the other cities' files so the read fails if it opens any of them.
    for file in tmp_path.glob("*=city-22?-*/*.parquet"):
        file.write_text("spoilt")
    assert table.read(df.filter("id < 220")).count() == 22
