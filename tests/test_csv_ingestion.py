"""Tests for CSV ingestion against the standard library. Malformed records are synthetic."""

import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentlens.plans import load
from rentlens.schemas import CSV_RECORDS, InputError, to_ddl
from rentlens.sources.csv_records import parse_files
from tests.compare import to_sorted_tuples
from tests.market import create_df
from tests.plans import max_codegen_method_size

LINK_TEMPLATE = "http://host/land/state/town/2024-01-01/data/{}.csv.gz"


def create_records_df(spark, files: dict[str, list[str]]):
    rows = [
        (link, *record) for link, lines in files.items() for record in enumerate(lines)
    ]
    return create_df(spark, to_ddl(CSV_RECORDS), rows)


def random_strings(fragments: list[str], count: int, fragment_limit: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def test_reports_rejected_records_and_raises_in_strict_mode(spark):
    lines = ["\ufefflisting_id,price", "1,$5", '2,"$5', "3,$5,extra", "gone,$5"]
    records = create_records_df(
        spark,
        {
            LINK_TEMPLATE.format("calendar"): lines,
            LINK_TEMPLATE.format("2/calendar"): ['"', "1"],
        },
    )
    assert to_sorted_tuples(parse_files(records, "calendar").rejected.drop("link")) == [
        ("town", 1, "1", "no readable header"),
        ("town", 2, '2,"$5', "unclosed quote"),
        ("town", 3, "3,$5,extra", "too many fields"),
        ("town", 4, "gone,$5", "unreadable listing_id"),
    ]
    with pytest.raises(InputError, match="no readable header"):
        parse_files(records, "calendar", strict=True)


def test_calendar_codegen_stays_below_hotspot_huge_method_limit(spark):
    lines = [
        "price,listing_id,available",
        '"$1,000.00",7,t',
        "$50.00,7.0,f",
        "$5.00,x,t",
    ]
    calendar = parse_files(
        create_records_df(spark, {LINK_TEMPLATE.format("calendar"): lines}), "calendar"
    )
    rollup = load._roll_up_calendar(calendar)
    assert to_sorted_tuples(
        rollup.accepted.select("listing_id", "price", "revenue")
    ) == [(7, 525, 500)]
    assert to_sorted_tuples(rollup.rejected.select("record_no")) == [(3,)]
    assert (
        max_codegen_method_size(calendar.rows) < 8000
        and max_codegen_method_size(rollup.rows) < 8000
    )
