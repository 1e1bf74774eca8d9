"""Check that streaming output matches batch output despite late data, replays and restarts."""

import gzip

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rentlens.schemas import CALENDAR, CSV_RECORDS
from rentlens.sources.tables import stream_table
from rentlens.streaming.ingest import CalendarFileStream
from rentlens.streaming.rollup import RollupStream
from tests.compare import to_sorted_tuples, assert_same_rows
from tests.market import run_sql
from tests.streams import append_part_file, delete_last_commit


def test_rollup_counts_each_night_exactly_once(spark, odd_dir, tmp_path):
    calendar = pq.read_table(odd_dir / "calendar_raw.parquet")
    stream = RollupStream(spark, str(tmp_path / "job"), snapshot_every=2)
    batches = np.split(
        np.random.default_rng(0).permutation(len(calendar)), [20_000, -60, -40, -20, -5]
    )
    for run_batches in (batches[:3], batches[3:5], batches[5:]):
        for row_indices in run_batches:
            append_part_file(calendar.take(row_indices), tmp_path, "calendar_raw")
        source_df = stream_table(
            spark, tmp_path, "calendar_raw", CALENDAR, files_per_batch=1
        )
        stream.start(source_df).awaitTermination()
        delete_last_commit(tmp_path / "job")
    assert_same_rows(stream.read(), run_sql(odd_dir, "listing_calendar_rollup"))
    assert len(list(tmp_path.glob("job/rollup/batch=*"))) == 4


@pytest.mark.odd_results(
    "ingest_calendar_csv", "stream_ingest_calendar_files", "rejected_csv_records"
)
def test_each_file_is_ingested_once(spark, odd_dir, odd_results, tmp_path):
    records = pq.read_table(odd_dir / "csv_records.parquet")
    first_link = max(link for link in records["link"].to_pylist() if "calendar" in link)
    stream = CalendarFileStream(spark, str(tmp_path / "job"))
    for batch in (records.filter(pc.field("link") == first_link), records):
        append_part_file(batch, tmp_path, "csv_records")
        stream.start(
            stream_table(spark, tmp_path, "csv_records", CSV_RECORDS)
        ).awaitTermination()
        delete_last_commit(tmp_path / "job")
    assert_same_rows(stream.nights.read(), odd_results["ingest_calendar_csv"])
    assert_same_rows(
        odd_results["stream_ingest_calendar_files"], odd_results["ingest_calendar_csv"]
    )
    rejected = odd_results["rejected_csv_records"]
    assert_same_rows(
        stream.rejected.read(),
        rejected.filter(pc.match_substring(rejected["link"], "calendar")),
    )


def test_file_split_across_batches_loses_no_records(spark, tmp_path):
    # Synthetic calendar file.
    link = "http://host/land/state/town/2024-01-01/data/calendar.csv"
    lines = ["listing_id", *map(str, range(1, 200))]
    records = pa.table({"link": [link] * 200, "record_no": range(200), "record": lines})
    stream = CalendarFileStream(spark, str(tmp_path / "job"))
    for row_indices in ([199], range(0, 200, 2), range(1, 200)):
        append_part_file(records.take(list(row_indices)), tmp_path, "csv_records")
        stream.start(
            stream_table(spark, tmp_path, "csv_records", CSV_RECORDS)
        ).awaitTermination()
    assert to_sorted_tuples(stream.nights.read().select("listing_id")) == [
        (i,) for i in range(1, 200)
    ]
    rejected_df = stream.rejected.read().select("record_no", "problem")
    assert to_sorted_tuples(rejected_df) == [(199, "no readable header")]
