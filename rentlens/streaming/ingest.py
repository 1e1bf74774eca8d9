"""Streaming ingestion of downloaded calendar files into the nights table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, shiftright, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.joins import lookup_join
from rentlens.schemas import CALENDAR, CSV_RECORDS, Columns
from rentlens.scratch import working_tables
from rentlens.sources.csv_files import lines_to_records
from rentlens.sources.csv_records import REJECTED_RECORDS, parse_files
from rentlens.streaming.sinks import BatchTable, start_stream

_SEEN_RECORDS_BITMAP: Columns = {"link": "string", "word": "bigint", "bits": "bigint"}


class CalendarFileStream:
    """Ingests each record exactly once, even if its file is redelivered or arrives in parts.

    A record that arrives before its file's header is rejected and can be redelivered later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.nights = BatchTable(
            spark, f"{folder}/nights", {"link": "string", **CALENDAR}
        )
        self.rejected = BatchTable(spark, f"{folder}/rejected", REJECTED_RECORDS)
        # Per-file state: the header, and a bitmap of processed records for deduplication.
        self.files = BatchTable(spark, f"{folder}/files", CSV_RECORDS)
        self._seen = BatchTable(spark, f"{folder}/seen", _SEEN_RECORDS_BITMAP)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of CSV records, or of lines from ``stream_download_lines``."""
        calendar_df = source_df.filter(col("link").contains("calendar.csv"))
        return start_stream(calendar_df, self.folder, self._write_batch, interval)

    @working_tables()
    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = (
            lines_to_records(batch_df) if "line" in batch_df.columns else batch_df
        )
        known_files_df, seen_bitmap_df = (
            table.read_with_batch().filter(col("batch") < batch_id).drop("batch")
            for table in (self.files, self._seen)
        )
        indexed_df = records_df.withColumn("word", shiftright("record_no", 6))
        bit_mask = expr("shiftleft(1L, int(record_no & 63))")
        new_file_records_df, known_file_records_df = (
            lookup_join(
                indexed_df, known_files_df.select("link"), ["link"], ["record_no"], how
            )
            for how in ("left_anti", "left_semi")
        )
        seen_bitmap_df = seen_bitmap_df.groupBy("link", "word").agg(
            bit_or("bits").alias("bits")
        )
        known_file_records_df = known_file_records_df.join(
            seen_bitmap_df, ["link", "word"], "left"
        )
        unseen_df = known_file_records_df.filter(
            zeroifnull("bits").bitwiseAND(bit_mask) == 0
        )
        new_records_df = new_file_records_df.union(
            unseen_df.select(new_file_records_df.columns)
        )

        self.files.write(
            new_file_records_df.filter("record_no = 0").dropDuplicates(["link"]),
            batch_id,
        )
        headers_df = self.files.read()
        parsed = parse_files(
            new_records_df, "calendar", headers=headers_df
        ).materialized()
        self.nights.write(parsed.accepted, batch_id)
        self.rejected.write(parsed.rejected, batch_id)
        bitmap_df = new_records_df.groupBy("link", "word").agg(
            bit_or(bit_mask).alias("bits")
        )
        self._seen.write(
            lookup_join(bitmap_df, headers_df, ["link"], ["word"], "left_semi"),
            batch_id,
        )
