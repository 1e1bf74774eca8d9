"""Streaming aggregation that incrementally updates each listing's calendar rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from rentlens.analysis.curation import aggregate_calendar
from rentlens.operators.ranking import top_k
from rentlens.schemas import Columns
from rentlens.streaming.sinks import BatchTable, start_stream

ROLLUP: Columns = {
    "city": "string",
    "listing_id": "bigint",
    "nights": "bigint",
    "price": "double",
    "revenue": "double",
    "booking_rate": "double",
    "price_avg": "double",
    "price_std": "double",
}


class RollupStream:
    """Maintains per-listing sums in Spark's state store. No watermark is set, so late data is kept.

    Each micro-batch writes rows only for the listings it changed, and a listing's latest version
    supersedes earlier ones, so upsert cost scales with the changes rather than the table size.
    Every ``snapshot_every`` batches, a full snapshot is written instead. Partitions are reused
    as a ring buffer spanning two snapshots, so the table does not grow with the batch count, and
    a failure while overwriting one snapshot leaves the other and all later updates intact.
    """

    def __init__(self, spark: SparkSession, folder: str, snapshot_every: int = 16):
        self.folder = folder
        self.snapshot_every = snapshot_every
        self.versions = BatchTable(
            spark, f"{folder}/rollup", {**ROLLUP, "version": "bigint"}
        )

    def start(
        self, calendar_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        rollup_df = aggregate_calendar(calendar_df)
        return start_stream(rollup_df, self.folder, self._upsert, interval, "update")

    def read(self) -> DataFrame:
        """Return the latest rollup row for each listing."""
        return _get_latest_versions(self.versions.read()).select(*ROLLUP)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        versioned_df = updates_df.withColumn("version", lit(batch_id).cast("bigint"))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            versioned_df = _get_latest_versions(
                versioned_df.unionByName(self.versions.read())
            )
        self.versions.write(versioned_df, batch_id % (2 * self.snapshot_every))


def _get_latest_versions(versioned_df: DataFrame) -> DataFrame:
    return top_k(versioned_df, ["city", "listing_id"], [desc("version")], 1)
