"""Continuous ping loading into the same date-partitioned report table as the batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairn.plans.event_jobs import clean_pings
from cairn.sources.tables import merge_append
from cairn.streaming.common import read_stream, run


def ingest_pings_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                        checkpoint: str, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Load arriving ping files: deduplicated, tidy, partitioned by date; unlocated reports quarantined.

    Each micro-batch is merged on (device_id, timestamp), so a resent copy
    arriving hours later, a replayed batch or a restart adds no row.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        good, bad = clean_pings(batch)
        merge_append(good, table_path, ["device_id", "timestamp"], partition_by=["date"])
        merge_append(bad, quarantine_path, ["device_id", "timestamp"], partition_by=["date"])

    stream = read_stream(spark, source_dir, "pings", max_files)
    return run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), available_now)
