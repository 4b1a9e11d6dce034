"""Keep the segment feature table current while ping and emergency files arrive.

Per micro-batch, new reports and emergencies are first added to their
deduplicated stores, tagged with the batch id (a replay finds them already
stored under the same id).  Only the rows stored by this batch are snapped
and counted, and their per-segment counts are added to a count table.  The
feature table is the segments joined with the summed counts: it is worked out
when read, so nothing stored is ever rewritten, and its cost follows the trail
network and the number of batches, not the history of pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.features import distinct_emergencies, event_counts, features_from_counts, located, ping_reports
from cairn.operators.segments import build_segments
from cairn.operators.snap import snap_to_segments
from cairn.sources.tables import merge_append, read_if_exists
from cairn.streaming.common import read_stream

_COUNT_SCHEMA = "segment_id long, density long, off_sum long, off_n long, n_stuck long, n_sos long"


def _add_counts(segments: DataFrame, events: DataFrame, counts: str, batch_id: int) -> None:
    """Snap one batch's events and add their counts; a replayed batch only adds what is missing."""
    new = event_counts(snap_to_segments(located(events), segments), ["segment_id"]).withColumn("batch", F.lit(batch_id))
    merge_append(new, counts, ["batch", "segment_id"], partition_by=["batch"])


def current_features(spark: SparkSession, work_dir: str) -> DataFrame:
    """The feature table as of the last finished batches of the streams that keep `work_dir`."""
    counts = spark.createDataFrame([], _COUNT_SCHEMA)
    for kind in ("pings", "emergencies"):
        found = read_if_exists(spark, f"{work_dir}/counts_{kind}")
        if found is not None:
            counts = counts.unionByName(found.drop("batch"))
    return features_from_counts(spark.read.parquet(f"{work_dir}/segments"), counts)


def segment_features_streams(spark: SparkSession, points: DataFrame, pings_dir: str, emergencies_dir: str,
                             work_dir: str, max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Run the ping and emergency streams side by side to their end and return the feature table.

    With `available_now` off they run until stopped; `current_features` reads the table meanwhile.
    """
    stored = f"{work_dir}/segments"
    if read_if_exists(spark, stored) is None:
        build_segments(points).write.mode("append").parquet(stored)
    segments = spark.read.parquet(stored)

    def ping_step(batch: DataFrame, batch_id: int) -> None:
        store = f"{work_dir}/reports"
        reports = ping_reports(batch).withColumn("date", F.to_date("timestamp")).withColumn("_batch", F.lit(batch_id))
        merge_append(reports, store, ["device_id", "timestamp"], partition_by=["date"])
        days = [r.date for r in reports.select("date").distinct().collect()]
        table = read_if_exists(spark, store)
        if table is None:
            return
        mine = table.where(F.col("date").isin(days) & (F.col("_batch") == batch_id)).select(
            F.lit(True).alias("_is_ping"), "latitude", "longitude", "off_track",
            F.lit(None).cast("string").alias("emergency_type"))
        _add_counts(segments, mine, f"{work_dir}/counts_pings", batch_id)

    def emergency_step(batch: DataFrame, batch_id: int) -> None:
        store = f"{work_dir}/emergencies"
        merge_append(distinct_emergencies(batch).withColumn("_batch", F.lit(batch_id)), store, ["emergency_id"])
        mine = spark.read.parquet(store).where(F.col("_batch") == batch_id).select(
            F.lit(False).alias("_is_ping"), "latitude", "longitude", F.lit(None).cast("boolean").alias("off_track"),
            "emergency_type")
        _add_counts(segments, mine, f"{work_dir}/counts_emergencies", batch_id)

    started = []
    for kind, source, step in (("pings", pings_dir, ping_step), ("emergencies", emergencies_dir, emergency_step)):
        writer = (read_stream(spark, source, kind, max_files).writeStream.foreachBatch(step)
                  .option("checkpointLocation", f"{work_dir}/chk_{kind}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    for query in started:
        query.awaitTermination()
    return current_features(spark, work_dir)
