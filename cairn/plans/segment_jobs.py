"""Segment jobs: geometry, nearest-segment snapping and the feature table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import features as feat
from cairn.operators.segments import build_segments
from cairn.plans.event_jobs import ingest_pings
from cairn.sources.csv_drops import read_csv_drops
from cairn.sources.tables import files_state, new_output_dir, read_table, stored

FEATURE_TABLE_COLUMNS = ["segment_id", "track_id", "lat", "lon", "length_m", "slope", "curvature",
                         "density", "offtrack_rate", "stuck_rate", "sos_rate"]


# Feature tables this session wrote into folders of its own, by (application, state of the input files).
_STORED: dict[tuple[str, str], str] = {}


def input_state(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The application, and names, sizes and times of the input files: the key of what was computed from them."""
    return spark.sparkContext.applicationId, files_state(spark, data_dir, ["track_points", "pings", "emergencies"])


def stored_features_path(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the feature table already written for `data_dir` in this session, if any."""
    return _STORED.get(input_state(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pings"),
            read_table(spark, data_dir, "emergencies"))


def segment_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan (nothing written)."""
    pts, pings, emerg = _inputs(spark, data_dir)
    return feat.segment_features(pts, pings, emerg)


def segment_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per trail segment: length, slope, curvature, ping density, off-track, Stuck and SOS rates.

    The table is written as Parquet (to `out_dir`, or a fresh folder under the
    shared folder) and returned as read back, so later steps start from the
    stored table instead of recomputing the snap.
    """
    out = out_dir or new_output_dir(spark, "segment_features")
    state = input_state(spark, data_dir)
    segment_features_frame(spark, data_dir).write.parquet(out)
    if out_dir is None:
        _STORED[state] = out
    return spark.read.parquet(out).select(*FEATURE_TABLE_COLUMNS)


def build_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per track, and in the bridged form where all vertices form one line."""
    pts = read_table(spark, data_dir, "track_points")
    per_track = build_segments(pts).withColumn("bridged", F.lit(False))
    bridged = build_segments(pts, bridged=True).withColumn("bridged", F.lit(True))
    cols = ["bridged", "segment_id", "track_id", "lat", "lon", "length_m", "slope", "curvature"]
    return per_track.select(*cols).unionByName(bridged.select(*cols))


def snap_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct located report with its nearest segment start in plain degrees."""
    pts, pings = read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pings")
    snapped = feat.snap_pings(build_segments(pts), pings)
    return snapped.select("device_id", "timestamp", "segment_id", "d2", "off_track")


def traffic_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visited segment: number of reports snapped to it and their off-track share."""
    pts, pings = read_table(spark, data_dir, "track_points"), read_table(spark, data_dir, "pings")
    return feat.traffic_stats(feat.snap_pings(build_segments(pts), pings))


def emergency_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: Stuck and SOS counts and their rates per report, 0 where unvisited."""
    pts, pings, emerg = _inputs(spark, data_dir)
    return feat.emergency_rates(build_segments(pts), pings, emerg)


def segment_features_from_table(spark: SparkSession, data_dir: str,
                                days: Sequence[str] = ("2025-11-11", "2025-11-12", "2025-11-13"),
                                pings_table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Feature table of chosen days, from the date-partitioned report table that the ping load fills.

    Only the partitions of those days are read.  Without `pings_table`, all pings are loaded into a new one first.
    """
    pts, _, emerg = _inputs(spark, data_dir)
    if pings_table is None:
        pings_table = new_output_dir(spark, "pings_clean")
        ingest_pings(spark, data_dir, pings_table)
    dates = [dt.date.fromisoformat(d) for d in days]
    table = feat.segment_features(pts, spark.read.parquet(pings_table).where(F.col("date").isin(dates)),
                                  emerg.where(F.to_date("timestamp").isin(dates)))
    return stored(table, "segment_features") if out_dir is None else _written(table, out_dir)


def _written(table: DataFrame, out_dir: str) -> DataFrame:
    table.write.parquet(out_dir)
    return table.sparkSession.read.parquet(out_dir)


def segment_features_from_drops(spark: SparkSession, drops_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table, with track names, from CSV drops in `drops_dir`/track_points, /pings and /emergencies.

    Headers may differ between files.  Writes `features/` and, as `skipped/`, the names of files that could not be read.
    """
    out = out_dir or new_output_dir(spark, "segment_features_from_drops")
    tables, skipped = {}, []
    for name in ("track_points", "pings", "emergencies"):
        tables[name], bad = read_csv_drops(spark, f"{drops_dir}/{name}/*.csv", name)
        skipped += bad
    spark.createDataFrame([(f,) for f in skipped], "file string").write.parquet(f"{out}/skipped")
    pts = tables["track_points"]
    names = pts.select(F.col("point_id").alias("segment_id"), F.when(F.col("track") != "", F.col("track")).alias("track"))
    table = feat.segment_features(pts, tables["pings"], tables["emergencies"]).join(names, "segment_id")
    return _written(table.select("segment_id", "track_id", "track", *FEATURE_TABLE_COLUMNS[2:]), f"{out}/features")


def segment_features_for_day(spark: SparkSession, data_dir: str, day: str = "2025-11-12") -> DataFrame:
    """Feature table built from one calendar day's pings and emergencies only.

    The timestamp range is pushed down to the Parquet scan.
    """
    pts, pings, emerg = _inputs(spark, data_dir)
    start = dt.date.fromisoformat(day)
    lo, hi = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (start, start + dt.timedelta(days=1)))
    in_day = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    return feat.segment_features(pts, pings.where(in_day), emerg.where(in_day)).select(*FEATURE_TABLE_COLUMNS)


def preview_segments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first `n` rows of the feature table by segment id, for a quick look."""
    return segment_features_frame(spark, data_dir).orderBy("segment_id").limit(n)
