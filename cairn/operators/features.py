"""Per-segment traffic and incident features: the input of difficulty clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.segments import build_segments
from cairn.operators.snap import DEFAULT_CELL_DEG, snap_to_segments

COUNTS = ["density", "off_sum", "off_n", "n_stuck", "n_sos"]
FEATURE_COLUMNS = ["slope", "curvature", "offtrack_rate", "density", "stuck_rate", "sos_rate"]


def ping_reports(pings: DataFrame) -> DataFrame:
    """One row per report: rows equal in (device_id, timestamp) are resent copies."""
    return pings.dropDuplicates(["device_id", "timestamp"])


def located(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def distinct_emergencies(emergencies: DataFrame) -> DataFrame:
    """One row per emergency_id: rows sharing an id are copies."""
    return emergencies.dropDuplicates(["emergency_id"])


def snap_pings(segments: DataFrame, pings: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every distinct located report with its nearest segment and squared distance."""
    reports = located(ping_reports(pings)).select("device_id", "timestamp", "latitude", "longitude", "off_track")
    src = located(pings).select("latitude", "longitude")
    return snap_to_segments(reports, segments, cell=cell, cell_source=src)


def traffic_stats(snapped_pings: DataFrame) -> DataFrame:
    """Per visited segment: report count and mean off-track flag (null when all flags are null)."""
    return snapped_pings.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("density"),
        F.avg(F.col("off_track").cast("double")).alias("offtrack_rate"))


def snapped_events(segments: DataFrame, pings: DataFrame, emergencies: DataFrame,
                   cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Reports and distinct emergencies in one frame with their timestamps, snapped in a single join."""
    reports = located(ping_reports(pings)).select(
        F.lit(True).alias("_is_ping"), "timestamp", "latitude", "longitude", "off_track",
        F.lit(None).cast("string").alias("emergency_type"))
    emerg = located(distinct_emergencies(emergencies)).select(
        F.lit(False).alias("_is_ping"), "timestamp", "latitude", "longitude",
        F.lit(None).cast("boolean").alias("off_track"), "emergency_type")
    src = located(pings).select("latitude", "longitude").unionByName(
        located(emergencies).select("latitude", "longitude"))
    return snap_to_segments(reports.unionByName(emerg), segments, cell=cell, cell_source=src)


def event_counts(snapped: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of snapped events per `keys` that can be added up over days, batches or whole tracks.

    density, the sum and number of known off-track flags, and Stuck and SOS emergencies.
    """
    is_ping = F.col("_is_ping")
    return snapped.groupBy(*keys).agg(
        F.count_if(is_ping).alias("density"),
        F.sum(F.when(is_ping, F.col("off_track").cast("long"))).alias("off_sum"),
        F.count(F.when(is_ping, F.col("off_track"))).alias("off_n"),
        F.count_if(~is_ping & (F.col("emergency_type") == "Stuck")).alias("n_stuck"),
        F.count_if(~is_ping & (F.col("emergency_type") == "SOS")).alias("n_sos"))


def features_from_counts(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """The feature table from segments and any number of `event_counts` rows per segment."""
    total = counts.groupBy("segment_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    density, off_sum, off_n, n_stuck, n_sos = (F.coalesce(c, F.lit(0)).cast("long") for c in COUNTS)
    return segments.join(total, "segment_id", "left").select(
        "segment_id", "track_id", "lat", "lon", "length_m", "slope", "curvature", density.alias("density"),
        _rate(off_sum, off_n).alias("offtrack_rate"), _rate(n_stuck, density).alias("stuck_rate"),
        _rate(n_sos, density).alias("sos_rate"))


def segment_stats(snapped: DataFrame) -> DataFrame:
    """Per visited segment: density, off-track mean and Stuck / SOS counts."""
    is_ping = F.col("_is_ping")
    return snapped.groupBy("segment_id").agg(
        F.count_if(is_ping).alias("density"),
        F.avg(F.when(is_ping, F.col("off_track").cast("double"))).alias("offtrack_rate"),
        F.count_if(~is_ping & (F.col("emergency_type") == "Stuck")).alias("n_stuck"),
        F.count_if(~is_ping & (F.col("emergency_type") == "SOS")).alias("n_sos"))


def _rate(n, density):
    return F.when(density > 0, n / density).otherwise(F.lit(0.0))


def emergency_rates(segments: DataFrame, pings: DataFrame, emergencies: DataFrame,
                    cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Per segment, visited or not: density, Stuck/SOS counts and their rates per report."""
    stats = segment_stats(snapped_events(segments, pings, emergencies, cell))
    d = segments.select("segment_id").join(stats, "segment_id", "left")
    dens = F.coalesce("density", F.lit(0)).cast("long")
    ns, no = F.coalesce("n_stuck", F.lit(0)).cast("long"), F.coalesce("n_sos", F.lit(0)).cast("long")
    return d.select("segment_id", dens.alias("density"), ns.alias("n_stuck"), no.alias("n_sos"),
                    _rate(ns, dens).alias("stuck_rate"), _rate(no, dens).alias("sos_rate"))


def segment_features(points: DataFrame, pings: DataFrame, emergencies: DataFrame,
                     cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """The feature table: one row per segment with geometry, traffic and incident rates."""
    segments = build_segments(points)
    stats = segment_stats(snapped_events(segments, pings, emergencies, cell))
    d = segments.join(stats, "segment_id", "left")
    dens = F.coalesce("density", F.lit(0)).cast("long")
    ns, no = F.coalesce("n_stuck", F.lit(0)), F.coalesce("n_sos", F.lit(0))
    return d.select(
        "segment_id", "track_id", "lat", "lon", "length_m", "slope", "curvature",
        dens.alias("density"),
        F.coalesce("offtrack_rate", F.lit(0.0)).alias("offtrack_rate"),
        _rate(ns, dens).alias("stuck_rate"), _rate(no, dens).alias("sos_rate"))
