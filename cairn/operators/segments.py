"""Trail geometry: segments, curvature, cumulative distance and track summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.geo import haversine_m, heading_rad
from cairn.operators.ordered import with_following, with_running

# Rows per ordering bucket: bounds the work of one window task.
SEQ_BUCKET = 4096
ID_BUCKET = 65536


def _is_missing(c):
    return c.isNull() | F.isnan(c)


def build_segments(points: DataFrame, bridged: bool = False, bucket: int | None = None) -> DataFrame:
    """Cut ordered vertices into segments.

    Per track (`bridged=False`) every vertex with a successor in seq order starts
    a segment.  With `bridged=True` all vertices form one line in point_id order,
    so a track's last vertex joins the next track's first.  Each segment carries
    its start vertex's id, track and position, the haversine length to the
    successor, the slope (rise over run, 0 for zero length, null when an
    elevation is missing) and the unwrapped turn in radians at its far end (0
    where the line has no vertex after the successor).
    """
    p = points.select("point_id", "track_id", "seq", "lat", "lon", "elevation")
    if bridged:
        b = bucket or ID_BUCKET
        p = p.withColumn("_b", F.floor(F.col("point_id") / b))
        d = with_following(p, [], ["point_id"], "_b", ["lat", "lon", "elevation"], steps=2)
    else:
        b = bucket or SEQ_BUCKET
        p = p.withColumn("_b", F.floor(F.col("seq") / b))
        d = with_following(p, ["track_id"], ["seq", "point_id"], "_b", ["lat", "lon", "elevation"], steps=2)
    n1, n2 = F.col("next1"), F.col("next2")
    length = haversine_m("lat", "lon", n1["lat"], n1["lon"])
    d = d.where(n1.isNotNull()).withColumn("length_m", length)
    e0, e1 = F.col("elevation"), n1["elevation"]
    slope = (F.when(F.col("length_m") == 0, F.lit(0.0))
             .when(_is_missing(e0) | _is_missing(e1), F.lit(None).cast("double"))
             .otherwise((e1 - e0) / F.col("length_m")))
    h1 = heading_rad("lat", "lon", n1["lat"], n1["lon"])
    h2 = heading_rad(n1["lat"], n1["lon"], n2["lat"], n2["lon"])
    curvature = F.when(n2.isNull(), F.lit(0.0)).otherwise(F.abs(h2 - h1))
    return d.select(
        F.col("point_id").alias("segment_id"), "track_id", "lat", "lon", "length_m",
        slope.alias("slope"), curvature.alias("curvature"))


def cumulative_distance(points: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Metres from the start of its track to every vertex (0 at the first vertex)."""
    p = points.withColumn("_b", F.floor(F.col("seq") / bucket))
    d = with_following(p, ["track_id"], ["seq", "point_id"], "_b", ["lat", "lon"], steps=1)
    d = d.withColumn(
        "_len", F.when(F.col("next1").isNull(), F.lit(0.0))
        .otherwise(haversine_m("lat", "lon", F.col("next1")["lat"], F.col("next1")["lon"])))
    # cum at a vertex = lengths of all segments that start before it.
    run = with_running(d, ["track_id"], ["seq", "point_id"], "_b",
                       {"cum_m": ("sum", F.col("_len"))}, inclusive=False)
    return run.drop("_len", "next1", "_b")


def trail_summary(points: DataFrame) -> DataFrame:
    """Per track: vertex count and total haversine length in seq order."""
    segs = build_segments(points)
    lengths = segs.groupBy("track_id").agg(F.sum("length_m").alias("length_m"))
    counts = points.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_points"))
    return (counts.join(lengths, "track_id", "left")
            .select("track_id", "n_points", F.coalesce("length_m", F.lit(0.0)).alias("length_m")))
