"""Whole-trail figures for comparing trails: length, climb, turning, traffic and emergencies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.features import COUNTS, event_counts, snapped_events
from cairn.operators.ordered import with_previous
from cairn.operators.segments import SEQ_BUCKET, build_segments


def climbs(points: DataFrame) -> DataFrame:
    """Summed rises and falls of each track (track_id, ascent_m, descent_m) over its vertices of known elevation.

    Both are null for a track with fewer than two such vertices.
    """
    known = points.where(F.col("elevation").isNotNull() & ~F.isnan("elevation")).withColumn(
        "_b", F.floor(F.col("seq") / SEQ_BUCKET))
    steps = with_previous(known, ["track_id"], ["seq", "point_id"], "_b", ["elevation"])
    rise = F.col("elevation") - F.col("prev.elevation")
    return steps.groupBy("track_id").agg(
        F.sum(F.when(rise > 0, rise).when(rise <= 0, 0.0)).alias("ascent_m"),
        F.sum(F.when(rise < 0, -rise).when(rise >= 0, 0.0)).alias("descent_m"))


def trail_safety_report(points: DataFrame, pings: DataFrame, emergencies: DataFrame) -> DataFrame:
    """One row per track: length, climb, turning, and the pings and emergencies nearest to its segments.

    A turn counts as the smaller angle between two headings, so a slight bend across due south stays slight.
    """
    segments = build_segments(points)
    counts = event_counts(snapped_events(segments, pings, emergencies), ["segment_id"])
    turn = F.least(F.col("curvature"), F.lit(2 * math.pi) - F.col("curvature"))
    totals = segments.join(counts, "segment_id", "left").groupBy("track_id").agg(
        F.sum("length_m").alias("length_m"), F.sum(turn).alias("turn_rad"), *[F.sum(c).alias(c) for c in COUNTS])
    whole = points.select("track_id").distinct().join(totals, "track_id", "left").join(climbs(points), "track_id", "left")
    return whole.select(
        "track_id", F.coalesce("length_m", F.lit(0.0)).alias("length_m"), "ascent_m", "descent_m",
        F.coalesce("turn_rad", F.lit(0.0)).alias("turn_rad"), F.coalesce("density", F.lit(0)).cast("long").alias("density"),
        F.when(F.col("off_n") > 0, F.col("off_sum") / F.col("off_n")).otherwise(F.lit(0.0)).alias("offtrack_rate"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_stuck", "n_sos")])
