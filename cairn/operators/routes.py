"""Route building: find tracks from keywords, stitch routes, and measure them.

Keyword matching is substring search.  Instead of testing every (plan, track)
pair, track keys are cut into their substrings of the lengths the keywords
have.  Each list of keywords looks up its rarest word only, in an equi-join on
that substring, and the other words are tested on the tracks found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geo import haversine_m
from cairn.functions.text import name_key_nospace
from cairn.operators.ordered import with_previous, with_running
from cairn.operators.segments import SEQ_BUCKET
from cairn.operators.trails import elevation_enrichment, substrings, with_position


def track_names(points: DataFrame) -> DataFrame:
    """One row per track: track_id and its stored name."""
    return points.groupBy("track_id").agg(F.min("track").alias("track"))


def plan_words(plans: DataFrame) -> DataFrame:
    """plan_id and its keyword list: lower-cased, split on white space."""
    words = F.filter(F.split(F.regexp_replace(F.lower("keywords"), r"^\s+|\s+$", ""), r"\s+"),
                     lambda w: w != "")
    return plans.select("plan_id", words.alias("words"))


def match_tracks(plans: DataFrame, points: DataFrame) -> DataFrame:
    """For each plan row: the matching track of lowest tier, then lowest track_id.

    Tier 1: the words occur in the key in order without overlapping.  Tier 2:
    every word occurs somewhere.  The key is the name lower-cased with all
    white space removed; unnamed tracks never match.
    """
    tracks = track_names(points).select("track_id", name_key_nospace("track").alias("key")).where(
        F.col("key").isNotNull())
    pw = plan_words(plans)
    asked = pw.where("words is not null").select("words").distinct()  # plans with the same words are looked up once
    words = asked.select("words", F.explode("words").alias("word"))
    lengths = [r[0] for r in words.select(F.length("word")).distinct().collect()]
    if lengths:
        subs = substrings(tracks, "key", lengths, ["track_id"])
        counts = subs.join(words.select("word").distinct(), F.col("sub") == F.col("word"), "left_semi").groupBy("sub").count()
        rarest = (words.join(counts, F.col("word") == F.col("sub"), "left").groupBy("words")
                  .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("tracks"), "word")).alias("_r"))
                  .where("_r.tracks > 0").select("words", F.col("_r.word").alias("word")))
        cand = rarest.join(subs, F.col("word") == F.col("sub")).select("words", "track_id")
    else:
        cand = asked.select("words", F.lit(None).cast("long").alias("track_id")).where(F.lit(False))
    # No words match every named track, so their best is the lowest named track_id
    # (a one-row side, broadcast).
    lowest = F.broadcast(tracks.agg(F.min("track_id").alias("track_id")).withColumn("_one", F.lit(1)))
    empty = (asked.where(F.size("words") == 0).withColumn("_one", F.lit(1))
             .join(lowest, "_one").where(F.col("track_id").isNotNull()).select("words", "track_id"))
    cand = (cand.unionByName(empty).join(tracks, "track_id")
            .where(F.forall("words", lambda w: F.col("key").contains(w))))
    in_order = F.expr(
        "aggregate(words, named_struct('p', 1, 'ok', true), (acc, w) -> "
        "named_struct('p', locate(w, key, acc.p) + length(w), 'ok', acc.ok AND locate(w, key, acc.p) > 0)).ok")
    cand = cand.withColumn("tier", F.when(in_order, F.lit(1)).otherwise(F.lit(2)))
    best = cand.groupBy("words").agg(F.min(F.struct("tier", "track_id")).alias("_b"))
    return (pw.join(best, "words", "left")
            .select("plan_id", F.col("_b.track_id").alias("track_id"), F.col("_b.tier").alias("tier")))


def build_routes(plans: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(route vertices, routes left out because a part matched no track).

    Parts follow part_ord; each contributes its track's vertices in seq order,
    or reversed; route_seq numbers the concatenation from 0.
    """
    m = plans.join(match_tracks(plans, points), "plan_id")
    missing = m.where(F.col("track_id").isNull()).select("route").distinct()
    parts = m.join(missing, "route", "left_anti")
    sizes = points.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.join(sizes, "track_id")
    w = Window.partitionBy("route").orderBy("part_ord", "plan_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    v = with_position(points).select("track_id", "pos", "point_id", "lat", "lon", "elevation")
    r = parts.join(v, "track_id")
    step = F.when(F.col("reversed"), F.col("_n") - 1 - F.col("pos")).otherwise(F.col("pos"))
    out = r.select("route", (F.col("_off") + step).cast("long").alias("route_seq"), "plan_id", "point_id",
                   "lat", "lon", "elevation")
    return out, missing


def route_profiles(plans: DataFrame, points: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(route vertices with filled-in elevations and metres from the route's start, routes left out).

    Steps are summed as decimals, which add up to the same total in any order, so `cum_m` never falls.
    """
    vertices, missing = build_routes(plans, elevation_enrichment(points, cells))
    vertices = vertices.withColumn("_b", F.floor(F.col("route_seq") / SEQ_BUCKET))
    steps = with_previous(vertices, ["route"], ["route_seq"], "_b", ["lat", "lon"])
    step = (F.when(F.col("prev").isNull(), 0.0).otherwise(haversine_m(F.col("prev.lat"), F.col("prev.lon"), "lat", "lon"))
            .cast("decimal(28,12)"))
    run = with_running(steps, ["route"], ["route_seq"], "_b", {"cum_m": ("sum", step)})
    return run.select("route", "route_seq", "point_id", "lat", "lon", "elevation",
                      F.col("cum_m").cast("double").alias("cum_m")), missing
