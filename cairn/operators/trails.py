"""Trail tools: summits, cuts, reversals, corridors, positions along a track, names.

Vertices are ordered per track by (seq, point_id).  Every per-track scan goes
through the bucketed helpers of `cairn.operators.ordered`, so one very long
track does not end up in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.geo import bearing_rad, destination, haversine_m
from cairn.functions.text import name_key, strip_ws
from cairn.operators.nearest import nearest_vertex
from cairn.operators.ordered import with_following, with_previous, with_running
from cairn.operators.proximity import distance_join
from cairn.operators.segments import SEQ_BUCKET, cumulative_distance
from cairn.operators.waypoints import tag_waypoints
from cairn.sources.tables import stored

SUMMIT_RADIUS_M = 8.0
POST_RADIUS_M = 200.0
ORDER = ["seq", "point_id"]


def _bucketed(points: DataFrame) -> DataFrame:
    return points.withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET))


def with_position(points: DataFrame) -> DataFrame:
    """Add `pos`: 0-based position of each vertex in its track's (seq, point_id) order."""
    d = with_running(_bucketed(points), ["track_id"], ORDER, "_b", {"_n": ("sum", F.lit(1).cast("long"))})
    return d.withColumn("pos", (F.col("_n") - 1).cast("int")).drop("_n", "_b")


def peak_point(points: DataFrame) -> DataFrame:
    """The northernmost vertex over all tracks (lowest point_id on equal latitude)."""
    best = F.max_by(F.struct("point_id", "track_id", "lat", "lon", "elevation"),
                    F.struct(F.col("lat"), -F.col("point_id")))
    return points.agg(best.alias("p")).select("p.*").where(F.col("point_id").isNotNull())


def track_summits(points: DataFrame) -> DataFrame:
    """Per track, its northernmost vertex (lowest seq on ties): track_id, t_id, t_lat, t_lon."""
    best = F.max_by(F.struct(F.col("point_id").alias("t_id"), F.col("lat").alias("t_lat"),
                             F.col("lon").alias("t_lon")),
                    F.struct(F.col("lat"), -F.col("seq"), -F.col("point_id")))
    return points.groupBy("track_id").agg(best.alias("t")).select("track_id", "t.*")


def cut_at(points: DataFrame, targets: DataFrame, radius_m: float = SUMMIT_RADIUS_M) -> DataFrame:
    """Cut each track after its first vertex strictly within `radius_m` of its target.

    `targets` has track_id, t_id, t_lat, t_lon.  The kept prefix (all vertices
    when none is that close) is followed by the target itself unless the last
    kept vertex already has its exact position.  Returns track_id, new_seq,
    point_id, lat, lon, appended.
    """
    p = points.join(targets, "track_id")
    near = haversine_m("lat", "lon", "t_lat", "t_lon") < F.lit(radius_m)
    hit = p.groupBy("track_id").agg(F.min(F.when(near, F.struct(*[F.col(c) for c in ORDER]))).alias("_hit"))
    p = p.join(hit, "track_id")
    kept = p.where(F.col("_hit").isNull() | (F.struct(*[F.col(c) for c in ORDER]) <= F.col("_hit")))
    kept = with_position(kept.drop("_hit"))
    last = kept.groupBy("track_id", "t_id", "t_lat", "t_lon").agg(
        F.max_by(F.struct("lat", "lon", "pos"), F.col("pos")).alias("_last"))
    extra = last.where((F.col("_last.lat") != F.col("t_lat")) | (F.col("_last.lon") != F.col("t_lon"))).select(
        "track_id", (F.col("_last.pos") + 1).alias("new_seq"), F.col("t_id").alias("point_id"),
        F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"), F.lit(True).alias("appended"))
    body = kept.select("track_id", F.col("pos").alias("new_seq"), "point_id", "lat", "lon",
                       F.lit(False).alias("appended"))
    return body.unionByName(extra)


def cut_at_summit(points: DataFrame, radius_m: float = SUMMIT_RADIUS_M) -> DataFrame:
    """Each track cut at its own summit (northernmost vertex), summit appended when missed."""
    return cut_at(points, track_summits(points), radius_m)


def reverse_route(points: DataFrame) -> DataFrame:
    """Descent (vertices in reverse) and round trip (ascent then descent, summit once) per track."""
    p = with_position(points)
    n = p.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
    p = p.join(n, "track_id")
    last = F.col("_n") - 1
    desc = p.select(F.lit("descent").alias("mode"), "track_id", (last - F.col("pos")).alias("step"), "point_id")
    up = p.select(F.lit("round_trip").alias("mode"), "track_id", F.col("pos").alias("step"), "point_id")
    down = p.where(F.col("pos") < last).select(
        F.lit("round_trip").alias("mode"), "track_id", (2 * last - F.col("pos")).alias("step"), "point_id")
    out = desc.unionByName(up).unionByName(down)
    return out.withColumn("step", F.col("step").cast("int"))


def offset_trails(points: DataFrame, offset_m: float) -> DataFrame:
    """Every vertex moved `offset_m` to the left and right of the way ahead.

    The way ahead is the initial bearing to the next vertex; the last vertex
    reuses the bearing of the pair before it; a lone vertex uses 0.
    """
    p = _bucketed(points)
    p = with_following(p, ["track_id"], ORDER, "_b", ["lat", "lon"], steps=1)
    p = with_previous(p, ["track_id"], ORDER, "_b", ["lat", "lon"], name="prev1")
    n1, pv = F.col("next1"), F.col("prev1")
    theta = (F.when(n1.isNotNull(), bearing_rad("lat", "lon", n1["lat"], n1["lon"]))
             .when(pv.isNotNull(), bearing_rad(pv["lat"], pv["lon"], "lat", "lon"))
             .otherwise(F.lit(0.0)))
    p = p.withColumn("_theta", theta)
    half = math.pi / 2
    left = destination("lat", "lon", F.col("_theta") - F.lit(half), offset_m)
    right = destination("lat", "lon", F.col("_theta") + F.lit(half), offset_m)
    sides = F.explode(F.array(F.struct(F.lit("left").alias("side"), left.alias("p")),
                              F.struct(F.lit("right").alias("side"), right.alias("p"))))
    return p.select("point_id", sides.alias("_s")).select(
        "point_id", "_s.side", F.col("_s.p.lat").alias("lat"), F.col("_s.p.lon").alias("lon"))


def trail_keys(points: DataFrame) -> DataFrame:
    """Per track: `trail_key`, the name stripped, lower-cased, spaces as '_'."""
    names = points.groupBy("track_id").agg(F.min("track").alias("track"))
    return names.select("track_id", F.regexp_replace(name_key("track"), " ", "_").alias("trail_key"))


def locate_along(devices: DataFrame, points: DataFrame, bucket_m: float = 500.0) -> DataFrame:
    """Coordinates of each device's planned start: `start_dist_m` metres along its registered trail.

    The trail is the lowest track_id whose key equals `trail`.  A distance of
    0 or less gives the first vertex, one beyond the end the last vertex;
    otherwise the step containing it is found by a range join on a distance
    bucket and interpolated linearly in degrees.
    """
    keys = trail_keys(points).groupBy("trail_key").agg(F.min("track_id").alias("track_id"))
    d = devices.select("device_id", "trail", "start_dist_m").join(
        keys, devices["trail"] == keys["trail_key"], "left").drop("trail_key")
    cum = cumulative_distance(points)
    ends = cum.groupBy("track_id").agg(
        F.min_by(F.struct("lat", "lon"), F.struct(*[F.col(c) for c in ORDER])).alias("_first"),
        F.max_by(F.struct("lat", "lon", "cum_m"), F.struct(*[F.col(c) for c in ORDER])).alias("_last"))
    d = d.join(ends, "track_id", "left")
    dist = F.col("start_dist_m")
    inside = (dist > 0) & (dist <= F.col("_last.cum_m"))
    # Steps (i -> i+1) with [c_i, c_i+1], copied into each distance bucket they span.
    steps = with_following(_bucketed(cum), ["track_id"], ORDER, "_b", ["lat", "lon", "cum_m"], steps=1)
    steps = steps.where(F.col("next1").isNotNull()).select(
        "track_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.col("cum_m").alias("c0"),
        F.col("next1.lat").alias("b_lat"), F.col("next1.lon").alias("b_lon"), F.col("next1.cum_m").alias("c1"))
    steps = steps.where(F.col("c1") > F.col("c0")).withColumn(
        "_k", F.explode(F.sequence(F.floor(F.col("c0") / bucket_m).cast("long"),
                                   F.floor(F.col("c1") / bucket_m).cast("long"))))
    mid = d.where(inside).withColumn("_k", F.floor(dist / bucket_m).cast("long"))
    hit = mid.join(steps, ["track_id", "_k"]).where((F.col("c0") < dist) & (dist <= F.col("c1")))
    f = (dist - F.col("c0")) / (F.col("c1") - F.col("c0"))
    hit = hit.select("device_id", "track_id",
                     (F.col("a_lat") + f * (F.col("b_lat") - F.col("a_lat"))).alias("lat"),
                     (F.col("a_lon") + f * (F.col("b_lon") - F.col("a_lon"))).alias("lon"))
    edge = d.where(~inside | inside.isNull()).select(
        "device_id", "track_id",
        F.when(F.col("track_id").isNull(), F.lit(None)).when(dist <= 0, F.col("_first.lat"))
        .otherwise(F.col("_last.lat")).cast("double").alias("lat"),
        F.when(F.col("track_id").isNull(), F.lit(None)).when(dist <= 0, F.col("_first.lon"))
        .otherwise(F.col("_last.lon")).cast("double").alias("lon"))
    return hit.unionByName(edge)


def project_on_trail(snapped: DataFrame, points: DataFrame) -> DataFrame:
    """Nearest vertex (by haversine) of the track each report snapped to, and metres along it.

    `snapped` has device_id, timestamp, latitude, longitude, segment_id.
    """
    vertices = stored(cumulative_distance(points).select("track_id", "lat", "lon", "seq", "point_id", "cum_m"), "vertices")
    own_track = vertices.select(F.col("point_id").alias("segment_id"), "track_id")
    return nearest_vertex(snapped.join(own_track, "segment_id"), vertices).select(
        "device_id", "timestamp", "track_id", "vertex.seq", "dist_m", "vertex.cum_m")


def posts_near_trail(points: DataFrame, waypoints: DataFrame, radius_m: float = POST_RADIUS_M) -> DataFrame:
    """Rest posts within `radius_m` of any vertex of each track; else every 'pos' waypoint (fallback)."""
    tags = tag_waypoints(waypoints)
    posts = tags.where("is_post").select(F.col("wpt_id"), F.col("lat").alias("_wlat"), F.col("lon").alias("_wlon"))
    near = (distance_join(points.select("track_id", "lat", "lon"), posts, radius_m, "inner",
                          left_pos=("lat", "lon"), right_pos=("_wlat", "_wlon"))
            .select("track_id", "wpt_id").distinct().withColumn("fallback", F.lit(False)))
    lonely = points.select("track_id").distinct().join(near.select("track_id").distinct(), "track_id", "left_anti")
    pos_any = tags.where(F.coalesce(F.col("key").contains("pos"), F.lit(False))).select("wpt_id")
    fallback = lonely.crossJoin(pos_any).withColumn("fallback", F.lit(True))
    return near.unionByName(fallback)


def filter_tracks(points: DataFrame, names: list[str]) -> DataFrame:
    """Vertices of tracks whose stripped, lower-cased name is listed (list normalised the same way)."""
    wanted = sorted({n.strip().lower() for n in names if n is not None})
    return points.where(name_key("track").isin(wanted))


def first_named_tracks(points: DataFrame, n: int = 3) -> list[str]:
    """Names of the `n` named tracks with the smallest track_id."""
    rows = (points.where(F.col("track").isNotNull()).groupBy("track_id").agg(F.min("track").alias("track"))
            .orderBy("track_id").limit(n).collect())
    return [r.track for r in rows]


def elevation_enrichment(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep surveyed elevations; fill missing ones from the 0.0001-degree grid cell."""
    g = (cells.where(F.col("elevation").isNotNull())
         .groupBy("lat_e4", "lon_e4").agg(F.min_by("elevation", "cell_id").alias("_g")))
    p = points.withColumn("lat_e4", F.round(F.col("lat") * 10000).cast("long")).withColumn(
        "lon_e4", F.round(F.col("lon") * 10000).cast("long"))
    survey = F.col("elevation").isNotNull() & ~F.isnan("elevation")
    j = p.join(g, ["lat_e4", "lon_e4"], "left")
    return j.select(
        "point_id", "track_id", "track", "seq", "lat", "lon",
        F.when(survey, F.col("elevation")).otherwise(F.col("_g")).alias("elevation"),
        F.when(survey, F.lit("survey")).when(F.col("_g").isNotNull(), F.lit("grid")).alias("source"))


def unique_track_names(points: DataFrame) -> DataFrame:
    """A unique display name per track.

    Tracks are numbered by ascending track_id.  The base name is the stripped
    name, or 'track_no_name_<position>'.  The first track with a base keeps
    it; the k-th later one takes the k-th smallest n >= 1 for which
    '<base>_<n>' is no track's base.  (A suffixed name can never equal another
    group's suffixed name, so groups are independent.)
    """
    t = points.groupBy("track_id").agg(F.min("track").alias("track"))
    t = t.withColumn("_b", F.floor(F.col("track_id") / F.lit(1 << 20)))
    t = with_running(t, [], ["track_id"], "_b", {"position": ("sum", F.lit(1).cast("long"))}).drop("_b")
    nm = strip_ws("track")
    t = t.withColumn("base", F.when(nm.isNull() | (nm == ""), F.concat(F.lit("track_no_name_"),
                                                                        F.col("position").cast("string")))
                     .otherwise(nm))
    t = t.withColumn("_b", F.floor(F.col("position") / F.lit(1 << 16)))
    t = with_running(t, ["base"], ["position"], "_b", {"_r": ("sum", F.lit(1).cast("long"))})
    t = t.withColumn("k", F.col("_r") - 1).drop("_r", "_b")
    # Bases of the form '<prefix>_<n>' block n for that prefix.
    m = F.regexp_extract("base", r"(?s)^(.*)_([1-9][0-9]{0,8})\z", 2)
    blocked = (t.select(F.regexp_extract("base", r"(?s)^(.*)_([1-9][0-9]{0,8})\z", 1).alias("prefix"),
                        m.alias("n")).where(F.col("n") != "").select("prefix", F.col("n").cast("long").alias("n"))
               .distinct())
    blocked = blocked.withColumn("g", F.col("n") - F.row_number().over(Window.partitionBy("prefix").orderBy("n")))
    gaps = blocked.groupBy("prefix").agg(F.collect_list("g").alias("_gs"))
    later = t.where(F.col("k") > 0).join(gaps, t["base"] == gaps["prefix"], "left")
    skip = F.coalesce(F.size(F.filter(F.col("_gs"), lambda g: g < F.col("k"))), F.lit(0))
    n = F.col("k") + F.when(F.col("_gs").isNull(), F.lit(0)).otherwise(skip)
    later = later.select("track_id", F.concat(F.col("base"), F.lit("_"), n.cast("string")).alias("unique_name"))
    first = t.where(F.col("k") == 0).select("track_id", F.col("base").alias("unique_name"))
    return first.unionByName(later)


def substrings(df: DataFrame, key: str, lengths: list[int], keep: list[str]) -> DataFrame:
    """(keep..., sub) for every substring of `key` whose length is one of `lengths`."""
    parts = []
    for n in sorted(set(lengths)):
        starts = F.sequence(F.lit(1), F.greatest(F.length(key) - F.lit(n) + 1, F.lit(0)))
        subs = F.filter(F.transform(starts, lambda i: F.substring(F.col(key), i, n)), lambda s: F.length(s) == n)
        parts.append(df.select(*keep, F.explode(subs).alias("sub")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def trail_basecamps(points: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Per track: its base camp and the metres along the track of the vertex nearest to it.

    The camp is the first base camp (by wpt_ord, wpt_id) whose key contains
    the second word of the track's key, else the first base camp overall,
    else none (start_m 0).
    """
    camps = tag_waypoints(waypoints).where("is_basecamp").select(
        "wpt_id", "wpt_ord", F.col("key").alias("ckey"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    names = points.groupBy("track_id").agg(F.min("track").alias("track"))
    words = names.select("track_id", F.try_element_at(F.split(name_key("track"), r"\s+"), F.lit(2)).alias("word"))
    lengths = [r[0] for r in words.select(F.length("word")).where(F.col("word").isNotNull()).distinct().collect()]
    camp = F.struct("wpt_ord", "wpt_id", "c_lat", "c_lon")
    if lengths:
        subs = substrings(camps, "ckey", lengths, ["wpt_id", "wpt_ord", "c_lat", "c_lon"])
        named = (words.join(subs, words["word"] == subs["sub"])
                 .groupBy("track_id").agg(F.min(camp).alias("_named")))
    else:
        named = words.select("track_id", F.lit(None).cast(
            "struct<wpt_ord:int,wpt_id:bigint,c_lat:double,c_lon:double>").alias("_named")).where(F.lit(False))
    first = F.broadcast(camps.agg(F.min(camp).alias("_first")).withColumn("_one", F.lit(1)))
    t = (words.join(named, "track_id", "left").withColumn("_one", F.lit(1)).join(first, "_one")
         .select("track_id", F.coalesce("_named", "_first").alias("_c")))
    cum = cumulative_distance(points).select("track_id", "seq", "point_id", "lat", "lon", "cum_m")
    near = (cum.join(t.where(F.col("_c").isNotNull()), "track_id")
            .withColumn("_d", haversine_m("lat", "lon", F.col("_c.c_lat"), F.col("_c.c_lon")))
            .groupBy("track_id").agg(F.min(F.struct("_d", "seq", "point_id", "cum_m")).alias("_v")))
    return (t.join(near, "track_id", "left")
            .select("track_id", F.col("_c.wpt_id").alias("wpt_id"),
                    F.coalesce(F.col("_v.cum_m"), F.lit(0.0)).alias("start_m")))
