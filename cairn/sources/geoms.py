"""Trail geometries as JSON: export, import with quarantine, and GeoJSON publishing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import strip_ws

GEOM_SCHEMA = "array<struct<lat:double,lon:double>>"


def encode_trails(points: DataFrame) -> DataFrame:
    """One row per track: trail_id, stripped name, vertex count and a JSON array of {lat, lon} in seq order."""
    g = points.groupBy("track_id").agg(
        F.min("track").alias("track"), F.count(F.lit(1)).alias("n_points"),
        F.array_sort(F.collect_list(F.struct("seq", "point_id", "lat", "lon"))).alias("_v"))
    geom = F.to_json(F.transform("_v", lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon"))))
    return g.select(F.col("track_id").alias("trail_id"), strip_ws("track").alias("name"), "n_points",
                    geom.alias("geom"))


def _valid(arr):
    return arr.isNotNull() & F.forall(arr, lambda v: v.isNotNull() & v["lat"].isNotNull() & v["lon"].isNotNull())


def parse_geoms(trails: DataFrame) -> DataFrame:
    """Add `_g` (parsed vertices) and `_ok` (the geometry is an array of objects with numeric lat and lon)."""
    # Inside brackets, text after the geometry makes the whole malformed.
    alone = F.from_json(F.concat(F.lit("["), F.col("geom"), F.lit("]")), f"array<{GEOM_SCHEMA}>",
                        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    d = trails.withColumn("_g", F.when(F.trim("geom").startswith("[") & (F.size(alone) == 1), F.get(alone, 0)))
    return d.withColumn("_ok", F.coalesce(_valid(F.col("_g")), F.lit(False)))


def decode_geoms(trails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices trail_id, seq, lat, lon of every parseable geometry, quarantined trail_ids with a reason)."""
    d = parse_geoms(trails)
    good = d.where("_ok").select("trail_id", F.posexplode("_g").alias("seq", "v")).select(
        "trail_id", F.col("seq").cast("int").alias("seq"), F.col("v.lat").alias("lat"), F.col("v.lon").alias("lon"))
    bad = d.where(~F.col("_ok")).select(
        "trail_id", F.when(F.col("geom").isNull(), F.lit("null_geom")).otherwise(F.lit("unparseable")).alias("reason"))
    return good, bad


def geojson_features(trails: DataFrame) -> DataFrame:
    """trail_id and a GeoJSON LineString Feature (longitude first) per non-empty parseable geometry."""
    d = parse_geoms(trails).where(F.col("_ok") & (F.size("_g") > 0))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("trail_id").alias("trail_id"), F.col("name").alias("name")).alias("properties"),
        F.struct(F.lit("LineString").alias("type"),
                 F.transform("_g", lambda v: F.array(v["lon"], v["lat"])).alias("coordinates")).alias("geometry"))
    return d.select("trail_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def route_features(vertices: DataFrame) -> DataFrame:
    """route and a GeoJSON LineString Feature (longitude first) per route of (route, route_seq, lat, lon)."""
    line = F.array_sort(F.collect_list(F.struct("route_seq", "lon", "lat")))
    feature = F.struct(
        F.lit("Feature").alias("type"), F.struct("route").alias("properties"),
        F.struct(F.lit("LineString").alias("type"),
                 F.transform("_v", lambda v: F.array(v["lon"], v["lat"])).alias("coordinates")).alias("geometry"))
    return vertices.groupBy("route").agg(line.alias("_v")).select("route", F.to_json(feature).alias("feature"))


def write_geojson(features: DataFrame, out_dir: str, key: str = "trail_id") -> None:
    """Write one feature per line (`features/`) and one FeatureCollection document (`collection/`).

    The document's lines are sorted over many tasks: its part files, read in
    the order of their names, make up the JSON text.
    """
    features.select("feature").write.text(f"{out_dir}/features")
    keyed = features.select(key, F.xxhash64("feature").alias("hash"), "feature")
    copies = Window.partitionBy(key, "hash").orderBy("feature")
    place = [key, "hash", "copy"]
    lines = keyed.withColumn("copy", F.row_number().over(copies))
    first = lines.agg(F.min(F.struct(*place)).alias("first")).first()["first"] or [None] * len(place)
    is_first = reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(place, first)])
    body = lines.select(*place, F.lit(1).alias("part"),
                        F.concat(F.when(is_first, "").otherwise(", "), "feature").alias("value"))
    ends = features.sparkSession.createDataFrame(
        [(0, '{"type": "FeatureCollection", "features": ['), (2, "]}")], "part int, value string")
    (body.unionByName(ends, allowMissingColumns=True).orderBy("part", *place)
     .select("value").write.text(f"{out_dir}/collection"))
