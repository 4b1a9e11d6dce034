"""Trail jobs: geometry tools, positions along tracks, waypoints, names, routes and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import routes as rt
from cairn.operators import trails as tr
from cairn.operators.assignment import assign_tracks
from cairn.operators.features import located, ping_reports, snap_pings
from cairn.operators.profile import profile
from cairn.operators.reports import trail_safety_report
from cairn.operators.segments import build_segments, cumulative_distance, trail_summary
from cairn.operators.waypoints import tag_waypoints
from cairn.sources import geoms, gpx
from cairn.sources.tables import SCHEMAS, new_output_dir, read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_points")


def cumulative_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from the start of its track to every vertex."""
    return cumulative_distance(_points(spark, data_dir)).select("point_id", "track_id", "seq", "cum_m")


def trail_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: vertex count and total length along the ground."""
    return trail_summary(_points(spark, data_dir)).select("track_id", "n_points", "length_m")


def peak_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The northernmost vertex over all trails."""
    return tr.peak_point(_points(spark, data_dir))


def cut_at_summit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track cut at its summit, the summit appended when the cut misses it."""
    return tr.cut_at_summit(_points(spark, data_dir)).select(
        "track_id", F.col("new_seq").cast("int").alias("new_seq"), "point_id", "lat", "lon", "appended")


def reverse_route_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descent and round-trip vertex orders of every track."""
    return tr.reverse_route(_points(spark, data_dir)).select("mode", "track_id", "step", "point_id")


def offset_trails_job(spark: SparkSession, data_dir: str, offset_m: float = 12.0) -> DataFrame:
    """Corridor edges: every vertex moved `offset_m` to the left and right of the way ahead."""
    return tr.offset_trails(_points(spark, data_dir), offset_m)


def locate_along_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each registered hiker's planned start point on the registered trail."""
    return tr.locate_along(read_table(spark, data_dir, "devices"), _points(spark, data_dir)).select(
        "device_id", "track_id", "lat", "lon")


def project_on_trail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located report placed on the track it snaps to: nearest vertex and metres along."""
    pts = _points(spark, data_dir)
    pings = read_table(spark, data_dir, "pings")
    reports = located(ping_reports(pings)).select("device_id", "timestamp", "latitude", "longitude")
    snapped = snap_pings(build_segments(pts), pings).select("device_id", "timestamp", "segment_id")
    s = reports.join(snapped, ["device_id", "timestamp"])
    return tr.project_on_trail(s, pts)


def posts_near_trail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest posts within 200 m of each track, or every post when none is that close."""
    return tr.posts_near_trail(_points(spark, data_dir), read_table(spark, data_dir, "waypoints"))


def trail_basecamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base camp where each track starts and how far along the track it lies."""
    return tr.trail_basecamps(_points(spark, data_dir), read_table(spark, data_dir, "waypoints"))


def waypoint_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waypoints tagged as base camp, rest post and safe zone from their names."""
    return tag_waypoints(read_table(spark, data_dir, "waypoints")).select(
        "wpt_id", "is_basecamp", "is_post", "is_safe")


def filter_tracks_job(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Vertices of the listed tracks; by default the three named tracks with the smallest ids."""
    pts = _points(spark, data_dir)
    return tr.filter_tracks(pts, names if names is not None else tr.first_named_tracks(pts, 3))


def elevation_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertex elevations filled from the elevation grid where the survey has none.

    The enriched points are written (Parquet, track_points layout plus
    `source`) so the segment job can read them in place of the raw vertices.
    """
    out = out_dir or new_output_dir(spark, "enriched_points")
    tr.elevation_enrichment(_points(spark, data_dir), read_table(spark, data_dir, "elevation_cells")) \
        .write.parquet(out)
    return spark.read.parquet(out).select("point_id", "elevation", "source")


def encode_trails_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each track as one trail row with a JSON line geometry; written as CSV with a header."""
    t = geoms.encode_trails(_points(spark, data_dir))
    out = out_dir or new_output_dir(spark, "trails_csv")
    t.write.option("header", True).option("escape", '"').csv(out)
    return t


def decode_geoms_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Published JSON geometries as ordered vertices; unparseable ones are quarantined."""
    good, bad = geoms.decode_geoms(read_table(spark, data_dir, "trail_geoms"))
    bad.write.parquet(quarantine_dir or new_output_dir(spark, "geom_quarantine"))
    return good


def trails_to_geojson_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trail lines as GeoJSON features (one per line, plus one FeatureCollection document)."""
    f = geoms.geojson_features(read_table(spark, data_dir, "trail_geoms"))
    geoms.write_geojson(f, out_dir or new_output_dir(spark, "geojson"))
    return f


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of every input table."""
    out = None
    for name in SCHEMAS:
        p = profile(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)
        out = p if out is None else out.unionByName(p)
    return out


def gpx_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """GPX uploads as one row per track point; malformed files quarantined.

    Writes `points/` and `quarantine/` under `out_dir` and returns the points.
    """
    pts, bad = gpx.gpx_points(read_table(spark, data_dir, "gpx_files"))
    out = out_dir or new_output_dir(spark, "gpx_import")
    pts.write.parquet(f"{out}/points")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/points")


def gpx_waypoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named waypoints of well-formed GPX uploads, names normalised for matching."""
    return gpx.gpx_waypoints(read_table(spark, data_dir, "gpx_files"))


def unique_track_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique display name for every track."""
    return tr.unique_track_names(_points(spark, data_dir))


def assign_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trail that hikers registered for, a track of its own."""
    return assign_tracks(read_table(spark, data_dir, "devices"), _points(spark, data_dir))


def match_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track each route plan part refers to, from its keywords."""
    return rt.match_tracks(read_table(spark, data_dir, "route_plans"), _points(spark, data_dir)).select(
        "plan_id", "track_id", F.col("tier").cast("int").alias("tier"))


def build_routes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published routes stitched from matched tracks; routes with unmatched parts listed aside."""
    r, missing = rt.build_routes(read_table(spark, data_dir, "route_plans"), _points(spark, data_dir))
    missing.write.parquet(out_dir or new_output_dir(spark, "unmatched_routes"))
    return r


def route_profiles_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every planned route as one line with elevations and metres from its start.

    Writes `profiles/`, the routes as GeoJSON (`geojson/`) and those with an unmatched part (`unmatched/`).
    """
    out = out_dir or new_output_dir(spark, "route_profiles")
    profiles, missing = rt.route_profiles(read_table(spark, data_dir, "route_plans"), _points(spark, data_dir),
                                          read_table(spark, data_dir, "elevation_cells"))
    missing.write.parquet(f"{out}/unmatched")
    profiles.write.parquet(f"{out}/profiles")
    profiles = spark.read.parquet(f"{out}/profiles")
    geoms.write_geojson(geoms.route_features(profiles), f"{out}/geojson", "route")
    return profiles


def trail_safety_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, climb, turning, traffic and emergencies of every trail."""
    return trail_safety_report(*[read_table(spark, data_dir, t) for t in ("track_points", "pings", "emergencies")])
