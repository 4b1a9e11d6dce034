"""Forecast weather per report, and expected progress along the trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.text import name_key
from cairn.operators.events import BUCKET_SECONDS, time_bucket
from cairn.operators.features import ping_reports
from cairn.operators.ordered import with_running
from cairn.operators.segments import trail_summary
from cairn.operators.trails import trail_keys

# Walking-speed multipliers by weather condition (English and Indonesian names).
SPEED_FACTORS = {
    "clear": 1.0, "cloudy": 0.95, "light_rain": 0.85, "thunderstorm": 0.6,
    "cerah": 1.0, "berawan": 1.0, "gerimis": 0.75, "hujan ringan": 0.75, "hujan deras": 0.75,
    "badai petir": 0.6, "berkabut": 0.5,
}
DAY_SECONDS = 86400


def hm_seconds(c) -> Column:
    """'HH:MM' as seconds since midnight ('24:00' is 86400)."""
    parts = F.split(F.trim(c if isinstance(c, Column) else F.col(c)), ":")
    return parts[0].cast("int") * 3600 + parts[1].cast("int") * 60


def time_of_day_seconds(c) -> Column:
    c = c if isinstance(c, Column) else F.col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def weather_windows(weather: DataFrame) -> DataFrame:
    """One row per calendar day: its windows as half-open [lo, hi) second ranges.

    A window that wraps past midnight is split into its evening and morning
    parts, both within the same day.  Windows are sorted by their original
    start, then condition, so the first covering window is the one in force.
    """
    w = weather.select("day", hm_seconds("start_hm").alias("s"), hm_seconds("end_hm").alias("e"),
                       name_key("condition").alias("cond"))
    parts = F.when(
        F.col("s") > F.col("e"),
        F.array(F.struct(F.col("s").alias("lo"), F.lit(DAY_SECONDS).alias("hi")),
                F.struct(F.lit(0).alias("lo"), F.col("e").alias("hi"))),
    ).otherwise(F.array(F.struct(F.col("s").alias("lo"), F.col("e").alias("hi"))))
    w = w.withColumn("_p", F.explode(parts))
    return (w.groupBy("day")
            .agg(F.array_sort(F.collect_list(F.struct("s", "cond", F.col("_p.lo").alias("lo"),
                                                      F.col("_p.hi").alias("hi")))).alias("_windows")))


def attach_weather(reports: DataFrame, weather: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add `weather`: the condition of the report's day in force at its time of day, else 'unknown'."""
    days = weather_windows(weather)
    r = reports.withColumn("_day", F.to_date(F.col(ts))).withColumn("_t", time_of_day_seconds(ts))
    j = r.join(days, r["_day"] == days["day"], "left").drop("day")
    hit = F.filter(F.col("_windows"), lambda w: (w["lo"] <= F.col("_t")) & (F.col("_t") < w["hi"]))
    return (j.withColumn("weather", F.coalesce(F.get(hit, 0)["cond"], F.lit("unknown")))
            .drop("_day", "_t", "_windows"))


def speed_factor(condition) -> Column:
    """Walking-speed multiplier of a normalised condition; 1.0 when unlisted."""
    m = F.create_map(*[x for k, v in SPEED_FACTORS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, condition if isinstance(condition, Column) else F.col(condition)),
                      F.lit(1.0))


def expected_progress(pings: DataFrame, devices: DataFrame, weather: DataFrame,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Expected metres along the trail at each report of each hiker.

    Hikers are registered devices moving faster than 0 m/s.  Every report
    counts as one minute at the planned speed times the weather factor; the
    sum runs over the hiker's reports in timestamp order from the planned
    start distance.
    """
    hikers = devices.where(F.col("speed_m_s") > 0).select("device_id", "speed_m_s", "start_dist_m")
    r = ping_reports(pings).select("device_id", "timestamp").join(hikers, "device_id")
    r = attach_weather(r, weather).withColumn("factor", speed_factor("weather"))
    r = r.withColumn("_b", time_bucket("timestamp", bucket_seconds))
    r = with_running(r, ["device_id"], ["timestamp"], "_b",
                     {"_walked": ("sum", F.col("speed_m_s") * F.col("factor") * F.lit(60.0))})
    return r.select("device_id", "timestamp", "factor",
                    (F.col("start_dist_m") + F.col("_walked")).alias("expected_m"))


def expected_arrivals(pings: DataFrame, devices: DataFrame, weather: DataFrame, points: DataFrame) -> DataFrame:
    """When each hiker's expected progress first covers the whole registered trail.

    The trail is the lowest track_id whose key equals the registration. `arrived_at` is null for a hiker who has
    not got that far, has sent no report, or registered for an unknown trail.
    """
    trails = (trail_keys(points).groupBy("trail_key").agg(F.min("track_id").alias("track_id"))
              .join(trail_summary(points).select("track_id", "length_m"), "track_id"))
    hikers = (devices.where(F.col("speed_m_s") > 0).select("device_id", "trail")
              .join(trails, F.col("trail") == F.col("trail_key"), "left").select("device_id", "track_id", "length_m"))
    progress = expected_progress(pings, devices, weather).join(hikers.select("device_id", "length_m"), "device_id")
    arrived = (progress.where(F.col("expected_m") >= F.col("length_m"))
               .groupBy("device_id").agg(F.min("timestamp").alias("arrived_at")))
    return hikers.join(arrived, "device_id", "left").select("device_id", "track_id", "length_m", "arrived_at")
