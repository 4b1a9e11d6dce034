"""Event jobs over pings and emergencies: loading, alerts, stuck hikers, weather, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import name_key
from cairn.operators import events as ev
from cairn.operators.features import distinct_emergencies, ping_reports
from cairn.operators.weather import attach_weather, expected_arrivals, expected_progress
from cairn.sources.tables import merge_append, new_output_dir, read_if_exists, read_table, stored

PING_TABLE_COLUMNS = ["device_id", "timestamp", "track_id", "longitude", "latitude", "battery_level",
                      "emergency_status", "condition", "off_track", "received_at", "date"]


def offtrack_alerts(spark: SparkSession, data_dir: str, alert_table: str | None = None) -> DataFrame:
    """Off-track alerts: triggered at the third consecutive off-track report, resolved at the next on-track one.

    New alert rows are appended to the alert event table (keyed by alert_id and
    status, so a rerun appends nothing); the rows of this input are returned.
    """
    alerts = stored(ev.offtrack_alerts(read_table(spark, data_dir, "pings")).select(*ev.ALERT_COLUMNS), "alerts")
    merge_append(alerts, alert_table or new_output_dir(spark, "alert_events"), ["alert_id", "status"])
    return alerts


def stuck_events(spark: SparkSession, data_dir: str, emergency_table: str | None = None) -> DataFrame:
    """Stuck hikers: 20+ identical off-track fixes in a row, away from safe waypoints.

    Events are appended to the emergency table on emergency_id.
    """
    out = ev.stuck_events(read_table(spark, data_dir, "pings"), read_table(spark, data_dir, "waypoints"))
    out = stored(out.select(*ev.EMERGENCY_COLUMNS), "stuck_events")
    merge_append(out, emergency_table or new_output_dir(spark, "emergency_events"), ["emergency_id"])
    return out


def sos_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """An open SOS emergency for every report with the SOS button pressed."""
    return ev.sos_events(read_table(spark, data_dir, "pings")).select(*ev.EMERGENCY_COLUMNS)


def attach_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weather in force at each report, next to the condition the unit reported."""
    reports = ping_reports(read_table(spark, data_dir, "pings")).select("device_id", "timestamp", "condition")
    return (attach_weather(reports, read_table(spark, data_dir, "weather"))
            .select("device_id", "timestamp", "weather", name_key("condition").alias("reported")))


def expected_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected metres along the trail for every hiker report."""
    return expected_progress(read_table(spark, data_dir, "pings"), read_table(spark, data_dir, "devices"),
                             read_table(spark, data_dir, "weather"))


def expected_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every hiker should reach the end of the registered trail."""
    return expected_arrivals(*[read_table(spark, data_dir, t) for t in ("pings", "devices", "weather", "track_points")])


def ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per device and in total: stored rows, distinct reports and devices."""
    return ev.ping_counts(read_table(spark, data_dir, "pings")).select(
        "device_id", "n_rows", "n_reports", "n_devices")


def clean_pings(pings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(located reports with tidy condition and date, unlocated reports with a reason)."""
    r = ping_reports(pings).withColumn("condition", name_key("condition")).withColumn(
        "date", F.to_date("timestamp"))
    fix = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (r.where(fix).select(*PING_TABLE_COLUMNS),
            r.where(~fix).select(*PING_TABLE_COLUMNS, F.lit("no_fix").alias("reason")))


def ingest_pings(spark: SparkSession, data_dir: str, table_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Load raw pings into the date-partitioned report table; unlocated reports are quarantined.

    Both tables are merged on (device_id, timestamp): loading the same input
    again, or any part of it, adds nothing.  Returns the report table.
    """
    table_path = table_path or new_output_dir(spark, "pings_clean")
    quarantine_path = quarantine_path or table_path.rstrip("/") + "_quarantine"
    good, bad = clean_pings(read_table(spark, data_dir, "pings"))
    merge_append(good, table_path, ["device_id", "timestamp"], partition_by=["date"])
    merge_append(bad, quarantine_path, ["device_id", "timestamp"], partition_by=["date"])
    table = read_if_exists(spark, table_path)
    return (good.limit(0) if table is None else table).select(*PING_TABLE_COLUMNS)


def registered_emergencies(emergencies: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per emergency_id with `registered`: whether its device is in the registry."""
    reg = devices.select("device_id").distinct().withColumn("registered", F.lit(True))
    return (distinct_emergencies(emergencies).join(reg, "device_id", "left")
            .withColumn("registered", F.coalesce("registered", F.lit(False)))
            .select(*ev.EMERGENCY_COLUMNS, "registered"))


def ingest_emergencies(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert reported emergencies on emergency_id, flagging unregistered devices.

    Unregistered device ids are listed in `<table>_unregistered_devices`.
    Returns the emergency table.
    """
    table_path = table_path or new_output_dir(spark, "emergencies")
    rows = registered_emergencies(read_table(spark, data_dir, "emergencies"),
                                  read_table(spark, data_dir, "devices"))
    merge_append(rows, table_path, ["emergency_id"])
    table = spark.read.parquet(table_path)
    unreg = table.where(~F.col("registered")).select("device_id").distinct()
    merge_append(unreg, table_path.rstrip("/") + "_unregistered_devices", ["device_id"])
    return table.select(*ev.EMERGENCY_COLUMNS, "registered")


def emergencies_outside_safe_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergencies more than 30 m from every safe waypoint: the ones to reach in the field."""
    e = distinct_emergencies(read_table(spark, data_dir, "emergencies"))
    out = ev.outside_safe_zones(e, read_table(spark, data_dir, "waypoints"))
    return out.select("emergency_id", "device_id", "timestamp", "longitude", "latitude", "emergency_type")
