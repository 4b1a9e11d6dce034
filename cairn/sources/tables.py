"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with an explicit StructType, so a drifting file fails or is
absorbed at the scan instead of deep inside a job.  Timestamps carry no zone
(TIMESTAMP_NTZ), so results never depend on the session time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "track_points": _schema(
        ("point_id", _L), ("track_id", _L), ("track", _S), ("seq", _I),
        ("lat", _D), ("lon", _D), ("elevation", _D)),
    "waypoints": _schema(("wpt_id", _L), ("wpt_ord", _I), ("name", _S), ("lat", _D), ("lon", _D)),
    "pings": _schema(
        ("track_id", _S), ("device_id", _S), ("timestamp", _TS), ("longitude", _D), ("latitude", _D),
        ("battery_level", _D), ("emergency_status", _B), ("condition", _S), ("off_track", _B),
        ("received_at", _TS)),
    "emergencies": _schema(
        ("emergency_id", _S), ("device_id", _S), ("timestamp", _TS), ("longitude", _D),
        ("latitude", _D), ("emergency_type", _S), ("resolved", _B)),
    "devices": _schema(
        ("device_id", _S), ("trail", _S), ("hiker_group", _S), ("start_time", _TS),
        ("speed_m_s", _D), ("battery", _I), ("start_dist_m", _D)),
    "weather": _schema(("day", T.DateType()), ("start_hm", _S), ("end_hm", _S), ("condition", _S)),
    "elevation_cells": _schema(("cell_id", _L), ("lat_e4", _L), ("lon_e4", _L), ("elevation", _D)),
    "gpx_files": _schema(("file_id", _L), ("file_name", _S), ("body", _S)),
    "route_plans": _schema(
        ("plan_id", _L), ("route", _S), ("part_ord", _I), ("keywords", _S), ("reversed", _B)),
    "trail_geoms": _schema(("trail_id", _L), ("name", _S), ("geom", _S)),
    "score_requests": _schema(
        ("request_id", _L), ("received_at", _TS), ("endpoint", _S), ("body", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def files_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Names, sizes and modification times of the files of some input tables."""
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found += sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return "\n".join(found)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs write tables and checkpoints.

    This is the session's checkpoint directory (`spark.checkpoint.dir`).  Only
    when the session names none, as in local runs and tests, a private folder is
    created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="cairn-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run's output."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "cairn-out", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a fresh folder and read back, so that several uses compute it once."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # A partitioned table that has received no rows yet holds no file to take a schema from.
        return None


def merge_append(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> int:
    """Insert rows of `df` whose key is not yet in the table at `path`; returns rows added.

    Rows with equal keys are copies, so insert-if-absent is an upsert and a
    rerun, or an overlapping drop, adds nothing.  Of a partitioned table only
    the partitions that `df` has rows for are read; equal keys must lie in
    equal partitions.
    """
    partition_by = partition_by or []
    existing = read_if_exists(df.sparkSession, path)
    batch = df.dropDuplicates(keys).persist()
    try:
        new = batch
        if existing is not None:
            for column in partition_by:
                touched = [r[0] for r in batch.select(column).distinct().collect()]
                existing = existing.where(F.col(column).isin([v for v in touched if v is not None]))
            on = keys + [c for c in partition_by if c not in keys]
            new = batch.join(existing.select(*on), on, "left_anti").persist()
        n = new.count()
        if n or (existing is None and not partition_by):
            w = new.write.mode("append")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)
        new.unpersist()
        return n
    finally:
        batch.unpersist()
