"""CSV drops as they come from field tools: headers differ between files.

Files are grouped by their header line (read from the first line of each
file through the Hadoop file system, one small read per file), each group is
scanned once with its own header, columns are renamed and typed, and the
groups are stacked by column name with missing columns as null.  Spark binds
CSV columns by position, so mixing headers in one scan would misalign them.

Trail points may come without a sequence column: their order is then the row
order of the file.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.tables import SCHEMAS

# Column names seen in drops, mapped to the names used here.
ALIASES = {"batery_level": "battery_level"}
TRAIL_POINT_COLUMNS = ["track", "lat", "lon", "elevation"]


def _files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.globStatus(p)
    return sorted(s.getPath().toString() for s in (st or []) if s.isFile())


def _header(spark: SparkSession, path: str) -> str | None:
    """The first line of a file; None when it has none or cannot be read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()
    except Py4JJavaError:
        return None


def _scans(spark: SparkSession, pattern: str) -> tuple[list[DataFrame], list[str]]:
    """One scan of text columns, named by their header, per distinct header; and the files without a readable header.

    Quoted fields may hold line breaks, so every file is read from its start by one task, row by row.
    """
    groups: dict[str, list[str]] = {}
    skipped = []
    for path in _files(spark, pattern):
        header = (_header(spark, path) or "").strip().lstrip("\ufeff")
        if header:
            groups.setdefault(header, []).append(path)
        else:
            skipped.append(path)
    scans = []
    for header, paths in groups.items():
        names = [n.strip().strip('"') for n in header.split(",")]
        raw = T.StructType([T.StructField(n, T.StringType()) for n in names])
        scans.append(spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                     .option("mode", "PERMISSIVE").schema(raw).csv(paths))
    return scans, skipped


def _typed(c: Column, t: T.DataType) -> Column:
    v = F.trim(c)
    if isinstance(t, T.BooleanType):
        low = F.lower(v)
        return F.when(low.isin("true", "1", "yes"), F.lit(True)).when(low.isin("false", "0", "no"), F.lit(False))
    if isinstance(t, T.DoubleType):
        return F.nanvl(v.try_cast("double"), F.lit(None).cast("double"))
    if isinstance(t, (T.TimestampNTZType, T.LongType, T.IntegerType, T.DateType)):
        return v.try_cast(t)
    return c


def conform(df: DataFrame, kind: str) -> DataFrame:
    """Rename drifted columns and give every column of `kind` its declared type (null when absent or bad)."""
    schema = SCHEMAS[kind]
    for src, dst in ALIASES.items():
        if src in df.columns and dst not in df.columns:
            df = df.withColumnRenamed(src, dst)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(_typed(F.col(f"`{f.name}`").cast("string"), f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_csv_drops(spark: SparkSession, pattern: str, kind: str) -> tuple[DataFrame, list[str]]:
    """All CSV files matching `pattern` as one typed table of `kind` (pings, emergencies, ...), and the files skipped.

    No matching file gives an empty table with the declared schema.
    """
    scans, skipped = _scans(spark, pattern)
    return reduce(DataFrame.unionByName, [conform(d, kind) for d in scans], spark.createDataFrame([], SCHEMAS[kind])), skipped


def read_trail_points_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Trail points (track, lat, lon, elevation) with track_id per file and track, seq from row order.

    point_id numbers the rows of all files together, files in name order, and
    track_id is the point_id of the track's first row.  One task reads a file
    from start to end, so the ids that Spark gives its rows count up one by one.
    """
    text = ", ".join(f"{c} string" for c in ["file", *TRAIL_POINT_COLUMNS])
    rows = spark.createDataFrame([], f"at long, {text}")
    for d in _scans(spark, pattern)[0]:
        lower = {c.lower(): c for c in d.columns}
        rows = rows.unionByName(d.select(
            F.monotonically_increasing_id().alias("at"), F.input_file_name().alias("file"),
            *[(F.col(f"`{lower[c]}`") if c in lower else F.lit(None).cast("string")).alias(c) for c in TRAIL_POINT_COLUMNS]))
    files = rows.groupBy("file").agg(F.min("at").alias("_first"), F.count("*").alias("_n"))
    files = files.select("file", "_first", (F.sum("_n").over(Window.orderBy("file")) - F.col("_n")).alias("_before"))
    number = lambda c: F.nanvl(F.trim(c).try_cast("double"), F.lit(None).cast("double")).alias(c)
    pts = rows.join(files, "file").select(
        "file", (F.col("at") - F.col("_first") + F.col("_before")).alias("point_id"), "track",
        *[number(c) for c in ("lat", "lon", "elevation")])
    # Rows sharing a name in one file form a track; its id is its first row's point_id.
    track = Window.partitionBy("file", "track").orderBy("point_id")
    return pts.select("point_id", F.first("point_id").over(track).alias("track_id"), "track",
                      (F.row_number().over(track) - 1).cast("int").alias("seq"), "lat", "lon", "elevation")
