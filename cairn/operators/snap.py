"""Exact nearest-segment join in plain degrees, without comparing all pairs.

"Nearest" is the smallest dlat^2 + dlon^2 from an event to a segment's start
vertex, lowest segment_id on ties, with no distance cap.

Plan.  Events are bucketed into square cells of `cell` degrees.  For every
distinct occupied cell (a small table: its size follows the area covered, not
the number of events) we find the segments that can be nearest to *some*
point of the cell: with d the distance from the cell centre to its nearest
start and h the cell's diagonal, any point's nearest start lies within d + h
of the centre.  That nearest start is found by searching the 3x3 block of
ever coarser cells (64x per level) around the centre until the bound fits inside the block,
so far-away cells (a relay beacon kilometres from any trail) cost a few extra
rounds on one row, not a scan per event.  Of these starts only those stay that
are nearer than the centre's nearest one at some corner of the cell, and then
again for each small square of the cell.  Each event meets only its square's
few candidates, in one equi-join on the cell that adaptive execution can
broadcast or split when a cell is hot.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CELL_DEG = 0.0005
# Each search level's cells are this many times wider than the previous level's.
LEVEL_GROWTH = 64.0
# Squares along each side of a cell; each has a candidate list of its own.
SQUARES = 4
# More than rounding can add to a difference of squared distances, as a share of them and at least.
_SLACK = 1e-14
_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _can_win(d2: Column, lat: Column, lon: Column, best: Column, width: float) -> Column:
    """Whether a start is as near as `best` (d2, _slat, _slon) somewhere in a square; d2 is measured from its centre."""
    lead = F.lit(width * (1.0 + 1e-6)) * (F.abs(lat - best["_slat"]) + F.abs(lon - best["_slon"]))
    return d2 - best["d2"] <= lead + F.lit(_SLACK) * (1.0 + d2)


def _by_square(cands: Column, clat: Column, clon: Column, cell: float) -> Column:
    """For each square of a cell, row by row, the candidates that can be nearest to some point of it."""
    width = cell / SQUARES
    offsets = [(i + 0.5) * width - cell / 2 for i in range(SQUARES)]
    centres = F.array(*[F.struct((clat + F.lit(a)).alias("x"), (clon + F.lit(b)).alias("y")) for a in offsets for b in offsets])

    def d2(c: Column, q: Column) -> Column:
        a, b = q["x"] - c["_slat"], q["y"] - c["_slon"]
        return a * a + b * b

    squares = F.transform(centres, lambda q: F.struct(q["x"].alias("x"), q["y"].alias("y"), F.array_min(F.transform(
        cands, lambda c: F.struct(d2(c, q).alias("d2"), c["_slat"].alias("_slat"), c["_slon"].alias("_slon")))).alias("best")))
    return F.transform(squares, lambda q: F.filter(cands, lambda c: _can_win(d2(c, q), c["_slat"], c["_slon"], q["best"], width)))


def _nearest_start(lat: pa.Array, lon: pa.Array, starts: pa.Array) -> pa.Array:
    """Squared distance and id of the nearest of each row's starts, lowest id on ties; null without any."""
    sizes = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row, some = np.repeat(np.arange(len(sizes)), sizes), sizes > 0
    d2, sid = np.zeros(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    if len(row):
        slat, slon, ids = (starts.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("_slat", "_slon", "_sid"))
        a, b = lat.to_numpy(zero_copy_only=False)[row] - slat, lon.to_numpy(zero_copy_only=False)[row] - slon
        away, first = a * a + b * b, (np.cumsum(sizes) - sizes)[some]
        d2[some] = np.minimum.reduceat(away, first)
        sid[some] = np.minimum.reduceat(np.where(away > d2[row], np.iinfo(np.int64).max, ids), first)
    return pa.StructArray.from_arrays([pa.array(d2), pa.array(sid)], ["d2", "sid"], mask=pa.array(~some))


def candidate_cells(cells: DataFrame, segments: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """For each distinct (_qx, _qy) cell: `_cands`, the segment starts that can be nearest in each of its squares.

    `segments` needs segment_id, lat, lon.  Returns _qx, _qy, _cands
    (array<array<struct<_slat, _slon, _sid>>>).
    """
    spark = cells.sparkSession
    segs = segments.select(F.col("segment_id").alias("_sid"), F.col("lat").alias("_slat"),
                           F.col("lon").alias("_slon")).persist()
    half_diag = cell * math.sqrt(2.0) * (1.0 + 1e-6) + 1e-12
    pending = (cells.select("_qx", "_qy").distinct()
               .withColumn("_clat", (F.col("_qx") + F.lit(0.5)) * F.lit(cell))
               .withColumn("_clon", (F.col("_qy") + F.lit(0.5)) * F.lit(cell))
               .persist())
    found: list[DataFrame] = []
    held: list[DataFrame] = [pending]
    level = 4.0 * cell
    while pending.count() > 0:
        nb = pending.select(
            "_qx", "_qy", "_clat", "_clon",
            F.explode(F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                                for dx, dy in _NEIGHBOURS])).alias("_n"))
        nb = nb.select("_qx", "_qy", "_clat", "_clon",
                       (_cell(F.col("_clat"), level) + F.col("_n.dx")).alias("_lx"),
                       (_cell(F.col("_clon"), level) + F.col("_n.dy")).alias("_ly"))
        sl = segs.select(_cell(F.col("_slat"), level).alias("_lx"), _cell(F.col("_slon"), level).alias("_ly"),
                         "_sid", "_slat", "_slon")
        dlat, dlon = F.col("_clat") - F.col("_slat"), F.col("_clon") - F.col("_slon")
        # Left join: a cell with no start in its 3x3 block keeps one row and stays pending.
        pairs = nb.join(sl, ["_lx", "_ly"], "left").withColumn("_d2", dlat * dlat + dlon * dlon)
        w = Window.partitionBy("_qx", "_qy")
        pairs = pairs.withColumn("_n", F.min(F.when(F.col("_d2").isNotNull(), F.struct(F.col("_d2").alias("d2"), "_slat", "_slon"))).over(w))
        pairs = pairs.withColumn("_r", F.sqrt("_n.d2") + F.lit(half_diag))
        ok = F.col("_r") < F.lit(level * (1.0 - 1e-9))
        near = _can_win(F.col("_d2"), F.col("_slat"), F.col("_slon"), F.col("_n"), cell)
        keep = ok & near
        # The nearest start of a cell, or its row without a start, always stays, so no cell is lost here.
        res = (pairs.where(F.coalesce(near, F.lit(True))).groupBy("_qx", "_qy", "_clat", "_clon")
               .agg(F.max(ok).alias("_ok"),
                    F.collect_list(F.when(keep, F.struct("_slat", "_slon", "_sid"))).alias("_cands"))
               .withColumn("_cands", _by_square(F.col("_cands"), F.col("_clat"), F.col("_clon"), cell))
               .persist())
        held.append(res)
        found.append(res.where(F.col("_ok")).select("_qx", "_qy", "_cands"))
        pending = res.where(F.col("_ok").isNull() | ~F.col("_ok")).select("_qx", "_qy", "_clat", "_clon")
        level *= LEVEL_GROWTH
        if level > 4096.0:
            break
    segs.unpersist()
    if not found:
        schema = "_qx long, _qy long, _cands array<array<struct<_slat:double,_slon:double,_sid:bigint>>>"
        return spark.createDataFrame([], schema)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def snap_to_segments(
    events: DataFrame,
    segments: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    cell: float = DEFAULT_CELL_DEG,
    cell_source: DataFrame | None = None,
) -> DataFrame:
    """Add `segment_id` and `d2` (squared degrees) of each event's nearest segment start.

    Events must have non-null coordinates.  `cell_source` may give a cheaper
    frame with the same coordinate columns (for example before deduplication)
    from which the occupied cells are taken.
    """
    src = cell_source if cell_source is not None else events
    cells = src.select(_cell(F.col(lat), cell).alias("_qx"), _cell(F.col(lon), cell).alias("_qy"))
    cands = candidate_cells(cells, segments, cell)
    ev = events.withColumn("_qx", _cell(F.col(lat), cell)).withColumn("_qy", _cell(F.col(lon), cell))
    la, lo = F.col(lat), F.col(lon)

    def square(c: Column, q: str) -> Column:
        within = F.floor((c - F.col(q) * F.lit(cell)) / F.lit(cell / SQUARES))
        return F.least(F.greatest(within, F.lit(0)), F.lit(SQUARES - 1))

    # One row per square, so that an event meets its own square's starts only.
    squares = cands.select("_qx", "_qy", F.posexplode("_cands").alias("_square", "_starts"))
    own = (square(la, "_qx") * SQUARES + square(lo, "_qy")).cast("int")
    nearest = F.arrow_udf(_nearest_start, "d2 double, sid long")
    return (ev.withColumn("_square", own).join(squares, ["_qx", "_qy", "_square"], "left")
            .withColumn("_best", nearest(la, lo, "_starts"))
            .withColumn("segment_id", F.col("_best.sid"))
            .withColumn("d2", F.col("_best.d2"))
            .drop("_best", "_starts", "_square", "_qx", "_qy"))
