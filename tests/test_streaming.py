"""Stream jobs equal their batch twins, across batch splits and a restart."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
from cairn.plans.event_jobs import clean_pings
from cairn.sources.tables import SCHEMAS
from cairn.streaming import ingest


def _drops(spark, tmp_path):
    t0 = dt.datetime(2025, 11, 11, 6, 0)
    flags = [True, True, True, False, True, True, True, True, False, None, True]
    rows = []
    for i, f in enumerate(flags):
        ts = t0 + dt.timedelta(minutes=i)
        la = None if i == 5 else -6.2
        rows.append(("t", "d1", ts, 105.1, la, 50.0, False, " Cerah", f, ts + dt.timedelta(seconds=2)))
    # Arrival order is not event order: the third report comes last, and one report is resent.
    order = [0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 2, 7]
    src = tmp_path / "drops"
    for n, chunk in enumerate([order[:4], order[4:8], order[8:]]):
        spark.createDataFrame([rows[i] for i in chunk], SCHEMAS["pings"]).coalesce(1).write.parquet(
            str(src / f"drop{n}"), mode="overwrite")
    return spark.createDataFrame(rows, SCHEMAS["pings"]), str(src / "drop*")


def _long_hike(spark, tmp_path, seed):
    """Made-up reports of three days: late, resent, without a flag or a position, with long stays at one spot."""
    draw = random.Random(seed)
    t0, rows = dt.datetime(2025, 11, 11), []
    for device in ("d1", "d2", "d3"):
        minute, off, spot = 0, False, 0
        while minute < 3 * 24 * 60:
            spot += 1
            off = not off if draw.random() < 0.7 else None
            for _ in range(draw.choice([1, 2, 3, 19, 20, 30])):
                minute += draw.randrange(1, 60)
                ts = t0 + dt.timedelta(minutes=minute, microseconds=draw.randrange(3))
                lat = None if draw.random() < 0.03 else -6.0 - spot / 100
                late = dt.timedelta(minutes=draw.choice([0, 0, 0, 5, 300, 719]))
                rows += [("t", device, ts, 105.0, lat, 50.0, False, "cerah", off, ts + late)] * draw.choice([1, 1, 1, 2])
    rows.sort(key=lambda r: r[-1])
    step = len(rows) // 5 + 1
    for n in range(5):
        spark.createDataFrame(rows[n * step:(n + 1) * step], SCHEMAS["pings"]).coalesce(1).write.parquet(str(tmp_path / "in" / f"drop{n}"))
    return spark.createDataFrame(rows, SCHEMAS["pings"]), str(tmp_path / "in" / "drop*")


def test_ingest_stream_equals_batch(spark, tmp_path):
    batch, src = _drops(spark, tmp_path)
    w = tmp_path / "i"
    for _ in range(2):
        ingest.ingest_pings_stream(spark, src, str(w / "t"), str(w / "q"), str(w / "chk"), max_files=1)
    got = spark.read.parquet(str(w / "t")).select(*clean_pings(batch)[0].columns).collect()
    exp = clean_pings(batch)[0].collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, exp))
    assert spark.read.parquet(str(w / "q")).count() == 1
