"""Segment geometry, nearest-segment snapping and the feature table."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.features import segment_features, snap_pings
from cairn.operators.segments import build_segments, cumulative_distance, trail_summary
from cairn.operators.snap import snap_to_segments
from cairn.sources.tables import SCHEMAS

# One track whose turns, repeats and elevation gaps exercise every rule.
TRACK = [(0, 0.0, 0.0, 100.0), (1, 0.001, 0.0, 110.0), (2, 0.001, 0.001, 110.0),
         (3, 0.001, 0.001, 115.0), (4, 0.0, 0.0011, 105.0), (5, -0.001, 0.001, 105.0)]


def _points(spark, rows=TRACK, track_id=1):
    data = [(i, track_id, "t", i, la, lo, el) for i, la, lo, el in rows]
    return spark.createDataFrame(data, SCHEMAS["track_points"])


def test_worked_segments(spark):
    got = {r.segment_id: r for r in build_segments(_points(spark)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    exp = {0: (111.194927, 0.089932, 1.570796), 1: (111.194927, 0.0, 1.570796),
           2: (0.0, 0.0, 3.041924), 3: (111.749518, -0.089486, 6.083848), 4: (111.749518, 0.0, 0.0)}
    for k, (ln, sl, cu) in exp.items():
        assert got[k].length_m == pytest.approx(ln, abs=1e-6)
        assert got[k].slope == pytest.approx(sl, abs=1e-6)
        assert got[k].curvature == pytest.approx(cu, abs=1e-6)


def test_slope_null_elevation_and_zero_length(spark):
    rows = [(0, 0.0, 0.0, None), (1, 0.0, 0.0, None), (2, 0.001, 0.0, float("nan")), (3, 0.002, 0.0, 5.0)]
    got = {r.segment_id: r.slope for r in build_segments(_points(spark, rows)).collect()}
    assert got[0] == 0.0          # zero length wins over missing elevation
    assert got[1] is None         # missing elevation
    assert got[2] is None         # NaN elevation


def test_bridged_joins_tracks_and_small_buckets_agree(spark):
    a = _points(spark, TRACK, 1)
    b = spark.createDataFrame([(10 + i, 2, "u", i, la + 1, lo, el) for i, la, lo, el in TRACK],
                              SCHEMAS["track_points"])
    pts = a.unionByName(b)
    plain = build_segments(pts, bridged=True).orderBy("segment_id").collect()
    tiny = build_segments(pts, bridged=True, bucket=2).orderBy("segment_id").collect()
    assert [r.segment_id for r in plain] == [0, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14]
    assert plain == tiny
    per_track = build_segments(pts, bucket=2).orderBy("segment_id").collect()
    assert per_track == build_segments(pts).orderBy("segment_id").collect()
    assert len(per_track) == 10


def test_cumulative_distance_and_summary(spark):
    pts = _points(spark)
    cum = {r.point_id: r.cum_m for r in cumulative_distance(pts, bucket=2).collect()}
    assert cum[0] == 0.0
    assert cum[3] == pytest.approx(2 * 111.194927, abs=1e-5)
    s = trail_summary(pts).collect()[0]
    assert s.n_points == 6
    assert s.length_m == pytest.approx(cum[5], abs=1e-6)


def _ping(spark, rows):
    t0 = dt.datetime(2025, 11, 11, 8, 0)
    data = [("trail", dev, t0 + dt.timedelta(minutes=i), lo, la, 50.0, False, "clear", off,
             t0 + dt.timedelta(minutes=i)) for i, (dev, la, lo, off) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["pings"])


def test_snap_ties_and_last_point(spark):
    segs = build_segments(_points(spark))
    pings = _ping(spark, [("d", 0.001, 0.001, False), ("d", -0.001, 0.001, True), ("d", None, None, True)])
    got = [(r.segment_id) for r in snap_pings(segs, pings).orderBy("timestamp").collect()]
    assert got == [2, 4]


def test_worked_rates(spark):
    pts = _points(spark)
    pings = _ping(spark, [("d", 0.0, 0.0, False), ("d", 0.0, 0.0, True), ("d", 0.0, 0.0, False),
                          ("d", 0.0, 0.0, False), ("d", 0.0, 0.0, False)])
    pings = pings.unionByName(pings)  # resent copies count once
    t = dt.datetime(2025, 11, 11, 9, 0)
    em = spark.createDataFrame(
        [("e1", "d", t, 0.0, 0.0, "Stuck", False), ("e1", "d", t, 0.0, 0.0, "Stuck", False),
         ("e2", "d", t, 0.0011, 0.0, "SOS", False), ("e3", "d", t, 0.0, 0.0, "stuck", None)],
        SCHEMAS["emergencies"])
    f = {r.segment_id: r for r in segment_features(pts, pings, em).collect()}
    assert f[0].density == 5 and f[0].offtrack_rate == pytest.approx(0.2)
    assert f[0].stuck_rate == pytest.approx(0.2)
    assert f[1].density == 0 and f[1].sos_rate == 0.0   # an emergency on an unvisited segment
    assert len(f) == 5


def test_grid_snap_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for t in range(3):
        la, lo = rnd.uniform(-7, -6), rnd.uniform(105, 106)
        for i in range(60):
            la += rnd.uniform(-2e-4, 2e-4)
            lo += rnd.uniform(-2e-4, 2e-4)
            rows.append((t * 100 + i, t, "x", i, la, lo, 1.0))
            if i % 17 == 0:
                rows.append((t * 100 + i + 50, t, "x", i + 50, la, lo, 1.0))  # repeated vertex -> tie
    pts = spark.createDataFrame(rows, SCHEMAS["track_points"])
    segs = build_segments(pts)
    ev = [(k, r[4] + rnd.uniform(-1e-3, 1e-3), r[5] + rnd.uniform(-1e-3, 1e-3)) for k, r in enumerate(rows)]
    ev += [(1000, -6.5, 106.9), (1001, 40.0, -70.0), (1002, rows[5][4], rows[5][5])]  # far away and exact
    events = spark.createDataFrame(ev, "k long, latitude double, longitude double")
    got = {r.k: (r.segment_id, r.d2) for r in snap_to_segments(events, segs, cell=0.0003).collect()}
    s = [(r.segment_id, r.lat, r.lon) for r in segs.collect()]
    for k, la, lo in ev:
        best = min((((la - a) * (la - a) + (lo - b) * (lo - b)), sid) for sid, a, b in s)
        assert got[k] == (best[1], best[0])


def test_feature_table_matches_oracle_sql(spark, small_dir):
    duckdb = pytest.importorskip("duckdb")
    from cairn.plans import segment_jobs, segment_oracles

    got = segment_jobs.segment_features_frame(spark, small_dir).toPandas()
    con = duckdb.connect()
    for t in ["track_points", "pings", "emergencies"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    exp = con.execute(segment_oracles.SEGMENT_FEATURES_SQL).df()
    got = got.sort_values("segment_id").reset_index(drop=True)
    exp = exp.sort_values("segment_id").reset_index(drop=True)[list(got.columns)]
    assert len(got) == len(exp)
    for c in got.columns:
        if got[c].dtype.kind == "f":
            assert ((got[c] - exp[c]).abs().fillna(0) < 1e-9).all(), c
        else:
            assert (got[c] == exp[c]).all(), c


def test_events_meet_few_candidates_in_a_dense_cell(spark):
    from cairn.operators.snap import candidate_cells

    rng = np.random.default_rng(6)
    at = rng.uniform(0, 0.002, (1600, 2))
    segs = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(at)], "segment_id long, lat double, lon double")
    cells = spark.createDataFrame([(1, 1), (2, 1), (900, 1)], "_qx long, _qy long")
    lists = [c for r in candidate_cells(cells, segs).collect() for c in r["_cands"]]
    # The third cell is far from all starts. About 100 lie in each of the others, and 600 within a cell's diagonal of its centre.
    assert len(lists) == 48 and all(lists)
    assert max(map(len, lists)) < 100


def test_nearest_start_of_lists():
    import pyarrow as pa

    from cairn.operators.snap import _nearest_start

    start = lambda lat, lon, sid: {"_slat": lat, "_slon": lon, "_sid": sid}
    lists = pa.array([[start(9.0, 9.0, 1)], None, [start(0.0, 3.0, 7), start(4.0, 0.0, 5), start(0.0, -3.0, 6)], [], [start(1.0, 1.0, 2)]],
                     pa.list_(pa.struct({"_slat": pa.float64(), "_slon": pa.float64(), "_sid": pa.int64()})))
    zeros = pa.array([0.0] * 5)
    # Lowest id on ties; also for a part of a longer array.
    expected = [{"d2": 162.0, "sid": 1}, None, {"d2": 9.0, "sid": 6}, None, {"d2": 2.0, "sid": 2}]
    assert _nearest_start(zeros, zeros, lists).to_pylist() == expected
    assert _nearest_start(zeros[1:], zeros[1:], lists[1:]).to_pylist() == expected[1:]
    assert _nearest_start(zeros[1:2], zeros[1:2], lists[1:2]).to_pylist() == [None]
