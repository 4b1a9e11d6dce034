"""Trail reports, arrivals, route profiles and stored-table features against brute-force SQL and worked cases."""

from __future__ import annotations

import math

import duckdb
import pytest

from cairn.operators.reports import climbs
from cairn.plans import event_jobs, segment_jobs, segment_oracles, trail_jobs, trail_oracles
from cairn.sources.tables import SCHEMAS


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("job, sql, keys", [
    (trail_jobs.trail_safety_report_job, segment_oracles.TRAIL_SAFETY_REPORT_SQL, 1),
    (event_jobs.expected_arrivals_job, trail_oracles.EXPECTED_ARRIVALS_SQL, 1),
    (trail_jobs.route_profiles_job, trail_oracles.ROUTE_PROFILES_SQL, 2),
    (segment_jobs.segment_features_from_table, segment_oracles.SEGMENT_FEATURES_FROM_TABLE_SQL, 1),
], ids=["trail_safety_report", "expected_arrivals", "route_profiles", "features_from_table"])
def test_job_equals_sql(spark, small_dir, job, sql, keys):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [c[0] for c in result.description]
    expected = sorted(result.fetchall(), key=lambda r: r[:keys])
    got = job(spark, small_dir)
    assert got.columns == names
    rows = sorted(map(tuple, got.collect()), key=lambda r: r[:keys])
    assert len(rows) == len(expected) > 0
    for a, b in zip(rows, expected):
        assert all(map(_same, a, b)), (a, b)


def test_climbs_skip_unknown_elevations(spark):
    heights = {1: [100.0, None, 130.0, float("nan"), 120.0], 2: [5.0, None], 3: [7.0, 7.0]}
    rows = [(t * 10 + i, t, "x", i, -6.2, 105.1, e) for t, hs in heights.items() for i, e in enumerate(hs)]
    got = {r.track_id: (r.ascent_m, r.descent_m) for r in climbs(spark.createDataFrame(rows, SCHEMAS["track_points"])).collect()}
    assert got == {1: (30.0, 10.0), 2: (None, None), 3: (0.0, 0.0)}
