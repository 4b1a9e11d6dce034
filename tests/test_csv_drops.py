"""CSV drops with drifting headers, typed and stacked by column name."""

from __future__ import annotations

import datetime as dt

from cairn.operators.segments import build_segments
from cairn.sources.csv_drops import read_csv_drops, read_trail_points_csv


def test_ping_drops_with_drifted_headers(spark, tmp_path):
    d = tmp_path / "tracks"
    d.mkdir()
    # Made-up device tracks: one file with the usual header, one with a misspelt column,
    # integer device ids and other boolean spellings, one file that is empty.
    (d / "device_track_1.csv").write_text(
        "track_id,device_id,timestamp,longitude,latitude,battery_level,emergency_status,condition,off_track\n"
        "via a,dv-1,2025-11-11T03:17:45,105.1,-6.2,80.5,FALSE,clear,TRUE\n"
        "via a,dv-1,2025-11-11T03:18:45,,,,FALSE,,\n")
    (d / "device_track_2.csv").write_text(
        "track_id,device_id,timestamp,longitude,latitude,batery_level,emergency_status,condition,off_track\n"
        "7,42,2025-11-12T00:00:00,105.2,-6.3,55,True,cerah,False\n")
    (d / "device_track_3.csv").write_text("")
    pings, skipped = read_csv_drops(spark, str(d / "device_track_*.csv"), "pings")
    assert [f.rsplit("/", 1)[1] for f in skipped] == ["device_track_3.csv"]
    got = pings.orderBy("timestamp").collect()
    assert [(r.device_id, r.battery_level, r.emergency_status, r.off_track) for r in got] == [
        ("dv-1", 80.5, False, True), ("dv-1", None, False, None), ("42", 55.0, True, False)]
    assert got[0].timestamp == dt.datetime(2025, 11, 11, 3, 17, 45) and got[1].latitude is None
    assert read_csv_drops(spark, str(tmp_path / "none_*.csv"), "emergencies")[0].count() == 0


def test_trail_points_keep_file_order(spark, tmp_path):
    d = tmp_path / "pts"
    d.mkdir()
    rows = ["track,lat,lon,elevation"] + [f"Via A,{-6.2 - i * 1e-4},{105.1 + (i % 3) * 1e-4},{1000 + i}" for i in range(30)]
    rows += [f"Via B,{-6.3 - i * 1e-4},105.2," for i in range(5)]
    (d / "track_with_elevation.csv").write_text("\n".join(rows) + "\n")
    pts = read_trail_points_csv(spark, str(d / "*.csv"))
    got = pts.orderBy("point_id").collect()
    assert [r.seq for r in got[:3]] == [0, 1, 2] and got[30].seq == 0 and got[30].track_id == 30
    assert [round(r.lat, 6) for r in got[:30]] == [round(-6.2 - i * 1e-4, 6) for i in range(30)]
    assert got[31].elevation is None
    assert build_segments(pts).count() == 29 + 4


def test_names_with_line_breaks_and_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('lat,track,lon\n-6.2,"Via\nA, ""old""",105.1\n-6.3,"Via\nA, ""old""",105.2\n')
    (tmp_path / "b.csv").write_text("track,lat,lon,elevation\n B ,-6.4,105.3,12\n")
    got = [tuple(r) for r in read_trail_points_csv(spark, str(tmp_path / "*.csv")).orderBy("point_id").collect()]
    assert got == [(0, 0, 'Via\nA, "old"', 0, -6.2, 105.1, None), (1, 0, 'Via\nA, "old"', 1, -6.3, 105.2, None),
                   (2, 2, " B ", 0, -6.4, 105.3, 12.0)]
