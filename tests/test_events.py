"""Per-device rules: alerts, stuck runs, SOS rows, weather windows and progress."""

from __future__ import annotations

import datetime as dt

import pytest
from cairn.operators.weather import attach_weather, expected_progress
from cairn.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 11, 11, 8, 0)


def _pings(spark, flags, dev="d1", lat=-6.2, lon=105.1, step_min=1, start=T0, same_pos=False):
    rows = []
    for i, f in enumerate(flags):
        la = lat if same_pos else lat + i * 1e-4
        rows.append(("trail", dev, start + dt.timedelta(minutes=i * step_min), lon, la, 80.0, False,
                     " Clear ", f, start + dt.timedelta(minutes=i * step_min, seconds=5)))
    return spark.createDataFrame(rows, SCHEMAS["pings"])


def _waypoints(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["waypoints"])


def _weather(spark, rows):
    return spark.createDataFrame([(dt.date(2025, 11, 11), s, e, c) for s, e, c in rows], SCHEMAS["weather"])


def test_weather_windows(spark):
    w = _weather(spark, [("01:00", "07:00", "Cloudy"), ("07:00", "15:00", " clear "), ("21:00", "24:00", "gerimis"),
                         ("22:30", "02:00", "badai petir")])
    times = {"a": "06:59:59", "b": "07:00:00", "c": "23:59:59", "d": "16:00:00", "e": "00:30:00"}
    rows = [(k, dt.datetime.fromisoformat(f"2025-11-11T{v}")) for k, v in times.items()]
    r = spark.createDataFrame(rows, "k string, timestamp timestamp_ntz")
    got = {x.k: x.weather for x in attach_weather(r, w).collect()}
    assert got == {"a": "cloudy", "b": "clear", "c": "gerimis", "d": "unknown", "e": "badai petir"}


def test_expected_progress(spark):
    dev = spark.createDataFrame([("d1", "t", "solo", T0, 1.0, 90, 100.0), ("beacon", "relay", None, T0, 0.0, 100, 0.0)],
                                SCHEMAS["devices"])
    w = _weather(spark, [("00:00", "09:00", "thunderstorm")])
    p = _pings(spark, [False] * 3).unionByName(_pings(spark, [False] * 2, dev="beacon"))
    got = sorted((r.timestamp, r.expected_m) for r in expected_progress(p, dev, w).collect())
    assert [round(e, 6) for _, e in got] == [136.0, 172.0, 208.0]
