"""Tracks for registered trail names against a plain loop over the names."""

from __future__ import annotations

import random

import pytest

from cairn.operators import assignment
from cairn.operators.assignment import assign_tracks


def expected(trails: list[str], tracks: dict[int, str | None]) -> dict[str, tuple[int | None, int | None]]:
    called = {i: (name or "unnamed").strip().lower() for i, name in tracks.items()}
    free, out = sorted(called), {}
    for trail in sorted(set(trails), key=lambda t: t.encode()):
        wanted = trail.replace("_", " ")
        tiers = [[i for i in free if wanted in called[i]], [i for i in free if called[i].startswith(wanted[:4])], free]
        found = next(((own[0], tier) for tier, own in enumerate(tiers, 1) if own), (None, None))
        out[trail] = found
        if found[0] is not None:
            free.remove(found[0])
    return out


def tables(spark, trails: list[str], tracks: dict[int, str | None]):
    devices = spark.createDataFrame([(t, 1.0) for t in trails] + [("relay_beacon", 0.0)], "trail string, speed_m_s double")
    return devices, spark.createDataFrame([(i, name) for i, name in tracks.items()] * 2, "track_id long, track string")


def result(devices, points) -> dict[str, tuple[int | None, int | None]]:
    rows = assign_tracks(devices, points).collect()
    assert len({r.trail for r in rows}) == len(rows)
    return {r.trail: (r.track_id, r.tier) for r in rows}


@pytest.mark.parametrize("seed, n_trails, n_tracks", [(1, 30, 30), (2, 40, 15), (3, 15, 60)])
def test_equals_choosing_in_turn(spark, monkeypatch, seed, n_trails, n_tracks):
    monkeypatch.setattr(assignment, "STRETCH", 4)
    draw = random.Random(seed)
    words = ["gunung", "gun", "east", "ridge", "a", "pos", "lake"]
    name = lambda sep: sep.join(draw.choice(words) for _ in range(draw.randrange(1, 4)))
    trails = [name("_") for _ in range(n_trails)]
    tracks = {draw.randrange(10_000): draw.choice([None, name(" ").title() + "\n", name(" ")]) for _ in range(n_tracks)}
    assert result(*tables(spark, trails, tracks)) == expected(trails, tracks)


def test_small_cases(spark):
    assert result(*tables(spark, ["b_x", "ay", "zzzz"], {5: "B x", 3: None, 9: "b X y"})) == {"ay": (3, 3), "b_x": (5, 1), "zzzz": (9, 3)}
    assert result(*tables(spark, ["unna"], {4: "x", 7: None})) == {"unna": (7, 1)}
    assert result(*tables(spark, [], {4: "x"})) == {}
