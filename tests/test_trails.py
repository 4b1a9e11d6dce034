"""Trail tools, names, routes, GPX and geometry files."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from cairn.operators import routes as rt
from cairn.operators import trails as tr
from cairn.sources import geoms
from cairn.sources.tables import SCHEMAS


def _pts(spark, tracks):
    rows, pid = [], 0
    for tid, name, verts in tracks:
        for i, (la, lo) in enumerate(verts):
            rows.append((pid, tid, name, i, float(la), float(lo), 1000.0 + i))
            pid += 1
    return spark.createDataFrame(rows, SCHEMAS["track_points"])


def test_cut_at_summit_appends_missed_target(spark):
    verts = [(0.0, 0.0), (0.001, 0.0), (0.002, 0.0), (0.0015, 0.0)]
    got = tr.cut_at_summit(_pts(spark, [(1, "a", verts)])).orderBy("new_seq").collect()
    assert [(r.new_seq, r.point_id, r.appended) for r in got] == [(0, 0, False), (1, 1, False), (2, 2, False)]
    # The first vertex within 8 m of the summit ends the cut; the summit is appended after it.
    verts = [(0.0, 0.0), (0.00195, 0.0), (0.002, 0.0)]
    got = tr.cut_at_summit(_pts(spark, [(1, "a", verts)])).orderBy("new_seq").collect()
    assert [(r.point_id, r.appended) for r in got] == [(0, False), (1, False), (2, True)]


def test_reverse_route_round_trip(spark):
    got = tr.reverse_route(_pts(spark, [(1, "a", [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)])])).collect()
    desc = [r.point_id for r in sorted((r for r in got if r.mode == "descent"), key=lambda r: r.step)]
    rt_ = [r.point_id for r in sorted((r for r in got if r.mode == "round_trip"), key=lambda r: r.step)]
    assert desc == [2, 1, 0] and rt_ == [0, 1, 2, 1, 0]


def _unique_names_brute(names):
    bases = [n.strip() if n and n.strip() else f"track_no_name_{i + 1}" for i, n in enumerate(names)]
    used, out = set(), []
    allb = set(bases)
    for b in bases:
        if b not in used:
            out.append(b)
        else:
            n = 1
            while f"{b}_{n}" in allb or f"{b}_{n}" in used:
                n += 1
            out.append(f"{b}_{n}")
        used.add(out[-1])
    return out


def test_unique_track_names_match_brute_force(spark):
    names = ["A", "A", None, "A_1", "  ", "A", "track_no_name_3", "B\n", "B", "a", "A_1", "East\nridge", "East\nridge", "East\nridge_1"]
    pts = _pts(spark, [(10 + i, n, [(0.0, 0.0)]) for i, n in enumerate(names)])
    got = {r.track_id: r.unique_name for r in tr.unique_track_names(pts).collect()}
    assert [got[10 + i] for i in range(len(names))] == _unique_names_brute(names)


def _match_brute(words, names):
    best = None
    for tid, name in sorted(names.items()):
        if name is None:
            continue
        key = "".join(name.lower().split())
        pos, ok = 0, True
        for w in words:
            j = key.find(w, pos)
            if j < 0:
                ok = False
                break
            pos = j + len(w)
        tier = 1 if ok else (2 if all(w in key for w in words) else None)
        if tier and (best is None or (tier, tid) < best):
            best = (tier, tid)
    return best


def test_match_tracks_and_build_routes(spark):
    names = {1: "Via Dieng 001", 2: "Dieng Via Wates", 3: None, 4: "Track 373", 5: "via dieng"}
    pts = _pts(spark, [(t, n, [(0.0, float(t)), (1.0, float(t))]) for t, n in names.items()])
    plans = spark.createDataFrame(
        [(100, "r1", 0, "via dieng", False), (101, "r1", 1, "373", True), (102, "r2", 0, "wates via", False),
         (103, "r3", 0, "nothing here", False)], SCHEMAS["route_plans"])
    got = {r.plan_id: (r.tier, r.track_id) for r in rt.match_tracks(plans, pts).collect()}
    for pid, kw in [(100, ["via", "dieng"]), (101, ["373"]), (102, ["wates", "via"]), (103, ["nothing", "here"])]:
        exp = _match_brute(kw, names)
        assert got[pid] == (exp if exp else (None, None))
    routes, missing = rt.build_routes(plans, pts)
    r1 = [r.point_id for r in routes.where("route = 'r1'").orderBy("route_seq").collect()]
    ids = {(r.track_id, r.seq): r.point_id for r in pts.collect()}
    assert r1 == [ids[(1, 0)], ids[(1, 1)], ids[(4, 1)], ids[(4, 0)]]
    assert [r.route for r in missing.collect()] == ["r3"]


def test_common_and_repeated_keywords(spark):
    names = {i: f"Gunung Trail {i:02d}" for i in range(1, 30)} | {40: "Trail of Gunung 07", 41: "lake", 42: None}
    pts = _pts(spark, [(t, n, [(0.0, 0.0)]) for t, n in names.items()])
    keywords = ["gunung trail 07", "trail gunung", "07 gunung", "Gunung  gunung", "gunung lake", " ", None, "trail gunung", "gunung 3"]
    plans = spark.createDataFrame([(i, "r", i, k, False) for i, k in enumerate(keywords)], SCHEMAS["route_plans"])
    got = {r.plan_id: (r.tier, r.track_id) for r in rt.match_tracks(plans, pts).collect()}
    for i, k in enumerate(keywords):
        assert got[i] == ((k is not None and _match_brute(k.lower().split(), names)) or (None, None)), k


# A made-up GPX upload with two segments in one track, an unnamed track and a waypoint.
GPX_DOC = """<?xml version="1.0"?>
<gpx xmlns="http://www.topografix.com/GPX/1/1" version="1.1">
<wpt lat="1.5" lon="2.5"><name> Pos 1\n</name></wpt>
<trk><name>Trail A\n</name><trkseg><trkpt lat="1" lon="2"><ele>10</ele></trkpt></trkseg>
<trkseg><trkpt lat="1.1" lon="2.1"/><trkpt lat="1.1" lon="2.1"><ele>11</ele></trkpt></trkseg></trk>
<trk><trkseg><trkpt lat="3" lon="4"/></trkseg></trk>
</gpx>"""


def _gpx_brute(doc):
    root = ET.fromstring(doc)
    out = []
    for ti, trk in enumerate([e for e in root.iter() if e.tag.endswith("trk")], 1):
        name = next((c.text for c in trk if c.tag.endswith("name")), None)
        name = name.strip() if name and name.strip() else None
        pts = [p for s in trk if s.tag.endswith("trkseg") for p in s if p.tag.endswith("trkpt")]
        for i, p in enumerate(pts):
            ele = next((float(c.text) for c in p if c.tag.endswith("ele")), None)
            out.append((ti, name, i, float(p.get("lat")), float(p.get("lon")), ele))
    return out


def test_geometry_round_trip_and_geojson(spark):
    pts = _pts(spark, [(7, " Trail ", [(-6.123456789, 105.987654321), (-6.2, 105.9), (-6.2, 105.9)])])
    enc = geoms.encode_trails(pts).collect()[0]
    assert enc.name == "Trail" and enc.n_points == 3
    trails = spark.createDataFrame([(7, "Trail", enc.geom), (8, None, '[{"lat": 1, "lon": "x"}]'),
                                    (9, "n", None), (10, "e", "[]"), (11, "t", '[{"lat": 1, "lon": 2}')],
                                   SCHEMAS["trail_geoms"])
    good, bad = geoms.decode_geoms(trails)
    back = [(r.lat, r.lon) for r in good.orderBy("seq").collect()]
    assert back == [(r.lat, r.lon) for r in pts.orderBy("seq").collect()]
    assert sorted(r.trail_id for r in bad.collect()) == [8, 9, 11]
    feats = {r.trail_id: json.loads(r.feature) for r in geoms.geojson_features(trails).collect()}
    assert list(feats) == [7]
    assert feats[7]["geometry"]["coordinates"][0] == [105.987654321, -6.123456789]
    assert feats[7]["properties"] == {"trail_id": 7, "name": "Trail"}


def test_geojson_collection_reads_as_one_document(spark, tmp_path):
    line = '[{"lat": 1, "lon": 2}, {"lat": 3, "lon": 4}]'
    rows = [(i, f"trail {i}", line) for i in range(40)] + [(0, "trail 0", line), (None, None, line)]
    for name, part in (("some", rows), ("none", [])):
        trails = spark.createDataFrame(part, SCHEMAS["trail_geoms"])
        geoms.write_geojson(geoms.geojson_features(trails), str(tmp_path / name))
        text = "".join(f.read_text() for f in sorted((tmp_path / name / "collection").glob("part-*")))
        found = [f["properties"]["trail_id"] for f in json.loads(text)["features"]]
        assert found == sorted((r[0] for r in part), key=lambda i: -1 if i is None else i)


def test_posts_near_trail_fallback(spark):
    pts = _pts(spark, [(1, "a", [(0.0, 0.0)]), (2, "b", [(5.0, 5.0)])])
    wp = spark.createDataFrame([(1, 0, "Pos 1", 0.001, 0.0), (2, 1, "pos2", 9.0, 9.0), (3, 2, "Camp", 0.0, 0.0)],
                               SCHEMAS["waypoints"])
    got = sorted((r.track_id, r.wpt_id, r.fallback) for r in tr.posts_near_trail(pts, wp).collect())
    assert got == [(1, 1, False), (2, 1, True), (2, 2, True)]


def test_locate_along_interpolates(spark):
    pts = _pts(spark, [(1, "Jalur  A", [(0.0, 0.0), (0.001, 0.0), (0.001, 0.0), (0.002, 0.0)])])
    dev = spark.createDataFrame(
        [("a", "jalur__a", None, None, 1.0, 50, 0.0), ("b", "jalur__a", None, None, 1.0, 50, 55.597463),
         ("c", "jalur__a", None, None, 1.0, 50, 1e6), ("d", "none", None, None, 1.0, 50, 10.0)],
        SCHEMAS["devices"])
    got = {r.device_id: (r.track_id, r.lat, r.lon) for r in tr.locate_along(dev, pts).collect()}
    assert got["a"] == (1, 0.0, 0.0)
    assert abs(got["b"][1] - 0.0005) < 1e-9
    assert got["c"] == (1, 0.002, 0.0)
    assert got["d"] == (None, None, None)


def test_elevation_enrichment_rounding(spark):
    pts = spark.createDataFrame([(0, 1, "a", 0, 0.00005, 0.00016, None), (1, 1, "a", 1, 0.0, 0.0, 5.0),
                                 (2, 1, "a", 2, 0.00024, 0.0, float("nan"))], SCHEMAS["track_points"])
    cells = spark.createDataFrame([(1, 1, 2, 100.0), (2, 2, 0, None)], SCHEMAS["elevation_cells"])
    got = {r.point_id: (r.elevation, r.source) for r in tr.elevation_enrichment(pts, cells).collect()}
    assert got == {0: (100.0, "grid"), 1: (5.0, "survey"), 2: (None, None)}
    assert F is not None
