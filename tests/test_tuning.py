"""Grid search and elbow on a dozen rows, worked out again in numpy; reports on a small trained model."""

from __future__ import annotations

import itertools
import time
import types

import numpy as np
import pytest

from cairn.operators.scaling import ALL_FEATURES, FEATURE_SETS
from cairn.operators.tuning import Grid, elbow, run_grid
from cairn.plans import model_jobs

CENTRES = [(0, 0, 0, 0, 0, 0), (9, 1, 8, 0, 9, 1), (1, 9, 2, 9, 0, 8)]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    noise = np.random.default_rng(3).normal(0, 0.4, (12, len(ALL_FEATURES)))
    return np.repeat(np.array(CENTRES, float), 4, axis=0) + noise


@pytest.fixture(scope="module")
def rows(spark, points):
    schema = "segment_id long, " + ", ".join(f"{f} double" for f in ALL_FEATURES)
    return spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(points)], schema).persist()


def _inertia(x: np.ndarray, label: np.ndarray) -> float:
    return sum(((x[label == c] - x[label == c].mean(axis=0)) ** 2).sum() for c in set(label.tolist()))


def _best_labels(x: np.ndarray, k: int) -> np.ndarray:
    """Labels of least inertia: of all ways to split in two, or the three groups the rows were drawn from."""
    if k == 3:
        return np.repeat([0, 1, 2], 4)
    return min((np.array((0, *rest)) for rest in itertools.product((0, 1), repeat=len(x) - 1) if any(rest)), key=lambda c: _inertia(x, c))


def _metrics(x: np.ndarray, label: np.ndarray) -> dict[str, float]:
    groups = sorted(set(label.tolist()))
    away = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=-1))
    widths = []
    for i, own in enumerate(label):
        inner = away[i, label == own].sum() / ((label == own).sum() - 1)
        outer = min(away[i, label == c].mean() for c in groups if c != own)
        widths.append((outer - inner) / max(inner, outer))
    middle = np.array([x[label == c].mean(axis=0) for c in groups])
    spread = [np.sqrt(((x[label == c] - m) ** 2).sum(axis=1)).mean() for c, m in zip(groups, middle)]
    between = sum((label == c).sum() * ((m - x.mean(axis=0)) ** 2).sum() for c, m in zip(groups, middle))
    worst = [max((spread[a] + spread[b]) / np.linalg.norm(middle[a] - middle[b]) for b in range(len(groups)) if b != a)
             for a in range(len(groups))]
    k, n = len(groups), len(x)
    return {"silhouette": np.mean(widths), "inertia": _inertia(x, label), "davies_bouldin": np.mean(worst),
            "calinski_harabasz": between / (k - 1) / (_inertia(x, label) / (n - k))}


def test_every_trial_of_a_small_grid(rows, points):
    features = next(iter(FEATURE_SETS))
    own = points[:, [ALL_FEATURES.index(f) for f in FEATURE_SETS[features]]]
    scaled = {"standard": (own - own.mean(axis=0)) / own.std(axis=0),
              "minmax": (own - own.min(axis=0)) / (own.max(axis=0) - own.min(axis=0))}
    trials, winners = run_grid(rows, Grid((2, 3), (30,), (8,), ("lloyd", "elkan"), ("standard", "minmax"), (features,)))
    assert [t["trial_ord"] for t in trials] == list(range(8)) == sorted(winners)
    for t in trials:
        x = scaled[t["scaler"]]
        expected = _metrics(x, _best_labels(x, t["n_clusters"]))
        assert {m: t[m] for m in expected} == pytest.approx(expected, rel=1e-6), t
    best = max(trials, key=lambda t: (t["silhouette"], -t["trial_ord"]))
    assert [t["trial_ord"] for t in trials if t["is_best"]] == [best["trial_ord"]]


def test_elbow(rows, points):
    x = (points - points.mean(axis=0)) / points.std(axis=0)
    found = elbow(rows, ks=(2, 3), n_init=8, max_iter=30)
    assert [p["k"] for p in found] == [2, 3]
    for p in found:
        expected = _metrics(x, _best_labels(x, p["k"]))
        assert (p["inertia"], p["silhouette"]) == pytest.approx((expected["inertia"], expected["silhouette"]), rel=1e-6)


def test_reports_on_a_labelled_model(spark, monkeypatch):
    labelled = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 2, 0.5), (4, None, None), (5, 1, 0.0)],
                                     "segment_id long, cluster int, distance double")
    features = spark.createDataFrame([(i, -6.0 - i, 105.0 + i, *(float(i + k) for k in range(6))) for i in range(1, 6)],
                                     "segment_id long, lat double, lon double, " + ", ".join(f"{f} double" for f in ALL_FEATURES))
    monkeypatch.setattr(model_jobs, "_model_and_labels", lambda session, data_dir: (types.SimpleNamespace(k=3), labelled, features))
    assert sorted(map(tuple, model_jobs.cluster_sizes(spark, "any").collect())) == [(0, 2), (1, 1), (2, 1)]
    assert tuple(model_jobs.clustering_inertia(spark, "any").first()) == (5.25, 4)
    layer = {r.segment_id: (r.lon, r.lat, r.cluster, round(r.shade, 6)) for r in model_jobs.difficulty_layer(spark, "any").collect()}
    assert layer == {1: (106.0, -7.0, 0, 0.0), 2: (107.0, -8.0, 0, 0.0), 3: (108.0, -9.0, 2, 1.0), 5: (110.0, -11.0, 1, 0.5)}
    first = {r.segment_id: r.slope for r in model_jobs.segments_in_cluster(spark, "any").collect()}
    assert first == {i: float(i + ALL_FEATURES.index("slope")) for i in (1, 2)}
    assert model_jobs.segments_in_cluster(spark, "any", label=-1).collect() == []


def test_grid_search_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in (files.apply(i).getName() for i in range(files.size())) if f.startswith("shuffle_")}

    draw = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, *map(float, draw.normal(size=6) + 9 * (i % 2))) for i in range(60)],
                                 "segment_id long, " + ", ".join(f"{f} double" for f in ALL_FEATURES)).persist()
    rows.count()
    before = shuffled()
    trials, _ = run_grid(rows, Grid((2,), (5,), (1,), ("lloyd",), ("standard",), ("all",)))
    for _ in range(50):
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.2)
    rows.unpersist()
    assert len(trials) == 1 and not left
