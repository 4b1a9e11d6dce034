"""Scalers, k-means, quality metrics and the model bundle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.operators.model import fit_difficulty_model, labelled_rows, load_model, save_model
from cairn.operators.quality import cluster_scores, sampled_silhouette, silhouettes
from cairn.operators.scaling import ALL_FEATURES, approx_quantiles, exact_quantiles, fit_scalers


def _x(spark, xs, labels=None):
    rows = [(i, [float(v)], [lab]) for i, (v, lab) in enumerate(zip(xs, labels or [0] * len(xs)))]
    return spark.createDataFrame(rows, "_id long, x array<double>, lab array<int>")


def test_scalers_worked_case(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 2, 10, 14]], "slope double")
    st = fit_scalers(df, ["slope"])
    scaled = {s: [(v - st[s]["slope"][0]) / st[s]["slope"][1] for v in [0, 2, 10, 14]] for s in st}
    assert scaled["standard"] == pytest.approx([-1.135815, -0.786334, 0.611593, 1.310556], abs=1e-6)
    assert scaled["minmax"] == pytest.approx([0, 0.142857, 0.714286, 1], abs=1e-6)
    assert scaled["robust"] == pytest.approx([-0.631579, -0.421053, 0.421053, 0.842105], abs=1e-6)
    flat = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 0, 5]], "slope double")
    assert fit_scalers(flat, ["slope"], ["robust"])["robust"]["slope"] == (0.0, 1.0)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=5001), 3)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = exact_quantiles(df, ["v"], (0.25, 0.5, 0.75), accuracy=100)["v"]
    assert got == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), abs=1e-12)
    approx = approx_quantiles(df, ["v"])["v"]
    srt = np.sort(vals)
    for p, a in zip((0.25, 0.5, 0.75), approx):
        rank = np.searchsorted(srt, a)
        assert abs(rank - p * len(vals)) <= 0.01 * len(vals)


@pytest.mark.parametrize("zeros", [0.9, 0.5, 1.0])
def test_exact_quantiles_with_heavy_ties(spark, monkeypatch, zeros):
    # Mostly one value, as for a rate that is zero on most segments; the whole-column
    # percentile must not be needed, so it is made to fail here.
    from cairn.operators import scaling

    def no_full_sort(*a, **k):
        raise AssertionError("fell back to a whole-column percentile")

    monkeypatch.setattr(scaling.F, "percentile", no_full_sort)
    rng = np.random.default_rng(4)
    n = 4000
    vals = np.where(rng.uniform(size=n) < zeros, 0.0, np.round(rng.exponential(size=n), 2))
    vals[:7] = [0.0, 0.0, 1.5, 1.5, 1.5, 2.0, 0.25]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(3)
    got = exact_quantiles(df, ["v"], (0.25, 0.5, 0.75), accuracy=100)["v"]
    assert got == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), abs=1e-12)


def test_order_statistics_after_wrong_guesses(spark):
    from cairn.operators.scaling import order_statistics

    rng = np.random.default_rng(8)
    vals = np.concatenate([rng.normal(size=3000) * 10.0 ** rng.integers(-6, 7, 3000), [1.7e308, -1.7e308, 5e-324, 0.0, -0.0, 0.0], np.arange(50.0)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    ranks = {0, 1, 700, 1500, 2500, len(vals) - 1}
    guesses = {("v", r): ends for r, ends in zip(sorted(ranks), [(5.0, 9.0), (0.0, 0.0), (-1e300, 1e300), (3.0, 4.0), (-7.0, -6.0), (0.0, 1.0)])}
    found = order_statistics(df, {"v": ranks}, guesses)
    assert found == {("v", r): np.sort(vals)[r] for r in ranks}


def test_metrics_worked_case(spark):
    df = _x(spark, [0, 2, 10, 14], [0, 0, 1, 1])
    assert silhouettes(df, [2])[0] == pytest.approx(0.720299, abs=1e-6)
    q = cluster_scores(df, [2])[0]
    assert q["calinski_harabasz"] == pytest.approx(24.2, abs=1e-9)
    assert q["davies_bouldin"] == pytest.approx(0.272727, abs=1e-6)


def _silhouette_brute(x, lab):
    x = np.asarray(x, float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_blocked_silhouette_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(0, 1, (70, 3)), rng.normal(5, 1, (60, 3)), [[20, 20, 20]]])
    lab = np.array([0] * 70 + [1] * 60 + [2])
    lab2 = (x[:, 0] > 2.5).astype(int)
    rows = [(i, [float(v) for v in x[i]], [int(lab[i]), int(lab2[i])]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "_id long, x array<double>, lab array<int>")
    got = silhouettes(df, [3, 2], block=17)
    assert got[0] == pytest.approx(_silhouette_brute(x, lab), abs=1e-9)
    assert got[1] == pytest.approx(_silhouette_brute(x, lab2), abs=1e-9)
    one = df.selectExpr("_id", "x", "slice(lab, 1, 1) AS lab")
    est, n = sampled_silhouette(one, [3], query_rows=60)[0]
    assert n > 0 and abs(est - got[0]) <= max(0.05, 0.1 * abs(got[0]))


def test_silhouette_with_empty_blocks_and_few_large_ones(spark):
    from cairn.operators.quality import LARGEST_BLOCK, _block_count

    x, lab = np.array([[0.0], [1.0], [2.5], [9.0], [10.0]]), np.array([0, 0, 0, 1, 1])
    df = _x(spark, x[:, 0], [int(c) for c in lab])
    assert silhouettes(df, [2], block=1)[0] == pytest.approx(_silhouette_brute(x, lab), abs=1e-12)
    # Every block is copied to every other one, so their number must not follow the number of rows.
    assert [_block_count(n, 2048) for n in (1, 5000, 50_000, 500_000)] == [1, 3, 16, 16]
    assert _block_count(3_000_000, 2048) == -(-3_000_000 // LARGEST_BLOCK)


def test_silhouettes_of_many_clusterings_write_few_sums(spark):
    from cairn.operators.quality import _block_count

    rng = np.random.default_rng(4)
    x, ks = rng.normal(size=(90, 2)), [2, 3, 4, 5]
    labs = [rng.permutation(np.arange(90) % k) for k in ks]  # nearly every row has labels of its own
    df = spark.createDataFrame([(i, [float(v) for v in x[i]], [int(lab[i]) for lab in labs]) for i in range(90)],
                               "_id long, x array<double>, lab array<int>")
    assert silhouettes(df, ks, block=25) == pytest.approx([_silhouette_brute(x, lab) for lab in labs], abs=1e-9)
    # A row's sums are written once per block: 54 clusters in 16 blocks would take far more room than the rows.
    assert _block_count(500_000, 2048, clusters=54) * 2 < _block_count(500_000, 2048, clusters=3)


def test_sampled_silhouette_keeps_small_clusters(spark):
    x = [[float(i % 50) / 50] for i in range(3000)] + [[1.5], [1.6]]
    lab = np.array([0] * 3000 + [1] * 2)
    df = spark.createDataFrame([(i, v, [int(c)]) for i, (v, c) in enumerate(zip(x, lab))], "_id long, x array<double>, lab array<int>")
    est, n = sampled_silhouette(df, [2], query_rows=1000)[0]
    assert 800 < n < 1200 and est == pytest.approx(_silhouette_brute(x, lab), abs=0.02)


def test_silhouette_leaves_out_unlabelled_rows(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0, 1, (40, 2)), rng.normal(6, 1, (40, 2))])
    lab = np.repeat([0, 1], 40)
    rows = [(i, [float(v) for v in x[i]], [None if i % 7 == 0 else int(lab[i]), int(lab[i])]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "_id long, x array<double>, lab array<int>")
    got = silhouettes(df, [2, 2], block=13)
    keep = np.arange(len(x)) % 7 != 0
    assert got[0] == pytest.approx(_silhouette_brute(x[keep], lab[keep]), abs=1e-9)
    assert got[1] == pytest.approx(_silhouette_brute(x, lab), abs=1e-9)


def test_lloyd_fixed_start_equals_numpy(spark):
    # 0 forces the partial sums through a Spark aggregation, as on large inputs.
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 1, (50, 2)), rng.normal(4, 1, (50, 2))])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "id long, a double, b double").repartition(4)
    prob = km.Problem(0, ("a", "b"), (0.0, 0.0), (1.0, 1.0), 3)
    start = x[:3].copy()
    res = km.lloyd(df, "id", ["a", "b"], [prob], {(0, 0): start}, 20, tol=-1.0)
    c = start.copy()
    for _ in range(20):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        for j in range(3):
            if (lab == j).any():
                c[j] = x[lab == j].mean(axis=0)
    assert np.allclose(res[(0, 0)].centers[20], c, atol=1e-12)


def test_training_laws_and_bundle_round_trip(spark, tmp_path):
    rng = np.random.default_rng(2)
    pts = np.concatenate([rng.normal(m, 0.3, (40, 6)) for m in (0, 3, 6)])
    rows = [(i, *[float(v) for v in p]) for i, p in enumerate(pts)] + [(999, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    feats = spark.createDataFrame(rows, "segment_id long, " + ", ".join(f"{f} double" for f in ALL_FEATURES))
    model = fit_difficulty_model(feats, n_init=3)
    assert [tuple(c) for c in model.centroids] == sorted(tuple(c) for c in model.centroids)
    lab = model.predict(feats).collect()
    assert [r.cluster for r in lab if r.segment_id == 999] == [None]
    scaled = (pts - np.array(model.center)) / np.array(model.scale)
    labels = np.array([r.cluster for r in sorted(lab, key=lambda r: r.segment_id) if r.segment_id != 999])
    for c in range(3):
        assert np.allclose(scaled[labels == c].mean(axis=0), model.centroids[c], atol=1e-6)
    save_model(spark, model, str(tmp_path / "bundle"))
    back = load_model(spark, str(tmp_path / "bundle"))
    again = {r.segment_id: (r.cluster, r.distance) for r in back.predict(feats).collect()}
    assert all(again[r.segment_id][0] == r.cluster for r in lab)
    assert labelled_rows(feats, back).count() == 120
    assert F is not None


def test_seeding_ignores_partitioning(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (300, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    prob = km.Problem(0, ("a", "b"), (0.0, 0.0), (1.0, 1.0), 4)
    one = km.kmeans_pp_init(df.coalesce(1), "id", ["a", "b"], [prob], 3, 42)
    many = km.kmeans_pp_init(df.repartition(7), "id", ["a", "b"], [prob], 3, 42)
    for key in one:
        assert np.array_equal(one[key], many[key])
        # Every starting centre is a row of the data.
        assert all(np.isclose(x, c).all(axis=1).any() for c in one[key])


def test_inertia_of_many_centre_sets_equals_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 2, (200, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "id long, a double, b double").repartition(5)
    p2 = km.Problem(0, ("a", "b"), (1.0, -1.0), (2.0, 0.5), 2)
    p3 = km.Problem(1, ("a",), (0.0,), (1.0,), 3)
    sets = {"two": (0, rng.normal(size=(2, 2))), "three": (1, rng.normal(size=(3, 1))),
            "other": (0, rng.normal(size=(2, 2)))}
    got = km.evaluate(df, "id", ["a", "b"], [p2, p3], sets)
    for key, (pid, cents) in sets.items():
        z = [p2, p3][pid].transform(x, ["a", "b"])
        want = ((z[:, None, :] - cents[None]) ** 2).sum(-1).min(axis=1).sum()
        assert got[key] == pytest.approx(want, rel=1e-12)


def test_rows_of_one_file_are_spread_over_all_cores(spark):
    rows = km.spread(spark.range(1000).coalesce(1))
    sizes = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and rows.distinct().count() == 1000
