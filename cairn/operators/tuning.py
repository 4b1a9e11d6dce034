"""Grid search over k-means settings, evaluated on the training data.

The grid nests k, max_iter, n_init, algorithm, scaler and feature set.  Many
trials share work: there are only (scaler x feature set) scaled inputs and
(input x k) distinct problems; 'elkan' is an exact speed-up of 'lloyd' and
gives the same centres; restart r is seeded the same whatever n_init, so
n_init = 10 uses the first ten of the restarts n_init = 30 uses; and a cap on
iterations only matters for runs still moving at that cap.  So every
restart of every problem runs once, all advancing together, with centres
recorded at each cap; each trial then picks its lowest-inertia restart, and
the quality metrics are computed once per distinct winning clustering.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cairn.operators import kmeans as km
from cairn.operators.quality import cluster_scores, silhouettes
from cairn.operators.scaling import ALL_FEATURES, FEATURE_SETS, fit_scalers


@dataclass(frozen=True)
class Grid:
    k: tuple[int, ...]
    max_iter: tuple[int, ...]
    n_init: tuple[int, ...]
    algorithm: tuple[str, ...]
    scaler: tuple[str, ...]
    features: tuple[str, ...]


# The full search: k 2-6, three iteration caps, three restart counts, both algorithms, three scalers.
FULL_GRID = Grid((2, 3, 4, 5, 6), (100, 300, 500), (10, 20, 30), ("lloyd", "elkan"),
                 ("standard", "minmax", "robust"), tuple(FEATURE_SETS))
# The smaller search: k 3-5, two caps, two restart counts, lloyd, standard and robust scalers.
SMALL_GRID = Grid((3, 4, 5), (100, 300), (10, 20), ("lloyd",), ("standard", "robust"), tuple(FEATURE_SETS))

# Metric jobs of different scaled inputs that may run at the same time.
METRIC_JOBS = 4

_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TRIAL_COLUMNS = ["trial_ord", "n_clusters", "max_iter", "n_init", "algorithm", "scaler", "features", "n_features",
                 "silhouette", "calinski_harabasz", "davies_bouldin", "inertia", "is_best"]


def trials_of(grid: Grid) -> list[dict]:
    out = []
    for i, (k, mi, ni, alg, sc, fs) in enumerate(itertools.product(
            grid.k, grid.max_iter, grid.n_init, grid.algorithm, grid.scaler, grid.features)):
        out.append({"trial_ord": i, "n_clusters": k, "max_iter": mi, "n_init": ni, "algorithm": alg,
                    "scaler": sc, "features": fs, "n_features": len(FEATURE_SETS[fs])})
    return out


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, a query's shuffle files are removed as soon as it has ended, not when the driver next tidies its memory."""
    before = spark.conf.get(_FILE_CLEANUP, None)
    spark.conf.set(_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FILE_CLEANUP) if before is None else spark.conf.set(_FILE_CLEANUP, before)


def run_grid(rows: DataFrame, grid: Grid, seed: int = 42, id_col: str = "segment_id"):
    """Run every trial of `grid` on complete feature rows.

    Returns (trial dicts with metrics, winners) where winners maps a trial_ord
    to (Problem, centres) of its chosen clustering.  A search runs hundreds of
    queries, none of them twice, so none leaves its shuffle files behind.
    """
    with shuffles_removed(rows.sparkSession):
        return _run_grid(rows, grid, seed, id_col)


def _run_grid(rows: DataFrame, grid: Grid, seed: int, id_col: str):
    stats = fit_scalers(rows, ALL_FEATURES, list(grid.scaler))
    problems: dict[tuple[str, str, int], km.Problem] = {}
    for sc in grid.scaler:
        for fs in grid.features:
            feats = FEATURE_SETS[fs]
            for k in grid.k:
                problems[(sc, fs, k)] = km.Problem(len(problems), tuple(feats),
                                                   tuple(stats[sc][f][0] for f in feats),
                                                   tuple(stats[sc][f][1] for f in feats), k)
    plist = list(problems.values())
    runs = max(grid.n_init)
    caps = sorted(grid.max_iter)
    starts = km.kmeans_pp_init(rows, id_col, ALL_FEATURES, plist, runs, seed)
    fits = km.lloyd(rows, id_col, ALL_FEATURES, plist, starts, max(caps), caps)
    # Inertia of every distinct (problem, restart, cap) centre set.
    sets: dict[tuple, tuple[int, np.ndarray]] = {}
    alias: dict[tuple[int, int, int], tuple] = {}
    for (pid, r), res in fits.items():
        for cap in caps:
            eff = min(cap, res.iterations) if res.converged else cap
            alias[(pid, r, cap)] = (pid, r, eff)
            sets.setdefault((pid, r, eff), (pid, res.centers[cap]))
    inertia = km.evaluate(rows, id_col, ALL_FEATURES, plist, sets)
    trials = trials_of(grid)
    winner_of: dict[int, tuple] = {}
    for t in trials:
        p = problems[(t["scaler"], t["features"], t["n_clusters"])]
        keys = [alias[(p.pid, r, t["max_iter"])] for r in range(t["n_init"])]
        best = min(range(len(keys)), key=lambda r: (inertia[keys[r]], r))
        winner_of[t["trial_ord"]] = keys[best]
        t["inertia"] = inertia[keys[best]]
    # Quality metrics once per distinct winning clustering, grouped by scaled input.
    metrics: dict[tuple, dict] = {}
    by_input: dict[tuple[str, str], list[tuple]] = {}
    pmeta = {p.pid: key for key, p in problems.items()}
    for w in set(winner_of.values()):
        sc, fs, _ = pmeta[w[0]]
        by_input.setdefault((sc, fs), []).append(w)

    def score_input(item):
        (sc, fs), ws = item
        ws = sorted(ws)
        base = problems[(sc, fs, grid.k[0])]
        labelled = km.labels_for(rows, id_col, ALL_FEATURES, base, [sets[w][1] for w in ws]).persist()
        try:
            ks = [len(sets[w][1]) for w in ws]
            return ws, silhouettes(labelled, ks), cluster_scores(labelled, ks)
        finally:
            labelled.unpersist()

    # The scaled inputs are independent, so their metric jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(METRIC_JOBS, len(by_input)))) as pool:
        for ws, sil, q in pool.map(score_input, sorted(by_input.items())):
            for w, s, qq in zip(ws, sil, q):
                metrics[w] = {"silhouette": s, **qq}
    out = []
    for t in trials:
        m = metrics[winner_of[t["trial_ord"]]]
        if m["silhouette"] is None or m["calinski_harabasz"] is None:
            continue  # a clustering with fewer than two clusters cannot be scored
        out.append({**t, **m})
    best = max(out, key=lambda t: (t["silhouette"], -t["trial_ord"])) if out else None
    for t in out:
        t["is_best"] = best is not None and t["trial_ord"] == best["trial_ord"]
    winners = {t["trial_ord"]: (plist[winner_of[t["trial_ord"]][0]], sets[winner_of[t["trial_ord"]]][1])
               for t in out}
    return out, winners


def elbow(rows: DataFrame, ks: Sequence[int] = tuple(range(2, 11)), n_init: int = 10, max_iter: int = 300,
          seed: int = 42, id_col: str = "segment_id") -> list[dict]:
    """Inertia and silhouette for each k on all six standardised features (picks no k)."""
    stats = fit_scalers(rows, ALL_FEATURES, ["standard"])["standard"]
    probs = [km.Problem(i, tuple(ALL_FEATURES), tuple(stats[f][0] for f in ALL_FEATURES),
                        tuple(stats[f][1] for f in ALL_FEATURES), k) for i, k in enumerate(ks)]
    starts = km.kmeans_pp_init(rows, id_col, ALL_FEATURES, probs, n_init, seed)
    fits = km.lloyd(rows, id_col, ALL_FEATURES, probs, starts, max_iter)
    sets = {key: (key[0], r.centers[max_iter]) for key, r in fits.items()}
    inertia = km.evaluate(rows, id_col, ALL_FEATURES, probs, sets)
    best = {p.pid: min(range(n_init), key=lambda r: (inertia[(p.pid, r)], r)) for p in probs}
    labelled = km.labels_for(rows, id_col, ALL_FEATURES, probs[0], [sets[(p.pid, best[p.pid])][1] for p in probs])
    labelled = labelled.persist()
    try:
        sil = silhouettes(labelled, list(ks))
    finally:
        labelled.unpersist()
    return [{"k": p.k, "inertia": inertia[(p.pid, best[p.pid])], "silhouette": s} for p, s in zip(probs, sil)]
