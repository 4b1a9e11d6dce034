"""Euclidean k-means on DataFrames: many runs advance together, one Spark job per round.

A *problem* is a feature list, a scaler's statistics and k.  A *run* is one
restart of a problem.  Every round, each partition of the rows assigns its
rows to the nearest centre of every live run (numpy inside `mapInPandas`,
vectorised over the runs of a problem) and emits only per-cluster counts and
sums; one small aggregation gives the new centres.  Rows never leave their
partitions; the driver only sees centres, which are bounded by the grid, not
by the data.

Seeding is k-means++ with weighted sampling by exponential keys: each row's
key is -log(u) / w with u a hash of (seed, problem, run, step, row id), and
the row with the smallest key is drawn, so a draw is one aggregation and
runs are reproducible whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIM = 8
# Rows that are assigned to centres at once, few enough for the processor's cache.
CHUNK_ROWS = 2048
_SUMS = [f"s{i}" for i in range(MAX_DIM)]


@dataclass(frozen=True)
class Problem:
    """Scaled feature space and cluster count of one k-means problem."""

    pid: int
    features: tuple[str, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]
    k: int

    def transform(self, raw: np.ndarray, columns: Sequence[str]) -> np.ndarray:
        idx = [list(columns).index(f) for f in self.features]
        return (raw[:, idx] - np.asarray(self.center)) / np.asarray(self.scale)


@dataclass
class RunResult:
    centers: dict[int, np.ndarray] = field(default_factory=dict)  # cap -> centres
    iterations: int = 0
    converged: bool = False


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from row ids and a salt (splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        mixed = np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = ids.astype(np.uint64) + mixed
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _salt(seed: int, pid: int, run: int, step: int) -> int:
    return hash((seed, pid, run, step)) & 0x7FFFFFFFFFFFFFFF


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest on ties) and the squared distance to it."""
    d2 = np.zeros((x.shape[0], centers.shape[0]))
    for j in range(centers.shape[0]):
        diff = x - centers[j]
        d2[:, j] = np.einsum("ij,ij->i", diff, diff)
    lab = np.argmin(d2, axis=1)
    return lab, d2[np.arange(x.shape[0]), lab]


def _nearest_many(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For R centre sets (R, k, d): labels (m, R) and squared distances (m, R) of every row."""
    # |x - c|^2 = |x|^2 - (2xc - |c|^2), so the nearest centre has the largest bracket, the first of them on ties.
    doubled, square = 2.0 * centers, np.einsum("rkd,rkd->kr", centers, centers)
    best = x @ doubled[:, 0].T - square[0]
    lab = np.zeros(best.shape, dtype=np.int8 if centers.shape[1] < 128 else np.int64)
    for c in range(1, centers.shape[1]):
        bracket = x @ doubled[:, c].T - square[c]
        np.copyto(lab, c, where=bracket > best)
        np.maximum(best, bracket, out=best)
    return lab, np.maximum(np.einsum("md,md->m", x, x)[:, None] - best, 0.0)


def _sum_partials(partials: DataFrame, keys: list[str], values: list[str]) -> pd.DataFrame:
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values]).toPandas()


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly over all cores; a table of few files would keep one core busy for every round."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _rows(rows: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    return rows.select(F.col(id_col).cast("long").alias("_id"), *[F.col(c).cast("double").alias(c) for c in columns])


def _by_problem(keys) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for pid, r in keys:
        out.setdefault(pid, []).append(r)
    return out


def kmeans_pp_init(rows: DataFrame, id_col: str, columns: Sequence[str], problems: Sequence[Problem],
                   runs: int, seed: int) -> dict[tuple[int, int], np.ndarray]:
    """k-means++ starting centres for `runs` restarts of every problem."""
    data = _rows(rows, id_col, columns)
    probs = {p.pid: p for p in problems}
    chosen: dict[tuple[int, int], list[np.ndarray]] = {(p.pid, r): [] for p in problems for r in range(runs)}
    cols = list(columns)
    for step in range(max(p.k for p in problems)):
        live = {key: np.array(v) for key, v in chosen.items() if len(v) < probs[key[0]].k}
        if not live:
            break

        def draw(it, live=live, step=step):
            groups = _by_problem(live)
            best: dict[tuple[int, int], tuple] = {}
            for pdf in it:
                if pdf.empty:
                    continue
                ids = pdf["_id"].to_numpy()
                raw = pdf[cols].to_numpy(dtype=float)
                for pid, rs in groups.items():
                    x = probs[pid].transform(raw, cols)
                    if step == 0:
                        w = np.ones((len(x), len(rs)))
                    else:
                        w = _nearest_many(x, np.stack([live[(pid, r)] for r in rs]))[1]
                    for j, r in enumerate(rs):
                        u = _uniform(ids, _salt(seed, pid, r, step))
                        with np.errstate(divide="ignore"):
                            key = np.where(w[:, j] > 0, -np.log(u) / np.where(w[:, j] > 0, w[:, j], 1.0), np.inf)
                        tied = np.flatnonzero(key == key.min())
                        i = int(tied[np.argmin(ids[tied])])
                        cand = (pid, r, float(key[i]), int(ids[i]), *x[i], *[0.0] * (MAX_DIM - x.shape[1]))
                        if (pid, r) not in best or cand[2:4] < best[(pid, r)][2:4]:
                            best[(pid, r)] = cand
            if best:
                yield pd.DataFrame(list(best.values()), columns=["pid", "run", "key", "id", *_SUMS])

        schema = "pid int, run int, key double, id long, " + ", ".join(f"{s} double" for s in _SUMS)
        partials = data.mapInPandas(draw, schema)
        found = (partials.groupBy("pid", "run")
                 .agg(F.min_by(F.struct("id", *_SUMS), F.struct("key", "id")).alias("b")).collect())
        best = [(b.pid, b.run, [b.b[c] for c in _SUMS]) for b in found]
        for pid, run, vec in best:
            chosen[(pid, run)].append(np.array(vec[: len(probs[pid].features)]))
    return {key: np.array(v) for key, v in chosen.items()}


def lloyd(rows: DataFrame, id_col: str, columns: Sequence[str], problems: Sequence[Problem],
          starts: dict[tuple[int, int], np.ndarray], max_iter: int, caps: Sequence[int] = (),
          tol: float = 1e-10) -> dict[tuple[int, int], RunResult]:
    """Run Lloyd's algorithm for every (problem, run) from its starting centres.

    Each round assigns rows to the nearest centre (lowest index on ties) and
    moves every centre to the mean of its rows; an empty cluster keeps its
    centre.  A run stops when no centre moves by more than `tol` in scaled
    units (float noise from summing in another order is far smaller), or
    after `max_iter` rounds.  Centres are recorded after `cap` rounds for
    every cap in `caps`; a run that stopped earlier keeps its final centres.
    """
    data = _rows(rows, id_col, columns)
    probs = {p.pid: p for p in problems}
    cols = list(columns)
    state = {key: np.array(c, dtype=float) for key, c in starts.items()}
    res = {key: RunResult() for key in starts}
    caps = sorted(set(c for c in caps if c <= max_iter) | {max_iter})
    live = set(state)
    it = 0
    while live and it < max_iter:
        it += 1
        cur = {key: state[key] for key in live}

        def step(batches, cur=cur):
            groups = _by_problem(cur)
            acc: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for pdf in batches:
                if pdf.empty:
                    continue
                raw = pdf[cols].to_numpy(dtype=float)
                for pid, rs in groups.items():
                    centers = np.stack([cur[(pid, r)] for r in rs])
                    cnt, sums = acc.setdefault(pid, (np.zeros((len(rs), probs[pid].k), dtype=np.int64),
                                                     np.zeros((len(rs), probs[pid].k, MAX_DIM))))
                    for start in range(0, len(raw), CHUNK_ROWS):
                        x = probs[pid].transform(raw[start:start + CHUNK_ROWS], cols)
                        lab, _ = _nearest_many(x, centers)
                        for c in range(probs[pid].k):
                            members = lab == c
                            cnt[:, c] += np.count_nonzero(members, axis=0)
                            sums[:, c, :x.shape[1]] += members.T.astype(float) @ x
            frames = []
            for pid, (cnt, sums) in acc.items():
                k, rs = probs[pid].k, groups[pid]
                cnt, sums = cnt.ravel(), sums.reshape(-1, MAX_DIM)
                nz = np.nonzero(cnt)[0]
                frames.append(pd.DataFrame({
                    "pid": np.full(len(nz), pid, dtype=np.int32),
                    "run": np.asarray(rs, dtype=np.int32)[nz // k], "c": (nz % k).astype(np.int32),
                    "n": cnt[nz], **{s: sums[nz, i] for i, s in enumerate(_SUMS)}}))
            if frames:
                yield pd.concat(frames, ignore_index=True)

        schema = "pid int, run int, c int, n long, " + ", ".join(f"{s} double" for s in _SUMS)
        agg = _sum_partials(data.mapInPandas(step, schema), ["pid", "run", "c"], ["n", *_SUMS])
        new = {key: c.copy() for key, c in cur.items()}
        for a in agg.itertuples(index=False):
            d = len(probs[a.pid].features)
            new[(a.pid, a.run)][a.c] = np.array([getattr(a, s) for s in _SUMS[:d]]) / a.n
        for key in list(live):
            moved = float(np.max(np.abs(new[key] - state[key]))) if state[key].size else 0.0
            state[key] = new[key]
            res[key].iterations = it
            if it in caps:
                res[key].centers[it] = state[key].copy()
            if moved <= tol:
                res[key].converged = True
                live.discard(key)
    for key, r in res.items():
        for cap in caps:
            if cap not in r.centers:
                r.centers[cap] = state[key].copy()
    return res


def evaluate(rows: DataFrame, id_col: str, columns: Sequence[str], problems: Sequence[Problem],
             sets: dict[tuple, tuple[int, np.ndarray]]) -> dict[tuple, float]:
    """Inertia (sum of squared distances to the nearest centre) of many centre sets in one pass.

    `sets` maps any key to (problem id, centres).
    """
    data = _rows(rows, id_col, columns)
    probs = {p.pid: p for p in problems}
    cols = list(columns)
    keys = list(sets)
    groups: dict[tuple[int, int], list[int]] = {}
    for i, key in enumerate(keys):
        pid, cs = sets[key]
        groups.setdefault((pid, len(cs)), []).append(i)

    def ev(batches):
        sse = np.zeros(len(keys))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            raw = pdf[cols].to_numpy(dtype=float)
            for (pid, _), idx in groups.items():
                x = probs[pid].transform(raw, cols)
                _, d2 = _nearest_many(x, np.stack([sets[keys[i]][1] for i in idx]))
                sse[idx] += d2.sum(axis=0)
        if seen:
            yield pd.DataFrame({"i": np.arange(len(keys), dtype=np.int32), "sse": sse})

    agg = _sum_partials(data.mapInPandas(ev, "i int, sse double"), ["i"], ["sse"])
    return {keys[int(a.i)]: float(a.sse) for a in agg.itertuples(index=False)}


def labels_for(rows: DataFrame, id_col: str, columns: Sequence[str], problem: Problem,
               centre_sets: Sequence[np.ndarray]) -> DataFrame:
    """`_id`, `x` (scaled) and `lab` (nearest centre of each set, lowest on ties) per row."""
    data = _rows(rows, id_col, columns)
    cols = list(columns)

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = problem.transform(pdf[cols].to_numpy(dtype=float), cols)
            labs = np.stack([_nearest(x, np.asarray(c))[0] for c in centre_sets], axis=1).astype(np.int32)
            yield pd.DataFrame({"_id": pdf["_id"].to_numpy(), "x": list(x), "lab": list(labs)})

    return data.mapInPandas(fn, "_id long, x array<double>, lab array<int>")


def nearest_centroid(features: Sequence[Column], centroids: np.ndarray) -> Column:
    """struct(d2, cluster) of the nearest centroid to already-scaled feature columns (lowest on ties).

    The centroids become literals, so the expression is plain arithmetic with
    no shuffle.
    """
    cands = []
    for c, vec in enumerate(centroids):
        d2 = None
        for f, v in zip(features, vec):
            diff = f - F.lit(float(v))
            d2 = diff * diff if d2 is None else d2 + diff * diff
        cands.append(F.struct(d2.alias("d2"), F.lit(c).alias("cluster")))
    return F.array_min(F.array(*cands))


def order_clusters(centroids: np.ndarray) -> np.ndarray:
    """Centroids renumbered in lexicographic order of their vectors."""
    order = sorted(range(len(centroids)), key=lambda i: tuple(centroids[i]))
    return centroids[order]
