"""Clustering quality: silhouette (exact and sampled), Calinski-Harabasz, Davies-Bouldin.

Input is a frame of `_id`, `x` (scaled features, array<double>) and `lab`
(array<int>, one label per labelling; null leaves the row out of that
labelling), so many labellings of the same rows are scored in one pass.

Exact silhouette needs every pairwise distance.  Rows are hashed into a few
large blocks; each task gets one pair of blocks and works through their
distances in tiles that fit a processor's cache, for the rows of both blocks at
once, so every distance is computed a single time.  It emits, per row, the sums
of distances to each cluster of each labelling.  No pair is ever a row, and a
block is shuffled once per other block, of which there are few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
# Rows are dealt into this many blocks when there are enough of them, and into more when a block would get too large.
PAIRED_BLOCKS, LARGEST_BLOCK = 16, 1 << 17
# A row's sums are written once per block. With more clusters than this they outweigh the rows, so fewer blocks are used.
MANY_CLUSTERS, FEWER_BLOCKS = 8, 6
# Rows and columns of a tile of distances.
TILE_ROWS, TILE_COLUMNS = 256, 256


def _block_count(rows: int, block: int, clusters: int = 0) -> int:
    """Number of blocks of at least `block` rows each, when every row has sums for so many clusters."""
    most = PAIRED_BLOCKS if clusters <= MANY_CLUSTERS else FEWER_BLOCKS
    return max(1, min(most, math.ceil(rows / block)), math.ceil(rows / LARGEST_BLOCK))


def _blocks(df: DataFrame, count: int) -> DataFrame:
    """`block`, and the scaled features (`xs`) and labels (`labs`, -1 for null) of its rows, one row after another."""
    # In order of their ids, so that all copies of a block agree.
    rows = F.array_sort(F.collect_list(F.struct("_id", "x", F.transform("lab", lambda c: F.coalesce(c, F.lit(-1))).alias("lab"))))
    return (df.groupBy(F.pmod(F.xxhash64("_id"), F.lit(count)).alias("block")).agg(rows.alias("rows"))
            .select("block", F.flatten("rows.x").alias("xs"), F.flatten("rows.lab").alias("labs")))


class _Block:
    """Rows of a block ordered by their labels, so that a tile meets few different ones."""

    def __init__(self, xs: np.ndarray, labs: np.ndarray, ks: list[int]):
        labels = np.asarray(labs, dtype=np.int64).reshape(-1, len(ks))
        order = np.lexsort(labels.T)
        self.labels, self.ks = labels[order], ks
        self.x = np.asarray(xs, dtype=float).reshape(len(labels), -1)[order]
        self.square = np.einsum("ij,ij->i", self.x, self.x)[:, None]
        self.sums = np.zeros((len(labels), sum(ks)))

    def tiles(self, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray | None]]:
        """Rows, which kind of labels each has, and which clusters each kind belongs to.

        Where there are more kinds than clusters, the rows' clusters take the place of their kinds.
        """
        offsets = np.cumsum([0, *self.ks[:-1]])
        for start in range(0, len(self.x), size):
            rows = slice(start, min(start + size, len(self.x)))
            kinds, kind = np.unique(self.labels[rows], axis=0, return_inverse=True)
            clusters = np.zeros((len(kinds), sum(self.ks)))
            at, labelling = np.nonzero(kinds >= 0)
            clusters[at, offsets[labelling] + kinds[at, labelling]] = 1.0
            if len(kinds) > clusters.shape[1]:
                yield rows, clusters[kind.ravel()], None
            else:
                yield rows, np.eye(len(kinds))[kind.ravel()], clusters


def _by_cluster(sums: np.ndarray, clusters: np.ndarray | None) -> np.ndarray:
    return sums if clusters is None else sums @ clusters


def _add_distances(a: _Block, b: _Block, both: bool) -> None:
    """Add to each row of `a` its distances to the clusters' rows in `b`, and the other way round if `both`."""
    left = np.hstack([-2.0 * a.x, a.square, np.ones_like(a.square)])
    right = np.hstack([b.x, np.ones_like(b.square), b.square])
    tiles = list(a.tiles(TILE_ROWS))
    for columns, column_kinds, column_clusters in b.tiles(TILE_COLUMNS):
        other = np.ascontiguousarray(right[columns].T)
        for rows, row_kinds, row_clusters in tiles:
            d = left[rows] @ other
            # Rounding can leave the square of a tiny distance below zero.
            np.sqrt(np.abs(d, out=d), out=d)
            a.sums[rows] += _by_cluster(d @ column_kinds, column_clusters)
            if both:
                b.sums[columns] += _by_cluster((row_kinds.T @ d).T, row_clusters)


def _distance_sums(pairs: DataFrame, count: int, ks: list[int]) -> DataFrame:
    """Sums of distances of rows to each cluster of each labelling, from `pair` (below `count`), `asks`, `alone`, `block`, `xs`, `labs`.

    The rows of a pair's blocks that ask are measured against the other block, or their own if it is `alone`.  A part
    holds BLOCK_ROWS rows of a block; its sums over all pairs have yet to be added up.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [row for batch in batches for row in batch.itertuples(index=False)]
        if not found or len(found) == 1 and not found[0].alone:  # nothing to measure, or against an empty block
            return
        found.sort(key=lambda row: not row.asks)
        blocks = [_Block(row.xs, row.labs, ks) for row in found]
        _add_distances(blocks[0], blocks[-1], len(found) == 2 and found[1].asks)
        for row, block in zip(found, blocks):
            for part, start in enumerate(range(0, len(block.x) if row.asks else 0, BLOCK_ROWS)):
                rows = slice(start, start + BLOCK_ROWS)
                yield pd.DataFrame({"block": [row.block], "part": [part], "labs": [block.labels[rows].ravel()],
                                    "sums": [block.sums[rows].ravel()]})

    return pairs.repartitionById(count, F.col("pair").cast("int")).mapInPandas(
        measured, "block long, part long, labs array<long>, sums array<double>")


def _pairs_within(df: DataFrame, ks: list[int], block: int) -> DataFrame:
    """Distance sums of all rows to all rows; each pair of blocks is met once."""
    count = _block_count(df.count(), block, sum(ks))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    pairs = (_blocks(df, count).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
             .select((high * (high + 1) / 2 + low).cast("int").alias("pair"), F.lit(True).alias("asks"),
                     (low == high).alias("alone"), "block", "xs", "labs"))
    return _distance_sums(pairs, count * (count + 1) // 2, ks)


def _pairs_between(query: DataFrame, ref: DataFrame, ks: list[int], block: int) -> DataFrame:
    """Distance sums of the rows of `query` to all rows of `ref`."""
    asking, asked = _block_count(query.count(), block), _block_count(ref.count(), block)

    def copied(df: DataFrame, count: int, others: int, asks: bool, pair: Column) -> DataFrame:
        return (_blocks(df, count).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select(pair.cast("int").alias("pair"), F.lit(asks).alias("asks"), F.lit(False).alias("alone"), "block", "xs", "labs"))

    pairs = copied(query, asking, asked, True, F.col("block") * asked + F.col("other")).unionByName(
        copied(ref, asked, asking, False, F.col("other") * asked + F.col("block")))
    return _distance_sums(pairs, asking * asked, ks)


def _counts(df: DataFrame, nl: int) -> list[dict[int, int]]:
    rows = (df.select(F.posexplode("lab").alias("l", "c")).where(F.col("c").isNotNull())
            .groupBy("l", "c").count().collect())
    out: list[dict[int, int]] = [dict() for _ in range(nl)]
    for r in rows:
        out[r.l][r.c] = r["count"]
    return out


def _mean_silhouette(sums: DataFrame, counts: list[dict[int, int]], ks: list[int]) -> DataFrame:
    """Sum and number of the rows' silhouettes per labelling, from their distance sums to each cluster."""
    offs = np.concatenate([[0], np.cumsum(ks)]).astype(int)
    sizes = [np.array([counts[j].get(c, 0) for c in range(k)], float) for j, k in enumerate(ks)]

    def fn(partial: pd.DataFrame) -> pd.DataFrame:
        labels = np.asarray(partial["labs"].iloc[0]).reshape(-1, len(ks))
        totals = np.sum(partial["sums"].to_numpy(), axis=0).reshape(len(labels), -1)
        acc, num = np.zeros(len(ks)), np.zeros(len(ks), dtype=np.int64)
        for j, size in enumerate(sizes):
            rows = np.flatnonzero(labels[:, j] >= 0)
            own = labels[rows, j]
            dist = totals[rows, offs[j]:offs[j + 1]]
            at = np.arange(len(rows))
            inside = dist[at, own] / np.maximum(size[own] - 1, 1)
            mean = np.where(size > 0, dist / np.maximum(size, 1), np.inf)
            mean[at, own] = np.inf
            nearest = mean.min(axis=1)
            larger = np.maximum(inside, nearest)
            # A row alone in its cluster, or without another cluster, counts as 0.
            ok = (size[own] > 1) & np.isfinite(nearest) & (larger > 0)
            acc[j] = ((nearest[ok] - inside[ok]) / larger[ok]).sum()
            num[j] = len(rows)
        return pd.DataFrame({"l": np.arange(len(ks)), "s": acc, "n": num})

    return sums.groupBy("block", "part").applyInPandas(fn, "l long, s double, n long").groupBy("l").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))


def silhouettes(df: DataFrame, ks: list[int], block: int = BLOCK_ROWS) -> list[float | None]:
    """Exact mean silhouette (Euclidean) of every labelling, over all pairs of rows."""
    if df.isEmpty():
        return [None] * len(ks)
    sums = _pairs_within(df, ks, block)
    res = {r.l: (r.s, r.n) for r in _mean_silhouette(sums, _counts(df, len(ks)), ks).collect()}
    return [res[j][0] / res[j][1] if j in res and res[j][1] else None for j in range(len(ks))]


def sampled_silhouette(df: DataFrame, ks: list[int], query_rows: int = 4000, seed: int = 17,
                       block: int = BLOCK_ROWS) -> list[tuple[float | None, int]]:
    """Silhouette estimated on a hash sample of about `query_rows` rows, chosen without looking at labels.

    Each sampled row is measured against all rows, so small clusters keep their
    weight and the work grows linearly.  Returns (estimate, rows used).
    """
    n = df.count()
    if n == 0:
        return [(None, 0)] * len(ks)
    u = (F.xxhash64("_id", F.lit(seed)).cast("double") / F.lit(2.0 ** 64) + 0.5)
    sums = _pairs_between(df.where(u < F.lit(min(1.0, query_rows / n))), df, ks, block)
    res = {r.l: (r.s, r.n) for r in _mean_silhouette(sums, _counts(df, len(ks)), ks).collect()}
    return [(res[j][0] / res[j][1], int(res[j][1])) if j in res and res[j][1] else (None, 0)
            for j in range(len(ks))]


def cluster_scores(df: DataFrame, ks: list[int]) -> list[dict[str, float | None]]:
    """Calinski-Harabasz and Davies-Bouldin of every labelling (labels' own cluster means)."""
    nl = len(ks)
    dim = len(df.select("x").first()["x"])
    ex = df.select("x", F.posexplode("lab").alias("l", "c")).where(F.col("c").isNotNull())
    sums = (ex.groupBy("l", "c").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(dim)]).collect())
    means: list[dict[int, np.ndarray]] = [dict() for _ in range(nl)]
    sizes: list[dict[int, int]] = [dict() for _ in range(nl)]
    for r in sums:
        sizes[r.l][r.c] = r.n
        means[r.l][r.c] = np.array([r[f"s{i}"] for i in range(dim)]) / r.n
    # Second pass: squared and plain distances of rows to their own cluster mean.
    mlit = F.array(*[F.array(*[F.lit(float(v)) for v in means[j].get(c, np.zeros(dim))])
                     for j in range(nl) for c in range(ks[j])])
    offs = np.concatenate([[0], np.cumsum(ks)]).astype(int)
    idx = F.element_at(F.array(*[F.lit(int(o)) for o in offs[:-1]]), (F.col("l") + 1).cast("int")) + F.col("c")
    m = F.element_at(mlit, (idx + 1).cast("int"))
    sq = F.aggregate(F.zip_with("x", m, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    within = (ex.withColumn("_sq", sq).groupBy("l", "c")
              .agg(F.sum("_sq").alias("w"), F.sum(F.sqrt("_sq")).alias("d")).collect())
    w_tot = [0.0] * nl
    scat: list[dict[int, float]] = [dict() for _ in range(nl)]
    for r in within:
        w_tot[r.l] += r.w
        scat[r.l][r.c] = r.d / sizes[r.l][r.c]
    out = []
    for j in range(nl):
        n = sum(sizes[j].values())
        k = len(sizes[j])
        if k < 2 or k > n - 1:
            out.append({"calinski_harabasz": None, "davies_bouldin": None})
            continue
        mu = sum(means[j][c] * sizes[j][c] for c in sizes[j]) / n
        b = sum(sizes[j][c] * float(np.sum((means[j][c] - mu) ** 2)) for c in sizes[j])
        ch = 1.0 if w_tot[j] == 0 else (b / (k - 1)) / (w_tot[j] / (n - k))
        cl = sorted(sizes[j])
        dbs = []
        for c in cl:
            worst = 0.0
            for o in cl:
                if o == c:
                    continue
                sep = float(np.sqrt(np.sum((means[j][c] - means[j][o]) ** 2)))
                worst = max(worst, 0.0 if sep == 0 else (scat[j][c] + scat[j][o]) / sep)
            dbs.append(worst)
        out.append({"calinski_harabasz": ch, "davies_bouldin": float(np.mean(dbs))})
    return out
