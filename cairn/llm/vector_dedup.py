"""Near-duplicate vectors by sorted projection passes.

A vector's signs on random directions, written one after the other, form a code; similar vectors agree on most signs. Each
pass has its own directions, sorts the vectors of each label by code and compares every vector with a bounded
number of neighbours. The number of passes grows with the table, so that a pair at the threshold is missed with a
chance below one in a thousand. Verified pairs of all passes are united into components. All links lie inside
components, so each vector's links are then counted exactly by comparing it with all of its component, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import components, saved

COSINE = 0.93
NEIGHBOURS = 1000
CODE_BITS = 60
MISSED = 1e-3


def passes_needed(rows: int, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> int:
    """Passes after which a pair at the threshold has met within the window, but for a chance of ``MISSED``."""
    same_sign = 1 - math.acos(cosine) / math.pi
    signs = max(1.0, math.log2(max(rows, 1) / neighbours) + 1)
    return max(3, math.ceil(math.log(MISSED) / math.log(1 - same_sign ** signs)))


def _unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors scaled to length 1, and their row numbers; a batch's usual size wins, others link apart."""
    vectors = [np.asarray(v, float) if v is not None and None not in v else np.zeros(0) for v in column.to_pylist()]
    rows = [i for i, v in enumerate(vectors) if len(v) and np.isfinite(v).all() and v.any()]
    return np.array(rows, np.int64), np.array([v / np.abs(v).max() for v in map(vectors.__getitem__, rows)] or None, object)


def _codes(passes: int):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _unit_rows(batch.column("embedding"))
            for size in {len(vectors[i]) for i in range(len(rows))}:
                own = [i for i in range(len(rows)) if len(vectors[i]) == size]
                unit = np.array([vectors[i] for i in own], float)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                kept = batch.take(pa.array(rows[own]))
                data = pa.array([v.tobytes() for v in unit], pa.binary())
                for k in range(passes):
                    directions = np.random.Generator(np.random.PCG64([k, size])).standard_normal((size, CODE_BITS))
                    code = (unit @ directions > 0) @ (np.int64(1) << np.arange(CODE_BITS, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays([
                        kept.column("vec_id"), kept.column("label").cast(pa.string()), pa.array(np.full(len(own), size, np.int32)),
                        pa.array(np.full(len(own), k, np.int32)), pa.array(code), data],
                        ["vec_id", "label", "size", "pass", "code", "unit"])
    return coded


def _joined(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link table, the first row of its component."""
    root = np.arange(len(similar))
    while True:
        low = np.where(similar, root[None, :], len(root)).min(axis=1)
        low = np.minimum(low[low], low)
        if (low == root).all():
            return root
        root = low


def _neighbours(cosine: float, neighbours: int):
    """Connect each vector of a sorted partition with the linked ones among the vectors next to it."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            for start in range(0, batch.num_rows, neighbours):
                new = pa.Table.from_batches([batch.slice(start, neighbours)])
                both = pa.concat_tables([before, new]) if before is not None else new
                before = new
                groups = both.select(["pass", "label", "size"]).to_pandas()
                ids = both.column("vec_id").combine_chunks()
                for _, rows in groups.groupby(["pass", "label", "size"], sort=False).indices.items():
                    unit = np.stack([np.frombuffer(x, float) for x in both.column("unit").take(pa.array(rows)).to_pylist()])
                    root = _joined(unit @ unit.T >= cosine)
                    other = np.flatnonzero(root != np.arange(len(root)))
                    if len(other):
                        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[root[other]])), ids.take(pa.array(rows[other]))], ["a", "b"])
    return linked


def _count_links(cosine: float):
    def counted(group: pd.DataFrame) -> pd.DataFrame:
        """Links of the asking vectors with the others of their component in this block."""
        found = []
        for _, part in group.groupby("root", sort=False):
            asks, others = part[part.asks], part[~part.asks]
            if len(asks) and len(others):
                left, right = (np.stack([np.frombuffer(x, float) for x in side.unit]) for side in (asks, others))
                close = left @ right.T >= cosine
                close &= asks.vec_id.to_numpy()[:, None] != others.vec_id.to_numpy()[None, :]
                found.append(pd.DataFrame({"vec_id": asks.vec_id, "n": close.sum(axis=1)}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "n": []})
    return counted


def link_vectors(vectors: DataFrame, cosine: float = COSINE, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of equal, non-null label are linked at a cosine of ``cosine`` or more. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id reachable, ``kept`` marks it. Vectors that are null, empty, zero
    or hold null or non-finite components, and rows without vec_id or label, are linked with nothing. Rows that
    repeat a vec_id stand for one vector, and each gets its result. An empty table gives no rows.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").select("vec_id", "embedding", "label")
    usable = usable.dropDuplicates(["vec_id"])
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, cosine, neighbours)
    kind = dict(vectors.dtypes)["vec_id"]
    order = ["pass", "label", "size", "code", "vec_id"]
    coded = saved(usable.mapInArrow(_codes(passes), f"vec_id {kind}, label string, size int, pass int, code bigint, unit binary"), "codes")
    pairs = coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(cosine, neighbours), f"a {kind}, b {kind}")
    roots = components(pairs)

    sizes = roots.groupBy("root").agg(F.count("*").alias("members"))
    members = saved(roots.join(sizes, "root").join(coded.where("pass = 0").select(F.col("vec_id").alias("node"), "unit"), "node"), "members")
    shared = -(-members.count() // neighbours)  # small components share groups of bounded size
    blocks = F.ceil(F.col("members") / neighbours).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = (members.withColumn("blocks", blocks)
            .withColumn("cell", F.when(F.col("blocks") > 1, F.xxhash64("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(max(shared, 1)))))
            .withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("cell", F.when(F.col("asks"), own).otherwise(F.col("other")).alias("ask_block"),
                    F.when(F.col("asks"), F.col("other")).otherwise(own).alias("block"), F.col("node").alias("vec_id"), "root", "asks", "unit"))
    links = (rows.groupBy("cell", "ask_block", "block").applyInPandas(_count_links(cosine), f"vec_id {kind}, n bigint")
             .groupBy("vec_id").agg(F.sum("n").alias("n_links")))
    found = links.join(roots.select(F.col("node").alias("vec_id"), F.col("root").alias("component_id")), "vec_id")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
