"""Near-duplicate documents by one-permutation MinHash with banded buckets.

One hash per shingle fills all the bins of a signature; an empty bin borrows from a full one, in an order of its own
that is the same for every document (optimal densification). Four bins form a band, and documents that agree on a
band share a bucket. Within a bucket every member is compared with one centre only, so a bucket of n documents
gives n - 1 candidates. Where that leaves a bucket in several components, the members outside its largest component
are compared with the others in bounded blocks, and only links that join components leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import components, saved
from cairn.llm.numbering import document_key
from cairn.llm.text import find_words, mix, sequence_hashes, slices

WORDS = 5
PERCENT = 75
BINS = 128
ROWS_PER_BAND = 4
BLOCK = 2000

_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BORROW = np.array([np.random.Generator(np.random.PCG64(i)).permutation(BINS) for i in range(BINS)])


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text of one to four words has its whole word sequence as its only shingle; one without words has none.
    """
    words = find_words(column, lower=True)
    runs = sequence_hashes(words.hashes, WORDS)
    sets = []
    for a, b in zip(words.offsets, words.offsets[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            sets.append(mix(sequence_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a)) if b > a else runs[:0])
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the densified signature of a sorted, non-empty shingle set."""
    bins = (shingles >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    full = np.zeros(BINS, bool)
    lowest = np.zeros(BINS, np.uint64)
    full[bins[first]] = True
    lowest[bins[first]] = shingles[first]
    if len(first) < BINS:
        empty = np.flatnonzero(~full)
        order = _BORROW[empty]
        lowest[empty] = lowest[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    bands = lowest.reshape(-1, ROWS_PER_BAND)
    keys = np.arange(len(bands), dtype=np.uint64) + np.uint64(1)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _identity(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("fetch"),
            pa.array([_identity(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "fetch", "node", "n_shingles", "bands"])


def _fetched_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([
            pa.array([_identity(s) for s in sets], pa.binary()),
            pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _similar(common: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (size + other - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        left, right = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("left", "right"))
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
        keep = _similar(common, np.array([len(x) for x in left], np.int64), np.array([len(x) for x in right], np.int64))
        yield batch.select(["a", "b"]).filter(pa.array(keep.astype(bool)))


def _bridges(group: pd.DataFrame) -> pd.DataFrame:
    """Links between components within one block of a bucket: at most one for each pair of component and member."""
    asked, others = group[group.asks], group[~group.asks]
    none = pd.DataFrame({"a": [], "b": []})
    if not len(asked) or not len(others):
        return none
    sets = [[np.frombuffer(x, np.uint64) for x in side.shingles] for side in (asked, others)]
    flat = [np.concatenate(x) for x in sets]
    shared = np.intersect1d(*flat)
    common = np.zeros((len(asked), len(others)), np.float32)
    owners = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in sets]
    places = [np.searchsorted(shared, x) for x in flat]
    known = [(p < len(shared)) & (shared[np.minimum(p, len(shared) - 1)] == x) if len(shared) else np.zeros(len(x), bool)
             for p, x in zip(places, flat)]
    for start in range(0, len(shared), 4096):
        parts = []
        for owner, place, ok, x in zip(owners, places, known, sets):
            ok = ok & (place >= start) & (place < start + 4096)
            part = np.zeros((len(x), 4096), np.float32)
            part[owner[ok], place[ok] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    sizes = [np.array([len(y) for y in x]) for x in sets]
    linked = _similar(common.astype(np.int64), sizes[0][:, None], sizes[1][None, :])
    linked &= asked.root.to_numpy()[:, None] != others.root.to_numpy()[None, :]
    i, j = np.nonzero(linked)
    found = pd.DataFrame({"a": asked.node.to_numpy()[i], "b": others.node.to_numpy()[j],
                          "root": others.root.to_numpy()[j]})
    return found.drop_duplicates(["a", "root"])[["a", "b"]] if len(found) else none


def _remaining_links(buckets: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that the comparison with centres missed: between components that meet in a bucket of three or more."""
    members = saved(buckets.where("size > 2").join(roots, "node", "left")
                    .select("bucket", "node", F.coalesce("root", "node").alias("root")), "members")
    parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("size"),
                                           F.count("*").alias("parts"))
               .where("parts > 1").select("bucket", F.col("top.root").alias("main"),
                                          F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (members.join(largest, "bucket").join(sets, "node")
            .withColumn("asks", F.explode(F.when(F.col("root") == F.col("main"), F.array(F.lit(False)))
                                          .otherwise(F.array(F.lit(True), F.lit(False)))))
            .withColumn("other", F.explode(every))
            .withColumn("ask_block", F.when(F.col("asks"), own).otherwise(F.col("other")))
            .withColumn("block", F.when(F.col("asks"), F.col("other")).otherwise(own)))
    kind = dict(sets.dtypes)["node"]
    return (rows.select("bucket", "ask_block", "block", "node", "root", "asks", "shingles")
            .groupBy("bucket", "ask_block", "block").applyInPandas(_bridges, f"a {kind}, b {kind}").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct five-word shingles, A-Z in lower case, overlap by 75 % or more
    of their union. ``component_id`` is the smallest doc_id reachable through links; ``kept`` marks that document.

    Null, empty and blank texts have no shingles and are linked with nothing; texts of fewer than five words match
    only texts of the same words. Rows that repeat a doc_id are returned as often as they come. Rows without doc_id take
    part in links, are never kept when linked to a document with an id, and are kept when they have none.
    An empty table gives no rows; columns other than doc_id and text are not read.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    keyed = docs.select("doc_id", "text", document_key().alias("fetch"))
    seen = saved(keyed.mapInArrow(_signatures, f"doc_id {id_type}, fetch bigint, node binary, n_shingles bigint, "
                                               "bands array<bigint>"), "signatures")
    first = saved(seen.where("node is not null").groupBy("node")
                  .agg(F.min("doc_id").alias("first_id"), F.min("fetch").alias("fetch"), F.min("bands").alias("bands"),
                       F.first("n_shingles").alias("n")), "sets")
    slots = first.select("node", "n", F.explode("bands").alias("bucket"))
    centres = slots.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    buckets = saved(slots.join(centres, "bucket"), "buckets")

    wanted = buckets.select("node").distinct().join(first.select("node", "fetch"), "node").select("fetch").distinct()
    sets = saved(keyed.join(wanted, "fetch", "left_semi").select("text").mapInArrow(
        _fetched_sets, "node binary, shingles binary").dropDuplicates(["node"]), "shingles")

    sizes = first.select(F.col("node").alias("centre"), F.col("n").alias("centre_n"))
    pairs = (buckets.where("node != centre").select("node", "n", "centre").distinct().join(sizes, "centre")
             .where(100 * F.least("n", "centre_n") >= PERCENT * F.greatest("n", "centre_n")))
    links = saved(pairs.select(F.col("centre").alias("a"), F.col("node").alias("b"))
                  .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                  .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
                  .mapInArrow(_confirmed, "a binary, b binary"), "links")
    links = links.union(_remaining_links(buckets, components(links), sets))

    roots = components(links)
    names = roots.join(first.select("node", "first_id"), "node")
    lowest = names.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = saved(first.select("node", "first_id").join(names.select("node", "root").join(lowest, "root"), "node", "left")
                    .select("node", F.coalesce("component_id", "first_id").alias("component_id")), "components")
    return (seen.select("doc_id", "n_shingles", "node").join(grouped, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near-duplicates; all columns are kept.

    Of rows that repeat the doc_id of a kept document, one stays. Rows without doc_id stay unless they are linked to a
    document that has one; of several that are linked only among themselves, all stay.
    """
    found = near_duplicates(docs)
    dropped = found.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    rest = docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    return rest.where("doc_id is not null").dropDuplicates(["doc_id"]).union(rest.where("doc_id is null"))
