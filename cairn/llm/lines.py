"""Removal of lines that many documents share.

Every task puts the lines of its documents into two Bloom filters: one of lines seen, one of lines seen again. Filters of all
tasks are merged block by block; where two tasks have seen the same bit, it counts as seen again, so no repeated line is
missed. Only lines that the second filter suspects are shuffled, to be counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.text import SPACES, byte_set, joined, lowered, mix, range_hashes, slices, text_buffer

LEAST_DOCUMENTS = 10
FILTER_BITS = 1 << 28
BLOCK_BITS = 1 << 22
_IS_SPACE = byte_set(SPACES)


@dataclass
class Lines:
    """Lines of several texts: their ranges of bytes, and those of their keys, the lines without white space at the ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of each line."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """A hash of each key with A-Z as a-z."""
        return range_hashes(self.data, self.key_starts, self.key_ends, lower=True)

    def characters(self) -> np.ndarray:
        """The number of code points of each key."""
        inner = np.flatnonzero((self.data & 0xC0) == 0x80)
        return self.key_ends - self.key_starts - np.searchsorted(inner, self.key_ends) + np.searchsorted(inner, self.key_starts)


def find_lines(column: pa.Array) -> Lines:
    """The lines of every text; a null or empty text is one empty line."""
    data, bounds = text_buffer(column)
    breaks = np.flatnonzero(data == 10)
    offsets = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    starts = np.empty(offsets[-1], np.int64)
    ends = np.empty(offsets[-1], np.int64)
    is_first, is_last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    is_first[offsets[:-1]] = True
    is_last[offsets[1:] - 1] = True
    starts[is_first], starts[~is_first] = bounds[:-1], breaks + 1
    ends[is_last], ends[~is_last] = bounds[1:], breaks
    inked = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    first_ink = np.append(np.flatnonzero(inked[1:] & ~inked[:-1]), len(data))
    last_ink = np.insert(np.flatnonzero(inked[:-1] & ~inked[1:]), 0, 0)
    # A stretch without white space may reach over the end of a text into the next one.
    key_starts = np.where(inked[starts + 1], starts, first_ink[np.searchsorted(first_ink, np.minimum(starts, len(data)))])
    key_ends = np.where(inked[ends], ends, last_ink[np.searchsorted(last_ink, ends, "right") - 1])
    blank = (key_starts >= ends) | (key_ends <= starts)
    return Lines(data, starts, ends, offsets, np.where(blank, starts, key_starts), np.where(blank, starts, key_ends))


def _distinct(lines: Lines, least_characters: int) -> tuple[np.ndarray, np.ndarray]:
    """Line numbers and hashes of the keys that are long enough, each once per text."""
    hashes = lines.hashes()
    counted = np.flatnonzero(lines.characters() >= least_characters)
    _, once = np.unique(mix(hashes[counted] + mix(lines.owner()[counted].astype(np.uint64))), return_index=True)
    at = np.sort(counted[once])
    return at, hashes[at]


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """Two bits of a filter for each hash."""
    return np.stack([hashes & np.uint64(size - 1), mix(hashes) & np.uint64(size - 1)]).astype(np.int64)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    places = places.ravel()
    np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def _fill(size: int, least_characters: int):
    """The filters of one task, in compressed blocks that hold any bits."""
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, again = np.zeros(size >> 3, np.uint8), np.zeros(size >> 3, np.uint8)
        for batch in slices(batches, "text"):
            _, hashes = _distinct(find_lines(batch.column("text")), least_characters)
            hashes, counts = np.unique(hashes, return_counts=True)
            places = _bits(hashes, size)
            _put(again, places[:, (counts > 1) | _has(seen, places).astype(bool)])
            _put(seen, places)
        blocks = range(0, size >> 3, BLOCK_BITS >> 3)
        used = [at for at in blocks if seen[at:at + (BLOCK_BITS >> 3)].any()]
        yield _packed([(at, seen[at:at + (BLOCK_BITS >> 3)], again[at:at + (BLOCK_BITS >> 3)]) for at in used])
    return filled


def _packed(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    pack = lambda bits: pa.compress(bits.tobytes(), codec="zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([
        pa.array([at for at, _, _ in rows], pa.int64()), pa.array([len(seen) for _, seen, _ in rows], pa.int64()),
        pa.array([pack(seen) for _, seen, _ in rows], pa.binary()), pa.array([pack(again) for _, _, again in rows], pa.binary())],
        ["at", "bytes", "seen", "again"])


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint8)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for at, size, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
            seen, again = _unpacked(seen, size), _unpacked(again, size)
            if at in merged:
                before, twice = merged[at]
                again = again | twice | (seen & before)
                seen = seen | before
            merged[at] = seen, again
    yield _packed([(at, seen, again) for at, (seen, again) in merged.items() if again.any()])


def _suspects(size: int, least_characters: int, seen_again):
    """Lines that the filter takes for repeated, once per text, with a digest of their key."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size >> 3, np.uint8)
        for at, count, packed in seen_again.value:
            bits[at:at + count] = _unpacked(packed, count)
        for batch in slices(batches, "text"):
            lines = find_lines(batch.column("text"))
            at, hashes = _distinct(lines, least_characters)
            suspected = _has(bits, _bits(hashes, size)).astype(bool)
            at, hashes = at[suspected], hashes[suspected]
            data = lowered(lines.data).tobytes()
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest()
                       for a, b in zip(lines.key_starts[at].tolist(), lines.key_ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).take(pa.array(lines.owner()[at])) for c in ("doc_id", "key")),
                pa.array(hashes.view(np.int64)), pa.array(digests, pa.binary())], ["doc_id", "key", "line", "digest"])
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the given lines; of lines in ``first``, the text's first one stays."""
    for batch in slices(batches, "text"):
        lines = find_lines(batch.column("text"))
        hashes = lines.hashes().view(np.int64)
        keep = np.ones(len(hashes), bool)
        blank = lines.key_starts == lines.key_ends
        for text, (common, first) in enumerate(zip(batch.column("common"), batch.column("first"))):
            if common.is_valid:
                a, b = lines.offsets[text], lines.offsets[text + 1]
                drop = np.isin(hashes[a:b], common.values.to_numpy()) & ~blank[a:b]
                own, place = np.unique(hashes[a:b], return_index=True)
                drop[place[np.isin(own, first.values.to_numpy())]] = False
                keep[a:b] = ~drop
        left = np.diff(np.concatenate([[0], np.cumsum(keep)])[lines.offsets])
        total = np.diff(lines.offsets)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(total), pa.array(total - left),
            joined(lines.data, lines.starts, lines.ends, lines.offsets, keep, b"\n").cast(pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept"])


def remove_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = 1,
                        keep_first: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: doc_id, n_lines (before), n_dropped, kept (the other lines, joined by line breaks).

    Lines are compared without white space at their ends and with A-Z as a-z. Those of at least ``least_characters`` code
    points (one or more, so blank lines always stay) that ``least_documents`` (two or more) documents hold go from all of them;
    with ``keep_first``, the first one in the document with the lowest doc_id stays. Null and empty texts are one empty line. Every row counts
    as a document, repeated ones too. Columns other than doc_id and text are not read.

    ``filter_bits`` (a power of two) bounds the filters that a task holds and that are sent to all of them. A filter too small
    for the table suspects more lines than needed, which costs shuffling and never changes the result.
    """
    if least_documents < 2 or least_characters < 1:
        raise ValueError("a common line has at least one character and two documents")
    session, id_type = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    block_type = "at bigint, bytes bigint, seen binary, again binary"
    blocks = docs.select("text").mapInArrow(_fill(filter_bits, least_characters), block_type).repartition("at").mapInArrow(_merge, block_type)
    # At most filter_bits in all, whatever the number of documents.
    seen_again = session.sparkContext.broadcast([tuple(r) for r in blocks.select("at", "bytes", "again").collect()])

    suspects = saved(keyed.mapInArrow(_suspects(filter_bits, least_characters, seen_again),
                                      f"doc_id {id_type}, key bigint, line bigint, digest binary"), "suspected-lines")
    # Stored, so that the join sees its size: few lines are broadcast, and among many a line found everywhere can be split.
    common = saved(suspects.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key")).alias("first"))
                   .where(F.col("n") >= least_documents).select("digest", F.col("first.key").alias("first_key")), "common-lines")
    is_first = F.lit(keep_first) & (F.col("key") == F.col("first_key"))
    found = (suspects.join(common, "digest").groupBy("key")
             .agg(F.collect_set("line").alias("common"), F.collect_set(F.when(is_first, F.col("line"))).alias("first")))
    return (keyed.join(found, "key", "left").select("doc_id", "text", "common", "first")
            .mapInArrow(_cut, f"doc_id {id_type}, n_lines bigint, n_dropped bigint, kept string"))
