"""Phrases whose words stand together more often than their parts would by chance.

Each word starts one window of up to five words, padded with nulls where its piece of text ends. Only these longest windows
are counted; a ROLLUP over their columns adds them up to the counts of all shorter phrases, since a phrase of k words starts
exactly the windows that have it as their first k columns.

A phrase can't occur more often than a shorter one in it. Two earlier readings therefore count words and pairs, then the longer
phrases made of frequent pairs, in tables of fixed size, where different ones may share a place and so never come out too
low. Windows end where the phrase so far can't reach the least count. That changes no count which is asked for, and leaves far
fewer different windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.text import Words, byte_set, find_words, lowered, mix, slices

WORDS = 5
LEAST_COUNT = 100
BREAKS = b".,;:!?\n\v\f\r"
COUNTERS = 1 << 24
BLOCK = 1 << 18
CHUNK_BYTES = 8 << 20
HELD_ROWS = 1 << 20
_IS_BREAK = byte_set(BREAKS)
_IS_SPACE = byte_set(b" \t" + BREAKS)
_COLUMNS = [f"w{i}" for i in range(1, WORDS + 1)]


def _words_and_joints(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words in lower case, their hashes by language, and whether each stands in one piece with the next word."""
    words = find_words(batch.column("text"), lower=True, is_space=_IS_SPACE)
    owner = words.owner()
    piece = np.searchsorted(np.flatnonzero(_IS_BREAK[words.data]), words.starts)
    joint = np.zeros(len(owner), bool)
    joint[:-1] = (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1])
    language = mix(batch.column("language").to_numpy().view(np.uint64))
    return words, words.hashes + language[owner], joint


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A code for each word with the next one."""
    return mix(np.append(hashes[:-1] * np.uint64(3) + mix(hashes[1:]), np.uint64(0)))


def _places(codes: np.ndarray, counters: int) -> np.ndarray:
    return (mix(codes) & np.uint64(counters - 1)).astype(np.int64)


def _longer(hashes: np.ndarray, goes_on: np.ndarray, counters: int, often: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For three words and more: the length, where phrases start whose pairs are frequent, and the places that count them.

    With ``often``, only phrases whose places are marked in it, at this length and at the shorter ones.
    """
    starts = np.flatnonzero(goes_on)
    codes = _pairs(hashes)[starts]
    for k in range(3, WORDS + 1):
        longer = goes_on[starts + k - 2]
        starts = starts[longer]
        codes = mix(codes[longer] * np.uint64(7) + hashes[starts + k - 1])
        places = _places(codes, counters)
        if often is not None:
            kept = often[places]
            starts, codes, places = starts[kept], codes[kept], places[kept]
        yield k, starts, places


def _count(counters: int, pairs=None):
    """The counts of one task in blocks: of words and pairs, or of longer phrases once ``pairs`` tells which pairs are frequent."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        frequent = None if pairs is None else _table(pairs, counters)
        for batch in slices(batches, "text"):
            _, hashes, joint = _words_and_joints(batch)
            if not len(hashes):
                continue
            pair = _places(_pairs(hashes), counters)
            if frequent is None:
                np.add.at(counts, _places(hashes, counters), np.uint32(1))
                np.add.at(counts, pair[joint], np.uint32(1))
            else:
                for _, _, places in _longer(hashes, joint & frequent[pair], counters):
                    np.add.at(counts, places, np.uint32(1))
        for at in range(0, counters, BLOCK):
            part = counts[at:at + BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([_pack(part)], pa.binary())], ["at", "counts"])
    return counted


def _pack(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def _often(least: int, counters: int):
    """For each block, the bits of the places counted at least so often by all tasks together."""
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        size = min(BLOCK, counters)
        for batch in batches:
            for at, packed in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint32)
                totals[at] = np.minimum(totals.get(at, 0) + counts.astype(np.int64), least)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(
            [np.packbits(t >= least).tobytes() for t in totals.values()], pa.binary())], ["at", "often"])
    return often


def _table(often, counters: int) -> np.ndarray:
    """The places marked in a broadcast of blocks of bits."""
    table = np.zeros(counters, bool)
    for at, bits in often.value:
        part = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)[:counters]
        table[at:at + len(part)] = part
    return table


def _summed(windows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = ["lang", *_COLUMNS]
    table = pa.Table.from_batches(windows).group_by(keys).aggregate([("n", "sum")])
    return table.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def _windows(counters: int, pairs, phrases):
    """Different windows of each task, with their number; columns after the end of a window are null."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in of_stretches(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows > HELD_ROWS:
                held = _summed(held)
                if sum(b.num_rows for b in held) > HELD_ROWS // 2:
                    yield from held
                    held = []
                rows = sum(b.num_rows for b in held)
        if held:
            yield from _summed(held)

    def of_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, longer = _table(pairs, counters), _table(phrases, counters)
        for batch in slices(batches, "text", CHUNK_BYTES):
            words, hashes, joint = _words_and_joints(batch)
            if not len(hashes):
                continue
            _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            word = word.astype(np.int32)
            goes_on = joint & frequent[_places(_pairs(hashes), counters)]
            window = np.full((WORDS, len(hashes)), -1, np.int32)
            window[0] = np.where(frequent[_places(hashes, counters)], word, -1)
            window[1, :-1] = np.where(goes_on[:-1], word[1:], -1)
            for k, starts, _ in _longer(hashes, goes_on, counters, longer):
                window[k - 1, starts] = word[starts + k - 1]
            key = mix(hashes - words.hashes)  # the language
            for column in window:
                key = mix(key * np.uint64(7) + column.astype(np.uint64))
            _, one, count = np.unique(key, return_index=True, return_counts=True)
            data = lowered(words.data)
            names = pa.array([data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[first])], pa.binary()).cast(pa.string())
            owner = words.owner()[one]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner)),
                 *(names.take(pa.array(c[one], mask=c[one] < 0)) for c in window), pa.array(count)], ["lang", *_COLUMNS, "n"])
    return found


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, counters: int = COUNTERS) -> DataFrame:
    """Rows (lang, words, a): how often each phrase of one to five words occurs, for those that do at least ``least`` times.

    One more row per language, with no words, counts all its words.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("language", F.xxhash64("lang"))

    def often(count) -> Broadcast:
        blocks = texts.mapInArrow(count, "at bigint, counts binary").repartition("at").mapInArrow(_often(least, counters), "at bigint, often binary")
        # One bit for each counter, whatever the number of documents.
        return docs.sparkSession.sparkContext.broadcast([tuple(r) for r in blocks.collect()])

    pairs = often(_count(counters))
    phrases = often(_count(counters, pairs))
    columns = ", ".join(f"{c} string" for c in _COLUMNS)
    windows = texts.mapInArrow(_windows(counters, pairs, phrases), f"lang string, {columns}, n bigint")
    distinct = windows.groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))
    sums = distinct.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("a"), F.grouping_id().alias("summed"))
    length = WORDS - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    words = F.array_compact(F.array(*_COLUMNS))
    return (sums.withColumn("k", length).withColumn("words", words)
            .where((F.col("k") >= 0) & (F.size("words") == F.col("k")) & ((F.col("k") == 0) | (F.col("a") >= least)))
            .select("lang", "words", "a"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, contained_percent: int = 100,
                 counters: int = COUNTERS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are compared with A-Z as a-z and cut into pieces at punctuation and line ends; a phrase is two to five words in a row
    within a piece, found ``least`` times or more (a). Cut in two, its parts occur l and r times; among the language's n words
    chance would join them l * r / n times. The score is 1000 times a over that, rounded down, for the cut where it is lowest
    (the earliest of equals). A phrase is left out if a longer one contains it and occurs at least ``contained_percent`` % as often.
    Ties go to the more frequent phrase, then by the phrase's bytes. A null language counts as ``und``; null and empty texts
    have no words. Repeated rows count again. Columns other than text and lang are not read.

    ``counters`` (a power of two) sizes the tables that leave out rare phrases early; it affects speed, never results.
    """
    counts = saved(phrase_counts(docs, least, counters), "phrase-counts")
    phrases = counts.where(F.size("words") > 1)
    parts = counts.where(F.size("words") > 0).select("lang", F.col("words").alias("part"), F.col("a").alias("times"))
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    scored = (cuts.withColumn("part", F.slice("words", 1, F.col("k"))).join(parts.withColumnRenamed("times", "l"), ["lang", "part"])
              .withColumn("part", F.slice("words", F.col("k") + 1, F.size("words"))).join(parts.withColumnRenamed("times", "r"), ["lang", "part"])
              .join(F.broadcast(counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))), "lang")
              .withColumn("thousandfold", (F.col("a") * 1000).cast("decimal(19,0)"))
              .withColumn("score", F.expr("(thousandfold * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    best = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select("lang", "words", "best.*")

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    contained = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
                 .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    left = (best.join(contained, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
            .withColumn("phrase", F.array_join("words", " ")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within parts of each language, so that no task sorts all phrases of one.
    some = (left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    return (some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
