"""Removal of word passages that occur more than once, by seeds and extension.

Every window of 35 words is represented by one seed, the run of a few words in it with the lowest hash (winnowing), so
equal windows have equal seeds at equal distances. Consecutive windows with the same seed form a stretch. Stretches meet
on their seeds: a seed found once means that none of its windows repeats; where the words extended to both ends of
the stretch agree, all of its windows repeat; only stretches that agree in part, at the ends of a repeated
passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.text import Words, _power_tables, find_words, mix, sequence_hashes, slices

WINDOW = 35
SEED_WORDS = 6


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, where its lowest one is (the first of equals)."""
    best, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = best[:-step], best[step:]
        best = np.where(values[b] < values[a], b, a)
        size += step
    return best


def stretches(words: Words, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Stretches of windows with a common seed: text number, first window, number of windows, seed, hash of all words."""
    total = len(words.hashes)
    if total < window:
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "count": none, "seed": none, "words": none}
    seeds = sequence_hashes(words.hashes, SEED_WORDS)
    low = _lowest(seeds, window - SEED_WORDS + 1)
    owner = words.owner()
    starts = np.flatnonzero(owner[:total - window + 1] == owner[window - 1:])
    new = np.ones(len(starts), bool)
    new[1:] = (low[starts[1:]] != low[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
    first = starts[new]
    count = np.diff(np.append(np.flatnonzero(new), len(starts)))
    powers, inverse = _power_tables(total + 1)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(words.hashes * powers[:total], out=sums[1:])
    shape = ((low[first] - first) * window + count).astype(np.uint64)
    all_words = mix((sums[first + count + window - 1] - sums[first]) * inverse[first] + mix(shape))
    return {"text": owner[first], "first": first - words.offsets[owner[first]], "count": count,
            "seed": seeds[low[first]].view(np.int64), "words": all_words.view(np.int64)}


def _find(window: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            s = stretches(find_words(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(s["text"])), pa.array(s["first"].astype(np.int32)),
                pa.array(s["count"].astype(np.int32)), pa.array(s["seed"]), pa.array(s["words"])],
                ["key", "first", "count", "seed", "words"])
    return found


def _single_windows(window: int):
    """Hashes of the windows of given stretches of each text."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            runs = sequence_hashes(words.hashes, window).view(np.int64)
            lists = batch.column("parts")
            parts = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            first, count, seed, n = (parts.field(c).to_numpy() for c in ("first", "count", "seed", "n"))
            each = np.repeat(np.arange(len(count)), count)
            at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(owner[each])), pa.array(at.astype(np.int32)), pa.array(seed[each]),
                pa.array(runs[words.offsets[owner[each]] + at]), pa.array(n[each])], ["key", "at", "seed", "words", "n"])
    return found


def _cut(window: int):
    """Texts without the words covered by the given windows."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            lists = batch.column("parts")
            parts, lengths = lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()
            begin = np.repeat(words.offsets[:-1], lengths) + parts.field("first").to_numpy()
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + parts.field("count").to_numpy() + window - 1, -1)
            stays = np.cumsum(change[:-1]) == 0
            data, texts = words.data.tobytes(), []
            for a, b in zip(words.offsets, words.offsets[1:]):
                keep = stays[a:b]
                texts.append(b" ".join([data[x:y] for x, y in zip(words.starts[a:b][keep].tolist(), words.ends[a:b][keep].tolist())]))
            total = np.diff(words.offsets)
            left = np.diff(np.concatenate([[0], np.cumsum(stays)])[words.offsets])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), pa.array(total - left),
                                              pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    return kept


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the words left, joined by single spaces).

    A word goes when it lies in a run of ``window`` words that also starts anywhere else, in another document or in the
    same one; every occurrence goes, the first included. Null and empty texts have no words and keep the empty text.
    Rows that repeat a document repeat its passages. Columns other than doc_id and text are not read.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    found = keyed.select("key", "text").mapInArrow(_find(window), "key bigint, first int, count int, seed bigint, words bigint")
    seeds = saved(found.groupBy("seed").agg(F.count("*").alias("n"), F.min("words").alias("low"), F.max("words").alias("high"))
                  .where("n > 1").select("seed", (F.col("low") == F.col("high")).alias("alike")), "seeds")
    shared = saved(found.join(seeds, "seed"), "stretches")

    kinds = saved(shared.where("not alike").groupBy("seed", "words")
                  .agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "count")).alias("one")), "kinds")
    asked = (kinds.select("one.key", F.struct("one.first", "one.count", "seed", "n").alias("part"))
             .groupBy("key").agg(F.collect_list("part").alias("parts")))
    windows = saved(keyed.select("key", "text").join(asked, "key").mapInArrow(
        _single_windows(window), "key bigint, at int, seed bigint, words bigint, n bigint"), "windows")
    again = saved(windows.groupBy("seed", "words").agg(F.sum("n").alias("n")).where("n > 1").select("seed", "words"), "again")

    whole = shared.where("alike").select("key", "first", "count").union(
        shared.where("not alike").join(kinds.where("n > 1").select("seed", "words"), ["seed", "words"])
        .select("key", "first", "count"))
    partly = windows.where("n = 1").join(again, ["seed", "words"]).select("key", F.col("at").alias("first"), F.lit(1).alias("count"))
    covered = whole.union(partly).groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("parts"))
    id_type = dict(docs.dtypes)["doc_id"]
    return (keyed.join(covered, "key", "left").select("doc_id", "text", "parts")
            .mapInArrow(_cut(window), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string"))
