"""Search for benchmark items in training documents with a BM25 index of the items and block-max pruning.

Each passage of a document is a query. Items are indexed in parts of up to 64 words; a part's BM25 score is divided by
the score it gets from its own words, so 1 means that all of them occur in the passage. Frequent words are set aside
as long as they cannot make up half of the threshold for any part. For the other words, each block of parts has an
upper bound per word, and a passage is scored exactly only against blocks whose bounds add up to the threshold.
A retrieved item counts as leaked when enough of its question and of its answer occur there word for word, whatever the
case and punctuation. Items of fewer than eight words count only when they occur whole. In scripts without spaces between
words, every character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.text import Words, find_words, plain, sequence_hashes, slices

PART_WORDS = 64
THRESHOLD = 0.5
QUESTION_OVERLAP = 0.75
ANSWER_OVERLAP = 0.5
SHORTEST_ITEM = 8
SHINGLE = 5
BLOCK_PARTS = 2
INDEX_BYTES = 8 << 20
K1, B = 1.2, 0.75

_SENTENCE_END = re.compile(r"[.?!:;\n]\s+(?=\S)|[。？！：；｡]\s*(?=\S)")
#: Letters of scripts without spaces between words, and spaces and punctuation outside ASCII.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_SIGNS = (r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{200B}\x{2010}-\x{205F}\x{3000}-\x{3003}\x{3008}-\x{3020}\x{3030}\x{30FB}"
          r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")


def _spaced(column: pa.Array) -> pa.Array:
    """The texts with spaces around every character that is a word of its own, and in place of punctuation outside ASCII."""
    for pattern, spaced in ((_SIGNS, " "), (_UNSPACED, r" \0 ")):
        if pc.any(pc.match_substring_regex(column, pattern)).as_py():
            column = pc.replace_substring_regex(column, pattern, spaced)
    return column


def _words(column: pa.Array) -> Words:
    """Words in lower case and without punctuation."""
    return find_words(plain(_spaced(pc.utf8_lower(column.cast(pa.large_string())))))


def _hashes(text: str) -> np.ndarray:
    return _words(pa.array([text])).hashes


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(sequence_hashes(words, size))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentences of eight words or more, and what comes before; one sentence is both."""
    for end in reversed([m.end() for m in _SENTENCE_END.finditer(text)]):
        if len(_spaced(pa.array([text[end:]]))[0].as_py().split()) >= SHORTEST_ITEM:
            return text[:end], text[end:]
    return text, text


class ItemIndex:
    """Inverted index of benchmark items with impacts scaled to each part's own score."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.items = []
        self.short: dict[int, dict[int, list]] = {}
        parts: list[tuple[int, np.ndarray]] = []
        for item, text in items:
            words = _hashes(text or "")
            if len(words) < SHORTEST_ITEM:
                if len(words):
                    self.short.setdefault(len(words), {}).setdefault(int(sequence_hashes(words, len(words))[0]), []).append(item)
                continue
            answers = [_hashes(x) for x in split_item(text)]
            self.items.append((item, len(words), [(min(SHINGLE, len(x)), _shingles(x, min(SHINGLE, len(x)))) for x in answers]))
            parts += [(len(self.items) - 1, x) for x in np.array_split(words, -(-len(words) // PART_WORDS))]
        self.part_item = [item for item, _ in parts]
        counted = [np.unique(words, return_counts=True) for _, words in parts]
        self.terms, df = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)]), return_counts=True)
        idf = np.log(1 + (len(parts) - df + 0.5) / (df + 0.5))
        mean = np.mean([len(words) for _, words in parts]) if parts else 1
        self.impacts = []
        for (terms, tf), (_, words) in zip(counted, parts):
            weight = idf[np.searchsorted(self.terms, terms)] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
            self.impacts.append((terms, weight / weight.sum()))
        self._bound(df)

    def _bound(self, df: np.ndarray) -> None:
        """Set frequent words aside, and find every other word's highest impact in each block of parts."""
        part = np.repeat(np.arange(len(self.impacts)), [len(t) for t, _ in self.impacts]) if self.impacts else np.zeros(0, int)
        term = np.searchsorted(self.terms, np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in self.impacts)]))
        impact = np.concatenate([np.zeros(0), *(w for _, w in self.impacts)])
        by_term = np.argsort(term, kind="stable")
        at = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(self.terms)))])
        aside = np.zeros(len(self.impacts))
        frequent = np.zeros(len(self.terms), bool)
        for t in np.argsort(-df, kind="stable"):
            rows = by_term[at[t]:at[t + 1]]
            if len(rows) < 2 or (aside[part[rows]] + impact[rows]).max() > THRESHOLD / 2:
                break
            aside[part[rows]] += impact[rows]
            frequent[t] = True
        self.blocks = -(-len(self.impacts) // BLOCK_PARTS)
        self.needed = np.full(self.blocks, THRESHOLD)
        np.minimum.at(self.needed, np.arange(len(aside)) // BLOCK_PARTS, THRESHOLD - aside - 1e-9)
        rare = ~frequent[term]
        keys, inverse = np.unique(term[rare] * max(self.blocks, 1) + part[rare] // BLOCK_PARTS, return_inverse=True)
        self.bound = np.zeros(len(keys))
        np.maximum.at(self.bound, inverse, impact[rare])
        self.bound_block = keys % max(self.blocks, 1)
        self.bound_at = np.searchsorted(keys // max(self.blocks, 1), np.arange(len(self.terms) + 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms[~frequent] >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Passages and blocks that may score: text number, first word, end word, block."""
        lengths = np.diff(words.offsets)
        halves = -(-lengths // PART_WORDS)
        first_half = np.concatenate([[0], np.cumsum(halves)])
        hit = np.flatnonzero(self.maybe[(words.hashes >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, words.hashes[hit]), len(self.terms) - 1)
        true = self.terms[term] == words.hashes[hit]
        hit, term = hit[true], term[true]
        owner = np.searchsorted(words.offsets, hit, side="right") - 1
        half = first_half[owner] + (hit - words.offsets[owner]) // PART_WORDS
        half, term = np.divmod(np.unique(half * len(self.terms) + term), len(self.terms))
        count = self.bound_at[term + 1] - self.bound_at[term]
        entry = np.repeat(self.bound_at[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        size = int(first_half[-1]) * self.blocks
        upper = np.bincount(np.repeat(half, count) * self.blocks + self.bound_block[entry], self.bound[entry], size)
        upper = upper.reshape(-1, self.blocks)
        text = np.repeat(np.arange(len(lengths)), halves)
        both = upper.copy()
        joined = text[1:] == text[:-1]
        both[:-1][joined] += upper[1:][joined]
        for h, block in zip(*np.nonzero(both >= self.needed)):
            start = words.offsets[text[h]] + (h - first_half[text[h]]) * PART_WORDS
            yield text[h], start, min(start + 2 * PART_WORDS, words.offsets[text[h] + 1]), block

    def whole(self, words: Words) -> set[tuple[int, object]]:
        """Short items that occur word for word: text number, item."""
        found = set()
        for length, items in self.short.items():
            known, runs = np.sort(np.array([*items], np.uint64)), sequence_hashes(words.hashes, length)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
            text = np.searchsorted(words.offsets, at, side="right") - 1
            inside = at + length <= words.offsets[text + 1]
            found |= {(t, item) for t, run in zip(text[inside].tolist(), runs[at[inside]].tolist()) for item in items[run]}
        return found

    def search(self, column: pa.Array) -> list[tuple[int, object, float, float, float]]:
        """Leaked items of each text: text number, item, best score, and the overlap of question and answer."""
        words, found = _words(column), {}
        short = [(text, item, 1.0, 1.0, 1.0) for text, item in self.whole(words)]
        if not self.items:
            return short
        for text, start, end, block in self.candidates(words):
            passage = np.unique(words.hashes[start:end])
            for part in range(block * BLOCK_PARTS, min((block + 1) * BLOCK_PARTS, len(self.impacts))):
                terms, impact = self.impacts[part]
                at = np.minimum(np.searchsorted(passage, terms), len(passage) - 1)
                score = float(impact[passage[at] == terms].sum())
                key = text, self.part_item[part]
                if score < THRESHOLD - 1e-9:
                    continue
                _, length, sides = self.items[key[1]]
                near = words.hashes[max(words.offsets[text], start - length):min(words.offsets[text + 1], end + length)]
                overlap = [float(np.isin(x, _shingles(near, n)).mean()) for n, x in sides]
                found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *overlap))
        return short + [(text, self.items[item][0], *x) for (text, item), x in found.items()
                        if x[1] >= QUESTION_OVERLAP and x[2] >= ANSWER_OVERLAP]


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of up to about 8 MB of item text each, one after the other, so none grows with the benchmark."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // INDEX_BYTES)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()
        yield ItemIndex(sorted(((r.item_id, r.text) for r in rows), key=lambda x: (x[0] is None, x[0], x[1])))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, score, question_overlap, answer_overlap.

    ``benchmark`` has item_id and text. Items without words are not searched for; items of fewer than eight words must
    occur whole, so an item of one common word is found in every document with that word. Documents without text contain none. Rows that repeat a document are reported each. With an
    empty table on either side the result is empty; columns other than the named ones are not read.
    """
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, score double, "
              "question_overlap double, answer_overlap double")
    result = docs.sparkSession.createDataFrame([], schema)
    names = result.columns
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def searched(batches, shared=shared):
            for batch in slices(batches, "text"):
                ids = batch.column("doc_id").to_pylist()
                found = shared.value.search(batch.column("text"))
                yield from pa.Table.from_pandas(pd.DataFrame([(ids[t], *x) for t, *x in found], columns=names, dtype=object),
                                                pa.schema([(n, t) for n, t in zip(names, (
                                                    batch.column("doc_id").type, pa.int64() if not found else pa.scalar(found[0][1]).type,
                                                    *[pa.float64()] * 3))]), preserve_index=False).to_batches()

        result = result.union(docs.select("doc_id", "text").mapInArrow(searched, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns unchanged, without a shuffle."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for batch in slices(batches, "text"):
                leaked = np.zeros(batch.num_rows, bool)
                leaked[[found[0] for found in shared.value.search(batch.column("text"))]] = True
                yield batch.filter(pa.array(~leaked))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
