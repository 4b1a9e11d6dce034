"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other alphabets to Latin ones, and digits or signs that stand
for letters to those letters. The lexicon holds word beginnings that mark toxic documents among labelled ones,
weighted by their log odds, and phrases in which such a word is harmless. A document's score sets the summed weight
of its matches against its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.text import slices

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans("авеіјкмнорсѕтухԁɡαβεικνορτυχ",
                            "abeijkmhopcstyxdgabeikvoptux")
#: Digits and signs written in place of letters; "!" only before another letter, as it ends sentences too.
_DIGITS = str.maketrans("013457@$", "oieastas")
_MARKS = re.compile(r"!+(?=[^\W_])")
_GAPS = re.compile(r"[\W_]+")

SAMPLE_DOCS = 20_000
SHORTEST, LONGEST = 3, 14
EVIDENCE = 25.0
PURITY = 0.9


def fold(text: str | None) -> str:
    """Lower-case words joined by single spaces, with a space on either side, look-alikes and digits folded."""
    folded = (text or "").lower().translate(_LOOKALIKES).translate(_DIGITS)
    folded = _MARKS.sub(lambda found: "i" * len(found[0]), folded)
    return f" {_GAPS.sub(' ', folded).strip()} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings and harmless phrases, and the calibration of matches against length."""

    words: dict[str, float]
    harmless: tuple[str, ...] = ()
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for word, weight in self.words.items():
            found.add_word(f" {word}", weight)
        for phrase in self.harmless:
            inside = sum(w for word, w in self.words.items() if f" {word}" in f" {phrase}")
            if inside:
                found.add_word(f" {phrase} ", -inside)
        if not len(found):
            return None
        found.make_automaton()
        return found

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability of a toxic label from the summed weight of matches and the number of words."""
        a, b, c = self.calibration
        return 1 / (1 + np.exp(-(a + b * np.log1p(np.maximum(weight, 0)) + c * np.log1p(words))))


def _measure(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    automaton = model.automaton()
    weights, lengths = np.zeros(len(column)), np.zeros(len(column))
    for i, text in enumerate(column.to_pylist()):
        text = fold(text)
        lengths[i] = text.count(" ") - 1
        if automaton is not None:
            weights[i] = sum(weight for _, weight in automaton.iter(text))
    return weights, lengths


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other documents of a batch a word with each beginning occurs."""
    for batch in slices(batches, "text", 8 << 20):
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update({w[:k] for w in set(fold(text).split()) for k in range(SHORTEST, min(len(w), LONGEST) + 1)})
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64())
                                                                        for c in (counts[1], counts[0]))],
                                         ["word", "toxic", "other"])


def _choose(counts: dict[str, tuple[int, int]], toxic: int, other: int) -> dict[str, float]:
    """The shortest beginnings found nearly only in toxic documents, however rare, each grown while it stays as frequent."""
    pure = {w for w, (t, o) in counts.items() if t >= PURITY * (t + o)}
    chosen: dict[str, float] = {}
    for word in sorted(pure, key=lambda w: (len(w), w)):
        if any(word[:k] in pure for k in range(SHORTEST, len(word))):
            continue
        support = counts[word][0]
        while longer := [w for w in counts if len(w) == len(word) + 1 and w.startswith(word) and counts[w][0] >= 0.9 * support]:
            word = longer[0]
        t, o = counts[word]
        chosen[word] = math.log((t + 0.5) / (toxic + 1)) - math.log((o + 0.5) / (other + 1))
    return chosen


def _calibrate(weight: np.ndarray, words: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on the logarithms of matched weight and length, by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(label)), np.log1p(np.maximum(weight, 0)), np.log1p(words)])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta += np.linalg.solve(hessian, x.T @ (label - p) - 0.1 * beta)
    return tuple(float(b) for b in beta)


def learn(docs: DataFrame, labels: DataFrame, harmless: tuple[str, ...] = (), sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit lexicon and calibration to labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); null labels and ids are ignored. At most ``sample_docs`` labelled documents
    are used, chosen by a hash of their ids; only word counts and one number pair per sampled document reach the
    driver. Phrases in ``harmless`` cancel the matches inside them; two-word phrases that contain a match and occur in
    five or more other documents, but in no toxic one, are added to them. Without usable labels every score is 0.5.
    """
    labelled = labels.where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", F.col("toxic").cast("int"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    try:
        totals = dict(sample.groupBy("toxic").count().collect())
        toxic, other = totals.get(1, 0), totals.get(0, 0)
        if not toxic or not other:
            return ToxicityModel({})
        t, o = F.col("toxic"), F.col("other")
        share = toxic / (toxic + other)
        # Twice the log likelihood ratio of the counts against the overall share of toxic documents.
        surprise = 2 * (t * F.log(t / (t + o) / share) + F.when(o > 0, o * F.log(o / (t + o) / (1 - share))).otherwise(0))
        counted = (sample.mapInArrow(_beginnings, "word string, toxic bigint, other bigint")
                   .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                   .where((t > 0) & (t / (t + o) > share) & (surprise >= EVIDENCE)).collect())
        model = ToxicityModel(_choose({r.word: (r.toxic, r.other) for r in counted}, toxic, other), tuple(map(_plain, harmless)))

        def measured(batches):
            for batch in slices(batches, "text"):
                weight, words = _measure(batch.column("text"), model)
                phrases = [_phrases(x, model) for x in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(weight), pa.array(words), batch.column("toxic"),
                                                  pa.array(phrases, pa.list_(pa.string()))],
                                                 ["weight", "words", "toxic", "phrases"])

        rows = sample.mapInArrow(measured, "weight double, words double, toxic int, phrases array<string>").persist()
        safe = (rows.select("toxic", F.explode("phrases").alias("phrase")).groupBy("phrase")
                .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where("toxic = 0 and n >= 5").collect())
        fit = rows.select("weight", "words", "toxic").toPandas()
        rows.unpersist()
        return ToxicityModel(model.words, model.harmless + tuple(sorted(r.phrase for r in safe)),
                             _calibrate(fit.weight.to_numpy(), fit.words.to_numpy(), fit.toxic.to_numpy()))
    finally:
        sample.unpersist()


def _plain(phrase: str) -> str:
    return fold(phrase).strip()


def _phrases(text: str | None, model: ToxicityModel) -> list[str]:
    """Each matched word of a text with the word after it."""
    words = fold(text).split()
    stems = {len(w) for w in model.words}
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:]) if any(a[:k] in model.words for k in stems)})


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    Null and empty texts are scored as texts without words. Repeated rows are scored each; columns other than doc_id
    and text are not read. An empty table gives no rows.
    """
    def scored(batches):
        for batch in slices(batches, "text"):
            score = model.score(*_measure(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` scored below 0.5, all columns unchanged, in one pass without a shuffle."""
    def kept(batches):
        for batch in slices(batches, "text"):
            score = model.score(*_measure(batch.column("text"), model))
            yield batch.filter(pa.array(score < 0.5))

    return docs.mapInArrow(kept, docs.schema)
