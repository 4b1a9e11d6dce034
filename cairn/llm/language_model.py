"""Language-model scores by logistic mixing of hashed-context bit predictors.

Each frequent word has a Huffman code, so a text becomes a series of yes-no decisions. Predictors give the chance of each
bit from counts over all training texts: one for the decision alone, the others for the decision within a context that
is hashed into a table of fixed size. Their log odds are added up with weights; a gate, how often the longest context was
seen, selects the set of weights. While a text is read, its own weights move towards the predictors that do well on it.
Words without a code share one, followed by the word's own share among them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.text import Words, find_words, mix, slices

END = np.uint64(0x5D1E9A7C3B264F81)
SLOT_BITS = 21
PIECE = 1 << 12
LISTED_SHARE = 1 / (1 << 22)
CODED_SHARE = 1 / (1 << 17)
GUIDE_WORDS = 256
PRIOR = 0.5
GATES = np.array([0, 1, 2, 3, 3, 3, 3, 3, 4])
STEP_WORDS = 128
RATE = 0.004
# Passes over the texts that fit the mixing weights; a second one no longer changes scores noticeably.
FIT_ROUNDS = 1


@dataclass
class Tokens:
    """Words and ends of several texts in reading order, with the hashes of two contexts for each."""

    hashes: np.ndarray
    offsets: np.ndarray
    text: np.ndarray


def with_ends(words: Words) -> Tokens:
    count = len(words.offsets) - 1
    hashes = np.insert(words.hashes, words.offsets[1:], END)
    offsets = words.offsets + np.arange(count + 1)
    return Tokens(hashes, offsets, np.repeat(np.arange(count), np.diff(offsets)))


@dataclass
class BitModel:
    """Word counts, codes, context tables and mixing weights.

    ``words`` are the hashes of listed words in ascending order and ``counts`` their training counts; ``code`` numbers the
    coded ones (the last two codes belong to all other words and to nothing else), -1 for the rest.
    """

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    code: np.ndarray = field(init=False)
    weights: np.ndarray = field(default_factory=lambda: np.tile(np.array([0.3, 0.5, 0.4]), (GATES.max() + 1, 1)))
    tables: np.ndarray | None = None

    def __post_init__(self):
        coded = self.counts >= self.total * CODED_SHARE
        self.code = np.where(coded, np.cumsum(coded) - 1, -1)
        inside = self.counts[coded]
        self.rest = float(self.total - inside.sum() + 0.5 * (self.distinct - len(inside) + 1))
        self._build_codes(np.append(inside, self.rest))
        order = np.argsort(-inside, kind="stable")[:GUIDE_WORDS]
        self.guides = np.zeros(len(inside) + 1, bool)
        self.guides[order] = True

    def _build_codes(self, counts: np.ndarray) -> None:
        """Huffman codes as paths: the inner nodes passed from the root and the branch taken at each."""
        size = len(counts)
        parent, branch = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int8)
        weight = np.append(counts.astype(float), np.zeros(size))
        heap = [(w, i) for i, w in enumerate(counts.tolist())]
        heapq.heapify(heap)
        node = size
        while len(heap) > 1:
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            parent[i] = parent[j] = node
            branch[j] = 1
            weight[node] = a + b
            heapq.heappush(heap, (a + b, node))
            node += 1
        root, at, steps = node - 1, np.arange(size), []
        while (live := at != root).any():
            steps.append((np.where(live, parent[at], -1), branch[at]))
            at = np.where(live, parent[at], at)
        nodes = np.array([s[0] for s in steps[::-1]], np.int64).reshape(len(steps), size).T
        bits = np.array([s[1] for s in steps[::-1]], np.int8).reshape(len(steps), size).T
        used = nodes >= 0
        self.length = used.sum(axis=1)
        self.start = np.cumsum(self.length) - self.length
        self.path_node, self.path_bit = (nodes[used] - size).astype(np.int32), bits[used]
        ones = np.zeros(max(node - size, 1))
        np.add.at(ones, parent[:node - 1][branch[:node - 1] == 1] - size, weight[:node - 1][branch[:node - 1] == 1])
        share = ones / np.maximum(weight[size:size + len(ones)], 1e-300)
        self.share = np.clip(share, 1e-9, 1 - 1e-9).astype(np.float32)
        self.odds = np.log(self.share / (1 - self.share)).astype(np.float32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word (0 where it is not listed) and its code."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        code = np.where(known, self.code[at], -1)
        return np.where(known, self.counts[at], 0), np.where(code < 0, len(self.length) - 1, code)

    def contexts(self, tokens: Tokens, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token, hashes of the last very frequent word before it and of the two words before it."""
        place = np.arange(len(code))
        first = tokens.offsets[tokens.text]
        guide = np.maximum.accumulate(np.where(self.guides[code], place, -1))
        before = np.append(-1, guide[:-1])[:len(code)]
        topic = np.where(before >= first, mix(tokens.hashes)[before], np.uint64(1))
        one = np.where(place > first, tokens.hashes[place - 1], np.uint64(2))
        two = np.where(place > first + 1, tokens.hashes[place - 2], np.uint64(3))
        return topic, mix(one * np.uint64(3) + mix(two))

    def bits(self, code: np.ndarray, contexts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Every token's decisions: its token, the node, the bit, and the slot in each context's table."""
        length = self.length[code]
        token = np.repeat(np.arange(len(code)), length)
        at = np.arange(len(token)) + np.repeat(self.start[code] - np.cumsum(length) + length, length)
        node, bit = self.path_node[at], self.path_bit[at]
        spread = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = [(((c[token] ^ spread) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for c in contexts]
        return token, node, bit, slots

    def inputs(self, node: np.ndarray, slots: list[np.ndarray], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The predictors' log odds and the gate of each decision; ``own`` bits are taken out of the counts first."""
        share, odds = np.take(self.share, node), [np.take(self.odds, node)]
        for table, slot in zip(self.tables, slots):
            seen, ones = np.take(table, slot).view(np.float32).reshape(-1, 2).T
            if own is not None:
                seen, ones = np.maximum(seen - 1, 0), np.clip(ones - own, 0, np.maximum(seen - 1, 0))
            yes = ones + PRIOR * share
            odds.append(np.log(yes / (seen + PRIOR - yes)))
        return np.stack(odds), GATES[np.minimum(seen, 8).astype(np.int8)]

    def weight_step(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each gate, gradient and curvature of the log chance of training texts in the mixing weights.

        Each decision is judged by the counts without itself.
        """
        tokens = with_ends(find_words(column, lower=True))
        _, code = self.find(tokens.hashes)
        _, node, bit, slots = self.bits(code, self.contexts(tokens, code))
        x, gate = self.inputs(node, slots, bit)
        odds = np.einsum("ij,ij->j", np.take(self.weights.T.astype(np.float32), gate, axis=1), x)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        missed, spread = bit - p, p * (1 - p)
        size = len(self.weights)
        gradient = np.stack([np.bincount(gate, missed * a, size) for a in x], axis=1)
        curvature = np.zeros((size, len(x), len(x)))
        for i, a in enumerate(x):
            for j in range(i + 1):
                curvature[:, i, j] = curvature[:, j, i] = np.bincount(gate, spread * a * x[j], size)
        return gradient, curvature

    def log_chance(self, tokens: Tokens, code: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each text's codes, with weights that adapt as a text is read."""
        texts = len(tokens.offsets) - 1
        if not self.length.any():  # a single code, which is certain
            return np.zeros(texts)
        contexts = self.contexts(tokens, code)
        step = (np.arange(len(code)) - tokens.offsets[tokens.text]) // STEP_WORDS
        order = np.argsort(step, kind="stable")
        token, node, bit, slots = self.bits(code[order], tuple(c[order] for c in contexts))
        x, gate = self.inputs(node, slots)
        sign = (2 * bit - 1).astype(np.float32)
        odds = np.einsum("ij,ij->j", np.take(self.weights.T.astype(np.float32), gate, axis=1), x)
        total, own = np.zeros(texts), np.zeros((len(x), texts), np.float32)
        # Bits of one text in one step lie together; a step's texts are read side by side.
        place = (step * texts + tokens.text)[order][token]
        cuts = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), len(place))
        at_step, at_text = np.divmod(place[cuts[:-1]], texts)
        steps = np.searchsorted(at_step, np.arange(step.max() + 2))
        for first, last in zip(steps, steps[1:]):
            a, b, text = cuts[first], cuts[last], at_text[first:last]
            xs = x[:, a:b]
            moved = np.repeat(own[:, text], np.diff(cuts[first:last + 1]), axis=1)
            z = odds[a:b] + np.einsum("ij,ij->j", moved, xs)
            against = np.exp(-np.clip(sign[a:b] * z, -20, 20))  # odds against the bit that came
            total[text] -= np.add.reduceat(np.log1p(against), cuts[first:last] - a, dtype=float)
            own[:, text] += RATE * np.add.reduceat(xs * (sign[a:b] * against / (1 + against)), cuts[first:last] - a, axis=1)
        return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 16 << 20):
        found = [np.zeros(0, np.uint64)]
        for part in slices(iter([batch]), "text"):
            found.append(with_ends(find_words(part.column("text"), lower=True)).hashes)
        words, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _count_bits(shared):
    """Counts of each slot over a task's texts, in pieces."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tables = shared.value, np.zeros((2, 1 << SLOT_BITS), np.uint64)
        for batch in slices(batches, "text"):
            tokens = with_ends(find_words(batch.column("text"), lower=True))
            _, code = model.find(tokens.hashes)
            _, _, bit, slots = model.bits(code, model.contexts(tokens, code))
            step = bit.astype(np.uint64) << np.uint64(32) | np.uint64(1)
            for table, slot in zip(tables, slots):
                np.add.at(table, slot, step)
        yield from _pieces({i: x for i, x in enumerate(tables.reshape(-1, PIECE)) if x.any()})
    return counted


def _add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, data in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
            counts = np.frombuffer(data, np.uint64)
            sums[piece] = sums[piece] + counts if piece in sums else counts
    yield from _pieces(sums)


def _pieces(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                     ["piece", "counts"])


def _weight_steps(shared):
    """Sums of a task's gradients and curvatures, one value per row."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in slices(batches, "text"):
            total = total + np.concatenate([a.ravel() for a in shared.value.weight_step(batch.column("text"))])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])
    return summed


def _fit_weights(model: BitModel, texts: DataFrame) -> None:
    """Logistic regression of the mixing weights on every text, each round a Newton step from one pass."""
    start = model.weights
    for _ in range(FIT_ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)
        sums = (texts.mapInArrow(_weight_steps(shared), "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
                .orderBy("at").collect())
        shared.destroy()
        if sums:
            gates, inputs = start.shape
            gradient, curvature = np.split(np.array([r["value"] for r in sums]), [start.size])
            step = np.linalg.solve(curvature.reshape(gates, inputs, inputs) + np.eye(inputs),
                                   (gradient.reshape(start.shape) - (model.weights - start))[:, :, None])[:, :, 0]
            # Sums in another order differ in their last digits; scores should not.
            model.weights = np.round(model.weights + step, 9)


def train(texts: DataFrame) -> tuple[BitModel, DataFrame]:
    """Learn from every text of a table; returns the model and all word counts (word, n).

    Words that make up less than 2^-22 of the training tokens are only in the count table, so the model's size is bounded
    whatever the corpus. Null texts are empty.
    """
    spark = texts.sparkSession
    texts = texts.select("text")
    counts = saved(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = counts.where(F.col("n") >= total * LISTED_SHARE).toArrow()
    words = listed.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    model = BitModel(words[order], listed.column("n").to_numpy()[order], total, distinct)
    pieces = (texts.mapInArrow(_count_bits(spark.sparkContext.broadcast(model)), "piece int, counts binary")
              .repartition("piece").mapInArrow(_add_pieces, "piece int, counts binary").toArrow())
    tables = np.zeros((2 << SLOT_BITS) // PIECE * PIECE, np.uint64).reshape(-1, PIECE)
    for piece, data in zip(pieces.column("piece").to_pylist(), pieces.column("counts").to_pylist()):
        tables[piece] = np.frombuffer(data, np.uint64)
    tables = tables.reshape(2, -1)
    # Both counts of a slot lie in one 64-bit entry, so one look-up finds them.
    model.tables = tables.view(np.uint32).astype(np.float32).view(np.uint64)
    _fit_weights(model, texts)
    return model, counts


def _score(shared):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log = shared.value, np.log10
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            tokens = with_ends(words)
            texts = batch.num_rows
            count, code = model.find(tokens.hashes)
            other = code == len(model.length) - 1
            base = np.where(count > 0, log(count + 0.5), 0)
            unlisted = count == 0
            missing = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.bincount(tokens.text[unlisted], minlength=texts))]).astype(np.int32),
                pa.array(tokens.hashes[unlisted].view(np.int64)))
            score = (model.log_chance(tokens, code) / np.log(10) + np.bincount(tokens.text, base * other, texts)
                     - np.bincount(tokens.text, other, texts) * log(model.rest))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("key"), pa.array(np.diff(tokens.offsets)),
                pa.array(np.bincount(tokens.text, ~unlisted, texts).astype(np.int64)), pa.array(np.bincount(tokens.text, base, texts)),
                pa.array(score), pa.array(words.text_bytes), missing],
                ["doc_id", "key", "n_tokens", "n_known", "base", "score", "n_bytes", "missing"])
    return scored


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document with a model of those for which ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (log10
    chance by smoothed word shares), score (log10 chance by the mixed model; unseen words count as one event, as in
    base_score) and bits_per_byte. Words are compared with A-Z in lower case. Null texts are empty: their only
    token is the end. Repeated rows are scored each. Without training documents every token is unknown.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    model, counts = train(docs.where(F.coalesce(training, F.lit(False))))
    id_type = dict(docs.dtypes)["doc_id"]
    rows = saved(keyed.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)),
                                  f"doc_id {id_type}, key bigint, n_tokens bigint, n_known bigint, base double, score double, "
                                  "n_bytes bigint, missing array<bigint>"), "scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (rows.select("key", F.explode("missing").alias("word")).join(counts, "word", "left")
            .groupBy("key").agg(F.sum(F.log10(seen + 0.5)).alias("rare"), F.count("n").alias("rare_known")))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    extra = rare.join(copies, "key").select("key", (F.col("rare") / F.col("copies")).alias("rare"),
                                            (F.col("rare_known") / F.col("copies")).cast("bigint").alias("rare_known"))
    extra = saved(extra, "rare")
    rare = F.coalesce("rare", F.lit(0.0))
    score = F.col("score") + rare
    return (rows.drop("missing").join(extra, "key", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(model.total).cast("bigint").alias("train_tokens"),
                    (F.col("base") + rare - F.col("n_tokens") * F.log10(F.lit(model.total + 0.5 * (model.distinct + 1)))).alias("base_score"),
                    score.alias("score"), (-score * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte")))
