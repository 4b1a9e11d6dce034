"""Periodic runs of words, found with a grammar that recompression builds over the texts.

A run is a stretch of words that repeats itself every ``period`` words, at least ``exponent`` times over. The grammar comes
from alternating two steps until little is left: equal neighbours turn into one block with its length, then neighbouring
blocks turn into pairs wherever a left-hand symbol meets a right-hand one. What a symbol becomes depends on it and its
neighbours alone, so equal stretches get equal symbols, and how far two places agree is read off in a number of steps that
grows with the logarithm of the distance.

Candidates lie on a harmonic grid: a run with period q and four repeats has a place divisible by 3q whose word returns q
words later. There are n/3q such places for each q. Each that returns is extended both ways by the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.text import Words, find_words, joined, mix, slices

EXPONENT = 4
LEAST_WORDS = 6
GRID_PLACES = 1 << 20
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass
class Grammar:
    """Symbols of all levels, the words themselves first.

    ``first`` is a symbol's first child on the level below and ``parent`` its parent on the level above; the symbols from
    ``block_start`` up to ``block_end`` are its equal neighbours, itself included.
    """

    name: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    block_start: np.ndarray
    block_end: np.ndarray
    words: int

    def last(self, symbol: np.ndarray) -> np.ndarray:
        return self.first[symbol + 1] - 1


def build_grammar(sequence: np.ndarray, enough: int) -> Grammar:
    """Compress ``sequence`` until at most ``enough`` symbols are left. Its first and last entry must be unique."""
    names, parents, firsts, starts, ends = [], [], [np.full(len(sequence), -1, np.int32)], [], []
    base, symbols = 0, sequence
    while True:
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        sizes = np.diff(first, append=len(symbols))
        names.append(symbols)
        starts.append(np.repeat(first + base, sizes).astype(np.int32))
        ends.append(np.repeat(first + sizes + base, sizes).astype(np.int32))
        above = base + len(symbols)
        if len(symbols) <= enough:
            break
        level = np.uint64(2 * len(names) + 1)
        blocks = mix(symbols[first] * np.uint64(3) + sizes.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
        is_left = (mix(blocks * level) & np.uint64(1)).astype(bool)
        second = np.zeros(len(blocks), bool)
        second[1:] = is_left[:-1] & ~is_left[1:]
        heads = np.flatnonzero(~second)
        parents.append(np.repeat(above + np.cumsum(~second) - 1, sizes).astype(np.int32))
        symbols = blocks[heads]
        paired = np.flatnonzero(np.append(second, False)[heads + 1])
        symbols[paired] = mix(symbols[paired] * np.uint64(5) + blocks[heads[paired] + 1])
        firsts.append((base + first[heads]).astype(np.int32))
        base = above
    parents.append(np.full(len(symbols), above, np.int32))  # one past the end: no parent
    firsts.append(np.array([base, -1], np.int32))
    return Grammar(np.append(np.concatenate(names), np.uint64(0)), np.concatenate(parents), np.concatenate(firsts),
                   np.concatenate(starts), np.concatenate(ends), len(sequence))


def agreement(grammar: Grammar, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """For each pair of different places, how many words agree from there on: ``ahead`` with both places, else before them."""
    found = np.zeros(len(a), np.int64)
    query = np.arange(len(a))
    u, v = (a, b) if ahead else (a - 1, b - 1)
    rising = np.ones(len(a), bool)
    edge = (lambda s: grammar.first[s]) if ahead else grammar.last
    while len(query):
        same = grammar.name[u] == grammar.name[v]
        rising &= same
        up_u, up_v = grammar.parent[u], grammar.parent[v]
        top = up_u == len(grammar.name) - 1
        up_u, up_v = np.where(top, u, up_u), np.where(top, v, up_v)
        climbs = rising & ~top & (grammar.name[up_u] == grammar.name[up_v]) & (edge(up_u) == u) & (edge(up_v) == v)
        if ahead:
            step = np.minimum(grammar.block_end[u] - u, grammar.block_end[v] - v)
        else:
            step = -np.minimum(u - grammar.block_start[u], v - grammar.block_start[v]) - 1
        ended = ~same & (u < grammar.words)
        found[query[ended]] = np.abs(u[ended] - a[query[ended]]) - (0 if ahead else 1)
        u, v = (np.where(climbs, up, np.where(same, at + step, edge(at))) for up, at in ((up_u, u), (up_v, v)))
        left = ~ended
        query, u, v, rising = query[left], u[left], v[left], rising[left]
    return found


def _grid(sequence: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a run may lie; ``limits[q - 1]`` is where the texts long enough for period q end."""
    periods = np.arange(1, len(limits) + 1)
    counts = -(-limits // (3 * periods))
    groups = np.cumsum(counts) // GRID_PLACES
    groups[:4] = np.arange(min(4, len(groups))) - 4  # short periods first, so that their multiples can be left out
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(periods)]
    last = len(sequence) - 1
    for x, y in zip(cuts, cuts[1:]):
        count = counts[x:y]
        q = np.repeat(periods[x:y], count)
        at = 3 * q * (np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count))
        found = np.flatnonzero(sequence[at] == sequence[np.minimum(at + q, last)])
        at, q = at[found], q[found]
        here = sequence[at]
        again = (here == sequence[np.minimum(at + 2 * q, last)]) | (
            (here == sequence[np.maximum(at - q, 0)]) & (here == sequence[np.maximum(at - 2 * q, 0)]))
        yield at[again], q[again]


def runs_of(words: Words, exponent: int = EXPONENT, least: int = LEAST_WORDS) -> dict[str, np.ndarray]:
    """All runs: text, start (word number in the text), length and period, by text, start and period."""
    sizes = np.diff(words.offsets)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= least]
    none = np.zeros(0, np.int64)
    if not len(order):
        return {"text": none, "start": none, "length": none, "period": none}
    # Longest texts first, each followed by a symbol of its own, and one such symbol before them all.
    sizes = sizes[order]
    begins = np.cumsum(sizes + 1) - sizes
    sequence = mix(np.arange(begins[-1] + sizes[-1] + 1, dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))
    each = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sequence[np.repeat(begins, sizes) + each] = words.hashes[np.repeat(words.offsets[order], sizes) + each]

    grammar = build_grammar(sequence, len(order) + 2)
    long_enough = np.searchsorted(-sizes, -exponent * np.arange(1, sizes[0] // exponent + 1), "right")
    inside = np.full(len(sequence), -1, np.int64)
    starts, ends, periods = none, none, none
    for at, q in _grid(sequence, (begins + sizes)[long_enough - 1]):
        known = inside[at]
        fresh = (known < 0) | (known != inside[at + q])
        fresh[~fresh] = q[~fresh] % periods[known[~fresh]] > 0  # a multiple of a known run's period gives the same run
        at, q = at[fresh], q[fresh]
        begin = at - agreement(grammar, at, at + q, False)
        end = at + q + agreement(grammar, at, at + q, True)
        is_run = end - begin >= np.maximum(exponent * q, least)
        begin, end, q = begin[is_run], end[is_run], q[is_run]
        by = np.lexsort((q, end, begin))
        begin, end, q = begin[by], end[by], q[by]
        new = np.ones(len(q), bool)
        new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
        begin, end, q = begin[new], end[new], q[new]
        covered = np.repeat(begin, end - begin) + np.arange((end - begin).sum()) - np.repeat(
            np.cumsum(end - begin) - (end - begin), end - begin)
        inside[covered] = np.repeat(np.arange(len(q)) + len(periods), end - begin)
        starts, ends, periods = (np.concatenate(x) for x in ((starts, begin), (ends, end), (periods, q)))
    by = np.lexsort((periods, ends, starts))  # a run found again with a multiple of its period keeps the period
    starts, ends, periods = starts[by], ends[by], periods[by]
    new = np.ones(len(by), bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[new], ends[new], periods[new]
    owner = np.searchsorted(begins, starts, "right") - 1
    text, start = order[owner], starts - begins[owner]
    by = np.lexsort((periods, start, text))
    return {"text": text[by], "start": start[by], "length": (ends - starts)[by], "period": periods[by]}


def _collapse(exponent: int, least: int):
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            runs = runs_of(words, exponent, least)
            begin = words.offsets[runs["text"]] + runs["start"]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, begin + runs["period"], 1)
            np.add.at(change, begin + runs["length"], -1)
            stays = np.cumsum(change[:-1]) == 0
            rows = pa.StructArray.from_arrays([pa.array(runs[c]) for c in ("start", "length", "period")], ["start", "length", "period"])
            offsets = np.searchsorted(runs["text"], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.ListArray.from_arrays(pa.array(offsets), rows),
                joined(words.data, words.starts, words.ends, words.offsets, stays, b" ").cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])
    return collapsed


def periodic_runs(docs: DataFrame, exponent: int = EXPONENT, least: int = LEAST_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length and period, by start), collapsed.

    A run is a stretch of at least ``least`` words and ``exponent`` (four or more) periods in which words one period apart
    are equal; the period is the smallest such, and no neighbouring word continues the run. ``collapsed`` is the text with
    only the first period of every run, its words joined by single spaces; a word goes if any run repeats it. Null and empty
    texts have no words, no runs and an empty ``collapsed``. Every row is treated by itself, so repeated rows and null ids
    give rows of their own. Columns other than doc_id and text are not read. No step shuffles.
    """
    if exponent < 4:
        raise ValueError("the grid of candidates needs at least four periods in a run")
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(exponent, least), f"doc_id {id_type}, n_words bigint, runs {RUN_TYPE}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most repeats, compared without rounding; the earliest of equals, null where there is none."""
    return F.reduce(runs, F.get(runs, F.lit(0)),
                    lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
