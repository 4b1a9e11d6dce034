"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import runs as runs_module
from cairn.llm.runs import periodic_runs, runs_of, strongest
from cairn.llm.text import find_words


def expected(words: list[str], exponent: int, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, exponent * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw: random.Random) -> str:
    letters = "abcdefgh"[:draw.choice([1, 2, 3, 8])]
    words: list[str] = []
    for _ in range(draw.randrange(1, 7)):
        words += [draw.choice(letters) for _ in range(draw.randrange(1, 7))] * draw.randrange(1, 9)
    return " ".join(words[:draw.randrange(len(words) + 1)])


@pytest.mark.parametrize("exponent, least, places", [(4, 6, 1 << 20), (4, 6, 20), (6, 1, 100)])
def test_equals_trying_every_period(monkeypatch, exponent, least, places):
    monkeypatch.setattr(runs_module, "GRID_PLACES", places)
    draw = random.Random(places)
    for _ in range(200):
        texts = [repetitive(draw) for _ in range(draw.randrange(1, 6))]
        found = runs_of(find_words(pa.array(texts)), exponent, least)
        got: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for text, *run in zip(*(found[c].tolist() for c in ("text", "start", "length", "period"))):
            got[text].append(tuple(run))
        assert got == [expected(t.split(), exponent, least) for t in texts]


def test_collapsed_text_and_strongest_run(spark):
    long = " ".join(f"w{i % 700}" for i in range(50_000))
    docs = spark.createDataFrame(
        [(1, "so  no no no no no no way", "x"), (2, None, "x"), (2, "", "x"), (None, "a b a b a b a c\nc c c c c c", "x"), (5, long, "x"), (5, long, "x")],
        "doc_id bigint, text string, runs string")
    found = periodic_runs(docs).select("doc_id", "n_words", F.size("runs").alias("n"), strongest(F.col("runs")).alias("best"), "collapsed")
    rows = sorted(found.collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [(r.doc_id, r.n_words, r.n, r.best and tuple(r.best), r.collapsed) for r in rows] == [
        (None, 14, 1, (7, 7, 1), "a b a b a b a c"), (1, 8, 1, (1, 6, 1), "so no way"), (2, 0, 0, None, ""), (2, 0, 0, None, ""),
        *[(5, 50_000, 1, (0, 50_000, 700), " ".join(f"w{i}" for i in range(700)))] * 2]
    assert periodic_runs(docs.limit(0)).collect() == []


def test_fewer_than_four_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], "doc_id bigint, text string"), exponent=3)
