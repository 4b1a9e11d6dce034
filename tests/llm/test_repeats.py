"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cairn.llm.repeats import remove_repeats


def expected(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        covered = {k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered)))
    return out


@pytest.mark.parametrize("window", [8, 35])
def test_equals_count_of_all_windows(spark, window):
    draw = random.Random(window)
    fresh = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    passages = [fresh(draw.randrange(window - 1, 3 * window)) for _ in range(8)]
    texts = [None, "", " \n ", "Few words", "again " * (2 * window), " ".join(fresh(20000)), "été \U0001f600 " * window]
    for _ in range(60):
        parts = [fresh(draw.randrange(0, 80))]
        for _ in range(draw.randrange(3)):
            passage = draw.choice(passages)
            start = draw.randrange(len(passage) // 2)
            parts += [passage[start:], fresh(draw.randrange(0, 40))]
        texts.append("  ".join(x for p in parts for x in p))
    texts += [texts[-1], texts[-1] + "\nend"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, key int").repartition(6)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs, window).collect()}
    assert found == dict(enumerate(expected(texts, window)))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short"), (None, None)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect())
    assert found == [(0, 0, 0, ""), (0, 1, 0, "short"), (1, 40, 40, ""), (1, 40, 40, "")]
    assert remove_repeats(docs.limit(0)).collect() == []
