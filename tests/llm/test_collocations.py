"""Phrases against a plain count of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cairn.llm.collocations import collocations


def expected(docs: list[tuple[str | None, str | None]], top: int, least: int, percent: int) -> list[tuple]:
    total: Counter = Counter()
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for text, lang in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= percent * phrases[p[i:i + k]]}
        rows = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, least, percent, counters", [(2000, 5, 100, 1 << 24), (20, 8, 80, 1 << 20), (2000, 3, 100, 8)])
def test_equals_a_count_of_all_phrases(spark, top, least, percent, counters):
    draw = random.Random(least)
    phrases = ["New York City", "as soon as possible", "été \U0001f600 x", "a a a a a a", "one, two; three"]
    docs: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), ("...", "en"), ("as soon as possible", "xx"), ("q " * 30_000, "en")]
    for _ in range(150):
        words = [draw.choice(phrases) if draw.random() < 0.3 else f"w{int(draw.random() ** 2 * 40)}" for _ in range(draw.randrange(40))]
        docs.append(("".join(w + draw.choice([" ", " ", "\t ", ". ", "\n"]) for w in words), draw.choice(["en", "de", None, "und"])))
    table = spark.createDataFrame([(t, lang, 1) for t, lang in docs], "text string, lang string, n int").repartition(5)
    assert sorted(tuple(r) for r in collocations(table, top, least, percent, counters).collect()) == expected(docs, top, least, percent)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
