"""Removal of common lines against a plain count of all lines."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cairn.llm.lines import remove_common_lines

WHITE = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(texts: list[str | None], documents: int, characters: int, keep_first: bool) -> list[tuple[int, int, str]]:
    holders: defaultdict[str, set[int]] = defaultdict(set)
    lines = [(t or "").split("\n") for t in texts]
    for i, own in enumerate(lines):
        for line in own:
            holders[key(line)].add(i)
    common = {k for k, of in holders.items() if len(k) >= characters and len(of) >= documents}
    out = []
    for i, own in enumerate(lines):
        kept, stayed = [], set()
        for line in own:
            k = key(line)
            stays = k not in common or (keep_first and i == min(holders[k]) and k not in stayed)
            stayed.add(k)
            kept += [line] * stays
        out.append((len(own), len(own) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("documents, characters, keep_first, bits", [(10, 1, False, 1 << 28), (3, 4, True, 1 << 22), (2, 2, False, 1 << 10)])
def test_equals_a_count_of_all_lines(spark, documents, characters, keep_first, bits):
    draw = random.Random(documents)
    common = ["Read more", "  read MORE\t", "été", "ÉTÉ", " ", "a", "", " \f ", "x" * 5000, "\U0001f600\U0001f600", "One line\r"]
    texts = [None, "", "\n", "\n\n \n", "read more", "No other line is like this", "y" * 3_000_000 + "\nread more"]
    for i in range(80):
        own = [draw.choice(common) if draw.random() < 0.5 else f"{draw.randrange(150)} own" for _ in range(draw.randrange(12))]
        texts.append("\n".join(own))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, line int").repartition(7)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in remove_common_lines(docs, documents, characters, keep_first, bits).collect()}
    assert found == dict(enumerate(expected(texts, documents, characters, keep_first)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "A\nc"), (None, None)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in remove_common_lines(docs, 2).collect())
    assert found == [(0, 1, 0, ""), (0, 2, 1, "c"), (1, 2, 2, ""), (1, 2, 2, "")]
    assert remove_common_lines(docs.limit(0)).collect() == []
