"""Near-duplicate documents against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from cairn.llm.graph import components
from cairn.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_documents() -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    fresh = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "One two"), (4, "one TWO"), (5, "one two three four")]
    for _ in range(12):  # a chain: each text differs a little more from the first
        words = fresh(draw.randrange(40, 200))
        for _ in range(draw.randrange(2, 7)):
            rows.append((len(rows), " ".join(words)))
            at = draw.randrange(len(words))
            words = words[:at] + fresh(draw.randrange(1, 6)) + words[at + 1:]
    rows += [(len(rows) + i, "the same words in a large group of copies " * 3) for i in range(30)]
    rows += [(len(rows) + i, " ".join(fresh(60))) for i in range(30)]
    return rows


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, node string").repartition(5)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, i, None) for i, t in rows] + [("unique words without an id here", None, "b")] * 2 + [(rows[-1][1], rows[-1][0], None)],
                                 "text string, doc_id bigint, _dropped string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    want = sorted(i for i, (_, root) in expected(rows).items() if i == root)
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == want
    assert left.where("doc_id is null").count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(docs).collect() == [] and drop_near_duplicates(docs).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    draw = random.Random(seed)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(20)] + [(None, 3), (4, None)]
    root = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in root:
        for a, b in edges:
            if a in root and b in root and a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert {r.node: r.root for r in found} == root and len(found) == len(root)
