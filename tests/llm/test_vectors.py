"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from cairn.llm.vector_dedup import link_vectors, passes_needed


def expected(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    usable = {i: np.array(v, float) / np.abs(v).max() for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    linked = {i: {j for j in usable if j != i and label[i] == label[j] and len(usable[i]) == len(usable[j]) and
                  usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= cosine} for i in usable}
    root = {i: i for i, _, _ in rows}
    for _ in range(len(rows)):
        before = dict(root)
        for i, others in linked.items():
            root[i] = min([root[i], *(root[j] for j in others)])
        if root == before:
            break
    return {i: (len(linked.get(i, ())), root[i]) for i, _, _ in rows}


def made_up_vectors() -> list[tuple]:
    draw = np.random.default_rng(5)
    rows: list[tuple] = []
    for k in range(40):
        middle = draw.normal(size=16)
        for _ in range(int(draw.integers(1, 12))):
            rows.append((len(rows), (middle + draw.normal(size=16) * 0.2).tolist(), k % 3))
    copy = draw.normal(size=16).tolist()
    rows += [(len(rows) + i, copy, 1) for i in range(150)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1e300, 2e300], copy]
    return rows + [(len(rows) + i, v, None if v is copy else 1) for i, v in enumerate(odd)]


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "label as unit", "1 as root")
    for neighbours in (1000, 64):
        found = link_vectors(table, neighbours=neighbours).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(rows, 0.93)
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)],
                                  "vec_id bigint, embedding array<double>, label int")
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()), key=str)
    assert found == [(0, 0, None, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert link_vectors(table.limit(0)).collect() == []


def test_more_rows_need_more_passes():
    assert 3 <= passes_needed(0) == passes_needed(500) < passes_needed(10_000)
    assert passes_needed(10_000) < passes_needed(10_000_000)
