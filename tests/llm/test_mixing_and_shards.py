"""Source mixtures keep their shares at every point; shards are even, gapless and computable."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cairn.llm.mixing import mixed, mixture
from cairn.llm.numbering import numbered
from cairn.llm.sharding import permute, shard, shard_documents


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i}", "web" if i % 10 else "books") for i in range(3000)]
    rows += [(5000 + i, None if i % 2 else "", None) for i in range(101)] + [(None, "without id", "books")] * 3 + [(7, "text 7", "web")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as place", "2 as _row").repartition(4)


def test_every_source_stays_less_than_a_block_from_its_share(spark, docs):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    rows = mixture(docs, weights, block_rows=2).collect()
    assert len(rows) == docs.count()
    order = {r.place: r.source for r in rows}
    assert sorted(order) == list(range(len(order)))
    blocks = Counter(order.values())
    span = min(int(n / weights[s]) for s, n in blocks.items())  # until a source runs out
    done: Counter = Counter()
    for t in range(span):
        done[order[t]] += 1
        assert all(abs(done[s] - w * (t + 1)) < 1 for s, w in weights.items()), t
    in_block = defaultdict(set)
    for r in rows:
        in_block[r.place].add((r.source, r.block))
    assert all(len(x) == 1 for x in in_block.values())


def test_mixed_rows_come_in_order_and_unchanged(spark, docs):
    out = mixed(docs, block_rows=4)
    assert out.columns == docs.columns
    key = lambda r: str(tuple(r))
    assert sorted(map(key, out.collect())) == sorted(map(key, docs.collect()))
    place = {(r.doc_id, r.source): (r.place, r.row_in_block) for r in mixture(docs, block_rows=4).collect() if r.doc_id not in (None, 7)}
    got = [place[r.doc_id, r.source] for r in out.collect() if r.doc_id not in (None, 7)]
    assert got == sorted(got)


def test_no_documents(spark, docs):
    none = docs.limit(0)
    assert mixture(none).collect() == mixed(none).collect() == shard_documents(none).collect() == shard(none, 3, ["doc_id"]).collect() == []


@pytest.mark.parametrize("total", [1, 2, 5, 64, 1000])
def test_permutation_can_be_undone(total):
    rows = np.arange(total)
    places = permute(rows, total)
    assert sorted(places) == list(rows)
    assert (permute(places, total, inverse=True) == rows).all()


def test_shards_are_even_and_gapless(spark, docs):
    rows = shard_documents(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    text = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id])) for r in rows)
    again = shard_documents(docs.repartition(9), 7)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_shuffle_among_neighbours_keeps_the_order_at_large(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(1000).selectExpr("id", "id as _at", "'x' as _file", "0 as shard").write.parquet(path)
    stored = spark.read.parquet(path)
    at = {r.row.id: r.number for r in numbered(stored, []).collect()}
    assert sorted(at.values()) == list(range(1000))
    out = shard(stored, 5, [], window=50)
    assert set(out.columns) == {"id", "_at", "_file", "shard", "slot"}
    rows = out.collect()
    assert all((r.slot * 5 + r.shard) // 50 == at[r.id] // 50 for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == 1000
    with pytest.raises(ValueError):
        shard(stored, 5, [], window=51)
