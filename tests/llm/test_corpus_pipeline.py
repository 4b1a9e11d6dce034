"""The corpus pipeline end to end on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(6)
    text = lambda n: " ".join(f"word{draw.randrange(2000)}" for _ in range(n))
    exam = [(i, f"{text(20)}? {text(12)}.") for i in range(5)]
    rows = [(i, text(50), f"source{i % 3}") for i in range(200)]
    rows += [(200 + i, rows[i][1] + " changed", None) for i in range(20)]
    # "snodding" is a made-up word that stands for an insult here.
    rows += [(300 + i, f"{text(20)} snodding {text(20)} snodding", "source1") for i in range(40)]
    rows += [(400 + i, f"{text(20)} {exam[i][1]} {text(20)}", "source2") for i in range(5)]
    rows += [(None, None, None), (500, "", "source0")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as place", "2 as _row").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(exam, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(300 <= i < 340)) for i, *_ in rows if i is not None], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")

    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "source", "place", "_row", "shard", "slot"]
    found = out.collect()
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in found) == [-1, *range(200), 500]
    counts = [sum(r.shard == s for r in found) for s in range(corpus_pipeline.SHARDS)]
    assert max(counts) - min(counts) <= 1 and len({(r.shard, r.slot) for r in found}) == len(found)


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in (("documents", "doc_id bigint, text string, source string"), ("benchmark", "item_id bigint, text string"),
                         ("labels", "doc_id bigint, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
