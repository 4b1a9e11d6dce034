"""Prepare a training corpus: drop toxic documents, near-duplicates and benchmark leaks, mix the sources, deal out shards.

Each stage takes the session, the documents that its predecessor left, and the folder with the other tables. Its result is
written and read again before the next stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.llm.decontamination import drop_leaks
from cairn.llm.graph import saved
from cairn.llm.mixing import mixed
from cairn.llm.near_dedup import drop_near_duplicates
from cairn.llm.sharding import shard
from cairn.llm.toxicity import drop_toxic, learn
from cairn.sources.tables import table_path

SHARDS = 24
SHUFFLED_ROWS = SHARDS * 512


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the labels, does not reject."""
    return drop_toxic(docs, learn(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch has the sources' target shares."""
    return mixed(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with shard and slot; shuffled among neighbours, so every shard keeps the mixture throughout."""
    return shard(docs, SHARDS, [], window=SHUFFLED_ROWS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the sharded corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
