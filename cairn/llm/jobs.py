"""Corpus jobs of (spark, data_dir): each applies one operator to a whole table and returns the rows it reports.

``data_dir`` holds documents, labels, pages, benchmark and embeddings as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.collocations import collocations
from cairn.llm.decontamination import find_leaks
from cairn.llm.language_model import score_texts
from cairn.llm.licenses import find_licences
from cairn.llm.lines import remove_common_lines
from cairn.llm.mixing import mixture
from cairn.llm.near_dedup import near_duplicates
from cairn.llm.pages import main_text
from cairn.llm.repeats import remove_repeats
from cairn.llm.sharding import shard_documents
from cairn.llm.toxicity import learn, toxicity
from cairn.llm.vector_dedup import link_vectors
from cairn.sources.tables import table_path


def _fold() -> Column:
    """One of five equal parts of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model that has learned from four fifths of them."""
    docs = _read(spark, data_dir, "documents")
    scored = score_texts(docs, _fold() != 1)
    return scored.select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), *scored.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_read(spark, data_dir, "pages"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left of it."""
    return (remove_repeats(_read(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document at least ten documents hold, and a checksum of what is left without them."""
    return (remove_common_lines(_read(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(_read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate vectors with equal labels."""
    return link_vectors(_read(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, training = _read(spark, data_dir, "documents"), _fold() != 0
    model = learn(docs.where(training), _read(spark, data_dir, "labels").where(training))
    return toxicity(docs, model).select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each is kept."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture of the sources."""
    return mixture(_read(spark, data_dir, "documents")).drop("doc_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return shard_documents(_read(spark, data_dir, "documents"))
