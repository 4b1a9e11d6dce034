"""Row numbers over a whole table, without bringing it into one task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.graph import saved


def document_key() -> Column:
    """A hash that finds a document again: of its doc_id, or of its text where it has no doc_id."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("text"), F.col("text"))).otherwise(F.xxhash64("doc_id"))


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows (row, number): every row of ``df`` as a struct, numbered 0, 1, 2, ... in the order of the columns ``order``.

    Rows equal in all of them are interchangeable. Rows are sorted by range partitions and stored; each partition then adds
    the row counts of those before it. With an empty ``order``, rows are numbered as they stand in the table's files, by name.
    """
    row = F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row")
    if order:
        return _numbered_in_parts(df.repartitionByRange(*order).sortWithinPartitions(*order).select(row))
    try:
        placed = df.select(row, F.col("_metadata.file_path").alias("part"), F.col("_metadata.row_index").alias("at"))
    except AnalysisException:  # not read from files
        return _numbered_in_parts(df.select(row))
    return _after_earlier_parts(placed)


def _numbered_in_parts(rows: DataFrame) -> DataFrame:
    at = F.monotonically_increasing_id()
    return _after_earlier_parts(saved(rows.select("row", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("at")),
                                      "numbered"))


def _after_earlier_parts(placed: DataFrame) -> DataFrame:
    before = (placed.groupBy("part").count()
              .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    # One row per partition or file, so its size is bounded by their number.
    return placed.join(F.broadcast(before), "part").select("row", (F.col("before") + F.col("at")).alias("number"))
