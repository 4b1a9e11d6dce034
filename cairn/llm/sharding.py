"""Reproducible shuffles: a keyed permutation of row numbers that can be computed for any row on its own.

A Feistel network permutes the numbers of the smallest power-of-two range that holds all rows; numbers that land beyond
the last row are sent through again until they land on a row (cycle walking). A row's place, and so its shard and its
slot there, follow from its number, and the row at any place from the inverse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.numbering import document_key, numbered
from cairn.llm.text import mix

ROUNDS = 6
SEED = 17


def _feistel(x: np.ndarray, bits: int, seed: int, inverse: bool) -> np.ndarray:
    """Permute numbers of ``bits`` bits (an even count)."""
    half = np.uint64(bits // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    left, right = x >> half, x & mask
    for k in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        if inverse:
            left, right = right ^ (mix(left ^ key) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ key) & mask)
    return left << half | right


def permute(rows: np.ndarray, total: int | np.ndarray, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """The place of each row number below ``total``, or with ``inverse`` the row number at each place.

    ``total`` may differ from row to row.
    """
    out = np.asarray(rows).astype(np.uint64)
    total = np.broadcast_to(np.asarray(total), out.shape).astype(np.uint64)
    for size in np.unique(total):
        bits = max(2, (int(size) - 1).bit_length())
        at = np.flatnonzero(total == size)
        while len(at):
            out[at] = _feistel(out[at], bits + bits % 2, seed, inverse)
            at = at[out[at] >= size]
    return out.astype(np.int64)


def place(row: Column, total: Column, seed: int = SEED) -> Column:
    """Column form of ``permute``."""
    @F.pandas_udf("bigint")
    def placed(rows: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), totals.to_numpy(), seed))

    return placed(row, total)


def shard(rows: DataFrame, shards: int, order: list[str], seed: int = SEED, window: int | None = None) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, ... without gaps in each shard) to every row.

    Shard sizes differ by one row at most. The result depends on the rows' order by ``order`` and on ``seed`` only. With
    ``window``, a multiple of ``shards``, rows are shuffled among that many neighbours, so an order made before, such as
    a mixture, survives at a coarser scale. Columns that are already named shard or slot are replaced. Copies of a
    row are rows of their own; an empty table stays empty.
    """
    if window is not None and window % shards:
        raise ValueError("window must be a multiple of shards")
    table = numbered(rows.drop("shard", "slot"), order)
    total = table.count()
    start = F.lit(0).cast("bigint") if window is None else F.col("number") - F.pmod("number", F.lit(window))
    size = F.lit(total).cast("bigint") if window is None else F.least(F.lit(window), F.lit(total) - start).cast("bigint")
    return (table.withColumn("place", start + place(F.col("number") - start, size, seed))
            .select("row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = SEED) -> DataFrame:
    """Shard and slot of every document, with its size and checksum: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as none and has the checksum of the empty text. The law
    is ``rows``: shards hold equally many documents, to within one, and copies of a text are spread like other
    documents. ``grown_shard`` is null, as another shard count moves most rows. Documents without doc_id are sharded too.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                        document_key().alias("_key"))
    return shard(facts, shards, ["_key", "text_crc32", "size"], seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
