"""Skew-safe ordered scans: neighbours and running aggregates per key.

A plain window partitioned by one key puts all rows of a hot key (the relay
beacon, a very long track, or the bridged line that has no key at all) into
one task.  These helpers split every key into buckets of bounded size (by a
sequence or time range), run the window per (key, bucket), and stitch the
buckets together through a small carry table with one row per bucket.  The
per-row work is spread over all (key, bucket) partitions; only the carry
table, rows/bucket-size in size, is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    steps: int = 2,
    prefix: str = "next",
) -> DataFrame:
    """Add `<prefix>1`, `<prefix>2` structs holding `values` of the following rows.

    Rows are ordered by `order` within `keys`; `bucket` must be non-decreasing in
    that order.  `steps` may be 1 or 2.  A missing successor gives null.
    """
    assert steps in (1, 2)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    row = F.struct(*_cols(values))
    d = (df.withColumn("_r", row)
         .withColumn("_l1", F.lead("_r", 1).over(w))
         .withColumn("_rn", F.row_number().over(w)))
    if steps == 2:
        d = d.withColumn("_l2", F.lead("_r", 2).over(w))
    heads = (d.where(F.col("_rn") <= 2)
             .groupBy(*part)
             .agg(F.max(F.when(F.col("_rn") == 1, F.col("_r"))).alias("_h1"),
                  F.max(F.when(F.col("_rn") == 2, F.col("_r"))).alias("_h2")))
    wb = Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)
    carry = heads.select(
        *part,
        F.lead("_h1", 1).over(wb).alias("_c1"),
        F.coalesce(F.lead("_h2", 1).over(wb), F.lead("_h1", 2).over(wb)).alias("_c2"),
    )
    d = d.join(carry, on=part, how="left")
    out = d.withColumn(f"{prefix}1", F.coalesce("_l1", "_c1"))
    if steps == 2:
        out = out.withColumn(
            f"{prefix}2",
            F.when(F.col("_l1").isNull(), F.col("_c2"))
            .when(F.col("_l2").isNull(), F.col("_c1"))
            .otherwise(F.col("_l2")))
    return out.drop("_r", "_l1", "_l2", "_rn", "_c1", "_c2")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    values: Sequence[str],
    name: str = "prev",
) -> DataFrame:
    """Add struct `name` with `values` of the preceding row (null for the first)."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    d = (df.withColumn("_r", F.struct(*_cols(values)))
         .withColumn("_lag", F.lag("_r", 1).over(w)))
    tails = d.groupBy(*part).agg(F.max_by("_r", F.struct(*_cols(order))).alias("_t"))
    wb = Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)
    carry = tails.select(*part, F.lag("_t", 1).over(wb).alias("_ct"))
    d = d.join(carry, on=part, how="left")
    return d.withColumn(name, F.coalesce("_lag", "_ct")).drop("_r", "_lag", "_ct")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    aggs: dict[str, tuple[str, Column]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over rows up to the current one within `keys`.

    `aggs` maps an output name to ("sum" | "max" | "min", value expression).
    `inclusive=False` aggregates strictly preceding rows only (null when none
    for max/min, 0 for sum).  Sums and extremes combine across buckets.
    """
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    fn = {"sum": F.sum, "max": F.max, "min": F.min}
    d = df
    for name, (kind, expr) in aggs.items():
        d = d.withColumn(f"_v_{name}", expr)
    inner = {n: fn[k](F.col(f"_v_{n}")).over(frame) for n, (k, _) in aggs.items()}
    for n, e in inner.items():
        d = d.withColumn(f"_in_{n}", e)
    totals = d.groupBy(*part).agg(*[fn[k](F.col(f"_v_{n}")).alias(f"_t_{n}") for n, (k, _) in aggs.items()])
    wb = Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)
    wbf = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[fn[k](F.col(f"_t_{n}")).over(wbf).alias(f"_c_{n}") for n, (k, _) in aggs.items()])
    d = d.join(carry, on=part, how="left")
    for n, (k, _) in aggs.items():
        i, c = F.col(f"_in_{n}"), F.col(f"_c_{n}")
        if k == "sum":
            val = F.coalesce(i, F.lit(0)) + F.coalesce(c, F.lit(0))
        elif k == "max":
            val = F.greatest(i, c)
        else:
            val = F.least(i, c)
        d = d.withColumn(n, val).drop(f"_v_{n}", f"_in_{n}", f"_c_{n}")
    return d
