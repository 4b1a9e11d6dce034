"""Feature scalers fitted with aggregates: standard, min-max and robust.

A scaled value is (x - center) / scale.  A scale of 0 becomes 1, so a constant
feature scales to 0.  Quartiles interpolate linearly between order statistics
(position p * (n - 1)).  Exact quartiles are found by counting alone: approximate
quartiles bracket each wanted order statistic, and a few passes of histograms
narrow the bracket to one value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALERS = ("standard", "minmax", "robust")
FEATURE_SETS = {
    "all": ["slope", "curvature", "offtrack_rate", "density", "stuck_rate", "sos_rate"],
    "geometry_safety": ["slope", "curvature", "stuck_rate", "sos_rate"],
    "behaviour": ["offtrack_rate", "density", "stuck_rate", "sos_rate"],
    "geometry_traffic": ["slope", "curvature", "density"],
}
ALL_FEATURES = FEATURE_SETS["all"]
QUARTILES = (0.25, 0.5, 0.75)
# Accuracy of the quantile sketches: rank error at most n / ACCURACY.
ACCURACY = 10000
# Bins between the ends of a bracket.
BINS = 1024
_LARGEST = 1.7e308


def complete_rows(df: DataFrame, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Rows whose listed features are all non-null (and not NaN)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.where(cond)


def _number(feature: str) -> Column:
    x = F.col(feature).cast("double")
    return F.when(~F.isnan(x), x)


def _bin(x: Column, lo: float, hi: float) -> Column:
    """Number of the bin of `x`: those below, at, between (BINS of them), at and above the bracket's ends, in order."""
    a, b = max(lo, -_LARGEST), min(hi, _LARGEST)
    half = 0.5 if math.isinf(b - a) else 1.0
    width = b * half - a * half
    between = F.least(F.floor((x * half - F.lit(a * half)) / F.lit(width) * BINS), F.lit(BINS - 1)) if width > 0 else F.lit(0)
    return (F.when(x < F.lit(lo), -2).when(x == F.lit(lo), -1).when(x > F.lit(hi), BINS + 1).when(x == F.lit(hi), BINS)
            .otherwise(between)).cast("int")


def order_statistics(df: DataFrame, ranks: dict[str, set[int]], brackets: dict[tuple[str, int], tuple[float, float]]) -> dict[tuple[str, int], float]:
    """The value at each 0-based rank of each feature, found by counting.

    `brackets` guesses the values between which each (feature, rank) lies. Every pass counts the rows in bins across the
    brackets; the bin that holds the rank is the next bracket, until it holds a single value. A wrong guess only costs a
    pass, and no task or driver holds more than the bins.
    """
    open_ranks = {(f, r): brackets[f, r] for f, own in ranks.items() for r in own}
    found: dict[tuple[str, int], float] = {}
    while open_ranks:
        asked = sorted({(f, *ends) for (f, _), ends in open_ranks.items()})
        bins = F.array(*[F.struct(F.lit(i).alias("ask"), _bin(_number(f), lo, hi).alias("bin"), _number(f).alias("x")) for i, (f, lo, hi) in enumerate(asked)])
        counted = (df.select(F.explode(bins).alias("b")).where("b.x is not null").groupBy("b.ask", "b.bin")
                   .agg(F.count("*").alias("n"), F.min("b.x").alias("lo"), F.max("b.x").alias("hi")).collect())
        histograms: dict[int, list] = {}
        for row in sorted(counted, key=lambda r: (r["ask"], r["bin"])):
            histograms.setdefault(row["ask"], []).append(row)
        for (f, rank), ends in list(open_ranks.items()):
            below = 0
            for row in histograms[asked.index((f, *ends))]:
                below += row["n"]
                if rank < below:
                    break
            if row["lo"] == row["hi"]:
                found[f, rank] = row["lo"]
                del open_ranks[f, rank]
            else:
                open_ranks[f, rank] = row["lo"], row["hi"]
    return found


def exact_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float] = QUARTILES,
                    accuracy: int = ACCURACY) -> dict[str, list[float]]:
    """Exact linearly interpolated quantiles of each feature (nulls and NaN ignored)."""
    x = {f: _number(f) for f in features}
    around = [min(1.0, max(0.0, p + s * 2.0 / accuracy)) for p in probs for s in (-1, 1)]
    first = df.agg(*[F.count(x[f]).alias(f"n_{f}") for f in features],
                   *[F.percentile_approx(x[f], around, accuracy).alias(f"a_{f}") for f in features]).collect()[0]
    ranks: dict[str, set[int]] = {f: set() for f in features}
    brackets = {}
    for f in features:
        for j, p in enumerate(probs):
            at = p * (first[f"n_{f}"] - 1)
            for rank in {math.floor(at), math.ceil(at)} if first[f"n_{f}"] else ():
                ranks[f].add(rank)
                brackets[f, rank] = tuple(first[f"a_{f}"][2 * j:2 * j + 2])
    values = order_statistics(df, ranks, brackets)

    def quantile(f: str, p: float) -> float | None:
        if not first[f"n_{f}"]:
            return None
        at = p * (first[f"n_{f}"] - 1)
        low, high = values[f, math.floor(at)], values[f, math.ceil(at)]
        return low if low == high else low + (at - math.floor(at)) * (high - low)

    return {f: [quantile(f, p) for p in probs] for f in features}


def approx_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float] = QUARTILES,
                     accuracy: int = ACCURACY) -> dict[str, list[float]]:
    """Quantiles from Spark's sketch: each is a value of the column within n / accuracy ranks."""
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), list(probs), accuracy).alias(f)
                   for f in features]).collect()[0]
    return {f: list(row[f]) if row[f] is not None else [None] * len(probs) for f in features}


def _nz(v):
    return 1.0 if v is None or v == 0 or (isinstance(v, float) and math.isnan(v)) else float(v)


def fit_scalers(df: DataFrame, features: Sequence[str] = ALL_FEATURES, scalers: Sequence[str] = SCALERS,
                approximate: bool = False) -> dict[str, dict[str, tuple[float, float]]]:
    """{scaler: {feature: (center, scale)}} fitted on `df` in one pass plus the quantile pass."""
    for s in scalers:
        if s not in SCALERS:
            raise ValueError(f"unknown scaler {s!r}; expected one of {SCALERS}")
    x = {f: F.col(f).cast("double") for f in features}
    row = df.agg(*[e for f in features for e in (
        F.avg(x[f]).alias(f"mean_{f}"), F.stddev_pop(x[f]).alias(f"std_{f}"),
        F.min(x[f]).alias(f"min_{f}"), F.max(x[f]).alias(f"max_{f}"))]).collect()[0]
    out: dict[str, dict[str, tuple[float, float]]] = {}
    if "standard" in scalers:
        out["standard"] = {f: (row[f"mean_{f}"], _nz(row[f"std_{f}"])) for f in features}
    if "minmax" in scalers:
        out["minmax"] = {f: (row[f"min_{f}"], _nz(None if row[f"max_{f}"] is None
                                                  else row[f"max_{f}"] - row[f"min_{f}"])) for f in features}
    if "robust" in scalers:
        q = approx_quantiles(df, features) if approximate else exact_quantiles(df, features)
        out["robust"] = {f: (q[f][1], _nz(None if q[f][0] is None else q[f][2] - q[f][0])) for f in features}
    return out


def scaled(features: Sequence[str], stats: dict[str, tuple[float, float]]) -> list[Column]:
    """Scaled feature columns (named as the features) under one scaler's statistics."""
    return [((F.col(f).cast("double") - F.lit(stats[f][0])) / F.lit(stats[f][1])).alias(f) for f in features]


def scaler_table(spark, stats: dict[str, dict[str, tuple[float, float]]]) -> DataFrame:
    rows = [(s, f, float(c) if c is not None else None, float(sc)) for s, fs in stats.items()
            for f, (c, sc) in fs.items()]
    return spark.createDataFrame(rows, "scaler string, feature string, center double, scale double")
