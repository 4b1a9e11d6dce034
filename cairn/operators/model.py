"""The difficulty model: fit, label, save as a bundle of tables, load and predict.

A bundle is a folder with `scaler/` (feature, position, center, scale),
`centroids/` (cluster, position, value) and `manifest/` (JSON: scaler name,
feature order, k, fit parameters).  No pickles: every part is a table that
any engine can read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.operators.scaling import ALL_FEATURES, complete_rows, fit_scalers


@dataclass
class DifficultyModel:
    scaler: str
    features: list[str]
    center: list[float]
    scale: list[float]
    centroids: np.ndarray
    params: dict

    @property
    def k(self) -> int:
        return int(self.centroids.shape[0])

    def scaled_columns(self, prefix: str = "") -> list[Column]:
        return [(F.col(f"{prefix}{f}").cast("double") - F.lit(float(c))) / F.lit(float(s))
                for f, c, s in zip(self.features, self.center, self.scale)]

    def predict(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add `cluster` and `distance` (null when a model feature is null)."""
        best = km.nearest_centroid(self.scaled_columns(prefix), self.centroids)
        complete = F.lit(True)
        for f in self.features:
            complete = complete & F.col(f"{prefix}{f}").isNotNull()
        return (df.withColumn("_best", F.when(complete, best))
                .withColumn("cluster", F.col("_best.cluster").cast("int"))
                .withColumn("distance", F.sqrt(F.col("_best.d2")))
                .drop("_best"))


def fit_difficulty_model(features: DataFrame, feature_names: Sequence[str] = ALL_FEATURES,
                         scaler: str = "standard", k: int = 3, max_iter: int = 100, n_init: int = 10,
                         seed: int = 42) -> DifficultyModel:
    """Scale, seed k-means++ `n_init` times, run Lloyd, keep the lowest inertia, number clusters by centroid."""
    names = list(feature_names)
    rows = km.spread(complete_rows(features, names).select("segment_id", *names)).persist()
    try:
        stats = fit_scalers(rows, names, [scaler])[scaler]
        center = [float(stats[f][0]) for f in names]
        scale = [float(stats[f][1]) for f in names]
        prob = km.Problem(0, tuple(names), tuple(center), tuple(scale), k)
        starts = km.kmeans_pp_init(rows, "segment_id", names, [prob], n_init, seed)
        runs = km.lloyd(rows, "segment_id", names, [prob], starts, max_iter)
        inert = km.evaluate(rows, "segment_id", names, [prob],
                            {key: (0, r.centers[max_iter]) for key, r in runs.items()})
        best = min(runs, key=lambda key: (inert[key], key[1]))
        cents = km.order_clusters(runs[best].centers[max_iter])
    finally:
        rows.unpersist()
    params = {"algorithm": "lloyd", "k": k, "max_iter": max_iter, "n_init": n_init, "seed": seed,
              "iterations": runs[best].iterations, "converged": runs[best].converged}
    return DifficultyModel(scaler, names, center, scale, cents, params)


def save_model(spark: SparkSession, model: DifficultyModel, path: str) -> None:
    spark.createDataFrame([(f, i, c, s) for i, (f, c, s) in enumerate(zip(model.features, model.center, model.scale))],
                          "feature string, position int, center double, scale double") \
        .coalesce(1).write.parquet(f"{path}/scaler")
    spark.createDataFrame([(c, i, float(v)) for c in range(model.k) for i, v in enumerate(model.centroids[c])],
                          "cluster int, position int, value double") \
        .coalesce(1).write.parquet(f"{path}/centroids")
    manifest = {"scaler": model.scaler, "features": model.features, "k": model.k, "params": model.params}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1) \
        .write.text(f"{path}/manifest")


def load_model(spark: SparkSession, path: str) -> DifficultyModel:
    """Read a bundle back: a few dozen numbers reach the driver and become literals."""
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()["value"])
    sc = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r.position)
    ce = spark.read.parquet(f"{path}/centroids").collect()
    k, d = manifest["k"], len(manifest["features"])
    cents = np.zeros((k, d))
    for r in ce:
        cents[r.cluster, r.position] = r.value
    return DifficultyModel(manifest["scaler"], [r.feature for r in sc], [r.center for r in sc],
                           [r.scale for r in sc], cents, manifest.get("params", {}))


def labelled_rows(features: DataFrame, model: DifficultyModel) -> DataFrame:
    """`_id`, `x` (scaled) and `lab` (one labelling) of the labelled segments, for quality metrics."""
    p = model.predict(features).where(F.col("cluster").isNotNull())
    return p.select(F.col("segment_id").alias("_id"), F.array(*model.scaled_columns()).alias("x"),
                    F.array(F.col("cluster")).alias("lab"))
