"""Model jobs: scalers, training, quality metrics, relabelling and scoring.

Training writes the feature table, the labelled segments, the model bundle and
a row in the runs table under one output folder.  Jobs that need a trained
model reuse the bundle trained on the same data folder earlier in the
session (training is seeded, so a rerun would give the same model).
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import kmeans as km
from cairn.operators import scoring as sc
from cairn.operators.features import event_counts, features_from_counts, ping_reports, snapped_events
from cairn.operators.model import (DifficultyModel, fit_difficulty_model, labelled_rows, load_model,
                                   save_model)
from cairn.operators.quality import cluster_scores, sampled_silhouette, silhouettes
from cairn.operators.scaling import ALL_FEATURES, complete_rows, fit_scalers, scaled
from cairn.operators.segments import build_segments
from cairn.plans.segment_jobs import input_state, segment_features_job, stored_features_path
from cairn.sources.tables import merge_append, new_output_dir, read_table, shared_dir, stored

CLUSTERS = 3
RESTARTS = 10
METRICS = ("silhouette", "calinski_harabasz", "davies_bouldin")
# Days whose models may be trained at the same time.
DAILY_JOBS = 4

_TRAINED: dict = {}
_LOG = logging.getLogger(__name__)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of this data folder (written once per session)."""
    path = stored_features_path(spark, data_dir)
    if path is None or not _exists(spark, path):
        segment_features_job(spark, data_dir)
        path = stored_features_path(spark, data_dir)
    return spark.read.parquet(path)


def _fit_and_rate(spark: SparkSession, feats: DataFrame, out: str, max_iter: int) -> dict[str, float | None]:
    """Fit the difficulty model, write its bundle and the labelled segments under `out`, and rate the clustering."""
    save_model(spark, fit_difficulty_model(feats, ALL_FEATURES, "standard", k=CLUSTERS, max_iter=max_iter, n_init=RESTARTS, seed=42),
               f"{out}/model")
    model = load_model(spark, f"{out}/model")
    model.predict(feats).select("segment_id", "cluster", "distance").write.parquet(f"{out}/labelled")
    rows = labelled_rows(feats, model).persist()
    try:
        return {"silhouette": silhouettes(rows, [model.k])[0], **cluster_scores(rows, [model.k])[0]}
    finally:
        rows.unpersist()


def _log_runs(spark: SparkSession, data_dir: str, max_iter: int, ratings: list[dict[str, float | None] | None]) -> None:
    """Append training runs to the runs table of the shared folder; a run without ratings has failed."""
    rows = [(uuid.uuid4().hex, data_dir, "standard", ",".join(ALL_FEATURES), CLUSTERS, max_iter, RESTARTS,
             *[r and r[m] for m in METRICS], "ok" if r else "failed") for r in ratings]
    runs = spark.createDataFrame(rows, "run_id string, data_dir string, scaler string, features string, k int, max_iter int, "
                                       "n_init int, silhouette double, calinski_harabasz double, davies_bouldin double, status string")
    merge_append(runs, os.path.join(shared_dir(spark), "cairn-runs"), ["run_id"])


def train_difficulty_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardise six features, k-means with k = 3, label every segment, save model and metrics.

    Writes `labelled/` (segment_id, cluster, distance), `model/` (the bundle)
    and appends silhouette, Calinski-Harabasz and Davies-Bouldin to the
    `runs` table in the shared folder, where a run that raises an error is
    marked as failed.  Returns the labelled table.
    """
    out = out_dir or new_output_dir(spark, "difficulty_model")
    ratings = None
    try:
        ratings = _fit_and_rate(spark, feature_table(spark, data_dir), out, 100)
    finally:
        _log_runs(spark, data_dir, 100, [ratings])
    _TRAINED[input_state(spark, data_dir)] = out
    return spark.read.parquet(f"{out}/labelled").select("segment_id", "cluster", "distance")


def daily_training_runs(spark: SparkSession, data_dir: str, first: str = "2025-11-09", last: str = "2025-11-26",
                        out_dir: str | None = None) -> DataFrame:
    """Train the difficulty model on each day's pings and emergencies and rate every run.

    All events are snapped once and counted per segment and day.  A day without reports, or with too few different
    segments for three clusters, gives a failed run; so does one whose training raises an error, which is logged and doesn't
    stop the others.  Writes the bundle of every other day under `date=<day>/`.
    """
    out = out_dir or new_output_dir(spark, "daily_training")
    points, pings, emergencies = (read_table(spark, data_dir, t) for t in ("track_points", "pings", "emergencies"))
    day = F.to_date("timestamp").alias("day")
    segments = stored(build_segments(points), "segments")
    counts = stored(event_counts(snapped_events(segments, pings, emergencies).withColumn("day", day), ["segment_id", "day"]),
                    "daily_counts")
    start = dt.date.fromisoformat(first)
    days = [start + dt.timedelta(days=i) for i in range((dt.date.fromisoformat(last) - start).days + 1)]
    reports = {r.day: r["count"] for r in
               ping_reports(pings).select(day).where(F.col("day").isin(days)).groupBy("day").count().collect()}

    def run(date: dt.date):
        feats = features_from_counts(segments, counts.where(F.col("day") == date).drop("day")).persist()
        n_fitted = None
        try:
            fitted = complete_rows(feats)
            n_fitted = fitted.count()
            ok = (reports.get(date, 0) > 0 and n_fitted > CLUSTERS
                  and fitted.select(*ALL_FEATURES).distinct().limit(CLUSTERS).count() == CLUSTERS)
            return n_fitted, _fit_and_rate(spark, feats, f"{out}/date={date}", 300) if ok else None
        except Exception:
            _LOG.exception("training on %s failed", date)
            return n_fitted, None
        finally:
            feats.unpersist()

    with ThreadPoolExecutor(DAILY_JOBS) as pool:
        results = list(pool.map(run, days))
    _log_runs(spark, data_dir, 300, [ratings for _, ratings in results])
    rows = [(d, "ok" if r else "failed", reports.get(d, 0), n, *[r and r[m] for m in METRICS])
            for d, (n, r) in zip(days, results)]
    return spark.createDataFrame(rows, "day date, status string, n_reports bigint, n_fitted bigint, silhouette double, "
                                       "calinski_harabasz double, davies_bouldin double")


def trained(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the model trained on `data_dir` in this session (training it if needed)."""
    key = input_state(spark, data_dir)
    path = _TRAINED.get(key)
    if path is None or not _exists(spark, f"{path}/model/manifest"):
        train_difficulty_model(spark, data_dir)
        path = _TRAINED[key]
    return path


def _model_and_labels(spark: SparkSession, data_dir: str) -> tuple[DifficultyModel, DataFrame, DataFrame]:
    path = trained(spark, data_dir)
    return load_model(spark, f"{path}/model"), spark.read.parquet(f"{path}/labelled"), feature_table(spark, data_dir)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per difficulty cluster of the trained model."""
    _, lab, _ = _model_and_labels(spark, data_dir)
    return lab.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_segments"))


def difficulty_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer: labelled segment positions and the label scaled into [0, 1) for colouring."""
    _, lab, feats = _model_and_labels(spark, data_dir)
    lab = lab.where(F.col("cluster").isNotNull())
    lo, hi = lab.agg(F.min("cluster"), F.max("cluster")).first()
    d = lab.join(feats.select("segment_id", "lat", "lon"), "segment_id")
    shade = (F.col("cluster") - F.lit(lo)) / (F.lit(hi) - F.lit(lo) + F.lit(1e-9))
    return d.select("segment_id", "lon", "lat", "cluster", shade.alias("shade"))


def segments_in_cluster(spark: SparkSession, data_dir: str, label: int = 0) -> DataFrame:
    """All segments the trained model put in cluster `label`, with their features (-1 gives none)."""
    _, lab, feats = _model_and_labels(spark, data_dir)
    return (lab.where(F.col("cluster") == F.lit(label)).join(feats, "segment_id")
            .select("segment_id", "cluster", "lat", "lon", "slope", "curvature", "density", "offtrack_rate",
                    "stuck_rate", "sos_rate"))


def _rows(spark: SparkSession, data_dir: str) -> tuple[DifficultyModel, DataFrame]:
    model, _, feats = _model_and_labels(spark, data_dir)
    return model, labelled_rows(feats, model)


def exact_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette (Euclidean, all pairs) of the trained clustering."""
    model, rows = _rows(spark, data_dir)
    return spark.createDataFrame([(silhouettes(rows, [model.k])[0],)], "silhouette double")


def sampled_silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette estimated from a hash sample of segments, for tables where all pairs are too many."""
    model, rows = _rows(spark, data_dir)
    s, n = sampled_silhouette(rows, [model.k])[0]
    return spark.createDataFrame([(s, n)], "silhouette double, n_used bigint")


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the trained clustering."""
    model, rows = _rows(spark, data_dir)
    return spark.createDataFrame([(cluster_scores(rows, [model.k])[0]["calinski_harabasz"],)],
                                 "calinski_harabasz double")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin score of the trained clustering."""
    model, rows = _rows(spark, data_dir)
    return spark.createDataFrame([(cluster_scores(rows, [model.k])[0]["davies_bouldin"],)], "davies_bouldin double")


def clustering_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared distance of labelled segments to their assigned centroid."""
    _, lab, _ = _model_and_labels(spark, data_dir)
    return lab.where(F.col("cluster").isNotNull()).agg(
        F.sum(F.col("distance") * F.col("distance")).alias("inertia"), F.count(F.lit(1)).alias("n_rows"))


def predict_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment relabelled with the model bundle loaded from storage."""
    path = trained(spark, data_dir)
    model = load_model(spark, f"{path}/model")
    return model.predict(feature_table(spark, data_dir)).select("segment_id", "cluster", "distance")


def fit_scalers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale of each feature under the standard, min-max and robust scalers."""
    feats = complete_rows(feature_table(spark, data_dir))
    stats = fit_scalers(feats, ALL_FEATURES)
    rows = [(s, f, float(c), float(v)) for s, fs in stats.items() for f, (c, v) in fs.items() if c is not None]
    return spark.createDataFrame(rows, "scaler string, feature string, center double, scale double")


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling statistics from approximate quartiles (for very large feature tables)."""
    from cairn.operators.scaling import approx_quantiles

    feats = complete_rows(feature_table(spark, data_dir))
    q = approx_quantiles(feats, ALL_FEATURES)
    rows = []
    for f in ALL_FEATURES:
        q1, med, q3 = q[f]
        if med is None:  # no segment has all features
            continue
        iqr = q3 - q1
        rows.append((f, float(q1), float(med), float(q3), float(iqr if iqr != 0 else 1.0)))
    return spark.createDataFrame(rows, "feature string, q1 double, median double, q3 double, iqr double")


def kmeans_fixed_start(spark: SparkSession, data_dir: str, k: int = 3, rounds: int = 20) -> DataFrame:
    """Deterministic k-means: standardised features, the k lowest-id rows as starting centres, fixed rounds."""
    feats = complete_rows(feature_table(spark, data_dir)).persist()
    try:
        stats = fit_scalers(feats, ALL_FEATURES, ["standard"])["standard"]
        cols = scaled(ALL_FEATURES, stats)
        first = feats.orderBy("segment_id").limit(k).select(*cols).collect()
        starts = np.array([[r[f] for f in ALL_FEATURES] for r in first])
        prob = km.Problem(0, tuple(ALL_FEATURES), tuple(stats[f][0] for f in ALL_FEATURES),
                          tuple(stats[f][1] for f in ALL_FEATURES), len(starts))
        res = km.lloyd(feats, "segment_id", ALL_FEATURES, [prob], {(0, 0): starts}, rounds, tol=-1.0)
        cents = res[(0, 0)].centers[rounds]
        best = km.nearest_centroid(cols, cents)
        out = feats.select("segment_id", best.alias("_b")).select(
            "segment_id", F.col("_b.cluster").cast("int").alias("cluster"), F.sqrt("_b.d2").alias("distance"))
        path = new_output_dir(spark, "kmeans_fixed_start")
        out.write.parquet(path)
        return spark.read.parquet(path)
    finally:
        feats.unpersist()


def score_feature_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature requests scored with the saved model: cluster and distance per row, or an error."""
    path = trained(spark, data_dir)
    model = load_model(spark, f"{path}/model")
    req = read_table(spark, data_dir, "score_requests").where(F.col("endpoint") == "features")
    out = sc.score_feature_requests(req, model).select(*sc.FEATURE_REQUEST_COLUMNS)
    dest = out_dir or new_output_dir(spark, "feature_scores")
    out.write.parquet(dest)
    return spark.read.parquet(dest)


def score_coordinate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate requests: difficulty cluster of the segment that starts at the coordinate."""
    path = trained(spark, data_dir)
    model = load_model(spark, f"{path}/model")
    req = read_table(spark, data_dir, "score_requests").where(F.col("endpoint") == "coordinates")
    return sc.score_coordinate_requests(req, feature_table(spark, data_dir), model).select(*sc.COORD_REQUEST_COLUMNS)


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate requests joined to the stored segment features by exact position."""
    req = read_table(spark, data_dir, "score_requests").where(F.col("endpoint") == "coordinates")
    return sc.lookup_features(req, feature_table(spark, data_dir)).select(*sc.LOOKUP_COLUMNS)


def _grid_search(spark: SparkSession, data_dir: str, grid, name: str, out_dir: str | None) -> DataFrame:
    from cairn.operators.tuning import TRIAL_COLUMNS, run_grid

    out = out_dir or new_output_dir(spark, name)
    rows = km.spread(complete_rows(feature_table(spark, data_dir)).select("segment_id", *ALL_FEATURES)).persist()
    try:
        trials, winners = run_grid(rows, grid)
    finally:
        rows.unpersist()
    schema = ("trial_ord int, n_clusters int, max_iter int, n_init int, algorithm string, scaler string, "
              "features string, n_features int, silhouette double, calinski_harabasz double, "
              "davies_bouldin double, inertia double, is_best boolean")
    table = spark.createDataFrame([tuple(t[c] for c in TRIAL_COLUMNS) for t in trials], schema)
    table.coalesce(1).write.parquet(f"{out}/trials")
    best = [t for t in trials if t["is_best"]]
    if best:
        prob, cents = winners[best[0]["trial_ord"]]
        model = DifficultyModel(best[0]["scaler"], list(prob.features), list(prob.center), list(prob.scale),
                                km.order_clusters(np.asarray(cents)),
                                {k: best[0][k] for k in ("n_clusters", "max_iter", "n_init", "algorithm", "features")})
        save_model(spark, model, f"{out}/model")
        model.predict(feature_table(spark, data_dir)).select("segment_id", "cluster", "distance") \
            .write.parquet(f"{out}/labelled")
    _TRAINED[name, input_state(spark, data_dir)] = out
    return spark.read.parquet(f"{out}/trials").select(*TRIAL_COLUMNS)


def tune_difficulty_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full grid search (1,080 trials); writes the trials table and the refitted best model."""
    from cairn.operators.tuning import FULL_GRID

    return _grid_search(spark, data_dir, FULL_GRID, "tuning", out_dir)


def small_grid_tune(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smaller grid search (96 trials); writes the trials table and the refitted best model."""
    from cairn.operators.tuning import SMALL_GRID

    return _grid_search(spark, data_dir, SMALL_GRID, "small_tuning", out_dir)


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best trials of the full grid search by silhouette (earliest trial on ties)."""
    key = ("tuning", input_state(spark, data_dir))
    path = _TRAINED.get(key)
    if path is None or not _exists(spark, f"{path}/trials"):
        tune_difficulty_model(spark, data_dir)
        path = _TRAINED[key]
    t = spark.read.parquet(f"{path}/trials")
    top = t.orderBy(F.col("silhouette").desc(), F.col("trial_ord")).limit(5).collect()
    rows = [(i + 1, r.trial_ord, r.n_clusters, r.scaler, r.features, r.silhouette) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, trial_ord int, n_clusters int, scaler string, features string, "
                                       "silhouette double")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10 on all six standardised features, ten restarts each."""
    from cairn.operators.tuning import elbow

    rows = km.spread(complete_rows(feature_table(spark, data_dir)).select("segment_id", *ALL_FEATURES)).persist()
    try:
        pts = elbow(rows)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(p["k"], p["inertia"], p["silhouette"]) for p in pts],
                                 "k int, inertia double, silhouette double")


def spectral_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral clustering (10-neighbour graph, k = 3) of the standardised segments, next to the k-means label."""
    from cairn.operators.spectral import spectral_clustering as spectral

    shared_dir(spark)
    path = trained(spark, data_dir)
    model = load_model(spark, f"{path}/model")
    feats = feature_table(spark, data_dir)
    rows = labelled_rows(feats, model)
    sp = spectral(rows.select("_id", "x"), k=model.k)
    km_lab = spark.read.parquet(f"{path}/labelled").select(F.col("segment_id").alias("_id"),
                                                             F.col("cluster").alias("kmeans_cluster"))
    out = new_output_dir(spark, "spectral")
    sp.join(km_lab, "_id").select(F.col("_id").alias("segment_id"), F.col("cluster").alias("spectral_cluster"),
                                  "kmeans_cluster").write.parquet(out)
    return spark.read.parquet(out)
