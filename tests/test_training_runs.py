"""Training jobs when a day fails or the input changes."""

from __future__ import annotations

import datetime as dt

from cairn.plans import model_jobs


def test_a_failed_day_does_not_stop_the_others(spark, small_dir, monkeypatch):
    def rate(session, feats, out, max_iter):
        if out.endswith("2025-11-12"):
            raise RuntimeError("made up for the test")
        return {"silhouette": 0.5, "calinski_harabasz": 2.0, "davies_bouldin": 1.0}

    monkeypatch.setattr(model_jobs, "_fit_and_rate", rate)
    logged = []
    monkeypatch.setattr(model_jobs, "_log_runs", lambda session, data_dir, max_iter, ratings: logged.extend(ratings))
    rows = model_jobs.daily_training_runs(spark, small_dir, "2025-11-09", "2025-11-13").collect()
    status = {r.day.isoformat(): r.status for r in rows}
    assert status["2025-11-12"] == status["2025-11-09"] == "failed" and status["2025-11-13"] == "ok"
    assert len(logged) == len(rows) == 5
    failed = next(r for r in rows if r.day == dt.date(2025, 11, 12))
    assert failed.n_reports > 0 and failed.n_fitted > 0 and failed.silhouette is None


def test_trials_are_ranked_anew_when_the_input_changes(spark, tmp_path, monkeypatch):
    state = ["before"]
    monkeypatch.setattr(model_jobs, "input_state", lambda session, data_dir: state[0])

    def tune(session, data_dir):
        out = str(tmp_path / state[0])
        rows = [(i, 3, "standard", "all", i / 10 + (state[0] == "after")) for i in range(7)]
        session.createDataFrame(rows, "trial_ord int, n_clusters int, scaler string, features string, silhouette double").write.parquet(f"{out}/trials")
        model_jobs._TRAINED["tuning", state[0]] = out

    monkeypatch.setattr(model_jobs, "tune_difficulty_model", tune)
    best = lambda: [(r["rank"], r.trial_ord, r.silhouette) for r in model_jobs.rank_trials(spark, "same folder").collect()]
    assert best()[0] == best()[0] == (1, 6, 0.6)
    state[0] = "after"
    assert best()[0] == (1, 6, 1.6) and len(best()) == 5
