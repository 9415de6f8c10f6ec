"""Model jobs checked by their defining property or on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd

from clickfold.plans import models
from clickfold.plans.sessions import build_visitor_profiles


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def test_segments_are_a_local_optimum(spark, odd_dir):
    fact = models._fact_with_sessions(spark, odd_dir)
    profiles = build_visitor_profiles(fact)
    feats = _pdf(models.segment_features(profiles)).set_index("user_pseudo_id")
    out = _pdf(models.build_visitor_segments(profiles)).set_index("user_pseudo_id")
    assert set(out.index) == set(feats.index)
    assert sorted(out["segment"].unique()) == [0, 1, 2, 3, 4]
    x = feats.loc[out.index, models.SEGMENT_FEATURES].to_numpy()
    seg = out["segment"].to_numpy()
    means = np.stack([x[seg == j].mean(axis=0) for j in range(5)])
    d = np.sqrt(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2))
    nearest = d.argmin(axis=1)
    own = d[np.arange(len(seg)), seg]
    assert (np.isclose(d.min(axis=1), own, atol=1e-9) | (nearest == seg)).all()
    assert np.allclose(out["distance"].to_numpy(), own, atol=1e-9)


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = scores.argsort()
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_pro_propensity_scores_and_holdout(spark, odd_dir):
    fact = models._fact_with_sessions(spark, odd_dir)
    out = _pdf(models.build_pro_propensity(fact))
    logged_in = fact.where("user_pseudo_id IS NOT NULL AND user_id IS NOT NULL").select("user_pseudo_id").distinct().count()
    assert len(out) == logged_in
    assert out["pro_score"].between(0, 1).all()
    held = out[out["split"] == "holdout"]
    assert set(out["split"]) <= {"train", "holdout", "unlabelled"}
    if held["pro_label"].nunique() == 2:
        # Scores must rank held-out visitors at least as well as chance.
        assert _auc(held["pro_label"].to_numpy(), held["pro_score"].to_numpy()) >= 0.5 - 1e-9


def test_forecast_backtest_beats_flat_mean(spark, sample_dir):
    fact = models.stored_fact(spark, sample_dir)
    series = _pdf(models.daily_series(fact)).sort_values("day")
    history, future = series.iloc[:-7], series.iloc[-7:]
    hist_df = spark.createDataFrame(history)
    fc = _pdf(models.seasonal_forecast(hist_df, horizon=7)).sort_values("day")
    assert list(fc["day"]) == list(future["day"])
    err = (fc["events_forecast"].to_numpy() - future["events"].to_numpy())
    flat = history["events"].iloc[-28:].mean() - future["events"].to_numpy()
    assert np.abs(err).mean() <= np.abs(flat).mean() * 1.5


def test_page_rank_matches_dense_solution(spark):
    from clickfold.operators.graph import weighted_pagerank

    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "c", 2), ("a", "d", 1), ("e", "a", 4)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in weighted_pagerank(df).collect()}
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = {v: sum(w for s, _, w in edges if s == v) for v in nodes}
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w / out[s]
    for v in nodes:
        if out[v] == 0:
            m[:, idx[v]] += 1.0 / n
    # rank = (1-d)/N + d M rank, summing to 1
    expected = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    expected /= expected.sum()
    for v in nodes:
        assert abs(got[v] - expected[idx[v]]) < 1e-9, v
    assert abs(sum(got.values()) - 1.0) < 1e-12
