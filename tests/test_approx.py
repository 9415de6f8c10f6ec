"""Sketch-based reports stay within their stated error of the exact reports."""

from __future__ import annotations

import pandas as pd
import pytest

from clickfold.plans import approx, fact, reports, sessions, summaries


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_approx_event_summary_error(spark, sample_dir, odd_dir, which):
    root = sample_dir if which == "sample" else odd_dir
    f = fact.stored_fact(spark, root)
    exact = _pdf(summaries.build_daily_event_summary(f))
    est = _pdf(approx.build_approx_daily_event_summary(f))
    keys = summaries.EVENT_SUMMARY_KEYS
    m = exact.merge(est, on=keys, how="outer", suffixes=("", "_a"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["total_events"] == m["total_events_a"]).all()
    err = (m["unique_users_approx"] - m["unique_users"]).abs()
    assert (err <= (0.1 * m["unique_users"]).clip(lower=3)).all()
    big = m[m["unique_users"] >= 100]
    if len(big):
        assert (err[big.index] / big["unique_users"]).mean() <= 0.03


def test_approx_rolling_active_error(spark, odd_dir):
    f = fact.stored_fact(spark, odd_dir)
    exact = _pdf(reports.build_rolling_active_visitors(f)).set_index("day")
    est = _pdf(approx.build_approx_rolling_active_visitors(f)).set_index("day")
    assert list(exact.index) == list(est.index)
    for col in ("dau", "wau", "mau"):
        err = (est[f"{col}_approx"] - exact[col]).abs()
        assert (err <= (0.05 * exact[col]).clip(lower=3)).all(), col


def test_duration_quantiles_are_present_values_of_right_rank(spark, odd_dir):
    s = sessions.session_summary(spark, odd_dir)
    est = _pdf(approx.build_approx_session_duration_quantiles(s))
    from clickfold.functions import dates

    per = _pdf(s.select(dates.timestamp_reporting_date("start_ts").alias("day"), "duration_seconds"))
    for _, row in est.iterrows():
        values = sorted(per[per["day"] == row["day"]]["duration_seconds"])
        n = len(values)
        assert n == row["sessions"]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            # With few sessions no rank may lie within 0.01 of q; then the
            # nearest achievable rank is the best any estimate can do.
            best = min(abs(r / n - q) for r in range(1, n + 1))
            assert ranks and min(abs(r / n - q) for r in ranks) <= max(0.01, best) + 1e-12, (
                row["day"],
                name,
            )


def test_approx_top_pages_threshold(spark, odd_dir):
    f = fact.stored_fact(spark, odd_dir)
    views = _pdf(f.where("event_name = 'page_view' AND page_url_clean IS NOT NULL").select("page_url_clean"))
    true = views["page_url_clean"].value_counts()
    total = len(views)
    got = {r["page_url_clean"]: r["pageviews_est"] for r in approx.build_approx_top_pages(f).collect()}
    for url, c in true.items():
        if c >= 0.005 * total:
            assert url in got
        if c < 0.004 * total:
            assert url not in got
    for url, est in got.items():
        assert abs(est - true[url]) <= 0.0005 * total
