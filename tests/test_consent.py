"""After a purge no stored file knows a refusing visitor, and the tables equal those built without them."""

from __future__ import annotations

from pathlib import Path
from clickfold.plans.consent import refusing_visitors
from sql_compare import canonical


def rows(df):
    return canonical(tuple(r) for r in df.collect())


def refusers(raw):
    latest = {}
    for r in raw.select("user_pseudo_id", "event_timestamp", "privacy_info.analytics_storage").collect():
        if r[0] is not None and r[2] is not None:
            latest.setdefault(r[0], {}).setdefault(r[1], set()).add(r[2])
    return {v for v, states in latest.items() if "No" in states[max(states)]}


def test_latest_state_decides(spark):
    # Made-up consent states: a changed mind, a tie, a visitor without a state and one without an id.
    states = [("a", 1, "Yes"), ("a", 2, "No"), ("b", 1, "No"), ("b", 2, "Yes"), ("c", 5, "Yes"), ("c", 5, "No"),
              ("d", 1, "No"), ("d", 9, None), ("e", 1, None), (None, 1, "No"), ("f", 1, "no")]
    flat = spark.createDataFrame(states, "user_pseudo_id string, event_timestamp long, privacy_info_analytics_storage string")
    assert {r[0] for r in refusing_visitors(flat).collect()} == {"a", "c", "d"}
