"""Eleven hand-made events through flatten, fact, both summaries and companies.

The events are made up for this test; each row shows one rule (see comments).
"""

from __future__ import annotations

import pytest
from clickfold.plans.fact import build_event_fact
from clickfold.plans.summaries import (
    build_company_dimension,
    build_daily_event_summary,
)
from clickfold.schemas import RAW_EVENT_SCHEMA

T0 = 1704110400000000  # 2024-01-01 12:00:00 UTC
H = "https://n.example"


def p(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "double_value": None}}


def event(day, t, visitor, name, params):
    return {
        "event_date": "20240101" if day == 1 else "20240102",
        "event_timestamp": T0 + t * 1_000_000,
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": visitor,
        "platform": "WEB",
        "stream_id": "1",
        "geo": {"city": "c", "country": "BR", "continent": "Americas", "region": "r", "sub_continent": None, "metro": None},
        "device": {"category": "desktop", "operating_system": "os"},
        "shard_date": "20240101" if day == 1 else "20240102",
    }


EVENTS = [
    event(1, 0, "a", "page_view", [p("ga_session_id", i=1), p("page_location", f"{H}/x?utm=1")]),
    event(1, 10, "a", "session_start", [p("ga_session_id", i=1), p("source", "s1"), p("medium", "m1"), p("campaign", "c1")]),
    event(1, 20, "a", "page_view", [
        p("ga_session_id", "1"), p("source", "s2"), p("company", "Acme"), p("plan", "basic"),
        p("is_pro", "true"), p("login_id", "10"), p("page_location", f"{H}/x?utm=2"),
    ]),
]
EVENTS.append(dict(EVENTS[2]))  # an exact repeat merges into one event
EVENTS += [
    event(1, 30, "a", "page_view", [
        p("ga_session_id", i=2), p("company", "Zeta"), p("plan", "gold"), p("login_id", "9"),
        p("page_location", f"{H}/x?utm=1"),
    ]),
    event(1, 40, "b", "page_view", []),
    event(1, 50, "b", "scroll", None),
    event(1, 60, None, "page_view", [p("company", "Acme"), p("plan", "team"), p("page_location", "app://home")]),
    event(2, 86400, "a", "page_view", [p("ga_session_id", i=1), p("page_location", H)]),
    event(2, 86410, "b", "click", [p("ga_session_id", "x"), p("source", "s3"), p("company", "Acme")]),
    event(2, 86420, "b", "page_view", [p("page_location", f"{H}/y#top")]),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [{f.name: e.get(f.name) for f in RAW_EVENT_SCHEMA.fields} for e in EVENTS]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


@pytest.fixture(scope="module")
def fact(raw):
    return build_event_fact(raw)


def test_fact_rows(fact):
    got = sorted(
        (r.event_timestamp - T0) // 1_000_000
        for r in fact.collect()
    )
    assert got == [0, 10, 20, 30, 40, 50, 60, 86400, 86410, 86420]
    by_t = {(r.event_timestamp - T0) // 1_000_000: r for r in fact.collect()}

    def traffic(t):
        r = by_t[t]
        return (r.traffic_source_source, r.traffic_source_medium, r.traffic_source_name)

    assert traffic(0) == (None, None, None)  # nothing flows backwards
    assert traffic(10) == ("s1", "m1", "c1")
    assert traffic(20) == ("s2", "m1", "c1")  # each column fills on its own
    assert traffic(30) == (None, None, None)  # a new session starts empty
    assert traffic(86400) == ("s2", "m1", "c1")  # sessions cross midnight
    assert traffic(86410) == ("s3", None, None) and traffic(86420) == ("s3", None, None)
    assert traffic(40) == (None, None, None) and traffic(50) == (None, None, None)
    assert {by_t[t].user_id for t in (0, 10, 20, 30, 86400)} == {"9"}  # '9' beats '10'
    assert by_t[60].fact_id is None and by_t[60].user_id is None
    assert by_t[20].page_url_clean == f"{H}/x" and by_t[20].hostname == "n.example"


def test_event_summary(fact):
    got = sorted(
        (r.total_events, r.unique_users, r.total_sessions)
        for r in build_daily_event_summary(fact).collect()
    )
    assert got == sorted([(2, 2, 0), (1, 1, 1), (1, 0, 0)] + [(1, 1, 0)] * 6)


def test_company_dimension(fact):
    got = {r.user_company: r for r in build_company_dimension(fact).collect()}
    assert set(got) == {"Acme", "Zeta"}
    acme, zeta = got["Acme"], got["Zeta"]
    assert (acme.current_plan, str(acme.first_seen), str(acme.last_seen), acme.total_events) == (
        None,
        "2024-01-01",
        "2024-01-02",
        3,
    )
    assert (zeta.current_plan, zeta.total_events) == ("gold", 1)
    assert acme.customer_tier is None and acme.account_manager is None
