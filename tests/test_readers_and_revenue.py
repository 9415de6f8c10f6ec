"""Related pages and revenue shares against brute force, with one very busy visitor each."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from clickfold.plans.related import build_related_pages
from clickfold.plans.revenue import build_revenue_attribution


def brute_related(reads, keep):
    readers = {}
    for reader, page in reads:
        if reader is not None and page is not None:
            readers.setdefault(page, set()).add(reader)
    ranked = {}
    for a, b in permutations(readers, 2):
        shared = len(readers[a] & readers[b])
        if shared:
            ranked.setdefault(a, []).append((-shared / len(readers[a] | readers[b]), b, shared))
    return {(a, k + 1, b, n, -s) for a, found in ranked.items() for k, (s, b, n) in enumerate(sorted(found)[:keep])}


@pytest.mark.parametrize("masked", [0, 2])
def test_related_pages(spark, masked):
    rng = random.Random(masked)
    pages = [f"p{k:02}" for k in range(60)]
    reads = [(f"v{rng.randrange(40)}", rng.choice(pages[: rng.choice([10, 50])])) for _ in range(150)]
    reads += [("crawler", p) for p in pages] + [("half", p) for p in pages[::2]] + [(None, "p01"), ("x", None), ("y", "alone")]
    got = build_related_pages(spark.createDataFrame(reads, "reader string, page string"), 4, masked, many_pages=7)
    assert {tuple(r) for r in got.collect()} == brute_related(reads, 4)


def brute_revenue(sessions, purchases):
    out = {}
    for visitor, time, value in purchases:
        if visitor is None or value is None:
            continue
        touches = sorted((t, i, s or "(direct)") for v, i, t, s in sessions if v == visitor and t <= time) or [(0, 0, "(direct)")]
        for source in {s for *_, s in touches}:
            out.setdefault(source, [0, 0.0, 0.0, 0.0])[0] += 1
        out[touches[0][2]][1] += value
        out[touches[-1][2]][2] += value
        for *_, source in touches:
            out[source][3] += value / len(touches)
    return out


def test_revenue_adds_up_for_a_busy_visitor(spark):
    rng = random.Random(6)
    who = lambda: rng.choice(["busy", "busy", "busy", "a", "b", "c"])
    sessions = [(who(), k, rng.randrange(90), rng.choice(["x", "y", "z", None, "(direct)"])) for k in range(200)]
    purchases = [(who(), rng.randrange(100), float(rng.randint(1, 50))) for _ in range(80)]
    purchases += [("new", 5, 7.0), (None, 5, 7.0), ("a", 50, None)]
    want = brute_revenue(sessions, purchases)
    visits = spark.createDataFrame(sessions, "user_pseudo_id string, session_id long, t long, entry_source string")
    sold = spark.createDataFrame(purchases, "user_pseudo_id string, event_timestamp long, event_value_in_usd double")
    visits = visits.selectExpr("user_pseudo_id", "session_id", "timestamp_micros(t) AS start_ts", "entry_source")
    for segment_rows in (20, 10_000):
        got = {r.source: list(r)[1:] for r in build_revenue_attribution(visits, sold, segment_rows).collect()}
        assert {s: [pytest.approx(x) for x in v] for s, v in want.items()} == got


def test_related_pages_are_ranked_without_their_texts(spark):
    reads = spark.createDataFrame([("v", "/a"), ("v", "/b"), ("w", "/a")], "reader string, page string")
    plan = build_related_pages(reads)._jdf.queryExecution().optimizedPlan().toString()
    ranked = [line for line in plan.splitlines() if "Window [" in line]
    assert ranked and not any("page" in line or "related" in line for line in ranked)
