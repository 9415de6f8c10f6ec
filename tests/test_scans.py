"""Scans in parts and the two pivot paths against brute force."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickfold.operators.attribution import carry_forward
from clickfold.operators.segments import with_segments
from clickfold.operators.sequence import previous_row
from clickfold.sources.tables import read_web_events
from sql_compare import canonical

ROW = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from([1, 2, None]),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(["x", "y", "z", None]),
)


def brute_carry(rows):
    out = []
    for v, s, t, val in rows:
        best = None
        for v2, s2, t2, val2 in rows:
            if v2 == v and s2 == s and t2 <= t and val2 is not None:
                cand = (t2, val2)
                best = cand if best is None or cand > best else best
        out.append((v, s, t, val, best[1] if best else None))
    return canonical(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30))
def test_carry_forward_in_small_parts(spark, rows):
    df = spark.createDataFrame(rows, "user_pseudo_id string, session_id long, event_timestamp long, src string")
    got = carry_forward(df, {"out": "src"}, segment_rows=2, materialize_input=False)
    assert canonical(tuple(r) for r in got.collect()) == brute_carry(rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=30))
def test_previous_row_in_small_parts(spark, rows):
    df = spark.createDataFrame(rows, "user_pseudo_id string, session_id long, event_timestamp long, src string")
    df = df.where(F.col("src").isNotNull())
    got = previous_row(df, ["user_pseudo_id", "session_id"], ["event_timestamp", "src"], [], out="prev",
                       segment_rows=2, materialize_input=False)
    expected = []
    kept = [r for r in rows if r[3] is not None]
    for v, s, t, val in kept:
        earlier = sorted((t2, val2) for v2, s2, t2, val2 in kept if (v2, s2) == (v, s) and (t2, val2) < (t, val))
        expected.append((v, s, t, val, (earlier[-1][0], earlier[-1][1]) if earlier else None))
    got_rows = [(r[0], r[1], r[2], r[3], (r[4][0], r[4][1]) if r[4] is not None else None) for r in got.collect()]
    # Rows tied on the whole order have the same previous row only up to ties.
    tied = {(v, s, t, val) for v, s, t, val in kept if sum(1 for r in kept if r == (v, s, t, val)) > 1}
    assert canonical([r for r in got_rows if r[:4] not in tied]) == canonical(
        [r for r in expected if r[:4] not in tied]
    )


def test_no_part_of_a_long_group_is_longer_than_allowed(spark):
    # One group with a steady flow, a burst within a second, and many rows at one instant.
    steady, burst = F.col("id") * 700_000_000, 5_000_000_000 + F.col("id") * 10
    times = spark.range(400).select(steady.alias("t")).union(spark.range(600).select(burst))
    rows = times.withColumn("g", F.lit("long")).union(spark.range(40).select(F.lit(7), F.lit(None)))
    parts = with_segments(rows, ["g"], "t", most_rows=50)
    sizes = {(r["_segment"].g, r["_segment"].stretch): r["count"] for r in parts.groupBy("_segment").count().collect()}
    assert sizes.pop((None, 0)) == 40
    assert sum(sizes.values()) == 1000 and max(sizes.values()) <= 50


def test_exact_repeats_by_fingerprint(spark, odd_dir):
    from clickfold.plans.raw_quality import exact_repeats_per_shard
    from clickfold.schemas import RAW_EVENT_SCHEMA

    raw = read_web_events(spark, odd_dir)
    brute = {
        r[0]: r[1]
        for r in raw.groupBy(*RAW_EVENT_SCHEMA.names)
        .count()
        .groupBy("shard_date")
        .agg(F.sum(F.col("count") - 1))
        .collect()
    }
    fast = {r[0]: r[1] for r in exact_repeats_per_shard(raw).collect()}
    assert {k: v for k, v in brute.items() if v} == {k: v for k, v in fast.items() if v}


def made_up_events(spark, n=2000):
    """Events of ten days with one parameter each; every tenth comes twice."""
    from clickfold.schemas import RAW_EVENT_SCHEMA

    blank = dict.fromkeys(RAW_EVENT_SCHEMA.names)
    rows = [
        blank
        | {
            "shard_date": f"202603{10 + i % 10}",
            "event_timestamp": 1_000 * i,
            "event_name": "page_view",
            "event_params": [{"key": "source", "value": {"string_value": str(i % 7)}}],
        }
        for i in range(n)
    ]
    return spark.createDataFrame(rows + rows[::10], RAW_EVENT_SCHEMA)


def test_repeats_are_compared_by_digest(spark):
    from clickfold.plans.raw_quality import build_duplicate_event_report, exact_repeats_per_shard

    raw = made_up_events(spark)
    for report in (exact_repeats_per_shard(raw), build_duplicate_event_report(raw)):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        groups = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert groups and not any("event_params" in line for line in groups)


def test_repeats_tell_nulls_apart_and_zeros_alike(spark):
    from clickfold.plans.raw_quality import build_duplicate_event_report
    from clickfold.schemas import RAW_EVENT_SCHEMA

    def row(city=None, region=None, value=0.0, param=0.0, key="k"):
        blank = dict.fromkeys(RAW_EVENT_SCHEMA.names)
        geo = {"city": city, "region": region}
        params = [{"key": key, "value": {"double_value": param}}, {"key": None, "value": None}]
        return blank | {"shard_date": "20260301", "geo": geo, "event_value_in_usd": value, "event_params": params}

    rows = [row("x"), row(None, "x"), row(), row(value=-0.0), row(param=-0.0), row(key="null"), row(key=None)]
    got = build_duplicate_event_report(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("20260301", 7, 5, 2, 3, 2)]
