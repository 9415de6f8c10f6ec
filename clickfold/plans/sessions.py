"""Session and visitor reports.

A session is a (visitor, session id) pair with both present. Per-session and
per-visitor figures are grouped aggregations; ordered steps (funnels, page to
page moves, plan periods) use bucketed scans so that no session, visitor or
company has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import dates, urls
from clickfold.operators.attribution import carry_forward
from clickfold.operators.pivot import pivot_params
from clickfold.operators.selection import kth_smallest
from clickfold.operators.sequence import previous_row
from clickfold.plans.fact import (
    EVENTS_CTES_SQL,
    build_event_fact_from_events,
    build_session_attribution,
)
from clickfold.plans.reports import build_high_volume_visitors
from clickfold.plans.summaries import named
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.storage import materialize
from clickfold.sources.tables import read_web_events

SESSION = ["user_pseudo_id", "session_id"]
FUNNEL_STEPS = ["session_start", "page_view", "scroll", "purchase"]


def _n() -> Column:
    return F.count(F.lit(1))


def in_sessions(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())


def build_session_summary(attributed: DataFrame) -> DataFrame:
    """One row per session: span, counts, landing and exit pages, entry source."""
    ts = dates.micros_to_timestamp("event_timestamp")
    is_view = named("page_view") & F.col("page_location").isNotNull()
    clean = urls.url_clean("page_location")
    view = F.when(is_view, F.struct(F.col("event_timestamp").alias("t"), clean.alias("u")))
    has_source = F.col("param_source").isNotNull()
    # Earliest event with a source, ties to the greatest source.
    entry = F.max_by(
        F.col("param_source"),
        F.when(has_source, F.struct((-F.col("event_timestamp")).alias("t"), F.col("param_source").alias("s"))),
    )
    grouped = in_sessions(attributed).groupBy(*SESSION).agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        _n().alias("events"),
        F.count_if(named("page_view")).alias("page_views"),
        F.min(view)["u"].alias("landing_page"),
        F.max(view)["u"].alias("exit_page"),
        entry.alias("entry_source"),
    )
    return grouped.select(
        *SESSION,
        dates.micros_to_timestamp("_first").alias("start_ts"),
        dates.micros_to_timestamp("_last").alias("end_ts"),
        ((F.col("_last") - F.col("_first")) / F.lit(1_000_000.0)).alias("duration_seconds"),
        "events",
        "page_views",
        "landing_page",
        "exit_page",
        "entry_source",
    )


def build_landing_page_performance(sessions: DataFrame) -> DataFrame:
    """Sessions, bounces and the lower median duration per landing page.

    The median is the value at rank ceil(n/2), found by a distributed selection
    so that a very popular landing page is never gathered into one task.
    """
    landed = materialize(
        sessions.where(F.col("landing_page").isNotNull()).select(
            "landing_page", "page_views", "duration_seconds"
        ),
        "landed",
    )
    counts = landed.groupBy("landing_page").agg(
        _n().alias("sessions"),
        F.count_if(F.col("page_views") <= 1).alias("bounces"),
    )
    ranks = counts.select("landing_page", F.ceil(F.col("sessions") / 2).cast("long").alias("k"))
    medians = kth_smallest(landed, "landing_page", "duration_seconds", ranks)
    return counts.join(medians.drop("k"), "landing_page", "left").select(
        "landing_page",
        "sessions",
        "bounces",
        (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
        F.col("duration_seconds").cast("double").alias("median_duration_seconds"),
    )


def build_event_funnel(attributed: DataFrame, steps: list[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each ordered step, per starting day.

    Step k is reached at the earliest event named steps[k] at or after the time
    step k-1 was reached. Each step is one join of that step's events to the
    sessions still in the funnel and one grouped minimum, so a session's events
    never need to be in one task.
    """
    ev = materialize(
        in_sessions(attributed).select(
            *SESSION,
            "event_name",
            "event_timestamp",
            dates.parse_yyyymmdd("event_date").alias("day"),
        ),
        "funnel-events",
    )
    reached = ev.groupBy(*SESSION).agg(
        F.min("day").alias("start_day"),
        F.min(F.when(named(steps[0]), F.col("event_timestamp"))).alias("t1"),
    )
    for k in range(2, len(steps) + 1):
        prev = f"t{k - 1}"
        cand = ev.where(named(steps[k - 1])).select(*SESSION, "event_timestamp")
        frontier = reached.where(F.col(prev).isNotNull()).select(*SESSION, prev)
        step = (
            cand.join(frontier, SESSION)
            .where(F.col("event_timestamp") >= F.col(prev))
            .groupBy(*SESSION)
            .agg(F.min("event_timestamp").alias(f"t{k}"))
        )
        reached = reached.join(step, SESSION, "left")
    counts = reached.groupBy("start_day").agg(
        *[F.count(f"t{k}").alias(f"s{k}") for k in range(1, len(steps) + 1)]
    )
    stacked = F.array(
        *[
            F.struct(F.lit(k).alias("step"), F.lit(name).alias("step_name"), F.col(f"s{k}").alias("sessions"))
            for k, name in enumerate(steps, start=1)
        ]
    )
    return counts.select("start_day", F.inline(stacked)).select(
        "start_day", F.col("step").cast("int"), "step_name", F.col("sessions").cast("long")
    )


def build_page_transitions(attributed: DataFrame) -> DataFrame:
    """Moves between consecutive page views of a session, ordered by time then URL."""
    views = in_sessions(attributed).where(named("page_view")).select(
        *SESSION, "event_timestamp", urls.url_clean("page_location").alias("page")
    ).where(F.col("page").isNotNull())
    with_prev = previous_row(views, SESSION, ["event_timestamp", "page"], [], out="prev")
    moves = with_prev.where(F.col("prev").isNotNull()).select(
        *SESSION, F.col("prev")["page"].alias("from_page"), F.col("page").alias("to_page")
    )
    return moves.groupBy("from_page", "to_page").agg(
        _n().alias("transitions"),
        F.count_distinct(F.struct(*SESSION)).alias("sessions"),
    )


def build_visitor_profiles(fact_with_sessions: DataFrame) -> DataFrame:
    purchase = named("purchase")
    company = F.when(
        F.col("user_company").isNotNull(),
        F.struct(F.col("event_timestamp").alias("t"), F.col("user_company").alias("c")),
    )
    return (
        fact_with_sessions.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.min("event_date_parsed").alias("first_day"),
            F.max("event_date_parsed").alias("last_day"),
            F.count_distinct("event_date_parsed").alias("active_days"),
            _n().alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.max("user_id").alias("user_id"),
            F.max(company)["c"].alias("latest_company"),
            F.count_if(named("page_view")).alias("page_views"),
            F.count_if(purchase).alias("purchases"),
            F.coalesce(F.sum(F.when(purchase, F.col("event_value_in_usd"))), F.lit(0.0)).alias(
                "revenue_usd"
            ),
        )
    )


def build_attribution_coverage(attributed: DataFrame) -> DataFrame:
    own = F.col("param_source").isNotNull()
    final = F.col("source_final").isNotNull()
    return attributed.groupBy("event_date").agg(
        _n().alias("events"),
        F.count_if(own).alias("own_source"),
        F.count_if(final).alias("final_source"),
        F.count_if(final & ~own).alias("carried"),
        F.count_if(F.col("session_id").isNull()).alias("no_session"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_visitor"),
    )


def build_visitor_login_links(events: DataFrame) -> DataFrame:
    links = (
        events.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id_param").isNotNull())
        .groupBy("user_pseudo_id", F.col("user_id_param").alias("login_id"))
        .agg(
            F.min("event_timestamp").alias("_first"),
            F.max("event_timestamp").alias("_last"),
            _n().alias("events"),
        )
    )
    # One row per (visitor, login) pair: the window holds one visitor's logins.
    chosen = F.max("login_id").over(Window.partitionBy("user_pseudo_id"))
    return links.select(
        "user_pseudo_id",
        "login_id",
        dates.micros_to_timestamp("_first").alias("first_seen"),
        dates.micros_to_timestamp("_last").alias("last_seen"),
        "events",
        (F.col("login_id") == chosen).alias("is_chosen"),
    )


def build_company_plan_history(fact: DataFrame) -> DataFrame:
    """Periods during which a company's plan stayed the same, in event order."""
    rows = fact.where(F.col("user_company").isNotNull() & F.col("user_plan").isNotNull()).select(
        "user_company", "user_plan", "event_timestamp"
    )
    order = ["event_timestamp", "user_plan"]
    with_prev = previous_row(rows, ["user_company"], order, [], out="prev")
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev").isNull() | (F.col("prev")["user_plan"] != F.col("user_plan")),
            F.struct(F.col("event_timestamp").alias("t"), F.col("user_plan").alias("p")),
        ),
    )
    tagged = carry_forward(
        starts.drop("prev"), {"period": "_start"}, session_keys=["user_company"], order_col=order
    )
    periods = tagged.groupBy("user_company", "period").agg(_n().alias("events"))
    nxt = F.lead(F.col("period")["t"]).over(
        Window.partitionBy("user_company").orderBy(F.col("period")["t"], F.col("period")["p"])
    )
    # The window runs over periods (plan changes), not over events.
    return periods.select(
        "user_company",
        F.col("period")["p"].alias("user_plan"),
        dates.micros_to_timestamp(F.col("period")["t"]).alias("valid_from"),
        dates.micros_to_timestamp(nxt).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "events",
    )


# ---- jobs over a folder of tables ------------------------------------------


def _events(spark: SparkSession, root: str) -> DataFrame:
    return pivot_params(read_web_events(spark, root), FACT_PARAMS)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_session_summary(build_session_attribution(_events(spark, root)))


def landing_page_performance(spark: SparkSession, root: str) -> DataFrame:
    return build_landing_page_performance(session_summary(spark, root))


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    return build_event_funnel(build_session_attribution(_events(spark, root)))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return build_page_transitions(build_session_attribution(_events(spark, root)))


def visitor_profiles(spark: SparkSession, root: str) -> DataFrame:
    fact = build_event_fact_from_events(_events(spark, root), extra_columns=("session_id",))
    return build_visitor_profiles(fact)


def attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    return build_attribution_coverage(build_session_attribution(_events(spark, root)))


def visitor_login_links(spark: SparkSession, root: str) -> DataFrame:
    return build_visitor_login_links(_events(spark, root))


def company_plan_history(spark: SparkSession, root: str) -> DataFrame:
    fact = build_event_fact_from_events(_events(spark, root))
    return build_company_plan_history(fact)


def high_volume_visitors(spark: SparkSession, root: str) -> DataFrame:
    fact = materialize(
        build_event_fact_from_events(_events(spark, root), extra_columns=("session_id",)),
        "fact",
    )
    return build_high_volume_visitors(fact, fact.select("user_pseudo_id", "session_id"))



# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

_SESSIONS_SQL = """
sess_events AS (
  SELECT * FROM attributed
  WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
)"""

SESSION_SUMMARY_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_SESSIONS_SQL}
SELECT user_pseudo_id, session_id,
  make_timestamp(min(event_timestamp)) AS start_ts,
  make_timestamp(max(event_timestamp)) AS end_ts,
  (max(event_timestamp) - min(event_timestamp)) / 1000000.0 AS duration_seconds,
  count(*) AS events,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  first(split_part(page_location, '?', 1) ORDER BY event_timestamp ASC,
        split_part(page_location, '?', 1) ASC)
    FILTER (WHERE event_name = 'page_view' AND page_location IS NOT NULL) AS landing_page,
  first(split_part(page_location, '?', 1) ORDER BY event_timestamp DESC,
        split_part(page_location, '?', 1) DESC)
    FILTER (WHERE event_name = 'page_view' AND page_location IS NOT NULL) AS exit_page,
  first(param_source ORDER BY event_timestamp ASC, param_source DESC)
    FILTER (WHERE param_source IS NOT NULL) AS entry_source
FROM sess_events GROUP BY user_pseudo_id, session_id"""

LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL})
SELECT landing_page, count(*) AS sessions,
  count(*) FILTER (WHERE page_views <= 1) AS bounces,
  (count(*) FILTER (WHERE page_views <= 1)) / count(*) AS bounce_rate,
  quantile_disc(duration_seconds, 0.5) AS median_duration_seconds
FROM s WHERE landing_page IS NOT NULL GROUP BY landing_page"""

EVENT_FUNNEL_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_SESSIONS_SQL},
s1 AS (
  SELECT user_pseudo_id, session_id,
    min(strptime(event_date, '%Y%m%d')::DATE) AS start_day,
    min(event_timestamp) FILTER (WHERE event_name = 'session_start') AS t1
  FROM sess_events GROUP BY ALL
),
s2 AS (
  SELECT s1.*, (SELECT min(e.event_timestamp) FROM sess_events e
     WHERE e.user_pseudo_id = s1.user_pseudo_id AND e.session_id = s1.session_id
       AND e.event_name = 'page_view' AND e.event_timestamp >= s1.t1) AS t2
  FROM s1
),
s3 AS (
  SELECT s2.*, (SELECT min(e.event_timestamp) FROM sess_events e
     WHERE e.user_pseudo_id = s2.user_pseudo_id AND e.session_id = s2.session_id
       AND e.event_name = 'scroll' AND e.event_timestamp >= s2.t2) AS t3
  FROM s2
),
s4 AS (
  SELECT s3.*, (SELECT min(e.event_timestamp) FROM sess_events e
     WHERE e.user_pseudo_id = s3.user_pseudo_id AND e.session_id = s3.session_id
       AND e.event_name = 'purchase' AND e.event_timestamp >= s3.t3) AS t4
  FROM s3
),
steps AS (
  SELECT * FROM (VALUES (1, 'session_start'), (2, 'page_view'), (3, 'scroll'),
                        (4, 'purchase')) AS t(step, step_name)
)
SELECT d.start_day, st.step::INTEGER AS step, st.step_name,
  (SELECT count(*) FROM s4 WHERE s4.start_day = d.start_day AND
     CASE st.step WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 ELSE t4 END IS NOT NULL)
    AS sessions
FROM (SELECT DISTINCT start_day FROM s4) d CROSS JOIN steps st"""

PAGE_TRANSITIONS_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_SESSIONS_SQL},
views AS (
  SELECT user_pseudo_id, session_id, event_timestamp,
    split_part(page_location, '?', 1) AS page
  FROM sess_events WHERE event_name = 'page_view' AND page_location IS NOT NULL
),
moves AS (
  SELECT user_pseudo_id, session_id,
    lag(page) OVER (PARTITION BY user_pseudo_id, session_id
                    ORDER BY event_timestamp, page) AS from_page,
    page AS to_page
  FROM views
)
SELECT from_page, to_page, count(*) AS transitions,
  count(DISTINCT (user_pseudo_id, session_id)) AS sessions
FROM moves WHERE from_page IS NOT NULL GROUP BY ALL"""

VISITOR_PROFILES_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT user_pseudo_id, min(event_date_parsed) AS first_day,
  max(event_date_parsed) AS last_day,
  count(DISTINCT event_date_parsed) AS active_days, count(*) AS events,
  count(DISTINCT session_id) AS sessions, max(user_id) AS user_id,
  first(user_company ORDER BY event_timestamp DESC, user_company DESC)
    FILTER (WHERE user_company IS NOT NULL) AS latest_company,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  coalesce(sum(event_value_in_usd) FILTER (WHERE event_name = 'purchase'), 0.0)
    AS revenue_usd
FROM fact WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""

ATTRIBUTION_COVERAGE_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE param_source IS NOT NULL) AS own_source,
  count(*) FILTER (WHERE source_final IS NOT NULL) AS final_source,
  count(*) FILTER (WHERE source_final IS NOT NULL AND param_source IS NULL) AS carried,
  count(*) FILTER (WHERE session_id IS NULL) AS no_session,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_visitor
FROM attributed GROUP BY event_date"""

VISITOR_LOGIN_LINKS_SQL = f"""
WITH {EVENTS_CTES_SQL},
links AS (
  SELECT user_pseudo_id, user_id_param AS login_id,
    make_timestamp(min(event_timestamp)) AS first_seen,
    make_timestamp(max(event_timestamp)) AS last_seen, count(*) AS events
  FROM events WHERE user_pseudo_id IS NOT NULL AND user_id_param IS NOT NULL
  GROUP BY ALL
)
SELECT *, login_id = max(login_id) OVER (PARTITION BY user_pseudo_id) AS is_chosen
FROM links"""

COMPANY_PLAN_HISTORY_SQL = f"""
WITH {EVENTS_CTES_SQL},
r AS (
  SELECT user_company, user_plan, event_timestamp,
    lag(user_plan) OVER (PARTITION BY user_company
                         ORDER BY event_timestamp, user_plan) AS prev_plan,
    row_number() OVER (PARTITION BY user_company ORDER BY event_timestamp, user_plan) AS rn
  FROM fact WHERE user_company IS NOT NULL AND user_plan IS NOT NULL
),
marked AS (
  SELECT *, sum(CASE WHEN prev_plan IS NULL OR prev_plan <> user_plan THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_company ORDER BY rn) AS period
  FROM r
),
periods AS (
  SELECT user_company, period, min(user_plan) AS user_plan,
    min(event_timestamp) AS t0, count(*) AS events
  FROM marked GROUP BY ALL
)
SELECT user_company, user_plan, make_timestamp(t0) AS valid_from,
  make_timestamp(lead(t0) OVER (PARTITION BY user_company ORDER BY period)) AS valid_to,
  lead(t0) OVER (PARTITION BY user_company ORDER BY period) IS NULL AS is_current,
  events
FROM periods"""

HIGH_VOLUME_VISITORS_SQL = f"""
WITH {EVENTS_CTES_SQL},
per AS (
  SELECT user_pseudo_id, count(*) AS events,
    count(DISTINCT event_date_parsed) AS active_days,
    count(*) FILTER (WHERE session_id IS NULL) AS events_without_session,
    bool_or(user_id IS NOT NULL) AS logged_in
  FROM fact WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY events DESC, user_pseudo_id ASC) AS rank FROM per
)
SELECT rank::INTEGER AS rank, user_pseudo_id, events,
  events / (SELECT count(*) FROM fact) AS share, active_days, events_without_session,
  logged_in
FROM ranked WHERE rank <= 10"""
