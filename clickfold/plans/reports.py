"""Reports over the event fact: traffic, pages, visitors, revenue and companies.

All are grouped aggregations with partial (map-side) aggregation, so a heavy
visitor or page is combined inside each task before any shuffle. Top-k lists
use an ordered limit, which keeps k rows per task and merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.operators import keys
from clickfold.operators.enrich import enrich_page_views
from clickfold.plans.dimensions import calendar
from clickfold.plans.fact import EVENTS_CTES_SQL, build_event_fact, stored_fact
from clickfold.plans.summaries import (
    CONTENT_COLUMNS,
    build_company_dimension,
    distinct_visitors,
    named,
)
from clickfold.sources.tables import read_web_events


# Fact columns the per-visitor-day reports read.
VISITOR_DAY = ("user_pseudo_id", "event_date_parsed")


def _n() -> Column:
    return F.count(F.lit(1))


def traffic_labels() -> list[Column]:
    """The fact's traffic columns with the key defaults for nulls."""
    return [
        F.coalesce("traffic_source_source", F.lit(keys.DIRECT_SOURCE)).alias("source"),
        F.coalesce("traffic_source_medium", F.lit(keys.NO_MEDIUM)).alias("medium"),
        F.coalesce("traffic_source_name", F.lit(keys.NO_CAMPAIGN)).alias("campaign"),
    ]


def build_daily_traffic_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.select(F.col("event_date_parsed").alias("event_day"), *traffic_labels(), "user_pseudo_id", "event_name")
        .groupBy("event_day", "source", "medium", "campaign")
        .agg(
            _n().alias("events"),
            distinct_visitors().alias("visitors"),
            F.count_if(named("session_start")).alias("sessions"),
        )
    )


def build_top_pages_daily(fact: DataFrame, top: int = 10) -> DataFrame:
    """Each day's ``top`` clean URLs by page views, ties by URL.

    The ranking window runs over per-(day, URL) aggregates, not events.
    """
    per_page = (
        fact.where(named("page_view") & F.col("page_url_clean").isNotNull())
        .groupBy(F.col("event_date_parsed").alias("event_day"), "page_url_clean")
        .agg(_n().alias("pageviews"), distinct_visitors().alias("readers"))
    )
    rank = F.row_number().over(
        Window.partitionBy("event_day").orderBy(F.desc("pageviews"), F.asc("page_url_clean"))
    )
    return (
        per_page.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("event_day", "rank", "page_url_clean", "pageviews", "readers")
    )


def build_top_companies(companies: DataFrame, top: int = 20) -> DataFrame:
    """Companies ranked by total events; the share is of all companies' events."""
    total = companies.agg(F.sum("total_events")).collect()[0][0] or 0
    ranked = companies.orderBy(F.desc("total_events"), F.asc("user_company")).limit(top)
    order = Window.orderBy(F.desc("total_events"), F.asc("user_company"))
    # The window runs over at most ``top`` rows left by the ordered limit.
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_company",
        "total_events",
        (F.col("total_events") / F.lit(float(total) if total else None)).alias("share"),
        "current_plan",
    )


def build_daily_active_visitors(fact: DataFrame) -> DataFrame:
    logged = F.col("user_id").isNotNull()
    return fact.groupBy(F.col("event_date_parsed").alias("event_day")).agg(
        _n().alias("events"),
        distinct_visitors().alias("visitors"),
        F.count_distinct(F.when(logged, F.col("user_pseudo_id"))).alias("logged_in_visitors"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_visitor_events"),
        F.count_distinct("user_id").alias("logged_in_ids"),
    )


def build_hostname_traffic(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("event_date_parsed").alias("event_day"), "hostname").agg(
        _n().alias("events"),
        F.count_if(named("page_view")).alias("pageviews"),
        distinct_visitors().alias("visitors"),
    )


def build_purchase_revenue_daily(fact: DataFrame) -> DataFrame:
    value = F.col("event_value_in_usd")
    return (
        fact.where(named("purchase"))
        .groupBy(F.col("event_date_parsed").alias("event_day"))
        .agg(
            _n().alias("purchases"),
            distinct_visitors().alias("buyers"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue_usd"),
            (F.sum(value) / F.count(value)).alias("avg_order_usd"),
            F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), value)), F.lit(0.0)).alias(
                "logged_in_revenue_usd"
            ),
        )
    )


def build_campaign_performance(fact: DataFrame) -> DataFrame:
    purchase = named("purchase")
    return (
        fact.select(*traffic_labels(), "event_name", "user_pseudo_id", "event_value_in_usd", "event_date_parsed")
        .groupBy("source", "medium", "campaign")
        .agg(
            F.count_if(named("session_start")).alias("sessions"),
            distinct_visitors().alias("visitors"),
            F.count_if(purchase).alias("purchases"),
            F.coalesce(F.sum(F.when(purchase, F.col("event_value_in_usd"))), F.lit(0.0)).alias(
                "revenue_usd"
            ),
            F.min("event_date_parsed").alias("first_day"),
            F.max("event_date_parsed").alias("last_day"),
        )
    )


def visitor_days(fact: DataFrame) -> DataFrame:
    """Distinct (visitor, day) pairs of known visitors, with that day's events."""
    return (
        fact.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", F.col("event_date_parsed").alias("day"))
        .agg(_n().alias("events"))
    )


def first_days(days: DataFrame) -> DataFrame:
    return days.groupBy("user_pseudo_id").agg(F.min("day").alias("first_day"))


def build_new_vs_returning(fact: DataFrame) -> DataFrame:
    days = visitor_days(fact)
    joined = days.join(first_days(days), "user_pseudo_id")
    is_new = F.col("day") == F.col("first_day")
    return (
        joined.groupBy(F.col("day").alias("event_day"))
        .agg(
            _n().alias("visitors"),
            F.count_if(is_new).alias("new_visitors"),
            F.coalesce(F.sum(F.when(is_new, F.col("events"))), F.lit(0)).cast("long").alias("new_events"),
        )
        .select(
            "event_day",
            "visitors",
            "new_visitors",
            (F.col("visitors") - F.col("new_visitors")).alias("returning_visitors"),
            "new_events",
        )
    )


def trailing_distinct(days: DataFrame, width: int, out: str) -> DataFrame:
    """Distinct visitors active in the ``width`` days ending on each day.

    A visitor active on day a covers days a .. a+width-1. Consecutive active
    days of one visitor overlap, so each active day only adds the part of its
    span past the previous active day's span: the spans become disjoint, and a
    +1/-1 count at their ends, summed along the calendar, is the distinct count.
    The window per visitor holds that visitor's active days only.
    """
    prev = F.lag("day").over(Window.partitionBy("user_pseudo_id").orderBy("day"))
    spans = days.select(
        "day",
        F.when(prev.isNull(), F.col("day"))
        .otherwise(F.greatest(F.col("day"), F.date_add(prev, width)))
        .alias("start"),
        F.date_add("day", width).alias("stop"),
    ).where(F.col("start") < F.col("stop"))
    edges = spans.select(F.col("start").alias("d"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.col("stop").alias("d"), F.lit(-1).alias("delta"))
    )
    per_day = edges.groupBy("d").agg(F.sum("delta").alias("delta"))
    return per_day.select(F.col("d").alias("day"), "delta").withColumnRenamed("delta", f"_{out}")


def build_rolling_active_visitors(fact: DataFrame) -> DataFrame:
    """dau, wau and mau for every calendar day of the fact.

    The running sums are windows over the calendar, one row per day.
    """
    days = visitor_days(fact).select("user_pseudo_id", "day")
    cal = calendar(fact)
    dau = days.groupBy("day").agg(_n().alias("dau"))
    out = cal.join(dau, "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for width, name in ((7, "wau"), (28, "mau")):
        edges = trailing_distinct(days, width, name)
        out = out.join(edges, "day", "left").withColumn(
            name, F.sum(F.coalesce(F.col(f"_{name}"), F.lit(0))).over(running)
        ).drop(f"_{name}")
    return out.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.col("wau").cast("long"),
        F.col("mau").cast("long"),
    )


def week_monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def build_visitor_retention_cohorts(fact: DataFrame) -> DataFrame:
    days = visitor_days(fact)
    firsts = first_days(days).select("user_pseudo_id", week_monday(F.col("first_day")).alias("cohort_week"))
    weeks = days.select("user_pseudo_id", week_monday(F.col("day")).alias("week")).distinct()
    active = weeks.join(firsts, "user_pseudo_id").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "user_pseudo_id",
    )
    sizes = firsts.groupBy("cohort_week").agg(_n().alias("cohort_size"))
    return (
        active.groupBy("cohort_week", "week_offset")
        .agg(_n().alias("visitors"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "visitors", "cohort_size")
    )


def build_high_volume_visitors(fact: DataFrame, session_ids: DataFrame | None = None, top: int = 10) -> DataFrame:
    """The ``top`` visitors by fact rows, with their share of all fact rows."""
    total = fact.count()
    per_visitor = (
        fact.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            _n().alias("events"),
            F.count_distinct("event_date_parsed").alias("active_days"),
            F.max(F.col("user_id").isNotNull()).alias("logged_in"),
        )
    )
    ranked = per_visitor.orderBy(F.desc("events"), F.asc("user_pseudo_id")).limit(top)
    if session_ids is not None:
        missing = (
            session_ids.where(F.col("session_id").isNull() & F.col("user_pseudo_id").isNotNull())
            .join(ranked.select("user_pseudo_id"), "user_pseudo_id", "left_semi")
            .groupBy("user_pseudo_id")
            .agg(_n().alias("events_without_session"))
        )
        ranked = ranked.join(missing, "user_pseudo_id", "left")
    else:
        ranked = ranked.withColumn("events_without_session", F.lit(None).cast("long"))
    order = Window.orderBy(F.desc("events"), F.asc("user_pseudo_id"))
    # The window runs over at most ``top`` rows.
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_pseudo_id",
        "events",
        (F.col("events") / F.lit(float(total))).alias("share"),
        "active_days",
        F.coalesce("events_without_session", F.lit(0)).cast("long").alias("events_without_session"),
        "logged_in",
    )


def build_company_readership(views: DataFrame) -> DataFrame:
    return views.groupBy("company", "page_sk").agg(
        _n().alias("pageviews"),
        distinct_visitors().alias("readers"),
        F.count_distinct("event_date_parsed").alias("days"),
    )


def build_pro_readership(views: DataFrame) -> DataFrame:
    per = views.groupBy(F.col("event_date_parsed").alias("event_day"), "pro").agg(
        _n().alias("pageviews"), distinct_visitors().alias("readers")
    )
    per_day = per.groupBy("event_day").agg(F.sum("pageviews").alias("_day_views"))
    return per.join(per_day, "event_day").select(
        "event_day", "pro", "pageviews", "readers", (F.col("pageviews") / F.col("_day_views")).alias("share")
    )


# ---- jobs over a folder of tables ------------------------------------------


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return build_event_fact(read_web_events(spark, root))


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_traffic_summary(_fact(spark, root))


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return build_top_pages_daily(_fact(spark, root))


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    return build_top_companies(
        build_company_dimension(
            stored_fact(
                spark, root, ("user_company", "user_plan", "event_date_parsed", "event_timestamp")
            )
        )
    )


def daily_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_active_visitors(_fact(spark, root))


def hostname_traffic(spark: SparkSession, root: str) -> DataFrame:
    return build_hostname_traffic(_fact(spark, root))


def purchase_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return build_purchase_revenue_daily(_fact(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    return build_campaign_performance(_fact(spark, root))


def new_vs_returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    return build_new_vs_returning(stored_fact(spark, root, VISITOR_DAY))


def rolling_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return build_rolling_active_visitors(stored_fact(spark, root, VISITOR_DAY))


def visitor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return build_visitor_retention_cohorts(stored_fact(spark, root, VISITOR_DAY))


def company_readership(spark: SparkSession, root: str) -> DataFrame:
    return build_company_readership(enrich_page_views(stored_fact(spark, root, CONTENT_COLUMNS)))


def pro_readership(spark: SparkSession, root: str) -> DataFrame:
    return build_pro_readership(enrich_page_views(stored_fact(spark, root, CONTENT_COLUMNS)))


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

_TRAFFIC_LABELS_SQL = """coalesce(traffic_source_source, '(direct)') AS source,
  coalesce(traffic_source_medium, '(none)') AS medium,
  coalesce(traffic_source_name, '(not set)') AS campaign"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date_parsed AS event_day, {_TRAFFIC_LABELS_SQL},
  count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
  count(*) FILTER (WHERE event_name = 'session_start') AS sessions
FROM fact GROUP BY ALL"""

TOP_PAGES_DAILY_SQL = f"""
WITH {EVENTS_CTES_SQL},
per_page AS (
  SELECT event_date_parsed AS event_day, page_url_clean, count(*) AS pageviews,
    count(DISTINCT user_pseudo_id) AS readers
  FROM fact WHERE event_name = 'page_view' AND page_url_clean IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_day
      ORDER BY pageviews DESC, page_url_clean ASC) AS rank
  FROM per_page
)
SELECT event_day, rank::INTEGER AS rank, page_url_clean, pageviews, readers
FROM ranked WHERE rank <= 10"""

TOP_COMPANIES_SQL = f"""
WITH {EVENTS_CTES_SQL},
companies AS (
  SELECT user_company, count(*) AS total_events,
    first(user_plan ORDER BY event_date_parsed DESC, event_timestamp DESC,
          user_plan DESC NULLS LAST) AS current_plan
  FROM fact WHERE user_company IS NOT NULL GROUP BY user_company
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_events DESC, user_company ASC) AS rank,
    total_events / sum(total_events) OVER () AS share
  FROM companies
)
SELECT rank::INTEGER AS rank, user_company, total_events, share, current_plan
FROM ranked WHERE rank <= 20"""

DAILY_ACTIVE_VISITORS_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date_parsed AS event_day, count(*) AS events,
  count(DISTINCT user_pseudo_id) AS visitors,
  count(DISTINCT user_pseudo_id) FILTER (WHERE user_id IS NOT NULL) AS logged_in_visitors,
  count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_visitor_events,
  count(DISTINCT user_id) AS logged_in_ids
FROM fact GROUP BY ALL"""

HOSTNAME_TRAFFIC_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date_parsed AS event_day, hostname, count(*) AS events,
  count(*) FILTER (WHERE event_name = 'page_view') AS pageviews,
  count(DISTINCT user_pseudo_id) AS visitors
FROM fact GROUP BY ALL"""

PURCHASE_REVENUE_DAILY_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date_parsed AS event_day, count(*) AS purchases,
  count(DISTINCT user_pseudo_id) AS buyers,
  coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd,
  sum(event_value_in_usd) / count(event_value_in_usd) AS avg_order_usd,
  coalesce(sum(event_value_in_usd) FILTER (WHERE user_id IS NOT NULL), 0.0)
    AS logged_in_revenue_usd
FROM fact WHERE event_name = 'purchase' GROUP BY ALL"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT {_TRAFFIC_LABELS_SQL},
  count(*) FILTER (WHERE event_name = 'session_start') AS sessions,
  count(DISTINCT user_pseudo_id) AS visitors,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  coalesce(sum(event_value_in_usd) FILTER (WHERE event_name = 'purchase'), 0.0)
    AS revenue_usd,
  min(event_date_parsed) AS first_day, max(event_date_parsed) AS last_day
FROM fact GROUP BY ALL"""

_VISITOR_DAYS_SQL = """
vdays AS (
  SELECT user_pseudo_id, event_date_parsed AS day, count(*) AS events
  FROM fact WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT user_pseudo_id, min(day) AS first_day FROM vdays GROUP BY ALL)"""

NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_VISITOR_DAYS_SQL}
SELECT day AS event_day, count(*) AS visitors,
  count(*) FILTER (WHERE day = first_day) AS new_visitors,
  count(*) FILTER (WHERE day <> first_day) AS returning_visitors,
  coalesce(sum(events) FILTER (WHERE day = first_day), 0)::BIGINT AS new_events
FROM vdays JOIN firsts USING (user_pseudo_id) GROUP BY day"""

ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_VISITOR_DAYS_SQL},
cal AS (
  SELECT unnest(generate_series(min(event_date_parsed), max(event_date_parsed),
                                INTERVAL 1 DAY))::DATE AS day
  FROM fact
)
SELECT c.day,
  (SELECT count(DISTINCT user_pseudo_id) FROM vdays v WHERE v.day = c.day) AS dau,
  (SELECT count(DISTINCT user_pseudo_id) FROM vdays v
     WHERE v.day BETWEEN c.day - INTERVAL 6 DAY AND c.day) AS wau,
  (SELECT count(DISTINCT user_pseudo_id) FROM vdays v
     WHERE v.day BETWEEN c.day - INTERVAL 27 DAY AND c.day) AS mau
FROM cal c"""

VISITOR_RETENTION_COHORTS_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_VISITOR_DAYS_SQL},
cohort AS (SELECT user_pseudo_id, date_trunc('week', first_day)::DATE AS cohort_week FROM firsts),
active AS (
  SELECT DISTINCT v.user_pseudo_id, c.cohort_week,
    ((date_trunc('week', v.day)::DATE - c.cohort_week) // 7)::INTEGER AS week_offset
  FROM vdays v JOIN cohort c USING (user_pseudo_id)
)
SELECT a.cohort_week, a.week_offset, count(*) AS visitors,
  (SELECT count(*) FROM cohort c WHERE c.cohort_week = a.cohort_week) AS cohort_size
FROM active a GROUP BY a.cohort_week, a.week_offset"""
