"""How well pages are read, and what visitors search for before they open one.

Both reports pivot only the parameters they need and skip the event fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions import urls
from clickfold.operators.pivot import pivot_params
from clickfold.plans.fact import GRAIN_SQL
from clickfold.plans.summaries import named
from clickfold.schemas import ParamSpec
from clickfold.sources.storage import materialize
from clickfold.sources.tables import read_web_events

ENGAGEMENT_PARAMS = [
    ParamSpec("page_location", "page_location"),
    ParamSpec("engagement_ms", "engagement_time_msec", "int"),
]
SEARCH_PARAMS = [
    ParamSpec("session_id", "ga_session_id", "session"),
    ParamSpec("term", "search_term", "folded"),
]


def build_page_engagement(events: DataFrame) -> DataFrame:
    """Views, readers, reading time and scrolling readers of each page, from events with
    page_location and engagement_ms.

    Visitors are first added up one by one, so that both distinct counts come from one
    grouping and a page that everybody reads is spread over many tasks.
    """
    visitors = (
        events.where(F.col("page_location").isNotNull())
        .groupBy(urls.url_clean("page_location").alias("page_url_clean"), "user_pseudo_id")
        .agg(
            F.count_if(named("page_view")).alias("views"),
            F.count_if(named("scroll")).alias("scrolls"),
            F.sum("engagement_ms").alias("ms"),
        )
    )
    known = F.col("user_pseudo_id").isNotNull()
    seconds = F.coalesce(F.sum("ms"), F.lit(0)) / 1000
    return visitors.groupBy("page_url_clean").agg(
        F.sum("views").alias("page_views"),
        F.count_if(known & (F.col("views") > 0)).alias("readers"),
        seconds.alias("engaged_seconds"),
        F.try_divide(seconds, F.sum("views")).alias("seconds_per_view"),
        F.count_if(known & (F.col("scrolls") > 0)).alias("scrolled_readers"),
    )


def build_site_search_terms(events: DataFrame) -> DataFrame:
    """Searches, visitors and searches followed by a page view for each term.

    A search is followed when its session's last page view is later, so each session
    adds a single row to the join, however many pages it opened.
    """
    searches = events.where(F.col("term") != "")
    last_views = (
        events.where(named("page_view") & F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("user_pseudo_id", "session_id")
        .agg(F.max("event_timestamp").alias("last_view"))
    )
    return (
        searches.join(last_views, ["user_pseudo_id", "session_id"], "left")
        .groupBy("term", "user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(F.col("last_view") > F.col("event_timestamp")).alias("followed"),
        )
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("user_pseudo_id").alias("visitors"),
            F.sum("followed").alias("followed_searches"),
        )
    )


# ---- jobs over a folder of tables ------------------------------------------


def page_engagement(spark: SparkSession, root: str) -> DataFrame:
    return build_page_engagement(pivot_params(read_web_events(spark, root), ENGAGEMENT_PARAMS))


def site_search_terms(spark: SparkSession, root: str) -> DataFrame:
    events = (
        pivot_params(read_web_events(spark, root), SEARCH_PARAMS)
        .where((F.col("term") != "") | named("page_view"))
        .select("user_pseudo_id", "session_id", "event_timestamp", "event_name", "term")
    )
    return build_site_search_terms(materialize(events, "searches"))


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

PAGE_ENGAGEMENT_SQL = f"""
WITH raw AS (SELECT row_number() OVER () AS _rid, * FROM web_events),
entries AS (SELECT _rid, unnest(event_params) AS p FROM raw),
events AS (
  SELECT {GRAIN_SQL},
    max(CASE WHEN e.p.key = 'page_location' THEN e.p.value.string_value END) AS page_location,
    max(CASE WHEN e.p.key = 'engagement_time_msec' THEN e.p.value.int_value END) AS ms
  FROM raw r LEFT JOIN entries e ON e._rid = r._rid GROUP BY ALL
)
SELECT split_part(page_location, '?', 1) AS page_url_clean,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'page_view') AS readers,
  coalesce(sum(ms), 0) / 1000 AS engaged_seconds,
  coalesce(sum(ms), 0) / 1000 / nullif(count(*) FILTER (WHERE event_name = 'page_view'), 0) AS seconds_per_view,
  count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'scroll') AS scrolled_readers
FROM events WHERE page_location IS NOT NULL
GROUP BY page_url_clean"""

SITE_SEARCH_TERMS_SQL = f"""
WITH raw AS (SELECT row_number() OVER () AS _rid, * FROM web_events),
entries AS (SELECT _rid, unnest(event_params) AS p FROM raw),
events AS (
  SELECT {GRAIN_SQL},
    max(CASE WHEN e.p.key = 'ga_session_id' THEN coalesce(e.p.value.int_value,
        CASE WHEN regexp_full_match(trim(e.p.value.string_value), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(e.p.value.string_value) AS BIGINT) END) END) AS session_id,
    max(CASE WHEN e.p.key = 'search_term'
        THEN trim(regexp_replace(lower(e.p.value.string_value), '[ \\t\\r\\n]+', ' ', 'g')) END) AS term
  FROM raw r LEFT JOIN entries e ON e._rid = r._rid GROUP BY ALL
),
last_views AS (
  SELECT user_pseudo_id, session_id, max(event_timestamp) AS last_view
  FROM events WHERE event_name = 'page_view' GROUP BY ALL
)
SELECT term, count(*) AS searches, count(DISTINCT e.user_pseudo_id) AS visitors,
  count(*) FILTER (WHERE last_view > event_timestamp) AS followed_searches
FROM events e LEFT JOIN last_views l ON l.user_pseudo_id = e.user_pseudo_id AND l.session_id = e.session_id
WHERE term <> '' GROUP BY term"""
