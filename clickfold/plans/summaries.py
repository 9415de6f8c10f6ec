"""Daily summaries and the company dimension, all derived from the event fact.

Each is a single grouped aggregation. Distinct-visitor counts are exact; Spark
plans them as a partial aggregation on (keys, visitor) followed by a count per
keys, so a heavy visitor is combined map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.enrich import enrich_page_views, user_day_attributes
from clickfold.plans.fact import EVENTS_CTES_SQL, build_event_fact, stored_fact
from clickfold.sources.tables import read_web_events

EVENT_SUMMARY_KEYS = [
    "event_day",
    "event_sk",
    "geo_sk",
    "device_sk",
    "traffic_sk",
    "user_company",
    "user_plan",
    "is_pro_user_flag",
]
CONTENT_SUMMARY_KEYS = [
    "event_day",
    "page_sk",
    "traffic_sk",
    "geo_sk",
    "user_company",
    "is_pro_user_flag",
]
# Fact columns that page-view enrichment and the content summary read.
CONTENT_COLUMNS = (
    "event_date_parsed",
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "page_sk",
    "traffic_sk",
    "geo_sk",
    "user_company",
    "is_pro_user_flag",
)
PLACEHOLDER_COLUMNS = ["customer_tier", "market_segment", "account_manager"]


def distinct_visitors(col: str = "user_pseudo_id") -> F.Column:
    """Exact count of distinct non-null visitors."""
    return F.count_distinct(col)


def named(name: str) -> F.Column:
    """Rows whose event_name is exactly ``name``."""
    return F.col("event_name") == F.lit(name)


def build_daily_event_summary(fact: DataFrame) -> DataFrame:
    """Events, distinct visitors and session starts per day and seven keys."""
    return (
        fact.withColumn("event_day", F.col("event_date_parsed"))
        .groupBy(*EVENT_SUMMARY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            distinct_visitors().alias("unique_users"),
            F.count_if(named("session_start")).alias("total_sessions"),
        )
    )


def build_daily_content_summary(fact: DataFrame) -> DataFrame:
    """Page views and distinct readers per day, page, traffic, geo, company and flag."""
    views = enrich_page_views(fact)
    return (
        views.select(
            F.col("event_date_parsed").alias("event_day"),
            "page_sk",
            "traffic_sk",
            "geo_sk",
            F.col("company").alias("user_company"),
            F.col("pro").alias("is_pro_user_flag"),
            "user_pseudo_id",
        )
        .groupBy(*CONTENT_SUMMARY_KEYS)
        .agg(F.count(F.lit(1)).alias("pageviews"), distinct_visitors().alias("unique_readers"))
    )


def latest_value(value: str, *order_cols: str) -> F.Column:
    """``value`` on the row that is greatest by ``order_cols``, then by value
    itself with null lowest. A top-1 per group as a single aggregate: no list is
    collected and no sort of the group is needed."""
    return F.max(F.struct(*[F.col(c) for c in order_cols], F.col(value).alias("_v")))["_v"]


def build_company_dimension(fact: DataFrame) -> DataFrame:
    """One row per exact company text: latest plan, first and last day, events."""
    return (
        fact.where(F.col("user_company").isNotNull())
        .groupBy("user_company")
        .agg(
            latest_value("user_plan", "event_date_parsed", "event_timestamp").alias(
                "current_plan"
            ),
            F.min("event_date_parsed").alias("first_seen"),
            F.max("event_date_parsed").alias("last_seen"),
            F.count(F.lit(1)).alias("total_events"),
        )
        .select(
            "user_company",
            "current_plan",
            "first_seen",
            "last_seen",
            "total_events",
            *[F.lit(None).cast("string").alias(c) for c in PLACEHOLDER_COLUMNS],
        )
    )


# ---- jobs over a folder of tables ------------------------------------------


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return build_event_fact(read_web_events(spark, root))


def daily_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_event_summary(_fact(spark, root))


def daily_content_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_content_summary(stored_fact(spark, root, CONTENT_COLUMNS))


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_company_dimension(_fact(spark, root))


def user_day_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return user_day_attributes(_fact(spark, root))


def enriched_page_views(spark: SparkSession, root: str) -> DataFrame:
    return enrich_page_views(stored_fact(spark, root, CONTENT_COLUMNS))


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

USER_DAY_ATTRIBUTES_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date_parsed, user_pseudo_id,
  max(user_company) AS company_found, max(is_pro_user_flag) AS pro_found
FROM fact
WHERE user_company IS NOT NULL OR is_pro_user_flag IS NOT NULL
GROUP BY event_date_parsed, user_pseudo_id"""

COMPANY_DIMENSION_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT user_company,
  first(user_plan ORDER BY event_date_parsed DESC, event_timestamp DESC,
        user_plan DESC NULLS LAST) AS current_plan,
  min(event_date_parsed) AS first_seen, max(event_date_parsed) AS last_seen,
  count(*) AS total_events,
  NULL::VARCHAR AS customer_tier, NULL::VARCHAR AS market_segment,
  NULL::VARCHAR AS account_manager
FROM fact WHERE user_company IS NOT NULL
GROUP BY user_company"""
