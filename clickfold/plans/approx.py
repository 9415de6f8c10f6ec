"""Approximate versions of reports, built on mergeable sketches.

Distinct visitors use HyperLogLog sketches (``hll_sketch_agg``), which merge
across groups and days, so weekly and monthly actives come from unions of
daily sketches instead of rescanning events. The most viewed pages come from a
frequent-items sketch (``approx_top_k``). Session durations have few distinct
values, so their quantiles are selected exactly from value counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import dates
from clickfold.operators.enrich import enrich_page_views
from clickfold.operators.selection import kth_smallest
from clickfold.plans.dimensions import calendar
from clickfold.plans.fact import event_fact, stored_fact
from clickfold.plans.sessions import session_summary as session_summary_job
from clickfold.plans.summaries import (
    CONTENT_COLUMNS,
    CONTENT_SUMMARY_KEYS,
    EVENT_SUMMARY_KEYS,
    named,
)
from clickfold.sources.storage import materialize

# log2 of the number of HLL buckets: relative standard error about 1.04/sqrt(2^k).
HLL_LG_K = 14


def approx_visitors(col: str = "user_pseudo_id", lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated distinct non-null values (HLL ignores nulls)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def build_approx_daily_event_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.withColumn("event_day", F.col("event_date_parsed"))
        .groupBy(*EVENT_SUMMARY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(named("session_start")).alias("total_sessions"),
            approx_visitors().alias("unique_users_approx"),
        )
    )


def build_approx_daily_content_summary(fact: DataFrame) -> DataFrame:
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
        .agg(F.count(F.lit(1)).alias("pageviews"), approx_visitors().alias("unique_readers_approx"))
    )


def build_approx_rolling_active_visitors(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """dau, wau, mau estimates from one HLL sketch per day, merged over windows.

    The windows run over the calendar, one row (one sketch) per day.
    """
    daily = (
        fact.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(F.col("event_date_parsed").alias("day"))
        .agg(F.hll_sketch_agg("user_pseudo_id", lg_k).alias("sketch"))
    )
    days = calendar(fact).join(daily, "day", "left")
    by_day = Window.orderBy("day")

    def union_over(width: int) -> F.Column:
        merged = F.hll_union_agg("sketch", True).over(by_day.rowsBetween(-(width - 1), 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("long")

    return days.select(
        "day",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("dau_approx"),
        union_over(7).alias("wau_approx"),
        union_over(28).alias("mau_approx"),
    )


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def build_approx_session_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Per reporting day of session start: sessions and p50, p90, p99 of duration.

    Each quantile is the value at the rank nearest to its share of the sessions.
    """
    durations = materialize(
        sessions.select(dates.timestamp_reporting_date("start_ts").alias("day"), "duration_seconds"),
        "durations",
    )
    per_day = durations.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"))

    def rank(q: float) -> F.Column:
        return F.greatest(F.round(F.lit(q) * F.col("sessions")), F.lit(1)).cast("long")

    ranks = per_day.select("day", F.explode(F.array_distinct(F.array(*[rank(q) for _, q in QUANTILES]))).alias("k"))
    found = kth_smallest(durations, "day", "duration_seconds", ranks)
    return (
        per_day.join(found, "day", "left")
        .groupBy("day", "sessions")
        .agg(*[F.max(F.when(F.col("k") == rank(q), F.col("duration_seconds"))).alias(name) for name, q in QUANTILES])
    )


def build_approx_top_pages(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Clean URLs whose estimated share of page views clears the threshold.

    The sketch tracks so many URLs that counts are off by less than a tenth of
    the threshold. Estimates from nine tenths of it on are reported, so every page
    that reaches ``min_share`` is there and none below four fifths of it.
    """
    most, tracked = math.ceil(1.25 / min_share), math.ceil(50 / min_share)
    views = fact.where(named("page_view") & F.col("page_url_clean").isNotNull())
    top = views.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(page_url_clean, {most}, {tracked})").alias("top"),
    ).select("total", F.explode("top").alias("page"))
    return top.where(F.col("page.count") >= 0.9 * min_share * F.col("total")).select(
        F.col("page.item").alias("page_url_clean"),
        F.col("page.count").alias("pageviews_est"),
        (F.col("page.count") / F.col("total")).alias("share_est"),
    )


# ---- jobs over a folder of tables ------------------------------------------


def approx_daily_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_daily_event_summary(event_fact(spark, root))


def approx_daily_content_summary(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_daily_content_summary(stored_fact(spark, root, CONTENT_COLUMNS))


def approx_rolling_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_rolling_active_visitors(
        stored_fact(spark, root, ("user_pseudo_id", "event_date_parsed"))
    )


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_session_duration_quantiles(session_summary_job(spark, root))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_top_pages(stored_fact(spark, root, ("event_name", "page_url_clean")))
