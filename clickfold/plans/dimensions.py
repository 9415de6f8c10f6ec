"""Dimension tables that decode the fact's hashed keys, and the calendar.

Each key is recomputed from the same text it hashes, so the decoded parts are
exactly the hashed text: defaults included, case and spacing kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import urls
from clickfold.operators import keys
from clickfold.operators.pivot import pivot_params
from clickfold.plans.fact import (
    EVENTS_CTES_SQL,
    build_event_fact,
    build_session_attribution,
    stored_fact,
)
from clickfold.schemas import DEVICE_COLUMNS, FACT_PARAMS, GEO_COLUMNS
from clickfold.sources.tables import read_web_events


def build_traffic_dimension(attributed: DataFrame) -> DataFrame:
    parts = {
        "source": F.coalesce("source_final", F.lit(keys.DIRECT_SOURCE)),
        "medium": F.coalesce("medium_final", F.lit(keys.NO_MEDIUM)),
        "campaign": F.coalesce("campaign_final", F.lit(keys.NO_CAMPAIGN)),
    }
    grouped = attributed.select(*[v.alias(k) for k, v in parts.items()]).groupBy(*parts).agg(
        F.count(F.lit(1)).alias("events")
    )
    return grouped.select(
        keys.traffic_key("source", "medium", "campaign").alias("traffic_sk"),
        "source",
        "medium",
        "campaign",
        "events",
    )


def _missing_parts(cols: list[str], names: list[str]) -> dict[str, Column]:
    return {n: F.coalesce(F.col(c), F.lit(keys.MISSING)) for c, n in zip(cols, names)}


def build_geo_dimension(events: DataFrame) -> DataFrame:
    names = ["continent", "sub_continent", "country", "region", "city", "metro"]
    parts = _missing_parts(GEO_COLUMNS, names)
    grouped = events.select(*[v.alias(k) for k, v in parts.items()]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("events")
    )
    return grouped.select(keys.missing_key(names).alias("geo_sk"), *names, "events")


def build_device_dimension(events: DataFrame) -> DataFrame:
    names = [c.removeprefix("device_") for c in DEVICE_COLUMNS]
    parts = _missing_parts(DEVICE_COLUMNS, names)
    grouped = events.select(*[v.alias(k) for k, v in parts.items()]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("events")
    )
    return grouped.select(keys.missing_key(names).alias("device_sk"), *names, "events")


def build_page_dimension(events: DataFrame) -> DataFrame:
    loc = F.col("page_location")
    grouped = (
        events.select(
            F.coalesce(urls.url_host(loc), F.lit(keys.MISSING)).alias("hostname"),
            F.coalesce(urls.url_clean(loc), F.lit(keys.MISSING)).alias("page_url_clean"),
            F.coalesce(urls.url_path(loc), F.lit(keys.MISSING)).alias("page_path"),
            "event_name",
        )
        .groupBy("hostname", "page_url_clean", "page_path")
        .agg(
            F.count_if(F.col("event_name") == F.lit("page_view")).alias("page_views"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    names = ["hostname", "page_url_clean", "page_path"]
    return grouped.select(keys.missing_key(names).alias("page_sk"), *names, "page_views", "events")


def build_event_dimension(fact: DataFrame) -> DataFrame:
    grouped = (
        fact.select(keys.event_text("event_name").alias("event_name"), "event_date_parsed")
        .groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_date_parsed").alias("first_day"),
            F.max("event_date_parsed").alias("last_day"),
        )
    )
    return grouped.select(
        keys.event_key("event_name").alias("event_sk"), "event_name", "events", "first_day", "last_day"
    )


def calendar(fact: DataFrame, date_col: str = "event_date_parsed") -> DataFrame:
    """Every calendar day from the least to the greatest date of ``date_col``.

    The day list is generated from the two bounds, so its size is the number of
    days covered, whatever the number of rows.
    """
    bounds = fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def daily_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("event_date_parsed").alias("day")).agg(
        F.count(F.lit(1)).alias("events")
    )


def build_date_dimension(fact: DataFrame) -> DataFrame:
    days = calendar(fact).join(daily_counts(fact), "day", "left")
    weekday = F.dayofweek("day")  # 1 = Sunday .. 7 = Saturday
    iso_weekday = ((weekday + F.lit(5)) % 7 + 1).cast("int")
    return days.select(
        "day",
        F.date_format("day", "yyyyMMdd").alias("date_sk"),
        F.year("day").cast("int").alias("year"),
        F.month("day").cast("int").alias("month"),
        F.dayofmonth("day").cast("int").alias("day_of_month"),
        iso_weekday.alias("iso_weekday"),
        F.weekofyear("day").cast("int").alias("iso_week"),
        (iso_weekday >= 6).alias("is_weekend"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )


def build_daily_volume_anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Daily events against the mean and population deviation of the 7 days before.

    The window runs over the calendar (one row per day), not over events.
    """
    days = calendar(fact).join(daily_counts(fact), "day", "left").select(
        "day", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )
    prior = Window.orderBy("day").rowsBetween(-7, -1)
    with_stats = days.select(
        "day",
        "events",
        F.count(F.lit(1)).over(prior).alias("_n"),
        F.avg("events").over(prior).alias("_mean"),
        F.stddev_pop("events").over(prior).alias("_std"),
    )
    full = F.col("_n") == 7
    mean = F.when(full, F.col("_mean"))
    std = F.when(full, F.col("_std"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("events") - mean) / std)
    return with_stats.select(
        "day",
        "events",
        mean.alias("trailing_mean"),
        std.alias("trailing_std"),
        z.alias("z"),
        (z.isNotNull() & (F.abs(z) > threshold)).alias("flagged"),
    )


# ---- jobs over a folder of tables ------------------------------------------


def _events(spark: SparkSession, root: str) -> DataFrame:
    return pivot_params(read_web_events(spark, root), FACT_PARAMS)


def traffic_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_traffic_dimension(build_session_attribution(_events(spark, root)))


def geo_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_geo_dimension(_events(spark, root))


def device_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_device_dimension(_events(spark, root))


def page_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_page_dimension(_events(spark, root))


def event_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_event_dimension(build_event_fact(read_web_events(spark, root)))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_date_dimension(stored_fact(spark, root, ("event_date_parsed",)))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return build_daily_volume_anomalies(stored_fact(spark, root, ("event_date_parsed",)))


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

_CALENDAR_SQL = """
cal AS (
  SELECT unnest(generate_series(min(event_date_parsed), max(event_date_parsed),
                                INTERVAL 1 DAY))::DATE AS day
  FROM fact
),
daily AS (SELECT event_date_parsed AS day, count(*) AS events FROM fact GROUP BY ALL)"""

DATE_DIMENSION_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_CALENDAR_SQL}
SELECT c.day, strftime(c.day, '%Y%m%d') AS date_sk, year(c.day)::INTEGER AS year,
  month(c.day)::INTEGER AS month, day(c.day)::INTEGER AS day_of_month,
  isodow(c.day)::INTEGER AS iso_weekday, week(c.day)::INTEGER AS iso_week,
  isodow(c.day) >= 6 AS is_weekend, coalesce(d.events, 0) AS events
FROM cal c LEFT JOIN daily d USING (day)"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH {EVENTS_CTES_SQL}, {_CALENDAR_SQL},
filled AS (SELECT c.day, coalesce(d.events, 0) AS events FROM cal c LEFT JOIN daily d USING (day)),
stats AS (
  SELECT day, events,
    count(*) OVER w AS n, avg(events) OVER w AS m, stddev_pop(events) OVER w AS s
  FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT day, events,
  CASE WHEN n = 7 THEN m END AS trailing_mean,
  CASE WHEN n = 7 THEN s END AS trailing_std,
  CASE WHEN n = 7 AND s <> 0 THEN (events - m) / s END AS z,
  coalesce(n = 7 AND s <> 0 AND abs((events - m) / s) > 3, false) AS flagged
FROM stats"""
