"""Each client company's weekly reading, one report per account manager.

Page views get their visitor's company of the day, as in the content summary. All views
of a visitor's day share it, so events are reduced to one row per visitor and day
without joining attributes back to views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import dates
from clickfold.functions.text import normalize_name
from clickfold.operators.enrich import DEFAULT_COMPANY
from clickfold.operators.pivot import pivot_params
from clickfold.plans.companies import build_company_name_variants, newest_profiles
from clickfold.plans.fact import EVENTS_CTES_SQL
from clickfold.plans.summaries import named
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.scratch import scratch_dir
from clickfold.sources.storage import materialize, write_snapshot
from clickfold.sources.tables import read_table, read_web_events

# Folder of the report on companies that no account manager looks after.
NO_MANAGER = "none"


def company_reading(events: DataFrame) -> DataFrame:
    """Page views per company text, day and visitor, views without a company left out.

    Visitors without an id share nothing, so each of their views keeps its own company.
    """
    unknown = F.when(F.col("user_pseudo_id").isNull(), F.col("user_company"))
    return (
        events.groupBy("event_date", "user_pseudo_id", unknown.alias("_own"))
        .agg(F.max("user_company").alias("user_company"), F.count_if(named("page_view")).alias("views"))
        .where((F.col("user_company") != DEFAULT_COMPANY) & (F.col("views") > 0))
        .select("user_company", dates.parse_yyyymmdd_strict("event_date").alias("day"), "user_pseudo_id", "views")
    )


def build_client_usage(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per company and week, from its first week to the latest week of any company.

    ``events`` holds event_date, event_name, user_pseudo_id and user_company. Spellings of
    one company share their rows. Weeks begin on Monday.
    """
    spellings = build_company_name_variants(events).select("user_company", F.col("canonical").alias("company"))
    weekly = materialize(
        company_reading(events)
        .join(spellings, "user_company")
        .groupBy("company", F.trunc("day", "week").alias("week"), "user_pseudo_id")
        .agg(F.sum("views").alias("views"))
        .groupBy("company", "week")
        .agg(F.sum("views").alias("page_views"), F.count("user_pseudo_id").alias("readers")),
        "weekly-reading",
    )
    latest = weekly.agg(F.max("week").alias("latest"))
    weeks = F.explode(F.sequence("first", "latest", F.expr("interval 7 days"))).alias("week")
    companies = weekly.groupBy("company").agg(F.min("week").alias("first")).withColumn("_norm", normalize_name("company"))
    managed = companies.join(newest_profiles(profiles), "_norm", "left").select(
        "company", "first", F.col("_best.account_manager").alias("account_manager")
    )
    every_week = managed.join(F.broadcast(latest), F.col("first") <= F.col("latest")).select("company", "account_manager", weeks)
    by_week = Window.partitionBy("company").orderBy("week")
    return (
        every_week.join(weekly, ["company", "week"], "left")
        .fillna(0, ["page_views", "readers"])
        .select(
            "company", "week", "account_manager", "page_views", "readers",
            F.lag("readers").over(by_week).alias("readers_before"),
        )
    )


def write_client_reports(usage: DataFrame, path: str) -> None:
    """Replace the reports at ``path``: a folder ``report=<manager>`` each, and one for companies without a manager."""
    manager = F.trim("account_manager")
    report = F.when(manager != "", manager).otherwise(NO_MANAGER)
    write_snapshot(usage.withColumn("report", report).repartition("report"), path, ["report"])


def client_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """All account managers' reports, as stored."""
    company = [p for p in FACT_PARAMS if p.column == "user_company"]
    events = pivot_params(read_web_events(spark, root), company)
    events = materialize(events.select("event_date", "event_name", "user_pseudo_id", "user_company"), "company-events")
    usage = build_client_usage(events, read_table(spark, root, "company_profiles"))
    path = scratch_dir(spark, "client-reports")
    write_client_reports(usage, path)
    return spark.read.parquet(path).select(*usage.columns)


# ---- the same result in plain SQL (DuckDB dialect), for cross-checking -------

CLIENT_USAGE_SQL = f"""
WITH {EVENTS_CTES_SQL},
names AS (
  SELECT user_company, lower(trim(nfc_normalize(user_company))) AS norm, count(*) AS n
  FROM fact WHERE user_company IS NOT NULL GROUP BY user_company
),
spellings AS (
  SELECT user_company, norm, first(user_company) OVER (PARTITION BY norm ORDER BY n DESC, user_company
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS company
  FROM names
),
found AS (
  SELECT event_date_parsed AS day, user_pseudo_id AS v, max(user_company) AS company_found FROM fact GROUP BY ALL
),
views AS (
  SELECT s.company, date_trunc('week', event_date_parsed)::DATE AS week, user_pseudo_id AS v
  FROM fact LEFT JOIN found ON v = user_pseudo_id AND day = event_date_parsed
  JOIN spellings s ON s.user_company = coalesce(company_found, fact.user_company)
  WHERE event_name = 'page_view' AND s.user_company <> '{DEFAULT_COMPANY}'
),
weekly AS (SELECT company, week, count(*) AS views, count(DISTINCT v) AS readers FROM views GROUP BY ALL),
weeks AS (
  SELECT company, unnest(generate_series(min(week), (SELECT max(week) FROM weekly), INTERVAL 7 DAY))::DATE AS week
  FROM weekly GROUP BY company
),
sheet AS (
  SELECT lower(trim(nfc_normalize(company_name))) AS norm,
    first({{'m': account_manager}} ORDER BY updated_at DESC, row_id DESC).m AS account_manager
  FROM company_profiles GROUP BY ALL
)
SELECT company, week, account_manager, coalesce(views, 0) AS page_views, coalesce(readers, 0) AS readers,
  lag(coalesce(readers, 0)) OVER (PARTITION BY company ORDER BY week) AS readers_before
FROM weeks LEFT JOIN weekly USING (company, week)
LEFT JOIN sheet ON sheet.norm = lower(trim(nfc_normalize(company)))"""
