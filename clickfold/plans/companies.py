"""Company reports: name variants, enrichment from the client sheet.

Company names arrive typed in several ways (case, spaces, decomposed accents).
Matching uses a normalised key computed once per distinct name, never per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions.text import normalize_name
from clickfold.plans.fact import EVENTS_CTES_SQL, build_event_fact
from clickfold.plans.summaries import build_company_dimension
from clickfold.sources.tables import read_table, read_web_events


def _n() -> Column:
    return F.count(F.lit(1))


def build_company_name_variants(fact: DataFrame) -> DataFrame:
    """Each distinct company text with its normalised form and canonical spelling.

    The windows run over distinct names (one row per spelling), not events.
    """
    names = (
        fact.where(F.col("user_company").isNotNull())
        .groupBy("user_company")
        .agg(_n().alias("events"))
        .withColumn("normalized", normalize_name("user_company"))
    )
    group = Window.partitionBy("normalized")
    best = Window.partitionBy("normalized").orderBy(F.desc("events"), F.asc("user_company"))
    return names.select(
        "user_company",
        "normalized",
        "events",
        F.count(F.lit(1)).over(group).alias("variant_count"),
        F.first("user_company").over(best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "canonical"
        ),
    )


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """The newest sheet row (greatest updated_at, then row_id) as ``_best`` for each normalised name."""
    return (
        profiles.withColumn("_norm", normalize_name("company_name"))
        .where(F.col("_norm").isNotNull())
        .groupBy("_norm")
        .agg(
            F.max(
                F.struct(
                    "updated_at", "row_id", "customer_tier", "market_segment", "account_manager"
                )
            ).alias("_best")
        )
    )


def build_company_dimension_enriched(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tier, segment and account manager from the newest matching sheet row.

    The sheet is reduced to one row per normalised name before joining, so a
    company gains at most one match.
    """
    sheet = newest_profiles(profiles)
    keyed = companies.withColumn("_norm", normalize_name("user_company"))
    joined = keyed.drop("customer_tier", "market_segment", "account_manager").join(
        sheet, "_norm", "left"
    )
    return joined.select(
        "user_company",
        "current_plan",
        "first_seen",
        "last_seen",
        "total_events",
        F.col("_best.customer_tier").alias("customer_tier"),
        F.col("_best.market_segment").alias("market_segment"),
        F.col("_best.account_manager").alias("account_manager"),
        F.col("_best").isNotNull().alias("matched"),
    )


# ---- jobs over a folder of tables ------------------------------------------


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return build_company_name_variants(build_event_fact(read_web_events(spark, root)))


def company_dimension_enriched(spark: SparkSession, root: str) -> DataFrame:
    companies = build_company_dimension(build_event_fact(read_web_events(spark, root)))
    return build_company_dimension_enriched(companies, read_table(spark, root, "company_profiles"))


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

_COMPANY_NAMES_SQL = f"""
WITH {EVENTS_CTES_SQL},
names AS (
  SELECT user_company, lower(trim(nfc_normalize(user_company))) AS normalized,
    count(*) AS events
  FROM fact WHERE user_company IS NOT NULL GROUP BY user_company
)"""

COMPANY_NAME_VARIANTS_SQL = f"""
{_COMPANY_NAMES_SQL}
SELECT user_company, normalized, events,
  count(*) OVER (PARTITION BY normalized) AS variant_count,
  first(user_company) OVER (PARTITION BY normalized ORDER BY events DESC, user_company ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS canonical
FROM names"""
