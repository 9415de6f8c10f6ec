"""The event fact of several sites, each with parameter keys of its own.

Sites agree on the export's shape but not on the keys under which they send login
id, company, plan and pro flag. A hand-kept sheet lists these keys, so a new site or
a renamed key takes a row there, not a change of code. Visitors are told apart by
site and visitor id together: no event merges, carries traffic or links logins from
one site to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.pivot import pivot_params
from clickfold.plans.fact import build_event_fact_from_events, first_bad_event_date
from clickfold.schemas import FACT_COLUMNS, FACT_PARAMS, ParamSpec
from clickfold.sources.scratch import scratch_dir
from clickfold.sources.storage import write_snapshot
from clickfold.sources.tables import read_table

# Pivoted column -> the name under which the sheet lists its keys.
SITE_COLUMNS = {
    "user_id_param": "user_id",
    "user_company": "user_company",
    "user_plan": "user_plan",
    "is_pro_user_flag": "is_pro_user_flag",
}


def keys_per_site(settings: DataFrame) -> DataFrame:
    """One row per site with an array of keys for each column; null where none is listed."""
    return settings.groupBy(F.col("site_id").alias("_site")).agg(
        *[
            F.nullif(F.collect_set(F.when(F.col("column_name") == name, F.col("param_key"))), F.array().cast("array<string>"))
            .alias(f"_keys_{column}")
            for column, name in SITE_COLUMNS.items()
        ]
    )


def build_site_event_fact(events: DataFrame, settings: DataFrame, strict_dates: bool = True) -> DataFrame:
    """site_id and the 30 fact columns of every event of every site."""
    keys = keys_per_site(settings)
    params = [
        ParamSpec(spec.column, spec.key, spec.slot, f"_keys_{spec.column}" if spec.column in SITE_COLUMNS else None)
        for spec in FACT_PARAMS
    ]
    with_keys = events.join(keys, events["site_id"] == keys["_site"], "left")
    pivoted = pivot_params(with_keys, params, apart=["site_id"])
    fact = build_event_fact_from_events(
        pivoted.withColumn("site_visitor", F.struct("site_id", "user_pseudo_id")),
        strict_dates=strict_dates,
        extra_columns=("site_id",),
        visitor_key="site_visitor",
    )
    return fact.select("site_id", *FACT_COLUMNS)


def write_site_event_fact(events: DataFrame, settings: DataFrame, path: str) -> None:
    """Replace the stored fact of all sites, or fail writing nothing."""
    bad = first_bad_event_date(events)
    if bad is not None:
        raise ValueError(f"event_date is not a YYYYMMDD date: {bad!r}")
    write_snapshot(build_site_event_fact(events, settings, strict_dates=False), path)


def site_event_fact(spark: SparkSession, root: str) -> DataFrame:
    """The event fact of all sites, as stored."""
    path = scratch_dir(spark, "site-fact")
    write_site_event_fact(read_table(spark, root, "site_events"), read_table(spark, root, "site_param_keys"), path)
    return spark.read.parquet(path)
