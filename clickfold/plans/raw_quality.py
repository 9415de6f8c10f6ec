"""Checks and profiles of the raw export, before or beside loading it.

These read raw rows as delivered (repeats included) and never drop any: each
check is a conditional count, computed for every shard in one grouped pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfold.functions import dates
from clickfold.operators.flatten import flat_row_count, flatten_events
from clickfold.operators.pivot import parse_integer_text, pivot_params
from clickfold.plans.fact import EVENTS_CTES_SQL, GRAIN_SQL, build_event_fact_from_events
from clickfold.plans.summaries import (
    build_company_dimension,
    build_daily_content_summary,
    build_daily_event_summary,
    distinct_visitors,
    named,
)
from clickfold.schemas import FACT_PARAMS, GRAIN_COLUMNS, ParamSpec, RAW_EVENT_SCHEMA
from clickfold.operators.pivot import grain_columns
from clickfold.sources.scratch import scratch_dir
from clickfold.sources.storage import (
    materialize,
    partition_path,
    read_files,
    table_exists,
    write_day,
    write_days,
)
from clickfold.sources.tables import read_web_events

SESSION_KEY = "ga_session_id"
LOGIN_KEY = "login_id"

CHECKS = [
    "null_visitor",
    "no_params",
    "no_session_id",
    "bad_session_id",
    "repeated_key",
    "login_in_int_slot",
    "late_row",
    "bad_event_date",
    "exact_repeat",
]


def _n() -> Column:
    return F.count(F.lit(1))


def _any(params: Column, pred) -> Column:
    return F.coalesce(F.exists(params, pred), F.lit(False))


def row_problems(raw: DataFrame) -> dict[str, Column]:
    """Per-row boolean for each check except exact repeats."""
    params = F.col("event_params")
    keys = F.transform(params, lambda p: p["key"])
    return {
        "null_visitor": F.col("user_pseudo_id").isNull(),
        "no_params": F.coalesce(F.size(params), F.lit(0)) <= 0,
        "no_session_id": ~_any(params, lambda p: p["key"] == F.lit(SESSION_KEY)),
        "bad_session_id": _any(
            params,
            lambda p: (p["key"] == F.lit(SESSION_KEY))
            & p["value"]["int_value"].isNull()
            & p["value"]["string_value"].isNotNull()
            & parse_integer_text(p["value"]["string_value"]).isNull(),
        ),
        "repeated_key": F.coalesce(F.size(F.array_distinct(keys)) < F.size(keys), F.lit(False)),
        "login_in_int_slot": _any(
            params,
            lambda p: (p["key"] == F.lit(LOGIN_KEY))
            & p["value"]["string_value"].isNull()
            & p["value"]["int_value"].isNotNull(),
        ),
        "late_row": F.coalesce(
            dates.parse_yyyymmdd("event_date") < dates.parse_yyyymmdd("shard_date"), F.lit(False)
        ),
        "bad_event_date": ~dates.is_yyyymmdd("event_date"),
    }


def _unsigned_zeros(raw: DataFrame) -> DataFrame:
    """``raw`` with 0.0 for -0.0, since the two are equal."""
    return raw.withColumns(
        {
            "event_value_in_usd": F.col("event_value_in_usd") + 0.0,
            "user_ltv": F.col("user_ltv").withField("revenue", F.col("user_ltv.revenue") + 0.0),
            "event_params": F.transform(
                "event_params", lambda p: p.withField("value.double_value", p["value"]["double_value"] + 0.0)
            ),
        }
    )


def _digest(columns: list) -> Column:
    """16 bytes of the SHA-256 of all values, nulls told apart: equal for equal rows only."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def exact_repeats_per_shard(raw: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical raw rows, per shard.

    Rows are compared by digest, so a few bytes per row cross the shuffle,
    however many rows repeat.
    """
    return (
        _unsigned_zeros(raw)
        .groupBy("shard_date", _digest(RAW_EVENT_SCHEMA.names).alias("_row"))
        .agg(_n().alias("_copies"))
        .groupBy("shard_date")
        .agg(F.sum(F.col("_copies") - 1).cast("long").alias("exact_repeat"))
    )


def build_raw_event_checks(raw: DataFrame) -> DataFrame:
    """One row per shard and check with the number of rows it flags."""
    problems = row_problems(raw)
    per_shard = raw.groupBy("shard_date").agg(
        *[F.count_if(cond).alias(name) for name, cond in problems.items()]
    )
    joined = per_shard.join(exact_repeats_per_shard(raw), "shard_date", "left")
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"))
            for c in CHECKS
        ]
    )
    return joined.select("shard_date", F.inline(stacked))


def invalid_reason(raw: DataFrame) -> Column:
    """First reason a row cannot be placed in time, or null for a valid row."""
    name = F.col("event_name")
    reporting_day = dates.yyyymmdd(dates.reporting_date("event_timestamp"))
    return (
        F.when(~dates.is_yyyymmdd("event_date"), F.lit("bad_event_date"))
        .when(F.col("event_timestamp").isNull(), F.lit("null_timestamp"))
        .when(name.isNull() | (name == F.lit("")), F.lit("null_event_name"))
        .when(F.col("event_date") != reporting_day, F.lit("day_mismatch"))
    )


def build_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows, quarantined rows with their reason)."""
    tagged = raw.withColumn("_reason", invalid_reason(raw))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "shard_date",
        F.col("_reason").alias("reason"),
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
    )
    return valid, bad


def load_with_quarantine(raw: DataFrame, flat_table: str, quarantine_table: str) -> None:
    """Write valid rows as flat partitions of their shard and invalid rows aside.

    In both tables, exactly the shards present in ``raw`` are replaced, also where
    a shard has no row for one of them any more.
    """
    tally = raw.where(F.col("shard_date").isNotNull()).groupBy("shard_date").agg(
        _n().alias("rows"), F.count(invalid_reason(raw)).alias("bad")
    )
    # One row per calendar day.
    days = tally.where((F.col("bad") == 0) | (F.col("bad") == F.col("rows"))).collect()
    valid, bad = build_quarantine(raw)
    write_days(flatten_events(valid), flat_table)
    write_days(bad, quarantine_table, column="shard_date")
    for day in days:
        emptied, column = (flat_table, "run_date") if day["bad"] else (quarantine_table, "shard_date")
        if table_exists(raw.sparkSession, partition_path(emptied, column, day["shard_date"])):
            rows = flatten_events(valid) if day["bad"] else bad
            write_day(rows.limit(0), emptied, day["shard_date"], column)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("shard_date", T.StringType()),
    ]
)


def build_consent_breakdown(raw: DataFrame) -> DataFrame:
    return raw.groupBy(
        "event_date", F.col("privacy_info.analytics_storage").alias("analytics_storage")
    ).agg(
        _n().alias("rows"),
        distinct_visitors().alias("visitors"),
        F.count_if(F.col("privacy_info.uses_transient_token") == F.lit("Yes")).alias("transient_rows"),
    )


def build_device_mix_daily(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "event_date",
        F.col("device_category").alias("category"),
        F.col("device_operating_system").alias("operating_system"),
    ).agg(_n().alias("events"), distinct_visitors().alias("visitors"))


def build_duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and distinct events of each shard, counted in one pass over digests."""
    digests = _unsigned_zeros(raw).select(
        "shard_date", _digest(grain_columns()).alias("_event"), _digest(RAW_EVENT_SCHEMA.names).alias("_row")
    )
    return (
        digests.where(F.col("shard_date").isNotNull())
        .groupBy("shard_date", "_event", "_row")
        .agg(_n().alias("_copies"))
        .groupBy("shard_date", "_event")
        .agg(F.sum("_copies").alias("_rows"), _n().alias("_distinct"))
        .groupBy("shard_date")
        .agg(F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"), _n().alias("grain_events"))
        .select(
            "shard_date",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "grain_events",
            (F.col("distinct_rows") - F.col("grain_events")).alias("merged_rows"),
        )
    )


def build_late_row_report(raw: DataFrame) -> DataFrame:
    return raw.groupBy("event_date", "shard_date").agg(
        _n().alias("rows"), distinct_visitors().alias("visitors")
    ).select(
        "event_date",
        "shard_date",
        F.datediff(dates.parse_yyyymmdd("shard_date"), dates.parse_yyyymmdd("event_date"))
        .cast("int")
        .alias("lag_days"),
        "rows",
        "visitors",
    )


def build_param_key_inventory(raw: DataFrame) -> DataFrame:
    """Per parameter key: entries, rows using it, repeats and value slots used.

    Entry figures come from the exploded entries; per-row figures from each
    row's own key counts, computed inside the row with higher-order functions.
    """
    entries = raw.select(F.explode("event_params").alias("p")).select(
        F.col("p.key").alias("key"), F.col("p.value").alias("v")
    )
    s, i, d = F.col("v.string_value"), F.col("v.int_value"), F.col("v.double_value")
    by_entry = entries.groupBy("key").agg(
        _n().alias("entries"),
        F.count(s).alias("string_entries"),
        F.count(i).alias("int_entries"),
        F.count(d).alias("double_entries"),
        F.count_if(s.isNull() & i.isNull() & d.isNull()).alias("empty_entries"),
        F.count_distinct(s).alias("distinct_strings"),
    )
    keys = F.transform("event_params", lambda p: p["key"])
    per_row = raw.select(
        F.explode(
            F.transform(
                F.array_distinct(keys),
                lambda k: F.struct(
                    k.alias("key"), F.size(F.filter(keys, lambda x: x.eqNullSafe(k))).alias("n")
                ),
            )
        ).alias("kc")
    )
    by_row = per_row.groupBy(F.col("kc.key").alias("_k")).agg(
        _n().alias("events"), F.count_if(F.col("kc.n") > 1).alias("repeated_events")
    )
    joined = by_entry.join(by_row, by_entry["key"].eqNullSafe(by_row["_k"]), "left")
    return joined.select(
        "key",
        "entries",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("repeated_events", F.lit(0)).alias("repeated_events"),
        "string_entries",
        "int_entries",
        "double_entries",
        "empty_entries",
        "distinct_strings",
    )


# Site-specific parameters pivoted by the custom-pivot job.
CUSTOM_PARAMS = [
    ParamSpec("page_title", "page_title", "string"),
    ParamSpec("engagement_ms", "engagement_time_msec", "int"),
    ParamSpec("purchase_value", "value", "double"),
]


def build_summary_reconciliation(raw: DataFrame) -> DataFrame:
    """Cross-checks between flat rows, the fact, both summaries and the dimension."""
    events = pivot_params(raw, FACT_PARAMS)
    # Four checks read the fact, so it is written once.
    fact = materialize(build_event_fact_from_events(events), "fact")
    flat = flatten_events(raw)
    event_summary = build_daily_event_summary(fact)
    content = build_daily_content_summary(fact)
    companies = build_company_dimension(fact)
    f = fact.agg(
        _n().alias("fact_rows"),
        F.count_if(named("session_start")).alias("starts"),
        F.count_if(named("page_view")).alias("views"),
        F.count("user_company").alias("company_rows"),
        F.count_distinct("user_company").alias("companies"),
    ).collect()[0]
    expected_flat = raw.agg(flat_row_count(raw)).collect()[0][0] or 0
    actual_flat = flat.count()
    es = event_summary.agg(F.sum("total_events"), F.sum("total_sessions")).collect()[0]
    cs = content.agg(F.sum("pageviews")).collect()[0]
    cd = companies.agg(F.sum("total_events"), F.count(F.lit(1))).collect()[0]
    checks = [
        ("flat_rows", expected_flat, actual_flat),
        ("event_summary_events", f["fact_rows"], es[0] or 0),
        ("event_summary_sessions", f["starts"], es[1] or 0),
        ("content_pageviews", f["views"], cs[0] or 0),
        ("company_events", f["company_rows"], cd[0] or 0),
        ("company_rows", f["companies"], cd[1] or 0),
    ]
    spark = raw.sparkSession
    out = spark.createDataFrame(
        [(n, int(e), int(a)) for n, e, a in checks], "check_name string, expected long, actual long"
    )
    return out.withColumn("ok", F.col("expected") == F.col("actual"))


# ---- jobs over a folder of tables ------------------------------------------


def raw_event_checks(spark: SparkSession, root: str) -> DataFrame:
    return build_raw_event_checks(read_web_events(spark, root))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load every shard with quarantine into a fresh folder; return the quarantine table."""
    out = scratch_dir(spark, "quarantine")
    load_with_quarantine(read_web_events(spark, root), f"{out}/flat_events", f"{out}/quarantine")
    quarantined = read_files(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    return quarantined.select(
        "shard_date",
        "reason",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
    )


def consent_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return build_consent_breakdown(read_web_events(spark, root))


def device_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return build_device_mix_daily(pivot_params(read_web_events(spark, root), FACT_PARAMS))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return build_duplicate_event_report(read_web_events(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    return build_late_row_report(read_web_events(spark, root))


def param_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return build_param_key_inventory(read_web_events(spark, root))


def param_pivot_custom(spark: SparkSession, root: str) -> DataFrame:
    return pivot_params(read_web_events(spark, root), CUSTOM_PARAMS)


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return build_summary_reconciliation(read_web_events(spark, root))




# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----

CONSENT_BREAKDOWN_SQL = """
SELECT event_date, privacy_info.analytics_storage AS analytics_storage, count(*) AS rows,
  count(DISTINCT user_pseudo_id) AS visitors,
  count(*) FILTER (WHERE privacy_info.uses_transient_token = 'Yes') AS transient_rows
FROM web_events GROUP BY ALL"""

DEVICE_MIX_DAILY_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT event_date, device_category AS category, device_operating_system AS operating_system,
  count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors
FROM events GROUP BY ALL"""

LATE_ROW_REPORT_SQL = """
SELECT event_date, shard_date,
  (strptime(shard_date, '%Y%m%d')::DATE - strptime(event_date, '%Y%m%d')::DATE)::INTEGER
    AS lag_days,
  count(*) AS rows, count(DISTINCT user_pseudo_id) AS visitors
FROM web_events GROUP BY event_date, shard_date"""

PARAM_KEY_INVENTORY_SQL = """
WITH raw AS (SELECT row_number() OVER () AS _rid, * FROM web_events),
entries AS (SELECT _rid, unnest(event_params) AS p FROM raw),
per_row AS (SELECT _rid, p.key AS key, count(*) AS n FROM entries GROUP BY ALL)
SELECT e.key, count(*) AS entries,
  (SELECT count(*) FROM per_row r WHERE r.key IS NOT DISTINCT FROM e.key) AS events,
  (SELECT count(*) FROM per_row r WHERE r.key IS NOT DISTINCT FROM e.key AND r.n > 1)
    AS repeated_events,
  count(e.p.value.string_value) AS string_entries,
  count(e.p.value.int_value) AS int_entries,
  count(e.p.value.double_value) AS double_entries,
  count(*) FILTER (WHERE e.p.value.string_value IS NULL AND e.p.value.int_value IS NULL
                   AND e.p.value.double_value IS NULL) AS empty_entries,
  count(DISTINCT e.p.value.string_value) AS distinct_strings
FROM (SELECT _rid, p, p.key AS key FROM entries) e GROUP BY e.key"""

PARAM_PIVOT_CUSTOM_SQL = f"""
WITH raw AS (SELECT row_number() OVER () AS _rid, * FROM web_events),
entries AS (SELECT _rid, unnest(event_params) AS p FROM raw)
SELECT {GRAIN_SQL},
  max(CASE WHEN e.p.key = 'page_title' THEN e.p.value.string_value END) AS page_title,
  max(CASE WHEN e.p.key = 'engagement_time_msec' THEN e.p.value.int_value END)
    AS engagement_ms,
  max(CASE WHEN e.p.key = 'value' THEN e.p.value.double_value END) AS purchase_value
FROM raw r LEFT JOIN entries e ON e._rid = r._rid
GROUP BY ALL"""

DUPLICATE_EVENT_REPORT_SQL = f"""
WITH rows_ AS (SELECT shard_date, count(*) AS rows FROM web_events GROUP BY ALL),
dist AS (SELECT shard_date, count(*) AS distinct_rows
         FROM (SELECT DISTINCT * FROM web_events) GROUP BY ALL),
grain AS (
  SELECT shard_date, count(*) AS grain_events FROM (
    SELECT DISTINCT r.shard_date, {GRAIN_SQL} FROM web_events r) GROUP BY ALL
)
SELECT shard_date, rows, distinct_rows, rows - distinct_rows AS exact_repeats,
  grain_events, distinct_rows - grain_events AS merged_rows
FROM rows_ JOIN dist USING (shard_date) JOIN grain USING (shard_date)"""
