"""The event fact and the steps it is built from.

raw rows -> pivot_params (one row per event) -> carry traffic forward within
sessions and attach each visitor's greatest login id -> URL parts, dates and
hashed dimension keys -> 30 fact columns.

Shuffles over event rows: one for the grain grouping and one for the session
window; the per-visitor login and what earlier parts of a long session carry in
travel in a table of one row per session that joins back without moving events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions import dates, urls
from clickfold.operators import keys
from clickfold.operators.attribution import carry_forward, greatest_per_key, stitch_identity
from clickfold.operators.flatten import flatten_events
from clickfold.operators.pivot import pivot_flat_params, pivot_params
from clickfold.schemas import (
    DEVICE_COLUMNS,
    FACT_COLUMNS,
    FACT_PARAMS,
    GEO_COLUMNS,
    GRAIN_COLUMNS,
)
from clickfold.sources.storage import materialize, write_snapshot
from clickfold.sources.tables import read_web_events

TRAFFIC_FILL = {
    "source_final": "param_source",
    "medium_final": "param_medium",
    "campaign_final": "param_campaign",
}


def build_session_attribution(events: DataFrame) -> DataFrame:
    """Pivoted events with source_final, medium_final and campaign_final."""
    return carry_forward(events, TRAFFIC_FILL)


def url_part_columns(page_location: str = "page_location") -> list:
    """Host, clean URL and path of a page URL column."""
    return [
        urls.url_host(page_location).alias("hostname"),
        urls.url_clean(page_location).alias("page_url_clean"),
        urls.url_path(page_location).alias("page_path"),
    ]


def key_columns(
    source: str = "source_final",
    medium: str = "medium_final",
    campaign: str = "campaign_final",
    page_location: str = "page_location",
) -> list:
    """The seven fact keys of an attributed event."""
    return [
        keys.fact_id("user_pseudo_id", "event_timestamp", "event_name").alias("fact_id"),
        keys.traffic_key(source, medium, campaign).alias("traffic_sk"),
        keys.missing_key(GEO_COLUMNS).alias("geo_sk"),
        keys.missing_key(DEVICE_COLUMNS).alias("device_sk"),
        keys.event_key("event_name").alias("event_sk"),
        keys.missing_key(
            [urls.url_host(page_location), urls.url_clean(page_location), urls.url_path(page_location)]
        ).alias("page_sk"),
        keys.date_key("event_date").alias("date_sk"),
    ]


def build_event_fact(raw: DataFrame, strict_dates: bool = True) -> DataFrame:
    """The 30-column event fact over the given raw rows.

    With ``strict_dates`` an event_date that is not a real YYYYMMDD date fails
    the job; writers validate before they overwrite anything.
    """
    return build_event_fact_from_events(pivot_params(raw, FACT_PARAMS), strict_dates=strict_dates)


def build_event_fact_from_flat(flat: DataFrame, strict_dates: bool = True) -> DataFrame:
    """The event fact over stored flat-event rows."""
    return build_event_fact_from_events(pivot_flat_params(flat, FACT_PARAMS), strict_dates=strict_dates)


def build_event_fact_from_events(
    events: DataFrame,
    strict_dates: bool = True,
    extra_columns: tuple[str, ...] = (),
    visitor_key: str = "user_pseudo_id",
) -> DataFrame:
    """The event fact over pivoted events (one row per grain).

    ``extra_columns`` keeps further event columns (such as session_id) after
    the 30 fact columns, for reports that need them next to the fact.

    ``visitor_key`` tells visitors apart: traffic and logins never pass from one to
    another.

    The events are written once, since several branches read them: the login
    lookup, the session scan and the table of what earlier parts carry in.
    """
    events = materialize(events, "events")
    logins = greatest_per_key(events, "user_id_param", visitor_key, "user_id")
    filled = carry_forward(
        events,
        TRAFFIC_FILL,
        session_keys=(visitor_key, "session_id"),
        visitor_attrs=logins,
        materialize_input=False,
    )
    parse = dates.parse_yyyymmdd_strict if strict_dates else dates.parse_yyyymmdd
    return filled.select(
        *key_columns(),
        "user_id",
        "user_company",
        "user_plan",
        "is_pro_user_flag",
        parse("event_date").alias("event_date_parsed"),
        "event_timestamp",
        dates.micros_to_timestamp("event_timestamp").alias("event_ts_utc"),
        "user_pseudo_id",
        "platform",
        "stream_id",
        "event_name",
        "event_value_in_usd",
        F.col("source_final").alias("traffic_source_source"),
        F.col("medium_final").alias("traffic_source_medium"),
        F.col("campaign_final").alias("traffic_source_name"),
        *GEO_COLUMNS,
        urls.url_clean("page_location").alias("page_url_clean"),
        urls.url_host("page_location").alias("hostname"),
        *extra_columns,
    ).select(*FACT_COLUMNS, *extra_columns)


def first_bad_event_date(rows: DataFrame) -> str | None:
    """An event_date that is not a real YYYYMMDD date, or None if all are.

    Reads only the event_date column and stops at the first offender.
    """
    bad = (
        rows.where(F.col("event_date").isNotNull() & ~dates.is_yyyymmdd("event_date"))
        .select("event_date")
        .limit(1)
        .collect()
    )
    return bad[0][0] if bad else None


def write_event_fact(raw: DataFrame, path: str) -> None:
    """Overwrite the stored fact with the fact of ``raw``, or fail writing nothing."""
    bad = first_bad_event_date(raw)
    if bad is not None:
        raise ValueError(f"event_date is not a YYYYMMDD date: {bad!r}")
    write_snapshot(build_event_fact(raw, strict_dates=False), path)


def build_event_time_fields(raw: DataFrame) -> DataFrame:
    """Reporting day against UTC date, per distinct (event_date, event_timestamp)."""
    pairs = raw.select("event_date", "event_timestamp").distinct()
    return pairs.select(
        "event_date",
        "event_timestamp",
        dates.parse_yyyymmdd_strict("event_date").alias("event_date_parsed"),
        dates.micros_to_timestamp("event_timestamp").alias("event_ts_utc"),
        dates.utc_date("event_timestamp").alias("utc_date"),
        keys.date_key("event_date").alias("date_sk"),
    ).withColumn("differs", F.col("utc_date") != F.col("event_date_parsed"))


# ---- jobs over a folder of tables ------------------------------------------


def flatten_all_shards(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of every shard, each under its own shard date as run_date.

    Filtering the result on one run_date gives that day's flat partition.
    """
    return flatten_events(read_web_events(spark, root))


def pivot_params_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with the nine fact parameters pivoted to columns."""
    return pivot_params(read_web_events(spark, root), FACT_PARAMS)


def session_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its carried-forward source, medium and campaign."""
    events = pivot_params(read_web_events(spark, root), FACT_PARAMS)
    return build_session_attribution(events).select(
        *GRAIN_COLUMNS, "session_id", *TRAFFIC_FILL
    )


def identity_stitch(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its visitor's greatest login id."""
    events = pivot_params(read_web_events(spark, root), FACT_PARAMS)
    return stitch_identity(events).select(*GRAIN_COLUMNS, "user_id_param", "user_id")


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, clean URL and path of every distinct page_location value."""
    raw = read_web_events(spark, root)
    locations = (
        raw.select(F.explode("event_params").alias("p"))
        .where(F.col("p.key") == F.lit("page_location"))
        .select(F.col("p.value.string_value").alias("page_location"))
        .distinct()
    )
    return locations.select("page_location", *url_part_columns("page_location"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The seven fact keys of every event."""
    events = pivot_params(read_web_events(spark, root), FACT_PARAMS)
    return build_session_attribution(events).select(*GRAIN_COLUMNS, *key_columns())


def event_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed reporting day, UTC instant and UTC date per (event_date, event_timestamp)."""
    return build_event_time_fields(read_web_events(spark, root))


def event_fact(spark: SparkSession, root: str) -> DataFrame:
    """The event fact over all raw events."""
    return build_event_fact(read_web_events(spark, root))


def stored_fact(spark: SparkSession, root: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """The event fact written once under the checkpoint folder and read back.

    For reports that read the fact in several branches, as the daily refresh
    does with the fact it stores. Given ``columns``, only those are stored, and
    Catalyst leaves out the key hashing they do not need, but not the joins.
    """
    fact = event_fact(spark, root)
    if columns:
        fact = fact.select(*columns)
    return materialize(fact, "fact")


# ---- the same results in plain SQL (DuckDB dialect), for cross-checking -----
# The tables are views named web_events, company_profiles and refresh_runs.
# These statements take the opposite route to the Spark plans: parameters are
# unnested into rows and grouped back, and carry-forward is one window per
# session, so agreement between the two is a meaningful check.

GRAIN_SQL = """
    r.user_pseudo_id, r.event_timestamp, r.event_name, r.event_date, r.platform,
    r.stream_id, r.event_value_in_usd,
    r.geo.continent AS geo_continent, r.geo.sub_continent AS geo_sub_continent,
    r.geo.country AS geo_country, r.geo.region AS geo_region, r.geo.city AS geo_city,
    r.geo.metro AS geo_metro,
    r.device.category AS device_category,
    r.device.operating_system AS device_operating_system,
    r.device.operating_system_version AS device_operating_system_version,
    r.device.web_info.browser AS device_web_info_browser,
    r.device.browser AS device_browser, r.device.browser_version AS device_browser_version,
    r.device.language AS device_language,
    r.device.mobile_brand_name AS device_mobile_brand_name,
    r.device.mobile_model_name AS device_mobile_model_name"""

GRAIN_COLUMNS_SQL = """user_pseudo_id, event_timestamp, event_name, event_date, platform,
    stream_id, event_value_in_usd, geo_continent, geo_sub_continent, geo_country,
    geo_region, geo_city, geo_metro, device_category, device_operating_system,
    device_operating_system_version, device_web_info_browser, device_browser,
    device_browser_version, device_language, device_mobile_brand_name,
    device_mobile_model_name"""

EVENTS_CTES_SQL = f"""
raw AS (SELECT row_number() OVER () AS _rid, * FROM web_events),
entries AS (SELECT _rid, unnest(event_params) AS p FROM raw),
events AS (
  SELECT {GRAIN_SQL},
    max(CASE WHEN e.p.key = 'ga_session_id' THEN coalesce(e.p.value.int_value,
        CASE WHEN regexp_full_match(trim(e.p.value.string_value), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(e.p.value.string_value) AS BIGINT) END) END) AS session_id,
    max(CASE WHEN e.p.key = 'source' THEN e.p.value.string_value END) AS param_source,
    max(CASE WHEN e.p.key = 'medium' THEN e.p.value.string_value END) AS param_medium,
    max(CASE WHEN e.p.key = 'campaign' THEN e.p.value.string_value END) AS param_campaign,
    max(CASE WHEN e.p.key = 'login_id' THEN e.p.value.string_value END) AS user_id_param,
    max(CASE WHEN e.p.key = 'company' THEN e.p.value.string_value END) AS user_company,
    max(CASE WHEN e.p.key = 'plan' THEN e.p.value.string_value END) AS user_plan,
    max(CASE WHEN e.p.key = 'is_pro' THEN e.p.value.string_value END) AS is_pro_user_flag,
    max(CASE WHEN e.p.key = 'page_location' THEN e.p.value.string_value END) AS page_location
  FROM raw r LEFT JOIN entries e ON e._rid = r._rid
  GROUP BY ALL
),
attributed AS (
  SELECT *,
    struct_extract(max({{'t': event_timestamp, 'v': param_source}})
        FILTER (WHERE param_source IS NOT NULL) OVER w, 'v') AS source_final,
    struct_extract(max({{'t': event_timestamp, 'v': param_medium}})
        FILTER (WHERE param_medium IS NOT NULL) OVER w, 'v') AS medium_final,
    struct_extract(max({{'t': event_timestamp, 'v': param_campaign}})
        FILTER (WHERE param_campaign IS NOT NULL) OVER w, 'v') AS campaign_final
  FROM events
  WINDOW w AS (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fact AS (
  SELECT *,
    max(user_id_param) OVER (PARTITION BY user_pseudo_id) AS user_id,
    strptime(event_date, '%Y%m%d')::DATE AS event_date_parsed,
    make_timestamp(event_timestamp) AS event_ts_utc,
    source_final AS traffic_source_source,
    medium_final AS traffic_source_medium,
    campaign_final AS traffic_source_name,
    CASE WHEN strpos(page_location, '?') > 0
         THEN left(page_location, strpos(page_location, '?') - 1)
         ELSE page_location END AS page_url_clean,
    nullif(regexp_extract(page_location, '^https?://([^/]+)', 1), '') AS hostname
  FROM attributed
)"""

PIVOT_PARAMS_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT * FROM events"""

SESSION_ATTRIBUTION_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT {GRAIN_COLUMNS_SQL}, session_id, source_final, medium_final, campaign_final
FROM attributed"""

IDENTITY_STITCH_SQL = f"""
WITH {EVENTS_CTES_SQL}
SELECT {GRAIN_COLUMNS_SQL}, user_id_param, user_id FROM fact"""

URL_PARTS_SQL = """
WITH loc AS (
  SELECT DISTINCT p.value.string_value AS page_location
  FROM (SELECT unnest(event_params) AS p FROM web_events)
  WHERE p.key = 'page_location'
)
SELECT page_location,
  nullif(regexp_extract(page_location, '^https?://([^/]+)', 1), '') AS hostname,
  CASE WHEN strpos(page_location, '?') > 0
       THEN left(page_location, strpos(page_location, '?') - 1)
       ELSE page_location END AS page_url_clean,
  nullif(regexp_extract(page_location, '(?s)https?://[^/]+(/.*)', 1), '') AS page_path
FROM loc"""

EVENT_TIME_FIELDS_SQL = """
SELECT event_date, event_timestamp,
  strptime(event_date, '%Y%m%d')::DATE AS event_date_parsed,
  make_timestamp(event_timestamp) AS event_ts_utc,
  make_timestamp(event_timestamp)::DATE AS utc_date,
  event_date AS date_sk,
  make_timestamp(event_timestamp)::DATE <> strptime(event_date, '%Y%m%d')::DATE AS differs
FROM (SELECT DISTINCT event_date, event_timestamp FROM web_events)"""

FLATTEN_EVENTS_SQL = """
SELECT event_date, event_timestamp, event_name, event_previous_timestamp,
  event_value_in_usd, event_bundle_sequence_id, event_server_timestamp_offset, user_id,
  user_pseudo_id, user_first_touch_timestamp, stream_id, platform, is_active_user,
  batch_event_index, batch_page_id, batch_ordering_id,
  privacy_info.analytics_storage AS privacy_info_analytics_storage,
  privacy_info.ads_storage AS privacy_info_ads_storage,
  privacy_info.uses_transient_token AS privacy_info_uses_transient_token,
  user_ltv.revenue AS user_ltv_revenue, user_ltv.currency AS user_ltv_currency,
  device.category AS device_category, device.operating_system AS device_operating_system,
  device.operating_system_version AS device_operating_system_version,
  device.web_info.browser AS device_web_info_browser, device.browser AS device_browser,
  device.browser_version AS device_browser_version, device.language AS device_language,
  device.mobile_brand_name AS device_mobile_brand_name,
  device.mobile_model_name AS device_mobile_model_name,
  geo.continent AS geo_continent, geo.sub_continent AS geo_sub_continent,
  geo.country AS geo_country, geo.region AS geo_region, geo.city AS geo_city,
  geo.metro AS geo_metro,
  p.key AS event_params_key, p.value.string_value AS event_params_value_string_value,
  p.value.int_value AS event_params_value_int_value,
  p.value.double_value AS event_params_value_double_value,
  shard_date AS run_date
FROM (
  SELECT *, unnest(CASE WHEN len(event_params) > 0 THEN event_params
                        ELSE [NULL] END) AS p
  FROM web_events
)"""
