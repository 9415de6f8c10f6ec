"""Schemas and column lists of the clickstream tables.

The raw export is nested: scalar columns, four structs and an array of event
parameters. Reading it with an explicit schema keeps types stable across daily
shards and lets Spark prune nested fields it does not need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", S),
        T.StructField("int_value", L),
        T.StructField("double_value", D),
    ]
)
PARAM = T.StructType([T.StructField("key", S), T.StructField("value", PARAM_VALUE)])

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", S),
        T.StructField("event_timestamp", L),
        T.StructField("event_name", S),
        T.StructField("event_params", T.ArrayType(PARAM)),
        T.StructField("event_previous_timestamp", L),
        T.StructField("event_value_in_usd", D),
        T.StructField("event_bundle_sequence_id", L),
        T.StructField("event_server_timestamp_offset", L),
        T.StructField("user_id", S),
        T.StructField("user_pseudo_id", S),
        T.StructField(
            "privacy_info",
            T.StructType(
                [
                    T.StructField("analytics_storage", S),
                    T.StructField("ads_storage", S),
                    T.StructField("uses_transient_token", S),
                ]
            ),
        ),
        T.StructField("user_first_touch_timestamp", L),
        T.StructField(
            "user_ltv",
            T.StructType([T.StructField("revenue", D), T.StructField("currency", S)]),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", S),
                    T.StructField("mobile_brand_name", S),
                    T.StructField("mobile_model_name", S),
                    T.StructField("operating_system", S),
                    T.StructField("operating_system_version", S),
                    T.StructField("language", S),
                    T.StructField("browser", S),
                    T.StructField("browser_version", S),
                    T.StructField(
                        "web_info",
                        T.StructType(
                            [
                                T.StructField("browser", S),
                                T.StructField("browser_version", S),
                                T.StructField("hostname", S),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("city", S),
                    T.StructField("country", S),
                    T.StructField("continent", S),
                    T.StructField("region", S),
                    T.StructField("sub_continent", S),
                    T.StructField("metro", S),
                ]
            ),
        ),
        T.StructField("stream_id", S),
        T.StructField("platform", S),
        T.StructField("is_active_user", T.BooleanType()),
        T.StructField("batch_event_index", L),
        T.StructField("batch_page_id", L),
        T.StructField("batch_ordering_id", L),
        T.StructField("shard_date", S),
    ]
)

# The 16 scalar columns of a raw event, in flat-table order.
SCALAR_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "event_previous_timestamp",
    "event_value_in_usd",
    "event_bundle_sequence_id",
    "event_server_timestamp_offset",
    "user_id",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "stream_id",
    "platform",
    "is_active_user",
    "batch_event_index",
    "batch_page_id",
    "batch_ordering_id",
]

# Struct fields lifted to flat columns: (flat name, nested path), in flat-table order.
GEO_FIELDS = [
    ("geo_continent", "geo.continent"),
    ("geo_sub_continent", "geo.sub_continent"),
    ("geo_country", "geo.country"),
    ("geo_region", "geo.region"),
    ("geo_city", "geo.city"),
    ("geo_metro", "geo.metro"),
]
DEVICE_FIELDS = [
    ("device_category", "device.category"),
    ("device_operating_system", "device.operating_system"),
    ("device_operating_system_version", "device.operating_system_version"),
    ("device_web_info_browser", "device.web_info.browser"),
    ("device_browser", "device.browser"),
    ("device_browser_version", "device.browser_version"),
    ("device_language", "device.language"),
    ("device_mobile_brand_name", "device.mobile_brand_name"),
    ("device_mobile_model_name", "device.mobile_model_name"),
]
STRUCT_FIELDS = (
    [
        ("privacy_info_analytics_storage", "privacy_info.analytics_storage"),
        ("privacy_info_ads_storage", "privacy_info.ads_storage"),
        ("privacy_info_uses_transient_token", "privacy_info.uses_transient_token"),
        ("user_ltv_revenue", "user_ltv.revenue"),
        ("user_ltv_currency", "user_ltv.currency"),
    ]
    + DEVICE_FIELDS
    + GEO_FIELDS
)

PARAM_COLUMNS = [
    "event_params_key",
    "event_params_value_string_value",
    "event_params_value_int_value",
    "event_params_value_double_value",
]

FLAT_COLUMNS = SCALAR_COLUMNS + [name for name, _ in STRUCT_FIELDS] + PARAM_COLUMNS + ["run_date"]

# The event grain: raw rows equal on these 22 columns are one event.
GRAIN_SCALARS = [
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "event_date",
    "platform",
    "stream_id",
    "event_value_in_usd",
]
GRAIN_COLUMNS = GRAIN_SCALARS + [n for n, _ in GEO_FIELDS] + [n for n, _ in DEVICE_FIELDS]
GEO_COLUMNS = [n for n, _ in GEO_FIELDS]
DEVICE_COLUMNS = [n for n, _ in DEVICE_FIELDS]


@dataclass(frozen=True)
class ParamSpec:
    """One pivoted parameter: output column, parameter key and value slot.

    slot is "string", "int" or "double"; "session" reads the integer slot and
    falls back to the string slot parsed as a plain base-10 integer; "folded" is the
    string slot in lower case with single spaces and none at either end. With
    ``keys_from``, the keys come from that array column of each row instead.
    """

    column: str
    key: str
    slot: str = "string"
    keys_from: str | None = None


# The nine parameters the event fact reads, with the keys the site sends.
FACT_PARAMS = [
    ParamSpec("session_id", "ga_session_id", "session"),
    ParamSpec("param_source", "source"),
    ParamSpec("param_medium", "medium"),
    ParamSpec("param_campaign", "campaign"),
    ParamSpec("user_id_param", "login_id"),
    ParamSpec("user_company", "company"),
    ParamSpec("user_plan", "plan"),
    ParamSpec("is_pro_user_flag", "is_pro"),
    ParamSpec("page_location", "page_location"),
]

FACT_COLUMNS = [
    "fact_id",
    "traffic_sk",
    "geo_sk",
    "device_sk",
    "event_sk",
    "page_sk",
    "date_sk",
    "user_id",
    "user_company",
    "user_plan",
    "is_pro_user_flag",
    "event_date_parsed",
    "event_timestamp",
    "event_ts_utc",
    "user_pseudo_id",
    "platform",
    "stream_id",
    "event_name",
    "event_value_in_usd",
    "traffic_source_source",
    "traffic_source_medium",
    "traffic_source_name",
    "geo_continent",
    "geo_sub_continent",
    "geo_country",
    "geo_region",
    "geo_city",
    "geo_metro",
    "page_url_clean",
    "hostname",
]


def _flat_schema() -> T.StructType:
    raw_types = {f.name: f.dataType for f in RAW_EVENT_SCHEMA.fields}
    fields = [T.StructField(c, raw_types[c]) for c in SCALAR_COLUMNS]
    fields += [T.StructField(n, D if n == "user_ltv_revenue" else S) for n, _ in STRUCT_FIELDS]
    fields += [
        T.StructField("event_params_key", S),
        T.StructField("event_params_value_string_value", S),
        T.StructField("event_params_value_int_value", L),
        T.StructField("event_params_value_double_value", D),
        T.StructField("run_date", S),
    ]
    return T.StructType(fields)


# Flat events as stored, partitioned by the run_date text (YYYYMMDD).
FLAT_SCHEMA = _flat_schema()

FACT_SCHEMA = T.StructType(
    [
        T.StructField(c, L)
        for c in ["fact_id", "traffic_sk", "geo_sk", "device_sk", "event_sk", "page_sk"]
    ]
    + [T.StructField(c, S) for c in ["date_sk", "user_id", "user_company", "user_plan", "is_pro_user_flag"]]
    + [
        T.StructField("event_date_parsed", T.DateType()),
        T.StructField("event_timestamp", L),
        T.StructField("event_ts_utc", T.TimestampType()),
    ]
    + [T.StructField(c, S) for c in ["user_pseudo_id", "platform", "stream_id", "event_name"]]
    + [T.StructField("event_value_in_usd", D)]
    + [
        T.StructField(c, S)
        for c in FACT_COLUMNS[19:]
    ]
)
