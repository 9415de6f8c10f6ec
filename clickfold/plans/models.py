"""Models over visitor behaviour: segments, pro propensity and a daily forecast.

Features are computed with DataFrame aggregations per visitor or per day;
training uses Spark ML, which distributes the passes over the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickfold.operators.kmeans import kmeans_local_optimum
from clickfold.operators.pivot import pivot_params
from clickfold.plans.dimensions import calendar
from clickfold.plans.fact import build_event_fact_from_events, stored_fact
from clickfold.plans.sessions import build_visitor_profiles
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.storage import materialize
from clickfold.sources.tables import read_web_events

SEGMENTS = 5
SEGMENT_FEATURES = ["f_events", "f_sessions", "f_active_days", "f_page_views", "f_buyer"]


def segment_features(profiles: DataFrame) -> DataFrame:
    raw = profiles.select(
        "user_pseudo_id",
        F.log1p("events").alias("f_events"),
        F.log1p("sessions").alias("f_sessions"),
        F.col("active_days").cast("double").alias("f_active_days"),
        F.log1p("page_views").alias("f_page_views"),
        (F.col("purchases") > 0).cast("double").alias("f_buyer"),
    )
    stats = raw.agg(
        *[F.avg(f).alias(f"m_{f}") for f in SEGMENT_FEATURES],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in SEGMENT_FEATURES],
    ).collect()[0]

    def standard(f: str) -> Column:
        sd = stats[f"s_{f}"] or 0.0
        if sd == 0.0:
            return F.lit(0.0).alias(f)
        return ((F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(sd)).alias(f)

    return raw.select("user_pseudo_id", *[standard(f) for f in SEGMENT_FEATURES])


def build_visitor_segments(profiles: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Five behaviour segments by k-means on standardised activity features."""
    feats = materialize(segment_features(profiles), "segment-features")
    clustered = kmeans_local_optimum(feats, SEGMENT_FEATURES, k)
    return clustered.select("user_pseudo_id", F.col("segment").cast("int"), "distance")


PROPENSITY_FEATURES = [
    "p_events",
    "p_sessions",
    "p_active_days",
    "p_page_views",
    "p_view_share",
    "p_pages",
    "p_buyer",
]


def propensity_frame(fact_with_sessions: DataFrame) -> DataFrame:
    """Reading behaviour and the pro label of each logged-in visitor.

    The label is 1 when any of the visitor's events says pro ('true' in any
    letter case), 0 when flags were seen but none says so, null without flags.
    """
    flag = F.lower(F.col("is_pro_user_flag"))
    return (
        fact_with_sessions.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("_events"),
            F.count_distinct("session_id").alias("_sessions"),
            F.count_distinct("event_date_parsed").alias("_days"),
            F.count_if(F.col("event_name") == "page_view").alias("_views"),
            F.count_distinct(F.when(F.col("event_name") == "page_view", F.col("page_url_clean"))).alias("_pages"),
            F.count_if(F.col("event_name") == "purchase").alias("_purchases"),
            F.max((flag == "true").cast("int")).alias("pro_label"),
        )
        .select(
            "user_pseudo_id",
            "user_id",
            "pro_label",
            F.log1p("_events").alias("p_events"),
            F.log1p("_sessions").alias("p_sessions"),
            F.col("_days").cast("double").alias("p_active_days"),
            F.log1p("_views").alias("p_page_views"),
            (F.col("_views") / F.col("_events")).alias("p_view_share"),
            F.log1p("_pages").alias("p_pages"),
            (F.col("_purchases") > 0).cast("double").alias("p_buyer"),
        )
    )


def holdout_flag(key: str, test_share: float = 0.2) -> Column:
    """A stable split by hash of the key: true for the held-out part."""
    return (F.abs(F.xxhash64(key)) % F.lit(1000)) < F.lit(int(test_share * 1000))


def build_pro_propensity(fact_with_sessions: DataFrame) -> DataFrame:
    """Pro likelihood per logged-in visitor from a logistic regression.

    Trained on the labelled visitors outside a stable 20% hold-out; every
    logged-in visitor is scored. ``split`` tells which part a row belongs to.
    """
    frame = materialize(propensity_frame(fact_with_sessions), "propensity")
    assembled = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="_raw").transform(frame)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    labelled = assembled.where(F.col("pro_label").isNotNull())
    train = labelled.where(~holdout_flag("user_pseudo_id")).withColumn(
        "label", F.col("pro_label").cast("double")
    )
    scaler_model = scaler.fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        scaler_model.transform(train)
    )
    scored = model.transform(scaler_model.transform(assembled))
    return scored.select(
        "user_pseudo_id",
        "user_id",
        F.col("pro_label").cast("int").alias("pro_label"),
        vector_to_array("probability")[1].cast(DoubleType()).alias("pro_score"),
        F.when(F.col("pro_label").isNull(), F.lit("unlabelled"))
        .when(holdout_flag("user_pseudo_id"), F.lit("holdout"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


FORECAST_DAYS = 14
# A week counts half as much as the week so many weeks later.
HALF_LIFE_WEEKS = 2


def daily_series(fact: DataFrame) -> DataFrame:
    """Events and distinct visitors for every calendar day of the fact (0 when none)."""
    daily = fact.groupBy(F.col("event_date_parsed").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("visitors")
    )
    return calendar(fact).join(daily, "day", "left").select(
        "day",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
    )


def seasonal_forecast(
    series: DataFrame, horizon: int = FORECAST_DAYS, half_life: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast each of the next ``horizon`` days as the mean of the same weekday
    over all history, in which recent weeks weigh more.

    The series has one row per day, so the history and the forecast calendar
    are bounded by the number of days.
    """
    last = series.agg(F.max("day").alias("last"))
    weeks_ago = F.floor(F.datediff("last", "day") / 7)
    weighted = series.join(last, F.col("day") <= F.col("last")).select(
        F.dayofweek("day").alias("weekday"), "events", "visitors", F.pow(F.lit(0.5), weeks_ago / half_life).alias("weight")
    )
    profile = weighted.groupBy("weekday").agg(
        *[
            (F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(f"{c}_forecast")
            for c in ("events", "visitors")
        ]
    )
    future = last.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"),
        "last",
    )
    return future.withColumn("weekday", F.dayofweek("day")).join(profile, "weekday", "left").select(
        "day",
        F.datediff("day", "last").cast("int").alias("horizon"),
        "events_forecast",
        "visitors_forecast",
    )


# ---- jobs over a folder of tables ------------------------------------------


def _fact_with_sessions(spark: SparkSession, root: str) -> DataFrame:
    events = pivot_params(read_web_events(spark, root), FACT_PARAMS)
    return materialize(
        build_event_fact_from_events(events, extra_columns=("session_id",)), "fact-sessions"
    )


def visitor_segments(spark: SparkSession, root: str) -> DataFrame:
    return build_visitor_segments(build_visitor_profiles(_fact_with_sessions(spark, root)))


def pro_propensity(spark: SparkSession, root: str) -> DataFrame:
    return build_pro_propensity(_fact_with_sessions(spark, root))


def daily_events_forecast(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_forecast(
        materialize(
            daily_series(stored_fact(spark, root, ("user_pseudo_id", "event_date_parsed"))),
            "daily-series",
        )
    )
