"""Which traffic sources purchase revenue is owed to, over all of a visitor's sessions.

A purchase's touches are its visitor's sessions that had started by then. Pairing every
purchase with every session would grow with the square of a busy visitor's history. Two
scans do instead: forward in time, each purchase learns how many sessions came before
it and which were the first and the last; backward, each session adds up its shares of
all purchases after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.pivot import pivot_params
from clickfold.operators.running import running
from clickfold.operators.segments import SEGMENT_ROWS
from clickfold.plans.fact import EVENTS_CTES_SQL
from clickfold.plans.sessions import SESSION_SUMMARY_SQL, build_session_summary
from clickfold.plans.summaries import named
from clickfold.schemas import FACT_PARAMS
from clickfold.sources.storage import materialize
from clickfold.sources.tables import read_web_events

DIRECT = "(direct)"


def build_revenue_attribution(
    sessions: DataFrame, purchases: DataFrame, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Revenue per source by first touch, last touch and equal shares.

    ``sessions`` holds user_pseudo_id, session_id, start_ts and entry_source; ``purchases``
    holds user_pseudo_id, event_timestamp and event_value_in_usd. A session without a source,
    and a purchase without a session, count as direct.
    """
    visitor = F.col("user_pseudo_id").alias("visitor")
    source = F.coalesce("entry_source", F.lit(DIRECT)).alias("source")
    touches = sessions.select(visitor, F.unix_micros("start_ts").alias("time"), "session_id", source)
    # A source assists in every purchase from its first session with the visitor on.
    debuts = touches.groupBy("visitor", "source").agg(F.min("time").alias("time"))
    moments = (
        touches.withColumn("kind", F.lit("session"))
        .unionByName(debuts.withColumn("kind", F.lit("debut")), allowMissingColumns=True)
        .unionByName(
            purchases.where(F.col("user_pseudo_id").isNotNull() & F.col("event_value_in_usd").isNotNull()).select(
                visitor,
                F.col("event_timestamp").alias("time"),
                F.col("event_value_in_usd").alias("value"),
                F.lit("purchase").alias("kind"),
            ),
            allowMissingColumns=True,
        )
    )
    touch = F.when(F.col("kind") == "session", F.struct("time", "session_id", "source"))
    forward = {"touches": (F.sum, F.when(F.col("kind") == "session", 1)), "first": (F.min, touch), "last": (F.max, touch)}
    placed = running(moments, ["visitor"], "time", forward, segment_rows).withColumn("back", -F.col("time"))
    backward = {
        "share": (F.sum, F.when(F.col("kind") == "purchase", F.col("value") / F.col("touches"))),
        "assisted": (F.sum, F.when((F.col("kind") == "purchase") & (F.col("touches") > 0), 1)),
    }
    credited = running(placed, ["visitor"], "back", backward, segment_rows)

    def credit(source: F.Column, **amounts: F.Column) -> F.Column:
        names = ("assisted", "first_usd", "last_usd", "linear_usd")
        return F.struct(source.alias("source"), *[amounts.get(n, F.lit(0.0)).cast("double").alias(n) for n in names])

    untouched = F.col("touches").isNull()
    credits = (
        F.when(F.col("kind") == "session", F.array(credit(F.col("source"), linear_usd=F.col("share"))))
        .when(F.col("kind") == "debut", F.array(credit(F.col("source"), assisted=F.col("assisted"))))
        .otherwise(
            F.array(
                credit(F.coalesce("first.source", F.lit(DIRECT)), first_usd=F.col("value")),
                credit(F.coalesce("last.source", F.lit(DIRECT)), last_usd=F.col("value")),
                credit(F.lit(DIRECT), assisted=untouched.cast("int"), linear_usd=F.when(untouched, F.col("value"))),
            )
        )
    )
    per_source = credited.select(F.inline(credits)).groupBy("source").agg(
        F.coalesce(F.sum("assisted"), F.lit(0)).cast("long").alias("assisted_purchases"),
        *[
            F.coalesce(F.sum(f"{kind}_usd"), F.lit(0.0)).alias(name)
            for kind, name in (("first", "first_touch_usd"), ("last", "last_touch_usd"), ("linear", "linear_usd"))
        ],
    )
    return per_source.where("assisted_purchases > 0")


def revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to each traffic source over all history."""
    params = [p for p in FACT_PARAMS if p.column in ("session_id", "param_source", "page_location")]
    events = materialize(pivot_params(read_web_events(spark, root), params), "events")
    return build_revenue_attribution(build_session_summary(events), events.where(named("purchase")))


# ---- the same result in plain SQL (DuckDB dialect), for cross-checking -------

REVENUE_ATTRIBUTION_SQL = f"""
WITH sessions AS ({SESSION_SUMMARY_SQL}),
purchases AS (
  SELECT row_number() OVER () AS id, * FROM (
    WITH {EVENTS_CTES_SQL}
    SELECT user_pseudo_id, event_ts_utc AS t, event_value_in_usd AS value FROM fact
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND event_value_in_usd IS NOT NULL)
),
touches AS (
  SELECT p.id, p.value, coalesce(s.entry_source, '{DIRECT}') AS source,
    row_number() OVER (PARTITION BY p.id ORDER BY s.start_ts, s.session_id) AS place,
    count(*) OVER (PARTITION BY p.id) AS n
  FROM purchases p LEFT JOIN sessions s ON s.user_pseudo_id = p.user_pseudo_id AND s.start_ts <= p.t
)
SELECT source, count(DISTINCT id) AS assisted_purchases,
  coalesce(sum(value) FILTER (WHERE place = 1), 0) AS first_touch_usd,
  coalesce(sum(value) FILTER (WHERE place = n), 0) AS last_touch_usd,
  sum(value / n) AS linear_usd
FROM touches GROUP BY source"""
