"""Running counts of raw rows and exact distinct visitors as events stream in.

A distinct count is not an aggregate a stream can update in place, so each
micro-batch counts its rows per (key, visitor) and writes them to a folder named
by its batch id; a replayed batch rewrites its own folder, so nothing is counted
twice. The report adds the counts up and counts non-null visitors. No row is ever
too late, since no state has to be closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfold.functions import dates


def start_keyed_visitor_counts(
    events: DataFrame,
    keys: Sequence[Column],
    changelog: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream each batch's row counts per (keys, visitor) into a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*keys, "user_pseudo_id").agg(F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rollup_changelog(spark: SparkSession, changelog: str, keys: Sequence[Column]) -> DataFrame:
    """Rows and exact distinct visitors per key from the per-visitor counts of all batches."""
    log = spark.read.parquet(changelog)
    totals = log.groupBy(*keys, "user_pseudo_id").agg(F.sum("rows").alias("rows"))
    names = [k for k in totals.columns if k not in ("user_pseudo_id", "rows")]
    return totals.groupBy(*names).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("user_pseudo_id").alias("visitors"),
    )


def start_daily_event_counts(
    events: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Counts per (event_date, event_name); late rows land in their own day."""
    return start_keyed_visitor_counts(
        events.where(F.col("event_date").isNotNull()),
        [F.col("event_date"), F.col("event_name")],
        changelog,
        checkpoint,
        available_now,
    )


def daily_event_counts(spark: SparkSession, changelog: str) -> DataFrame:
    return rollup_changelog(spark, changelog, [F.col("event_date"), F.col("event_name")])


def start_hourly_active_visitors(
    events: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Counts per UTC hour window of event time; late rows count in their own hour."""
    return start_keyed_visitor_counts(
        events.where(F.col("event_timestamp").isNotNull()),
        [F.window(dates.micros_to_timestamp("event_timestamp"), "1 hour").alias("window")],
        changelog,
        checkpoint,
        available_now,
    )


def hourly_active_visitors(spark: SparkSession, changelog: str) -> DataFrame:
    return rollup_changelog(
        spark, changelog, [F.col("window.start").alias("window_start")]
    ).withColumnRenamed("rows", "events")
