"""Loads and streams that meet corrected, empty or oddly dated input."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickfold.operators.selection import kth_smallest
from clickfold.plans.raw_quality import build_quarantine, load_with_quarantine
from clickfold.sources.tables import read_web_events
from clickfold.streaming import counts


def test_corrected_shard_leaves_no_quarantined_rows(spark, odd_dir, tmp_path):
    flat, aside = str(tmp_path / "flat"), str(tmp_path / "aside")
    raw = read_web_events(spark, odd_dir)
    day = raw.agg(F.min("shard_date")).first()[0]
    shard = raw.where(F.col("shard_date") == day)
    good = build_quarantine(shard)[0]
    broken = good.withColumn("event_timestamp", F.lit(None).cast("long"))

    def rows(table: str) -> int:
        return spark.read.parquet(f"{table}/*").count()

    load_with_quarantine(good.limit(5).union(broken), flat, aside)
    assert rows(aside) == good.count()
    load_with_quarantine(good, flat, aside)
    assert rows(aside) == 0 and rows(flat) > 0
    load_with_quarantine(broken, flat, aside)
    assert rows(aside) == good.count() and rows(flat) == 0


def test_event_dated_in_the_future_loses_no_later_rows(spark, tmp_path):
    source, log, state = (str(tmp_path / name) for name in ("source", "log", "state"))
    schema = "event_date string, event_name string, user_pseudo_id string"
    for date in ("20990101", "20260301", "20260301"):
        spark.createDataFrame([(date, "click", "a")], schema).write.mode("append").parquet(source)
        events = spark.readStream.schema(schema).parquet(source)
        counts.start_daily_event_counts(events, log, state).awaitTermination()
    got = {(r.event_date, r.rows, r.visitors) for r in counts.daily_event_counts(spark, log).collect()}
    assert got == {("20990101", 1, 1), ("20260301", 2, 1)}


def test_rank_within_a_value_that_most_rows_share(spark):
    df = spark.range(1000).select(F.lit("g").alias("g"), F.when(F.col("id") < 980, 0).otherwise(F.col("id")).alias("v"))
    ranks = spark.createDataFrame([("g", 1), ("g", 980), ("g", 981), ("g", 1000)], "g string, k long")
    got = {r.k: r.v for r in kth_smallest(df, "g", "v", ranks, partitions=5).collect()}
    assert got == {1: 0, 980: 0, 981: 980, 1000: 999}
