"""Sinks, the daily refresh and incremental updates, on the smallest sample."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickfold.sources import storage
from clickfold.sources.tables import read_table, read_web_events
from sql_compare import canonical


def rows(df):
    return canonical(tuple(r) for r in df.collect())


def shard_days(spark, root):
    return [r[0] for r in read_web_events(spark, root).select("shard_date").distinct().orderBy("shard_date").collect()]


def test_snapshot_overwrite_leaves_one_copy(spark, sample_dir, out_dir):
    df = read_table(spark, sample_dir, "company_profiles")
    storage.write_snapshot(df, f"{out_dir}/snap")
    storage.write_snapshot(df, f"{out_dir}/snap")
    back = storage.read_files(spark, f"{out_dir}/snap")
    assert back.columns == df.columns and rows(back) == rows(df)


def test_bad_event_date_fails_without_writing(spark, sample_dir, out_dir):
    from clickfold.plans.fact import write_event_fact

    raw = read_web_events(spark, sample_dir)
    path = f"{out_dir}/fact"
    write_event_fact(raw, path)
    before = rows(spark.read.parquet(path))
    # A made-up row whose event_date is not a calendar date.
    broken = raw.limit(1).withColumn("event_date", F.lit("20260230"))
    with pytest.raises(ValueError):
        write_event_fact(raw.unionByName(broken), path)
    assert rows(spark.read.parquet(path)) == before


def test_summary_reconciliation_all_ok(spark, odd_dir):
    from clickfold.plans import raw_quality

    checks = raw_quality.summary_reconciliation(spark, odd_dir).collect()
    assert len(checks) == 6 and all(c.ok for c in checks), checks
