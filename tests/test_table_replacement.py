"""Replacing stored tables: old rows stay readable until the new ones are complete."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickfold.sources import storage


def ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())



def test_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.write_snapshot(spark.range(5), path)
    failing = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        storage.write_snapshot(failing, path)
    assert ids(spark, path) == list(range(5))
    storage.write_snapshot(spark.range(2), path)
    assert ids(spark, path) == [0, 1]


def test_failed_day_leaves_the_old_day(spark, tmp_path):
    table = str(tmp_path / "flat")
    storage.write_day(spark.range(3), table, "20260301")
    failing = spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        storage.write_day(failing, table, "20260301")
    assert ids(spark, table) == [0, 1, 2]
    storage.write_day(spark.range(0), table, "20260301")
    assert ids(spark, table) == []


def test_a_table_can_be_built_from_itself(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.write_snapshot(spark.range(3), path)
    for size in (6, 12):
        old = spark.read.parquet(path)
        storage.write_snapshot(old.union(old), path)
        assert len(ids(spark, path)) == size


def test_no_replaced_rows_stay_on_disk(spark, tmp_path):
    path = str(tmp_path / "table")
    for size in (4, 7):
        storage.write_snapshot(spark.range(size), path)
    everything = spark.read.option("recursiveFileLookup", True).parquet(*[str(p) for p in tmp_path.rglob("*.parquet")])
    assert everything.count() == 7


@pytest.mark.parametrize("renamed", [1, 2])
def test_next_write_mends_a_cut_off_exchange(spark, tmp_path, renamed):
    path = tmp_path / "table"
    storage.write_snapshot(spark.range(4), str(path))
    path.rename(tmp_path / "_leaving_table")
    if renamed == 2:
        spark.range(6).write.parquet(str(path))
    with pytest.raises(PySparkException):
        storage.write_snapshot(spark.range(1).select(F.raise_error(F.lit("stop")).alias("id")), str(path))
    assert ids(spark, str(path)) == list(range(4 if renamed == 1 else 6))


def test_partitions_are_written_without_sorting(spark, tmp_path):
    spark.sql(f"CREATE TABLE numbers_by_day (id LONG, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/days'")
    insert = "EXPLAIN INSERT INTO numbers_by_day SELECT id, cast(id % 3 AS string) FROM range(9)"
    try:
        with storage.unsorted_partitions(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE numbers_by_day")
