"""Exact k-th smallest value per group without gathering a group in one task.

Equal values are counted first, so a value that most rows share is one row.
These are range-partitioned on (group, value), which cuts a large group into
several partitions of contiguous values. Per-partition counts (one row per
partition and group) give, by a running sum, the partition that holds each
group's k-th value and its rank inside that partition; only that partition's
rows for the group are then ordered. No step holds more than one range
partition of rows, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.sources.storage import materialize


def kth_smallest(
    df: DataFrame, group: str, value: str, ranks: DataFrame, partitions: int | None = None
) -> DataFrame:
    """The value at 1-based rank ``k`` of each group, for ``ranks`` rows (group, k).

    Null values are ignored. Returns (group, k, value); groups or ranks out of
    range are left out.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    # Range bounds are sampled when the data is first read, so the partitioned
    # rows are written once and both branches below see the same partitions.
    ranged = materialize(
        rows.repartitionByRange(n, group, value).withColumn("_pid", F.spark_partition_id()),
        "ranged",
    )
    per_part = ranged.groupBy("_pid", group).agg(F.sum("_n").alias("_c"))
    # One row per (partition, group): at most ``n`` rows per group.
    before = F.sum("_c").over(
        Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = per_part.withColumn("_before", F.coalesce(before, F.lit(0)))
    target = spans.join(ranks, group).where(
        (F.col("k") > F.col("_before")) & (F.col("k") <= F.col("_before") + F.col("_c"))
    ).select("_pid", group, "k", (F.col("k") - F.col("_before")).alias("_local"))
    candidates = ranged.join(target, ["_pid", group])
    last_rank = F.sum("_n").over(Window.partitionBy("_pid", group, "k").orderBy(value))
    return (
        candidates.withColumn("_r", last_rank)
        .where((F.col("_local") <= F.col("_r")) & (F.col("_local") > F.col("_r") - F.col("_n")))
        .select(group, "k", value)
    )
