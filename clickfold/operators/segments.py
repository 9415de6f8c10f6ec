"""Cutting long groups of rows into stretches of time that one task can hold.

A window over a group needs the whole group in one task, which fails for a group
with a large share of all rows: a crawler whose events carry no session id is one
session over all history. Groups of ordinary size stay whole. A longer one is cut
into stretches of equal time, as wide as its busiest stretch allows, down to a
single microsecond. Rows of one group and microsecond are never parted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.sources.storage import materialize

SEGMENT = "_segment"
SEGMENT_ROWS = 5_000_000
# Day, hour, minute, second, millisecond and microsecond, in microseconds.
WIDTHS = (86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000, 1_000, 1)


def _widths(rows: DataFrame, keys: Sequence[str], time_col: str, most_rows: int) -> DataFrame:
    """The widest stretch of each group above ``most_rows`` that never holds more rows."""
    names = [f"_key{i}" for i in range(len(keys))]
    size = F.count(F.lit(1))
    grouped = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(time_col).alias("_time"))
    # At most one row for every ``most_rows`` of the input, so it can be broadcast.
    long = materialize(grouped.groupBy(*names).agg(size.alias("n")).where(F.col("n") > most_rows).drop("n"), "long-groups")
    member = F.lit(True)
    for name in names:
        member &= grouped[name].eqNullSafe(long[name])
    ticks = grouped.join(F.broadcast(long), member, "left_semi").groupBy(*names, "_time").agg(size.alias("n"))
    return materialize(
        ticks.withColumn("_width", F.explode(F.array(*[F.lit(w) for w in WIDTHS])))
        .groupBy(*names, "_width", F.floor(F.col("_time") / F.col("_width")).alias("stretch"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*names, "_width")
        .agg(F.max("n").alias("n"))
        .groupBy(*names)
        .agg(F.coalesce(F.max(F.when(F.col("n") <= most_rows, F.col("_width"))), F.lit(1)).alias("_width")),
        "stretches",
    )


def with_segments(
    rows: DataFrame, keys: Sequence[str], time_col: str, most_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """``rows`` with SEGMENT: a struct of the group's ``keys`` and ``stretch``, which grows with time.

    ``time_col`` holds epoch microseconds. ``rows`` should be stored, since it is read once to
    find the longest group, and twice more only if that one has to be cut.
    """

    def segment(stretch: Column) -> Column:
        return F.struct(*[F.col(k) for k in keys], stretch.cast("long").alias("stretch"))

    longest = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (longest or 0) <= most_rows:
        return rows.withColumn(SEGMENT, segment(F.lit(0)))
    widths = _widths(rows, keys, time_col, most_rows)
    same = F.lit(True)
    for i, key in enumerate(keys):
        same &= rows[key].eqNullSafe(widths[f"_key{i}"])
    stretch = F.when(F.col("_width").isNull(), 0).otherwise(F.floor(F.col(time_col) / F.col("_width")))
    joined = rows.join(F.broadcast(widths), same, "left")
    return joined.withColumn(SEGMENT, segment(stretch)).select(*rows.columns, SEGMENT)
