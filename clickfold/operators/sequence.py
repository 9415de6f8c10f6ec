"""The previous row of an ordered group, without putting a whole group in one task.

``lag`` over a window partitioned by a group needs the whole group in one task,
which fails for a group holding a large share of all rows (a crawler's session,
the biggest client company). Here such a group is cut into stretches of time
(``segments``): ``lag`` runs inside each stretch, and its first row takes the last
row of the group's previous stretch from a table with one row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.segments import SEGMENT, SEGMENT_ROWS, with_segments
from clickfold.sources.storage import materialize


def previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    out: str = "prev",
    segment_rows: int = SEGMENT_ROWS,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: a struct of the previous row's ``order_cols`` and ``value_cols``.

    Rows are ordered by ``order_cols`` within each group (null group values
    match); the first column must be epoch microseconds. The first row of a group
    gets null. Rows tied on the whole order come one after another in an
    unspecified order, so callers order by enough columns to make ties equal.
    The input feeds two branches, so it is written once first unless the
    caller already did (``materialize_input=False``).
    """
    if materialize_input:
        df = materialize(df, "previous-input")
    group = list(group_cols)
    order = list(order_cols)
    keyed = with_segments(df, group, order[0], segment_rows)
    row = F.struct(*[F.col(c).alias(c) for c in order + list(value_cols)])
    in_stretch = Window.partitionBy(SEGMENT).orderBy(*order)
    lagged = keyed.withColumn("_row", row).withColumn("_lag", F.lag("_row").over(in_stretch))
    last_of_stretch = keyed.groupBy(SEGMENT).agg(F.max(row).alias("_last"))
    by_stretch = Window.partitionBy(*[F.col(SEGMENT)[g] for g in group]).orderBy(
        F.col(SEGMENT)["stretch"]
    )
    carry = last_of_stretch.select(SEGMENT, F.lag("_last").over(by_stretch).alias("_carry"))
    joined = lagged.join(carry, SEGMENT, "left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_lag"), F.col("_carry")).alias(out)
    )
