"""Running totals, least and greatest values of ordered groups of any length.

All three combine from parts, so a group too long for one task is scanned in stretches
of time (``segments``), and each stretch takes in what all earlier ones add up to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.segments import SEGMENT, SEGMENT_ROWS, with_segments
from clickfold.sources.storage import materialize


def _total(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


COMBINED = {F.sum: _total, F.min: F.least, F.max: F.greatest}


def running(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    results: Mapping[str, tuple],
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """``rows`` with one more column for each entry ``name: (aggregate, column)`` of ``results``.

    Each holds the aggregate (``F.sum``, ``F.min`` or ``F.max``) over all rows of the group up to
    the row's time, rows of the same time included. Null keys match each other.
    """
    rows = materialize(rows, "running-input")
    parts = with_segments(rows, keys, time_col, segment_rows)
    so_far = Window.partitionBy(SEGMENT).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = parts.select("*", *[f(c).over(so_far).alias(f"_own_{n}") for n, (f, c) in results.items()])
    whole = parts.groupBy(SEGMENT).agg(*[f(c).alias(f"_whole_{n}") for n, (f, c) in results.items()])
    earlier = (
        Window.partitionBy(*[F.col(SEGMENT)[k] for k in keys])
        .orderBy(F.col(SEGMENT)["stretch"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = whole.select(SEGMENT, *[f(f"_whole_{n}").over(earlier).alias(f"_before_{n}") for n, (f, _) in results.items()])
    return scanned.join(carried, SEGMENT, "left").select(
        *rows.columns,
        *[COMBINED[f](F.col(f"_own_{n}"), F.col(f"_before_{n}")).alias(n) for n, (f, _) in results.items()],
    )
