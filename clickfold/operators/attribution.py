"""Carrying traffic attribution forward within sessions, and stitching identity.

Carry-forward is a prefix maximum. For each event and each column, the result
is the value of the session's latest earlier-or-equal event where the column is
non-null, ties to the greatest value: the maximum of ``struct(ts, value)`` over
the session's rows with ``ts <=`` the event's. Because a maximum is associative,
the scan splits into independent pieces: a session too long for one task is cut
into stretches of time (``segments``), each is scanned on its own, and each then
takes the maximum of all earlier stretches of its session as a carry-in. The carry
table holds one small row per stretch, or per session of ordinary length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.segments import SEGMENT, SEGMENT_ROWS, with_segments
from clickfold.sources.storage import materialize


def _candidate(order_cols: Sequence[str], value: str) -> Column:
    ordered = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)]
    return F.when(F.col(value).isNotNull(), F.struct(*ordered, F.col(value).alias("v")))


def _order_list(order_col: str | Sequence[str]) -> list[str]:
    return [order_col] if isinstance(order_col, str) else list(order_col)


def carry_forward(
    events: DataFrame,
    columns: Mapping[str, str],
    session_keys: Sequence[str] = ("user_pseudo_id", "session_id"),
    order_col: str | Sequence[str] = "event_timestamp",
    segment_rows: int = SEGMENT_ROWS,
    visitor_attrs: DataFrame | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out`` columns holding the last non-null ``src`` value seen at or
    before each event within its session, each column on its own.

    ``columns`` maps output name to source column. Null session keys match each
    other. Values never flow backwards. ``visitor_attrs``, keyed by the first
    session key, is attached through the carry table so that per-visitor
    attributes reach every event without another shuffle of the events.

    ``order_col`` may list several columns; rows equal on all of them see each
    other's values. The first is an epoch-microsecond column. A session with more than
    ``segment_rows`` events is scanned in parts.

    The input feeds several branches, so it is written once first unless ``materialize_input`` is False
    because the caller already did.
    """
    if materialize_input:
        events = materialize(events, "carry-input")
    keys = list(session_keys)
    order = _order_list(order_col)
    seg = with_segments(events, keys, order[0], segment_rows)
    outs = list(columns)
    cands = {out: _candidate(order, src) for out, src in columns.items()}

    in_stretch = Window.partitionBy(SEGMENT).orderBy(*order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = seg.select(
        "*", *[F.max(cands[o]).over(in_stretch).alias(f"_run_{o}") for o in outs]
    )

    blocks = seg.groupBy(SEGMENT).agg(*[F.max(cands[o]).alias(f"_blk_{o}") for o in outs])
    earlier = Window.partitionBy(*[F.col(SEGMENT)[k] for k in keys]).orderBy(
        F.col(SEGMENT)["stretch"]
    ).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        SEGMENT, *[F.max(f"_blk_{o}").over(earlier).alias(f"_carry_{o}") for o in outs]
    )
    extra: list[str] = []
    if visitor_attrs is not None:
        vkey = keys[0]
        extra = [c for c in visitor_attrs.columns if c != vkey]
        attrs = visitor_attrs.withColumnRenamed(vkey, "_vkey")
        carry = carry.join(
            attrs, F.col(SEGMENT)[vkey].eqNullSafe(F.col("_vkey")), "left"
        ).drop("_vkey")

    joined = running.join(carry, SEGMENT, "left")
    return joined.select(
        *events.columns,
        *[F.greatest(F.col(f"_run_{o}"), F.col(f"_carry_{o}"))["v"].alias(o) for o in outs],
        *extra,
    )


def greatest_per_key(events: DataFrame, value_col: str, key: str, out: str) -> DataFrame:
    """One row per key (null keys form one group) with the greatest non-null value."""
    return events.groupBy(key).agg(F.max(value_col).alias(out))


def stitch_identity(
    events: DataFrame,
    id_col: str = "user_id_param",
    by: str = "user_pseudo_id",
    out: str = "user_id",
) -> DataFrame:
    """Give every event the greatest ``id_col`` of all events sharing ``by``.

    The per-visitor maximum is a partially aggregated group-by (one row per
    visitor leaves each map task, however many events a crawler sends), joined
    back null-safely. Adaptive execution splits a skewed join partition.
    """
    best = greatest_per_key(events, id_col, by, out).withColumnRenamed(by, "_by")
    joined = events.join(best, events[by].eqNullSafe(best["_by"]), "left")
    return joined.drop("_by")
