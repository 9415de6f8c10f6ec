"""Pivoting event parameters into columns, one row per event.

Raw rows that are equal on the 22 grain columns are one event and pool their
parameters. Rather than exploding parameters and grouping the exploded rows,
each raw row first reduces its own parameter array with higher-order functions
(filter, transform, array_max), so the shuffle carries one row per raw row and
the grouping only takes the greatest of per-row values. Greatest-of-greatest
equals the greatest over the pooled entries, because max ignores nulls.

The greatest text is found among sorted rows. Rows are therefore dealt out by event
before they are grouped: a task then sorts its share of the events, and not all rows
of the part of a file that it reads, which grows with the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.schemas import (
    DEVICE_FIELDS,
    FACT_PARAMS,
    GEO_FIELDS,
    GRAIN_COLUMNS,
    GRAIN_SCALARS,
    ParamSpec,
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
BLANKS = r"[ \t\r\n]+"


def parse_integer_text(text: Column) -> Column:
    """Trimmed text as a bigint when it is an optional sign and decimal digits
    within range; null otherwise (so '12.0', '1e3' and 'n/a' give null)."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def _slot_value(entry: Column, slot: str) -> Column:
    value = entry["value"]
    if slot == "string":
        return value["string_value"]
    if slot == "int":
        return value["int_value"]
    if slot == "double":
        return value["double_value"]
    if slot == "session":
        return F.coalesce(value["int_value"], parse_integer_text(value["string_value"]))
    if slot == "folded":
        return F.trim(F.regexp_replace(F.lower(value["string_value"]), BLANKS, " "))
    raise ValueError(f"unknown parameter slot {slot!r}")


def param_value(params: Column, spec: ParamSpec) -> Column:
    """Greatest non-null value of one slot among entries with one of the spec's keys.

    One pass over the array: entries with another key map to null, which
    ``array_max`` skips.
    """

    def listed(key: Column) -> Column:
        return F.array_contains(spec.keys_from, key) if spec.keys_from else key == F.lit(spec.key)

    return F.array_max(F.transform(params, lambda p: F.when(listed(p["key"]), _slot_value(p, spec.slot))))


def grain_columns() -> list[Column]:
    """The 22 grain columns selected from a raw event."""
    return (
        [F.col(c) for c in GRAIN_SCALARS]
        + [F.col(path).alias(name) for name, path in GEO_FIELDS]
        + [F.col(path).alias(name) for name, path in DEVICE_FIELDS]
    )


def event_rows(
    raw: DataFrame, params: Sequence[ParamSpec] = FACT_PARAMS, apart: Sequence[str] = ()
) -> DataFrame:
    """Each raw row's grain and the parameters it carries itself, not yet merged with equal events."""
    return raw.select(
        *apart,
        *grain_columns(),
        *[param_value(F.col("event_params"), spec).alias(spec.column) for spec in params],
    )


def merge_events(
    rows: DataFrame, params: Sequence[ParamSpec] = FACT_PARAMS, apart: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct grain from ``event_rows`` or ``flat_event_rows``, or from both together."""
    return rows.repartition(*apart, *GRAIN_COLUMNS).groupBy(*apart, *GRAIN_COLUMNS).agg(
        *[F.max(spec.column).alias(spec.column) for spec in params]
    )


def pivot_params(
    raw: DataFrame, params: Sequence[ParamSpec] = FACT_PARAMS, apart: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct grain, with one column per parameter spec.

    Null grain values group together. Events without any of the keys still give
    a row with null parameter columns. Rows that differ in a column of ``apart``
    never merge.
    """
    return merge_events(event_rows(raw, params, apart), params, apart)


def _flat_slot_value(slot: str) -> Column:
    if slot == "string":
        return F.col("event_params_value_string_value")
    if slot == "int":
        return F.col("event_params_value_int_value")
    if slot == "double":
        return F.col("event_params_value_double_value")
    if slot == "session":
        return F.coalesce(
            F.col("event_params_value_int_value"),
            parse_integer_text(F.col("event_params_value_string_value")),
        )
    raise ValueError(f"unknown parameter slot {slot!r}")


def flat_event_rows(flat: DataFrame, params: Sequence[ParamSpec] = FACT_PARAMS) -> DataFrame:
    """``event_rows`` of flat rows: several for each raw row, each with one parameter."""
    key = F.col("event_params_key")
    return flat.select(
        *GRAIN_COLUMNS,
        *[F.when(key == F.lit(spec.key), _flat_slot_value(spec.slot)).alias(spec.column) for spec in params],
    )


def pivot_flat_params(flat: DataFrame, params: Sequence[ParamSpec] = FACT_PARAMS) -> DataFrame:
    """``pivot_params`` over flat rows (one row per parameter entry).

    Gives the same rows as pivoting the raw events the flat rows came from.
    """
    return merge_events(flat_event_rows(flat, params), params)
