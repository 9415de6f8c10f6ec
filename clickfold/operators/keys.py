"""Surrogate keys of the event fact.

Each key is the absolute FarmHash Fingerprint64 of a text built from the
event's fields, parts joined by '|', with a default text for each null part
(defaults only exist inside the key, the fact's own columns stay null). The
row key ``fact_id`` has no separator and no defaults, so any null part makes it
null; it covers 3 of the 22 grain columns and is not unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfold.functions.fingerprint import abs_farm_fingerprint

# Texts that stand in for a missing part inside a key.
DIRECT_SOURCE = "(direct)"
NO_MEDIUM = "(none)"
NO_CAMPAIGN = "(not set)"
MISSING = "N/A"
UNKNOWN_EVENT = "Unknown"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(parts: Sequence[Column | str], defaults: Sequence[str]) -> Column:
    """Parts with their defaults, joined by '|'."""
    return F.concat_ws("|", *[F.coalesce(_c(p), F.lit(d)) for p, d in zip(parts, defaults)])


def hash_key(text: Column) -> Column:
    return abs_farm_fingerprint(text)


def fact_id(visitor: Column | str, ts: Column | str, name: Column | str) -> Column:
    """Row key: visitor, decimal timestamp and name run together; null if any is null."""
    return hash_key(F.concat(_c(visitor), _c(ts).cast("string"), _c(name)))


def traffic_text(source: Column | str, medium: Column | str, campaign: Column | str) -> Column:
    return key_text([source, medium, campaign], [DIRECT_SOURCE, NO_MEDIUM, NO_CAMPAIGN])


def traffic_key(source: Column | str, medium: Column | str, campaign: Column | str) -> Column:
    return hash_key(traffic_text(source, medium, campaign))


def missing_text(parts: Sequence[Column | str]) -> Column:
    """Parts joined by '|' with each null shown as 'N/A'."""
    return key_text(parts, [MISSING] * len(parts))


def missing_key(parts: Sequence[Column | str]) -> Column:
    """Key over parts with each null as 'N/A': the geo, device and page keys."""
    return hash_key(missing_text(parts))


def event_text(name: Column | str) -> Column:
    return F.coalesce(_c(name), F.lit(UNKNOWN_EVENT))


def event_key(name: Column | str) -> Column:
    return hash_key(event_text(name))


def date_key(event_date: Column | str) -> Column:
    """The YYYYMMDD text itself, not hashed."""
    return _c(event_date).cast("string")
