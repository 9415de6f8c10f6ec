"""Date and time expressions over epoch microseconds and YYYYMMDD text.

Dates are computed from the microsecond count directly, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# The reporting day is the calendar day at UTC-3, with no daylight saving.
REPORTING_OFFSET_HOURS = -3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_yyyymmdd(text: Column | str) -> Column:
    """True when the text is exactly eight digits forming a real calendar date."""
    t = _col(text)
    return F.coalesce(
        t.rlike(r"^[0-9]{8}$") & F.try_to_date(t, "yyyyMMdd").isNotNull(), F.lit(False)
    )


def parse_yyyymmdd(text: Column | str) -> Column:
    """The date written as YYYYMMDD; null for null input or text that is not a real date."""
    t = _col(text)
    return F.when(is_yyyymmdd(t), F.try_to_date(t, "yyyyMMdd"))


def parse_yyyymmdd_strict(text: Column | str) -> Column:
    """The date written as YYYYMMDD; a value that is not a real date fails the job."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("date")).when(
        is_yyyymmdd(t), F.try_to_date(t, "yyyyMMdd")
    ).otherwise(
        F.raise_error(F.concat(F.lit("event_date is not a YYYYMMDD date: "), t)).cast("date")
    )


def micros_to_timestamp(micros: Column | str) -> Column:
    """The UTC instant that many microseconds after the epoch."""
    return F.timestamp_micros(_col(micros))


def utc_date(micros: Column | str) -> Column:
    """Calendar date in UTC of an epoch-microsecond instant."""
    return F.date_from_unix_date(F.floor(_col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def reporting_date(micros: Column | str) -> Column:
    """Calendar date at UTC-3 of an epoch-microsecond instant."""
    shifted = _col(micros) + F.lit(REPORTING_OFFSET_HOURS * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def timestamp_reporting_date(ts: Column | str) -> Column:
    """Calendar date at UTC-3 of a timestamp column."""
    return reporting_date(F.unix_micros(_col(ts)))


def yyyymmdd(date: Column | str) -> Column:
    """A date as YYYYMMDD text."""
    return F.date_format(_col(date), "yyyyMMdd")
