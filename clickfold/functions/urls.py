"""Page URL parts used by the page key and the content reports.

All three are plain regular-expression and string built-ins, so they stay in
Spark's generated code. ``regexp_extract`` returns an empty string when nothing
matches; ``nullif`` turns that into null so that defaults apply downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host: after a leading lower-case http:// or https://, up to the next '/'.
HOST_PATTERN = r"^https?://([^/]+)"
# Path: from the first http(s)://host that is followed by '/', to the very end.
PATH_PATTERN = r"(?s)https?://[^/]+(/.*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Host part; a port or a '?query' before any '/' stays; null if no match."""
    return F.nullif(F.regexp_extract(_col(url), HOST_PATTERN, 1), F.lit(""))


def url_clean(url: Column | str) -> Column:
    """Text before the first '?', or the whole value; '' stays ''."""
    return F.substring_index(_col(url), "?", 1)


def url_path(url: Column | str) -> Column:
    """Path with query and fragment after the first http(s)://host; null if none."""
    return F.nullif(F.regexp_extract(_col(url), PATH_PATTERN, 1), F.lit(""))
