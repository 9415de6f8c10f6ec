"""Text normalisation for matching names typed in different ways.

Unicode NFC has no Spark built-in, so the normalisation runs as an Arrow UDF
over whole batches. Callers apply it to distinct names, not to every event.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickfold.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def normalize_text(value: str | None) -> str | None:
    """NFC form, surrounding white space removed, lower-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.arrow_udf(StringType())
def _normalize(text: pa.Array) -> pa.Array:
    return pa.array([normalize_text(v) for v in text.to_pylist()], type=pa.string())


def normalize_name(text: Column | str) -> Column:
    """Name matching key: NFC form, trimmed of white space, lower-cased."""
    return _normalize(F.col(text) if isinstance(text, str) else text)
