"""Parse numbers and timestamps from string columns. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
LINE_END = r"\r?\n"

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_TIMESTAMP = (
    r"^\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\s*$"
)
_TIME_WITHOUT_SECONDS = r"([T ]\d\d:\d\d)(?=[Z+-])"


def number(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def normalize_percent(text: Column) -> Column:
    """Normalize a percentage such as ``1'250,5 %`` to a plain numeric string.

    A comma is treated as the decimal separator only if the string contains no dot.
    """
    stripped = F.translate(text, "%' ", "")
    return F.when(text.contains("."), stripped).otherwise(
        F.translate(stripped, ",", ".")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset."""
    with_seconds = F.regexp_replace(text, _TIME_WITHOUT_SECONDS, "$1:00")
    return F.when(text.rlike(_ISO_TIMESTAMP), with_seconds.try_cast("timestamp"))
