"""SQL literal formatting and arithmetic helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-10
"""Added to denominators to avoid division by zero where a finite result is required."""


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (list, tuple, range)):
        return f"array({to_sql_list(value)})"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_list(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals, e.g. for an ``IN (...)`` clause."""
    return ", ".join(map(literal, values))


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def total(columns: Iterable[str]) -> str:
    """Build SQL for the row-wise sum of ``columns``, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({column}, 0D)" for column in columns) + ")"


def ticks(price: Column) -> Column:
    """Convert a price to whole ticks using the row's ``tick_size``, rounding half to even."""
    return F.rint(price / F.col("tick_size")).cast("long")


def bps_multiplier(bps: float) -> float:
    """Return the multiplier that shifts a price by ``bps`` basis points."""
    return round(1 + bps / 1e4, 12)


def offset_by_bps(price: Column, direction: Column, bps: float) -> Column:
    """Shift ``price`` by ``bps`` basis points: up for direction 1 and down for -1."""
    return price * F.when(direction > 0, bps_multiplier(bps)).otherwise(
        bps_multiplier(-bps)
    )


def uniform(*keys: object) -> str:
    """Build SQL that hashes ``keys`` to a pseudorandom number in (0, 1), deterministic across task retries."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 12) + 0.5D) / {2**52}D)"
