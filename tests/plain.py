"""Loaders for cleaned bars and pure-Python statistics helpers, used by the jobs' bar-by-bar reference implementations."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from itertools import accumulate

from tests.support import group_records, query_records
from tickloom.plans.inputs_sql import MINUTE_BARS, RANGE_BARS


def minute_bars(data_dir: str) -> dict[str, list]:
    return group_records(
        query_records(data_dir, f"WITH {MINUTE_BARS} FROM bars ORDER BY seq"), "symbol"
    )


def range_bars(data_dir: str) -> dict[str, list]:
    return group_records(
        query_records(
            data_dir,
            f"WITH {RANGE_BARS} FROM bars JOIN instruments USING (symbol) ORDER BY seq",
        ),
        "symbol",
    )


def perp_bars(data_dir: str) -> dict[str, list]:
    sql = """SELECT DISTINCT symbol, ts, coalesce(COLUMNS(* EXCLUDE (symbol, venue, ts)), 0) FROM venue_minutes
             WHERE venue = 'perp' AND open > 0 AND high > 0 AND low > 0 AND close > 0 ORDER BY ts"""
    return group_records(query_records(data_dir, sql), "symbol")


def t_value(values: Sequence[float]) -> float | None:
    if len(set(values)) < 2:
        return None
    mean = statistics.fmean(values)
    return mean / math.sqrt(
        sum((value - mean) ** 2 for value in values) / (len(values) - 1) / len(values)
    )


def mean(values: Sequence[float]) -> float | None:
    return statistics.fmean(values) if values else None


def max_drawdown(pnls: Sequence[float]) -> float:
    equity_curve = list(accumulate(pnls, initial=0))
    return max(
        peak - equity
        for peak, equity in zip(accumulate(equity_curve, max), equity_curve)
    )
