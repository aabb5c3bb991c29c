"""Test approximate-quantile summaries and two small derived tables against NumPy and pandas."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import numpy as np
import pytest

from tests import plain
from tests.support import (
    MINUTE,
    group_records,
    query_records,
    collect_rows,
    utc,
    write_tables,
)
from tickloom.plans import forecast_reports, quality


def assert_near_rank(actual, values, quantile, relative_error):
    if not len(values):
        assert actual is None
        return
    ranks = np.flatnonzero(np.sort(values) == actual) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def test_column_profile(spark, tables):
    series = group_records(
        query_records(tables, "SELECT DISTINCT * FROM venue_minutes"), "symbol", "venue"
    )
    profiles = collect_rows(quality.column_profile(spark, tables))
    assert len(profiles) == 29 * len(series)
    for row in profiles:
        raw_values = [
            getattr(minute, row.measure) for minute in series[row.symbol, row.venue]
        ]
        values = [value for value in raw_values if value is not None]
        assert (row.n, row.null_count, row.zero_count) == (
            len(values),
            raw_values.count(None),
            values.count(0),
        )
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert (row.mean, row.sd) == pytest.approx(
            (plain.mean(values), np.std(values, ddof=1) if row.n > 1 else None)
        )
        assert row.sparse == (row.null_count > row.n)
        for actual, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_rank(actual, values, quantile, 0.005)


def test_confidence_thresholds(spark, tmp_path):
    rng = random.Random(4)
    max_ts = utc("2026-03-10 20:00")
    recent = {"A": [round(rng.gauss(0, 5), 1) for _ in range(400)], "B": [2.0]}
    rows = [
        {"symbol": "A", "made_at": max_ts - MINUTE, "confidence_60m": 99.0},
        {"symbol": "C", "made_at": max_ts},
    ]
    rows += [
        {"symbol": "A", "made_at": max_ts - k * MINUTE, "confidence_60m": c}
        for k, c in enumerate(recent["A"], 1)
    ]
    rows += [
        {
            "symbol": "B",
            "made_at": max_ts - timedelta(days=14, microseconds=k),
            "confidence_60m": 2.0 + k,
        }
        for k in (0, 1)
    ]
    tables = write_tables(
        tmp_path,
        forecast_log=[row | {"row_id": row_id} for row_id, row in enumerate(rows)],
    )

    summaries = collect_rows(
        forecast_reports.confidence_thresholds(spark, tables), "symbol"
    )
    assert [row.symbol for row in summaries] == ["A", "B"]
    for row in summaries:
        values = np.array(recent[row.symbol])
        assert (row.n, row.min_conf, row.max_conf) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean_abs_conf == pytest.approx(abs(values).mean())
        checks = [
            (f"p{percentile}", values, percentile / 100)
            for percentile in (10, 20, 50, 70, 90)
        ]
        checks += [
            ("buy_cut", values[values > 0], 0.5),
            ("strong_buy_cut", values[values > 0], 0.75),
        ]
        checks += [
            ("sell_cut", values[values < 0], 0.5),
            ("strong_sell_cut", values[values < 0], 0.25),
        ]
        for column, subset, quantile in checks:
            assert_near_rank(getattr(row, column), subset, quantile, 0.01)
