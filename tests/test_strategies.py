"""Test score-driven strategies and long/flat returns against sequential simulations of their signals."""

from __future__ import annotations

import hashlib
import statistics
from itertools import pairwise

import numpy as np

from tests import plain
from tests.support import assert_same, group_records, query_records
from tickloom.plans import forecast_reports
from tickloom.plans.inputs_sql import FORECAST_PAIRS
from tickloom.sources.logs import read_log


def simulate_sequential_trades(signals):
    """Simulate non-overlapping trades from ordered ``(row, side)`` pairs and return summary metrics."""
    net_ticks, target_hits, min_entry_seq = [], [], 0
    for row, side in signals:
        if row.seq >= min_entry_seq:
            min_entry_seq = row.seq + getattr(row, f"{side}_bars")
            net_ticks.append(getattr(row, f"{side}_ticks") - 2)
            target_hits.append(getattr(row, f"{side}_exit") == "target")
    metrics = {
        "signals": len(signals),
        "trades": len(net_ticks),
        "mean_net_ticks": plain.mean(net_ticks),
        "total_net_ticks": sum(net_ticks),
    }
    return metrics | {
        "t_value": plain.t_value(net_ticks),
        "target_share": plain.mean(target_hits),
    }


def predicted_side(row):
    return "long" if row.p_long >= row.p_short else "short"


def is_eligible(result):
    return (
        result["stage"] == "validation"
        and result["trades"] >= 100
        and result["t_value"] is not None
    )


def test_long_flat_returns_match_simulated_cash_account(spark, shared_tables):
    pairs = query_records(
        shared_tables,
        f"WITH {FORECAST_PAIRS} FROM pairs WHERE last_price > 0 ORDER BY made_at",
    )
    expected = []
    for symbol, rows in group_records(pairs, "symbol").items():
        cash, units, switches, equity = 1.0, 0.0, 0, []
        for row in rows:
            predicted = (
                0
                if row.pred_60m is None
                else round(100 * (row.pred_60m - row.last_price) / row.last_price, 9)
            )
            if cash and predicted > 0.05:
                cash, units, switches = 0.0, 0.999 * cash / row.last_price, switches + 1
            elif units and predicted < -0.05:
                cash = 0.999 * units * row.last_price
                units = 0.0
                switches = switches + 1
            equity.append(
                cash
                + units
                * (
                    row.actual_60m_price
                    if (row.actual_60m_price or 0) > 0
                    else row.last_price
                )
            )
        returns = [curr / prev - 1 for prev, curr in pairwise(equity)]
        sharpe = (
            statistics.fmean(returns) / statistics.stdev(returns) * 252**0.5
            if len(set(returns)) > 1
            else None
        )
        metrics = {
            "total_return_pct": 100 * (equity[-1] - 1),
            "buy_hold_pct": 100 * (rows[-1].last_price / rows[0].last_price - 1),
        }
        expected.append(
            metrics
            | {"symbol": symbol, "n": len(rows), "switches": switches, "sharpe": sharpe}
        )
    assert_same(forecast_reports.long_flat_returns(spark, shared_tables), expected)
