"""Test the trading loop and ledger against hand-computed cases. All accounts, snapshots and trades are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    MINUTE,
    assert_same,
    run_duckdb,
    new_york,
    collect_rows,
    write_tables,
)
from tickloom.plans import ledger, trading, trading_sql

OPEN = new_york("2025-06-02 10:00")


def trade(
    trade_id: str, entry_min: float, exit_min: float | None = None, **overrides
) -> dict:
    defaults = {
        "account_id": 1,
        "symbol": "A",
        "side": "buy",
        "trade_type": "SWING",
        "qty": 2.0,
        "entry_price": 100.0,
    }
    times = {
        "entry_ts": OPEN + entry_min * MINUTE,
        "exit_ts": None if exit_min is None else OPEN + exit_min * MINUTE,
    }
    return defaults | times | {"trade_id": trade_id} | overrides


def poll(
    number: int, minute: float, closed_orders=(), quotes=(), **prices: float
) -> dict:
    return {
        "snapshot_id": number,
        "account_id": 1,
        "taken_at": OPEN + minute * MINUTE,
        "portfolio_value": 20_000.0,
        "buying_power": 10_000.0,
        "quotes": list(quotes),
        "positions": [
            {"symbol": symbol, "current_price": price}
            for symbol, price in prices.items()
        ],
        "closed_orders": list(closed_orders),
    }


def test_position_matches_older_open_trade_after_newer_trade_closes(spark, tmp_path):
    trades = [trade("old", 1, stop_price=95.0), trade("new", 3, 5, target_price=101.0)]
    polls = [
        poll(0, 0, A=100.0),
        poll(1, 1, A=100.0),
        poll(2, 4, A=102.0),
        poll(3, 5, A=102.0),
    ]
    tables = write_tables(
        tmp_path,
        trade_log=trades * 2,
        broker_snapshots=[*polls, poll(4, 6, A=94.0, B=1.0)],
    )
    flags = collect_rows(trading.position_flags(spark, tables), "snapshot_id", "symbol")
    assert [(row.trade_id, row.action) for row in flags] == [
        (None, "orphan"),
        ("old", "hold"),
        ("new", "take_profit"),
        ("old", "hold"),
        ("old", "stop_loss"),
        (None, "orphan"),
    ]
    (status,) = collect_rows(trading.account_status(spark, tables))
    assert (status.open_trades, status.orphan_positions, status.recent_trade_ids) == (
        1,
        1,
        ["new", "old"],
    )


def test_open_trades_close_at_first_snapshot_meeting_exit_condition(spark, tmp_path):
    def make_order(
        order_id: str, minute: float, price: float | None, order_type: str
    ) -> dict:
        fill = {"filled_avg_price": price, "filled_at": OPEN + minute * MINUTE}
        return {"order_id": order_id, "symbol": "B", "order_type": order_type} | fill

    trades = [
        trade("held", 0, side="sell", stop_price=103.0),
        trade("gone", 0, symbol="B"),
        trade("young", 30),
    ]
    orders = [
        make_order("cancelled", 9, None, "limit"),
        make_order("gone", 1, 100.0, "market"),
        make_order("exit", 8, 97.0, "stop"),
    ]
    polls = [
        poll(0, 5, A=102.0, B=99.0),
        poll(1, 20.5, orders, A=104.0),
        poll(2, 31, A=100.0),
    ]
    exits = trading.close_open_trades(
        spark, write_tables(tmp_path, trade_log=trades, broker_snapshots=polls)
    )
    assert [
        (row.exit_reason, row.exit_price, row.pnl, row.hold_minutes)
        for row in collect_rows(exits, "trade_id")
    ] == [
        ("stop_loss", 97, -6, 20),
        ("stop_loss", 104, -8, 20),
        (None, None, None, None),
    ]


def test_many_overlapping_trades_in_one_account_match_duckdb(spark, tmp_path):
    rng = random.Random(8)
    symbols = [f"S{i}" for i in range(12)]
    trades = []
    for i in range(400):
        entry_min = rng.randrange(200)
        exit_min = (
            None
            if rng.random() < 0.1
            else entry_min + rng.choice([-1, 0, 1, 3, 40, 170])
        )
        trades.append(
            trade(
                f"t{i}",
                entry_min,
                exit_min,
                symbol=rng.choice(symbols),
                stop_price=90.5,
            )
        )
    polls = [
        poll(
            i,
            rng.randrange(220),
            **{symbol: rng.uniform(90, 110) for symbol in rng.sample(symbols, 11)},
        )
        for i in range(300)
    ]
    tables = write_tables(tmp_path, trade_log=trades, broker_snapshots=polls)
    assert_same(
        trading.position_flags(spark, tables),
        run_duckdb(tables, trading_sql.POSITION_FLAGS),
    )
    assert_same(
        trading.close_open_trades(spark, tables),
        run_duckdb(tables, trading_sql.OPEN_TRADE_EXITS),
    )


def test_trade_rejection_reasons_and_bracket_order(spark, tmp_path):
    forecast = {
        "last_price": 100.0,
        "pred_60m": 102.0,
        "q10_60m": 99.0,
        "confidence_60m": 9.0,
        "confidence_15m": 0.0,
    }
    forecasts = [
        forecast | {"row_id": i, "symbol": symbol, "made_at": OPEN} | overrides
        for i, (symbol, overrides) in enumerate(
            {"A": {}, "B": {}, "C": {}, "D": {"confidence_60m": 1.0}}.items()
        )
    ]
    quotes = [
        {"symbol": symbol, "ap": ask}
        for symbol, ask in zip("ABCDE", [50.0, 50.0, 0.0, 50.0, 50.0])
    ]
    polls = [
        poll(0, -20, quotes=quotes[:1]),
        poll(1, 5, quotes=quotes, B=50.0),
        poll(2, 15, quotes=quotes[:1]),
    ]
    losing_trade = trade("loss", 0, 10, pnl=-601.0)
    tables = write_tables(
        tmp_path,
        forecast_log=forecasts,
        broker_snapshots=polls,
        trade_log=[losing_trade],
    )
    decisions = [
        row.decision
        for row in collect_rows(
            trading.trade_decisions(spark, tables), "snapshot_id", "symbol"
        )
    ]
    assert decisions == [
        "closed",
        "buy",
        "holding",
        "no_price",
        "no_signal",
        "no_forecast",
        "loss_limit",
    ]
    (order,) = collect_rows(trading.bracket_orders(spark, tables))
    assert (
        order.qty,
        order.stop_price,
        order.target_price,
        order.max_hold_minutes,
    ) == (60, 49.5, 51, 60)


def test_equity_curve(spark, tmp_path):
    trades = [
        trade(f"t{k}", k, k + 1, pnl=pnl)
        for k, pnl in enumerate([-2.0, 10.0, -3.0, -4.0, 1.0])
    ]
    tables = write_tables(tmp_path, trade_log=[*trades, trade("open", 9)])
    curve = collect_rows(ledger.equity_curve(spark, tables), "trade_id")
    assert [row.equity for row in curve] == pytest.approx([-2, 8, 5, 1, 2])
    assert [(row.drawdown, row.losing_streak) for row in curve] == [
        (2, 1),
        (0, 0),
        (3, 1),
        (7, 2),
        (6, 0),
    ]
