"""Test the breakout grid against a day-by-day reference simulation of every configuration."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import asdict
from functools import cache
from hashlib import md5
from itertools import product
from types import SimpleNamespace

import pandas as pd

from tests import plain
from tests.support import (
    assert_same,
    collect_column,
    group_records,
    query_records,
    collect_rows,
)
from tickloom.operators.breakouts import PARAMETERS, BreakoutGrid
from tickloom.plans import breakouts, breakouts_sql
from tickloom.sources.logs import read_log

GRID = BreakoutGrid()


def simulate_long_trade(bars, entry, target, false_exit, partial_exit):
    """Return the exit reason, gain and exit bar index of a long trade. Bar prices are relative to the entry."""
    risk = entry.risk_ticks
    candles_closed = 0
    partial_gain = None
    for i, bar in enumerate(bars):
        if partial_gain is not None:
            if bar.low <= 0:
                return "stop", partial_gain / 2, i
            if bar.high >= 4 * risk + 1:
                return "target", (partial_gain + 4 * risk) / 2, i
        elif bar.low <= -risk:
            return "stop", -risk, i
        elif bar.high >= target + 1 and (i > 0 or entry.entry_rule != "retest"):
            if not partial_exit:
                return "target", target, i
            partial_gain = target
        elif i + 1 == len(bars) or bars[i + 1].candle != bar.candle:
            candles_closed += 1
            if false_exit and candles_closed <= 2 and bar.close < bar.level:
                return "false_breakout", bar.close, i
    return (
        "flat_eod",
        bars[-1].close if partial_gain is None else (partial_gain + bars[-1].close) / 2,
        len(bars) - 1,
    )


def outcomes(entry, day_bars, prev_day_bars):
    def to_relative_ticks(price):
        return entry.direction * (round(price / entry.tick_size) - entry.entry_ticks)

    def normalize_bar(bar):
        high, low = (to_relative_ticks(bar.high), to_relative_ticks(bar.low))[
            :: entry.direction
        ]
        return SimpleNamespace(
            high=high,
            low=low,
            close=to_relative_ticks(bar.close),
            candle=bar.minute // 5,
            level=level,
        )

    level = to_relative_ticks(entry.or_high if entry.direction > 0 else entry.or_low)
    bars = [
        normalize_bar(bar)
        for bar in day_bars
        if bar.ts >= entry.entry_ts and bar.minute < 955
    ]
    risk = entry.risk_ticks
    prev_high = max((normalize_bar(bar).high for bar in prev_day_bars), default=0)
    targets = {"1.5R": 1.5 * risk, "2R": 2 * risk, "3R": 3 * risk, "partial": 2 * risk}
    targets["prev_day"] = prev_high if prev_high >= risk else 2 * risk
    return {
        (rule, false_exit): simulate_long_trade(
            bars, entry, targets[rule], false_exit, rule == "partial"
        )
        for rule, false_exit in product(targets, (True, False))
    }


@cache
def entries_and_days(folder):
    sql = f"""FROM ({breakouts_sql.BREAKOUT_ENTRIES}) JOIN ({breakouts_sql.BREAKOUT_CANDLES})
              USING (symbol, or_minutes, candle_end, direction) JOIN instruments USING (symbol) ORDER BY candle_end"""
    valid_days = {}
    for symbol, bars in plain.minute_bars(folder).items():
        days = group_records((bar for bar in bars if 570 <= bar.minute < 960), "day")
        valid_days[symbol] = {
            date: day
            for date, day in days.items()
            if len(day) >= 60 and day[0].minute <= 575
        }
    return query_records(folder, sql), valid_days


@cache
def all_trades(folder):
    """Return the simulated trades for each configuration, in date order."""
    all_entries, valid_days = entries_and_days(folder)
    trades = defaultdict(list)
    for (symbol, date, *rules), entries in group_records(
        all_entries, "symbol", "trade_date", *PARAMETERS[:3]
    ).items():
        days, outcome_cache = valid_days[symbol], {}
        prev_day_bars = days.get(max((d for d in days if d < date), default=None), [])
        years_back = sum(
            date < (pd.Timestamp(max(days)) - pd.DateOffset(months=months)).date()
            for months in (12, 24)
        )
        for filters in product(GRID.volume_filter, GRID.morning_only, GRID.sides):
            excluded_side = {"both": 0, "long": -1, "short": 1}[filters[2]]
            entry = next(
                (
                    e
                    for e in entries
                    if e.volume_ok >= filters[0]
                    and e.morning >= filters[1]
                    and e.direction != excluded_side
                ),
                None,
            )
            if entry is None:
                continue
            if entry.candle_end not in outcome_cache:
                outcome_cache[entry.candle_end] = outcomes(
                    entry, days[date], prev_day_bars
                )
            for exit_rules, (reason, gain, _) in outcome_cache[
                entry.candle_end
            ].items():
                trade = SimpleNamespace(
                    entry=entry,
                    symbol=symbol,
                    reason=reason,
                    net=gain - 2,
                    money=(gain - 2) * entry.tick_value,
                )
                trade.period = ("test", "validation", "optimization")[years_back]
                trades[*rules, *exit_rules, *filters].append(trade)
    return dict(trades)


@cache
def grid_rows(folder):
    rows = []
    for config, config_trades in all_trades(folder).items():
        for (symbol, period), trades in group_records(
            config_trades, "symbol", "period"
        ).items():
            pnls = [trade.money for trade in trades]
            gains = sum(pnl for pnl in pnls if pnl > 0)
            losses = -sum(pnl for pnl in pnls if pnl < 0)
            rows.append(
                dict(
                    zip(PARAMETERS, config),
                    symbol=symbol,
                    period=period,
                    trades=len(trades),
                    total_money=sum(pnls),
                )
                | {
                    "win_share": plain.mean([pnl > 0 for pnl in pnls]),
                    "profit_factor": gains / losses if losses else None,
                }
                | {
                    "mean_net_r": plain.mean(
                        [trade.net / trade.entry.risk_ticks for trade in trades]
                    )
                }
                | {
                    "t_value": plain.t_value(pnls),
                    "max_drawdown": plain.max_drawdown(pnls),
                }
            )
    return rows


def test_standard_trades_match_reference(spark, tables, tmp_path):
    expected = [
        vars(trade.entry)
        | {
            "target_rule": rule,
            "false_exit": false_exit,
            "exit_reason": trade.reason,
            "net_ticks": trade.net,
        }
        for rule, false_exit in product(GRID.target_rule, GRID.false_exit)
        for trade in all_trades(tables).get(
            (15, "next_open", "level_40", rule, false_exit, True, False, "both"), []
        )
    ]
    assert_same(breakouts.breakout_trades(spark, tables, tmp_path), expected)
    assert (
        spark.read.csv(f"{tmp_path}/standard_trades", sep=";", header=True).count()
        == len(expected) // 10
    )


def test_grid_metrics_match_reference(spark, tables, tmp_path):
    assert_same(breakouts.breakout_grid(spark, tables, tmp_path), grid_rows(tables))
    assert spark.read.csv(
        f"{tmp_path}/grid_results", sep=";", header=True
    ).count() == len(grid_rows(tables))


def test_parameter_sensitivity_matches_reference(spark, tables):
    groups = defaultdict(list)
    for row, name in product(grid_rows(tables), PARAMETERS):
        groups[
            name,
            str(row[name]).lower() if isinstance(row[name], bool) else str(row[name]),
            row["period"],
        ].append(row)
    expected = [
        dict(zip(("parameter", "setting", "period"), key), results=len(rows))
        | {"mean_net_r": plain.mean([row["mean_net_r"] for row in rows])}
        | {"profitable_share": plain.mean([row["mean_net_r"] > 1e-9 for row in rows])}
        | {
            "significant_share": plain.mean(
                [(row["t_value"] or 0) >= 2 - 1e-9 for row in rows]
            )
        }
        for key, rows in groups.items()
    ]
    assert_same(breakouts.breakout_sensitivity(spark, tables), expected)


def test_selects_highest_scoring_configurations(spark, tables, tmp_path):
    expected = []
    for config in product(*asdict(GRID).values()):
        row, by_period = dict(zip(PARAMETERS, config)), group_records(
            all_trades(tables).get(config, []), "period"
        )
        for prefix, period in (
            ("opt", "optimization"),
            ("val", "validation"),
            ("test", "test"),
        ):
            pnls = [trade.money for trade in by_period.get(period, [])]
            row |= {
                f"{prefix}_trades": len(pnls),
                f"{prefix}_t": plain.t_value(pnls),
                f"{prefix}_money": sum(pnls),
            }
        eligible = (
            row["opt_trades"] >= 4
            and row["val_trades"] >= 3
            and None not in (row["opt_t"], row["val_t"])
        )
        expected.append(
            row | {"score": min(row["opt_t"], row["val_t"]) if eligible else None}
        )
    best_score = max(
        (row["score"] for row in expected if row["score"] is not None), default=0
    )
    expected = [
        row | {"chosen": row["score"] is not None and row["score"] >= best_score - 1e-9}
        for row in expected
    ]

    assert len(expected) == 2160
    assert_same(
        breakouts.breakout_selection(
            spark, tables, tmp_path, min_opt_trades=4, min_val_trades=3
        ),
        expected,
    )
    totals = collect_column(
        read_log(spark, f"{tmp_path}/reports/test_costs"), "total_net", "cost_ticks"
    )
    assert totals == sorted(totals, reverse=True)


def test_daily_cap_limits_trades_per_day(spark, tables):
    entries, valid_days = entries_and_days(tables)
    standard_entries = group_records(entries, *PARAMETERS[:3], "volume_ok")[
        15, "next_open", "level_40", True
    ]
    expected = []
    for (symbol, date), candidates in group_records(
        standard_entries, "symbol", "trade_date"
    ).items():
        day_bars, trades = [
            bar for bar in valid_days[symbol][date] if bar.minute < 955
        ], []
        for entry in candidates:
            candle_last_ts = max(
                bar.ts for bar in day_bars if bar.ts < entry.candle_end
            )
            if trades and (
                candle_last_ts <= trades[-1]["exit_ts"] or trades[-1]["net_ticks"] > 0
            ):
                continue
            reason, gain, exit_index = outcomes(entry, day_bars, [])["3R", True]
            exit_ts = [bar.ts for bar in day_bars if bar.ts >= entry.entry_ts][
                exit_index
            ]
            result = {
                "trade_no": len(trades) + 1,
                "exit_ts": exit_ts,
                "exit_reason": reason,
                "net_ticks": gain - 2,
            }
            trades.append(vars(entry) | result)
        expected += [
            trade | {"daily_cap": cap} for cap in (1, 2, 3) for trade in trades[:cap]
        ]
    assert any(trade["trade_no"] > 1 for trade in expected)
    assert_same(breakouts.breakout_daily_cap(spark, tables), expected)


def test_direction_edge_matches_reference(spark, shared_tables):
    _, valid_days = entries_and_days(shared_tables)
    result_df = breakouts.breakout_direction_edge(
        spark, shared_tables, min_opt_trades=3, min_val_trades=3
    )
    rows, expected = collect_rows(result_df), []
    assert any(row.chosen for row in rows) and sum(row.standard for row in rows) == 1
    for row in rows:
        trades = all_trades(shared_tables)[
            tuple(getattr(row, name) for name in PARAMETERS)
        ]
        test_trades, random_results = [
            trade for trade in trades if trade.period == "test"
        ], []
        for trade, run in product(test_trades, range(5)):
            entry, days = trade.entry, valid_days[trade.symbol]
            side = (
                1
                if md5(f"{entry.symbol}:{entry.trade_date}:{run}".encode()).hexdigest()
                < "8"
                else -1
            )
            prev_day_bars = days.get(
                max((d for d in days if d < entry.trade_date), default=None), []
            )
            exits = outcomes(
                SimpleNamespace(**vars(entry) | {"direction": side}),
                days[entry.trade_date],
                prev_day_bars,
            )
            net_ticks = exits[row.target_rule, False][1] - 2
            random_results.append(
                (net_ticks / entry.risk_ticks, net_ticks * entry.tick_value / 5)
            )
        mean_r = plain.mean([t.net / t.entry.risk_ticks for t in test_trades])
        random_r = plain.mean([r for r, _ in random_results])
        metrics = {
            "trades": len(test_trades),
            "mean_net_r": mean_r,
            "random_mean_net_r": random_r,
            "edge_r": mean_r - random_r,
        }
        totals = {
            "total_money": sum(t.money for t in test_trades),
            "random_total_money": sum(pnl for _, pnl in random_results),
        }
        expected.append(vars(row) | metrics | totals)
    assert_same(result_df, expected)
