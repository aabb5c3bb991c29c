"""Test the cluster study against a bar-by-bar reference simulation, and its ranking against an injected signal."""

from __future__ import annotations

import random
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests import market, plain
from tests.support import (
    MINUTE,
    assert_same,
    group_records,
    query_records,
    collect_rows,
    write_tables,
)
from tickloom import runtime
from tickloom.operators import exits
from tickloom.operators.clusters import TickCosts, build_tick_pages, simulate_trades
from tickloom.operators.exits import TradeRules
from tickloom.operators.series import BY_BAR_NO, number_rows
from tickloom.plans import clusters, clusters_sql, inputs


@pytest.fixture
def page_bars(request, spark):
    original_slots = runtime.block_slots(spark)
    spark.conf.set(runtime.BLOCK_SLOTS, request.param)
    yield
    spark.conf.set(runtime.BLOCK_SLOTS, original_slots)


def reference_entries(folder):
    bars_by_symbol = plain.range_bars(folder)
    for cluster in query_records(folder, clusters_sql.PRICE_CLUSTERS):
        bars = bars_by_symbol[cluster.symbol]
        last_seq = next(bar.seq for bar in bars if bar.bar_no == cluster.last_bar_no)
        tick_size = bars[0].tick_size
        low = round(cluster.cluster_low / tick_size)
        high = round(cluster.cluster_high / tick_size)
        side, is_confirmed, entry = 0, False, None
        for bar in bars[last_seq + 14 :]:
            close = round(bar.close / tick_size)
            side = side or (close > high) - (close < low)
            boundary = high if side > 0 else low
            if (
                is_confirmed
                and side
                * (round((bar.low if side > 0 else bar.high) / tick_size) - boundary)
                < 0
            ):
                entry = (
                    "retest",
                    side,
                    (min if side > 0 else max)(round(bar.open / tick_size), boundary),
                )
            elif not is_confirmed and side * (close - boundary) < 0:
                entry = "reclaim", -side, close
            is_confirmed |= side * (close - boundary) >= 200
            if entry:
                entry_fields = dict(
                    zip(("entry_type", "direction", "entry_ticks"), entry)
                )
                bar_fields = {
                    "entry_bar_no": bar.bar_no,
                    "wait_bars": bar.seq - last_seq,
                    "seq": bar.seq,
                    "series": bars,
                }
                yield SimpleNamespace(**vars(cluster), **entry_fields, **bar_fields)
                break


def reference_trade(entry, style):
    exit_type, _, distance = style.partition("_")
    stop, fills, row = (
        -300,
        [],
        vars(entry) | {"exit_style": style, "exit_reason": "open"},
    )
    targets = (
        [200, 900]
        if exit_type == "partial"
        else [int(distance)] * (exit_type == "target")
    )
    for bar in entry.series[entry.seq + (entry.entry_type == "reclaim") :]:
        open_ticks, *excursions = (
            entry.direction * (round(p / bar.tick_size) - entry.entry_ticks)
            for p in (bar.open, bar.high, bar.low)
        )
        reason = None
        if min(excursions) <= stop:
            reason = "stop"
            fills = [*fills, min(stop, open_ticks) - 73]
        elif bar.seq > entry.seq and targets and max(excursions) > targets[0]:
            stop, fills = 0, [*fills, targets.pop(0) - 36]
            reason = None if targets else "target"
        elif bar.seq > entry.seq and exit_type == "trail":
            stop = max(stop, max(excursions) - int(distance))
        if reason:
            row |= {
                "exit_reason": reason,
                "exit_bar_no": bar.bar_no,
                "exit_seq": bar.seq,
                "net_ticks": plain.mean(fills),
            }
            break
    return SimpleNamespace(**row)


def reference_trades(folder, styles=clusters.EXIT_STYLES):
    return [
        reference_trade(entry, style)
        for entry in reference_entries(folder)
        for style in styles
    ]


def simulate_trade(bars, entry_index, entry, rules, is_limit):
    """Return the exit bar index and gain of one trade, or None if it is still open after the last bar."""
    side, price, stop_ref = entry
    risk = max(
        abs(price - stop_ref * (1 - side * rules.stop_buffer_bps / 1e4)),
        price * rules.min_risk_bps / 1e4,
    )
    stop = -risk
    realized_gain = 0.0
    open_fraction = 1.0
    for i in range(entry_index if is_limit else entry_index + 1, len(bars)):
        min_gain, max_gain = sorted(
            side * (extreme - price) for extreme in (bars[i].low, bars[i].high)
        )
        if min_gain <= stop:
            return i, realized_gain + open_fraction * stop
        if i == entry_index:
            continue
        if (
            rules.partial_r
            and open_fraction == 1
            and max_gain >= rules.partial_r * risk
        ):
            stop = 0.0
            realized_gain = rules.partial_r * risk / 2
            open_fraction = 0.5
        if rules.target_r and max_gain >= rules.target_r * risk:
            return i, realized_gain + open_fraction * rules.target_r * risk
        if i == entry_index + rules.hold_bars:
            return i, realized_gain + open_fraction * side * (bars[i].close - price)
        if rules.breakeven_r and max_gain >= rules.breakeven_r * risk:
            stop = 0.0
        if rules.trail_r:
            stop = max(stop, max_gain - rules.trail_r * risk)
    return None


def test_r_multiple_exits_match_reference(spark, built_tables):
    base_rules = TradeRules(
        stop_buffer_bps=0.5,
        min_risk_bps=3.0,
        max_risk_bps=None,
        target_r=None,
        hold_bars=120,
    )
    styles = [
        {"target_r": 0.5},
        {"partial_r": 1.0, "target_r": 3.0},
        {"breakeven_r": 1.0, "target_r": 2.0},
        {"trail_r": 1.0},
    ]
    rules = {
        f"{n}/{is_limit}": replace(base_rules, **style, limit_entry=is_limit)
        for n, style in enumerate(styles)
        for is_limit in (False, True)
    }
    bars = plain.range_bars(built_tables)["FUT"]
    expected = []
    for bar in bars[::37]:
        side = 1 if bar.seq % 2 else -1
        for setup, setup_rules in rules.items():
            entry = side, bar.close, bar.close - side * 40
            result = simulate_trade(
                bars, bar.seq, entry, setup_rules, setup_rules.limit_entry
            ) or (None, None)
            expected.append(("FUT", setup, bar.seq, *entry, *result))
    expected = spark.createDataFrame(
        expected,
        "symbol string, setup string, seq long, direction int, entry_price double, stop_ref double, "
        "exit_seq long, gain double",
    )
    entries = exits.with_risk(
        exits.with_rules(expected.drop("exit_seq", "gain"), rules)
    )
    trades = exits.resolve_exits(
        entries, number_rows(inputs.range_bars(spark, built_tables), BY_BAR_NO), 120
    )
    assert_same(trades.select(*expected.columns), expected)


@pytest.mark.parametrize("page_bars", [2, 100], indirect=True)
def test_entry_search_has_no_time_limit(spark, shared_tables, page_bars):
    expected = list(map(vars, reference_entries(shared_tables)))
    assert {row["entry_type"] for row in expected} == {"retest", "reclaim"}
    assert_same(clusters.cluster_entries(spark, shared_tables), expected)


def test_trades_match_reference(spark, tables):
    assert_same(
        clusters.cluster_trades(spark, tables), map(vars, reference_trades(tables))
    )


@pytest.mark.parametrize("page_bars", [4], indirect=True)
def test_trades_spanning_many_pages_match_hand_computed_results(spark, page_bars):
    """Price touches +200 on bar 1, gaps to +250 on bar 150 and to -320 on bar 300. ``DOWN`` mirrors ``UP``."""
    moves = [0, 200, *[150] * 148, 250, *[160] * 149, -320]
    sides = {"DOWN": -1, "UP": 1}
    bars = [
        (symbol, seq, seq + 7, *[1000.0 + side * move] * 4, 1.0)
        for symbol, side in sides.items()
        for seq, move in enumerate(moves)
    ]
    bars += [("OPEN", seq, seq + 7, *[1000.0] * 4, 1.0) for seq in range(9)]
    schema = "symbol string, seq long, bar_no long, " + ", ".join(
        f"{c} double" for c in (*market.PRICES, "tick_size")
    )
    entries = spark.createDataFrame(
        [
            (symbol, 1, "retest", side, 1000, 0)
            for symbol, side in (sides | {"OPEN": 1}).items()
        ],
        "symbol string, first_bar_no long, entry_type string, direction int, entry_ticks long, seq long",
    )
    styles = {
        name: clusters.EXIT_STYLES[name]
        for name in ("partial", "target_200", "target_300", "trail_100")
    }
    trades = simulate_trades(
        entries,
        build_tick_pages(spark.createDataFrame(bars, schema)),
        styles,
        TickCosts(),
    )
    results = [
        (row.exit_bar_no, row.exit_reason, row.net_ticks)
        for row in collect_rows(trades, "symbol", "exit_style")
    ]
    expected_exits = [
        (307, "stop", (164 - 393) / 2),
        (157, "target", 164),
        (307, "stop", -393),
        (307, "stop", -393),
    ]
    assert results == [*expected_exits, *[(None, "open", None)] * 4, *expected_exits]


def test_entry_study_aggregates_closed_trades(spark, built_tables):
    closed_trades = [
        trade for trade in reference_trades(built_tables) if trade.exit_reason != "open"
    ]
    expected = []
    for trades in group_records(closed_trades, "symbol", "entry_type").values():
        rows = []
        for _, style_trades in sorted(group_records(trades, "exit_style").items()):
            row = vars(style_trades[0]) | {"holds_up": True}
            for split, is_first_half in (("fit", True), ("test", False)):
                pnls = [
                    t.net_ticks
                    for t in style_trades
                    if (t.exit_seq < len(t.series) // 2) == is_first_half
                ]
                row |= {
                    f"{split}_trades": len(pnls),
                    f"{split}_win_share": plain.mean([pnl > 0 for pnl in pnls]),
                }
                row |= {
                    f"{split}_mean_net_ticks": plain.mean(pnls),
                    f"{split}_t_value": plain.t_value(pnls),
                }
                row["holds_up"] &= sum(pnls) > 0
            rows.append(row)
        eligible = [row for row in rows if row["fit_trades"] >= 2]
        best_row = max(
            eligible, key=lambda row: round(row["fit_mean_net_ticks"], 9), default=None
        )
        expected += [row | {"chosen": row is best_row} for row in rows]
    assert_same(
        clusters.cluster_entry_study(spark, built_tables, min_trades=2),
        expected,
        tolerance=1e-6,
    )


def test_features_use_only_pre_entry_order_flow(spark, shared_tables):
    flow = group_records(
        query_records(shared_tables, "SELECT DISTINCT * FROM perp_flow ORDER BY ts"),
        "symbol",
    )
    expected = []

    def get_non_null(rows, column):
        return [
            getattr(row, column) for row in rows if getattr(row, column) is not None
        ]

    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else None

    for trade in reference_trades(shared_tables, ["target_200"]):
        cutoff_ts, direction = trade.series[trade.seq - 1].ts - MINUTE, trade.direction
        flow_15m, flow_4h = (
            [
                m
                for m in flow.get(trade.symbol, [])
                if 0 <= (cutoff_ts - m.ts) / MINUTE < n
            ]
            for n in (15, 240)
        )
        whale, retail, volume, count = (
            sum(get_non_null(flow_15m, c))
            for c in ("vd_whale", "vd_retail", "volume", "trade_count")
        )
        oi = get_non_null(flow_15m, "oi_close")
        funding = get_non_null(flow_4h, "funding_rate")
        skew = get_non_null(flow_4h, "book_skew")
        features = {
            "bucket_flow": safe_divide(direction * whale, volume),
            "composition": safe_divide(direction * (whale - retail), volume),
            "trade_intensity": safe_divide(
                16 * count, sum(get_non_null(flow_4h, "trade_count"))
            ),
            "oi_change": safe_divide(oi[-1] - oi[0], oi[0]) if len(oi) > 1 else None,
            "funding": direction * funding[-1] if funding else None,
            "skew": direction * skew[-1] if skew else None,
            "won": (
                None if trade.exit_reason == "open" else trade.exit_reason == "target"
            ),
        }
        expected.append(vars(trade) | features)
    assert any(row["oi_change"] for row in expected)
    assert_same(clusters.cluster_entry_features(spark, shared_tables), expected)


@pytest.mark.parametrize(
    ("job", "planted"),
    [
        (clusters.cluster_entry_ranking, False),
        (clusters.cluster_entry_ranking, True),
        (clusters.cluster_flow_ranking, True),
    ],
)
def test_ranking_detects_signal_only_when_injected(spark, tmp_path, job, planted):
    """Use driftless prices, since persistent drift alone would favour retests over reclaims."""
    rows = market.range_bars(random.Random(3), persistence=0, count=12_000)
    folder = write_tables(
        tmp_path / "random", instruments=market.INSTRUMENTS, range_bars=rows
    )
    if planted:
        bar_overrides, flow_rows = {}, {}
        for trade in reference_trades(folder, ["target_200"]):
            prev_bar = trade.series[trade.seq - 1]
            imbalance = trade.direction * (
                50.0 if trade.exit_reason == "target" else -50.0
            )
            bar_overrides[trade.symbol, prev_bar.bar_no] = {
                "ask": 100 + imbalance,
                "bid": 100 - imbalance,
            }
            flow_key = {
                "symbol": trade.symbol,
                "ts": prev_bar.ts.replace(second=0) - MINUTE,
            }
            flow_rows[tuple(flow_key.values())] = flow_key | {
                "book_skew": imbalance / 100
            }
        rows = [
            row | bar_overrides.get((row["symbol"], row["bar_no"]), {}) for row in rows
        ]
        folder = write_tables(
            tmp_path / "planted",
            instruments=market.INSTRUMENTS,
            range_bars=rows,
            perp_flow=flow_rows.values(),
        )

    (result,) = collect_rows(job(spark, folder).filter("symbol = 'FUT'"))
    assert result.gain == pytest.approx(result.top_rate - result.rest_rate)
    assert (result.auc > 0.75) == (result.p_value < 0.05) == planted
