"""Test the order-flow studies against stateful, bar-by-bar reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from types import SimpleNamespace

import pytest

from tests import plain
from tests.support import assert_same, group_records, query_records, collect_rows
from tickloom.plans import order_flow, order_flow_sql
from tickloom.sources.logs import read_log


def signed_extreme(bar, side):
    """Return the high for a positive side, else the negated low, so that larger is always more extreme."""
    return bar.high if side > 0 else -bar.low


def heavy(bars):
    return [
        i >= 59 and bar.volume > 4 * sum(b.volume for b in bars[i - 59 : i + 1]) / 60
        for i, bar in enumerate(bars)
    ]


def spikes(deltas, multiplier):
    """Return each bar's delta divided by the prior EWMA of absolute delta, or 0 if it is not a spike."""
    ewma, strengths = 0.0, []
    for i, delta in enumerate(deltas):
        strengths.append(
            delta / ewma
            if i >= 60 and ewma > 0 and abs(delta) > multiplier * ewma
            else 0
        )
        ewma += (abs(delta) - ewma) * 2 / 61
    return strengths


def sign(value):
    return (value > 0) - (value < 0)


def bubble_sides(bars, strengths):
    sides = map(sign, strengths)
    return [
        (
            s
            if s
            and signed_extreme(bars[i], s)
            == max(signed_extreme(b, s) for b in bars[i - 19 : i + 1])
            else 0
        )
        for i, s in enumerate(sides)
    ]


def whale_spikes(bars):
    return spikes([bar.vd_b10 + bar.vd_b11 for bar in bars], 8)


def simulate_zones(bars, triggers, directed=False):
    zones, zone = [], None
    for i, bar in enumerate(bars):
        end_status = None
        if zone and i - zone["born"] > 240:
            end_status = "missed" if zone.get("grazed") else "expired"
        elif zone and "proof_ts" not in zone:
            for side, confirmed in (
                (-1, bar.close <= zone["zone_low"] * 0.997),
                (1, bar.close >= zone["zone_high"] * 1.003),
            ):
                if confirmed and (not directed or zone["direction"] == side):
                    zone.update(direction=side, proof_ts=bar.ts)
        elif zone and zone["direction"] == 1:
            zone["grazed"] = zone.get("grazed") or bar.low <= zone["zone_high"]
            end_status = "filled" if bar.low <= zone["zone_high"] * 0.9999 else None
        elif zone:
            zone["grazed"] = zone.get("grazed") or bar.high >= zone["zone_low"]
            end_status = "filled" if bar.high >= zone["zone_low"] * 1.0001 else None
        if not end_status and zone and triggers[i] and "proof_ts" not in zone:
            end_status = "replaced"
        if end_status:
            zone.update(status=end_status, end_ts=bar.ts)
            zone = None
        if triggers[i]:
            zones.append(
                {
                    "symbol": bar.symbol,
                    "born": i,
                    "zone_ts": bar.ts,
                    "zone_low": bar.low,
                    "zone_high": bar.high,
                }
            )
            zones[-1].update(
                direction=triggers[i] if directed else None,
                status="ignored" if zone else "open",
            )
            zone = zone or zones[-1]
    return zones


def volume_zones(bars, folder):
    return [
        zone
        for zone in simulate_zones(bars, heavy(bars))
        if zone["status"] != "ignored"
    ]


def multi_venue_zones(bars, folder):
    rows = query_records(
        folder,
        f"SELECT venue, ts, delta FROM venue_minutes WHERE symbol = '{bars[0].symbol}'",
    )
    deltas = {(row.venue, row.ts): row.delta for row in rows}
    per_venue = [
        spikes([deltas.get((venue, bar.ts)) or 0 for bar in bars], 3)
        for venue in ("perp", "spot", "inverse")
    ]
    return simulate_zones(
        bars,
        [int(sum(map(sign, strengths)) / 3) for strengths in zip(*per_venue)],
        directed=True,
    )


def zone_flow_tags(bars, folder):
    def signed_flow(zone, column, start_key):
        return (
            round(
                sum(
                    getattr(b, column)
                    for b in bars
                    if zone[start_key] < b.ts < zone["end_ts"]
                ),
                6,
            )
            * zone["direction"]
        )

    for zone in volume_zones(bars, folder):
        if zone["status"] == "filled":
            whale = signed_flow(zone, "vd_b10", "proof_ts")
            retail = signed_flow(zone, "vd_b2", "proof_ts")
            tags = {
                "divergence": signed_flow(zone, "delta", "zone_ts") < 0,
                "whale_tag": ["none", "with", "against"][sign(whale)],
            }
            yield (
                zone
                | tags
                | {
                    "entry_ts": zone["end_ts"],
                    "whale_flow": whale,
                    "retail_flow": retail,
                    "retail_against": retail < 0,
                }
            )


def signal_at(bars, start, i, side):
    return {
        "signal_ts": bars[i].ts,
        "entry_price": bars[i].close,
        "stop_ref": side * max(signed_extreme(b, side) for b in bars[start : i + 1]),
    }


def trapped_traders(bars, folder):
    traps = [
        is_high_volume and bar.delta != 0
        for is_high_volume, bar in zip(heavy(bars), bars)
    ]
    for start in (i for i, is_trap in enumerate(traps) if is_trap):
        trap_bar = bars[start]
        side = -sign(bars[start].delta)
        prior_oi = [b.oi_close for b in bars[:start] if b.oi_close > 0]
        row = {
            "symbol": trap_bar.symbol,
            "trap_ts": trap_bar.ts,
            "direction": side,
            "oi_rose": bool(prior_oi) and trap_bar.oi_close > prior_oi[-1],
        }
        cum_flow = min_flow = 0
        for i in range(start + 1, min(start + 241, len(bars))):
            cum_flow += side * bars[i].delta
            min_flow = min(min_flow, cum_flow)
            if (
                side * (bars[i].close - (trap_bar.high + trap_bar.low) / 2) > 1e-9
                and cum_flow - min_flow >= abs(trap_bar.delta) / 2 - 1e-6
            ):
                row |= signal_at(bars, start, i, -side)
            if traps[i] or "signal_ts" in row:
                break
        yield row


def delta_bubbles(bars, folder):
    strengths = spikes([bar.delta for bar in bars], 4)
    for i, side in enumerate(bubble_sides(bars, strengths)):
        if side:
            row = {
                "symbol": bars[i].symbol,
                "ts": bars[i].ts,
                "side": side,
                "strength": abs(strengths[i]),
            }
            row |= {
                "stop_ref": side * signed_extreme(bars[i], side),
                "status": "open" if i + 1 == len(bars) else "void",
            }
            if i + 1 < len(bars) and signed_extreme(
                bars[i + 1], side
            ) <= signed_extreme(bars[i], side):
                row |= signal_at(bars, i, i + 1, side) | {"status": "confirmed"}
            yield row


def bubble_reclaims(bars, folder):
    sides = bubble_sides(bars, whale_spikes(bars))
    for start, side in enumerate(sides):
        if side:
            row = {
                "symbol": bars[start].symbol,
                "ts": bars[start].ts,
                "side": side,
                "level": bars[start].open,
            }
            for i in range(start + 1, min(start + 9, len(bars))):
                if side * bars[i].close < side * row["level"]:
                    row |= signal_at(bars, start, i, side)
                if sides[i] or "signal_ts" in row:
                    break
            yield row


def bubble_resolutions(bars, folder):
    strengths = whale_spikes(bars)
    bubbles, active = [], None
    for i, (bar, new_side) in enumerate(zip(bars, bubble_sides(bars, strengths))):
        end_status, bar_consumed = None, False
        if active and active.continued_ts:
            if i - active.since > 240:
                end_status = "expired"
            elif -signed_extreme(bar, -active.side) <= signed_extreme(
                active.bar, active.side
            ) * (0.9999 if active.side > 0 else 1.0001):
                end_status = "retested"
        elif active:
            extends = signed_extreme(bar, active.side) > signed_extreme(
                active.bar, active.side
            )
            active.extended |= extends
            if active.side * bar.close >= signed_extreme(active.bar, active.side) * (
                1.001 if active.side > 0 else 0.999
            ):
                active.continued_ts, active.since, bar_consumed = bar.ts, i, True
            elif sign(strengths[i]) == active.side and not extends:
                end_status, bar_consumed = "absorbed", True
            elif (
                not active.extended
                and active.side * ((active.bar.high + active.bar.low) / 2 - bar.close)
                > 1e-9
            ):
                end_status = "absorbed"
            elif i - active.since == 3:
                end_status = "unresolved"
        starts_bubble = new_side and not bar_consumed
        if active and (end_status or starts_bubble):
            active.status, active.end_ts, active = (
                end_status or "replaced",
                bar.ts,
                None,
            )
        if starts_bubble:
            active = SimpleNamespace(
                symbol=bar.symbol,
                ts=bar.ts,
                side=new_side,
                bar=bar,
                since=i,
                extended=False,
            )
            active.continued_ts, active.status = None, "open"
            bubbles.append(active)
    return list(map(vars, bubbles))


def trade(bars, setup, entries, max_risk_bps, fees, limit_order):
    """Simulate non-overlapping trades from ``(ts, direction, price, risk)`` entries."""
    index_by_ts = {bar.ts: i for i, bar in enumerate(bars)}
    last_exit_idx = -1
    for ts, side, price, risk in sorted(entries):
        start = index_by_ts[ts]
        if start <= last_exit_idx or 1e4 * risk / price > max_risk_bps:
            continue
        row = {
            "symbol": bars[0].symbol,
            "setup": setup,
            "entry_ts": ts,
            "direction": side,
            "entry_price": price,
        }
        row |= {"risk_bps": 1e4 * risk / price, "exit_reason": "open"}
        last_exit_idx = len(bars)
        for i in range(start if limit_order else start + 1, len(bars)):
            if -signed_extreme(bars[i], -side) <= side * price - risk:
                reason, gain = "stop", -risk
            elif (
                i > start and signed_extreme(bars[i], side) >= side * price + 1.5 * risk
            ):
                reason, gain = "target", 1.5 * risk
            elif i == start + 240:
                reason = "time"
                gain = side * (bars[i].close - price)
            else:
                continue
            row |= {
                "exit_ts": bars[i].ts,
                "exit_reason": reason,
                "gross_bps": 1e4 * gain / price,
                "net_bps": 1e4 * gain / price - fees[reason != "target"],
            }
            row["half"], last_exit_idx = (
                "first_half" if i < len(bars) // 2 else "second_half"
            ), i
            break
        yield row


def zone_retest_trades(bars, folder):
    touches = [
        vars(z) | {"end_ts": z.touch_ts}
        for z in query_records(folder, order_flow_sql.IMBALANCE_ZONE_TOUCHES)
        if z.symbol == bars[0].symbol
    ]
    for setup, zones in (
        ("volume", volume_zones(bars, folder)),
        ("multi_venue", multi_venue_zones(bars, folder)),
        ("imbalance", touches),
    ):
        entries = []
        for zone in (z for z in zones if z["status"] == "filled" or z.get("is_entry")):
            near, far = (zone["zone_high"], zone["zone_low"])[:: zone["direction"]]
            buffer, min_risk = (
                (far * 5e-4, near * 20e-4)
                if setup == "imbalance"
                else (near * 5e-4, near * 25e-4)
            )
            entries.append(
                (
                    zone["end_ts"],
                    zone["direction"],
                    near,
                    max(abs(near - far) + buffer, min_risk),
                )
            )
        yield from trade(
            bars,
            setup,
            entries,
            300 if setup == "imbalance" else 1e9,
            (4, 8.5),
            limit_order=True,
        )


def reversal_trades(bars, folder):
    for setup, detector in (
        ("fade", delta_bubbles),
        ("reclaim", bubble_reclaims),
        ("trap", trapped_traders),
    ):
        entries = []
        for row in (row for row in detector(bars, folder) if "signal_ts" in row):
            side = row.get("direction") or -row["side"]
            price = row["entry_price"]
            entries.append(
                (
                    row["signal_ts"],
                    side,
                    price,
                    max(
                        abs(price - row["stop_ref"] * (1 - side * 5e-4)), price * 25e-4
                    ),
                )
            )
        trade_params = (150, (11, 11)) if setup == "trap" else (300, (8.5, 13))
        yield from trade(bars, setup, entries, *trade_params, limit_order=False)


def bubble_branch_trades(bars, folder):
    bars_by_ts = {bar.ts: bar for bar in bars}
    entries = {"retested": [], "absorbed": []}
    for bubble in (
        bubble
        for bubble in bubble_resolutions(bars, folder)
        if bubble["status"] in entries
    ):
        side, bubble_bar, bar = (
            bubble["side"],
            bubble["bar"],
            bars_by_ts[bubble["end_ts"]],
        )
        if bubble["status"] == "retested":
            direction = side
            price = abs(signed_extreme(bubble_bar, side))
            stop_ref = abs(signed_extreme(bubble_bar, -side))
        else:
            direction = -side
            price = bar.close
            stop_ref = abs(
                max(signed_extreme(bubble_bar, side), signed_extreme(bar, side))
            )
        entries[bubble["status"]].append(
            (
                bar.ts,
                direction,
                price,
                max(abs(price - stop_ref * (1 - direction * 5e-4)), price * 25e-4),
            )
        )
    continuations = trade(
        bars, "continuation", entries["retested"], 300, (4, 8.5), limit_order=True
    )
    absorptions = trade(
        bars, "absorption", entries["absorbed"], 300, (8.5, 13), limit_order=False
    )
    return [row | {"branch": row["setup"]} for row in (*continuations, *absorptions)]


def order_flow_study_report(bars, folder):
    closed_trades = [
        t
        for t in (*zone_retest_trades(bars, folder), *reversal_trades(bars, folder))
        if t["exit_reason"] != "open"
    ]
    segmented_trades = [
        SimpleNamespace(**t, segment=s)
        for t in closed_trades
        for s in ("all", "long" if t["direction"] > 0 else "short", t["half"])
    ]
    for (setup, segment), trades in group_records(
        segmented_trades, "setup", "segment"
    ).items():
        reasons, r_multiples = Counter(t.exit_reason for t in trades), [
            t.net_bps / t.risk_bps for t in trades
        ]
        yield {
            **{
                "symbol": bars[0].symbol,
                "setup": setup,
                "segment": segment,
                "trades": len(trades),
            },
            **{
                "stops": reasons["stop"],
                "targets": reasons["target"],
                "timeouts": reasons["time"],
            },
            **{
                "win_share": plain.mean([r > 0 for r in r_multiples]),
                "mean_net_bps": plain.mean([t.net_bps for t in trades]),
            },
            **{
                "total_r": sum(r_multiples),
                "max_drawdown_r": plain.max_drawdown(r_multiples),
                "total_money": 500 * sum(r_multiples),
            },
        }


def signal_free_benchmark(bars, folder):
    for side in (1, -1):
        gains, entry_idx, price = [], -60, None
        for i, bar in enumerate(bars):
            if price and -signed_extreme(bar, -side) <= side * price * (
                1 - side * 0.0025
            ):
                gains, price = [*gains, -25], None
            elif price and signed_extreme(bar, side) >= side * price * (
                1 + side * 0.00375
            ):
                gains, price = [*gains, 37.5], None
            elif price and i - entry_idx == 240:
                gains = [*gains, side * 1e4 * (bar.close / price - 1)]
                price = None
            if price is None and i - entry_idx >= 60:
                entry_idx, price = i, bar.close
        counts = {
            "trades": len(gains),
            "stops": gains.count(-25),
            "targets": gains.count(37.5),
        }
        yield counts | {
            "symbol": bars[0].symbol,
            "direction": side,
            "mean_gross_bps": plain.mean(gains),
        }


def trade_means(trades):
    means = {
        f"mean_{name}": plain.mean([getattr(t, name) for t in trades])
        for name in ("gross_bps", "net_bps")
    }
    return means | {
        "trades": len(trades),
        "win_share": plain.mean([t.net_bps > 0 for t in trades]),
    }


def flow_tag_results(bars, folder):
    sources = {
        "volume": (
            {z["entry_ts"]: z for z in zone_flow_tags(bars, folder)},
            "divergence whale_tag retail_against",
        ),
        "trap": (
            {t.get("signal_ts"): t for t in trapped_traders(bars, folder)},
            "oi_rose",
        ),
    }
    tagged = []
    for t in (*zone_retest_trades(bars, folder), *reversal_trades(bars, folder)):
        if t["setup"] in sources and t["exit_reason"] != "open":
            signals, tags = sources[t["setup"]]
            tagged += [
                SimpleNamespace(
                    **t, tag=k, label=str(signals[t["entry_ts"]][k]).lower()
                )
                for k in tags.split()
            ]
    for trades in group_records(tagged, "setup", "tag", "label").values():
        yield vars(trades[0]) | trade_means(trades)


def setup_benchmark_edge(bars, folder):
    trades = [
        SimpleNamespace(**t)
        for t in (*zone_retest_trades(bars, folder), *reversal_trades(bars, folder))
    ]
    closed_trades = (t for t in trades if t.exit_reason != "open")
    for (setup, side), group in group_records(
        closed_trades, "setup", "direction"
    ).items():
        gains = []
        entry_idx = -60
        price = None
        stop_bps = None
        for i, bar in enumerate(bars):
            if (
                price
                and -signed_extreme(bar, -side)
                <= side * price * (1 - side * stop_bps / 1e4) + 1e-9
            ):
                gains, price = [*gains, -stop_bps], None
            elif (
                price
                and signed_extreme(bar, side)
                >= side * price * (1 + side * 1.5 * stop_bps / 1e4) - 1e-9
            ):
                gains, price = [*gains, 1.5 * stop_bps], None
            elif price and i - entry_idx == 240:
                gains = [*gains, side * 1e4 * (bar.close / price - 1)]
                price = None
            if price is None and i - entry_idx >= 60:
                risks = [
                    t.risk_bps
                    for t in trades
                    if t.setup == setup and t.entry_ts <= bar.ts
                ]
                entry_idx = i
                price = bar.close
                stop_bps = plain.mean(risks) or (20 if setup == "imbalance" else 25)
        row = vars(group[0]) | trade_means(group)
        edge = row["mean_gross_bps"] - plain.mean(gains) if gains else None
        yield row | {
            "benchmark_trades": len(gains),
            "benchmark_gross_bps": plain.mean(gains),
            "edge_bps": edge,
        }


def run_reference(reference_fn, folder):
    return [
        row
        for bars in plain.perp_bars(folder).values()
        for row in reference_fn(bars, folder)
    ]


REFERENCE_IMPLEMENTATIONS = [
    volume_zones,
    multi_venue_zones,
    zone_flow_tags,
    trapped_traders,
    delta_bubbles,
    bubble_reclaims,
    bubble_resolutions,
    zone_retest_trades,
    reversal_trades,
    signal_free_benchmark,
    flow_tag_results,
    setup_benchmark_edge,
    bubble_branch_trades,
]


@pytest.mark.parametrize("loop", REFERENCE_IMPLEMENTATIONS, ids=lambda fn: fn.__name__)
def test_job_matches_reference(spark, tables, loop):
    assert_same(
        getattr(order_flow, loop.__name__)(spark, tables), run_reference(loop, tables)
    )


@pytest.mark.parametrize(
    ("loop", "statuses"),
    [
        (volume_zones, {"filled", "replaced", "expired"}),
        (multi_venue_zones, {"filled", "replaced", "expired", "ignored"}),
        (bubble_resolutions, {"absorbed", "unresolved", "retested", "replaced"}),
    ],
)
def test_synthetic_market_covers_terminal_statuses(built_tables, loop, statuses):
    assert statuses <= {row["status"] for row in run_reference(loop, built_tables)}


def test_imbalance_zones_are_evicted_at_capacity(spark, built_tables):
    expected = [
        vars(zone)
        for zone in query_records(built_tables, order_flow_sql.IMBALANCE_ZONE_TOUCHES)
    ]
    assert {zone["status"] for zone in expected} == {"touched", "overwritten", "open"}
    assert_same(order_flow.imbalance_zone_touches(spark, built_tables), expected)


def test_study_report_and_funnel(spark, tables, tmp_path):
    assert_same(
        order_flow.order_flow_study_report(spark, tables, tmp_path),
        run_reference(order_flow_study_report, tables),
    )
    funnel = collect_rows(read_log(spark, f"{tmp_path}/reports/funnel"))
    trades = run_reference(zone_retest_trades, tables) + run_reference(
        reversal_trades, tables
    )
    assert Counter({(row.symbol, row.setup): row.traded for row in funnel}) == Counter(
        (t["symbol"], t["setup"]) for t in trades
    )
    assert all(row.formed >= row.proven >= row.skipped + row.traded for row in funnel)
    assert read_log(spark, f"{tmp_path}/reports/market_move").count() == len(
        plain.perp_bars(tables)
    )


def test_branches_can_share_one_position(spark, built_tables):
    rows = collect_rows(
        order_flow.bubble_branch_trades(spark, built_tables, shared_position=True),
        "entry_ts",
    )
    assert {row.branch for row in rows} == {"continuation", "absorption"}
    assert all(
        a.exit_ts < b.entry_ts
        for trades in group_records(rows, "symbol").values()
        for a, b in pairwise(trades)
    )


def test_branch_report(spark, built_tables, tmp_path):
    reclaims = [
        t
        for t in run_reference(reversal_trades, built_tables)
        if t["setup"] == "reclaim"
    ]
    segmented_trades = [
        SimpleNamespace(**t | {"branch": branch, "side": side, "half": half})
        for t in run_reference(bubble_branch_trades, built_tables) + reclaims
        if t["exit_reason"] != "open"
        for branch, side, half in product(
            (t["setup"], "all"),
            ("long" if t["direction"] > 0 else "short", "all"),
            (t["half"][:-5], "all"),
        )
    ]
    expected = []
    for trades in group_records(segmented_trades, "branch", "side", "half").values():
        gains = [
            sum(t.gross_bps for t in symbol_trades)
            for symbol_trades in group_records(trades, "symbol").values()
        ]
        breadth = {
            "symbols": len(gains),
            "positive_symbols": sum(gain > 1e-6 for gain in gains),
        }
        total_r = sum(t.net_bps / t.risk_bps for t in trades)
        expected.append(
            vars(trades[0]) | trade_means(trades) | breadth | {"total_r": total_r}
        )
    assert_same(
        order_flow.bubble_branch_report(spark, built_tables, tmp_path), expected
    )
    per_symbol_df = read_log(spark, f"{tmp_path}/reports/by_symbol")
    assert per_symbol_df.count() == len(
        group_records(segmented_trades, "symbol", "branch", "side", "half")
    )


def test_branch_breakdown_matches_hand_computed_values(spark):
    trades_df = spark.createDataFrame(
        [
            ("A", "continuation", 1, 4, "target", 0.75, 71.0, 50.0),
            ("A", "absorption", -1, 5, "stop", -0.25, -38.0, 25.0),
            ("B", "reclaim", 1, 1, "time", 0.0, -13.0, 26.0),
            ("B", "reclaim", 1, None, "open", None, None, 30.0),
        ],
        "symbol string, setup string, direction int, exit_seq long, exit_reason string, gain double, net_bps double, "
        "risk_bps double",
    ).selectExpr("*", "100D AS entry_price")
    bar_counts_df = spark.createDataFrame(
        [("A", 11), ("B", 4)], "symbol string, bars long"
    )
    rows = {
        row[:3]: row[3:]
        for row in order_flow.branch_breakdown(trades_df, bar_counts_df)[0].collect()
    }
    assert len(rows) == 8 + 7 + 4
    assert rows["all", "all", "all"] == pytest.approx(
        (3, 1 / 3, 50 / 3, 20 / 3, 1.42 - 1.52 - 0.5, 2, 1)
    )
    assert rows["all", "long", "first"] == pytest.approx((2, 0.5, 37.5, 29, 0.92, 2, 1))
    assert rows["absorption", "short", "second"] == pytest.approx(
        (1, 0, -25, -38, -1.52, 1, 0)
    )
