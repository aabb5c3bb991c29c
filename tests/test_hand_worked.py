"""Hand-computed test cases for tie-breaking, boundary conditions and options that no job uses by default."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import MINUTE, collect_column, new_york, collect_rows, utc
from tickloom.functions import clock, indicators, metrics
from tickloom.operators import (
    cleaning,
    clusters,
    datasets,
    exits,
    forecasts,
    labels,
    levels,
)
from tickloom.operators import profiles, reversals, zones
from tickloom.operators.correlation import flag_redundant_features
from tickloom.operators.exits import TradeRules
from tickloom.operators.frames import derive
from tickloom.operators.resampling import resample
from tickloom.operators.series import with_formulas

OPEN = new_york("2025-01-06 09:30")


def make_bars_df(spark, *prices, step=MINUTE):
    """Build a DataFrame of sequentially numbered bars from close prices or ``(low, high, close)`` tuples."""
    bar_prices = [(p, p, p) if not isinstance(p, tuple) else p for p in prices]
    rows = [
        (
            "A",
            i,
            i,
            OPEN + i * step,
            float(close),
            float(high),
            float(low),
            float(close),
            1.0,
            0.25,
        )
        for i, (low, high, close) in enumerate(bar_prices)
    ]
    double_ddl = ", ".join(
        f"{name} double"
        for name in ("open", "high", "low", "close", "volume", "tick_size")
    )
    return spark.createDataFrame(
        rows, f"symbol string, seq bigint, bar_no bigint, ts timestamp, {double_ddl}"
    ).coalesce(1)


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def timestamp_literal(text: str):
    return F.timestamp_micros(F.lit(round(utc(text).timestamp() * 1e6)))


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("first", [1, 1.5, 2.25]),
        ("normalized", [1, 5 / 3, 17 / 7]),
        ("zero", [0.5, 1.25, 2.125]),
    ],
)
def test_ema_initialization_modes(spark, start, expected):
    ema_df = with_formulas(
        make_bars_df(spark, 1, 2, 3), indicators.ema([3], start=start)
    )
    assert collect_column(ema_df, "ema_3", "ts") == pytest.approx(expected)


def test_indicators_handle_constant_prices(spark):
    flat_bars = make_bars_df(spark, *[0.1] * 16)
    row = collect_rows(
        with_formulas(
            flat_bars,
            indicators.rsi([14]) + indicators.bollinger([14]) + indicators.cci([14]),
        ),
        "ts",
    )[13]
    assert (row.rsi_14, row.bb_std_14, row.bb_position_14, row.cci_14) == (
        0,
        0,
        0,
        None,
    )
    assert (
        collect_column(
            with_formulas(flat_bars, indicators.wilder_rsi([14])), "rsi_14", "ts"
        )
        == [None] * 14 + [50] * 2
    )


def test_combining_formulas_rejects_duplicate_output_columns():
    with pytest.raises(ValueError, match="rsi_14"):
        indicators.rsi([14]) + indicators.wilder_rsi([14])
    assert (indicators.macd() + indicators.ema_distance([9])).carried[0].keys() == {
        "_ema_9",
        "_ema_12",
        "_ema_26",
    }


def test_atr_uses_first_bar_range_when_enabled(spark):
    bars = make_bars_df(spark, (9, 11, 10), (12, 13, 12), (7, 12, 8))
    rows = collect_rows(
        with_formulas(bars, indicators.atr([2], first_bar_range=True)), "ts"
    )
    assert [row.atr_2 for row in rows] == [None, 2.5, 4]


def test_clock_functions_handle_dst_and_boundaries(spark):
    trade_days = (
        clock.local_date(timestamp_literal(time), shift_hours=6)
        for time in ("2024-03-10 21:59", "2024-03-10 22:00")
    )
    assert evaluate(spark, *trade_days) == [date(2024, 3, 10), date(2024, 3, 11)]
    times = (
        "2025-01-06 14:44:59",
        "2025-01-06 14:45",
        "2025-01-06 20:45",
        "2025-01-06 20:45:00.000001",
        "2025-01-04 16:00",
    )
    assert evaluate(
        spark, *(clock.in_trading_window(timestamp_literal(time)) for time in times)
    ) == [False, True, True, False, False]
    year_before = clock.minus_utc_months(timestamp_literal("2024-02-29 23:30"), 12)
    assert evaluate(
        spark,
        clock.format_local(year_before),
        clock.format_local(F.lit(None).cast("timestamp")),
    ) == ["2023-02-28 18:30:00", None]


def test_non_causal_levels_use_future_bars(spark):
    bars = levels.with_periods(make_bars_df(spark, 1, 3, 2, step=40 * MINUTE))
    assert collect_column(
        levels.anchored_vwaps(bars, causal=False), "vwap_day_high", "ts"
    ) == [None, 3, 2.5]
    assert collect_column(
        levels.prior_levels(derive(bars, vwap="close"), causal=False), "ib_high", "ts"
    ) == [3, 3, 3]


def test_hourly_buckets_align_to_market_open(spark):
    hourly_bars = collect_rows(
        resample(
            derive(make_bars_df(spark, 1, 2, 3, step=40 * MINUTE), vwap="close"),
            [60],
            origin_minutes=30,
        ),
        "bucket_start",
    )
    assert [(row.bucket_start, row.close) for row in hourly_bars] == [
        (OPEN, 2),
        (OPEN + 60 * MINUTE, 3),
    ]


def test_value_area_breaks_ties_upward_and_stops_at_empty_bins(spark):
    volumes = (
        F.lit(values).cast("array<double>")
        for values in ([1, 2, 5, 2, 0], [4, 0, 5, 0, 5])
    )
    areas = (
        spark.range(1)
        .select(*(profiles.grow_value_area(values, 0.7) for values in volumes))
        .first()
    )
    assert [(area.poc, area.va_low, area.va_high) for area in areas] == [
        (2, 2, 3),
        (2, 2, 2),
    ]


@pytest.mark.parametrize(
    ("next_bar", "expected"),
    [
        ((99, 101.25, 100), ("stop", -4, "stop", None)),
        ((99.25, 101, 100.5), ("time", 2, "stop", True)),
    ],
)
def test_stops_fill_on_touch_and_targets_require_one_tick_through(
    spark, next_bar, expected
):
    setup = labels.BarrierSetup([1], "fixed", size=4, min_ticks=1, warmup_bars=0)
    (row,) = collect_rows(
        labels.barrier_outcomes(make_bars_df(spark, 100, next_bar), setup)
    )
    assert (row.long_exit, row.long_ticks, row.short_exit, row.up_first) == expected


def test_exit_styles(spark):
    """Enter long at 100 with a stop at 99. Price rises to 101.2, falls to 99.9, and only then reaches 102."""
    zero_cost_params = {
        "stop_buffer_bps": 0.0,
        "target_r": 2.0,
        "maker_bps": 0.0,
        "taker_bps": 0.0,
    }
    cases = {
        "plain": ({}, ("target", 4, 200)),
        "fixed": ({"target_bps": 110.0}, ("target", 1, 110)),
        "partial": (
            {"partial_r": 1.0, "maker_bps": 2.0, "taker_bps": 6.0},
            ("stop", 3, 50 - 6 - 1 - 3),
        ),
        "partial_in_one_bar": ({"partial_r": 0.5, "target_r": 1.0}, ("target", 1, 75)),
        "breakeven": ({"breakeven_r": 1.0}, ("stop", 3, 0)),
        "trailing": ({"trail_r": 0.5}, ("stop", 2, 70)),
        "invalidated": ({"invalidation_bars": 3}, ("invalidated", 3, -10)),
        "invalidated_too_late": ({"invalidation_bars": 2}, ("target", 4, 200)),
        "timed_out": ({"hold_bars": 2}, ("time", 2, 60)),
        "limit": ({"limit_entry": True}, ("stop", 0, -100)),
        "unfinished": ({"target_r": 9.0}, ("open", None, None)),
    }
    bars = make_bars_df(
        spark,
        (98.5, 100, 100),
        (99.5, 101.2, 101),
        (100.5, 101, 100.6),
        (99.9, 100.6, 99.9),
        (99.9, 102, 102),
    )
    entries = derive(
        spark.createDataFrame([(name,) for name in cases], "setup string"),
        symbol="'A'",
        seq="0L",
        direction="1",
    )
    entries = derive(entries, entry_price="100D", stop_ref="99D", level="100D")
    rules = {
        name: TradeRules(**zero_cost_params | overrides)
        for name, (overrides, _) in cases.items()
    }
    for row in collect_rows(
        exits.simulate_sequential_trades(
            exits.with_risk(exits.with_rules(entries, rules)), bars, rules
        )
    ):
        assert (row.exit_reason, row.exit_seq, row.net_bps) == pytest.approx(
            cases.pop(row.setup)[1]
        ), row.setup
    assert not cases


def test_cluster_entries_wait_for_confirmed_cluster_end(spark):
    bars = make_bars_df(
        spark,
        (100, 101, 100),
        (100, 101, 101),
        (100, 101, 100),
        110,
        90,
        104,
        (100.5, 108, 107),
        (100.2, 107, 100.5),
    )
    clusters_df = clusters.price_clusters(bars, min_bars=3, envelope_ticks=4)
    assert [
        (row.first_bar_no, row.last_bar_no) for row in collect_rows(clusters_df)
    ] == [(0, 2)]
    # The close at 110 is ignored because the cluster's end is not yet known. The close at 90 both triggers and
    # confirms the breakout, and the next bar opens above the cluster boundary.
    entries = collect_rows(
        clusters.cluster_entries(
            clusters_df, clusters.build_tick_pages(bars), min_bars=3, away_ticks=8
        )
    )
    assert [(e.entry_type, e.seq, e.direction, e.entry_ticks) for e in entries] == [
        ("retest", 5, -1, 416)
    ]
    entries = collect_rows(
        clusters.cluster_entries(
            clusters_df, clusters.build_tick_pages(bars), min_bars=3, away_ticks=41
        )
    )
    assert [(e.entry_type, e.seq, e.direction, e.entry_ticks) for e in entries] == [
        ("reclaim", 5, 1, 416)
    ]


def test_enters_zones_on_confirmation_and_bubbles_immediately(spark):
    bars = derive(
        make_bars_df(spark, (99, 100, 100), 100.1, 101, 99),
        burst="int(seq = 0)",
        burst_spike_strength="5D",
    )
    (zone,) = collect_rows(
        zones.follow_zones(
            bars, F.col("burst") == 1, rules=zones.ZoneRules(wait_for_retest=False)
        )
    )
    assert (zone.status, zone.proof_seq, zone.end_seq) == ("filled", 2, 2)
    entries = [
        collect_rows(reversals.bubble_entries(bars, "burst", mode))[0]
        for mode in ("fade", "follow")
    ]
    assert [
        (entry.direction, entry.entry_price, entry.stop_ref) for entry in entries
    ] == [(-1, 100, 100), (1, 100, 99)]


def test_zone_is_missed_when_price_only_touches_boundary(spark):
    bars = make_bars_df(spark, (99, 100, 100), 101, (100, 101, 101), 102)
    (zone,) = collect_rows(
        zones.follow_zones(
            bars, F.col("seq") == 0, rules=zones.ZoneRules(lifetime_bars=2)
        )
    )
    assert (zone.status, zone.end_seq) == ("missed", 3)


def test_trade_metrics_and_focal_loss(spark):
    (result,) = collect_rows(
        make_bars_df(spark, -5, 10, -3).agg(
            *metrics.trade_metrics(F.col("close"), F.col("seq") > 0)
        )
    )
    assert (result.profit_factor, result.mean_net_long, result.worst_net) == (
        1.25,
        3.5,
        -5,
    )
    (result,) = collect_rows(
        make_bars_df(spark, 0.75).agg(
            *metrics.probability_metrics(F.col("close"), F.lit(1), 10)
        )
    )
    assert (result.focal_loss, result.n_eff) == (
        pytest.approx(-0.5 * 0.125 * math.log(0.75)),
        1,
    )


def test_gap_filling_and_series_repair(spark):
    bars = derive(make_bars_df(spark, math.nan, 1, math.inf, 0), venue="'x'")
    assert collect_column(
        cleaning.fill_gaps(bars, ["close"], default=-1.0), "close", "ts"
    ) == [-1, 1, 1, 0]
    last_row = collect_rows(
        cleaning.repair_series(
            bars, [cleaning.ZeroToNullRule(["close"], "x")], clock_offset_minutes=-60
        ),
        "ts",
    )[-1]
    assert (last_row.ts, last_row.close, last_row.repaired) == (
        OPEN - 57 * MINUTE,
        None,
        1,
    )


def test_softplus_normalization_is_invertible(spark):
    (window,) = collect_rows(
        datasets.sequence_windows(
            make_bars_df(spark, 0.5, 1, 2, 3), length=3, horizon=1, normalize="softplus"
        )
    )
    restored = [
        math.log1p(math.exp(x * window.scale + window.center))
        for x in window.closes + window.target
    ]
    assert restored == pytest.approx([0.5, 1, 2, 3]) and sum(
        window.closes
    ) == pytest.approx(0)


def test_drops_earlier_of_two_correlated_features(spark):
    df = derive(make_bars_df(spark, 1, 5, 2, 9), twin="2 * close + 1e6", flat="0.1D")
    results = collect_rows(
        flag_redundant_features(
            df, ["symbol"], ["close", "flat", "twin"], "high", 0.65, drop="earlier"
        ),
        "feature_no",
    )
    assert [(row.dropped, row.target_corr) for row in results] == [
        (True, pytest.approx(1)),
        (False, None),
        (False, pytest.approx(1)),
    ]
