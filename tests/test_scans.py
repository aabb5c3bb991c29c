"""Test stateful scans over ordered groups against pure-Python reference implementations."""

from __future__ import annotations

import random
from itertools import pairwise

from tests import plain
from tests.support import MINUTE, assert_same, collect_column, query_records
from tickloom.operators.range_bars import extended
from tickloom.operators.scans import Scan, keyed_scan
from tickloom.plans import quality


def load_listed_sessions(folder):
    """Yield the tick size and the bars split into sessions for each symbol in ``instruments``."""
    tick_sizes = {
        row.symbol: row.tick_size for row in query_records(folder, "FROM instruments")
    }
    for symbol, bars in plain.minute_bars(folder).items():
        boundaries = [
            0,
            *(
                i
                for i in range(1, len(bars))
                if bars[i].ts - bars[i - 1].ts > 5 * MINUTE
            ),
            len(bars),
        ]
        if symbol in tick_sizes:
            yield tick_sizes[symbol], [
                bars[start:end] for start, end in pairwise(boundaries)
            ]


def aggregate_minute_bars(minutes, complete):
    first, last = minutes[0], minutes[-1]
    return {
        **{
            "symbol": first.symbol,
            "start_ts": first.ts,
            "end_ts": last.ts,
            "open": first.open,
            "close": last.close,
        },
        **{"high": max(m.high for m in minutes), "low": min(m.low for m in minutes)},
        **{
            "volume": sum(m.volume for m in minutes),
            "minutes": len(minutes),
            "complete": complete,
        },
    }


def test_range_bars_match_reference(spark, tables):
    expected = []
    for tick_size, sessions in load_listed_sessions(tables):
        range_bars = []
        for session in sessions:
            buffer = []
            for minute in session:
                bar = aggregate_minute_bars(buffer := [*buffer, minute], True)
                if round(bar["high"] / tick_size) - round(bar["low"] / tick_size) >= 24:
                    range_bars, buffer = [*range_bars, bar], []
            range_bars += [aggregate_minute_bars(buffer, False)] if buffer else []
        expected += [
            bar | {"bar_no": bar_no} for bar_no, bar in enumerate(range_bars, 1)
        ]
    assert_same(quality.form_range_bars(spark, tables), expected)


def test_custom_rule_can_emit_zero_or_multiple_bars_per_minute(spark, built_tables):
    def emit_volume_bars(bar, minute):
        bar = extended(bar, minute)
        num_bars, remainder = divmod(bar["volume"], 300)
        return bar | {"volume": remainder}, [
            bar | {"volume": 300.0, "complete": True}
        ] * int(num_bars)

    expected = []
    for _, sessions in load_listed_sessions(built_tables):
        for session in (
            session for session in sessions if session[0].symbol == "STOCK"
        ):
            cum_volume = 0
            for minute in session:
                expected += [minute.ts] * int(
                    (cum_volume + minute.volume) // 300 - cum_volume // 300
                )
                cum_volume += minute.volume
    bars_df = quality.form_range_bars(
        spark, built_tables, rule=Scan(emit_volume_bars)
    ).filter("symbol = 'STOCK'")
    assert collect_column(bars_df, "end_ts", "bar_no") == expected


def test_keyed_scan_handles_null_keys_empty_output_and_multi_batch_groups(spark):
    rows = [
        (key, n)
        for key, count in (("long", 25_000), (None, 3), ("silent", 1))
        for n in range(count)
    ]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, n long")
    gap_scan = Scan(
        lambda prev, row: (row["n"], [] if prev is None else [{"gap": row["n"] - prev}])
    )
    result = keyed_scan(
        df, ["key"], ["n"], gap_scan, "gap long, unset double"
    ).toArrow()
    summary = (
        result.group_by(["key", "gap", "unset"])
        .aggregate([("emitted_no", "max")])
        .to_pylist()
    )
    assert {tuple(row.values()) for row in summary} == {
        ("long", 1, None, 24_998),
        (None, 1, None, 1),
    }
    assert keyed_scan(df.limit(0), ["key"], ["n"], gap_scan, "gap long").isEmpty()
