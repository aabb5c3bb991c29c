"""Compare value areas and untapped levels with bar-by-bar Python reference implementations."""

from __future__ import annotations

import math

from tests import plain
from tests.support import assert_same, group_records, new_york, query_records
from tickloom.plans import levels, levels_sql
from tickloom.sources.logs import read_latest


def value_area(bars):
    min_price = min(bar.low for bar in bars)
    total_volume = sum(bar.volume for bar in bars)
    bin_width = (max(bar.high for bar in bars) - min_price) / 100
    if len(bars) < 2 or not total_volume:
        return {}
    volumes = dict.fromkeys(range(-1, 101), 0.0)
    for bar in bars:
        first_bin, last_bin = (
            (
                min(99, math.floor((price - min_price) / bin_width + 1e-7))
                if bin_width
                else 0
            )
            for price in (bar.low, bar.high)
        )
        for i in range(first_bin, last_bin + 1):
            volumes[i] += bar.volume / (last_bin - first_bin + 1)
    max_volume = max(volumes.values())
    poc_bin = low_bin = high_bin = next(
        i for i in volumes if math.isclose(volumes[i], max_volume)
    )
    while volumes[low_bin - 1] + volumes[high_bin + 1]:
        area_volume = sum(volumes[i] for i in range(low_bin, high_bin + 1))
        if area_volume > 0.7 * total_volume or math.isclose(
            area_volume, 0.7 * total_volume
        ):
            break
        if volumes[high_bin + 1] > volumes[low_bin - 1] or math.isclose(
            volumes[high_bin + 1], volumes[low_bin - 1]
        ):
            high_bin += 1
        else:
            low_bin -= 1
    return {
        name: min_price + (i + 0.5) * bin_width
        for name, i in (("poc", poc_bin), ("va_low", low_bin), ("va_high", high_bin))
    }


def test_value_areas_match_reference(spark, tables, tmp_path):
    expected_areas, expected_distances = [], []
    for symbol, bars in plain.minute_bars(tables).items():
        distances_by_ts = {bar.ts: {"symbol": symbol, "ts": bar.ts} for bar in bars}
        for period in ("day", "week"):
            latest_area = {}
            for start, period_bars in group_records(bars, period).items():
                for bar in period_bars:
                    distances_by_ts[bar.ts] |= {
                        f"dist_prev_{period}_{name}": bar.close - level
                        for name, level in latest_area.items()
                    }
                if valid_bars := [bar for bar in period_bars if bar.low <= bar.high]:
                    latest_area = value_area(valid_bars)
                    expected_areas.append(
                        latest_area
                        | {"symbol": symbol, "period": period, "period_start": start}
                    )
        expected_distances += distances_by_ts.values()
    assert_same(levels.value_areas(spark, tables, tmp_path), expected_areas)
    stored_df = read_latest(spark, f"{tmp_path}/prior_value_areas")
    assert_same(
        stored_df.select("symbol", "ts", stored_df.colRegex("`dist_.*`")),
        expected_distances,
    )


def test_untapped_levels_match_reference(spark, tables):
    poc_by_period = {
        (row.symbol, row.period, row.period_start): row.poc
        for row in query_records(tables, levels_sql.POINT_OF_CONTROL)
    }
    expected = []
    for symbol, bars in plain.minute_bars(tables).items():
        for period, max_levels in (("hour", 10), ("day", 10), ("week", 5)):
            untapped, prev_start, prev_close = {"close": [], "poc": []}, None, None
            for bar in bars:
                start = (
                    bar.ts.replace(minute=0)
                    if period == "hour"
                    else new_york(str(getattr(bar, period)))
                )
                if prev_start and start != prev_start:
                    poc = poc_by_period[symbol, period, prev_start]
                    untapped["close"].append(prev_close)
                    untapped["poc"] += [] if poc is None else [round(poc, 6)]
                row = {"symbol": symbol, "ts": bar.ts, "period": period}
                for source in untapped:
                    untapped[source] = [
                        level
                        for level in untapped[source]
                        if not bar.low <= level <= bar.high
                    ][-max_levels:]
                    row[f"{source}_above"] = min(
                        (level for level in untapped[source] if level > bar.close),
                        default=None,
                    )
                    row[f"{source}_below"] = max(
                        (level for level in untapped[source] if level <= bar.close),
                        default=None,
                    )
                expected.append(row)
                prev_start, prev_close = start, bar.close
    assert_same(levels.untapped_levels(spark, tables), expected)
