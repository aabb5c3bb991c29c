"""Past levels that price has not yet revisited.

Each symbol has one bounded list of levels per period and source. A level is removed when a bar trades
through it or when newer levels evict it, so its lifetime is unbounded. Weeks can still be
processed in parallel, because older levels never affect newer ones:

1. Summarize each week as a state transition on its inherited list: the price ranges traded, and
   the capacity that remains as the week's own levels are added.
2. Run a prefix scan over the transitions to get each week's initial list.
3. Compute the lifetimes of each week's new and inherited levels.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickloom.operators.frames import explode_variants, estimate_partitions, spread
from tickloom.operators.profiles import points_of_control
from tickloom.operators.series import fold_blocks
from tickloom.runtime import materialize

LIST_LENGTHS = {"hour": 10, "day": 10, "week": 5}
LEVEL_SOURCES = {"close": "last_close", "poc": "round(poc, 6)"}

_TRANSITION_SCHEMA = """symbol string, period string, source string, block date,
    inherited struct<phases array<struct<lows array<double>, highs array<double>, room int>>, added array<double>>"""


def _extract_levels(
    levels: pa.Table, ts: np.ndarray, period: str, source: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the levels of one period and source, oldest first, and the bar index at which each becomes active."""
    filtered = levels.filter(
        pc.and_(pc.equal(levels["period"], period), pc.equal(levels["source"], source))
    )
    return filtered["level"].to_numpy(), np.searchsorted(
        ts, filtered["set_at"].to_numpy(), side="right"
    )


def _compute_level_lifetimes(
    low: np.ndarray,
    high: np.ndarray,
    prices: np.ndarray,
    added_at: np.ndarray,
    keep: int,
):
    """Return each level's removal bar index, the bar indices where levels are added, and the list size at each."""
    sentinel = len(low) + 1
    hits = (
        (np.arange(len(low)) >= added_at[:, None])
        & (low <= prices[:, None])
        & (prices[:, None] <= high)
    )
    touched_at = np.where(hits.any(axis=1), hits.argmax(axis=1), sentinel)
    insert_bars = np.unique(added_at[added_at < len(low)])[:, None]
    untouched = (added_at <= insert_bars) & (insert_bars < touched_at)
    rank_from_newest = untouched[:, ::-1].cumsum(axis=1)[:, ::-1]
    evicted_at = np.where(
        untouched & (rank_from_newest > keep), insert_bars, sentinel
    ).min(axis=0, initial=sentinel)
    return (
        np.minimum(touched_at, evicted_at),
        insert_bars[:, 0],
        np.minimum(untouched.sum(axis=1), keep),
    )


def _merge_price_ranges(low: np.ndarray, high: np.ndarray) -> dict:
    """Merge the bars' overlapping price ranges into disjoint intervals."""
    order = np.argsort(low)
    order = order[low[order] <= high[order]]
    lows = low[order]
    running_high = np.maximum.accumulate(high[order])
    gaps = np.flatnonzero(lows[1:] > running_high[:-1])
    return {
        "lows": np.r_[lows[:1], lows[gaps + 1]],
        "highs": np.r_[running_high[gaps], running_high[-1:]],
    }


def _compute_weekly_transition(
    low: np.ndarray,
    high: np.ndarray,
    prices: np.ndarray,
    added_at: np.ndarray,
    keep: int,
) -> dict:
    """Return the week's phases, split where the capacity for inherited levels drops, and its remaining new levels."""
    removed_at, insert_bars, sizes = _compute_level_lifetimes(
        low, high, prices, added_at, keep
    )
    is_new_max = np.diff(np.maximum.accumulate(sizes), prepend=0) > 0
    phase_ends = np.r_[0, insert_bars[is_new_max], len(low) - 1] + 1
    capacities = np.r_[keep, keep - sizes[is_new_max], keep]
    phases = [
        _merge_price_ranges(low[start:end], high[start:end]) | {"room": int(capacity)}
        for start, end, capacity in zip(
            np.r_[0, phase_ends[:-1]], phase_ends, capacities
        )
    ]
    return {"phases": phases, "added": prices[removed_at > len(low)]}


def _apply_weekly_transition(levels: list[float] | None, effect: dict) -> list[float]:
    levels = levels or []
    for phase in effect["phases"]:
        ranges = list(zip(phase["lows"], phase["highs"]))
        levels = [
            level
            for level in levels
            if not any(low <= level <= high for low, high in ranges)
        ]
        levels = levels[max(len(levels) - phase["room"], 0) :]
    return levels + effect["added"]


def _find_nearest_levels(
    close: np.ndarray, prices: np.ndarray, added_at: np.ndarray, removed_at: np.ndarray
) -> list[pa.Array]:
    """For each bar, return the lowest active level above its close and the highest at or below it."""
    above = np.full(len(close), np.inf)
    below = np.full(len(close), -np.inf)
    for price, lifetime in zip(prices, map(slice, added_at, removed_at)):
        np.minimum(
            above[lifetime], price, out=above[lifetime], where=price > close[lifetime]
        )
        np.maximum(
            below[lifetime], price, out=below[lifetime], where=price <= close[lifetime]
        )
    return [pa.array(side, mask=np.isinf(side)) for side in (above, below)]


def find_nearest_untapped_levels(
    bars: DataFrame, list_lengths: Mapping[str, int] = LIST_LENGTHS
) -> DataFrame:
    """For each bar and period, find the nearest untouched close and point of control above and below.

    ``bars`` comes from ``levels.with_periods``; ``list_lengths`` sets the maximum number of levels per period.
    """
    max_levels = dict(list_lengths)
    transition_schema = to_arrow_schema(StructType.fromDDL(_TRANSITION_SCHEMA))
    level_columns = [
        f"{source}_{side}" for source in LEVEL_SOURCES for side in ("above", "below")
    ]

    def summarize_week(key: tuple, week: pa.Table, levels: pa.Table) -> pa.Table:
        week, levels = week.sort_by("micros"), levels.sort_by("set_at")
        ts, low, high = (week[name].to_numpy() for name in ("micros", "low", "high"))
        rows = [
            {
                "block": key[0].as_py(),
                "symbol": key[1].as_py(),
                "period": period,
                "source": source,
            }
            | {
                "inherited": _compute_weekly_transition(
                    low, high, *_extract_levels(levels, ts, period, source), keep
                )
            }
            for period, keep in max_levels.items()
            for source in LEVEL_SOURCES
        ]
        return pa.Table.from_pylist(rows, transition_schema)

    def annotate_week(week: pa.Table, levels: pa.Table) -> pa.Table:
        week, levels = week.sort_by("micros"), levels.sort_by("set_at")
        ts, low, high, close = (
            week[name].to_numpy() for name in ("micros", "low", "high", "close")
        )
        tables = []
        for period, keep in max_levels.items():
            columns = [week["symbol"], week["micros"], pa.repeat(period, len(ts))]
            for source in LEVEL_SOURCES:
                prices, added_at = _extract_levels(levels, ts, period, source)
                columns += _find_nearest_levels(
                    close,
                    prices,
                    added_at,
                    _compute_level_lifetimes(low, high, prices, added_at, keep)[0],
                )
            tables.append(
                pa.table(columns, names=["symbol", "micros", "period", *level_columns])
            )
        return pa.concat_tables(tables)

    def group_by_week(df: DataFrame):
        return spread(df, "week", "symbol", at_least=num_partitions).groupBy(
            "week", "symbol"
        )

    bars = materialize(
        bars.select(
            "symbol", "ts", "week", "day", "minute", "low", "high", "close", "volume"
        )
    )
    num_partitions = estimate_partitions(bars)
    bar_prices = bars.select(
        "week", "symbol", F.unix_micros("ts").alias("micros"), "low", "high", "close"
    )
    new_levels = explode_variants(
        points_of_control(bars, list(max_levels), partitions=num_partitions),
        ["week", "symbol", "period", "unix_micros(last_ts) AS set_at"],
        (
            {"source": f"'{source}'", "level": level}
            for source, level in LEVEL_SOURCES.items()
        ),
    )
    new_levels = materialize(new_levels.where(F.col("level").isNotNull()))

    transitions = (
        group_by_week(bar_prices)
        .cogroup(group_by_week(new_levels))
        .applyInArrow(summarize_week, _TRANSITION_SCHEMA)
    )
    initial_lists = fold_blocks(
        transitions,
        ["symbol", "period", "source"],
        {"inherited": _apply_weekly_transition},
        ArrayType(DoubleType()),
    )
    inherited = initial_lists.select(
        F.col("block").alias("week"),
        "symbol",
        "period",
        "source",
        F.posexplode("inherited").alias("age", "level"),
    )
    # Sort inherited levels before any real timestamp, preserving their list order.
    inherited = inherited.withColumn("set_at", F.col("age") - 2**62).drop("age")

    schema = "symbol string, micros bigint, period string, " + ", ".join(
        f"{name} double" for name in level_columns
    )
    nearest = (
        group_by_week(bar_prices)
        .cogroup(group_by_week(new_levels.unionByName(inherited)))
        .applyInArrow(annotate_week, schema)
    )
    return nearest.select(
        "symbol", F.timestamp_micros("micros").alias("ts"), "period", *level_columns
    )
