"""Opening-range breakouts: candles, entries and exits for a full parameter grid at once.

A trading day has at most 390 bars, so each day is collected into one row and searched with array functions.
Exits are resolved once per distinct entry, then exploded to the configurations that share that entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.numeric import ticks
from tickloom.functions.paths import (
    earliest_event,
    find_first_touch,
    select_by_direction,
)
from tickloom.operators.cleaning import PRICES, filter_session
from tickloom.operators.frames import derive_once, estimate_partitions, spread

_MARKET_OPEN_MINUTE = clock.minutes(clock.MARKET_OPEN)
_DAY_KEYS = ["symbol", "trade_date"]
_ROWS_PER_DAY = 1000
"""Approximate size of one day's arrays and entries in narrow rows, used to estimate partition counts."""
_CANDLE_MINUTES = 5
_FILTERS = ("volume_filter", "morning_only", "sides")


@dataclass(frozen=True)
class BreakoutGrid:
    """The values to try for each parameter; every combination is one configuration."""

    or_minutes: Sequence[int] = (5, 15, 30)
    entry_rule: Sequence[str] = ("next_open", "retest")
    stop_rule: Sequence[str] = ("level_20", "level_40", "opposite")
    """``level_<ticks>`` behind the breakout level, or the ``opposite`` side of the range."""
    target_rule: Sequence[str] = ("1.5R", "2R", "3R", "partial", "prev_day")
    """``<multiple>R`` of the risk, half at 2R and half at 4R, or the previous day's high or low."""
    false_exit: Sequence[bool] = (True, False)
    volume_filter: Sequence[bool] = (True, False)
    morning_only: Sequence[bool] = (True, False)
    sides: Sequence[str] = ("both", "long", "short")


PARAMETERS = tuple(field.name for field in fields(BreakoutGrid))


@dataclass(frozen=True)
class BreakoutRules:
    """Settings shared by all configurations. Times are in New York local time."""

    min_day_bars: int = 60
    latest_first_bar: str = "09:35"
    min_range_coverage: float = 0.8
    morning: tuple[str, str] = ("09:45", "11:30")
    afternoon: tuple[str, str] = ("13:00", "15:30")
    flat_time: str = "15:55"
    volume_days: int = 20
    min_volume_days: int = 5
    retest_minutes: int = 30
    min_risk_ticks: int = 4
    false_exit_candles: int = 2
    cost_ticks: float = 2.0
    test_months: int = 12
    validation_months: int = 12


def collect_complete_days(
    bars: DataFrame, rules: BreakoutRules = BreakoutRules()
) -> DataFrame:
    """Collect each day's regular-hours ``bars`` into a sorted array, dropping days with too few bars or a late start."""
    session_bars = filter_session(bars).select(
        *_DAY_KEYS, "minute", "open", "high", "low", "close", "volume"
    )
    days = (
        spread(session_bars, *_DAY_KEYS)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", *PRICES, "volume"))).alias(
                "bars"
            ),
            F.max("high").alias("day_high"),
            F.min("low").alias("day_low"),
        )
    )
    starts_on_time = F.col("bars")[0]["minute"] <= clock.minutes(rules.latest_first_bar)
    return days.filter((F.size("bars") >= rules.min_day_bars) & starts_on_time)


def _build_daily_context(
    days: DataFrame, or_minutes: Sequence[int], rules: BreakoutRules
) -> DataFrame:
    """Return each day's opening ``ranges``, ``day_no`` and ``period``, and the previous day's high and low."""

    def build_opening_range(minutes: int) -> Column:
        opening_bars = F.filter(
            F.slice("bars", 1, minutes),
            lambda bar: bar["minute"] < _MARKET_OPEN_MINUTE + minutes,
        )
        return F.struct(
            F.lit(minutes).alias("or_minutes"),
            F.array_max(opening_bars["high"]).alias("or_high"),
            F.array_min(opening_bars["low"]).alias("or_low"),
            (
                F.size(opening_bars) >= round(rules.min_range_coverage * minutes, 9)
            ).alias("covered"),
        )

    def is_within_last(months: int) -> Column:
        return F.col("trade_date") >= F.add_months(
            F.max("trade_date").over(Window.partitionBy("symbol")), -months
        )

    date_window = Window.partitionBy("symbol").orderBy("trade_date")
    period = (
        F.when(is_within_last(rules.test_months), "test")
        .when(is_within_last(rules.test_months + rules.validation_months), "validation")
        .otherwise("optimization")
    )
    return days.select(
        *_DAY_KEYS,
        "day_high",
        "day_low",
        F.array(*map(build_opening_range, or_minutes)).alias("ranges"),
    ).select(
        *_DAY_KEYS,
        "ranges",
        F.row_number().over(date_window).alias("day_no"),
        F.lag("day_high").over(date_window).alias("prev_high"),
        F.lag("day_low").over(date_window).alias("prev_low"),
        period.alias("period"),
    )


def breakout_candles(
    days: DataFrame, or_minutes: Sequence[int], rules: BreakoutRules = BreakoutRules()
) -> DataFrame:
    """Return five-minute candles that close outside an opening range during the entry hours.

    ``volume_ok`` is true if volume exceeds the recent average for that time of day, or if there is too
    little history. ``next_bar`` is the 1-based index in the day's ``bars`` of the first bar after the candle.
    """

    def ends_within(hours: tuple[str, str]) -> Column:
        return F.col("end_minute").between(*map(clock.minutes, hours))

    minute = F.col("bar.minute")
    close = F.col("close")
    volume = F.col("volume")
    lookback = (
        Window.partitionBy("end_minute", "symbol")
        .orderBy("day_no")
        .rangeBetween(-rules.volume_days, -1)
    )
    volume_ok = (F.count("*").over(lookback) < rules.min_volume_days) | (
        volume > F.avg(volume).over(lookback)
    )
    candles = (
        days.select(*_DAY_KEYS, F.posexplode("bars").alias("place", "bar"))
        .groupBy(
            *_DAY_KEYS,
            (minute - minute % _CANDLE_MINUTES + _CANDLE_MINUTES).alias("end_minute"),
        )
        .agg(
            F.max_by("bar.close", "place").alias("close"),
            F.sum("bar.volume").alias("volume"),
            (F.max("place") + 2).alias("next_bar"),
        )
        .filter(ends_within(rules.morning) | ends_within(rules.afternoon))
        .join(_build_daily_context(days, or_minutes, rules), _DAY_KEYS, "left")
        .withColumn("volume_ok", volume_ok)
        .select("*", F.inline("ranges"))
        .withColumn(
            "direction",
            F.when(close > F.col("or_high"), 1)
            .when(close < F.col("or_low"), -1)
            .otherwise(0),
        )
        .withColumn("morning", ends_within(rules.morning))
        .withColumn(
            "candle_end", clock.at_local_time("trade_date", F.col("end_minute"))
        )
    )
    is_after_range = F.col(
        "end_minute"
    ) - _CANDLE_MINUTES >= _MARKET_OPEN_MINUTE + F.col("or_minutes")
    candles = candles.filter(
        F.col("covered") & is_after_range & (F.col("direction") != 0)
    )
    return candles.drop("ranges", "covered", "day_no", "volume")


def build_daily_tick_arrays(
    days: DataFrame, rules: BreakoutRules = BreakoutRules()
) -> DataFrame:
    """Return each day's prices before ``flat_time`` as tick arrays. ``days`` needs ``tick_size`` and ``tick_value``."""
    flat_minute = clock.minutes(rules.flat_time)
    return days.withColumn(
        "usable", F.filter("bars", lambda bar: bar["minute"] < flat_minute)
    ).select(
        *_DAY_KEYS,
        "tick_size",
        "tick_value",
        F.col("usable.minute").alias("minutes"),
        *(
            F.transform(F.col("usable")[price], ticks).alias(f"{price}s")
            for price in PRICES
        ),
    )


def _join_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Sort-merge join the daily arrays, which are as large as the bar table and must never be broadcast."""
    num_partitions = estimate_partitions(days, weight=_ROWS_PER_DAY)
    return df.join(
        spread(days, *_DAY_KEYS, at_least=num_partitions).hint("merge"), _DAY_KEYS
    )


def breakout_entries(
    candles: DataFrame,
    days: DataFrame,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Return each candle's entry price and risk in ticks for every entry and stop rule that produces a trade.

    ``days`` comes from :func:`build_daily_tick_arrays`. A retest is a limit order at the breakout level,
    which fills only if price trades a tick through it.
    """
    candle_cols = [
        *_DAY_KEYS,
        "or_minutes",
        "candle_end",
        "direction",
        "morning",
        "volume_ok",
        "period",
    ]
    direction, level, step, end_minute = map(
        F.col, ("direction", "level", "step", "end_minute")
    )
    entry_slice = F.col("next_bar"), rules.retest_minutes + 1
    candidates = _join_days(candles, days).select(
        *candle_cols,
        "end_minute",
        "next_bar",
        ticks(select_by_direction(direction, "or_high", "or_low")).alias("level"),
        ticks(select_by_direction(-direction, "or_high", "or_low")).alias("opposite"),
        ticks(select_by_direction(direction, "prev_high", "prev_low")).alias(
            "prev_extreme"
        ),
        ticks(select_by_direction(-direction, "prev_high", "prev_low")).alias(
            "prev_opposite"
        ),
        F.slice("minutes", *entry_slice).alias("minutes"),
        F.slice("opens", *entry_slice).alias("opens"),
        F.slice(select_by_direction(-direction), *entry_slice).alias("adverse"),
    )
    last_retest_step = F.size(
        F.filter("minutes", lambda minute: minute <= end_minute + rules.retest_minutes)
    )
    steps = {
        "next_open": F.lit(1),
        "retest": find_first_touch(
            "adverse", level - direction, -direction, until=last_retest_step
        ),
    }
    fills = (
        F.struct(F.lit(rule).alias("entry_rule"), steps[rule].alias("step"))
        for rule in grid.entry_rule
    )
    open_ticks = F.get("opens", step - 1)
    fills_at_level = (F.col("entry_rule") == "retest") & (
        direction * (open_ticks - level) > 0
    )

    def build_stop_risk(rule: str) -> Column:
        stop = (
            F.col("opposite")
            if rule == "opposite"
            else level - direction * int(rule.removeprefix("level_"))
        )
        return F.struct(
            F.lit(rule).alias("stop_rule"),
            (direction * (F.col("entry_ticks") - stop)).alias("risk_ticks"),
        )

    return (
        candidates.select("*", F.inline(F.array(*fills)))
        .filter(step <= F.size("opens"))
        .select(
            *candle_cols,
            "level",
            "opposite",
            "prev_extreme",
            "prev_opposite",
            "entry_rule",
            (F.col("next_bar") + step - 1).alias("entry_bar"),
            clock.plus_minutes(
                "candle_end", F.get("minutes", step - 1) - end_minute
            ).alias("entry_ts"),
            F.when(fills_at_level, level).otherwise(open_ticks).alias("entry_ticks"),
        )
        .select("*", F.inline(F.array(*map(build_stop_risk, grid.stop_rule))))
        .filter(F.col("risk_ticks") >= rules.min_risk_ticks)
    )


def _select_first_daily_entries(entries: DataFrame, grid: BreakoutGrid) -> DataFrame:
    """Keep each day's first entry per filter combination, listing the matching combinations in ``filters``."""
    side_conditions = {
        "both": F.lit(True),
        "long": F.col("direction") == 1,
        "short": F.col("direction") == -1,
    }
    rule_window = Window.partitionBy(
        *_DAY_KEYS, "or_minutes", "entry_rule", "stop_rule"
    )
    candle_end = F.col("candle_end")

    def tag_first_entry(volume_filter: bool, morning_only: bool, sides: str) -> Column:
        is_match = (
            side_conditions[sides]
            & (F.col("volume_ok") | (not volume_filter))
            & (F.col("morning") | (not morning_only))
        )
        settings = (
            F.lit(value).alias(name)
            for name, value in zip(_FILTERS, (volume_filter, morning_only, sides))
        )
        return F.when(
            candle_end == F.min(F.when(is_match, candle_end)).over(rule_window),
            F.struct(*settings),
        )

    tags = (
        tag_first_entry(*combination)
        for combination in product(grid.volume_filter, grid.morning_only, grid.sides)
    )
    tagged_entries = derive_once(
        entries.withColumn("_choices", F.array(*tags)),
        {"filters": F.array_compact("_choices")},
    )
    return tagged_entries.filter(F.size("filters") > 0).drop("_choices")


def _target_distance(rule: str) -> Column:
    risk = F.col("risk_ticks")
    prev_distance = F.col("prev_distance")
    if rule == "prev_day":
        return F.when(prev_distance >= risk, prev_distance).otherwise(2.0 * risk)
    return float(rule.removesuffix("R")) * risk


def _paths_from_entry(
    entries: DataFrame, days: DataFrame, rules: BreakoutRules
) -> DataFrame:
    """Add each entry's price path for the rest of the day, indexed from the entry bar."""
    direction = F.col("direction")
    entry_bar = F.col("entry_bar")
    entry = F.col("entry_ticks")
    num_bars = F.size("minutes")
    num_early_bars = rules.false_exit_candles * _CANDLE_MINUTES + 1
    return _join_days(entries, days).select(
        *entries.columns,
        "tick_value",
        F.slice(select_by_direction(direction), entry_bar, num_bars).alias(
            "favourable"
        ),
        F.slice(select_by_direction(-direction), entry_bar, num_bars).alias("adverse"),
        F.slice("minutes", entry_bar, num_bars).alias("minutes"),
        F.slice("minutes", entry_bar, num_early_bars).alias("early_minutes"),
        F.slice("closes", entry_bar, num_early_bars).alias("early_closes"),
        (num_bars - entry_bar + 1).alias("last_step"),
        (direction * (F.element_at("closes", -1) - entry)).alias("closing_gain"),
        (direction * (F.col("prev_extreme") - entry)).alias("prev_distance"),
    )


def _exit_steps(
    paths: DataFrame, target_rules: Sequence[str], rules: BreakoutRules
) -> DataFrame:
    """Return one row per entry and target rule, with the step at which each exit condition first triggers."""
    direction = F.col("direction")
    entry = F.col("entry_ticks")
    risk = F.col("risk_ticks")
    until_stop = F.coalesce("stop_step", "last_step")
    after_fill = (F.col("entry_rule") == "retest").cast("int")

    def find_target_step(distance: Column, after: Column) -> Column:
        return find_first_touch(
            "favourable",
            entry + direction * F.ceil(distance + 1),
            direction,
            after,
            until_stop,
        )

    def is_candle_end(step: Column) -> Column:
        current_candle, next_candle = (
            F.floor(F.get("early_minutes", index) / _CANDLE_MINUTES)
            for index in (step - 1, step)
        )
        return ~current_candle.eqNullSafe(next_candle)

    def closes_inside_range(step: Column) -> Column:
        return direction * (F.get("early_closes", step - 1) - F.col("level")) < 0

    # A partial exit closes its first half at 2R, so it reuses the 2R target search.
    first_targets = {rule: "2R" if rule == "partial" else rule for rule in target_rules}
    step_cols = {
        target: f"target_{i}"
        for i, target in enumerate(dict.fromkeys([*first_targets.values(), "2R"]))
    }
    early_steps = F.sequence(F.lit(1), F.size("early_minutes"))
    candle_ends = F.slice(
        F.filter(early_steps, is_candle_end), 1, rules.false_exit_candles
    )
    partial_exit_step = F.col(step_cols["2R"])
    paths_with_steps = derive_once(
        paths,
        {
            "stop_step": find_first_touch(
                "adverse", entry - direction * risk, -direction
            ),
            "false_step": F.get(F.filter(candle_ends, closes_inside_range), 0),
        },
        {
            step_col: find_target_step(_target_distance(target), after_fill)
            for target, step_col in step_cols.items()
        },
        {
            "runner_stop": find_first_touch(
                "adverse", entry, -direction, partial_exit_step, until_stop
            ),
            "runner_target": find_target_step(4 * risk, partial_exit_step),
        },
    )
    targets = (
        F.struct(
            F.lit(rule).alias("target_rule"),
            _target_distance(target).alias("target_gain"),
            F.col(step_cols[target]).alias("target_step"),
        )
        for rule, target in first_targets.items()
    )
    return paths_with_steps.select("*", F.inline(F.array(*targets)))


def _with_outcome(steps: DataFrame, cost_ticks: float) -> DataFrame:
    """Add the exit reason, step and net P&L, given the output of :func:`_exit_steps` and a ``false_exit`` column."""
    risk = F.col("risk_ticks")
    target_gain = F.col("target_gain")
    closing_gain = F.col("closing_gain")
    first_step, first_reason = earliest_event(
        {
            "stop": F.col("stop_step"),
            "target": F.col("target_step"),
            "false_breakout": F.when(F.col("false_exit"), F.col("false_step")),
            "flat_eod": F.col("last_step"),
        }
    )
    runner_step, runner_reason = earliest_event(
        {
            "stop": F.col("runner_stop"),
            "target": F.col("runner_target"),
            "flat_eod": F.col("last_step"),
        }
    )
    first_leg = F.col("first_leg")
    runner = F.col("runner")
    false_breakout_gain = F.col("direction") * (
        F.get("early_closes", F.col("false_step") - 1) - F.col("entry_ticks")
    )
    first_gain = (
        F.when(first_leg == "stop", -risk)
        .when(first_leg == "target", target_gain)
        .when(first_leg == "false_breakout", false_breakout_gain)
        .otherwise(closing_gain)
    )
    runner_gain = (
        F.when(runner == "stop", 0)
        .when(runner == "target", 4 * risk)
        .otherwise(closing_gain)
    )
    has_runner = (F.col("target_rule") == "partial") & (first_leg == "target")
    return (
        steps.withColumns({"first_leg": first_reason, "runner": runner_reason})
        .withColumn("exit_reason", F.when(has_runner, runner).otherwise(first_leg))
        .withColumn("exit_step", F.when(has_runner, runner_step).otherwise(first_step))
        .withColumn(
            "net_ticks",
            F.when(has_runner, (target_gain + runner_gain) / 2).otherwise(first_gain)
            - cost_ticks,
        )
        .withColumn("money", F.col("net_ticks") * F.col("tick_value"))
    )


def resolve_exits(
    entries: DataFrame,
    days: DataFrame,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Resolve each entry's exit for every ``target_rule`` and ``false_exit`` in the grid, ignoring other trades.

    Within a bar the stop takes precedence over the target, which must be exceeded by a tick. A false breakout
    is an early candle that closes back inside the range. Remaining positions are closed at the end of the day.
    """
    steps = _exit_steps(
        _paths_from_entry(entries, days, rules), grid.target_rule, rules
    )
    trades = _with_outcome(
        steps.withColumn("false_exit", F.explode(F.lit(list(grid.false_exit)))),
        rules.cost_ticks,
    )
    minutes_held = F.element_at("minutes", F.col("exit_step")) - F.col("minutes")[0]
    return trades.select(
        *entries.columns,
        "tick_value",
        "target_rule",
        "false_exit",
        "exit_reason",
        "net_ticks",
        "money",
        (F.col("entry_bar") + F.col("exit_step") - 1).alias("exit_bar"),
        F.timestamp_seconds(F.unix_seconds("entry_ts") + 60 * minutes_held).alias(
            "exit_ts"
        ),
    )


def select_distinct_trades(
    entries: DataFrame,
    days: DataFrame,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Return each trade taken by any configuration, with the ``filters`` under which it is the day's first."""
    return resolve_exits(_select_first_daily_entries(entries, grid), days, grid, rules)


def explode_configurations(trades: DataFrame) -> DataFrame:
    """Explode the output of :func:`select_distinct_trades` into one row per configuration and day."""
    return trades.select("*", F.inline("filters")).drop("filters")
