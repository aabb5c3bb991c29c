"""Simulate trades from entries: stop and target levels, exit resolution, fees and non-overlapping positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.feature_sets import FeatureSet
from tickloom.functions.paths import (
    PRICE_PATHS,
    between,
    earliest_event,
    find_first_touch,
    find_first_step,
    select_by_direction,
)
from tickloom.functions.windows import Formulas, lead
from tickloom.operators.frames import derive_once
from tickloom.operators.labels import percent_touches
from tickloom.operators.overlap import select_non_overlapping
from tickloom.operators.series import with_forward_paths


@dataclass(frozen=True)
class TradeRules:
    """Stop, target, time limit and fees for one setup. R is the distance from the entry to the initial stop."""

    stop_buffer_bps: float = 5.0
    min_risk_bps: float = 25.0
    max_risk_bps: float | None = 300.0
    """Entries that need a wider stop are skipped."""
    target_r: float | None = 1.5
    target_bps: float | None = None
    """Fixed target distance; overrides ``target_r``."""
    hold_bars: int = 240
    limit_entry: bool = False
    """Whether the entry is a limit order. It fills intrabar, so the stop can trigger on the entry bar."""
    maker_bps: float = 2.0
    """Fee for a limit order fill."""
    taker_bps: float = 6.5
    """Fee plus slippage for a market order fill."""
    partial_r: float | None = None
    """Partial take-profit target. Once it is hit, the stop moves to breakeven from the next bar."""
    partial_share: float = 0.5
    breakeven_r: float | None = None
    """Gain that moves the stop to breakeven from the next bar."""
    trail_r: float | None = None
    """Trailing stop distance, measured from the best price of earlier bars."""
    invalidation_bars: int = 0
    """Number of bars during which a close back through the entry's ``level`` exits the trade."""


def with_rules(entries: DataFrame, rules: Mapping[str, TradeRules]) -> DataFrame:
    """Add a ``rules`` struct for each entry's ``setup``, dropping entries whose setup has no rules."""
    field_types = {
        "hold_bars": "int",
        "invalidation_bars": "int",
        "limit_entry": "boolean",
    }

    def build_rule_column(name: str) -> Column:
        values = (
            F.when(F.col("setup") == setup, getattr(setup_rules, name))
            for setup, setup_rules in rules.items()
        )
        return F.coalesce(*values).cast(field_types.get(name, "double")).alias(name)

    matched = entries.filter(F.col("setup").isin(list(rules)))
    return matched.withColumn(
        "rules",
        F.struct(*(build_rule_column(field.name) for field in fields(TradeRules))),
    )


def with_risk(entries: DataFrame, buffered: Column | None = None) -> DataFrame:
    """Add ``risk``, the distance to a stop placed beyond ``stop_ref``, and a ``too_wide`` flag.

    ``entries`` comes from :func:`with_rules`. The stop buffer is a fraction of the ``buffered`` price,
    which defaults to ``stop_ref``.
    """
    entry = F.col("entry_price")
    stop_ref = F.col("stop_ref")
    rules = F.col("rules")
    stop = (
        stop_ref
        - F.col("direction")
        * (stop_ref if buffered is None else buffered)
        * rules["stop_buffer_bps"]
        / 1e4
    )
    return (
        entries.withColumn(
            "risk", F.greatest(F.abs(entry - stop), entry * rules["min_risk_bps"] / 1e4)
        )
        .withColumn("risk_bps", 1e4 * F.col("risk") / entry)
        .withColumn(
            "too_wide",
            F.coalesce(F.col("risk_bps") > rules["max_risk_bps"], F.lit(False)),
        )
    )


def _trailing_stop() -> Column:
    """Return the step and price level at which the trailing stop is hit, or null if it is never hit."""
    direction = F.col("direction")
    distance = F.col("rules.trail_r") * F.col("risk")

    def update_state(state: Column, bar: Column) -> Column:
        trailed_level = direction * F.greatest(
            direction * state["level"], direction * bar["favourable"] - distance
        )
        is_hit = direction * (bar["adverse"] - state["level"]) <= 0
        level = F.when(is_hit, state["level"]).otherwise(trailed_level)
        next_state = F.struct(
            (state["step"] + 1).alias("step"),
            level.alias("level"),
            is_hit.alias("found"),
        )
        return F.when(state["found"], state).otherwise(next_state)

    initial = F.struct(
        F.lit(0).alias("step"),
        F.col("stop").alias("level"),
        F.lit(False).alias("found"),
    )
    return F.aggregate(
        F.arrays_zip("favourable", "adverse"),
        initial,
        update_state,
        lambda acc: F.when(acc["found"], acc),
    )


def _exit_steps(paths: DataFrame) -> DataFrame:
    """Add the step of each trade event and select the earliest exit. Paths must start at the entry bar."""
    entry, direction, stop, rules = map(
        F.col, ("entry_price", "direction", "stop", "rules")
    )

    def price_at_r(multiple: Column | int) -> Column:
        return entry + direction * multiple * F.col("risk")

    def slice_holding_period(path: Column | str) -> Column:
        return between(path, 1, rules["hold_bars"] + 1)

    def find_target_step(level: Column) -> Column:
        return F.when(
            level.isNotNull(), find_first_touch("favourable", level, direction)
        )

    def is_invalidated(close: Column) -> Column:
        return direction * (close - F.col("level")) < 0

    stopped_on_entry = rules["limit_entry"] & (
        direction * (F.get(select_by_direction(-direction), 0) - stop) <= 0
    )
    bars_held, reason = earliest_event(
        {
            "stop": F.least("first_stop", "stop_at_entry", "trailed.step"),
            "target": F.col("target_step"),
            "invalidated": F.col("invalid_step"),
            "time": F.when(F.size("times") > rules["hold_bars"], rules["hold_bars"]),
        }
    )
    return derive_once(
        paths,
        {
            "stop": price_at_r(-1),
            "target": F.coalesce(
                entry * (1 + direction * rules["target_bps"] / 1e4),
                price_at_r(rules["target_r"]),
            ),
            "favourable": slice_holding_period(select_by_direction(direction)),
            "adverse": slice_holding_period(select_by_direction(-direction)),
        },
        {
            "first_stop": F.when(stopped_on_entry, 0).otherwise(
                find_first_touch("adverse", stop, -direction)
            ),
            "target_step": find_target_step(F.col("target")),
            "partial_step": find_target_step(price_at_r(rules["partial_r"])),
            "breakeven_step": find_target_step(price_at_r(rules["breakeven_r"])),
            "trailed": F.when(rules["trail_r"].isNotNull(), _trailing_stop()),
            "invalid_step": find_first_step(
                slice_holding_period("closes"),
                is_invalidated,
                until=rules["invalidation_bars"],
            ),
        },
        {
            "stop_at_entry": find_first_touch(
                "adverse", entry, -direction, F.least("partial_step", "breakeven_step")
            )
        },
        {"bars_held": bars_held, "exit_reason": F.coalesce(reason, F.lit("open"))},
    )


def _with_result(trades: DataFrame) -> DataFrame:
    """Add ``gain`` in price units and ``net_bps`` after fees, accounting for partial exits."""
    entry, direction, risk, rules = map(
        F.col, ("entry_price", "direction", "risk", "rules")
    )
    bars_held = F.col("bars_held")
    reason = F.col("exit_reason")
    partial = F.col("closed_early")
    stop_gain = F.greatest(
        -risk,
        F.when(F.col("stop_at_entry") == bars_held, 0.0),
        F.when(
            F.col("trailed.step") == bars_held,
            direction * (F.col("trailed.level") - entry),
        ),
    )
    final_gain = (
        F.when(reason == "stop", stop_gain)
        .when(reason == "target", direction * (F.col("target") - entry))
        .otherwise(direction * (F.get("closes", bars_held) - entry))
    )
    maker_fee = rules["maker_bps"]
    taker_fee = rules["taker_bps"]
    entry_fee = F.when(rules["limit_entry"], maker_fee).otherwise(taker_fee)
    fees = (
        entry_fee
        + partial * maker_fee
        + (1 - partial) * F.when(reason == "target", maker_fee).otherwise(taker_fee)
    )
    has_partial_exit = (
        F.col("partial_step") + (reason == "stop").cast("int") <= bars_held
    )
    return (
        trades.withColumn(
            "closed_early",
            F.when(has_partial_exit, rules["partial_share"]).otherwise(0.0),
        )
        .withColumn(
            "gain",
            partial * F.coalesce(rules["partial_r"], F.lit(0.0)) * risk
            + (1 - partial) * final_gain,
        )
        .withColumn("net_bps", 1e4 * F.col("gain") / entry - fees)
    )


def resolve_exits(entries: DataFrame, bars: DataFrame, max_hold_bars: int) -> DataFrame:
    """Add each entry's exit and result, independently of other trades.

    ``entries`` comes from :func:`with_risk` and has the entry bar's ``seq``. Within a bar, the order of
    precedence is stop, target, invalidation, then time limit. Trades without an exit are marked ``open``.
    """
    entry_columns = [name for name in entries.columns if name != "rules"]
    seq = F.col("seq")
    if "level" not in entry_columns:
        entries = entries.withColumn("level", F.lit(None).cast("double"))
    paths = with_forward_paths(
        entries.withColumn("seq", seq - 1), bars, max_hold_bars + 1, **PRICE_PATHS
    )
    return _with_result(_exit_steps(paths.withColumn("seq", seq + 1))).select(
        *entry_columns,
        "exit_reason",
        "gain",
        "net_bps",
        (seq + F.col("bars_held")).alias("exit_seq"),
        F.get("times", F.col("bars_held")).alias("exit_ts"),
    )


def simulate_sequential_trades(
    entries: DataFrame,
    bars: DataFrame,
    rules: Mapping[str, TradeRules],
    book_keys: Sequence[str] = ("symbol", "setup"),
) -> DataFrame:
    """Simulate non-overlapping trades per ``book_keys`` group, entering only after the previous trade's exit bar."""
    max_hold_bars = max(setup_rules.hold_bars for setup_rules in rules.values())
    resolved = resolve_exits(entries.filter(~F.col("too_wide")), bars, max_hold_bars)
    resolved = resolved.withColumn("free_from", F.col("exit_seq") + 1)
    return select_non_overlapping(
        resolved, book_keys, "seq", "free_from", max_hold_bars + 1
    ).drop("free_from")


def simulate_baseline_trades(
    bars: DataFrame,
    stop_bps: float = 25,
    target_bps: float = 37.5,
    hold_bars: int = 240,
    spacing_bars: int = 60,
) -> DataFrame:
    """Simulate a baseline of one long and one short book per symbol, each re-entering without a signal.

    A book enters at a close once its previous trade has exited and ``spacing_bars`` have passed since
    that trade's entry. Its final trade may still be open, with a null ``exit_reason``.
    """
    timeout = Formulas(
        [{"move_bps": f"1e4 * ({lead('close', hold_bars)} / close - 1)"}],
        lookahead=hold_bars,
    )
    distances = [stop_bps, target_bps]
    touches = percent_touches(
        bars, distances, distances, hold_bars, FeatureSet(timeout, timeout.names)
    )

    def build_trade(direction: int, favourable: str, adverse: str) -> Column:
        time_limit = F.when(F.col("move_bps").isNotNull(), hold_bars)
        bars_held, reason = earliest_event(
            {
                "stop": F.col(adverse)[0],
                "target": F.col(favourable)[1],
                "time": time_limit,
            }
        )
        barrier_bps = F.when(reason == "stop", -stop_bps).when(
            reason == "target", target_bps
        )
        return F.struct(
            F.lit(direction).alias("direction"),
            bars_held.alias("bars_held"),
            reason.alias("exit_reason"),
            barrier_bps.otherwise(direction * F.col("move_bps")).alias("gross_bps"),
            (
                F.col("seq")
                + F.when(bars_held < spacing_bars, spacing_bars).otherwise(bars_held)
            ).alias("free_from"),
        )

    trades = F.array(
        build_trade(1, "up_steps", "down_steps"),
        build_trade(-1, "down_steps", "up_steps"),
    )
    candidates = touches.select("symbol", "seq", F.inline(trades))
    max_span = max(hold_bars, spacing_bars)
    return select_non_overlapping(
        candidates, ["symbol", "direction"], "seq", "free_from", max_span
    ).drop("free_from")
