"""Reversal signals from failed bursts of one-sided aggressive order flow.

Every function takes numbered, materialized bars that already have the indicator columns from
:mod:`tickloom.functions.flow`, and returns one row per burst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import offset_by_bps
from tickloom.functions.paths import (
    PRICE_PATHS,
    between,
    earliest_event,
    find_first_touch,
    find_first_step,
    select_by_direction,
)
from tickloom.functions.running import previous_non_null
from tickloom.functions.windows import Formulas, lead
from tickloom.operators.frames import derive_once
from tickloom.operators.overlap import select_non_overlapping
from tickloom.operators.series import with_forward_paths

_PRICE_TOLERANCE = 1e-9
_FLOW_TOLERANCE = 1e-6

NEXT_BAR = Formulas([{"next_bar": lead("struct(ts, high, low, close)")}], lookahead=1)
"""The ``next_bar`` struct required by :func:`bubble_entries`."""

OPEN_INTEREST_ROSE = Formulas(
    [{"oi_rose": "coalesce(oi_close > _interest_before, false)"}],
    carried=[
        {"_interest_before": previous_non_null("IF(oi_close > 0, oi_close, NULL)")}
    ],
)
"""Whether open interest rose from its last known value, indicating new positions."""


def _signal_columns(side: Column) -> list[Column]:
    """Return columns for the bar at offset ``signal`` and the price extreme towards ``side`` up to that bar."""
    signal = F.col("signal")
    highest = F.greatest("high", F.array_max(between("highs", 0, signal)))
    lowest = F.least("low", F.array_min(between("lows", 0, signal)))
    return [
        (F.col("seq") + signal).alias("signal_seq"),
        F.get("times", signal - 1).alias("signal_ts"),
        F.get("closes", signal - 1).alias("entry_price"),
        F.when(signal.isNotNull(), F.when(side > 0, highest).otherwise(lowest)).alias(
            "stop_ref"
        ),
    ]


def bubble_entries(
    bars: DataFrame, bubble_col: str, mode: str = "confirm"
) -> DataFrame:
    """Return the trade entry signal for each bubble.

    ``confirm`` fades the bubble at the next close if that bar makes no new extreme. ``fade`` fades it
    immediately. ``follow`` enters in its direction immediately, with a stop at the bar's opposite extreme.
    """
    side = F.col(bubble_col)
    direction = {"confirm": -side, "fade": -side, "follow": side}[mode]
    if mode == "confirm":
        entry_bar, offset = F.col("next_bar"), 1
        is_new_extreme = F.when(side > 0, entry_bar["high"] > F.col("high")).otherwise(
            entry_bar["low"] < F.col("low")
        )
        status = (
            F.when(is_new_extreme, "void")
            .when(~is_new_extreme, "confirmed")
            .otherwise("open")
        )
    else:
        entry_bar, offset, status = F.struct("ts", "close"), 0, F.lit("confirmed")
    signal = {
        "signal_seq": F.col("seq") + offset,
        "signal_ts": entry_bar["ts"],
        "entry_price": entry_bar["close"],
    }
    return bars.filter(side != 0).select(
        "symbol",
        "seq",
        "ts",
        side.alias("side"),
        F.col(f"{bubble_col}_spike_strength").alias("strength"),
        direction.alias("direction"),
        status.alias("status"),
        select_by_direction(-direction, "high", "low").alias("stop_ref"),
        *(
            F.when(status == "confirmed", value).alias(name)
            for name, value in signal.items()
        ),
    )


def bubble_reclaims(
    bars: DataFrame, bubble_col: str, watch_bars: int = 8, level_col: str = "open"
) -> DataFrame:
    """Find each bubble's first close back through ``level_col``, searching no further than the next bubble."""
    bubbles = bars.filter(F.col(bubble_col) != 0).select(
        "symbol",
        "seq",
        "ts",
        "high",
        "low",
        F.col(bubble_col).alias("side"),
        F.col(level_col).alias("level"),
    )
    side = F.col("side")
    search_end = F.coalesce(
        find_first_step("bubbles", lambda flag: flag != 0), F.lit(watch_bars)
    )
    signals = derive_once(
        with_forward_paths(
            bubbles, bars, watch_bars, **PRICE_PATHS, bubbles=bubble_col
        ),
        {
            "signal": find_first_step(
                "closes",
                lambda close: side * (F.col("level") - close) > 0,
                until=search_end,
            )
        },
    )
    return signals.select(
        "symbol",
        "seq",
        "ts",
        "side",
        "level",
        (-side).alias("direction"),
        *_signal_columns(side),
    )


def bubble_resolutions(
    bars: DataFrame,
    bubble_col: str,
    watch_bars: int = 3,
    away_bps: float = 10,
    through_bps: float = 1,
    retest_bars: int = 240,
) -> DataFrame:
    """Classify each tracked bubble's outcome, such as absorbed, unresolved, or continued and then retested.

    One bubble is tracked per symbol at a time, and a new bubble replaces it. The exception is a bubble on
    the same bar that continued or clustered with the tracked one, which is not tracked itself.
    """
    bubbles = bars.filter(F.col(bubble_col) != 0).select(
        "symbol",
        "seq",
        "ts",
        F.col(bubble_col).alias("side"),
        select_by_direction(F.col(bubble_col), "high", "low").alias("extreme"),
        ((F.col("high") + F.col("low")) / 2).alias("middle"),
    )
    side, extreme, midpoint, decision_step, verdict = map(
        F.col, ("side", "extreme", "middle", "decided", "verdict")
    )
    continued_step, consumed_step, successor_step = map(
        F.col, ("continued", "consumed", "successor")
    )
    cluster_flags = F.zip_with(
        F.slice("spikes", 1, F.size("extends")),
        "extends",
        lambda spike, is_new_extreme: (spike == side) & ~is_new_extreme,
    )
    last_inside_step = F.coalesce(
        find_first_step("extends", lambda is_new_extreme: is_new_extreme) - 1,
        F.lit(watch_bars),
    )
    decision_step_expr, verdict_expr = earliest_event(
        {
            "continued": find_first_touch(
                "closes", offset_by_bps(extreme, side, away_bps), side, until=watch_bars
            ),
            "cluster": find_first_step(cluster_flags, lambda is_cluster: is_cluster),
            "absorbed": find_first_step(
                "closes",
                lambda close: side * (midpoint - close) > _PRICE_TOLERANCE,
                until=last_inside_step,
            ),
            "unresolved": F.when(F.size("times") >= watch_bars, watch_bars),
        }
    )
    retest_level = offset_by_bps(extreme, -side, through_bps)
    end_step, end_status = earliest_event(
        {
            "absorbed": F.when(verdict.isin("cluster", "absorbed"), decision_step),
            "unresolved": F.when(verdict == "unresolved", decision_step),
            "retested": F.col("retest"),
            "expired": F.when(
                F.size("times") > continued_step + retest_bars,
                continued_step + retest_bars + 1,
            ),
            "replaced": successor_step,
        }
    )
    successor_flags = F.transform(
        "bubbles", lambda flag, index: (flag != 0) & (index + 1 != consumed_step)
    )
    paths = with_forward_paths(
        bubbles,
        bars,
        watch_bars + retest_bars + 1,
        **PRICE_PATHS,
        bubbles=bubble_col,
        spikes=f"{bubble_col}_spike",
    )
    outcomes = derive_once(
        paths,
        {
            "extends": F.transform(
                between(select_by_direction(side), 0, watch_bars),
                lambda price: side * (price - extreme) > 0,
            )
        },
        {"decided": decision_step_expr, "verdict": verdict_expr},
        {
            "continued": F.when(verdict == "continued", decision_step),
            "consumed": F.when(
                verdict.isin("continued", "cluster"), decision_step
            ).otherwise(0),
        },
        {
            "retest": find_first_touch(
                select_by_direction(-side),
                retest_level,
                -side,
                continued_step,
                continued_step + retest_bars,
            ),
            "successor": find_first_step(
                successor_flags, lambda is_successor: is_successor
            ),
        },
    ).select(
        "symbol",
        "seq",
        "ts",
        "side",
        F.when(successor_step < continued_step, None)
        .otherwise(F.get("times", continued_step - 1))
        .alias("continued_ts"),
        F.get("times", end_step - 1).alias("end_ts"),
        F.coalesce(end_status, F.lit("open")).alias("status"),
        (F.col("seq") + F.least(successor_step, consumed_step + 1)).alias("free_from"),
    )
    return select_non_overlapping(
        outcomes, ["symbol"], "seq", "free_from", watch_bars + 1
    ).drop("free_from")


def branch_entries(bars: DataFrame, bubble_col: str) -> DataFrame:
    """Return the entry for each resolved bubble, with the entry bar's ``seq`` and the entry type in ``setup``.

    A ``continuation`` follows the bubble at the retest of its extreme, with a stop at the opposite extreme. An
    ``absorption`` fades it at the close, with a stop beyond both the bubble bar and the entry bar.
    """
    side = F.col("side")
    is_continuation = F.col("status") == "retested"
    bubble_bars = bars.filter(F.col(bubble_col) != 0).select(
        "symbol",
        "ts",
        F.col("high").alias("bubble_high"),
        F.col("low").alias("bubble_low"),
    )
    extreme, opposite_extreme = (
        select_by_direction(sign, "bubble_high", "bubble_low") for sign in (side, -side)
    )
    absorption_stop = side * F.greatest(
        side * extreme, side * select_by_direction(side, "high", "low")
    )
    return (
        bubble_resolutions(bars, bubble_col)
        .filter(F.col("status").isin("retested", "absorbed"))
        .drop("seq")
        .join(bubble_bars, ["symbol", "ts"])
        .join(
            bars.select(
                "symbol", F.col("ts").alias("end_ts"), "seq", "high", "low", "close"
            ),
            ["symbol", "end_ts"],
        )
        .select(
            "symbol",
            "seq",
            F.col("end_ts").alias("entry_ts"),
            F.when(is_continuation, "continuation")
            .otherwise("absorption")
            .alias("setup"),
            F.when(is_continuation, side).otherwise(-side).alias("direction"),
            F.when(is_continuation, extreme)
            .otherwise(F.col("close"))
            .alias("entry_price"),
            F.when(is_continuation, opposite_extreme)
            .otherwise(absorption_stop)
            .alias("stop_ref"),
        )
    )


def trapped_traders(
    bars: DataFrame,
    recovery_ratio: float = 0.5,
    watch_bars: int = 240,
    min_delta_share: float = 0.0,
    beyond_bar: bool = False,
) -> DataFrame:
    """For each ``heavy`` one-sided bar, find the first later bar on which its aggressors are at a loss.

    The signal requires a close past the bar's midpoint (its far end with ``beyond_bar``) while cumulative delta
    has retraced from its extreme by ``recovery_ratio`` times the bar's delta. The search stops at the next trap.
    """
    delta = F.col("delta")
    direction = F.col("direction")
    is_trap = (
        F.col("heavy")
        & (delta != 0)
        & (F.abs(delta) >= min_delta_share * F.col("volume"))
    )
    traps = (
        bars.filter(is_trap)
        .select(
            "symbol",
            "seq",
            F.col("ts").alias("trap_ts"),
            "high",
            "low",
            "delta",
            "oi_rose",
        )
        .withColumn("direction", -F.signum(delta).cast("int"))
        .withColumn(
            "level",
            (
                select_by_direction(direction, "high", "low")
                if beyond_bar
                else (F.col("high") + F.col("low")) / 2
            ),
        )
    )

    def update_state(state: Column, bar: Column) -> Column:
        recovered = F.greatest(
            state["recovered"] + direction * bar["deltas"], F.lit(0.0)
        )
        is_past_level = direction * (bar["closes"] - F.col("level")) > _PRICE_TOLERANCE
        is_triggered = is_past_level & (
            recovered >= recovery_ratio * F.abs(delta) - _FLOW_TOLERANCE
        )
        next_state = F.struct(
            (state["step"] + 1).alias("step"),
            recovered.alias("recovered"),
            is_triggered.alias("found"),
        )
        return F.when(state["found"], state).otherwise(next_state)

    search_end = F.coalesce(
        find_first_step("traps", lambda is_next_trap: is_next_trap), F.lit(watch_bars)
    )
    initial_state = F.struct(
        F.lit(0).alias("step"),
        F.lit(0.0).alias("recovered"),
        F.lit(False).alias("found"),
    )
    candidates = between(F.arrays_zip("closes", "deltas"), 0, search_end)
    signal = F.aggregate(
        candidates,
        initial_state,
        update_state,
        lambda state: F.when(state["found"], state["step"]),
    )
    signals = derive_once(
        with_forward_paths(
            traps, bars, watch_bars, **PRICE_PATHS, deltas="delta", traps=is_trap
        ),
        {"signal": signal},
    )
    return signals.select(
        "symbol",
        "seq",
        "trap_ts",
        "direction",
        "level",
        "oi_rose",
        *_signal_columns(-direction),
    )
