"""Forward-looking labels for each bar: future prices and first-touch barrier outcomes.

The three barrier labels differ in how they handle a bar that touches both barriers and a horizon that
ends without a touch. Each can also compute a feature set, so building samples needs no extra join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import indicators
from tickloom.functions.feature_sets import NO_FEATURES, FeatureSet
from tickloom.functions.numeric import bps_multiplier, literal
from tickloom.functions.paths import earliest_event
from tickloom.functions.windows import Formulas, Rolling, Touch, lag, lead, next_value
from tickloom.operators.cleaning import PRICES
from tickloom.operators.series import BY_BAR_NO, BY_MINUTE, SeriesSpec, with_formulas

TOUCH_TOLERANCE = 1e-9
"""Floating-point tolerance for touching a barrier that is not a whole number of ticks."""


def future_closes(horizons: Sequence[int]) -> Formulas:
    """Build formulas for ``close_in_<horizon>``, the close that many bars ahead, or null past the series end."""
    return Formulas(
        [{f"close_in_{h}": lead("close", h) for h in horizons}], lookahead=max(horizons)
    )


def close_at_horizon(horizons: Sequence[int]) -> str:
    """Build a SQL expression selecting the :func:`future_closes` column that matches the row's ``horizon``."""
    return (
        "CASE horizon "
        + " ".join(f"WHEN {h} THEN close_in_{h}" for h in horizons)
        + " END"
    )


def horizon_targets(
    bars: DataFrame, horizons: Sequence[int], series: SeriesSpec = BY_MINUTE
) -> DataFrame:
    """Compute the future close, forward return and direction (null if unchanged) per bar and horizon."""
    future_timestamps = Formulas([{f"ts_in_{h}": lead("ts", h) for h in horizons}])
    targets = (
        F.struct(
            F.lit(h).alias("horizon"),
            F.col(f"ts_in_{h}").alias("target_ts"),
            F.col(f"close_in_{h}").alias("target_close"),
        )
        for h in horizons
    )
    close = F.col("close")
    target_close = F.col("target_close")
    return (
        with_formulas(bars, future_closes(horizons) + future_timestamps, series)
        .select(*bars.columns, F.inline(F.array(*targets)))
        .withColumn("return_pct", F.try_divide(100 * (target_close - close), close))
        .withColumn("went_up", F.when(target_close != close, target_close > close))
    )


def first_barrier_direction(up_step: Column, down_step: Column, horizon: int) -> Column:
    """Return true if the upper barrier is touched first within the horizon, false if the lower is, else null."""
    up, down = (F.least(step, F.lit(horizon + 1)) for step in (up_step, down_step))
    return F.when(up != down, up < down)


@dataclass(frozen=True)
class BarrierSetup:
    """Configuration for barrier distances, in ticks, and for which bars are eligible for labelling."""

    horizons: Sequence[int] = (10, 30)
    sizing: str = "volatility"
    """The unit of ``size``: ``volatility``, ``atr``, ``percent`` or ``fixed``."""
    size: float = 1.0
    min_ticks: int = 100
    sizing_bars: int = 60
    warmup_bars: int = 200
    max_gap_minutes: float = 45

    def unit(self) -> Formulas:
        """Build formulas for ``_unit``, the base distance used to size the barriers."""
        if self.sizing == "volatility":
            stddev = Rolling("sd", "_change", self.sizing_bars)
            return Formulas(
                [{"_change": f"close - {lag('close')}"}, {"_unit": stddev}],
                self.sizing_bars,
            )
        if self.sizing == "atr":
            return indicators.atr([self.sizing_bars]).then(
                {"_unit": f"atr_{self.sizing_bars}"}
            )
        return Formulas(
            [{"_unit": {"percent": "close / 100", "fixed": "1D"}[self.sizing]}]
        )

    def distance(self, horizon: int) -> str:
        """Build the SQL expression for the barrier distance; volatility scales with the square root of the horizon."""
        scaling = f" * sqrt({horizon})" if self.sizing == "volatility" else ""
        return f"greatest({self.min_ticks}, bigint(rint({literal(float(self.size))} * _unit{scaling})))"


def barrier_outcomes(
    bars: DataFrame,
    setup: BarrierSetup = BarrierSetup(),
    series: SeriesSpec = BY_BAR_NO,
    features: FeatureSet = NO_FEATURES,
) -> DataFrame:
    """Compute the outcomes of a long and a short trade entered at the close, per bar and horizon.

    ``bars`` requires ``tick_size``. A target must be exceeded by one tick, while a stop only needs a touch
    and takes precedence within a bar. Warm-up bars and horizons that cross a gap or the end of the series
    are dropped. ``features`` are computed on prices in integer ticks.
    """
    max_horizon = max(setup.horizons)
    seconds_to_next = f"(unix_micros({lead('ts')}) - unix_micros(ts)) / 1e6"
    is_last_before_gap = (
        f"coalesce({seconds_to_next} > {60 * setup.max_gap_minutes}, true)"
    )
    forward_exprs = {
        "clear_bars": f"{next_value(f'IF({is_last_before_gap}, seq, NULL)')} - seq",
        **{f"move_{h}": f"{lead('close', h)} - close" for h in setup.horizons},
    }
    sizes = {f"barrier_{h}": setup.distance(h) for h in setup.horizons}
    sizes["is_warm"] = f"seq >= {setup.warmup_bars} AND _unit IS NOT NULL"
    touches = {
        f"{side}_{touch_type}_{h}": Touch(
            f"close {sign} (barrier_{h} + {extra_ticks})", h, side == "up"
        )
        for h in setup.horizons
        for side, sign in (("up", "+"), ("down", "-"))
        for touch_type, extra_ticks in (("reached", 0), ("passed", 1))
    }
    formulas = (
        setup.unit().then(sizes, touches)
        + Formulas([forward_exprs], lookahead=max_horizon)
        + features.formulas
    )
    scaled_bars = bars.withColumns(
        {
            price: F.rint(F.col(price) / F.col("tick_size")).cast("long")
            for price in PRICES
        }
    )
    touch_steps = with_formulas(scaled_bars, formulas, series).filter(F.col("is_warm"))
    base_cols = ["symbol", *series.order, "seq", *features.columns]

    def build_trade_columns(
        prefix: str, sign: int, target_side: str, stop_side: str, h: int
    ) -> list[Column]:
        barrier = F.col(f"barrier_{h}")
        move = F.col(f"move_{h}")
        stop_step = F.col(f"{stop_side}_reached_{h}")
        target_step = F.col(f"{target_side}_passed_{h}")
        bars_held, exit_reason = earliest_event(
            {"stop": stop_step, "target": target_step, "time": F.lit(h)}
        )
        pnl = (
            F.when(bars_held == stop_step, -barrier)
            .when(bars_held == target_step, barrier)
            .otherwise(sign * move)
        )
        return [
            exit_reason.alias(f"{prefix}_exit"),
            pnl.alias(f"{prefix}_ticks"),
            bars_held.alias(f"{prefix}_bars"),
        ]

    horizon_structs = (
        F.struct(
            F.lit(h).alias("horizon"),
            F.col(f"barrier_{h}").alias("barrier_ticks"),
            *build_trade_columns("long", 1, "up", "down", h),
            *build_trade_columns("short", -1, "down", "up", h),
            first_barrier_direction(
                F.col(f"up_reached_{h}"), F.col(f"down_reached_{h}"), h
            ).alias("up_first"),
        )
        for h in setup.horizons
    )
    outcomes = touch_steps.select(
        *base_cols, "clear_bars", F.inline(F.array(*horizon_structs))
    )
    return outcomes.filter(F.col("horizon") <= F.col("clear_bars")).drop("clear_bars")


def barrier_returns(
    bars: DataFrame,
    atr_multiples: Sequence[float] = (4.5, 7.5, 15.0),
    horizon: int = 120,
    atr_bars: int = 60,
    session_expr: str = "0",
    features: FeatureSet = NO_FEATURES,
) -> DataFrame:
    """Compute an ``outcomes`` array per bar, with the first-touch label and return for each barrier size.

    If a bar touches both barriers, the lower takes precedence. If neither is touched, the trade exits at
    the last close within ``horizon`` bars in the same session, as defined by ``session_expr``.
    """
    is_same_session = f"{lead(f'struct({session_expr})')} <=> struct({session_expr})"
    forward_formulas = Formulas(
        [
            {
                "_session_end": next_value(
                    f"IF({is_same_session}, NULL, struct(seq, close))"
                ),
                "_close_at_hold": lead("close", horizon),
            },
            {
                "bars_ahead": f"int(least({horizon}, _session_end.seq - seq))",
                "last_close": f"IF(_session_end.seq - seq > {horizon}, _close_at_hold, _session_end.close)",
            },
        ],
        lookahead=horizon,
    )
    distances = [
        f"({literal(float(multiple))} * atr_{atr_bars})" for multiple in atr_multiples
    ]
    touches = {}
    for i, distance in enumerate(distances):
        touches[f"up_{i}"] = Touch(
            f"close + {distance} - {TOUCH_TOLERANCE}", horizon, upward=True
        )
        touches[f"down_{i}"] = Touch(
            f"close - {distance} + {TOUCH_TOLERANCE}", horizon, upward=False
        )
    base_cols = ["symbol", "ts", "seq", *features.columns]
    close = F.col("close")
    touch_steps = with_formulas(
        bars,
        indicators.atr([atr_bars]).then(touches) + forward_formulas + features.formulas,
    )

    def build_outcome(i: int, multiple: float) -> Column:
        down = F.col(f"down_{i}")
        up = F.col(f"up_{i}")
        distance = multiple * F.col(f"atr_{atr_bars}")
        bars_held, exit_reason = earliest_event(
            {"down": down, "up": up, "time": F.col("bars_ahead")}
        )
        pnl = (
            F.when(bars_held == down, -distance)
            .when(bars_held == up, distance)
            .otherwise(F.col("last_close") - close)
        )
        return F.struct(
            F.lit(multiple).alias("atr_multiple"),
            (pnl > 0).cast("int").alias("label"),
            (100 * pnl / close).alias("pnl_pct"),
            (exit_reason != "time").alias("resolved"),
            bars_held.alias("bars_held"),
        )

    eligible_bars = touch_steps.filter(
        (F.col(f"atr_{atr_bars}") > TOUCH_TOLERANCE) & (F.col("bars_ahead") > 0)
    )
    outcomes = (
        build_outcome(i, float(multiple)) for i, multiple in enumerate(atr_multiples)
    )
    return eligible_bars.select(*base_cols, F.array(*outcomes).alias("outcomes"))


def percent_touches(
    bars: DataFrame,
    up_bps: Sequence[float],
    down_bps: Sequence[float],
    horizon: int,
    features: FeatureSet = NO_FEATURES,
) -> DataFrame:
    """Compute ``up_steps`` and ``down_steps`` per bar: arrays of the bar count until each barrier is first touched.

    A single search covers every combination of target, stop and holding period up to ``horizon``. Use
    :func:`first_barrier_direction` to convert a combination into a label.
    """
    upper = {
        f"up_{i}": Touch(
            f"close * {literal(bps_multiplier(bps))}", horizon, upward=True
        )
        for i, bps in enumerate(up_bps)
    }
    lower = {
        f"down_{i}": Touch(
            f"close * {literal(bps_multiplier(-bps))}", horizon, upward=False
        )
        for i, bps in enumerate(down_bps)
    }
    base_cols = ["symbol", "ts", "seq", *features.columns]
    touch_steps = with_formulas(
        bars, features.formulas + Formulas([{}, upper | lower], lookahead=horizon)
    )
    return touch_steps.select(
        *base_cols,
        F.array(*upper).alias("up_steps"),
        F.array(*lower).alias("down_steps"),
    )
