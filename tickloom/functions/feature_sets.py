"""Named, ordered feature sets. Order matters: pruning keeps the earlier of two correlated features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from tickloom.functions import flow
from tickloom.functions import indicators as ind
from tickloom.functions.calendar import calendar, utc_time_features
from tickloom.functions.numeric import EPSILON
from tickloom.functions.windows import Formulas


@dataclass(frozen=True)
class FeatureSet:
    """Formulas and the subset of their output columns used as features."""

    formulas: Formulas
    columns: Sequence[str]
    companions: Sequence[str] = ()
    """Auxiliary columns that a model needs in addition to its features, such as the target scale."""

    def __add__(self, other: FeatureSet) -> FeatureSet:
        columns = list(dict.fromkeys([*self.columns, *other.columns]))
        return FeatureSet(
            self.formulas + other.formulas,
            columns,
            [*self.companions, *other.companions],
        )

    def without(self, *columns: str) -> FeatureSet:
        """Return a copy that excludes the given feature columns."""
        return replace(
            self, columns=[name for name in self.columns if name not in columns]
        )


def _expand_names(periods: Iterable[int], *patterns: str) -> list[str]:
    return [pattern.format(period) for period in periods for pattern in patterns]


NO_FEATURES = FeatureSet(Formulas(), [])

WARMUP_BARS = 120
"""Number of preceding minute bars required to compute all price features."""

LAGS = (1, 5, 15, 30, 60)
AVERAGE_PERIODS = (5, 10, 20, 30, 60, 120)
SHORT_PERIODS = (5, 10, 20, 60)
SCALES = (5, 15, 30, 60, 120)

TREND = FeatureSet(
    ind.returns((*LAGS, 10, 20)) + ind.sma(AVERAGE_PERIODS) + ind.macd(),
    [
        *_expand_names(LAGS, "returns_{}m"),
        *_expand_names(AVERAGE_PERIODS, "sma_{}_slope", "close_to_sma_{}"),
        "macd",
        "macd_histogram",
        "roc_10",
        "roc_20",
    ],
).without("sma_60_slope")

CANDLE = FeatureSet(
    ind.candle_shape(),
    [
        "high_low_ratio",
        "close_open_ratio",
        "high_close_ratio",
        "low_close_ratio",
        "body_ratio",
        "upper_shadow",
        "lower_shadow",
    ],
)

VOLATILITY = FeatureSet(
    ind.volatility(SHORT_PERIODS)
    + ind.atr((14, 60))
    + ind.bollinger((20, 60))
    + ind.garman_klass(30),
    [
        *_expand_names(SHORT_PERIODS, "volatility_{}"),
        "atr_14",
        "atr_60",
        *_expand_names((20, 60), "bb_std_{}", "bb_position_{}"),
        "garman_klass_30",
    ],
)

OSCILLATORS = FeatureSet(
    ind.rsi((14, 20, 60))
    + ind.stochastic([14])
    + ind.stochastic([60], smoothing=1)
    + ind.mfi((14, 60))
    + ind.williams_r((14, 60))
    + ind.cci((20, 60)),
    [
        "rsi_14",
        "rsi_20",
        "rsi_60",
        "stoch_k_14",
        "stoch_k_60",
        "stoch_d_14",
        "mfi_14",
        "mfi_60",
        "williams_r_14",
        "williams_r_60",
        "cci_20",
        "cci_60",
    ],
)

VOLUME = FeatureSet(
    ind.volume_lags(LAGS)
    + ind.relative_volume(SHORT_PERIODS)
    + ind.obv()
    + ind.vpt()
    + ind.rolling_vwap((20, 60))
    + ind.cumulative_vwap(),
    [
        "volume_change_1",
        "volume_change_5",
        *_expand_names(SHORT_PERIODS, "volume_sma_{}", "volume_ratio_{}"),
        "obv",
        "obv_ratio",
        "vpt",
        "close_to_vwap_20",
        "close_to_vwap_60",
        *_expand_names(LAGS, "volume_lag_{}"),
        "obv_slope_30",
        "cumulative_vwap",
    ],
)

CALENDAR = FeatureSet(
    calendar(),
    ["hour_sin", "hour_cos", "minute_sin", "minute_cos", "day_sin", "day_cos"],
)
"""Features that are known in advance; all others are observed."""

STANDARD = TREND + CANDLE + VOLATILITY + OSCILLATORS + VOLUME + CALENDAR
"""The full set of minute-bar indicators, for single-symbol models."""

_VOLUME_LEVELS = [
    *_expand_names(SHORT_PERIODS, "volume_sma_{}"),
    *_expand_names(LAGS, "volume_lag_{}"),
    "obv_slope_30",
]
_RELATIVE_LEVELS = {
    **{f"{name}_rel": f"try_divide({name}, volume_sma_120)" for name in _VOLUME_LEVELS},
    **{f"{name}_rel": f"try_divide({name}, _traded)" for name in ("obv", "vpt")},
    "cumulative_vwap_rel": "try_divide(close, cumulative_vwap) - 1",
}
_SCALE_FREE_FORMULAS = (
    (TREND + VOLATILITY + OSCILLATORS + VOLUME + CALENDAR).formulas
    + ind.candle_shape(epsilon=0)
    + ind.relative_volume([120])
).then(_RELATIVE_LEVELS)

SCALE_FREE = FeatureSet(
    _SCALE_FREE_FORMULAS,
    [
        f"{name}_rel" if f"{name}_rel" in _SCALE_FREE_FORMULAS.names else name
        for name in STANDARD.columns
    ],
)
"""The standard set with price and volume levels normalized, so that symbols can share a model."""

COMPACT = FeatureSet(
    ind.returns(LAGS)
    + ind.sma((20, 120))
    + ind.candle_shape(epsilon=0)
    + ind.atr((14, 60))
    + ind.rsi((14, 60))
    + ind.relative_volume((20, 60))
    + ind.signed_volume_share(20),
    [
        *_expand_names(LAGS, "returns_{}m"),
        "close_to_sma_20",
        "close_to_sma_120",
        "close_position",
        "atr_14_rel",
        "atr_60_rel",
        "rsi_14",
        "rsi_60",
        "volume_ratio_20",
        "volume_ratio_60",
        "obv_flow_20",
    ],
)
"""A few scale-free features per category, for experiments that fit dozens of models."""

MULTISCALE_FORMULAS = (
    ind.sma(SCALES)
    + ind.returns(SCALES)
    + ind.range_position(SCALES)
    + ind.relative_volume(SCALES, epsilon=0)
)

MULTISCALE = FeatureSet(
    MULTISCALE_FORMULAS + ind.rsi(SCALES),
    _expand_names(
        SCALES,
        "close_to_sma_{}",
        "roc_{}",
        "range_pct_{}",
        "range_position_{}",
        "volume_ratio_{}",
        "rsi_{}",
    ),
)
"""The same indicators computed over five window lengths."""

TICK_LAGS = (1, 3, 5, 10, 15, 30, 60)
FLOW_PERIODS = (5, 15, 60)

RANGE_MOMENTUM = FeatureSet(
    ind.tick_returns(TICK_LAGS)
    + ind.lagged("rsi_14", [5], after=ind.wilder_rsi((7, 14, 21, 50)))
    + ind.ema_distance((9, 21, 50, 200)),
    [
        *_expand_names(TICK_LAGS, "ret_{}_ticks"),
        "rsi_7",
        "rsi_14",
        "rsi_21",
        "rsi_50",
        "rsi_14_change_5",
        *_expand_names((9, 21, 50, 200), "dist_ema_{}_ticks", "ema_{}_slope_ticks"),
    ],
)

RANGE_DELTA = FeatureSet(
    flow.delta_measures(FLOW_PERIODS),
    [
        "imbalance",
        *_expand_names(FLOW_PERIODS, "imbalance_{}", "delta_sum_{}", "delta_ratio_{}"),
        "max_delta_rel",
        "min_delta_rel",
        *_expand_names((1, 2, 3, 5), "delta_lag_{}"),
        "session_delta_change_15",
    ],
)

RANGE_TIME_FEATURES = FeatureSet(
    utc_time_features() + ind.bar_speed(FLOW_PERIODS),
    [
        "tod_sin",
        "tod_cos",
        "weekday",
        "bars_since_start",
        "minutes_since_start",
        "bar_seconds",
        "log_bar_seconds",
        *_expand_names(FLOW_PERIODS, "mean_seconds_{}"),
        *_expand_names(FLOW_PERIODS, "speed_rel_{}"),
    ],
)
"""Time, session age and speed features of range bars. Requires :func:`tickloom.operators.sessions.with_session_age`."""

_DISTANCES = [
    "body",
    "upper_wick",
    "lower_wick",
    *_expand_names(FLOW_PERIODS, "high_low_range_{}", "mean_range_{}"),
]

TICK_FLOW = (
    FeatureSet(
        ind.in_ticks(ind.candle_shape() + ind.range_position(FLOW_PERIODS), _DISTANCES),
        [
            *(f"{name}_ticks" for name in _DISTANCES),
            *_expand_names(FLOW_PERIODS, "range_position_{}"),
            "close_position",
        ],
    )
    + RANGE_TIME_FEATURES
    + RANGE_MOMENTUM
    + RANGE_DELTA
)
"""Candle shape, time, momentum and order-flow features of range bars. Requires ``tick_size`` and session age."""


def build_flow_features(*feeds: str, epsilon: float = EPSILON) -> FeatureSet:
    """Combine the features of the given feeds, in order, for the joined price and aggregate-flow slices."""
    features_by_feed = {
        "vd": (
            flow.size_cohorts(epsilon=epsilon),
            ["retail_ratio", "mid_ratio", "whale_ratio", "whale_vs_retail"],
        ),
        "delta": (
            flow.trade_size(epsilon=epsilon),
            ["delta_ratio", "trade_size_ratio"],
        ),
        "liq": (
            flow.liquidations(epsilon=epsilon),
            ["liq_intensity", "liq_imbalance", "liq_vs_volume"],
        ),
        "funding": (flow.funding(), ["funding_z"]),
        "mark": (flow.funding(), ["mark_dislocation_bps"]),
        "oi": (flow.open_interest(), ["oi_change_1", "oi_change_15", "oi_vs_sma"]),
        "depth": (flow.book_depth(), ["depth_imbalance", "depth_vs_sma"]),
        "tape": (
            flow.tape_speed(),
            ["tps_avg_ratio", "tps_burst", "tps_range", "tps_inst_ratio"],
        ),
    }
    return sum((FeatureSet(*features_by_feed[feed]) for feed in feeds), NO_FEATURES)
