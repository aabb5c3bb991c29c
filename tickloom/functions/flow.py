"""Order-flow features: aggressor side, trade size and market positioning.

Venue metrics may have missing values, so any window containing a null yields null. Where a function takes
``epsilon``, it is added to denominators. Pass 0 for model inputs, so division by zero yields null, not a huge value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tickloom.functions.indicators import expand_periods, lagged
from tickloom.functions.numeric import EPSILON, literal, total
from tickloom.functions.running import running_ewma, span_alpha
from tickloom.functions.windows import Formulas, Rolling, lag

SIZE_COHORTS = {"retail": range(2, 4), "mid": range(4, 10), "whale": range(10, 12)}
"""The trade-size buckets that make up each cohort of traders."""


def delta_measures(
    periods: Sequence[int] = (5, 15, 60), lags: Sequence[int] = (1, 2, 3, 5)
) -> Formulas:
    """Compute per-bar and rolling buy-sell imbalance and delta from the ``ask``, ``bid`` and delta columns."""
    per_bar = {
        "imbalance": "try_divide(ask - bid, ask + bid)",
        "max_delta_rel": "try_divide(max_delta, volume)",
        "min_delta_rel": "try_divide(min_delta, volume)",
    }
    sum_exprs = {
        "_net": "ask - bid",
        "_gross": "ask + bid",
        "delta_sum": "delta",
        "_volume": "volume",
    }
    rolling_sums = {
        f"{name}_{n}": Rolling("sum", expr, n)
        for n in periods
        for name, expr in sum_exprs.items()
    }
    ratios = expand_periods(
        periods,
        lambda n: {
            f"imbalance_{n}": f"try_divide(_net_{n}, _gross_{n})",
            f"delta_ratio_{n}": f"try_divide(delta_sum_{n}, _volume_{n})",
        },
    )
    return (
        Formulas([per_bar, rolling_sums, ratios], max(periods))
        + lagged("delta", lags)
        + lagged("session_delta", [15])
    )


def size_cohorts(
    cohorts: Mapping[str, Sequence[int]] = SIZE_COHORTS, epsilon: float = EPSILON
) -> Formulas:
    """Compute each cohort's delta-to-volume ratio and the difference between the largest and smallest cohorts."""
    ratios = {
        f"{name}_ratio": f"try_divide({total(f'vd_b{bucket}' for bucket in buckets)}, volume + {epsilon})"
        for name, buckets in cohorts.items()
    }
    smallest, *_, largest = cohorts
    return Formulas(
        [ratios, {f"{largest}_vs_{smallest}": f"{largest}_ratio - {smallest}_ratio"}]
    )


def _with_mean(name: str, expr: str, period: int) -> Formulas:
    """Define the intermediate column ``_<name>`` and its rolling mean ``_<name>_mean``."""
    return Formulas(
        [{f"_{name}": expr}, {f"_{name}_mean": Rolling("mean", f"_{name}", period)}],
        period,
    )


def _ratio_to_mean(name: str) -> str:
    return f"_{name} / (_{name}_mean + {EPSILON})"


def trade_size(period: int = 60, epsilon: float = EPSILON) -> Formulas:
    """Compute the delta-to-volume ratio and the average trade size relative to its rolling mean."""
    return _with_mean(
        "size", f"try_divide(volume, trade_count + {epsilon})", period
    ).then(
        {
            "delta_ratio": f"try_divide(delta, volume + {epsilon})",
            "trade_size_ratio": _ratio_to_mean("size"),
        }
    )


def liquidations(period: int = 240, epsilon: float = EPSILON) -> Formulas:
    """Compute liquidation size relative to its rolling mean and to volume, and the net liquidation imbalance."""
    return _with_mean("liquidated", "liq_total", period).then(
        {
            "liq_intensity": _ratio_to_mean("liquidated"),
            "liq_imbalance": f"try_divide(net_liq, liq_total + {epsilon})",
            "liq_vs_volume": f"try_divide(liq_total, volume + {epsilon})",
        }
    )


def open_interest(period: int = 240, lags: Sequence[int] = (1, 15)) -> Formulas:
    """Compute relative changes in open interest and its deviation from the rolling mean, treating 0 as missing."""
    oi_expr = "nullif(oi_close, 0)"
    changes = Formulas(
        [{f"oi_change_{n}": f"{oi_expr} / {lag(oi_expr, n)} - 1" for n in lags}],
        max(lags),
    )
    return changes + _with_mean("interest", oi_expr, period).then(
        {"oi_vs_sma": "try_divide(_interest, _interest_mean) - 1"}
    )


def book_depth(period: int = 240) -> Formulas:
    """Compute order book imbalance and total depth relative to its rolling mean, treating zero depth as missing."""
    return _with_mean(
        "depth", "nullif(bid_depth_1pct + ask_depth_1pct, 0)", period
    ).then(
        {
            "depth_imbalance": "(bid_depth_1pct - ask_depth_1pct) / _depth",
            "depth_vs_sma": _ratio_to_mean("depth"),
        }
    )


def funding(period: int = 480) -> Formulas:
    """Compute the funding rate z-score (0 while the rate is constant) and the close-to-mark spread in basis points."""
    rolling_std = Formulas([{}, {"_funding_sd": Rolling("sd", "_funding", period)}])
    return (_with_mean("funding", "funding_rate", period) + rolling_std).then(
        {
            "funding_z": f"IF(_funding_sd = 0, 0, (_funding - _funding_mean) / (_funding_sd + {EPSILON}))",
            "mark_dislocation_bps": "try_divide(10000 * (close - mark_price), close)",
        }
    )


def tape_speed(period: int = 240) -> Formulas:
    """Compute trades per second relative to the rolling mean, and each minute's extremes relative to its own mean."""
    return _with_mean("speed", "nullif(tps_avg, 0)", period).then(
        {
            "tps_avg_ratio": _ratio_to_mean("speed"),
            "tps_burst": "tps_max / _speed",
            "tps_range": "(tps_max - tps_min) / _speed",
            "tps_inst_ratio": "tps_inst / _speed",
        }
    )


def heavy_volume(period: int = 60, multiplier: float = 4.0) -> Formulas:
    """Flag a bar as ``heavy`` if its volume exceeds ``multiplier`` times the mean of the full window ending at it."""
    return _with_mean("bar_volume", "volume", period).then(
        {"heavy": f"coalesce(volume > {multiplier} * _bar_volume_mean, false)"}
    )


def delta_spike(name: str, delta: str, multiplier: float, span: int = 60) -> Formulas:
    """Compute the sign of a delta larger than ``multiplier`` times its baseline (else 0), and ``<name>_strength``.

    The baseline is the EWMA of the absolute delta as of the previous bar. It is initialized to 0,
    so the first ``span`` bars are skipped as warm-up.
    """
    baseline = f"_{name}_usual"
    abs_delta = f"abs({delta})"
    is_spike = f"seq >= {span} AND {baseline} > 0 AND abs({delta}) > {literal(float(multiplier))} * {baseline}"
    return Formulas(
        [
            {baseline: lag(f"{name}_average")},
            {
                name: f"IF({is_spike}, int(sign({delta})), 0)",
                f"{name}_strength": f"try_divide(abs({delta}), {baseline})",
            },
        ],
        lookback=1,
        carried=[
            {
                f"{name}_average": running_ewma(
                    abs_delta, span_alpha(span), from_zero=True
                )
            }
        ],
    )


def delta_bubble(
    name: str, delta: str, multiplier: float, span: int = 60, swing_bars: int = 20
) -> Formulas:
    """Compute the sign of a positive :func:`delta_spike` at the swing high or a negative one at the swing low, else 0.

    The underlying spike is output as ``<name>_spike``.
    """
    spike = f"{name}_spike"
    swing = {
        "_swing_high": Rolling("max", "high", swing_bars),
        "_swing_low": Rolling("min", "low", swing_bars),
    }
    formulas = delta_spike(spike, delta, multiplier, span) + Formulas(
        [{}, swing], swing_bars
    )
    return formulas.then(
        {
            name: f"IF(IF({spike} > 0, high >= _swing_high, low <= _swing_low), {spike}, 0)"
        }
    )
