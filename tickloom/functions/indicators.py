"""Technical indicators over ``open``, ``high``, ``low``, ``close`` and ``volume``.

Each indicator returns :class:`~tickloom.functions.windows.Formulas`. Combine them with ``+`` and pass
the result to :func:`~tickloom.operators.series.with_formulas`. Most define several variants of a
measure; Spark prunes the columns that are not selected. Incomplete windows and division by zero
yield null. Columns ending in ``_ticks`` require a ``tick_size`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import product

from tickloom.functions.numeric import EPSILON, literal
from tickloom.functions.running import (
    position,
    previous,
    running_step_sum,
    running_sum,
    running_ewma,
    span_alpha,
)
from tickloom.functions.windows import Formulas, Rolling, lag

TYPICAL_PRICE = "((high + low + close) / 3)"
SIGNED_VOLUME = "sign({now} - {before}) * {weight}"
BARS_PER_DAY = 390

_PER_BAR = {
    "_previous_close": lag("close"),
    "_change": f"close - {lag('close')}",
    "_return": f"try_divide(close, {lag('close')}) - 1",
    "_typical": TYPICAL_PRICE,
}
_CLOSE_BEFORE = {"_close_before": previous("close")}


def expand_periods(
    periods: Iterable[int], build_columns: Callable[[int], dict]
) -> dict:
    """Build the column definitions for each period and merge them into one step."""
    return {
        name: sql for period in periods for name, sql in build_columns(period).items()
    }


def returns(lags: Sequence[int]) -> Formulas:
    """Compute the simple return, log return, percent rate of change and momentum of the close for each lag."""
    return Formulas(
        [
            expand_periods(lags, lambda n: {f"_close_{n}": lag("close", n)}),
            expand_periods(
                lags,
                lambda n: {
                    f"returns_{n}m": f"try_divide(close, _close_{n}) - 1",
                    f"log_return_{n}": f"ln(try_divide(close, _close_{n}))",
                    f"roc_{n}": f"100 * (try_divide(close, _close_{n}) - 1)",
                    f"momentum_{n}": f"close - _close_{n}",
                },
            ),
        ],
        max(lags),
    )


def tick_returns(lags: Sequence[int]) -> Formulas:
    """Compute the change in the close over each lag, in ticks."""
    return Formulas(
        [{f"ret_{n}_ticks": f"(close - {lag('close', n)}) / tick_size" for n in lags}],
        max(lags),
    )


def lagged(column: str, lags: Sequence[int], after: Formulas = Formulas()) -> Formulas:
    """Add lagged values and differences of ``column``. ``after`` holds the formulas that define the column."""
    step = expand_periods(
        lags,
        lambda n: {
            f"{column}_lag_{n}": lag(column, n),
            f"{column}_change_{n}": f"{column} - {lag(column, n)}",
        },
    )
    return after.then(step, lookback=max(lags))


def sma(periods: Sequence[int]) -> Formulas:
    """Compute the simple moving average, the close's relative distance from it, and its relative one-bar slope."""
    return Formulas(
        [
            expand_periods(periods, lambda n: {f"_close_{n}": lag("close", n)}),
            expand_periods(
                periods,
                lambda n: {
                    f"sma_{n}": Rolling("mean", "close", n),
                    f"_rise_{n}": f"(close - _close_{n}) / {n}",
                },
            ),
            expand_periods(
                periods,
                lambda n: {
                    f"close_to_sma_{n}": f"try_divide(close - sma_{n}, sma_{n})",
                    f"sma_{n}_slope": f"try_divide(_rise_{n}, sma_{n} - _rise_{n})",
                },
            ),
        ],
        max(periods),
    )


def ema(spans: Sequence[int], column: str = "close", start: str = "first") -> Formulas:
    """Compute exponential moving averages ``ema_<span>`` over the full history.

    ``start`` sets the initialization: ``first`` seeds with the first value, ``zero`` seeds with 0, and
    ``normalized`` gives the bias-corrected weighted mean of the values seen so far.
    """
    if start not in ("first", "zero", "normalized"):
        raise ValueError(f"Unknown start of an exponential average: {start!r}")
    averages = {
        f"ema_{n}": running_ewma(column, span_alpha(n), from_zero=start != "first")
        for n in spans
    }
    if start != "normalized":
        return Formulas(carried=[averages])
    normalized = {
        f"ema_{n}": f"ema_{n} / (1 - pow({literal(1 - span_alpha(n))}, _earlier + 1))"
        for n in spans
    }
    return Formulas([normalized], carried=[averages | {"_earlier": position()}])


def ema_distance(spans: Sequence[int], slope_bars: int = 5) -> Formulas:
    """Compute the close's distance from each EMA and the EMA's slope, in ticks; null during warm-up."""
    return Formulas(
        [
            expand_periods(
                spans,
                lambda n: {f"_warm_ema_{n}": f"IF(seq >= {n - 1}, _ema_{n}, NULL)"},
            ),
            expand_periods(
                spans,
                lambda n: {
                    f"dist_ema_{n}_ticks": f"(close - _warm_ema_{n}) / tick_size",
                    f"ema_{n}_slope_ticks": f"(_warm_ema_{n} - {lag(f'_warm_ema_{n}', slope_bars)}) / tick_size",
                },
            ),
        ],
        slope_bars,
        carried=[{f"_ema_{n}": running_ewma("close", span_alpha(n)) for n in spans}],
    )


def macd_lines(
    fast: int, slow: int, signal: int, ema_template: str = "ema_{}"
) -> dict[str, str]:
    """Build SQL for ``macd`` and ``macd_signal`` from three EMAs of the close, named by ``ema_template``.

    Smoothing an EMA of span N with span S gives ``E(S) + (E(N) - E(S)) * (N - 1) / (N - S)``
    exactly, so the signal line needs no second pass over the history.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the fast and the slow span.")

    def build_signal_term(span: int) -> str:
        return f"({ema_template.format(span)} - {ema_template.format(signal)}) * {span - 1} / {span - signal}"

    return {
        "macd": f"{ema_template.format(fast)} - {ema_template.format(slow)}",
        "macd_signal": f"{build_signal_term(fast)} - {build_signal_term(slow)}",
    }


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Formulas:
    """Compute the MACD line, signal line and histogram, plus the line and histogram relative to the close."""
    histogram = {
        "macd_histogram": "macd - macd_signal",
        "macd_rel": "try_divide(macd, close)",
        "macd_histogram_rel": "try_divide(macd - macd_signal, close)",
    }
    averages = {
        f"_ema_{n}": running_ewma("close", span_alpha(n)) for n in (fast, slow, signal)
    }
    return Formulas(
        [macd_lines(fast, slow, signal, "_ema_{}"), histogram], carried=[averages]
    )


def volatility(periods: Sequence[int], source: str = "return") -> Formulas:
    """Compute the rolling sample standard deviation of one-bar changes (``return``, ``ticks``) or the ``close``."""
    name_template, value = {
        "return": ("volatility_{}", "_return"),
        "ticks": ("volatility_{}_ticks", "_change / tick_size"),
        "close": ("close_sd_{}", "close"),
    }[source]
    return Formulas(
        [_PER_BAR, {name_template.format(n): Rolling("sd", value, n) for n in periods}],
        max(periods),
    )


def realized_volatility(periods: dict[str, int]) -> Formulas:
    """Compute the population standard deviation of returns over each named period, scaled to a trading day."""
    scaled = {
        name: Rolling("population_sd", f"_return * sqrt({BARS_PER_DAY})", n)
        for name, n in periods.items()
    }
    return Formulas([_PER_BAR, scaled], max(periods.values()))


def volatility_regime(realized_vol: str, low: float = 0.10, high: float = 0.25) -> str:
    """Build SQL that buckets realized volatility as ``low``, ``medium`` or ``high``, preserving nulls."""
    return (
        f"CASE WHEN {realized_vol} < {low} THEN 'low' WHEN {realized_vol} < {high} THEN 'medium'"
        f" WHEN {realized_vol} IS NOT NULL THEN 'high' END"
    )


def atr(periods: Sequence[int], first_bar_range: bool = False) -> Formulas:
    """Compute the average true range (ATR) as a simple moving average.

    The first bar's true range is null unless ``first_bar_range`` is set.
    """
    true_range = (
        "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
    )
    if not first_bar_range:
        true_range = f"IF(_previous_close IS NULL, NULL, {true_range})"
    return Formulas(
        [
            _PER_BAR,
            {f"atr_{n}": Rolling("mean", true_range, n) for n in periods},
            {f"atr_{n}_rel": f"try_divide(atr_{n}, close)" for n in periods},
        ],
        max(periods),
    )


def bollinger(periods: Sequence[int], k: float = 2.0) -> Formulas:
    """Compute Bollinger Bands at ``k`` standard deviations, their width and the close's position within them."""
    return Formulas(
        [
            {},
            expand_periods(
                periods,
                lambda n: {
                    f"bb_std_{n}": Rolling("sd", "close", n),
                    f"_mid_{n}": Rolling("mean", "close", n),
                },
            ),
            expand_periods(
                periods,
                lambda n: {
                    f"bb_upper_{n}": f"_mid_{n} + {k} * bb_std_{n}",
                    f"bb_lower_{n}": f"_mid_{n} - {k} * bb_std_{n}",
                    f"bb_position_{n}": f"IF(bb_std_{n} = 0, 0, (close - _mid_{n}) / ({k} * bb_std_{n} + {EPSILON}))",
                    f"bb_percent_{n}": f"0.5 + try_divide(close - _mid_{n}, {2 * k} * bb_std_{n})",
                    f"bb_width_{n}": f"try_divide({2 * k} * bb_std_{n}, _mid_{n})",
                    f"bb_std_{n}_rel": f"try_divide(bb_std_{n}, _mid_{n})",
                },
            ),
        ],
        max(periods),
    )


def _strength_index(
    name: str, agg_func: str, up: str, down: str, periods: Sequence[int], epsilon: float
) -> Formulas:
    """Build an RSI-style oscillator (0 to 100) from rolling aggregates of ``up`` and ``down``."""
    aggregates = expand_periods(
        periods,
        lambda n: {
            f"_{name}_up_{n}": Rolling(agg_func, up, n),
            f"_{name}_down_{n}": Rolling(agg_func, down, n),
        },
    )
    template = (
        "100 - 100 / (1 + {up} / ({down} + {epsilon}))"
        if epsilon
        else "try_divide(100 * {up}, {up} + {down})"
    )
    index_exprs = {
        f"{name}_{n}": template.format(
            up=f"_{name}_up_{n}", down=f"_{name}_down_{n}", epsilon=epsilon
        )
        for n in periods
    }
    return Formulas([_PER_BAR, aggregates, index_exprs], max(periods))


def rsi(periods: Sequence[int], epsilon: float = EPSILON) -> Formulas:
    """Compute the relative strength index (RSI) from simple moving averages of gains and losses.

    The first bar's change counts as 0. A flat window yields 0, or null if ``epsilon`` is 0.
    """
    agg_func = "mean" if epsilon else "sum"
    return _strength_index(
        "rsi",
        agg_func,
        "greatest(_change, 0)",
        "greatest(-_change, 0)",
        periods,
        epsilon,
    )


def wilder_rsi(periods: Sequence[int]) -> Formulas:
    """Compute the RSI with Wilder's smoothing; 100 if there are only gains and 50 if the price has not moved."""
    change = "(close - _close_before)"
    averages = expand_periods(
        periods,
        lambda n: {
            f"_gain_{n}": running_ewma(f"(abs({change}) + {change}) / 2", 1 / n),
            f"_loss_{n}": running_ewma(f"(abs({change}) - {change}) / 2", 1 / n),
        },
    )
    rsi_exprs = {
        f"rsi_{n}": f"CASE WHEN _earlier < {n} THEN NULL"
        f" WHEN _loss_{n} > 0 THEN 100 - 100 / (1 + _gain_{n} / _loss_{n})"
        f" WHEN _gain_{n} > 0 THEN 100 ELSE 50 END"
        for n in periods
    }
    return Formulas(
        [rsi_exprs], carried=[_CLOSE_BEFORE | {"_earlier": position()}, averages]
    )


def _rolling_extremes(periods: Sequence[int]) -> Formulas:
    step = expand_periods(
        periods,
        lambda n: {
            f"_hh_{n}": Rolling("max", "high", n),
            f"_ll_{n}": Rolling("min", "low", n),
        },
    )
    return Formulas([{}, step], max(periods))


def stochastic(
    periods: Sequence[int], smoothing: int = 3, epsilon: float = EPSILON
) -> Formulas:
    """Compute the stochastic oscillator: %K (0 to 100) and %D, its moving average over ``smoothing`` bars."""

    def percent_k(n: int, offset: int) -> str:
        close, high, low = (
            (f"_close_{offset}", f"_hh_{n}_{offset}", f"_ll_{n}_{offset}")
            if offset
            else ("close", f"_hh_{n}", f"_ll_{n}")
        )
        return f"try_divide(100 * ({close} - {low}), {high} - {low} + {epsilon})"

    offsets = range(1, smoothing)
    extremes = {}
    for n, offset in product(periods, offsets):
        extremes |= {
            f"_hh_{n}_{offset}": Rolling("max", "high", n, offset),
            f"_ll_{n}_{offset}": Rolling("min", "low", n, offset),
        }
    lines = expand_periods(
        periods,
        lambda n: {
            f"stoch_k_{n}": percent_k(n, 0),
            f"stoch_d_{n}": f"({' + '.join(percent_k(n, offset) for offset in range(smoothing))}) / {smoothing}",
        },
    )
    lagged_closes = {f"_close_{offset}": lag("close", offset) for offset in offsets}
    return _rolling_extremes(periods) + Formulas(
        [lagged_closes, extremes, lines], max(periods) + smoothing
    )


def williams_r(periods: Sequence[int]) -> Formulas:
    """Compute Williams %R, from 0 (close at the rolling high) to -100 (close at the rolling low)."""
    return _rolling_extremes(periods).then(
        {
            f"williams_r_{n}": f"try_divide(100 * (close - _hh_{n}), _hh_{n} - _ll_{n})"
            for n in periods
        }
    )


def range_position(periods: Sequence[int]) -> Formulas:
    """Compute the rolling high-low range, the close's position and distance to each bound, and the mean bar range."""
    range_exprs = expand_periods(
        periods,
        lambda n: {
            f"high_low_range_{n}": f"_hh_{n} - _ll_{n}",
            f"range_pct_{n}": f"try_divide(100 * (_hh_{n} - _ll_{n}), close)",
            f"range_position_{n}": f"try_divide(close - _ll_{n}, _hh_{n} - _ll_{n})",
            f"below_high_{n}": f"_hh_{n} - close",
            f"above_low_{n}": f"close - _ll_{n}",
        },
    )
    mean_range = Formulas(
        [{}, {f"mean_range_{n}": Rolling("mean", "high - low", n) for n in periods}],
        max(periods),
    )
    return _rolling_extremes(periods).then(range_exprs) + mean_range


def cci(periods: Sequence[int]) -> Formulas:
    """Compute the commodity channel index (CCI), scaled by the standard deviation; null in a flat window."""
    return Formulas(
        [
            _PER_BAR,
            expand_periods(
                periods,
                lambda n: {
                    f"_typical_mean_{n}": Rolling("mean", "_typical", n),
                    f"_typical_sd_{n}": Rolling("sd", "_typical", n),
                },
            ),
            {
                f"cci_{n}": f"IF(_typical_sd_{n} < 1e-9, NULL,"
                f" try_divide(_typical - _typical_mean_{n}, 0.015 * _typical_sd_{n}))"
                for n in periods
            },
        ],
        max(periods),
    )


def mfi(periods: Sequence[int], epsilon: float = EPSILON) -> Formulas:
    """Compute the money flow index (MFI), which compares turnover on rising and falling typical prices."""
    inflow = "IF(_typical_change > 1e-9, _typical * volume, 0)"
    outflow = "IF(_typical_change < -1e-9, _typical * volume, 0)"
    change = Formulas([{"_typical_change": f"{TYPICAL_PRICE} - {lag(TYPICAL_PRICE)}"}])
    return change + _strength_index("mfi", "sum", inflow, outflow, periods, epsilon)


def relative_volume(
    periods: Sequence[int], epsilon: float = EPSILON, spike_threshold: float = 2.0
) -> Formulas:
    """Compute the rolling mean volume, each bar's ratio to it, and a flag for ratios above ``spike_threshold``."""
    return Formulas(
        [
            {"log_volume": "log1p(volume)"},
            {f"volume_sma_{n}": Rolling("mean", "volume", n) for n in periods},
            expand_periods(
                periods,
                lambda n: {
                    f"volume_ratio_{n}": f"try_divide(volume, volume_sma_{n} + {epsilon})",
                    f"volume_spike_{n}": f"volume > {spike_threshold} * volume_sma_{n}",
                },
            ),
        ],
        max(periods),
    )


def volume_lags(lags: Sequence[int]) -> Formulas:
    """Compute the lagged volume and the relative volume change for each lag."""
    return Formulas(
        [
            {f"volume_lag_{n}": lag("volume", n) for n in lags},
            {
                f"volume_change_{n}": f"try_divide(volume, volume_lag_{n}) - 1"
                for n in lags
            },
        ],
        max(lags),
    )


def obv(mean_bars: int = 20, slope_bars: int = 30) -> Formulas:
    """Compute on-balance volume (OBV), its ratio to its rolling mean, and its least-squares slope per bar."""
    return Formulas(
        [
            {},
            {
                "_obv_mean": Rolling("mean", "obv", mean_bars),
                f"obv_slope_{slope_bars}": Rolling("slope", "obv", slope_bars),
            },
            {"obv_ratio": f"try_divide(obv, _obv_mean + {EPSILON})"},
        ],
        max(mean_bars, slope_bars),
        carried=[{"obv": running_step_sum(SIGNED_VOLUME, "close", "volume")}],
    )


def signed_volume_share(bars: int = 20) -> Formulas:
    """Compute the change in on-balance volume over a rolling window as a fraction of that window's volume."""
    sums = {
        f"_signed_{bars}": Rolling("sum", "sign(_change) * volume", bars),
        f"_volume_{bars}": Rolling("sum", "volume", bars),
    }
    return Formulas(
        [
            _PER_BAR,
            sums,
            {f"obv_flow_{bars}": f"_signed_{bars} / (_volume_{bars} + {EPSILON})"},
        ],
        bars,
    )


def vpt() -> Formulas:
    """Compute the volume-price trend (VPT), the running sum of volume times return; null on the first bar."""
    trend = running_step_sum(
        "{weight} * (try_divide({now}, {before}) - 1)", "close", "volume"
    )
    return Formulas(
        [{"vpt": "IF(_earlier = 0, NULL, _vpt)"}],
        carried=[{"_vpt": trend, "_earlier": position()}],
    )


def rolling_vwap(
    periods: Sequence[int], price: str = "close", epsilon: float = EPSILON
) -> Formulas:
    """Compute the rolling volume-weighted average of ``price`` (VWAP) and the close's relative distance from it."""
    return Formulas(
        [
            {},
            expand_periods(
                periods,
                lambda n: {
                    f"_turnover_{n}": Rolling("sum", f"{price} * volume", n),
                    f"_volume_{n}": Rolling("sum", "volume", n),
                },
            ),
            {
                f"vwap_{n}": f"try_divide(_turnover_{n}, _volume_{n} + {epsilon})"
                for n in periods
            },
            {f"close_to_vwap_{n}": f"try_divide(close, vwap_{n}) - 1" for n in periods},
        ],
        max(periods),
    )


def cumulative_vwap(fallback_to_typical: bool = False) -> Formulas:
    """Compute the VWAP of the typical price since the first bar.

    While cumulative volume is zero, the result is null, or the typical price if ``fallback_to_typical`` is set.
    """
    fallback = TYPICAL_PRICE if fallback_to_typical else "NULL"
    return Formulas(
        [{"cumulative_vwap": f"coalesce(try_divide(_turnover, _traded), {fallback})"}],
        carried=[
            {
                "_turnover": running_sum(f"{TYPICAL_PRICE} * volume"),
                "_traded": running_sum("volume"),
            }
        ],
    )


def garman_klass(bars: int = 30) -> Formulas:
    """Compute Garman-Klass volatility from OHLC prices; null where the variance estimate is negative."""
    variance = "0.5 * pow(ln(try_divide(high, low)), 2) - (2 * ln(2) - 1) * pow(ln(try_divide(close, open)), 2)"
    return Formulas(
        [
            {"_bar_variance": variance},
            {f"_variance_{bars}": Rolling("mean", "_bar_variance", bars)},
            {
                f"garman_klass_{bars}": f"IF(_variance_{bars} < 0, NULL, sqrt(_variance_{bars}))"
            },
        ],
        bars,
    )


def bar_speed(periods: Sequence[int]) -> Formulas:
    """Compute the log of ``bar_seconds``, its rolling mean and its ratio to its rolling median.

    The mean and median require only one non-null value in the window.
    """
    return Formulas(
        [
            {"log_bar_seconds": "log1p(bar_seconds)"},
            expand_periods(
                periods,
                lambda n: {
                    f"mean_seconds_{n}": Rolling("mean_of_known", "bar_seconds", n),
                    f"_median_seconds_{n}": Rolling(
                        "median_of_known", "bar_seconds", n
                    ),
                },
            ),
            {
                f"speed_rel_{n}": f"try_divide(bar_seconds, _median_seconds_{n})"
                for n in periods
            },
        ],
        max(periods),
    )


def candle_shape(epsilon: float = EPSILON) -> Formulas:
    """Compute candlestick features: OHLC ratios, and body and wick sizes in price and as fractions of the range."""
    bar_range = f"(high - low + {epsilon})"
    mean = "((open + high + low + close) / 4)"
    sum_of_squares = " + ".join(
        f"pow({price} - {mean}, 2)" for price in ("open", "high", "low", "close")
    )
    sizes = {
        "bar_range": "high - low",
        "body": "abs(close - open)",
        "upper_wick": "high - greatest(open, close)",
        "lower_wick": "least(open, close) - low",
        "direction": "int(sign(close - open))",
        "price_sd": f"sqrt(({sum_of_squares}) / 3)",
    }
    ratios = {
        "high_low_ratio": "try_divide(high, low)",
        "close_open_ratio": "try_divide(close, open)",
        "high_close_ratio": "try_divide(high, close)",
        "low_close_ratio": "try_divide(low, close)",
        "body_ratio": f"try_divide(body, {bar_range})",
        "upper_shadow": f"try_divide(upper_wick, {bar_range})",
        "lower_shadow": f"try_divide(lower_wick, {bar_range})",
        "close_position": f"try_divide(close - low, {bar_range})",
    }
    return Formulas([sizes, ratios])


def engulfing() -> Formulas:
    """Flag engulfing candlestick patterns: 1 for bullish, -1 for bearish and 0 otherwise."""
    top = "greatest(open, close)"
    bottom = "least(open, close)"
    prev_top = "greatest(_open_before, _close_before)"
    prev_bottom = "least(_open_before, _close_before)"
    is_engulfing = (
        "sign(close - open) * sign(_close_before - _open_before) = -1"
        f" AND {top} >= {prev_top} AND {bottom} <= {prev_bottom}"
        f" AND ({top} > {prev_top} OR {bottom} < {prev_bottom})"
    )
    return Formulas(
        [{"engulfing": f"IF({is_engulfing}, int(sign(close - open)), 0)"}],
        carried=[_CLOSE_BEFORE | {"_open_before": previous("open")}],
    )


def in_ticks(formulas: Formulas, columns: Iterable[str]) -> Formulas:
    """Add ``<column>_ticks`` for price distances that ``formulas`` defines."""
    return formulas.then({f"{name}_ticks": f"{name} / tick_size" for name in columns})
