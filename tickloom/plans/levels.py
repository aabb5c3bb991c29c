"""Jobs that compute session, daily and weekly price levels and volume profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.indicators import bar_speed
from tickloom.operators import levels, profiles, sessions
from tickloom.operators.series import BY_BAR_NO, with_formulas
from tickloom.operators.untapped import find_nearest_untapped_levels
from tickloom.plans import inputs
from tickloom.runtime import materialize, resolve_output_dir
from tickloom.sources.logs import make_run_timestamp


def _dated_bars(spark: SparkSession, data_dir: str, partitions: int = 0) -> DataFrame:
    return levels.with_periods(
        inputs.minute_bars(spark, data_dir, partitions=partitions)
    )


def session_vwap_speed(
    spark: SparkSession, data_dir: str, gap_minutes: float = 45
) -> DataFrame:
    """Sessionize range bars by inactivity gap and compute running VWAP, TWAP and bar speed.

    Range bars form faster when the market is busy, so ``bar_seconds`` and its ratio to the rolling
    median measure activity. TWAP weights each bar by that duration.
    """
    bars = inputs.range_bars(spark, data_dir).select(
        "symbol", "bar_no", "ts", "high", "low", "close", "volume"
    )
    weighted_bars = sessions.with_time_weights(
        materialize(sessions.sessionize(bars, gap_minutes))
    )
    session_prices = sessions.session_prices(weighted_bars, "time_weight")
    return with_formulas(
        session_prices,
        bar_speed([60]) + sessions.rolling_twap([60], "time_weight"),
        BY_BAR_NO,
    ).select(
        "symbol",
        "bar_no",
        "session_no",
        "bars_since_start",
        "bar_seconds",
        "speed_rel_60",
        "session_vwap",
        "session_twap",
        "twap_60",
    )


def session_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous trading day's levels, overnight range and opening range for each futures bar.

    Trading days start at 18:00 New York time. Ranges use only data available as of each bar.
    """
    return sessions.session_levels(inputs.range_bars(spark, data_dir)).select(
        "symbol",
        "bar_no",
        "trade_date",
        "prev_high",
        "prev_low",
        "prev_close",
        "prev_session_delta",
        "prev_delta_sum",
        "prev_vwap",
        "is_night",
        "night_high",
        "night_low",
        "or_high",
        "or_low",
        "or_position",
    )


def prior_period_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open, previous day and week levels, and initial balance for each minute bar.

    The previous period is the symbol's last New York day or week with bars. The initial balance ``ib`` is the
    09:30 to 10:30 range and is null until complete; ``ib_position`` is 1 above it and -1 below.
    """
    return levels.prior_levels(_dated_bars(spark, data_dir)).select(
        "symbol",
        "ts",
        "day_open",
        "prev_high",
        "prev_low",
        "prev_close",
        "prev_mid",
        "prev_day_vwap",
        "prev_week_vwap",
        "ib_high",
        "ib_low",
        "ib_position",
    )


def anchored_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAPs anchored at the running daily and weekly highs and lows.

    An anchor resets only on a strictly higher high or lower low. Price above an anchored VWAP means that
    buyers since the anchor are in profit on average.
    """
    partitions = inputs.minute_partitions(spark, data_dir)
    return levels.anchored_vwaps(
        _dated_bars(spark, data_dir, partitions), partitions=partitions
    ).select(
        "symbol",
        "ts",
        "vwap_day_high",
        "vwap_day_low",
        "vwap_week_high",
        "vwap_week_low",
    )


def point_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point of control (highest-volume price) for each hour, New York day and week.

    Volume is assigned to each bar's close, in 50 bins between the period's lowest and highest close.
    """
    partitions = inputs.minute_partitions(spark, data_dir)
    poc_levels = profiles.points_of_control(
        _dated_bars(spark, data_dir, partitions), partitions=partitions
    )
    return poc_levels.select("symbol", "period", "period_start", "bars", "poc")


def value_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the value area (price range containing 70% of volume) for each day and week.

    Also writes a new version of ``prior_value_areas``: every bar with the previous day's and week's value areas
    and its distances to them. The current period is excluded to avoid lookahead bias.
    """
    partitions = inputs.minute_partitions(spark, data_dir)
    bars = materialize(
        _dated_bars(spark, data_dir, partitions).drop("open", "vwap", "minute")
    )
    areas = materialize(profiles.value_areas(bars, partitions=partitions))
    features = profiles.with_prior_value_areas(
        bars.drop("high", "low", "volume"), areas
    )
    features.write.parquet(
        f"{resolve_output_dir(spark, out_dir, 'value_areas')}/prior_value_areas/run={make_run_timestamp()}"
    )
    return areas


def untapped_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest untouched prior closes and points of control for each minute bar.

    Price tends to revisit these levels. Only the most recent few are retained per period.
    """
    return find_nearest_untapped_levels(
        _dated_bars(spark, data_dir, inputs.minute_partitions(spark, data_dir))
    )
