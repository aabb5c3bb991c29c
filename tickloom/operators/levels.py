"""Price levels computed from minute bars grouped by calendar period.

A symbol has at most one bar per minute, so daily and weekly groups stay small regardless of table
size, and the number of daily rows per symbol grows only with the date range.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.frames import spread


def with_periods(bars: DataFrame, timezone: str = clock.NEW_YORK) -> DataFrame:
    """Add the local ``day``, the Monday of its ``week`` and the ``minute`` of the day."""
    local_time_cols = {
        "day": clock.local_date("ts", timezone),
        "minute": clock.minute_of_day("ts", timezone),
    }
    return bars.withColumns(local_time_cols).withColumn("week", F.trunc("day", "week"))


def with_distances(
    bars: DataFrame, levels: Iterable[str], scale_col: str | None = None
) -> DataFrame:
    """Add ``dist_<level>``, the close minus each level, optionally divided by ``scale_col``."""
    scale = F.col(scale_col) if scale_col else F.lit(1)
    return bars.withColumns(
        {
            f"dist_{level}": F.try_divide(F.col("close") - F.col(level), scale)
            for level in levels
        }
    )


def prior_levels(
    bars: DataFrame, ib_minutes: int = 60, causal: bool = True
) -> DataFrame:
    """Add the day's open, the previous day's and week's levels and the initial balance (IB).

    ``bars`` comes from :func:`with_periods`. The IB is the price range of the first ``ib_minutes`` after
    the market open. It is null until that period ends, or populated for the whole day if ``causal`` is false.
    """
    minute, close = F.col("minute"), F.col("close")
    ib_end = clock.minutes(clock.MARKET_OPEN) + ib_minutes
    in_ib_period = (minute >= clock.minutes(clock.MARKET_OPEN)) & (minute < ib_end)
    week_window = Window.partitionBy("symbol", "week").orderBy("day")
    symbol_window = Window.partitionBy("symbol").orderBy("week", "day")
    lag_cols = ("high", "low", "close", "day_vwap", "week_vwap")
    daily_levels = (
        bars.groupBy("symbol", "week", "day")
        .agg(
            F.min_by("open", "ts").alias("day_open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by(close, "ts").alias("close"),
            F.max_by("vwap", F.when(F.col("vwap").isNotNull(), F.col("ts"))).alias(
                "day_vwap"
            ),
            F.max(F.when(in_ib_period, F.col("high"))).alias("ib_high"),
            F.min(F.when(in_ib_period, F.col("low"))).alias("ib_low"),
        )
        .repartition("symbol")
        .withColumn("week_vwap", F.last("day_vwap", ignorenulls=True).over(week_window))
        .withColumns(
            {f"prev_{name}": F.lag(name).over(symbol_window) for name in lag_cols}
        )
        .withColumn("prev_week_vwap", F.first("prev_week_vwap").over(week_window))
        .withColumn("prev_mid", (F.col("prev_high") + F.col("prev_low")) / 2)
        .drop("week", *lag_cols)
    )
    is_ib_available = minute >= ib_end if causal else F.lit(True)
    ib_high = F.col("ib_high")
    ib_low = F.col("ib_low")
    return (
        bars.join(daily_levels, ["symbol", "day"], "left")
        .withColumns(
            {
                "ib_high": F.when(is_ib_available, ib_high),
                "ib_low": F.when(is_ib_available, ib_low),
            }
        )
        .withColumn(
            "ib_position",
            F.when(close > ib_high, 1)
            .when(close < ib_low, -1)
            .when(ib_high.isNotNull(), 0),
        )
    )


def anchored_vwaps(
    bars: DataFrame,
    periods: Sequence[str] = ("day", "week"),
    causal: bool = True,
    partitions: int = 0,
) -> DataFrame:
    """Add ``vwap_<period>_<high|low>``, the VWAP anchored at the first bar to set the period's high or low.

    ``bars`` comes from :func:`with_periods`. The anchor is the running high or low. If ``causal`` is false,
    it is the whole period's high or low, known only in hindsight; the VWAP is then null before the anchor
    and for single-bar periods. ``partitions`` is the minimum partition count for the shuffle by week and symbol.
    """
    anchors, vwaps = {}, {}
    turnover = (F.col("high") + F.col("low") + F.col("close")) / 3 * F.col("volume")
    for period in periods:
        keys = list(dict.fromkeys(["week", "symbol", period]))
        window = Window.partitionBy(*keys)
        for side, signed_price in (("high", F.col("high")), ("low", -F.col("low"))):
            anchor = f"_anchor_{period}_{side}"
            anchors[anchor] = F.max(signed_price).over(
                window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
            )
            anchor_window = (
                Window.partitionBy(*keys, anchor)
                .orderBy("ts")
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            vwap = F.try_divide(
                F.sum(turnover).over(anchor_window), F.sum("volume").over(anchor_window)
            )
            if not causal:
                vwap = F.when(
                    (F.col(anchor) == F.max(signed_price).over(window))
                    & (F.count("*").over(window) > 1),
                    vwap,
                )
            vwaps[f"vwap_{period}_{side}"] = vwap
    return (
        spread(bars, "week", "symbol", at_least=partitions)
        .withColumns(anchors)
        .withColumns(vwaps)
        .drop(*anchors)
    )
