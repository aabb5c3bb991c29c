"""Fixed-duration window aggregations for update mode. A late row updates only the windows that contain it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock, indicators
from tickloom.operators.cleaning import valid_venue_bars
from tickloom.operators.frames import derive_once
from tickloom.operators.resampling import candle


def longer_bars(venue_minutes: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample ``venue_minutes`` into bars of the given duration, dropping duplicates however late they arrive."""
    return (
        valid_venue_bars(venue_minutes)
        .groupBy("symbol", clock.floor_time("ts", minutes).alias("bucket_start"))
        .agg(
            *candle(),
            F.sum("delta").alias("delta"),
            F.count("*").cast("int").alias("minutes"),
        )
    )


def sliding_volatility(
    minute_closes: DataFrame, window_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Compute realised volatility over sliding windows from valid minute-close records.

    A corrected close invalidates two returns, which a running sum cannot retract. Each window's state therefore holds
    the latest close for each of its minutes and for the preceding minute.
    """
    window = F.window(
        "ts",
        f"{window_minutes + 1} minutes",
        f"{slide_minutes} minutes",
        f"{slide_minutes - 1} minutes",
    )
    minute_offset = (F.unix_seconds("ts") - F.unix_seconds("window.start")) / 60
    latest_closes = (
        F.max_by("close", F.when(F.col("minute") == n, F.col("row_id")))
        for n in range(window_minutes + 1)
    )
    windows = (
        minute_closes.withColumn("window", window)
        .withColumn("minute", minute_offset)
        .groupBy("symbol", clock.plus_minutes("window.start", 1).alias("window_start"))
        .agg(F.array(*latest_closes).alias("closes"))
    )

    def mean(values: Column) -> Column:
        return F.try_divide(
            F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value),
            F.size("returns"),
        )

    prev_closes, closes = (F.slice("closes", start, window_minutes) for start in (1, 2))
    variance = mean(F.transform("returns", lambda value: (value - F.col("mean")) ** 2))
    window_stats = derive_once(
        windows,
        {
            "returns": F.array_compact(
                F.zip_with(prev_closes, closes, lambda prev, curr: curr / prev - 1)
            )
        },
        {"n": F.size("returns"), "mean": mean(F.col("returns"))},
        {"realized_vol": F.sqrt(variance * indicators.BARS_PER_DAY)},
    )
    regime = F.expr(indicators.volatility_regime("realized_vol")).alias("vol_regime")
    return window_stats.filter(F.col("n") >= 2).select(
        "symbol", "window_start", "n", "realized_vol", regime
    )
