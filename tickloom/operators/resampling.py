"""Resampling of bars to longer timeframes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock


def candle() -> list[Column]:
    """Return the OHLCV aggregate expressions that combine several bars into one."""
    return [
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample(
    bars: DataFrame,
    minutes: Sequence[int],
    daily: bool = False,
    origin_minutes: int = 0,
    zone: str = clock.NEW_YORK,
) -> DataFrame:
    """Aggregate to one bar per symbol, ``timeframe`` and non-empty bucket.

    ``vwap`` is the unweighted mean of the vendor's VWAP. Buckets are offset from the hour by
    ``origin_minutes``, and daily buckets use local dates. Bars are pre-aggregated to the largest
    interval common to all timeframes, so only the pre-aggregated rows are exploded per timeframe.
    """
    base_minutes = math.gcd(*minutes, origin_minutes, 15 if daily else 0)
    starts = {
        f"{interval}m": clock.floor_time("ts", interval, origin_minutes)
        for interval in minutes
    }
    if daily:
        starts["1d"] = clock.at_local_time(clock.local_date("ts", zone), zone=zone)
    buckets = (
        F.struct(F.lit(name).alias("timeframe"), start.alias("bucket_start"))
        for name, start in starts.items()
    )
    return (
        bars.groupBy("symbol", clock.floor_time("ts", base_minutes).alias("piece"))
        .agg(
            *candle(),
            F.sum("vwap").alias("vwap_sum"),
            F.count("vwap").alias("vwaps"),
            F.count("*").alias("bars"),
        )
        .withColumnRenamed("piece", "ts")
        .select("*", F.inline(F.array(*buckets)))
        .groupBy("symbol", "timeframe", "bucket_start")
        .agg(
            *candle(),
            F.try_divide(F.sum("vwap_sum"), F.sum("vwaps")).alias("vwap"),
            F.sum("bars").alias("bars"),
        )
    )
