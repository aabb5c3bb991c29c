"""Hourly, daily and weekly volume profiles. Inputs come from ``levels.with_periods``.

Hours and days nest within weeks, so every aggregation here reuses a single shuffle by symbol and week.
The ``partitions`` argument sets the minimum partition count for that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.frames import spread
from tickloom.operators.levels import with_distances

_PERIOD_KEYS = ["week", "symbol", "period", "period_start"]
_BIN_EDGE_TOLERANCE = 1e-7
_TOLERANCE_FACTOR = 1 - 1e-9

VALUE_LEVELS = ("poc", "va_low", "va_high")


def points_of_control(
    bars: DataFrame,
    periods: Sequence[str] = ("hour", "day", "week"),
    bins: int = 50,
    timezone: str = clock.NEW_YORK,
    partitions: int = 0,
) -> DataFrame:
    """Compute the point of control (POC) per symbol and period: the midpoint of the highest-volume close-price bin.

    Ties go to the lowest bin. ``poc`` is null for periods with a single bar or no volume. Each row also
    includes the period's last timestamp and close.
    """
    period_starts = {
        "hour": clock.plus_minutes("ts", -(F.col("minute") % 60)),
        "day": clock.at_local_time("day", zone=timezone),
        "week": clock.at_local_time("week", zone=timezone),
    }
    period_structs = (
        F.struct(F.lit(p).alias("period"), period_starts[p].alias("period_start"))
        for p in periods
    )
    window = Window.partitionBy(*_PERIOD_KEYS)
    close = F.col("close")
    lo = F.col("lo")
    hi = F.col("hi")
    bin_idx = F.least(
        F.floor(F.try_divide(bins * (close - lo), hi - lo) + _BIN_EDGE_TOLERANCE),
        F.lit(bins - 1),
    )
    poc_bin = F.max_by("bin", F.struct("volume", -F.col("bin")))
    return (
        spread(bars, "week", "symbol", at_least=partitions)
        .select(
            "week", "symbol", "ts", close, "volume", F.inline(F.array(*period_structs))
        )
        .withColumns({"lo": F.min(close).over(window), "hi": F.max(close).over(window)})
        .groupBy(*_PERIOD_KEYS, lo, hi, bin_idx.alias("bin"))
        .agg(
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
            F.max("ts").alias("ts"),
            F.max_by(close, "ts").alias("close"),
        )
        .groupBy(*_PERIOD_KEYS, lo, hi)
        .agg(
            F.sum("bars").alias("bars"),
            F.when(
                (F.sum("bars") > 1) & (F.sum("volume") > 0),
                lo + (poc_bin + 0.5) * (hi - lo) / bins,
            ).alias("poc"),
            F.max("ts").alias("last_ts"),
            F.max_by(close, "ts").alias("last_close"),
        )
        .drop("lo", "hi")
    )


def grow_value_area(volumes: Column, share: float) -> Column:
    """Return a struct with the bin indices of the POC and the lower and upper bounds of the value area.

    The area expands from the POC into the higher-volume adjacent bin (the upper on ties) until it covers
    ``share`` of total volume or both adjacent bins are empty. Comparisons allow for floating-point error.
    """

    def init_area(max_volume: Column) -> Column:
        poc_bin = (
            F.array_position(
                F.transform(volumes, lambda x: x >= max_volume * _TOLERANCE_FACTOR),
                True,
            ).cast("int")
            - 1
        )
        target = (
            share
            * F.aggregate(volumes, F.lit(0.0), lambda acc, x: acc + x)
            * _TOLERANCE_FACTOR
        )
        return F.struct(
            *(poc_bin.alias(level) for level in VALUE_LEVELS),
            (target - volumes[poc_bin]).alias("missing"),
        )

    def expand_area(area: Column, _: Column) -> Column:
        low = area["va_low"] - 1
        high = area["va_high"] + 1
        remaining = area["missing"]
        below, above = (
            F.coalesce(F.get(volumes, idx), F.lit(0)) for idx in (low, high)
        )
        return (
            F.when((remaining <= 0) | (above + below == 0), area)
            .when(
                above >= below * _TOLERANCE_FACTOR,
                area.withField("va_high", high).withField("missing", remaining - above),
            )
            .otherwise(
                area.withField("va_low", low).withField("missing", remaining - below)
            )
        )

    return F.aggregate(
        volumes, F.transform(F.array(F.array_max(volumes)), init_area)[0], expand_area
    )


def value_areas(
    bars: DataFrame,
    periods: Sequence[str] = ("day", "week"),
    bins: int = 100,
    share: float = 0.7,
    partitions: int = 0,
) -> DataFrame:
    """Compute the POC and the value area covering ``share`` of total volume, per symbol and period.

    Each bar's volume is distributed evenly across the bins from its low to its high.
    """
    window = Window.partitionBy(*_PERIOD_KEYS)
    lo = F.col("lo")
    bin_width = F.col("width")
    first_bin, last_bin = (
        F.least(
            F.floor(F.try_divide(F.col(price) - lo, bin_width) + _BIN_EDGE_TOLERANCE),
            F.lit(bins - 1),
        ).cast("int")
        for price in ("low", "high")
    )
    period_structs = (
        F.struct(F.lit(name).alias("period"), F.col(name).alias("period_start"))
        for name in periods
    )
    period_stats = {
        "lo": F.min("low").over(window),
        "hi": F.max("high").over(window),
        "bars": F.count("*").over(window),
    }
    volumes = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda idx: F.coalesce(F.col("by_bin")[idx], F.lit(0)),
    )
    has_area = (F.col("bars") > 1) & (F.col("traded") > 0)
    level_prices = (
        (lo + (F.col("area")[level] + 0.5) * bin_width).alias(level)
        for level in VALUE_LEVELS
    )
    return (
        spread(
            bars.filter(F.col("low") <= F.col("high")),
            "week",
            "symbol",
            at_least=partitions,
        )
        .select(
            "week",
            "symbol",
            "low",
            "high",
            "volume",
            F.inline(F.array(*period_structs)),
        )
        .withColumns(period_stats)
        .withColumn("width", (F.col("hi") - lo) / bins)
        .withColumn("per_bin", F.col("volume") / (last_bin - first_bin + 1))
        .withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))
        .groupBy(*_PERIOD_KEYS, lo, bin_width, "bars", "bin")
        .agg(F.sum("per_bin").alias("volume"))
        .groupBy(*_PERIOD_KEYS, lo, bin_width, "bars")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "volume"))).alias(
                "by_bin"
            ),
            F.sum("volume").alias("traded"),
        )
        .withColumn("volumes", volumes)
        .withColumn("area", F.when(has_area, grow_value_area(F.col("volumes"), share)))
        .select("symbol", "period", "period_start", *level_prices)
    )


def with_prior_value_areas(
    bars: DataFrame, areas: DataFrame, periods: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Add the previous day's and week's value area levels to each bar, with the close's distance from each."""
    for period in periods:
        prior_window = (
            Window.partitionBy("symbol")
            .orderBy(period)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        period_areas = areas.filter(F.col("period") == period).select(
            "symbol",
            F.col("period_start").alias(period),
            F.struct(*VALUE_LEVELS).alias("area"),
        )
        level_cols = [f"prev_{period}_{level}" for level in VALUE_LEVELS]
        prior_areas = (
            bars.select("symbol", period)
            .distinct()
            .join(period_areas, ["symbol", period], "left")
            .withColumn("area", F.last("area", ignorenulls=True).over(prior_window))
            .select("symbol", period, "area.*")
            .toDF("symbol", period, *level_cols)
        )
        bars = with_distances(
            bars.join(prior_areas, ["symbol", period], "left"), level_cols
        )
    return bars
