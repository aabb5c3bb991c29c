"""Loaders for the cleaned input tables shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import cleaning
from tickloom.operators.frames import estimate_partitions, widen
from tickloom.sources.tables import SCHEMAS

FORECAST_KEY = ("symbol", "made_at")


def minute_bars(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Load valid bars, deduplicated by symbol and minute. ``partitions`` is the minimum shuffle partition count."""
    raw_minute_bars = spark.read.schema(SCHEMAS["minute_bars"]).parquet(
        f"{data_dir}/minute_bars.parquet"
    )
    partitioned_bars = widen(
        cleaning.filter_symbols(raw_minute_bars, symbols),
        "symbol",
        "ts",
        at_least=partitions,
    )
    return cleaning.valid_minute_bars(partitioned_bars).select(
        "symbol", "ts", *cleaning.PRICES, "volume", "vwap"
    )


def minute_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prices and volume of :func:`minute_bars` in blocks.

    Deduplication reuses the shuffle that full-history calculations already require.
    """
    raw_minute_bars = spark.read.schema(SCHEMAS["minute_bars"]).parquet(
        f"{data_dir}/minute_bars.parquet"
    )
    return cleaning.clean_minute_blocks(raw_minute_bars)


def minute_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the partition count needed to keep tasks small when shuffling all minute bars."""
    return estimate_partitions(
        spark.read.schema(SCHEMAS["minute_bars"]).parquet(
            f"{data_dir}/minute_bars.parquet"
        )
    )


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one valid range bar per symbol and bar number."""
    raw_range_bars = spark.read.schema(SCHEMAS["range_bars"]).parquet(
        f"{data_dir}/range_bars.parquet"
    )
    return cleaning.valid_range_bars(raw_range_bars)


def listed_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load range bars for the symbols in the symbol master, joined with their ``tick_size``."""
    instruments = spark.read.schema(SCHEMAS["instruments"]).parquet(
        f"{data_dir}/instruments.parquet"
    )
    return range_bars(spark, data_dir).join(
        instruments.select("symbol", "tick_size"), "symbol"
    )


def perp_bars(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the perpetual futures venue's minute bars with prices, volume, delta and ``extra_cols``."""
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    bars = cleaning.valid_venue_bars(venue_minutes)
    return bars.select("symbol", "ts", *cleaning.PRICES, "volume", "delta", *extra_cols)


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each logged forecast."""
    forecast_log = spark.read.schema(SCHEMAS["forecast_log"]).parquet(
        f"{data_dir}/forecast_log.parquet"
    )
    return cleaning.keep_latest(forecast_log, FORECAST_KEY, "row_id")


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest recorded actuals for each forecast."""
    forecast_actuals = spark.read.schema(SCHEMAS["forecast_actuals"]).parquet(
        f"{data_dir}/forecast_actuals.parquet"
    )
    return cleaning.keep_latest(forecast_actuals, FORECAST_KEY, "row_id").drop("row_id")
