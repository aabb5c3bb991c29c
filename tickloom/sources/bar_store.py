"""An append-only table of minute bars that accepts late, corrected and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.cleaning import PRICES, has_positive_prices
from tickloom.sources.logs import log_exists, scan_log

_RAW_BAR_KEY = ["symbol", "ts", "row_id"]
_VALUE_COLUMNS = (*PRICES, "volume", "vwap")
_SCHEMA = f"symbol string, ts timestamp, row_id bigint, {', '.join(f'{name} double' for name in _VALUE_COLUMNS)}, month date"


def merge_raw_bars(raw_bars: DataFrame, path: str) -> None:
    """Append the raw bars not yet stored under their ``(symbol, ts, row_id)``, so batches may repeat or overlap.

    Only the batch's month partitions are read, and existing data is never rewritten.
    """
    spark = raw_bars.sparkSession
    new_bars = raw_bars.select(
        *_RAW_BAR_KEY, *_VALUE_COLUMNS, clock.utc_month("ts").alias("month")
    )
    if log_exists(spark, path):
        months = new_bars.agg(F.collect_set("month")).first()[0]
        existing_bars = (
            spark.read.schema(_SCHEMA).parquet(path).filter(F.col("month").isin(months))
        )
        new_bars = new_bars.join(existing_bars, _RAW_BAR_KEY, "left_anti")
    sorted_bars = new_bars.hint("rebalance", "month").sortWithinPartitions(
        "month", "symbol", "ts"
    )
    sorted_bars.write.mode("append").partitionBy("month").parquet(path)


def read_bars(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read the latest valid version of each bar, optionally filtered by symbol and inclusive UTC date range."""
    valid_row_id = F.when(has_positive_prices(), F.col("row_id"))
    return (
        scan_log(spark.read.schema(_SCHEMA).parquet(path), "ts", symbol, start, end)
        .fillna(0.0, ["volume"])
        .groupBy("symbol", "ts")
        .agg(
            F.max(valid_row_id).alias("row_id"),
            *(F.max_by(name, valid_row_id).alias(name) for name in _VALUE_COLUMNS),
            F.count("*").alias("deliveries"),
        )
        .dropna(subset=["row_id"])
    )
