"""Validate, deduplicate and repair raw bars before analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.numeric import finite_or_null
from tickloom.functions.running import first_non_null, last_non_null
from tickloom.operators.frames import join_lookup
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.series import (
    BLOCK_COLUMN,
    BY_MINUTE,
    SeriesSpec,
    accumulate,
    repartition_by_block,
)

PRICES = ("open", "high", "low", "close")


def has_positive_prices() -> Column:
    """Check that all four OHLC prices are non-null and positive."""
    return (
        (F.col("open") > 0)
        & (F.col("high") > 0)
        & (F.col("low") > 0)
        & (F.col("close") > 0)
    )


def keep_latest(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``.

    Rows that tie on the version must be exact duplicates. This is an aggregation, so duplicates
    are combined map-side, however many a key has.
    """
    return df.groupBy(*keys).agg(
        *(
            F.max_by(name, version).alias(name)
            for name in df.columns
            if name not in keys
        )
    )


def _measure_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype in ("double", "bigint") and name not in (*PRICES, "bar_no")
    ]


def valid_minute_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest row with positive OHLC prices per symbol and minute, filling null volume with 0."""
    return keep_latest(
        raw_bars.filter(has_positive_prices()), ["symbol", "ts"], "row_id"
    ).fillna(0.0, ["volume"])


def clean_minute_blocks(raw_bars: DataFrame, *measures: str) -> DataFrame:
    """Return prices, volume and ``measures`` as in :func:`clean_minute_bars`, partitioned for full-history aggregates.

    Raw bars are shuffled once, into the blocks that ``accumulate`` uses, and deduplicated within each block.
    """
    # A single struct gives the block summaries and the rows the same projection, so they can reuse one shuffle.
    bar = F.struct(*PRICES, "volume", *measures).alias("bar")
    partitioned = repartition_by_block(
        raw_bars.filter(has_positive_prices()).select("symbol", "ts", "row_id", bar),
        BY_MINUTE,
    )
    keys = [BLOCK_COLUMN, "symbol", "ts"]
    return (
        keep_latest(partitioned, keys, "row_id")
        .select(*keys, "bar.*")
        .fillna(0.0, ["volume"])
    )


def valid_range_bars(raw_bars: DataFrame) -> DataFrame:
    """Drop range bars missing a timestamp or OHLC price, fill null measures with 0 and deduplicate."""
    return (
        raw_bars.dropna(subset=["ts", *PRICES])
        .fillna(0, _measure_columns(raw_bars))
        .dropDuplicates(["symbol", "bar_no"])
    )


def deduplicate_venue_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows by symbol, venue and minute."""
    return df.dropDuplicates(["symbol", "venue", "ts"])


def filter_priced_venue_rows(
    venue_minutes: DataFrame, venue: str = "perp"
) -> DataFrame:
    """Return a venue's timestamped rows with positive OHLC prices, keeping duplicates and filling null measures with 0."""
    valid_bars = venue_minutes.filter(
        (F.col("venue") == venue) & has_positive_prices() & F.col("ts").isNotNull()
    )
    return valid_bars.drop("venue").fillna(0, _measure_columns(valid_bars))


def valid_venue_bars(venue_minutes: DataFrame, venue: str = "perp") -> DataFrame:
    """Deduplicate the output of :func:`filter_priced_venue_rows` by symbol and minute."""
    return filter_priced_venue_rows(venue_minutes, venue).dropDuplicates(
        ["symbol", "ts"]
    )


def filter_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is ``None``."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def filter_session(
    bars: DataFrame,
    start: str = clock.MARKET_OPEN,
    end: str = clock.MARKET_CLOSE,
    zone: str = clock.NEW_YORK,
) -> DataFrame:
    """Keep bars in ``[start, end)`` local time, adding ``trade_date`` and ``minute``."""
    return (
        bars.withColumn("trade_date", clock.local_date("ts", zone))
        .withColumn("minute", clock.minute_of_day("ts", zone))
        .filter(
            (F.col("minute") >= clock.minutes(start))
            & (F.col("minute") < clock.minutes(end))
        )
    )


def filter_lookback(
    df: DataFrame, days: float, ts: str = "ts", keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Keep rows within ``days`` 24-hour periods of the latest timestamp for their key."""
    latest_timestamps = df.groupBy(*keys).agg(F.max(ts).alias("_newest"))
    age_seconds = (F.unix_micros("_newest") - F.unix_micros(ts)) / 1e6
    return (
        join_lookup(df, latest_timestamps, keys)
        .filter(age_seconds <= days * 86400)
        .select(*df.columns)
    )


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = BY_MINUTE,
    backfill: bool = False,
    default: float | None = None,
    suffix: str = "",
) -> DataFrame:
    """Forward-fill null and non-finite values.

    Leading gaps are filled with ``default``. With ``backfill``, the first valid value takes precedence,
    which introduces look-ahead bias. Output columns use the input names plus ``suffix``.
    """
    fill_aggs = {
        f"_last_{name}": last_non_null(finite_or_null(name)) for name in columns
    }
    if backfill:
        fill_aggs |= {
            f"_first_{name}": first_non_null(finite_or_null(name)) for name in columns
        }
    filled_cols = {
        name
        + suffix: F.coalesce(
            f"_last_{name}", *([f"_first_{name}"] if backfill else []), F.lit(default)
        )
        for name in columns
    }
    return accumulate(df, series, **fill_aggs).withColumns(filled_cols).drop(*fill_aggs)


def winsorize(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    low: float = 0.001,
    high: float = 0.999,
) -> DataFrame:
    """Add ``output_col``: ``value_col`` clipped to its exact ``low`` and ``high`` quantiles per key."""
    bounds = exact_quantiles(df, keys, value_col, _floor=low, _ceiling=high)
    clipped = F.when(
        F.col(value_col).isNotNull(),
        F.least(F.greatest(value_col, "_floor"), "_ceiling"),
    )
    return (
        join_lookup(df, bounds, keys)
        .withColumn(output_col, clipped)
        .drop("_floor", "_ceiling")
    )


@dataclass(frozen=True)
class ZeroToNullRule:
    """Identifies the columns and rows where a collector wrote 0 as a placeholder for missing values."""

    columns: Sequence[str]
    venue: str | None = None
    start: str | None = None
    """Start of the affected UTC date range (inclusive)."""
    end: str | None = None
    """End of the affected UTC date range (exclusive)."""
    only_together: bool = False
    """Whether to treat zeros as missing only in rows where all of ``columns`` are 0."""

    def applies(self) -> Column:
        """Return a condition matching the rows that this rule covers."""
        date = clock.utc_date("ts")
        conditions = (
            [F.col(name) == 0 for name in self.columns] if self.only_together else []
        )
        if self.venue:
            conditions.append(F.col("venue") == self.venue)
        if self.start:
            conditions.append(date >= F.lit(self.start).cast("date"))
        if self.end:
            conditions.append(date < F.lit(self.end).cast("date"))
        return reduce(and_, conditions, F.lit(True))


def repair_series(
    df: DataFrame, rules: Sequence[ZeroToNullRule], clock_offset_minutes: int = 0
) -> DataFrame:
    """Shift ``ts`` by a fixed offset, then replace placeholder zeros with nulls and count them in ``repaired``."""
    zero_conditions = {
        name: (F.col(name) == 0)
        & reduce(or_, (rule.applies() for rule in rules if name in rule.columns))
        for name in dict.fromkeys(name for rule in rules for name in rule.columns)
    }
    return (
        df.withColumn("ts", clock.plus_minutes("ts", clock_offset_minutes))
        .withColumn(
            "repaired",
            sum(
                (
                    F.when(condition, 1).otherwise(0)
                    for condition in zero_conditions.values()
                ),
                F.lit(0),
            ),
        )
        .withColumns(
            {
                name: F.when(condition, None).otherwise(F.col(name))
                for name, condition in zero_conditions.items()
            }
        )
    )
