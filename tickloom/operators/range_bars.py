"""Range bars, which close on a price range threshold instead of a time interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.cleaning import PRICES
from tickloom.operators.scans import Scan, keyed_scan
from tickloom.operators.series import BY_MINUTE, SeriesSpec, number_rows
from tickloom.operators.sessions import sessionize
from tickloom.runtime import materialize

RANGE_BAR_SCHEMA = (
    "start_ts timestamp, end_ts timestamp, open double, high double, low double, close double, volume double, "
    "minutes bigint, complete boolean"
)


def extended(bar: dict | None, minute_bar: dict) -> dict:
    """Return ``bar`` extended by one minute bar, starting a new bar if it is ``None``. Reusable in custom scans."""
    bar = bar or minute_bar | {
        "start_ts": minute_bar["ts"],
        "volume": 0.0,
        "minutes": 0,
        "complete": False,
    }
    return bar | {
        "end_ts": minute_bar["ts"],
        "high": max(bar["high"], minute_bar["high"]),
        "low": min(bar["low"], minute_bar["low"]),
        "close": minute_bar["close"],
        "volume": bar["volume"] + minute_bar["volume"],
        "minutes": bar["minutes"] + 1,
    }


def make_range_bar_scan(height_ticks: int) -> Scan:
    """Create a scan that closes a bar once it spans ``height_ticks`` and emits any incomplete bar at session end."""

    def step(bar: dict | None, minute_bar: dict) -> tuple[dict | None, list[dict]]:
        bar = extended(bar, minute_bar)
        if (
            round(bar["high"] / minute_bar["tick_size"])
            - round(bar["low"] / minute_bar["tick_size"])
            >= height_ticks
        ):
            return None, [bar | {"complete": True}]
        return bar, []

    return Scan(step, finish=lambda bar: [bar] if bar else [])


def form_bars(minute_bars: DataFrame, scan: Scan, gap_minutes: float = 5) -> DataFrame:
    """Build bars by running ``scan`` over each session, and number them per symbol from 1.

    ``minute_bars`` must have a ``tick_size`` column. The scan must emit ``RANGE_BAR_SCHEMA`` rows with a ``start_ts``.
    """
    sessions = sessionize(minute_bars, gap_minutes, BY_MINUTE)
    sessions = sessions.select(
        "symbol", "session_no", "ts", *PRICES, "volume", "tick_size"
    )
    bars = materialize(
        keyed_scan(sessions, ["symbol", "session_no"], ["ts"], scan, RANGE_BAR_SCHEMA)
    )
    by_start_ts = SeriesSpec(
        ["symbol"],
        ["start_ts", "session_no", "emitted_no"],
        "unix_seconds(start_ts) / 60",
    )
    value_columns = bars.drop("symbol", "session_no", "emitted_no").columns
    return number_rows(bars, by_start_ts).select(
        "symbol", (F.col("seq") + 1).alias("bar_no"), *value_columns
    )
