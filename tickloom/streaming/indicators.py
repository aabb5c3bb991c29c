"""Incremental computation of MACD, RSI, average true range and on-balance volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions import indicators
from tickloom.streaming.replay import Replay
from tickloom.streaming.tables import ChangeLog

_FORMULAS = (
    indicators.macd() + indicators.rsi([14]) + indicators.atr([14]) + indicators.obv()
)


class IndicatorView:
    """Incremental view of per-bar indicators. A late bar triggers recomputation of all subsequent bars."""

    def __init__(self, base_dir: str):
        self.replay = Replay(
            base_dir, ["high", "low", "close", "volume"], _FORMULAS.lookback, _FORMULAS
        )
        value_schema = (
            "macd double, macd_signal double, rsi_14 double, atr_14 double, obv double"
        )
        self.results = ChangeLog(f"{base_dir}/indicators", "ts", value_schema)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute indicators for a micro-batch's bars and recompute them for any stored bars that follow."""
        self.results.append(
            self.replay.featured(batch_df, batch_id).filter("ts >= since"), batch_id
        )
