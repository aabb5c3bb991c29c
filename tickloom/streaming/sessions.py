"""Streaming session aggregation of range bars. A late bar can merge two sessions into one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from tickloom.operators.cleaning import valid_range_bars
from tickloom.runtime import block_slots

_SESSION_AGGREGATORS = {
    "session_start": np.minimum,
    "session_end": np.maximum,
    "bars": np.add,
    "high": np.maximum,
    "low": np.minimum,
    "volume": np.add,
    "delta": np.add,
    "turnover": np.add,
}


def session_totals(range_bars: DataFrame, gap_minutes: int = 45) -> DataFrame:
    """Emit new and changed sessions in update mode. A superseded session start gets a tombstone with ``bars`` = 0.

    Spark's session windows need a watermark, which would drop late bars, so session totals are kept in state keyed by
    symbol. Blocks of bars are pre-aggregated into partial sessions to reduce skew from a dominant symbol.
    """

    def merge_sessions(partials: pd.DataFrame) -> pd.DataFrame:
        partials = partials.sort_values("session_start")
        gaps = (
            partials["session_start"].to_numpy()[1:]
            - partials["session_end"].cummax().to_numpy()[:-1]
        )
        start_indices = np.flatnonzero(np.append(True, gaps > gap_minutes * 60_000_000))
        totals = {
            name: ufunc.reduceat(partials[name].to_numpy(), start_indices)
            for name, ufunc in _SESSION_AGGREGATORS.items()
        }
        return pd.DataFrame({"symbol": partials["symbol"].iloc[0]} | totals)

    def update_state(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            pd.DataFrame(
                {"symbol": key[0]} | dict(zip(_SESSION_AGGREGATORS, state.get))
            )
            if state.exists
            else None
        )
        updated = previous
        for partials in batches:
            updated = merge_sessions(pd.concat([updated, partials]))
        state.update(tuple(updated[name].tolist() for name in _SESSION_AGGREGATORS))
        changes = [
            pd.concat([updated, previous, previous]).drop_duplicates(
                ["session_start", "bars"], keep=False
            )
        ]
        if previous is not None:
            changes.append(
                previous[
                    ~previous["session_start"].isin(updated["session_start"])
                ].assign(bars=0)
            )
        yield from filter(len, changes)

    time_cols = ("session_start", "session_end")
    bars = valid_range_bars(range_bars).select(
        "symbol",
        "bar_no",
        *(F.unix_micros("ts").alias(name) for name in time_cols),
        F.lit(1).cast("long").alias("bars"),
        "high",
        "low",
        "volume",
        "delta",
        ((F.col("high") + F.col("low") + F.col("close")) / 3 * F.col("volume")).alias(
            "turnover"
        ),
    )
    schema = bars.drop("bar_no").schema
    return (
        bars.groupBy(
            "symbol", F.floor(F.col("bar_no") / block_slots(range_bars.sparkSession))
        )
        .applyInPandas(merge_sessions, schema)
        .groupBy("symbol")
        .applyInPandasWithState(
            update_state,
            outputStructType=schema,
            stateStructType=StructType(
                [
                    StructField(name, ArrayType(schema[name].dataType))
                    for name in _SESSION_AGGREGATORS
                ]
            ),
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {name: F.timestamp_micros(name) for name in time_cols}
            | {"vwap": F.try_divide("turnover", "volume")}
        )
        .drop("turnover")
    )
