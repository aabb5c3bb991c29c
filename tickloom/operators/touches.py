"""A bucketed range join that finds the first matching bar after each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_first_touch(
    events: DataFrame,
    bars: DataFrame,
    after: str,
    until: str,
    condition: Column,
    output_col: str,
    bucket_minutes: int = 720,
) -> DataFrame:
    """Add ``output_col``, the ``ts`` of the first bar in ``(after, until]`` that satisfies ``condition``.

    Use this for searches without a fixed horizon. Each event joins only to the time buckets it
    spans, so the cost is the number of bars times the number of concurrently active events. Events
    must be distinct and share no column name with ``bars`` except ``symbol``.
    """

    def to_bucket(ts_col: str) -> Column:
        return F.floor(F.unix_seconds(ts_col) / (60 * bucket_minutes))

    event_buckets = F.when(
        F.col(after) < F.col(until), F.sequence(to_bucket(after), to_bucket(until))
    )
    ts = F.col("ts")
    return (
        events.withColumn("_bucket", F.explode_outer(event_buckets))
        .join(
            bars.withColumn("_bucket", to_bucket("ts")), ["_bucket", "symbol"], "left"
        )
        .groupBy(*events.columns)
        .agg(
            F.min(
                F.when((ts > F.col(after)) & (ts <= F.col(until)) & condition, ts)
            ).alias(output_col)
        )
    )
