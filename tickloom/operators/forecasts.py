"""Quantile forecast operators: reshaping paths, ensembling models and joining to actuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, metrics
from tickloom.functions.numeric import ticks
from tickloom.functions.paths import (
    earliest_event,
    find_first_touch,
    select_by_direction,
)
from tickloom.operators.asof import nearest_join
from tickloom.operators.frames import derive_once
from tickloom.operators.series import with_forward_paths
from tickloom.sources.tables import QUANTILE_LEVELS

HORIZONS = (1, 5, 10, 15, 30, 45, 60)
"""Published forecast horizons, in steps along the forecast path."""

MIN_BAND_WIDTH = 1e-8


def confidence(low: Column, high: Column, base_price: Column) -> Column:
    """Return the band midpoint's offset from the base price, in band widths; 0 if narrower than ``MIN_BAND_WIDTH``."""
    return F.when(high - low < MIN_BAND_WIDTH, 0).otherwise(
        ((low + high) / 2 - base_price) / (high - low)
    )


def explode_horizons(
    outputs: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Explode each model output into one row per horizon within its path, with the quantiles in ``step``."""
    steps = (
        F.struct(F.lit(h).alias("horizon"), F.get("quantiles", h - 1).alias("step"))
        for h in horizons
    )
    return outputs.select("*", F.inline(F.array(*steps))).filter(
        F.col("horizon") <= F.size("quantiles")
    )


def build_published_forecasts(
    outputs: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the forecast and its band per output and horizon, adjusted by the symbol's ``forecast_bias``."""
    base_price = F.col("base_price")
    low = F.col("q10")
    high = F.col("q90")
    bias = base_price * F.coalesce("forecast_bias", F.lit(0))
    adjusted = {
        "pred": F.col("step.q50") + bias,
        "q10": F.col("step.q10") + bias,
        "q90": F.col("step.q90") + bias,
    }
    return (
        explode_horizons(outputs, horizons)
        .withColumns(adjusted)
        .withColumn("return_pct", 100 * (F.col("pred") - base_price) / base_price)
        .withColumn("confidence", confidence(low, high, base_price))
        .withColumn("uncertainty", 100 * (high - low) / base_price)
    )


def to_wide(
    df: DataFrame,
    keys: Sequence[str],
    horizons: Sequence[int],
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot on ``horizon`` to one row per key. ``columns`` maps output name patterns to source columns."""
    pivot_cols = (
        F.max(F.when(F.col("horizon") == horizon, F.col(source))).alias(
            pattern.format(horizon)
        )
        for horizon in horizons
        for pattern, source in columns.items()
    )
    return df.groupBy(*keys).agg(*pivot_cols)


def to_long(
    df: DataFrame, kept: Sequence[str], horizons: Sequence[int], /, **columns: str
) -> DataFrame:
    """Unpivot each wide row into one row per ``horizon``. ``columns`` maps output names to source name patterns."""
    horizon_structs = (
        F.struct(
            F.lit(h).alias("horizon"),
            *(F.col(fmt.format(h)).alias(name) for name, fmt in columns.items()),
        )
        for h in horizons
    )
    return df.select(*kept, F.inline(F.array(*horizon_structs)))


def explode_importances(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each output's variable importances into one row per entry."""
    return outputs.select(
        *keys, F.posexplode("importance").alias("element_no", "entry")
    ).select(
        *keys,
        "element_no",
        "entry.variable_type",
        "entry.variable_name",
        F.bround("entry.score", 6).alias("weight"),
    )


def explode_attention(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each output's attention weights into one row per input bar; the latest bar has offset -1."""
    offset = F.col("element_no") - F.size("attention")
    return outputs.select(
        *keys, "attention", F.posexplode("attention").alias("element_no", "entry")
    ).select(
        *keys,
        "element_no",
        offset.alias("timestep_offset"),
        F.bround("entry", 6).alias("weight"),
    )


def build_ensembles(
    outputs: DataFrame, top_k: int = 3, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the ``top_k`` models' mean forecast and the shortest-path model's, per symbol, origin and horizon.

    ``outputs`` has one row per model and origin. Models are ranked by validation loss, then by name.
    """
    keys = ["symbol", "origin_ts", "horizon"]
    loss = F.col("val_loss")
    pred = F.col("pred")
    is_member = (
        F.row_number().over(
            Window.partitionBy(*keys).orderBy(loss.asc_nulls_last(), "model_name")
        )
        <= top_k
    )
    shortest_model = F.min(F.struct("steps", loss.isNull(), loss, "model_name", pred))
    return (
        explode_horizons(outputs, horizons)
        .select(
            *keys,
            "model_name",
            loss,
            F.size("quantiles").alias("steps"),
            F.col("step.q50").alias("pred"),
        )
        .withColumn("is_member", is_member)
        .groupBy(*keys)
        .agg(
            F.count_if("is_member").cast("int").alias("members"),
            F.avg(F.when(F.col("is_member"), pred)).alias("ensemble_pred"),
            shortest_model["model_name"].alias("shortest_model"),
            shortest_model["pred"].alias("shortest_pred"),
        )
    )


def select_shortest_model(
    dfs_by_length: Mapping[int, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the forecast from the shortest available model for each key and ``horizon``.

    Fails if a model has duplicate forecasts for the same key and horizon.
    """
    unioned = reduce(
        DataFrame.unionByName,
        (df.withColumn("length", F.lit(n)) for n, df in dfs_by_length.items()),
    )
    value_cols = [
        name for name in unioned.columns if name not in (*keys, "horizon", "length")
    ]
    max_rows_per_model = F.array_max(
        F.array(*(F.count_if(F.col("length") == length) for length in dfs_by_length))
    )
    return (
        unioned.groupBy(*keys, "horizon")
        .agg(
            max_rows_per_model.alias("most"),
            *(F.min_by(name, "length").alias(name) for name in value_cols),
        )
        .filter(
            F.assert_true(
                F.col("most") == 1,
                "A model gave several forecasts for one row and horizon.",
            ).isNull()
        )
        .drop("most")
    )


def forecast_calendar(
    symbols: DataFrame,
    start: str | None,
    end: str,
    hours: Sequence[int] = range(10, 17),
    default_days: int = 30,
) -> DataFrame:
    """Generate a ``made_at`` timestamp per symbol, weekday ``day`` and given local hour, including holidays."""
    last_day = F.lit(end).cast("date")
    first_day = (
        F.lit(start).cast("date") if start else F.date_sub(last_day, default_days - 1)
    )
    return (
        symbols.select(
            "symbol",
            F.explode(
                F.when(first_day <= last_day, F.sequence(first_day, last_day))
            ).alias("day"),
        )
        .filter(F.weekday("day") < 5)
        .withColumn("minute", F.explode(F.lit([60 * hour for hour in hours])))
        .select(
            "symbol",
            "day",
            clock.at_local_time("day", F.col("minute")).alias("made_at"),
        )
    )


def with_base_time(forecasts: DataFrame) -> DataFrame:
    """Parse the local ``last_price_time`` into ``base_ts``, dropping forecasts where it cannot be parsed."""
    return forecasts.withColumn("base_ts", clock.parse_local("last_price_time")).dropna(
        subset=["base_ts"]
    )


def match_actuals(
    forecasts: DataFrame,
    bars: DataFrame,
    horizons: Sequence[int],
    tolerance_minutes: float | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Join forecasts from :func:`with_base_time` to the nearest close at each horizon and compute error metrics."""
    long_df = to_long(
        forecasts,
        ["symbol", "made_at", "last_price", "base_ts", *kept],
        horizons,
        pred="pred_{}m",
    )
    target_ts = clock.plus_minutes("base_ts", F.col("horizon"))
    closes = bars.select("symbol", "ts", "close")
    pred, actual = F.col("pred"), F.col("bar.close")
    return nearest_join(
        long_df, target_ts, closes, tolerance_minutes=tolerance_minutes, name="bar"
    ).select(
        *long_df.columns,
        F.col("bar.ts").alias("actual_ts"),
        actual.alias("actual"),
        F.abs(pred - actual).alias("abs_error"),
        F.try_divide(100 * F.abs(pred - actual), actual).alias("pct_error"),
        metrics.same_direction(pred, actual, F.col("last_price")).alias(
            "direction_correct"
        ),
    )


def with_future_bars(
    outputs: DataFrame, bars: DataFrame, steps: int, /, **paths: str
) -> DataFrame:
    """Inner-join outputs to their origin bar, adding its ``close`` and forward paths over the following bars."""
    origins = bars.select("symbol", "seq", "close", F.col("ts").alias("origin_ts"))
    return with_forward_paths(
        outputs.join(origins, ["symbol", "origin_ts"]), bars, steps, **paths
    )


def pinball_loss(actual: Column, quantiles: Sequence[Column]) -> Column:
    """Return the mean pinball loss across the seven ``QUANTILE_LEVELS``."""
    errors = (
        (level, actual - quantile)
        for level, quantile in zip(QUANTILE_LEVELS.values(), quantiles, strict=True)
    )
    return sum(
        F.greatest(level * error, (level - 1) * error) for level, error in errors
    ) / len(quantiles)


def largest_move_trades(
    outputs: DataFrame,
    bars: DataFrame,
    spans: Sequence[int] = (15, 60),
    stop_ticks: int = 30,
    max_gap_minutes: int = 5,
) -> DataFrame:
    """Simulate one trade per output and span, targeting the largest move in the median forecast, in ticks.

    ``outputs`` requires ``tick_size``. ``bars`` must be priced in ticks and have ``seq`` and ``gap_seconds``
    since the previous bar. Spans with a gap over ``max_gap_minutes`` or that extend past the data are dropped.
    """
    span, close, direction, move = map(
        F.col, ("span", "close", "direction", "move_ticks")
    )
    medians = outputs.withColumn("medians", F.transform("quantiles.q50", ticks)).drop(
        "quantiles"
    )
    paths = with_future_bars(
        medians,
        bars,
        max(spans),
        gaps="gap_seconds",
        highs="high",
        lows="low",
        closes="close",
    )
    tradable = (
        paths.withColumn("span", F.explode(F.lit(list(spans))))
        .filter(F.least(F.size("medians"), F.size("gaps")) >= span)
        .filter(F.array_max(F.slice("gaps", 1, span)) <= 60 * max_gap_minutes)
    )
    forecast = F.slice("medians", 1, span)
    trades = derive_once(
        tradable,
        {"rise": F.array_max(forecast) - close, "fall": close - F.array_min(forecast)},
        {
            "direction": F.when(F.col("rise") >= F.col("fall"), 1).otherwise(-1),
            "move_ticks": F.greatest("rise", "fall"),
        },
        {
            "stop_step": find_first_touch(
                select_by_direction(-direction),
                close - direction * stop_ticks,
                -direction,
            ),
            "target_step": find_first_touch(
                select_by_direction(direction),
                close + direction * (move + 1),
                direction,
            ),
        },
    )
    bars_held, exit_reason = earliest_event(
        {"stop": F.col("stop_step"), "target": F.col("target_step"), "time": span}
    )
    pnl = (
        F.when(exit_reason == "stop", -stop_ticks)
        .when(exit_reason == "target", move)
        .otherwise(direction * (F.get("closes", span - 1) - close))
    )
    return trades.withColumns(
        {"exit_reason": exit_reason, "bars_held": bars_held, "gain_ticks": pnl}
    )
