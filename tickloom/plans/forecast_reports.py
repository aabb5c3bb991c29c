"""Forecast evaluation jobs. Logged forecasts and actuals are deduplicated to the latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.functions.running import previous_non_null, previous, running_sum
from tickloom.operators import forecasts
from tickloom.operators.frames import join_lookup
from tickloom.operators.series import SeriesSpec, accumulate, number_rows
from tickloom.plans import inputs
from tickloom.runtime import materialize, run_concurrently
from tickloom.sources.tables import LOG_HORIZONS, QUANTILE_LEVELS, SCHEMAS

TRADING_DAYS_PER_YEAR = 252


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.forecasts(spark, data_dir).join(
        inputs.actuals(spark, data_dir), list(inputs.FORECAST_KEY)
    )


def _filter_recent(df: DataFrame, data_dir: str, lookback_days: int) -> DataFrame:
    """Keep rows whose ``made_at`` is within ``lookback_days`` 24-hour periods of the latest logged forecast."""
    forecast_log = df.sparkSession.read.schema(SCHEMAS["forecast_log"]).parquet(
        f"{data_dir}/forecast_log.parquet"
    )
    cutoff = forecast_log.agg(
        F.timestamp_micros(
            F.unix_micros(F.max("made_at")) - lookback_days * 86_400_000_000
        )
    )
    return df.filter(F.col("made_at") >= cutoff.scalar())


def confidence_thresholds(
    spark: SparkSession, data_dir: str, lookback_days: int = 14
) -> DataFrame:
    """Summarize recent one-hour forecast confidence per symbol and suggest signal thresholds.

    Buy and sell thresholds are the medians of the positive and negative values; strong signals use the outer
    quartiles. Quantiles are approximate and are always observed values.
    """
    confidence = F.col("confidence_60m")
    quantile_specs = [
        (confidence, {"p10": 0.1, "p20": 0.2, "p50": 0.5, "p70": 0.7, "p90": 0.9}),
        (F.when(confidence > 0, confidence), {"buy_cut": 0.5, "strong_buy_cut": 0.75}),
        (
            F.when(confidence < 0, confidence),
            {"sell_cut": 0.5, "strong_sell_cut": 0.25},
        ),
    ]
    quantiles = (
        F.percentile_approx(values, list(levels.values()))[index].alias(name)
        for values, levels in quantile_specs
        for index, name in enumerate(levels)
    )
    return (
        _filter_recent(inputs.forecasts(spark, data_dir), data_dir, lookback_days)
        .filter(confidence.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n"),
            F.min(confidence).alias("min_conf"),
            F.max(confidence).alias("max_conf"),
            F.avg(F.abs(confidence)).alias("mean_abs_conf"),
            *quantiles,
        )
    )


def signal_accuracy(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 14,
    strong_threshold: float = 8,
    weak_threshold: float = 3,
) -> DataFrame:
    """Compute one-hour directional accuracy and mean PnL of recent signals, grouped by signal strength."""
    confidence = F.col("confidence_60m")
    price = F.col("last_price")
    strength = (
        F.when(confidence >= strong_threshold, "STRONG_BUY")
        .when(confidence >= weak_threshold, "BUY")
        .when(confidence <= -strong_threshold, "STRONG_SELL")
        .when(confidence <= -weak_threshold, "SELL")
        .otherwise("NEUTRAL")
    )
    return_pct = 100 * (F.col("actual_60m_price") - price) / price
    pnl_pct = F.when(F.col("strength") != "NEUTRAL", F.sign(confidence) * return_pct)
    return (
        _filter_recent(
            _load_forecasts_with_actuals(spark, data_dir), data_dir, lookback_days
        )
        .filter(
            confidence.isNotNull() & F.col("actual_60m_price").isNotNull() & (price > 0)
        )
        .withColumn("strength", strength)
        .groupBy("strength")
        .agg(
            F.count("*").alias("n"),
            (F.count("*") / F.sum(F.count("*")).over(Window.partitionBy())).alias(
                "share"
            ),
            F.avg((pnl_pct > 0).cast("int")).alias("accuracy"),
            F.avg(pnl_pct).alias("mean_pnl_pct"),
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per symbol and horizon. ``mae_vs_naive`` below 1 beats the no-change baseline."""
    predictions = forecasts.to_long(
        _load_forecasts_with_actuals(spark, data_dir),
        ["symbol", "last_price"],
        LOG_HORIZONS,
        pred="pred_{}m",
        actual="actual_{}m_price",
    )
    predicted, actual = F.col("pred"), F.col("actual")
    return (
        predictions.dropna()
        .groupBy("symbol", "horizon")
        .agg(
            F.count("*").alias("n"),
            *metrics.regression_metrics(predicted, actual),
            *metrics.skill_metrics(predicted, actual, F.col("last_price")),
        )
    )


def cumulative_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's error and the cumulative absolute error of the model and the no-change baseline.

    Model degradation appears as a change in slope of the model's curve with no matching change in the baseline's.
    """
    id_cols = ["symbol", "made_at", "last_price"]
    predictions = forecasts.to_long(
        _load_forecasts_with_actuals(spark, data_dir),
        id_cols,
        LOG_HORIZONS,
        pred="pred_{}m",
        actual="actual_{}m_price",
    )
    running_totals = {
        "n": running_sum("1"),
        "cumulative_abs_error": running_sum("abs(error)"),
        "cumulative_naive_error": running_sum("abs(last_price - actual)"),
    }
    errors = materialize(
        predictions.dropna().withColumn("error", F.col("pred") - F.col("actual"))
    )
    spec = SeriesSpec(["symbol", "horizon"], ["made_at"], "unix_seconds(made_at) / 900")
    return accumulate(errors, spec, **running_totals).select(
        "symbol", "horizon", "made_at", "error", *running_totals
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Build a histogram of one-hour residuals per symbol to reveal bias and fat tails that a mean would hide.

    Bins have equal width and span the symbol's minimum to maximum residual.
    """
    error = F.round(F.col("actual_60m_price") - F.col("pred_60m"), 6)
    residuals = materialize(
        _load_forecasts_with_actuals(spark, data_dir)
        .select("symbol", error.alias("residual"))
        .dropna()
    )
    residual = F.col("residual")
    min_value = F.col("least")
    width = F.col("width")
    ranges = residuals.groupBy("symbol").agg(
        F.min(residual).alias("least"),
        ((F.max(residual) - F.min(residual)) / bins).alias("width"),
    )
    bin_no = F.when(width == 0, 0).otherwise(
        F.least(F.floor((residual - min_value) / width + 1e-7), F.lit(bins - 1))
    )
    symbol_window = Window.partitionBy("symbol")
    return (
        join_lookup(residuals, ranges, ["symbol"])
        .withColumn("bin", bin_no.cast("int"))
        .groupBy("symbol", "bin", (min_value + F.col("bin") * width).alias("bin_low"))
        .agg(F.count("*").alias("n"), F.sum(F.abs(residual)).alias("abs_error"))
        .withColumn(
            "cumulative_share",
            F.sum("n").over(symbol_window.orderBy("bin"))
            / F.sum("n").over(symbol_window),
        )
    )


def quantile_loss(
    spark: SparkSession, data_dir: str, direction_weight: float = 0.3
) -> DataFrame:
    """Score each model's full forecast paths against subsequent closes, on both price level and direction.

    ``loss`` is a weighted average of the mean pinball loss over the seven quantiles and a smooth direction
    penalty, which approaches 1 for steps where the median forecast and the price move in opposite directions.
    """
    model_outputs = spark.read.schema(SCHEMAS["model_outputs"]).parquet(
        f"{data_dir}/model_outputs.parquet"
    )
    outputs = model_outputs.select("symbol", "origin_ts", "model_name", "quantiles")
    bars, max_horizon = run_concurrently(
        spark,
        lambda: materialize(
            number_rows(
                inputs.minute_bars(spark, data_dir).select("symbol", "ts", "close")
            )
        ),
        lambda: outputs.agg(F.max(F.size("quantiles.q50"))).first()[0] or 0,
    )
    steps = forecasts.with_future_bars(
        outputs, bars, max_horizon, closes="close"
    ).select(
        "*",
        F.posexplode(F.slice("closes", 1, F.size("quantiles"))).alias("step", "actual"),
    )
    step = F.col("step")
    actual = F.col("actual")
    path = F.col("quantiles")
    pred_change = path[step]["q50"] - path[step - 1]["q50"]
    actual_change = actual - F.col("closes")[step - 1]
    penalty = F.avg(
        F.when(step == 0, 0).otherwise(
            (1 - F.tanh(10 * pred_change) * F.tanh(10 * actual_change)) / 2
        )
    )
    pinball = F.avg(
        forecasts.pinball_loss(actual, [path[step][name] for name in QUANTILE_LEVELS])
    )
    return steps.groupBy("symbol", "model_name").agg(
        F.count("*").alias("steps"),
        pinball.alias("pinball"),
        penalty.alias("direction_penalty"),
        ((1 - direction_weight) * pinball + direction_weight * penalty).alias("loss"),
    )


def long_flat_returns(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: float = 0.05,
    transaction_cost: float = 0.001,
) -> DataFrame:
    """Backtest a long/flat strategy on each symbol's one-hour forecasts and compare it with buy-and-hold.

    Buys when the predicted return exceeds ``threshold_pct``, sells when it falls below ``-threshold_pct``, and
    pays ``transaction_cost`` on each position change. The position follows the latest non-null signal, so each
    row's growth factor depends only on that row and the previous row's position and mark price.
    """
    price = F.col("last_price")
    future_price = F.col("actual_60m_price")
    predicted_pct = F.round(100 * (F.col("pred_60m") - price) / price, 9)
    signals = (
        _load_forecasts_with_actuals(spark, data_dir)
        .filter(price > 0)
        .select(
            "symbol",
            "made_at",
            price,
            F.when(predicted_pct > threshold_pct, True)
            .when(predicted_pct < -threshold_pct, False)
            .alias("wish"),
            F.when(future_price > 0, future_price).otherwise(price).alias("mark"),
        )
    )
    spec = SeriesSpec(["symbol"], ["made_at"], "unix_seconds(made_at) / 60")
    steps = accumulate(
        materialize(signals),
        spec,
        last_wish=previous_non_null("wish"),
        mark_before=previous("mark"),
    )

    was_invested = F.coalesce("last_wish", F.lit(False))
    is_invested = F.coalesce("wish", was_invested)
    position_changed = is_invested != was_invested
    value_before = F.when(was_invested, F.col("mark_before")).otherwise(price)
    value_after = F.when(is_invested, F.col("mark")).otherwise(price)
    growth_factor = F.when(position_changed, 1 - transaction_cost).otherwise(1) * (
        value_after / value_before
    )
    period_return = F.when(F.col("mark_before").isNotNull(), growth_factor - 1)
    sharpe = (
        F.try_divide(F.avg(period_return), F.stddev_samp(period_return))
        * TRADING_DAYS_PER_YEAR**0.5
    )
    return steps.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.count_if(position_changed).alias("switches"),
        (100 * F.expm1(F.sum(F.log(growth_factor)))).alias("total_return_pct"),
        (100 * (F.max_by(price, "made_at") / F.min_by(price, "made_at") - 1)).alias(
            "buy_hold_pct"
        ),
        F.when(F.min(period_return) < F.max(period_return), sharpe).alias("sharpe"),
    )
