"""Trade ledger reporting jobs. Trades are deduplicated by ``trade_id``, and dates use New York time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock, metrics
from tickloom.functions.running import equity, running_sum, streak
from tickloom.operators.series import accumulate, by_second
from tickloom.runtime import materialize
from tickloom.sources.tables import SCHEMAS

EXIT_ORDER_WINDOW = by_second(["account_id"], "exit_ts", "trade_id")
_EPSILON = 1e-9


@dataclass(frozen=True)
class RiskLimits:
    """Risk per trade, loss limits and profit target, all as percentages of the account balance."""

    risk_pct: float = 0.5
    daily_loss_pct: float = 1.5
    total_loss_pct: float = 5.0
    goal_pct: float = 10.0


def periodic_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized PnL per account by entry day and entry month. Break-even trades count as losses."""
    trades = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    day = clock.local_date("entry_ts")
    periods = F.create_map(F.lit("day"), day, F.lit("month"), F.trunc(day, "month"))
    return (
        trades.filter(F.col("pnl").isNotNull())
        .dropDuplicates(["trade_id"])
        .select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("account_id", "period", "period_start")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("pnl") > 0).alias("wins"),
            F.count_if(F.col("pnl") <= 0).alias("losses"),
            F.sum("pnl").alias("total_pnl"),
            F.avg("pnl_pct").alias("mean_pnl_pct"),
            F.avg("hold_minutes").alias("mean_hold_minutes"),
        )
    )


def pnl_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's PnL by trade type, exit reason, side and symbol, with an overall total."""
    trades = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    dimensions = ["trade_type", "exit_reason", "side", "symbol"]
    labels = F.map_from_arrays(
        F.lit([*dimensions, "all"]), F.array(*dimensions, F.lit("all"))
    )
    return (
        trades.filter(F.col("pnl").isNotNull())
        .dropDuplicates(["trade_id"])
        .fillna("unknown", dimensions)
        .select("*", F.explode(labels).alias("dimension", "label"))
        .groupBy("account_id", "dimension", "label")
        .agg(
            F.count("*").alias("trades"),
            (100 * F.avg((F.col("pnl") > 0).cast("int"))).alias("win_rate_pct"),
            F.avg("pnl").alias("mean_pnl"),
            F.sum("pnl").alias("total_pnl"),
            F.avg("hold_minutes").alias("mean_hold_minutes"),
        )
    )


def ledger_summary(
    spark: SparkSession, data_dir: str, costs_bps: Sequence[int] = (0, 1, 11)
) -> DataFrame:
    """Compute each account's performance metrics at several round-trip costs to show its cost sensitivity.

    PnL is recomputed from entry and exit prices. ``t_value`` is the mean net PnL divided by its standard error.
    """
    trades = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    keys = ["account_id", "cost_bps"]
    is_long = F.col("side") == "buy"
    gross_pnl = F.when(is_long, 1).otherwise(-1) * (
        F.col("qty") * (F.col("exit_price") - F.col("entry_price"))
    )
    net_pnl = (
        gross_pnl - F.col("qty") * F.col("entry_price") * F.col("cost_bps") / 10_000
    )
    trade_pnl = (
        trades.filter(F.col("exit_price").isNotNull())
        .dropDuplicates(["trade_id"])
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .withColumn("net", F.when(F.abs(net_pnl) < _EPSILON, 0.0).otherwise(net_pnl))
    )
    period_stats = (
        trade_pnl.groupBy(*keys, clock.local_date("entry_ts").alias("day"))
        .agg(F.sum("net").alias("net"))
        .groupBy(*keys, F.trunc("day", "month"))
        .agg(F.count("*").alias("days"), F.sum("net").alias("net"))
        .groupBy(*keys)
        .agg(
            F.sum("days").alias("days_traded"),
            F.count("*").alias("months"),
            F.count_if(F.col("net") > _EPSILON).alias("months_in_profit"),
        )
    )
    trade_stats = trade_pnl.groupBy(*keys).agg(
        *metrics.trade_metrics(F.col("net"), is_long)
    )
    return trade_stats.join(period_stats, keys).select(
        *keys,
        "trades",
        "days_traded",
        "win_share",
        "long_share",
        "mean_net",
        "mean_net_long",
        "mean_net_short",
        "total_net",
        "worst_net",
        "profit_factor",
        "t_value",
        "months",
        "months_in_profit",
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cumulative PnL, drawdown and losing streak after every trade, in exit order.

    Peak equity starts at 0, so a loss on the first trade counts as a drawdown.
    """
    trades = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    closed_trades = (
        trades.select("trade_id", "account_id", "exit_ts", "pnl")
        .dropna()
        .dropDuplicates(["trade_id"])
    )
    return accumulate(
        closed_trades,
        EXIT_ORDER_WINDOW,
        curve=equity("pnl"),
        losing_streak=streak("pnl < 0"),
    ).select(
        "trade_id",
        "account_id",
        "exit_ts",
        "curve.equity",
        "curve.peak",
        (F.col("curve.peak") - F.col("curve.equity")).alias("drawdown"),
        "curve.max_drawdown",
        "losing_streak",
    )


def risk_limit_audit(
    spark: SparkSession, data_dir: str, limits: RiskLimits = RiskLimits()
) -> DataFrame:
    """Check whether each account would have hit a loss limit or its profit target first at a fixed risk per trade.

    PnL is measured in R-multiples, where 1R is the amount a trade would lose at its stop price. ``safe_risk_pct``
    is the maximum risk per trade that would have stayed within both loss limits.
    """
    trades = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    risk_amount = F.col("qty") * F.abs(F.col("entry_price") - F.col("stop_price"))
    r_multiples = (
        trades.dropna(subset=["pnl", "exit_ts"])
        .filter(F.col("stop_price") != F.col("entry_price"))
        .dropDuplicates(["trade_id"])
        .select(
            "account_id",
            "exit_ts",
            "trade_id",
            F.try_divide("pnl", risk_amount).alias("r"),
        )
        .withColumn("day", clock.local_date("exit_ts"))
    )
    with_day_r = materialize(
        accumulate(
            r_multiples,
            EXIT_ORDER_WINDOW.per("account_id", "day"),
            day_r=running_sum("r"),
        )
    )

    total_r = F.round("curve.equity", 9)
    day_r = F.round("day_r", 9)
    outcome = (
        F.when(total_r <= -limits.total_loss_pct / limits.risk_pct, "total_loss")
        .when(day_r <= -limits.daily_loss_pct / limits.risk_pct, "daily_loss")
        .when(total_r >= limits.goal_pct / limits.risk_pct, "goal")
    )
    trigger_trade = F.when(
        outcome.isNotNull(), F.struct("exit_ts", "trade_id", outcome.alias("outcome"))
    )
    risk_caps = (
        F.coalesce(F.try_divide(F.lit(limit), F.abs(loss_col)), F.lit(99))
        for limit, loss_col in (
            (limits.total_loss_pct, "max_drawdown_r"),
            (limits.daily_loss_pct, "worst_day_r"),
        )
    )
    return (
        accumulate(with_day_r, EXIT_ORDER_WINDOW, curve=equity("r"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("trades"),
            F.max_by(total_r, F.struct("exit_ts", "trade_id")).alias("total_r"),
            F.least(F.min(day_r), F.lit(0)).alias("worst_day_r"),
            F.round(F.max("curve.max_drawdown"), 9).alias("max_drawdown_r"),
            F.min(trigger_trade).alias("decisive"),
        )
        .withColumn("safe_risk_pct", F.least(*risk_caps))
        .withColumn("outcome", F.coalesce("decisive.outcome", F.lit("running")))
        .withColumn("outcome_trade_id", F.col("decisive.trade_id"))
        .drop("decisive")
    )
