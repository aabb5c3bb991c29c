"""Trading loop jobs that make trade decisions and maintain the ledger. Order submission is left to the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import signals
from tickloom.functions.signals import Thresholds, TradingPolicy
from tickloom.operators import broker
from tickloom.plans import inputs
from tickloom.runtime import materialize, resolve_output_dir, run_concurrently
from tickloom.sources.logs import lookup_current_rows, insert_rows, update_rows
from tickloom.sources.tables import SCHEMAS

_TRADE_KEY = ["trade_id"]
_EXIT_COLUMNS = (
    "exit_ts",
    "exit_price",
    "exit_reason",
    "pnl",
    "pnl_pct",
    "hold_minutes",
)


def _sync_ledger(spark: SparkSession, data_dir: str, job_dir: str) -> str:
    """Insert any missing trades into the writable ledger, creating it if needed, and return its path."""
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    path = f"{job_dir}/trade_log"
    insert_rows(
        trade_log.dropDuplicates(["trade_id"]), path, _TRADE_KEY, dated_by="entry_ts"
    )
    return path


def _build_decisions(
    spark: SparkSession, data_dir: str, policy: TradingPolicy
) -> DataFrame:
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    forecast_log = spark.read.schema(SCHEMAS["forecast_log"]).parquet(
        f"{data_dir}/forecast_log.parquet"
    )
    broker_snapshots = spark.read.schema(SCHEMAS["broker_snapshots"]).parquet(
        f"{data_dir}/broker_snapshots.parquet"
    )
    forecast_columns = [
        f"{name}_{h}m"
        for name in ("pred", "q10", "q90", "confidence")
        for h in (15, 60)
    ]
    forecasts = forecast_log.select(
        "row_id", "symbol", "made_at", "last_price", *forecast_columns
    )
    decision_inputs = broker.build_decision_inputs(
        broker_snapshots, trade_log.dropDuplicates(["trade_id"])
    )
    return broker.make_trade_decisions(decision_inputs, forecasts, policy)


def trade_signals(
    spark: SparkSession,
    data_dir: str,
    profiles: Mapping[str, Thresholds] = signals.PROFILES,
) -> DataFrame:
    """Generate each forecast's trade signal under each threshold profile, so the profiles can be compared."""
    profile_signals = (
        F.struct(
            F.lit(name).alias("profile"), thresholds.trade_type().alias("trade_type")
        )
        for name, thresholds in profiles.items()
    )
    return (
        inputs.forecasts(spark, data_dir)
        .filter(F.col("last_price").isNotNull())
        .select("*", F.inline(F.array(*profile_signals)))
        .filter(F.col("trade_type").isNotNull())
        .select(
            "symbol",
            "made_at",
            "profile",
            signals.side().alias("side"),
            "trade_type",
            signals.for_hold("confidence_{}m").alias("confidence"),
            signals.hold_minutes().alias("max_hold_minutes"),
        )
    )


def trade_decisions(
    spark: SparkSession, data_dir: str, policy: TradingPolicy = TradingPolicy()
) -> DataFrame:
    """Return the decision for each quoted symbol in each broker snapshot: an order or the first rejection reason.

    ``policy`` sets the thresholds, notionals, daily loss limit, market-hours buffer and maximum forecast age.
    """
    return _build_decisions(spark, data_dir, policy).select(
        "snapshot_id",
        "symbol",
        "live_price",
        "forecast_row_id",
        "decision",
        "trade_type",
        "qty",
    )


def bracket_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: TradingPolicy = TradingPolicy(),
) -> DataFrame:
    """Build a bracket order per accepted trade, rescaling the stop and target from the forecast to the live price.

    Each order is inserted once into ``trade_log`` as an open trade, with its stop and target rounded to cents.
    """
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    orders, ledger_path = run_concurrently(
        spark,
        lambda: materialize(
            broker.with_bracket_orders(
                _build_decisions(spark, data_dir, policy)
            ).dropna(subset=["side"])
        ),
        lambda: _sync_ledger(
            spark, data_dir, resolve_output_dir(spark, out_dir, "bracket_orders")
        ),
    )
    entries = (
        orders.withColumnRenamed("taken_at", "entry_ts")
        .withColumn(
            "trade_id", F.concat_ws("-", F.lit("poll"), "snapshot_id", "symbol")
        )
        .withColumns(
            {level: F.bround(level, 2) for level in ("stop_price", "target_price")}
        )
    )
    insert_rows(
        entries.to(trade_log.schema), ledger_path, _TRADE_KEY, dated_by="entry_ts"
    )
    return orders.select(
        "snapshot_id",
        "symbol",
        "account_id",
        "side",
        "trade_type",
        "qty",
        "entry_price",
        "stop_price",
        "target_price",
        "max_hold_minutes",
    )


def close_open_trades(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each open trade's exit from the broker snapshots, or nulls if the trade is still open.

    Exits are merged into ``trade_log``, leaving already closed trades and all entry columns unchanged.
    """
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    broker_snapshots = spark.read.schema(SCHEMAS["broker_snapshots"]).parquet(
        f"{data_dir}/broker_snapshots.parquet"
    )
    open_trades = (
        trade_log.dropDuplicates(["trade_id"])
        .filter(F.col("exit_ts").isNull())
        .drop(*_EXIT_COLUMNS)
    )
    exits, ledger_path = run_concurrently(
        spark,
        lambda: materialize(broker.find_exits(open_trades, broker_snapshots)),
        lambda: _sync_ledger(
            spark, data_dir, resolve_output_dir(spark, out_dir, "close_open_trades")
        ),
    )
    closed_trades = materialize(
        exits.dropna(subset="exit_ts").join(
            open_trades.select("trade_id", "entry_ts"), _TRADE_KEY
        )
    )
    open_in_ledger = lookup_current_rows(
        closed_trades, ledger_path, _TRADE_KEY, dated_by="entry_ts"
    ).filter(F.col("exit_ts").isNull())
    update_rows(
        closed_trades.join(open_in_ledger, _TRADE_KEY, "left_semi"),
        ledger_path,
        _TRADE_KEY,
        dated_by="entry_ts",
    )
    return open_trades.select(*_TRADE_KEY).join(exits, _TRADE_KEY, "left")


def position_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each position in each snapshot with ``hold``, an exit reason, or ``orphan`` if no open trade matches."""
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    broker_snapshots = spark.read.schema(SCHEMAS["broker_snapshots"]).parquet(
        f"{data_dir}/broker_snapshots.parquet"
    )
    return broker.flag_positions(broker_snapshots, trade_log)


def account_status(
    spark: SparkSession, data_dir: str, max_recent_trades: int = 30
) -> DataFrame:
    """Return each account's latest portfolio value, open trade count, orphan position count and daily P&L."""
    trade_log = spark.read.schema(SCHEMAS["trade_log"]).parquet(
        f"{data_dir}/trade_log.parquet"
    )
    snapshots = spark.read.schema(SCHEMAS["broker_snapshots"]).parquet(
        f"{data_dir}/broker_snapshots.parquet"
    )
    return broker.get_latest_account_states(
        snapshots, trade_log.dropDuplicates(["trade_id"]), max_recent_trades
    )
