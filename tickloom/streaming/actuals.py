"""Join a forecast stream with later bars for scoring, and with broker snapshots for order generation."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.signals import TradingPolicy
from tickloom.operators import broker
from tickloom.operators.forecasts import match_actuals
from tickloom.operators.frames import join_lookup
from tickloom.runtime import materialize, run_concurrently
from tickloom.sources.logs import get_time_range
from tickloom.sources.tables import LOG_HORIZONS
from tickloom.streaming.replay import Replay
from tickloom.streaming.tables import Archive, ChangeLog

_DUE_MINUTES = max(LOG_HORIZONS)


class ActualsView:
    """Incremental view of forecast actuals and errors.

    A forecast is scored on arrival and rescored when a new bar may be closer to one of its horizons than the existing
    bars. Each version of a forecast is scored independently, and the highest ``row_id`` takes precedence.
    """

    def __init__(self, base_dir: str):
        predictions_ddl = ", ".join(
            f"pred_{horizon}m double" for horizon in LOG_HORIZONS
        )
        self.replay = Replay(base_dir, ["close"], _DUE_MINUTES + 1)
        self.forecasts = Archive(
            f"{base_dir}/forecasts",
            "base_ts",
            f"made_at timestamp, row_id bigint, last_price double, {predictions_ddl}",
        )
        self.actuals, self.errors = (
            ChangeLog(
                f"{base_dir}/{name}",
                "made_at",
                f"horizon int, row_id bigint, {values_ddl}",
                ["horizon"],
                ["row_id"],
            )
            for name, values_ddl in (
                ("actuals", "actual_ts timestamp, actual double"),
                ("errors", "abs_error double, direction_correct boolean"),
            )
        )

    def feed(self, forecast_log: DataFrame, closes: DataFrame) -> DataFrame:
        """Build the view's input stream from the streams of logged forecasts and valid minute closes."""
        forecasts = forecast_log.withColumns(
            {"ts": clock.parse_local("last_price_time"), "is_bar": F.lit(False)}
        )
        return self.replay.feed(
            forecasts.unionByName(
                closes.withColumn("is_bar", F.lit(True)), allowMissingColumns=True
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the matched actuals joined with their forecast errors."""
        matched_actuals = self.actuals.read(spark).filter(
            F.col("actual_ts").isNotNull()
        )
        return matched_actuals.join(self.errors.read(spark), self.errors.keys).drop(
            "row_id"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the forecasts that a micro-batch adds, makes due or affects."""
        spark, batch_df = batch_df.sparkSession, materialize(batch_df)
        new_forecasts = batch_df.filter(~F.col("is_bar")).withColumnRenamed(
            "ts", "base_ts"
        )
        closes, _ = run_concurrently(
            spark,
            lambda: self.replay.stretches(batch_df),
            lambda: self.forecasts.append(new_forecasts.dropna(subset="base_ts")),
        )
        settled_ts = F.col("settled_ts")
        due_at = clock.plus_minutes("base_ts", _DUE_MINUTES)
        last_unchanged_ts = F.max(
            F.when(F.col("ts") < F.col("since"), F.col("ts"))
        ).alias("settled_ts")
        time_ranges = materialize(
            closes.groupBy("symbol").agg(
                last_unchanged_ts, F.max("ts").alias("newest_ts")
            )
        )
        # A symbol's first bars are the nearest match for all its forecasts, however old, so they need an unbounded scan.
        scan_start = None
        if (
            time_ranges.filter(settled_ts.isNull()).isEmpty()
            and not time_ranges.isEmpty()
        ):
            scan_start = get_time_range(time_ranges, settled_ts)[0] - timedelta(
                minutes=_DUE_MINUTES
            )
        due_forecasts = materialize(
            join_lookup(
                self.forecasts.read(spark, scan_start), time_ranges, ["symbol"], "inner"
            )
            .filter(
                (settled_ts.isNull() | (due_at > settled_ts))
                & (due_at <= F.col("newest_ts"))
            )
            .dropDuplicates(["row_id"])
        )

        # A version that is not yet due is logged with null actuals, which retracts those of any earlier version.
        pending_forecasts = new_forecasts.join(
            due_forecasts, "row_id", "left_anti"
        ).select(
            "symbol",
            "made_at",
            "row_id",
            F.explode(F.lit(list(LOG_HORIZONS))).alias("horizon"),
        )
        matched_actuals = match_actuals(
            due_forecasts, closes, LOG_HORIZONS, kept=["row_id"]
        )
        scores = materialize(
            matched_actuals.unionByName(pending_forecasts, allowMissingColumns=True)
        )
        run_concurrently(
            spark,
            lambda: self.actuals.append(scores, batch_id),
            lambda: self.errors.append(scores, batch_id),
        )


class OrderView:
    """Incremental view of trade decisions and orders, from the union of the forecast and broker snapshot streams.

    Snapshot rows are identified by a non-null ``snapshot_id``. A snapshot is evaluated on arrival and re-evaluated
    whenever a forecast arrives that was made shortly before it.
    """

    def __init__(
        self,
        base_dir: str,
        trade_log: DataFrame,
        policy: TradingPolicy = TradingPolicy(),
    ):
        self.trade_log, self.policy = trade_log, policy
        predictions_ddl = ", ".join(
            f"{name}_{h}m double"
            for name in ("pred", "q10", "q90", "confidence")
            for h in (15, 60)
        )
        self.forecasts = Archive(
            f"{base_dir}/forecasts",
            "made_at",
            f"row_id bigint, last_price double, {predictions_ddl}",
        )
        self.polls = Archive(
            f"{base_dir}/polls",
            "taken_at",
            "snapshot_id bigint, account_id bigint, portfolio_value double, buying_power double, day_pnl double, "
            "live_price double, holding boolean",
        )
        self.results = ChangeLog(
            f"{base_dir}/orders",
            "taken_at",
            "snapshot_id bigint, account_id bigint, forecast_row_id bigint, decision string, trade_type string, "
            "qty bigint, entry_price double, stop_price double, target_price double, max_hold_minutes int",
            other_keys=["snapshot_id"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate a micro-batch's snapshots and any stored snapshots that its forecasts may affect."""
        spark = batch_df.sparkSession
        max_age_minutes = ceil(self.policy.max_forecast_age_minutes)
        snapshots = batch_df.filter(F.col("snapshot_id").isNotNull()).select(
            "snapshot_id",
            "account_id",
            "taken_at",
            "portfolio_value",
            "buying_power",
            "quotes",
            "positions",
        )
        # Only trades entered on the same local date as a snapshot count towards its daily loss limit.
        min_ts, max_ts = get_time_range(snapshots, "taken_at")
        trades = self.trade_log.filter(
            F.col("entry_ts").between(
                min_ts - timedelta(days=2), max_ts + timedelta(days=2)
            )
        )
        new_inputs, new_forecasts = run_concurrently(
            spark,
            lambda: materialize(
                broker.build_decision_inputs(
                    snapshots, trades.dropDuplicates(["trade_id"])
                )
            ),
            lambda: materialize(
                batch_df.filter(F.col("confidence_60m").isNotNull()).to(
                    self.forecasts.schema
                )
            ),
        )
        archived_inputs = self.polls.near(new_forecasts, "made_at", max_age_minutes)
        affected_inputs = materialize(
            new_inputs.unionByName(archived_inputs).dropDuplicates(self.results.keys)
        )
        candidate_forecasts = new_forecasts.unionByName(
            self.forecasts.near(affected_inputs, "taken_at", max_age_minutes)
        )
        run_concurrently(
            spark,
            lambda: self.forecasts.append(new_forecasts),
            lambda: self.polls.append(new_inputs),
            lambda: self.results.append(
                broker.with_bracket_orders(
                    broker.make_trade_decisions(
                        affected_inputs, candidate_forecasts, self.policy
                    )
                ),
                batch_id,
            ),
        )
