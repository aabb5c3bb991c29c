"""The trading loop as DataFrame transformations over broker snapshots: entries, exits and account state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, signals
from tickloom.functions.running import running_sum, series_total
from tickloom.functions.signals import TradingPolicy
from tickloom.operators.asof import asof_join, with_neighbours
from tickloom.operators.cleaning import keep_latest
from tickloom.operators.frames import join_lookup
from tickloom.operators.series import accumulate, by_second
from tickloom.runtime import materialize

_POLL_BUCKET_SECONDS = 900


def with_day_pnl(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``day_pnl``: the account's realised P&L as of each snapshot, for trades entered that local day."""
    exits = trades.filter(F.col("exit_ts").isNotNull()).select(
        "account_id",
        "pnl",
        clock.local_date("entry_ts").alias("day"),
        F.col("exit_ts").alias("taken_at"),
    )
    timeline = snapshots.withColumns(
        {"day": clock.local_date("taken_at"), "is_poll": F.lit(True)}
    ).unionByName(exits.withColumn("is_poll", F.lit(False)), allowMissingColumns=True)
    totals = accumulate(
        timeline,
        by_second(["account_id", "day"], "taken_at", "is_poll"),
        day_pnl=running_sum("pnl"),
    )
    return totals.filter(F.col("is_poll")).select(*snapshots.columns, "day_pnl")


def build_decision_inputs(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the live price and account state needed for a trade decision, per snapshot and quoted symbol."""
    quote = F.get(
        "quotes", F.array_position("quotes.symbol", F.col("symbol")).cast("int") - 1
    )
    return (
        with_day_pnl(snapshots.drop("closed_orders"), trades)
        .withColumn("symbol", F.explode(F.array_distinct("quotes.symbol")))
        .select(
            "snapshot_id",
            "account_id",
            "taken_at",
            "symbol",
            "portfolio_value",
            "buying_power",
            "day_pnl",
            F.when(quote["ap"] > 0, quote["ap"])
            .when(quote["bp"] > 0, quote["bp"])
            .alias("live_price"),
            F.array_contains("positions.symbol", F.col("symbol")).alias("holding"),
        )
    )


def make_trade_decisions(
    inputs: DataFrame, forecast_log: DataFrame, policy: TradingPolicy
) -> DataFrame:
    """Add ``buy``, ``sell`` or the first rejection reason, and the forecast used, to :func:`build_decision_inputs` rows."""
    forecasts = keep_latest(
        forecast_log.filter(F.col("confidence_60m").isNotNull()),
        ["symbol", "made_at"],
        "row_id",
    )
    joined = asof_join(
        inputs,
        "taken_at",
        forecasts,
        "made_at",
        max_age_minutes=policy.max_forecast_age_minutes,
    )
    portfolio_value = F.col("portfolio_value")
    decision = F.col("decision")
    max_notional = F.least("buying_power", policy.max_position_share * portfolio_value)
    rejection_reason = (
        F.when(
            ~clock.in_trading_window("taken_at", policy.market_buffer_minutes), "closed"
        )
        .when(
            F.col("day_pnl") < -policy.daily_loss_limit * portfolio_value, "loss_limit"
        )
        .when(F.col("holding"), "holding")
        .when(F.col("row_id").isNull(), "no_forecast")
        .when(F.col("live_price").isNull(), "no_price")
        .when(
            F.col("trade_type").isNull() | (F.coalesce("last_price", F.lit(0)) <= 0),
            "no_signal",
        )
        .when(F.col("qty") * F.col("live_price") > max_notional, "too_large")
    )
    return (
        joined.select(*inputs.columns, "fact.*")
        .withColumn("trade_type", policy.thresholds.trade_type())
        .withColumn("qty", policy.quantity("live_price"))
        .withColumn("decision", rejection_reason.otherwise(signals.side()))
        .withColumns(
            {
                name: F.when(decision.isin("buy", "sell"), F.col(name))
                for name in ("trade_type", "qty")
            }
        )
        .withColumnRenamed("row_id", "forecast_row_id")
    )


def with_bracket_orders(decisions: DataFrame) -> DataFrame:
    """Add a bracket order to each accepted decision: stop at the forecast's adverse quantile, target at its median."""
    entry = F.col("entry_price")
    last_price = F.col("last_price")
    is_order = F.col("decision").isin("buy", "sell")

    def compute_bracket_price(
        forecast: Column, sign: Column, swing_fraction: float, scalp_fraction: float
    ) -> Column:
        """Rebase the forecast to the entry price, or use a fixed fractional offset if it is null or on the wrong side."""
        fallback = entry * (
            1
            + sign
            * F.when(F.col("trade_type") == "SCALP", scalp_fraction).otherwise(
                swing_fraction
            )
        )
        return F.when(
            sign * (forecast - last_price) > 0, forecast * (entry / last_price)
        ).otherwise(fallback)

    direction = F.when(F.col("side") == "buy", 1).otherwise(-1)
    adverse_quantile = F.when(direction == 1, signals.for_hold("q10_{}m")).otherwise(
        signals.for_hold("q90_{}m")
    )
    order_cols = {
        "side": F.col("decision"),
        "entry_price": F.col("live_price"),
        "max_hold_minutes": signals.hold_minutes(),
    }
    return (
        decisions.withColumns(
            {name: F.when(is_order, expr) for name, expr in order_cols.items()}
        )
        .withColumn(
            "stop_price",
            compute_bracket_price(adverse_quantile, -direction, 0.005, 0.002),
        )
        .withColumn(
            "target_price",
            compute_bracket_price(
                signals.for_hold("pred_{}m"), direction, 0.005, 0.003
            ),
        )
    )


def find_exits(open_trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the exit and P&L of each open trade that is closed by a later snapshot of its account.

    While the position is held, the exit rules apply at its current price. Once it is absent, the
    broker's bracket order must have filled, and the exit is taken from the closed orders.

    Any snapshot at or after a trade's deadline closes it, so a trade is joined only to the 15-minute
    buckets covering its holding period and the next snapshot. Snapshots are first split by symbol, which
    reduces skew from busy accounts and keeps the full position and order arrays out of the joined rows.
    """

    def to_bucket(ts: Column | str) -> Column:
        return F.floor(F.unix_seconds(ts) / _POLL_BUCKET_SECONDS)

    just_before_deadline = F.timestamp_micros(F.unix_micros(signals.deadline()) - 1)
    trades_with_cutoff = open_trades.withColumn(
        "last_undecided", F.greatest("entry_ts", just_before_deadline)
    )
    snapshot_times = snapshots.select("account_id", "taken_at").distinct()
    holding_buckets = F.sequence(
        to_bucket("entry_ts"), to_bucket(F.greatest("entry_ts", "before.taken_at"))
    )
    trade_buckets = materialize(
        with_neighbours(
            trades_with_cutoff,
            "last_undecided",
            snapshot_times,
            "taken_at",
            ["account_id"],
        )
        .withColumn(
            "bucket",
            F.explode(
                F.array_union(holding_buckets, F.array(to_bucket("after.taken_at")))
            ),
        )
        .select(*open_trades.columns, "bucket")
    )
    positions = (
        snapshots.select(
            "snapshot_id", F.posexplode("positions").alias("place", "held")
        )
        .groupBy("snapshot_id", F.col("held.symbol").alias("symbol"))
        .agg(F.min_by("held", "place").alias("held"))
    )
    fills = (
        snapshots.select(
            "snapshot_id", F.posexplode("closed_orders").alias("place", "order")
        )
        .filter(F.col("order.filled_avg_price").isNotNull())
        .groupBy("snapshot_id", F.col("order.symbol").alias("symbol"))
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "order")))["order"].alias(
                "fills"
            )
        )
    )
    symbol_snapshots = (
        trade_buckets.select("account_id", "symbol", "bucket")
        .distinct()
        .join(
            snapshots.select(
                "account_id",
                "snapshot_id",
                "taken_at",
                to_bucket("taken_at").alias("bucket"),
            ),
            ["account_id", "bucket"],
        )
        .join(positions, ["snapshot_id", "symbol"], "left")
        .join(fills, ["snapshot_id", "symbol"], "left")
    )

    exit_fills = F.filter(
        "fills",
        lambda fill: ~fill["order_id"].eqNullSafe(F.col("trade_id"))
        & (fill["filled_at"] > F.col("entry_ts")),
    )
    is_closed = F.col("held").isNull()
    fill = F.col("fill")
    entry = F.col("entry_price")
    qty = F.col("qty")
    reason = (
        F.when(~is_closed, signals.exit_reason("taken_at", F.col("held.current_price")))
        .when(fill["order_type"] == "stop", "stop_loss")
        .when(fill["order_type"] == "limit", "take_profit")
        .otherwise("bracket_filled")
    )
    price = F.when(is_closed, F.coalesce(fill["filled_avg_price"], entry)).otherwise(
        F.col("held.current_price")
    )
    pnl = F.when(F.col("side") == "buy", 1).otherwise(-1) * (qty * (price - entry))
    exit_struct = F.struct(
        F.col("taken_at").alias("exit_ts"),
        price.alias("exit_price"),
        reason.alias("exit_reason"),
        pnl.alias("pnl"),
        (100 * pnl / (qty * entry)).alias("pnl_pct"),
        F.floor(
            (F.unix_micros("taken_at") - F.unix_micros("entry_ts")) / 60_000_000
        ).alias("hold_minutes"),
    )
    return (
        trade_buckets.join(symbol_snapshots, ["account_id", "symbol", "bucket"])
        .filter(F.col("taken_at") > F.col("entry_ts"))
        .withColumn("fill", F.get(exit_fills, 0))
        .filter(reason.isNotNull())
        .groupBy("trade_id")
        .agg(F.min_by(exit_struct, F.struct("taken_at", "snapshot_id")).alias("first"))
        .select("trade_id", "first.*")
    )


def flag_positions(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Flag each position in each snapshot with an exit reason, ``hold``, or ``orphan`` if it has no open trade.

    A position is matched to the latest trade for its account and symbol that was entered by the time of
    the snapshot and had not exited yet.

    To avoid a pairwise range join, snapshots are numbered and the range in which a trade is open is covered
    by a few aligned spans of 1, 2, 4, ... snapshots (dyadic intervals). Each span keeps its latest trade,
    and each snapshot is equi-joined to the one span of each length that contains it.
    """
    position_keys = ["account_id", "symbol"]
    positions = (
        snapshots.select(
            "snapshot_id",
            "account_id",
            "taken_at",
            F.posexplode("positions").alias("place", "held"),
        )
        .groupBy(
            "snapshot_id",
            "account_id",
            "taken_at",
            F.col("held.symbol").alias("symbol"),
        )
        .agg(F.min_by("held.current_price", "place").alias("current_price"))
    )
    trade = F.struct(
        "entry_ts",
        "trade_id",
        "side",
        "stop_price",
        "target_price",
        "max_hold_minutes",
        "exit_ts",
    )
    trade_events = trades.filter(
        F.col("exit_ts").isNull() | (F.col("exit_ts") > F.col("entry_ts"))
    ).select(
        *position_keys,
        trade.alias("trade"),
        F.explode(F.array_compact(F.array("entry_ts", "exit_ts"))).alias("taken_at"),
    )
    timeline = positions.unionByName(trade_events, allowMissingColumns=True)
    timeline = timeline.withColumn("is_poll", F.col("trade").isNull().cast("int"))
    series = by_second(position_keys, "taken_at", "is_poll", "snapshot_id")
    timeline = materialize(
        accumulate(
            timeline,
            series,
            so_far=running_sum("is_poll"),
            polls=series_total("is_poll"),
        )
    )

    snapshot_no = F.col("so_far").cast("long")
    total_snapshots = F.col("polls").cast("long")
    length = F.col("length")
    lengths = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(total_snapshots + 1))),
        lambda power: F.pow(2, power).cast("long"),
    )
    first_span = F.ceil(F.col("begin") / length)
    last_span = (
        F.floor(
            F.when(F.col("trade.exit_ts").isNull(), total_snapshots).otherwise(
                F.col("end")
            )
            / length
        )
        - 1
    )
    latest_per_span = (
        timeline.filter(F.col("is_poll") == 0)
        .groupBy(*position_keys, "trade", "polls")
        .agg(F.min(snapshot_no).alias("begin"), F.max(snapshot_no).alias("end"))
        .withColumn("length", F.explode(lengths))
        .filter(first_span <= last_span)
        .withColumn("span", F.explode(F.array(first_span, last_span)))
        .groupBy(*position_keys, "length", "span")
        .agg(F.max("trade").alias("trade"))
    )
    action = F.coalesce(
        signals.exit_reason("taken_at", F.col("current_price")), F.lit("hold")
    )
    return (
        timeline.filter(F.col("is_poll") == 1)
        .select(*positions.columns, "so_far", F.explode(lengths).alias("length"))
        .withColumn("span", F.floor((snapshot_no - 1) / length))
        .join(latest_per_span, [*position_keys, "length", "span"], "left")
        .groupBy(*positions.columns)
        .agg(F.max("trade").alias("trade"))
        .select(*positions.columns, "trade.*")
        .select(
            *positions.columns,
            "trade_id",
            F.when(F.col("trade_id").isNull(), "orphan")
            .otherwise(action)
            .alias("action"),
        )
    )


def get_latest_account_states(
    snapshots: DataFrame, trades: DataFrame, max_recent_trades: int = 30
) -> DataFrame:
    """Return each account's latest snapshot, with a summary of its trades as of that time."""
    accounts = snapshots.withColumn("held", F.col("positions.symbol")).drop(
        "quotes", "positions", "closed_orders"
    )
    latest_snapshots = materialize(
        keep_latest(accounts, ["account_id"], F.struct("taken_at", "snapshot_id"))
    )
    asof_trades = join_lookup(
        trades, latest_snapshots.select("account_id", "taken_at"), ["account_id"]
    )
    asof_trades = asof_trades.filter(F.col("entry_ts") <= F.col("taken_at"))

    is_open = F.coalesce(F.col("exit_ts") > F.col("taken_at"), F.lit(True))
    is_same_day = clock.local_date("entry_ts") == clock.local_date("taken_at")
    totals = asof_trades.groupBy("account_id").agg(
        F.count_if(is_open).alias("open_trades"),
        F.sum(F.when(is_same_day & ~is_open, F.col("pnl"))).alias("daily_pnl"),
    )
    orphan_counts = (
        latest_snapshots.select("account_id", F.explode("held").alias("symbol"))
        .join(
            asof_trades.filter(is_open).select("account_id", "symbol").distinct(),
            ["account_id", "symbol"],
            "left_anti",
        )
        .groupBy("account_id")
        .agg(F.count("*").cast("int").alias("orphan_positions"))
    )
    recency_window = Window.partitionBy("account_id").orderBy(
        F.desc("entry_ts"), "trade_id"
    )
    recent_trade_ids = (
        asof_trades.select(
            "account_id", "trade_id", F.row_number().over(recency_window).alias("rank")
        )
        .filter(F.col("rank") <= max_recent_trades)
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "trade_id")))[
                "trade_id"
            ].alias("ids")
        )
    )
    return (
        latest_snapshots.join(totals, "account_id", "left")
        .join(orphan_counts, "account_id", "left")
        .join(recent_trade_ids, "account_id", "left")
        .fillna(0, ["open_trades", "orphan_positions", "daily_pnl"])
        .select(
            "account_id",
            "taken_at",
            "portfolio_value",
            "buying_power",
            F.size("held").alias("position_count"),
            "open_trades",
            "orphan_positions",
            "daily_pnl",
            F.coalesce("ids", F.array()).alias("recent_trade_ids"),
        )
    )
