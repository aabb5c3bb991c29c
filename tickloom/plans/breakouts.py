"""Opening-range breakout jobs, from candle detection to configuration selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.operators import breakouts
from tickloom.operators.breakouts import PARAMETERS, BreakoutGrid, BreakoutRules
from tickloom.operators.frames import estimate_partitions, spread
from tickloom.plans import inputs
from tickloom.runtime import materialize, resolve_output_dir, run_concurrently
from tickloom.sources.logs import write_delimited, write_reports
from tickloom.sources.tables import SCHEMAS

STANDARD_ENTRY_GRID = BreakoutGrid(
    or_minutes=[15],
    entry_rule=["next_open"],
    stop_rule=["level_40"],
    volume_filter=[True],
    morning_only=[False],
    sides=["both"],
)
"""The standard entry settings combined with every exit rule."""

STANDARD_GRID = replace(STANDARD_ENTRY_GRID, target_rule=["3R"], false_exit=[True])
"""The standard configuration: the standard entry with a 3R target and the false-breakout exit."""

_TRADE_COLUMNS = (
    "symbol",
    "trade_date",
    "period",
    "direction",
    "entry_ts",
    "risk_ticks",
    "exit_reason",
    "net_ticks",
    "tick_value",
    "money",
)
_PERIODS = {"opt": "optimization", "val": "validation", "test": "test"}
_TIE_TOLERANCE = 1e-9


def _load_complete_days(
    spark: SparkSession, data_dir: str, rules: BreakoutRules
) -> DataFrame:
    return breakouts.collect_complete_days(inputs.minute_bars(spark, data_dir), rules)


def _load_entries_and_days(
    spark: SparkSession, data_dir: str, grid: BreakoutGrid, rules: BreakoutRules
) -> tuple[DataFrame, DataFrame]:
    """Return the breakout entries and daily tick arrays for symbols in the instruments table."""
    instruments = spark.read.schema(SCHEMAS["instruments"]).parquet(
        f"{data_dir}/instruments.parquet"
    )
    days = materialize(
        _load_complete_days(spark, data_dir, rules).join(
            instruments.select("symbol", "tick_size", "tick_value"), "symbol"
        )
    )
    tick_arrays = breakouts.build_daily_tick_arrays(days, rules)
    candles = breakouts.breakout_candles(days, grid.or_minutes, rules)
    return breakouts.breakout_entries(candles, tick_arrays, grid, rules), tick_arrays


def _trades(
    spark: SparkSession, data_dir: str, grid: BreakoutGrid, rules: BreakoutRules
) -> DataFrame:
    return breakouts.select_distinct_trades(
        *_load_entries_and_days(spark, data_dir, grid, rules), grid, rules
    )


def _grid_results(
    spark: SparkSession, data_dir: str, grid: BreakoutGrid, rules: BreakoutRules
) -> DataFrame:
    """Compute metrics per symbol, configuration and period. Each group has at most one trade per day."""
    entries, days = _load_entries_and_days(spark, data_dir, grid, rules)
    trades = breakouts.select_distinct_trades(entries, days, grid, rules)
    min_partitions = estimate_partitions(
        days, weight=prod(map(len, asdict(grid).values()))
    )
    keys = ["symbol", *PARAMETERS, "period"]
    pnl = F.col("money")
    equity = F.col("equity")
    repartitioned = spread(
        trades, *(key for key in keys if key in trades.columns), at_least=min_partitions
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        breakouts.explode_configurations(repartitioned)
        .withColumn("equity", F.sum(pnl).over(running_window))
        .withColumn(
            "drawdown",
            F.greatest(F.max(equity).over(running_window), F.lit(0)) - equity,
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trades"),
            F.avg((F.col("net_ticks") > 0).cast("int")).alias("win_share"),
            F.avg(F.col("net_ticks") / F.col("risk_ticks")).alias("mean_net_r"),
            F.sum(pnl).alias("total_money"),
            metrics.profit_factor(pnl).alias("profit_factor"),
            metrics.t_value(pnl).alias("t_value"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def breakout_candles(
    spark: SparkSession, data_dir: str, rules: BreakoutRules = BreakoutRules()
) -> DataFrame:
    """Return five-minute candles closing outside the 5-, 15- or 30-minute opening range on days with complete data."""
    days = materialize(_load_complete_days(spark, data_dir, rules))
    return breakouts.breakout_candles(days, BreakoutGrid().or_minutes, rules).select(
        "symbol",
        "or_minutes",
        "candle_end",
        "trade_date",
        "direction",
        "close",
        "or_high",
        "or_low",
        "morning",
        "volume_ok",
    )


def breakout_entries(
    spark: SparkSession,
    data_dir: str,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Return each breakout candle's entry and risk in ticks under every entry and stop rule."""
    entries, _ = _load_entries_and_days(spark, data_dir, grid, rules)
    return entries.select(
        "symbol",
        "or_minutes",
        "candle_end",
        "entry_rule",
        "stop_rule",
        "direction",
        "entry_ts",
        "entry_ticks",
        "risk_ticks",
    )


def breakout_trades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Return each day's standard breakout trade for every target, with and without the false-breakout exit.

    Exports the standard variant, a 3R target with that exit enabled, as ``standard_trades``.
    """
    trades = _trades(spark, data_dir, STANDARD_ENTRY_GRID, rules).select(
        "symbol",
        "trade_date",
        "target_rule",
        "false_exit",
        "direction",
        "risk_ticks",
        "exit_reason",
        "net_ticks",
    )
    trades = materialize(trades)
    out_path = resolve_output_dir(spark, out_dir, "breakout_trades")
    write_delimited(
        trades.filter((F.col("target_rule") == "3R") & F.col("false_exit")),
        f"{out_path}/standard_trades",
    )
    return trades


def breakout_daily_cap(
    spark: SparkSession,
    data_dir: str,
    daily_caps: Sequence[int] = (1, 2, 3),
    stop_after_win: bool = True,
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Simulate each day's standard breakouts sequentially under each daily trade limit.

    A breakout is traded only if its candle's last bar comes after the previous trade's exit.
    """
    keys = ["symbol", "trade_date"]
    columns = [
        "direction",
        "entry_ts",
        "risk_ticks",
        "exit_ts",
        "exit_reason",
        "net_ticks",
    ]
    entries, days = _load_entries_and_days(spark, data_dir, STANDARD_GRID, rules)
    candidates = breakouts.resolve_exits(
        entries.filter(F.col("volume_ok")), days, STANDARD_GRID, rules
    )

    def append_if_flat(accepted: Column, candidate: Column) -> Column:
        in_position = (
            candidate["entry_bar"] - 1
            <= F.try_element_at(accepted, F.lit(-1))["exit_bar"]
        )
        return F.when(in_position, accepted).otherwise(
            F.array_append(accepted, candidate)
        )

    # A day has at most one candidate per five-minute candle, so the collected array stays small.
    sequential_trades = (
        candidates.groupBy(*keys)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("candle_end", "entry_bar", "exit_bar", *columns)
                )
            ).alias("all")
        )
        .select(
            *keys,
            F.posexplode(
                F.aggregate("all", F.slice("all", 1, 0), append_if_flat)
            ).alias("place", "trade"),
        )
        .select(*keys, (F.col("place") + 1).alias("trade_no"), "trade.*")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("trade_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sequential_trades.withColumn(
            "wins_before", F.count_if(F.col("net_ticks") > 0).over(preceding_window)
        )
        .filter((F.col("wins_before") == 0) | F.lit(not stop_after_win))
        .select(
            *keys,
            F.explode(F.lit(list(daily_caps))).alias("daily_cap"),
            "trade_no",
            *columns,
        )
        .filter(F.col("trade_no") <= F.col("daily_cap"))
    )


def breakout_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Backtest every configuration per symbol over the optimization, validation and test periods.

    Each configuration trades the first qualifying breakout of the day at a cost of ``rules.cost_ticks``.
    The result is also exported as ``grid_results``.
    """
    results = materialize(_grid_results(spark, data_dir, grid, rules))
    write_delimited(
        results, f"{resolve_output_dir(spark, out_dir, 'breakout_grid')}/grid_results"
    )
    return results


def breakout_sensitivity(
    spark: SparkSession,
    data_dir: str,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
) -> DataFrame:
    """Average the grid results per parameter value and period to measure sensitivity to each parameter."""
    settings = F.map_from_arrays(
        F.lit(list(PARAMETERS)),
        F.array(*(F.col(name).cast("string") for name in PARAMETERS)),
    )
    return (
        _grid_results(spark, data_dir, grid, rules)
        .select(
            "period",
            "mean_net_r",
            "t_value",
            F.explode(settings).alias("parameter", "setting"),
        )
        .groupBy("parameter", "setting", "period")
        .agg(
            F.count("*").alias("results"),
            F.avg("mean_net_r").alias("mean_net_r"),
            F.avg((F.col("mean_net_r") > _TIE_TOLERANCE).cast("int")).alias(
                "profitable_share"
            ),
            (F.count_if(F.col("t_value") >= 2 - _TIE_TOLERANCE) / F.count("*")).alias(
                "significant_share"
            ),
        )
    )


def _rank_configurations(
    trades: DataFrame, grid: BreakoutGrid, min_opt_trades: int, min_val_trades: int
) -> DataFrame:
    """Return pooled metrics, a score and a ``chosen`` flag per configuration, including those with no trades."""
    period_pnl = {
        prefix: F.when(F.col("period") == period, F.col("money"))
        for prefix, period in _PERIODS.items()
    }
    pooled_metrics = trades.groupBy(*PARAMETERS).agg(
        *(F.count(pnl).alias(f"{prefix}_trades") for prefix, pnl in period_pnl.items()),
        *(
            metrics.t_value(pnl).alias(f"{prefix}_t")
            for prefix, pnl in period_pnl.items()
        ),
        F.sum(period_pnl["test"]).alias("test_money"),
    )
    configurations = trades.sparkSession.range(1).select()
    for name, values in asdict(grid).items():
        configurations = configurations.withColumn(name, F.explode(F.lit(list(values))))
    has_min_trades = (F.col("opt_trades") >= min_opt_trades) & (
        F.col("val_trades") >= min_val_trades
    )
    is_eligible = (
        has_min_trades & F.col("opt_t").isNotNull() & F.col("val_t").isNotNull()
    )
    # There is one row per configuration from here on, so the unpartitioned window is small.
    is_best = (
        F.col("score") >= F.max("score").over(Window.partitionBy()) - _TIE_TOLERANCE
    )
    return (
        configurations.join(pooled_metrics, list(PARAMETERS), "left")
        .fillna(0, [*(f"{prefix}_trades" for prefix in period_pnl), "test_money"])
        .withColumn("score", F.when(is_eligible, F.least("opt_t", "val_t")))
        .withColumn("chosen", F.coalesce(is_best, F.lit(False)))
    )


def _write_selected_config_reports(
    trades: DataFrame, rules: BreakoutRules, cost_scenarios: Sequence[int], out_dir: str
) -> None:
    cost_adjusted = (
        trades.filter(F.col("period") == "test")
        .withColumn("cost_ticks", F.explode(F.lit(list(cost_scenarios))))
        .withColumn(
            "money",
            (F.col("net_ticks") + rules.cost_ticks - F.col("cost_ticks"))
            * F.col("tick_value"),
        )
    )
    metric_exprs = metrics.trade_metrics(F.col("money"), F.col("direction") == 1)
    run_concurrently(
        trades.sparkSession,
        lambda: write_delimited(trades, f"{out_dir}/chosen_trades"),
        lambda: write_reports(
            out_dir,
            test_costs=cost_adjusted.groupBy("cost_ticks").agg(*metric_exprs),
            monthly=trades.groupBy(
                "period", F.trunc("trade_date", "month").alias("month")
            ).agg(*metric_exprs),
        ),
    )


def breakout_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: BreakoutGrid = BreakoutGrid(),
    rules: BreakoutRules = BreakoutRules(),
    min_opt_trades: int = 100,
    min_val_trades: int = 30,
    cost_scenarios: Sequence[int] = (2, 4, 6),
) -> DataFrame:
    """Score every configuration across all symbols and flag the most robust one as ``chosen``.

    The score is the lower of the optimization and validation t-values, so the test period does not affect
    selection. Exports ``chosen_trades`` and reports their monthly metrics and test results at higher costs.
    """
    distinct_trades = _trades(spark, data_dir, grid, rules)
    config_columns = [
        name for name in distinct_trades.columns if name in (*PARAMETERS, "filters")
    ]
    trades = breakouts.explode_configurations(
        materialize(distinct_trades.select(*_TRADE_COLUMNS, *config_columns))
    )
    ranked = materialize(
        _rank_configurations(trades, grid, min_opt_trades, min_val_trades)
    )
    best_config = ranked.filter(F.col("chosen")).orderBy(*PARAMETERS).limit(1)
    chosen_trades = materialize(trades.join(best_config, list(PARAMETERS), "left_semi"))
    _write_selected_config_reports(
        chosen_trades,
        rules,
        cost_scenarios,
        resolve_output_dir(spark, out_dir, "breakout_selection"),
    )
    return ranked


def breakout_direction_edge(
    spark: SparkSession,
    data_dir: str,
    rules: BreakoutRules = BreakoutRules(),
    min_opt_trades: int = 100,
    min_val_trades: int = 30,
    random_runs: int = 5,
) -> DataFrame:
    """Compare the test trades of the chosen and standard configurations with a random-direction baseline.

    A baseline trade keeps the original entry and risk, and applies the same exit rules to its own side, except for
    the false-breakout exit. Its direction comes from a hash of symbol, date and run. Unless ``edge_r`` is positive,
    the breakout direction adds no value over the exit rules alone.
    """
    grid = BreakoutGrid()
    entries, days = _load_entries_and_days(spark, data_dir, grid, rules)
    trades = breakouts.explode_configurations(
        materialize(breakouts.select_distinct_trades(entries, days, grid, rules))
    )
    is_standard = F.least(
        *(F.col(name).isin(values) for name, values in asdict(STANDARD_GRID).items())
    )
    ranked = _rank_configurations(trades, grid, min_opt_trades, min_val_trades)
    config_flags = ranked.select(*PARAMETERS, "chosen", is_standard.alias("standard"))
    # The broadcast side is small: at most one row per grid configuration.
    test_trades = materialize(
        trades.filter(F.col("period") == "test").join(
            F.broadcast(config_flags.filter(F.col("chosen") | F.col("standard"))),
            list(PARAMETERS),
        )
    )

    entry_cols = [
        "symbol",
        "trade_date",
        "entry_rule",
        "entry_bar",
        "entry_ts",
        "entry_ticks",
        "risk_ticks",
        "level",
    ]
    sides = (
        F.struct(
            (sign * F.col("direction")).alias("direction"),
            F.col(extreme).alias("prev_extreme"),
        )
        for sign, extreme in ((1, "prev_extreme"), (-1, "prev_opposite"))
    )
    both_sides = test_trades.select(
        *entry_cols, F.struct(*PARAMETERS).alias("settings"), F.inline(F.array(*sides))
    )
    is_random_long = F.md5(F.concat_ws(":", "symbol", "trade_date", "run")) < "8"
    mean_net_r = F.avg(F.col("net_ticks") / F.col("risk_ticks"))
    random_baseline = (
        breakouts.resolve_exits(
            both_sides, days, replace(grid, false_exit=[False]), rules
        )
        .filter(F.col("target_rule") == F.col("settings.target_rule"))
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(random_runs - 1))))
        .filter(is_random_long == (F.col("direction") == 1))
        .groupBy(*(F.col("settings")[name].alias(name) for name in PARAMETERS))
        .agg(
            mean_net_r.alias("random_mean_net_r"),
            (F.sum("money") / random_runs).alias("random_total_money"),
        )
    )
    return (
        test_trades.groupBy(*PARAMETERS, "chosen", "standard")
        .agg(
            F.count("*").alias("trades"),
            mean_net_r.alias("mean_net_r"),
            F.sum("money").alias("total_money"),
        )
        .join(random_baseline, list(PARAMETERS))
        .withColumn("edge_r", F.col("mean_net_r") - F.col("random_mean_net_r"))
    )
