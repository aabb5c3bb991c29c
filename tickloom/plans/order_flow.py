"""Order-flow studies on the perpetual venue: signals for six setups, backtests net of fees, and a benchmark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import flow
from tickloom.functions.running import equity, running_sum
from tickloom.functions.windows import Formulas, Touch, lead
from tickloom.operators import exits, imbalances, reversals, venues, zones
from tickloom.operators.exits import TradeRules
from tickloom.operators.frames import join_lookup, union_sources, with_subtotals
from tickloom.operators.labels import TOUCH_TOLERANCE
from tickloom.operators.overlap import select_non_overlapping
from tickloom.operators.series import BY_MINUTE, SeriesSpec, accumulate, with_formulas
from tickloom.plans import inputs
from tickloom.runtime import materialize, resolve_output_dir, run_concurrently
from tickloom.sources.logs import write_reports
from tickloom.sources.tables import SCHEMAS

ZONE_RULES = {
    "volume": TradeRules(limit_entry=True, max_risk_bps=None),
    "multi_venue": TradeRules(limit_entry=True, max_risk_bps=None),
    "imbalance": TradeRules(limit_entry=True, min_risk_bps=20.0),
}
REVERSAL_RULES = {
    "fade": TradeRules(),
    "reclaim": TradeRules(),
    "trap": TradeRules(max_risk_bps=150.0, maker_bps=5.5, taker_bps=5.5),
}
BRANCH_RULES = {
    "continuation": TradeRules(limit_entry=True),
    "absorption": TradeRules(),
}

_HEAVY_VOLUME = flow.heavy_volume()
_AGGRESSION = zones.multi_venue_spikes(venues.TRADING_VENUES)
_BUBBLE = flow.delta_bubble("bubble", "delta", 4) + reversals.NEXT_BAR
_WHALE_BUBBLE = flow.delta_bubble("whale_bubble", "vd_b10 + vd_b11", 8)
_TRAP = _HEAVY_VOLUME + reversals.OPEN_INTEREST_ROSE

_BAR_KEY = ["symbol", "ts"]
_ZONE_COLUMNS = (
    "symbol",
    "zone_ts",
    "zone_low",
    "zone_high",
    "direction",
    "proof_ts",
    "end_ts",
    "status",
)
_TRADE_COLUMNS = (
    "symbol",
    "setup",
    "entry_ts",
    "direction",
    "entry_price",
    "risk_bps",
    "exit_ts",
    "exit_reason",
    "net_bps",
)


def _marked_bars(spark: SparkSession, data_dir: str, marks: Formulas) -> DataFrame:
    """Load sequence-numbered bars and add the setup trigger columns defined by ``marks``."""
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    bars = inputs.perp_bars(spark, data_dir, "vd_b2", "vd_b10", "vd_b11", "oi_close")
    if "aggression" in marks.names:
        bars = venues.with_venue_deltas(bars, venue_minutes)
    return with_formulas(bars, marks)


def _track_volume_zones(bars: DataFrame) -> DataFrame:
    return zones.follow_zones(bars, F.col("heavy"))


def _track_multi_venue_zones(bars: DataFrame) -> DataFrame:
    return zones.follow_zones(bars, F.col("aggression") != 0, bias=F.col("aggression"))


def volume_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track high-volume bar ranges as zones, confirmed when price leaves them and filled on a retest.

    These bars indicate prices at which large positions were built and may be defended.
    """
    return _track_volume_zones(
        materialize(_marked_bars(spark, data_dir, _HEAVY_VOLUME))
    ).select(*_ZONE_COLUMNS)


def multi_venue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone and its outcome for each minute in which all three venues spike in the same direction.

    A zone can only be confirmed in that direction. A trigger is ``ignored`` while a confirmed zone is active.
    """
    bars = materialize(_marked_bars(spark, data_dir, _AGGRESSION))
    outcomes = _track_multi_venue_zones(bars).select(
        "symbol", "seq", "proof_ts", "end_ts", "status"
    )
    aggression = F.col("aggression")
    triggers = zones.zone_triggers(bars, aggression != 0, aggression).join(
        outcomes, ["symbol", "seq"], "left"
    )
    return (
        triggers.withColumnRenamed("bias", "direction")
        .fillna("ignored", ["status"])
        .select(*_ZONE_COLUMNS)
    )


def zone_flow_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each retested volume zone with delta divergence and the direction of whale and retail flow.

    ``divergence`` means that net delta since the zone's bar opposed the trade. Whale and retail flow
    cover the pullback after confirmation and are positive when aligned with it. The entry bar is excluded.
    """
    bars = materialize(_marked_bars(spark, data_dir, _HEAVY_VOLUME))
    return zones.tag_retests(_track_volume_zones(bars), bars).select(
        "symbol",
        "zone_ts",
        "entry_ts",
        "direction",
        "divergence",
        "whale_flow",
        "retail_flow",
        "whale_tag",
        "retail_against",
    )


def trapped_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-volume, one-sided bars and signal when their aggressors are at a loss and flow reverses.

    ``direction`` opposes the aggressors, since their covering should extend the move. ``stop_ref`` is the most
    adverse price since the trap, and ``oi_rose`` indicates that positions were opened rather than closed.
    """
    traps = reversals.trapped_traders(materialize(_marked_bars(spark, data_dir, _TRAP)))
    return traps.select(
        "symbol",
        "trap_ts",
        "direction",
        "signal_ts",
        "entry_price",
        "stop_ref",
        "oi_rose",
    )


def delta_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect delta spikes at new highs and lows, confirmed as exhaustion if the next bar does not extend the move.

    ``strength`` is the ratio of delta to its typical size and exceeds 4. A confirmed bubble is faded at the next
    bar's close; one whose extreme was exceeded is ``void``.
    """
    bubbles = reversals.bubble_entries(_marked_bars(spark, data_dir, _BUBBLE), "bubble")
    return bubbles.select(
        "symbol",
        "ts",
        "side",
        "strength",
        "stop_ref",
        "status",
        "signal_ts",
        "entry_price",
    )


def bubble_reclaims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whale bubbles at new highs and lows and find the first close back through the bubble bar's open.

    A whale bubble is large-trade delta above 8 times its typical size. A reclaim within 8 bars indicates
    that the move failed and signals a trade against ``side``.
    """
    bars = materialize(_marked_bars(spark, data_dir, _WHALE_BUBBLE))
    reclaims = reversals.bubble_reclaims(bars, "whale_bubble")
    return reclaims.select(
        "symbol", "ts", "side", "level", "signal_ts", "entry_price", "stop_ref"
    )


def bubble_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each whale bubble as an absorption or a continuation followed by a retest.

    A bubble with no outcome within three bars is ``unresolved``. A continuation not retested within 240 bars
    is ``expired``, and a pending bubble superseded by a newer one is ``replaced``.
    """
    bars = materialize(_marked_bars(spark, data_dir, _WHALE_BUBBLE))
    resolutions = reversals.bubble_resolutions(bars, "whale_bubble")
    return resolutions.select(
        "symbol", "ts", "side", "continued_ts", "end_ts", "status"
    )


def stacked_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest run of imbalanced price levels per side in each minute's footprint.

    A stack is at least five adjacent rows, each with at least three times its diagonal neighbour's volume.
    """
    footprints = spark.read.schema(SCHEMAS["footprints"]).parquet(
        f"{data_dir}/footprints.parquet"
    )
    return imbalances.stacked_imbalances(venues.footprint_rows(footprints))


def imbalance_zone_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when price first left and then retested each imbalance zone, while it was among the latest 50."""
    bars = materialize(
        inputs.perp_bars(spark, data_dir).select("symbol", "ts", "high", "low", "close")
    )
    return imbalances.zone_touches(stacked_imbalances(spark, data_dir), bars)


def _with_retest_entries(tracked_zones: DataFrame) -> DataFrame:
    entry_seq = F.when(F.col("status") == "filled", F.col("end_seq"))
    return tracked_zones.withColumns(
        {
            "proven": F.isnotnull("proof_ts"),
            "seq": entry_seq,
            "entry_ts": F.col("end_ts"),
        }
    )


def _build_imbalance_retests(bars: DataFrame, data_dir: str) -> DataFrame:
    touches = imbalances.zone_touches(
        stacked_imbalances(bars.sparkSession, data_dir), bars
    )
    # Zones without an entry use their own timestamp as the join key to avoid null-key skew.
    is_entry = F.col("is_entry")
    return materialize(
        touches.withColumn(
            "ts", F.when(is_entry, F.col("touch_ts")).otherwise(F.col("zone_ts"))
        )
        .join(bars.select(*_BAR_KEY, "seq"), _BAR_KEY, "left")
        .withColumns(
            {
                "entry_ts": F.when(is_entry, F.col("ts")),
                "seq": F.when(is_entry, F.col("seq")),
            }
        )
        .withColumn("proven", F.col("armed_ts").isNotNull())
    )


def _build_zone_events(
    bars: DataFrame, data_dir: str, rules: Mapping[str, TradeRules]
) -> DataFrame:
    """Union the zones of the three retest setups. ``seq`` identifies the entry bar, if any."""
    volume, multi_venue, imbalance = run_concurrently(
        bars.sparkSession,
        lambda: _with_retest_entries(_track_volume_zones(bars)),
        lambda: _with_retest_entries(_track_multi_venue_zones(bars)),
        lambda: _build_imbalance_retests(bars, data_dir),
    )
    is_long = F.col("direction") > 0
    events = union_sources(
        {"volume": volume, "multi_venue": multi_venue, "imbalance": imbalance}, "setup"
    ).select(
        "symbol",
        "setup",
        "status",
        "proven",
        "seq",
        "entry_ts",
        "direction",
        F.when(is_long, F.col("zone_high"))
        .otherwise(F.col("zone_low"))
        .alias("entry_price"),
        F.when(is_long, F.col("zone_low"))
        .otherwise(F.col("zone_high"))
        .alias("stop_ref"),
    )
    buffer_base_price = F.when(
        F.col("setup") == "imbalance", F.col("stop_ref")
    ).otherwise(F.col("entry_price"))
    return exits.with_risk(exits.with_rules(events, rules), buffer_base_price)


def _build_reversal_events(
    bars: DataFrame, rules: Mapping[str, TradeRules]
) -> DataFrame:
    """Union the events of the three reversal setups. ``seq`` identifies the entry bar, if any."""
    events_by_setup = {
        "fade": reversals.bubble_entries(bars, "bubble"),
        "reclaim": reversals.bubble_reclaims(bars, "whale_bubble"),
        "trap": reversals.trapped_traders(bars),
    }
    has_signal = F.col("signal_ts").isNotNull()
    events = union_sources(events_by_setup, "setup").select(
        "symbol",
        "setup",
        "direction",
        "entry_price",
        "stop_ref",
        "level",
        F.coalesce(
            "status", F.when(has_signal, "confirmed").otherwise("expired")
        ).alias("status"),
        has_signal.alias("proven"),
        F.col("signal_seq").alias("seq"),
        F.col("signal_ts").alias("entry_ts"),
    )
    return exits.with_risk(exits.with_rules(events, rules))


def zone_retest_trades(
    spark: SparkSession, data_dir: str, rules: Mapping[str, TradeRules] = ZONE_RULES
) -> DataFrame:
    """Backtest limit entries at the edges of volume, multi-venue and imbalance zones, net of fees.

    ``rules`` defines each setup's stop, target, holding period, fees and optional partial exit. At most
    one position is open per symbol and setup.
    """
    bars = materialize(_marked_bars(spark, data_dir, _HEAVY_VOLUME + _AGGRESSION))
    entries = _build_zone_events(bars, data_dir, rules).filter(F.col("seq").isNotNull())
    return exits.simulate_sequential_trades(entries, bars, rules).select(
        *_TRADE_COLUMNS
    )


def reversal_trades(
    spark: SparkSession, data_dir: str, rules: Mapping[str, TradeRules] = REVERSAL_RULES
) -> DataFrame:
    """Backtest market entries for the bubble fade, bubble reclaim and trapped-trader setups, net of fees.

    ``rules`` defines each setup's stop, target, holding period, fees and optional exit on a close
    back through the reclaimed level. At most one position is open per symbol and setup.
    """
    bars = materialize(_marked_bars(spark, data_dir, _BUBBLE + _WHALE_BUBBLE + _TRAP))
    entries = _build_reversal_events(bars, rules).filter(F.col("seq").isNotNull())
    return exits.simulate_sequential_trades(entries, bars, rules).select(
        *_TRADE_COLUMNS
    )


def bubble_branch_trades(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, TradeRules] = BRANCH_RULES,
    shared_position: bool = False,
) -> DataFrame:
    """Backtest whale bubble trades net of fees, following retested continuations and fading absorbed bubbles.

    ``rules`` defines each branch's stop, target, holding period and fees. At most one position is open per symbol
    and branch, or per symbol if ``shared_position`` is set.
    """
    bars = materialize(_marked_bars(spark, data_dir, _WHALE_BUBBLE))
    entries = materialize(
        exits.with_risk(
            exits.with_rules(reversals.branch_entries(bars, "whale_bubble"), rules)
        )
    )
    trades = exits.simulate_sequential_trades(
        entries, bars, rules, ["symbol"] if shared_position else ["symbol", "setup"]
    )
    gross_bps = (1e4 * F.col("gain") / F.col("entry_price")).alias("gross_bps")
    return trades.select(*_TRADE_COLUMNS[:-1], gross_bps, "net_bps").withColumnRenamed(
        "setup", "branch"
    )


def bubble_branch_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Mapping[str, TradeRules] = BRANCH_RULES
    | {"reclaim": REVERSAL_RULES["reclaim"]},
) -> DataFrame:
    """Summarize closed continuation, absorption and reclaim trades across symbols by branch, side and sample half.

    Each dimension includes an ``all`` subtotal. A branch is robust only if it is profitable on both sides, in both
    halves and on most symbols. Also writes the same breakdown per symbol as the ``by_symbol`` report.
    """
    bars = materialize(_marked_bars(spark, data_dir, _WHALE_BUBBLE))
    reclaims = reversals.bubble_reclaims(bars, "whale_bubble").select(
        "symbol",
        F.col("signal_seq").alias("seq"),
        F.lit("reclaim").alias("setup"),
        "direction",
        "entry_price",
        "stop_ref",
        "level",
    )
    entries = reversals.branch_entries(bars, "whale_bubble").unionByName(
        reclaims.dropna(), allowMissingColumns=True
    )
    trades = exits.simulate_sequential_trades(
        materialize(exits.with_risk(exits.with_rules(entries, rules))), bars, rules
    )
    overall, by_symbol = branch_breakdown(
        trades, bars.groupBy("symbol").agg(F.count("*").alias("bars"))
    )
    write_reports(
        resolve_output_dir(spark, out_dir, "bubble_branch_report"), by_symbol=by_symbol
    )
    return overall


def branch_breakdown(
    trades: DataFrame, bar_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate closed trades by branch, side and half of each symbol's history, both overall and per symbol."""
    dimensions = {
        "branch": F.col("setup"),
        "side": F.when(F.col("direction") == 1, "long").otherwise("short"),
        "half": F.when(
            F.col("exit_seq") < F.floor(F.col("bars") / 2), "first"
        ).otherwise("second"),
    }
    closed_trades = join_lookup(
        trades.filter(F.col("exit_reason") != "open"), bar_counts, ["symbol"]
    ).withColumns(dimensions)
    totals = with_subtotals(
        closed_trades,
        ["symbol"],
        list(dimensions),
        F.count("*").alias("count"),
        F.count_if(F.col("net_bps") > 0).alias("wins"),
        F.sum(1e4 * F.col("gain") / F.col("entry_price")).alias("gross"),
        F.sum("net_bps").alias("net"),
        F.sum(F.col("net_bps") / F.col("risk_bps")).alias("r"),
    )
    totals = materialize(totals)
    trade_count = F.sum("count")
    metrics = [
        trade_count.alias("trades"),
        (F.sum("wins") / trade_count).alias("win_share"),
        (F.sum("gross") / trade_count).alias("mean_gross_bps"),
        (F.sum("net") / trade_count).alias("mean_net_bps"),
        F.sum("r").alias("total_r"),
    ]
    symbol_counts = F.count("*").alias("symbols"), F.count_if(
        F.col("gross") > 1e-6
    ).alias("positive_symbols")
    return totals.groupBy(*dimensions).agg(*metrics, *symbol_counts), totals.groupBy(
        "symbol", *dimensions
    ).agg(*metrics)


def _build_setup_funnel(events: DataFrame, trades: DataFrame) -> DataFrame:
    """Count each setup's events by funnel stage. Skipped entries exceeded the risk limit or overlapped an open trade."""
    status = F.col("status")
    executed_trades = trades.select("symbol", "setup", F.lit(True).alias("taken"))
    return (
        events.unionByName(executed_trades, allowMissingColumns=True)
        .groupBy("symbol", "setup")
        .agg(
            F.count(status).alias("formed"),
            F.count_if("proven").alias("proven"),
            F.count_if(status.isin("void", "replaced")).alias("voided"),
            F.count_if(status.isin("expired", "overwritten")).alias("expired"),
            F.count_if(status == "missed").alias("missed"),
            (F.count("seq") - F.count("taken")).alias("skipped"),
            F.count("taken").alias("traded"),
        )
    )


def order_flow_study_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Mapping[str, TradeRules] = ZONE_RULES | REVERSAL_RULES,
    money_per_r: float = 500.0,
) -> DataFrame:
    """Summarize closed trades for all six setups per symbol: overall, by side and by sample half.

    A setup is robust only if its results hold on both sides and in both halves. Also writes each setup's
    event-to-trade ``funnel`` and a ``market_move`` report as a baseline for comparison.
    """
    bars = materialize(
        _marked_bars(spark, data_dir, _AGGRESSION + _BUBBLE + _WHALE_BUBBLE + _TRAP)
    )
    events = _build_zone_events(bars, data_dir, rules).unionByName(
        _build_reversal_events(bars, rules), allowMissingColumns=True
    )
    events = materialize(events)
    trades = materialize(
        exits.simulate_sequential_trades(
            events.filter(F.col("seq").isNotNull()), bars, rules
        )
    )
    move_pct = 100 * (F.max_by("close", "seq") / F.min_by("close", "seq") - 1)
    market_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bars"), move_pct.alias("move_pct")
    )
    write_reports(
        resolve_output_dir(spark, out_dir, "order_flow_study"),
        funnel=_build_setup_funnel(events, trades),
        market_move=market_stats,
    )

    side = F.when(F.col("direction") == 1, "long").otherwise("short")
    half = F.when(
        F.col("exit_seq") < F.floor(F.col("bars") / 2), "first_half"
    ).otherwise("second_half")
    group_keys = ["symbol", "setup", "segment"]
    exit_reason = F.col("exit_reason")
    net_bps = F.col("net_bps")
    results = (
        join_lookup(trades.filter(exit_reason != "open"), market_stats, ["symbol"])
        .withColumn("segment", F.explode(F.array(F.lit("all"), side, half)))
        .select(
            *group_keys,
            "seq",
            exit_reason,
            net_bps,
            (net_bps / F.col("risk_bps")).alias("r"),
        )
    )
    return (
        accumulate(results, SeriesSpec(group_keys, ["seq"], "seq"), curve=equity("r"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trades"),
            F.count_if(exit_reason == "stop").alias("stops"),
            F.count_if(exit_reason == "target").alias("targets"),
            F.count_if(exit_reason == "time").alias("timeouts"),
            F.avg((net_bps > 0).cast("int")).alias("win_share"),
            F.avg(net_bps).alias("mean_net_bps"),
            F.sum("r").alias("total_r"),
            F.max("curve.max_drawdown").alias("max_drawdown_r"),
            (money_per_r * F.sum("r")).alias("total_money"),
        )
    )


def signal_free_benchmark(
    spark: SparkSession, data_dir: str, stop_bps: float = 25, target_bps: float = 37.5
) -> DataFrame:
    """Compute gross returns of regularly spaced long and short trades, the baseline for measuring a setup's edge."""
    trades = exits.simulate_baseline_trades(
        inputs.perp_bars(spark, data_dir), stop_bps, target_bps
    )
    return trades.groupBy("symbol", "direction").agg(
        F.count("exit_reason").alias("trades"),
        F.count_if(F.col("exit_reason") == "stop").alias("stops"),
        F.count_if(F.col("exit_reason") == "target").alias("targets"),
        F.avg("gross_bps").alias("mean_gross_bps"),
    )


def flow_tag_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed volume-zone and trap trades by flow tag value, to show whether a tag predicts returns.

    Zone trades are tagged as in :func:`zone_flow_tags`, and traps by whether open interest rose. Tags are used only
    for grouping and do not affect trade selection.
    """
    bars = materialize(_marked_bars(spark, data_dir, _TRAP))
    tracked_zones = materialize(_track_volume_zones(bars))
    traps = reversals.trapped_traders(bars)
    rules = {"volume": ZONE_RULES["volume"], "trap": REVERSAL_RULES["trap"]}

    def build_tag_array(*names: str) -> Column:
        pairs = (
            F.struct(
                F.lit(name).alias("tag"), F.col(name).cast("string").alias("label")
            )
            for name in names
        )
        return F.array(*pairs).alias("tags")

    zone_tags = zones.tag_retests(tracked_zones, bars).select(
        "symbol",
        "zone_ts",
        build_tag_array("divergence", "whale_tag", "retail_against"),
    )
    is_long = F.col("direction") == 1
    retest_entries = tracked_zones.join(zone_tags, ["symbol", "zone_ts"]).select(
        "symbol",
        "direction",
        "tags",
        F.lit("volume").alias("setup"),
        F.col("end_seq").alias("seq"),
        F.when(is_long, F.col("zone_high"))
        .otherwise(F.col("zone_low"))
        .alias("entry_price"),
        F.when(is_long, F.col("zone_low"))
        .otherwise(F.col("zone_high"))
        .alias("stop_ref"),
    )
    trap_entries = traps.filter(F.col("signal_seq").isNotNull()).select(
        "symbol",
        "direction",
        build_tag_array("oi_rose"),
        F.lit("trap").alias("setup"),
        F.col("signal_seq").alias("seq"),
        "entry_price",
        "stop_ref",
    )
    entries = exits.with_risk(
        exits.with_rules(retest_entries, rules), buffered=F.col("entry_price")
    ).unionByName(exits.with_risk(exits.with_rules(trap_entries, rules)))
    return (
        exits.simulate_sequential_trades(entries, bars, rules)
        .filter(F.col("exit_reason") != "open")
        .select("*", F.inline("tags"))
        .groupBy("symbol", "setup", "tag", "label")
        .agg(
            F.count("*").alias("trades"),
            F.avg((F.col("net_bps") > 0).cast("int")).alias("win_share"),
            F.avg(1e4 * F.col("gain") / F.col("entry_price")).alias("mean_gross_bps"),
            F.avg("net_bps").alias("mean_net_bps"),
        )
    )


def setup_benchmark_edge(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, TradeRules] = ZONE_RULES | REVERSAL_RULES,
    target_r: float = 1.5,
    hold_bars: int = 240,
    spacing_bars: int = 60,
) -> DataFrame:
    """Compute each setup's excess return per side over a risk-matched, signal-free benchmark.

    The benchmark trades long and short as in :func:`signal_free_benchmark`. Its stop distance is the running mean
    risk of the setup's trades, or the setup's minimum risk before its first trade. ``edge_bps`` is before fees.
    """
    bars = materialize(
        _marked_bars(spark, data_dir, _AGGRESSION + _BUBBLE + _WHALE_BUBBLE + _TRAP)
    )
    events = _build_zone_events(bars, data_dir, rules).unionByName(
        _build_reversal_events(bars, rules), allowMissingColumns=True
    )
    trades = materialize(
        exits.simulate_sequential_trades(
            materialize(events.filter(F.col("seq").isNotNull())), bars, rules
        )
    )

    setup_spec = BY_MINUTE.per("symbol", "setup")
    group_keys = ["symbol", "setup", "direction"]
    min_risk_by_setup = F.map_from_arrays(
        F.lit(list(rules)),
        F.lit([setup_rules.min_risk_bps for setup_rules in rules.values()]),
    )
    setup_bars = bars.select(
        *_BAR_KEY,
        "seq",
        "high",
        "low",
        "close",
        F.explode(min_risk_by_setup).alias("setup", "least"),
    )
    bars_with_entries = setup_bars.join(
        trades.select("symbol", "setup", "seq", "risk_bps"),
        ["symbol", "setup", "seq"],
        "left",
    )
    bars_with_risk = accumulate(
        materialize(bars_with_entries),
        setup_spec,
        risks=running_sum("risk_bps"),
        entries=running_sum("sign(risk_bps)"),
    ).withColumn("stop_bps", F.coalesce(F.try_divide("risks", "entries"), "least"))

    sides = {"long": 1, "short": -1}
    touch_specs = {}
    outcomes = []
    for side, direction in sides.items():
        barrier_returns = {
            "stop": -F.col("stop_bps"),
            "target": target_r * F.col("stop_bps"),
        }
        for barrier, return_bps in barrier_returns.items():
            is_upper = (barrier == "target") == (direction == 1)
            level = F.col("close") * (1 + direction * return_bps / 1e4) + (
                -TOUCH_TOLERANCE if is_upper else TOUCH_TOLERANCE
            )
            bars_with_risk = bars_with_risk.withColumn(f"{side}_{barrier}", level)
            touch_specs[f"{side}_{barrier}_step"] = Touch(
                f"{side}_{barrier}", hold_bars, is_upper
            )
        stop_step, target_step = (
            F.col(f"{side}_{barrier}_step") for barrier in barrier_returns
        )
        bars_held = F.least(
            stop_step, target_step, F.when(F.col("last_close").isNotNull(), hold_bars)
        )
        gross_bps = (
            F.when(bars_held == stop_step, barrier_returns["stop"])
            .when(bars_held == target_step, barrier_returns["target"])
            .otherwise(direction * 1e4 * (F.col("last_close") / F.col("close") - 1))
        )
        outcomes.append(
            F.struct(
                F.lit(direction).alias("direction"),
                bars_held.alias("held"),
                gross_bps.alias("gross_bps"),
            )
        )
    next_eligible_seq = F.when(
        F.col("held").isNotNull(),
        F.col("seq") + F.greatest("held", F.lit(spacing_bars)),
    )
    lookahead_formulas = Formulas(
        [{"last_close": lead("close", hold_bars)}, touch_specs], lookahead=hold_bars
    )
    candidates = with_formulas(bars_with_risk, lookahead_formulas, setup_spec).select(
        "symbol", "setup", "seq", F.inline(F.array(*outcomes))
    )
    benchmark_trades = select_non_overlapping(
        candidates.withColumn("free_from", next_eligible_seq),
        group_keys,
        "seq",
        "free_from",
        max(hold_bars, spacing_bars),
    )
    benchmark = benchmark_trades.groupBy(*group_keys).agg(
        F.count("gross_bps").alias("benchmark_trades"),
        F.avg("gross_bps").alias("benchmark_gross_bps"),
    )
    return (
        trades.filter(F.col("exit_reason") != "open")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trades"),
            F.avg(1e4 * F.col("gain") / F.col("entry_price")).alias("mean_gross_bps"),
            F.avg("net_bps").alias("mean_net_bps"),
        )
        .join(benchmark, group_keys, "left")
        .withColumn("edge_bps", F.col("mean_gross_bps") - F.col("benchmark_gross_bps"))
    )
