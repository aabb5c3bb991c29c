"""Price clusters: runs of range bars within a narrow envelope, and the trade entries derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import ticks
from tickloom.functions.running import running_max
from tickloom.functions.windows import (
    Formulas,
    cumulative_in_chunk,
    next_value,
    trailing,
)
from tickloom.operators.cleaning import PRICES
from tickloom.operators.series import (
    BY_BAR_NO,
    SeriesSpec,
    accumulate,
    evaluate_padded_chunks,
)
from tickloom.runtime import block_slots, materialize

_EXIT_SCHEMA = "struct<seq: bigint, bar_no: bigint, reason: string>"


@dataclass(frozen=True)
class ExitStyle:
    """Exit rules that apply in addition to the initial stop. Distances are in ticks from the entry."""

    target: int | None = None
    first_target: int | None = None
    """Target at which half the position is closed. The stop moves to breakeven from the next bar."""
    trail: int | None = None
    """Trailing stop distance, measured from the best price after the entry bar."""


@dataclass(frozen=True)
class TickCosts:
    """Initial stop distance and full-position fees by exit type, all in ticks."""

    stop: int = 300
    target_fee: float = 36.0
    stop_fee: float = 73.0


def _cluster_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge cluster segments."""
    return [
        F.min("first_bar_no").alias("first_bar_no"),
        F.max("last_bar_no").alias("last_bar_no"),
        F.max("last_seq").alias("last_seq"),
        F.min_by("start_ts", "last_seq").alias("start_ts"),
        F.max_by("end_ts", "last_seq").alias("end_ts"),
        F.sum("bars").alias("bars"),
        F.min("cluster_low").alias("cluster_low"),
        F.max("cluster_high").alias("cluster_high"),
        F.sum("volume").alias("volume"),
        F.max("tick_size").alias("tick_size"),
    ]


def price_clusters(
    bars: DataFrame, min_bars: int = 15, envelope_ticks: int = 220
) -> DataFrame:
    """Return one row per run of overlapping windows of ``min_bars`` bars that each fit the envelope.

    ``bars`` must have a ``tick_size`` column. Cluster segments are aggregated within each chunk and
    then merged across chunks, so a cluster can be of any length.
    """
    fits_envelope = f"seq >= {min_bars - 1} AND rint((_highest - _lowest) / tick_size) <= {envelope_ticks}"
    membership = Formulas(
        [
            {
                "_highest": trailing("max(high)", min_bars),
                "_lowest": trailing("min(low)", min_bars),
            },
            {
                "_window_start": next_value(
                    f"IF({fits_envelope}, seq - {min_bars - 1}, NULL)"
                )
            },
            {
                "inside": "_window_start <= seq",
                "start": cumulative_in_chunk(
                    "max(IF(own AND _window_start = seq, seq, NULL))"
                ),
            },
        ],
        lookback=min_bars,
        lookahead=min_bars,
    )
    segments = materialize(
        evaluate_padded_chunks(bars, membership, BY_BAR_NO)
        .filter(F.col("own") & F.col("inside"))
        .withColumns(
            {"first_bar_no": F.col("bar_no"), "start_ts": F.col("ts"), "bars": F.lit(1)}
        )
        .withColumnsRenamed(
            {
                "bar_no": "last_bar_no",
                "ts": "end_ts",
                "seq": "last_seq",
                "low": "cluster_low",
                "high": "cluster_high",
            }
        )
        .groupBy("chunk", "symbol", "start")
        .agg(*_cluster_aggregates())
    )
    labeled = accumulate(
        segments,
        SeriesSpec(["symbol"], ["last_seq"], "last_seq"),
        cluster=running_max("start"),
    )
    return (
        labeled.groupBy("symbol", "cluster").agg(*_cluster_aggregates()).drop("cluster")
    )


def build_tick_pages(bars: DataFrame) -> DataFrame:
    """Convert numbered bars to integer ticks and materialize one sorted ``bars`` array per symbol and ``page``."""
    bar = F.struct(
        "seq", "bar_no", *(ticks(F.col(price)).alias(price) for price in PRICES)
    )
    pages = bars.groupBy(
        "symbol", F.floor(F.col("seq") / block_slots(bars.sparkSession)).alias("page")
    )
    return materialize(pages.agg(F.sort_array(F.collect_list(bar)).alias("bars")))


def find_first_breach(
    bounds: DataFrame, pages: DataFrame, low: str, high: str
) -> DataFrame:
    """Add ``hit``: the first bar at or after ``start`` whose price is below ``floor`` or above ``ceiling``.

    ``pages`` holds each symbol's ``bars`` as sorted arrays. A null bound is never breached, and rows without a
    breach are dropped.

    The breach is on the page containing ``start``, or on the first later page whose min or max is out of bounds.
    Page statistics are scanned with an exponentially growing lookahead, so cost scales with the distance to the breach.
    """

    def is_out_of_bounds(min_price: Column, max_price: Column) -> Column:
        return (min_price < F.col("floor")) | (max_price > F.col("ceiling"))

    page_stats = pages.select(
        "symbol",
        "page",
        F.array_min(f"bars.{low}").alias("lowest"),
        F.array_max(f"bars.{high}").alias("highest"),
    )
    start_page = F.floor(F.col("start") / block_slots(pages.sparkSession))
    pending = bounds = materialize(bounds.drop("hit"))
    candidates = bounds.withColumn("page", start_page)
    pages_scanned = 0
    lookahead = 16
    while not pending.isEmpty():
        scan_results = materialize(
            pending.withColumn(
                "page",
                F.explode(
                    F.sequence(start_page + pages_scanned + 1, start_page + lookahead)
                ),
            )
            .join(page_stats, ["symbol", "page"])
            .groupBy(*bounds.columns)
            .agg(
                F.min(
                    F.when(
                        is_out_of_bounds(F.col("lowest"), F.col("highest")),
                        F.col("page"),
                    )
                ).alias("page"),
                (F.count("*") == lookahead - pages_scanned).alias("goes_on"),
            )
        )
        candidates = candidates.unionByName(
            scan_results.filter(F.col("page").isNotNull()).drop("goes_on")
        )
        pending = scan_results.filter(F.col("page").isNull() & F.col("goes_on")).select(
            *bounds.columns
        )
        pages_scanned = lookahead
        lookahead = 8 * lookahead
    hits = F.filter(
        "bars",
        lambda bar: (bar["seq"] >= F.col("start"))
        & is_out_of_bounds(bar[low], bar[high]),
    )
    result = (
        candidates.join(pages, ["symbol", "page"])
        .groupBy(*bounds.columns)
        .agg(F.min(F.get(hits, 0)).alias("hit"))
    )
    return result.filter(F.col("hit").isNotNull())


def cluster_entries(
    clusters: DataFrame, pages: DataFrame, min_bars: int = 15, away_ticks: int = 200
) -> DataFrame:
    """Return at most one entry per completed cluster, with the ``seq`` of the entry bar.

    The search starts at the bar that confirms the cluster has ended and has no time limit. The breakout is the first
    close outside the cluster. If a close reaches ``away_ticks`` beyond that edge before one crosses back over it, the
    first later trade through the edge is a ``retest`` in the breakout direction. Otherwise, the close that crosses
    back is a ``reclaim`` in the opposite direction.
    """
    cluster_bounds = clusters.select(
        "symbol",
        "first_bar_no",
        "last_seq",
        (F.col("last_seq") + min_bars - 1).alias("start"),
        ticks(F.col("cluster_low")).alias("floor"),
        ticks(F.col("cluster_high")).alias("ceiling"),
    )
    is_upside_breakout = F.col("hit.close") > F.col("ceiling")
    side = F.col("side")
    edge = F.col("edge")
    confirmation_bound = edge + side * (away_ticks - 1)
    breakouts = (
        find_first_breach(cluster_bounds, pages, "close", "close")
        .withColumn("side", F.when(is_upside_breakout, 1).otherwise(-1))
        .withColumn(
            "edge",
            F.when(is_upside_breakout, F.col("ceiling")).otherwise(F.col("floor")),
        )
        .withColumn("start", F.col("hit.seq"))
        .withColumns(
            {
                "floor": F.least(edge, confirmation_bound),
                "ceiling": F.greatest(edge, confirmation_bound),
            }
        )
    )
    resolved_breakouts = materialize(
        find_first_breach(breakouts, pages, "close", "close")
    )

    has_failed = side * (F.col("hit.close") - edge) < 0
    reclaims = resolved_breakouts.filter(has_failed).withColumns(
        {
            "entry_type": F.lit("reclaim"),
            "direction": -side,
            "entry_ticks": F.col("hit.close"),
        }
    )
    confirmed_breakouts = resolved_breakouts.filter(~has_failed).withColumns(
        {
            "start": F.col("hit.seq") + 1,
            "floor": F.when(side == 1, edge),
            "ceiling": F.when(side == -1, edge),
        }
    )
    fill_price = side * F.least(side * F.col("hit.open"), side * edge)
    retests = find_first_breach(confirmed_breakouts, pages, "low", "high").withColumns(
        {"entry_type": F.lit("retest"), "direction": side, "entry_ticks": fill_price}
    )
    return reclaims.unionByName(retests).select(
        "symbol",
        "first_bar_no",
        "entry_type",
        "direction",
        F.col("hit.bar_no").alias("entry_bar_no"),
        "entry_ticks",
        (F.col("hit.seq") - F.col("last_seq")).alias("wait_bars"),
        "hit.seq",
    )


def _advance_trade_state(trade: Column, bar: Column, costs: TickCosts) -> Column:
    """Return the trade state after one bar. Levels are gains in ticks; the worst price is assumed to occur first."""
    direction = F.col("direction")
    open_, high, low = (
        direction * (bar[price] - F.col("entry_ticks"))
        for price in ("open", "high", "low")
    )
    max_gain = F.greatest(high, low)
    min_gain = F.least(high, low)

    def close_trade(reason: str, net: Column) -> Column:
        exit_struct = F.struct(bar["seq"], bar["bar_no"], F.lit(reason)).cast(
            _EXIT_SCHEMA
        )
        return trade.withField("net", trade["net"] + trade["held"] * net).withField(
            "exit", exit_struct
        )

    partial_exit_state = (
        trade.withField("net", (trade["target"] - costs.target_fee) / 2)
        .withField("held", F.lit(0.5))
        .withField("stop", F.greatest(trade["stop"], F.lit(0)))
        .withField("target", F.col("style.target"))
    )
    is_first_target = F.col("style.first_target").isNotNull() & (trade["held"] == 1)
    return (
        F.when(trade["exit"].isNotNull() | (bar["seq"] < F.col("start")), trade)
        .when(
            min_gain <= trade["stop"],
            close_trade("stop", F.least(trade["stop"], open_) - costs.stop_fee),
        )
        .when(bar["seq"] == F.col("seq"), trade)
        .when((max_gain > trade["target"]) & is_first_target, partial_exit_state)
        .when(
            max_gain > trade["target"],
            close_trade("target", trade["target"] - costs.target_fee),
        )
        .otherwise(
            trade.withField(
                "stop", F.greatest(trade["stop"], max_gain - F.col("style.trail"))
            )
        )
    )


def simulate_trades(
    entries: DataFrame,
    pages: DataFrame,
    styles: Mapping[str, ExitStyle],
    costs: TickCosts,
) -> DataFrame:
    """Simulate each row of :func:`cluster_entries` independently under each ``exit_style``, with no time limit.

    A stop fills at its price or at a worse open, including on a retest's entry bar. A target must be traded through on
    a later bar, and the stop takes precedence if a bar hits both. Trades without an exit are marked ``open``.

    Each iteration folds the bars of the current page into the trade state. A trade that is still open skips ahead to
    the next bar that reaches its stop, exceeds its target or moves its trailing stop, and resumes from there.
    """

    def style_struct(name: str, style: ExitStyle) -> Column:
        distances = (
            F.lit(value).cast("long").alias(field)
            for field, value in vars(style).items()
        )
        return F.struct(
            F.lit(name).alias("exit_style"), F.struct(*distances).alias("style")
        )

    trades = materialize(
        entries.select(
            "*", F.inline(F.array(*(style_struct(*item) for item in styles.items())))
        )
    )
    initial_state = F.struct(
        F.lit(-costs.stop).cast("long").alias("stop"),
        F.coalesce("style.first_target", "style.target").alias("target"),
        F.lit(1.0).alias("held"),
        F.lit(0.0).alias("net"),
        F.lit(None).cast(_EXIT_SCHEMA).alias("exit"),
    )
    trade = F.col("trade")
    direction = F.col("direction")
    page_size = block_slots(pages.sparkSession)
    gain_bounds = trade["stop"] + 1, F.least(
        trade["target"], trade["stop"] + F.col("style.trail")
    )
    adverse_bound, favourable_bound = (
        F.col("entry_ticks") + direction * gain for gain in gain_bounds
    )
    search_bounds = {
        "start": (F.col("page") + 1) * page_size,
        "floor": F.when(direction > 0, adverse_bound).otherwise(favourable_bound),
        "ceiling": F.when(direction > 0, favourable_bound).otherwise(adverse_bound),
    }

    join_keys = ["symbol", "first_bar_no", "exit_style"]
    is_closed = trade["exit"].isNotNull()
    closed_trades = None
    start_seq = F.col("seq") + (F.col("entry_type") != "retest").cast("int")
    open_trades = trades.withColumns({"trade": initial_state, "start": start_seq})
    while True:
        updated = materialize(
            open_trades.withColumn("page", F.floor(F.col("start") / page_size))
            .join(pages, ["symbol", "page"])
            .withColumn(
                "trade",
                F.aggregate(
                    "bars",
                    trade,
                    lambda state, bar: _advance_trade_state(state, bar, costs),
                ),
            )
            .drop("bars")
        )
        newly_closed = updated.filter(is_closed).select(*join_keys, "trade")
        closed_trades = (
            newly_closed
            if closed_trades is None
            else closed_trades.unionByName(newly_closed)
        )
        if updated.filter(~is_closed).isEmpty():
            break
        hits = find_first_breach(
            updated.filter(~is_closed).withColumns(search_bounds).drop("page"),
            pages,
            "low",
            "high",
        )
        open_trades = hits.select(
            *trades.columns, "trade", F.col("hit.seq").alias("start")
        )
    return trades.join(closed_trades, join_keys, "left").select(
        *entries.columns,
        "exit_style",
        trade["exit"]["seq"].alias("exit_seq"),
        trade["exit"]["bar_no"].alias("exit_bar_no"),
        F.coalesce(trade["exit"]["reason"], F.lit("open")).alias("exit_reason"),
        trade["net"].alias("net_ticks"),
    )


def with_flow_features(
    entries: DataFrame,
    flow: DataFrame,
    recent_minutes: int = 15,
    baseline_minutes: int = 240,
) -> DataFrame:
    """Add order flow features from the distinct ``perp_flow`` minutes that ended by each entry's ``cutoff``.

    Signed features are positive when they favour the entry's ``direction``. Entries without flow data get nulls.
    """
    span_us = 60_000_000 * baseline_minutes
    minute_end = F.unix_micros("ts") + 60_000_000
    cutoff = F.unix_micros("cutoff")
    binned_flow = flow.withColumn("stretch", F.floor(minute_end / span_us))
    binned_entries = entries.withColumn(
        "stretch",
        F.explode(F.array(F.floor(cutoff / span_us) - 1, F.floor(cutoff / span_us))),
    )

    def mask_to_window(minutes: int, value: Column) -> Column:
        return F.when(
            (minute_end <= cutoff) & (cutoff - minute_end < 60_000_000 * minutes), value
        )

    def window_sum(name: str, minutes: int = recent_minutes) -> Column:
        return F.sum(mask_to_window(minutes, F.coalesce(name, F.lit(0))))

    def observed_at(name: str, minutes: int) -> Column:
        return mask_to_window(minutes, F.when(F.col(name).isNotNull(), minute_end))

    oi_observed_at = observed_at("oi_close", recent_minutes)
    direction = F.col("direction")
    oi_change = (
        F.try_divide(
            F.max_by("oi_close", oi_observed_at), F.min_by("oi_close", oi_observed_at)
        )
        - 1
    )
    intensity = F.try_divide(
        baseline_minutes / recent_minutes * window_sum("trade_count"),
        window_sum("trade_count", baseline_minutes),
    )
    features = {
        "bucket_flow": F.try_divide(
            direction * window_sum("vd_whale"), window_sum("volume")
        ),
        "composition": F.try_divide(
            direction * (window_sum("vd_whale") - window_sum("vd_retail")),
            window_sum("volume"),
        ),
        "trade_intensity": intensity,
        "oi_change": F.when(F.count(oi_observed_at) >= 2, oi_change),
        "funding": direction
        * F.max_by("funding_rate", observed_at("funding_rate", baseline_minutes)),
        "skew": direction
        * F.max_by("book_skew", observed_at("book_skew", baseline_minutes)),
    }
    joined = binned_entries.join(binned_flow, ["symbol", "stretch"], "left")
    return joined.groupBy(*entries.columns).agg(
        *(value.alias(name) for name, value in features.items())
    )
