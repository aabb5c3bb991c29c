"""Jobs that detect price clusters in range bars and backtest entries at their boundaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import flow, metrics
from tickloom.models.linear import Fit, LinearGrid
from tickloom.models.scaling import Scaling
from tickloom.operators import clusters, datasets, evaluation
from tickloom.operators.clusters import ExitStyle, TickCosts
from tickloom.operators.frames import join_lookup
from tickloom.operators.series import BY_BAR_NO, SeriesSpec, number_rows, with_formulas
from tickloom.plans import inputs
from tickloom.runtime import materialize
from tickloom.sources.tables import SCHEMAS

EXIT_STYLES = {
    **{
        f"target_{ticks}": ExitStyle(target=ticks)
        for ticks in (200, 300, 400, 500, 600, 750, 900)
    },
    "partial": ExitStyle(target=900, first_target=200),
    **{f"trail_{ticks}": ExitStyle(trail=ticks) for ticks in (100, 200, 300)},
}
FLOW_FEATURES = (
    "bucket_flow",
    "composition",
    "trade_intensity",
    "oi_change",
    "funding",
    "skew",
)

_CLUSTER_KEYS = ["symbol", "first_bar_no"]


def _numbered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        number_rows(inputs.listed_range_bars(spark, data_dir), BY_BAR_NO)
    )


def _trades(
    bars: DataFrame, styles: Mapping[str, ExitStyle], costs: TickCosts = TickCosts()
) -> DataFrame:
    pages = clusters.build_tick_pages(bars)
    return clusters.simulate_trades(
        clusters.cluster_entries(clusters.price_clusters(bars), pages),
        pages,
        styles,
        costs,
    )


def _labelled_entries(bars: DataFrame) -> DataFrame:
    """Label each entry with ``won``: whether it hit the nearest target, or null if the trade is still open."""
    trades = _trades(bars, {"target_200": EXIT_STYLES["target_200"]})
    exit_reason = F.col("exit_reason")
    won = F.when(exit_reason != "open", exit_reason == "target").alias("won")
    return trades.select(
        *_CLUSTER_KEYS, "entry_type", "direction", "wait_bars", "seq", "exit_seq", won
    )


def _load_entries_with_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    perp_flow = spark.read.schema(SCHEMAS["perp_flow"]).parquet(
        f"{data_dir}/perp_flow.parquet"
    )
    bars = _numbered_bars(spark, data_dir)
    cutoffs = bars.select(
        "symbol", (F.col("seq") + 1).alias("seq"), F.col("ts").alias("cutoff")
    )
    entries = _labelled_entries(bars).join(cutoffs, ["symbol", "seq"])
    return clusters.with_flow_features(
        entries, perp_flow.dropDuplicates(["symbol", "ts"])
    )


def price_clusters(
    spark: SparkSession, data_dir: str, min_bars: int = 15, envelope_ticks: int = 220
) -> DataFrame:
    """Find runs of range bars that stay within a narrow price envelope, indicating two-sided trading."""
    detected = clusters.price_clusters(
        inputs.listed_range_bars(spark, data_dir), min_bars, envelope_ticks
    )
    return detected.drop("last_seq", "tick_size")


def cluster_entries(
    spark: SparkSession,
    data_dir: str,
    min_bars: int = 15,
    envelope_ticks: int = 220,
    away_ticks: int = 200,
) -> DataFrame:
    """Find each completed cluster's entry: the retest of a confirmed breakout, or the reclaim after a failed one.

    A breakout is confirmed once a close is ``away_ticks`` beyond the cluster boundary. Prices are in integer ticks.
    """
    bars = _numbered_bars(spark, data_dir)
    detected = clusters.price_clusters(bars, min_bars, envelope_ticks)
    return clusters.cluster_entries(
        detected, clusters.build_tick_pages(bars), min_bars, away_ticks
    ).drop("seq")


def cluster_trades(
    spark: SparkSession,
    data_dir: str,
    styles: Mapping[str, ExitStyle] = EXIT_STYLES,
    costs: TickCosts = TickCosts(),
) -> DataFrame:
    """Simulate every cluster entry with fixed targets, a partial exit and trailing stops, assuming worst-case fills.

    ``costs`` sets the initial stop and the fees. ``net_ticks`` is measured from the actual entry price, and is null
    for a trade that is still ``open``.
    """
    trades = _trades(_numbered_bars(spark, data_dir), styles, costs)
    return trades.select(
        *_CLUSTER_KEYS, "exit_style", "exit_bar_no", "exit_reason", "net_ticks"
    )


def cluster_entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster entry with the preceding perpetual swap order flow and whether it hit its first target.

    Only flow minutes completed by the bar before the entry are used. ``bucket_flow`` is the net buying of the
    largest trades, ``composition`` is large-trade flow relative to small-trade flow, and ``trade_intensity`` is the
    recent trade rate relative to the last four hours.
    """
    entries = _load_entries_with_flow(spark, data_dir)
    return entries.select(
        *_CLUSTER_KEYS, "entry_type", "direction", "wait_bars", *FLOW_FEATURES, "won"
    )


def cluster_entry_study(
    spark: SparkSession,
    data_dir: str,
    styles: Mapping[str, ExitStyle] = EXIT_STYLES,
    costs: TickCosts = TickCosts(),
    min_trades: int = 5,
) -> DataFrame:
    """Aggregate closed :func:`cluster_trades` by symbol, entry type and exit style for each half of the bars.

    Per symbol and entry type, ``chosen`` flags the style with the highest mean net ticks in the first half, which
    includes only trades that also exited in that half. ``holds_up`` flags styles profitable in both halves.
    """
    bars = _numbered_bars(spark, data_dir)
    trades = _trades(bars, styles, costs).filter(F.col("exit_reason") != "open")
    in_first_half = F.col("exit_seq") < F.floor(F.col("bars") / 2)
    agg_exprs = []
    for split, in_split in (("fit", in_first_half), ("test", ~in_first_half)):
        net_ticks = F.when(in_split, F.col("net_ticks"))
        agg_exprs += [
            F.count(net_ticks).alias(f"{split}_trades"),
            F.avg((net_ticks > 0).cast("int")).alias(f"{split}_win_share"),
            F.avg(net_ticks).alias(f"{split}_mean_net_ticks"),
            metrics.t_value(net_ticks).alias(f"{split}_t_value"),
        ]
    is_eligible = F.col("fit_trades") >= min_trades
    rank_window = Window.partitionBy("symbol", "entry_type").orderBy(
        is_eligible.desc(), F.round("fit_mean_net_ticks", 9).desc(), "exit_style"
    )
    profitable_in_both = (F.col("fit_mean_net_ticks") > 0) & (
        F.col("test_mean_net_ticks") > 0
    )
    return (
        join_lookup(
            trades, bars.groupBy("symbol").agg(F.count("*").alias("bars")), ["symbol"]
        )
        .groupBy("symbol", "entry_type", "exit_style")
        .agg(*agg_exprs)
        .withColumn("chosen", is_eligible & (F.row_number().over(rank_window) == 1))
        .withColumn("holds_up", F.coalesce(profitable_in_both, F.lit(False)))
    )


def cluster_entry_ranking(
    spark: SparkSession, data_dir: str, shifts: int = 199
) -> DataFrame:
    """Test per symbol whether range-bar order flow before a cluster entry separates winning from losing trades.

    A walk-forward logistic model scores each entry using the preceding bar. ``gain`` is the lift in first-target
    hit rate for the higher-scored half. Wins are autocorrelated, so ``p_value`` comes from a circular shift
    test, which preserves the autocorrelation of the scores but breaks their alignment with the outcomes.
    """
    bars = _numbered_bars(spark, data_dir)
    signed_cols = ("imbalance", "imbalance_5", "imbalance_15", "imbalance_60")
    lagged_features = with_formulas(bars, flow.delta_measures(), BY_BAR_NO).select(
        "symbol",
        *signed_cols,
        (F.col("max_delta_rel") - F.col("min_delta_rel")).alias("delta_swing"),
        (F.col("seq") + 1).alias("seq"),
    )
    entries = _labelled_entries(bars).join(lagged_features, ["symbol", "seq"])
    direction_adjusted = {
        name: F.col("direction") * F.col(name) for name in signed_cols
    }
    return _ranking_test(
        entries.withColumns(direction_adjusted), [*signed_cols, "delta_swing"], shifts
    )


def cluster_flow_ranking(
    spark: SparkSession, data_dir: str, shifts: int = 199
) -> DataFrame:
    """Run the :func:`cluster_entry_ranking` test on the nine features from :func:`cluster_entry_features`."""
    return _ranking_test(
        _load_entries_with_flow(spark, data_dir), FLOW_FEATURES, shifts
    )


def _ranking_test(
    entries: DataFrame, flow_features: Sequence[str], shifts: int
) -> DataFrame:
    features = [*flow_features, "wait_bars", "is_retest", "direction"]
    entries = (
        entries.dropna(subset="won")
        .withColumns(
            {
                "is_retest": (F.col("entry_type") == "retest").cast("int"),
                "won": F.col("won").cast("int"),
            }
        )
        .select(*_CLUSTER_KEYS, "seq", "exit_seq", *features, "won")
    )
    folds = datasets.WalkForwardFolds.equal_blocks(4)
    series = SeriesSpec(["symbol"], ["seq", "first_bar_no"], "seq")
    samples = materialize(
        datasets.number_samples(materialize(entries), series).withColumn(
            "fold", F.expr(folds.fold)
        )
    )
    fold_starts = samples.groupBy("symbol").agg(
        *(
            F.min(F.when(F.col("fold") == fold, F.col("seq"))).alias(f"start_{fold}")
            for fold in range(len(folds))
        )
    )
    samples = Scaling.fit(samples.filter(F.col("fold") < 0), list(features)).apply(
        samples
    )

    def build_fit_spec(fold: int) -> Fit:
        return Fit(f"IF(exit_seq < start_{fold}, won, NULL)", penalty=10.0)

    with_fold_starts = join_lookup(samples, fold_starts, ["symbol"])
    models = LinearGrid.fit(
        with_fold_starts,
        len(features),
        build_fit_spec,
        logistic=True,
        fold=range(len(folds)),
    )
    scored = models.predict(samples.filter(F.col("fold") >= 0), "score")
    scored = materialize(scored.select("symbol", "sample_no", "score", "won"))
    test_results = evaluation.circular_shift_test(
        scored, ["symbol"], "sample_no", "score", "won", shifts
    )
    return test_results.join(
        evaluation.roc_auc(scored, ["symbol"], "score", "won"), "symbol"
    )
