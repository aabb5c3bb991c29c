"""Jobs that fit logistic classifiers on direction and barrier labels to test for a predictive edge."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickloom.functions import metrics
from tickloom.functions.feature_sets import (
    COMPACT,
    NO_FEATURES,
    WARMUP_BARS,
    FeatureSet,
    build_flow_features,
)
from tickloom.functions.numeric import uniform
from tickloom.functions.running import running_sum, series_length, series_total
from tickloom.functions.windows import Formulas, lag
from tickloom.models import store
from tickloom.models.linear import Fit, LinearGrid
from tickloom.models.scaling import Scaling
from tickloom.operators import cleaning, datasets, evaluation, labels, venues
from tickloom.operators.frames import join_lookup, project
from tickloom.operators.series import (
    BY_MINUTE,
    accumulate,
    with_formulas,
    with_forward_paths,
)
from tickloom.plans import inputs
from tickloom.plans.datasets import ATR_MULTIPLES, minute_bar_outcomes
from tickloom.runtime import materialize, resolve_output_dir
from tickloom.sources.logs import make_run_timestamp, write_reports
from tickloom.sources.tables import SCHEMAS

PENALTY = 100.0
"""Ridge penalty. Adjacent samples overlap, so the effective sample size is smaller than the row count."""

WINDOW_BARS = 60
"""Feature window length in bars, also used as the direction classifier's warm-up period."""

_DIRECTION_FEATURES = COMPACT + build_flow_features(
    "vd", "liq", "oi", "depth", "funding", epsilon=0
)
_WINDOW_FLOW = build_flow_features("vd", "delta", "liq")
_BAR_COUNT = Formulas(carried=[{"bars": series_length()}])

WINDOW_FEATURES = ["bar_return", *_WINDOW_FLOW.columns]


def walk_forward_control(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    atr_multiples: Sequence[float] = ATR_MULTIPLES,
    trials: int = 2,
    cost_pct: float = 0.01,
    min_fold_rows: int = 180,
) -> DataFrame:
    """Evaluate how well price features predict barrier outcomes per symbol, barrier size, trial and fold.

    A single split can overstate performance, so the model is refitted on expanding folds, and each trial
    randomly reweights the samples. The ``verdicts`` report passes a barrier size only if all folds and
    trials agree; ``results`` contains the per-trial metrics.
    """
    folds = datasets.WalkForwardFolds.over_second_half()
    outcomes = minute_bar_outcomes(spark, data_dir, atr_multiples, COMPACT)
    labelled = materialize(outcomes.filter(F.col("seq") >= WARMUP_BARS))
    samples = materialize(
        datasets.number_samples(labelled).withColumn("fold", F.expr(folds.fold))
    )
    scaler = Scaling.fit(samples.filter(F.col("fold") < 0), COMPACT.columns)
    samples = scaler.apply(samples)

    def build_fit_spec(atr_multiple: float, trial: int, fold: int) -> Fit:
        label = f"outcomes[{atr_multiples.index(atr_multiple)}].label"
        return Fit(
            f"IF(fold < {fold}, {label}, NULL)",
            PENALTY,
            weight=f"-ln({uniform('symbol', 'seq', trial)})",
        )

    grid = {
        "atr_multiple": atr_multiples,
        "trial": range(trials),
        "fold": range(len(folds)),
    }
    models = LinearGrid.fit(
        samples, len(scaler.features), build_fit_spec, logistic=True, **grid
    )
    test_samples = (
        samples.filter(F.col("fold") >= 0)
        .select("symbol", "fold", "x", F.inline("outcomes"))
        .withColumn("trial", F.explode(F.lit(list(range(trials)))))
    )
    gain_pct = F.when(F.col("p") > 0.5, F.col("pnl_pct")).otherwise(-F.col("pnl_pct"))
    masked_metrics = (
        F.when(F.col("n") >= min_fold_rows, F.col(name)).alias(name)
        for name in ("accuracy", "edge", "ev_pct")
    )
    results = materialize(
        models.predict(test_samples, "p")
        .groupBy("symbol", *grid)
        .agg(
            *metrics.edge_metrics(F.col("p"), F.col("label")),
            F.avg(F.col("resolved").cast("int")).alias("resolved_share"),
            (F.avg(gain_pct) - cost_pct).alias("ev_pct"),
        )
        .select("symbol", *grid, "n", "base_rate", "resolved_share", *masked_metrics)
    )
    write_reports(
        resolve_output_dir(spark, out_dir, "walk_forward_control"),
        results=evaluation.fold_verdicts(
            results, ["symbol", "atr_multiple", "trial"], "ev_pct"
        ),
        verdicts=evaluation.fold_verdicts(
            results, ["symbol", "atr_multiple"], "ev_pct"
        ),
    )
    return results


def _paired_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    bars = venues.join_price_and_flow(venue_minutes)
    return bars.filter(cleaning.has_positive_prices()).fillna(0.0, ["volume"])


def flow_direction_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    price_only: bool = False,
    horizon: int = 60,
) -> DataFrame:
    """Predict the probability of a higher close ``horizon`` bars ahead for the held-out last 20% of each coin's bars.

    Use ``price_only`` as a baseline to measure the contribution of order flow. Saves the model to ``direction_model``
    and writes the ``scorecard``, ``calibration`` and ``halves`` (accuracy per half of the validation period) reports.
    """
    features = COMPACT if price_only else _DIRECTION_FEATURES
    samples = (
        materialize(
            datasets.horizon_samples(
                _paired_bars(spark, data_dir), features, [horizon], WINDOW_BARS
            )
        )
        .withColumn("stage", F.expr(datasets.split_by_share()))
        .withColumn("went_up", F.col(f"close_in_{horizon}") > F.col("close"))
        .withColumn("label", F.col("went_up").cast("int"))
        .withColumn(
            "half",
            F.when(
                F.col("sample_no") < F.floor(F.col("samples") * 9 / 10), 1
            ).otherwise(2),
        )
    )
    training = samples.filter(F.col("stage") == "train")
    scaler = Scaling.fit(training, features.columns).pruned(training)
    model = LinearGrid.fit(
        scaler.apply(training),
        len(scaler.features),
        lambda: Fit("label", PENALTY),
        logistic=True,
    )
    scored = model.predict(
        scaler.apply(samples.filter(F.col("stage") == "validation")), "p_up"
    )
    predictions = materialize(
        scored.select("symbol", "ts", "went_up", "p_up", "label", "half")
    )

    output_dir = resolve_output_dir(spark, out_dir, "flow_direction_classifier")
    metadata = {"scaling": asdict(scaler), "model": asdict(model), "horizon": horizon}
    store.save_model(spark, f"{output_dir}/direction_model", metadata)
    write_reports(
        output_dir,
        scorecard=evaluation.scorecard(
            predictions, ["symbol"], "p_up", "label", horizon
        ),
        calibration=evaluation.calibration(predictions, ["symbol"], "p_up", "label"),
        halves=predictions.groupBy("symbol", "half").agg(
            *metrics.edge_metrics(F.col("p_up"), F.col("label"))
        ),
    )
    return predictions.drop("label", "half")


def _window_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``WINDOW_FEATURES`` as the array ``raw``, with its sequence number and future close."""
    formulas = (
        _WINDOW_FLOW.formulas
        + Formulas([{"close_before": lag("close")}], 1)
        + _BAR_COUNT
    )
    flow_cols = (
        F.when(~F.col("volume").eqNullSafe(0), F.col(name))
        for name in _WINDOW_FLOW.columns
    )
    return materialize(
        with_formulas(bars, formulas + labels.future_closes([WINDOW_BARS])).select(
            "symbol",
            "ts",
            "seq",
            "bars",
            "close",
            F.col(f"close_in_{WINDOW_BARS}").alias("later_close"),
            F.array(F.col("close") / F.col("close_before") - 1, *flow_cols).alias(
                "raw"
            ),
        )
    )


def _scaled_windows(features: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Return the last row of each full window with the window's standardised ``features``, filling nulls with 0."""
    z_scores = (
        (F.col("raw")[i] - F.col("means")[i]) / F.col("scales")[i]
        for i in range(len(WINDOW_FEATURES))
    )
    scaled = join_lookup(features, scaler_stats, ["symbol"]).withColumn(
        "scores", F.array(*map(F.zeroifnull, z_scores))
    )
    anchors = (
        features.drop("raw")
        .withColumn("seq", F.col("seq") - WINDOW_BARS)
        .filter(F.col("seq") >= -1)
    )
    windows = with_forward_paths(anchors, scaled, WINDOW_BARS, features="scores")
    return windows.withColumn("seq", F.col("seq") + WINDOW_BARS)


def feature_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build sliding one-hour matrices of price and flow features per coin for training sequence classifiers.

    The first 80% of a symbol's minutes form the ``train`` split, and windows that cross the boundary are dropped. The
    label is whether the close is higher an hour later. Scaling is fitted on the training minutes only; the feature
    list and each symbol's means and scales are saved to ``window_scaling``.
    """
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    features = _window_features(venues.join_price_and_flow(venue_minutes))
    seq = F.col("seq")
    split_seq = F.floor(F.col("bars") * 4 / 5)
    feature_cols = [F.col("raw")[i] for i in range(len(WINDOW_FEATURES))]
    scales = (
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(1.0)
        for col in feature_cols
    )
    scaler_stats = (
        features.filter(seq < split_seq)
        .groupBy("symbol")
        .agg(
            F.array(*map(F.avg, feature_cols)).alias("means"),
            F.array(*scales).alias("scales"),
        )
    )
    model_dir = (
        f"{resolve_output_dir(spark, out_dir, 'feature_windows')}/window_scaling"
    )
    version = make_run_timestamp()
    scaler_stats.write.parquet(f"{model_dir}/{version}/scaling")
    store.save_model(
        spark, model_dir, {"features": WINDOW_FEATURES, "horizon": WINDOW_BARS}, version
    )

    return (
        _scaled_windows(features, spark.read.parquet(f"{model_dir}/{version}/scaling"))
        .filter((seq < split_seq) | (seq - WINDOW_BARS + 1 >= split_seq))
        .select(
            "symbol",
            "ts",
            F.when(seq < split_seq, "train").otherwise("validation").alias("stage"),
            "features",
            (F.col("later_close") > F.col("close")).alias("went_up"),
        )
    )


WindowModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]
"""Called once per worker to load a function mapping a ``(rows, bars, features)`` array to one probability per row."""


def serve_flow_direction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_model: WindowModelLoader | None = None,
) -> DataFrame:
    """Predict the probability of a higher close an hour ahead for every coin and minute, including the latest.

    Uses the model saved in ``out_dir`` by :func:`flow_direction_classifier`, or an external ``window_model`` with
    the scaling saved there by :func:`feature_windows`. Runs the corresponding job first if no saved version exists.
    """
    output_dir = resolve_output_dir(spark, out_dir, "serve_flow_direction")
    model_dir = (
        f"{output_dir}/window_scaling"
        if window_model
        else f"{output_dir}/direction_model"
    )
    if not store.latest_version(spark, model_dir):
        (feature_windows if window_model else flow_direction_classifier)(
            spark, data_dir, output_dir
        )
    return score_flow_direction(_paired_bars(spark, data_dir), model_dir, window_model)


def score_flow_direction(
    bars: DataFrame, model_dir: str, window_model: WindowModelLoader | None = None
) -> DataFrame:
    """Score joined price and flow bars using the latest artifacts in ``model_dir``.

    ``stage`` is the bar's split (``train`` or ``validation``), or ``pending`` if its outcome is not yet known.
    """
    spark = bars.sparkSession
    version = store.latest_version(spark, model_dir)
    metadata = store.load_description(spark, model_dir, version)
    if window_model:
        if metadata["features"] != WINDOW_FEATURES:
            raise ValueError(
                f"The scaling in {model_dir} belongs to another list of features."
            )
        shape = [WINDOW_BARS, len(WINDOW_FEATURES)]
        predict = predict_batch_udf(
            window_model,
            return_type=DoubleType(),
            batch_size=256,
            input_tensor_shapes=[shape],
        )
        windows = _scaled_windows(
            _window_features(bars), spark.read.parquet(f"{model_dir}/{version}/scaling")
        )
        scored = windows.withColumn("p_up", predict(F.flatten("features")))
    else:
        scaler = Scaling(**metadata["scaling"])
        if missing := sorted(set(scaler.features) - set(_DIRECTION_FEATURES.columns)):
            raise ValueError(
                f"The model in {model_dir} was trained on features that are not available: {missing}"
            )
        features = with_formulas(bars, _DIRECTION_FEATURES.formulas + _BAR_COUNT)
        scored = LinearGrid(**metadata["model"]).predict(scaler.apply(features), "p_up")

    sample_no = F.col("seq") - WINDOW_BARS
    sample_count = F.col("bars") - WINDOW_BARS - metadata["horizon"]
    is_train = sample_no < F.floor(sample_count * 4 / 5)
    stage = (
        F.when(sample_no >= sample_count, "pending")
        .when(is_train, "train")
        .otherwise("validation")
    )
    return scored.filter(sample_no >= 0).select(
        "symbol", "ts", "close", stage.alias("stage"), "p_up"
    )


class _LabelConfig(NamedTuple):
    up_bps: int
    down_bps: int
    hold: int


def _build_labelled_samples(
    bars: DataFrame,
    configs: Sequence[_LabelConfig],
    features: FeatureSet,
    warmup_bars: int,
) -> DataFrame:
    """Return each bar's features, with ``labels`` and training flags (``trains``) as arrays indexed by label config.

    Each config labels a different subset of bars, so each has its own split at 80% of a symbol's labelled bars.
    """
    up_bps, down_bps, holds = (sorted(set(values)) for values in zip(*configs))

    def build_label(config: _LabelConfig) -> Column:
        up = F.col("up_steps")[up_bps.index(config.up_bps)]
        down = F.col("down_steps")[down_bps.index(config.down_bps)]
        return labels.first_barrier_direction(up, down, config.hold).cast("int")

    touches = labels.percent_touches(
        bars, up_bps, down_bps, max(holds), features
    ).filter(F.col("seq") >= warmup_bars)
    labelled = touches.select(
        "symbol",
        "ts",
        *features.columns,
        F.array(*map(build_label, configs)).alias("labels"),
    )
    count_exprs, train_flags = {}, []
    for i in range(len(configs)):
        has_label = f"int(labels[{i}] IS NOT NULL)"
        count_exprs |= {
            f"so_far_{i}": running_sum(has_label),
            f"count_{i}": series_total(has_label),
        }
        train_flags.append(
            datasets.split_by_share(number=f"so_far_{i} - 1", count=f"count_{i}")
            + " = 'train'"
        )
    with_counts = accumulate(materialize(labelled), BY_MINUTE, **count_exprs)
    return materialize(
        project(
            with_counts,
            *features.columns,
            "labels",
            trains=f"array({', '.join(train_flags)})",
        )
    )


def _predict_validation_samples(
    bars: DataFrame,
    configs: Sequence[_LabelConfig],
    families: Mapping[str, FeatureSet],
    warmup_bars: int,
) -> DataFrame:
    """Fit a classifier per label config and feature ``family``; return the held-out ``label`` and probability ``p``."""
    features = sum(families.values(), NO_FEATURES)
    samples = _build_labelled_samples(bars, configs, features, warmup_bars)
    in_all_train_splits = F.array_min("trains") & F.array_max("labels").isNotNull()
    scaler = Scaling.fit(samples.filter(in_all_train_splits), features.columns)
    samples = scaler.apply(samples)

    def build_fit_spec(cell: int, family: str) -> Fit:
        return Fit(
            f"IF(trains[{cell}], labels[{cell}], NULL)",
            PENALTY,
            places=scaler.places(families[family].columns),
        )

    grid = {"cell": range(len(configs)), "family": list(families)}
    models = LinearGrid.fit(
        samples, len(scaler.features), build_fit_spec, logistic=True, **grid
    )
    validation_samples = (
        samples.select("x", "trains", F.posexplode("labels").alias("cell", "label"))
        .filter(F.col("label").isNotNull() & ~F.col("trains")[F.col("cell")])
        .withColumn("family", F.explode(F.lit(list(families))))
    )
    config_cols = {
        name: F.lit(list(values))[F.col("cell")]
        for name, values in zip(_LabelConfig._fields, zip(*configs))
    }
    return models.predict(validation_samples, "p").withColumns(config_cols)


def flow_family_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: Sequence[str] = ("vd", "liq", "oi", "funding", "delta", "mark"),
    holds: Sequence[int] = (30, 120),
    barrier_bps: int = 30,
) -> DataFrame:
    """Measure each order-flow feature family's ``lift`` in edge over a price-only barrier classifier.

    The ``helpful_families`` report lists the families with positive lift for every holding period.
    """
    variants = {"price": [], **{name: [name] for name in families}, "all": families}
    predictions = _predict_validation_samples(
        _paired_bars(spark, data_dir),
        [_LabelConfig(barrier_bps, barrier_bps, hold) for hold in holds],
        {
            name: COMPACT + build_flow_features(*members, epsilon=0)
            for name, members in variants.items()
        },
        warmup_bars=480,
    )
    edges = predictions.groupBy("family", "hold").agg(
        *metrics.edge_metrics(F.col("p"), F.col("label"))
    )
    results = materialize(
        evaluation.with_lift(edges, ["hold"], F.col("edge"), F.col("family") == "price")
    )
    lift_summary = results.groupBy("family").agg(
        F.count_if(F.col("lift") > 0).alias("holds"), F.min("lift").alias("least_lift")
    )
    output_dir = resolve_output_dir(spark, out_dir, "flow_family_ablation")
    write_reports(
        output_dir, helpful_families=lift_summary.filter(F.col("holds") == len(holds))
    )
    return results


def barrier_size_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    up_bps: Sequence[int] = (20, 30, 40, 60),
    down_bps: Sequence[int] = (15, 20, 30, 40),
    holds: Sequence[int] = (60, 120),
    cost_bps: float = 8.5,
) -> DataFrame:
    """Fit a classifier per target, stop and holding period, and compute its held-out expected value net of costs.

    Writes the ``ev_matrix`` (targets by stops per holding period) and ``best_cells`` (top eight configs) reports.
    """
    configs = [_LabelConfig(*values) for values in product(up_bps, down_bps, holds)]
    gain_bps = F.when(F.col("label") == 1, F.col("up_bps")).otherwise(
        -F.col("down_bps")
    )
    side = F.when(F.col("p") > 0.5, 1).otherwise(-1)
    results = materialize(
        _predict_validation_samples(
            inputs.perp_bars(spark, data_dir), configs, {"price": COMPACT}, WARMUP_BARS
        )
        .groupBy(*_LabelConfig._fields)
        .agg(
            *metrics.edge_metrics(F.col("p"), F.col("label")),
            (F.avg(gain_bps * side) - cost_bps).alias("ev_bps"),
        )
        .drop("edge")
    )
    ev_by_stop = (
        F.max(F.when(F.col("down_bps") == stop, F.col("ev_bps"))).alias(f"stop_{stop}")
        for stop in down_bps
    )
    ranked = results.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("ev_bps"), *_LabelConfig._fields)),
    )
    write_reports(
        resolve_output_dir(spark, out_dir, "barrier_size_sweep"),
        ev_matrix=results.groupBy("hold", "up_bps").agg(*ev_by_stop),
        best_cells=ranked.filter(F.col("rank") <= 8),
    )
    return results
