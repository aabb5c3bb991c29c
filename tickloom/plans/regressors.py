"""Jobs that fit and compare regression models for prices and returns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import indicators, metrics
from tickloom.functions.feature_sets import COMPACT, MULTISCALE, WARMUP_BARS, FeatureSet
from tickloom.functions.windows import Formulas
from tickloom.models.forecaster import HUBER_MOVE
from tickloom.models.linear import Fit, LinearGrid
from tickloom.models.scaling import Scaling
from tickloom.models.trees import (
    Timeline,
    TreeSettings,
    examples,
    fit_boosted,
    fit_forest,
    importances,
    tree_inputs,
    with_tree_prediction,
)
from tickloom.operators import datasets, levels
from tickloom.plans import inputs
from tickloom.runtime import (
    Item,
    Result,
    map_concurrently,
    materialize,
    resolve_output_dir,
    reclaim_disk,
)
from tickloom.sources.logs import write_reports

MODEL_TYPES = ("boosting", "forest", "ridge")
REGRESSION_TREES = TreeSettings(
    trees=100, learning_rate=0.1, depth=5, input_share=1 / 3
)

_BAR_KEY = ["symbol", "ts"]
_LEVEL_COLUMNS = ("day_open", "prev_high", "prev_low", "prev_close")
_PRICE_FEATURES = COMPACT + FeatureSet(
    Formulas(), [f"dist_{level}" for level in _LEVEL_COLUMNS]
)
_RIDGE_PENALTY = 1000.0
_MAX_CONCURRENT_FIT_SAMPLES = 1_000_000


def _return_pct(horizon: int) -> Column:
    return 100 * (F.col(f"close_in_{horizon}") / F.col("close") - 1)


def _return_scale_pct(horizon: int) -> Column:
    """Return the nonzero scale that normalizes returns, so symbols with different volatility can share a model."""
    return 100 * (F.col("atr_60_rel") + 1e-5) * horizon**0.5


def _huber_weight(scaled_return: Column) -> Column:
    return 1 / F.greatest(F.abs(scaled_return) / HUBER_MOVE, F.lit(1))


def _price_error_metrics() -> list[Column]:
    price_change = F.col("close_in_1") - F.col("close")
    return [
        F.count("*").alias("n"),
        F.sqrt(F.avg(price_change * price_change)).alias("naive_rmse"),
        *metrics.regression_metrics(F.col("predicted"), F.col("close_in_1")),
    ]


def _fit_models(
    samples: DataFrame, fit: Callable[[Item], Result], configs: Sequence[Item]
) -> list[Result]:
    """Fit models concurrently on small datasets, and sequentially on large ones to limit temporary disk usage."""
    spark = samples.sparkSession
    if samples.count() <= _MAX_CONCURRENT_FIT_SAMPLES:
        return map_concurrently(spark, fit, configs)
    results = []
    for config in configs:
        results.append(fit(config))
        reclaim_disk(spark)
    return results


def _predict_next_close(
    samples: DataFrame,
    train_size: Column,
    test_df: DataFrame,
    model_type: str,
    tree_settings: TreeSettings,
) -> tuple[DataFrame, list[float]]:
    """Fit a ``model_type`` model to the scaled returns of each symbol's first ``train_size`` samples.

    Returns the ``test_df`` rows with the ``predicted`` close, and each feature's coefficient or importance.
    The prediction falls back to the current close if no model could be trained.
    """
    features = _PRICE_FEATURES.columns
    label = _return_pct(1) / _return_scale_pct(1)
    train_df = samples.filter(F.col("sample_no") < train_size)
    if model_type == "ridge":
        scaler = Scaling.fit(train_df, features)
        weighted_df = scaler.apply(train_df).withColumns(
            {"move": label, "weight": _huber_weight(label)}
        )
        ridge = LinearGrid.fit(
            weighted_df, len(features), lambda: Fit("move", _RIDGE_PENALTY, "weight")
        )
        test_df = ridge.predict(scaler.apply(test_df), "move")
        weights = ridge.coefficients[0]
    else:
        train_examples = examples(
            train_df,
            label,
            Timeline(F.col("sample_no"), train_size, purge=1),
            _huber_weight(label),
        )
        model = (
            fit_forest(train_examples, tree_settings)
            if model_type == "forest"
            else fit_boosted(train_examples, tree_settings)[0]
        )
        test_df = with_tree_prediction(test_df, model, "move")
        weights = importances(model) if model else [0.0] * len(features)
    predicted = F.col("close") * (
        1 + F.coalesce("move", F.lit(0)) * _return_scale_pct(1) / 100
    )
    test_df = test_df.withColumns({"model": F.lit(model_type), "predicted": predicted})
    return (
        test_df.select("symbol", "fold", "model", "close", "close_in_1", "predicted"),
        weights,
    )


def compare_regressors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_settings: TreeSettings = REGRESSION_TREES,
    holdout_samples: int = 1440,
    min_samples: int = 50,
) -> DataFrame:
    """Compare ridge, random forest and boosting on next-close prediction, per symbol over five walk-forward folds.

    Each fold is scaled and trained on the preceding samples. ``naive_rmse`` is the error of repeating the last close,
    a strong baseline. Each symbol's ``best`` model type is refitted without the last ``holdout_samples`` samples,
    and its ``holdout`` error and ``feature_weights`` are written as reports.
    """
    folds = datasets.WalkForwardFolds.equal_blocks()
    features = _PRICE_FEATURES.columns
    bars_with_levels = levels.prior_levels(
        levels.with_periods(inputs.minute_bars(spark, data_dir))
    )
    # Features come from the bar before the predicted one, so the warm-up is one bar shorter.
    samples = datasets.horizon_samples(
        levels.with_distances(bars_with_levels, _LEVEL_COLUMNS, "close"),
        _PRICE_FEATURES,
        [1],
        WARMUP_BARS - 1,
    )
    samples = materialize(
        samples.filter(F.col("samples") >= min_samples).withColumn(
            "fold", F.expr(folds.fold)
        )
    )
    samples = samples.withColumn("x", tree_inputs(features))

    def predict_fold(config: tuple[str, int]) -> DataFrame:
        model_type, fold = config
        validation_df = samples.filter(F.col("fold") == fold)
        return _predict_next_close(
            samples,
            F.expr(folds.starts[fold]),
            validation_df,
            model_type,
            tree_settings,
        )[0]

    configs = [
        (model_type, fold) for model_type in MODEL_TYPES for fold in range(len(folds))
    ]
    predictions = reduce(
        DataFrame.unionByName, _fit_models(samples, predict_fold, configs)
    )
    results = materialize(
        predictions.groupBy("symbol", "model", "fold")
        .agg(*_price_error_metrics())
        .groupBy("symbol", "model")
        .agg(
            F.sum("n").alias("n"),
            *(
                F.avg(name).alias(name)
                for name in ("naive_rmse", "rmse", "mae", "r_squared")
            ),
        )
        .withColumn(
            "best",
            F.row_number().over(Window.partitionBy("symbol").orderBy("rmse", "model"))
            == 1,
        )
    )

    best_models = results.filter(F.col("best")).select("symbol", "model")
    if best_types := sorted(best_models.agg(F.collect_set("model")).first()[0]):
        sample_count = F.col("samples")
        train_size = F.when(
            sample_count > holdout_samples, sample_count - holdout_samples
        ).otherwise(sample_count)
        holdout_df = samples.filter(F.col("sample_no") >= train_size)
        refits = _fit_models(
            samples,
            lambda model_type: _predict_next_close(
                samples, train_size, holdout_df, model_type, tree_settings
            ),
            best_types,
        )
        holdout_predictions = reduce(DataFrame.unionByName, (df for df, _ in refits))
        weights = [
            (model_type, *pair)
            for model_type, (_, values) in zip(best_types, refits)
            for pair in zip(features, values)
        ]
        write_reports(
            resolve_output_dir(spark, out_dir, "compare_regressors"),
            holdout=holdout_predictions.groupBy(*best_models.columns)
            .agg(*_price_error_metrics())
            .join(best_models, best_models.columns),
            feature_weights=spark.createDataFrame(
                weights, "model string, feature string, weight double"
            ),
        )
    return results


def multi_horizon_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizons: Sequence[int] = (5, 15, 30, 60),
    tree_settings: TreeSettings = REGRESSION_TREES,
) -> DataFrame:
    """Predict percent returns at several horizons with boosted trees for the last 20% of each symbol's samples.

    Each horizon has its own model, trained on all samples whose label window ends before the holdout set. Returns
    are normalized by the recent average true range (ATR) and Huber-weighted. Writes a ``quality`` report.
    """
    features = MULTISCALE + FeatureSet(indicators.atr([60]), [], ["atr_60_rel"])
    samples = materialize(
        datasets.horizon_samples(
            inputs.minute_bars(spark, data_dir), features, horizons
        )
        .withColumns(
            {
                "x": tree_inputs(features.columns),
                "cut": F.expr(datasets.floor_fraction("samples", 0.8)),
            }
        )
        .drop(*features.columns)
    )
    sample_no = F.col("sample_no")
    train_size = F.col("cut")
    train_df = samples.filter(sample_no < train_size)
    holdout_df = samples.filter(sample_no >= train_size)

    def predict_horizon(horizon: int) -> DataFrame:
        label = _return_pct(horizon) / _return_scale_pct(horizon)
        purged_df = train_df.filter(sample_no + horizon < train_size)
        model, _ = fit_boosted(
            examples(
                purged_df,
                label,
                Timeline(sample_no, train_size, horizon),
                _huber_weight(label),
            ),
            tree_settings,
        )
        return with_tree_prediction(holdout_df, model, "move").select(
            *_BAR_KEY,
            F.lit(horizon).alias("horizon"),
            _return_pct(horizon).alias("actual_return_pct"),
            (F.coalesce("move", F.lit(0)) * _return_scale_pct(horizon)).alias(
                "predicted_return_pct"
            ),
        )

    results = materialize(
        reduce(
            DataFrame.unionByName, map_concurrently(spark, predict_horizon, horizons)
        )
    )
    predicted = F.col("predicted_return_pct")
    actual = F.col("actual_return_pct")
    horizon_metrics = results.groupBy("horizon").agg(
        F.count("*").alias("n"),
        *metrics.regression_metrics(predicted, actual),
        *metrics.skill_metrics(predicted, actual, F.lit(0), flat="down"),
    )
    write_reports(
        resolve_output_dir(spark, out_dir, "multi_horizon_regression"),
        quality=horizon_metrics.drop("mape"),
    )
    return results
