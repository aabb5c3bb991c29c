"""Evaluation metrics for trades, forecasts and classifiers. All aggregates support partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def t_value(net_pnl: Column) -> Column:
    """Compute the t-statistic (mean over standard error); null if all values are equal.

    Constant input is detected with min and max because rounding can leave the standard deviation nonzero.
    """
    return F.when(
        F.min(net_pnl) < F.max(net_pnl),
        F.try_divide(F.avg(net_pnl), F.stddev_samp(net_pnl)) * F.sqrt(F.count(net_pnl)),
    )


def profit_factor(net_pnl: Column) -> Column:
    """Divide total gains by total losses; null if there are no losses."""
    return F.try_divide(
        F.sum(F.greatest(net_pnl, F.lit(0))), -F.sum(F.least(net_pnl, F.lit(0)))
    )


def trade_metrics(net_pnl: Column, is_long: Column) -> list[Column]:
    """Return the standard performance aggregates for a group of trades."""
    return [
        F.count("*").alias("trades"),
        F.avg((net_pnl > 0).cast("int")).alias("win_share"),
        F.avg(is_long.cast("int")).alias("long_share"),
        F.avg(net_pnl).alias("mean_net"),
        F.avg(F.when(is_long, net_pnl)).alias("mean_net_long"),
        F.avg(F.when(~is_long, net_pnl)).alias("mean_net_short"),
        F.sum(net_pnl).alias("total_net"),
        F.min(net_pnl).alias("worst_net"),
        profit_factor(net_pnl).alias("profit_factor"),
        t_value(net_pnl).alias("t_value"),
    ]


def regression_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return the MAE, RMSE, MAPE and R-squared aggregates."""
    error = predicted - actual
    r_squared = 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(error, actual)))).alias("mape"),
        F.when(F.min(actual) < F.max(actual), r_squared).alias("r_squared"),
    ]


def same_direction(
    predicted: Column, actual: Column, baseline: Column, flat: str = "skip_either"
) -> Column:
    """Check per row whether the predicted and actual values move in the same direction from ``baseline``.

    ``flat`` controls how zero change is handled: ``skip_either`` yields null if either value is unchanged,
    ``skip_actual`` only if the actual value is, and ``down`` treats it as a downward move.
    """
    predicted_sign = F.sign(predicted - baseline)
    actual_sign = F.sign(actual - baseline)
    return {
        "skip_either": F.nullifzero(predicted_sign) == F.nullifzero(actual_sign),
        "skip_actual": predicted_sign == F.nullifzero(actual_sign),
        "down": (predicted_sign > 0) == (actual_sign > 0),
    }[flat]


def skill_metrics(
    predicted: Column, actual: Column, baseline: Column, flat: str = "skip_actual"
) -> list[Column]:
    """Return the MAE relative to a naive no-change forecast, and the directional accuracy."""
    return [
        F.try_divide(
            F.avg(F.abs(predicted - actual)), F.avg(F.abs(baseline - actual))
        ).alias("mae_vs_naive"),
        F.avg(same_direction(predicted, actual, baseline, flat).cast("int")).alias(
            "direction_accuracy"
        ),
    ]


def edge_metrics(score: Column, label: Column) -> list[Column]:
    """Return the accuracy at a 0.5 threshold and its edge over the majority-class baseline, for 0/1 labels."""
    num_rows = F.count("*")
    num_correct = F.sum(((score > 0.5).cast("int") == label).cast("int"))
    return [
        num_rows.alias("n"),
        F.avg(label).alias("base_rate"),
        (num_correct / num_rows).alias("accuracy"),
        (
            (num_correct - F.greatest(F.sum(label), num_rows - F.sum(label))) / num_rows
        ).alias("edge"),
    ]


def probability_metrics(
    score: Column, label: Column, overlap: int, alpha: float = 0.5, gamma: float = 1.5
) -> list[Column]:
    """Return the Brier score, focal loss and effective sample size for labels that overlap by ``overlap`` bars."""
    effective_n = F.greatest(F.floor(F.count("*") / overlap), F.lit(1))
    true_class_prob = F.greatest(
        F.when(label == 1, score).otherwise(1 - score), F.lit(1e-12)
    )
    class_weight = F.when(label == 1, alpha).otherwise(1 - alpha)
    return [
        F.avg(score).alias("mean_score"),
        F.avg((score - label) * (score - label)).alias("brier"),
        (F.avg(label) * (1 - F.avg(label))).alias("brier_constant"),
        F.avg(
            -class_weight * F.pow(1 - true_class_prob, gamma) * F.log(true_class_prob)
        ).alias("focal_loss"),
        effective_n.alias("n_eff"),
        F.sqrt(0.25 / effective_n).alias("standard_error"),
    ]
