"""Split time series into training, validation and test samples without look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.feature_sets import WARMUP_BARS, FeatureSet
from tickloom.functions.running import previous, series_length
from tickloom.functions.windows import Formulas
from tickloom.operators.cleaning import PRICES
from tickloom.operators.frames import derive_once, join_lookup
from tickloom.operators.labels import future_closes
from tickloom.operators.quantiles import exact_quantiles
from tickloom.operators.series import (
    BY_MINUTE,
    SeriesSpec,
    accumulate,
    number_rows,
    with_formulas,
    with_forward_paths,
)

FLOAT16_EPSILON = 2**-10


def floor_fraction(count: str, fraction: float) -> str:
    """Return a SQL expression for ``floor(count * fraction)`` using exact integer arithmetic."""
    ratio = Fraction(fraction).limit_denominator()
    return f"({count} * {ratio.numerator} div {ratio.denominator})"


@dataclass(frozen=True)
class WalkForwardFolds:
    """Expanding walk-forward folds: each validates on one block and trains on all earlier samples.

    Requires a zero-based ``sample_no`` column and a ``samples`` column with the sample count of the series.
    """

    starts: Sequence[str]
    """SQL expressions for the first sample number of each validation block; the last block runs to the end."""

    @classmethod
    def over_second_half(cls, count: int = 5) -> WalkForwardFolds:
        """Split the second half of the samples into equal validation blocks."""
        return cls([f"(samples * {count + k} div {2 * count})" for k in range(count)])

    @classmethod
    def equal_blocks(cls, count: int = 5) -> WalkForwardFolds:
        """Split into ``count + 1`` equal blocks; the first takes the remainder and is used only for training."""
        return cls(
            [
                f"(samples - {count - k} * (samples div {count + 1}))"
                for k in range(count)
            ]
        )

    @classmethod
    def from_end(cls, count: int = 5, fraction: float = 0.08) -> WalkForwardFolds:
        """Take fixed-fraction blocks from the end, skipping folds that would train on under half the samples."""
        return cls(
            [
                f"(samples - {n} * {floor_fraction('samples', fraction)})"
                for n in range(count, 0, -1)
                if n * fraction <= 0.5
            ]
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def fold(self) -> str:
        """SQL expression for a sample's validation fold, or -1. The sample is training data for all later folds."""
        return (
            "("
            + " + ".join(f"int(sample_no >= {start})" for start in self.starts)
            + " - 1)"
        )


def number_samples(samples: DataFrame, series: SeriesSpec = BY_MINUTE) -> DataFrame:
    """Add ``sample_no`` and ``samples``, for splitting by position."""
    return number_rows(samples, series, seq="sample_no", length="samples")


def horizon_samples(
    bars: DataFrame,
    features: FeatureSet,
    horizons: Sequence[int],
    warmup_bars: int = WARMUP_BARS,
) -> DataFrame:
    """Build numbered samples with features from the minute bars after warm-up that have a close at every horizon."""
    targets = future_closes(horizons)
    bar_count = Formulas(carried=[{"bars": series_length()}])
    samples = with_formulas(bars, features.formulas + targets + bar_count).select(
        "symbol",
        "ts",
        "close",
        *features.companions,
        *features.columns,
        *targets.names,
        (F.col("seq") - warmup_bars).alias("sample_no"),
        (F.col("bars") - warmup_bars - max(horizons)).alias("samples"),
    )
    return samples.filter(
        (F.col("sample_no") >= 0) & (F.col("sample_no") < F.col("samples"))
    )


def split_by_share(
    train_fraction: float = 0.8,
    purge: int = 0,
    number: str = "sample_no",
    count: str = "samples",
) -> str:
    """Return a SQL expression that labels samples ``train``, ``purged`` or ``validation`` by position.

    The first ``train_fraction`` of the samples are for training, except for the last ``purge`` of them.
    """
    cutoff = floor_fraction(count, train_fraction)
    return f"CASE WHEN {number} >= {cutoff} THEN 'validation' WHEN {number} >= {cutoff} - {purge} THEN 'purged' ELSE 'train' END"


def holdout_starts(bars: DataFrame, test_months: int = 12) -> DataFrame:
    """Return ``test_start`` per symbol: the number of bars before its last ``test_months`` calendar months.

    A positional cutoff keeps the stages in bar order even when timestamps are out of order.
    """
    cutoffs = bars.groupBy("symbol").agg(
        clock.minus_utc_months(F.max("ts"), test_months).alias("cut")
    )
    bars_before_cutoff = F.count_if(F.col("ts") < F.col("cut"))
    return (
        join_lookup(bars, cutoffs, ["symbol"])
        .groupBy("symbol")
        .agg(bars_before_cutoff.alias("test_start"))
    )


def with_stage(
    df: DataFrame,
    test_starts: DataFrame,
    train_fraction: float = 0.8,
    purge_bars: int = 30,
) -> DataFrame:
    """Add ``stage`` by ``seq``: ``test`` from :func:`holdout_starts` onward, and :func:`split_by_share` before that."""
    pre_test_stage = F.expr(
        split_by_share(train_fraction, purge_bars, "seq", "test_start")
    )
    stage = F.when(F.col("seq") >= F.col("test_start"), "test").otherwise(
        pre_test_stage
    )
    return join_lookup(df, test_starts, ["symbol"]).withColumn("stage", stage)


def standardize_by_fold(
    samples: DataFrame,
    features: Sequence[str],
    folds: WalkForwardFolds,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Return the validation samples with ``<feature>_z``, standardized using only their fold's training samples.

    ``samples`` comes from :func:`number_samples`. A feature that is constant in training is centred but not scaled.
    """
    fold = F.col("fold")
    sample_fold = F.col("own_fold")
    assigned = samples.withColumn("fold", F.expr(folds.fold))
    memberships = assigned.select(*keys, *features, fold.alias("own_fold")).withColumn(
        "fold",
        F.explode(F.sequence(F.greatest(sample_fold, F.lit(0)), F.lit(len(folds) - 1))),
    )
    statistics, z_scores = {}, {}
    for name in features:
        x_train = F.when(sample_fold < fold, F.col(name))
        statistics[f"_mean_{name}"] = F.avg(x_train)
        statistics[f"_scale_{name}"] = F.when(
            F.min(x_train) < F.max(x_train), F.stddev_pop(x_train)
        ).otherwise(1)
        z_scores[f"{name}_z"] = F.try_divide(
            F.col(name) - F.col(f"_mean_{name}"), f"_scale_{name}"
        )
    fold_stats = memberships.groupBy(*keys, fold).agg(
        F.count_if(sample_fold < fold).alias("train_rows"),
        F.count_if(sample_fold == fold).alias("validation_rows"),
        *(statistic.alias(name) for name, statistic in statistics.items()),
    )
    return (
        join_lookup(assigned.filter(fold >= 0), fold_stats, [*keys, "fold"])
        .withColumns(z_scores)
        .drop(*statistics)
    )


def sequence_windows(
    bars: DataFrame,
    length: int = 60,
    horizon: int = 15,
    stride: int = 5,
    normalize: str = "last",
) -> DataFrame:
    """Build sliding windows of closes and volumes for sequence models, with the following closes as the target.

    ``bars`` must be numbered, and windows are ``stride`` bars apart. Closes are normalized as
    ``(x - center) / scale``. ``last`` uses the window's last close and sample standard deviation.
    ``softplus`` first applies the inverse softplus, which keeps denormalized forecasts positive,
    and then uses the mean and standard deviation.
    """
    seq, close, context, mean, sum_sq = map(
        F.col, ("seq", "close", "seen", "mean", "squares")
    )
    window_ends = bars.filter((seq >= length - 1) & ((seq - length + 1) % stride == 0))
    value = {"last": close, "softplus": close + F.ln(-F.expm1(-close))}[normalize]
    window_starts = window_ends.select("symbol", "ts", (seq - length).alias("seq"))
    paths = with_forward_paths(
        window_starts, bars, length + horizon, path=value, volumes="volume"
    )
    if normalize == "last":
        center = context[length - 1]
        scale = F.when(
            F.array_min(context) < F.array_max(context), F.sqrt(sum_sq / (length - 1))
        ).otherwise(1.0)
    else:
        center = mean
        scale = F.sqrt(sum_sq / length) + FLOAT16_EPSILON
    windows = derive_once(
        paths.filter(F.size("path") == length + horizon),
        {"seen": F.slice("path", 1, length)},
        {"mean": F.aggregate(context, F.lit(0.0), lambda acc, x: acc + x) / length},
        {
            "squares": F.aggregate(
                context, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
        },
        {"center": center, "scale": scale},
    )

    def normalize_value(x: Column) -> Column:
        return (x - F.col("center")) / F.col("scale")

    return windows.select(
        "symbol",
        "ts",
        "center",
        "scale",
        F.transform(context, normalize_value).alias("closes"),
        F.slice("volumes", 1, length).alias("volumes"),
        F.transform(F.slice("path", length + 1, horizon), normalize_value).alias(
            "target"
        ),
    )


def median_spacing(bars: DataFrame) -> DataFrame:
    """Return ``spacing`` per symbol: the interpolated median interval between consecutive bars, in seconds."""
    lagged = accumulate(
        bars.select("symbol", "ts"), BY_MINUTE, ts_before=previous("ts")
    )
    intervals = lagged.withColumn(
        "seconds", (F.unix_micros("ts") - F.unix_micros("ts_before")) / 1e6
    )
    return exact_quantiles(intervals, ["symbol"], "seconds", spacing=0.5)


def future_timestamp(ts: str, steps: str) -> Column:
    """Return the expected timestamp ``steps`` bars after ``ts``, using the row's ``spacing``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.rint(F.col(steps) * F.col("spacing") * 1e6).cast("long")
    )


def pad_future(bars: DataFrame, count: int) -> DataFrame:
    """Append flat bars marked ``is_future``, so that calendar features exist for the forecast period.

    The new bars use the symbol's median spacing, or one minute if the symbol has only one bar.
    """
    future_bars = (
        bars.groupBy("symbol")
        .agg(F.max("ts").alias("last_ts"), F.max_by("close", "ts").alias("last_close"))
        .join(median_spacing(bars), "symbol", "left")
        .fillna(60.0, ["spacing"])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(count))))
        .select(
            "symbol",
            future_timestamp("last_ts", "step").alias("ts"),
            *(F.col("last_close").alias(price) for price in PRICES),
            F.lit(0.0).alias("volume"),
            F.lit(True).alias("is_future"),
        )
    )
    return bars.withColumn("is_future", F.lit(False)).unionByName(
        future_bars, allowMissingColumns=True
    )
