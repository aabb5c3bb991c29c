"""Scale raw features and assemble them into model input vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models.matrices import Matrix
from tickloom.operators.correlation import pair_correlations


def finite_or_null(feature: str) -> Column:
    """Cast a feature to double without clipping, replacing infinity and NaN with null."""
    value = F.col(feature).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def stable(value: float) -> float:
    """Round a fitted value to remove floating-point noise that depends on task completion order."""
    return float(f"{round(value, 12):.7g}")


def _asinh(values: np.ndarray) -> np.ndarray:
    """Compute asinh with a single log, twice as fast as ``np.arcsinh``. Fall back to it if squaring would overflow."""
    magnitudes = np.abs(values)
    if magnitudes.max(initial=0) > 1e150:
        return np.arcsinh(values)
    roots = np.square(values)
    roots += 1
    magnitudes += np.sqrt(roots, out=roots)
    return np.copysign(np.log(magnitudes, out=magnitudes), values, out=magnitudes)


@dataclass(frozen=True)
class Scaling:
    """A model's ordered features, with the centre and scale of each fitted on training data.

    Features are standardised, with missing values imputed to the mean. An inverse hyperbolic sine transform is then
    applied, which is strictly monotonic but stops extreme outliers from dominating a linear model.
    """

    features: Sequence[str]
    centers: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaling:
        """Fit each feature's mean and standard deviation on the training data."""
        long_df = train_df.select(
            F.posexplode(F.array(*map(finite_or_null, features))).alias(
                "place", "value"
            )
        )
        moments = (
            long_df.dropna()
            .groupBy("place")
            .agg(F.avg("value"), F.stddev_pop("value"))
            .collect()
        )
        centers = [0.0] * len(features)
        scales = [1.0] * len(features)
        for index, mean, std in moments:
            centers[index], scales[index] = stable(mean), stable(std) or 1.0
        return cls(list(features), centers, scales)

    @classmethod
    def fit_matrix(
        cls, matrix: Matrix, features: Sequence[str], prune_above: float | None = None
    ) -> Scaling:
        """Like :meth:`fit`, then :meth:`pruned` if ``prune_above`` is set, on a matrix with one column per feature."""
        width = len(features)
        means, variances = matrix.moments(width)
        scales = [stable(std) or 1.0 for std in np.sqrt(variances).tolist()]
        scaler = cls(list(features), list(map(stable, means.tolist())), scales)
        if prune_above is None:
            return scaler
        count, sums, cross_products = matrix.mapped(scaler.scorer()).sums(
            lambda x: [len(x), x.sum(axis=0), x.T @ x], (1,), (width,), (width, width)
        )
        cross_products -= np.outer(sums, sums) / np.maximum(count, 1)
        norms = np.sqrt(np.maximum(cross_products.diagonal(), 0))
        bounds = np.outer(norms, norms)
        is_redundant = np.triu(
            np.minimum(np.abs(cross_products), bounds) > prune_above * bounds, 1
        ).any(axis=0)
        return scaler._only(np.flatnonzero(~is_redundant))

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a worker-side NumPy equivalent of :meth:`apply`, which treats NaN as a missing value."""
        centers = np.array(self.centers)
        inverse_scales = 1 / np.array(self.scales)

        def scale_features(values: np.ndarray) -> np.ndarray:
            z_scores = values - centers
            z_scores *= inverse_scales
            np.copyto(z_scores, 0, where=np.isnan(z_scores))
            return _asinh(z_scores)

        return scale_features

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature vector as the array column ``x``."""
        scaled_cols = (
            F.coalesce(
                F.asinh((finite_or_null(name) - center) * (1 / scale)), F.lit(0.0)
            )
            for name, center, scale in zip(self.features, self.centers, self.scales)
        )
        return df.withColumn("x", F.array(*scaled_cols))

    def places(self, features: Sequence[str]) -> list[int]:
        """Return the indices of the given features in the input vector."""
        return [self.features.index(name) for name in features]

    def pruned(self, train_df: DataFrame, threshold: float = 0.95) -> Scaling:
        """Return a scaler without features whose absolute correlation with an earlier one exceeds ``threshold``."""
        pooled = self.apply(train_df).withColumn("pooled", F.lit(True))
        correlations = pair_correlations(
            pooled, ["pooled"], F.col("x"), len(self.features), centered=True
        )
        redundant = set(
            correlations.filter(F.abs("r") > threshold)
            .agg(F.collect_set("j"))
            .first()[0]
        )
        return self._only(
            [index for index in range(len(self.features)) if index not in redundant]
        )

    def _only(self, indices: Sequence[int]) -> Scaling:
        return Scaling(
            *(
                [values[index] for index in indices]
                for values in (self.features, self.centers, self.scales)
            )
        )
