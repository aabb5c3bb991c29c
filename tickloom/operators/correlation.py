"""Pearson correlations across many columns, and correlation-based feature selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.frames import join_lookup

_SUMS = ("n", "sum_i", "sum_j", "square_i", "square_j", "product")
_MOMENTS = (
    "n",
    "product",
    *(
        f"{name}_{side}"
        for name in ("mean", "square", "least", "greatest")
        for side in "ij"
    ),
)
_MOMENT_CELLS = 1 << 22


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def pair_correlations(
    df: DataFrame,
    keys: Sequence[str],
    vector: Column,
    width: int,
    centered: bool = False,
) -> DataFrame:
    """Compute, per key, the correlation ``r`` of every index pair ``i < j`` in an array column without nulls.

    Each task reduces its rows to one matrix product per key, and Spark sums the partial results;
    thousands of separate ``corr`` aggregates would be far slower. Unless already ``centered``, values
    are shifted by a reference row with the same key. This keeps the sums numerically stable and makes
    a constant column exactly 0, so that its ``r`` is null.
    """
    keys = list(keys)
    vectors = df.select(*keys, vector.alias("_values"))
    if not centered:
        vectors = join_lookup(
            vectors, vectors.groupBy(*keys).agg(F.min("_values").alias("_origin")), keys
        )
    keyed_vectors = vectors.withColumn("key", F.struct(*keys)).drop(*keys)
    i_idx, j_idx = (indices.astype(np.int32) for indices in np.triu_indices(width, 1))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["_values"], width) - (
                0 if centered else as_matrix(batch["_origin"], width)
            )
            key_table = pa.Table.from_struct_array(batch["key"]).append_column(
                "_row", pa.array(np.arange(len(values)))
            )
            for group in key_table.group_by(keys).aggregate([("_row", "list")])[
                "_row_list"
            ]:
                row_indices = group.values.to_numpy()
                block = values[row_indices]
                sums = block.sum(axis=0)
                products = block.T @ block
                squares = products.diagonal()
                counts = np.full(len(i_idx), float(len(block)))
                terms = [
                    counts,
                    sums[i_idx],
                    sums[j_idx],
                    squares[i_idx],
                    squares[j_idx],
                    products[i_idx, j_idx],
                ]
                key = batch["key"].take(np.full(len(i_idx), row_indices[0]))
                yield pa.record_batch(
                    [key, i_idx, j_idx, *terms], names=["key", "i", "j", *_SUMS]
                )

    sums_schema = StructType.fromDDL(
        "i int, j int, " + ", ".join(f"{name} double" for name in _SUMS)
    )
    partial_sums = keyed_vectors.mapInArrow(
        compute_partial_sums, StructType([keyed_vectors.schema["key"], *sums_schema])
    ).select("key.*", *sums_schema.names)
    totals = partial_sums.groupBy(*keys, "i", "j").agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
    n, sum_i, sum_j, square_i, square_j, product = map(F.col, _SUMS)
    norm_i = F.sqrt(F.greatest(square_i - sum_i * sum_i / n, F.lit(0)))
    norm_j = F.sqrt(F.greatest(square_j - sum_j * sum_j / n, F.lit(0)))
    r = F.try_divide(product - sum_i * sum_j / n, norm_i * norm_j)
    return totals.select(
        *keys,
        "i",
        "j",
        n.cast("long"),
        F.when(F.abs(r) > 1, F.sign(r)).otherwise(r).alias("r"),
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute, per key, the correlation ``r`` of each column with each later ``other``, using complete rows only."""
    names = F.lit(list(columns))
    vector = F.array(*columns).cast("array<double>")
    pairs = pair_correlations(
        df.dropna(subset=list(columns)), keys, vector, len(columns)
    )
    return pairs.select(
        *keys,
        names[F.col("i")].alias("feature"),
        names[F.col("j")].alias("other"),
        "n",
        "r",
    )


def _masked_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return moment matrices whose entry (i, j) describes column i over the rows where columns i and j are finite.

    The matrices are the count, centred sum of products with j, mean, centred sum of squares, minimum and maximum.
    Rows are grouped by missing-value pattern, centred within each group and then pooled per pair. This avoids
    catastrophic cancellation, even when a pair's values lie far from the rest of their columns.
    """
    is_valid = np.isfinite(values)
    _, patterns, sizes = np.unique(
        np.packbits(is_valid, axis=1), axis=0, return_inverse=True, return_counts=True
    )
    order = np.argsort(patterns, kind="stable")
    starts = np.cumsum(sizes) - sizes
    values, is_valid = np.where(is_valid, values, 0)[order], is_valid[order[starts]]
    minima, maxima = (
        ufunc.reduceat(values, starts) for ufunc in (np.minimum, np.maximum)
    )
    means = (
        minima
        + np.add.reduceat(values - np.repeat(minima, sizes, axis=0), starts)
        / sizes[:, None]
    )
    centred = values - np.repeat(means, sizes, axis=0)

    pair_mask = is_valid[:, :, None] & is_valid[:, None, :]
    weights = pair_mask * sizes[:, None, None]
    count = weights.sum(axis=0)
    mean = (weights / np.maximum(count, 1) * means[:, :, None]).sum(axis=0)
    offsets = means[:, :, None] - mean
    return (
        count,
        centred.T @ centred
        + (weights * offsets * offsets.transpose(0, 2, 1)).sum(axis=0),
        mean,
        np.add.reduceat(centred**2, starts).T @ is_valid
        + (weights * offsets**2).sum(axis=0),
        np.where(pair_mask, minima[:, :, None], np.inf).min(axis=0),
        np.where(pair_mask, maxima[:, :, None], -np.inf).max(axis=0),
    )


def pairwise_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute, per key, the correlation ``r`` of each column with each later ``other``, using pairwise deletion.

    Each pair uses the ``n`` rows where both values are present, regardless of other columns. Non-finite values count
    as missing. ``r`` is null if either column is constant on those rows. A single pass reduces each key's rows in a
    batch to moment matrices, which Spark merges; the shuffle is smallest when each key's rows are co-located.
    """
    keys, width = list(keys), len(columns)
    vectors = df.select(
        F.struct(*keys).alias("key"),
        F.array(*(F.col(c).cast("double") for c in columns)).alias("x"),
    )
    i_idx, j_idx = (indices.astype(np.int32) for indices in np.triu_indices(width, 1))
    chunk_size = max(_MOMENT_CELLS // width**2, 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["x"], width)
            key_table = pa.Table.from_struct_array(batch["key"]).append_column(
                "_row", pa.array(np.arange(len(values)))
            )
            for group in key_table.group_by(keys).aggregate([("_row", "list")])[
                "_row_list"
            ]:
                for row_indices in np.split(
                    group.values.to_numpy(), range(chunk_size, len(group), chunk_size)
                ):
                    count, product, *column_stats = _masked_moments(values[row_indices])
                    terms = [
                        count,
                        product,
                        *(
                            side
                            for matrix in column_stats
                            for side in (matrix, matrix.T)
                        ),
                    ]
                    key = batch["key"].take(np.full(len(i_idx), row_indices[0]))
                    pairs = (term[i_idx, j_idx].astype(float) for term in terms)
                    yield pa.record_batch(
                        [key, i_idx, j_idx, *pairs], names=["key", "i", "j", *_MOMENTS]
                    )

    moments_schema = StructType.fromDDL(
        "i int, j int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    )
    partial_moments = vectors.mapInArrow(
        compute_partial_moments, StructType([vectors.schema["key"], *moments_schema])
    )
    n = F.col("n")
    pair_window = Window.partitionBy("key", "i", "j")
    offsets, norms = {}, []
    for side in "ij":
        mean = F.col(f"mean_{side}")
        offset = F.col(f"offset_{side}")
        offsets[f"offset_{side}"] = mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        has_variance = F.min(f"least_{side}") < F.max(f"greatest_{side}")
        norms.append(
            F.when(
                has_variance,
                F.sqrt(F.sum(F.col(f"square_{side}") + n * offset * offset)),
            )
        )
    r = F.try_divide(
        F.sum(F.col("product") + n * F.col("offset_i") * F.col("offset_j")),
        norms[0] * norms[1],
    )
    names = F.lit(list(columns))
    return (
        partial_moments.withColumns(offsets)
        .groupBy("key", "i", "j")
        .agg(
            F.sum(n).cast("long").alias("n"),
            F.when(F.abs(r) > 1, F.sign(r)).otherwise(r).alias("r"),
        )
        .select(
            "key.*",
            names[F.col("i")].alias("feature"),
            names[F.col("j")].alias("other"),
            "n",
            "r",
        )
    )


def flag_redundant_features(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    threshold: float = 0.95,
    protected: Sequence[str] = (),
    drop: str = "later",
) -> DataFrame:
    """Return, per key and feature, the correlation with ``target`` and a ``dropped`` flag for redundant features.

    When two features' absolute correlation exceeds the threshold, the ``later`` or ``earlier`` one is
    flagged, even if the other is flagged as well. ``df`` must have no nulls in these columns.
    """
    is_target_pair = F.col("j") == len(features)
    r = F.col("r")
    feature_idx = F.when(is_target_pair, F.col("i")).otherwise(
        F.col({"later": "j", "earlier": "i"}[drop])
    )
    is_redundant = (F.col("rival_corr") > threshold) & ~F.col("feature").isin(
        list(protected)
    )
    return (
        pair_correlations(df, keys, F.array(*features, target), len(features) + 1)
        .groupBy(*keys, feature_idx.alias("place"), "n")
        .agg(
            F.max(F.when(is_target_pair, r)).alias("target_corr"),
            F.max(F.when(~is_target_pair, F.abs(r))).alias("rival_corr"),
        )
        .withColumns(
            {
                "feature": F.lit(list(features))[F.col("place")],
                "feature_no": F.col("place") + 1,
            }
        )
        .withColumn("dropped", F.coalesce(is_redundant, F.lit(False)))
        .drop("place")
    )


def target_correlations(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Compute, per key and feature, the correlation with ``target`` over the rows where both are present."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    r = F.try_divide(
        F.covar_pop("value", target), F.stddev_pop("value") * F.stddev_pop(target)
    )
    return (
        df.select(*keys, target, F.posexplode(values).alias("place", "value"))
        .dropna(subset=[target, "value"])
        .groupBy(*keys, "place")
        .agg(F.count("*").alias("n"), r.alias("r"))
        .select(*keys, F.lit(list(features))[F.col("place")].alias("feature"), "n", "r")
    )
