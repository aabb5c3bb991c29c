"""Training samples materialized once as compressed blocks of doubles, for multi-pass model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.correlation import as_matrix
from tickloom.runtime import materialize

_BLOCK_ROWS = 512


def _compress_block(piece: np.ndarray) -> bytes:
    """Losslessly compress a block with zstd, byte-shuffling the columns first so that repeated bytes are adjacent."""
    byte_planes = np.ascontiguousarray(piece.T).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(byte_planes), "zstd", asbytes=True)


def _decompress_block(compressed: pa.Buffer, n_rows: int, width: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * n_rows * width, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view(float).reshape(width, n_rows).T


@dataclass(frozen=True)
class Matrix:
    """A distributed matrix stored in compressed blocks of a few hundred rows, decompressed only in Python workers."""

    pieces: DataFrame
    stored_width: int
    changes: Sequence[Callable[[np.ndarray], np.ndarray]] = ()

    @classmethod
    def of(cls, df: DataFrame, values: Column, width: int) -> Matrix:
        """Materialize an array column of ``width`` doubles. Values that are null or not finite become NaN."""

        def compress_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch for batch in batches if batch.num_rows):
                matrix = as_matrix(batch["values"], width)
                blocks = np.split(
                    np.where(np.isfinite(matrix), matrix, np.nan),
                    range(0, len(matrix), _BLOCK_ROWS)[1:],
                )
                yield pa.record_batch(
                    {
                        "rows": list(map(len, blocks)),
                        "piece": list(map(_compress_block, blocks)),
                    }
                )

        return cls(
            materialize(
                df.select(values.alias("values")).mapInArrow(
                    compress_batches, "rows long, piece binary"
                )
            ),
            width,
        )

    def mapped(self, transform: Callable[[np.ndarray], np.ndarray]) -> Matrix:
        """Return a matrix that lazily applies ``transform`` to each block on read, without storing more data."""
        return replace(self, changes=[*self.changes, transform])

    def _reader(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
        """Return a worker-side function that decompresses, transforms and yields one block at a time."""
        width = self.stored_width
        transforms = self.changes

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for n_rows, compressed in (
                row for batch in batches for row in zip(batch["rows"], batch["piece"])
            ):
                block = _decompress_block(compressed.as_buffer(), n_rows.as_py(), width)
                for transform in transforms:
                    block = transform(block)
                yield block

        return read_blocks

    def moments(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean and population variance of each of ``width`` columns in one pass, ignoring NaN.

        Both are 0 for a column with no valid values. Squared deviations are computed from each block's own mean and
        then merged, which avoids precision loss when the mean is large.
        """
        read_blocks = self._reader()

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts, means, sum_squares = np.zeros((3, width))
            for block in read_blocks(batches):
                # Shift each column by one of its own values so that a constant column becomes exactly 0.
                shifts = np.nan_to_num(np.fmax.reduce(block, axis=0))
                is_valid = ~np.isnan(block)
                values = np.where(is_valid, block - shifts, 0)
                block_counts = is_valid.sum(axis=0)
                shifted_means = values.sum(axis=0) / np.maximum(block_counts, 1)
                np.subtract(values, shifted_means, out=values, where=is_valid)
                deltas = shifts + shifted_means - means
                weights = block_counts / np.maximum(counts + block_counts, 1)
                sum_squares += (
                    np.einsum("ij,ij->j", values, values)
                    + counts * weights * deltas * deltas
                )
                means += weights * deltas
                counts += block_counts
            yield pa.record_batch(
                {
                    "place": np.arange(width),
                    "n": counts,
                    "mean": means,
                    "squares": sum_squares,
                }
            )

        n, mean, shift, global_mean = map(F.col, ("n", "mean", "origin", "center"))
        window = Window.partitionBy("place")
        column_stats = (
            self.pieces.mapInArrow(
                compute_partial_moments,
                "place long, n double, mean double, squares double",
            )
            .filter(n > 0)
            .withColumn("origin", F.max(mean).over(window))
            .withColumn(
                "center",
                shift + F.sum(n * (mean - shift)).over(window) / F.sum(n).over(window),
            )
            .groupBy("place")
            .agg(
                F.max(global_mean),
                F.sum(F.col("squares") + n * (mean - global_mean) ** 2) / F.sum(n),
            )
        )
        means, variances = np.zeros((2, width))
        for index, *stats in column_stats.collect():
            means[index], variances[index] = stats
        return means, variances

    def sums(
        self, compute_terms: Callable[[np.ndarray], Sequence], *shapes: tuple[int, ...]
    ) -> list[np.ndarray]:
        """Sum ``compute_terms`` over all blocks in one pass. It must return small arrays of the given ``shapes``."""
        read_blocks = self._reader()

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = list(map(np.zeros, shapes))
            for block in read_blocks(batches):
                for total, term in zip(sums, compute_terms(block), strict=True):
                    total += term
            flat = np.concatenate([total.ravel() for total in sums])
            yield pa.record_batch({"place": np.arange(len(flat)), "term": flat})

        partial_sums = self.pieces.mapInArrow(
            compute_partial_sums, "place long, term double"
        )
        aggregated = (
            partial_sums.groupBy("place").agg(F.sum("term").alias("term")).toArrow()
        )
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        totals = np.zeros(ends[-1])
        totals[aggregated["place"].to_numpy()] = aggregated["term"].to_numpy()
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(totals, ends[:-1]), shapes)
        ]
