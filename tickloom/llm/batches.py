"""Helpers for size-bounded Arrow batches, per-worker caching and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import resolve_output_dir

Value = TypeVar("Value")


class WorkerCache(Generic[Value]):
    """Caches the result of ``factory(*arguments)`` so it is built once per Python worker instead of once per task.

    The arguments must be picklable. The value is stored in a broadcast variable, which a worker evicts
    as soon as it runs a task that does not use it.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *arguments: object
    ) -> None:
        self.build = factory
        self.shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        """Return this worker's cached value, building it on first access."""
        cache = self.shared.value
        if "value" not in cache:
            cache["value"] = self.build(*cache["arguments"])
        return cache["value"]


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    output_dir = resolve_output_dir(df.sparkSession, None, name)
    df.write.parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of a text column, so that each exceeds ``max_bytes`` by at most its last row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // max_bytes)):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
