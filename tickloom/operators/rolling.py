"""Vectorised evaluation of a step's :class:`~tickloom.functions.windows.Rolling` and ``Touch`` columns.

Spark recomputes a sliding frame from scratch for every row, so a 60-bar standard deviation costs sixty
aggregate updates, and SQL has no short-circuiting search. These two kinds of column are computed with
NumPy instead. Only their input values are sent to Python, as Arrow batches of already sorted chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.windows import Rolling, Touch
from tickloom.operators.frames import struct_expr


def _center_on_last(windows: np.ndarray) -> np.ndarray:
    """Subtract each window's last value, so that a constant window is exactly 0."""
    return windows - windows[:, -1:]


def _stddev(windows: np.ndarray, ddof: int) -> np.ndarray:
    centered = _center_on_last(windows)
    window_size = windows.shape[1]
    sum_of_squares = (
        np.einsum("ij,ij->i", centered, centered)
        - centered.sum(axis=1) ** 2 / window_size
    )
    return np.sqrt(sum_of_squares / (window_size - ddof))


def _slope(windows: np.ndarray) -> np.ndarray:
    offsets = np.arange(windows.shape[1]) - (windows.shape[1] - 1) / 2
    return _center_on_last(windows) @ offsets / (offsets @ offsets)


def _known(windows: np.ndarray) -> np.ndarray:
    return (~np.isnan(windows)).sum(axis=1)


def _nanmedian(windows: np.ndarray) -> np.ndarray:
    sorted_windows = np.sort(windows, axis=1)
    rows = np.arange(len(windows))
    count = _known(windows)
    return (
        sorted_windows[rows, (count - 1) // 2] + sorted_windows[rows, count // 2]
    ) / 2


AGGREGATES = {
    "sum": lambda windows: windows.sum(axis=1),
    "mean": lambda windows: windows.mean(axis=1),
    "min": lambda windows: windows.min(axis=1),
    "max": lambda windows: windows.max(axis=1),
    "sd": lambda windows: _stddev(windows, 1),
    "population_sd": lambda windows: _stddev(windows, 0),
    "slope": _slope,
    "mean_of_known": lambda windows: np.nansum(windows, axis=1) / _known(windows),
    "median_of_known": _nanmedian,
}


def _steps_to_reach(values: np.ndarray, levels: np.ndarray, horizon: int) -> np.ndarray:
    """Return each row's offset to the first later value at or above its level, or NaN if none is within the horizon.

    A sparse table skips runs of 2**k rows whose maximum is below the level, so the cost grows with log(horizon).
    """
    depth = horizon.bit_length()
    maxima = [np.concatenate([values, np.full(2 << depth, np.nan)])]
    for k in range(depth - 1):
        maxima.append(np.fmax(maxima[k][: -(1 << k)], maxima[k][1 << k :]))
    rows = np.arange(len(values))
    cursor = rows + 1
    for k in reversed(range(depth)):
        cursor += np.where(maxima[k][cursor] >= levels, 0, 1 << k)
    return np.where(cursor - rows <= horizon, cursor - rows, np.nan)


def _evaluate(
    column: Rolling | Touch, series: Mapping[str, np.ndarray], indices: np.ndarray
) -> pa.Array:
    inputs = [series[expr] for expr in column.inputs]
    if isinstance(column, Touch):
        return pa.array(
            _steps_to_reach(*inputs, column.horizon)[indices], from_pandas=True
        ).cast(pa.int32())
    with np.errstate(invalid="ignore", divide="ignore"):
        aggregates = AGGREGATES[column.function](
            sliding_window_view(*inputs, column.bars)
        )
    return pa.array(
        aggregates[indices - column.ago - column.bars + 1], from_pandas=True
    )


def _rebatch_by_chunk(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    """Rebatch rows so that no chunk is split across batches."""
    buffered = []
    for batch in batches:
        chunk_starts = np.flatnonzero(batch.field("place").to_numpy() == 1)
        if len(chunk_starts) and (buffered or chunk_starts[-1]):
            yield pa.concat_arrays([*buffered, batch[: chunk_starts[-1]]])
            buffered, batch = [], batch[chunk_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.concat_arrays(buffered)


def with_window_scans(
    chunks: DataFrame, row_number_col: str, columns: Mapping[str, Rolling | Touch]
) -> DataFrame:
    """Add ``columns`` to sorted chunks, whose rows are numbered from 1 in ``row_number_col``."""
    input_exprs = list(
        dict.fromkeys(expr for column in columns.values() for expr in column.inputs)
    )
    pad_width = max(column.reach for column in columns.values())

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _rebatch_by_chunk(batches):
            row_numbers, *fields = (
                field.to_numpy(zero_copy_only=False) for field in batch.flatten()
            )
            if np.any((row_numbers != 1) & (np.diff(row_numbers, prepend=0) != 1)):
                raise RuntimeError(
                    "The rows of a chunk must arrive complete and in order."
                )
            # Pad each chunk with NaN so that windows and searches cannot read from adjacent chunks.
            indices = pad_width * np.cumsum(row_numbers == 1) + np.arange(
                len(row_numbers)
            )
            padded = np.full((len(input_exprs), indices[-1] + 1 + pad_width), np.nan)
            padded[:, indices] = fields
            series = dict(zip(input_exprs, padded))
            yield pa.StructArray.from_arrays(
                [_evaluate(column, series, indices) for column in columns.values()],
                list(columns),
            )

    schema = ", ".join(
        f"{name} {'int' if isinstance(column, Touch) else 'double'}"
        for name, column in columns.items()
    )
    inputs = struct_expr(
        place=row_number_col,
        **{f"value_{i}": f"double({expr})" for i, expr in enumerate(input_exprs)},
    )
    # Marked non-deterministic only to prevent predicate pushdown below the UDF.
    scanned = F.arrow_udf(scan, schema).asNondeterministic()(F.expr(inputs))
    return chunks.withColumn("_scanned", scanned).select(*chunks.columns, "_scanned.*")
