"""A stateful table function over ordered groups that emits zero or more rows per input row.

Use it for inherently sequential logic. Each group is processed by a single task, so groups should be small, such as
sessions; :mod:`tickloom.operators.series` distributes full histories across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.frames import spread

_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Scan:
    """A stateful scan over a group. Rows are dicts; the state starts as ``None`` and may be any object."""

    step: Callable[[Any, dict], tuple[Any, Iterable[Mapping]]]
    """Maps the current state and an input row to the next state and the rows to emit."""
    finish: Callable[[Any], Iterable[Mapping]] = lambda state: ()
    """Maps the final state to the rows to emit at the end of a group."""

    def walk(self, rows: Iterable[dict]) -> Iterator[Mapping]:
        """Run the scan over one group and yield its output rows."""
        state = None
        for row in rows:
            state, output_rows = self.step(state, row)
            yield from output_rows
        yield from self.finish(state)


def keyed_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scan: Scan, schema: str
) -> DataFrame:
    """Group by ``keys`` and run ``scan`` over each group sorted by ``order_by``. Null is a valid key value.

    Returns the keys, ``emitted_no`` (the 0-based output index within a group) and the columns of ``schema``. Columns
    missing from an emitted row are null. Input and output are streamed in batches, so only the state is held in memory.
    """
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(f"emitted_no bigint, {schema}")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            {**row, **key, "emitted_no": index}
            for key, group in groupby(
                input_rows, lambda row: {name: row[name] for name in keys}
            )
            for index, row in enumerate(scan.walk(group))
        )
        for output_batch in batched(output_rows, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(output_batch), arrow_schema)

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(scan_partition, output_schema)
    )
