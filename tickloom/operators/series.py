"""Ordered computations over series of any length.

A window partitioned only by symbol would process a symbol's full history in one task. To avoid
that, a series is split in one of two ways:

* **Blocks** of consecutive minutes or bar numbers, for values that depend on all earlier rows. Each
  block is reduced to one summary row, and a prefix scan over the summaries gives every block its
  initial state (:func:`accumulate`).
* **Chunks** of consecutive rows, padded with copies of adjacent rows, for values that depend on
  a bounded number of bars (:func:`with_formulas`, :func:`with_forward_paths`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from tickloom.functions.running import RunningAggregate, position, series_length
from tickloom.functions.windows import CHUNK_ROW_NUMBER, Formulas
from tickloom.operators.frames import derive, join_lookup, project, spread
from tickloom.operators.rolling import with_window_scans
from tickloom.runtime import block_slots, chunk_rows, materialize

MAX_SMOOTHING_SLOTS = 1024
"""The maximum block size whose geometric weights still fit in a double."""

BLOCK_COLUMN = "_block"
"""The block ID column added by :func:`repartition_by_block`, which marks rows as already partitioned by block."""


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and ordering that define a series. Keys and ordering columns must not be null."""

    keys: Sequence[str]
    order: Sequence[str]
    slot: str
    """A numeric SQL expression, non-decreasing in series order, whose equal-width ranges form the blocks."""

    def per(self, *keys: str) -> SeriesSpec:
        """Return a copy with the same ordering, partitioned by ``keys``."""
        return replace(self, keys=keys)


BY_MINUTE = SeriesSpec(("symbol",), ("ts",), "unix_seconds(ts) / 60")
BY_BAR_NO = SeriesSpec(("symbol",), ("bar_no",), "bar_no")
_BAR_KEYS = ["symbol", "ts"]


def by_second(keys: Sequence[str], ts_col: str, *tiebreakers: str) -> SeriesSpec:
    """Create a spec for events that can occur many times per minute, such as trades or polls."""
    return SeriesSpec(keys, (ts_col, *tiebreakers), f"unix_seconds({ts_col})")


def _window_clauses(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    spec = (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + f"ORDER BY {', '.join(order)}"
    return {
        "order": order[0] if len(order) == 1 else f"struct({', '.join(order)})",
        "ordered": f"OVER ({spec})",
        "so_far": f"OVER ({spec} ROWS UNBOUNDED PRECEDING)",
        "earlier": f"OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "whole": f"OVER ({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }


def fold_blocks(
    summaries: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Callable],
    state_type: DataType,
) -> DataFrame:
    """Replace summary columns with each block's initial state (an exclusive prefix scan).

    ``summaries`` has one row per key and ``block``. For each named column, ``step(state, summary)``
    returns the state after the block; a series starts with ``None``. Rows are streamed in order, so
    no series is held in memory.
    """
    schema = StructType(
        [
            StructField(f.name, state_type) if f.name in steps else f
            for f in summaries.schema
        ]
    )
    arrow_type = to_arrow_type(state_type)
    keys = list(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, {}
        for batch in batches:
            initial_states = {name: [] for name in steps}
            for row in batch.select([*keys, *steps]).to_pylist():
                key = [row[name] for name in keys]
                if key != current_key:
                    current_key, state = key, dict.fromkeys(steps)
                for name, step in steps.items():
                    initial_states[name].append(state[name])
                    state[name] = step(state[name], row[name])
            for name, values in initial_states.items():
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    name,
                    pa.array(values, arrow_type),
                )
            yield batch

    return (
        summaries.repartition(*keys)
        .sortWithinPartitions(*keys, "block")
        .mapInArrow(fold_partition, schema)
    )


def repartition_by_block(rows: DataFrame, series: SeriesSpec) -> DataFrame:
    """Pre-partition rows for :func:`accumulate`, so that grouping by ``BLOCK_COLUMN`` reuses the same shuffle."""
    block_size = min(block_slots(rows.sparkSession), MAX_SMOOTHING_SLOTS)
    return spread(
        derive(rows, {BLOCK_COLUMN: f"floor(({series.slot}) / {block_size})"}),
        BLOCK_COLUMN,
        *series.keys,
    )


def accumulate(
    rows: DataFrame, series: SeriesSpec, /, **values: RunningAggregate
) -> DataFrame:
    """Add full-history running aggregates from :mod:`tickloom.functions.running` to every row.

    ``rows`` is read twice, once with pruned columns for the summaries; materialize it first if it is expensive.
    """
    block_size = block_slots(rows.sparkSession)
    folds = {
        f"_carry_{name}": agg.carry
        for name, agg in values.items()
        if callable(agg.carry)
    }
    if folds:
        block_size = min(block_size, MAX_SMOOTHING_SLOTS)
    block_keys = ["block", *series.keys]
    within_block = _window_clauses(block_keys, series.order)
    across_blocks = _window_clauses(series.keys, ["block"])

    def render_sql(template: str, name: str, windows: dict[str, str]) -> str:
        carry_col = f"_carry_{name}"
        return template.format(
            summary=carry_col,
            carry=carry_col,
            helper=f"_helper_{name}",
            middle=block_size // 2,
            **windows,
        )

    helpers = {
        f"_helper_{name}": render_sql(agg.helper, name, within_block)
        for name, agg in values.items()
        if agg.helper
    }
    summaries = {
        f"_carry_{name}": render_sql(agg.summary, name, within_block)
        for name, agg in values.items()
    }
    scans = {
        f"_carry_{name}": render_sql(agg.carry, name, across_blocks)
        for name, agg in values.items()
        if not callable(agg.carry)
    }

    if BLOCK_COLUMN in rows.columns:
        partitioned = with_block_id = rows.withColumnRenamed(BLOCK_COLUMN, "block")
    else:
        with_block_id = derive(rows, block=f"floor(({series.slot}) / {block_size})")
        partitioned = spread(with_block_id, *block_keys)
    blocks = derive(partitioned, helpers)
    aggregates = (F.expr(summary).alias(name) for name, summary in summaries.items())
    carries = (
        (blocks if helpers else with_block_id).groupBy(*block_keys).agg(*aggregates)
    )
    if folds:
        carries = fold_blocks(carries, series.keys, folds, DoubleType())
    joined = blocks.join(derive(carries, scans), block_keys, "left")
    passthrough_columns = [
        name for name in rows.columns if name not in (*values, BLOCK_COLUMN)
    ]
    return project(
        joined,
        *passthrough_columns,
        **{
            name: render_sql(agg.value, name, within_block)
            for name, agg in values.items()
        },
    )


def resume_accumulation(
    bars: DataFrame, values: Mapping[str, RunningAggregate], seeds: DataFrame
) -> DataFrame:
    """Adjust running sums and averages over a range of minute bars without nulls to their full-history values.

    ``bars`` must be materialized, with ``values`` and ``seq`` accumulated from each symbol's first row. ``seeds`` has
    the full-history values for that row, keyed by ``symbol`` and ``ts``, unless the history starts there. The
    difference on that row is added as a correction that decays per row by each aggregate's ``memory`` factor.
    """
    if non_resumable := [name for name, agg in values.items() if agg.memory is None]:
        raise ValueError(f"{', '.join(non_resumable)} cannot be resumed from one row.")
    first_rows = bars.where(F.col("seq") == 0).join(
        seeds.select("symbol", "ts", F.struct(*values).alias("_known")), _BAR_KEYS
    )
    corrections = F.struct(
        *((F.col("_known")[name] - F.col(name)).alias(name) for name in values)
    )
    corrected = {
        name: F.coalesce(
            F.col(name) + F.col("_gaps")[name] * F.pow(F.lit(agg.memory), "seq"), name
        )
        for name, agg in values.items()
    }
    resumed = join_lookup(
        bars, first_rows.select("symbol", corrections.alias("_gaps")), ["symbol"]
    ).withColumns(corrected)
    return resumed.to(bars.schema.toNullable())


def number_rows(
    rows: DataFrame,
    series: SeriesSpec = BY_MINUTE,
    seq: str = "seq",
    length: str | None = None,
) -> DataFrame:
    """Number each series' rows from 0 and optionally add the series' row count as ``length``."""
    return accumulate(
        rows,
        series,
        **{seq: position()},
        **({length: series_length()} if length else {}),
    )


def _explode_padded_chunks(
    bars: DataFrame, chunk_col: str, chunk_size: int, lookback: int, lookahead: int
) -> DataFrame:
    first_seq = F.greatest(F.col("seq") - lookahead, F.lit(0))
    last_seq = F.col("seq") + lookback
    return bars.withColumn(
        chunk_col,
        F.explode(
            F.sequence(F.floor(first_seq / chunk_size), F.floor(last_seq / chunk_size))
        ),
    )


def evaluate_padded_chunks(
    bars: DataFrame,
    formulas: Formulas,
    series: SeriesSpec = BY_MINUTE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Evaluate formulas and retain each chunk's padding rows; ``own`` marks the non-padding copy of a bar.

    For a series keyed by symbol, ``targets`` (``symbol``, ``seq``) limits evaluation to those bars and their chunks.
    """
    running_steps = [dict(step) for step in formulas.carried] or [{}]
    if "seq" not in bars.columns:
        running_steps[0]["seq"] = position()
    chunk_size = chunk_rows(bars.sparkSession)
    chunks = _explode_padded_chunks(
        _accumulate_steps(bars, series, running_steps),
        "chunk",
        chunk_size,
        formulas.lookback,
        formulas.lookahead,
    )
    chunks = chunks.withColumn(
        "own", F.col("chunk") == F.floor(F.col("seq") / chunk_size)
    )
    if other_keys := [key for key in series.keys if key != "symbol"]:
        chunks = chunks.withColumn("chunk", F.struct("chunk", *other_keys))
    chunks = spread(chunks, "chunk", "symbol")
    if targets is not None:
        targets_by_chunk = targets.groupBy(
            F.floor(F.col("seq") / chunk_size).alias("chunk"), "symbol"
        )
        chunks = chunks.join(
            targets_by_chunk.agg(F.collect_set("seq").alias("_wanted")),
            ["chunk", "symbol"],
        )
        chunks = chunks.withColumn(
            "own", F.array_contains("_wanted", F.col("seq"))
        ).drop("_wanted")
    formulas += Formulas([{"_place": CHUNK_ROW_NUMBER}])
    for step in formulas.steps:
        scans = {
            name: formula
            for name, formula in step.items()
            if not isinstance(formula, str)
        }
        chunks = derive(
            chunks,
            {name: formula for name, formula in step.items() if name not in scans},
        )
        if scans:
            chunks = with_window_scans(chunks, "_place", scans)
    return chunks.drop(*_intermediate_columns(formulas))


def with_formulas(
    bars: DataFrame, formulas: Formulas, series: SeriesSpec = BY_MINUTE
) -> DataFrame:
    """Add the columns of ``formulas`` to every bar, numbering the bars in ``seq`` if windows need it."""
    if formulas.lookback or formulas.lookahead:
        return (
            evaluate_padded_chunks(bars, formulas, series)
            .where(F.col("own"))
            .drop("own", "chunk")
        )
    return derive(
        _accumulate_steps(bars, series, formulas.carried), *formulas.steps
    ).drop(*_intermediate_columns(formulas))


def with_formulas_at(
    bars: DataFrame, formulas: Formulas, targets: DataFrame
) -> DataFrame:
    """Like :func:`with_formulas` on minute bars, but only for the (``symbol``, ``seq``) pairs in ``targets``.

    Running aggregates are still computed over all blocks. Windows are far more expensive, so they cover only
    each symbol's range from its first to its last target bar, plus the lookback and lookahead.
    """
    running_steps = [dict(step) for step in formulas.carried] or [{}]
    if "seq" not in bars.columns:
        running_steps[0]["seq"] = position()
    seq_ranges = targets.groupBy("symbol").agg(
        (F.min("seq") - formulas.lookback).alias("_from"),
        (F.max("seq") + formulas.lookahead).alias("_to"),
    )
    bars_in_range = join_lookup(
        _accumulate_steps(bars, BY_MINUTE, running_steps),
        seq_ranges,
        ["symbol"],
        "inner",
    )
    bars_in_range = bars_in_range.where(
        F.col("seq").between(F.col("_from"), F.col("_to"))
    ).drop("_from", "_to")
    # Flag the target bars while rows are narrow, to avoid shuffling the other bars with all their formula columns.
    features = evaluate_padded_chunks(
        bars_in_range, replace(formulas, carried=()), BY_MINUTE, targets
    ).where(F.col("own"))
    return targets.join(
        features.drop("own", "chunk", *_intermediate_columns(formulas)),
        ["symbol", "seq"],
    )


def _accumulate_steps(
    bars: DataFrame, series: SeriesSpec, steps: Sequence[Mapping[str, RunningAggregate]]
) -> DataFrame:
    for index, step in enumerate(filter(None, steps)):
        bars = accumulate(materialize(bars) if index else bars, series, **step)
    return bars


def _intermediate_columns(formulas: Formulas) -> list[str]:
    return [
        name
        for step in (*formulas.carried, *formulas.steps)
        for name in step
        if name.startswith("_")
    ]


def with_forward_paths(
    events: DataFrame, bars: DataFrame, length: int, /, **paths: Column | str
) -> DataFrame:
    """Add array columns with the values of the ``length`` bars that follow each event's bar.

    Both inputs must have ``symbol`` and ``seq``; ``paths`` maps array names to columns of ``bars``. Arrays
    are truncated at the end of the series. Bars are packed into overlapping pages, so each event joins to
    exactly one row regardless of ``length``.
    """
    page_size = block_slots(bars.sparkSession)
    values = bars.select("symbol", "seq", *paths.values()).toDF("symbol", "seq", *paths)
    pages = (
        spread(
            _explode_padded_chunks(values, "page", page_size, 0, length),
            "page",
            "symbol",
        )
        .groupBy("page", "symbol")
        .agg(F.sort_array(F.collect_list(F.struct("seq", *paths))).alias("bars"))
        .select("page", "symbol", *(F.col("bars")[name].alias(name) for name in paths))
    )
    # An event may have seq = -1, so that its path starts at the first bar of the series.
    page = F.floor(F.greatest("seq", F.lit(0)) / page_size)
    slice_start = (F.col("seq") % page_size).cast("int") + 2
    joined = events.withColumn("page", page).join(
        pages.hint("merge"), ["page", "symbol"], "left"
    )
    return joined.withColumns(
        {name: F.slice(name, slice_start, length) for name in paths}
    ).drop("page")
