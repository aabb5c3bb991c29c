"""Greedy selection of non-overlapping events, so that at most one position is open at a time."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickloom.operators.series import fold_blocks
from tickloom.runtime import block_slots, materialize

_NEVER = 2**63 - 1


def _compute_block_transitions(spans: pa.Array, openings: pa.Array) -> pa.Array:
    """Compute the first free bar after each block for a selection starting at each of its first ``openings`` events."""
    exit_states = []
    for block, num_entry_points in zip(spans, openings.to_pylist()):
        starts, ends = (field.to_numpy() for field in block.values.flatten())
        next_idx = np.searchsorted(starts, ends)
        last_selected_idx = np.where(
            next_idx < len(starts), next_idx, np.arange(len(starts))
        )
        for _ in range(len(starts).bit_length()):
            last_selected_idx = last_selected_idx[last_selected_idx]
        exit_states.append(ends[last_selected_idx[:num_entry_points]])
    return pa.array(exit_states, pa.list_(pa.int64()))


def _apply_block_transition(free_from: int | None, routes: dict) -> int | None:
    """Return the first free bar after a block, given the first free bar before it."""
    entry_idx = 0 if free_from is None else bisect_left(routes["starts"], free_from)
    return routes["ends"][entry_idx] if entry_idx < len(routes["ends"]) else free_from


def select_non_overlapping(
    events: DataFrame, keys: Sequence[str], start: str, free_from: str, max_bars: int
) -> DataFrame:
    """Greedily select each key's events in start order, skipping any that overlap the last selected event.

    ``start`` names the column with an event's starting bar index; ties go to the shortest event.
    ``free_from`` names the column with the first index at which another event may start: 1 to
    ``max_bars`` bars later, or null for an event that never ends.

    The selection is inherently sequential but is parallelized over blocks of bars. Within a block it can
    only start at one of the first few events, so each block precomputes the exit state for each entry point.
    A scan over these transitions finds each block's actual entry state, from which it selects its events.
    """
    block_size = block_slots(events.sparkSession)
    start_idx = F.col(start).cast("long")
    end_idx = F.col(free_from).cast("long")
    duration_error = F.raise_error(f"An event must last from 1 to {max_bars} bars.")
    validated_end = F.when(
        ~(end_idx - start_idx).between(1, max_bars), duration_error
    ).otherwise(end_idx)
    span = F.struct(
        start_idx.alias("start"), F.coalesce(validated_end, F.lit(_NEVER)).alias("free")
    )
    event = F.struct(*(name for name in events.columns if name not in keys))
    blocks = materialize(
        events.groupBy(F.floor(start_idx / block_size).alias("block"), *keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(span.alias("span"), event.alias("event")))
            ).alias("items")
        )
        .select(
            "block",
            *keys,
            F.col("items.span").alias("spans"),
            F.col("items.event").alias("events"),
        )
    )

    spans = F.col("spans")
    boundary_spans = F.filter(
        spans, lambda x: x["start"] < F.col("block") * block_size + max_bars
    )
    transitions = (
        blocks.withColumn(
            "starts", F.slice(spans["start"], 1, 1 + F.size(boundary_spans))
        )
        .withColumn(
            "ends",
            F.arrow_udf(_compute_block_transitions, "array<bigint>")(
                spans, F.size("starts")
            ),
        )
        .select("block", *keys, F.struct("starts", "ends").alias("entered"))
    )
    entry_states = fold_blocks(
        transitions, keys, {"entered": _apply_block_transition}, LongType()
    )

    def select_if_free(acc: Column, idx: Column) -> Column:
        next_state = F.struct(
            spans[idx]["free"].alias("free"),
            F.array_append(acc["kept"], idx).alias("kept"),
        )
        return F.when(spans[idx]["start"] >= acc["free"], next_state).otherwise(acc)

    first_free_bar = F.coalesce("entered", spans[0]["start"])
    initial_state = F.struct(
        first_free_bar.alias("free"), F.array().cast("array<int>").alias("kept")
    )
    selected_indices = F.aggregate(
        F.sequence(F.lit(0), F.size(spans) - 1), initial_state, select_if_free
    )["kept"]
    selected = F.transform(selected_indices, lambda idx: F.col("events")[idx])
    return (
        blocks.join(entry_states, ["block", *keys], "left")
        .select(*keys, F.inline(selected))
        .select(*events.columns)
    )
