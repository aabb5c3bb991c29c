"""Mine hard negatives: rows with a different label that score just below an anchor's positives.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds partition the score range into
disjoint *slots*, so each row is evaluated once regardless of how many windows contain it. Every task keeps the top k
rows per slot. A window's negatives are the top rows from its own slot and then lower slots, down to its lower bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

SCORES_PER_BATCH = 1 << 19
_NO_SCORE = np.iinfo(np.int64).min

Slots = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]
"""Callable that takes anchors, their scores and a same-label mask, and yields one row mask per slot."""


def quantise_labelled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, ``label`` and an integer ``vector``, floor(scale * x), null if any component is not finite."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.select(
        "vec_id", "label", F.when(is_finite, vector).alias("vector")
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_pct: tuple[int, int] = (50, 95),
    tile_values: int = 1 << 19,
) -> DataFrame:
    """For each of an anchor's top ``positives``, return the top ``negatives`` within that positive's score window.

    ``rows`` has ``vec_id``, a ``label`` of any primitive type and an integer ``vector``. Rows are ranked by inner
    product with the anchor, descending, with ties broken by the smaller ``vec_id``. Positives are other rows with the
    anchor's label. Negatives have a different label and score within the inclusive percentage range ``window_pct`` of
    the positive's score, so a positive scoring below zero has none. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns or inside their vector are dropped, and ids are deduplicated by keeping
    the greatest row. Shorter vectors are zero-padded, other columns are ignored, and empty input returns no rows.
    Raises an error if scores could overflow 56 bits.

    Each task holds about ``tile_values`` vector components from the anchors and as many from the corpus. Both are
    hash-partitioned by id, so a dominant label or a heavily duplicated vector does not cause skew.
    """
    get_shared_dir(rows.sparkSession)
    vectors = (
        rows.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("string"),
            F.col("vector").cast("array<long>"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .dropna()
        .filter(F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
        .checkpoint()
    )
    values_per_row = F.size("vector") + 1
    totals = vectors.agg(
        F.sum(F.when(F.col("is_anchor"), values_per_row)), F.sum(values_per_row)
    ).first()
    n_blocks, n_shards = (ceil((total or 1) / tile_values) for total in totals)
    anchors = vectors.filter(F.col("is_anchor")).drop("is_anchor")
    corpus = vectors.drop("is_anchor")

    lower_pct, upper_pct = window_pct
    top_positives = (
        _top_k_per_slot(anchors, corpus, _positive_masks, positives, n_blocks, n_shards)
        .select("anchor_id", F.col("best").alias("positives"))
        .withColumn(
            "limits",
            F.transform(
                "positives", lambda row: _floor_div_100(row["score"] * upper_pct)
            ),
        )
        .checkpoint()
    )
    anchors_with_limits = anchors.join(
        top_positives.select(F.col("anchor_id").alias("vec_id"), "limits"), "vec_id"
    )
    top_negatives = _top_k_per_slot(
        anchors_with_limits,
        corpus,
        _negative_masks_by_slot,
        negatives,
        n_blocks,
        n_shards,
    )

    def is_in_window(row: Column) -> Column:
        return (row["slot"] >= F.col("first_slot")) & (
            row["score"] * 100 >= F.col("positive.score") * lower_pct
        )

    window_negatives = F.slice(F.filter("best", is_in_window), 1, negatives)
    return (
        top_positives.join(top_negatives, "anchor_id")
        .select(
            "anchor_id",
            "best",
            F.posexplode("positives").alias("first_slot", "positive"),
        )
        .select(
            "anchor_id",
            "positive",
            F.posexplode(window_negatives).alias("place", "negative"),
        )
        .select(
            "anchor_id",
            F.col("positive.vec_id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("negative.vec_id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            F.col("negative.score").alias("negative_score"),
        )
    )


def _floor_div_100(value: Column) -> Column:
    """Floor-divide by 100 using exact integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _positive_masks(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    yield same_label


def _negative_masks_by_slot(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a mask of negatives per slot. Slot s covers (limits[s + 1], limits[s]] and is empty if those are equal."""
    limits = _to_padded_matrix(anchors["limits"], fill=_NO_SCORE)
    remaining = ~same_label & (scores <= limits[:, :1])
    for limit in limits.T[1:]:
        in_lower_slots = remaining & (scores <= limit[:, None])
        yield remaining & ~in_lower_slots
        remaining = in_lower_slots
    yield remaining


def _top_k_per_slot(
    anchors: DataFrame,
    corpus: DataFrame,
    mask_fn: Slots,
    k: int,
    n_blocks: int,
    n_shards: int,
) -> DataFrame:
    """Return each anchor's top k rows per slot, excluding itself, as one ``best`` array in descending score order."""

    def compute_tile_top_k(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((4, 0), np.int64)]
        if len(block) and len(shard):
            matches += _search_tile(block, shard.sort_by("vec_id"), mask_fn, k)
        return pa.table(
            list(np.concatenate(matches, axis=1)),
            ["anchor_id", "slot", "vec_id", "score"],
        )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        tiles = df.withColumns(
            {
                bucket_col: F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int"),
                replica_col: replica_id,
            }
        )
        return tiles.toDF(*tiles.columns).repartition(
            max(n_blocks, n_shards), "block", "shard"
        )

    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        assign_tiles(anchors, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            assign_tiles(corpus, "shard", n_shards, "block", n_blocks).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(
            compute_tile_top_k, "anchor_id long, slot long, vec_id long, score long"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .groupBy("anchor_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "rank", "vec_id", "score"))
            ).alias("best")
        )
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, mask_fn: Slots, k: int
) -> Iterator[np.ndarray]:
    """Yield anchor ids, slots, row ids and scores for the top k rows per slot. ``shard`` must be sorted by id."""
    anchors = _to_padded_matrix(block["vector"])
    rows = _to_padded_matrix(shard["vector"])
    n_dims = min(anchors.shape[1], rows.shape[1])
    anchors = anchors[:, :n_dims]
    rows = rows[:, :n_dims]
    score_bound = np.abs(anchors, dtype=float).max(axis=0) @ np.abs(
        rows, dtype=float
    ).max(axis=0)
    if score_bound >= 2**56:
        raise OverflowError("inner products of these vectors might not fit 56 bits")
    if score_bound < 2**52:
        # float64 is exact in this range and much faster for matrix multiplication.
        anchors = anchors.astype(float)
        rows = rows.astype(float)

    labels = (
        pa.chunked_array(block["label"].chunks + shard["label"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    anchor_labels, row_labels = np.split(labels.indices.to_numpy(), [len(block)])
    anchor_ids = block["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    batch_size = ceil(SCORES_PER_BATCH / len(shard))
    for start in range(0, len(block), batch_size):
        batch = slice(start, start + batch_size)
        scores = (anchors[batch] @ rows.T).astype(np.int64)
        scores[anchor_ids[batch, None] == row_ids] = _NO_SCORE
        anchor_idx = np.arange(len(scores))
        for slot, mask in enumerate(
            mask_fn(block[batch], scores, anchor_labels[batch, None] == row_labels)
        ):
            slot_scores = np.where(mask, scores, _NO_SCORE)
            for _ in range(k):
                best_idx = slot_scores.argmax(axis=1)
                matches = np.stack(
                    [
                        anchor_ids[batch],
                        np.full(len(best_idx), slot),
                        row_ids[best_idx],
                        slot_scores[anchor_idx, best_idx],
                    ]
                )
                slot_scores[anchor_idx, best_idx] = _NO_SCORE
                yield matches[:, matches[3] != _NO_SCORE]


def _to_padded_matrix(list_array: pa.ChunkedArray, fill: int = 0) -> np.ndarray:
    """Convert integer lists to a matrix, padding each row with ``fill`` to the length of the longest list."""
    list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.full((len(list_array), lengths.max()), fill, np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
