"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join. Each line is treated as a set of words (split on ASCII whitespace, with A-Z
lower-cased). Words are ordered by ascending frequency, so two similar lines must share one of their few rarest words,
their *prefix*. Candidate pairs are then pruned by length, positional and bitmap filters, none of which produces false
negatives. The remaining pairs are verified against the actual words.

One earlier match is enough to remove a line, so the join runs in passes. The first verifies only the best candidate
per prefix word, which resolves large near-duplicate clusters without enumerating their pairs. The last pass checks
every candidate for the few lines that are still unresolved.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

SLICE_BYTES = 1 << 20
COUNT_STRIPES = 256
BUCKET_POSTINGS = 100_000
# Stops floating-point error from pushing products such as 0.8 * 15 across an integer boundary.
TOLERANCE = 1e-9
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
LINE_KEY = ["doc_id", "line_no"]

# One posting per line and prefix word. ``reach`` is the maximum candidate size allowed by the positional filter.
# ``asks`` and ``answers`` mark the probe and index sides of the join; ``tile`` is the word's salted partition.
POSTING_DTYPE = np.dtype(
    [
        ("word", "u4"),
        ("tile", "u4"),
        ("doc_id", "i8"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("reach", "i4"),
        ("low_bits", "u8"),
        ("high_bits", "u8"),
        ("asks", "?"),
        ("answers", "?"),
        ("tiled", "?"),
    ]
)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate lines removed, along with the number of lines removed."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    tile_rows: int = 2048,
    count_bits: int = 22,
) -> DataFrame:
    """Drop each line whose Jaccard similarity to an earlier line, by (doc_id, line number), reaches ``threshold``.

    Returns all rows and columns, with ``text`` rewritten and ``n_lines`` and ``n_removed`` added or replaced.
    Lines are split on line feeds. An earlier line counts as a match even if it is itself removed. Blank lines are
    always kept, null text stays null with 0 lines, and rows with a null ``doc_id`` pass through unchanged. Rows that
    share a ``doc_id`` are treated as one document and keep the same line numbers. Texts and lines may have any length,
    and empty input returns no rows.

    To limit skew, a word that occurs in more than ``tile_rows`` prefixes is salted across several tasks. Corpus-wide
    word frequencies are counted in ``2 ** count_bits`` four-byte hash buckets, the only data that is broadcast;
    increase ``count_bits`` for larger vocabularies. Neither setting changes the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    get_shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()

    word_counts = _count_hash_buckets(texts.select("text"), _word_hashes, count_bits)
    sketches = texts.mapInArrow(
        lambda batches: (
            _sketch_lines(chunk, word_counts.value, threshold)
            for batch in batches
            for chunk in _split_batch(batch)
        ),
        "doc_id long, line_no int, set_hash long, size int, low_bits long, high_bits long, prefix binary",
    )
    # Keep the first line per word set. Partial aggregation drops duplicates before the shuffle, however frequent.
    lines = _checkpoint_and_release(
        sketches.groupBy("set_hash", "size", "low_bits", "high_bits")
        .agg(F.min(F.struct(*LINE_KEY, "prefix")).alias("first"))
        .select("first.*", "size", "low_bits", "high_bits")
    )
    prefix_counts = _count_hash_buckets(
        lines.select("prefix"), _prefix_hashes, count_bits
    )

    matches = []
    probes = lines
    probe_counts = prefix_counts
    while True:
        candidates = _find_candidates(
            probes.withColumn("asks", F.lit(True)),
            probe_counts,
            None,
            threshold,
            tile_rows,
        )
        matches.append(
            _verify(
                candidates.filter(F.col("earlier_doc_id").isNotNull()), texts, threshold
            )
        )
        # Having no candidates proves that a line is unique only if the pass covered all lines.
        unresolved = (
            (candidates if probes is lines else probes)
            .select(*LINE_KEY)
            .join(matches[-1], LINE_KEY, "left_anti")
        )
        probes = _checkpoint_and_release(probes.join(unresolved, LINE_KEY, "left_semi"))
        prev_max = probe_counts.value.max()
        probe_counts = _count_hash_buckets(
            probes.select("prefix"), _prefix_hashes, count_bits
        )
        # A large cluster leaves the first line of each tile unresolved. Self-join those lines while many remain.
        if not tile_rows < probe_counts.value.max() <= prev_max / 2:
            break
    if probe_counts.value.any():
        join_input = lines.withColumn("asks", F.lit(False)).unionByName(
            probes.withColumn("asks", F.lit(True))
        )
        matches.append(
            _verify(
                _find_candidates(
                    join_input, prefix_counts, probe_counts, threshold, tile_rows
                ),
                texts,
                threshold,
            )
        )

    duplicates = reduce(DataFrame.unionByName, matches)
    unique_lines = (
        lines.join(duplicates, LINE_KEY, "left_anti")
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("kept"))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        unique_lines.hint("shuffle_hash"), "doc_id", "left"
    )
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    exempt_line_nos = F.transform(
        "lines",
        lambda line, n: F.when(
            F.col("doc_id").isNull() | (F.ltrim(line, F.lit(string.whitespace)) == ""),
            n,
        ),
    )
    retained_line_nos = F.array_union(
        F.coalesce("kept", F.array().cast("array<int>")),
        F.array_compact(exempt_line_nos),
    )
    rows = rows.withColumn(
        "staying",
        F.array_compact(
            F.transform(F.sort_array(retained_line_nos), lambda n: F.get("lines", n))
        ),
    )
    output_row = (
        F.col("row")
        .withField("text", F.array_join("staying", "\n"))
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withField(
            "n_removed",
            F.coalesce(F.array_size("lines") - F.array_size("staying"), F.lit(0)),
        )
    )
    return rows.select(F.inline(F.array(output_row)))


def _checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up the shuffle files immediately instead of waiting for garbage collection."""
    conf = rows.sparkSession.conf
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = conf.get(key)
    conf.set(key, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        conf.set(key, original_value)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at document boundaries into chunks of about 1 MB of text to bound memory use."""
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, sizes)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes (a line feed before each text) and each word's offset and 64-bit hash."""
    buffer = b"\n".join(
        [b"", *texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b" " * 16]
    ).lower()
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    # Nearly all words fit in two 64-bit integers, which are read in place and masked to the word length.
    uint64_view = np.ndarray(len(data) - 7, "<u8", buffer, strides=1)
    hashes = _mix64(
        uint64_view[starts] & BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    over_8_idx = np.flatnonzero(lengths > 8)
    second_block = uint64_view[starts[over_8_idx] + 8] & BYTE_MASKS.take(
        lengths[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = _mix64(_mix64(hashes[over_8_idx]) ^ second_block)
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    spans = zip(starts[over_16_idx].tolist(), lengths[over_16_idx].tolist())
    hashes[over_16_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(buffer[pos : pos + n]) for pos, n in spans), np.uint64
    )
    return data, starts, hashes


def _word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (_tokenize_and_hash(chunk["text"])[2] for chunk in _split_batch(batch))


def _prefix_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield np.frombuffer(
        b"".join(batch["prefix"].to_numpy(zero_copy_only=False)), np.uint32
    )


def _count_hash_buckets(rows: DataFrame, hash_fn: Callable, bits: int) -> Broadcast:
    """Count hashes across all batches in a fixed-size table indexed by their low ``bits``, and broadcast it.

    Each task counts locally and emits its non-zero cells in stripes, which are summed in parallel.
    """
    width = max(1, (1 << bits) // COUNT_STRIPES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for hashes in hash_fn(batch):
                np.add.at(table, (hashes & len(table) - 1).astype(np.int64), 1)
        cells = np.flatnonzero(table)
        stripes, starts = np.unique(cells // width, return_index=True)
        offsets = np.append(starts, len(cells)).astype(np.int32)
        yield pa.record_batch(
            {
                "stripe": stripes,
                "cells": pa.ListArray.from_arrays(
                    offsets, (cells % width).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, table[cells].astype(np.float32)
                ),
            }
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.bincount(batch["cells"].flatten(), batch["counts"].flatten(), width)
            for batch in batches
        )
        yield pa.record_batch(
            {"stripe": [key[0].as_py()], "counts": [total.astype(np.float32).tobytes()]}
        )

    partial_counts = rows.mapInArrow(
        count_partition, "stripe long, cells array<int>, counts array<float>"
    )
    totals = np.zeros(1 << bits, np.float32)
    for stripe, counts in (
        partial_counts.groupBy("stripe")
        .applyInArrow(merge_counts, "stripe long, counts binary")
        .collect()
    ):
        totals[stripe * width : (stripe + 1) * width] = np.frombuffer(
            counts, np.float32
        )
    return rows.sparkSession.sparkContext.broadcast(totals)


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each run size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _sketch_lines(
    batch: pa.RecordBatch, word_counts: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Compute the word-set hash, size, bitmap and prefix (as 32-bit hashes) of each non-blank line."""
    data, word_starts, word_hashes = _tokenize_and_hash(batch["text"])
    line_feeds = np.flatnonzero(data == ord("\n"))
    words_per_line = np.diff(word_starts.searchsorted(line_feeds))
    vocabulary = pa.array(word_hashes).dictionary_encode()
    codes = vocabulary.indices.to_numpy()
    hashes = vocabulary.dictionary.to_numpy()
    by_hash = np.argsort(hashes)
    by_frequency = by_hash[
        np.argsort(word_counts[hashes[by_hash] & len(word_counts) - 1], kind="stable")
    ]
    rank = np.empty(len(hashes), np.int64)
    rank[by_frequency] = np.arange(len(hashes))

    line_word_keys = np.sort(
        np.repeat(np.arange(len(words_per_line)) << 32, words_per_line)
        | rank.take(codes)
    )
    line_word_keys = line_word_keys[np.diff(line_word_keys, prepend=-1) > 0]
    starts = np.flatnonzero(np.diff(line_word_keys >> 32, prepend=-1))
    sizes = np.diff(starts, append=len(line_word_keys))
    ranked_hashes = hashes[by_frequency][line_word_keys & 0xFFFFFFFF]

    bit = np.uint64(1) << (ranked_hashes >> 58)
    high_bit = bit * (ranked_hashes >> 57 & 1)
    prefix_sizes = sizes - np.ceil(threshold * sizes - TOLERANCE).astype(np.int64) + 1
    prefixes = (
        ranked_hashes[
            np.repeat(starts, prefix_sizes) + _positions_within_runs(prefix_sizes)
        ]
        .astype(np.uint32)
        .tobytes()
    )
    ends = (4 * np.cumsum(prefix_sizes)).tolist()
    line_idx = line_word_keys[starts] >> 32
    text_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
    first_lines = line_feeds.searchsorted(np.cumsum(text_bytes) - text_bytes)
    doc_idx = first_lines.searchsorted(line_idx, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy()[doc_idx],
            "line_no": (line_idx - first_lines[doc_idx]).astype(np.int32),
            "set_hash": np.add.reduceat(ranked_hashes, starts).view(np.int64),
            "size": sizes.astype(np.int32),
            "low_bits": np.bitwise_xor.reduceat(bit ^ high_bit, starts).view(np.int64),
            "high_bits": np.bitwise_xor.reduceat(high_bit, starts).view(np.int64),
            "prefix": pa.array(
                [prefixes[start:end] for start, end in zip([0, *ends], ends)],
                pa.binary(),
            ),
        }
    )


def _find_candidates(
    lines: DataFrame,
    prefix_counts: Broadcast,
    probe_counts: Broadcast | None,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Pair each probe line with earlier lines that share a prefix word and pass all filters.

    ``prefix_counts`` holds the number of prefixes containing each word. Without ``probe_counts``, lines are self-joined
    within their own tile and get their best candidate per word; a null candidate marks a line that has not been checked
    against all tiles. With ``probe_counts``, the prefix word counts of the probe lines, those lines are replicated to
    every tile and get all candidates.
    """
    exhaustive = probe_counts is not None
    # In a large corpus, many rare words collide in each hash bucket, so only split buckets far above the median count.
    tile_rows = max(tile_rows, 4 * int(np.median(prefix_counts.value)))
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        2 * num_partitions,
        int(prefix_counts.value.sum(dtype=np.float64)) // BUCKET_POSTINGS,
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = _build_postings(
                batch,
                prefix_counts.value,
                probe_counts.value if exhaustive else None,
                threshold,
                tile_rows,
            )
            bucket = (
                postings["word"].astype(np.int64) + postings["tile"]
            ) % num_buckets
            order = np.argsort(bucket)
            bucket_ids, starts = np.unique(bucket[order], return_index=True)
            packed = [
                chunk.tobytes() for chunk in np.split(postings.take(order), starts)[1:]
            ]
            yield pa.record_batch(
                {"bucket": bucket_ids, "postings": pa.array(packed, pa.binary())}
            )

    def probe_bucket(bucket: pa.Table) -> pa.Table:
        return _probe_postings(
            np.frombuffer(b"".join(bucket["postings"].to_pylist()), POSTING_DTYPE),
            threshold,
            exhaustive,
        )

    pairs = (
        lines.mapInArrow(partition_postings, "bucket long, postings binary")
        .groupBy("bucket")
        .applyInArrow(
            probe_bucket,
            "doc_id long, line_no int, earlier_doc_id long, earlier_line_no int",
        )
    )
    return _checkpoint_and_release(pairs.distinct())


def _build_postings(
    lines: pa.RecordBatch,
    prefix_counts: np.ndarray,
    probe_counts: np.ndarray | None,
    threshold: float,
    tile_rows: int,
) -> np.ndarray:
    """Build one salted posting per line and prefix word, replicating probes to all tiles for an exhaustive search."""
    words = np.frombuffer(
        b"".join(lines["prefix"].to_numpy(zero_copy_only=False)), np.uint32
    )
    prefix_sizes = pc.binary_length(lines["prefix"]).to_numpy() // 4
    line_idx = np.repeat(np.arange(len(lines)), prefix_sizes)
    position = _positions_within_runs(prefix_sizes)
    if probe_counts is not None:
        is_probed = probe_counts[words % len(probe_counts)] > 0
        words = words[is_probed]
        line_idx = line_idx[is_probed]
        position = position[is_probed]

    postings = np.empty(len(words), POSTING_DTYPE)
    for name in (*LINE_KEY, "size", "low_bits", "high_bits", "asks"):
        postings[name] = lines[name].to_numpy(zero_copy_only=False)[line_idx]
    # Positional filter: if this is the first word shared with a candidate of size s, at least
    # t / (1 + t) * (size + s) words must remain from this position on, where t is the threshold.
    size = postings["size"]
    postings["reach"] = np.floor(
        (size - position) * (1 + threshold) / threshold - size + TOLERANCE * size
    )
    num_tiles = np.ceil(prefix_counts[words % len(prefix_counts)] / tile_rows).astype(
        np.int64
    )
    salt = (
        postings["doc_id"] * 1_000_003 + postings["line_no"]
    ) * 0x2545F4914F6CDD1D >> 24
    postings["word"], postings["tile"], postings["tiled"] = (
        words,
        salt % num_tiles,
        num_tiles > 1,
    )
    postings["answers"] = True if probe_counts is None else ~postings["asks"]
    if probe_counts is not None:
        num_copies = np.where(postings["asks"], num_tiles, 1)
        postings = np.repeat(postings, num_copies)
        postings["tile"] = np.where(
            postings["asks"], _positions_within_runs(num_copies), postings["tile"]
        )
    return postings


def _probe_postings(
    postings: np.ndarray, threshold: float, exhaustive: bool
) -> pa.Table:
    """Find candidates for each probe posting among postings with the same word and tile and a compatible size."""
    _, group = np.unique(
        postings["tile"].astype(np.int64) << 32 | postings["word"], return_inverse=True
    )
    order = np.argsort(group << 32 | postings["size"])
    postings, group = postings.take(order), group[order] << 32
    line_order = (
        np.unique(postings["doc_id"], return_inverse=True)[1] << 32
        | postings["line_no"]
    )
    size, max_size, low_bits, high_bits, is_indexed = (
        np.ascontiguousarray(postings[name])
        for name in ("size", "reach", "low_bits", "high_bits", "answers")
    )

    # Postings are sorted by size, so the length filter and the probe's positional filter select a contiguous range.
    probe = np.flatnonzero(postings["asks"])
    min_size = np.ceil(threshold * size[probe] - TOLERANCE).astype(np.int64)
    candidate = np.searchsorted(group | size, group[probe] | min_size)
    end = np.searchsorted(group | size, group[probe] | max_size[probe], side="right")

    best_candidate = np.full(len(postings), -1)
    best_distance = np.full(len(postings), np.inf)
    pairs = [np.empty((2, 0), np.int64)]
    while (active := candidate < end).any():
        probe, candidate, end = probe[active], candidate[active], end[active]
        # Bitmap filter: each word in the symmetric difference flips one bit, so a match has a small Hamming distance.
        hamming = np.bitwise_count(low_bits[probe] ^ low_bits[candidate])
        hamming += np.bitwise_count(high_bits[probe] ^ high_bits[candidate])
        distance = hamming / (
            (size[probe] + size[candidate])
            * ((1 - threshold) / (1 + threshold) + TOLERANCE)
        )
        hit = np.flatnonzero(distance <= 1)
        left, right = probe[hit], candidate[hit]
        hit = hit[
            is_indexed[right]
            & (line_order[right] < line_order[left])
            & (size[left] <= max_size[right])
        ]
        if exhaustive:
            pairs.append(np.stack([probe[hit], candidate[hit]]))
        else:
            hit = hit[distance[hit] < best_distance[probe[hit]]]
            best_candidate[probe[hit]], best_distance[probe[hit]] = (
                candidate[hit],
                distance[hit],
            )
            end[hit[distance[hit] <= 0.5]] = 0
        candidate += 1

    if exhaustive:
        probe, candidate = np.concatenate(pairs, axis=1)
    else:
        probe = np.flatnonzero((best_candidate >= 0) | postings["tiled"])
        candidate = best_candidate[probe]
    return pa.table(
        {name: postings[name][probe] for name in LINE_KEY}
        | {
            f"earlier_{name}": pa.array(postings[name][candidate], mask=candidate < 0)
            for name in LINE_KEY
        }
    )


def _verify(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity to an earlier candidate is at least ``threshold``."""

    @F.arrow_udf("double")
    def jaccard(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        word_sets = (
            (set(line.lower().split()) for line in side.to_pylist())
            for side in (lines, earlier_lines)
        )
        return pa.array(
            [len(a & b) / max(1, len(a | b)) for a, b in zip(*word_sets)], pa.float64()
        )

    required_lines = (
        pairs.select(*LINE_KEY)
        .union(pairs.select("earlier_doc_id", "earlier_line_no"))
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("wanted"))
    )
    # Checkpoint so that AQE can split skewed join partitions when many pairs reference the same earlier line.
    line_texts = _checkpoint_and_release(
        texts.join(required_lines.hint("shuffle_hash"), "doc_id")
        .select(
            "doc_id",
            "wanted",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.array_contains("wanted", F.col("line_no")))
        .select(*LINE_KEY, F.col("line").cast("binary"))
    )
    earlier_texts = line_texts.toDF("earlier_doc_id", "earlier_line_no", "earlier_line")
    return _checkpoint_and_release(
        pairs.join(earlier_texts, ["earlier_doc_id", "earlier_line_no"])
        .join(line_texts, LINE_KEY)
        .filter(jaccard("line", "earlier_line") >= threshold - TOLERANCE)
        .select(*LINE_KEY)
        .distinct()
    )
