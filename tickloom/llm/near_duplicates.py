"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Each 64-bit fingerprint is split into blocks. By the pigeonhole principle, two fingerprints within distance d match in
all but at most d blocks. Joining on every combination of that many blocks therefore finds all candidate pairs, which
are then verified by their exact Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.components import component_roots
from tickloom.runtime import get_shared_dir

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ``doc_id`` in its near-duplicate cluster."""
    return simhash_components(spark.read.parquet(f"{data_dir}/documents.parquet"))


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_blocks: int = 3,
    bucket_rows: int = 512,
) -> DataFrame:
    """Cluster documents into connected components by SimHash distance.

    Returns ``doc_id``, the hex ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the component.
    Documents match when their fingerprints differ in at most ``max_distance`` bits. Null, empty and blank texts have
    fingerprint zero and are matched as usual. Duplicate rows are preserved, rows with a null ``doc_id`` are dropped,
    and other columns are ignored. Text length is unlimited, and empty input returns no rows.

    Fingerprints are split into ``max_distance + key_blocks`` blocks, of which ``key_blocks`` form a join key. A higher
    value produces more keys but fewer false-positive candidates. Only buckets of at most ``bucket_rows`` fingerprints
    are compared pairwise. Neither setting affects the result.
    """
    if bucket_rows < 2**max_distance:
        raise ValueError("bucket_rows must be at least 2 ** max_distance")
    get_shared_dir(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    fingerprints = (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", simhash_udf(F.col("text").cast("binary")).alias("bits"))
        .checkpoint()
    )
    # Exact duplicates share a fingerprint, so they collapse into a single graph node.
    nodes = fingerprints.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = component_roots(
        _find_near_duplicate_pairs(nodes, max_distance, key_blocks, bucket_rows)
    )
    components = nodes.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id")
    )
    return fingerprints.join(components, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Text is split on ASCII
    whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _key_masks(base_mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Return masks extending ``base_mask`` so that near duplicates matching on it also match on at least one mask."""
    free_bits = [1 << bit for bit in range(64) if not base_mask >> bit & 1]
    count = max_distance + key_blocks
    blocks = [
        sum(free_bits[len(free_bits) * i // count : len(free_bits) * (i + 1) // count])
        for i in range(count)
    ]
    return [
        ((base_mask | sum(selected)) + 2**63) % 2**64 - 2**63
        for selected in combinations(blocks, key_blocks)
    ]


def _find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, key_blocks: int, bucket_rows: int
) -> DataFrame:
    """Return all pairs within Hamming distance ``max_distance``, as ``node`` and a smaller ``neighbour``.

    Oversized buckets are split again by applying the pigeonhole principle to the bits outside their key. Each split
    fixes more bits and the fingerprints in a bucket are distinct, so a few splits bring any bucket within the limit.
    """
    masks = F.lit(_key_masks(0, max_distance, key_blocks)).cast("array<long>")
    entries = nodes.withColumn("mask", F.explode(masks))
    candidates = None
    while True:
        entries = entries.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
        bucket_sizes = (
            entries.groupBy("mask", "key")
            .count()
            .filter(F.col("count") > 1)
            .checkpoint()
        )
        bucketed = entries.join(bucket_sizes, ["mask", "key"]).checkpoint()
        small_buckets = bucketed.filter(F.col("count") <= bucket_rows).select(
            "mask", "key", "node", "bits"
        )
        candidates = (
            small_buckets
            if candidates is None
            else candidates.unionByName(small_buckets)
        )

        skewed_masks = (
            bucket_sizes.filter(F.col("count") > bucket_rows)
            .select("mask")
            .distinct()
            .collect()
        )
        if not skewed_masks:
            break
        splits = [
            (mask, finer_mask)
            for (mask,) in skewed_masks
            for finer_mask in _key_masks(mask, max_distance, 1)
        ]
        entries = (
            bucketed.filter(F.col("count") > bucket_rows)
            .join(
                F.broadcast(
                    nodes.sparkSession.createDataFrame(splits, "mask long, finer long")
                ),
                "mask",
            )
            .select("node", "bits", F.col("finer").alias("mask"))
            .distinct()
        )

    return (
        candidates.join(
            candidates.toDF("mask", "key", "neighbour", "other_bits"), ["mask", "key"]
        )
        .filter(F.col("neighbour") < F.col("node"))
        .filter(
            F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_distance
        )
        .select("node", "neighbour")
        .distinct()
    )
