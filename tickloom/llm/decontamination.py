"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed is a mask over consecutive words: positions marked 1 are hashed and positions marked 0 are ignored.
Matching hashes give candidate alignments between a document and a benchmark item, which are verified word by word.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

WORD = r"[\p{L}\p{M}\p{N}]+"
# For any two substitutions in 13 words, at least one of these masks matches six unchanged words.
SEED_MASKS = ("1101111", "110010111")
# For any single substitution in seven words, this mask matches four unchanged words.
SHORT_ITEM_MASK = "11011"
WHOLE_TEXT = ""


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contamination flag, matched benchmark items and overlap length for each document in ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return flag_contamination(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **overlap_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched ``item_ids`` and ``overlap_words`` for each document row.

    ``overlap_words`` is the length of the longest overlap, or 0 for a clean row. Duplicate rows are preserved and rows
    with a null ``doc_id`` are treated as clean. See :func:`benchmark_overlaps` for options and other edge cases.
    """
    overlaps_by_doc = (
        benchmark_overlaps(documents, benchmark, **overlap_options)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap_words").alias("overlap_words"),
        )
    )
    return (
        documents.select("doc_id")
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("overlap_words").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap_words", F.lit(0)).alias("overlap_words"),
        )
    )


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
    min_quoted_words: int = 4,
    max_broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """Find document-item alignments where ``window`` words match with at most ``max_substitutions`` mismatches.

    Returns ``doc_id``, ``item_id`` and the longest matching span per alignment: its zero-based start in both texts
    (``doc_word`` and ``item_word``; the earliest on a tie) and its length, ``overlap_words``. Words are lowercased runs
    of letters and digits, so whitespace and punctuation are ignored.

    Items shorter than ``window`` use their own length as the window, with the substitution limit scaled proportionally
    and rounded down. Items shorter than ``min_quoted_words`` are common in unrelated text, so they only match documents
    with no other words. Items with identical words are each reported. Null or empty texts and rows with a null
    ``doc_id`` never match, duplicate rows count once, and other columns are ignored. Texts may be any length, and empty
    input returns no rows.

    The masks are validated to guarantee that no overlap is missed. Documents are never shuffled: they are scanned once
    per benchmark chunk, and each chunk's seeds (at most roughly ``max_broadcast_seeds``) are broadcast.
    """
    if not masks_are_lossless(masks, window, max_substitutions):
        raise ValueError(
            f"the masks miss some windows of {window} words with {max_substitutions} substitutions"
        )
    get_shared_dir(documents.sparkSession)
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words")
    tokenised_docs = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", words
    )
    items = (
        benchmark.select("item_id", words)
        .filter(F.size("words") > 0)
        .distinct()
        .withColumns(
            {
                "item_key": F.xxhash64("words"),
                "window": F.least(F.size("words"), F.lit(window)),
            }
        )
        .checkpoint()
    )

    def select_masks(length: int) -> Sequence[str]:
        substitutions = length * max_substitutions // window
        mask_sets = masks, [SHORT_ITEM_MASK], ["1" * (length // (substitutions + 1))]
        lossless_masks = next(
            mask_set
            for mask_set in mask_sets
            if masks_are_lossless(mask_set, length, substitutions)
        )
        return (
            lossless_masks if length >= min(min_quoted_words, window) else [WHOLE_TEXT]
        )

    windows_by_mask = {mask: [] for mask in masks}
    seed_count = 1
    for length, word_count in (
        items.groupBy("window").agg(F.sum(F.size("words"))).collect()
    ):
        for mask in select_masks(length):
            windows_by_mask.setdefault(mask, []).append(length)
            seed_count += word_count
    n_chunks = ceil(seed_count / max_broadcast_seeds)
    alignments = (
        _find_candidate_alignments(
            tokenised_docs,
            items.filter(F.pmod("item_key", F.lit(n_chunks)) == chunk),
            windows_by_mask,
        ).checkpoint()
        for chunk in range(n_chunks)
    )

    # A maximal matching span lies between mismatch i and mismatch i + max_mismatches + 1.
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    max_mismatches = (F.col("window") * max_substitutions / window).cast("int")
    mismatches = F.transform(
        "passage", lambda word, i: F.when(word != F.get("words", item_offset + i), i)
    )
    spans = F.transform(
        "stops",
        lambda boundary, i: F.struct(
            (
                boundary
                + 1
                - F.coalesce(F.get("stops", i + max_mismatches + 1), F.size("passage"))
            ).alias("minus_length"),
            (boundary + 1).alias("offset"),
        ),
    )
    length, start = -F.col("longest.minus_length"), item_offset + F.col(
        "longest.offset"
    )
    return (
        reduce(DataFrame.union, alignments)
        .join(F.broadcast(items) if n_chunks == 1 else items, "item_key")
        .withColumn(
            "stops",
            F.concat(
                F.array(F.lit(-1)),
                F.array_compact(mismatches),
                F.array(F.size("passage")),
            ),
        )
        .withColumn("longest", F.explode(F.array(F.array_min(spans))))
        .filter(length >= F.col("window"))
        .select("doc_id", "item_id", start + F.col("shift"), start, length)
        .toDF("doc_id", "item_id", "doc_word", "item_word", "overlap_words")
    )


def masks_are_lossless(
    masks: Sequence[str], window: int, max_substitutions: int
) -> bool:
    """Return whether every combination of substituted positions is avoided by some mask placement in the window."""
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted_positions) for placement in placements)
        for substituted_positions in combinations(range(window), max_substitutions)
    )


def _find_candidate_alignments(
    tokenised_docs: DataFrame,
    items: DataFrame,
    windows_by_mask: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Return each ``shift`` at which a document and an item share a seed, with the aligned document ``passage``.

    ``windows_by_mask`` maps each mask to the item window lengths that use it. Only the first of consecutive hits at the
    same shift is kept, so a phrase repeated n times in a document and m times in an item yields n + m rows, not n * m.
    """
    masks = list(windows_by_mask)
    position = F.col("position")
    shift = F.col("shift")
    prev_seed = F.get(_seed_hashes(position - 1, masks), F.col("mask"))

    def explode_seeds(df: DataFrame) -> DataFrame:
        positions = df.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.array_size("words")))
        )
        return positions.select(
            "*", F.posexplode(_seed_hashes(position, masks)).alias("mask", "seed")
        )

    uses_mask = F.get(
        F.array(
            *(F.col("window").isin(lengths) for lengths in windows_by_mask.values())
        ),
        F.col("mask"),
    )
    item_seeds = (
        explode_seeds(items)
        .filter(uses_mask & F.col("seed").isNotNull())
        .groupBy(
            "seed",
            prev_seed.alias("item_previous"),
            "item_key",
            F.size("words").alias("item_length"),
        )
        .agg(F.collect_set("position").alias("item_positions"))
    )
    passage = F.slice(
        "words",
        F.greatest(shift, F.lit(0)) + 1,
        F.col("item_length") + F.least(shift, F.lit(0)),
    )
    return (
        explode_seeds(tokenised_docs)
        .join(F.broadcast(item_seeds), "seed")
        .filter(F.coalesce(prev_seed != F.col("item_previous"), F.lit(True)))
        .withColumn("item_position", F.explode("item_positions"))
        .withColumn("shift", position - F.col("item_position"))
        .select("doc_id", "item_key", "shift", passage.alias("passage"))
        .distinct()
    )


def _seed_hashes(position: Column, masks: Sequence[str]) -> Column:
    """Return one hash of ``words`` per mask at ``position``, or null where the mask is out of bounds."""

    def hash_seed(mask: str) -> Column:
        if mask == WHOLE_TEXT:
            return F.when(position == 0, F.xxhash64("words"))
        seed_words = [
            F.get("words", position + i) for i, bit in enumerate(mask) if bit == "1"
        ]
        return F.when(
            position.between(0, F.size("words") - len(mask)),
            F.xxhash64(F.lit(masks.index(mask)), *seed_words),
        )

    return F.array(*map(hash_seed, masks))
