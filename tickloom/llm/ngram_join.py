"""Exact Jaccard similarity join on word n-grams, using vertical partitioning.

All n-grams in the corpus are ordered globally, rarest first, and the ordering is partitioned into *fragments*. Each
document's n-gram set is split into one *segment* per fragment. The overlap of two sets is computed independently in
each fragment, and the partial overlaps are summed per pair.

Only candidate pairs that can reach the threshold are verified. A candidate must share an n-gram in the prefixes of
both sets (prefix filter) and pass the length, positional and parity signature filters.

N-grams are identified by a 57-bit hash. For two sets of 1,000 n-grams, the probability that a collision changes the
overlap by one is below 1e-11.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import sizes_to_offsets, run_offsets, materialize_table
from tickloom.llm.components import component_roots

# An n-gram's sort key is the log2 of its document frequency, followed by this many bits of its hash.
HASH_BITS = 57
SIGNATURE_WORDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and task sizing for the join. The sizing options do not affect the result."""

    words: int = 5
    threshold: float = 0.8
    fragment_bits: int = 1
    """Each frequency class in the global ordering is split into ``2 ** fragment_bits`` fragments."""
    block_bytes: int = 4 << 20
    """Target bytes of text that a task converts to n-grams at a time."""
    salt_rows: int = 512
    """An n-gram or set with more candidates than this is salted across multiple tasks."""

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap, whose sizes sum to ``total_size``, meet the threshold."""
        return (
            overlap * self.ratio.denominator
            >= (total_size - overlap) * self.ratio.numerator
        )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its cluster at a Jaccard threshold of 0.85."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return jaccard_components(documents, JoinSettings(words=4, threshold=0.85))


def jaccard_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the component.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than n words forms a single n-gram;
    null, empty and blank texts have no n-grams and never match. Duplicate rows are preserved, different texts with the
    same ``doc_id`` are compared independently, and rows with a null ``doc_id`` are dropped. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.

    The first pass compares each set with a single centre set, which connects a near-duplicate cluster using one pair
    per member. The second pass then only needs to verify the candidate pairs that span different components.
    """
    members, sets = _build_ordered_sets(documents, settings)
    postings = _build_postings(sets)
    star_edges = (
        _verified(_star_pairs(postings, settings), sets, settings)
        .select("node", "neighbour")
        .checkpoint()
    )
    labelled = postings.join(_find_roots(star_edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cross_edges = _verified(
        _cross_component_pairs(labelled, settings), sets, settings
    ).select("node", "neighbour")

    nodes = (
        members.where(F.col("n_shingles") > 0)
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"))
    )
    nodes = nodes.join(
        _find_roots(star_edges.union(cross_edges)), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    nodes = nodes.checkpoint()
    # Checkpoint before each join so that AQE can split partitions skewed by a large component or duplicate group.
    component_ids = (
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    )
    components = (
        nodes.join(component_ids, "root").select("node", "component_id").checkpoint()
    )
    return members.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def jaccard_similarity_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the full join as equivalence classes of identical n-gram sets and all matching pairs of classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest ``doc_id`` with the same set. The
    second has ``class_id``, a larger ``other_class_id``, their ``overlap`` and their ``jaccard`` similarity. Edge cases
    are handled as in :func:`jaccard_components`, and a text with no words forms its own class.
    """
    members, sets = _build_ordered_sets(documents, settings)
    classes = (
        members.where(F.col("n_shingles") > 0)
        .groupBy("node")
        .agg(F.min("doc_id").alias("id"))
        .checkpoint()
    )
    edges = _verified(
        _cross_component_pairs(
            _build_postings(sets).withColumn("root", F.col("node")), settings
        ),
        sets,
        settings,
    )
    class_pairs = edges.join(classes, "node").join(
        classes.toDF("neighbour", "other_id"), "neighbour"
    )
    class_id = F.coalesce("id", "doc_id").alias("class_id")
    return members.join(classes, "node", "left").select(
        "doc_id", "n_shingles", class_id
    ), class_pairs.select(
        F.least("id", "other_id").alias("class_id"),
        F.greatest("id", "other_id").alias("other_class_id"),
        "overlap",
        (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias("jaccard"),
    )


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]

    # Zero-pad short, non-empty texts to the length of one n-gram.
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(words - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)

    ngrams = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for shift in range(words):
        ngrams += hashes[shift : shift + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
        ngrams ^= ngrams >> 32
    spans = pairwise(sizes_to_offsets(word_counts + padding).tolist())
    sorted_ngrams = (
        np.sort(ngrams[start : max(end - words + 1, start)]) for start, end in spans
    )
    return [values[run_offsets(values)[:-1]] for values in sorted_ngrams]


def _build_ordered_sets(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set digest (``node``) and the distinct sets that could match, with n-grams in global order.

    N-grams that occur only once in the corpus sort first and cannot overlap, so they are counted but not stored.
    Sets with too many of them cannot reach the threshold and are pruned.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="doc_id")
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 1
    )
    num_blocks = ceil(total_bytes / settings.block_bytes)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).repartition(num_blocks, "block")
    # Frequencies are counted per cell (hash range), with 2 ** 32 cells per block. Collisions only affect performance.
    cell_width = np.uint64(ceil(2**32 / num_blocks))
    schema = StructType.fromDDL(
        "doc_id long, node binary, size long, shared long, signature array<long>, prefix array<long>, "
        "segments array<array<long>>"
    )
    arrow_schema = to_arrow_schema(schema)
    ratio = settings.ratio

    def build_block_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        frequencies = frequencies.sort_by("part")
        cells = np.append(
            _unpack_binary(frequencies["cells"], np.uint64), np.uint64(2**64 - 1)
        )
        classes = _unpack_binary(frequencies["classes"], np.uint8).astype(np.uint64)
        rows, seen = [], set()
        for doc_id, ngrams in zip(
            block["doc_id"].to_pylist(), _block_ngram_sets(block, settings)
        ):
            node = xxhash.xxh128_digest(
                ngrams if len(ngrams) else f"no words in {doc_id}"
            )
            rows.append({"doc_id": doc_id, "node": node, "size": len(ngrams)})
            doc_cells = ngrams // cell_width
            indices = np.searchsorted(cells, doc_cells)
            shared = np.flatnonzero(cells[indices] == doc_cells)
            overlap_slack = len(shared) - ceil(ratio * len(ngrams))
            if len(shared) and overlap_slack >= 0 and node not in seen:
                seen.add(node)
                keys = np.sort(
                    classes[indices[shared]] << HASH_BITS
                    | ngrams[shared] >> 64 - HASH_BITS
                ).view(np.int64)
                num_bits = 64 * SIGNATURE_WORDS
                rows[-1] |= {
                    "shared": len(keys),
                    "signature": np.packbits(
                        np.bincount(keys % num_bits, minlength=num_bits) % 2
                    ).view(np.int64),
                    "prefix": keys[: overlap_slack + 1],
                    "segments": np.split(
                        keys,
                        run_offsets(keys >> HASH_BITS - settings.fragment_bits)[1:-1],
                    ),
                }
        return pa.Table.from_pylist(rows, arrow_schema)

    frequencies = _frequency_classes(
        blocks, num_blocks, cell_width, settings
    ).repartition(num_blocks, "asker")
    rows = (
        blocks.groupBy("block")
        .cogroup(frequencies.groupBy("asker"))
        .applyInArrow(build_block_sets, schema)
    )
    rows = materialize_table(
        rows.withColumn("row", F.monotonically_increasing_id()), "ngram-sets"
    )
    # Deduplicate across blocks, since each block stores its own copy of a set.
    sets = rows.where(F.col("shared").isNotNull())
    first_rows = materialize_table(
        sets.groupBy("node").agg(F.min("row").alias("row")).select("row"),
        "ngram-firsts",
    )
    members = rows.select("doc_id", "node", F.col("size").alias("n_shingles"))
    return members, sets.join(first_rows, "row", "left_semi")


def _block_ngram_sets(block: pa.Table, settings: JoinSettings) -> list[np.ndarray]:
    return ngram_sets(block["text"].combine_chunks(), settings.words)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` and serialise each slice to bytes."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _frequency_classes(
    blocks: DataFrame, num_parts: int, cell_width: np.uint64, settings: JoinSettings
) -> DataFrame:
    """Return, per block (``asker``), its n-gram cells with a corpus frequency above one and their frequency classes.

    Each block pre-aggregates its counts per cell and sends them to the partition (``part``) that owns the cell range.
    Even a very frequent n-gram therefore produces only one entry per block, and no postings are shuffled.
    """

    def count_block_cells(block: pa.Table) -> pa.Table:
        cells = (
            np.sort(np.concatenate(_block_ngram_sets(block, settings))) // cell_width
        )
        runs = run_offsets(cells)
        cells = cells[runs[:-1]]
        offsets = run_offsets(cells >> 32)
        return pa.table(
            {
                "part": (cells[offsets[:-1]] >> 32).astype(np.int64),
                "asker": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "cells": _pack_binary(cells.astype(np.uint32), offsets),
                "counts": _pack_binary(np.diff(runs).astype(np.uint32), offsets),
            }
        )

    def merge_cell_counts(partials: pa.Table) -> pa.Table:
        part = partials["part"][0].as_py()
        cells = _unpack_binary(partials["cells"], np.uint32)
        cell_indices = np.unique(cells, return_inverse=True)[1]
        frequencies = np.bincount(
            cell_indices, _unpack_binary(partials["counts"], np.uint32)
        )[cell_indices]
        repeated = np.flatnonzero(frequencies > 1)
        input_offsets = sizes_to_offsets(
            pc.binary_length(partials["cells"]).to_numpy() // cells.itemsize
        )
        offsets = np.searchsorted(repeated, input_offsets)
        columns = {
            "cells": _pack_binary(
                cells[repeated].astype(np.uint64) | np.uint64(part << 32), offsets
            ),
            "classes": _pack_binary(
                np.log2(frequencies[repeated]).astype(np.uint8), offsets
            ),
        }
        return pa.table(
            {"part": partials["part"], "asker": partials["asker"]} | columns
        ).filter(np.diff(offsets) > 0)

    return (
        blocks.groupBy("block")
        .applyInArrow(
            count_block_cells, "part long, asker long, cells binary, counts binary"
        )
        .repartition(num_parts, "part")
        .groupBy("part")
        .applyInArrow(
            merge_cell_counts, "part long, asker long, cells binary, classes binary"
        )
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per prefix n-gram of each set, with ``rest`` counting the n-grams from that position on."""
    parity_cols = (
        F.col("signature")[i].alias(f"parity_{i}") for i in range(SIGNATURE_WORDS)
    )
    postings = sets.select(
        "node",
        "size",
        "shared",
        *parity_cols,
        F.posexplode("prefix").alias("place", "ngram"),
    )
    return postings.withColumn("rest", F.col("shared") - F.col("place")).drop("place")


def _candidate_filter(settings: JoinSettings) -> Column:
    """Check whether a posting and ``other`` can reach the threshold, assuming this is their first common n-gram."""
    # Each differing signature bit implies at least one n-gram in the symmetric difference of the sets.
    parity_diffs = (
        F.col(f"parity_{i}").bitwiseXOR(F.col(f"other.parity_{i}"))
        for i in range(SIGNATURE_WORDS)
    )
    max_overlap = F.shiftright(
        F.col("shared")
        + F.col("other.shared")
        - reduce(add, map(F.bit_count, parity_diffs)),
        1,
    )
    return settings.is_reached(
        F.least("rest", "other.rest", max_overlap), F.col("size") + F.col("other.size")
    )


def _star_pairs(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair each set with at most one centre: the candidate with the highest fraction of shared n-grams."""
    entry = F.struct(
        (F.col("shared") / F.col("size")).alias("centrality"),
        *postings.drop("ngram").columns,
    )
    centres = postings.groupBy("ngram").agg(
        F.max(entry).alias("other"), F.count("*").alias("length")
    )
    return (
        postings.join(centres.where(F.col("length") > 1).checkpoint(), "ngram")
        .where((F.col("node") != F.col("other.node")) & _candidate_filter(settings))
        .groupBy("node", "size")
        .agg(
            F.max(F.struct("other.centrality", "other.node", "other.size")).alias(
                "other"
            )
        )
        .select(
            "node",
            F.col("other.node").alias("neighbour"),
            (F.col("size") + F.col("other.size")).alias("sizes"),
        )
    )


def _cross_component_pairs(postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return all candidate pairs whose sets have different ``root`` values.

    At least one set in each pair is outside the largest component in the n-gram's posting list, so only those sets
    need to probe for matches.
    """
    postings = postings.checkpoint()
    ngram_stats = (
        postings.groupBy("ngram", "root")
        .count()
        .groupBy("ngram")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("length"),
        )
        .where(F.col("largest.count") < F.col("length"))
        .withColumn("salts", F.ceil(F.col("length") / settings.salt_rows))
        .select("ngram", F.col("largest.root").alias("main"), "salts")
    )
    candidate_postings = postings.join(ngram_stats.checkpoint(), "ngram").checkpoint()
    probe_postings = candidate_postings.where(F.col("root") != F.col("main")).select(
        "ngram",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        F.struct(*postings.drop("ngram").columns).alias("other"),
    )
    is_canonical_pair = (F.col("root") == F.col("main")) | (
        F.col("root") < F.col("other.root")
    )
    return (
        candidate_postings.withColumn(
            "salt", F.pmod(F.xxhash64("node"), F.col("salts"))
        )
        .join(probe_postings.hint("merge"), ["ngram", "salt"])
        .where(is_canonical_pair & _candidate_filter(settings))
        .select(
            F.greatest("node", "other.node").alias("node"),
            F.least("node", "other.node").alias("neighbour"),
            (F.col("size") + F.col("other.size")).alias("sizes"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``overlap`` computed per fragment and summed."""
    pairs = pairs.checkpoint()
    endpoints = pairs.select(F.explode(F.array("node", "neighbour")).alias("node"))
    salt_counts = endpoints.groupBy("node").agg(
        F.ceil(F.count("*") / settings.salt_rows).alias("salts")
    )
    salt_counts = materialize_table(salt_counts, "ngram-salts")
    segments = (
        sets.join(salt_counts, "node")
        .select("node", "salts", F.explode("segments").alias("segment"))
        .select(
            "node",
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
            F.shiftright(F.col("segment")[0], HASH_BITS - settings.fragment_bits).alias(
                "fragment"
            ),
            "segment",
        )
        .hint("merge")
    )
    salted_pairs = (
        pairs.join(salt_counts, "node")
        .join(salt_counts.toDF("neighbour", "other_salts"), "neighbour")
        .withColumn("salt", F.pmod(F.xxhash64("neighbour"), F.col("salts")))
        .withColumn("other_salt", F.pmod(F.xxhash64("node"), F.col("other_salts")))
    )
    neighbour_join_keys = ["neighbour", "other_salt", "fragment"]
    return (
        salted_pairs.join(segments, ["node", "salt"])
        .join(segments.toDF(*neighbour_join_keys, "other_segment"), neighbour_join_keys)
        .withColumn(
            "partial_overlap", F.size(F.array_intersect("segment", "other_segment"))
        )
        .groupBy("node", "neighbour", "sizes")
        .agg(F.sum("partial_overlap").alias("overlap"))
        .where(settings.is_reached(F.col("overlap"), F.col("sizes")))
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
        "node", "neighbour"
    ).alias("neighbour")
    return component_roots(edges.select(*endpoints).distinct())
