"""Align the output of two tokenizers on the same text, for cross-tokenizer distillation.

Where the tokenizers agree, their end offsets match along a diagonal: A's token i ends at the same offset as B's token
i + shift. A galloping search skips each such run. The mismatched group that follows is aligned with a two-pointer
merge, which gives the shift of the next diagonal.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    WorkerCache,
    to_list_array,
    bounded_batches,
    sizes_to_offsets,
    run_offsets,
    materialize_table,
)

ALIGNMENT_ARRAYS = (
    "a_ids",
    "b_ids",
    "a_group_ends",
    "b_group_ends",
    "a_links",
    "b_links",
)

BATCH_BYTES = 1 << 20
REMEMBERED_BYTES = 6 << 20
MIN_WORDS_PER_CALL = 32
WORDS_PER_LANE = 48
ID_BITS = 22

# A space after a visible ASCII character starts a new token in both tokenizers, regardless of context.
_SPACE, _LAST_VISIBLE = ord(" "), ord("~")


def document_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment and link frequency statistics for a byte-level and a SentencePiece tokenizer."""
    model_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return build_alignment_report(
        documents_df, model_dir / "byte_bpe_50k.json", model_dir / "piece_bpe_32k.model"
    )


@dataclass(frozen=True)
class BatchReducer:
    """A map-side reduction applied to each batch of alignments, and its output schema."""

    apply: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


IDENTITY_REDUCER = BatchReducer(
    lambda batch: batch,
    "doc_id long, " + ", ".join(f"{name} array<int>" for name in ALIGNMENT_ARRAYS),
)


def align_tokens(
    documents_df: DataFrame,
    byte_level_path: str | Path,
    spm_path: str | Path,
    keep: BatchReducer = IDENTITY_REDUCER,
) -> DataFrame:
    """Tokenize each space-prefixed text with a byte-level BPE (A) and a SentencePiece BPE (B), and align the tokens.

    Shared token boundaries split ``a_ids`` and ``b_ids`` into groups; ``a_group_ends`` and ``b_group_ends`` hold the
    cumulative token count at the end of each group. ``a_links`` and ``b_links`` hold, in order, the indices of every
    token pair with overlapping byte ranges. These arrays are ten times the size of the text, so ``keep`` can reduce
    them within the same task.

    Special token strings are treated as plain text. Null and empty texts, and texts that do not round-trip byte for
    byte through both tokenizers, produce empty arrays. Every row gets a result, including duplicates and rows with a
    null ``doc_id``. Long texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    models = Path(byte_level_path).read_bytes(), Path(spm_path).read_bytes()
    encoder_cache = WorkerCache(documents_df.sparkSession, WordEncoder, *models)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            arrays = _align_texts(batch["text"], encoder_cache.get())
            yield keep.apply(
                pa.record_batch(
                    [batch["doc_id"], *arrays], ["doc_id", *ALIGNMENT_ARRAYS]
                )
            )

    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(
        ""
    )
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), prefixed_text.cast("binary").alias("text")
    )
    return texts_df.mapInArrow(align_batches, keep.schema)


def build_alignment_report(
    documents_df: DataFrame,
    byte_level_path: str | Path,
    spm_path: str | Path,
    broadcast_pairs: int = 1_000_000,
) -> DataFrame:
    """Return token, group and link counts and a digest of the groups for each row of :func:`align_tokens`.

    The document frequency of a token ID pair is the number of rows that link it. ``count_sum`` sums this frequency
    over a row's links, and ``n_best`` counts the links with the highest frequency for their A token ID, including
    ties. Rows without tokens get zero counts and an empty digest.

    The ``broadcast_pairs`` most frequent pairs use a broadcast join. The remaining pairs cannot be hot keys and use a
    shuffle join. This setting does not affect the result.
    """
    summaries_df = align_tokens(
        documents_df, byte_level_path, spm_path, _SUMMARY_REDUCER
    )
    summaries_df = materialize_table(
        summaries_df.withColumn("row", F.monotonically_increasing_id()), "alignments"
    )

    a_id_window = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts_df = (
        summaries_df.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .count()
        .withColumn("is_best", F.col("count") == F.max("count").over(a_id_window))
        .checkpoint()
    )
    links_df = summaries_df.select(
        "row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")
    )
    if counts_df.count() <= broadcast_pairs:
        joined_df = links_df.join(F.broadcast(counts_df), "pair")
    else:
        top_pairs_df = F.broadcast(
            counts_df.orderBy(F.desc("count"), "pair")
            .limit(broadcast_pairs)
            .checkpoint()
        )
        rare_links_df = links_df.join(top_pairs_df, "pair", "left_anti")
        joined_df = links_df.join(top_pairs_df, "pair").unionByName(
            rare_links_df.join(counts_df.hint("merge"), "pair")
        )

    totals_df = joined_df.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return (
        summaries_df.join(totals_df, "row", "left")
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
        .fillna(0, ["n_best", "count_sum"])
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ID-to-bytes lookup table and its encoding function for space-prefixed texts."""

    token_bytes: pa.BinaryArray
    encode: Callable[[list[str]], list[list[int]]]

    def __post_init__(self) -> None:
        if len(self.token_bytes) > 1 << ID_BITS:
            raise ValueError(f"A tokenizer may have {1 << ID_BITS} ids at most.")
        if pc.any(pc.match_substring_regex(self.token_bytes, "[!-~] ")).as_py():
            raise ValueError(
                "Tokenizers whose tokens span several words are not supported."
            )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a sequence."""
        return np.cumsum(
            pc.binary_length(self.token_bytes).to_numpy()[ids], dtype=np.int32
        )

    def encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Return the token IDs of each word, or null for words that do not round-trip."""
        # Encode words in chunks, ending a chunk at any word whose last token could merge with the next word.
        is_end = [
            not _SPACE < word[-1] <= _LAST_VISIBLE or i % MIN_WORDS_PER_CALL == 0
            for i, word in enumerate(words)
        ]
        boundaries = [0, *np.flatnonzero(is_end[:-1]) + 1, len(words)]
        chunks = [
            b"".join(words[start:end]).decode(errors="replace")
            for start, end in pairwise(boundaries)
        ]
        ids = np.fromiter(chain.from_iterable(self.encode(chunks)), np.int32)
        if _flatten_bytes(self.token_bytes.take(ids))[0].tobytes() == b"".join(words):
            return to_list_array(
                ids,
                np.searchsorted(
                    self.ends(ids), sizes_to_offsets([*map(len, words)]), "right"
                ),
            )
        if len(words) == 1:
            return pa.nulls(1, pa.list_(pa.int32()))
        middle = len(words) // 2
        return pa.concat_arrays(
            [self.encode_words(words[:middle]), self.encode_words(words[middle:])]
        )


def load_byte_level_vocabulary(model: bytes) -> Vocabulary:
    """Load a byte-level BPE from JSON, which stores printable bytes as is and remaps the rest starting at U+0100."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    tokens = (
        tokenizer.id_to_token(token_id).translate(byte_decoder)
        for token_id in range(tokenizer.get_vocab_size())
    )
    return Vocabulary(
        pa.array(
            [token.encode("latin-1", errors="replace") for token in tokens], pa.binary()
        ),
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
    )


def load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    """Load a SentencePiece model, which adds a dummy prefix space and stores spaces as U+2581 and bytes as <0xHH>."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in processor.id_to_piece(list(range(processor.get_piece_size())))
    ]
    prefix_length = len(processor.encode("a"))

    def encode(texts: list[str]) -> list[list[int]]:
        # Prepend a placeholder word to absorb the dummy prefix, so even a single space keeps its token.
        return [
            ids[prefix_length:]
            for ids in processor.encode(["a" + text for text in texts], num_threads=1)
        ]

    return Vocabulary(pa.array(pieces, pa.binary()), encode)


class WordEncoder:
    """Encodes words with both tokenizers, using a size-bounded LFU cache because most words recur."""

    def __init__(self, byte_level_model: bytes, spm_model: bytes) -> None:
        self.vocabularies = load_byte_level_vocabulary(
            byte_level_model
        ), load_sentencepiece_vocabulary(spm_model)
        self.numbers: dict[bytes, int] = {}
        self.sizes, self.uses = np.zeros((2, 0), np.int64)
        self.ids = [pa.array([], pa.list_(pa.int32()))] * 2

    def encode(self, words: pa.BinaryArray) -> list[pa.ListArray]:
        """Return each word's token IDs per vocabulary, with null for words that do not round-trip."""
        if self.sizes.sum() > REMEMBERED_BYTES:
            self._forget_rare_words()
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self.numbers.get, unique_words, repeat(-1)), np.int64, len(unique_words)
        )
        if misses := unique_words[cache_indices < 0].tolist():
            self.ids = [
                pa.concat_arrays([ids, vocab.encode_words(misses)])
                for ids, vocab in zip(self.ids, self.vocabularies)
            ]
            cache_indices[cache_indices < 0] = np.arange(len(misses)) + len(
                self.numbers
            )
            self.numbers.update(zip(misses, count(len(self.numbers))))
            self.sizes, self.uses = np.append(self.sizes, [*map(len, misses)]), np.pad(
                self.uses, (0, len(misses))
            )
        self.uses[cache_indices] += 1
        return [ids.take(cache_indices).take(dict_encoded.indices) for ids in self.ids]

    def _forget_rare_words(self) -> None:
        frequency_order = np.argsort(-self.uses, kind="stable")
        retained = np.sort(
            frequency_order[
                np.cumsum(self.sizes[frequency_order]) <= 2 * REMEMBERED_BYTES // 3
            ]
        )
        self.numbers = dict(zip(np.fromiter(self.numbers, object)[retained], count()))
        self.sizes, self.uses, self.ids = (
            self.sizes[retained],
            self.uses[retained],
            [ids.take(retained) for ids in self.ids],
        )


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets into that buffer."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at boundaries that both tokenizers guarantee, and return the words and each text's word offset."""
    data, offsets = _flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == _SPACE) & (data[:-1] > _SPACE) & (data[:-1] <= _LAST_VISIBLE)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets)


def _align_texts(texts: pa.BinaryArray, encoder: WordEncoder) -> list[pa.ListArray]:
    """Compute the ``ALIGNMENT_ARRAYS`` columns for a batch of texts."""
    words, text_offsets = _split_words(texts)
    a_encoded, b_encoded = encoder.encode(words)
    if a_encoded.null_count or b_encoded.null_count:
        null_cumsum = sizes_to_offsets(
            pc.or_(a_encoded.is_null(), b_encoded.is_null()).to_numpy(
                zero_copy_only=False
            )
        )
        is_valid = np.diff(null_cumsum[text_offsets]) == 0
        word_counts = np.diff(text_offsets)
        a_encoded, b_encoded = (
            encoded.filter(np.repeat(is_valid, word_counts))
            for encoded in (a_encoded, b_encoded)
        )
        text_offsets = sizes_to_offsets(word_counts * is_valid)
    a_ids = a_encoded.flatten().to_numpy()
    b_ids = b_encoded.flatten().to_numpy()
    a_offsets = a_encoded.offsets.to_numpy()
    b_offsets = b_encoded.offsets.to_numpy()

    lane_bounds = np.append(
        np.arange(0, len(a_encoded), WORDS_PER_LANE), len(a_encoded)
    )
    a_ends, b_ends = (
        vocab.ends(ids) for vocab, ids in zip(encoder.vocabularies, (a_ids, b_ids))
    )
    a_last, b_last, a_links, b_links = align_token_offsets(
        a_ends, b_ends, a_offsets[lane_bounds], b_offsets[lane_bounds]
    )

    a_starts = a_offsets[text_offsets]
    b_starts = b_offsets[text_offsets]
    group_offsets = np.searchsorted(a_last, a_starts)
    link_offsets = np.searchsorted(a_links, a_starts)

    def to_text_positions(
        positions: np.ndarray, text_starts: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        return to_list_array(
            positions.astype(np.int32) - np.repeat(text_starts[:-1], np.diff(offsets)),
            offsets,
        )

    return [
        to_list_array(a_ids, a_starts),
        to_list_array(b_ids, b_starts),
        to_text_positions(a_last + 1, a_starts, group_offsets),
        to_text_positions(b_last + 1, b_starts, group_offsets),
        to_text_positions(a_links, a_starts, link_offsets),
        to_text_positions(b_links, b_starts, link_offsets),
    ]


def align_token_offsets(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each group's last A and B tokens, and of each link's A and B tokens.

    ``a_bounds`` and ``b_bounds`` are the token offsets of known group boundaries, starting at 0 and ending at the
    array lengths. The lanes between these boundaries are independent, so each step is vectorised across them.
    """
    cursor = a_bounds[:-1].astype(np.int64)
    shift = (b_bounds - a_bounds)[:-1].astype(np.int64)
    stop = a_bounds[1:]
    a_is_group_end = np.ones(len(a_ends), bool)
    b_is_group_end = np.ones(len(b_ends), bool)
    inner_links = [np.empty((2, 0), np.int64)]
    while len(cursor):
        cursor = _find_diagonal_end(a_ends, b_ends, cursor, shift, stop)
        is_active = cursor < stop
        cursor = cursor[is_active]
        shift = shift[is_active]
        stop = stop[is_active]

        # Within a mismatched group, advance the side whose token ends first until the end offsets match.
        lanes = np.arange(len(cursor))
        i = cursor.copy()
        j = cursor + shift
        end_diff = a_ends[i] - b_ends[j]
        while len(lanes):
            inner_links.append(np.stack([i, j]))
            a_is_group_end[i], b_is_group_end[j] = end_diff > 0, end_diff < 0
            i, j = i + (end_diff < 0), j + (end_diff > 0)
            cursor[lanes], shift[lanes] = i + 1, j - i
            end_diff = a_ends[i] - b_ends[j]
            unaligned = np.flatnonzero(end_diff)
            lanes = lanes[unaligned]
            i = i[unaligned]
            j = j[unaligned]
            end_diff = end_diff[unaligned]

    # Between consecutive links, i + j increases by one within a group and by two across a group boundary.
    last_indices = np.stack(
        [np.flatnonzero(a_is_group_end), np.flatnonzero(b_is_group_end)]
    )
    i, j = np.concatenate([last_indices, *inner_links], axis=1)
    link_indices = i + j - sizes_to_offsets(a_is_group_end)[i]
    a_links, b_links = np.empty((2, len(link_indices)), np.int32)
    a_links[link_indices], b_links[link_indices] = i, j
    return last_indices[0], last_indices[1], a_links, b_links


def _find_diagonal_end(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    cursor: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return each lane's first diagonal mismatch at or after ``cursor``, or at least ``stop`` if there is none.

    Each probe compares its entire range, because two mismatched groups can cancel out and return to the same diagonal.
    """
    cursor, lanes, width = cursor.copy(), np.arange(len(cursor)), 2
    while len(lanes):
        probe_indices = cursor[lanes] + np.arange(width)[:, None]
        is_match = a_ends.take(probe_indices, mode="clip") == b_ends.take(
            probe_indices + shift[lanes], mode="clip"
        )
        run_lengths = np.logical_and.accumulate(is_match).sum(axis=0)
        cursor[lanes] += run_lengths
        lanes = lanes[(run_lengths == width) & (cursor[lanes] < stop[lanes])]
        width = 2 * width
    return cursor


def _flat_positions(alignments: pa.RecordBatch, side: str, name: str) -> np.ndarray:
    """Convert one side's text-relative token positions to a flat array of batch-relative positions."""
    positions = alignments[f"{side}_{name}"]
    text_starts = alignments[f"{side}_ids"].offsets.to_numpy()[:-1]
    return positions.flatten().to_numpy() + np.repeat(
        text_starts.astype(np.int64), positions.value_lengths().to_numpy()
    )


def _group_digests(alignments: pa.RecordBatch) -> list[str]:
    """Return the SHA-256 digest of each text's groups, serialised as ``a1,a2|b1;a3|b2,b3``."""
    a_ids, b_ids = (
        alignments[name].flatten().to_numpy() for name in ("a_ids", "b_ids")
    )
    a_ends, b_ends = (_flat_positions(alignments, side, "group_ends") for side in "ab")
    a_starts = np.append(0, a_ends)[:-1]
    b_starts = np.append(0, b_ends)[:-1]

    # Each token indexes into a lookup table of every ID suffixed with each of the three separators.
    lookup_indices = np.empty(len(a_ids) + len(b_ids), np.int32)
    lookup_indices[np.arange(len(a_ids)) + np.repeat(b_starts, a_ends - a_starts)] = (
        a_ids
    )
    lookup_indices[np.arange(len(b_ids)) + np.repeat(a_ends, b_ends - b_starts)] = b_ids
    id_strings = pa.array(np.arange(lookup_indices.max(initial=0) + 1)).cast(
        pa.string()
    )
    lookup_indices[a_ends + b_starts - 1] += len(id_strings)
    lookup_indices[a_ends + b_ends - 1] += 2 * len(id_strings)
    lookup_table = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, separator, "") for separator in ",|;"]
    )

    serialised, offsets = _flatten_bytes(
        lookup_table.cast(pa.large_binary()).take(lookup_indices)
    )
    bounds = offsets[
        alignments["a_ids"].offsets.to_numpy() + alignments["b_ids"].offsets.to_numpy()
    ].tolist()
    payloads = (serialised[start:end] for start, end in pairwise(bounds))
    return [
        hashlib.sha256(payload[:-1]).hexdigest() if len(payload) else ""
        for payload in payloads
    ]


def _summarise(alignments: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's counts, digest, distinct linked token ID ``pairs`` and their occurrence counts (``times``)."""
    a_linked_ids, b_linked_ids = (
        alignments[f"{side}_ids"]
        .flatten()
        .to_numpy()[_flat_positions(alignments, side, "links")]
        for side in "ab"
    )
    text_indices = alignments["a_links"].value_parent_indices().to_numpy()
    packed_keys = np.sort(
        (text_indices << ID_BITS | a_linked_ids) << ID_BITS | b_linked_ids
    )
    run_bounds = run_offsets(packed_keys)
    offsets = np.searchsorted(run_bounds, alignments["a_links"].offsets.to_numpy())
    count_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_group_ends",
        "n_links": "a_links",
    }
    return pa.record_batch(
        {
            "doc_id": alignments["doc_id"],
            **{
                count_col: alignments[name].value_lengths().cast(pa.int64())
                for count_col, name in count_cols.items()
            },
            "groups_sha256": _group_digests(alignments),
            "pairs": to_list_array(
                packed_keys[run_bounds[:-1]] & (1 << 2 * ID_BITS) - 1, offsets
            ),
            "times": to_list_array(np.diff(run_bounds).astype(np.int32), offsets),
        }
    )


_SUMMARY_REDUCER = BatchReducer(
    _summarise,
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>",
)
