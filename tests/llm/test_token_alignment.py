"""Test token alignment against full-text encoding and a brute-force comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.llm import token_alignment
from tickloom.llm.token_alignment import (
    align_tokens,
    build_alignment_report,
    document_alignments,
    align_token_offsets,
)

# Synthetic texts covering common failure cases in tokenization and word splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a",
    "plain words here",
    "plain words here",
    "  two  spaces   and a tail  ",
    "tab\t and\n\n line \n",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "has ▁ the space mark",
    "▁",
    "café été   x　 y",
    "\U0001f600\U0001f9d1‍\U0001f680 日本語 �",
    "it's we 'll don 't",
    "nul \x00 and \x1c \x85 \r\n end;\r ",
    "1234567890 3.14",
    "x" * 5000,
    " " * 70 + "indented",
    "many words " * 60_000,
]


@pytest.fixture(scope="module")
def paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def find_overlapping_tokens(a_ends, b_ends):
    """Return the sorted index pairs of tokens whose byte ranges overlap."""
    return sorted(
        {
            (bisect_right(a_ends, byte), bisect_right(b_ends, byte))
            for byte in range(max(a_ends, default=0))
        }
    )


def reference_alignments(texts, paths):
    a_tokenizer = Tokenizer.from_file(paths[0])
    b_tokenizer = SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True
    for text in texts:
        a_ids = (
            a_tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        )
        b_ids = b_tokenizer.encode(text or "")
        pieces = [
            (
                bytes([int(piece[1:5], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(b_tokenizer.id_to_piece, b_ids)
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            yield [], [], [], [], []
            continue
        a_ends, b_ends = list(
            accumulate(len(a_tokenizer.id_to_token(i)) for i in a_ids)
        ), list(accumulate(map(len, pieces)))
        shared_ends = sorted(set(a_ends) & set(b_ends))
        yield a_ids, b_ids, *(
            [bisect_right(ends, end) for end in shared_ends]
            for ends in (a_ends, b_ends)
        ), find_overlapping_tokens(a_ends, b_ends)


def reference_report(rows, paths):
    alignments = list(reference_alignments([text for _, text in rows], paths))
    pairs_per_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, _, _, links in alignments
    ]
    doc_counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a_ids, b_ids, a_bounds, b_bounds, _), pairs in zip(
        rows, alignments, pairs_per_doc
    ):
        token_groups = (
            [",".join(map(str, ids[i:j])) for i, j in pairwise([0, *bounds])]
            for ids, bounds in ((a_ids, a_bounds), (b_ids, b_bounds))
        )
        serialised = ";".join(map("|".join, zip(*token_groups)))
        n_best = sum(doc_counts[p] == max_counts[p[0]] for p in pairs)
        count_sum = sum(doc_counts[p] for p in pairs)
        digest = serialised and hashlib.sha256(serialised.encode()).hexdigest()
        yield doc_id, len(a_ids), len(b_ids), len(a_bounds), len(
            pairs
        ), n_best, count_sum, digest


@given(st.lists(st.sampled_from(["a", "b", "ab", "ab", "ab", "ab|"]), max_size=80))
def test_skip_optimisation_finds_all_groups_and_links(markers):
    markers = [*markers, "ab|"]
    a_ends, b_ends, text_ends = (
        [n for n, marker in enumerate(markers, 1) if kind in marker] for kind in "ab|"
    )
    a_bounds, b_bounds = (
        np.searchsorted(ends, [0, *text_ends], "right") for ends in (a_ends, b_ends)
    )
    a_last_idx, b_last_idx, a_links, b_links = align_token_offsets(
        np.array(a_ends), np.array(b_ends), a_bounds, b_bounds
    )
    assert (
        [a_ends[i] for i in a_last_idx]
        == [b_ends[j] for j in b_last_idx]
        == sorted(set(a_ends) & set(b_ends))
    )
    assert list(zip(a_links, b_links)) == find_overlapping_tokens(a_ends, b_ends)


def test_groups_that_return_to_the_same_diagonal_are_not_skipped():
    a_ends = np.array([1, 2, 3, 4, 6, 7, 8])
    b_ends = np.array([1, 2, 4, 5, 6, 7, 8])
    bounds = np.array([0, 7])
    a_last_idx, b_last_idx, *_ = align_token_offsets(a_ends, b_ends, bounds, bounds)
    assert (a_last_idx.tolist(), b_last_idx.tolist()) == (
        [0, 1, 3, 4, 5, 6],
        [0, 1, 2, 4, 5, 6],
    )


def test_encodes_trailing_space_when_it_is_the_only_uncached_word(paths):
    encoder = token_alignment.WordEncoder(*(Path(path).read_bytes() for path in paths))
    assert [len(ids.flatten()) for ids in encoder.encode(pa.array([b" "]))] == [1, 1]


def test_cache_eviction_preserves_token_ids(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_BYTES", 600)
    encoder = token_alignment.WordEncoder(*(Path(path).read_bytes() for path in paths))
    rng = np.random.default_rng(0)
    for _ in range(20):
        words = [f" word{rank}".encode() for rank in rng.zipf(1.3, 80)]
        assert encoder.encode(pa.array(words)) == [
            vocab.encode_words(words) for vocab in encoder.vocabularies
        ]
        assert len(encoder.numbers) < 200


def test_fuzzed_text_alignments_match_full_text_encoding(paths):
    rng = np.random.default_rng(1)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "a",
        "word",
        "'s",
        ".",
        "7",
        "\u00a0",
        "\u00e9",
        "\u65e5",
        "\x7f",
        "<s>",
    ]
    texts = [
        "".join(rng.choice(fragments, rng.integers(1, 12))) + "\u2581" * (i % 50 == 0)
        for i in range(3000)
    ]
    encoder = token_alignment.WordEncoder(*(Path(path).read_bytes() for path in paths))
    actual = []
    for start in range(0, len(texts), 10):
        prefixed_batch = pa.array(
            [f" {text}".encode() for text in texts[start : start + 10]]
        )
        arrays = (
            array.to_pylist()
            for array in token_alignment._align_texts(prefixed_batch, encoder)
        )
        actual += [(*row[:4], list(zip(*row[4:]))) for row in zip(*arrays)]
    assert actual == list(reference_alignments(texts, paths))


def test_edge_case_alignments_match_full_text_encoding(spark, paths):
    documents_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS)), "doc_id long, text string"
    ).coalesce(2)
    actual = [
        (*row[1:5], list(zip(*row[5:])))
        for row in sorted(align_tokens(documents_df, *paths).collect())
    ]
    assert actual == list(reference_alignments(EDGE_CASE_TEXTS, paths))


@pytest.mark.parametrize("broadcast_pairs", [5, 100_000])
def test_report_handles_duplicates_null_ids_and_column_name_collisions(
    spark, paths, broadcast_pairs
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (5, "plain words here"),
        (5, "other words"),
        (None, "words here"),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS row", "2 AS n_a"
    )
    actual = build_alignment_report(documents_df, *paths, broadcast_pairs).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_report(rows, paths))


def test_corpus_report_matches_reference(spark, shared_tables, corpus, paths):
    actual = document_alignments(spark, shared_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_report(list(corpus.items()), paths)
    )


def test_empty_input_returns_no_rows(spark, paths):
    assert (
        build_alignment_report(
            spark.createDataFrame([], "doc_id long, text string"), *paths
        ).count()
        == 0
    )
