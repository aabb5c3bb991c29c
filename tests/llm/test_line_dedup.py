"""Test line deduplication against an all-pairs Jaccard similarity comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tickloom.llm import line_dedup
from tickloom.llm.line_dedup import deduplicated_documents, remove_repeated_lines

SCHEMA = "doc_id long, text string"


def reference_line_dedup(
    texts: dict[int, str | None], threshold: Fraction = Fraction(4, 5)
) -> dict[int, str | None]:
    seen, deduplicated = set(), {}
    numerator, denominator = threshold.as_integer_ratio()
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(line.encode().lower().split())
            sizes = ((len(words & other), len(words) + len(other)) for other in seen)
            if not words or not any(
                denominator * overlap >= numerator * (total - overlap)
                for overlap, total in sizes
            ):
                retained_lines.append(line)
            seen.add(words)
        deduplicated[doc_id] = None if text is None else "\n".join(retained_lines)
    return deduplicated


def generate_mutated_corpus(seed: int) -> dict[int, str]:
    """Generate documents from a small vocabulary, mutating lines to fall on both sides of the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(700)]
    lines = [
        rng.sample(vocabulary[: 2 * size + 4], size)
        for size in (1, 2, 4, 5, 9, 10, 15, 30, 70, 150, 300)
    ]
    for _ in range(900):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 1 + len(line) // 4)):
            pos = rng.randrange(len(line) + 1)
            line[pos : pos + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        lines.append(line)
    rng.shuffle(lines)
    return {7 * n - 300: "\n".join(map(" ".join, lines[n::120])) for n in range(120)}


@pytest.mark.parametrize(
    ("threshold", "tile_rows", "count_bits"),
    [(Fraction(4, 5), 2048, 4), (Fraction(4, 5), 3, 12), (Fraction(1, 2), 9, 12)],
)
def test_matches_all_pairs_comparison(spark, threshold, tile_rows, count_bits):
    texts = generate_mutated_corpus(tile_rows)
    documents = spark.createDataFrame(list(texts.items()), SCHEMA).coalesce(3)
    result = remove_repeated_lines(documents, float(threshold), tile_rows, count_bits)
    assert {row.doc_id: row.text for row in result.collect()} == reference_line_dedup(
        texts, threshold
    )


def test_deduplicates_large_near_duplicate_cluster_without_enumerating_all_pairs(
    spark, monkeypatch
):
    prefix = " ".join(f"w{i}" for i in range(30))
    verify = line_dedup._verify
    candidate_counts = []
    monkeypatch.setattr(
        line_dedup,
        "_verify",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    documents = spark.createDataFrame(
        [(i, f"{prefix} own{i}") for i in range(5000)], SCHEMA
    )
    result = remove_repeated_lines(documents.coalesce(2), tile_rows=50, count_bits=16)
    assert [row.doc_id for row in result.collect() if row.text] == [0]
    assert len(candidate_counts) == 3 and sum(candidate_counts) < 6 * 5000


def test_word_hashes_are_case_insensitive_and_distinct_across_lengths():
    words = [
        "a" * length + suffix
        for length in range(40)
        for suffix in ("a", "b", "\x00", "é")
    ]
    *_, hashes = line_dedup._tokenize_and_hash(
        pa.array([" ".join(words), "", "\x0b\n".join(words).replace("a", "A")])
    )
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist() and len(
        set(hashes)
    ) == len(words)


def test_full_table_matches_all_pairs_comparison(spark, shared_tables):
    sf_dir = f"{shared_tables}/../sf0.001"
    texts = dict(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert {
        row.doc_id: row.text for row in deduplicated_documents(spark, sf_dir).collect()
    } == reference_line_dedup(texts)


def test_handles_edge_cases(spark):
    long_line = " ".join(f"t{i}" for i in range(60_000))
    rows = [
        (1, "a b c d\n\n \t\nD  C B A a\r", "x"),
        (1, "a b c d\n\n \t\nD  C B A a\r", "x"),
        (2, "a b c d e\na b c e f\n", None),
        (3, None, "y"),
        (4, "", "y"),
        (None, "a b c d", "z"),
        (5, long_line, "z"),
        (6, f"{long_line} more\nÉ\né", "z"),
    ]
    schema = f"{SCHEMA}, kept string, row int, lines int, n_removed int"
    documents = spark.createDataFrame([(*row, 9, 9, 9) for row in rows], schema)
    result = remove_repeated_lines(documents, count_bits=10)
    assert result.columns == [
        "doc_id",
        "text",
        "kept",
        "row",
        "lines",
        "n_removed",
        "n_lines",
    ]
    result = result.select("doc_id", "text", "kept", "n_lines", "n_removed")
    assert [tuple(row) for row in result.sort("doc_id").collect()] == [
        (None, "a b c d", "z", 1, 0),
        (1, "a b c d\n\n \t", "x", 4, 1),
        (1, "a b c d\n\n \t", "x", 4, 1),
        (2, "a b c e f\n", None, 3, 1),
        (3, None, "y", 0, 0),
        (4, "", "y", 1, 0),
        (5, long_line, "z", 1, 0),
        (6, "É\né", "z", 3, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, " \n")]])
def test_empty_and_whitespace_only_inputs_are_unchanged(spark, rows):
    result = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), count_bits=8)
    assert [(row.doc_id, row.text) for row in result.collect()] == rows
