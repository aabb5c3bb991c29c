"""Test the n-gram Jaccard similarity join against a brute-force comparison of shingle sets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tickloom.llm import ngram_join
from tickloom.llm.ngram_join import (
    JoinSettings,
    jaccard_components,
    jaccard_similarity_join,
    similar_documents,
)

SCHEMA = "doc_id long, text string"


def shingles(text, ngram_size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size + 1, bool(words)))
    )


def reference_edges(shingle_sets, threshold_pct):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if 100 * (overlap := len(a & b)) >= threshold_pct * (
                len(a) + len(b) - overlap
            ):
                yield i, j, overlap


def reference_components(rows, ngram_size, threshold_pct):
    shingle_sets = [shingles(text, ngram_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j, _ in reference_edges(shingle_sets, threshold_pct):
        if components[i] is not components[j]:
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        (row[0], len(ngrams), min(rows[i][0] for i in members))
        for row, ngrams, members in zip(rows, shingle_sets, components)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of synthetic near-duplicate texts by successive random edits, some with a shared footer."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(40)]
    texts = []
    footer = rng.choices(vocabulary, k=25)
    for _ in range(12):
        cluster = [
            rng.choices(vocabulary, k=rng.randint(1, 90)) + footer * rng.randint(0, 1)
        ]
        for _ in range(rng.randint(0, 30)):
            words = list(rng.choice(cluster))
            edit_pos = rng.randint(0, len(words))
            words[edit_pos : edit_pos + rng.randint(0, 3)] = rng.choices(
                vocabulary, k=rng.randint(0, 3)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(4, 85), (1, 90), (5, 60)])
def test_components_and_edges_match_brute_force(spark, words, percent):
    rows = generate_near_duplicates(seed=words)
    documents_df = spark.createDataFrame(rows, SCHEMA)
    settings = JoinSettings(
        words, percent / 100, fragment_bits=2, block_bytes=15_000, salt_rows=4
    )
    assert sorted(
        map(tuple, jaccard_components(documents_df, settings).collect())
    ) == reference_components(rows, words, percent)

    shingle_sets = [shingles(text, words) for _, text in rows]
    class_ids = [
        shingle_sets.index(ngrams) if ngrams else doc_id
        for doc_id, ngrams in enumerate(shingle_sets)
    ]
    members_df, edges_df = jaccard_similarity_join(documents_df, settings)
    assert sorted((row.doc_id, row.class_id) for row in members_df.collect()) == list(
        enumerate(class_ids)
    )
    expected = [
        (i, j, overlap)
        for i, j, overlap in reference_edges(shingle_sets, percent)
        if (class_ids[i], class_ids[j]) == (i, j)
    ]
    assert sorted(tuple(row[:3]) for row in edges_df.collect()) == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(word_count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(word_count))

    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, " \t\n"),
        (5, "Two words"),
        (6, " two\x0bWORDS "),
        (6, " two\x0bWORDS "),
        (7, "two"),
        (8, "É a"),
        (9, "é a"),
        (10, "two words"),
        (10, "two words"),
        (-11, "a a a a a a"),
        (12, "a a a a"),
        (20, make_text(23, "x")),
        (21, make_text(20, "x")),
        (22, make_text(23, "y")),
        (23, make_text(19, "y")),
        (30, make_text(120_000, "z")),
        (31, make_text(110_000, "z")),
    ]
    documents_df = spark.createDataFrame(
        [*rows, (None, "two words")], SCHEMA
    ).selectExpr("*", "0 AS node", "0 AS block")
    actual = Counter(
        map(tuple, jaccard_components(documents_df, JoinSettings(4, 0.85)).collect())
    )
    assert actual == Counter(reference_components(rows, 4, 85))
    assert {(21, 17, 20), (23, 16, 23), (4, 0, 4), (31, 109_997, 30)} <= set(actual)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_dfs = []
    original_verify = ngram_join._verified
    monkeypatch.setattr(
        ngram_join,
        "_verified",
        lambda df, *args: candidate_dfs.append(df) or original_verify(df, *args),
    )
    passage = " ".join(f"w{n}" for n in range(100))
    documents_df = spark.createDataFrame(
        [(n, f"{passage} copy{n}") for n in range(2000)], SCHEMA
    )
    assert {row.component_id for row in jaccard_components(documents_df).collect()} == {
        0
    }
    assert sum(df.count() for df in candidate_dfs) < 2000


def test_corpus_components_match_brute_force(spark, shared_tables, corpus):
    actual = sorted(map(tuple, similar_documents(spark, shared_tables).collect()))
    assert actual == reference_components(sorted(corpus.items()), 4, 85)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0
