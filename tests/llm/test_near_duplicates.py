"""Test SimHash clustering against pure-Python fingerprints and a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash

from tickloom.llm import near_duplicates
from tickloom.llm.components import component_roots
from tickloom.llm.near_duplicates import near_duplicate_documents, simhash_components
from tickloom.runtime import get_shared_dir


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*hashes))
        if 2 * column.count("1") > len(hashes)
    )


def reference_edges(
    hashes: dict[int, int], max_distance: int = 2
) -> set[tuple[int, int]]:
    return {
        (b, a)
        for a, b in combinations(sorted(hashes), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    }


def reference_components(nodes, edges) -> dict[int, int]:
    component = {node: node for node in nodes}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_corpus_components_match_brute_force(spark, shared_tables, corpus):
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in corpus.items()}
    components = reference_components(hashes, reference_edges(hashes))
    expected = sorted(
        (doc_id, f"{bits:016x}", components[doc_id]) for doc_id, bits in hashes.items()
    )
    assert (
        sorted(map(tuple, near_duplicate_documents(spark, shared_tables).collect()))
        == expected
    )


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(1)
    base_hash = rng.getrandbits(64)
    variants = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    }
    hashes = dict(enumerate(variants))
    signed_rows = [(node, bits - (bits >> 63 << 64)) for node, bits in hashes.items()]
    nodes_df = spark.createDataFrame(signed_rows, "node long, bits long")
    get_shared_dir(spark)
    actual = near_duplicates._find_near_duplicate_pairs(
        nodes_df, max_distance=2, key_blocks=2, bucket_rows=16
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_edges(hashes))


def test_component_root_is_min_node_for_long_chains_and_stars(spark):
    chain = random.Random(2).sample(range(-50, 150), 200)
    edges = {(max(pair), min(pair)) for pair in zip(chain, chain[1:])} | {
        (2000, leaf) for leaf in range(1000, 1100)
    }
    get_shared_dir(spark)
    roots = component_roots(
        spark.createDataFrame(list(edges), "node long, neighbour long")
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(70_000))
    rows = [
        (9, None),
        (8, ""),
        (7, " \x0b\n"),
        (6, "ONE two"),
        (5, "one\ttwo"),
        (5, "one\ttwo"),
        (4, "É"),
        (3, "é"),
    ]
    rows += [
        (2, long_text),
        (1, f"{long_text} more"),
        (10, "a b c d"),
        (None, "one two"),
    ]
    documents_df = spark.createDataFrame(
        [(*row, 1, 1) for row in rows], "doc_id long, text string, bits int, node int"
    )
    expected_roots = {9: 7, 8: 7, 6: 5, 2: 1}
    assert sorted(map(tuple, simhash_components(documents_df).collect())) == sorted(
        (
            doc_id,
            f"{reference_fingerprint(text):016x}",
            expected_roots.get(doc_id, doc_id),
        )
        for doc_id, text in rows[:-1]
    )
    assert simhash_components(documents_df.limit(0)).collect() == []
