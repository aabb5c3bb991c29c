"""Test MaxScore top-k search against brute-force scoring."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickloom.llm.search import (
    NEAREST_EMBEDDINGS_SQL,
    InvertedIndex,
    nearest_embeddings,
    quantise,
    top_k_search,
)


def reference_top_k(
    vectors: dict[int, dict[int, int]], query_id: int, k: int
) -> list[tuple]:
    query = vectors[query_id]
    scores = {
        vec_id: sum(w * vector.get(t, 0) for t, w in query.items())
        for vec_id, vector in vectors.items()
    }
    top_ids = sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


@pytest.mark.parametrize(("most_terms", "lowest"), [(3, -2), (30, -9), (12, 1)])
def test_sparse_signed_vectors_with_ties_across_shards(spark, most_terms, lowest):
    rng = random.Random(most_terms)
    vectors = {
        vec_id: {
            term: rng.randint(lowest, 3)
            for term in rng.sample(range(30), rng.randint(0, most_terms))
        }
        for vec_id in range(-20, 300)
    }
    vectors |= dict.fromkeys(range(300, 450), vectors[0])
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    corpus_df = spark.createDataFrame(
        rows, "vec_id long, terms array<int>, weights array<int>"
    )
    result_df = top_k_search(
        corpus_df.filter(F.col("vec_id") % 3 == 0),
        corpus_df,
        k=4,
        shard_postings=900,
        block_queries=60,
    )
    expected = [
        row
        for vec_id in vectors
        if vec_id % 3 == 0
        for row in reference_top_k(vectors, vec_id, 4)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_non_essential_posting_lists_are_only_probed():
    rare_term_rows = {7, 70, 700, 701, 702, 703}
    terms = [[0, 1, 2] if row in rare_term_rows else [0, 1] for row in range(1000)]
    weights = [[1, 1, 9][: len(row_terms)] for row_terms in terms]
    index = InvertedIndex(
        pa.table({"vec_id": range(1000), "terms": terms, "weights": weights})
    )
    ids, scores = index.top_k([0, 1, 2], [1, 1, 9], 3, own_id=70)
    assert (ids.tolist(), scores.tolist()) == ([7, 700, 701], [83] * 3)
    assert index.postings_read < 20


def test_nearest_embeddings_match_reference_sql(spark, shared_tables):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{shared_tables}/embeddings.parquet'"
    )
    expected = connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected and sorted(
        map(tuple, nearest_embeddings(spark, shared_tables).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0, 1.0, 5.0]),
        (1, [-1.0, 1.0, 5.0]),
        (2, []),
        (3, [0.5] * 50_000),
        (4, None),
    ]
    rows += [(5, [1.0, None]), (6, [float("nan")]), (7, [float("-inf")]), (None, [1.0])]
    embeddings_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "vec_id long, embedding array<float>, weights int"
    )
    vectors_df = quantise(embeddings_df).withColumn("shard", F.lit("extra"))
    actual = (
        top_k_search(vectors_df.filter(F.col("vec_id") == 0), vectors_df)
        .sort("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 3, 255 * 128),
        (0, 2, 2, 0),
        (0, 3, 1, -257 * 256),
    ]
    assert (
        top_k_search(vectors_df.limit(0), vectors_df).collect()
        == top_k_search(vectors_df, vectors_df.limit(0)).collect()
        == []
    )
