"""Exact top-k search by inner product, with MaxScore over sharded inverted indexes.

Each query term has an upper bound on its score contribution. The lowest-impact terms whose combined bounds fall below
the current k-th best score are *non-essential*: their posting lists are never scanned, only probed for the candidates
that remain after scoring the essential terms. Each shard returns its local top k, and the results are merged per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.runtime import get_shared_dir

QUERY_STRIDE = 50
# Fully score the top candidates to raise the threshold after at most this many terms, then whenever the count doubles.
INITIAL_RESCORE_SIZE = 8

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM (
        SELECT * FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    )
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.weight * v.weight)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.term = v.term AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors = quantise(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert embeddings to ``terms`` (dimension indices) and integer ``weights``, computed as floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return embeddings.filter(is_finite).select(
        "vec_id",
        F.transform("embedding", lambda _, dimension: dimension).alias("terms"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    shard_postings: int = 1 << 20,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs hold sparse vectors: ``vec_id``, distinct integer ``terms`` and signed integer ``weights``, one per
    term. Ties are broken by ascending ``vec_id``, and all rows are returned if there are fewer than ``k``. Missing
    terms count as 0, so empty vectors score 0 and vector lengths may differ. Rows with a null in any of the three
    columns are dropped, duplicate ids keep the greatest vector, and other columns are ignored. An error is raised if
    scores could overflow 64 bits. The result is empty if either input is empty.

    Each task holds one shard of about ``shard_postings`` postings and one block of about ``block_queries`` queries, so
    neither input has to fit in memory and duplicate vectors do not cause skew.
    """
    get_shared_dir(corpus.sparkSession)
    queries, corpus = (
        df.select(
            F.col("vec_id").cast("long"), "terms", F.col("weights").cast("array<long>")
        )
        .dropna()
        .groupBy("vec_id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
        .select("vec_id", "vector.*")
        .checkpoint()
        for df in (queries, corpus)
    )
    shards = ceil(
        (corpus.agg(F.sum(F.size("terms") + 1)).first()[0] or 1) / shard_postings
    )
    blocks = ceil((queries.count() or 1) / block_queries)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(shard):
            index = InvertedIndex(shard)
            for query in query_block.to_pylist():
                own_id = query["vec_id"] if exclude_own_id else None
                ids, scores = index.top_k(query["terms"], query["weights"], k, own_id)
                results.append(
                    np.stack([np.full(len(ids), query["vec_id"]), ids, scores])
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_tiles = queries.withColumns(
        {
            "block": F.pmod(F.hash("vec_id"), F.lit(blocks)),
            "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))),
        }
    )
    corpus_tiles = corpus.withColumns(
        {
            "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
            "shard": F.pmod(F.hash("vec_id"), F.lit(shards)),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_tiles.groupBy("block", "shard")
        .cogroup(corpus_tiles.groupBy("block", "shard"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class InvertedIndex:
    """Index for one shard, storing posting lists with their min and max weights, plus the original vectors."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("vec_id")
        terms, weights = (
            vectors[name].combine_chunks() for name in ("terms", "weights")
        )
        self.ids = vectors["vec_id"].to_numpy()
        self.offsets = terms.offsets.to_numpy()
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().fill_null(0).to_numpy()
        self.postings_read = 0

        order = np.argsort(self.terms, kind="stable")
        unique_terms, starts = np.unique(self.terms[order], return_index=True)
        row_lists = np.split(terms.value_parent_indices().to_numpy()[order], starts)[1:]
        weight_lists = np.split(self.weights[order], starts)[1:]
        self.postings = {
            term: (rows, values, int(values.min()), int(values.max()))
            for term, rows, values in zip(
                unique_terms.tolist(), row_lists, weight_lists
            )
        }

    def top_k(
        self, terms: list[int], weights: list[int], k: int, own_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for one query, evaluated term-at-a-time by descending upper bound."""
        query = {
            term: weight
            for term, weight in zip(terms, weights)
            if weight and term in self.postings
        }
        score_ranges = {
            term: [weight * value for value in self.postings[term][2:]]
            for term, weight in query.items()
        }
        if sum(max(map(abs, products)) for products in score_ranges.values()) >= 2**63:
            raise OverflowError("inner products of these weights might not fit 64 bits")
        upper_bounds = {
            term: max(0, *products) for term, products in score_ranges.items()
        }
        remaining_terms = sorted(upper_bounds, key=upper_bounds.get)
        remaining_bound = sum(upper_bounds.values())

        candidates = np.flatnonzero(self.ids != own_id)
        scores = np.zeros(len(self.ids), np.int64)
        threshold = -(2**63)
        rescore_at = min(INITIAL_RESCORE_SIZE, 1 + len(query) // INITIAL_RESCORE_SIZE)
        # A term is essential while the remaining upper bounds, including its own, sum to at least the threshold.
        while remaining_terms and remaining_bound >= threshold:
            term = remaining_terms.pop()
            rows, values = self.postings[term][:2]
            scores[slice(None) if len(rows) == len(scores) else rows] += (
                query[term] * values
            )
            remaining_bound -= upper_bounds[term]
            self.postings_read += len(rows)
            if len(query) - len(remaining_terms) == rescore_at and len(candidates) >= k:
                top_candidates = candidates[
                    np.argpartition(scores[candidates], -k)[-k:]
                ]
                threshold = max(
                    threshold, min(self._score(query, row) for row in top_candidates)
                )
                rescore_at *= 2

        scores = scores[candidates]
        while remaining_terms:
            can_reach_threshold = scores >= threshold - remaining_bound
            candidates = candidates[can_reach_threshold]
            scores = scores[can_reach_threshold]
            term = remaining_terms.pop()
            rows, values = self.postings[term][:2]
            if len(rows) == len(self.ids):
                scores += query[term] * values[candidates]
            else:
                positions = np.searchsorted(rows, candidates).clip(max=len(rows) - 1)
                scores += (
                    query[term] * values[positions] * (rows[positions] == candidates)
                )
            remaining_bound -= upper_bounds[term]
            self.postings_read += len(candidates)

        eligible_indices = np.flatnonzero(scores >= threshold)
        top_indices = eligible_indices[
            np.argsort(-scores[eligible_indices], kind="stable")[:k]
        ]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def _score(self, query: dict[int, int], row: int) -> int:
        span = slice(self.offsets[row], self.offsets[row + 1])
        return sum(
            query.get(t, 0) * w
            for t, w in zip(self.terms[span].tolist(), self.weights[span].tolist())
        )
