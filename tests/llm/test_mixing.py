"""Test min-cost max-flow allocation against brute force, and document sampling against per-source targets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.mixing import (
    capped_targets,
    mix_by_weight,
    mix_sources,
    mixed_documents,
    solve_word_allocation,
)

PATTERNS = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")]


def repetition_cost(n_words: int, capacity: int) -> int:
    return sum(i // capacity + 1 for i in range(n_words))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.dictionaries(
        st.sampled_from(PATTERNS), st.integers(1, 2), min_size=1, max_size=3
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
def test_allocation_is_min_cost_max_flow(capacities, quotas):
    edges = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(amounts) -> tuple[int, int] | None:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if all(outflow[p] <= 3 * capacities[p] for p in outflow) and all(
            inflow[s] <= quotas[s] for s in inflow
        ):
            return sum(amounts), -sum(
                repetition_cost(outflow[p], capacities[p]) for p in outflow
            )
        return None

    best_score = max(
        filter(
            None,
            map(
                score_flow, product(*(range(quotas[source] + 1) for _, source in edges))
            ),
        )
    )
    flows = solve_word_allocation(capacities, quotas)
    assert (
        score_flow([flows[pattern][source] for pattern, source in edges]) == best_score
    )


def test_many_overlapping_patterns_meet_quotas_without_upsampling():
    """Quotas are derived from a known feasible assignment, so every word must be allocated exactly once."""
    rng = random.Random(1)
    capacities = {}
    quotas = dict.fromkeys(map(str, range(60)), 0)
    for pattern in sorted(
        {
            tuple(sorted(rng.sample(list(quotas), rng.randint(1, 5))))
            for _ in range(60_000)
        }
    ):
        capacities[pattern] = rng.randint(1, 10**6)
        quotas[rng.choice(pattern)] += capacities[pattern]
    for pattern, flow in solve_word_allocation(capacities, quotas).items():
        assert sum(flow.values()) == capacities[pattern] and min(flow.values()) >= 0
        for source, n_words in flow.items():
            quotas[source] -= n_words
    assert not any(quotas.values())


def test_redistributes_excess_until_no_source_exceeds_cap():
    targets = capped_targets(
        {"a": 900, "b": 90, "c": 10, "d": 0}, {"a": 1, "b": 1, "c": 3, "d": 1}, 1000
    )
    assert targets == {"a": 700, "b": 270, "c": 30, "d": 0}


def test_allocates_multi_source_documents_to_meet_quotas(spark):
    rng = random.Random(4)
    memberships = (
        [["web"]] * 300 + [["wiki", "web", "wiki"]] * 100 + [["wiki"]] * 50 + [[], None]
    )
    rows = [
        (doc_id, sources, rng.randint(5, 15))
        for doc_id, sources in enumerate(memberships)
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, sources array<string>, size int"
    )
    quotas = {"web": 2000, "wiki": 2500}
    mix = mix_sources(documents, quotas, bucket_rows=16).collect()

    words_by_source = Counter()
    for row in mix:
        words_by_source.update(
            {source: share * row.taken for source, share in row.credits}
        )
    assert words_by_source == pytest.approx(quotas, abs=15)
    assert {row.copies for row in mix if row.sources == ["web"]} == {0, 1}
    assert {row.copies for row in mix if "wiki" in row.sources} == {1, 2}
    assert [row.copies for row in mix if not row.sources] == [0, 0]
    assert sorted(
        mix_sources(documents.repartition(7), quotas, bucket_rows=16).collect()
    ) == sorted(mix)
    assert sorted(
        mix_sources(documents, quotas, seed=1, bucket_rows=16).collect()
    ) != sorted(mix)


def test_full_table_meets_source_targets(spark, shared_tables, corpus):
    sources = (
        spark.read.parquet(f"{shared_tables}/documents.parquet")
        .select("doc_id", "source")
        .toPandas()
    )
    mix = mixed_documents(spark, shared_tables).toPandas().merge(sources)
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in corpus.items()
    }
    assert (
        dict(zip(mix.doc_id, mix["size"])) == word_counts
        and (mix.taken <= 3 * mix["size"]).all()
    )

    totals = mix.groupby("source", dropna=False).agg(
        words=("size", "sum"),
        stated=("source_size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    target_per_weight = totals.target / [i % 3 + 1 for i in range(len(totals))]
    assert (
        totals.words == totals.stated
    ).all() and totals.target.sum() == pytest.approx(sum(word_counts.values()))
    assert target_per_weight[
        totals.target < 3 * totals.words
    ].to_numpy() == pytest.approx(target_per_weight.max())
    assert totals.taken.to_numpy() == pytest.approx(totals.target.to_numpy(), rel=0.02)


def test_handles_edge_cases(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (2, None, "B"),
        (3, "", "B"),
        (None, "one", None),
    ]
    rows += [(4, "w " * 100_000, "é")]
    schema = "doc_id long, text string, source string, size int, sources int"
    documents = spark.createDataFrame([(*row, 0, 0) for row in rows], schema)
    assert [
        tuple(row) for row in mix_by_weight(documents).sort("doc_id").collect()
    ] == [
        (None, 1, 1, 3.0, 3, 3),
        (1, 2, 4, 12.0, 6, 3),
        (1, 2, 4, 12.0, 6, 3),
        (2, 0, 0, 0.0, 0, 0),
        (3, 0, 0, 0.0, 0, 0),
        (4, 100_000, 100_000, 99_990.0, 100_000, 1),
    ]
    assert mix_by_weight(documents.limit(0)).collect() == []


def test_selects_long_document_closest_to_quota_regardless_of_sampling_order(spark):
    sizes = [1984, 700, 500, 329]
    rows = [
        (10 * source + n, [str(source)], size)
        for source in range(12)
        for n, size in enumerate(sizes)
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, sources array<string>, size long"
    )
    totals = (
        mix_sources(documents, {str(source): 2027 for source in range(12)})
        .groupBy("sources")
        .sum("taken")
    )
    assert {row[1] for row in totals.collect()} == {1984}
