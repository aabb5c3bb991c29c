"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tickloom.llm.decontamination import (
    benchmark_overlaps,
    contaminated_documents,
    flag_contamination,
)

DOCUMENTS = "doc_id long, text string"
BENCHMARK = "item_id long, text string"


def reference_overlaps(
    documents: dict[int, list[str]], items: dict[int, list[str]]
) -> list[tuple]:
    overlaps = []
    for doc_id, words in documents.items():
        for item_id, item in items.items():
            window_size = min(len(item), 13)
            for offset in range(-len(item), len(words)):
                span = range(max(0, -offset), min(len(item), len(words) - offset))
                mismatches = [item[pos] != words[pos + offset] for pos in span]
                candidates = [
                    (start - end, span[start])
                    for start in range(len(span))
                    for end in range(start + window_size, len(span) + 1)
                    if sum(mismatches[start:end]) <= 2 * window_size // 13
                ]
                if candidates:
                    neg_length, start = min(candidates)
                    overlaps.append(
                        (doc_id, item_id, start + offset, start, -neg_length)
                    )
    return sorted(overlaps)


@pytest.mark.parametrize("max_broadcast_seeds", [120, 10_000])
def test_matches_brute_force_reference(spark, max_broadcast_seeds):
    # Synthetic documents: benchmark excerpts with a substitution rate of up to 1/3, padded with random words.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(9)]
    items = {
        item_id: rng.choices(vocabulary, k=rng.randint(13, 34)) for item_id in range(5)
    }
    items |= {length: rng.choices(vocabulary, k=length) for length in range(5, 13)} | {
        20: items[0]
    }
    documents = {}
    for doc_id in range(400):
        excerpt, rate = (
            rng.choice(list(items.values()))[rng.randint(0, 6) : rng.randint(14, 40)],
            rng.random() / 3,
        )
        excerpt = [
            rng.choice(vocabulary) if rng.random() < rate else word for word in excerpt
        ]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.randint(0, 9)) for _ in range(2)
        )
        documents[doc_id] = prefix + excerpt + suffix
    input_dfs = (
        spark.createDataFrame(
            [(key, " ".join(words)) for key, words in texts.items()], schema
        )
        for texts, schema in ((documents, DOCUMENTS), (items, BENCHMARK))
    )
    expected = reference_overlaps(documents, items)
    assert len(expected) > 100 and len({row[1] for row in expected}) > 11
    actual = benchmark_overlaps(*input_dfs, max_broadcast_seeds=max_broadcast_seeds)
    assert sorted(map(tuple, actual.collect())) == expected


def test_full_table_flags_contamination_without_python_udfs(
    spark, shared_tables, corpus, capsys
):
    def ngrams(text: str | None, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    result = contaminated_documents(spark, shared_tables)
    flags = {row.doc_id: row.contaminated for row in result.collect()}
    items = [
        row.text
        for row in spark.read.parquet(f"{shared_tables}/benchmark.parquet").collect()
    ]
    long_ngrams, short_ngrams = (
        set().union(*(ngrams(item, n) for item in items)) for n in (13, 4)
    )
    assert flags.keys() == corpus.keys() and any(flags.values())
    for doc_id, text in corpus.items():
        assert (
            bool(ngrams(text, 13) & long_ngrams)
            <= flags[doc_id]
            <= bool(ngrams(text, 4) & short_ngrams)
        )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_cases(spark):
    item = "a b c d e f g h i j k l m n"
    short_item = "one two three four five six seven eight"
    items = [
        (2, item),
        (1, item.upper()),
        (3, short_item),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    items += [(None, "o p q r s t u v w x")]
    texts = [
        (1, item.replace(" ", ",\n")),
        (1, item.replace(" ", ",\n")),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    texts += [
        (5, f"{'filler ' * 100_000}{short_item}!"),
        (6, short_item.replace("three", "3")),
    ]
    texts += [(None, item), (7, "o p q r s t u v w x"), (8, "life is too short")]
    documents = spark.createDataFrame(
        [(*row, 0, 0) for row in texts], f"{DOCUMENTS}, words int, item_id int"
    )
    benchmark = spark.createDataFrame(
        [(*row, 0, 0) for row in items], f"{BENCHMARK}, words int, doc_id int"
    )
    uncontaminated = (False, [], 0)
    assert [
        tuple(row)
        for row in flag_contamination(documents, benchmark).sort("doc_id").collect()
    ] == [
        (None, *uncontaminated),
        (1, True, [1, 2], 14),
        (1, True, [1, 2], 14),
        (2, *uncontaminated),
        (3, *uncontaminated),
        (4, True, [4], 2),
        (5, True, [3], 8),
        (6, True, [3], 8),
        (7, True, [], 10),
        (8, *uncontaminated),
    ]
    assert benchmark_overlaps(documents, benchmark.limit(0)).collect() == []
    assert flag_contamination(documents.limit(0), benchmark).collect() == []


def test_substitution_tolerance_scales_with_item_length(spark):
    items = {
        length: [f"w{length}x{n}" for n in range(length)] for length in range(4, 14)
    }
    texts, expected = [], set()
    for length, item in items.items():
        for edit_positions in (
            *combinations(range(length), 2),
            *combinations(range(length), 1),
            (),
        ):
            mutated_item = [
                "other" if pos in edit_positions else word
                for pos, word in enumerate(item)
            ]
            expected |= (
                {(len(texts), length)}
                if len(edit_positions) <= (length >= 7) + (length >= 13)
                else set()
            )
            texts.append((len(texts), " ".join(["before", *mutated_item, "after"])))
    benchmark = spark.createDataFrame(
        [(length, " ".join(item)) for length, item in items.items()], BENCHMARK
    )
    assert {
        row[:2]
        for row in benchmark_overlaps(
            spark.createDataFrame(texts, DOCUMENTS), benchmark
        ).collect()
    } == expected


def test_repetitive_text_produces_one_row_per_alignment(spark):
    documents = spark.createDataFrame([(1, "la " * 20_000)], DOCUMENTS)
    overlaps = benchmark_overlaps(
        documents, spark.createDataFrame([(1, "la " * 60)], BENCHMARK)
    )
    assert tuple(overlaps.selectExpr("count(*)", "max(overlap_words)").first()) == (
        20_000 + 60 - 2 * 13 + 1,
        60,
    )


def test_rejects_masks_that_can_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="miss some windows"):
        benchmark_overlaps(spark.range(0), spark.range(0), masks=["111111"])
