"""Test hard negative mining against a brute-force scan for each score window."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tickloom.llm.hard_negatives import mine_hard_negatives, quantise_labelled

SCHEMA = "vec_id long, label int, vector array<long>"


def reference_negatives(
    rows, anchor_stride, positives=5, negatives=3, window_pct=(50, 95)
):
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, v)), i, label)
            for i, label, v in rows
            if i != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for score, positive_id, _ in [row for row in scored if row[2] == anchor_label][
            :positives
        ]:
            low, high = (pct * score for pct in window_pct)
            window = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ][:negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[1], score, row[0])
                for rank, row in enumerate(window, 1)
            ]
    return sorted(triplets)


def collect_hard_negatives(rows, anchor_stride, **settings):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                rows, F.col("vec_id") % anchor_stride == 0, **settings
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "spread, settings",
    [
        (2, {}),
        (60, {}),
        (9, {"positives": 40, "negatives": 2, "window_pct": (0, 120)}),
        (10**8, {"negatives": 7}),
    ],
)
def test_matches_brute_force_reference(spark, spread, settings):
    rng = random.Random(spread)
    labels = rng.choices(range(6), [30, 10, 5, 2, 1, 1], k=240)
    rows = [
        (n - 20, label, [rng.randint(-spread, spread) for _ in range(4)])
        for n, label in enumerate(labels)
    ]
    expected = reference_negatives(rows, 3, **settings)
    assert (
        expected
        and collect_hard_negatives(
            spark.createDataFrame(rows, SCHEMA), 3, tile_values=300, **settings
        )
        == expected
    )


def test_score_window_spans_lower_buckets_with_inclusive_bounds(spark):
    scores = {
        1: (0, 200),
        2: (0, 120),
        3: (1, 191),
        4: (1, 190),
        5: (1, 100),
        6: (1, 99),
        7: (1, 60),
        8: (1, 59),
    }
    rows = [
        (0, 0, [1]),
        *((vec_id, label, [score]) for vec_id, (label, score) in scores.items()),
    ]
    assert collect_hard_negatives(spark.createDataFrame(rows, SCHEMA), 50) == [
        (0, 1, 1, 4, 200, 190),
        (0, 1, 2, 5, 200, 100),
        (0, 2, 1, 5, 120, 100),
        (0, 2, 2, 6, 120, 99),
        (0, 2, 3, 7, 120, 60),
    ]


def test_handles_edge_cases(spark):
    valid = [
        (0, 1, [1.0, 0.5]),
        (1, 1, [1.0]),
        (2, 2, [0.75, 0.0, 9.0]),
        (3, 1, []),
        (4, 2, []),
        (5, 1, [-1.0]),
    ]
    invalid = [
        (6, None, [0.9]),
        (7, 2, None),
        (8, 2, [0.9, None]),
        (9, 2, [float("nan")]),
        (50, 1, [float("inf")]),
    ]
    embeddings = spark.createDataFrame(
        [*valid, *invalid, valid[2], (None, 2, [0.9])],
        "vec_id long, label int, embedding array<float>",
    )
    quantised = quantise_labelled(embeddings).selectExpr(
        "*", "0 AS score", "0 AS shard", "false AS is_anchor"
    )
    assert collect_hard_negatives(quantised, 50) == [
        (0, 1, 1, 2, 65536, 49152),
        (0, 3, 1, 4, 0, 0),
    ]
    assert collect_hard_negatives(quantised.limit(0), 50) == []


def test_raises_on_potential_score_overflow(spark):
    with pytest.raises(PythonException, match="might not fit"):
        collect_hard_negatives(
            spark.createDataFrame([(0, 0, [2**40]), (1, 0, [2**40])], SCHEMA), 50
        )
