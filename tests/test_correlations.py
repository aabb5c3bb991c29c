"""Test pairwise correlations on columns with missing values against exact results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import collect_rows
from tickloom.operators.correlation import pairwise_correlations


@pytest.mark.parametrize("tasks", [1, 5])
def test_correlation_is_exact_when_pairwise_complete_rows_are_outliers(spark, tasks):
    outlier_rows = [
        (2.0**30 + offset, float(b_value), 0.1, None)
        for offset, b_value in ((0, 1), (1, 3), (2, 2))
    ]
    other_rows = [(float(n), None, float(n % 3), None) for n in range(50)] + [
        (float("nan"), float("inf"), 1.0, 4.0)
    ]
    df = spark.createDataFrame(
        outlier_rows + other_rows, "a double, b double, c double, d double"
    ).selectExpr("'all' AS key", "*")
    pairs = collect_rows(pairwise_correlations(df.repartition(tasks), ["key"], "abcd"))
    actual = {row.feature + row.other: (row.n, row.r) for row in pairs}
    assert actual["ab"] == (3, pytest.approx(0.5, abs=1e-12))
    assert (actual["bc"], actual["cd"], actual["bd"], actual["ac"][0]) == (
        (3, None),
        (1, None),
        (0, None),
        53,
    )
