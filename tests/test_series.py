"""Test that partitioned series operators match a single pass over the full series."""

from __future__ import annotations

import random
from itertools import accumulate as running

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same, collect_column, utc
from tickloom import runtime
from tickloom.functions import running as whole
from tickloom.functions.windows import Formulas, Rolling, Touch
from tickloom.operators import rolling, untapped
from tickloom.operators.frames import join_lookup
from tickloom.operators.overlap import select_non_overlapping
from tickloom.operators.series import BY_BAR_NO, accumulate, with_formulas

NOON = utc("2025-01-06 12:00")


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Build a long series with ``bar_no`` gaps and a run of nulls longer than a block, plus a single-row series."""
    rng = np.random.default_rng(1)
    long_pdf = pd.DataFrame(
        {
            "symbol": "A",
            "bar_no": np.cumsum(rng.choice([1, 1, 1, 2, 250], 900)) - 500,
            "x": rng.normal(size=900),
        }
    )
    long_pdf["holed"] = long_pdf.x.mask(
        (rng.random(900) < 0.05) | long_pdf.index.isin([0, 1, *range(300, 450)])
    )
    long_pdf.loc[600:, "bar_no"] = long_pdf.bar_no[600] + np.arange(300)
    long_pdf.loc[620:850, "x"] = -abs(long_pdf.x)
    return pd.concat(
        [long_pdf, pd.DataFrame({"symbol": ["B"], "bar_no": [7], "x": [-1.0]})],
        ignore_index=True,
    )


def make_shuffled_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1, random_state=0), preserve_index=False)
    )


def assert_per_symbol(result_df, input_pdf, compute_expected):
    expected = pd.concat(
        group.assign(**compute_expected(group))
        for _, group in input_pdf.groupby("symbol")
    )
    assert_same(
        result_df,
        pa.Table.from_pandas(expected[result_df.columns], preserve_index=False),
        ["symbol", "bar_no"],
        1e-11,
    )


def test_cumulative_aggregates_match_pandas(spark, values):
    result_df = accumulate(
        make_shuffled_df(spark, values),
        BY_BAR_NO,
        number=whole.position(),
        length=whole.series_length(),
        total=whole.running_sum("holed"),
        highest=whole.running_max("holed"),
        before=whole.previous("holed"),
        latest=whole.last_non_null("holed"),
        following=whole.next_non_null("holed"),
        losses=whole.streak("x < 0"),
        travelled=whole.running_step_sum("{weight} * abs({now} - {before})", "x", "2"),
        fast=whole.running_ewma("holed", 2 / 3),
        slow=whole.running_ewma("x", 0.001, from_zero=True),
        curve=whole.equity("x"),
    )
    assert_per_symbol(
        result_df.select("*", "curve.max_drawdown").drop("curve"),
        values,
        lambda group: {
            "number": range(len(group)),
            "length": len(group),
            "total": group.holed.fillna(0).cumsum(),
            "highest": group.holed.cummax().ffill(),
            "before": group.holed.shift(),
            "latest": group.holed.ffill(),
            "following": group.holed.bfill().shift(-1),
            "losses": list(
                running(group.x, lambda count, x: count + 1 if x < 0 else 0, initial=0)
            )[1:],
            "travelled": 2 * group.x.diff().abs().fillna(0).cumsum(),
            "fast": group.holed.ewm(alpha=2 / 3, adjust=False, ignore_na=True).mean(),
            "slow": list(
                running(group.x, lambda ewma, x: ewma + 0.001 * (x - ewma), initial=0)
            )[1:],
            "max_drawdown": (
                group.x.cumsum().cummax().clip(lower=0) - group.x.cumsum()
            ).cummax(),
        },
    )


def test_rolling_aggregates_and_touches(spark, values):
    scans = {name: Rolling(name, "holed", 9) for name in rolling.AGGREGATES}
    scans |= {
        "wide": Rolling("sum", "x", 400),
        "ahead": Rolling("max", "x", 3, ago=-3),
        "steps": Touch("x + 1", 20, upward=True),
    }
    bars_df = make_shuffled_df(spark, values).selectExpr("*", "x AS high")

    def count_bars_to_touch(x):
        return [
            next(
                (
                    k
                    for k, future in enumerate(x[i + 1 : i + 21], 1)
                    if future >= current + 1
                ),
                None,
            )
            for i, current in enumerate(x)
        ]

    assert_per_symbol(
        with_formulas(bars_df, Formulas([scans], 400, 20), BY_BAR_NO).drop(
            "high", "seq"
        ),
        values,
        lambda group: {
            **{
                name: group.holed.rolling(9).agg(name)
                for name in ("sum", "mean", "min", "max")
            },
            "sd": group.holed.rolling(9).std(),
            "population_sd": group.holed.rolling(9).std(ddof=0),
            "slope": group.holed.rolling(9).apply(
                lambda window: np.polyfit(range(9), window, 1)[0], raw=True
            ),
            "mean_of_known": group.holed.rolling(9, min_periods=1).mean(),
            "median_of_known": group.holed.rolling(9, min_periods=1).median(),
            "wide": group.x.rolling(400).sum(),
            "ahead": group.x.rolling(3).max().shift(-3),
            "steps": pd.array(count_bars_to_touch(list(group.x)), dtype="Int32"),
        },
    )


@pytest.mark.parametrize("reach", [1, 7, 250])
def test_selects_non_overlapping_events(spark, reach):
    """Cover fixed-length events, whose selection paths never merge, and an open event that blocks all later ones."""
    rng = random.Random(reach)
    events = []
    expected = []
    for book, length_fn in (
        ("fixed", lambda: reach),
        ("mixed", lambda: rng.randint(1, reach)),
        ("endless", lambda: 1),
    ):
        min_start = 0
        for start in (
            n for n in range(2000) if rng.random() < 0.6 and not 900 < n < 1300
        ):
            event = {
                "book": book,
                "start": start,
                "end": (
                    None if book == "endless" and start > 500 else start + length_fn()
                ),
            }
            events.append(event)
            if min_start is not None and start >= min_start:
                min_start = event["end"]
                expected.append(event)
    events_df = spark.createDataFrame(pa.Table.from_pylist(events))
    assert_same(
        select_non_overlapping(events_df, ["book"], "start", "end", reach), expected
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_ROWS, "10")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 6400, numPartitions=64).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key"
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count().toDF("key", "n"), ["key"]
    )
    assert collect_column(joined_df.groupBy("n").count(), "count") == [1600, 4800]
    assert (
        joined_df.where("key = -1 OR n < 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


price = st.integers(0, 12).map(float)


@given(
    st.lists(price, max_size=4),
    st.lists(
        st.tuples(price, st.integers(-1, 2), st.none() | price), min_size=1, max_size=25
    ),
)
def test_weekly_transition_matches_bar_by_bar_updates(initial_levels, bars):
    levels = list(initial_levels)
    for low, bar_range, new_level in bars:
        levels = [level for level in levels if not low <= level <= low + bar_range][-3:]
        levels += [] if new_level is None else [new_level]
    lows = np.array([bar[0] for bar in bars])
    highs = np.array([bar[0] + bar[1] for bar in bars])
    start_indices = np.array(
        [i + 1 for i, bar in enumerate(bars) if bar[2] is not None], dtype=int
    )
    transition = untapped._compute_weekly_transition(
        lows,
        highs,
        np.array([bars[i - 1][2] for i in start_indices]),
        start_indices,
        keep=3,
    )
    assert (
        untapped._apply_weekly_transition(
            initial_levels, transition | {"added": list(transition["added"])}
        )
        == levels
    )
