"""Test that scratch disk usage and partition sizes stay bounded as tables grow."""

from __future__ import annotations

import re
import threading
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same
from tickloom import runtime
from tickloom.functions.windows import Formulas, Rolling
from tickloom.models.matrices import Matrix
from tickloom.models.scaling import Scaling
from tickloom.operators import cleaning, frames
from tickloom.operators.labels import BarrierSetup
from tickloom.operators.series import with_formulas_at
from tickloom.plans import (
    breakouts,
    inputs,
    levels,
    regressors,
)


@pytest.fixture
def stored(spark, monkeypatch) -> list:
    """Record every DataFrame checkpointed during the test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(result := checkpoint(df))
        return result

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_regressors_fit_sequentially_on_large_datasets(spark):
    fits = regressors._fit_models(
        spark.range(2_000_000), lambda case: (case, threading.get_ident()), "ab"
    )
    assert fits == [(case, threading.get_ident()) for case in "ab"]


def test_reclaim_disk_removes_only_unreferenced_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    referenced_df = runtime.materialize(spark.range(3))
    existing_dirs = set(checkpoint_dir.glob("*/rdd-*"))
    temp_df = runtime.materialize(spark.range(4))
    (rdd_dir,) = set(checkpoint_dir.glob("*/rdd-*")) - existing_dirs
    del temp_df
    deadline = time.monotonic() + 60
    while rdd_dir.exists() and time.monotonic() < deadline:
        runtime.reclaim_disk(spark)
        time.sleep(0.5)
    assert not rdd_dir.exists() and referenced_df.count() == 3


def assert_partition_invariant(
    spark, monkeypatch, job, tables: str, rows_per_partition: int, *keys: str
) -> None:
    """Assert that a low row limit scales shuffles on ``keys`` past the session's four partitions with equal results."""
    expected = job(spark, tables).toArrow().to_pylist()
    df_class = type(spark.range(0))
    partition_counts = []
    repartition = df_class.repartition

    def repartition_spy(df, *args):
        if set(keys) <= set(args):
            partition_counts.append(args[0])
        return repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    spark.conf.set(runtime.PARTITION_ROWS, rows_per_partition)
    try:
        assert_same(job(spark, tables), expected)
    finally:
        spark.conf.unset(runtime.PARTITION_ROWS)
    assert expected and min(partition_counts) > 4


def test_anchored_vwap_partitions_scale_with_bar_count(
    spark, built_tables, monkeypatch
):
    assert_partition_invariant(
        spark, monkeypatch, levels.anchored_vwap, built_tables, 1000, "week"
    )


def test_untapped_levels_partitions_scale_with_bar_count(
    spark, built_tables, monkeypatch
):
    assert_partition_invariant(
        spark, monkeypatch, levels.untapped_levels, built_tables, 1000, "week"
    )


@pytest.mark.parametrize(
    "job", [levels.point_of_control, levels.value_areas], ids=lambda job: job.__name__
)
def test_volume_profile_partitions_scale_with_bar_count(
    spark, built_tables, monkeypatch, job
):
    assert_partition_invariant(spark, monkeypatch, job, built_tables, 1000, "week")


@pytest.mark.parametrize("count", [0, 700])
def test_scaler_fit_on_matrix_matches_fit_on_dataframe(spark, count):
    columns = {
        "large": "1e6 + sin(id)",
        "twin": "-2 * sin(id)",
        "holed": "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE cos(3 * id) END",
        "flat": "2D",
        "blank": "double(NULL)",
    }
    df = spark.range(count).withColumns(
        {name: F.expr(sql) for name, sql in columns.items()}
    )
    names = list(columns)
    scaler = Scaling.fit_matrix(
        Matrix.of(df, F.array(*names), len(names)), names, prune_above=0.95
    )
    assert scaler == Scaling.fit(df, names).pruned(df, 0.95)
    assert ("twin" in scaler.features) == (count == 0)


def test_breakout_grid_partitions_scale_with_day_count(
    spark, built_tables, monkeypatch
):
    assert_partition_invariant(
        spark, monkeypatch, breakouts.breakout_grid, built_tables, 5000, "period"
    )


def wait_for_removal(paths: set[Path]) -> bool:
    deadline = time.monotonic() + 10
    while any(path.exists() for path in paths) and time.monotonic() < deadline:
        time.sleep(0.1)
    return not any(path.exists() for path in paths)


def test_single_reclaim_disk_call_removes_newly_unreferenced_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for _ in range(3):
        existing_dirs = set(checkpoint_dir.glob("*/rdd-*"))
        temp_df = runtime.materialize(spark.range(4))
        new_dirs = set(checkpoint_dir.glob("*/rdd-*")) - existing_dirs
        del temp_df
        runtime.reclaim_disk(spark)
        assert new_dirs and wait_for_removal(new_dirs)


def test_matrix_is_compressed_losslessly(spark):
    values = F.array(
        F.rand(1), (F.col("id") % 7) / 3, F.when(F.col("id") % 2 == 0, F.lit(1e300))
    )
    df = spark.range(0, 400, 1, 1).select(values.alias("values"))
    matrix = Matrix.of(df, F.col("values"), 3)
    (actual,) = matrix.sums(lambda block: [block], (400, 3))
    np.testing.assert_array_equal(
        actual, np.array([row.values for row in df.collect()], float)
    )
    assert matrix.pieces.agg(F.sum(F.length("piece"))).first()[0] < 400 * 3 * 8 * 0.6


def test_clean_minute_blocks_deduplicates_and_matches_clean_minute_bars(spark, tables):
    raw_bars = spark.read.parquet(f"{tables}/minute_bars.parquet")
    columns = ["symbol", "ts", *cleaning.PRICES, "volume", "vwap"]
    expected = cleaning.valid_minute_bars(raw_bars).select(*columns)
    actual = cleaning.clean_minute_blocks(raw_bars.union(raw_bars), "vwap").select(
        *columns
    )
    assert (
        actual.count() == expected.count() > 0 and actual.exceptAll(expected).isEmpty()
    )


def test_features_are_filtered_to_requested_bars_before_join(spark, monkeypatch):
    bars = spark.range(1000).select(
        F.lit("A").alias("symbol"), F.col("id").alias("seq"), F.col("id").alias("close")
    )
    keys_df = spark.createDataFrame(
        [("A", 5), ("A", 171), ("A", 171), ("A", 990), ("B", 5)],
        "symbol string, seq long",
    )
    df_class, join_row_counts = type(bars), []
    join = df_class.join

    def join_spy(df, other, *args):
        if "total" in other.columns:
            join_row_counts.append(other.count())
        return join(df, other, *args)

    monkeypatch.setattr(df_class, "join", join_spy)
    actual = with_formulas_at(
        bars, Formulas([{}, {"total": Rolling("sum", "close", 3)}], 3), keys_df
    )
    assert sorted(actual.select("seq", "total").collect()) == [
        (5, 12),
        (171, 510),
        (171, 510),
        (990, 2967),
    ]
    assert join_row_counts == [3]


@pytest.mark.parametrize("largest", [1e9, 1e200])
def test_scorer_returns_arcsinh_of_standardized_values(largest):
    values = np.array([[-largest], [-2.5], [1.0], [1 + 1e-9], [np.nan], [largest]])
    expected = np.arcsinh(np.nan_to_num((values - 1) / 2))
    np.testing.assert_allclose(
        Scaling(["a"], [1.0], [2.0]).scorer()(values), expected, rtol=1e-14, atol=1e-15
    )


def shuffles_of_bars(df, capsys) -> int:
    """Execute ``df`` and count the hash shuffles in its final plan, excluding those keyed only by symbol."""
    df.collect()
    df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return len(
        re.findall(r"- Exchange hashpartitioning\((?!symbol#\d+, \d+\))", final_plan)
    )


@pytest.mark.parametrize(
    "place", [frames.spread, frames.widen], ids=lambda func: func.__name__
)
def test_sized_shuffles_are_not_coalesced_with_high_shuffle_partitions(spark, place):
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 5 * min_partitions)
    try:
        groups = place(
            spark.range(5000).withColumn("key", F.col("id") % 1000),
            "key",
            at_least=min_partitions,
        ).groupBy("key")
        assert groups.count().rdd.getNumPartitions() == min_partitions
    finally:
        spark.conf.set(conf_key, original_value)


def test_scaler_fits_heterogeneous_matrix_blocks_in_one_pass(spark, monkeypatch):
    columns = {
        "large": "1e9 + sin(id)",
        "rising": "double(id)",
        "late": "IF(id > 2500, 5e7 + cos(id), NULL)",
    }
    df = spark.range(0, 4000, 1, 3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items()), "1e9 / 3 flat"
    )
    matrix = Matrix.of(df, F.array(*df.columns), 4)
    df_class = type(df)
    passes = []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: passes.append(args[1]) or map_in_arrow(*args),
    )
    scaler = Scaling.fit_matrix(matrix, df.columns)
    values = np.array(df.collect(), float)
    assert len(passes) == 1
    assert scaler.centers == pytest.approx(np.nanmean(values, axis=0))
    assert scaler.scales == pytest.approx([*np.nanstd(values[:, :3], axis=0), 1])
