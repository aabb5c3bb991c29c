"""Test that jobs write persisted tables idempotently and recover from interrupted runs."""

from __future__ import annotations

import random
from tests.support import (
    assert_same,
    collect_column,
    run_duckdb,
    collect_rows,
    utc,
    write_tables,
)
from tickloom.plans import quality, trading, trading_sql
from tickloom.sources import logs
from tickloom.sources.tables import VENUE_MEASURES


def test_updates_change_only_targeted_rows_and_columns(spark, tmp_path):
    path, key = f"{tmp_path}/table", ["id"]
    logs.insert_rows(
        spark.createDataFrame(
            [(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)],
            "id int, name string, x double",
        ),
        path,
        key,
    )
    updates_df = spark.createDataFrame(
        [(1, None), (3, 3.0), (9, 9.0)], "id int, x double"
    )

    (changed,) = collect_rows(logs.update_rows(updates_df.filter("id = 1"), path, key))
    assert (changed.old, changed.x) == ({"x": 1.0}, None)
    assert collect_column(logs.update_rows(updates_df, path, key), "id") == [3]
    assert logs.update_rows(updates_df, path, key).isEmpty()
    logs.compact(spark, path, key, f"{tmp_path}/compact")
    current = collect_rows(logs.read_log(spark, f"{tmp_path}/compact"), "id")
    assert [(row.name, row.x) for row in current] == [("a", None), ("b", 2), ("c", 3)]


def test_orders_and_exits_write_to_same_trade_log(spark, shared_tables, tmp_path):
    for _ in range(2):
        order_count = trading.bracket_orders(spark, shared_tables, tmp_path).count()
        exit_count = (
            trading.close_open_trades(spark, shared_tables, tmp_path)
            .dropna(subset=["exit_ts"])
            .count()
        )
    exits_by_trade_id = {
        row["trade_id"]: row
        for row in run_duckdb(shared_tables, trading_sql.OPEN_TRADE_EXITS).to_pylist()
        if row["exit_ts"]
    }
    expected = [
        row | exits_by_trade_id.get(row["trade_id"], {})
        for row in run_duckdb(
            shared_tables, "SELECT DISTINCT * FROM trade_log"
        ).to_pylist()
    ]

    current_df = logs.read_current(spark, f"{tmp_path}/trade_log", ["trade_id"])
    assert_same(current_df.filter("trade_id NOT LIKE 'poll-%'"), expected)
    assert (
        current_df.filter(
            "trade_id LIKE 'poll-%' AND exit_ts IS NULL AND stop_price = round(stop_price, 2)"
        ).count()
        == order_count
    )
    assert (
        logs.read_log(spark, f"{tmp_path}/trade_log").count()
        == len(expected) + order_count + exit_count
    )


def test_repair_is_idempotent(spark, shared_tables, tmp_path):
    repaired_df = quality.repair_venue_minutes(spark, shared_tables, tmp_path)
    stored_df = logs.read_latest(spark, f"{tmp_path}/venue_minutes")
    assert stored_df.columns == ["symbol", "venue", "ts", *VENUE_MEASURES, "date"]
    stored_df.write.parquet(f"{tmp_path}/again/venue_minutes.parquet")
    assert_same(
        quality.repair_venue_minutes(spark, f"{tmp_path}/again", tmp_path).drop(
            "repaired"
        ),
        repaired_df.drop("repaired"),
    )


def test_rerun_with_changed_rules_updates_stored_table(spark, shared_tables, tmp_path):
    quality.repair_venue_minutes(
        spark, shared_tables, tmp_path, rules=[], clock_offset_minutes=7
    )
    repaired_df = quality.repair_venue_minutes(spark, shared_tables, tmp_path).drop(
        "repaired"
    )
    (tmp_path / "venue_minutes/run=9999-unfinished").mkdir()
    assert_same(
        logs.read_latest(spark, f"{tmp_path}/venue_minutes").select(
            *repaired_df.columns
        ),
        repaired_df,
    )


def test_drops_sparse_measures_before_incomplete_rows(spark, tmp_path):
    values = [
        {"delta": 0.0, "trade_count": 7},
        {"delta": 1.0, "trade_count": 8, "close": 5.0},
        {"delta": 2.0},
        {},
    ]
    rows = [
        row | {"symbol": "A", "venue": "perp", "ts": utc(f"2025-01-06 00:0{k}")}
        for k, row in enumerate(values)
    ]
    tables = write_tables(
        tmp_path / "tables",
        venue_minutes=[*rows, *rows[2:], rows[3] | {"venue": "a/b"}],
    )
    result = collect_rows(
        quality.drop_sparse_measures(spark, tables, tmp_path), "venue", "ts"
    )
    assert [(row.venue, row.measure_names, row.measure_values) for row in result] == [
        ("a/b", [], []),
        ("perp", ["delta", "trade_count"], [0, 7]),
        ("perp", ["delta", "trade_count"], [1, 8]),
    ]
    stored_df = logs.read_latest(spark, f"{tmp_path}/complete_minutes/venue-perp")
    assert (stored_df.columns[3:], stored_df.count()) == (["delta", "trade_count"], 2)
    report = collect_rows(
        logs.read_log(spark, f"{tmp_path}/reports/sparse_measures"), "venue"
    )
    assert [(len(row.dropped), row.rows_before, row.rows_after) for row in report] == [
        (29, 1, 1),
        (27, 4, 2),
    ]


def test_update_reads_only_affected_month_partition(spark, tmp_path):
    path, key = f"{tmp_path}/ledger", ["trade_id"]
    entries = [
        (str(month), utc(f"2025-{month:02}-01 00:00"), None) for month in range(1, 7)
    ]
    trades_df = spark.createDataFrame(
        entries, "trade_id string, entry_ts timestamp, pnl double"
    )
    logs.insert_rows(trades_df, path, key, dated_by="entry_ts")

    # Temporarily corrupt the other month partitions so that reading them would fail.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("ledger/*/*/part-*")
        if "2025-03" not in str(file)
    }
    for file in backups:
        file.write_bytes(b"not parquet")
    march_df = trades_df.filter("trade_id = '3'")
    for pnl in (5.0, 7.0):
        changed_df = logs.update_rows(
            march_df.fillna(pnl).selectExpr("*", "'late' AS note"),
            path,
            key,
            dated_by="entry_ts",
        )
    logs.insert_rows(march_df, path, key, dated_by="entry_ts")
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) == 5 and [
        (row.old["pnl"], row.pnl) for row in collect_rows(changed_df)
    ] == [(5, 7)]
    current = collect_rows(logs.read_current(spark, path, key), "trade_id")
    assert [(row.pnl, row.note) for row in current] == [(None, None)] * 2 + [
        (7, "late")
    ] + [(None, None)] * 3
    assert logs.read_log(spark, path).count() == 6 + 2


def test_empty_partitioned_table_can_be_read_and_updated(spark, tmp_path):
    path = f"{tmp_path}/ledger"
    empty_df = spark.createDataFrame(
        [], "trade_id string, entry_ts timestamp, pnl double"
    )
    logs.insert_rows(empty_df, path, ["trade_id"], dated_by="entry_ts")
    assert logs.update_rows(empty_df, path, ["trade_id"], dated_by="entry_ts").isEmpty()
    assert logs.read_current(spark, path, ["trade_id"]).columns == empty_df.columns
