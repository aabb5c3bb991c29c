"""Compare the ingest jobs with standard-library reference parsers on the prebuilt landed files."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, time, timedelta, timezone

import pytest

from tests.support import NEW_YORK, assert_same, query_records, collect_rows
from tickloom.operators.cleaning import PRICES
from tickloom.plans import exports, ingest
from tickloom.sources import landed
from tickloom.sources.landed import (
    EXPORT_COLUMNS,
    EXPORT_NUMERIC_COLUMNS,
    EXPORT_PERCENT_COLUMNS,
)


def files(folder, kind):
    return query_records(
        folder,
        f"FROM landed_files WHERE kind = '{kind}' AND body != '' ORDER BY file_id",
    )


def try_parse(parse, *args):
    try:
        return parse(*args)
    except (TypeError, ValueError):
        return None


def number(text):
    value = try_parse(float, text)
    return value if value is not None and math.isfinite(value) else None


def is_complete(bar):
    return all(bar.get(name) is not None for name in ("ts", *PRICES))


def latest(bars):
    return list(
        {(bar["symbol"], bar["ts"]): bar for bar in bars if is_complete(bar)}.values()
    )


def read_export_lines(file, required_columns):
    """Return each data line's text and trimmed cells keyed by header, or [] if a required column is missing."""
    header, *lines = re.split("\r?\n", file.body.removeprefix("﻿"))
    columns = [name.strip() for name in header.split(";")]
    if not set(required_columns) <= set(columns):
        return []
    return [
        (
            line,
            dict.fromkeys(columns, "")
            | dict(zip(columns, map(str.strip, line.split(";")))),
        )
        for line in lines
        if line
    ]


def test_history_pages_match_reference(spark, shared_tables):
    field_map = dict(
        zip(
            (*PRICES, "volume", "vwap", "trade_count"),
            ("o", "h", "l", "c", "v", "vw", "n"),
        )
    )
    bars = []
    for file in files(shared_tables, "epoch_json"):
        page = try_parse(json.loads, file.body) or {}
        for bar in (
            page.get("results", []) if page.get("status") in ("OK", "DELAYED") else []
        ):
            ts = (
                datetime.fromtimestamp(bar["t"] / 1000, timezone.utc)
                if "t" in bar
                else None
            )
            bars.append(
                vars(file)
                | {name: bar.get(field) for name, field in field_map.items()}
                | {"ts": ts}
            )
    assert_same(ingest.ingest_history_pages(spark, shared_tables), latest(bars))


def test_live_pages_match_reference(spark, shared_tables):
    symbol_map = {
        row.vendor_symbol: row.symbol
        for row in query_records(shared_tables, "FROM instruments ORDER BY symbol DESC")
    }
    bars = []
    for file in files(shared_tables, "text_json"):
        page = try_parse(json.loads, file.body) or {}
        raw_bars = page.get("values", []) if page.get("code", 200) == 200 else []
        default_volume = (
            {} if any("volume" in bar for bar in raw_bars) else {"volume": 1.0}
        )
        for bar in raw_bars:
            local_ts = try_parse(datetime.fromisoformat, bar.get("datetime"))
            key = {
                "symbol": symbol_map.get(file.symbol, file.symbol),
                "file_id": file.file_id,
            }
            key["ts"] = local_ts and local_ts.replace(tzinfo=NEW_YORK).astimezone(
                timezone.utc
            )
            bars.append(
                key
                | {name: number(bar.get(name)) for name in (*PRICES, "volume")}
                | default_volume
            )
    assert_same(ingest.ingest_live_pages(spark, shared_tables), latest(bars))


def test_session_csv_matches_reference(spark, shared_tables):
    bars = []
    for file in files(shared_tables, "plain_csv"):
        for raw_ts, *cells in (line.split(",") for line in file.body.splitlines()[1:]):
            values = dict(zip((*PRICES, "volume"), map(number, cells)))
            bars.append(
                values
                | {
                    "symbol": file.symbol,
                    "ts": try_parse(datetime.fromisoformat, raw_ts),
                }
            )
    session_bars = [
        bar
        for bar in latest(bars)
        if time(9, 30) <= bar["ts"].astimezone(NEW_YORK).time() < time(16)
    ]
    latest_ts = {
        bar["symbol"]: bar["ts"]
        for bar in sorted(session_bars, key=lambda bar: bar["ts"])
    }
    recent_bars = [
        bar
        for bar in session_bars
        if latest_ts[bar["symbol"]] - bar["ts"] <= timedelta(days=360)
    ]
    expected = [
        bar | {"trade_date": bar["ts"].astimezone(NEW_YORK).date()}
        for bar in recent_bars
    ]
    assert_same(ingest.ingest_session_csv(spark, shared_tables), expected)


def test_bar_exports_match_reference(spark, shared_tables):
    lines = []
    for file in files(shared_tables, "export_csv"):
        for line_index, (_, cells) in enumerate(
            read_export_lines(file, EXPORT_COLUMNS.values())
        ):
            bar = {
                name: number(cells[header])
                for name, header in EXPORT_NUMERIC_COLUMNS.items()
            }
            for name, header in EXPORT_PERCENT_COLUMNS.items():
                digits = re.sub("[%' ]", "", cells[header])
                bar[name] = (
                    number(digits if "." in digits else digits.replace(",", ".")) or 0
                ) / 100
            bar["ts"] = try_parse(
                datetime.strptime,
                cells["Time UTC"].replace("/", ".") + "Z",
                "%d.%m.%Y %H:%M:%S%z",
            )
            if is_complete(bar):
                values = tuple((name, value or 0.0) for name, value in bar.items())
                lines.append(
                    (
                        file.symbol,
                        bar["ts"],
                        file.file_name,
                        file.file_id,
                        line_index,
                        values,
                    )
                )
    deduplicated = {(line[0], line[-1]): line for line in sorted(lines)}
    expected, seq_by_symbol = [], {}
    for symbol, _, _, file_id, _, values in sorted(deduplicated.values()):
        seq_by_symbol[symbol] = seq_by_symbol.get(symbol, -1) + 1
        expected.append(
            dict(values, symbol=symbol, seq=seq_by_symbol[symbol], file_id=file_id)
        )
    assert_same(ingest.ingest_bar_exports(spark, shared_tables), expected)


def test_annotated_lines_match_reference(spark, shared_tables):
    expected = []
    for file in files(shared_tables, "export_csv"):
        valid_close_count = 0
        for line_no, (text, cells) in enumerate(
            read_export_lines(file, list(EXPORT_COLUMNS.values())[:6]), 1
        ):
            close = number(cells["Close"])
            valid_close_count += close is not None
            scored = close is not None and valid_close_count > 60
            line = {
                "file_id": file.file_id,
                "line_no": line_no,
                "line_text": text,
                "close": close,
            }
            expected.append(line | {"scored": scored, "has_forecasts": scored})
    result = exports.annotate_bar_exports(spark, shared_tables)
    assert_same(
        result.selectExpr(
            *result.columns[:5], "pred_1 + pred_60 IS NOT NULL AS has_forecasts"
        ),
        expected,
    )


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        ("export_csv", ingest.ingest_bar_exports),
        ("plain_csv", ingest.ingest_session_csv),
    ],
)
def test_split_scan_matches_whole_file_read(
    spark, shared_tables, tmp_path, small_splits, kind, job
):
    (csv_dir := tmp_path / "csv").mkdir()
    for file in files(shared_tables, kind):
        (csv_dir / f"{file.symbol}_{file.file_id:06}.csv").write_bytes(
            file.body.encode()
        )
    landed.read_landed_folder(spark, str(csv_dir), kind).write.parquet(
        f"{tmp_path}/landed_files.parquet"
    )
    expected = job(spark, str(tmp_path)).toArrow()
    assert expected.num_rows
    assert_same(job(spark, str(tmp_path), csv_dir=str(csv_dir)), expected, tolerance=0)


def test_large_export_preserves_row_order_across_partitions(
    spark, tmp_path, small_splits
):
    # Synthetic data: all bars have the same timestamp, so their order depends only on position in the file.
    closes = [(7919 * i) % 3001 for i in range(3000)]
    lines = [
        ";".join(["01.02.2025 10:00:00", *[str(close)] * (len(EXPORT_COLUMNS) - 1)])
        for close in closes
    ]
    (tmp_path / "FUT_all.csv").write_bytes(
        "\r\n".join(["\ufeff" + ";".join(EXPORT_COLUMNS.values()), "", *lines]).encode()
    )
    headers_df, lines_df = landed.scan_csv_folder(spark, str(tmp_path), "export_csv")
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 10
    bars_df = landed.export_bars(
        landed.parse_export_values(
            landed.validate_export_headers(headers_df), lines=lines_df
        )
    )
    assert [bar.close for bar in collect_rows(bars_df, "seq")] == closes
