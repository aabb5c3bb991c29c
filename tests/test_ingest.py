"""Tests for ingesting landed files and bar deliveries. All file contents, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.errors import PySparkException

from tests import market
from tests.support import (
    assert_same,
    collect_column,
    run_duckdb,
    collect_rows,
    utc,
    write_tables,
)
from tickloom.plans import ingest
from tickloom.plans.inputs_sql import MINUTE_BARS
from tickloom.sources import bar_store, landed
from tickloom.sources.logs import read_log

NOON = utc("2025-01-06 12:00")
EXPORT_HEADER = "Bar;" + ";".join(landed.EXPORT_COLUMNS.values())


def landed_files(folder, kind, bodies, symbol="AAA", **tables):
    files = [
        {
            "file_id": file_id,
            "kind": kind,
            "symbol": symbol,
            "file_name": f"{file_id}.txt",
            "landed_at": NOON,
            "body": body,
        }
        for file_id, body in enumerate(bodies, 1)
    ]
    return write_tables(folder / "tables", landed_files=files, **tables)


def make_history_page(*bars, status="OK"):
    results = [
        {
            "t": int(NOON.timestamp()) * 1000 + 60_000 * minute,
            "o": 1,
            "h": 2.5,
            "l": 0.5,
        }
        | overrides
        for minute, overrides in bars
    ]
    return json.dumps(
        {"results": results, "unknown": {"a": [1]}, "status": status}, indent=1
    )


def test_ingest_history_pages(spark, tmp_path):
    valid_body = json.dumps(
        {
            "status": "OK",
            "results": json.loads(make_history_page((7, {"c": 1}), (8, {"c": 1})))[
                "results"
            ],
        }
    )
    bodies = [
        make_history_page(
            (0, {"c": 1.0, "v": 5, "vw": 1.1, "n": 3}), (1, {"c": 1.1}), (2, {"c": 1.2})
        ),
        make_history_page(
            (1, {"c": 2.0}), (1, {"c": 2.1, "v": "junk"}), (2, {}), status="DELAYED"
        ),
        make_history_page((3, {"c": 9}), status="ERROR"),
        make_history_page((4, {"c": 9}), status="ok"),
        *(
            valid_body[: valid_body.index("}") + 1],
            valid_body[:-1],
            valid_body[:-2],
            valid_body + " trailing",
            valid_body.replace('"', "'"),
        ),
        '{"status": "OK"}',
        "<html></html>",
        "",
        None,
    ]
    tables = landed_files(tmp_path, "epoch_json", bodies)
    output_dir = tmp_path / "out"
    bars = collect_rows(ingest.ingest_history_pages(spark, tables, output_dir), "ts")
    assert [
        (b.ts.minute, b.close, b.volume, b.trade_count, b.file_id) for b in bars
    ] == [
        (0, 1.0, 5, 3, 1),
        (1, 2.1, None, None, 2),
        (2, 1.2, None, None, 1),
    ]
    unusable_pages = collect_rows(
        read_log(spark, f"{output_dir}/reports/unusable_pages"), "file_id"
    )
    assert [page.file_id for page in unusable_pages] == list(range(3, len(bodies) + 1))
    assert unusable_pages[0].status == "ERROR"

    ingest.ingest_history_pages(spark, tables, output_dir)
    assert read_log(spark, f"{output_dir}/bars").count() == 3

    bodies_with_correction = [
        *bodies,
        make_history_page((2, {"c": 1.2}), (1, {"c": 3.0})),
    ]
    ingest.ingest_history_pages(
        spark,
        landed_files(tmp_path / "later", "epoch_json", bodies_with_correction),
        output_dir,
    )
    assert read_log(spark, f"{output_dir}/bars").count() == 4
    assert collect_column(
        ingest.read_ingested_bars(spark, output_dir), "close", "ts"
    ) == [1.0, 3.0, 1.2]


def make_live_page(*bars, **fields):
    return json.dumps(
        fields
        | {
            "values": [
                {"datetime": ts, "open": "1", "high": "2", "low": "0.5", "close": "1.5"}
                | overrides
                for ts, overrides in bars
            ]
        }
    )


def test_ingest_live_pages(spark, tmp_path):
    bodies = [
        make_live_page(
            ("2025-11-02 01:30:00", {}),
            ("2025-03-09 02:30:00", {}),
            ("n/a", {}),
            ("2025-02-30 10:00:00", {}),
        ),
        make_live_page(
            ("2025-06-02 10:00:00", {"volume": "7"}),
            ("2025-06-02 10:01:00", {}),
            code=200,
        ),
        make_live_page(
            ("2025-06-02 10:00:00", {"close": "NaN"}),
            ("2025-06-02 10:02:00", {"volume": "1e999"}),
        ),
        make_live_page(
            ("2025-06-02 10:03:00", {}), code=429, message="Too many requests"
        ),
    ]
    aliases = [
        market.INSTRUMENTS[0] | {"symbol": symbol, "vendor_symbol": "X/USD"}
        for symbol in ("XB", "XA")
    ]
    tables = landed_files(tmp_path, "text_json", bodies, "X/USD", instruments=aliases)
    bars = collect_rows(ingest.ingest_live_pages(spark, tables, tmp_path / "out"), "ts")
    assert {bar.symbol for bar in bars} == {"XA"}
    assert [(bar.ts, bar.volume) for bar in bars] == [
        (utc("2025-03-09 07:30"), 1),
        (utc("2025-06-02 14:00"), 7),
        (utc("2025-06-02 14:01"), None),
        (utc("2025-06-02 14:02"), None),
        (utc("2025-11-02 05:30"), 1),
    ]
    assert collect_column(
        read_log(spark, f"{tmp_path}/out/reports/error_pages"), "message"
    ) == ["Too many requests"]


def make_export_line(second, close, percent="0%", date="06.01.2025", volume="5"):
    return f"1;{date} 12:00:{second:02};1;2;0.5;{close};{volume};3;2;1;1;1;0;0;{percent};10%"


def test_ingest_bar_exports(spark, tmp_path):
    first_export = [
        EXPORT_HEADER,
        make_export_line(0, 1, "12.5%"),
        make_export_line(1, 1.2, " 12,5 % "),
        make_export_line(1, 1.1, "1'250.0%"),
        "",
        "2;x",
    ]
    second_export = [
        EXPORT_HEADER,
        make_export_line(1, 1.2, "12.5%", "06/01/2025"),
        make_export_line(2, 1.3, "", volume="n/a"),
        make_export_line(3, ""),
    ]
    reordered = "\r\n".join(
        ";".join(reversed(line.split(";"))) for line in second_export
    )
    bodies = [
        "\n".join(first_export),
        "﻿" + reordered + "\r\n",
        "\n".join(first_export).replace("Max Delta", "Other"),
        None,
    ]
    tables = landed_files(tmp_path, "export_csv", bodies)
    output_dir = tmp_path / "out"

    bars = collect_rows(ingest.ingest_bar_exports(spark, tables, output_dir), "seq")
    assert [
        (b.seq, b.close, b.volume, b.delta_per_volume, b.file_id) for b in bars
    ] == [
        (0, 1.0, 5, 0.125, 1),
        (1, 1.1, 5, 12.5, 1),
        (2, 1.2, 5, 0.125, 2),
        (3, 1.3, 0, 0, 2),
    ]
    assert bars[0].ts == NOON
    assert collect_column(
        read_log(spark, f"{output_dir}/reports/rejected_files"), "missing", "file_id"
    )[0] == ["Max Delta"]
    (counts,) = collect_rows(read_log(spark, f"{output_dir}/reports/line_counts"))
    assert (
        counts.lines,
        counts.invalid_lines,
        counts.exact_duplicates,
        counts.unreadable_percents,
    ) == (7, 2, 1, 3)
    assert read_log(spark, f"{output_dir}/bars").count() == 4
    with pytest.raises(PySparkException, match="Unreadable line"):
        ingest.ingest_bar_exports(spark, tables, output_dir, strict=True)


def test_ingest_session_csv(spark, tmp_path):
    header = "ts,open,high,low,close,volume\n"
    timestamps = [
        "2024-01-12T15:00:00Z",
        "2024-01-12T20:59:00Z",
        "2025-01-06T14:29:00Z",
        "2025-01-06 09:30:00-05:00",
        "2025-01-06T21:00:00Z",
    ]
    second_file_data = (
        "2025-01-06T20:59Z,1,2,1,3,\r\n2025-01-06T14:30:00Z,1,2,1,4,x\r\n"
        "2025-01-06T15:00:00,1,2,1,5,1\r\n2025-01-06T15:01:00Z,1,2\r\n"
    )
    bodies = [
        header + "".join(f"{ts},1,2,1,2,9\n" for ts in timestamps),
        header + second_file_data,
        header,
        "",
        None,
    ]
    bars = collect_rows(
        ingest.ingest_session_csv(spark, landed_files(tmp_path, "plain_csv", bodies)),
        "ts",
    )
    assert [(bar.ts, bar.close, bar.volume) for bar in bars] == [
        (utc("2024-01-12 20:59"), 2, 9),
        (utc("2025-01-06 14:30"), 4, None),
        (utc("2025-01-06 20:59"), 3, None),
    ]


def test_parses_csv_on_disk_with_custom_column_order(spark, tmp_path):
    (tmp_path / "AAA_2025.csv").write_text(
        "time,last,o,h,l,v\n2025-01-06T12:00:00Z,4,1,5,0.5,9\n"
    )
    files_df = landed.read_landed_folder(spark, str(tmp_path), "plain_csv")
    (bar,) = collect_rows(
        landed.plain_bars(files_df, ["ts", "close", "open", "high", "low", "volume"])
    )
    assert (bar.symbol, bar.ts, bar.open, bar.close) == ("AAA", NOON, 1, 4)


CLEAN_BARS = f"""WITH {MINUTE_BARS}
    SELECT symbol, ts, seq, row_id, open, high, low, close, volume, vwap, deliveries
    FROM bars JOIN (SELECT symbol, ts, count(*) AS deliveries FROM minute_bars GROUP BY ALL) USING (symbol, ts)"""


def test_rejects_json_pages_with_trailing_content(spark):
    suffixes = [
        "",
        " \r\n",
        "}",
        "<html>x{}",
        "{}",
        ',{"end_mark": 1}',
        "]",
        ',{"end_mark": 1}]',
    ]
    for kind, page, parse in (
        ("epoch_json", make_history_page((0, {"c": 1.0})), landed.history_pages),
        ("text_json", make_live_page(("2025-06-02 10:00:00", {})), landed.live_pages),
    ):
        rows = [
            (file_id, kind, page + suffix) for file_id, suffix in enumerate(suffixes)
        ]
        pages_df = parse(
            spark.createDataFrame(rows, "file_id long, kind string, body string")
        )
        assert collect_column(pages_df.filter("usable"), "file_id") == [0, 1]


def test_clean_bars_handles_appends_and_overlapping_batches(
    spark, built_tables, tmp_path
):
    rows = run_duckdb(built_tables, "FROM minute_bars ORDER BY row_id").to_pylist()
    for folder, batch in (
        ("growing", rows[:-200]),
        ("growing", rows[-200:-50]),
        ("other", rows[-400:]),
    ):
        merged_df = ingest.clean_minute_bars(
            spark, write_tables(tmp_path / folder, minute_bars=batch), tmp_path / "out"
        )
    assert_same(merged_df, run_duckdb(built_tables, CLEAN_BARS))


def test_clean_bars_matches_reference_sql(spark, shared_tables, tmp_path):
    expected = run_duckdb(shared_tables, CLEAN_BARS)
    assert_same(ingest.clean_minute_bars(spark, shared_tables, tmp_path), expected)
    counts = collect_rows(read_log(spark, f"{tmp_path}/reports/deliveries"))
    assert (
        sum(row.rows - row.invalid - row.superseded for row in counts)
        == expected.num_rows
    )


def test_clean_bars_handles_out_of_order_and_replayed_batches(
    spark, built_tables, tmp_path
):
    rows = run_duckdb(built_tables, "FROM minute_bars").to_pylist()
    random.Random(1).shuffle(rows)
    first_batch, second_batch = (
        write_tables(tmp_path / f"batch{i}", minute_bars=rows[i::2]) for i in range(2)
    )
    for batch in (first_batch, second_batch, first_batch):
        merged_df = ingest.clean_minute_bars(spark, batch, tmp_path / "out")
    assert_same(merged_df, run_duckdb(built_tables, CLEAN_BARS))

    filtered_df = bar_store.read_bars(
        spark, f"{tmp_path}/out/bars", "STOCK", "2023-05-02", "2023-05-03"
    )
    assert {(bar.symbol, str(bar.ts.date())) for bar in collect_rows(filtered_df)} == {
        ("STOCK", "2023-05-02"),
        ("STOCK", "2023-05-03"),
    }
