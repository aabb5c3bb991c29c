"""Test model jobs for sample selection, leakage, reproducibility and holdout performance on an injected signal."""

from __future__ import annotations

import json
import random
import statistics
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import market, plain
from tests.support import (
    MINUTE,
    NEW_YORK,
    assert_same,
    collect_column,
    run_duckdb,
    group_records,
    new_york,
    collect_rows,
    write_tables,
)
from tickloom.operators import series
from tickloom.plans import (
    classifiers,
    datasets_sql,
    exports,
    features_sql,
    inputs,
    regressors,
)
from tickloom.sources.logs import read_current, read_log

START = new_york("2026-03-05 08:00")


def trending_bars() -> list[dict]:
    """Generate bars for two symbols with persistent drift and one too short to forecast, plus a few rows with nulls."""
    rng = random.Random(11)
    bar_counts = {"STOCK": 4300, "INDEX": 900, "YOUNG": 150}
    rows = [
        row
        for symbol, n in bar_counts.items()
        for row in market.walk(
            rng, symbol, [START + k * MINUTE for k in range(n)], 4, 0.8
        )
    ]
    return market.deliveries(
        rows
        + [row | {"close": None} for row in rows[::400]]
        + [row | {"volume": None} for row in rows[::500]]
    )


@pytest.fixture(scope="module")
def trending(spark, tmp_path_factory) -> str:
    forecast_log = [
        {
            "row_id": row_id,
            "symbol": symbol,
            "made_at": START + minutes * MINUTE,
            "pred_60m": 1.0,
            "q10_60m": 0.5,
        }
        for row_id, (symbol, minutes) in enumerate(
            [
                ("STOCK", 218.5),
                ("STOCK", 219),
                ("STOCK", 300),
                ("STOCK", 300),
                ("GONE", 300),
            ]
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("trending"),
        instruments=market.INSTRUMENTS,
        minute_bars=trending_bars(),
        forecast_log=forecast_log,
    )


def auc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(list(labels), dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_annotated_exports_preserve_original_text(spark, built_tables, tmp_path):
    # Synthetic exports with a byte-order mark, a non-numeric cell and a truncated line; the second adds 500 to closes.
    def make_export_lines(offset):
        closes = [
            candle["close"] + offset
            for candle in market.generate_candles(random.Random(2), 70, 100, 0.25, 4)
        ]
        lines = [f'x;1;2;0.5; {close} ;"5"' for close in closes]
        return [
            "﻿Time UTC;Open;High;Low;Close;Volume",
            *lines[:65],
            "x;1;2;0.5;n/a;5",
            "x;1",
            *lines[65:],
        ]

    metadata = {
        "kind": "export_csv",
        "symbol": "FUT",
        "file_name": "a.csv",
        "landed_at": START,
    }
    files = [
        metadata
        | {"file_id": i, "body": "\r\n".join(make_export_lines(500 * i)) + "\r\n\r\n"}
        for i in (0, 1)
    ]
    tables = write_tables(
        tmp_path / "tables",
        landed_files=files,
        range_bars=run_duckdb(built_tables, "FROM range_bars").to_pylist(),
    )
    base_rows, shifted_rows = group_records(
        collect_rows(
            exports.annotate_bar_exports(spark, tables, tmp_path), "file_id", "line_no"
        ),
        "file_id",
    ).values()

    assert [row.line_text for row in base_rows] == make_export_lines(0)[1:]
    assert [row.line_no for row in base_rows if row.scored] == [
        *range(61, 66),
        *range(68, 73),
    ]
    assert all(
        (row.pred_60 is not None) == (row.pred_1 is not None) == row.scored
        for row in base_rows
    )
    assert [row.pred_30 + 500 for row in base_rows if row.scored] == pytest.approx(
        [row.pred_30 for row in shifted_rows if row.scored]
    )
    (output_file,) = tmp_path.glob("annotated_exports/*/file_id=0/part-*")
    lines = output_file.read_text().splitlines()
    assert len(lines) == 73 and all(
        new.startswith(old) and new.count(";") == 12
        for old, new in zip(make_export_lines(0), lines)
    )


def test_walk_forward_control(spark, trending, tmp_path):
    folds_sql = f"""SELECT symbol, atr_multiple, unnest([0, 1]) AS trial, fold, count(*) AS n, avg(label) AS base_rate,
                       avg(resolved::INT) AS resolved_share
        FROM (SELECT *, row_number() OVER (series ORDER BY ts) - 1 AS number, count(*) OVER series AS total,
                     unnest([0, 1, 2, 3, 4]) AS fold
              FROM ({datasets_sql.ATR_BARRIER_RETURNS}) WHERE ts >= '{START + 120 * MINUTE}'
              WINDOW series AS (PARTITION BY symbol, atr_multiple))
        WHERE number >= total * (5 + fold) // 10 AND number < total * (6 + fold) // 10
        GROUP BY symbol, atr_multiple, fold"""
    result = classifiers.walk_forward_control(spark, trending, tmp_path)
    assert_same(
        result.drop("accuracy", "edge", "ev_pct"),
        run_duckdb(trending, folds_sql),
        ["symbol", "atr_multiple", "trial", "fold"],
    )
    rows = collect_rows(result)
    assert all((row.edge is None) == (row.n < 180) for row in rows)
    assert plain.mean([row.accuracy for row in rows if row.n >= 180]) > 0.65
    assert (
        collect_column(
            read_log(spark, f"{tmp_path}/reports/verdicts").where("symbol = 'INDEX'"),
            "passed",
        )
        == [False] * 3
    )


def test_short_history_uses_all_training_samples(spark, tmp_path):
    venue_minutes = [
        row
        for row in market.generate_order_flow(random.Random(3), count=190)[0]
        if row["symbol"] == "COIN"
    ]
    result = classifiers.flow_direction_classifier(
        spark, write_tables(tmp_path, venue_minutes=venue_minutes)
    )
    assert len(set(collect_column(result, "p_up")) - {0.5}) == 14


def test_feature_windows_and_external_model_scoring(spark, shared_tables, tmp_path):
    joined_sql = f"""FROM ({features_sql.VENUE_FLOW_FEATURES})
        JOIN (SELECT DISTINCT symbol, ts, close, volume FROM venue_minutes WHERE venue = 'perp') USING (symbol, ts)"""
    expected = []
    for symbol, pdf in (
        run_duckdb(shared_tables, f"{joined_sql} ORDER BY ts")
        .to_pandas()
        .groupby("symbol")
    ):
        raw = pdf[classifiers.WINDOW_FEATURES[1:]].mask(pdf.volume == 0)
        raw.insert(0, "bar_return", pdf.close.pct_change())
        train_size, closes = 4 * len(pdf) // 5, pdf.close.tolist()
        scales = raw[:train_size].std(ddof=0).where(raw[:train_size].nunique() > 1, 1)
        scaled = ((raw - raw[:train_size].mean()) / scales).fillna(0).to_numpy()
        expected += [
            {
                "symbol": symbol,
                "ts": pdf.ts.iloc[i],
                "stage": "train" if i < train_size else "validation",
            }
            | {"features": scaled[i - 59 : i + 1].tolist()}
            | {"went_up": closes[i + 60] > closes[i] if i + 60 < len(pdf) else None}
            for i in [*range(59, train_size), *range(train_size + 59, len(pdf))]
        ]
    assert_same(
        classifiers.feature_windows(spark, shared_tables, tmp_path),
        expected,
        tolerance=1e-6,
    )

    predictions_df = classifiers.serve_flow_direction(
        spark,
        shared_tables,
        tmp_path,
        lambda: lambda windows: (np.tanh(windows[:, -1, 1]) + 1) / 2,
    )
    scores = {(row.symbol, row.ts): row.p_up for row in collect_rows(predictions_df)}
    matched_rows = [row for row in expected if (row["symbol"], row["ts"]) in scores]
    assert len(matched_rows) > 0.9 * len(expected)
    assert [scores[row["symbol"], row["ts"]] for row in matched_rows] == pytest.approx(
        [(np.tanh(row["features"][-1][1]) + 1) / 2 for row in matched_rows]
    )


def validation_labels(folder, up_bps, down_bps, hold, warmup):
    holdout_labels = []
    for bars in plain.perp_bars(folder).values():
        labels = []
        for i in range(warmup, len(bars)):
            upper, lower = bars[i].close * (1 + up_bps / 1e4), bars[i].close * (
                1 - down_bps / 1e4
            )
            first_hit = next(
                (
                    bar
                    for bar in bars[i + 1 : i + 1 + hold]
                    if bar.high >= upper or bar.low <= lower
                ),
                None,
            )
            labels += (
                [first_hit.high >= upper]
                if first_hit and (first_hit.high >= upper) != (first_hit.low <= lower)
                else []
            )
        holdout_labels += labels[4 * len(labels) // 5 :]
    return {
        "up_bps": up_bps,
        "down_bps": down_bps,
        "hold": hold,
        "n": len(holdout_labels),
        "base_rate": plain.mean(holdout_labels),
    }


def test_feature_family_ablation(spark, built_tables):
    result = classifiers.flow_family_ablation(spark, built_tables)
    assert_same(
        result.select("hold", "n", "base_rate"),
        [validation_labels(built_tables, 30, 30, hold, 480) for hold in (30, 120)] * 8,
    )
    assert all(
        row.accuracy > 0.55 and abs(row.lift) < 0.05 for row in collect_rows(result)
    )


def test_ablation_shows_lift_only_for_family_with_injected_signal(spark, tmp_path):
    """Synthetic net liquidations deliberately leak the 20-minute forward price change of a driftless random walk."""
    timestamps = [START + k * MINUTE for k in range(3000)]
    bars = market.walk(random.Random(5), "COIN", timestamps, step_ticks=15)
    venue_minutes = [bar | {"venue": "perp"} for bar in bars] + [
        bar
        | {
            "venue": "combined",
            "net_liq": future_bar["close"] - bar["close"],
            "liq_total": 9,
            "oi_close": bar["volume"],
        }
        for bar, future_bar in zip(bars, bars[20:])
    ]
    tables = write_tables(tmp_path, venue_minutes=venue_minutes)
    result = classifiers.flow_family_ablation(
        spark, tables, families=["liq", "oi"], holds=[30]
    )
    lifts = {row.family: row.lift for row in collect_rows(result)}
    assert lifts["liq"] > 0.2 and lifts["all"] > 0.2 and abs(lifts["oi"]) < 0.05


def test_barrier_size_sweep(spark, tmp_path):
    """Labels overlap by up to 120 bars, so a meaningful accuracy estimate requires a long history."""
    tables = write_tables(
        tmp_path / "tables",
        venue_minutes=market.generate_order_flow(random.Random(7), count=15_000)[0],
    )
    result = classifiers.barrier_size_sweep(
        spark, tables, tmp_path, up_bps=[20, 60], down_bps=[15, 40]
    )
    expected = [
        validation_labels(tables, *params, 120)
        for params in product([20, 60], [15, 40], [60, 120])
    ]
    assert_same(result.drop("accuracy", "ev_bps"), expected)
    assert all(row.accuracy > 0.55 for row in collect_rows(result))
    assert read_log(spark, f"{tmp_path}/reports/ev_matrix").count() == 4


def test_regressor_comparison(spark, trending, tmp_path):
    results = group_records(
        collect_rows(regressors.compare_regressors(spark, trending, tmp_path)), "symbol"
    )
    assert set(results) == {"STOCK", "INDEX"}
    for symbol, rows in results.items():
        price_changes = np.diff(
            [bar.close for bar in plain.minute_bars(trending)[symbol]]
        )
        fold_size = (len(price_changes) + 1 - 120) // 6
        naive_rmse = np.sqrt(
            (price_changes[-5 * fold_size :].reshape(5, fold_size) ** 2).mean(axis=1)
        ).mean()
        assert [(row.n, row.naive_rmse) for row in rows] == [
            (5 * fold_size, pytest.approx(naive_rmse))
        ] * 3
        assert [row.best for row in sorted(rows, key=lambda row: row.rmse)] == [
            True,
            False,
            False,
        ]
        assert min(row.rmse for row in rows) < naive_rmse
    assert [
        (row.symbol, row.n)
        for row in collect_rows(read_log(spark, f"{tmp_path}/reports/holdout"))
    ] == [("STOCK", 1440)]


def test_multi_horizon_regression(spark, trending):
    expected = [
        vars(bars[i])
        | {
            "horizon": h,
            "actual_return_pct": 100 * (bars[i + h].close / bars[i].close - 1),
        }
        for bars, h in product(plain.minute_bars(trending).values(), (5, 60))
        for i in range(120 + 4 * (len(bars) - 180) // 5, len(bars) - 60)
    ]
    result = regressors.multi_horizon_regression(spark, trending, horizons=(5, 60))
    assert_same(result.drop("predicted_return_pct"), expected)
    short_horizon = result.where("horizon = 5").toArrow().to_pandas()
    assert (
        (short_horizon.predicted_return_pct - short_horizon.actual_return_pct) ** 2
    ).mean() < 0.8 * (short_horizon.actual_return_pct**2).mean()
