"""Input tables and their schemas. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

LOG_HORIZONS = (15, 30, 45, 60)
"""Horizons, in minutes, at which forecasts and their actuals are logged."""

QUANTILE_LEVELS = {
    "q02": 0.02,
    "q10": 0.1,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q90": 0.9,
    "q98": 0.98,
}

SIZE_BUCKETS = tuple(f"vd_b{bucket}" for bucket in range(1, 12))
"""Volume delta columns, in ascending order of trade size."""

VENUE_MEASURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "delta",
    "trade_count",
    *SIZE_BUCKETS,
    "mark_price",
    "funding_rate",
    "oi_close",
    "net_liq",
    "liq_total",
    "ask_depth_1pct",
    "bid_depth_1pct",
    "tps_avg",
    "tps_max",
    "tps_min",
    "tps_inst",
)


def _double_fields_ddl(names: str | Iterable[str]) -> str:
    return ", ".join(
        f"{name} double"
        for name in (names.split() if isinstance(names, str) else names)
    )


SCHEMAS = {
    "instruments": "symbol string, vendor_symbol string, asset_class string, "
    + _double_fields_ddl("tick_size tick_value forecast_bias"),
    "minute_bars": f"row_id bigint, symbol string, ts timestamp, {_double_fields_ddl('open high low close volume vwap')}, "
    "trade_count bigint, loaded_at timestamp",
    "landed_files": "file_id bigint, kind string, symbol string, file_name string, landed_at timestamp, body string",
    "range_bars": "symbol string, bar_no bigint, ts timestamp, "
    + _double_fields_ddl(
        "open high low close volume ask bid delta session_delta max_delta min_delta"
    ),
    "classifier_scores": "symbol string, experiment string, trial int, bar_no bigint, fold int, stage string, "
    + _double_fields_ddl("p_up p_long p_short"),
    "venue_minutes": "symbol string, venue string, ts timestamp, "
    + ", ".join(
        f"{name} {'bigint' if name == 'trade_count' else 'double'}"
        for name in VENUE_MEASURES
    ),
    "perp_flow": "symbol string, ts timestamp, volume double, trade_count bigint, "
    + _double_fields_ddl("vd_retail vd_whale oi_close funding_rate book_skew"),
    "footprints": "symbol string, venue string, ts timestamp, bin_size double, "
    f"levels array<struct<{_double_fields_ddl('price buy sell')}>>",
    "model_outputs": "output_id bigint, symbol string, origin_ts timestamp, model_name string, val_loss double, "
    f"base_price double, quantiles array<struct<{_double_fields_ddl(QUANTILE_LEVELS)}>>, "
    "importance array<struct<variable_type string, variable_name string, score double>>, attention array<double>",
    "forecast_log": "row_id bigint, symbol string, made_at timestamp, last_price double, last_price_time string, "
    + _double_fields_ddl(
        f"{field}_{h}m"
        for field in ("pred", "q10", "q90", "confidence")
        for h in LOG_HORIZONS
    ),
    "forecast_actuals": "row_id bigint, symbol string, made_at timestamp, "
    + "".join(
        f"actual_{h}m_time string, actual_{h}m_price double, " for h in LOG_HORIZONS
    )
    + "recorded_at timestamp",
    "trade_log": "trade_id string, account_id bigint, symbol string, entry_ts timestamp, side string, "
    f"trade_type string, {_double_fields_ddl('qty entry_price stop_price target_price')}, max_hold_minutes bigint, "
    "confidence_15m double, confidence_60m double, exit_ts timestamp, exit_price double, exit_reason string, "
    "pnl double, pnl_pct double, hold_minutes bigint",
    "broker_snapshots": "snapshot_id bigint, account_id bigint, taken_at timestamp, portfolio_value double, "
    "buying_power double, quotes array<struct<symbol string, ap double, bp double>>, "
    "positions array<struct<symbol string, side string, qty double, current_price double>>, "
    "closed_orders array<struct<order_id string, symbol string, order_type string, filled_avg_price double, "
    "filled_at timestamp>>",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, in file arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; a single-name glob also matches a standalone file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
