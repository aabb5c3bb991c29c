"""Jobs that ingest landed files and raw records into bar tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators import cleaning
from tickloom.operators.series import number_rows
from tickloom.runtime import materialize, resolve_output_dir, run_concurrently
from tickloom.sources import bar_store, landed
from tickloom.sources.logs import (
    log_exists,
    read_log,
    make_run_timestamp,
    write_reports,
)
from tickloom.sources.tables import SCHEMAS

_FILE_COLUMNS = ("file_id", "symbol", "file_name")


def _store_bars(bars: DataFrame, target_dir: str, **reports: DataFrame) -> DataFrame:
    """Append new bars and corrections from later files, and write the reports."""
    spark = bars.sparkSession
    path = f"{target_dir}/bars"
    bars = changed = materialize(bars)
    if log_exists(spark, path):
        values = F.struct(*(name for name in bars.columns if name != "file_id"))
        existing = read_ingested_bars(spark, target_dir).select(
            "symbol", "ts", values.alias("stored"), F.col("file_id").alias("stored_id")
        )
        is_correction = (F.col("file_id") > F.col("stored_id")) & ~F.col(
            "stored"
        ).eqNullSafe(values)
        is_new = F.col("stored_id").isNull()
        changed = (
            bars.join(existing, ["symbol", "ts"], "left")
            .filter(is_new | is_correction)
            .select(*bars.columns)
        )
    by_month = changed.withColumn("month", clock.utc_month("ts")).hint(
        "rebalance", "month"
    )
    run_concurrently(
        spark,
        lambda: by_month.write.mode("append").partitionBy("month").parquet(path),
        lambda: write_reports(target_dir, **reports),
    )
    return bars


def read_ingested_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest version of each bar written to ``out_dir`` by the page ingestion jobs."""
    return cleaning.keep_latest(
        read_log(spark, f"{out_dir}/bars"), ["symbol", "ts", "month"], "file_id"
    )


def ingest_history_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest minute bars from the history vendor's JSON pages, using the latest page where they overlap.

    Appends to the ``bars`` table, where corrections have a higher ``file_id``, and writes an
    ``unusable_pages`` report so that those pages can be refetched.
    """
    landed_files = spark.read.schema(SCHEMAS["landed_files"]).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    pages = landed.history_pages(landed_files)
    return _store_bars(
        landed.history_bars(pages),
        resolve_output_dir(spark, out_dir, "ingest_history_pages"),
        unusable_pages=pages.filter(~F.col("usable")).select(*_FILE_COLUMNS, "status"),
    )


def ingest_live_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest minute bars from the live vendor's pages, which use string values, New York time and vendor symbols.

    Appends to the ``bars`` table, where corrections have a higher ``file_id``, and writes an
    ``error_pages`` report with the vendor's error messages.
    """
    instruments = spark.read.schema(SCHEMAS["instruments"]).parquet(
        f"{data_dir}/instruments.parquet"
    )
    landed_files = spark.read.schema(SCHEMAS["landed_files"]).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    pages = landed.live_pages(landed_files)
    return _store_bars(
        landed.live_bars(pages, instruments),
        resolve_output_dir(spark, out_dir, "ingest_live_pages"),
        error_pages=pages.filter(~F.col("usable")).select(
            *_FILE_COLUMNS, "code", "message"
        ),
    )


def _read_csv_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None, kind: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the headers and lines of the CSV files in ``csv_dir``.

    Without ``csv_dir``, return the ``landed_files`` table and ``None``, as its ``body`` column holds the lines.
    """
    if csv_dir:
        return landed.scan_csv_folder(spark, csv_dir, kind)
    return (
        spark.read.schema(SCHEMAS["landed_files"]).parquet(
            f"{data_dir}/landed_files.parquet"
        ),
        None,
    )


def ingest_bar_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    csv_dir: str | None = None,
) -> DataFrame:
    """Merge overlapping chart exports into one ordered series of order-flow bars per symbol.

    A new file can renumber a series, so each run writes a full snapshot under ``bars``. Also reports
    ``rejected_files`` with their missing columns, and ``line_counts`` of dropped rows and zero-filled values.
    If ``csv_dir`` is set, the exports are read from that directory, with no file size limit.
    """
    files, lines = _read_csv_files(spark, data_dir, csv_dir, "export_csv")
    exports = landed.validate_export_headers(files)
    parsed_rows = materialize(landed.parse_export_values(exports, strict, lines))
    bars = materialize(landed.export_bars(parsed_rows))
    counts = (
        parsed_rows.groupBy("symbol")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~F.col("valid")).alias("invalid_lines"),
            F.sum("unreadable_percents").alias("unreadable_percents"),
        )
        .join(bars.groupBy("symbol").agg(F.count("*").alias("bars")), "symbol", "left")
        .fillna(0, ["bars"])
        .withColumn(
            "exact_duplicates", F.col("lines") - F.col("invalid_lines") - F.col("bars")
        )
    )
    target_dir = resolve_output_dir(spark, out_dir, "ingest_bar_exports")
    run_concurrently(
        spark,
        lambda: bars.write.parquet(f"{target_dir}/bars/run={make_run_timestamp()}"),
        lambda: write_reports(
            target_dir,
            rejected_files=exports.filter(F.size("missing") > 0).select(
                *_FILE_COLUMNS, "missing"
            ),
            line_counts=counts,
        ),
    )
    return bars


def ingest_session_csv(
    spark: SparkSession,
    data_dir: str,
    lookback_days: float = 360,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load bars from plain CSV files, filtered to regular trading hours in each symbol's last ``lookback_days``.

    If ``csv_dir`` is set, the files are read from that directory, with no file size limit.
    """
    files, lines = _read_csv_files(spark, data_dir, csv_dir, "plain_csv")
    session_bars = cleaning.filter_session(landed.plain_bars(files, lines=lines))
    session_bars = materialize(
        session_bars.select("symbol", "ts", "trade_date", *cleaning.PRICES, "volume")
    )
    return cleaning.filter_lookback(session_bars, lookback_days)


def clean_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert raw minute bars into the ``bars`` table and return the deduplicated bars with sequence numbers.

    Keeps the latest valid record, so an invalid correction never overwrites a valid bar. Rerun with the
    same ``out_dir`` to load later batches incrementally; previously loaded rows are skipped.
    Writes a ``deliveries`` report with counts of invalid and superseded rows.
    """
    raw_bars = spark.read.schema(SCHEMAS["minute_bars"]).parquet(
        f"{data_dir}/minute_bars.parquet"
    )
    target_dir = resolve_output_dir(spark, out_dir, "clean_minute_bars")
    counts = (
        raw_bars.groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(cleaning.has_positive_prices()).alias("valid"),
        )
        .groupBy("symbol")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.col("rows") - F.col("valid")).alias("invalid"),
            F.sum(F.greatest(F.col("valid") - 1, F.lit(0))).alias("superseded"),
        )
    )
    run_concurrently(
        spark,
        lambda: bar_store.merge_raw_bars(raw_bars, f"{target_dir}/bars"),
        lambda: write_reports(target_dir, deliveries=counts),
    )
    return number_rows(bar_store.read_bars(spark, f"{target_dir}/bars")).select(
        "symbol",
        "ts",
        "seq",
        "row_id",
        *cleaning.PRICES,
        "volume",
        "vwap",
        "deliveries",
    )
