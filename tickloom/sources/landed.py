"""Parsers for vendor downloads and chart exports that have landed as rows of raw text.

Each file is one row with its full content in ``body``, so files are parsed in parallel and a malformed one does not
affect the rest. CSV files on disk can instead be scanned line by line, which distributes even a single large file
across many tasks. Duplicate bars are resolved by keeping the last occurrence in the latest file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, text
from tickloom.operators.cleaning import PRICES, keep_latest
from tickloom.operators.frames import derive_once, join_lookup, spread
from tickloom.operators.series import SeriesSpec, number_rows
from tickloom.runtime import materialize

HISTORY_PAGE_SCHEMA = (
    "status string,"
    " results array<struct<t bigint, o double, h double, l double, c double, v double, vw double, n double>>"
)
LIVE_PAGE_SCHEMA = (
    "code string, message string,"
    " values array<struct<datetime string, open string, high string, low string, close string, volume string>>"
)
INDEX_QUOTE_SCHEMA = "close string, previous_close string"
PLAIN_CSV_COLUMNS = ("ts", *PRICES, "volume")
FILENAME_SYMBOL_PATTERN = r"^([^_.]+)"

# Chart export header names, keyed by output column name.
EXPORT_TIME_COLUMN = "Time UTC"
EXPORT_NUMERIC_COLUMNS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "ask": "Ask",
    "bid": "Bid",
    "delta": "Delta",
    "session_delta": "Session Delta",
    "max_delta": "Max Delta",
    "min_delta": "Min Delta",
    "delta_change": "Delta Change",
}
EXPORT_PERCENT_COLUMNS = {
    "delta_per_volume": "Delta/Volume",
    "session_delta_pct": "Session Delta %",
}
EXPORT_COLUMNS = (
    {"ts": EXPORT_TIME_COLUMN} | EXPORT_NUMERIC_COLUMNS | EXPORT_PERCENT_COLUMNS
)


def _file_metadata_columns(kind: str, symbol_pattern: str) -> list[Column]:
    landed_at = F.col("_metadata.file_modification_time")
    file_name = F.col("_metadata.file_name")
    file_id = F.shiftleft(F.unix_millis(landed_at), 20) + F.pmod(
        F.xxhash64("_metadata.file_path"), F.lit(2**20)
    )
    return [
        file_id.alias("file_id"),
        F.lit(kind).alias("kind"),
        F.regexp_extract(file_name, symbol_pattern, 1).alias("symbol"),
        file_name.alias("file_name"),
        landed_at.alias("landed_at"),
    ]


def read_landed_folder(
    spark: SparkSession,
    path: str,
    kind: str,
    symbol_pattern: str = FILENAME_SYMBOL_PATTERN,
) -> DataFrame:
    """Read files on disk into the ``landed_files`` schema, one row per file.

    The symbol is the first capture group of ``symbol_pattern`` in the file name. ``file_id`` is
    deterministic and increases with the modification time.
    """
    whole_files = spark.read.text(path, wholetext=True)
    return whole_files.select(
        *_file_metadata_columns(kind, symbol_pattern), F.col("value").alias("body")
    )


def scan_csv_folder(
    spark: SparkSession,
    path: str,
    kind: str,
    symbol_pattern: str = FILENAME_SYMBOL_PATTERN,
) -> tuple[DataFrame, DataFrame]:
    """Scan CSV files of any size line by line and return ``(files, lines)``.

    ``files`` matches :func:`read_landed_folder`, with only the header in ``body``. ``lines`` has ``file_id``,
    ``line_text`` and ``line_no``, where the header is line 0. Spark reads each file's splits in parallel. A first pass
    counts the lines per split, and the cumulative counts in byte-offset order give the line numbers without
    shuffling the lines.
    """
    split_keys = ["file_id", "split_start"]
    raw_lines = spark.read.text(path).select(
        *_file_metadata_columns(kind, symbol_pattern),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line_text"),
    )
    metadata_cols = raw_lines.columns[:5]
    splits = raw_lines.groupBy(*metadata_cols, "split_start").agg(
        F.count("*").alias("lines"),
        F.min("read_no").alias("first_no"),
        F.min_by("line_text", "read_no").alias("body"),
    )
    splits = materialize(splits)
    prior_line_count = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - F.col("lines")
    offsets = splits.select(
        *split_keys, (prior_line_count - F.col("first_no")).alias("shift")
    )
    line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
    lines = join_lookup(raw_lines, offsets, split_keys, "inner").select(
        "file_id", line_no, "line_text"
    )
    return (
        splits.filter(F.col("split_start") == 0).select(*metadata_cols, "body"),
        lines,
    )


def _with_lines(files: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Return one row per non-empty line after the header, from ``lines`` if given, otherwise from ``body``."""
    if lines is not None:
        data_lines = lines.filter((F.col("line_no") > 0) & (F.col("line_text") != ""))
        return join_lookup(data_lines, files.drop("body"), ["file_id"], "inner")
    data_lines = F.filter(
        F.split("body", text.LINE_END), lambda line, index: (index > 0) & (line != "")
    )
    numbered_lines = files.select(
        *files.drop("body").columns,
        F.posexplode(data_lines).alias("line_no", "line_text"),
    )
    return numbered_lines.withColumn("line_no", F.col("line_no") + 1)


def _parse_json_pages(files: DataFrame, kind: str, schema: str) -> DataFrame:
    """Parse files of the given kind into ``page``, which is null unless the whole body is a single JSON object.

    The parser ignores anything after the first value. To detect trailing content, the body is also parsed inside an
    array, followed by a sentinel that it cannot contain. The sentinel comes second only if there is no such content.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    sentinel = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"end_mark":'), sentinel, F.lit("}]")
    )
    elements = F.from_json(
        wrapped_body, "array<struct<end_mark: bigint>>", strict_options
    )
    page = F.from_json(
        F.when(F.get(elements, 1)["end_mark"] == sentinel, F.col("body")),
        schema,
        strict_options,
    )
    # Emit the page from a generator so that it is parsed once, however many filters reference it.
    return (
        files.filter(F.col("kind") == kind)
        .withColumn("page", F.explode(F.array(page)))
        .drop("body", "kind")
    )


def _latest_bars(bars: DataFrame) -> DataFrame:
    valid_bars = bars.dropna(subset=["ts", *PRICES])
    return keep_latest(valid_bars, ["symbol", "ts"], F.struct("file_id", "place")).drop(
        "place"
    )


def history_pages(files: DataFrame) -> DataFrame:
    """Parse the history vendor's pages, adding their ``status`` and a ``usable`` flag."""
    return (
        _parse_json_pages(files, "epoch_json", HISTORY_PAGE_SCHEMA)
        .withColumn("status", F.coalesce("page.status", F.lit("unreadable")))
        .withColumn(
            "usable",
            F.col("page.results").isNotNull() & F.col("status").isin("OK", "DELAYED"),
        )
    )


def history_bars(pages: DataFrame) -> DataFrame:
    """Extract bars from :func:`history_pages`, deduplicated by symbol and timestamp."""
    field_mapping = {
        "open": "o",
        "high": "h",
        "low": "l",
        "close": "c",
        "volume": "v",
        "vwap": "vw",
    }
    raw_bars = pages.filter(F.col("usable")).select(
        "*", F.posexplode("page.results").alias("place", "bar")
    )
    bar = F.col("bar")
    bars = raw_bars.select(
        "symbol",
        "place",
        F.timestamp_micros(F.try_multiply("bar.t", F.lit(1000))).alias("ts"),
        *(
            F.when(F.abs(bar[field]) < float("inf"), bar[field]).alias(name)
            for name, field in field_mapping.items()
        ),
        F.col("bar.n").try_cast("long").alias("trade_count"),
        "file_id",
    )
    return _latest_bars(bars)


def live_pages(files: DataFrame) -> DataFrame:
    """Parse the live vendor's pages, adding any error ``code`` and ``message`` and a ``usable`` flag."""
    is_success = F.col("code").isNull() | F.col("code").try_cast("double").eqNullSafe(
        200
    )
    return (
        _parse_json_pages(files, "text_json", LIVE_PAGE_SCHEMA)
        .withColumns({"code": F.col("page.code"), "message": F.col("page.message")})
        .withColumn("usable", F.col("page.values").isNotNull() & is_success)
    )


def live_bars(
    pages: DataFrame, instruments: DataFrame, time_zone: str = clock.NEW_YORK
) -> DataFrame:
    """Extract bars from :func:`live_pages`, deduplicated by symbol and timestamp.

    Vendor symbols are mapped to internal symbols where known. The vendor reports no volume for crypto, so
    pages without volume default to 1, which reduces volume-weighted prices to simple averages.
    """
    symbol_lookup = instruments.groupBy(F.col("vendor_symbol").alias("symbol")).agg(
        F.min(instruments.symbol).alias("own")
    )
    raw_bars = (
        pages.filter(F.col("usable"))
        .join(symbol_lookup, "symbol", "left")
        .withColumn("symbol", F.coalesce("own", "symbol"))
        .withColumn(
            "has_volume", F.exists("page.values", lambda bar: bar["volume"].isNotNull())
        )
        .select(
            "symbol",
            "file_id",
            "has_volume",
            F.posexplode("page.values").alias("place", "bar"),
        )
    )
    parsed_cols = {
        "ts": clock.parse_local("bar.datetime", time_zone),
        **{price: text.number(F.col("bar")[price]) for price in PRICES},
        "volume": F.when(
            F.col("has_volume"), text.number(F.col("bar.volume"))
        ).otherwise(1.0),
    }
    return _latest_bars(
        derive_once(raw_bars, parsed_cols).select(
            "symbol", "place", *parsed_cols, "file_id"
        )
    )


def parse_index_levels(files: DataFrame) -> DataFrame:
    """Return the volatility index level per ``landed_at``, falling back from the close to the previous close."""
    level = F.coalesce(
        text.number(F.col("page.close")), text.number(F.col("page.previous_close"))
    )
    quotes = _parse_json_pages(files, "index_quote", INDEX_QUOTE_SCHEMA).select(
        "landed_at", "file_id", level.alias("level")
    )
    return keep_latest(
        quotes.filter(F.col("level").isNotNull()), ["landed_at"], "file_id"
    ).drop("file_id")


def plain_bars(
    files: DataFrame,
    columns: Sequence[str] = PLAIN_CSV_COLUMNS,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Parse CSV files into bars, deduplicated by symbol and timestamp. ``columns`` names the fields in file order."""
    schema = ", ".join(f"{name} string" for name in columns)
    csv_files = files.filter(F.col("kind") == "plain_csv").select(
        "symbol", "file_id", "body"
    )
    parsed_cols = {"ts": text.parse_iso_timestamp(F.col("cells.ts"))}
    parsed_cols |= {
        name: text.number(F.col("cells")[name]) for name in (*PRICES, "volume")
    }
    bars = derive_once(
        _with_lines(csv_files, lines),
        {"cells": F.from_csv("line_text", schema)},
        parsed_cols,
    )
    return _latest_bars(
        bars.select("symbol", F.col("line_no").alias("place"), *parsed_cols, "file_id")
    )


def validate_export_headers(
    files: DataFrame, required_headers: Sequence[str] = tuple(EXPORT_COLUMNS.values())
) -> DataFrame:
    """Return the chart exports with their parsed ``header`` and any ``missing`` required headers."""
    names = F.split(
        F.ltrim(F.split("body", text.LINE_END, 2)[0], F.lit(text.BYTE_ORDER_MARK)), ";"
    )
    header = {
        "header": F.coalesce(F.transform(names, lambda name: F.trim(name)), F.array())
    }
    exports = derive_once(files.filter(F.col("kind") == "export_csv"), header)
    return exports.withColumn(
        "missing", F.array_except(F.lit(list(required_headers)), "header")
    )


def parse_export_lines(
    exports: DataFrame, columns: Mapping[str, str], lines: DataFrame | None = None
) -> DataFrame:
    """Split the non-empty data lines of exports that passed :func:`validate_export_headers` into string fields.

    ``line_no`` numbers these lines from 1, except that scanned ``lines`` keep their original numbers. The ``cell``
    struct has one field per entry of ``columns``.
    """
    field_indices = F.array(
        *(
            F.array_position("header", header).cast("int") - 1
            for header in columns.values()
        )
    )
    fields = (
        F.trim(F.get("cells", F.col("places")[i])).alias(name)
        for i, name in enumerate(columns)
    )
    valid_exports = exports.filter(F.size("missing") == 0).select(
        "file_id",
        "symbol",
        "file_name",
        "body",
        F.size("header").alias("width"),
        field_indices.alias("places"),
    )
    split_lines = _with_lines(valid_exports, lines).withColumn(
        "cells", F.split("line_text", ";")
    )
    return split_lines.withColumn("cell", F.struct(*fields)).drop("places")


def parse_export_values(
    exports: DataFrame, strict: bool = False, lines: DataFrame | None = None
) -> DataFrame:
    """Parse every data line of the exports with valid headers into typed columns.

    A line is ``valid`` if its timestamp and all four prices parse. Unparseable numbers default to 0, and
    unparseable percentages are counted. With ``strict``, an invalid line fails the job.
    """
    parsed_cols = {
        "ts": clock.parse_utc(F.translate("cell.ts", "/", "."), "d.M.yyyy HH:mm:ss"),
        **{name: text.number(F.col("cell")[name]) for name in EXPORT_NUMERIC_COLUMNS},
        **{
            name: text.number(text.normalize_percent(F.col("cell")[name])) / 100
            for name in EXPORT_PERCENT_COLUMNS
        },
    }
    is_valid = F.least(*(F.col(name).isNotNull() for name in ("ts", *PRICES)))
    parse_error = F.raise_error(
        F.format_string("Unreadable line %d of %s", "line_no", "file_name")
    )
    parsed_df = (
        derive_once(parse_export_lines(exports, EXPORT_COLUMNS, lines), parsed_cols)
        .withColumn(
            "valid",
            F.when(is_valid, True).otherwise(parse_error) if strict else is_valid,
        )
        .withColumn(
            "unreadable_percents",
            sum(F.col(name).isNull().cast("int") for name in EXPORT_PERCENT_COLUMNS),
        )
    )
    output_df = parsed_df.select(
        "symbol",
        "file_name",
        "file_id",
        "line_no",
        "valid",
        "unreadable_percents",
        *parsed_cols,
    )
    return output_df.fillna(0.0, [*EXPORT_NUMERIC_COLUMNS, *EXPORT_PERCENT_COLUMNS])


def export_bars(parsed_df: DataFrame) -> DataFrame:
    """Build one ordered bar series per symbol from :func:`parse_export_values`.

    Several range bars can form within a second, so lines are deduplicated only if all their values match.
    """
    measures = [*EXPORT_NUMERIC_COLUMNS, *EXPORT_PERCENT_COLUMNS]
    source_position = F.max(F.struct("file_name", "file_id", "line_no"))
    deduped_bars = (
        parsed_df.filter(F.col("valid"))
        .groupBy("symbol", "ts", *measures)
        .agg(source_position.alias("origin"))
    )
    numbered_bars = number_rows(
        deduped_bars, SeriesSpec(["symbol"], ["ts", "origin"], "unix_seconds(ts) / 60")
    )
    return numbered_bars.select("symbol", "seq", "ts", *measures, "origin.file_id")


def write_annotated(
    exports: DataFrame, lines: DataFrame, extra_cols: Sequence[str], path: str
) -> None:
    """Write each export with valid headers to ``<path>/file_id=<id>``, appending ``extra_cols`` to its original lines.

    ``lines`` comes from :func:`parse_export_lines`. Short lines are padded with empty fields to align the new columns.
    """
    header = F.concat_ws(
        ";", F.split("body", text.LINE_END, 2)[0], *map(F.lit, extra_cols)
    )
    header_lines = exports.filter(F.size("missing") == 0).select(
        "file_id", F.lit(0).alias("line_no"), header.alias("value")
    )
    padded_line = F.concat(
        "line_text", F.repeat(F.lit(";"), F.col("width") - F.size("cells"))
    )
    extra_fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in extra_cols
    )
    data_lines = lines.select(
        "file_id",
        "line_no",
        F.concat_ws(";", padded_line, *extra_fields).alias("value"),
    )
    sorted_lines = spread(
        header_lines.unionByName(data_lines), "file_id"
    ).sortWithinPartitions("file_id", "line_no")
    sorted_lines.drop("line_no").write.partitionBy("file_id").text(path)
