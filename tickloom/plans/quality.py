"""Data quality, cleaning and resampling jobs for ingested time series."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.running import previous
from tickloom.operators import cleaning, range_bars
from tickloom.operators.cleaning import ZeroToNullRule
from tickloom.operators.frames import join_lookup
from tickloom.operators.resampling import resample
from tickloom.operators.scans import Scan
from tickloom.operators.series import BY_MINUTE, accumulate
from tickloom.plans import inputs
from tickloom.runtime import materialize, resolve_output_dir
from tickloom.sources.logs import make_run_timestamp, write_reports
from tickloom.sources.tables import SCHEMAS, SIZE_BUCKETS, VENUE_MEASURES

_SERIES_KEY = ["symbol", "venue"]
_DEPTH_COLUMNS = ("ask_depth_1pct", "bid_depth_1pct")
_TAPE_SPEED_COLUMNS = ("tps_avg", "tps_max", "tps_min", "tps_inst")
_FILLED_FEATURE_SCHEMA = (
    "struct<feature: string, raw_value: double, filled_value: double>"
)
_FEED_UPGRADE_DATE = "2025-09-01"

COMBINED_ZERO_RULES = (
    ZeroToNullRule(("mark_price", "funding_rate"), "combined"),
    ZeroToNullRule(
        (*_DEPTH_COLUMNS, *_TAPE_SPEED_COLUMNS), "combined", end=_FEED_UPGRADE_DATE
    ),
    ZeroToNullRule(
        _TAPE_SPEED_COLUMNS, "combined", start=_FEED_UPGRADE_DATE, only_together=True
    ),
)
"""Columns and date ranges where the vendor's ``combined`` venue uses 0 as a placeholder for missing values."""


def _load_venue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    return cleaning.deduplicate_venue_rows(venue_minutes)


def resample_bars(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Resample minute bars to longer intraday bars and to daily bars in New York time.

    Returns one row per symbol, ``timeframe`` and non-empty bucket. Buckets are aligned to the hour.
    """
    return resample(inputs.minute_bars(spark, data_dir), minutes, daily=True)


def form_range_bars(
    spark: SparkSession,
    data_dir: str,
    height_ticks: int = 24,
    gap_minutes: float = 5,
    rule: Scan | None = None,
) -> DataFrame:
    """Build range bars from the minute bars of symbols in ``instruments``, so volatile periods yield more bars.

    A bar accumulates minutes until its range reaches ``height_ticks``. A gap longer than ``gap_minutes`` ends the
    session and closes any bar that is not yet ``complete``. Pass ``rule`` to use a custom scan over each session.
    """
    instruments = spark.read.schema(SCHEMAS["instruments"]).parquet(
        f"{data_dir}/instruments.parquet"
    )
    tick_sizes = instruments.select("symbol", "tick_size")
    minute_bars = join_lookup(
        inputs.minute_bars(spark, data_dir), tick_sizes, ["symbol"], "inner"
    )
    return range_bars.form_bars(
        minute_bars, rule or range_bars.make_range_bar_scan(height_ticks), gap_minutes
    )


def daily_coverage(
    spark: SparkSession, data_dir: str, short_day_bars: int = 300
) -> DataFrame:
    """Summarize short days, zero-volume bars and price range per symbol to spot incomplete or implausible downloads."""
    bar_count = F.col("n")
    return (
        inputs.minute_bars(spark, data_dir)
        .groupBy("symbol", clock.local_date("ts").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("volume") == 0).alias("idle"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.sum(F.col("high") - F.col("low")).alias("spreads"),
        )
        .groupBy("symbol")
        .agg(
            F.sum(bar_count).alias("bars"),
            F.count("*").alias("days"),
            F.avg(bar_count).alias("mean_bars"),
            F.min(bar_count).alias("min_bars"),
            F.min(F.struct(bar_count, "day"))["day"].alias("min_date"),
            F.max(bar_count).alias("max_bars"),
            F.min(F.struct(-bar_count, "day"))["day"].alias("max_date"),
            F.count_if(bar_count < short_day_bars).alias("short_days"),
            F.sum("idle").alias("zero_volume_bars"),
            F.min("min_close").alias("min_close"),
            F.max("max_close").alias("max_close"),
            (F.sum("spreads") / F.sum(bar_count)).alias("mean_spread"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each order-flow measure per symbol and venue, flagging mostly null measures.

    All statistics are exact except the quartiles, which are observed values with a rank error of at most 0.1%.
    """
    venue_rows = _load_venue_rows(spark, data_dir)
    value = F.col("value")
    measures = [F.col(name).cast("double") for name in VENUE_MEASURES]
    stats = (
        venue_rows.select(
            *_SERIES_KEY, F.posexplode(F.array(*measures)).alias("place", "value")
        )
        .groupBy(*_SERIES_KEY, "place")
        .agg(
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("sd"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .withColumn("sparse", F.col("null_count") > F.col("n"))
    )
    # Compute the sketches separately: in the unpivoted aggregation they would force a sort instead of a hash aggregate.
    sketches = F.array(
        *(F.percentile_approx(measure, [0.25, 0.5, 0.75], 1000) for measure in measures)
    )
    quartiles = (
        venue_rows.groupBy(*_SERIES_KEY)
        .agg(sketches.alias("sketches"))
        .select(*_SERIES_KEY, F.posexplode("sketches").alias("place", "quartiles"))
    )
    return stats.join(quartiles, [*_SERIES_KEY, "place"]).select(
        *_SERIES_KEY,
        F.lit(list(VENUE_MEASURES))[F.col("place")].alias("measure"),
        "n",
        "null_count",
        "zero_count",
        "mean",
        "sd",
        "min_value",
        "max_value",
        "sparse",
        *(
            F.col("quartiles")[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
    )


def zero_rate_audit(
    spark: SparkSession,
    data_dir: str,
    months: int = 5,
    early_threshold: float = 0.95,
    late_threshold: float = 0.5,
) -> DataFrame:
    """Flag order-flow measures whose early zeros are more likely missing data than real values.

    A measure is ``suspect`` if its mean monthly zero rate is above ``early_threshold`` over the first ``months``
    UTC months and below ``late_threshold`` over the last ``months``.
    """
    zero_rates = (
        F.avg(F.col(name).eqNullSafe(0).cast("int")).alias(name)
        for name in VENUE_MEASURES
    )
    series_window = Window.partitionBy(*_SERIES_KEY)
    return (
        _load_venue_rows(spark, data_dir)
        .groupBy(*_SERIES_KEY, clock.utc_month("ts").alias("month"))
        .agg(*zero_rates)
        .withColumn(
            "is_early", F.row_number().over(series_window.orderBy("month")) <= months
        )
        .withColumn(
            "is_late",
            F.row_number().over(series_window.orderBy(F.desc("month"))) <= months,
        )
        .unpivot(
            [*_SERIES_KEY, "is_early", "is_late"],
            list(VENUE_MEASURES),
            "measure",
            "rate",
        )
        .groupBy(*_SERIES_KEY, "measure")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.avg(F.when(F.col("is_early"), F.col("rate"))).alias("early_rate"),
            F.avg(F.when(F.col("is_late"), F.col("rate"))).alias("late_rate"),
        )
        .withColumn(
            "suspect",
            (F.round("early_rate", 9) > early_threshold)
            & (F.round("late_rate", 9) < late_threshold),
        )
    )


def venue_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an order-flow load for duplicates, gaps, zero-trade minutes, constant columns and bucket mismatches.

    Returns one row per symbol and venue. A mismatch is a minute whose size buckets do not sum to its delta.
    """
    venue_minutes = spark.read.schema(SCHEMAS["venue_minutes"]).parquet(
        f"{data_dir}/venue_minutes.parquet"
    )
    deduplicated = venue_minutes.groupBy(*_SERIES_KEY, "ts").agg(
        F.count("*").alias("copies"),
        *(F.max(name).alias(name) for name in VENUE_MEASURES),
    )
    missing_minutes = F.coalesce(
        F.floor((F.unix_seconds("ts") - F.unix_seconds("ts_before")) / 60) - 1, F.lit(0)
    )
    bucket_total = sum(F.coalesce(name, F.lit(0.0)) for name in SIZE_BUCKETS)
    constant_columns = (
        F.when(F.min(name) == F.max(name), name) for name in sorted(VENUE_MEASURES)
    )
    return (
        accumulate(deduplicated, BY_MINUTE.per(*_SERIES_KEY), ts_before=previous("ts"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("minutes"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(missing_minutes > 0).alias("gaps"),
            F.sum(missing_minutes).alias("missing_minutes"),
            F.max(missing_minutes).alias("longest_gap_minutes"),
            F.count_if(F.col("trade_count") == 0).alias("zero_trade_minutes"),
            F.count_if(F.abs(F.col("delta") - bucket_total) > 1e-6).alias(
                "bucket_mismatches"
            ),
            F.array_compact(F.array(*constant_columns)).alias("constant_columns"),
        )
    )


def repair_venue_minutes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[ZeroToNullRule] = COMBINED_ZERO_RULES,
    clock_offset_minutes: int = 0,
) -> DataFrame:
    """Deduplicate the order-flow table and replace placeholder zeros with nulls, so models do not train on them.

    Writes all columns as a new version of ``venue_minutes``, partitioned by UTC date, for ``logs.read_latest``.
    Returns the key, the columns covered by ``rules`` and the ``repaired`` count.
    """
    key_columns = [*_SERIES_KEY, "ts"]
    repaired = cleaning.repair_series(
        _load_venue_rows(spark, data_dir), rules, clock_offset_minutes
    )
    path = f"{resolve_output_dir(spark, out_dir, 'repair_venue_minutes')}/venue_minutes/run={make_run_timestamp()}"
    with_date = repaired.drop("repaired").withColumn("date", clock.utc_date("ts"))
    with_date.hint("rebalance", "date").write.partitionBy("date").parquet(path)

    written_keys = spark.read.schema(repaired.select(*key_columns).schema).parquet(path)
    if (
        not written_keys.groupBy(*key_columns)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise RuntimeError(f"{path} has more than one row for some minute and venue.")
    return repaired.select(
        *key_columns,
        *dict.fromkeys(name for rule in rules for name in rule.columns),
        "repaired",
    )


def drop_sparse_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_null_rate: float = 0.5,
) -> DataFrame:
    """Drop each venue's measures whose null rate exceeds ``max_null_rate``, then drop rows that still have nulls.

    Measures vary by venue, so each row has ``measure_names`` and ``measure_values`` arrays. Each venue is also
    written under ``complete_minutes`` with only its retained columns. The ``sparse_measures`` report lists the
    dropped measures and the row counts before and after.
    """
    venue_rows = materialize(_load_venue_rows(spark, data_dir))
    measures = sorted(VENUE_MEASURES)
    retain_flags = (
        F.count_if(F.col(name).isNull()) <= max_null_rate * F.count("*")
        for name in measures
    )
    venue_stats = materialize(
        venue_rows.groupBy("venue").agg(
            F.array(*retain_flags).alias("kept"), F.count("*").alias("rows_before")
        )
    )

    def filter_retained(values: Column) -> Column:
        return F.filter(values, lambda _, index: F.col("kept")[index])

    complete_rows = (
        join_lookup(venue_rows, venue_stats, ["venue"])
        .withColumn(
            "measure_values",
            filter_retained(
                F.array(*(F.col(name).cast("double") for name in measures))
            ),
        )
        .filter(F.forall("measure_values", F.isnotnull))
    )
    job_dir = resolve_output_dir(spark, out_dir, "drop_sparse_measures")
    run_timestamp = make_run_timestamp()
    for venue, columns in venue_stats.select(
        "venue", filter_retained(F.lit(measures))
    ).collect():
        venue_output = complete_rows.filter(F.col("venue") == venue).select(
            *_SERIES_KEY, "ts", *columns
        )
        venue_output.write.parquet(
            f"{job_dir}/complete_minutes/venue-{quote_plus(venue)}/run={run_timestamp}"
        )
    remaining_counts = complete_rows.groupBy("venue").agg(
        F.count("*").alias("rows_after")
    )
    report = venue_stats.join(remaining_counts, "venue", "left").select(
        "venue",
        F.array_except(F.lit(measures), filter_retained(F.lit(measures))).alias(
            "dropped"
        ),
        "rows_before",
        "rows_after",
    )
    write_reports(job_dir, sparse_measures=report.fillna(0))
    return complete_rows.select(
        *_SERIES_KEY,
        "ts",
        filter_retained(F.lit(measures)).alias("measure_names"),
        "measure_values",
    )


def fill_and_winsorize(
    spark: SparkSession,
    data_dir: str,
    lower_quantile: float = 0.001,
    upper_quantile: float = 0.999,
) -> DataFrame:
    """Return raw, filled (forward, then backward) and winsorized values of three features per minute bar.

    Models cannot handle missing values, and a few outliers would dominate feature scaling.
    """
    features = {
        "returns_1m": F.col("close") / F.col("close_before") - 1,
        "volume_change": F.try_divide("volume", "volume_before") - 1,
        "vwap": F.col("vwap"),
    }
    bars = inputs.minute_bars(spark, data_dir)
    lagged = accumulate(
        bars,
        BY_MINUTE,
        close_before=previous("close"),
        volume_before=previous("volume"),
    )
    raw = materialize(lagged.withColumns(features).select("symbol", "ts", *features))
    feature_structs = F.array(
        *(
            F.struct(F.lit(name), name, f"{name}_filled").cast(_FILLED_FEATURE_SCHEMA)
            for name in features
        )
    )
    filled = materialize(
        cleaning.fill_gaps(raw, list(features), backfill=True, suffix="_filled")
    )
    filled = filled.select("symbol", "ts", F.inline(feature_structs))
    clipped = cleaning.winsorize(
        filled,
        ["symbol", "feature"],
        "filled_value",
        "clipped_value",
        lower_quantile,
        upper_quantile,
    )
    return clipped.select(*filled.columns, "clipped_value")
