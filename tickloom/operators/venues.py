"""Operators that combine per-venue data from tables keyed by symbol, venue and minute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.running import position, running_sum
from tickloom.operators.cleaning import PRICES, deduplicate_venue_rows
from tickloom.operators.series import BY_MINUTE, accumulate

TRADING_VENUES = ("perp", "spot", "inverse")
"""The actual trading venues. Excludes the vendor's ``combined`` aggregate, which would double-count their flow."""

PRICE_VENUE_COLUMNS = (
    *PRICES,
    "volume",
    "delta",
    "trade_count",
    "mark_price",
    "funding_rate",
)
"""Columns that :func:`join_price_and_flow` takes from the price venue; all others come from the flow venue."""

DELTA_TIERS = {"retail": ("vd_b2",), "whale": ("vd_b10", "vd_b11")}


def join_price_and_flow(
    venue_minutes: DataFrame, price_venue: str = "perp", flow_venue: str = "combined"
) -> DataFrame:
    """Return one row per symbol and minute that has a positive ``price_venue`` close and a ``flow_venue`` row.

    Duplicate rows have identical values, so a single aggregation both deduplicates and joins the two venues.
    """
    is_price = F.col("venue") == price_venue
    is_flow = F.col("venue") == flow_venue
    measures = (
        F.max(
            F.when(is_price if name in PRICE_VENUE_COLUMNS else is_flow, F.col(name))
        ).alias(name)
        for name in venue_minutes.columns
        if name not in ("symbol", "venue", "ts")
    )
    return (
        venue_minutes.filter((is_price & (F.col("close") > 0)) | is_flow)
        .groupBy("symbol", "ts")
        .agg((F.bool_or(is_price) & F.bool_or(is_flow)).alias("is_paired"), *measures)
        .filter(F.col("is_paired"))
        .drop("is_paired")
    )


def combine_venues(
    venue_minutes: DataFrame, venues: Sequence[str], /, **flows: Sequence[str]
) -> DataFrame:
    """Count the ``venues`` present and sum each named group of flow columns, per symbol and minute."""
    deduplicated = deduplicate_venue_rows(
        venue_minutes.filter(F.col("venue").isin(list(venues)))
    )
    sums = (
        F.sum(sum(F.coalesce(col, F.lit(0.0)) for col in columns)).alias(name)
        for name, columns in flows.items()
    )
    return deduplicated.groupBy("symbol", "ts").agg(
        F.count("*").cast("int").alias("venues"), *sums
    )


def with_venue_deltas(
    bars: DataFrame, venue_minutes: DataFrame, venues: Sequence[str] = TRADING_VENUES
) -> DataFrame:
    """Add a ``<venue>_delta`` column to ``bars`` for each venue, filling missing values with 0."""
    deltas = (
        venue_minutes.filter(F.col("venue").isin(list(venues)))
        .groupBy("symbol", "ts")
        .agg(
            *(
                F.max(F.when(F.col("venue") == venue, F.col("delta"))).alias(
                    f"{venue}_delta"
                )
                for venue in venues
            )
        )
    )
    return bars.join(deltas, ["symbol", "ts"], "left").fillna(
        0.0, [f"{venue}_delta" for venue in venues]
    )


def cumulative_deltas(
    venue_minutes: DataFrame,
    venues: Sequence[str] = TRADING_VENUES,
    tiers: Mapping[str, Sequence[str]] = DELTA_TIERS,
) -> DataFrame:
    """Compute delta and cumulative delta across venues, overall and per size tier, rounded to six decimals.

    For each tier, also compute the running share of the symbol's minutes with a nonzero delta.
    """
    prefixes = {"": ("delta",)} | {
        f"{tier}_": columns for tier, columns in tiers.items()
    }
    minutes = combine_venues(
        venue_minutes,
        venues,
        **{f"{p}delta": columns for p, columns in prefixes.items()},
    )
    running_totals = accumulate(
        minutes,
        BY_MINUTE,
        _earlier=position(),
        **{f"{p}cvd": running_sum(f"{p}delta") for p in prefixes},
        **{
            f"_{tier}_active": running_sum(f"int(round({tier}_delta, 6) != 0)")
            for tier in tiers
        },
    )
    sum_columns = [
        *(f"{p}delta" for p in prefixes),
        "cvd",
        "cvd_before",
        *(f"{tier}_cvd" for tier in tiers),
    ]
    return running_totals.withColumn(
        "cvd_before", F.col("cvd") - F.col("delta")
    ).select(
        "symbol",
        "ts",
        "venues",
        *(F.round(name, 6).alias(name) for name in sum_columns),
        *(
            (F.col(f"_{tier}_active") / (F.col("_earlier") + 1)).alias(
                f"{tier}_active_share"
            )
            for tier in tiers
        ),
    )


def footprint_rows(
    footprints: DataFrame,
    min_row_size: float = 0.0,
    venues: Sequence[str] | None = None,
) -> DataFrame:
    """Sum buy and sell volume per symbol, minute and price bin, across ``venues`` (all by default).

    The bin width is the largest ``bin_size`` among that minute's venues, and at least ``min_row_size``.
    """
    if venues is not None:
        footprints = footprints.filter(F.col("venue").isin(list(venues)))
    max_bin_size = F.max("bin_size").over(Window.partitionBy("ts", "symbol"))
    row_size = F.col("row_size")
    return (
        deduplicate_venue_rows(footprints)
        .withColumn("row_size", F.greatest(max_bin_size, F.lit(float(min_row_size))))
        .select("symbol", "ts", row_size, F.inline("levels"))
        .groupBy(
            "symbol", "ts", F.floor(F.col("price") / row_size).alias("row_no"), row_size
        )
        .agg(F.sum("buy").alias("buy"), F.sum("sell").alias("sell"))
        .withColumn("row_price", (F.col("row_no") + 0.5) * row_size)
        .select("symbol", "ts", "row_no", row_size, "row_price", "buy", "sell")
    )
