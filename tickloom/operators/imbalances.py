"""Detection of stacked diagonal imbalances in footprint data and retests of the resulting price zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.functions.numeric import offset_by_bps
from tickloom.functions.windows import Formulas, lead
from tickloom.operators.frames import join_lookup
from tickloom.operators.series import BY_MINUTE, with_formulas
from tickloom.operators.touches import find_first_touch
from tickloom.runtime import materialize


def stacked_imbalances(
    footprint: DataFrame, ratio: float = 3, min_volume: float = 13, min_rows: int = 5
) -> DataFrame:
    """Return the longest run of consecutive price rows with a diagonal imbalance, per minute and direction.

    ``footprint`` comes from ``venues.footprint_rows``. Buy volume is compared with sell volume one row lower,
    and sell volume with buy volume one row higher. Volumes are scaled to integer millionths for exact comparison.
    """
    price_window = Window.partitionBy("ts", "symbol").orderBy("row_no")

    def is_imbalanced(side: str, opposite: str, offset: int) -> Column:
        neighbour = F.lead(F.struct("row_no", opposite), offset).over(price_window)
        is_comparable = (neighbour["row_no"] == F.col("row_no") + offset) & (
            neighbour[opposite] > 0
        )
        return (
            is_comparable
            & (F.col(side) >= round(min_volume * 1e6))
            & (F.col(side) >= ratio * neighbour[opposite])
        )

    df = footprint.withColumns(
        {side: F.rint(F.col(side) * 1e6).cast("long") for side in ("buy", "sell")}
    )
    df = df.withColumns(
        {
            "buying": is_imbalanced("buy", "sell", -1),
            "selling": is_imbalanced("sell", "buy", 1),
        }
    )
    directions = F.array_compact(
        F.array(F.when(F.col("buying"), 1), F.when(F.col("selling"), -1))
    )
    direction_window = Window.partitionBy("ts", "symbol", "direction").orderBy("row_no")
    zone_keys = ["symbol", "ts", "direction", "row_size"]
    first_row = F.col("first")
    length = F.col("length")
    return (
        df.withColumn("direction", F.explode(directions))
        .withColumn("run", F.col("row_no") - F.row_number().over(direction_window))
        .groupBy(*zone_keys, "run")
        .agg(F.count("*").cast("int").alias("length"), F.min("row_no").alias("first"))
        .filter(length >= min_rows)
        .groupBy(*zone_keys)
        .agg(
            F.max(length).alias("stack_rows"),
            F.max_by(first_row, F.struct(length, -first_row)).alias("first"),
        )
        .select(
            "symbol",
            "ts",
            "direction",
            "stack_rows",
            (first_row * F.col("row_size")).alias("zone_low"),
            ((first_row + F.col("stack_rows")) * F.col("row_size")).alias("zone_high"),
        )
    )


def zone_touches(
    stacks: DataFrame,
    bars: DataFrame,
    breakout_bps: float = 20,
    penetration_bps: float = 1,
    max_active_zones: int = 50,
    expiry_minutes: int | None = None,
) -> DataFrame:
    """Return each zone with the timestamps of its first breakout and the subsequent retest.

    Only the latest ``max_active_zones`` zones per direction are tracked, which also bounds the work per bar.
    ``is_entry`` flags the first zone a retesting bar reaches, unless the bar retests zones in both directions.
    """
    zones = with_formulas(
        materialize(
            stacks.select("symbol", "ts", "direction", "zone_low", "zone_high")
        ),
        Formulas(
            [{"forgotten_ts": lead("ts", max_active_zones)}], lookahead=max_active_zones
        ),
        BY_MINUTE.per("symbol", "direction"),
    )
    direction = F.col("direction")
    edge = F.col("edge")
    touch_ts = F.col("touch_ts")
    expiry_ts = (
        clock.plus_minutes("ts", expiry_minutes)
        if expiry_minutes
        else F.lit(None).cast("timestamp")
    )
    untouched_status = (
        F.when(expiry_ts < F.least("forgotten_ts", "last_ts"), "expired")
        .when(F.col("forgotten_ts").isNotNull(), "overwritten")
        .otherwise("open")
    )
    zones = join_lookup(
        zones, bars.groupBy("symbol").agg(F.max("ts").alias("last_ts")), ["symbol"]
    ).select(
        "symbol",
        F.col("ts").alias("zone_ts"),
        direction,
        "zone_low",
        "zone_high",
        F.when(direction > 0, F.col("zone_high"))
        .otherwise(F.col("zone_low"))
        .alias("edge"),
        F.least("forgotten_ts", "last_ts", expiry_ts).alias("seen_until"),
        untouched_status.alias("lapse"),
    )
    prices = bars.select("symbol", "ts", "high", "low", "close")
    nearest_price = F.when(direction > 0, F.col("low")).otherwise(F.col("high"))
    is_breakout = (
        direction
        * (F.col("close") - offset_by_bps(F.col("edge"), direction, breakout_bps))
        >= 0
    )
    is_retest = (
        direction
        * (nearest_price - offset_by_bps(F.col("edge"), -direction, penetration_bps))
        <= 0
    )
    armed = find_first_touch(
        zones, prices, "zone_ts", "seen_until", is_breakout, "armed_ts"
    )
    touched = find_first_touch(
        armed, prices, "armed_ts", "seen_until", is_retest, "touch_ts"
    )

    touch_window = Window.partitionBy(
        "symbol", touch_ts, F.when(touch_ts.isNull(), F.col("zone_ts"))
    )
    is_one_sided = F.abs(F.avg(direction).over(touch_window)) == 1
    is_first_touched = (
        F.row_number().over(touch_window.orderBy((direction * edge).desc(), "zone_ts"))
        == 1
    )
    return touched.select(
        "symbol",
        "zone_ts",
        direction,
        "zone_low",
        "zone_high",
        "armed_ts",
        touch_ts,
        F.when(touch_ts.isNull(), F.col("lapse")).otherwise("touched").alias("status"),
        (touch_ts.isNotNull() & is_one_sided & is_first_touched).alias("is_entry"),
    )
