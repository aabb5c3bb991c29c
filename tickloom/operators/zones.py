"""Track price zones created by trigger bars through confirmation, retest, replacement and expiry.

A symbol has one active zone at a time, but triggers need not be evaluated sequentially: a zone's
outcome depends only on the bars after it. Each trigger is evaluated independently, and the
non-overlap selection then determines which triggers actually started a zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import flow
from tickloom.functions.numeric import offset_by_bps, bps_multiplier
from tickloom.functions.paths import (
    PRICE_PATHS,
    between,
    earliest_event,
    find_first_touch,
    find_first_step,
    select_by_direction,
)
from tickloom.functions.windows import Formulas, combine
from tickloom.operators.frames import derive_once
from tickloom.operators.overlap import select_non_overlapping
from tickloom.operators.series import with_forward_paths


@dataclass(frozen=True)
class ZoneRules:
    """Rules for zone confirmation, retest and expiry."""

    away_bps: float = 30
    """How far beyond the zone a bar must close to confirm it."""
    through_bps: float = 1
    """How far back through the zone's edge a bar must trade to fill a limit order there."""
    lifetime_bars: int = 240
    wait_for_retest: bool = True
    """If false, a zone is filled on confirmation, for an entry at that bar's close."""


def multi_venue_spikes(
    venues: Sequence[str], multiple: float = 3, min_venues: int | None = None
) -> Formulas:
    """Build ``aggression``: the direction in which enough ``<venue>_delta`` columns spike unopposed, else 0."""
    spikes = [f"{venue}_spike" for venue in venues]
    net = " + ".join(spikes)
    active = " + ".join(f"abs({spike})" for spike in spikes)
    unanimous = f"abs({net}) = {active} AND {active} >= {min_venues or len(venues)}"
    per_venue = combine(
        flow.delta_spike(f"{venue}_spike", f"{venue}_delta", multiple)
        for venue in venues
    )
    return per_venue.then({"aggression": f"IF({unanimous}, int(sign({net})), 0)"})


def zone_triggers(
    bars: DataFrame, trigger: Column, bias: Column | None = None
) -> DataFrame:
    """Return a candidate zone per bar matching ``trigger``; ``bias`` optionally fixes the confirmation direction."""
    return bars.filter(trigger).select(
        "symbol",
        "seq",
        F.col("ts").alias("zone_ts"),
        F.col("low").alias("zone_low"),
        F.col("high").alias("zone_high"),
        F.lit(bias).cast("int").alias("bias"),
    )


def follow_zones(
    bars: DataFrame,
    trigger: Column,
    bias: Column | None = None,
    rules: ZoneRules = ZoneRules(),
) -> DataFrame:
    """Return one row per zone started by a ``trigger`` bar, with its confirmation (``proof_*``), end and ``status``.

    ``bars`` must have sequence numbers, and be materialized because it is read twice. A new trigger replaces
    an unconfirmed zone and is ignored while a confirmed zone is active. Status ``missed`` means the zone
    expired after price returned to its edge without trading through it.
    """
    lifetime = rules.lifetime_bars
    bias_side = F.col("bias")
    seq, direction, confirm_step, next_trigger = map(
        F.col, ("seq", "direction", "proof", "next_trigger")
    )
    upper = F.col("zone_high") * bps_multiplier(rules.away_bps)
    lower = F.col("zone_low") * bps_multiplier(-rules.away_bps)
    edge = select_by_direction(direction, "zone_high", "zone_low")

    def confirms_zone(close: Column) -> Column:
        return ((close >= upper) & ~bias_side.eqNullSafe(-1)) | (
            (close <= lower) & ~bias_side.eqNullSafe(1)
        )

    def find_retest(level: Column) -> Column:
        return find_first_touch(
            select_by_direction(-direction), level, -direction, confirm_step, lifetime
        )

    end_step, reason = earliest_event(
        {
            "filled": F.col("fill"),
            "replaced": F.when(confirm_step.isNull(), next_trigger),
            "expired": F.when(F.size("times") > lifetime, lifetime + 1),
        }
    )
    status = F.when((reason == "expired") & F.col("grazed"), "missed").otherwise(
        F.coalesce(reason, F.lit("open"))
    )
    outcomes = derive_once(
        with_forward_paths(
            zone_triggers(bars, trigger, bias),
            bars,
            lifetime + 1,
            **PRICE_PATHS,
            triggers=trigger,
        ),
        {
            "next_trigger": find_first_step(
                "triggers", lambda is_trigger: is_trigger, until=lifetime
            )
        },
        {
            "proof": find_first_step(
                "closes", confirms_zone, until=F.coalesce(next_trigger, F.lit(lifetime))
            )
        },
        {
            "direction": F.coalesce(
                bias_side,
                2 * (F.get("closes", confirm_step - 1) >= upper).cast("int") - 1,
            )
        },
        {
            "fill": (
                find_retest(offset_by_bps(edge, -direction, rules.through_bps))
                if rules.wait_for_retest
                else confirm_step
            ),
            "grazed": find_retest(edge).isNotNull(),
        },
    ).select(
        "symbol",
        "seq",
        "zone_ts",
        "zone_low",
        "zone_high",
        "direction",
        (seq + confirm_step).alias("proof_seq"),
        F.get("times", confirm_step - 1).alias("proof_ts"),
        (seq + end_step).alias("end_seq"),
        F.get("times", end_step - 1).alias("end_ts"),
        status.alias("status"),
    )
    return select_non_overlapping(outcomes, ["symbol"], "seq", "end_seq", lifetime + 1)


def tag_retests(
    zones: DataFrame,
    bars: DataFrame,
    whale: str = "vd_b10",
    retail: str = "vd_b2",
    rules: ZoneRules = ZoneRules(),
) -> DataFrame:
    """Tag each filled zone with the net order flow before its entry bar, signed by the trade direction."""

    def sum_signed_flow(path: str, start_col: str) -> Column:
        after, until = (
            (F.col(name) - F.col("seq")).cast("int") for name in (start_col, "end_seq")
        )
        net_flow = F.aggregate(
            between(path, after, until - 1),
            F.lit(0.0),
            lambda total, delta: total + delta,
        )
        return F.round(net_flow, 6) * F.col("direction") + 0.0

    filled = zones.filter(F.col("status") == "filled")
    flows = derive_once(
        with_forward_paths(
            filled, bars, rules.lifetime_bars, deltas="delta", large=whale, small=retail
        ),
        {
            "divergence": sum_signed_flow("deltas", "seq") < 0,
            "whale_flow": sum_signed_flow("large", "proof_seq"),
            "retail_flow": sum_signed_flow("small", "proof_seq"),
        },
    )
    whale_tag = (
        F.when(F.col("whale_flow") > 0, "with")
        .when(F.col("whale_flow") < 0, "against")
        .otherwise("none")
    )
    return flows.drop("deltas", "large", "small").withColumns(
        {
            "entry_ts": F.col("end_ts"),
            "whale_tag": whale_tag,
            "retail_against": F.col("retail_flow") < 0,
        }
    )
