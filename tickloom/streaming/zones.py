"""Lifecycle alerts for heavy-volume zones, delta bubbles and traps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.flow import delta_bubble, heavy_volume
from tickloom.operators import reversals
from tickloom.operators.frames import join_lookup
from tickloom.operators.series import with_forward_paths
from tickloom.operators.zones import ZoneRules, follow_zones
from tickloom.runtime import materialize
from tickloom.sources.logs import collect_months
from tickloom.streaming.replay import Replay
from tickloom.streaming.tables import ChangeLog

_TRIGGER = heavy_volume()
_RECLAIM_BARS, _TRAP_BARS = 8, 240
_BUBBLES = delta_bubble("bubble", "delta", 4) + delta_bubble(
    "whale_bubble", "vd_b10 + vd_b11", 8
)
_ORIGIN_FORMULAS = _BUBBLES + reversals.NEXT_BAR + _TRIGGER


class EventLog:
    """Change log with one event array per bar, so a late bar can retract an event by replacing the array."""

    def __init__(self, path: str, event_schema: str):
        self.log = ChangeLog(path, "event_ts", f"events array<struct<{event_schema}>>")

    def append(self, events: DataFrame, bars: DataFrame, batch_id: int) -> None:
        """Append events for the replayed ``bars``. Bars that may already have logged events are always rewritten."""
        fields = self.log.schema["events"].dataType.elementType.names
        events_by_bar = events.groupBy(*self.log.keys).agg(
            F.collect_list(F.struct(*fields)).alias("events")
        )
        replayed_bars = bars.filter(F.col("ts") >= F.col("since")).withColumnRenamed(
            "ts", "event_ts"
        )
        needs_upsert = F.col("events").isNotNull() | (
            F.col("event_ts") <= F.col("known_until")
        )
        self.log.append(
            replayed_bars.join(events_by_bar, self.log.keys, "left").filter(
                needs_upsert
            ),
            batch_id,
        )

    def read(self, spark: SparkSession, months: set[date] | None = None) -> DataFrame:
        """Return the current events, optionally filtered to ``months``."""
        return self.log.read(spark, months).select(*self.log.keys, F.inline("events"))


class ZoneView:
    """Incremental view of zone events. Each batch replays from its earliest bar, restoring the zone active then."""

    def __init__(self, base_dir: str, rules: ZoneRules = ZoneRules()):
        self.rules = rules
        lookback = max(rules.lifetime_bars + 1, _TRIGGER.lookback)
        self.replay = Replay(
            base_dir, ["high", "low", "close", "volume"], lookback, _TRIGGER
        )
        self.results = EventLog(
            f"{base_dir}/events",
            "zone_ts timestamp, event string, zone_low double, zone_high double, direction int",
        )

    def _events(self, bars: DataFrame) -> DataFrame:
        zones = follow_zones(bars, F.col("heavy"), rules=self.rules)
        end_event = F.when(F.col("status") == "missed", "expired").otherwise(
            F.col("status")
        )
        null_direction = F.lit(None).cast("int").alias("direction")
        events = F.array(
            F.struct(
                F.lit("formed").alias("event"),
                F.col("zone_ts").alias("event_ts"),
                null_direction,
            ),
            F.struct(
                F.lit("proven").alias("event"),
                F.col("proof_ts").alias("event_ts"),
                "direction",
            ),
            F.struct(
                end_event.alias("event"), F.col("end_ts").alias("event_ts"), "direction"
            ),
        )
        return zones.select(
            "symbol", "zone_ts", "zone_low", "zone_high", F.inline(events)
        ).dropna(subset=["event_ts"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the event log from a micro-batch of bars."""
        bars = materialize(self.replay.featured(batch_df, batch_id))
        is_lookback = F.col("ts") < F.col("since")
        if months := collect_months(bars.filter(is_lookback), "ts"):
            replay_starts = bars.select("symbol", "since").distinct()
            earlier_zones = (
                join_lookup(
                    self.results.read(batch_df.sparkSession, months),
                    replay_starts,
                    ["symbol"],
                    "inner",
                )
                .filter(F.col("event_ts") < F.col("since"))
                .groupBy("symbol", F.col("zone_ts").alias("ts"))
                .agg(F.every(F.col("event").isin("formed", "proven")).alias("is_alive"))
            )
            starts_zone = F.when(
                is_lookback, F.coalesce("is_alive", F.lit(False))
            ).otherwise(F.col("heavy"))
            bars = materialize(
                bars.join(earlier_zones, ["symbol", "ts"], "left").withColumn(
                    "heavy", starts_zone
                )
            )
        self.results.append(self._events(bars), bars, batch_id)


class ReversalView:
    """Incremental view of bubble and trap events. Each batch replays enough history to cover every active setup."""

    def __init__(self, base_dir: str):
        value_cols = [
            "open",
            "high",
            "low",
            "close",
            "volume",
            "delta",
            "vd_b10",
            "vd_b11",
        ]
        self.replay = Replay(
            base_dir,
            value_cols,
            _TRAP_BARS + 1 + _ORIGIN_FORMULAS.lookback,
            _ORIGIN_FORMULAS,
        )
        self.results = EventLog(
            f"{base_dir}/events",
            "setup string, origin_ts timestamp, event string, direction int, entry_price double, stop_ref double",
        )

    @staticmethod
    def _events(bars: DataFrame) -> DataFrame:
        """Return each setup's ``formed`` event, plus its end event if the bar it ends on is available."""
        setups = {
            "fade": reversals.bubble_entries(bars, "bubble"),
            "reclaim": reversals.bubble_reclaims(bars, "whale_bubble", _RECLAIM_BARS),
            "trap": reversals.trapped_traders(
                bars.withColumn("oi_rose", F.lit(False)), watch_bars=_TRAP_BARS
            ),
        }
        columns = [
            "symbol",
            "seq",
            "origin_ts",
            "direction",
            "signal_ts",
            "entry_price",
            "stop_ref",
        ]
        rename_map = {"ts": "origin_ts", "trap_ts": "origin_ts"}
        fades, reclaims, traps = (
            df.withColumnsRenamed(rename_map).select(
                *columns, F.lit(name).alias("setup")
            )
            for name, df in setups.items()
        )
        origins = with_forward_paths(
            fades.unionByName(reclaims).unionByName(traps),
            bars.withColumns(
                {
                    "reclaim": F.col("whale_bubble") != 0,
                    "trap": F.col("heavy") & (F.col("delta") != 0),
                }
            ),
            _TRAP_BARS + 1,
            times="ts",
            reclaim="reclaim",
            trap="trap",
        )

        def make_event(name: str, event_ts: Column) -> Column:
            return F.struct(F.lit(name).alias("event"), event_ts.alias("event_ts"))

        end_event = F.when(
            F.col("signal_ts").isNotNull(), make_event("signal", F.col("signal_ts"))
        )
        for setup, expiry_bars in (
            ("reclaim", _RECLAIM_BARS),
            ("trap", _TRAP_BARS + 1),
        ):
            next_origin_pos = F.array_position(setup, True).cast("int")
            is_setup = F.col("setup") == setup
            is_replaced = is_setup & next_origin_pos.between(1, expiry_bars - 1)
            end_event = end_event.when(
                is_replaced, make_event("replaced", F.get("times", next_origin_pos - 1))
            )
            end_event = end_event.when(
                is_setup, make_event("expired", F.get("times", expiry_bars - 1))
            )
        events = F.array(
            make_event("formed", F.col("origin_ts")),
            end_event.otherwise(make_event("void", F.get("times", 0))),
        )
        prices = {
            name: F.when(F.col("event") == "signal", F.col(name))
            for name in ("entry_price", "stop_ref")
        }
        return (
            origins.select(*columns, "setup", F.inline(events))
            .filter(F.col("event_ts").isNotNull())
            .withColumns(prices)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the event log from a micro-batch of bars."""
        bars = materialize(self.replay.featured(batch_df, batch_id))
        self.results.append(self._events(bars), bars, batch_id)
