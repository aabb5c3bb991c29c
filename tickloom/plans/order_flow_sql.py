"""DuckDB SQL equivalents of the imbalance jobs."""

from tickloom.plans.features_sql import FOOTPRINT_LEVELS

_STACKS = f"""{FOOTPRINT_LEVELS}, price_rows AS (
    SELECT symbol, ts, coarsest, floor(price / coarsest)::BIGINT AS row_no,
           sum(buy)::DECIMAL(24, 6) AS buy, sum(sell)::DECIMAL(24, 6) AS sell
    FROM levels GROUP BY ALL),
imbalances AS (
    SELECT a.symbol, a.ts, a.coarsest, direction, a.row_no,
           a.row_no - row_number() OVER (PARTITION BY a.symbol, a.ts, direction ORDER BY a.row_no) AS run
    FROM (SELECT *, unnest([1, -1]) AS direction, unnest([buy, sell]) AS own FROM price_rows) a
    JOIN price_rows b ON b.symbol = a.symbol AND b.ts = a.ts AND b.row_no = a.row_no - direction
    WHERE own >= 13 AND if(direction = 1, b.sell, b.buy) > 0 AND own >= 3 * if(direction = 1, b.sell, b.buy)),
stacks AS (
    SELECT symbol, ts, direction, count(*)::INT AS stack_rows, min(row_no) * coarsest AS zone_low,
           (max(row_no) + 1) * coarsest AS zone_high
    FROM imbalances GROUP BY symbol, ts, direction, coarsest, run HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY symbol, ts, direction ORDER BY count(*) DESC, min(row_no)) = 1)"""

STACKED_IMBALANCES = f"WITH {_STACKS} SELECT * FROM stacks"

IMBALANCE_ZONE_TOUCHES = f"""
WITH {_STACKS},
bars AS (SELECT * FROM venue_minutes WHERE venue = 'perp' AND open > 0 AND high > 0 AND low > 0 AND close > 0),
zones AS (
    SELECT symbol, ts AS zone_ts, direction, zone_low, zone_high,
           lead(ts, 50) OVER (PARTITION BY symbol, direction ORDER BY ts) AS last_ts
    FROM stacks),
armed AS (
    SELECT *, (SELECT min(ts) FROM bars b WHERE b.symbol = z.symbol AND ts > zone_ts AND ts <= coalesce(last_ts, ts)
               AND if(direction = 1, close >= zone_high * 1.002, close <= zone_low * 0.998)) AS armed_ts
    FROM zones z),
touched AS (
    SELECT *, (SELECT min(ts) FROM bars b WHERE b.symbol = z.symbol AND ts > armed_ts AND ts <= coalesce(last_ts, ts)
               AND if(direction = 1, low <= zone_high * 0.9999, high >= zone_low * 1.0001)) AS touch_ts
    FROM armed z)
SELECT * EXCLUDE (last_ts),
       CASE WHEN touch_ts IS NOT NULL THEN 'touched' WHEN last_ts IS NOT NULL THEN 'overwritten'
            ELSE 'open' END AS status,
       touch_ts IS NOT NULL AND count(DISTINCT direction) OVER bar = 1
           AND row_number() OVER (bar ORDER BY if(direction = 1, -zone_high, zone_low), zone_ts) = 1 AS is_entry
FROM touched WINDOW bar AS (PARTITION BY symbol, touch_ts)"""
