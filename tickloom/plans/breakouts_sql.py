"""Breakout candles and entries in DuckDB SQL."""

from tickloom.plans.inputs_sql import MINUTE_BARS, NEW_YORK, expand_template

_BREAKOUTS = f"""{MINUTE_BARS}, session AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY day) AS day_no
    FROM (SELECT * FROM bars WHERE minute BETWEEN 570 AND 959
          QUALIFY count(*) OVER (PARTITION BY symbol, day) >= 60 AND min(minute)
              OVER (PARTITION BY symbol, day) <= 575)),
candles AS (
    SELECT symbol, day, day_no, minute // 5 * 5 + 5 AS end_minute, arg_max(close, ts) AS close, sum(volume) AS volume
    FROM session GROUP BY ALL),
compared AS (
    SELECT *, count(*) OVER recent < 5 OR volume > avg(volume) OVER recent AS volume_ok
    FROM candles WINDOW recent AS (PARTITION BY symbol,
        end_minute ORDER BY day_no RANGE BETWEEN 20 PRECEDING AND 1 PRECEDING)),
ranges AS (
    SELECT symbol, day, or_minutes, max(high) AS or_high, min(low) AS or_low
    FROM (SELECT *, unnest([5, 15, 30]) AS or_minutes FROM session) WHERE minute < 570 + or_minutes
    GROUP BY symbol, day, or_minutes HAVING count(*) >= 0.8 * or_minutes),
breakouts AS (
    SELECT symbol, or_minutes, timezone({NEW_YORK}, day + to_minutes(end_minute)) AS candle_end, day AS trade_date,
           if(close > or_high, 1, -1) AS direction, close, or_high, or_low, end_minute <= 690 AS morning, volume_ok
    FROM compared JOIN ranges USING (symbol, day)
    WHERE end_minute - 5 >= 570 + or_minutes AND (end_minute BETWEEN 585 AND 690 OR end_minute BETWEEN 780 AND 930)
      AND (close > or_high OR close < or_low))"""

BREAKOUT_CANDLES = f"WITH {_BREAKOUTS} SELECT * FROM breakouts"

BREAKOUT_ENTRIES = f"""
WITH {_BREAKOUTS}, usable AS (
    SELECT b.symbol, or_minutes, candle_end, direction, ts, unnest(['next_open', 'retest']) AS entry_rule,
           {expand_template(
               "direction * round_even(# / tick_size, 0)::BIGINT AS #_tick", "open", "high", "low", "or_high", "or_low"
           )},
           if(direction = 1, or_high_tick, or_low_tick) AS level,
           if(direction = 1, or_low_tick, or_high_tick) AS opposite
    FROM breakouts b JOIN instruments USING (symbol) JOIN session s ON s.symbol = b.symbol AND day = trade_date
    WHERE ts >= candle_end AND minute < 955),
entries AS (
    SELECT *, if(entry_rule = 'retest', least(open_tick, level), open_tick) AS entry FROM usable
    WHERE entry_rule = 'next_open'
       OR (ts <= candle_end + INTERVAL 30 MINUTE AND if(direction = 1, low_tick, high_tick) < level)
    QUALIFY ts = min(ts) OVER (PARTITION BY symbol, or_minutes, candle_end, entry_rule))
SELECT symbol, or_minutes, candle_end, entry_rule, stop_rule, direction, ts AS entry_ts,
       direction * entry AS entry_ticks, entry - stop AS risk_ticks
FROM (SELECT *, unnest(['level_20', 'level_40', 'opposite']) AS stop_rule,
             unnest([level - 20, level - 40, opposite]) AS stop FROM entries)
WHERE risk_ticks >= 4"""
