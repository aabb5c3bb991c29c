"""DuckDB SQL equivalents of the price level jobs, excluding those that require iteration."""

from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    NEW_YORK,
    RANGE_BARS,
    SERIES_WINDOW,
    expand_template,
    last_bars,
)

SESSION_VWAP_SPEED = f"""
WITH {RANGE_BARS}, timed AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) {SERIES_WINDOW})) / 1e6 AS elapsed,
           if(elapsed <= 2700, elapsed, NULL) AS bar_seconds
    FROM bars),
sessions AS (
    SELECT *, (count(*) FILTER (bar_seconds IS NULL) {SERIES_WINDOW}) AS session_no,
           greatest(coalesce(bar_seconds, median(bar_seconds) OVER (PARTITION BY symbol), 1), 1) AS weight
    FROM timed)
SELECT symbol, bar_no, session_no, row_number() OVER session - 1 AS bars_since_start, bar_seconds,
       bar_seconds / nullif(median(bar_seconds) OVER (PARTITION BY symbol ORDER BY seq ROWS 59 PRECEDING),
           0) AS speed_rel_60,
       sum(tp * volume) OVER session / nullif(sum(volume) OVER session, 0) AS session_vwap,
       sum(tp * weight) OVER session / sum(weight) OVER session AS session_twap,
       {last_bars("sum", "tp * weight", 60)} / {last_bars("sum", "weight", 60)} AS twap_60
FROM sessions WINDOW session AS (PARTITION BY symbol, session_no ORDER BY seq)"""

SESSION_STRUCTURE = f"""
WITH {RANGE_BARS}, dated AS (
    SELECT *, timezone({NEW_YORK}, ts) AS local, (local + INTERVAL 6 HOUR)::DATE AS trade_date, local::TIME AS clock,
           clock >= TIME '18:00' OR clock < TIME '09:30' AS is_night, NOT is_night AND clock < TIME '10:00' AS opening
    FROM bars),
days AS (
    SELECT symbol, trade_date, max(high) AS high, min(low) AS low, arg_max(close, seq) AS close,
           arg_max(session_delta, seq) AS session_delta, sum(delta) AS delta_sum,
           sum(tp * volume) / nullif(sum(volume), 0) AS vwap,
           max(high) FILTER (opening) AS first_high, min(low) FILTER (opening) AS first_low
    FROM dated GROUP BY ALL),
shifted AS (
    SELECT symbol, trade_date, first_high, first_low,
           {expand_template("lag(#) OVER by_day AS prev_#", "high", "low", "close", "session_delta", "delta_sum", "vwap")}
    FROM days WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, bar_no, trade_date, COLUMNS('^prev_'), is_night,
       max(high) FILTER (is_night) OVER today AS night_high, min(low) FILTER (is_night) OVER today AS night_low,
       {expand_template("if(is_night OR opening, NULL, first_#) AS or_#", "high", "low")},
       CASE WHEN or_high IS NULL THEN NULL WHEN close > or_high THEN 1 WHEN close < or_low THEN -1
            ELSE 0 END AS or_position
FROM dated JOIN shifted USING (symbol, trade_date) WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY seq)"""

PRIOR_PERIOD_LEVELS = f"""
WITH {MINUTE_BARS}, days AS (
    SELECT symbol, day, arg_min(open, ts) AS day_open, lag(max(high)) OVER by_day AS prev_high,
           lag(min(low)) OVER by_day AS prev_low, lag(arg_max(close, ts)) OVER by_day AS prev_close,
           lag(arg_max(vwap, ts)) OVER by_day AS prev_day_vwap,
           max(high) FILTER (minute BETWEEN 570 AND 629) AS first_high,
           min(low) FILTER (minute BETWEEN 570 AND 629) AS first_low
    FROM bars GROUP BY symbol, day WINDOW by_day AS (PARTITION BY symbol ORDER BY day)),
weeks AS (
    SELECT symbol, week, lag(arg_max(vwap, ts)) OVER (PARTITION BY symbol ORDER BY week) AS prev_week_vwap
    FROM bars GROUP BY symbol, week)
SELECT symbol, ts, day_open, prev_high, prev_low, prev_close, (prev_high + prev_low) / 2 AS prev_mid, prev_day_vwap,
       prev_week_vwap, {expand_template("if(minute >= 630, first_#, NULL) AS ib_#", "high", "low")},
       CASE WHEN ib_high IS NULL THEN NULL WHEN close > ib_high THEN 1 WHEN close < ib_low THEN -1
            ELSE 0 END AS ib_position
FROM bars JOIN days USING (symbol, day) JOIN weeks USING (symbol, week)"""

_ANCHOR_WINDOW = "OVER (PARTITION BY symbol, anchor_# ORDER BY ts)"

ANCHORED_VWAP = f"""
WITH {MINUTE_BARS}, anchors AS (
    SELECT *, {expand_template(
        "arg_min(ts, (-high, ts)) OVER (PARTITION BY symbol, # ORDER BY ts) AS anchor_#_high", "day", "week"
    )},
           {expand_template("arg_min(ts, (low, ts)) OVER (PARTITION BY symbol, # ORDER BY ts) AS anchor_#_low", "day", "week")}
    FROM bars)
SELECT symbol, ts, {expand_template(
    f"sum(tp * volume) {_ANCHOR_WINDOW} / nullif(sum(volume) {_ANCHOR_WINDOW}, 0) AS vwap_#",
    "day_high", "day_low", "week_high", "week_low",
)}
FROM anchors"""

POINT_OF_CONTROL = f"""
WITH {MINUTE_BARS}, members AS (
    SELECT symbol, close, volume, unnest(['hour', 'day', 'week']) AS period,
           unnest([to_timestamp(floor(epoch(ts) / 3600) * 3600),
                   {expand_template(f"timezone({NEW_YORK}, #::TIMESTAMP)", "day", "week")}]) AS period_start
    FROM bars),
ranged AS (
    SELECT *, min(close) OVER whole AS lo, max(close) OVER whole AS hi
    FROM members WINDOW whole AS (PARTITION BY symbol, period, period_start)),
bins AS (
    SELECT symbol, period, period_start, lo, hi,
           if(hi = lo, 0, least(49, floor(50 * (close - lo) / (hi - lo) + 1e-7))) AS bin, sum(volume) AS volume,
           count(*) AS n
    FROM ranged GROUP BY ALL)
SELECT symbol, period, period_start, sum(n)::BIGINT AS bars,
       if(sum(n) < 2 OR sum(volume) = 0, NULL,
           lo + (first(bin ORDER BY volume DESC, bin) + 0.5) * (hi - lo) / 50) AS poc
FROM bins GROUP BY symbol, period, period_start, lo, hi"""
