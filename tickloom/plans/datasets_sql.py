"""The labelling and splitting jobs in DuckDB SQL."""

from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    RANGE_BARS,
    SERIES_WINDOW,
    expand_template,
    last_bars,
)

HORIZON_TARGETS = f"""
WITH {MINUTE_BARS}
SELECT b.symbol, b.ts, horizon, t.ts AS target_ts, t.close AS target_close,
       100 * (t.close - b.close) / b.close AS return_pct, if(t.close = b.close, NULL, t.close > b.close) AS went_up
FROM (SELECT *, unnest([5, 15, 30, 60]) AS horizon FROM bars) b
LEFT JOIN bars t ON t.symbol = b.symbol AND t.seq = b.seq + horizon"""

_SIDE_OUTCOME = """
       CASE WHEN #_stop <= coalesce(#_target, horizon) THEN 'stop' WHEN #_target IS NOT NULL THEN 'target'
            ELSE 'time' END AS #_exit,
       CASE #_exit WHEN 'stop' THEN -barrier_ticks WHEN 'target' THEN barrier_ticks ELSE #_move END AS #_ticks,
       least(#_stop, #_target, horizon)::INT AS #_bars"""

BARRIER_OUTCOMES = f"""
WITH {RANGE_BARS}, ticks AS (
    SELECT symbol, bar_no, seq, {expand_template("round_even(# / tick_size, 0)::BIGINT AS #_tick", "high", "low", "close")},
           close_tick - lag(close_tick) {SERIES_WINDOW} AS change, epoch_us(ts) - epoch_us(lag(ts) {SERIES_WINDOW}) AS waited
    FROM bars JOIN instruments USING (symbol)),
sized AS (
    SELECT *, greatest(100, round_even(sd * sqrt(horizon), 0))::BIGINT AS barrier_ticks,
           unnest(range(1, horizon + 1)) AS step
    FROM (SELECT *, unnest([10, 30]) AS horizon
        FROM (SELECT *, {last_bars("stddev_samp", "change", 60)} AS sd FROM ticks))
    WHERE seq >= 200),
touches AS (
    SELECT b.symbol, b.bar_no, horizon, barrier_ticks,
           min(step) FILTER (b.close_tick - t.low_tick >= barrier_ticks) AS long_stop,
           min(step) FILTER (t.high_tick - b.close_tick > barrier_ticks) AS long_target,
           min(step) FILTER (t.high_tick - b.close_tick >= barrier_ticks) AS short_stop,
           min(step) FILTER (b.close_tick - t.low_tick > barrier_ticks) AS short_target,
           arg_max(t.close_tick - b.close_tick, step) AS long_move, -long_move AS short_move
    FROM sized b JOIN ticks t ON t.symbol = b.symbol AND t.seq = b.seq + step
    GROUP BY b.symbol, b.bar_no, horizon, barrier_ticks HAVING count(*) = horizon AND max(t.waited) <= 2700e6)
SELECT symbol, bar_no, horizon, barrier_ticks, {expand_template(_SIDE_OUTCOME, "long", "short")},
       if(short_stop IS NOT DISTINCT FROM long_stop, NULL,
           coalesce(short_stop, 99) < coalesce(long_stop, 99)) AS up_first
FROM touches"""

ATR_BARRIER_RETURNS = f"""
WITH {MINUTE_BARS}, ranges AS (
    SELECT *, lag(close) {SERIES_WINDOW} AS before, if(asset_class = 'stock', day, NULL) AS session,
           if(before IS NULL, NULL, greatest(high - low, abs(high - before), abs(low - before))) AS true_range
    FROM bars LEFT JOIN instruments USING (symbol)),
futures AS (
    SELECT symbol, ts, close, {last_bars("avg", "true_range", 60)} AS atr,
           {expand_template("list(#) OVER ahead AS #s", "high", "low", "close")}
    FROM ranges WINDOW ahead AS (PARTITION BY symbol, session ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 120 FOLLOWING)),
touches AS (
    SELECT *, list_position([x >= close + distance - 1e-9 FOR x IN highs], true) AS up,
           list_position([x <= close - distance + 1e-9 FOR x IN lows], true) AS down,
           CASE WHEN down <= coalesce(up, 120) THEN -distance WHEN up IS NOT NULL THEN distance
                ELSE closes[-1] - close END AS move
    FROM (SELECT *, atr_multiple * atr AS distance
          FROM (SELECT *, unnest([4.5, 7.5, 15]::DOUBLE[]) AS atr_multiple FROM futures
              WHERE atr > 1e-9 AND len(closes) > 0)))
SELECT symbol, ts, atr_multiple, (move > 0)::INT AS label, 100 * move / close AS pnl_pct,
       coalesce(up, down) IS NOT NULL AS resolved, least(up, down, len(closes))::INT AS bars_held
FROM touches"""

PURGED_TIME_SPLIT = f"""
WITH {RANGE_BARS}, cuts AS (
    SELECT *, timezone('UTC', ts) < timezone('UTC', max(ts) OVER (PARTITION BY symbol)) - INTERVAL 12 MONTH AS is_early
    FROM bars),
counted AS (SELECT *, count(*) FILTER (is_early) OVER (PARTITION BY symbol) AS early FROM cuts)
SELECT symbol, bar_no, seq,
       CASE WHEN seq >= early THEN 'test' WHEN seq >= 4 * early // 5 THEN 'validation'
            WHEN seq >= 4 * early // 5 - 30 THEN 'purged' ELSE 'train' END AS stage
FROM counted"""

WALK_FORWARD_SCALING = f"""
WITH {MINUTE_BARS}, samples AS (
    SELECT symbol, ts, seq - 1 AS number, count(*) OVER (PARTITION BY symbol) - 1 AS total,
           close / lag(close) {SERIES_WINDOW} - 1 AS return_raw, (high - low) / close AS range_raw, volume AS volume_raw
    FROM bars QUALIFY seq > 0),
folds AS (
    SELECT *, number < total * (5 + fold) // 10 AS trains
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM samples) WHERE number < total * (6 + fold) // 10),
trained AS (
    SELECT symbol, fold, count(*) AS train_rows, {expand_template(
        "avg(#_raw) AS #_mean, if(min(#_raw) = max(#_raw), 1, stddev_pop(#_raw)) AS #_sd", "return", "range", "volume"
    )}
    FROM folds WHERE trains GROUP BY symbol, fold)
SELECT symbol, ts, fold, coalesce(train_rows, 0) AS train_rows,
       count(*) OVER (PARTITION BY symbol, fold) >= 180 AS usable,
       {expand_template("(#_raw - #_mean) / #_sd AS #_z", "return", "range", "volume")}
FROM folds LEFT JOIN trained USING (symbol, fold) WHERE NOT trains"""

SEQUENCE_WINDOWS = f"""
WITH {MINUTE_BARS}, windows AS (
    SELECT symbol, ts, seq, close AS center, list(close) OVER behind AS seen, list(volume) OVER behind AS volumes,
           list(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 15 FOLLOWING) AS ahead,
           if(list_min(seen) = list_max(seen), 1, list_stddev_samp(seen)) AS scale
    FROM bars WINDOW behind AS (PARTITION BY symbol ORDER BY seq ROWS 59 PRECEDING))
SELECT symbol, ts, center, scale, [(x - center) / scale FOR x IN seen] AS closes, volumes,
       [(x - center) / scale FOR x IN ahead] AS target
FROM windows WHERE seq >= 59 AND seq % 5 = 4 AND len(ahead) = 15"""

FORECAST_HISTORIES = f"""
WITH {MINUTE_BARS}, known AS (
    SELECT f.symbol, made_at, unnest(range(seq - 219, seq + 1)) AS seq
    FROM (SELECT DISTINCT symbol, made_at FROM forecast_log) f
    ASOF JOIN bars b ON b.symbol = f.symbol AND made_at >= ts)
SELECT symbol, made_at, list(close ORDER BY seq) AS closes, list(volume ORDER BY seq) AS volumes
FROM known JOIN bars USING (symbol, seq) GROUP BY symbol, made_at HAVING count(*) = 220"""
