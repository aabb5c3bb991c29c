"""DuckDB SQL equivalents of the strategies that allow overlapping trades."""

from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    SERIES_WINDOW,
    expand_template,
    last_bars,
)

_TICK_PATHS = f"""{MINUTE_BARS}, ticks AS (
    SELECT symbol, ts, seq, tick_size, epoch(ts) - epoch(lag(ts) {SERIES_WINDOW}) AS gap,
           {expand_template("round_even(bars.# / tick_size, 0)::BIGINT AS #", "high", "low", "close")}
    FROM bars JOIN instruments USING (symbol)),
paths AS (
    SELECT *, lag(close) {SERIES_WINDOW} AS before, {expand_template("list(#) OVER ahead AS #s", "gap", "high", "low", "close")}
    FROM ticks WINDOW ahead AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 60 FOLLOWING))"""

FORECAST_MOVE_TRADES = f"""
WITH {_TICK_PATHS}, moves AS (
    SELECT *, [round_even(q.q50 / tick_size, 0)::BIGINT - close FOR q IN quantiles[:span]] AS distances,
           list_max([abs(d) FOR d IN distances]) AS move_ticks,
           if(list_contains(distances, move_ticks), 1, -1) AS direction
    FROM (SELECT output_id, symbol, origin_ts AS ts, quantiles, unnest([15, 60]) AS span FROM model_outputs)
    JOIN paths USING (symbol, ts)
    WHERE len(quantiles) >= span AND len(gaps) >= span AND list_max(gaps[:span]) <= 300),
touches AS (
    SELECT *, list_position([direction * (x - close) <= -30 FOR x IN if(direction = 1, lows, highs)[:span]],
               true) AS stop,
           list_position([direction * (x - close) > move_ticks FOR x IN if(direction = 1, highs, lows)[:span]],
               true) AS target
    FROM moves WHERE move_ticks >= 10)
SELECT output_id, span, direction, move_ticks,
       CASE WHEN stop <= coalesce(target, span) THEN 'stop' WHEN target IS NOT NULL THEN 'target'
            ELSE 'time' END AS exit_reason,
       least(stop, target, span) AS bars_held,
       CASE exit_reason WHEN 'stop' THEN -30 WHEN 'target' THEN move_ticks
            ELSE direction * (closes[span] - close) END - 2 AS net_ticks
FROM touches"""

OVERSOLD_BOUNCES = f"""
WITH {_TICK_PATHS}, measured AS (
    SELECT *, 100 * {last_bars("sum", "greatest(close - before, 0)", 14)}
                  < 30 * {last_bars("sum", "abs(close - before)", 14)} AS oversold,
           {last_bars("sum", "greatest(high - low, abs(high - before), abs(low - before))", 60)} / 60 AS atr,
           greatest(1, round_even(3 * atr, 0)) AS barrier
    FROM paths),
touches AS (
    SELECT *, list_position([x <= close - barrier FOR x IN lows[:30]], true) AS stop,
           list_position([x > close + barrier FOR x IN highs[:30]], true) AS target,
           coalesce(stop <= coalesce(target, 30), false) AS stopped, target IS NOT NULL AND NOT stopped AS won,
           CASE WHEN stopped THEN -barrier WHEN won THEN barrier ELSE closes[30] - close END - 2 AS net
    FROM measured WHERE seq >= 60 AND len(gaps) >= 30 AND list_max(gaps[:30]) <= 300)
SELECT symbol, count(*) FILTER (oversold) AS signals, avg(won::INT) FILTER (oversold) AS target_share,
       avg(stopped::INT) FILTER (oversold) AS stop_share, avg(net) FILTER (oversold) AS mean_net_ticks,
       sum(greatest(net, 0)) FILTER (oversold) / -sum(net) FILTER (oversold AND net < 0) AS profit_factor,
       avg(net) AS baseline_net_ticks
FROM touches GROUP BY symbol"""
