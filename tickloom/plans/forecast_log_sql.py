"""DuckDB reference queries for the forecast log jobs."""

from tickloom.plans.inputs_sql import (
    FORECASTS,
    MINUTE_BARS,
    NEW_YORK,
    SERIES_WINDOW,
    last_bars,
)

REGIME = "CASE WHEN # < 0.10 THEN 'low' WHEN # < 0.25 THEN 'medium' WHEN # >= 0.25 THEN 'high' END"

PUBLISHED_FORECASTS = """
WITH steps AS (
    SELECT *, unnest([1, 5, 10, 15, 30, 45, 60]) AS horizon, base_price * coalesce(forecast_bias, 0) AS shift
    FROM model_outputs LEFT JOIN instruments USING (symbol))
SELECT output_id, horizon, symbol, origin_ts, quantiles[horizon].q50 + shift AS pred,
       quantiles[horizon].q10 + shift AS q10, quantiles[horizon].q90 + shift AS q90,
       100 * (pred - base_price) / base_price AS return_pct,
       if(q90 - q10 < 1e-8, 0, ((q10 + q90) / 2 - base_price) / (q90 - q10)) AS confidence,
       100 * (q90 - q10) / base_price AS uncertainty
FROM steps WHERE horizon <= len(quantiles)"""

NEAREST_BARS = f"""{MINUTE_BARS}, {FORECASTS}, pending AS (
    SELECT symbol, made_at, last_price, unnest([15, 30, 45, 60]) AS horizon,
           unnest([pred_15m, pred_30m, pred_45m, pred_60m]) AS pred,
           try_strptime(last_price_time, '%Y-%m-%d %H:%M:%S') AS local, timezone({NEW_YORK}, local) AS later
    FROM forecasts ANTI JOIN forecast_actuals USING (symbol, made_at)),
probes AS (
    SELECT *, if(timezone({NEW_YORK}, later - INTERVAL 1 HOUR) = local, later - INTERVAL 1 HOUR, later) AS base_ts,
           base_ts + to_minutes(horizon) AS due
    FROM pending WHERE local IS NOT NULL),
nearest AS (
    SELECT p.*, coalesce(epoch(a.ts) - epoch(due) < epoch(due) - epoch(b.ts), b.ts IS NULL) AS is_later,
           if(is_later, a.ts, b.ts) AS bar_ts, if(is_later, a.close, b.close) AS bar_close
    FROM probes p ASOF LEFT JOIN bars b ON b.symbol = p.symbol AND due >= b.ts
    ASOF LEFT JOIN bars a ON a.symbol = p.symbol AND due < a.ts)"""

DIRECTION_CORRECT = "if(last_price IN (pred, actual), NULL, (pred > last_price) = (actual > last_price))"

BACKFILLED_ACTUALS = f"""
WITH {NEAREST_BARS}, matched AS (SELECT *, abs(epoch(bar_ts) - epoch(due)) <= 300 AS near FROM nearest)
SELECT symbol, made_at, horizon, pred, if(near, bar_ts, NULL) AS actual_ts, if(near, bar_close, NULL) AS actual,
       abs(pred - actual) AS abs_error, 100 * abs_error / actual AS pct_error, {DIRECTION_CORRECT} AS direction_correct
FROM matched QUALIFY bool_or(horizon = 60 AND near) OVER (PARTITION BY symbol, made_at)"""

FORECAST_EXPLANATIONS = """
SELECT output_id, 'importance' AS source, (place - 1)::INT AS element_no, symbol, origin_ts, entry.variable_type,
       entry.variable_name, NULL::INT AS timestep_offset, round_even(entry.score, 6) AS weight
FROM (SELECT *, unnest(importance) AS entry, generate_subscripts(importance, 1) AS place FROM model_outputs)
UNION ALL
SELECT output_id, 'attention', (place - 1)::INT, symbol, origin_ts, NULL, NULL, (place - 1 - len(attention))::INT,
       round_even(entry, 6)
FROM (SELECT *, unnest(attention) AS entry, generate_subscripts(attention, 1) AS place FROM model_outputs)"""

VOLATILITY_CONTEXT = f"""
WITH {MINUTE_BARS}, realized AS (
    SELECT symbol, ts, {last_bars("stddev_pop", "change", 30)} * sqrt(390) AS realized_vol_30m,
           {last_bars("stddev_pop", "change", 60)} * sqrt(390) AS realized_vol_1h,
           {last_bars("stddev_pop", "change", 240)} * sqrt(390) AS realized_vol_4h
    FROM (SELECT *, close / lag(close) {SERIES_WINDOW} - 1 AS change FROM bars)),
quotes AS (
    SELECT landed_at, arg_max(coalesce(try_cast(quote ->> 'close' AS DOUBLE),
                                       try_cast(quote ->> 'previous_close' AS DOUBLE)), file_id) AS index_level
    FROM (SELECT *, try_cast(body AS JSON) AS quote FROM landed_files WHERE kind = 'index_quote')
    GROUP BY landed_at HAVING index_level IS NOT NULL)
SELECT f.symbol, made_at, realized_vol_30m, realized_vol_1h, realized_vol_4h,
       {REGIME.replace("#", "realized_vol_1h")} AS vol_regime, index_level
FROM (SELECT DISTINCT symbol, made_at FROM forecast_log) f
ASOF LEFT JOIN realized r ON r.symbol = f.symbol AND made_at >= r.ts ASOF LEFT JOIN quotes ON made_at >= landed_at"""

ENSEMBLE_FORECASTS = """
WITH latest AS (
    SELECT * FROM model_outputs QUALIFY output_id = max(output_id) OVER (PARTITION BY symbol, origin_ts, model_name)),
ranked AS (
    SELECT *, quantiles[horizon].q50 AS pred, len(quantiles) AS steps,
           row_number() OVER (PARTITION BY symbol, origin_ts, horizon ORDER BY val_loss NULLS LAST, model_name) AS place
    FROM (SELECT *, unnest([1, 5, 10, 15, 30, 45, 60]) AS horizon FROM latest) WHERE horizon <= len(quantiles))
SELECT symbol, origin_ts, horizon, least(3, count(*))::INT AS members, avg(pred) FILTER (place <= 3) AS ensemble_pred,
       first(model_name ORDER BY steps, place) AS shortest_model, first(pred ORDER BY steps, place) AS shortest_pred
FROM ranked GROUP BY ALL"""
