"""DuckDB reference queries for the forecast reports.

Excludes ``confidence_thresholds``, which is approximate, and ``long_flat_returns``, which is sequential.
"""

from tickloom.plans.inputs_sql import FORECAST_PAIRS, MINUTE_BARS, expand_template

SIGNAL_ACCURACY = f"""
WITH {FORECAST_PAIRS}, signals AS (
    SELECT CASE WHEN confidence_60m >= 8 THEN 'STRONG_BUY' WHEN confidence_60m >= 3 THEN 'BUY'
                WHEN confidence_60m <= -8 THEN 'STRONG_SELL' WHEN confidence_60m <= -3 THEN 'SELL'
                ELSE 'NEUTRAL' END AS strength,
           CASE WHEN strength LIKE '%BUY' THEN 100 WHEN strength LIKE '%SELL' THEN -100 END
               * (actual_60m_price - last_price) / last_price AS earned
    FROM pairs
    WHERE made_at >= (SELECT max(made_at) - INTERVAL 336 HOUR FROM forecast_log)
      AND confidence_60m IS NOT NULL AND actual_60m_price IS NOT NULL AND last_price > 0)
SELECT strength, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, avg((earned > 0)::INT) AS accuracy,
       avg(earned) AS mean_pnl_pct
FROM signals GROUP BY strength"""

FORECAST_ACCURACY = f"""
WITH {FORECAST_PAIRS}, cases AS (
    SELECT symbol, last_price, unnest([15, 30, 45, 60]) AS horizon,
           unnest([{expand_template("pred_#m", 15, 30, 45, 60)}]) AS pred,
           unnest([{expand_template("actual_#m_price", 15, 30, 45, 60)}]) AS actual
    FROM pairs)
SELECT symbol, horizon, count(*) AS n, avg(abs(pred - actual)) AS mae, sqrt(avg((pred - actual) ^ 2)) AS rmse,
       100 * avg(abs((pred - actual) / nullif(actual, 0))) AS mape,
       if(min(actual) = max(actual), NULL, 1 - avg((pred - actual) ^ 2) / var_pop(actual)) AS r_squared,
       mae / nullif(avg(abs(last_price - actual)), 0) AS mae_vs_naive,
       avg(((pred - last_price) * (actual - last_price) > 0)::INT) FILTER (actual != last_price) AS direction_accuracy
FROM cases WHERE last_price + pred + actual IS NOT NULL GROUP BY symbol, horizon"""

CUMULATIVE_FORECAST_ERROR = f"""
WITH {FORECAST_PAIRS}, cases AS (
    SELECT symbol, made_at, last_price, unnest([15, 30, 45, 60]) AS horizon,
           unnest([{expand_template("pred_#m", 15, 30, 45, 60)}]) AS pred,
           unnest([{expand_template("actual_#m_price", 15, 30, 45, 60)}]) AS actual
    FROM pairs)
SELECT symbol, horizon, made_at, pred - actual AS error, count(*) OVER so_far AS n,
       sum(abs(pred - actual)) OVER so_far AS cumulative_abs_error,
       sum(abs(last_price - actual)) OVER so_far AS cumulative_naive_error
FROM cases WHERE last_price + pred + actual IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol, horizon ORDER BY made_at)"""

RESIDUAL_HISTOGRAM = f"""
WITH {FORECAST_PAIRS}, residuals AS (
    SELECT symbol, round(actual_60m_price - pred_60m, 6) AS residual, min(residual) OVER whole AS lo,
           (max(residual) OVER whole - lo) / 50 AS width,
           if(width = 0, 0, least(49, floor((residual - lo) / width + 1e-7)))::INT AS bin
    FROM pairs WHERE residual IS NOT NULL WINDOW whole AS (PARTITION BY symbol))
SELECT symbol, bin, lo + bin * width AS bin_low, count(*) AS n, sum(abs(residual)) AS abs_error,
       sum(count(*)) OVER (PARTITION BY symbol ORDER BY bin) / sum(count(*))
           OVER (PARTITION BY symbol) AS cumulative_share
FROM residuals GROUP BY symbol, bin, lo, width"""

QUANTILE_LOSS = f"""
WITH {MINUTE_BARS}, steps AS (
    SELECT output_id, o.symbol, model_name, seq, unnest(quantiles) AS q, generate_subscripts(quantiles, 1) AS step
    FROM model_outputs o JOIN bars b ON b.symbol = o.symbol AND b.ts = o.origin_ts),
losses AS (
    SELECT s.symbol, model_name, list_avg([{expand_template(
               "greatest(0.# * (close - q.q#), (0.# - 1) * (close - q.q#))", "02", 10, 25, 50, 75, 90, 98
           )}]) AS pinball,
           coalesce((1 - tanh(10 * (q.q50 - lag(q.q50) OVER path)) * tanh(10 * (close - lag(close) OVER path))) / 2,
               0) AS penalty
    FROM steps s JOIN bars b ON b.symbol = s.symbol AND b.seq = s.seq + step
    WINDOW path AS (PARTITION BY output_id ORDER BY step))
SELECT symbol, model_name, count(*) AS steps, avg(pinball) AS pinball, avg(penalty) AS direction_penalty,
       0.7 * avg(pinball) + 0.3 * avg(penalty) AS loss
FROM losses GROUP BY symbol, model_name"""
