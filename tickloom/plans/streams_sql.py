"""DuckDB batch queries that compute the streaming jobs' expected final output from the complete tables."""

from tickloom.plans.forecast_log_sql import DIRECTION_CORRECT, NEAREST_BARS, REGIME
from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    NEW_YORK,
    RANGE_BARS,
    VENUE_ROWS,
    expand_template,
)
from tickloom.plans.trading_sql import DEFAULT_TRADE_TYPE, IN_TRADING_HOURS, NOTIONAL

FIVE_MINUTE_BARS = f"""
WITH {VENUE_ROWS}
SELECT symbol, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, coalesce(sum(volume), 0) AS volume,
       coalesce(sum(delta), 0) AS delta, count(*)::INT AS minutes
FROM venue_rows WHERE venue = 'perp' AND open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY ALL"""

SLIDING_VOLATILITY = f"""
WITH {MINUTE_BARS}, returns AS (
    SELECT b.symbol, b.close / a.close - 1 AS change,
           to_timestamp((floor(epoch(b.ts) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM bars a JOIN bars b ON b.symbol = a.symbol AND epoch(b.ts) = epoch(a.ts) + 60)
SELECT symbol, window_start, count(*)::INT AS n, stddev_pop(change) * sqrt(390) AS realized_vol,
       {REGIME.replace("#", "realized_vol")} AS vol_regime
FROM returns GROUP BY symbol, window_start HAVING n >= 2"""

SESSION_TOTALS = f"""
WITH {RANGE_BARS}, pauses AS (
    SELECT *, if(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts)) <= 2700e6, 0, 1) AS opens
    FROM bars)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS bars, max(high) AS high, min(low) AS low,
       sum(volume) AS volume, sum(delta) AS delta, sum(tp * volume) / nullif(sum(volume), 0) AS vwap
FROM (SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM pauses) GROUP BY symbol, session"""

DUE_FORECAST_ACTUALS = f"""
WITH {NEAREST_BARS}
SELECT symbol, made_at, horizon, bar_ts AS actual_ts, bar_close AS actual, abs(pred - actual) AS abs_error,
       {DIRECTION_CORRECT} AS direction_correct
FROM nearest n WHERE base_ts + INTERVAL 60 MINUTE <= (SELECT max(ts) FROM bars b WHERE b.symbol = n.symbol)"""

_CONFIDENCE = """
           if(quantiles[#].q90 - quantiles[#].q10 < 1e-8, 0,
              round(((quantiles[#].q10 + quantiles[#].q90) / 2 + base_price * (coalesce(forecast_bias, 0) - 1))
                    / (quantiles[#].q90 - quantiles[#].q10), 9)) AS confidence_#m"""

OUTPUT_SIGNALS = f"""
WITH outputs AS (
    SELECT *, timezone({NEW_YORK}, origin_ts) AS local, {expand_template(_CONFIDENCE, 15, 60)}, {DEFAULT_TRADE_TYPE} AS kind
    FROM model_outputs LEFT JOIN instruments USING (symbol) WHERE len(quantiles) >= 60)
SELECT output_id, symbol, origin_ts, confidence_15m, confidence_60m, if(confidence_60m > 0, 'buy', 'sell') AS side,
       kind AS trade_type, greatest(1, floor({NOTIONAL} / base_price))::BIGINT AS qty
FROM outputs WHERE kind IS NOT NULL AND {IN_TRADING_HOURS}"""
