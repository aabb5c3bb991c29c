"""The feature jobs in DuckDB SQL, excluding those based on exponential moving averages."""

from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    RANGE_BARS,
    SERIES_WINDOW,
    VENUE_ROWS,
    expand_template,
    last_bars,
)

VOLATILITY_FEATURES = f"""
WITH {MINUTE_BARS}, steps AS (
    SELECT *, lag(close) {SERIES_WINDOW} AS before, close / before - 1 AS change,
           if(before IS NULL, NULL, greatest(high - low, abs(high - before), abs(low - before))) AS true_range,
           0.5 * ln(high / low) ^ 2 - (2 * ln(2) - 1) * ln(close / open) ^ 2 AS variance
    FROM bars),
windows AS (
    SELECT *, {last_bars("avg", "variance", 30)} AS mean_variance,
           {expand_template(f"{last_bars('stddev_samp', 'change')} AS volatility_#", 5, 10, 20, 60)},
           {expand_template(f"{last_bars('avg', 'true_range')} AS atr_#", 14, 60)},
           {expand_template(f"{last_bars('avg', 'close')} AS mean_#, {last_bars('stddev_samp', 'close')} AS sd_#", 20, 60)},
           {expand_template(f"{last_bars('min', 'close')} = {last_bars('max', 'close')} AS flat_#", 20, 60)}
    FROM steps)
SELECT symbol, ts, volatility_5, volatility_10, volatility_20, volatility_60, atr_14, atr_60,
       {expand_template(
           "if(flat_#, 0, sd_#) AS bb_std_#, if(flat_#, 0, (close - mean_#) / (2 * sd_# + 1e-10)) AS bb_position_#",
           20, 60,
       )},
       CASE WHEN mean_variance >= 0 THEN sqrt(mean_variance) END AS garman_klass_30
FROM windows"""

OSCILLATOR_FEATURES = f"""
WITH {MINUTE_BARS}, steps AS (
    SELECT *, greatest(close - lag(close) {SERIES_WINDOW}, 0) AS gain, greatest(lag(close) {SERIES_WINDOW} - close, 0) AS loss,
           if(tp - lag(tp) {SERIES_WINDOW} > 1e-9, tp * volume, 0) AS inflow,
           if(tp - lag(tp) {SERIES_WINDOW} < -1e-9, tp * volume, 0) AS outflow,
           {expand_template(f"{last_bars('max', 'high')} AS hh_#, {last_bars('min', 'low')} AS ll_#", 14, 60)},
           {expand_template("100 * (close - ll_#) / (hh_# - ll_# + 1e-10) AS stoch_k_#", 14, 60)},
           {expand_template(f"{last_bars('avg', 'tp')} AS mean_#, {last_bars('stddev_samp', 'tp')} AS sd_#", 20, 60)}
    FROM bars)
SELECT symbol, ts,
       {expand_template(
           f"100 - 100 / (1 + {last_bars('avg', 'gain')} / ({last_bars('avg', 'loss')} + 1e-10)) AS rsi_#", 14, 20, 60
       )},
       stoch_k_14, stoch_k_60, {last_bars("avg", "stoch_k_14", 3)} AS stoch_d_14,
       {expand_template(
           f"100 - 100 / (1 + {last_bars('sum', 'inflow')} / ({last_bars('sum', 'outflow')} + 1e-10)) AS mfi_#", 14, 60
       )},
       {expand_template("-100 * (hh_# - close) / nullif(hh_# - ll_#, 0) AS williams_r_#", 14, 60)},
       {expand_template("if(sd_# < 1e-9, NULL, (tp - mean_#) / (0.015 * sd_#)) AS cci_#", 20, 60)}
FROM steps"""

_VWAP = f"{last_bars('sum', 'close * volume')} / ({last_bars('sum', 'volume')} + 1e-10)"

VOLUME_FEATURES = f"""
WITH {MINUTE_BARS}, steps AS (SELECT *, lag(close) {SERIES_WINDOW} AS before FROM bars),
running AS (SELECT *, sum(coalesce(sign(close - before), 0) * volume) {SERIES_WINDOW} AS obv FROM steps)
SELECT symbol, ts,
       {expand_template(f"volume / nullif(lag(volume, #) {SERIES_WINDOW}, 0) - 1 AS volume_change_#", 1, 5)},
       {expand_template(
           f"{last_bars('avg', 'volume')} AS volume_sma_#, volume / (volume_sma_# + 1e-10) AS volume_ratio_#",
           5, 10, 20, 60,
       )},
       obv, obv / ({last_bars("avg", "obv", 20)} + 1e-10) AS obv_ratio,
       sum(volume * (close / before - 1)) {SERIES_WINDOW} AS vpt,
       {expand_template(f"close / nullif({_VWAP}, 0) - 1 AS close_to_vwap_#", 20, 60)},
       {expand_template(f"lag(volume, #) {SERIES_WINDOW} AS volume_lag_#", 1, 5, 15, 30, 60)},
       if(seq >= 29, regr_slope(obv, seq) OVER (PARTITION BY symbol ORDER BY seq ROWS 29 PRECEDING),
           NULL) AS obv_slope_30,
       sum(tp * volume) {SERIES_WINDOW} / nullif(sum(volume) {SERIES_WINDOW}, 0) AS cumulative_vwap
FROM running"""

CANDLE_PATTERNS = f"""
WITH {MINUTE_BARS}, bodies AS (
    SELECT *, greatest(open, close) AS top, least(open, close) AS bottom, sign(close - open)::INT AS direction,
           high - low + 1e-10 AS span
    FROM bars)
SELECT symbol, ts, high / low AS high_low_ratio, close / open AS close_open_ratio, high / close AS high_close_ratio,
       low / close AS low_close_ratio, (top - bottom) / span AS body_ratio, (high - top) / span AS upper_shadow,
       (bottom - low) / span AS lower_shadow, direction,
       if(lag(direction) {SERIES_WINDOW} = -direction AND top >= lag(top) {SERIES_WINDOW} AND bottom <= lag(bottom) {SERIES_WINDOW}
          AND (top > lag(top) {SERIES_WINDOW} OR bottom < lag(bottom) {SERIES_WINDOW}), direction, 0) AS engulfing
FROM bodies"""

CALENDAR_FEATURES = f"""
WITH {MINUTE_BARS}
SELECT symbol, ts, hour(local)::INT AS hour_of_day, minute(local)::INT AS minute_of_hour,
       (isodow(local) - 1)::INT AS day_of_week,
       minute BETWEEN 540 AND 719 AS is_morning, minute BETWEEN 720 AND 959 AS is_afternoon,
       minute BETWEEN 720 AND 809 AS is_lunch, minute < 600 AS is_first_30min, minute >= 930 AS is_last_30min,
       greatest(minute - 570, 0)::INT AS minutes_since_open,
       {expand_template("round(#(2 * pi() * hour_of_day / 24), 12) AS hour_#", "sin", "cos")},
       {expand_template("round(#(2 * pi() * minute_of_hour / 60), 12) AS minute_#", "sin", "cos")},
       {expand_template("round(#(2 * pi() * day_of_week / 7), 12) AS day_#", "sin", "cos")}
FROM bars"""

_DELTA_WINDOW = f"""
       {last_bars("sum", "ask - bid")} / nullif({last_bars("sum", "ask + bid")}, 0) AS imbalance_#,
       {last_bars("sum", "delta")} AS delta_sum_#,
       delta_sum_# / nullif({last_bars("sum", "volume")}, 0) AS delta_ratio_#"""

DELTA_FEATURES = f"""
WITH {RANGE_BARS}
SELECT symbol, bar_no, (ask - bid) / nullif(ask + bid, 0) AS imbalance, {expand_template(_DELTA_WINDOW, 5, 15, 60)},
       max_delta / nullif(volume, 0) AS max_delta_rel, min_delta / nullif(volume, 0) AS min_delta_rel,
       {expand_template(f"lag(delta, #) {SERIES_WINDOW} AS delta_lag_#", 1, 2, 3, 5)},
       session_delta - lag(session_delta, 15) {SERIES_WINDOW} AS session_delta_change_15
FROM bars"""

_PRICE_FLOW_PAIRS = f"""{VENUE_ROWS}, pairs AS (
    SELECT p.symbol, p.ts, p, c, row_number() OVER (PARTITION BY p.symbol ORDER BY p.ts) AS seq
    FROM venue_rows p JOIN venue_rows c ON p.symbol = c.symbol AND p.ts = c.ts
    WHERE p.venue = 'perp' AND p.close > 0 AND c.venue = 'combined')"""

VENUE_FLOW_FEATURES = f"""
WITH {_PRICE_FLOW_PAIRS}, sized AS (SELECT *, p.volume + 1e-10 AS traded, p.volume / (p.trade_count + 1e-10) AS size
    FROM pairs)
SELECT symbol, ts,
       list_sum([0, {expand_template("c.vd_b#", 2, 3)}]) / traded AS retail_ratio,
       list_sum([0, {expand_template("c.vd_b#", *range(4, 10))}]) / traded AS mid_ratio,
       list_sum([0, {expand_template("c.vd_b#", 10, 11)}]) / traded AS whale_ratio,
       whale_ratio - retail_ratio AS whale_vs_retail, p.delta / traded AS delta_ratio,
       size / ({last_bars("avg", "size", 60)} + 1e-10) AS trade_size_ratio,
       c.liq_total / ({last_bars("avg", "c.liq_total", 240)} + 1e-10) AS liq_intensity,
       c.net_liq / (c.liq_total + 1e-10) AS liq_imbalance, c.liq_total / traded AS liq_vs_volume
FROM sized"""

POSITIONING_FEATURES = f"""
WITH {_PRICE_FLOW_PAIRS}, known AS (
    SELECT *, p.funding_rate AS rate, nullif(c.oi_close, 0) AS oi, nullif(c.tps_avg, 0) AS speed,
           nullif(c.bid_depth_1pct + c.ask_depth_1pct, 0) AS depth
    FROM pairs)
SELECT symbol, ts,
       if({last_bars("min", "rate", 480)} = {last_bars("max", "rate", 480)}, 0,
          (rate - {last_bars("avg", "rate", 480)}) / ({last_bars("stddev_samp", "rate", 480)} + 1e-10)) AS funding_z,
       10000 * (p.close - p.mark_price) / p.close AS mark_dislocation_bps,
       {expand_template(f"oi / lag(oi, #) {SERIES_WINDOW} - 1 AS oi_change_#", 1, 15)},
       oi / {last_bars("avg", "oi", 240)} - 1 AS oi_vs_sma,
       (c.bid_depth_1pct - c.ask_depth_1pct) / depth AS depth_imbalance,
       depth / ({last_bars("avg", "depth", 240)} + 1e-10) AS depth_vs_sma,
       speed / ({last_bars("avg", "speed", 240)} + 1e-10) AS tps_avg_ratio,
       c.tps_max / speed AS tps_burst, (c.tps_max - c.tps_min) / speed AS tps_range,
       c.tps_inst / speed AS tps_inst_ratio
FROM known"""

CUMULATIVE_DELTA = f"""
WITH {VENUE_ROWS}, minutes AS (
    SELECT symbol, ts, ts AS seq, count(*)::INT AS venues, round(sum(coalesce(delta, 0)), 6) AS delta,
           round(sum(coalesce(vd_b2, 0)), 6) AS retail_delta,
           round(sum(coalesce(vd_b10, 0) + coalesce(vd_b11, 0)), 6) AS whale_delta
    FROM venue_rows WHERE venue IN ('perp', 'spot', 'inverse') GROUP BY symbol, ts)
SELECT * EXCLUDE (seq), round(sum(delta) {SERIES_WINDOW}, 6) AS cvd, round(cvd - delta, 6) AS cvd_before,
       {expand_template(f"round(sum(#_delta) {SERIES_WINDOW}, 6) AS #_cvd", "retail", "whale")},
       avg((whale_delta != 0)::INT) {SERIES_WINDOW} AS whale_active_share
FROM minutes"""

FOOTPRINT_LEVELS = """levels AS (
    SELECT symbol, ts, coarsest, unnest(levels, recursive := true)
    FROM (SELECT DISTINCT *, max(bin_size) OVER (PARTITION BY symbol, ts) AS coarsest FROM footprints))"""

FOOTPRINT_ROWS = f"""
WITH {FOOTPRINT_LEVELS},
sized AS (SELECT *, greatest(5, coarsest) AS row_size, floor(price / row_size)::BIGINT AS row_no FROM levels)
SELECT symbol, ts, row_no, row_size, (row_no + 0.5) * row_size AS row_price, sum(buy) AS buy, sum(sell) AS sell
FROM sized GROUP BY symbol, ts, row_no, row_size"""
