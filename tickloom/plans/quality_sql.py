"""DuckDB SQL equivalents of the data quality jobs, excluding the approximate column profile."""

from tickloom.plans.inputs_sql import (
    MINUTE_BARS,
    NEW_YORK,
    SERIES_WINDOW,
    VENUE_ROWS,
    expand_template,
)
from tickloom.sources.tables import SIZE_BUCKETS, VENUE_MEASURES

RESAMPLED_BARS = f"""
WITH {MINUTE_BARS}, members AS (
    SELECT *, unnest(['5m', '15m', '30m', '60m', '1d']) AS timeframe,
           unnest([{expand_template("to_timestamp(floor(epoch(ts) / 60 / #) * 60 * #)", 5, 15, 30, 60)},
                   timezone({NEW_YORK}, day::TIMESTAMP)]) AS bucket_start
    FROM bars)
SELECT symbol, timeframe, bucket_start, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, avg(vwap) AS vwap, count(*) AS bars
FROM members GROUP BY ALL"""

DAILY_COVERAGE = f"""
WITH {MINUTE_BARS}, counted AS (SELECT *, count(*) OVER (PARTITION BY symbol, day) AS n FROM bars)
SELECT symbol, count(*) AS bars, count(DISTINCT day) AS days, count(*) / count(DISTINCT day) AS mean_bars,
       min(n) AS min_bars, first(day ORDER BY n, day) AS min_date,
       max(n) AS max_bars, first(day ORDER BY n DESC, day) AS max_date,
       count(DISTINCT day) FILTER (n < 300) AS short_days, count(*) FILTER (volume = 0) AS zero_volume_bars,
       min(close) AS min_close, max(close) AS max_close, avg(high - low) AS mean_spread
FROM counted GROUP BY symbol"""

_MEASURE_VALUES = f"""measure_values AS (
    SELECT symbol, venue, ts, unnest({list(VENUE_MEASURES)}) AS measure,
           unnest([{expand_template("#::DOUBLE", *VENUE_MEASURES)}]) AS value
    FROM venue_rows)"""

ZERO_RATE_AUDIT = f"""
WITH {VENUE_ROWS}, {_MEASURE_VALUES}, monthly AS (
    SELECT symbol, venue, measure, date_trunc('month', timezone('UTC', ts)) AS month,
           count(*) FILTER (value = 0) / count(*) AS rate
    FROM measure_values GROUP BY ALL)
SELECT symbol, venue, measure, count(*)::INT AS months, list_avg(list(rate ORDER BY month)[:5]) AS early_rate,
       list_avg(list(rate ORDER BY month DESC)[:5]) AS late_rate,
       round(early_rate, 9) > 0.95 AND round(late_rate, 9) < 0.5 AS suspect
FROM monthly GROUP BY symbol, venue, measure"""

VENUE_SERIES_AUDIT = f"""
WITH {VENUE_ROWS}, {_MEASURE_VALUES}, constants AS (
    SELECT symbol, venue, list(measure ORDER BY measure) AS names
    FROM (SELECT symbol, venue, measure FROM measure_values GROUP BY ALL HAVING count(DISTINCT value) = 1)
        GROUP BY ALL),
loaded AS (SELECT symbol, venue, count(*) AS loaded_rows FROM venue_minutes GROUP BY ALL),
spaced AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts)
               OVER (PARTITION BY symbol, venue ORDER BY ts))) // 60000000 - 1 AS missing
    FROM venue_rows)
SELECT symbol, venue, count(*) AS minutes, loaded_rows - count(*) AS duplicate_rows, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) FILTER (missing > 0) AS gaps, coalesce(sum(missing), 0)::BIGINT AS missing_minutes,
       coalesce(max(missing), 0) AS longest_gap_minutes, count(*) FILTER (trade_count = 0) AS zero_trade_minutes,
       count(*) FILTER (abs(delta - list_sum([0, {", ".join(SIZE_BUCKETS)}])) > 1e-6) AS bucket_mismatches,
       coalesce(names, []) AS constant_columns
FROM spaced JOIN loaded USING (symbol, venue) LEFT JOIN constants USING (symbol, venue)
GROUP BY symbol, venue, loaded_rows, names"""

_REPAIRABLE_COLUMNS = (
    "mark_price",
    "funding_rate",
    "ask_depth_1pct",
    "bid_depth_1pct",
    "tps_avg",
    "tps_max",
    "tps_min",
    "tps_inst",
)

REPAIRED_VENUE_MINUTES = f"""
WITH {VENUE_ROWS}, flagged AS (
    SELECT *, venue = 'combined' AS affected, ts < TIMESTAMPTZ '2025-09-01 00:00:00+00' AS early,
           tps_avg = 0 AND tps_max = 0 AND tps_min = 0 AND tps_inst = 0 AS silent
    FROM venue_rows),
fixed AS (
    SELECT symbol, venue, ts, {expand_template("if(affected AND # = 0, NULL, #) AS #", *_REPAIRABLE_COLUMNS[:2])},
           {expand_template("if(affected AND early AND # = 0, NULL, #) AS #", *_REPAIRABLE_COLUMNS[2:4])},
           {expand_template("if(affected AND (early OR silent) AND # = 0, NULL, #) AS #", *_REPAIRABLE_COLUMNS[4:])},
           list_count([{expand_template("flagged.#", *_REPAIRABLE_COLUMNS)}]) AS known
    FROM flagged)
SELECT * EXCLUDE (known), (known - list_count([{expand_template("#", *_REPAIRABLE_COLUMNS)}]))::INT AS repaired FROM fixed"""

FILLED_AND_WINSORIZED = f"""
WITH {MINUTE_BARS}, raw AS (
    SELECT symbol, ts, unnest(['returns_1m', 'volume_change', 'vwap']) AS feature, unnest(features) AS raw_value
    FROM (SELECT *, [close / lag(close) {SERIES_WINDOW} - 1, volume / nullif(lag(volume) {SERIES_WINDOW}, 0) - 1, vwap] AS features
          FROM bars)),
filled AS (
    SELECT *, coalesce(arg_max(raw_value, ts) OVER (whole ORDER BY ts),
               arg_min(raw_value, ts) OVER whole) AS filled_value
    FROM raw WINDOW whole AS (PARTITION BY symbol, feature))
SELECT *, least(greatest(filled_value, quantile_cont(filled_value, 0.001) OVER whole),
                quantile_cont(filled_value, 0.999) OVER whole) AS clipped_value
FROM filled WINDOW whole AS (PARTITION BY symbol, feature)"""
