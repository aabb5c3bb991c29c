"""Price cluster detection in DuckDB SQL."""

from tickloom.plans.inputs_sql import RANGE_BARS, SERIES_WINDOW, last_bars

PRICE_CLUSTERS = f"""
WITH {RANGE_BARS}, narrow AS (
    SELECT symbol, seq FROM bars JOIN instruments USING (symbol)
    QUALIFY round_even(({last_bars("max", "high", 15)} - {last_bars("min", "low", 15)}) / tick_size, 0) <= 220),
spans AS (
    SELECT symbol, min(seq) - 14 AS first_seq, max(seq) AS last_seq
    FROM (SELECT *, sum(opens) {SERIES_WINDOW} AS cluster
          FROM (SELECT *, if(seq - lag(seq) {SERIES_WINDOW} <= 14, 0, 1) AS opens FROM narrow))
    GROUP BY symbol, cluster)
SELECT symbol, min(bar_no) AS first_bar_no, max(bar_no) AS last_bar_no, arg_min(ts, seq) AS start_ts,
       arg_max(ts, seq) AS end_ts, count(*) AS bars, min(low) AS cluster_low, max(high) AS cluster_high,
       sum(volume) AS volume
FROM spans JOIN bars USING (symbol) WHERE seq BETWEEN first_seq AND last_seq GROUP BY symbol, first_seq"""
