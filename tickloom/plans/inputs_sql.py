"""The cleaned inputs in DuckDB SQL.

Each ``*_sql`` module restates the jobs beside it in the plainest single-machine SQL, with whole-series
windows and simple joins. They run over views named after the tables, and the tests compare them with
the jobs.
"""

NEW_YORK = "'America/New_York'"

MINUTE_BARS = f"""bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS seq,
           local::DATE AS day, date_trunc('week', local)::DATE AS week, 60 * hour(local) + minute(local) AS minute
    FROM (
        SELECT row_id, symbol, ts, open, high, low, close, coalesce(volume, 0) AS volume, vwap,
               timezone({NEW_YORK}, ts) AS local, (high + low + close) / 3 AS tp
        FROM minute_bars WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
        QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY row_id DESC) = 1))"""

RANGE_BARS = """bars AS (
    SELECT symbol, bar_no, ts, open, high, low, close, (high + low + close) / 3 AS tp,
           coalesce(COLUMNS(['volume', 'ask', 'bid', 'delta', 'session_delta', 'max_delta', 'min_delta']), 0),
           row_number() OVER (PARTITION BY symbol ORDER BY bar_no) - 1 AS seq
    FROM (SELECT DISTINCT * FROM range_bars) WHERE ts IS NOT NULL AND open + high + low + close IS NOT NULL)"""

VENUE_ROWS = "venue_rows AS (SELECT DISTINCT * FROM venue_minutes)"

TRADES = f"""trades AS (
    SELECT DISTINCT *, timezone({NEW_YORK}, entry_ts)::DATE AS entry_day, if(side = 'buy', 1, -1) AS sign
    FROM trade_log)"""

FORECASTS = """forecasts AS (
    SELECT * FROM forecast_log QUALIFY row_number() OVER (PARTITION BY symbol, made_at ORDER BY row_id DESC) = 1)"""

FORECAST_PAIRS = f"""{FORECASTS}, pairs AS (
    SELECT * FROM forecasts JOIN (
        SELECT * EXCLUDE (row_id) FROM forecast_actuals
        QUALIFY row_number() OVER (PARTITION BY symbol, made_at ORDER BY row_id DESC) = 1) USING (symbol, made_at))"""

SERIES_WINDOW = "OVER (PARTITION BY symbol ORDER BY seq)"


def last_bars(function: str, value: str, bars: object = "#") -> str:
    """An aggregate of a symbol's last values, null unless all of them are there."""
    frame = f"OVER (PARTITION BY symbol ORDER BY seq ROWS {bars} - 1 PRECEDING)"
    return f"if(count({value}) {frame} = {bars}, {function}({value}) {frame}, NULL)"


def expand_template(template: str, *values: object) -> str:
    """A comma-separated copy of ``template`` per value, which takes the place of ``#``."""
    return ", ".join(template.replace("#", str(value)) for value in values)


def t_value(net: str) -> str:
    """The mean over its standard error, null unless the values differ."""
    return f"if(min({net}) < max({net}), avg({net}) / stddev_samp({net}) * sqrt(count({net})), NULL)"
