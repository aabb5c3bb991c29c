"""DuckDB reference queries for the ledger reports."""

from tickloom.plans.inputs_sql import NEW_YORK, TRADES, t_value

PERIODIC_PNL = f"""
WITH {TRADES}, members AS (
    SELECT *, unnest(['day', 'month']) AS period,
           unnest([entry_day, date_trunc('month', entry_day)::DATE]) AS period_start
    FROM trades WHERE pnl IS NOT NULL)
SELECT account_id, period, period_start, count(*) AS trades, count(*) FILTER (pnl > 0) AS wins,
       count(*) FILTER (pnl <= 0) AS losses, sum(pnl) AS total_pnl, avg(pnl_pct) AS mean_pnl_pct,
       avg(hold_minutes) AS mean_hold_minutes
FROM members GROUP BY ALL"""

PNL_BREAKDOWN = f"""
WITH {TRADES}, members AS (
    SELECT *, unnest(['trade_type', 'exit_reason', 'side', 'symbol', 'all']) AS dimension,
           unnest([trade_type, coalesce(exit_reason, 'unknown'), side, symbol, 'all']) AS label
    FROM trades WHERE pnl IS NOT NULL)
SELECT account_id, dimension, label, count(*) AS trades, 100 * avg((pnl > 0)::INT) AS win_rate_pct,
       avg(pnl) AS mean_pnl, sum(pnl) AS total_pnl, avg(hold_minutes) AS mean_hold_minutes
FROM members GROUP BY ALL"""

LEDGER_SUMMARY = f"""
WITH {TRADES}, priced AS (
    SELECT *, sign * qty * (exit_price - entry_price) - qty * entry_price * cost_bps / 10000 AS raw,
           if(abs(raw) < 1e-9, 0, raw) AS net, date_trunc('month', entry_day) AS month
    FROM (SELECT *, unnest([0, 1, 11]) AS cost_bps FROM trades WHERE exit_price IS NOT NULL)),
monthly AS (SELECT *, sum(net) OVER (PARTITION BY account_id, cost_bps, month) AS month_net FROM priced)
SELECT account_id, cost_bps, count(*) AS trades, count(DISTINCT entry_day) AS days_traded,
       avg((net > 0)::INT) AS win_share, avg((sign = 1)::INT) AS long_share, avg(net) AS mean_net,
       avg(net) FILTER (sign = 1) AS mean_net_long, avg(net) FILTER (sign = -1) AS mean_net_short,
       sum(net) AS total_net, min(net) AS worst_net,
       sum(greatest(net, 0)) / abs(sum(net) FILTER (net < 0)) AS profit_factor, {t_value("net")} AS t_value,
       count(DISTINCT month) AS months, count(DISTINCT month) FILTER (month_net > 1e-9) AS months_in_profit
FROM monthly GROUP BY account_id, cost_bps"""

_EXIT_ORDER_WINDOW = "OVER (PARTITION BY account_id ORDER BY exit_ts, trade_id)"

EQUITY_CURVE = f"""
WITH {TRADES}, running AS (
    SELECT *, sum(pnl) {_EXIT_ORDER_WINDOW} AS equity, row_number() {_EXIT_ORDER_WINDOW} AS number
    FROM trades WHERE pnl IS NOT NULL AND exit_ts IS NOT NULL),
peaks AS (SELECT *, greatest(0, max(equity) {_EXIT_ORDER_WINDOW}) AS peak FROM running)
SELECT trade_id, account_id, exit_ts, equity, peak, peak - equity AS drawdown,
       max(peak - equity) {_EXIT_ORDER_WINDOW} AS max_drawdown, number - max(if(pnl < 0, 0, number)) {_EXIT_ORDER_WINDOW} AS losing_streak
FROM peaks"""

RISK_LIMIT_AUDIT = f"""
WITH {TRADES}, risked AS (
    SELECT *, pnl / (qty * abs(entry_price - stop_price)) AS r, timezone({NEW_YORK}, exit_ts)::DATE AS exit_day
    FROM trades WHERE pnl IS NOT NULL AND exit_ts IS NOT NULL AND stop_price != entry_price),
running AS (
    SELECT *, round(sum(r) {_EXIT_ORDER_WINDOW}, 9) AS total,
           round(sum(r) OVER (PARTITION BY account_id, exit_day ORDER BY exit_ts, trade_id), 9) AS today,
           CASE WHEN total <= -10 THEN 'total_loss' WHEN today <= -3 THEN 'daily_loss'
                WHEN total >= 20 THEN 'goal' END AS met
    FROM risked),
falls AS (SELECT *, greatest(0, max(total) {_EXIT_ORDER_WINDOW}) - total AS fall FROM running)
SELECT account_id, count(*) AS trades, sum(r) AS total_r, least(min(today), 0) AS worst_day_r,
       max(fall) AS max_drawdown_r,
       least(if(max_drawdown_r = 0, 99, 5 / max_drawdown_r),
           if(worst_day_r = 0, 99, -1.5 / worst_day_r)) AS safe_risk_pct,
       coalesce(first(met ORDER BY exit_ts, trade_id) FILTER (met IS NOT NULL), 'running') AS outcome,
       first(trade_id ORDER BY exit_ts, trade_id) FILTER (met IS NOT NULL) AS outcome_trade_id
FROM falls GROUP BY account_id"""
