"""DuckDB SQL equivalents of the trading jobs."""

from tickloom.plans.inputs_sql import FORECASTS, NEW_YORK, TRADES

TRADE_SIGNALS = f"""
WITH {FORECASTS}, profiled AS (
    SELECT *, if(confidence_60m > 0, 1, -1) AS sign, unnest(['default', 'cautious', 'aggressive']) AS profile,
           unnest([8, 6, 4]) AS swing, unnest([5, 4, 2.5]) AS scalp, unnest([3, 2.5, 1.5]) AS moderate
    FROM forecasts WHERE last_price + confidence_15m + confidence_60m IS NOT NULL)
SELECT symbol, made_at, profile, if(sign = 1, 'buy', 'sell') AS side,
       CASE WHEN sign * confidence_60m >= swing AND sign * confidence_15m >= scalp THEN 'BOOSTED_SWING'
            WHEN sign * confidence_60m >= swing AND sign * confidence_15m >= -moderate THEN 'SWING'
            WHEN sign * confidence_60m >= moderate AND sign * confidence_15m >= scalp THEN 'SCALP' END AS trade_type,
       if(trade_type = 'SCALP', confidence_15m, confidence_60m) AS confidence,
       if(trade_type = 'SCALP', 15, 60) AS max_hold_minutes
FROM profiled WHERE trade_type IS NOT NULL"""

DEFAULT_TRADE_TYPE = """CASE
    WHEN abs(confidence_60m) >= 8 AND confidence_15m * sign(confidence_60m) >= 5 THEN 'BOOSTED_SWING'
    WHEN abs(confidence_60m) >= 8 AND confidence_15m * sign(confidence_60m) >= -3 THEN 'SWING'
    WHEN abs(confidence_60m) >= 3 AND confidence_15m * sign(confidence_60m) >= 5 THEN 'SCALP' END"""

NOTIONAL = "CASE kind WHEN 'BOOSTED_SWING' THEN 5000 WHEN 'SWING' THEN 3000 WHEN 'SCALP' THEN 2000 END"

IN_TRADING_HOURS = (
    "(isodow(local) <= 5 AND local::TIME BETWEEN TIME '09:45' AND TIME '15:45')"
)

_DECISIONS = f"""{TRADES}, quoted AS (
    SELECT *, quote.symbol AS symbol, timezone({NEW_YORK}, taken_at) AS local,
           CASE WHEN quote.ap > 0 THEN quote.ap WHEN quote.bp > 0 THEN quote.bp END AS live_price
    FROM (SELECT *, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS place FROM broker_snapshots)
    QUALIFY place = min(place) OVER (PARTITION BY snapshot_id, quote.symbol)),
informed AS (
    SELECT q.*, f.* EXCLUDE (symbol), {DEFAULT_TRADE_TYPE} AS kind,
           greatest(1, floor({NOTIONAL} / live_price)) AS shares,
           (SELECT coalesce(sum(pnl), 0) FROM trades t
            WHERE t.account_id = q.account_id AND entry_day = local::DATE AND exit_ts <= taken_at) AS day_pnl
    FROM quoted q LEFT JOIN (SELECT * FROM forecast_log WHERE confidence_60m IS NOT NULL) f
      ON f.symbol = q.symbol AND made_at BETWEEN taken_at - INTERVAL 20 MINUTE AND taken_at
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, q.symbol ORDER BY made_at DESC, row_id DESC) = 1),
decisions AS (
    SELECT *, CASE WHEN NOT {IN_TRADING_HOURS} THEN 'closed' WHEN day_pnl < -0.03 * portfolio_value THEN 'loss_limit'
                   WHEN list_contains([p.symbol FOR p IN positions], symbol) THEN 'holding'
                   WHEN row_id IS NULL THEN 'no_forecast' WHEN live_price IS NULL THEN 'no_price'
                   WHEN kind IS NULL OR last_price IS NULL OR last_price <= 0 THEN 'no_signal'
                   WHEN shares * live_price > buying_power OR shares * live_price > portfolio_value / 2 THEN 'too_large'
                   WHEN confidence_60m > 0 THEN 'buy' ELSE 'sell' END AS decision,
           if(decision IN ('buy', 'sell'), kind, NULL) AS trade_type,
           if(decision IN ('buy', 'sell'), shares, NULL)::BIGINT AS qty
    FROM informed)"""

TRADE_DECISIONS = f"""
WITH {_DECISIONS}
SELECT snapshot_id, symbol, live_price, row_id AS forecast_row_id, decision, trade_type, qty FROM decisions"""

BRACKET_ORDERS = f"""
WITH {_DECISIONS}, orders AS (
    SELECT *, kind = 'SCALP' AS quick, if(decision = 'buy', 1, -1) AS sign, if(quick, pred_15m, pred_60m) AS pred,
           if(sign = 1, if(quick, q10_15m, q10_60m), if(quick, q90_15m, q90_60m)) AS band
    FROM decisions WHERE decision IN ('buy', 'sell'))
SELECT snapshot_id, symbol, account_id, decision AS side, trade_type, qty, live_price AS entry_price,
       live_price * if(sign * band < sign * last_price, band / last_price,
           1 - sign * if(quick, 0.002, 0.005)) AS stop_price,
       live_price * if(sign * pred > sign * last_price, pred / last_price,
           1 + sign * if(quick, 0.003, 0.005)) AS target_price,
       if(quick, 15, 60) AS max_hold_minutes
FROM orders"""

DECISIONS_WITH_ORDERS = f"""
SELECT snapshot_id, symbol, s.account_id, forecast_row_id, decision, d.trade_type, d.qty,
       entry_price, stop_price, target_price, max_hold_minutes
FROM ({TRADE_DECISIONS}) d LEFT JOIN ({BRACKET_ORDERS}) USING (snapshot_id, symbol)
JOIN broker_snapshots s USING (snapshot_id)"""

_EXIT_DUE = f"""CASE
    WHEN strftime(timezone({NEW_YORK}, taken_at), '%H:%M') BETWEEN '15:50' AND '15:59' THEN 'eod_close'
    WHEN taken_at >= entry_ts + to_minutes(coalesce(max_hold_minutes, 60)) THEN 'timeout'
    WHEN stop_price > 0 AND sign * held.current_price <= sign * stop_price THEN 'stop_loss'
    WHEN target_price > 0 AND sign * held.current_price >= sign * target_price THEN 'take_profit' END"""

OPEN_TRADE_EXITS = f"""
WITH {TRADES}, checks AS (
    SELECT *, [p FOR p IN positions IF p.symbol = symbol][1] AS held,
           [o FOR o IN closed_orders IF o.symbol = symbol AND o.filled_avg_price IS NOT NULL
               AND o.order_id IS DISTINCT FROM trade_id AND o.filled_at > entry_ts][1] AS fill
    FROM trades JOIN broker_snapshots USING (account_id) WHERE exit_ts IS NULL AND taken_at > entry_ts),
exits AS (
    SELECT trade_id, taken_at, coalesce(held.current_price, fill.filled_avg_price, entry_price) AS price,
           CASE WHEN held.symbol IS NOT NULL THEN {_EXIT_DUE} WHEN fill.order_type = 'stop' THEN 'stop_loss'
                WHEN fill.order_type = 'limit' THEN 'take_profit' ELSE 'bracket_filled' END AS reason
    FROM checks WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY taken_at, snapshot_id) = 1)
SELECT trade_id, taken_at AS exit_ts, price AS exit_price, reason AS exit_reason,
       sign * qty * (price - entry_price) AS pnl, 100 * sign * (price - entry_price) / entry_price AS pnl_pct,
       (epoch_us(taken_at) - epoch_us(entry_ts)) // 60000000 AS hold_minutes
FROM trades t LEFT JOIN exits USING (trade_id) WHERE t.exit_ts IS NULL"""

POSITION_FLAGS = f"""
WITH {TRADES}, holdings AS (
    SELECT snapshot_id, account_id, taken_at, held
    FROM (SELECT *, unnest(positions) AS held, generate_subscripts(positions, 1) AS place FROM broker_snapshots)
    QUALIFY place = min(place) OVER (PARTITION BY snapshot_id, held.symbol))
SELECT snapshot_id, h.account_id, taken_at, held.symbol AS symbol, held.current_price,
       t.trade_id, if(t.trade_id IS NULL, 'orphan', coalesce({_EXIT_DUE}, 'hold')) AS action
FROM holdings h LEFT JOIN trades t ON t.account_id = h.account_id AND t.symbol = held.symbol
    AND entry_ts <= taken_at AND (exit_ts IS NULL OR exit_ts > taken_at)
QUALIFY row_number() OVER (PARTITION BY snapshot_id, held.symbol ORDER BY entry_ts DESC, t.trade_id DESC) = 1"""

ACCOUNT_STATUS = f"""
WITH {TRADES}, newest AS (
    SELECT * FROM broker_snapshots
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY taken_at DESC, snapshot_id DESC) = 1),
ledgers AS (
    SELECT account_id, list(symbol) FILTER (exit_ts IS NULL OR exit_ts > taken_at) AS open_symbols,
           sum(pnl) FILTER (exit_ts <= taken_at AND entry_day = timezone({NEW_YORK}, taken_at)::DATE) AS realised,
           list(trade_id ORDER BY entry_ts DESC, trade_id)[:30] AS ids
    FROM newest JOIN trades USING (account_id) WHERE entry_ts <= taken_at GROUP BY account_id)
SELECT account_id, taken_at, portfolio_value, buying_power, len(positions)::INT AS position_count,
       coalesce(len(open_symbols), 0) AS open_trades,
       len([p FOR p IN positions IF NOT list_contains(coalesce(open_symbols, []), p.symbol)])::INT AS orphan_positions,
       coalesce(realised, 0) AS daily_pnl, coalesce(ids, []) AS recent_trade_ids
FROM newest LEFT JOIN ledgers USING (account_id)"""
