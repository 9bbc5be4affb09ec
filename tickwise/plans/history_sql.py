"""Reference SQL (DuckDB dialect) for the reviews of past decisions in ``history.py``."""

from __future__ import annotations

from tickwise.plans.scan_sql import FINITE_CLOSE, _reduced, _signals

_SCANS = """scans AS (
  SELECT s.scan_ts, w.ticker FROM (
    SELECT unnest(generate_series(TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00', INTERVAL 1 DAY)) AS scan_ts) AS s
  JOIN (SELECT ticker, min(added_ts) AS added_ts FROM watchlist GROUP BY ticker) AS w ON w.added_ts <= s.scan_ts)"""

_HISTORY = f"""{_SCANS}, {_reduced()},
known AS (
  SELECT s.scan_ts, b.ticker, b.bar_ts, {FINITE_CLOSE} AS close, row_number() OVER (
      PARTITION BY s.scan_ts, b.ticker, b.bar_ts ORDER BY b.ingested_ts DESC, {FINITE_CLOSE} DESC NULLS LAST) AS version
  FROM scans AS s JOIN bars AS b ON b.ticker = s.ticker AND b.ingested_ts <= s.scan_ts
    AND b.bar_ts BETWEEN s.scan_ts - INTERVAL 729 DAY AND s.scan_ts),
newest AS (
  SELECT *, CAST(close AS DECIMAL(18,6)) AS cx, row_number() OVER (PARTITION BY scan_ts, ticker ORDER BY bar_ts DESC) AS place
  FROM known WHERE version = 1 QUALIFY place <= 51),
sums AS (
  SELECT scan_ts, ticker, max(bar_ts) AS bar_ts, max(CASE WHEN place = 1 THEN close END) AS price,
    CASE WHEN count(cx) FILTER (place <= 50) = 50 THEN 5 * sum(cx) FILTER (place <= 10) - sum(cx) FILTER (place <= 50) END AS d,
    CASE WHEN count(cx) FILTER (place > 1) = 50 THEN 5 * sum(cx) FILTER (place BETWEEN 2 AND 11) - sum(cx) FILTER (place > 1) END AS before
  FROM newest GROUP BY scan_ts, ticker),
history AS (SELECT s.ticker, s.scan_ts, s.bar_ts, s.price,
  CASE WHEN before <= 0 AND d > 0 THEN 'BUY' WHEN before >= 0 AND d < 0 THEN 'SELL' ELSE 'HOLD' END AS action,
  w.close AS price_7d, m.close AS price_30d
FROM sums AS s
ASOF LEFT JOIN reduced AS w ON w.ticker = s.ticker AND w.bar_ts >= s.scan_ts + INTERVAL 7 DAY
ASOF LEFT JOIN reduced AS m ON m.ticker = s.ticker AND m.bar_ts >= s.scan_ts + INTERVAL 30 DAY)"""

SIGNAL_DECISIONS_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

DECISION_CORRECTIONS = f"""WITH {_HISTORY},
final AS (
  SELECT h.ticker, h.scan_ts, h.bar_ts, h.action, h.price, r.close, CAST(r.close AS DECIMAL(18,6)) AS cx,
    row_number() OVER (PARTITION BY h.ticker, h.scan_ts ORDER BY r.bar_ts DESC) AS place
  FROM history AS h JOIN reduced AS r ON r.ticker = h.ticker AND r.bar_ts BETWEEN h.scan_ts - INTERVAL 729 DAY AND h.bar_ts
  QUALIFY place <= 51),
again AS (
  SELECT ticker, scan_ts, any_value(bar_ts) AS bar_ts, any_value(action) AS told, any_value(price) AS price,
    max(CASE WHEN place = 1 THEN close END) AS close,
    CASE WHEN count(cx) FILTER (place <= 50) = 50 THEN 5 * sum(cx) FILTER (place <= 10) - sum(cx) FILTER (place <= 50) END AS d,
    CASE WHEN count(cx) FILTER (place > 1) = 50 THEN 5 * sum(cx) FILTER (place BETWEEN 2 AND 11) - sum(cx) FILTER (place > 1) END AS before
  FROM final GROUP BY ticker, scan_ts)
SELECT ticker, scan_ts, bar_ts, told AS published_action,
  CASE WHEN before <= 0 AND d > 0 THEN 'BUY' WHEN before >= 0 AND d < 0 THEN 'SELL' ELSE 'HOLD' END AS corrected_action,
  price AS published_price, close AS corrected_price
FROM again WHERE published_action <> corrected_action"""

# A ticker's position after each action is open exactly when that action is a BUY.
STRATEGY_BACKTEST = f"""WITH {_reduced()}, {_signals([10, 50])},
acts AS (
  SELECT *, coalesce(lag(action) OVER (PARTITION BY ticker ORDER BY bar_ts), 'SELL') AS held FROM sig WHERE action <> 'HOLD'),
bounds AS (
  SELECT ticker, arg_min(close, bar_ts) AS first, arg_max(close, bar_ts) AS last FROM reduced WHERE close IS NOT NULL GROUP BY ticker),
trades AS (
  SELECT o.ticker, o.close AS opened, e.bar_ts AS ended_ts, coalesce(e.close, b.last) AS value
  FROM (SELECT * FROM acts WHERE action = 'BUY' AND held = 'SELL') AS o
  JOIN bounds AS b USING (ticker)
  ASOF LEFT JOIN (SELECT * FROM acts WHERE action = 'SELL') AS e ON e.ticker = o.ticker AND e.bar_ts > o.bar_ts)
SELECT b.ticker, count(t.ticker) AS n_trades, count(*) FILTER (t.value > t.opened) AS n_wins,
  count(*) FILTER (t.ticker IS NOT NULL AND t.ended_ts IS NULL) > 0 AS in_position,
  CASE WHEN count(*) FILTER (t.opened = 0) = 0 THEN coalesce(product(t.value / t.opened), 1) END AS strategy_growth,
  any_value(b.last / nullif(b.first, 0)) AS hold_growth
FROM bounds AS b LEFT JOIN trades AS t USING (ticker) GROUP BY b.ticker"""

REFERENCE_SQL = {
    "signal_decisions_history": SIGNAL_DECISIONS_HISTORY,
    "decision_corrections": DECISION_CORRECTIONS,
    "strategy_backtest": STRATEGY_BACKTEST,
}
