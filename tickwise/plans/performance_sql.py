"""Reference SQL (DuckDB dialect) for ``performance.py``: every position is valued anew at each instant."""

from __future__ import annotations

from tickwise.plans.scan_sql import ALL_WINDOWS, _reduced, _signals

_PAIRS = "(SELECT s.short, l.long FROM (VALUES (5), (10), (20), (25)) AS s(short), (VALUES (50), (100), (200)) AS l(long))"
_SUM = "CASE {c} " + " ".join(f"WHEN {w} THEN s{w}" for w in ALL_WINDOWS) + " END"

# Positions of each pair, with the next SELL as their end.
WINDOW_WALK_FORWARD = f"""WITH {_reduced()}, {_signals(ALL_WINDOWS)},
signs AS (
  SELECT ticker, bar_ts, close, short, long, sign({_SUM.format(c="short")} * long - {_SUM.format(c="long")} * short) AS g FROM sums, {_PAIRS}),
acts AS (
  SELECT *, CASE WHEN before <= 0 AND g = 1 THEN 'BUY' WHEN before >= 0 AND g = -1 THEN 'SELL' END AS act
  FROM (SELECT *, lag(g) OVER (PARTITION BY ticker, short, long ORDER BY bar_ts) AS before FROM signs) AS x
  WHERE act IS NOT NULL),
opened AS (
  SELECT * FROM (SELECT *, lag(act) OVER (PARTITION BY ticker, short, long ORDER BY bar_ts) AS held FROM acts) AS x
  WHERE act = 'BUY' AND held IS DISTINCT FROM 'BUY'),
trades AS (
  SELECT o.ticker, o.short, o.long, year(o.bar_ts) AS first_year, o.close AS opened, year(e.bar_ts) AS last_year, e.close AS ended
  FROM opened AS o ASOF LEFT JOIN (SELECT * FROM acts WHERE act = 'SELL') AS e
    ON e.ticker = o.ticker AND e.short = o.short AND e.long = o.long AND e.bar_ts > o.bar_ts),
years AS (
  SELECT *, lag(last) OVER (PARTITION BY ticker ORDER BY year) AS before FROM (
    SELECT ticker, year(bar_ts) AS year, arg_max(close, bar_ts) AS last FROM reduced WHERE close IS NOT NULL GROUP BY ALL) AS x),
grown AS (
  SELECT y.ticker, y.year, p.short, p.long, any_value(y.last / nullif(y.before, 0)) AS hold, any_value(y.before) AS before,
    CASE WHEN count(*) FILTER (t.opened = 0) = 0
         THEN coalesce(product(CASE WHEN t.last_year <= y.year THEN t.ended ELSE y.last END / t.opened), 1) END AS growth
  FROM years AS y CROSS JOIN {_PAIRS} AS p
  LEFT JOIN trades AS t ON t.ticker = y.ticker AND t.short = p.short AND t.long = p.long AND t.first_year <= y.year
  GROUP BY y.ticker, y.year, p.short, p.long),
both_years AS (SELECT *, lag(growth) OVER (PARTITION BY ticker, short, long ORDER BY year) AS past FROM grown),
ranked AS (
  SELECT *, growth / nullif(past, 0) AS now, row_number() OVER (PARTITION BY ticker, year ORDER BY round(past, 9) DESC NULLS LAST, short, long) AS place
  FROM both_years WHERE before IS NOT NULL)
SELECT ticker, CAST(year AS INTEGER) AS year, max(short) FILTER (place = 1) AS short_window, max(long) FILTER (place = 1) AS long_window,
  max(past) FILTER (place = 1) AS past_growth, max(now) FILTER (place = 1) AS chosen_growth,
  max(now) FILTER (short = 10 AND long = 50) AS default_growth, any_value(hold) AS hold_growth
FROM ranked GROUP BY ticker, year"""

WATCHLIST_TRACK_RECORD = f"""WITH {_reduced()}, {_signals([10, 50])},
acts AS (
  SELECT *, lag(action) OVER (PARTITION BY ticker ORDER BY bar_ts) AS held FROM sig WHERE action <> 'HOLD'),
trades AS (
  SELECT o.ticker, o.bar_ts AS opened_ts, o.close AS opened, e.bar_ts AS ended_ts, e.close AS ended
  FROM (SELECT * FROM acts WHERE action = 'BUY' AND held IS DISTINCT FROM 'BUY') AS o
  ASOF LEFT JOIN (SELECT * FROM acts WHERE action = 'SELL') AS e ON e.ticker = o.ticker AND e.bar_ts > o.bar_ts),
usable AS (SELECT * FROM reduced WHERE close IS NOT NULL),
stakes AS (SELECT watchlist_id, ticker, min(added_ts) AS added_ts FROM watchlist GROUP BY ALL),
days AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS day, max(bar_ts) AS last_bar, CAST(day + 1 AS TIMESTAMPTZ) - INTERVAL 1 MICROSECOND AS moment
  FROM reduced GROUP BY ALL),
instants AS (SELECT ticker, moment FROM days UNION SELECT ticker, added_ts FROM stakes),
priced AS (SELECT i.*, u.close FROM instants AS i ASOF LEFT JOIN usable AS u ON u.ticker = i.ticker AND u.bar_ts <= i.moment),
grown AS (
  SELECT p.ticker, p.moment, any_value(p.close) AS close, CASE WHEN count(*) FILTER (t.opened = 0) = 0
    THEN coalesce(product(CASE WHEN t.ended_ts <= p.moment THEN t.ended ELSE p.close END / t.opened), 1) END AS growth
  FROM priced AS p LEFT JOIN trades AS t ON t.ticker = p.ticker AND t.opened_ts <= p.moment GROUP BY p.ticker, p.moment),
started AS (
  SELECT s.*, g.growth AS start_growth, coalesce(g.close, n.close) AS start_close
  FROM stakes AS s JOIN grown AS g ON g.ticker = s.ticker AND g.moment = s.added_ts
  ASOF JOIN usable AS n ON n.ticker = s.ticker AND n.bar_ts > s.added_ts
  WHERE NOT EXISTS (FROM trades AS t WHERE t.ticker = s.ticker AND t.opened = 0)),
remaining AS (SELECT * FROM started WHERE start_growth <> 0 AND start_close <> 0),
dates AS (
  SELECT DISTINCT r.watchlist_id, d.day, d.moment FROM remaining AS r JOIN days AS d ON d.ticker = r.ticker AND d.last_bar > r.added_ts),
stake_days AS (
  SELECT d.watchlist_id, d.day, r.ticker, r.added_ts, r.start_growth, r.start_close, greatest(d.moment, r.added_ts) AS moment
  FROM dates AS d JOIN remaining AS r USING (watchlist_id)),
valued AS (
  SELECT s.*, coalesce(g.growth / s.start_growth, 1) AS strategy, coalesce(g.close / s.start_close, 1) AS hold
  FROM stake_days AS s ASOF LEFT JOIN grown AS g ON g.ticker = s.ticker AND g.moment <= s.moment),
daily AS (SELECT watchlist_id, day AS value_date, avg(strategy) AS strategy_value, avg(hold) AS hold_value FROM valued GROUP BY ALL)
SELECT *, max(strategy_value) OVER (PARTITION BY watchlist_id ORDER BY value_date) AS peak_value FROM daily"""

REFERENCE_SQL = {"window_walk_forward": WINDOW_WALK_FORWARD, "watchlist_track_record": WATCHLIST_TRACK_RECORD}
