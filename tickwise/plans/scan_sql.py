"""Reference SQL (DuckDB dialect) for the signal jobs in ``scan.py``.

Each constant states, as plain SQL over the input tables registered as views
under their names, what one job returns.  The tests run these statements in
DuckDB and compare the rows with the Spark result.  They use straightforward
sliding windows and ``row_number`` de-duplication, a different formulation
from the Spark jobs, so the two check each other.
"""

from __future__ import annotations

SCAN_AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
SCAN_FROM = "TIMESTAMPTZ '2023-07-03 00:00:00+00'"  # 729 days before SCAN_AS_OF
POINT_IN_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
FINITE_CLOSE = "CASE WHEN isfinite(close) THEN close END"


def _reduced(source: str = "bars") -> str:
    """One row per (ticker, bar_ts): latest ingested_ts, then the largest usable close."""
    return f"""reduced AS (
  SELECT ticker, bar_ts, close FROM (
    SELECT ticker, bar_ts, {FINITE_CLOSE} AS close,
           row_number() OVER (PARTITION BY ticker, bar_ts
                              ORDER BY ingested_ts DESC, {FINITE_CLOSE} DESC NULLS LAST) AS rn
    FROM {source}) AS v
  WHERE rn = 1)"""


def _signals(windows: list[int], short: int = 10, long: int = 50, source: str = "reduced") -> str:
    """CTEs ``sums`` (sma_w per window) and ``sig`` (regime, regime_change, action, is_last)."""
    frame = "PARTITION BY ticker ORDER BY bar_ts ROWS BETWEEN {p} PRECEDING AND CURRENT ROW"
    sums = ",\n    ".join(
        f"CASE WHEN count(cx) OVER ({frame.format(p=w - 1)}) = {w} "
        f"THEN sum(cx) OVER ({frame.format(p=w - 1)}) END AS s{w}"
        for w in windows
    )
    smas = ", ".join(f"CAST(s{w} AS DOUBLE) / {w} AS sma_{w}" for w in windows)
    return f"""sums AS (
  SELECT ticker, bar_ts, close,
    {sums}
  FROM (SELECT ticker, bar_ts, close, CAST(close AS DECIMAL(18,6)) AS cx FROM {source}) AS c),
dsign AS (
  SELECT *, {smas},
    CASE WHEN s{short} * {long} > s{long} * {short} THEN 1
         WHEN s{short} * {long} < s{long} * {short} THEN -1
         WHEN s{short} * {long} = s{long} * {short} THEN 0 END AS d
  FROM sums),
lagged AS (
  SELECT *, CASE WHEN d = 1 THEN 1 ELSE 0 END AS regime,
    lag(d) OVER (PARTITION BY ticker ORDER BY bar_ts) AS prev_d,
    row_number() OVER (PARTITION BY ticker ORDER BY bar_ts DESC) = 1 AS is_last
  FROM dsign),
sig AS (
  SELECT *, regime - lag(regime) OVER (PARTITION BY ticker ORDER BY bar_ts) AS regime_change,
    CASE WHEN prev_d <= 0 AND d = 1 THEN 'BUY'
         WHEN prev_d >= 0 AND d = -1 THEN 'SELL' ELSE 'HOLD' END AS action
  FROM lagged)"""


ALL_WINDOWS = [5, 10, 20, 25, 50, 100, 200]
SIGNAL_WINDOWS = [10, 50]

SMA_20 = f"""WITH {_reduced()},
sums AS (
  SELECT ticker, bar_ts,
    CASE WHEN count(cx) OVER w = 20 THEN CAST(sum(cx) OVER w AS DOUBLE) / 20 END AS sma
  FROM (SELECT ticker, bar_ts, CAST(close AS DECIMAL(18,6)) AS cx FROM reduced) AS c
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, bar_ts, sma FROM sums"""

ALL_MOVING_AVERAGES = f"""WITH {_reduced()}, {_signals(ALL_WINDOWS)}
SELECT ticker, bar_ts, close, {", ".join(f"sma_{w}" for w in ALL_WINDOWS)} FROM sig"""

TREND_REGIME = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, CAST(regime AS INTEGER) AS regime FROM sig"""

REGIME_CHANGE = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, CAST(regime AS INTEGER) AS regime,
       CAST(regime_change AS INTEGER) AS regime_change FROM sig"""

CROSSOVER_ACTIONS = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, action FROM sig"""

LATEST_SIGNAL = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, close AS price, action FROM sig WHERE is_last"""

SIGNAL_MARKERS = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, CASE WHEN regime_change = 1 THEN 'buy' ELSE 'sell' END AS marker,
       sma_10 AS value
FROM sig WHERE regime_change IN (1, -1)"""

ACTION_COUNTS = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT 'buy_markers' AS measure, CAST(count(*) FILTER (WHERE regime_change = 1) AS BIGINT) AS n FROM sig
UNION ALL SELECT 'sell_markers', count(*) FILTER (WHERE regime_change = -1) FROM sig
UNION ALL SELECT 'buy_actions', count(*) FILTER (WHERE action = 'BUY') FROM sig
UNION ALL SELECT 'sell_actions', count(*) FILTER (WHERE action = 'SELL') FROM sig
UNION ALL SELECT 'latest_buy', count(*) FILTER (WHERE is_last AND action = 'BUY') FROM sig
UNION ALL SELECT 'latest_sell', count(*) FILTER (WHERE is_last AND action = 'SELL') FROM sig
UNION ALL SELECT 'latest_hold', count(*) FILTER (WHERE is_last AND action = 'HOLD') FROM sig"""

HISTORY_BOUNDS = """SELECT ticker, min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts,
       CAST(count(DISTINCT bar_ts) AS BIGINT) AS n_bars, count(DISTINCT bar_ts) >= 50 AS enough
FROM bars GROUP BY ticker"""

LATEST_PRICE = f"""WITH {_reduced()}
SELECT ticker, bar_ts, close AS price FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_ts DESC) AS rn FROM reduced) AS x
WHERE rn = 1"""

PRICE_HISTORY = f"""WITH {_reduced()}
SELECT ticker, bar_ts, CAST(close AS DECIMAL(18,6)) AS close FROM reduced
WHERE bar_ts BETWEEN {SCAN_FROM} AND {SCAN_AS_OF}"""

COMPANY_NAMES = """SELECT b.ticker, coalesce(i.long_name, b.ticker) AS company_name
FROM (SELECT DISTINCT ticker FROM bars) AS b LEFT JOIN instruments AS i USING (ticker)"""

_SCAN = f"""WITH raw AS (
  SELECT * FROM bars WHERE bar_ts BETWEEN {SCAN_FROM} AND {SCAN_AS_OF}
    AND ticker IN (SELECT ticker FROM watchlist)),
{_reduced("raw")}, {_signals(SIGNAL_WINDOWS)},
scan AS (
  SELECT s.ticker, coalesce(i.long_name, s.ticker) AS company_name, s.bar_ts,
         s.close AS price, s.action
  FROM sig AS s LEFT JOIN instruments AS i USING (ticker) WHERE s.is_last)"""

WATCHLIST_SCAN = f"""{_SCAN}
SELECT ticker, company_name, bar_ts, price, action FROM scan"""

LIST_SCAN = f"""{_SCAN}
SELECT w.watchlist_id, w.pos, w.ticker, s.company_name, s.bar_ts, s.price, s.action
FROM watchlist AS w JOIN scan AS s USING (ticker)"""

TRADE_ALERTS = f"""{_SCAN}
SELECT ticker, company_name, action, price FROM scan WHERE action IN ('BUY', 'SELL')"""

HOLD_STATUS = f"""{_SCAN}
SELECT ticker, '[00:00:00] ' || ticker || ' [' || company_name || ']: €'
       || CASE WHEN price IS NULL THEN 'nan' ELSE printf('%.2f', price) END
       || ' | Strategy: HOLD' AS status
FROM scan WHERE action = 'HOLD'"""

TICKER_SUMMARY = f"""{_SCAN}
SELECT ticker, action,
       company_name || '  |  €' || CASE WHEN price IS NULL THEN 'nan' ELSE printf('%.2f', price) END
       || '  |  ' || CASE action WHEN 'BUY' THEN '🟢 BUY' WHEN 'SELL' THEN '🔴 SELL' ELSE '🟡 HOLD' END
       AS headline
FROM scan"""

INDICATOR_TABLE = f"""WITH raw AS (SELECT * FROM bars WHERE bar_ts BETWEEN {SCAN_FROM} AND {SCAN_AS_OF}),
{_reduced("raw")}, {_signals(ALL_WINDOWS)}
SELECT s.ticker, coalesce(i.long_name, s.ticker) AS company_name, s.bar_ts, s.close,
       {", ".join(f"s.sma_{w}" for w in ALL_WINDOWS)},
       CAST(s.regime AS INTEGER) AS regime, CAST(s.regime_change AS INTEGER) AS regime_change
FROM sig AS s LEFT JOIN instruments AS i USING (ticker)"""

ACTION_HISTORY = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)}
SELECT s.ticker, s.bar_ts, coalesce(i.long_name, s.ticker) AS company_name, s.action,
       s.close AS price,
       CAST(row_number() OVER (PARTITION BY s.ticker ORDER BY s.bar_ts) AS INTEGER) AS seq
FROM sig AS s LEFT JOIN instruments AS i USING (ticker)
WHERE s.action IN ('BUY', 'SELL')"""

SIGNAL_POINT_IN_TIME = f"""WITH raw AS (SELECT * FROM bars WHERE ingested_ts <= {POINT_IN_TIME}),
{_reduced("raw")}, {_signals(SIGNAL_WINDOWS)}
SELECT ticker, bar_ts, close AS price, action FROM sig WHERE is_last"""

SIGNAL_REPLAY = f"""WITH {_reduced()}, {_signals(SIGNAL_WINDOWS)},
ranged AS (
  SELECT *,
    lag(bar_ts, 9) OVER w >= bar_ts - INTERVAL 729 DAY AS cur_short_in,
    lag(bar_ts, 49) OVER w >= bar_ts - INTERVAL 729 DAY AS cur_long_in,
    lag(bar_ts, 10) OVER w >= bar_ts - INTERVAL 729 DAY AS prev_short_in,
    lag(bar_ts, 50) OVER w >= bar_ts - INTERVAL 729 DAY AS prev_long_in
  FROM sig WINDOW w AS (PARTITION BY ticker ORDER BY bar_ts))
SELECT ticker, bar_ts, close AS price,
  CASE WHEN cur_short_in AND cur_long_in AND prev_short_in AND prev_long_in
            AND prev_d <= 0 AND d = 1 THEN 'BUY'
       WHEN cur_short_in AND cur_long_in AND prev_short_in AND prev_long_in
            AND prev_d >= 0 AND d = -1 THEN 'SELL'
       ELSE 'HOLD' END AS action
FROM ranged"""


def _sweep() -> str:
    parts = []
    for s in (5, 10, 20, 25):
        for l in (50, 100, 200):
            parts.append(
                f"""SELECT ticker, {s} AS short_window, {l} AS long_window,
  CAST(count(*) FILTER (WHERE a = 'BUY') AS BIGINT) AS n_buy,
  CAST(count(*) FILTER (WHERE a = 'SELL') AS BIGINT) AS n_sell,
  arg_max(a, bar_ts) AS last_action
FROM (SELECT ticker, bar_ts,
        CASE WHEN lag(d_{s}_{l}) OVER w <= 0 AND d_{s}_{l} = 1 THEN 'BUY'
             WHEN lag(d_{s}_{l}) OVER w >= 0 AND d_{s}_{l} = -1 THEN 'SELL' ELSE 'HOLD' END AS a
      FROM pairs WINDOW w AS (PARTITION BY ticker ORDER BY bar_ts)) AS x
GROUP BY ticker"""
            )
    signs = ",\n  ".join(
        f"CASE WHEN s{s} * {l} > s{l} * {s} THEN 1 WHEN s{s} * {l} < s{l} * {s} THEN -1 "
        f"WHEN s{s} * {l} = s{l} * {s} THEN 0 END AS d_{s}_{l}"
        for s in (5, 10, 20, 25)
        for l in (50, 100, 200)
    )
    return f"""WITH {_reduced()}, {_signals(ALL_WINDOWS)},
pairs AS (SELECT ticker, bar_ts,
  {signs}
  FROM sums)
""" + "\nUNION ALL\n".join(parts)


WINDOW_SWEEP = _sweep()

REFERENCE_SQL = {
    "sma": SMA_20,
    "sma_multi": ALL_MOVING_AVERAGES,
    "trend_regime": TREND_REGIME,
    "regime_change": REGIME_CHANGE,
    "crossover_actions": CROSSOVER_ACTIONS,
    "latest_signal": LATEST_SIGNAL,
    "signal_markers": SIGNAL_MARKERS,
    "action_counts": ACTION_COUNTS,
    "history_bounds": HISTORY_BOUNDS,
    "latest_price": LATEST_PRICE,
    "price_history": PRICE_HISTORY,
    "company_names": COMPANY_NAMES,
    "watchlist_scan": WATCHLIST_SCAN,
    "list_scan": LIST_SCAN,
    "trade_alerts": TRADE_ALERTS,
    "hold_status": HOLD_STATUS,
    "ticker_summary": TICKER_SUMMARY,
    "indicator_table": INDICATOR_TABLE,
    "action_history": ACTION_HISTORY,
    "signal_point_in_time": SIGNAL_POINT_IN_TIME,
    "signal_replay": SIGNAL_REPLAY,
    "window_sweep": WINDOW_SWEEP,
}
