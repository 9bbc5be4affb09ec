"""Reference SQL (DuckDB dialect) for the streaming jobs' final results.

Whatever way the stream is split into micro-batches, its final state must
equal a batch computation over the whole input; these statements state that
computation.
"""

from __future__ import annotations

from tickwise.plans.scan_sql import FINITE_CLOSE, _signals

_FEED = f"""feed AS (
  SELECT ticker, bar_ts, revision, {FINITE_CLOSE} AS close, arrival_ts, n_deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts
        ORDER BY revision DESC, arrival_ts DESC, {FINITE_CLOSE} DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY ticker, bar_ts) AS n_deliveries
    FROM bar_updates) AS x WHERE rn = 1)"""

STREAM_FINAL_DECISIONS = f"""WITH {_FEED}, {_signals([10, 50], source="feed")},
rev AS (SELECT ticker, bar_ts, revision FROM feed)
SELECT s.ticker, s.bar_ts, r.revision, s.close AS price, s.action
FROM sig AS s JOIN rev AS r USING (ticker, bar_ts) WHERE s.is_last"""

STREAM_UPSERTED_FEED = f"""WITH {_FEED}
SELECT ticker, bar_ts, revision, close, arrival_ts, CAST(n_deliveries AS BIGINT) AS n_deliveries FROM feed"""

STREAM_CLEAN_BARS = f"""SELECT ticker, bar_ts, open, high, low, close, volume, tz, ingested_ts, close_valid FROM (
  SELECT ticker, bar_ts, open, high, low, {FINITE_CLOSE} AS close, volume, coalesce(tz, 'UTC') AS tz,
    ingested_ts, coalesce(isfinite(close), false) AS close_valid,
    row_number() OVER (PARTITION BY ticker, bar_ts
      ORDER BY ingested_ts DESC, {FINITE_CLOSE} DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, tz DESC NULLS LAST) AS rn
  FROM bars) AS x WHERE rn = 1"""

STREAM_FEED_QUALITY = f"""WITH d AS (
  SELECT ticker, bar_ts, revision, close, arrival_ts, count(*) AS copies
  FROM bar_updates GROUP BY ALL),
flagged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM d AS e WHERE e.ticker = d.ticker AND e.bar_ts = d.bar_ts
                      AND e.arrival_ts < d.arrival_ts AND e.revision > d.revision) AS ooo
  FROM d),
per_bar AS (
  SELECT ticker, bar_ts, sum(copies) AS n_rows, count(*) AS n_distinct,
    count(DISTINCT revision) AS n_revs, count(*) FILTER (WHERE ooo) AS n_ooo,
    sum(CASE WHEN {FINITE_CLOSE} IS NULL THEN copies ELSE 0 END) AS n_nan,
    min(arrival_ts) AS first_a, max(arrival_ts) AS last_a
  FROM flagged GROUP BY ticker, bar_ts)
SELECT ticker, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_bars,
  CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_repeats,
  CAST(count(*) FILTER (WHERE n_revs > 1) AS BIGINT) AS n_corrected,
  CAST(sum(n_ooo) AS BIGINT) AS n_out_of_order, CAST(sum(n_nan) AS BIGINT) AS n_nan_close,
  min(first_a) AS first_arrival_ts, max(last_a) AS last_arrival_ts
FROM per_bar GROUP BY ticker"""

REFERENCE_SQL = {
}
