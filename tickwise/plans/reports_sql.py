"""Reference SQL (DuckDB dialect) for the jobs in ``reports.py``.

As in ``scan_sql``, each constant states what one job returns, written as
plain SQL over the input tables, and the tests compare it with the Spark job.
"""

from __future__ import annotations

from tickwise.plans.scan_sql import (
    ALL_WINDOWS,
    FINITE_CLOSE,
    SCAN_AS_OF,
    SCAN_FROM,
    _reduced,
    _signals,
)

AGENDA_TODAY = "TIMESTAMPTZ '2025-06-30 00:00:00+00'"
AGENDA_AS_OF = "TIMESTAMPTZ '2025-06-30 15:00:00+00'"


def iso_utc(x: str) -> str:
    """Instant of an ISO date text (``yyyy-MM-dd`` with optional `` HH:mm:ss``) read as UTC."""
    day = f"try_strptime(substr({x}, 1, 10), '%Y-%m-%d')"
    timed = rf"regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return (
        rf"(CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}') AND {day} IS NOT NULL "
        f"THEN timezone('UTC', {day} + CASE WHEN {timed} "
        f"THEN CAST(substr({x}, 12, 8) AS INTERVAL) ELSE INTERVAL 0 SECOND END) END)"
    )


def utc_day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


FEED_RANK = """CASE statement WHEN 'quarterly_financials' THEN 1 WHEN 'financials' THEN 2
  WHEN 'quarterly_income_stmt' THEN 3 WHEN 'income_stmt' THEN 4 END"""

_PERIODS = f"""periods AS (
  SELECT ticker, statement, CAST({FEED_RANK} AS INTEGER) AS feed_rank, period_end,
         CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS n_cells
  FROM (SELECT *, {iso_utc("period_header")} AS period_end FROM statement_cells) AS c
  WHERE period_end IS NOT NULL
  GROUP BY ticker, statement, period_end
  HAVING count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) > 0)"""

STATEMENT_DATES = f"""WITH {_PERIODS}
SELECT ticker, statement, period_end, feed_rank FROM periods"""

UNION_STATEMENTS = f"""WITH {_PERIODS}
SELECT ticker, statement, feed_rank, period_end, n_cells FROM periods"""

DEDUP_PERIODS = f"""WITH {_PERIODS}
SELECT ticker, period_date, period_end, statement FROM (
  SELECT *, {utc_day("period_end")} AS period_date,
    row_number() OVER (PARTITION BY ticker, {utc_day("period_end")}
                       ORDER BY period_end, feed_rank) AS rn
  FROM periods) AS x WHERE rn = 1"""

_BOUNDS = """bounds AS (
  SELECT ticker, min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts FROM bars GROUP BY ticker)"""

PERIODS_IN_RANGE = f"""WITH {_PERIODS}, {_BOUNDS}
SELECT p.ticker, p.statement, p.period_end, b.first_bar_ts, b.last_bar_ts
FROM periods AS p JOIN bounds AS b USING (ticker)
WHERE p.period_end BETWEEN b.first_bar_ts AND b.last_bar_ts"""

_LAST_BAR = """last_bar AS (
  SELECT ticker, arg_max(close, bar_ts) AS last_close, max(bar_ts) AS last_ts FROM reduced GROUP BY ticker)"""

ASOF_FORWARD = f"""WITH {_PERIODS}, {_reduced()}, {_LAST_BAR}
SELECT p.ticker, p.statement, p.period_end,
       coalesce(b.bar_ts, l.last_ts) AS bar_ts,
       CASE WHEN b.bar_ts IS NOT NULL THEN b.close ELSE l.last_close END AS price
FROM periods AS p
JOIN last_bar AS l USING (ticker)
ASOF LEFT JOIN reduced AS b ON p.ticker = b.ticker AND b.bar_ts >= p.period_end"""

EARNINGS_MARKERS = f"""WITH {_PERIODS}, {_BOUNDS}, {_reduced()},
kept AS (
  SELECT ticker, period_end, statement FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.ticker, {utc_day("p.period_end")}
                                   ORDER BY p.period_end, p.feed_rank) AS rn
    FROM periods AS p JOIN bounds AS b USING (ticker)
    WHERE p.period_end BETWEEN b.first_bar_ts AND b.last_bar_ts) AS x
  WHERE rn = 1)
SELECT k.ticker, k.period_end, k.statement, b.bar_ts, b.close AS price
FROM kept AS k ASOF JOIN reduced AS b ON k.ticker = b.ticker AND b.bar_ts >= k.period_end"""

STATEMENTS_INGEST = f"""SELECT ticker, statement, period_header, period_end, line_item,
       CASE WHEN isfinite(value) THEN value END AS value, CAST({FEED_RANK} AS INTEGER) AS feed_rank
FROM (SELECT *, {iso_utc("period_header")} AS period_end FROM statement_cells) AS c
WHERE period_end IS NOT NULL"""

_FIGURE = "any_value(value) FILTER (line_item = '{name}')"
_OVER_A_YEAR = "CASE WHEN count({name}) = 4 AND max(day) - min(day) <= 300 THEN sum({name}) END AS {name}"

TRAILING_FUNDAMENTALS = f"""WITH {_reduced()},
figures AS (
  SELECT ticker, CAST(period_end AS DATE) AS day, line_item, value FROM ({STATEMENTS_INGEST}) AS c
  WHERE feed_rank IN (1, 3) AND value IS NOT NULL AND day <= DATE '2025-07-01'
  QUALIFY row_number() OVER (PARTITION BY ticker, day, line_item ORDER BY feed_rank, period_header, value) = 1),
quarters AS (
  SELECT ticker, day, {_FIGURE.format(name="Total Revenue")} AS revenue, {_FIGURE.format(name="Net Income")} AS net_income,
    {_FIGURE.format(name="Diluted EPS")} AS eps
  FROM figures GROUP BY ticker, day QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY day DESC) <= 4),
years AS (
  SELECT ticker, max(day) AS last_quarter, {", ".join(_OVER_A_YEAR.format(name=name) for name in ("revenue", "net_income", "eps"))}
  FROM quarters GROUP BY ticker),
prices AS (SELECT ticker, arg_max(close, bar_ts) AS price FROM reduced WHERE close IS NOT NULL AND bar_ts <= {SCAN_AS_OF} GROUP BY ticker)
SELECT y.*, p.price, CASE WHEN y.eps > 0 THEN p.price / y.eps END AS pe_ratio FROM years AS y LEFT JOIN prices AS p USING (ticker)"""

# ---------------------------------------------------------------- agenda

KEY_RANK = """CASE cal_key WHEN 'Earnings Date' THEN 1 WHEN 'Earnings High' THEN 2
  WHEN 'Earnings Low' THEN 3 WHEN 'Earnings Average' THEN 4 WHEN 'Ex-Dividend Date' THEN 5
  WHEN 'Dividend Date' THEN 6 END"""
KEY_LABEL = """CASE cal_key WHEN 'Earnings Date' THEN '📊 Earnings Release'
  WHEN 'Ex-Dividend Date' THEN '💰 Ex-Dividend' WHEN 'Dividend Date' THEN '💵 Dividend Payment'
  ELSE '📌 ' || cal_key END"""
EPS_LABEL = """'📊 Earnings Release' || CASE WHEN eps_estimate IS NOT NULL AND NOT isnan(eps_estimate)
  AND eps_estimate <> 0 THEN '  (EPS est. ' || printf('%.2f', eps_estimate) || ')' ELSE '' END"""

_ELEMENTS = """elements AS (
  SELECT ticker, cal_key, raw_values,
         CAST(unnest(generate_series(0, len(raw_values) - 1)) AS INTEGER) AS elem_pos,
         unnest(raw_values) AS raw_value
  FROM (SELECT DISTINCT ticker, cal_key, raw_values FROM event_calendar) AS d)"""

CALENDAR_KEYED = f"""WITH {_ELEMENTS}
SELECT ticker, cal_key, CAST({KEY_RANK} AS INTEGER) AS key_rank, elem_pos, raw_value
FROM elements WHERE {KEY_RANK} IS NOT NULL AND raw_value IS NOT NULL"""

_CAL_EVENTS = f"""cal_events AS (
  SELECT ticker, cal_key, CAST({KEY_RANK} AS INTEGER) AS key_rank, elem_pos,
         {iso_utc("raw_value")} AS event_ts, {KEY_LABEL} AS event, 'calendar' AS source
  FROM elements
  WHERE {KEY_RANK} IS NOT NULL AND raw_value IS NOT NULL AND {iso_utc("raw_value")} IS NOT NULL)"""

CALENDAR_EVENTS = f"""WITH {_ELEMENTS}, {_CAL_EVENTS}
SELECT ticker, cal_key, elem_pos, event_ts, event, source FROM cal_events"""

NORMALIZE_EVENT_TIMES = f"""WITH {_ELEMENTS}
SELECT ticker, cal_key, elem_pos, raw_value, {iso_utc("raw_value")} AS event_ts
FROM elements WHERE {iso_utc("raw_value")} IS NOT NULL"""

CALENDAR_REJECTS = f"""WITH {_ELEMENTS}
SELECT ticker, cal_key, elem_pos, raw_value,
  CASE WHEN {KEY_RANK} IS NULL THEN 'unknown_key'
       WHEN raw_value IS NULL THEN 'null_value' ELSE 'not_a_date' END AS reason
FROM elements
WHERE {KEY_RANK} IS NULL OR raw_value IS NULL OR {iso_utc("raw_value")} IS NULL
UNION ALL
SELECT ticker, cal_key, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'no_values'
FROM (SELECT DISTINCT ticker, cal_key, raw_values FROM event_calendar) AS d
WHERE raw_values IS NULL OR len(raw_values) = 0"""

EARNINGS_EVENTS = f"""SELECT ticker, pos, event_ts, coalesce(tz, 'UTC') AS tz, {EPS_LABEL} AS event,
       'earnings_dates' AS source
FROM earnings_dates"""

_UNION = f"""{_ELEMENTS}, {_CAL_EVENTS},
events AS (
  SELECT ticker, source, CAST(key_rank * 1000 + elem_pos AS BIGINT) AS pos, event_ts,
         'UTC' AS tz, event, 0 AS src FROM cal_events
  UNION ALL
  SELECT ticker, 'earnings_dates', pos, event_ts, coalesce(tz, 'UTC'), {EPS_LABEL}, 1
  FROM earnings_dates)"""

UNION_EVENTS = f"""WITH {_UNION}
SELECT ticker, source, pos, event_ts, tz, event FROM events"""


def _horizon(days: int) -> str:
    return f"{AGENDA_TODAY} AND {AGENDA_TODAY} + INTERVAL {days} DAY"


EVENTS_IN_HORIZON = f"""WITH {_UNION}
SELECT ticker, event_ts, event, source FROM events WHERE event_ts BETWEEN {_horizon(91)}"""


def _agenda(days: int) -> str:
    return f"""{_UNION},
kept AS (
  SELECT * FROM (
    SELECT *, CAST(timezone(tz, event_ts) AS DATE) AS event_date, substring(event, 1, 30) AS label_prefix,
      row_number() OVER (PARTITION BY ticker, CAST(timezone(tz, event_ts) AS DATE), substring(event, 1, 30)
                         ORDER BY event_ts, src, pos) AS rn
    FROM events WHERE event_ts BETWEEN {_horizon(days)}) AS x
  WHERE rn = 1),
agenda AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY event_ts, src, pos) AS INTEGER) AS seq
  FROM kept),
countdown AS (
  SELECT *, CAST(event_date - DATE '2025-06-30' AS INTEGER) AS days_off,
    strftime(event_date, '%d %b %Y') AS display_date
  FROM agenda)"""


DEDUP_EVENTS = f"""WITH {_agenda(91)}
SELECT ticker, event_date, label_prefix, event_ts, event, source FROM kept"""

UPCOMING_EVENTS = f"""WITH {_agenda(91)}
SELECT ticker, seq, event_ts, event_date, event, source FROM agenda"""

_BADGE = "CASE WHEN days_off = 0 THEN 'TODAY' ELSE 'in ' || days_off || 'd' END"
_BUCKET = """CASE WHEN days_off = 0 THEN 'today' WHEN days_off <= 7 THEN 'week'
  WHEN days_off <= 30 THEN 'month' ELSE 'later' END"""

EVENT_COUNTDOWN = f"""WITH {_agenda(91)}
SELECT ticker, seq, days_off, {_BADGE} AS badge, {_BUCKET} AS bucket, display_date FROM countdown"""

_NAMES = """watched AS (SELECT DISTINCT ticker FROM watchlist),
names AS (
  SELECT w.ticker,
    CASE WHEN w.ticker IN (SELECT ticker FROM bars) AND i.long_name IS NOT NULL
         THEN i.long_name ELSE w.ticker END AS company_name
  FROM watched AS w LEFT JOIN instruments AS i USING (ticker))"""


def _agenda_report(days: int) -> str:
    return f"""WITH {_agenda(days)}, {_NAMES}
SELECT n.ticker, n.company_name, c.seq, c.display_date, c.event,
  CASE WHEN c.seq IS NULL THEN NULL WHEN c.days_off = 0 THEN 'TODAY' ELSE 'in ' || c.days_off || 'd' END AS badge,
  CASE WHEN c.seq IS NULL THEN NULL WHEN c.days_off = 0 THEN 'today' WHEN c.days_off <= 7 THEN 'week'
       WHEN c.days_off <= 30 THEN 'month' ELSE 'later' END AS bucket,
  CASE WHEN c.seq IS NULL THEN 'No scheduled events found for the next {days} days.' END AS message
FROM names AS n LEFT JOIN countdown AS c USING (ticker)"""


AGENDA_REPORT = _agenda_report(91)
AGENDA_YEAR = _agenda_report(365)

ORDER_EVENTS = f"""WITH {_agenda(91)},
firsts AS (
  SELECT watchlist_id, ticker,
    CAST(row_number() OVER (PARTITION BY watchlist_id ORDER BY min(pos), ticker) AS INTEGER) AS list_rank
  FROM watchlist GROUP BY watchlist_id, ticker)
SELECT f.watchlist_id, f.list_rank, f.ticker, a.seq, a.event_ts, a.event
FROM firsts AS f JOIN agenda AS a USING (ticker)"""

EARNINGS_INGEST = f"""SELECT ticker, pos, event_ts, coalesce(tz, 'UTC') AS tz,
  CAST(timezone(coalesce(tz, 'UTC'), event_ts) AS DATE) AS local_date,
  CASE WHEN NOT isnan(eps_estimate) THEN eps_estimate END AS eps_estimate,
  CASE WHEN NOT isnan(reported_eps) THEN reported_eps END AS reported_eps,
  CASE WHEN NOT isnan(surprise_pct) THEN surprise_pct END AS surprise_pct,
  coalesce(eps_estimate IS NOT NULL AND NOT isnan(eps_estimate) AND eps_estimate <> 0, false) AS has_estimate,
  CAST(count(*) OVER (PARTITION BY ticker, event_ts) AS INTEGER) AS n_same_instant,
  event_ts < {AGENDA_AS_OF} AS is_past
FROM earnings_dates"""

# ---------------------------------------------------------------- news

TOP_NEWS = """SELECT ticker, CAST(rk AS INTEGER) AS rank, news_id, pos, title, link, publisher FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos) AS rk FROM news) AS x
WHERE rk <= 2"""

NEWS_DIGEST = """WITH watched AS (SELECT DISTINCT ticker FROM watchlist),
top AS (
  SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY pos) AS INTEGER) AS rank,
         coalesce(title, 'No Title') AS title, coalesce(link, 'No Link') AS link
  FROM news QUALIFY rank <= 2)
SELECT w.ticker, t.rank, t.title, t.link,
       CASE WHEN t.rank IS NULL THEN 'No recent news found.' END AS note
FROM watched AS w LEFT JOIN top AS t USING (ticker)"""

NEWS_INGEST = r"""SELECT news_id, ticker, pos, coalesce(title, 'No Title') AS title,
  coalesce(link, 'No Link') AS link, publisher, published_ts,
  title IS NOT NULL AND NOT regexp_matches(title, '^[\s\p{Z}]*$') AS has_title
FROM news"""

# ---------------------------------------------------------------- bars, feed and watchlists

BARS_INGEST = f"""WITH versions AS (
  SELECT ticker, bar_ts, CAST(count(*) AS INTEGER) AS n_versions
  FROM (SELECT DISTINCT * FROM bars) AS d GROUP BY ticker, bar_ts),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts
      ORDER BY ingested_ts DESC, {FINITE_CLOSE} DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST, tz DESC NULLS LAST) AS rn
    FROM bars) AS x WHERE rn = 1)
SELECT w.ticker, w.bar_ts, w.open, w.high, w.low, CASE WHEN isfinite(w.close) THEN w.close END AS close,
  w.volume, coalesce(w.tz, 'UTC') AS tz, w.ingested_ts, coalesce(isfinite(w.close), false) AS close_valid,
  v.n_versions
FROM win AS w JOIN versions AS v USING (ticker, bar_ts)"""

BAR_QUALITY_REPORT = f"""WITH per_bar AS (
  SELECT ticker, bar_ts, count(*) AS n_rows,
    count(DISTINCT (open, high, low, close, volume, tz, ingested_ts)) AS n_distinct,
    arg_max(coalesce(isfinite(close), false), (ingested_ts, coalesce(isfinite(close), false), {FINITE_CLOSE})) AS win_ok
  FROM bars GROUP BY ticker, bar_ts),
late AS (
  SELECT ticker, count(*) AS n_late FROM (SELECT DISTINCT * FROM bars) AS d
  WHERE ingested_ts > bar_ts + INTERVAL 7 DAY GROUP BY ticker)
SELECT p.ticker, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_bars,
  CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_exact_repeats,
  CAST(count(*) FILTER (WHERE n_distinct > 1) AS BIGINT) AS n_restated,
  CAST(count(*) FILTER (WHERE NOT win_ok) AS BIGINT) AS n_missing_close,
  CAST(coalesce(any_value(l.n_late), 0) AS BIGINT) AS n_late,
  min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts
FROM per_bar AS p LEFT JOIN late AS l USING (ticker) GROUP BY p.ticker"""

BAR_RESTATEMENTS = f"""WITH d AS (SELECT DISTINCT * FROM bars),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, bar_ts) AS n_versions,
    row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY ingested_ts,
      coalesce(isfinite(close), false), {FINITE_CLOSE} NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY ingested_ts DESC,
      coalesce(isfinite(close), false) DESC, {FINITE_CLOSE} DESC NULLS LAST) AS down
  FROM d)
SELECT f.ticker, f.bar_ts, CASE WHEN isfinite(f.close) THEN f.close END AS first_close,
  f.ingested_ts AS first_ingested_ts, CASE WHEN isfinite(l.close) THEN l.close END AS final_close,
  l.ingested_ts AS final_ingested_ts, CAST(f.n_versions AS INTEGER) AS n_versions
FROM ranked AS f JOIN ranked AS l USING (ticker, bar_ts)
WHERE f.up = 1 AND l.down = 1 AND f.n_versions > 1"""

_FEED = f"""feed AS (
  SELECT ticker, bar_ts, revision, {FINITE_CLOSE} AS close, arrival_ts, n_revisions, first_arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts
        ORDER BY revision DESC, arrival_ts DESC, {FINITE_CLOSE} DESC NULLS LAST) AS rn,
      CAST(count(DISTINCT revision) OVER (PARTITION BY ticker, bar_ts) AS INTEGER) AS n_revisions,
      min(arrival_ts) OVER (PARTITION BY ticker, bar_ts) AS first_arrival_ts
    FROM bar_updates) AS x WHERE rn = 1)"""

FEED_LATEST_REVISION = f"""WITH {_FEED}
SELECT ticker, bar_ts, revision, close, arrival_ts, n_revisions, first_arrival_ts FROM feed"""

BARS_MERGE_FEED = f"""WITH {_FEED}, {_reduced()}
SELECT coalesce(f.ticker, r.ticker) AS ticker, coalesce(f.bar_ts, r.bar_ts) AS bar_ts,
  CASE WHEN f.ticker IS NOT NULL THEN f.close ELSE r.close END AS close,
  f.revision, CASE WHEN f.ticker IS NOT NULL THEN 'feed' ELSE 'history' END AS source
FROM feed AS f FULL OUTER JOIN reduced AS r ON f.ticker = r.ticker AND f.bar_ts = r.bar_ts"""

_INDICATORS = ["close", *[f"s{w}" for w in ALL_WINDOWS], "regime", "regime_change", "action"]

# The whole indicator history is worked out twice: from the history alone, and with the feed merged into it.
INDICATOR_REFRESH = f"""WITH merged AS (SELECT ticker, bar_ts, close FROM ({BARS_MERGE_FEED}) AS m),
before AS (SELECT * FROM (WITH {_reduced()}, {_signals(ALL_WINDOWS)} SELECT * FROM sig) AS b),
after AS (SELECT * FROM (WITH {_signals(ALL_WINDOWS, source="merged")} SELECT * FROM sig) AS a)
SELECT a.ticker, a.bar_ts, b.ticker IS NULL AS is_new, a.close, {", ".join(f"a.sma_{w}" for w in ALL_WINDOWS)},
  CAST(a.regime AS INTEGER) AS regime, CAST(a.regime_change AS INTEGER) AS regime_change, a.action
FROM after AS a LEFT JOIN before AS b ON b.ticker = a.ticker AND b.bar_ts = a.bar_ts
WHERE b.ticker IS NULL OR {" OR ".join(
    f"CAST(a.{c} AS DECIMAL(18,6)) IS DISTINCT FROM CAST(b.{c} AS DECIMAL(18,6))" if c == "close" else f"a.{c} IS DISTINCT FROM b.{c}"
    for c in _INDICATORS)}"""

# Bars become daily bars first; the signal statements then take their date for the bar time.
MARKET_BREADTH = f"""WITH versions AS (
  SELECT *, {FINITE_CLOSE} AS usable, row_number() OVER (PARTITION BY ticker, bar_ts ORDER BY ingested_ts DESC,
    {FINITE_CLOSE} DESC NULLS LAST, volume DESC NULLS LAST, CASE WHEN isfinite(open) THEN open END DESC NULLS LAST,
    CASE WHEN isfinite(high) THEN high END DESC NULLS LAST, CASE WHEN isfinite(low) THEN low END DESC NULLS LAST, tz DESC NULLS LAST) AS rn
  FROM bars),
daily AS (
  SELECT ticker, CAST(timezone(coalesce(tz, 'UTC'), v.bar_ts) AS DATE) AS bar_ts, arg_max(usable, v.bar_ts) FILTER (usable IS NOT NULL) AS close
  FROM versions AS v WHERE rn = 1 GROUP BY ALL),
{_signals([10, 50, 200], source="daily")}
SELECT bar_ts AS trade_date, count(*) AS n_tickers, count(s50) AS n_rated_50, count(*) FILTER (d = 1) AS n_uptrend, count(s200) AS n_rated_200,
  count(*) FILTER (CAST(close AS DECIMAL(18,6)) * 200 > s200) AS n_above_200,
  count(*) FILTER (action = 'BUY') AS n_buy, count(*) FILTER (action = 'SELL') AS n_sell
FROM sig GROUP BY bar_ts"""

WATCHLIST_BARS = f"""WITH {_reduced()}
SELECT ticker, bar_ts, close FROM reduced WHERE ticker IN (SELECT ticker FROM watchlist)"""

MISSING_TICKERS = """SELECT watchlist_id, pos, ticker FROM watchlist
WHERE ticker NOT IN (SELECT ticker FROM bars)"""

WATCHLIST_AUDIT = r"""WITH traded AS (SELECT DISTINCT ticker FROM bars),
norm AS (SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS k, min(ticker) AS m
         FROM traded GROUP BY 1)
SELECT w.watchlist_id, w.ticker, CAST(count(*) AS INTEGER) AS n_entries,
  w.ticker IN (SELECT ticker FROM traded) AS has_bars,
  w.ticker IN (SELECT ticker FROM instruments) AS has_instrument,
  CASE WHEN w.ticker NOT IN (SELECT ticker FROM traded) THEN any_value(n.m) END AS case_match
FROM watchlist AS w LEFT JOIN norm AS n ON upper(regexp_replace(w.ticker, '^\s+|\s+$', '', 'g')) = n.k
GROUP BY w.watchlist_id, w.ticker"""

TICKER_COVERAGE = """WITH t AS (
  SELECT DISTINCT ticker, 'bars' AS src FROM bars
  UNION ALL SELECT DISTINCT ticker, 'bar_updates' FROM bar_updates
  UNION ALL SELECT DISTINCT ticker, 'instruments' FROM instruments
  UNION ALL SELECT DISTINCT ticker, 'watchlist' FROM watchlist
  UNION ALL SELECT DISTINCT ticker, 'news' FROM news
  UNION ALL SELECT DISTINCT ticker, 'statements' FROM statement_cells
  UNION ALL SELECT DISTINCT ticker, 'calendar' FROM event_calendar
  UNION ALL SELECT DISTINCT ticker, 'earnings' FROM earnings_dates)
SELECT ticker, bool_or(src = 'bars') AS in_bars, bool_or(src = 'bar_updates') AS in_bar_updates,
  bool_or(src = 'instruments') AS in_instruments, bool_or(src = 'watchlist') AS in_watchlist,
  bool_or(src = 'news') AS in_news, bool_or(src = 'statements') AS in_statements,
  bool_or(src = 'calendar') AS in_calendar, bool_or(src = 'earnings') AS in_earnings,
  CAST(count(DISTINCT src) AS INTEGER) AS n_tables
FROM t WHERE ticker IS NOT NULL GROUP BY ticker"""

TICKER_DIRECTORY = f"""WITH {_NAMES}
SELECT ticker, company_name AS name,
  CASE WHEN length(company_name) <= 20 THEN company_name ELSE substring(company_name, 1, 17) || '...' END AS short_label,
  CASE WHEN length(company_name) <= 33 THEN company_name ELSE substring(company_name, 1, 30) || '...' END
    || '  (' || ticker || ')' AS option_label
FROM names"""

_IND = f"""raw AS (SELECT * FROM bars WHERE bar_ts BETWEEN {SCAN_FROM} AND {SCAN_AS_OF}),
{_reduced("raw")}, {_signals(ALL_WINDOWS)}"""

CHART_SERIES = f"""WITH {_IND},
lines AS (
  UNPIVOT (SELECT ticker, bar_ts, close, {", ".join(f"sma_{w}" for w in ALL_WINDOWS)} FROM sig)
  ON close, {", ".join(f"sma_{w}" for w in ALL_WINDOWS)} INTO NAME series VALUE value),
m AS ({EARNINGS_MARKERS.replace("WITH ", "WITH ", 1).replace("reduced AS", "reduced_all AS").replace("ASOF JOIN reduced AS", "ASOF JOIN reduced_all AS")})
SELECT ticker, series, bar_ts, value, series IN ('close', 'sma_10', 'sma_50') AS is_default FROM lines
UNION ALL
SELECT ticker, CASE WHEN regime_change = 1 THEN 'buy' ELSE 'sell' END, bar_ts, sma_10, true
FROM sig WHERE regime_change IN (1, -1)
UNION ALL
SELECT ticker, 'earnings', bar_ts, price, true FROM m WHERE bar_ts BETWEEN {SCAN_FROM} AND {SCAN_AS_OF}"""

EARNINGS_REACTION = f"""WITH {_reduced("bars")},
usable AS (SELECT ticker, bar_ts, close FROM reduced WHERE isfinite(close))
SELECT e.ticker, e.pos, e.event_ts, b.bar_ts AS before_ts, b.close AS before_close,
  a.bar_ts AS after_ts, a.close AS after_close,
  100 * (a.close - b.close) / nullif(b.close, 0) AS move_pct,
  CASE WHEN NOT isnan(e.surprise_pct) THEN e.surprise_pct END AS surprise_pct
FROM earnings_dates AS e
ASOF JOIN usable AS b ON e.ticker = b.ticker AND e.event_ts - INTERVAL 24 HOUR >= b.bar_ts
ASOF JOIN usable AS a ON e.ticker = a.ticker AND e.event_ts < a.bar_ts"""

REFERENCE_SQL = {
    "statement_dates": STATEMENT_DATES,
    "union_statements": UNION_STATEMENTS,
    "dedup_periods": DEDUP_PERIODS,
    "periods_in_range": PERIODS_IN_RANGE,
    "asof_forward": ASOF_FORWARD,
    "earnings_markers": EARNINGS_MARKERS,
    "statements_ingest": STATEMENTS_INGEST,
    "trailing_fundamentals": TRAILING_FUNDAMENTALS,
    "calendar_keyed": CALENDAR_KEYED,
    "calendar_events": CALENDAR_EVENTS,
    "normalize_event_times": NORMALIZE_EVENT_TIMES,
    "calendar_rejects": CALENDAR_REJECTS,
    "earnings_events": EARNINGS_EVENTS,
    "union_events": UNION_EVENTS,
    "events_in_horizon": EVENTS_IN_HORIZON,
    "dedup_events": DEDUP_EVENTS,
    "upcoming_events": UPCOMING_EVENTS,
    "event_countdown": EVENT_COUNTDOWN,
    "agenda_report": AGENDA_REPORT,
    "agenda_year": AGENDA_YEAR,
    "order_events": ORDER_EVENTS,
    "earnings_ingest": EARNINGS_INGEST,
    "earnings_reaction": EARNINGS_REACTION,
    "top_news": TOP_NEWS,
    "news_digest": NEWS_DIGEST,
    "news_ingest": NEWS_INGEST,
    "bars_ingest": BARS_INGEST,
    "bar_quality_report": BAR_QUALITY_REPORT,
    "bar_restatements": BAR_RESTATEMENTS,
    "feed_latest_revision": FEED_LATEST_REVISION,
    "bars_merge_feed": BARS_MERGE_FEED,
    "indicator_refresh": INDICATOR_REFRESH,
    "market_breadth": MARKET_BREADTH,
    "watchlist_bars": WATCHLIST_BARS,
    "missing_tickers": MISSING_TICKERS,
    "watchlist_audit": WATCHLIST_AUDIT,
    "ticker_coverage": TICKER_COVERAGE,
    "ticker_directory": TICKER_DIRECTORY,
    "chart_series": CHART_SERIES,
}
