"""Fixed schemas of the input tables, as Spark DDL strings.

Every reader applies these schemas instead of inferring them, so a file with a
missing column fails loudly and a value of the wrong type cannot slip in.
All timestamps are UTC instants.
"""

from __future__ import annotations

BARS = (
    "ticker string, bar_ts timestamp, open double, high double, low double, "
    "close double, volume bigint, tz string, ingested_ts timestamp"
)
BAR_UPDATES = (
    "ticker string, bar_ts timestamp, revision bigint, close double, arrival_ts timestamp"
)
INSTRUMENTS = (
    "ticker string, long_name string, exchange string, tz string, currency string, "
    "listed_on date"
)
WATCHLIST = (
    "watchlist_id bigint, pos int, ticker string, added_ts timestamp"
)
NEWS = (
    "news_id bigint, ticker string, pos int, title string, link string, "
    "publisher string, published_ts timestamp"
)
STATEMENT_CELLS = (
    "ticker string, statement string, period_header string, line_item string, "
    "value double"
)
EVENT_CALENDAR = (
    "ticker string, cal_key string, raw_values array<string>"
)
EARNINGS_DATES = (
    "ticker string, pos bigint, event_ts timestamp, tz string, eps_estimate double, "
    "reported_eps double, surprise_pct double"
)

TABLES: dict[str, str] = {
    "bars": BARS,
    "bar_updates": BAR_UPDATES,
    "instruments": INSTRUMENTS,
    "watchlist": WATCHLIST,
    "news": NEWS,
    "statement_cells": STATEMENT_CELLS,
    "event_calendar": EVENT_CALENDAR,
    "earnings_dates": EARNINGS_DATES,
}
