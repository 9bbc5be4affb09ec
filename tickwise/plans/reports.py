"""Jobs over a table folder: statements, agenda, news, data quality and dashboards.

Each ``*_job(spark, root)`` reads the tables it needs from ``root`` with fixed
schemas and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import (
    AGENDA_AS_OF,
    DEFAULT_HORIZON_DAYS,
    DEFAULT_LOOKBACK_DAYS,
    SCAN_AS_OF,
    YEAR_HORIZON_DAYS,
    SignalConfig,
)
from tickwise.functions.times import ts_literal
from tickwise.operators import events as ev
from tickwise.operators import news as nw
from tickwise.operators import quality as q
from tickwise.operators import statements as st
from tickwise.operators import watchlists as wl
from tickwise.operators.bars import in_lookback, reduce_bars
from tickwise.operators.joins import watched_tickers
from tickwise.plans import scan
from tickwise.sources.readers import Tables

# ---------------------------------------------------------------- statements


def statement_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Dated statement periods per ticker and feed (ISO headers with a valued cell)."""
    p = st.statement_periods(Tables(spark, root).statement_cells)
    return p.select("ticker", "statement", "period_end", "feed_rank")


def union_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """All four feeds' periods in one tagged table, overlaps kept, with valued-cell counts."""
    p = st.statement_periods(Tables(spark, root).statement_cells)
    return p.select("ticker", "statement", "feed_rank", "period_end", "n_cells")


def dedup_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """One period per ticker and UTC day, earliest then by feed priority."""
    d = st.dedup_periods(st.statement_periods(Tables(spark, root).statement_cells))
    return d.select("ticker", "period_date", "period_end", "statement")


def periods_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods inside each ticker's first-to-last bar range."""
    t = Tables(spark, root)
    p = st.periods_in_range(st.statement_periods(t.statement_cells), t.bars)
    return p.select("ticker", "statement", "period_end", "first_bar_ts", "last_bar_ts")


def asof_forward_job(spark: SparkSession, root: str) -> DataFrame:
    """For every statement period, the first bar at or after it and its close."""
    t = Tables(spark, root)
    periods = st.statement_periods(t.statement_cells).select("ticker", "statement", "period_end")
    placed = st.asof_forward(periods, t.bars, keys=["statement", "period_end"])
    return placed.select("ticker", "statement", "period_end", "bar_ts", "price")


def earnings_markers_job(spark: SparkSession, root: str) -> DataFrame:
    """Past statement dates on their trading bar, one per ticker and UTC day."""
    t = Tables(spark, root)
    return st.earnings_markers(t.statement_cells, t.bars)


def statements_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Tidy dated statement cells; non-date headers are left out (see ``rejected_cells``)."""
    return st.tidy_cells(Tables(spark, root).statement_cells)


def trailing_fundamentals(cells: DataFrame, bars: DataFrame, as_of: dt.datetime = SCAN_AS_OF) -> DataFrame:
    """Each share's figures over its last four quarters, with its last usable close and price-earnings ratio."""
    usable = reduce_bars(in_lookback(bars, as_of, None)).where(F.col("close").isNotNull())
    prices = usable.groupBy("ticker").agg(F.max(F.struct("bar_ts", "close"))["close"].alias("price"))
    found = st.trailing_figures(cells, as_of).join(prices, "ticker", "left")
    return found.withColumn("pe_ratio", F.col("price") / F.when(F.col("eps") > 0, F.col("eps")))


def trailing_fundamentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trailing_fundamentals(t.statement_cells, t.bars)


# ---------------------------------------------------------------- agenda


def _agenda(spark: SparkSession, root: str, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    t = Tables(spark, root)
    return ev.upcoming_events(t.event_calendar, t.earnings_dates, AGENDA_AS_OF, days)


def calendar_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.calendar_keyed(Tables(spark, root).event_calendar)


def calendar_events_job(spark: SparkSession, root: str) -> DataFrame:
    c = ev.calendar_events(Tables(spark, root).event_calendar)
    return c.select("ticker", "cal_key", "elem_pos", "event_ts", "event", "source")


def normalize_event_times_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.normalize_event_times(Tables(spark, root).event_calendar)


def calendar_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.calendar_rejects(Tables(spark, root).event_calendar)


def earnings_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.earnings_events(Tables(spark, root).earnings_dates)


def union_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    u = ev.union_events(t.event_calendar, t.earnings_dates)
    return u.select("ticker", "source", "pos", "event_ts", "tz", "event")


def events_in_horizon_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    u = ev.union_events(t.event_calendar, t.earnings_dates)
    h = ev.events_in_horizon(u, AGENDA_AS_OF, DEFAULT_HORIZON_DAYS)
    return h.select("ticker", "event_ts", "event", "source")


def dedup_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    u = ev.union_events(t.event_calendar, t.earnings_dates)
    d = ev.dedup_events(ev.events_in_horizon(u, AGENDA_AS_OF, DEFAULT_HORIZON_DAYS))
    return d.select("ticker", "event_date", "label_prefix", "event_ts", "event", "source")


def upcoming_events_job(spark: SparkSession, root: str) -> DataFrame:
    return _agenda(spark, root).select("ticker", "seq", "event_ts", "event_date", "event", "source")


def event_countdown_job(spark: SparkSession, root: str) -> DataFrame:
    c = ev.countdown(_agenda(spark, root), AGENDA_AS_OF)
    return c.select("ticker", "seq", "days_off", "badge", "bucket", "display_date")


def _agenda_report(spark: SparkSession, root: str, days: int) -> DataFrame:
    t = Tables(spark, root)
    watched = watched_tickers(t.watchlist)
    names = wl.display_names(watched, t.instruments, t.bars)
    return ev.agenda_report(watched, names, _agenda(spark, root, days), AGENDA_AS_OF, days)


def agenda_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Named 91-day agenda with countdown badges for every watched ticker."""
    return _agenda_report(spark, root, DEFAULT_HORIZON_DAYS)


def agenda_year_job(spark: SparkSession, root: str) -> DataFrame:
    """The same agenda over the 365-day horizon of the interactive view."""
    return _agenda_report(spark, root, YEAR_HORIZON_DAYS)


def order_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.order_events(Tables(spark, root).watchlist, _agenda(spark, root))


def earnings_reaction_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each share moved across its past earnings announcements."""
    t = Tables(spark, root)
    return ev.earnings_reaction(t.earnings_dates, t.bars)


def earnings_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.earnings_clean(Tables(spark, root).earnings_dates, AGENDA_AS_OF)


# ---------------------------------------------------------------- news


def top_news_job(spark: SparkSession, root: str) -> DataFrame:
    return nw.top_news(Tables(spark, root).news)


def news_digest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return nw.news_digest(watched_tickers(t.watchlist), t.news)


def news_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return nw.news_clean(Tables(spark, root).news)


# ---------------------------------------------------------------- bars, feed and watchlists


def bars_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return q.clean_bars(Tables(spark, root).bars)


def bar_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return q.bar_quality_report(Tables(spark, root).bars)


def bar_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return q.bar_restatements(Tables(spark, root).bars)


def feed_latest_revision_job(spark: SparkSession, root: str) -> DataFrame:
    return q.feed_latest_revision(Tables(spark, root).bar_updates)


def bars_merge_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return q.merge_feed(reduce_bars(t.bars), q.feed_latest_revision(t.bar_updates))


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean closes for the 729 days up to 2025-07-01."""
    from tickwise.operators.bars import price_history

    return price_history(Tables(spark, root).bars, SCAN_AS_OF, DEFAULT_LOOKBACK_DAYS)


def watchlist_bars_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.watchlist_bars(reduce_bars(t.bars), t.watchlist)


def missing_tickers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.missing_tickers(t.watchlist, t.bars)


def watchlist_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.watchlist_audit(t.watchlist, t.bars, t.instruments)


def ticker_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.ticker_coverage({name: getattr(t, name) for name in wl.COVERAGE_FLAGS})


def ticker_directory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.ticker_directory(t.watchlist, t.instruments, t.bars)


# ---------------------------------------------------------------- charts and dashboard


def chart_series(
    indicators: DataFrame,
    markers: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    as_of: dt.datetime = SCAN_AS_OF,
    period_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Long-form chart data: close, each average, buy/sell markers and statement markers.

    Lines and regime-flip markers come from one pass over the indicator rows
    (one array of candidate points per bar, exploded and filtered), so the
    window computation behind the indicators runs once.
    """
    defaults = {"close", f"sma_{cfg.short}", f"sma_{cfg.long}", "buy", "sell", "earnings"}

    def point(name: str, value, keep) -> F.Column:
        return F.struct(
            F.lit(name).alias("series"),
            value.cast("double").alias("value"),
            keep.alias("keep"),
            F.lit(name in defaults).alias("is_default"),
        )

    points = [point("close", F.col("close"), F.col("close").isNotNull())]
    points += [point(f"sma_{w}", F.col(f"sma_{w}"), F.col(f"sma_{w}").isNotNull()) for w in cfg.windows]
    short = F.col(f"sma_{cfg.short}")
    points += [
        point("buy", short, F.coalesce(F.col("regime_change") == 1, F.lit(False))),
        point("sell", short, F.coalesce(F.col("regime_change") == -1, F.lit(False))),
    ]
    per_bar = indicators.select("ticker", "bar_ts", F.explode(F.array(*points)).alias("p"))
    lines = per_bar.where(F.col("p.keep")).select(
        "ticker", F.col("p.series").alias("series"), "bar_ts", F.col("p.value").alias("value"),
        F.col("p.is_default").alias("is_default"),
    )
    lo = ts_literal(as_of - dt.timedelta(days=period_days))
    hi = ts_literal(as_of)
    earnings = markers.where(F.col("bar_ts").between(lo, hi)).select(
        "ticker",
        F.lit("earnings").alias("series"),
        "bar_ts",
        F.col("price").alias("value"),
        F.lit(True).alias("is_default"),
    )
    return lines.unionByName(earnings)


def chart_series_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ind = scan.indicator_rows(t.bars)
    markers = st.earnings_markers(t.statement_cells, t.bars)
    return chart_series(ind, markers)


def dashboard_data(
    directory: DataFrame, summary: DataFrame, series: DataFrame, missing: DataFrame
) -> DataFrame:
    """Everything the per-ticker dashboard shows, as one long table.

    ``part`` says what a row is: 'picker' (labels), 'headline', 'series' (chart
    points and markers) or 'missing' (watched tickers without data).
    """
    cols = ["ticker", "part", "series", "bar_ts", "value", "text", "is_default"]
    picker = directory.select(
        "ticker",
        F.lit("picker").alias("part"),
        F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("timestamp").alias("bar_ts"),
        F.lit(None).cast("double").alias("value"),
        F.concat_ws("\t", "short_label", "option_label").alias("text"),
        F.lit(None).cast("boolean").alias("is_default"),
    )
    head = summary.select(
        "ticker",
        F.lit("headline").alias("part"),
        F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("timestamp").alias("bar_ts"),
        F.lit(None).cast("double").alias("value"),
        F.col("headline").alias("text"),
        F.lit(None).cast("boolean").alias("is_default"),
    )
    pts = series.select(
        "ticker", F.lit("series").alias("part"), "series", "bar_ts", "value",
        F.lit(None).cast("string").alias("text"), "is_default",
    )
    miss = missing.select("ticker").distinct().select(
        "ticker",
        F.lit("missing").alias("part"),
        F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("timestamp").alias("bar_ts"),
        F.lit(None).cast("double").alias("value"),
        F.lit("no price data").alias("text"),
        F.lit(None).cast("boolean").alias("is_default"),
    )
    return picker.select(cols).unionByName(head.select(cols)).unionByName(pts.select(cols)).unionByName(
        miss.select(cols)
    )


def dashboard_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Picker labels, headlines, chart series and missing tickers of all watched tickers."""
    t = Tables(spark, root)
    watched = watched_tickers(t.watchlist)
    directory = wl.ticker_directory(t.watchlist, t.instruments, t.bars)
    summary = scan.ticker_summary(scan.watchlist_scan(t.bars, t.watchlist, t.instruments))
    ind = scan.indicator_rows(
        in_lookback(t.bars, SCAN_AS_OF, DEFAULT_LOOKBACK_DAYS).join(watched, "ticker", "left_semi")
    )
    markers = st.earnings_markers(
        t.statement_cells.join(watched, "ticker", "left_semi"),
        t.bars.join(watched, "ticker", "left_semi"),
    )
    series = chart_series(ind, markers)
    missing = wl.missing_tickers(t.watchlist, t.bars)
    return dashboard_data(directory, summary, series, missing)


# ---------------------------------------------------------------- briefing


def watchlist_briefing_job(spark: SparkSession, root: str) -> DataFrame:
    """Name, price, action, next event and top headline of every watchlist entry."""
    t = Tables(spark, root)
    entries = t.watchlist.select("watchlist_id", "pos", "ticker")
    names = wl.display_names(watched_tickers(t.watchlist), t.instruments, t.bars)
    decisions = scan.watchlist_scan(t.bars, t.watchlist, t.instruments).select("ticker", "price", "action")
    events = agenda_report_job(spark, root).where("seq = 1").select(
        "ticker", F.col("event").alias("next_event"), F.col("display_date").alias("event_day"), "badge"
    )
    headlines = news_digest_job(spark, root).where("rank = 1").select("ticker", F.col("title").alias("headline"), "link")
    for part in (names, decisions, events, headlines):
        entries = entries.join(part, "ticker", "left")
    return entries.select(
        "watchlist_id", "pos", "ticker", "company_name", "price", "action",
        "next_event", "event_day", "badge", "headline", "link",
    )
