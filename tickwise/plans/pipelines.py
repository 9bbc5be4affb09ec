"""Jobs that read a table folder and write their result tables.

These are the scheduled forms of the queries: each reads the inputs with fixed
schemas, computes its result and writes it (and any quarantine or reject
table) under an output folder.  Re-running on the same input rewrites the
same tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import AGENDA_AS_OF, DEFAULT_HORIZON_DAYS, SCAN_AS_OF
from tickwise.functions.times import BAR_MONTH, utc_month
from tickwise.operators import events as ev
from tickwise.operators import news as nw
from tickwise.operators import quality as q
from tickwise.operators import statements as st
from tickwise.operators import watchlists as wl
from tickwise.operators import wide_frames as wf
from tickwise.operators.bars import reduce_bars
from tickwise.operators.joins import watched_tickers
from tickwise.plans import bar_tables, history, performance, refresh, reports, scan
from tickwise.session import checkpoint_dir
from tickwise.sources.readers import Tables, read_files, table_path
from tickwise.sources.sinks import (
    append_table,
    has_upserted,
    job_outputs,
    read_upserted,
    upsert_table,
    write_by_ticker,
    write_table,
)


def ingest_bars(spark: SparkSession, root: str, out: str) -> None:
    """Clean bar table plus a quarantine of rows with unusable closes."""
    t, o = Tables(spark, root), job_outputs(out)
    write_table(q.clean_bars(t.bars), o["clean_bars"])
    write_table(q.quarantined_bars(t.bars), o["bar_quarantine"])


def merge_feed_into_bars(spark: SparkSession, root: str, out: str):
    """Upsert the final live-feed version of each bar into the merged bar table.

    The table holds the reduced history (source 'history') with feed rows in
    place of those with the same (ticker, bar_ts).  It is partitioned by the
    bar's UTC month.  The first merge writes everything; later ones look for files
    of bars and feed that are new or have changed since, and merge the months that
    those reach, whenever their rows were ingested.  Without such files no bar is
    read.  Re-applying the same input changes nothing.
    """
    t, o = Tables(spark, root), job_outputs(out)
    path, month = o["merged_bars"], utc_month(F.col("bar_ts"))
    files = _input_files(spark, root, ["bars", "bar_updates"]).checkpoint()
    history, updates = t.bars, t.bar_updates
    if has_upserted(spark, o["merged_files"]):
        new = files.join(read_upserted(spark, o["merged_files"]), files.columns, "left_anti").collect()
        if not new:
            return read_upserted(spark, path).drop(BAR_MONTH)
        parts = [read_files(spark, name, [r.path for r in new if r.table == name]) for name in {r.table for r in new}]
        months = sorted({r[0] for part in parts for r in part.select(month).distinct().collect() if r[0]})
        history, updates = (frame.where(month.isin(months)) for frame in (history, updates))
    merged = q.merge_feed(reduce_bars(history), q.feed_latest_revision(updates))
    rows = merged.withColumn(BAR_MONTH, month).checkpoint()  # read for its months, its keys and its rows
    merged = upsert_table(spark, path, rows, ["ticker", "bar_ts"], partition_col=BAR_MONTH)
    upsert_table(spark, o["merged_files"], files, ["table", "path"])
    return merged.drop(BAR_MONTH)


def _input_files(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Path, size and time of every file of these tables, by listing them only."""
    checkpoint_dir(spark)
    listed = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
        .select(F.lit(name).alias("table"), "path", "length", "modificationTime")
        for name in tables
    ]
    return functools.reduce(DataFrame.union, listed)


def scan_watchlists(spark: SparkSession, root: str, out: str) -> None:
    """Decisions table, skipped tickers, trade alerts (appended) and HOLD status lines (appended)."""
    t, o = Tables(spark, root), job_outputs(out)
    decisions = scan.watchlist_scan(t.bars, t.watchlist, t.instruments)
    write_table(decisions, o["decisions"])
    write_table(scan.skipped_tickers(t.bars, t.watchlist), o["skipped_tickers"])
    saved = spark.read.parquet(o["decisions"])
    append_table(scan.trade_alerts(saved), o["trade_alerts"])
    append_table(scan.hold_status(saved, SCAN_AS_OF), o["status"])


def write_decision_reviews(spark: SparkSession, root: str, out: str) -> None:
    """What daily scans told users, where that proved wrong, and what following the signals earned, trade by trade."""
    t, o = Tables(spark, root), job_outputs(out)
    write_table(history.decision_history(t.bars, t.watchlist), o["decision_history"])
    write_table(history.corrected_decisions(spark.read.parquet(o["decision_history"]), t.bars), o["decision_corrections"])
    write_table(history.positions(t.bars), o["trades"])
    write_table(history.strategy_growth(spark.read.parquet(o["trades"]), t.bars), o["strategy_growth"])


def refresh_indicators(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bring the stored indicator history up to date with the live feed; returns it.

    The first run writes the history before the feed.  After that only rows that the feed adds or
    changes are merged, into the months that they lie in.  Applying the same feed again writes nothing.
    """
    t, path = Tables(spark, root), job_outputs(out)["indicator_history"]
    month = utc_month(F.col("bar_ts")).alias(BAR_MONTH)
    if not has_upserted(spark, path):
        upsert_table(spark, path, refresh.indicator_history(t.bars).select("*", month), ["ticker", "bar_ts"], partition_col=BAR_MONTH)
    checkpoint_dir(spark)
    changed = refresh.changed_indicators(t.bars, t.bar_updates).drop("is_new").select("*", month).checkpoint()
    months = [row[0] for row in changed.select(BAR_MONTH).distinct().collect()]
    stored = read_upserted(spark, path).where(F.col(BAR_MONTH).isin(months)).select(*changed.columns)
    new = changed.exceptAll(stored).checkpoint()
    return upsert_table(spark, path, new, ["ticker", "bar_ts"], partition_col=BAR_MONTH).drop(BAR_MONTH)


def write_track_record(spark: SparkSession, root: str, out: str) -> None:
    write_table(performance.watchlist_track_record_job(spark, root), job_outputs(out)["track_record"])


def write_bar_tables(spark: SparkSession, root: str, out: str) -> None:
    """Daily bars, and the row statistics that describe the bars as they are now."""
    bars, o = Tables(spark, root).bars, job_outputs(out)
    write_table(bar_tables.daily_rollup(bars), o["daily_bars"])
    write_table(bar_tables.ticker_stats(bars), o["ticker_stats"])


def write_briefing(spark: SparkSession, root: str, out: str) -> None:
    write_table(reports.watchlist_briefing_job(spark, root), job_outputs(out)["briefing"])


def write_indicators(spark: SparkSession, root: str, out: str) -> None:
    t, o = Tables(spark, root), job_outputs(out)
    write_by_ticker(scan.indicator_table(t.bars, t.instruments), o["indicators"])
    write_by_ticker(scan.action_history(t.bars, t.instruments), o["action_history"])


def write_agenda(spark: SparkSession, root: str, out: str, days: int = DEFAULT_HORIZON_DAYS) -> None:
    t, o = Tables(spark, root), job_outputs(out)
    watched = watched_tickers(t.watchlist)
    names = wl.display_names(watched, t.instruments, t.bars)
    agenda = ev.upcoming_events(t.event_calendar, t.earnings_dates, AGENDA_AS_OF, days)
    write_table(agenda, o["upcoming_events"])
    write_table(ev.agenda_report(watched, names, agenda, AGENDA_AS_OF, days), o["agenda"])
    write_table(ev.calendar_rejects(t.event_calendar), o["calendar_rejects"])


def write_news(spark: SparkSession, root: str, out: str) -> None:
    t, o = Tables(spark, root), job_outputs(out)
    write_table(nw.news_digest(watched_tickers(t.watchlist), t.news), o["news_digest"])
    write_by_ticker(nw.news_clean(t.news), o["headlines"], order="pos")


def load_wide_statements(frames: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the dated values of wide statement frames, given by statement name, as one long table; returns it."""
    parts = [wf.statement_values(frame, statement) for statement, frame in frames.items()]
    write_table(functools.reduce(DataFrame.unionByName, parts), path)
    return parts[0].sparkSession.read.parquet(path)


def load_wide_agenda(calendar: DataFrame, earnings: DataFrame, path: str) -> DataFrame:
    """Write the agenda that a wide calendar frame and the earnings announcements give; returns it."""
    write_table(wf.wide_calendar_agenda(calendar, earnings, AGENDA_AS_OF, DEFAULT_HORIZON_DAYS), path)
    return calendar.sparkSession.read.parquet(path)


def write_statements(spark: SparkSession, root: str, out: str) -> None:
    t, o = Tables(spark, root), job_outputs(out)
    write_table(st.tidy_cells(t.statement_cells), o["statement_cells"])
    write_table(st.rejected_cells(t.statement_cells), o["statement_rejects"])
    write_table(st.earnings_markers(t.statement_cells, t.bars), o["markers"])
    write_table(ev.earnings_clean(t.earnings_dates, AGENDA_AS_OF), o["earnings"])
