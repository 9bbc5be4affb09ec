"""Watchlist and ticker reference reports.

Tickers are compared as exact text everywhere: a lower-cased copy of a ticker
is a different ticker.  Only ``watchlist_audit`` looks for case-insensitive
matches, to point at likely typos.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.joins import watched_tickers

# Button labels are cut to this many code points (17 plus "..."), picker names to 33 (30 plus "...").
SHORT_LABEL_MAX = 20
PICKER_NAME_MAX = 33
ELLIPSIS = "..."


def missing_tickers(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Watchlist entries whose ticker has no bar at all (anti join on exact text)."""
    traded = bars.select("ticker").distinct()
    return watchlist.join(traded, "ticker", "left_anti").select("watchlist_id", "pos", "ticker")


def watchlist_bars(bars_reduced: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Reduced bars of watched tickers only (semi join: a ticker listed twice yields its bars once)."""
    return bars_reduced.join(watched_tickers(watchlist), "ticker", "left_semi").select(
        "ticker", "bar_ts", "close"
    )


def _outer_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def watchlist_audit(watchlist: DataFrame, bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Repeats, entries without data and case-only matches per (watchlist_id, ticker)."""
    entries = watchlist.groupBy("watchlist_id", "ticker").agg(
        F.count(F.lit(1)).cast("int").alias("n_entries")
    )
    traded = bars.select("ticker").distinct()
    listed = instruments.select("ticker").distinct()
    by_norm = traded.groupBy(F.upper(_outer_trim(F.col("ticker"))).alias("_norm")).agg(
        F.min("ticker").alias("_match")
    )
    j = (
        entries.join(traded.withColumn("_hb", F.lit(True)), "ticker", "left")
        .join(listed.withColumn("_hi", F.lit(True)), "ticker", "left")
        .withColumn("_norm", F.upper(_outer_trim(F.col("ticker"))))
        .join(by_norm, "_norm", "left")
    )
    has_bars = F.coalesce(F.col("_hb"), F.lit(False))
    return j.select(
        "watchlist_id",
        "ticker",
        "n_entries",
        has_bars.alias("has_bars"),
        F.coalesce(F.col("_hi"), F.lit(False)).alias("has_instrument"),
        F.when(~has_bars, F.col("_match")).alias("case_match"),
    )


# Source tables of ticker_coverage and the flag column each one sets.
COVERAGE_FLAGS = {
    "bars": "in_bars",
    "bar_updates": "in_bar_updates",
    "instruments": "in_instruments",
    "watchlist": "in_watchlist",
    "news": "in_news",
    "statement_cells": "in_statements",
    "event_calendar": "in_calendar",
    "earnings_dates": "in_earnings",
}


def ticker_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Which of the eight tables carry each distinct ticker text."""
    tagged = None
    for name, flag in COVERAGE_FLAGS.items():
        part = tables[name].select("ticker").where(F.col("ticker").isNotNull()).distinct().withColumn(
            "_src", F.lit(flag)
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [
        F.max(F.col("_src") == F.lit(flag)).alias(flag) for flag in COVERAGE_FLAGS.values()
    ]
    out = tagged.groupBy("ticker").agg(*flags)
    n = sum(F.col(flag).cast("int") for flag in COVERAGE_FLAGS.values())
    return out.withColumn("n_tables", n.cast("int"))


def display_names(tickers: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Name from instruments when the ticker has a bar and a non-NULL long name, else the ticker."""
    traded = bars.select("ticker").distinct().withColumn("_hb", F.lit(True))
    names = instruments.select("ticker", F.col("long_name").alias("_ln"))
    j = tickers.join(traded, "ticker", "left").join(names, "ticker", "left")
    return j.select(
        "ticker",
        F.when(F.col("_hb") & F.col("_ln").isNotNull(), F.col("_ln"))
        .otherwise(F.col("ticker"))
        .alias("company_name"),
    )


def shorten(c: Column, limit: int) -> Column:
    """``c`` when at most ``limit`` code points, else its first ``limit - 3`` plus '...'."""
    return F.when(F.length(c) <= limit, c).otherwise(
        F.concat(F.substring(c, 1, limit - len(ELLIPSIS)), F.lit(ELLIPSIS))
    )


def ticker_directory(watchlist: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Short button label and picker option label per distinct watched ticker."""
    names = display_names(watched_tickers(watchlist), instruments, bars)
    return names.select(
        "ticker",
        F.col("company_name").alias("name"),
        shorten(F.col("company_name"), SHORT_LABEL_MAX).alias("short_label"),
        F.concat(
            shorten(F.col("company_name"), PICKER_NAME_MAX), F.lit("  ("), F.col("ticker"), F.lit(")")
        ).alias("option_label"),
    )
