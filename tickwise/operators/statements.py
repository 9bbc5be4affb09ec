"""Financial-statement periods and their placement on the price chart.

Statement feeds arrive as unpivoted cells ``(ticker, statement, period_header,
line_item, value)``.  A column header is a period end when it is an ISO date;
the wall-clock time is read as UTC.  A period exists for a ticker when at least
one of its cells holds a value (not NULL, not NaN).

Periods are placed on the trading bar at or after the period end (a forward
as-of join: an exact match wins, a Saturday lands on Monday).  The as-of join
is written without a per-ticker window over all bars: bars are first reduced
to the first bar of every (ticker, UTC day) with a partial aggregate, so a
ticker with intraday snapshots contributes at most one row per day, and the
as-of search runs over those day rows plus the periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import parse_iso_utc, ts_literal, utc_date
from tickwise.functions.values import finite_or_null, is_finite

# The four statement feeds in priority order: when two feeds report the same
# period end, the earlier feed in this list wins.
FEEDS = ("quarterly_financials", "financials", "quarterly_income_stmt", "income_stmt")


def feed_rank(statement: Column) -> Column:
    """1 for quarterly_financials, 2 financials, 3 quarterly_income_stmt, 4 income_stmt."""
    expr = F.when(statement == F.lit(FEEDS[0]), F.lit(1))
    for i, name in enumerate(FEEDS[1:], start=2):
        expr = expr.when(statement == F.lit(name), F.lit(i))
    return expr.cast("int")


def has_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def tidy_cells(cells: DataFrame) -> DataFrame:
    """Cells with an ISO-dated header, their period end and feed rank; NaN and infinite values as NULL."""
    parsed = cells.withColumn("period_end", parse_iso_utc(F.col("period_header")))
    return parsed.where(F.col("period_end").isNotNull()).select(
        "ticker",
        "statement",
        "period_header",
        "period_end",
        "line_item",
        finite_or_null(F.col("value")).alias("value"),
        feed_rank(F.col("statement")).alias("feed_rank"),
    )


def rejected_cells(cells: DataFrame) -> DataFrame:
    """Cells whose header is not an ISO date ('TTM', empty, slashed dates), with the header text."""
    return cells.where(parse_iso_utc(F.col("period_header")).isNull())


def statement_periods(cells: DataFrame) -> DataFrame:
    """One row per (ticker, statement, period_end) with at least one valued cell.

    Columns: ticker, statement, feed_rank, period_end, n_cells.  Headers that
    parse to the same instant give one row.
    """
    parsed = cells.withColumn("period_end", parse_iso_utc(F.col("period_header"))).where(
        F.col("period_end").isNotNull()
    )
    return (
        parsed.groupBy("ticker", "statement", "period_end")
        .agg(F.count_if(has_value(F.col("value"))).alias("n_cells"))
        .where(F.col("n_cells") > 0)
        .select(
            "ticker",
            "statement",
            feed_rank(F.col("statement")).alias("feed_rank"),
            "period_end",
            "n_cells",
        )
    )


# Trailing figures and the line items that they add up.
TRAILING_ITEMS = {"revenue": "Total Revenue", "net_income": "Net Income", "eps": "Diluted EPS"}
QUARTERLY_FEEDS = ("quarterly_financials", "quarterly_income_stmt")
# Most days between the first and the last of four quarters in a row.
YEAR_OF_QUARTERS_DAYS = 300


def trailing_figures(cells: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Revenue, net income and earnings per share of each ticker's last four quarters up to a day.

    Repeated figures count once, by feed priority.  A sum is NULL unless all four quarters
    have the figure and lie within a year.
    """
    day = utc_date(F.col("period_end"))
    figures = tidy_cells(cells.where(F.col("statement").isin(*QUARTERLY_FEEDS)))
    figures = figures.where(F.col("value").isNotNull() & (day <= utc_date(ts_literal(as_of))))

    def figure(item: str) -> Column:
        return F.min(F.when(F.col("line_item") == item, F.struct("feed_rank", "period_header", "value")))["value"]

    quarters = figures.groupBy("ticker", day.alias("day")).agg(*[figure(item).alias(name) for name, item in TRAILING_ITEMS.items()])
    nth = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("day")))
    latest = quarters.withColumn("nth", nth).where(F.col("nth") <= 4)
    in_a_row = F.date_diff(F.max("day"), F.min("day")) <= YEAR_OF_QUARTERS_DAYS
    return latest.groupBy("ticker").agg(
        F.max("day").alias("last_quarter"), *[F.when((F.count(name) == 4) & in_a_row, F.sum(name)).alias(name) for name in TRAILING_ITEMS]
    )


def bar_bounds(bars: DataFrame) -> DataFrame:
    """First and last bar time of every ticker."""
    return bars.groupBy("ticker").agg(
        F.min("bar_ts").alias("first_bar_ts"), F.max("bar_ts").alias("last_bar_ts")
    )


def periods_in_range(periods: DataFrame, bars: DataFrame) -> DataFrame:
    """Periods with ``first_bar_ts <= period_end <= last_bar_ts`` of their ticker."""
    return periods.join(bar_bounds(bars), "ticker").where(
        F.col("period_end").between(F.col("first_bar_ts"), F.col("last_bar_ts"))
    )


def dedup_periods(periods: DataFrame) -> DataFrame:
    """One period per ticker and UTC day: the earliest, then the best feed.

    A min over a struct is a partial aggregate; no window is needed.
    """
    best = periods.groupBy("ticker", utc_date(F.col("period_end")).alias("period_date")).agg(
        F.min(F.struct("period_end", "feed_rank", "statement")).alias("_b")
    )
    return best.select(
        "ticker",
        "period_date",
        F.col("_b.period_end").alias("period_end"),
        F.col("_b.statement").alias("statement"),
        F.col("_b.feed_rank").alias("feed_rank"),
    )


def _first_version(ok, close) -> list:
    """Struct fields whose minimum is the earliest bar, then its winning version.

    The winner of a bar is the latest ingestion, then a usable close, then the
    largest close; negating those keys lets one ``min`` pick bar and version.
    """
    return [
        F.col("bar_ts").alias("bar_ts"),
        (-F.unix_micros("ingested_ts")).alias("_ing"),
        (~ok).alias("_bad"),
        F.when(ok, -close).alias("_neg"),
    ]


def first_bars_of_days(bars: DataFrame) -> DataFrame:
    """The first bar of every ticker and UTC day as ``_b``, straight from bar versions (see ``_first_version``)."""
    ok = is_finite(F.col("close"))
    return bars.groupBy("ticker", utc_date(F.col("bar_ts")).alias("_day")).agg(
        F.min(F.struct(*_first_version(ok, F.col("close")))).alias("_b")
    )


def asof_forward(
    events: DataFrame,
    bars: DataFrame,
    keys: list[str],
    at: str = "period_end",
) -> DataFrame:
    """For each event row, the first bar with ``bar_ts >= at`` and its close.

    ``events`` must be unique on ``ticker`` plus ``keys``.  ``bars`` holds bar
    versions (ticker, bar_ts, close, ingested_ts), raw or already reduced: of
    several versions of one bar the latest ingestion wins, then the largest
    usable close.  When no bar is that late the ticker's last bar is used;
    events of tickers without bars are dropped.  Adds ``bar_ts`` and ``price``.

    Every step is a partial aggregate or a join on keys: the first bar of each
    (ticker, UTC day) is found straight from the versions, so a ticker with
    intraday snapshots contributes one row per day to the as-of search, which
    runs as a running window over those day rows plus the events.  Event
    identity is the deterministic key, so a recomputed task matches the same
    rows again.
    """
    ok = is_finite(F.col("close"))
    day = utc_date(F.col("bar_ts"))
    firsts = first_bars_of_days(bars)
    ev = events.withColumn("_eid", F.struct(*keys))
    keyed = ev.select("ticker", "_eid", F.col(at).alias("_at"))
    bar_type = firsts.schema["_b"].dataType

    # The first day-first bar at or after each event: a running window in
    # descending time, where bars sort before events on equal times.
    stacked = firsts.select(
        "ticker",
        F.col("_b.bar_ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(ev.schema["_eid"].dataType).alias("_eid"),
        F.col("_b").alias("_bar"),
    ).unionByName(
        keyed.select(
            "ticker",
            F.col("_at").alias("_t"),
            F.lit(1).alias("_kind"),
            "_eid",
            F.lit(None).cast(bar_type).alias("_bar"),
        )
    )
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("_t").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        stacked.withColumn("_next", F.last("_bar", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select("ticker", "_eid", "_next")
    )

    # Events that are not at a UTC midnight may land on a later bar of their own
    # day; only those (ticker, day) pairs are joined with the bars.
    off_midnight = keyed.where(F.unix_micros("_at") % F.lit(86_400_000_000) != 0).withColumn(
        "_day", utc_date(F.col("_at"))
    )
    same_day = (
        bars.withColumn("_day", day)
        .join(off_midnight, ["ticker", "_day"])
        .where(F.col("bar_ts") >= F.col("_at"))
        .groupBy("ticker", "_eid")
        .agg(F.min(F.struct(*_first_version(ok, F.col("close")))).alias("_same"))
    )

    last = bars.groupBy("ticker").agg(
        F.max(
            F.struct(
                F.col("bar_ts").alias("bar_ts"),
                F.unix_micros("ingested_ts").alias("_ing"),
                ok.alias("_ok"),
                F.when(ok, F.col("close")).alias("_close"),
            )
        ).alias("_l")
    )
    last_as_first = F.struct(
        F.col("_l.bar_ts").alias("bar_ts"),
        (-F.col("_l._ing")).alias("_ing"),
        (~F.col("_l._ok")).alias("_bad"),
        (-F.col("_l._close")).alias("_neg"),
    )
    chosen = (
        later.join(same_day, ["ticker", "_eid"], "left")
        .join(last, "ticker")
        .select(
            "ticker",
            "_eid",
            F.coalesce(F.col("_same"), F.col("_next"), last_as_first).alias("_hit"),
        )
    )
    return (
        ev.join(chosen, ["ticker", "_eid"])
        .withColumn("bar_ts", F.col("_hit.bar_ts"))
        .withColumn("price", -F.col("_hit._neg"))
        .drop("_eid", "_hit")
    )


def earnings_markers(cells: DataFrame, bars: DataFrame) -> DataFrame:
    """Past statement dates placed on their trading bar, one per ticker and UTC day.

    ``bars`` holds bar versions, raw or reduced (see ``asof_forward``).
    """
    periods = statement_periods(cells)
    kept = dedup_periods(periods_in_range(periods, bars))
    placed = asof_forward(kept, bars, keys=["period_date"])
    return placed.select("ticker", "period_end", "statement", "bar_ts", "price")


__all__ = [
    "FEEDS",
    "asof_forward",
    "bar_bounds",
    "dedup_periods",
    "earnings_markers",
    "feed_rank",
    "is_finite",
    "periods_in_range",
    "rejected_cells",
    "statement_periods",
    "tidy_cells",
]
