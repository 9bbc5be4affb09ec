"""Corporate-event agenda: calendar entries and earnings announcements.

The keyed calendar holds raw text lists per (ticker, key).  Only ISO date texts
(``yyyy-MM-dd``, optionally `` HH:mm:ss``) are usable; they are read as UTC.
Earnings announcements carry their own instant and exchange zone.  Both are
merged into one agenda, cut to a horizon that starts at today's UTC midnight,
de-duplicated per ticker, local day and label prefix, and numbered.

Every step is a projection, an explode or a partial aggregate; the only window
numbers one ticker's agenda, which the horizon bounds to a few rows per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import local_date, parse_iso_utc, ts_literal, utc_date, utc_midnight
from tickwise.operators.bars import reduce_bars
from tickwise.operators.joins import broadcast_if_small
from tickwise.operators.sequence import DEFAULT_HOT_ROWS, ordered_windows

# Calendar keys the agenda uses, in priority order (their key_rank is 1 to 6).
KNOWN_KEYS = (
    "Earnings Date",
    "Earnings High",
    "Earnings Low",
    "Earnings Average",
    "Ex-Dividend Date",
    "Dividend Date",
)
# Agenda labels of the keys that have their own; other known keys read "📌 <key>".
KEY_LABELS = {
    "Earnings Date": "📊 Earnings Release",
    "Ex-Dividend Date": "💰 Ex-Dividend",
    "Dividend Date": "💵 Dividend Payment",
}
EARNINGS_LABEL = "📊 Earnings Release"
OTHER_KEY_MARK = "📌 "
CALENDAR, EARNINGS = "calendar", "earnings_dates"
# Events of one ticker and day are the same when their labels share this many code points.
LABEL_PREFIX_LEN = 30
# Calendar elements are numbered key_rank * 1000 + element index in the merged agenda.
KEY_POS_STRIDE = 1000


def key_rank(cal_key: Column) -> Column:
    expr = F.when(cal_key == F.lit(KNOWN_KEYS[0]), F.lit(1))
    for i, k in enumerate(KNOWN_KEYS[1:], start=2):
        expr = expr.when(cal_key == F.lit(k), F.lit(i))
    return expr.cast("int")


def key_label(cal_key: Column) -> Column:
    expr = None
    for k, label in KEY_LABELS.items():
        expr = (F.when if expr is None else expr.when)(cal_key == F.lit(k), F.lit(label))
    return expr.otherwise(F.concat(F.lit(OTHER_KEY_MARK), cal_key))


def calendar_elements(calendar: DataFrame) -> DataFrame:
    """Every list element of the distinct calendar rows: ticker, cal_key, elem_pos, raw_value.

    NULL elements are kept (``raw_value`` NULL); NULL or empty lists give no row.
    """
    return calendar.distinct().select(
        "ticker", "cal_key", F.posexplode("raw_values").alias("elem_pos", "raw_value")
    ).withColumn("elem_pos", F.col("elem_pos").cast("int"))


def calendar_keyed(calendar: DataFrame) -> DataFrame:
    """Elements of the six known keys with their key rank; NULL elements dropped."""
    el = calendar_elements(calendar).where(
        F.col("cal_key").isin(*KNOWN_KEYS) & F.col("raw_value").isNotNull()
    )
    return el.select(
        "ticker", "cal_key", key_rank(F.col("cal_key")).alias("key_rank"), "elem_pos", "raw_value"
    )


def normalize_event_times(calendar: DataFrame) -> DataFrame:
    """Elements of any key that parse as ISO dates, with their UTC instant."""
    el = calendar_elements(calendar).withColumn("event_ts", parse_iso_utc(F.col("raw_value")))
    return el.where(F.col("event_ts").isNotNull()).select(
        "ticker", "cal_key", "elem_pos", "raw_value", "event_ts"
    )


def calendar_events(calendar: DataFrame) -> DataFrame:
    """Dated elements of the known keys as agenda events (source 'calendar')."""
    keyed = calendar_keyed(calendar).withColumn("event_ts", parse_iso_utc(F.col("raw_value")))
    return keyed.where(F.col("event_ts").isNotNull()).select(
        "ticker",
        "cal_key",
        "key_rank",
        "elem_pos",
        "event_ts",
        key_label(F.col("cal_key")).alias("event"),
        F.lit(CALENDAR).alias("source"),
    )


def calendar_rejects(calendar: DataFrame) -> DataFrame:
    """Calendar values the agenda cannot use, each with the reason it is dropped."""
    rows = calendar.distinct()
    empty = rows.where(F.col("raw_values").isNull() | (F.size("raw_values") == 0)).select(
        "ticker",
        "cal_key",
        F.lit(None).cast("int").alias("elem_pos"),
        F.lit(None).cast("string").alias("raw_value"),
        F.lit("no_values").alias("reason"),
    )
    el = calendar_elements(rows)
    known = F.col("cal_key").isin(*KNOWN_KEYS)
    reason = (
        F.when(~known, F.lit("unknown_key"))
        .when(F.col("raw_value").isNull(), F.lit("null_value"))
        .when(parse_iso_utc(F.col("raw_value")).isNull(), F.lit("not_a_date"))
    )
    bad = el.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return bad.select("ticker", "cal_key", "elem_pos", "raw_value", "reason").unionByName(empty)


def has_estimate(eps: Column) -> Column:
    return eps.isNotNull() & ~F.isnan(eps) & (eps != F.lit(0.0))


def earnings_events(earnings: DataFrame) -> DataFrame:
    """One event per announcement; ``  (EPS est. 1.23)`` is appended when an estimate exists."""
    label = F.when(
        has_estimate(F.col("eps_estimate")),
        F.concat(
            F.lit(EARNINGS_LABEL + "  (EPS est. "),
            F.format_string("%.2f", F.col("eps_estimate")),
            F.lit(")"),
        ),
    ).otherwise(F.lit(EARNINGS_LABEL))
    return earnings.select(
        "ticker",
        "pos",
        "event_ts",
        F.coalesce(F.col("tz"), F.lit("UTC")).alias("tz"),
        label.alias("event"),
        F.lit(EARNINGS).alias("source"),
    )


def union_events(calendar: DataFrame, earnings: DataFrame) -> DataFrame:
    """All calendar and earnings events tagged by source, before any filtering.

    Columns: ticker, source, pos, event_ts, tz, event, plus ``_order``, the tie
    order within a source (key rank then element for the calendar, list
    position for earnings).
    """
    cal = calendar_events(calendar).select(
        "ticker",
        "source",
        (F.col("key_rank") * KEY_POS_STRIDE + F.col("elem_pos")).cast("bigint").alias("pos"),
        "event_ts",
        F.lit("UTC").alias("tz"),
        "event",
        F.struct(F.col("key_rank").cast("bigint").alias("a"), F.col("elem_pos").cast("bigint").alias("b")).alias("_order"),
    )
    ern = earnings_events(earnings).select(
        "ticker",
        "source",
        "pos",
        "event_ts",
        "tz",
        "event",
        F.struct(F.col("pos").alias("a"), F.lit(0).cast("bigint").alias("b")).alias("_order"),
    )
    return cal.unionByName(ern)


def horizon_bounds(as_of: dt.datetime, days: int) -> tuple[dt.datetime, dt.datetime]:
    today = utc_midnight(as_of)
    return today, today + dt.timedelta(days=days)


def events_in_horizon(events: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Events from today's UTC midnight through the midnight ``days`` later, inclusive."""
    lo, hi = horizon_bounds(as_of, days)
    return events.where(F.col("event_ts").between(ts_literal(lo), ts_literal(hi)))


def dedup_events(events: DataFrame) -> DataFrame:
    """One event per ticker, local day and 30-code-point label prefix.

    The earliest wins; on equal instants the calendar beats earnings, then the
    smaller position.  A min over a struct is a partial aggregate.
    """
    src_rank = F.when(F.col("source") == F.lit(CALENDAR), 0).otherwise(1)
    keyed = events.select(
        "ticker",
        local_date(F.col("event_ts"), F.col("tz")).alias("event_date"),
        F.substring(F.col("event"), 1, LABEL_PREFIX_LEN).alias("label_prefix"),
        F.struct(
            F.col("event_ts").alias("event_ts"),
            src_rank.alias("src"),
            F.col("_order").alias("order"),
            F.col("pos").alias("pos"),
            F.col("event").alias("event"),
            F.col("source").alias("source"),
            F.col("tz").alias("tz"),
        ).alias("_e"),
    )
    best = keyed.groupBy("ticker", "event_date", "label_prefix").agg(F.min("_e").alias("_b"))
    return best.select(
        "ticker",
        "event_date",
        "label_prefix",
        F.col("_b.event_ts").alias("event_ts"),
        F.col("_b.event").alias("event"),
        F.col("_b.source").alias("source"),
        F.col("_b.pos").alias("pos"),
        F.col("_b.tz").alias("tz"),
        F.col("_b.src").alias("_src"),
        F.col("_b.order").alias("_order"),
    )


def upcoming_events(
    calendar: DataFrame, earnings: DataFrame, as_of: dt.datetime, days: int
) -> DataFrame:
    """Merged, de-duplicated agenda with ``seq`` from 1 per ticker in time order."""
    return numbered_agenda(union_events(calendar, earnings), as_of, days)


def numbered_agenda(events: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """The events of the next ``days``, de-duplicated and numbered per ticker in time order.

    ``events`` has the columns of ``union_events``; at equal times the calendar
    comes before earnings, then ``_order`` decides.
    """
    kept = dedup_events(events_in_horizon(events, as_of, days))
    w = Window.partitionBy("ticker").orderBy("event_ts", "_src", "_order")
    return kept.select(
        "ticker",
        F.row_number().over(w).cast("int").alias("seq"),
        "event_ts",
        "event_date",
        "event",
        "source",
        "tz",
    )


def countdown(agenda: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add days_off, badge, bucket and display_date to agenda rows."""
    today = utc_midnight(as_of).date()
    days_off = F.datediff(F.col("event_date"), F.lit(today)).cast("int")
    badge = F.when(days_off == 0, F.lit("TODAY")).otherwise(
        F.concat(F.lit("in "), days_off.cast("string"), F.lit("d"))
    )
    bucket = (
        F.when(days_off == 0, F.lit("today"))
        .when(days_off <= 7, F.lit("week"))
        .when(days_off <= 30, F.lit("month"))
        .otherwise(F.lit("later"))
    )
    return agenda.withColumn("days_off", days_off).withColumn("badge", badge).withColumn(
        "bucket", bucket
    ).withColumn("display_date", F.date_format(F.col("event_date"), "dd MMM yyyy"))


def no_events_message(days: int) -> str:
    return f"No scheduled events found for the next {days} days."


def agenda_report(
    watched: DataFrame,
    names: DataFrame,
    agenda: DataFrame,
    as_of: dt.datetime,
    days: int,
) -> DataFrame:
    """Named agenda with countdown per watched ticker; one placeholder row when it has none.

    ``watched`` holds distinct tickers; ``names`` maps ticker to company_name.
    """
    rows = countdown(agenda, as_of).select(
        "ticker", "seq", "display_date", "event", "badge", "bucket"
    )
    joined = watched.join(names, "ticker", "left").join(rows, "ticker", "left")
    return joined.select(
        "ticker",
        F.coalesce(F.col("company_name"), F.col("ticker")).alias("company_name"),
        "seq",
        "display_date",
        "event",
        "badge",
        "bucket",
        F.when(F.col("seq").isNull(), F.lit(no_events_message(days))).alias("message"),
    )


def order_events(watchlist: DataFrame, agenda: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Agenda events per watchlist, tickers in list order (first place wins).

    A place belongs to one ticker of a list.  Lists with more than ``hot_rows``
    entries are numbered in parts, spread over several tasks.
    """
    firsts = watchlist.groupBy("watchlist_id", "ticker").agg(F.min("pos").alias("_first"))
    numbered = ordered_windows(
        firsts, lambda frame, w: frame, lookback=0, key="watchlist_id", order="_first", hot_rows=hot_rows, sizing=watchlist
    )
    ranked = numbered.withColumn("list_rank", (F.col("seq_pos") + 1).cast("int"))
    return ranked.join(agenda, "ticker").select(
        "watchlist_id", "list_rank", "ticker", "seq", "event_ts", "event"
    )


def earnings_reaction(earnings: DataFrame, bars: DataFrame) -> DataFrame:
    """Change of the close across each announcement that has a usable bar on both sides.

    Daily bars are stamped when their day starts, so the bar before is the last
    one at least 24 hours older than the announcement, and the bar after the
    first one later than it.

    Bars shrink to the first and the last of each ticker and UTC day by a partial
    aggregate; only a day that holds an announcement, or the instant 24 hours
    before one, is cut there.  Announcements meet those rows in one pass over time.
    """
    limit = F.col("event_ts") - F.expr("INTERVAL 24 HOURS")
    cuts = earnings.where(F.col("event_ts").isNotNull()).select("ticker", F.explode(F.array("event_ts", limit)).alias("at")).distinct()
    in_day = cuts.groupBy("ticker", utc_date(F.col("at")).alias("day")).agg(F.collect_list("at").alias("cuts"))
    usable = reduce_bars(bars).where("close is not null").select("ticker", "bar_ts", "close", utc_date(F.col("bar_ts")).alias("day"))
    part = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<timestamp>")), lambda cut: cut < F.col("bar_ts")))
    bar = F.struct("bar_ts", "close")
    ends = usable.join(broadcast_if_small(in_day), ["ticker", "day"], "left").groupBy("ticker", "day", part.alias("part")).agg(
        F.min(bar).alias("first"), F.max(bar).alias("last")
    )
    # At equal times bars come first: a bar at the limit is before, one at the announcement not after.
    rows = ends.select("ticker", F.col("first.bar_ts").alias("at"), F.lit(False).alias("is_cut"), "first", "last")
    rows = rows.unionByName(cuts.withColumn("is_cut", F.lit(True)), allowMissingColumns=True)
    forth = Window.partitionBy("ticker").orderBy("at", "is_cut").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("ticker").orderBy(F.desc("at"), F.desc("is_cut")).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select(
        "ticker",
        "at",
        "is_cut",
        F.last("last", ignorenulls=True).over(forth).alias("before"),
        F.last("first", ignorenulls=True).over(back).alias("after"),
    ).where("is_cut")
    placed = earnings.withColumn("at", limit).join(found.select("ticker", "at", "before"), ["ticker", "at"])
    placed = placed.withColumn("at", F.col("event_ts")).join(found.select("ticker", "at", "after"), ["ticker", "at"])
    start, end = F.col("before.close"), F.col("after.close")
    return placed.where("before is not null and after is not null").select(
        "ticker",
        "pos",
        "event_ts",
        F.col("before.bar_ts").alias("before_ts"),
        start.alias("before_close"),
        F.col("after.bar_ts").alias("after_ts"),
        end.alias("after_close"),
        (100 * (end - start) / F.when(start != 0, start)).alias("move_pct"),
        F.when(~F.isnan("surprise_pct"), F.col("surprise_pct")).alias("surprise_pct"),
    )


def earnings_clean(earnings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Earnings rows with local dates, usable estimates and repeated instants counted.

    The count per (ticker, event_ts) is a partial aggregate joined back to the
    rows, so a key with very many rows is counted on the map side and its rows
    can be split over several join tasks; a window would put them all in one.
    """
    tz = F.coalesce(F.col("tz"), F.lit("UTC"))

    def nan_null(c: str) -> Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))

    counts = earnings.groupBy("ticker", "event_ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_same_instant")
    )
    counts = counts.select(
        F.col("ticker").alias("_c_ticker"), F.col("event_ts").alias("_c_event_ts"), "n_same_instant"
    )
    joined = earnings.join(
        counts,
        earnings["ticker"].eqNullSafe(counts["_c_ticker"])
        & earnings["event_ts"].eqNullSafe(counts["_c_event_ts"]),
    )
    return joined.select(
        "ticker",
        "pos",
        "event_ts",
        tz.alias("tz"),
        local_date(F.col("event_ts"), tz).alias("local_date"),
        nan_null("eps_estimate").alias("eps_estimate"),
        nan_null("reported_eps").alias("reported_eps"),
        nan_null("surprise_pct").alias("surprise_pct"),
        has_estimate(F.col("eps_estimate")).alias("has_estimate"),
        "n_same_instant",
        (F.col("event_ts") < ts_literal(as_of)).alias("is_past"),
    )
