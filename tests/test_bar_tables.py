"""Hand-worked cases of the tables derived from bars."""

import datetime as dt
import tempfile
from tickwise.operators.events import earnings_reaction
from tickwise.plans import bar_tables

BARS = (
    "ticker string, bar_ts timestamp, open double, high double, low double, close double, "
    "volume long, tz string, ingested_ts timestamp"
)


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def bar(when, close, volume=1, tz=None, seen=None, ticker="A"):
    return (ticker, when, close, close, close, close, volume, tz, seen or when)


def test_year_range_counts_calendar_months(spark):
    nan = float("nan")
    rows = [
        bar(at(2024, 2, 28), 1.0),  # 12 months before the last day, which counts
        bar(at(2024, 2, 29), 10.0),
        bar(at(2024, 5, 1), 30.0),
        bar(at(2024, 6, 1), 30.0),
        bar(at(2024, 7, 1), nan),
        bar(at(2025, 2, 28), 5.0),
        bar(at(2025, 2, 28), 15.0, seen=at(2025, 3, 2)),  # restated
    ]
    (row,) = bar_tables.year_range(spark.createDataFrame(rows[1:], BARS), at(2025, 2, 28)).collect()
    assert (row.first_close, row.last_close, row.change_pct) == (10.0, 15.0, 50.0)
    assert (row.high_close, row.high_ts.month, row.low_close) == (30.0, 5, 10.0)
    (row,) = bar_tables.year_range(spark.createDataFrame(rows, BARS), at(2025, 2, 28)).collect()
    assert row.first_close == 1.0


def test_reaction_leaves_out_the_day_of_the_announcement(spark):
    days = [bar(at(2024, 5, day), close) for day, close in ((1, 8.0), (2, 10.0), (3, 99.0), (4, None), (5, 15.0))]
    told = [
        ("A", 0, at(2024, 5, 3, 7), float("nan")),
        ("A", 1, at(2024, 5, 3, 7), 2.5),  # the same instant again
        ("A", 2, at(2024, 5, 1, 7), 1.0),  # no bar before
        ("A", 3, at(2024, 5, 5), 1.0),  # no bar after
        ("B", 0, at(2024, 5, 3), 1.0),
    ]
    earnings = spark.createDataFrame(told, "ticker string, pos long, event_ts timestamp, surprise_pct double")
    got = earnings_reaction(earnings, spark.createDataFrame(days, BARS)).orderBy("pos").collect()
    assert [(r.pos, r.before_close, r.after_close, r.move_pct, r.surprise_pct) for r in got] == [
        (0, 10.0, 15.0, 50.0, None),
        (1, 10.0, 15.0, 50.0, 2.5),
    ]


def test_daily_rollup_uses_the_exchange_day(spark):
    rows = [
        bar(at(2024, 1, 1, 22), 1.0, 5, "Europe/Paris"),  # still 1 January in Paris
        bar(at(2024, 1, 1, 23), 3.0, None, "Europe/Paris"),  # 2 January
        bar(at(2024, 1, 2, 9), 4.0, 7, "Europe/Paris"),
        bar(at(2024, 1, 2, 10), None, 2, "Europe/Paris"),
    ]
    got = bar_tables.daily_rollup(spark.createDataFrame(rows, BARS)).orderBy("trade_date").collect()
    assert [tuple(r)[2:] for r in got] == [(1.0, 1.0, 1.0, 1.0, 5, 1), (3.0, 4.0, 3.0, 4.0, 9, 3)]


def test_ticker_stats_divide_a_ticker_evenly(spark):
    rows = [bar(at(2024, 1, 1) + dt.timedelta(hours=i % 900), 1.0) for i in range(1800)]
    (row,) = bar_tables.ticker_stats(spark.createDataFrame(rows, BARS)).collect()
    assert (row.n_rows, row.n_bars, len(row.percentiles)) == (1800, 900, 99)
    hours = [(x - row.first_bar_ts).total_seconds() / 3600 for x in row.percentiles]
    assert all(abs(hour - 9 * p) <= 2 for p, hour in enumerate(hours, 1))


def test_daily_bars_do_not_depend_on_the_session_zone(spark):
    from tickwise.plans.bar_tables import daily_rollup

    row = ("A", dt.datetime(2024, 1, 2, 3, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 1, "UTC", dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))
    bars = spark.createDataFrame([row], BARS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert daily_rollup(bars).first().trade_date == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ticker_stats_sketch_tickers_not_bars(spark):
    rows = [bar(at(2024, 5, 1), 1.0), bar(at(2024, 5, 1), 2.0), bar(at(2024, 5, 2), None), bar(at(2024, 5, 3), 1.0, ticker=None)]
    bars = spark.createDataFrame(rows, BARS)
    stats = bar_tables.ticker_stats(bars)
    found = {r.ticker: (r.n_rows, r.n_bars, len(r.percentiles)) for r in stats.collect()}
    assert found == {"A": (3, 2, 99), None: (1, 1, 99)}
    # No step that groups by bar carries percentiles.
    plan = stats._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "Aggregate(" in line and "percentile_approx" in line]
    assert sketches and not any("bar_ts" in line.partition("keys=[")[2].partition("]")[0] for line in sketches)
