"""Window choice by year, watchlist values, the indicator refresh and trailing figures, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from frames import data_dir, spark_rows
from tickwise.config import SignalConfig
from tickwise.operators import statements
from tickwise.plans import performance, pipelines, refresh, reports
from tickwise.sources.readers import Tables
from tickwise.sources.schemas import BAR_UPDATES, STATEMENT_CELLS

UTC = dt.timezone.utc
BARS = "ticker string, bar_ts timestamp, close double, ingested_ts timestamp"


def day(n, hours=0):
    return dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(days=n, hours=hours)


def test_window_choice_ignores_later_years_and_survives_splitting(spark):
    draw = random.Random(4)
    rows = [(t, day(12 * i), float(draw.choice([1, 2, 3, 4, 5])) if draw.random() > 0.05 else None, day(12 * i, 1)) for t in "AB" for i in range(110)]
    bars = spark.createDataFrame(rows, BARS)
    cfg = SignalConfig(short=1, long=3)

    def chosen(frame, **options):
        return spark_rows(performance.window_walk_forward(frame, (1, 2), (3, 4), cfg, **options))

    whole = chosen(bars)
    assert {r[1] for r in whole} == {2023, 2024, 2025} and len({r[2:4] for r in whole}) > 1
    assert chosen(bars, hot_rows=20) == whole
    assert chosen(bars.where("year(bar_ts) < 2025")) == [r for r in whole if r[1] < 2025]
    with pytest.raises(ValueError):
        performance.window_walk_forward(bars, (1,), (4,), cfg)


def test_watchlist_values_by_hand(spark):
    # A is bought at 4 on day 2 and sold at 3 on day 4.  B has no close until day 3.  C never has one.
    rows = [("A", day(i, 12), c, day(i, 13)) for i, c in enumerate([3.0, 2.0, 4.0, 6.0, 3.0])]
    rows += [("B", day(1), None, day(1)), ("B", day(3), 5.0, day(3)), ("B", day(5), 10.0, day(5)), ("C", day(1), None, day(1))]
    added = [(1, "A", day(2, 18)), (1, "A", day(4)), (1, "B", day(0)), (1, "C", day(0)), (2, "A", day(2, 6)), (3, "A", day(9)), (3, "Z", day(0))]
    watchlist = spark.createDataFrame(added, "watchlist_id long, ticker string, added_ts timestamp")
    found = performance.watchlist_track_record(spark.createDataFrame(rows, BARS), watchlist, SignalConfig(short=1, long=2))
    got = {(r.watchlist_id, (r.value_date - dt.date(2022, 1, 1)).days): tuple(round(v, 9) for v in r[2:]) for r in found.collect()}
    assert got == {
        (1, 1): (1.0, 1.0, 1.0),
        (1, 3): (1.25, 1.25, 1.25),  # A has risen from 4 to 6
        (1, 4): (0.875, 0.875, 1.25),  # A was sold at 3
        (1, 5): (0.875, 1.375, 1.25),  # B doubled without a signal
        (2, 2): (1.0, 2.0, 1.0),  # bought at that day's close; holding counts from 2
        (2, 3): (1.5, 3.0, 1.5),
        (2, 4): (0.75, 1.5, 1.5),
    }


def test_refresh_gives_the_history_over_merged_bars_and_is_repeatable(spark, tmp_path):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    merged = reports.bars_merge_feed_job(spark, root).select("ticker", "bar_ts", "close", F.lit(day(0)).alias("ingested_ts"))
    want = spark_rows(refresh.indicator_history(merged))
    assert spark_rows(pipelines.refresh_indicators(spark, root, str(tmp_path))) == want
    versions = sorted(p.name for p in (tmp_path / "indicator_history").iterdir())
    assert spark_rows(pipelines.refresh_indicators(spark, root, str(tmp_path))) == want
    assert sorted(p.name for p in (tmp_path / "indicator_history").iterdir()) == versions
    plain = spark_rows(refresh.changed_indicators(t.bars, t.bar_updates))
    assert spark_rows(refresh.changed_indicators(t.bars, t.bar_updates, hot_rows=900)) == plain


def test_feed_that_repeats_known_closes_changes_nothing(spark):
    cfg = SignalConfig(short=1, long=2, extra=(3,))
    bars = spark.createDataFrame([("A", day(i), float(i % 4), day(i)) for i in range(12)], BARS)

    def changed(*updates):
        found = refresh.changed_indicators(bars, spark.createDataFrame(updates, BAR_UPDATES), cfg)
        return {((r.bar_ts.astimezone(UTC) - day(0)).days, r.is_new) for r in found.collect()}

    assert changed(("A", day(5), 0, 1.0, day(20)), ("A", day(6), 0, 2.0000000001, day(20))) == set()
    # One corrected close reaches as many later bars as the widest window holds; a new bar is new even without a close.
    assert changed(("A", day(5), 0, 1.5, day(20)), ("A", day(12), 0, None, day(20))) == {(5, False), (6, False), (7, False), (12, True)}


def test_trailing_figures_need_four_quarters_within_a_year(spark):
    ends = ["2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31"]
    rows = [("A", "quarterly_financials", e, "Total Revenue", 10.0 * i) for i, e in enumerate(["2024-03-31", *ends, "2025-09-30"])]
    rows += [("A", "quarterly_income_stmt", e, "Total Revenue", 999.0) for e in ends]  # the first feed counts
    rows += [("A", "quarterly_income_stmt", e, "Diluted EPS", -1.0) for e in ends]
    rows += [("A", "quarterly_income_stmt", e, "Net Income", 5.0) for e in ends[1:]] + [("A", "financials", ends[0], "Net Income", 5.0)]
    rows += [("B", "quarterly_financials", e, "Total Revenue", 1.0) for e in ["2023-12-31", *ends[1:]]]
    rows += [("C", "quarterly_financials", "TTM", "Total Revenue", 1.0), ("C", "quarterly_financials", ends[0], "Total Revenue", float("nan"))]
    cells = spark.createDataFrame(rows, STATEMENT_CELLS)
    got = {r.ticker: tuple(r)[1:] for r in statements.trailing_figures(cells, dt.datetime(2025, 7, 1, tzinfo=UTC)).collect()}
    last = dt.date(2025, 3, 31)
    assert got == {"A": (last, 100.0, None, -4.0), "B": (last, None, None, None)}
    bars = spark.createDataFrame([("A", day(0), 8.0, day(0))], BARS)
    priced = {r.ticker: (r.price, r.pe_ratio) for r in reports.trailing_fundamentals(cells, bars).collect()}
    assert priced == {"A": (8.0, None), "B": (None, None)}


def test_days_before_the_first_addition_count_as_one(spark, monkeypatch):
    bars = spark.createDataFrame([("A", day(i), float(2 + i % 5), day(i)) for i in range(60)], BARS)
    watchlist = spark.createDataFrame([(1, "A", day(55, 1)), (2, "A", day(57))], "watchlist_id long, ticker string, added_ts timestamp")
    kept, plain = [], performance._days
    monkeypatch.setattr(performance, "_days", lambda *tables: kept.append(plain(*tables)) or kept[-1])
    found = performance.watchlist_track_record(bars, watchlist, SignalConfig(short=1, long=2)).collect()
    assert {(r.watchlist_id, (r.value_date - dt.date(2022, 1, 1)).days) for r in found} == {(1, 56), (1, 57), (1, 58), (1, 59), (2, 58), (2, 59)}
    assert kept[0].count() == 6
