"""Hand-worked statement-alignment, agenda, name and news cases."""

import datetime as dt

from tickwise.operators import events as ev
from tickwise.operators import news as nw
from tickwise.operators import statements as st
from tickwise.operators import watchlists as wl
from tickwise.operators.bars import reduce_bars
from tickwise.sources import schemas

UTC = dt.timezone.utc


def bars_at(spark, hour_offset):
    """Thursday 06-27 (10), Friday 06-28 (11) and Monday 07-01 (12), stamped at local midnight."""
    rows = []
    for day, close in ((27, 10.0), (28, 11.0), (31, 12.0)):
        base = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(days=day - 1)
        ts = base + dt.timedelta(hours=hour_offset)
        rows.append(("T", ts, close, close, close, close, 1, "UTC", ts))
    return reduce_bars(spark.createDataFrame(rows, schemas.BARS))


def cells(spark, headers, statement="quarterly_financials"):
    rows = [("T", statement, h, "Total Revenue", 1.0) for h in headers]
    return spark.createDataFrame(rows, schemas.STATEMENT_CELLS)


def markers(spark, bars, headers, statements=("quarterly_financials",)):
    c = None
    for s in statements:
        part = cells(spark, headers, s)
        c = part if c is None else c.unionByName(part)
    out = st.earnings_markers(c, bars).orderBy("period_end").collect()
    return [(r.bar_ts.day, r.price, r.statement) for r in out]


def test_exact_match_and_saturday(spark):
    bars = bars_at(spark, 0)
    assert markers(spark, bars, ["2024-06-28"]) == [(28, 11.0, "quarterly_financials")]
    assert markers(spark, bars, ["2024-06-29"]) == [(1, 12.0, "quarterly_financials")]


def test_out_of_range_periods_dropped_but_asof_alone_places_them(spark):
    bars = bars_at(spark, 0)
    assert markers(spark, bars, ["2024-06-26", "2024-07-02"]) == []
    periods = st.statement_periods(cells(spark, ["2024-06-26", "2024-07-02"]))
    placed = st.asof_forward(periods, bars, keys=["statement", "period_end"]).orderBy("period_end").collect()
    assert [r.price for r in placed] == [10.0, 12.0]


def test_same_date_in_four_feeds_gives_first_feed(spark):
    bars = bars_at(spark, 0)
    got = markers(spark, bars, ["2024-06-30"], statements=st.FEEDS)
    assert got == [(1, 12.0, "quarterly_financials")]


def test_paris_and_new_york_bars(spark):
    paris = bars_at(spark, -2)  # local midnight in summer is 22:00 UTC the day before
    assert markers(spark, paris, ["2024-06-28"]) == [(30, 12.0, "quarterly_financials")]
    assert markers(spark, paris, ["2024-07-01"]) == []
    new_york = bars_at(spark, 4)
    assert markers(spark, new_york, ["2024-06-27"]) == []


def test_header_parsing(spark):
    heads = ["2024-06-28", "2024-06-28 00:00:00", "2024/06/28", "TTM", "", "2024-02-30", "2024-06-28 16:30:00"]
    got = st.statement_periods(cells(spark, heads)).orderBy("period_end").collect()
    assert [r.period_end.astimezone(UTC) for r in got] == [
        dt.datetime(2024, 6, 28, tzinfo=UTC),
        dt.datetime(2024, 6, 28, 16, 30, tzinfo=UTC),
    ]
    assert got[0].n_cells == 2


def test_off_midnight_period_uses_same_day_later_bar(spark):
    rows = []
    for h, c in ((1, 1.0), (12, 2.0), (30, 3.0)):
        ts = dt.datetime(2024, 6, 28, tzinfo=UTC) + dt.timedelta(hours=h)
        rows.append(("T", ts, c, c, c, c, 1, "UTC", ts))
    bars = reduce_bars(spark.createDataFrame(rows, schemas.BARS))
    periods = st.statement_periods(cells(spark, ["2024-06-28 06:00:00"]))
    got = st.asof_forward(periods, bars, keys=["statement", "period_end"]).collect()
    assert [(r.bar_ts.astimezone(UTC).hour, r.price) for r in got] == [(12, 2.0)]


AS_OF = dt.datetime(2024, 1, 1, 15, 0, tzinfo=UTC)


def calendar(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_CALENDAR)


def earnings(spark, rows):
    return spark.createDataFrame(rows, schemas.EARNINGS_DATES)


def agenda(spark, cal_rows, ern_rows, days=91):
    a = ev.upcoming_events(calendar(spark, cal_rows), earnings(spark, ern_rows), AS_OF, days)
    return ev.countdown(a, AS_OF).orderBy("ticker", "seq").collect()


def test_countdown_buckets_and_horizon(spark):
    dates = ["2024-01-01 09:00:00", "2024-01-08", "2024-01-09", "2024-01-31", "2024-02-01", "2024-04-01", "2024-04-01 09:00:00"]
    rows = [("T", "Dividend Date", dates)]
    got = agenda(spark, rows, [])
    assert [(r.badge, r.bucket) for r in got] == [
        ("TODAY", "today"), ("in 7d", "week"), ("in 8d", "month"), ("in 30d", "month"),
        ("in 31d", "later"), ("in 91d", "later"),
    ]


def test_west_of_utc_event_counts_back_a_day(spark):
    ts = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)  # 2023-12-31 20:00 in New York
    got = agenda(spark, [], [("T", 0, ts, "America/New_York", None, None, None)])
    assert [(r.badge, r.bucket) for r in got] == [("in -1d", "week")]


def test_unusable_calendar_values_are_dropped(spark):
    rows = [
        ("T", "Earnings Date", [None, "n/a", "1.25", "2024"]),
        ("T", "Revenue High", ["2024-01-10"]),
        ("T", "Earnings High", ["2024-01-10"]),
    ]
    got = agenda(spark, rows, [])
    assert [r.event for r in got] == ["📌 Earnings High"]
    rejects = ev.calendar_rejects(calendar(spark, rows)).collect()
    assert sorted(r.reason for r in rejects) == ["not_a_date", "not_a_date", "not_a_date", "null_value", "unknown_key"]


def test_eps_labels_and_dedup(spark):
    day = dt.datetime(2024, 1, 10, tzinfo=UTC)
    cal = [("A", "Earnings Date", ["2024-01-10"]), ("B", "Earnings Date", ["2024-01-10"]), ("C", "Earnings Date", ["2024-01-10"])]
    ern = [
        ("A", 0, day + dt.timedelta(hours=8), "UTC", 1.23, None, None),
        ("B", 0, day, "UTC", 0.0, None, None),
        ("C", 0, day + dt.timedelta(hours=8), "UTC", 1.23, None, None),
        ("C", 1, day + dt.timedelta(hours=17), "UTC", 4.56, None, None),
    ]
    got = {}
    for r in agenda(spark, cal, ern):
        got.setdefault(r.ticker, []).append((r.event, r.source))
    assert got["A"] == [("📊 Earnings Release", "calendar"), ("📊 Earnings Release  (EPS est. 1.23)", "earnings_dates")]
    assert got["B"] == [("📊 Earnings Release", "calendar")]
    assert got["C"] == [("📊 Earnings Release", "calendar"), ("📊 Earnings Release  (EPS est. 1.23)", "earnings_dates")]


def test_agenda_report_placeholder(spark):
    watched = spark.createDataFrame([("T",), ("EMPTY",)], "ticker string")
    names = spark.createDataFrame([("T", "Name T"), ("EMPTY", "EMPTY")], "ticker string, company_name string")
    a = ev.upcoming_events(calendar(spark, [("T", "Dividend Date", ["2024-01-05"])]), earnings(spark, []), AS_OF, 91)
    rows = {r.ticker: r for r in ev.agenda_report(watched, names, a, AS_OF, 91).collect()}
    assert rows["EMPTY"].message == "No scheduled events found for the next 91 days."
    assert rows["EMPTY"].seq is None
    assert rows["T"].event == "💵 Dividend Payment" and rows["T"].message is None


def test_name_labels(spark):
    n20, n21, n33, n34 = "a" * 20, "b" * 21, "c" * 33, "d" * 34
    wl_rows = [(1, i, t, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, t in enumerate(["A", "B", "C", "D", "NOINFO"])]
    inst = [(t, n, "X", "UTC", "EUR", dt.date(2000, 1, 1)) for t, n in zip("ABCD", (n20, n21, n33, n34))]
    bar_rows = [(t, dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, 1, "UTC", dt.datetime(2024, 1, 1, tzinfo=UTC)) for t in ["A", "B", "C", "D", "NOINFO"]]
    d = wl.ticker_directory(
        spark.createDataFrame(wl_rows, schemas.WATCHLIST),
        spark.createDataFrame(inst, schemas.INSTRUMENTS),
        spark.createDataFrame(bar_rows, schemas.BARS),
    )
    got = {r.ticker: (r.short_label, r.option_label) for r in d.collect()}
    assert got["A"][0] == n20 and got["B"][0] == "b" * 17 + "..."
    assert got["C"][1] == n33 + "  (C)" and got["D"][1] == "d" * 30 + "...  (D)"
    assert got["NOINFO"] == ("NOINFO", "NOINFO  (NOINFO)")


def test_news_digest_defaults(spark):
    # Made-up headlines for the test.
    news = spark.createDataFrame(
        [(1, "T", 0, None, "http://x/1", "P", None), (2, "T", 1, "Second", None, "P", None), (3, "T", 2, "Third", "l", "P", None)],
        schemas.NEWS,
    )
    watched = spark.createDataFrame([("T",), ("QUIET",)], "ticker string")
    rows = sorted(nw.news_digest(watched, news).collect(), key=lambda r: (r.ticker, r.rank or 0))
    assert [(r.ticker, r.rank, r.title, r.link, r.note) for r in rows] == [
        ("QUIET", None, None, None, "No recent news found."),
        ("T", 1, "No Title", "http://x/1", None),
        ("T", 2, "Second", "No Link", None),
    ]
    flags = {r.news_id: r.has_title for r in nw.news_clean(
        spark.createDataFrame([(1, "T", 0, "  ", None, None, None), (2, "T", 1, "x", None, None, None)], schemas.NEWS)
    ).collect()}
    assert flags == {1: False, 2: True}


def test_plan_has_no_python_udf_or_cartesian(spark):
    import os

    from tickwise.plans import reports, scan

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (scan.watchlist_scan_job, reports.earnings_markers_job, reports.upcoming_events_job):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_long_watchlist_is_numbered_in_parts(spark):
    from pyspark.sql import functions as F

    from tickwise.operators.events import order_events

    # Made-up lists: one with 3,000 places, of which every tenth repeats the ticker before, and a short one.
    places = spark.range(3000).select(F.lit(1).alias("watchlist_id"), F.col("id").cast("int").alias("pos"))
    ticker = F.concat(F.lit("T"), (F.col("pos") - (F.col("pos") % 10 == 9).cast("int")).cast("string"))
    lists = places.union(places.where("pos < 4").withColumn("watchlist_id", F.lit(2))).withColumn("ticker", ticker)
    agenda = lists.select("ticker").distinct().select("ticker", F.lit(1).alias("seq"), F.lit("x").alias("event_ts"), F.lit("e").alias("event"))
    whole, split = (sorted(map(tuple, order_events(lists, agenda, rows).collect())) for rows in (2_000_000, 500))
    assert whole == split and len(whole) == 2704
    assert [r[2] for r in whole if r[0] == 1] == [f"T{n}" for n in range(3000) if n % 10 != 9]
