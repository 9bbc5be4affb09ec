"""Wide provider frames: periods and event kinds from column names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators.wide_frames import calendar_values, period_of, statement_values, wide_calendar_agenda
from tickwise.plans.pipelines import load_wide_statements

UTC = dt.timezone.utc


@pytest.mark.parametrize("name", ["TTM", "", "2024/06/30", "2024-02-30", "2024-06-30T00:00", "2024-06-30 24:00:00", " 2024-06-30", "2024-06-30x"])
def test_names_that_are_no_dates(name):
    assert period_of(name) is None


def test_values_of_a_frame_with_odd_column_names(spark, tmp_path):
    names = ["2024-06-30", "TTM", "", "2024-06-30 00:00:00", "a.b`c", "2023-12-31 16:30:00", "2024/03/31"]
    nan, inf = float("nan"), float("inf")
    rows = [("A", "Revenue", 1.0, 2.0, 3.0, 4.0, 5.0, nan, 6.0), ("A", "EPS", None, 1.0, 1.0, inf, 1.0, -7.5, 1.0), ("B", "EPS", *[None] * 7)]
    frame = spark.createDataFrame(rows, "ticker string, line_item string, " + ", ".join(f"c{i} double" for i in range(7)))
    frame = frame.toDF("ticker", "line_item", *names)
    long = load_wide_statements({"income_stmt": frame, "financials": frame.select("ticker", "line_item", "TTM")}, f"{tmp_path}/values")
    got = {(r.ticker, r.statement, r.line_item, r.period_header, r.period_end.astimezone(UTC), r.value) for r in long.collect()}
    june = dt.datetime(2024, 6, 30, tzinfo=UTC)
    assert got == {
        ("A", "income_stmt", "Revenue", "2024-06-30", june, 1.0),
        ("A", "income_stmt", "Revenue", "2024-06-30 00:00:00", june, 4.0),
        ("A", "income_stmt", "EPS", "2023-12-31 16:30:00", dt.datetime(2023, 12, 31, 16, 30, tzinfo=UTC), -7.5),
    }


def test_frame_with_thousands_of_columns(spark):
    days = [(dt.date(2010, 1, 1) + dt.timedelta(days=n)).isoformat() for n in range(3000)]
    frame = spark.range(5).select(
        F.concat(F.lit("T"), "id").alias("ticker"), F.lit("EPS").alias("line_item"), *[F.when(F.col("id") == n % 7, F.lit(float(n))).alias(d) for n, d in enumerate(days)]
    )
    got = {(r.ticker, r.period_header, r.value) for r in statement_values(frame, "financials").collect()}
    assert got == {(f"T{n % 7}", d, float(n)) for n, d in enumerate(days) if n % 7 < 5}


def test_agenda_of_a_wide_calendar(spark):
    rows = [("A", 0, "2024-05-02", "1.25", "2024-05-01 09:00:00"), ("A", 1, "2024-05-02", "n/a", None), ("A", 0, "2023-05-02", None, "2024-09-01")]
    calendar = spark.createDataFrame(rows, "ticker string, row_pos int, `Dividend Date` string, `EPS.High` string, Split string")
    assert calendar_values(calendar).count() == 5
    earnings = spark.createDataFrame(
        [("A", 3, dt.datetime(2024, 5, 2, tzinfo=UTC), "UTC", 1.5)], "ticker string, pos bigint, event_ts timestamp, tz string, eps_estimate double"
    )
    agenda = wide_calendar_agenda(calendar, earnings, dt.datetime(2024, 4, 30, 12, tzinfo=UTC), 30).orderBy("seq").collect()
    assert [(r.seq, r.event, r.source) for r in agenda] == [
        (1, "📅 Split", "calendar"),
        (2, "📅 Dividend Date", "calendar"),
        (3, "📊 Earnings Release  (EPS est. 1.50)", "earnings_dates"),
    ]
