"""The dashboard table is a union of parts; each part must equal the query it is built from."""

import os

import pytest

from frames import data_dir, diff, duck, duck_rows, spark_rows
from tickwise.plans import reports
from tickwise.plans.reports_sql import CHART_SERIES, MISSING_TICKERS, TICKER_DIRECTORY
from tickwise.plans.scan_sql import TICKER_SUMMARY

WATCHED = "SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_parts_equal_their_queries(spark, folder):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no table folder {root}")
    con = duck(root)
    dash = reports.dashboard_data_job(spark, root).cache()
    assert dash.columns == ["ticker", "part", "series", "bar_ts", "value", "text", "is_default"]
    assert {r.part for r in dash.select("part").distinct().collect()} <= {"picker", "headline", "series", "missing"}

    def part(name, *cols):
        return spark_rows(dash.where(dash.part == name).select(*cols))

    got = part("series", "ticker", "series", "bar_ts", "value", "is_default")
    want = duck_rows(
        con,
        f"SELECT ticker, series, bar_ts, value, is_default FROM ({CHART_SERIES}) AS c "
        f"WHERE ticker IN ({WATCHED})",
    )
    assert got == want, diff(got, want)

    got = part("headline", "ticker", "text")
    want = duck_rows(con, f"SELECT ticker, headline FROM ({TICKER_SUMMARY}) AS s")
    assert got == want, diff(got, want)

    got = part("picker", "ticker", "text")
    want = duck_rows(
        con, f"SELECT ticker, short_label || chr(9) || option_label FROM ({TICKER_DIRECTORY}) AS d"
    )
    assert got == want, diff(got, want)

    got = part("missing", "ticker", "text")
    want = duck_rows(con, f"SELECT DISTINCT ticker, 'no price data' FROM ({MISSING_TICKERS}) AS m")
    assert got == want, diff(got, want)
    dash.unpersist()
