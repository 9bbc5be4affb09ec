"""Hand-worked crossover cases with a 2/3 window pair, on both the plain and the split plan."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tickwise.config import SignalConfig
from tickwise.operators.bars import reduce_bars
from tickwise.plans import scan
from tickwise.sources.schemas import BARS

N = None
# name: (closes, regime, regime_change, latest action)
CASES = {
    "cross_up": ([3, 2, 1, 5], [0, 0, 0, 1], [N, 0, 0, 1], "BUY"),
    "cross_down": ([3, 4, 5, 1], [0, 0, 1, 0], [N, 0, 1, -1], "SELL"),
    "too_short": ([1, 2], [0, 0], [N, 0], "HOLD"),
    "exactly_long": ([1, 2, 3], [0, 0, 1], [N, 0, 1], "HOLD"),
    "above_then_tie": ([1, 3, 4, 2], [0, 0, 1, 0], [N, 0, 1, -1], "HOLD"),
    "tie_then_below": ([2, 2, 2, 1], [0, 0, 0, 0], [N, 0, 0, 0], "SELL"),
    "tie_then_above": ([2, 2, 2, 3], [0, 0, 0, 1], [N, 0, 0, 1], "BUY"),
    "gap": ([1, 2, 3, N, 5, 6, 7], [0, 0, 1, 0, 0, 0, 1], [N, 0, 1, -1, 0, 0, 1], "HOLD"),
    "flat": ([0.1, 0.1, 0.1, 0.1], [0, 0, 0, 0], [N, 0, 0, 0], "HOLD"),
}
CFG = SignalConfig(short=2, long=3, extra=())
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bar_rows(ticker, closes, start=T0, tz="UTC"):
    rows = []
    for i, c in enumerate(closes):
        ts = start + dt.timedelta(days=i)
        rows.append((ticker, ts, 1.0, 1.0, 1.0, None if c is None else float(c), 100, tz, ts + dt.timedelta(hours=20)))
    return rows


@pytest.fixture(scope="module")
def case_bars(spark):
    rows = [r for name, (closes, *_rest) in CASES.items() for r in bar_rows(name, closes)]
    return spark.createDataFrame(rows, BARS)


@pytest.mark.parametrize("hot_rows", [2_000_000, 2])
def test_regime_and_change(case_bars, hot_rows):
    sig = scan.signals(case_bars, CFG, hot_rows=hot_rows)
    got = {}
    for r in sig.orderBy("ticker", "bar_ts").collect():
        got.setdefault(r.ticker, ([], []))
        got[r.ticker][0].append(r.regime)
        got[r.ticker][1].append(r.regime_change)
    for name, (_closes, regime, change, _action) in CASES.items():
        assert got[name] == (regime, change), name


def test_latest_action(case_bars):
    got = {r.ticker: r.action for r in scan.latest_decisions(case_bars, CFG).collect()}
    assert got == {name: case[3] for name, case in CASES.items()}


def test_markers_and_actions_differ(case_bars):
    sig = scan.signals(case_bars, CFG)
    rows = {(r.ticker, r.bar_ts.replace(tzinfo=None)): r for r in sig.collect()}
    day = T0.replace(tzinfo=None)
    # End of warm-up: a buy marker without a BUY action.
    r = rows[("exactly_long", day + dt.timedelta(days=2))]
    assert (r.regime_change, r.action) == (1, "HOLD")
    # From a tie to below: a SELL action without a sell marker.
    r = rows[("tie_then_below", day + dt.timedelta(days=3))]
    assert (r.regime_change, r.action) == (0, "SELL")


def test_sma_blank_until_full_and_after_missing(spark):
    df = spark.createDataFrame(bar_rows("T", [1, 2, 3, None, 5, 6, 7, 8]), BARS)
    sig = scan.signals(df, SignalConfig(short=2, long=3, extra=()))
    got = [r.sma_3 for r in sig.orderBy("bar_ts").collect()]
    assert got == [None, None, 2.0, None, None, None, 6.0, 7.0]


def test_dirty_input_is_reduced(spark):
    rows = bar_rows("T", [1, 2, 3, 4])
    rows.append(rows[1])  # an exact repeat
    ts = rows[2][1]
    # A restatement with a later ingestion time replaces close 3 with 30.
    rows.append(("T", ts, 1.0, 1.0, 1.0, 30.0, 100, "UTC", ts + dt.timedelta(days=3)))
    # A NaN close ingested at the same instant as the winner loses to the number.
    rows.append(("T", ts, 1.0, 1.0, 1.0, float("nan"), 100, "UTC", ts + dt.timedelta(days=3)))
    red = {r.bar_ts.replace(tzinfo=None): r.close for r in reduce_bars(spark.createDataFrame(rows, BARS)).collect()}
    assert len(red) == 4
    assert red[ts.astimezone(dt.timezone.utc).replace(tzinfo=None)] == 30.0


def test_long_window_of_one_is_hold(spark):
    df = spark.createDataFrame(bar_rows("T", [5.0]), BARS)
    got = scan.latest_decisions(df, SignalConfig(short=1, long=1, extra=())).collect()
    assert [r.action for r in got] == ["HOLD"]


def test_windows_must_be_positive():
    with pytest.raises(ValueError):
        SignalConfig(short=0, long=3)


def test_split_plan_equals_plain_plan_on_real_bars(spark):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bars = spark.read.schema(BARS).parquet(f"{root}/bars.parquet")
    cols = ["ticker", "bar_ts", "close", "sma_10", "sma_50", "regime", "regime_change", "action", "seq_pos", "seq_last"]
    plain = scan.signals(bars).select(cols)
    split = scan.signals(bars, hot_rows=150).select(cols)
    assert plain.count() == split.count()
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_split_plan_shape(spark):
    rows = [r for i in range(3) for r in bar_rows(f"K{i}", list(range(1, 40)))]
    df = spark.createDataFrame(rows, BARS)
    plan = scan.signals(df, CFG, hot_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    out = scan.signals(df, CFG, hot_rows=10).where(F.col("seq_last")).collect()
    assert sorted(r.seq_pos for r in out) == [38, 38, 38]


def test_split_plan_keeps_odd_rows(spark):
    """Rows without ticker or time, repeats, restatements and unusable closes count as in the plain plan."""
    rows = [r for i in range(3) for r in bar_rows(f"K{i}", list(range(1, 40)))]
    rows += bar_rows("SMALL", [3.0, None, float("nan"), 1.0, 2.0]) + bar_rows(None, list(range(20)))
    rows += rows[:30] + [(*r[:5], 7.5, *r[6:8], r[8] + dt.timedelta(days=1)) for r in rows[5:9]]
    rows += [(ticker, None, *r[2:]) for ticker, r in zip(["K0", "SMALL", None], rows)]
    df = spark.createDataFrame(rows, BARS)
    plain, split = scan.signals(df, CFG), scan.signals(df, CFG, hot_rows=10)
    assert sorted(split.collect(), key=repr) == sorted(plain.select(split.columns).collect(), key=repr)
    none = df.where("false")
    assert scan.signals(none, CFG, hot_rows=10).count() == 0


def test_ordinary_tickers_are_shuffled_once_beside_a_huge_one(spark):
    rows = bar_rows("HUGE", list(range(1, 40))) + bar_rows("SMALL", [3.0, 2.0, 1.0, 5.0])
    plan = scan.signals(spark.createDataFrame(rows, BARS), CFG, hot_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert "_splits" in plan  # HUGE is split over tasks
    assert not re.search(r"Exchange hashpartitioning\(ticker#\d+, bar_ts#", plan)


def test_hot_tickers_are_filtered_in_the_scan(spark, tmp_path):
    rows = bar_rows("HUGE", list(range(1, 40))) + bar_rows("SMALL", [3.0, 2.0, 1.0, 5.0]) + bar_rows(None, [1.0])
    spark.createDataFrame(rows, BARS).write.parquet(str(tmp_path / "bars"))
    bars = spark.read.schema(BARS).parquet(str(tmp_path / "bars"))
    out = scan.signals(bars, CFG, hot_rows=10)
    scans = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "HUGE" in scans[0]
    assert out.count() == len(rows)
