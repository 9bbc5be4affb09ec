"""Past decisions, backtests and the replay of the feed, on hand-built bars and against plain scans."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from tickwise.config import SignalConfig
from tickwise.operators.bars import in_lookback, known_at
from tickwise.plans import history, scan
from tickwise.sources.readers import Tables
from tickwise.sources.schemas import BAR_UPDATES

UTC = dt.timezone.utc
BARS = "ticker string, bar_ts timestamp, close double, ingested_ts timestamp"


def day(n, hours=0):
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=n, hours=hours)


def bars_of(spark, closes, ticker="A"):
    return spark.createDataFrame([(ticker, day(i), float(c) if c is not None else None, day(i, 1)) for i, c in enumerate(closes)], BARS)


def test_history_equals_plain_scans_at_sampled_times(spark):
    t = Tables(spark, data_dir("sf0.01"))
    told = history.signal_decisions_history_job(spark, data_dir("sf0.01")).checkpoint()
    for days in random.Random(1).sample(range(912), 10):
        when = history.FIRST_SCAN + dt.timedelta(days=days)
        watched = t.watchlist.where(F.col("added_ts") <= F.lit(when)).select("ticker").distinct()
        plain = scan.latest_decisions(in_lookback(known_at(t.bars, when), when, 729).join(watched, "ticker", "left_semi"))
        got = told.where(F.col("scan_ts") == F.lit(when)).select("ticker", "bar_ts", "price", "action")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect())), when


def test_restatement_changes_later_decisions_only(spark):
    cfg = SignalConfig(short=1, long=2)
    rows = [("A", day(i), c, day(i, 1)) for i, c in enumerate([5.0, 4.0, 6.0])]
    rows += [("A", day(2), 3.0, day(4, 1)), ("A", day(1, 5), 9.0, day(4, 2))]  # a restatement and a late bar
    bars = spark.createDataFrame(rows, BARS)
    watchlist = spark.createDataFrame([("A", day(2)), ("A", day(0, 3)), ("B", day(0))], "ticker string, added_ts timestamp")
    told = history.decision_history(bars, watchlist, day(0), day(6), cfg).checkpoint()
    got = {r.scan_ts.astimezone(UTC): (r.bar_ts.astimezone(UTC), r.price, r.action) for r in told.collect()}
    want = {day(1): (day(0), 5.0, "HOLD"), day(2): (day(1), 4.0, "HOLD")}
    want |= {day(n): (day(2), 6.0, "BUY") for n in (3, 4)} | {day(n): (day(2), 3.0, "SELL") for n in (5, 6)}
    assert got == want
    wrong = history.corrected_decisions(told, bars, cfg).collect()
    assert {(r.scan_ts.astimezone(UTC), r.published_action, r.corrected_action, r.corrected_price) for r in wrong} == {
        (day(n), "BUY", "SELL", 3.0) for n in (3, 4)
    }


def plain_backtest(closes, cfg):
    """Walk along the closes with one position at most."""

    def mean(end, n):
        part = closes[end + 1 - n : end + 1] if end + 1 >= n else [None]
        return None if None in part else sum(part) / n

    trades, opened = [], None
    for i, close in enumerate(closes):
        now, before = [(mean(j, cfg.short), mean(j, cfg.long)) for j in (i, i - 1)] if i else [(None,), (None,)]
        if None in now or None in before:
            continue
        if before[0] <= before[1] and now[0] > now[1] and opened is None:
            opened = (i, close)
        elif before[0] >= before[1] and now[0] < now[1] and opened:
            trades.append((*opened, i, close))
            opened = None
    return trades + ([(*opened, None, None)] if opened else [])


@pytest.mark.parametrize("hot_rows", [2_000_000, 8])
def test_positions_by_hand_and_across_chunks(spark, hot_rows):
    cfg = SignalConfig(short=1, long=2)
    draw = random.Random(9)
    cases = {"A": [3, 2, 4, 5, 4, 4, 6, None, 7, 8, 2], "B": [1, 1], "C": [2, 1, 4, 8]}
    cases["D"] = [draw.choice([1, 2, 3, 4, None]) for _ in range(60)]
    bars = bars_of(spark, cases["A"])
    for ticker in "BCD":
        bars = bars.union(bars_of(spark, cases[ticker], ticker))
    found = history.positions(bars, cfg, hot_rows=hot_rows).checkpoint()
    got = sorted(map(tuple, found.select("ticker", "opened_ts", "opened_price", "ended_ts", "ended_price").collect()), key=str)
    want = [
        (t, day(a), float(p), day(b) if b is not None else None, float(q) if b is not None else None)
        for t, closes in cases.items()
        for a, p, b, q in plain_backtest(closes, cfg)
    ]
    zoned = [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in row) for row in got]
    assert sorted(zoned, key=str) == sorted(want, key=str)
    result = {r.ticker: r for r in history.strategy_growth(found, bars).collect()}
    # A buys at 4 and sells at 4, buys at 6 and still holds at 2: the SELL after the missing close has no average before it.
    assert [t[1:] for t in plain_backtest(cases["A"], cfg)][0] == (4, 4, 4)
    assert (result["B"].n_trades, result["B"].strategy_growth, result["B"].hold_growth) == (0, 1.0, 1.0)
    assert (result["C"].n_trades, result["C"].n_wins, result["C"].in_position, result["C"].strategy_growth) == (1, 1, True, 2.0)


def test_growth_that_divides_by_zero_is_null(spark):
    bars = bars_of(spark, [0, -2, 0, 5])
    row = history.strategy_growth(history.positions(bars, SignalConfig(short=1, long=2)), bars).first()
    assert row.n_trades == 1 and row.strategy_growth is None and row.hold_growth is None


def test_long_short_window_decides_like_the_full_history(spark):
    closes = [5, 6, 7, 8, 9, 8, 7, 9, 12, 3, 14, 2]
    for cfg in (SignalConfig(short=8, long=3), SignalConfig(short=3, long=8)):
        for n in range(9, len(closes) + 1):
            bars = bars_of(spark, closes[:n])
            last = scan.signals(bars, cfg).where("seq_last").first()
            assert scan.latest_decisions(bars, cfg).first().action == last.action, (cfg, n)


@pytest.fixture(scope="module")
def feed(spark):
    """A made-up feed: corrections, one of them early, repeats and a missing close over eight days."""
    draw, rows = random.Random(2), []
    for ticker in "ABC":
        for n in range(8):
            rows.append((ticker, day(n), 0, draw.choice([1.0, 2.0, 3.0, None]), day(n, 2)))
            if n % 3 == 1:
                rows.append((ticker, day(n - 1), 2, draw.choice([1.0, 2.0, 5.0]), day(n, 3)))
                rows.append((ticker, day(n - 1), 1, 9.0, day(n + 1, 1)))
    return spark.createDataFrame([*rows, rows[0], rows[-1]], BAR_UPDATES).checkpoint()
