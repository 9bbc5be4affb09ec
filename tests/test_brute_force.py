"""Signals and the as-of join against brute-force Python models on random dirty input."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from tickwise.config import SignalConfig
from tickwise.operators import statements as st
from tickwise.plans import scan
from tickwise.sources.schemas import BARS

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 1, 1, tzinfo=UTC)
CFG = SignalConfig(short=3, long=5, extra=(2,))


def random_bars(seed, n_tickers=6, max_len=60):
    rng = random.Random(seed)
    rows = []
    for k in range(n_tickers):
        ticker = f"T{k}"
        length = rng.randint(0, max_len) if k else max_len * 3  # T0 is the big one
        for i in range(length):
            ts = T0 + dt.timedelta(days=i, hours=rng.choice([0, 0, 0, 7]))
            close = rng.choice([round(rng.uniform(1, 3), 2), 2.0, 2.0, None, float("nan"), float("inf")])
            ing = ts + dt.timedelta(hours=20)
            rows.append((ticker, ts, 1.0, 1.0, 1.0, close, 10, "UTC", ing))
            if rng.random() < 0.1:  # an exact repeat
                rows.append(rows[-1])
            if rng.random() < 0.1:  # a restatement ingested later
                rows.append((ticker, ts, 1.0, 1.0, 1.0, round(rng.uniform(1, 3), 2), 10, "UTC", ing + dt.timedelta(days=2)))
    rng.shuffle(rows)
    return rows


def usable(c):
    return c is not None and not math.isnan(c) and not math.isinf(c)


def reduce_model(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[8], usable(r[5]), r[5] if usable(r[5]) else -math.inf)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[5] if usable(r[5]) else None)
    series = {}
    for (ticker, ts), (_rank, close) in sorted(best.items()):
        series.setdefault(ticker, []).append((ts, close))
    return series


def model(series, cfg):
    """Per bar: (sma per window, regime, regime_change, action) with exact fractions."""
    out = {}
    for ticker, bars in series.items():
        closes = [None if c is None else Fraction(repr(c)) for _, c in bars]

        def sma(i, w):
            if i + 1 < w or any(c is None for c in closes[i + 1 - w : i + 1]):
                return None
            return sum(closes[i + 1 - w : i + 1]) / w

        def sign(i):
            if i < 0:
                return None
            a, b = sma(i, cfg.short), sma(i, cfg.long)
            return None if a is None or b is None else (a > b) - (a < b)

        prev_regime = None
        for i, (ts, _c) in enumerate(bars):
            d, pd_ = sign(i), sign(i - 1)
            regime = 1 if d == 1 else 0
            change = None if i == 0 else regime - prev_regime
            prev_regime = regime
            if pd_ is not None and d is not None and pd_ <= 0 and d == 1:
                action = "BUY"
            elif pd_ is not None and d is not None and pd_ >= 0 and d == -1:
                action = "SELL"
            else:
                action = "HOLD"
            smas = tuple(None if sma(i, w) is None else float(sma(i, w)) for w in cfg.windows)
            out[(ticker, ts.replace(tzinfo=None))] = (smas, regime, change, action)
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("hot_rows", [2_000_000, 40])
def test_signals_match_model(spark, seed, hot_rows):
    rows = random_bars(seed)
    want = model(reduce_model(rows), CFG)
    sig = scan.signals(spark.createDataFrame(rows, BARS), CFG, CFG.windows, hot_rows=hot_rows)
    got = {}
    for r in sig.collect():
        smas = tuple(getattr(r, f"sma_{w}") for w in CFG.windows)
        got[(r.ticker, r.bar_ts.replace(tzinfo=None))] = (smas, r.regime, r.regime_change, r.action)
    assert got.keys() == want.keys()
    for k, (smas, regime, change, action) in want.items():
        g = got[k]
        assert g[1:] == (regime, change, action), k
        for a, b in zip(g[0], smas):
            assert (a is None and b is None) or abs(a - b) < 1e-9, k


def test_latest_is_last_bar_of_model(spark):
    rows = random_bars(3)
    series = reduce_model(rows)
    want = model(series, CFG)
    got = scan.latest_decisions(spark.createDataFrame(rows, BARS), CFG).collect()
    assert {r.ticker for r in got} == {t for t, bars in series.items() if bars}
    for r in got:
        last_ts = series[r.ticker][-1][0].replace(tzinfo=None)
        assert r.bar_ts.replace(tzinfo=None) == last_ts
        assert r.action == want[(r.ticker, last_ts)][3]


def test_asof_matches_linear_scan(spark):
    rows = random_bars(4)
    series = reduce_model(rows)
    rng = random.Random(5)
    periods = []
    for ticker in series:
        for j in range(5):
            at = T0 + dt.timedelta(days=rng.randint(-3, 200), hours=rng.choice([0, 0, 5]))
            periods.append((ticker, f"p{j}", at))
    pdf = spark.createDataFrame(periods, "ticker string, statement string, period_end timestamp")
    got = {
        (r.ticker, r.statement): (r.bar_ts.replace(tzinfo=None), r.price)
        for r in st.asof_forward(pdf, spark.createDataFrame(rows, BARS), keys=["statement"]).collect()
    }
    want = {}
    for ticker, stmt, at in periods:
        bars = series[ticker]
        if not bars:
            continue
        hit = next(((ts, c) for ts, c in bars if ts >= at), bars[-1])
        want[(ticker, stmt)] = (hit[0].replace(tzinfo=None), hit[1])
    assert got == want


def _feed_quality_model(rows):
    """Delivery statistics by their definitions, row by row."""
    out = {}
    for ticker in {r[0] for r in rows}:
        # NaN closes count as equal to each other, as in Spark and SQL grouping.
        mine = [r[:3] + (("nan",) if r[3] is not None and math.isnan(r[3]) else (r[3],)) + r[4:]
                for r in rows if r[0] == ticker]
        distinct = set(mine)
        bars = {r[1] for r in mine}
        corrected = sum(1 for b in bars if len({r[2] for r in mine if r[1] == b}) > 1)
        late = sum(
            1
            for r in distinct
            if r[2] is not None
            and any(s[1] == r[1] and s[4] < r[4] and s[2] is not None and s[2] > r[2] for s in distinct)
        )
        out[ticker] = (
            len(mine), len(bars), len(mine) - len(distinct), corrected, late,
            sum(1 for r in mine if r[3] == "nan" or not usable(r[3])),
            min(r[4] for r in mine).replace(tzinfo=None), max(r[4] for r in mine).replace(tzinfo=None),
        )
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_feed_quality_matches_definitions(spark, seed):
    from tickwise.operators.quality import feed_quality
    from tickwise.sources.schemas import BAR_UPDATES

    rng = random.Random(seed)
    rows = []
    # Made-up feed deliveries: one bar gets most of them, with many revisions,
    # arrival ties, exact copies and unusable closes.
    for i in range(400):
        ticker = rng.choice(["A", "A", "A", "B", "C"])
        bar = T0 + dt.timedelta(days=0 if rng.random() < 0.6 else rng.randint(1, 5))
        rev = rng.randint(0, 6)
        close = rng.choice([1.0, 2.5, None, float("nan"), float("inf")])
        arrival = bar + dt.timedelta(minutes=rng.randint(0, 30))
        rows.append((ticker, bar, rev, close, arrival))
        if rng.random() < 0.2:
            rows.append(rows[-1])
    got = {
        r.ticker: (r.n_rows, r.n_bars, r.n_repeats, r.n_corrected, r.n_out_of_order, r.n_nan_close,
                   r.first_arrival_ts, r.last_arrival_ts)
        for r in feed_quality(spark.createDataFrame(rows, BAR_UPDATES)).collect()
    }
    want = _feed_quality_model(rows)
    assert got == want
