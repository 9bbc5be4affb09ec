"""Bar reduction and price history.

Raw bars repeat exactly, get restated with a later ``ingested_ts`` and arrive
late.  ``reduce_bars`` resolves them to one row per (ticker, bar_ts) with an
aggregate, not a window: the partial aggregate collapses repeats on the map
side, so even a key that holds a large share of all rows (or of all copies)
is shuffled as one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import ts_literal
from tickwise.functions.values import exact_price, finite_or_null, is_finite

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "tz", "ingested_ts"]


def _winner(order_ts: str, keep: list[str]) -> Column:
    """Struct whose maximum is the winning version: latest ``order_ts``, then the
    largest usable close (unusable closes lose), then the other columns."""
    ok = is_finite(F.col("close"))
    fields = [
        F.col(order_ts).alias("_t"),
        ok.alias("_ok"),
        F.when(ok, F.col("close")).alias("_k"),
    ]
    fields += [F.col(c).alias(c) for c in keep if c != order_ts]
    return F.struct(*fields)


def reduce_bars(
    bars: DataFrame, keep: list[str] | None = None, with_versions: bool = False
) -> DataFrame:
    """One row per distinct (ticker, bar_ts); tickers compare as exact text.

    The version with the latest ``ingested_ts`` wins; on a tie the largest close,
    with NULL, NaN and infinite closes last.  The result has ``close`` (double,
    NULL when unusable), ``close_valid`` and ``close_exact`` (the close rounded
    to six decimals) plus the winning row's ``keep`` columns.  With
    ``with_versions`` it also counts the distinct whole rows of each pair.
    """
    keep = list(keep or [])
    aggs = [F.max(_winner("ingested_ts", keep)).alias("_w")]
    if with_versions:
        whole = F.struct(*[F.col(c) for c in ["ticker", "bar_ts", *BAR_COLUMNS]])
        aggs.append(F.count_distinct(whole).cast("int").alias("n_versions"))
    g = bars.groupBy("ticker", "bar_ts").agg(*aggs)
    close = F.col("_w._k")
    cols = [
        F.col("ticker"),
        F.col("bar_ts"),
        close.alias("close"),
        F.col("_w._ok").alias("close_valid"),
        exact_price(close).alias("close_exact"),
        F.col("_w._t").alias("ingested_ts"),
    ]
    cols += [F.col(f"_w.{c}").alias(c) for c in keep if c not in ("ingested_ts", "close")]
    if with_versions:
        cols.append(F.col("n_versions"))
    return g.select(*cols)


def in_lookback(bars: DataFrame, as_of: dt.datetime, period_days: int | None) -> DataFrame:
    """Bars with ``as_of - period <= bar_ts <= as_of``; no cut when ``period_days`` is None.

    Applied to the raw scan, so the range reaches the Parquet reader as a
    pushed filter and averages restart at the cut.
    """
    upper = ts_literal(as_of)
    if period_days is None:
        return bars.where(F.col("bar_ts") <= upper)
    lower = ts_literal(as_of - dt.timedelta(days=period_days))
    return bars.where(F.col("bar_ts").between(lower, upper))


def in_last_months(bars: DataFrame, as_of: dt.datetime, months: int) -> DataFrame:
    """Bars of the trailing calendar months up to ``as_of``, both ends included.

    A day that the earlier month lacks becomes its last day.
    """
    upper = ts_literal(as_of)
    return bars.where(F.col("bar_ts").between(upper - F.make_ym_interval(F.lit(0), F.lit(months)), upper))


def price_history(
    bars: DataFrame, as_of: dt.datetime, period_days: int | None = 729
) -> DataFrame:
    """Clean closes per ticker for the trailing lookback ending at ``as_of``.

    Columns: ticker, bar_ts, close decimal(18,6) (NULL when unusable; such
    rows are kept).
    """
    reduced = reduce_bars(in_lookback(bars, as_of, period_days))
    return reduced.select("ticker", "bar_ts", F.col("close_exact").alias("close"))


def known_at(bars: DataFrame, when: dt.datetime) -> DataFrame:
    """Only the bar versions ingested at or before ``when`` (point-in-time view)."""
    return bars.where(F.col("ingested_ts") <= ts_literal(when))


def newest_bars(bars: DataFrame, n: int) -> DataFrame:
    """All versions of each ticker's last ``n`` bars; older ones are cut before the shuffle."""
    nth = F.dense_rank().over(Window.partitionBy("ticker").orderBy(F.desc("bar_ts")))
    return bars.withColumn("_nth", nth).where(F.col("_nth") <= n).drop("_nth")


def latest_close(bars: DataFrame) -> DataFrame:
    """Time and close of each ticker's last bar (NULL when unusable), by one aggregate."""
    newest = F.max(F.struct("bar_ts", _winner("ingested_ts", []).alias("_w"))).alias("_l")
    return bars.groupBy("ticker").agg(newest).select(
        "ticker", F.col("_l.bar_ts").alias("bar_ts"), F.col("_l._w._k").alias("close")
    )


__all__ = [
    "BAR_COLUMNS",
    "finite_or_null",
    "in_last_months",
    "in_lookback",
    "known_at",
    "latest_close",
    "newest_bars",
    "price_history",
    "reduce_bars",
]
