"""Tables derived from the bars alone: yearly ranges, daily bars and row statistics per ticker."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import SCAN_AS_OF, SignalConfig
from tickwise.functions.times import local_date
from tickwise.functions.values import exact_price, is_finite
from tickwise.operators.bars import in_last_months, reduce_bars
from tickwise.operators.signals import BUY, SELL, add_signals
from tickwise.sources.readers import Tables


def year_range(bars: DataFrame, as_of: dt.datetime = SCAN_AS_OF, months: int = 12) -> DataFrame:
    """First, last, highest and lowest usable close per ticker over the trailing calendar months.

    Highs and lows carry the time at which they were first reached.
    """
    usable = reduce_bars(in_last_months(bars, as_of, months)).where("close is not null")
    found = usable.groupBy("ticker").agg(
        F.min(F.struct("bar_ts", "close")).alias("first"),
        F.max(F.struct("bar_ts", "close")).alias("last"),
        F.max(F.struct("close", (-F.unix_micros("bar_ts")).alias("before"))).alias("high"),
        F.min(F.struct("close", "bar_ts")).alias("low"),
    )
    change = 100 * (F.col("last.close") - F.col("first.close")) / F.when(F.col("first.close") != 0, F.col("first.close"))
    return found.select(
        "ticker",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        change.alias("change_pct"),
        F.col("high.close").alias("high_close"),
        F.timestamp_micros(-F.col("high.before")).alias("high_ts"),
        F.col("low.close").alias("low_close"),
        F.col("low.bar_ts").alias("low_ts"),
    )


def ticker_stats(bars: DataFrame) -> DataFrame:
    """Rows, distinct bars, time range and 99 bar-time percentiles per ticker, for dividing huge tickers.

    Percentiles are within 0.01 points of rank.
    """
    shares = [p / 100 for p in range(1, 100)]
    micros = F.percentile_approx(F.unix_micros("bar_ts"), shares, 10_000)
    percentiles = bars.groupBy("ticker").agg(F.transform(micros, F.timestamp_micros).alias("percentiles"))
    # Distinct bars are counted apart: in one aggregate, Spark would keep a percentile sketch for every single bar.
    distinct = bars.groupBy("ticker", "bar_ts").agg(F.count("*").alias("n"))
    counts = distinct.groupBy("ticker").agg(
        F.sum("n").alias("n_rows"),
        F.count("bar_ts").alias("n_bars"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
    )
    same = counts["ticker"].eqNullSafe(percentiles["ticker"])
    return counts.join(percentiles, same).select(counts["*"], "percentiles")


def daily_rollup(bars: DataFrame) -> DataFrame:
    """One bar per ticker and day of its exchange, from the final version of each intraday bar."""

    def usable(name: str) -> Column:
        return F.when(is_finite(F.col(name)), F.col(name)).alias(name)

    prices = ["close", "open", "high", "low"]
    version = F.struct("ingested_ts", usable("close"), "volume", *map(usable, prices[1:]), "tz")
    final = bars.groupBy("ticker", "bar_ts").agg(F.max(version).alias("v")).select("ticker", "bar_ts", "v.*")
    day = local_date(F.col("bar_ts"), F.col("tz"))

    def at_end(end, name: str) -> Column:
        return end(F.when(F.col(name).isNotNull(), F.struct("bar_ts", name)))[name].alias(name)

    return final.groupBy("ticker", day.alias("trade_date")).agg(
        at_end(F.min, "open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        at_end(F.max, "close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )


def market_breadth(daily: DataFrame, cfg: SignalConfig = SignalConfig(), slow: int = 200) -> DataFrame:
    """How many shares trend upward on each day, stand above their ``slow`` average, or newly signal BUY or SELL.

    ``daily`` comes from ``daily_rollup``: with one row per ticker and day, no ticker is too large for one window.
    """
    closes = daily.select("ticker", "trade_date", exact_price(F.col("close")).alias("close_exact"))
    rated = add_signals(closes, Window.partitionBy("ticker").orderBy("trade_date"), cfg, [slow])
    return rated.groupBy("trade_date").agg(
        F.count("*").alias("n_tickers"),
        F.count(f"sma_{cfg.long}").alias(f"n_rated_{cfg.long}"),
        F.count_if(F.col("d_sign") == 1).alias("n_uptrend"),
        F.count(f"sma_{slow}").alias(f"n_rated_{slow}"),
        F.count_if(F.col("close_exact") * slow > F.col(f"_sum_{slow}")).alias(f"n_above_{slow}"),
        F.count_if(F.col("action") == BUY).alias("n_buy"),
        F.count_if(F.col("action") == SELL).alias("n_sell"),
    )


def year_range_job(spark: SparkSession, root: str) -> DataFrame:
    return year_range(Tables(spark, root).bars)


def ticker_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_stats(Tables(spark, root).bars)


def daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_rollup(Tables(spark, root).bars)


def market_breadth_job(spark: SparkSession, root: str) -> DataFrame:
    return market_breadth(daily_rollup(Tables(spark, root).bars))
