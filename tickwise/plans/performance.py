"""What following the signals would have earned: window pairs chosen year by year, and the value of watchlists day by day."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import SignalConfig
from tickwise.functions.times import utc_date
from tickwise.operators.bars import reduce_bars
from tickwise.operators.joins import broadcast_if_small
from tickwise.operators.sequence import DEFAULT_HOT_ROWS, has_hot_key, ordered_windows, running
from tickwise.operators.signals import BUY, SELL, add_signals
from tickwise.operators.strategy import growth_by_period, growth_so_far, position_turns, turns_by_period
from tickwise.plans.scan import SWEEP_LONG, SWEEP_SHORT, pair_signals, signals
from tickwise.session import checkpoint_dir
from tickwise.sources.readers import Tables


def _nonzero(value: Column) -> Column:
    return F.when(value != 0, value)


def window_walk_forward(
    bars: DataFrame,
    shorts: tuple[int, ...] = SWEEP_SHORT,
    longs: tuple[int, ...] = SWEEP_LONG,
    cfg: SignalConfig = SignalConfig(),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """For each ticker and year the window pair that had earned most by the year before, and what it earned in that year.

    ``default_growth`` is that of the pair in ``cfg``, which must be among the pairs, and
    ``hold_growth`` that of the share.  All pairs come from one evaluation of the windows;
    beyond that only their BUYs and SELLs, and one row per year and pair, are moved.
    """
    pairs = [(s, l) for s in shorts for l in longs]
    if (cfg.short, cfg.long) not in pairs:
        raise ValueError(f"the default pair {cfg.short}/{cfg.long} must be one of the pairs compared")
    year = F.year(utc_date(F.col("bar_ts"))).alias("year")

    def pair(short: int, long: int) -> list[Column]:
        return [F.lit(short).alias("short"), F.lit(long).alias("long")]

    told = F.array(*[F.struct(*pair(s, l), F.col(f"_a_{s}_{l}").alias("action")) for s, l in pairs])
    acts = pair_signals(bars, shorts, longs, hot_rows).select(
        "ticker", "bar_ts", F.col("close").alias("price"), F.explode(F.filter(told, lambda x: x["action"].isin(BUY, SELL))).alias("told")
    )
    acts = acts.select(F.struct("ticker", "told.short", "told.long").alias("series"), "bar_ts", "told.action", "price")
    sizing = bars.select(F.col("ticker").alias("series"))
    if has_hot_key(bars, hot_rows=hot_rows):
        sizing = acts = acts.checkpoint()
    turns = position_turns(acts, sizing, "series", hot_rows).select("series.*", "*", year)

    usable = reduce_bars(bars).where(F.col("close").isNotNull())
    closes = usable.groupBy("ticker", year).agg(F.max(F.struct("bar_ts", "close"))["close"].alias("last_close"))
    closes = closes.withColumn("close_before", F.lag("last_close").over(Window.partitionBy("ticker").orderBy("year")))
    each_pair = closes.select("*", F.inline(F.array(*[F.struct(*pair(s, l)) for s, l in pairs])))
    series = ["ticker", "short", "long"]
    grown = growth_by_period(each_pair, turns, series, "year")
    grown = grown.withColumn("past", F.lag("growth").over(Window.partitionBy(*series).orderBy("year")))

    in_year = F.col("growth") / _nonzero(F.col("past"))
    # NULL is the smallest value in a struct, so a pair without growth is taken last.
    order = F.struct(F.round("past", 9).alias("rounded"), (-F.col("short")).alias("s"), (-F.col("long")).alias("l"), "past", in_year.alias("in_year"))
    is_default = (F.col("short") == cfg.short) & (F.col("long") == cfg.long)
    chosen = grown.where(F.col("close_before").isNotNull()).groupBy("ticker", "year").agg(
        F.max(order).alias("best"),
        F.max(F.when(is_default, in_year)).alias("default_growth"),
        F.first(F.col("last_close") / _nonzero(F.col("close_before"))).alias("hold_growth"),
    )
    return chosen.select(
        "ticker",
        "year",
        (-F.col("best.s")).alias("short_window"),
        (-F.col("best.l")).alias("long_window"),
        F.col("best.past").alias("past_growth"),
        F.col("best.in_year").alias("chosen_growth"),
        "default_growth",
        "hold_growth",
    )


def watchlist_track_record(
    bars: DataFrame, watchlist: DataFrame, cfg: SignalConfig = SignalConfig(), hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Value of each watchlist by the end of each UTC day, from an equal stake in every share when it was added.

    ``strategy_value`` follows the crossover and ``hold_value`` keeps the shares; both start
    at 1.  A share counts from the start, with 1 until it has a usable close; shares that
    never get one, or whose growth would divide by 0, are left out.  Bars meet per ticker
    and day only.  Beyond that there is one row per ticker and day, and the lists add up
    how far each day moved their stakes.
    """
    stakes = watchlist.groupBy("watchlist_id", "ticker").agg(F.min("added_ts").alias("added_ts"))
    # All days before a ticker's first addition count as one: only what they led to matters.
    first = stakes.groupBy("ticker").agg(F.date_sub(utc_date(F.min("added_ts")), 1).alias("_eve"))
    watched = bars.join(broadcast_if_small(first.select("ticker")), "ticker", "left_semi")

    def with_day(rows: DataFrame) -> DataFrame:
        day = F.greatest(utc_date(F.col("bar_ts")), F.col("_eve"))
        return rows.join(broadcast_if_small(first), "ticker").withColumn("day", day).drop("_eve")

    # Versions of bars are resolved once; signals, days and starts are all derived from that copy.
    spark = bars.sparkSession
    table = f"{checkpoint_dir(spark)}/track-record-{uuid.uuid4().hex}"
    with_day(reduce_bars(watched).select("ticker", "bar_ts", "close", "close_exact")).write.parquet(table)
    reduced = spark.read.parquet(table)

    windows = [cfg.short, cfg.long]
    acts = ordered_windows(
        reduced, lambda frame, w: add_signals(frame, w, cfg, windows), lookback=max(windows) + 1, hot_rows=hot_rows
    ).where(F.col("action").isin(BUY, SELL))
    acts, sizing = acts.select("ticker", "bar_ts", "action", F.col("close").alias("price")), reduced
    if has_hot_key(reduced, hot_rows=hot_rows):
        sizing = acts = acts.checkpoint()
    turns = position_turns(acts, sizing, hot_rows=hot_rows)
    turns = with_day(turns).checkpoint()  # few rows, read twice

    added = stakes.where(F.col("added_ts").isNotNull()).select("ticker", "added_ts", utc_date(F.col("added_ts")).alias("day")).distinct()
    days = _days(reduced, turns, added).checkpoint()  # at most one row per ticker and day
    starts = _starts(reduced, turns, added, days)
    stakes = stakes.join(starts, ["ticker", "added_ts"]).checkpoint()
    sizes = stakes.groupBy("watchlist_id").agg(F.count("*").alias("n"))

    now = days.select("ticker", F.col("day").alias("value_date"), "last_bar_ts", "growth", "growth_before", "close", "close_before")
    moved = now.join(broadcast_if_small(stakes), "ticker").where(F.col("last_bar_ts") > F.col("added_ts"))
    first_day = F.col("value_date") == F.col("day")

    def move(name: str, start: str) -> Column:
        before = F.when(first_day, 1.0).otherwise(F.coalesce(F.col(f"{name}_before") / F.col(start), F.lit(1.0)))
        return F.sum(F.coalesce(F.col(name) / F.col(start), F.lit(1.0)) - before)

    moved = moved.groupBy("watchlist_id", "value_date").agg(
        move("growth", "start_growth").alias("strategy"), move("close", "start_close").alias("hold")
    )
    w = running(Window.partitionBy("watchlist_id").orderBy("value_date"))
    values = moved.join(sizes, "watchlist_id").select(
        "watchlist_id", "value_date", *[(1 + F.sum(name).over(w) / F.col("n")).alias(f"{name}_value") for name in ("strategy", "hold")]
    )
    return values.withColumn("peak_value", F.max("strategy_value").over(w))


def _days(reduced: DataFrame, turns: DataFrame, added: DataFrame) -> DataFrame:
    """Growth and last close of each ticker by the end of each day with a bar or an addition, and by the day before."""
    usable_ts = F.when(F.col("close").isNotNull(), F.col("bar_ts"))
    bars = reduced.groupBy("ticker", "day").agg(
        F.max("bar_ts").alias("last_bar_ts"), F.max_by("close", usable_ts).alias("_last"), F.min_by("close", usable_ts).alias("_first")
    )
    rows = bars.join(added.select("ticker", "day").distinct(), ["ticker", "day"], "full_outer")
    rows = rows.join(turns_by_period(turns, ["ticker", "day"]), ["ticker", "day"], "left")
    by_day = Window.partitionBy("ticker").orderBy("day")
    w, later = running(by_day), Window.partitionBy("ticker").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "ticker",
        "day",
        "last_bar_ts",
        F.last("_last", ignorenulls=True).over(w).alias("close"),
        F.last("_first", ignorenulls=True).over(later).alias("next_close"),
        F.product(F.coalesce("ended", F.lit(1.0))).over(w).alias("ended"),
        F.last("turn", ignorenulls=True).over(w).alias("turn"),
        F.sum(F.coalesce("zeros", F.lit(0))).over(w).alias("zeros"),
        F.sum("zeros").over(Window.partitionBy("ticker")).alias("zeros_ever"),
    )
    growth = growth_so_far(F.col("ended"), F.col("turn"), F.col("zeros"), F.col("close"))
    rows = rows.withColumn("growth", growth)
    before = [F.lag(name).over(by_day).alias(f"{name}_before") for name in ("growth", "close", "ended", "turn")]
    return rows.select("*", *before)


def _starts(reduced: DataFrame, turns: DataFrame, added: DataFrame, days: DataFrame) -> DataFrame:
    """Growth and close that each stake starts from: those at the instant of its addition, or the first close after it."""
    keys = ["ticker", "day"]
    bars = reduced.join(added.select(*keys).distinct(), keys, "left_semi")
    bars = bars.join(turns.select("ticker", "bar_ts", "action", "price", "price_before"), ["ticker", "bar_ts"], "left")
    turn = F.when(F.col("action").isNotNull(), F.struct("bar_ts", "action", "price"))
    ended = F.when(F.col("action") == SELL, F.col("price") / _nonzero(F.col("price_before")))
    bars = bars.select(
        *keys, F.col("bar_ts").alias("at"), F.lit(False).alias("is_start"), "close", turn.alias("turn"), ended.alias("ended")
    )
    rows = bars.unionByName(added.select(*keys, F.col("added_ts").alias("at"), F.lit(True).alias("is_start")), allowMissingColumns=True)
    in_day = Window.partitionBy(*keys).orderBy("at", "is_start")
    w = running(in_day)
    later = Window.partitionBy(*keys).orderBy(F.desc("at"), F.desc("is_start")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        *keys,
        F.col("at").alias("added_ts"),
        "is_start",
        F.last("close", ignorenulls=True).over(w).alias("close_today"),
        F.last("close", ignorenulls=True).over(later).alias("close_later"),
        F.last("turn", ignorenulls=True).over(w).alias("turn_today"),
        F.product(F.coalesce("ended", F.lit(1.0))).over(w).alias("ended_today"),
    )
    found = rows.where("is_start").join(days.select(*keys, "close_before", "next_close", "ended_before", "turn_before", "zeros_ever"), keys)
    close, after = F.coalesce("close_today", "close_before"), F.coalesce("close_later", "next_close")
    growth = growth_so_far(
        F.coalesce("ended_before", F.lit(1.0)) * F.col("ended_today"), F.coalesce("turn_today", "turn_before"), F.coalesce("zeros_ever", F.lit(0)), close
    )
    found = found.select("ticker", "added_ts", "day", growth.alias("start_growth"), F.coalesce(close, after).alias("start_close"), after.alias("after"))
    return found.where((F.col("start_growth") != 0) & (F.col("start_close") != 0) & F.col("after").isNotNull()).drop("after")


def window_walk_forward_job(spark: SparkSession, root: str) -> DataFrame:
    """Would tuning the windows on earlier years have beaten the 10/50 default?"""
    return window_walk_forward(Tables(spark, root).bars)


def watchlist_track_record_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day value of each watchlist since its shares were added, with the signals and without."""
    t = Tables(spark, root)
    return watchlist_track_record(t.bars, t.watchlist)
