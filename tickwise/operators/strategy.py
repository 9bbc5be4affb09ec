"""Positions that following BUY and SELL actions opens and ends, and what they have earned by the end of each period.

A BUY opens a position unless one is open, and the next SELL ends it.  Whether one is
open depends on the last action alone, so each action needs only the one before it,
and a huge ticker can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.operators.sequence import DEFAULT_HOT_ROWS, ordered_windows, running
from tickwise.operators.signals import BUY, SELL


def position_turns(acts: DataFrame, sizing: DataFrame, key: str = "ticker", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The actions that open or end a position, with time and price of the turn before.

    ``acts`` holds BUY and SELL rows (``key``, bar_ts, action, price).  ``seq_last`` marks the
    last turn of a key.  ``sizing`` is as in ``ordered_windows``.
    """

    def step(frame: DataFrame, *columns: tuple[str, Column]) -> DataFrame:
        def build(rows: DataFrame, w: WindowSpec) -> DataFrame:
            return rows.select("*", *[F.lag(column).over(w).alias(f"{name}_before") for name, column in columns])

        return ordered_windows(frame, build, lookback=1, key=key, hot_rows=hot_rows, sizing=sizing)

    before = F.coalesce("action_before", F.lit(SELL))
    turns = step(acts, ("action", F.col("action"))).where(F.col("action") != before).select(key, "bar_ts", "action", "price")
    return step(turns, ("ts", F.col("bar_ts")), ("price", F.col("price")))


def turns_by_period(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (a series and a period): the last turn, the growth of all positions ended, and openings at price 0."""
    opened_at = F.when(F.col("price_before") != 0, F.col("price_before"))
    return turns.groupBy(*keys).agg(
        F.max(F.struct("bar_ts", "action", "price")).alias("turn"),
        F.product(F.when(F.col("action") == SELL, F.col("price") / opened_at)).alias("ended"),
        F.count_if((F.col("action") == BUY) & (F.col("price") == 0)).alias("zeros"),
    )


def growth_so_far(ended: Column, turn: Column, zeros: Column, last_close: Column) -> Column:
    """Growth of ended positions, times that of an open one at the last close; NULL once it would divide by 0."""
    price = turn["price"]
    return F.when(zeros == 0, ended * F.when(turn["action"] == BUY, last_close / F.when(price != 0, price)).otherwise(1.0))


def growth_by_period(closes: DataFrame, turns: DataFrame, series: list[str], period: str) -> DataFrame:
    """Add ``growth``: what each series has earned from its start to the end of each period.

    ``closes`` has one row per series and period, with the ``last_close`` by then; a turn in
    a period needs such a row.  Periods, not bars, meet in one task.
    """
    w = running(Window.partitionBy(*series).orderBy(period))
    found = closes.join(turns_by_period(turns, [*series, period]), [*series, period], "left")
    growth = growth_so_far(
        F.product(F.coalesce("ended", F.lit(1.0))).over(w),
        F.last("turn", ignorenulls=True).over(w),
        F.sum(F.coalesce("zeros", F.lit(0))).over(w),
        F.col("last_close"),
    )
    return found.withColumn("growth", growth).select(*closes.columns, "growth")
