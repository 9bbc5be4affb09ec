"""Keep the stored indicator history up to date with the live feed, by the rows that change alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickwise.config import SignalConfig
from tickwise.functions.values import exact_price
from tickwise.operators.bars import newest_bars, reduce_bars
from tickwise.operators.joins import broadcast_if_small
from tickwise.operators.quality import feed_latest_revision, merge_feed
from tickwise.operators.sequence import DEFAULT_HOT_ROWS, ordered_windows
from tickwise.operators.signals import add_signals
from tickwise.plans.scan import signals
from tickwise.sources.readers import Tables


def indicator_columns(cfg: SignalConfig) -> list[str]:
    return ["close", *[f"sma_{w}" for w in cfg.windows], "regime", "regime_change", "action"]


def indicator_history(bars: DataFrame, cfg: SignalConfig = SignalConfig(), hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every indicator of every bar, over the whole history."""
    return signals(bars, cfg, cfg.windows, hot_rows).select("ticker", "bar_ts", *indicator_columns(cfg))


def changed_indicators(
    bars: DataFrame, updates: DataFrame, cfg: SignalConfig = SignalConfig(), hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """The rows of the indicator history that the feed adds or changes, as they are after it.

    A fed bar changes no earlier row.  So only tickers in the feed are read, from their first
    fed bar on, with as many bars before it as the widest window reaches back.  Rows
    are compared by their exact sums of closes, so that rounding never shows as a change.
    """
    reach = max(cfg.windows) + 1
    since = broadcast_if_small(updates.groupBy("ticker").agg(F.min("bar_ts").alias("since")))
    fed = bars.select("ticker", "bar_ts", "close", "ingested_ts").join(since, "ticker")
    is_before = F.col("bar_ts") < F.col("since")
    near = newest_bars(fed.where(is_before), reach).unionByName(fed.where(~is_before)).drop("since")

    history = reduce_bars(near)
    merged = merge_feed(history, feed_latest_revision(updates)).select("ticker", "bar_ts", "close", exact_price(F.col("close")).alias("close_exact"))
    sizing = near.select("ticker").unionAll(updates.select("ticker"))

    def rated(frame: DataFrame) -> DataFrame:
        def build(rows: DataFrame, w: WindowSpec) -> DataFrame:
            return add_signals(rows, w, cfg, cfg.windows)

        return ordered_windows(frame, build, lookback=reach, hot_rows=hot_rows, sizing=sizing)

    exact = ["close_exact", *[f"_sum_{w}" for w in cfg.windows], "regime", "regime_change", "action"]
    before = rated(history.select("ticker", "bar_ts", "close_exact")).select("ticker", "bar_ts", F.struct(*exact).alias("before"))
    after = rated(merged).join(since, "ticker").where(~is_before)
    both = after.join(before, ["ticker", "bar_ts"], "left")
    return both.where(~F.struct(*exact).eqNullSafe(F.col("before"))).select(
        "ticker", "bar_ts", F.col("before").isNull().alias("is_new"), *indicator_columns(cfg)
    )


def indicator_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Indicators that the live feed adds to the history or changes in it."""
    t = Tables(spark, root)
    return changed_indicators(t.bars, t.bar_updates)
