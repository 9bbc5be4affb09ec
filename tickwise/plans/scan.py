"""Signal jobs: moving averages, crossovers and the watchlist scan.

Each job reduces raw bars to one version per (ticker, bar_ts), evaluates the
per-ticker windows once (one shuffle and one sort of the bars, balanced even
for a huge ticker) and derives its answer from that frame.  ``*_job``
functions read a table folder and run with the documented parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import (
    DEFAULT_LOOKBACK_DAYS,
    POINT_IN_TIME,
    SCAN_AS_OF,
    SignalConfig,
)
from tickwise.functions.values import two_decimals
from tickwise.operators.bars import in_lookback, known_at, latest_close, newest_bars, reduce_bars
from tickwise.operators.joins import broadcast_if_small, company_names, watched_tickers
from tickwise.operators.sequence import DEFAULT_HOT_ROWS, has_hot_key, ordered_windows, reduced_windows
from tickwise.operators.signals import (
    BUY,
    HOLD,
    SELL,
    add_window_sums,
    crossover,
    bar_signals,
    d_sign,
)
from tickwise.sources.readers import Tables

SMA_WINDOW = 20

# Badges shown next to each action in chart titles.
ACTION_BADGES = {"BUY": "🟢 BUY", "SELL": "🔴 SELL", "HOLD": "🟡 HOLD"}
# Every short/long pair compared by the window sweep.
SWEEP_SHORT = (5, 10, 20, 25)
SWEEP_LONG = (50, 100, 200)


# ---------------------------------------------------------------- building blocks


def signals(
    bars: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    windows: list[int] | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Per reduced bar: close, averages, d_sign, regime, regime_change and action."""
    return bar_signals(bars, cfg, windows, hot_rows)


def latest_decisions(bars: DataFrame, cfg: SignalConfig = SignalConfig()) -> DataFrame:
    """One decision per ticker at its last bar: ticker, bar_ts, price, action.

    The rule compares the last two bars' averages, so only a ticker's newest
    bars, one more than the longer window, are shuffled.
    """
    sig = signals(newest_bars(bars, max(cfg.short, cfg.long) + 1), cfg, hot_rows=None)
    return sig.where(F.col("seq_last")).select(
        "ticker", "bar_ts", F.col("close").alias("price"), "action"
    )


def watchlist_scan(
    bars: DataFrame,
    watchlist: DataFrame,
    instruments: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    as_of: dt.datetime = SCAN_AS_OF,
    period_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Name, latest price and crossover action of every watched ticker with recent bars.

    The lookback and the watch set are applied to the raw scan, so the time
    range reaches Parquet as a pushed filter and only watched tickers are
    shuffled.  Watched tickers without a bar in range have no row.
    """
    watched = broadcast_if_small(watched_tickers(watchlist))
    raw = in_lookback(bars, as_of, period_days).join(watched, "ticker", "left_semi")
    decisions = latest_decisions(raw, cfg)
    return company_names(decisions, instruments).select(
        "ticker", "company_name", "bar_ts", "price", "action"
    )


def skipped_tickers(
    bars: DataFrame,
    watchlist: DataFrame,
    as_of: dt.datetime = SCAN_AS_OF,
    period_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Watched tickers that the scan skips because they have no bar in range."""
    in_range = in_lookback(bars, as_of, period_days).select("ticker")
    return watched_tickers(watchlist).join(in_range, "ticker", "left_anti")


def list_scan(scan: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The scan decision against every watchlist entry that has one."""
    return watchlist.select("watchlist_id", "pos", "ticker").join(scan, "ticker").select(
        "watchlist_id", "pos", "ticker", "company_name", "bar_ts", "price", "action"
    )


def trade_alerts(scan: DataFrame) -> DataFrame:
    """BUY and SELL decisions as alert records."""
    return scan.where(F.col("action").isin(BUY, SELL)).select(
        "ticker", "company_name", "action", "price"
    )


def status_line(clock, ticker, company_name, price) -> F.Column:
    """``[HH:mm:ss] TICKER [Name]: €12.34 | Strategy: HOLD``."""
    return F.concat(
        F.lit("["),
        clock,
        F.lit("] "),
        ticker,
        F.lit(" ["),
        company_name,
        F.lit("]: €"),
        two_decimals(price),
        F.lit(" | Strategy: HOLD"),
    )


def hold_status(scan: DataFrame, as_of: dt.datetime = SCAN_AS_OF) -> DataFrame:
    """Status line for every HOLD decision, stamped with the scan clock in UTC."""
    clock = as_of.astimezone(dt.timezone.utc).strftime("%H:%M:%S")
    return scan.where(F.col("action") == HOLD).select(
        "ticker",
        status_line(F.lit(clock), F.col("ticker"), F.col("company_name"), F.col("price")).alias("status"),
    )


def ticker_summary(scan: DataFrame) -> DataFrame:
    """Chart headline: ``Name  |  €12.34  |  🟢 BUY`` with the full, untrimmed name."""
    badge = F.create_map(*[F.lit(x) for kv in ACTION_BADGES.items() for x in kv])[F.col("action")]
    headline = F.concat(
        F.col("company_name"), F.lit("  |  €"), two_decimals(F.col("price")), F.lit("  |  "), badge
    )
    return scan.select("ticker", "action", headline.alias("headline"))


def history_bounds(bars: DataFrame, long: int = SignalConfig().long) -> DataFrame:
    """First and last bar, distinct bar count and whether it reaches ``long``."""
    distinct_bars = bars.select("ticker", "bar_ts").distinct()
    return (
        distinct_bars.groupBy("ticker")
        .agg(
            F.min("bar_ts").alias("first_bar_ts"),
            F.max("bar_ts").alias("last_bar_ts"),
            F.count(F.lit(1)).alias("n_bars"),
        )
        .withColumn("enough", F.col("n_bars") >= F.lit(long))
    )


def latest_price(bars: DataFrame) -> DataFrame:
    """Close of each ticker's last bar, NULL when that close is unusable."""
    return latest_close(bars).withColumnRenamed("close", "price")


def action_counts(sig: DataFrame) -> DataFrame:
    """Market-wide tallies of markers, actions and latest decisions."""
    agg = sig.agg(
        F.count_if(F.col("regime_change") == 1).alias("buy_markers"),
        F.count_if(F.col("regime_change") == -1).alias("sell_markers"),
        F.count_if(F.col("action") == BUY).alias("buy_actions"),
        F.count_if(F.col("action") == SELL).alias("sell_actions"),
        F.count_if(F.col("seq_last") & (F.col("action") == BUY)).alias("latest_buy"),
        F.count_if(F.col("seq_last") & (F.col("action") == SELL)).alias("latest_sell"),
        F.count_if(F.col("seq_last") & (F.col("action") == HOLD)).alias("latest_hold"),
    )
    names = ["buy_markers", "sell_markers", "buy_actions", "sell_actions", "latest_buy", "latest_sell", "latest_hold"]
    return agg.unpivot([], names, "measure", "n").select("measure", F.col("n").cast("bigint"))


def signal_markers(sig: DataFrame, short: int = SignalConfig().short) -> DataFrame:
    """Buy markers where the regime turns up, sell markers where it ends, valued at the short SMA."""
    return sig.where(F.col("regime_change").isin(1, -1)).select(
        "ticker",
        "bar_ts",
        F.when(F.col("regime_change") == 1, F.lit("buy")).otherwise(F.lit("sell")).alias("marker"),
        F.col(f"sma_{short}").alias("value"),
    )


def indicator_table(
    bars: DataFrame,
    instruments: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    as_of: dt.datetime = SCAN_AS_OF,
    period_days: int | None = DEFAULT_LOOKBACK_DAYS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every bar in the lookback with all averages, regime, regime change and name."""
    named = company_names(indicator_rows(bars, cfg, as_of, period_days, hot_rows), instruments)
    return named.select(
        "ticker",
        "company_name",
        "bar_ts",
        "close",
        *[f"sma_{w}" for w in cfg.windows],
        "regime",
        "regime_change",
    )


def indicator_rows(
    bars: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    as_of: dt.datetime = SCAN_AS_OF,
    period_days: int | None = DEFAULT_LOOKBACK_DAYS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``indicator_table`` without the name: for consumers such as charts that do not show it."""
    sig = signals(in_lookback(bars, as_of, period_days), cfg, cfg.windows, hot_rows)
    return sig.select(
        "ticker", "bar_ts", "close", *[f"sma_{w}" for w in cfg.windows], "regime", "regime_change"
    )


def action_history(
    bars: DataFrame,
    instruments: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Every BUY and SELL over the whole history, numbered per ticker in time order."""
    acts = signals(bars, cfg, hot_rows=hot_rows).where(F.col("action").isin(BUY, SELL))
    acts = acts.select("ticker", "bar_ts", "action", F.col("close").alias("price"))
    sizing = bars
    if has_hot_key(bars, hot_rows=hot_rows):
        # The few actions are written once, so that numbering them doesn't repeat the signals.
        sizing = acts = acts.checkpoint()
    numbered = ordered_windows(acts, lambda df, w: df, lookback=0, hot_rows=hot_rows, sizing=sizing)
    named = company_names(numbered, instruments)
    return named.select(
        "ticker",
        "bar_ts",
        "company_name",
        "action",
        "price",
        (F.col("seq_pos") + 1).cast("int").alias("seq"),
    )


def signal_replay(
    bars: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    period_days: int = DEFAULT_LOOKBACK_DAYS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """The action a ``period_days`` scan would have given at every bar time.

    At bar t the scan sees only bars in ``[t - period, t]``.  Averages inside
    that range equal the full-history ones whenever all their rows are in the
    range, so the replay is the full-history rule plus the check that the
    oldest row each average reads is not before ``t - period``.
    """
    windows = sorted({cfg.short, cfg.long})
    horizon = F.make_dt_interval(F.lit(period_days))

    def build(df, w):
        df = add_window_sums(df, w, windows)
        start = F.col("bar_ts") - horizon
        cur_ok = F.lit(True)
        prev_ok = F.lit(True)
        for n in (cfg.short, cfg.long):
            cur_ok = cur_ok & (F.lag("bar_ts", n - 1).over(w) >= start) if n > 1 else cur_ok
            prev_ok = prev_ok & (F.lag("bar_ts", n).over(w) >= start)
        df = df.withColumn("d_sign", d_sign(cfg.short, cfg.long))
        df = df.select("*", F.lag("d_sign").over(w).alias("_prev_sign"), cur_ok.alias("_cur_ok"), prev_ok.alias("_prev_ok"))
        cur = F.when(F.col("_cur_ok"), F.col("d_sign"))
        prev = F.when(F.col("_prev_ok"), F.col("_prev_sign"))
        return df.withColumn("action", crossover(prev, cur))

    out = reduced_windows(bars, reduce_bars, build, lookback=max(windows) + 1, hot_rows=hot_rows)
    return out.select("ticker", "bar_ts", F.col("close").alias("price"), "action")


def pair_signals(
    bars: DataFrame, shorts: tuple[int, ...], longs: tuple[int, ...], hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Every bar with the action of each short/long pair as ``_a_<short>_<long>``, from one evaluation of the windows."""
    windows = sorted({*shorts, *longs})
    pairs = [(s, l) for s in shorts for l in longs]

    def build(df, w):
        df = add_window_sums(df, w, windows)
        df = df.select("*", *[d_sign(s, l).alias(f"_d_{s}_{l}") for s, l in pairs])
        return df.select(
            "*",
            *[crossover(F.lag(f"_d_{s}_{l}").over(w), F.col(f"_d_{s}_{l}")).alias(f"_a_{s}_{l}") for s, l in pairs],
        )

    return reduced_windows(bars, reduce_bars, build, lookback=max(windows) + 1, hot_rows=hot_rows)


def window_sweep(
    bars: DataFrame,
    shorts: tuple[int, ...] = SWEEP_SHORT,
    longs: tuple[int, ...] = SWEEP_LONG,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """BUY and SELL counts and the last action per ticker for every short/long pair.

    The counts are partial aggregates per ticker.
    """
    pairs = [(s, l) for s in shorts for l in longs]
    sig = pair_signals(bars, shorts, longs, hot_rows)
    # Actions are coded as small integers inside the aggregate (BUY 1, SELL 2,
    # HOLD 3) so that every buffer is fixed-width and the per-ticker aggregate
    # is a hash aggregate with map-side combining.
    code = {BUY: 1, SELL: 2, HOLD: 3}
    aggs = []
    for s, l in pairs:
        a = F.col(f"_a_{s}_{l}")
        coded = F.when(a == BUY, code[BUY]).when(a == SELL, code[SELL]).otherwise(code[HOLD])
        aggs += [
            F.count_if(a == BUY).alias(f"b_{s}_{l}"),
            F.count_if(a == SELL).alias(f"s_{s}_{l}"),
            F.max(F.when(F.col("seq_last"), coded)).alias(f"l_{s}_{l}"),
        ]
    per_ticker = sig.groupBy("ticker").agg(*aggs)

    def decoded(c):
        return F.when(c == code[BUY], F.lit(BUY)).when(c == code[SELL], F.lit(SELL)).otherwise(F.lit(HOLD))

    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("short_window"),
                F.lit(l).alias("long_window"),
                F.col(f"b_{s}_{l}").alias("n_buy"),
                F.col(f"s_{s}_{l}").alias("n_sell"),
                decoded(F.col(f"l_{s}_{l}")).alias("last_action"),
            )
            for s, l in pairs
        ]
    )
    return per_ticker.select("ticker", F.inline(rows)).select(
        "ticker",
        F.col("short_window").cast("int"),
        F.col("long_window").cast("int"),
        F.col("n_buy").cast("bigint"),
        F.col("n_sell").cast("bigint"),
        "last_action",
    )


# ---------------------------------------------------------------- jobs over a table folder


def sma_job(spark: SparkSession, root: str) -> DataFrame:
    """20-bar simple moving average at every reduced bar."""
    bars = Tables(spark, root).bars
    out = reduced_windows(
        bars, reduce_bars, lambda df, w: add_window_sums(df, w, [SMA_WINDOW]), lookback=SMA_WINDOW
    )
    return out.select("ticker", "bar_ts", F.col(f"sma_{SMA_WINDOW}").alias("sma"))


def sma_multi_job(spark: SparkSession, root: str) -> DataFrame:
    """All chart averages (5 to 200 bars) in one table."""
    cfg = SignalConfig()
    bars = Tables(spark, root).bars
    out = reduced_windows(
        bars, reduce_bars, lambda df, w: add_window_sums(df, w, cfg.windows), lookback=max(cfg.windows)
    )
    return out.select("ticker", "bar_ts", "close", *[f"sma_{w}" for w in cfg.windows])


def trend_regime_job(spark: SparkSession, root: str) -> DataFrame:
    """1 where the 10-bar average is strictly above the 50-bar one, else 0."""
    return signals(Tables(spark, root).bars).select("ticker", "bar_ts", "regime")


def regime_change_job(spark: SparkSession, root: str) -> DataFrame:
    """First difference of the 10/50 regime per ticker."""
    return signals(Tables(spark, root).bars).select("ticker", "bar_ts", "regime", "regime_change")


def crossover_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10/50 BUY / SELL / HOLD rule at every bar."""
    return signals(Tables(spark, root).bars).select("ticker", "bar_ts", "action")


def latest_signal_job(spark: SparkSession, root: str) -> DataFrame:
    """One 10/50 decision per ticker at its last bar, over the whole history."""
    return latest_decisions(Tables(spark, root).bars)


def signal_markers_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart markers where the 10/50 regime flips."""
    return signal_markers(signals(Tables(spark, root).bars))


def action_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide tallies of 10/50 markers, actions and latest decisions."""
    return action_counts(signals(Tables(spark, root).bars))


def history_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return history_bounds(Tables(spark, root).bars)


def latest_price_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_price(Tables(spark, root).bars)


def _scan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return watchlist_scan(t.bars, t.watchlist, t.instruments)


def watchlist_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: name, latest price and 10/50 action per watched ticker (729 days to 2025-07-01)."""
    return _scan(spark, root)


def list_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return list_scan(_scan(spark, root), Tables(spark, root).watchlist)


def trade_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return trade_alerts(_scan(spark, root))


def hold_status_job(spark: SparkSession, root: str) -> DataFrame:
    return hold_status(_scan(spark, root))


def ticker_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_summary(_scan(spark, root))


def company_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every ticker that has bars."""
    t = Tables(spark, root)
    tickers = t.bars.select("ticker").distinct()
    return company_names(tickers, t.instruments).select("ticker", "company_name")


def indicator_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return indicator_table(t.bars, t.instruments)


def action_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return action_history(t.bars, t.instruments)


def signal_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_replay(Tables(spark, root).bars)


def window_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return window_sweep(Tables(spark, root).bars)


def signal_point_in_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest 10/50 decision per ticker as known at 2025-01-01 from ingestion times."""
    return latest_decisions(known_at(Tables(spark, root).bars, POINT_IN_TIME))
