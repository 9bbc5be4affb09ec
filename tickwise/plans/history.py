"""Reviews of past decisions: what users were told and what came of it."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickwise.config import DEFAULT_LOOKBACK_DAYS, SCAN_AS_OF, SignalConfig
from tickwise.functions.times import MICROS_PER_DAY, ts_literal
from tickwise.functions.values import is_finite
from tickwise.operators.bars import reduce_bars
from tickwise.operators.joins import broadcast_if_small
from tickwise.operators.known_bars import KnownBars, close_columns, newest_of_each_day
from tickwise.operators.sequence import DEFAULT_HOT_ROWS, has_hot_key, reduced_windows
from tickwise.operators.signals import BUY, SELL, add_window_sums, crossover, d_sign
from tickwise.operators.statements import first_bars_of_days
from tickwise.operators.strategy import position_turns
from tickwise.plans.scan import signals
from tickwise.sources.readers import Tables

# First of the daily scans whose decisions are kept.
FIRST_SCAN = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
# Days after a scan at which its decision is compared with the price.
REVIEW_DAYS = (7, 30)


def _day_number(when: dt.datetime) -> int:
    return int(when.timestamp()) // 86_400


def _first_midnight(ts: Column) -> Column:
    """Number of the first UTC midnight at or after an instant, in days since 1970."""
    return F.ceil(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def decision_history(
    bars: DataFrame,
    watchlist: DataFrame,
    first: dt.datetime = FIRST_SCAN,
    last: dt.datetime = SCAN_AS_OF,
    cfg: SignalConfig = SignalConfig(),
    period_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The decision of every daily scan for every ticker watched by then, with the prices that followed.

    Scans run at each UTC midnight from ``first`` to ``last``.  Each knows only the
    bar versions ingested by then, of the last ``period_days``; later restatements
    and late bars never change its decision.  ``price_7d`` and ``price_30d`` are
    final closes of the first bar that many days after the scan or later.
    """
    start, end, keep = _day_number(first), _day_number(last), max(cfg.short, cfg.long) + 1
    watched = watchlist.groupBy("ticker").agg(F.greatest(F.min(_first_midnight(F.col("added_ts"))), F.lit(start)).alias("since"))
    watched = broadcast_if_small(watched.where(F.col("since") <= end))

    seen = bars.where((F.col("ingested_ts") <= ts_literal(last)) & (F.col("bar_ts") <= ts_literal(last)))
    seen = seen.where(F.col("bar_ts") >= ts_literal(first - dt.timedelta(days=period_days))).join(watched, "ticker", "left_semi")
    day = F.greatest(_first_midnight(F.greatest("ingested_ts", "bar_ts")), F.lit(start))
    ok = is_finite(F.col("close"))
    version = F.struct("ingested_ts", ok.alias("ok"), F.when(ok, F.col("close")).alias("close"))
    versions = seen.groupBy("ticker", day.alias("day"), "bar_ts").agg(F.max(version).alias("v"))
    newest = newest_of_each_day(versions, cfg).join(watched, "ticker")
    newest = newest.select("ticker", "day", "since", F.unix_micros("bar_ts").alias("bar_us"), *close_columns(F.col("v.close")))

    later = bars.where(F.col("bar_ts") >= ts_literal(first + dt.timedelta(days=min(REVIEW_DAYS)))).join(watched, "ticker", "left_semi")
    later = first_bars_of_days(later).select(
        "ticker", F.unix_micros("_b.bar_ts").alias("later_us"), F.coalesce(-F.col("_b._neg"), F.lit(float("nan"))).alias("later_close")
    )

    def decide(known: pa.Table, later: pa.Table) -> pa.Table:
        columns: list[pa.Array] = [pa.array([], field.type) for field in form]
        if known.num_rows:
            found = KnownBars(known, range(known.column("since")[0].as_py(), end + 1), keep)
            any_known, action = found.decisions(cfg, period_days)
            later = later.sort_by("later_us")
            times, closes = (later.column(name).to_numpy() for name in ("later_us", "later_close"))
            closes = np.append(closes, np.nan)
            after = [closes[np.searchsorted(times, (found.days + days) * MICROS_PER_DAY)] for days in REVIEW_DAYS]
            values = [np.full(len(action), known.column("ticker")[0].as_py(), object), found.days, found.times[:, -1], found.price, action, *after]
            columns = [pa.array(value[any_known], field.type) for value, field in zip(values, form)]
        return pa.table(columns, schema=form)

    later = later.toDF(*later.columns)  # both sides come from one table: columns of their own
    reviews = [f"price_{days}d" for days in REVIEW_DAYS]
    numbers = [("day", pa.int32()), ("bar_us", pa.int64()), ("price", pa.float64())]
    form = pa.schema([("ticker", pa.string()), *numbers, ("action", pa.string()), *[(name, pa.float64()) for name in reviews]])
    rows = newest.groupBy("ticker").cogroup(later.groupBy("ticker")).applyInArrow(
        decide, "ticker string, day int, bar_us long, price double, action string, " + ", ".join(f"{name} double" for name in reviews)
    )
    return rows.select(
        "ticker",
        F.timestamp_micros(F.col("day") * F.lit(MICROS_PER_DAY)).alias("scan_ts"),
        F.timestamp_micros("bar_us").alias("bar_ts"),
        _or_null("price"),
        "action",
        *map(_or_null, reviews),
    )


def _or_null(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name)).alias(name)


def corrected_decisions(
    history: DataFrame, bars: DataFrame, cfg: SignalConfig = SignalConfig(), period_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Decisions of ``decision_history`` that restated and late bars have since proved wrong.

    The rule runs again at the same bar over all versions of the bars that the scan's
    period holds up to it.  Averages over that period equal those over the whole
    history as long as the period holds all their bars, so that one pass over the
    bars serves every scan.
    """
    reach, windows = max(cfg.short, cfg.long), sorted({cfg.short, cfg.long})

    def build(frame: DataFrame, w: WindowSpec) -> DataFrame:
        frame = add_window_sums(frame, w, windows).withColumn("sign", d_sign(cfg.short, cfg.long))
        return frame.select(
            "*",
            F.lag("sign").over(w).alias("sign_before"),
            (F.lag("bar_ts", reach - 1).over(w) if reach > 1 else F.col("bar_ts")).alias("oldest"),
            F.lag("bar_ts", reach).over(w).alias("oldest_before"),
        )

    final = reduced_windows(bars, reduce_bars, build, lookback=reach + 1)
    final = final.select("ticker", "bar_ts", "close", "sign", "sign_before", "oldest", "oldest_before")
    start = F.col("scan_ts") - F.make_dt_interval(F.lit(period_days))
    now, before = (F.when(F.col(f"oldest{x}") >= start, F.col(f"sign{x}")) for x in ("", "_before"))
    told = history.select("ticker", "scan_ts", "bar_ts", F.col("price").alias("published_price"), F.col("action").alias("published_action"))
    checked = told.join(final, ["ticker", "bar_ts"]).withColumn("corrected_action", crossover(before, now))
    return checked.where(F.col("published_action") != F.col("corrected_action")).select(
        "ticker", "scan_ts", "bar_ts", "published_action", "corrected_action", "published_price", F.col("close").alias("corrected_price")
    )


def positions(bars: DataFrame, cfg: SignalConfig = SignalConfig(), hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every position that following the crossover rule opens, with its end if it has one."""
    acts = signals(bars, cfg, hot_rows=hot_rows).where(F.col("action").isin(BUY, SELL))
    acts, sizing = acts.select("ticker", "bar_ts", "action", F.col("close").alias("price")), bars
    if has_hot_key(bars, hot_rows=hot_rows):
        sizing = acts = acts.checkpoint()  # few rows, which both steps of the search for turns read
    paired = position_turns(acts, sizing, hot_rows=hot_rows)
    ends = F.col("action") == SELL
    return paired.where(ends | F.col("seq_last")).select(
        "ticker",
        F.when(ends, F.col("ts_before")).otherwise(F.col("bar_ts")).alias("opened_ts"),
        F.when(ends, F.col("price_before")).otherwise(F.col("price")).alias("opened_price"),
        F.when(ends, F.col("bar_ts")).alias("ended_ts"),
        F.when(ends, F.col("price")).alias("ended_price"),
    )


def strategy_growth(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """What the ``positions`` of each ticker earned, against holding it from its first to its last usable close.

    Open positions count at the last usable close.  Growth is NULL where it would divide by 0.
    """
    usable = reduce_bars(bars).where(F.col("close").isNotNull())
    held = usable.groupBy("ticker").agg(
        F.min(F.struct("bar_ts", "close"))["close"].alias("first"), F.max(F.struct("bar_ts", "close"))["close"].alias("last")
    )
    valued = trades.join(held.select("ticker", "last"), "ticker").withColumn("value", F.coalesce("ended_price", "last"))
    growth = F.product(F.col("value") / F.when(F.col("opened_price") != 0, F.col("opened_price")))
    earned = valued.groupBy("ticker").agg(
        F.count("*").alias("n_trades"),
        F.count_if(F.col("value") > F.col("opened_price")).alias("n_wins"),
        F.bool_or(F.col("ended_ts").isNull()).alias("in_position"),
        F.when(F.count_if(F.col("opened_price") == 0) == 0, growth).alias("growth"),
    )
    return held.join(earned, "ticker", "left").select(
        "ticker",
        F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
        F.coalesce("n_wins", F.lit(0)).cast("bigint").alias("n_wins"),
        F.coalesce("in_position", F.lit(False)).alias("in_position"),
        F.when(F.col("n_trades").isNull(), F.lit(1.0)).otherwise(F.col("growth")).alias("strategy_growth"),
        (F.col("last") / F.when(F.col("first") != 0, F.col("first"))).alias("hold_growth"),
    )


def signal_decisions_history_job(spark: SparkSession, root: str) -> DataFrame:
    """What the daily scans from 2023 to mid-2025 told users, with the prices 7 and 30 days later."""
    t = Tables(spark, root)
    return decision_history(t.bars, t.watchlist)


def decision_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Published decisions that later restatements and late bars have proved wrong."""
    t = Tables(spark, root)
    return corrected_decisions(decision_history(t.bars, t.watchlist), t.bars)


def strategy_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """What following the 10/50 crossover would have earned per ticker, against holding the share."""
    bars = Tables(spark, root).bars
    return strategy_growth(positions(bars), bars)
