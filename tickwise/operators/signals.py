"""Moving averages, trend regime and the crossover rule.

Definitions, per ticker in bar time order (windows count rows, not days):

* ``S_w`` is the mean of this bar's close and the ``w - 1`` closes before it;
  it is NULL until ``w`` rows exist and while any of them lacks a usable close.
* ``d = S_short - S_long``.  Its sign is decided exactly: closes are rounded to
  six decimals and ``sign(d) = sign(sum_short * long - sum_long * short)`` in
  decimal arithmetic, so a flat series never shows a false trend.
* ``regime`` is 1 when ``d > 0``, else 0 (ties and missing averages included);
  ``regime_change`` is its first difference, NULL on a ticker's first bar.
* ``action`` is BUY when the previous ``d <= 0`` and this ``d > 0``, SELL when
  the previous ``d >= 0`` and this ``d < 0``, otherwise HOLD (also when either
  ``d`` is missing).  Markers and actions are different rules: a regime change
  at the end of a warm-up is a marker but not an action, and a move from a tie
  to below is a SELL action without a marker.

Sliding frames in Spark re-aggregate every row of the frame for every output
row.  Here every average is a difference of one running decimal sum and its
``lag(w)``, so the cost per row does not grow with the window, and the result
is exact.  All columns of one query share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwise.config import SignalConfig
from tickwise.operators.bars import reduce_bars
from tickwise.operators.sequence import (
    DEFAULT_HOT_ROWS,
    lag_or,
    ordered_windows,
    reduced_windows,
    running,
)

BUY, SELL, HOLD = "BUY", "SELL", "HOLD"


def _sum_col(w: int) -> str:
    return f"_sum_{w}"


def add_window_sums(df: DataFrame, w: WindowSpec, windows: list[int]) -> DataFrame:
    """Add ``_sum_<n>`` (exact sum of the last n closes, NULL unless all n are
    usable) and ``sma_<n>`` (its mean as a double) for every window ``n``.

    Expects ``close_exact`` (decimal closes, NULL when unusable).  Two
    projections: running sum and count, then every window from their lags.
    """
    run = running(w)
    df = df.select(
        "*",
        F.sum("close_exact").over(run).alias("_p"),
        F.count("close_exact").over(run).alias("_c"),
    )
    cols = []
    for n in windows:
        total = F.col("_p") - lag_or("_p", n, w, 0)
        valid = F.col("_c") - lag_or("_c", n, w, 0)
        exact = F.when(valid == F.lit(n), total)
        cols.append(exact.alias(_sum_col(n)))
        cols.append((exact.cast("double") / F.lit(float(n))).alias(f"sma_{n}"))
    keep = [c for c in df.columns if c not in ("_p", "_c")]
    return df.select(*keep, *cols)


def d_sign(short: int, long: int) -> Column:
    """Exact sign of ``S_short - S_long``: 1, 0, -1, or NULL when either is missing."""
    lhs = F.col(_sum_col(short)) * F.lit(long)
    rhs = F.col(_sum_col(long)) * F.lit(short)
    return F.when(lhs > rhs, 1).when(lhs < rhs, -1).when(lhs == rhs, 0).cast("int")


def crossover(prev: Column, cur: Column) -> Column:
    """The BUY / SELL / HOLD rule from the previous and the current sign of d."""
    return (
        F.when((prev <= 0) & (cur == 1), F.lit(BUY))
        .when((prev >= 0) & (cur == -1), F.lit(SELL))
        .otherwise(F.lit(HOLD))
    )


def add_signals(df: DataFrame, w: WindowSpec, cfg: SignalConfig, windows: list[int] | None = None) -> DataFrame:
    """Add the averages, ``d_sign``, ``regime``, ``regime_change`` and ``action``."""
    windows = sorted({*(windows or cfg.windows), cfg.short, cfg.long})
    df = add_window_sums(df, w, windows)
    sign = d_sign(cfg.short, cfg.long)
    regime = F.when(sign == 1, 1).otherwise(0).cast("int")
    return df.select(
        "*",
        sign.alias("d_sign"),
        regime.alias("regime"),
        (regime - F.lag(regime).over(w)).cast("int").alias("regime_change"),
        crossover(F.lag(sign).over(w), sign).alias("action"),
    )


def bar_signals(
    raw_bars: DataFrame,
    cfg: SignalConfig = SignalConfig(),
    windows: list[int] | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Signals for every bar of raw (unreduced) bars: one version per (ticker, bar_ts)."""
    windows = sorted({*(windows or [cfg.short, cfg.long]), cfg.short, cfg.long})
    return reduced_windows(
        raw_bars,
        reduce_bars,
        lambda frame, w: add_signals(frame, w, cfg, windows),
        lookback=max(windows) + 1,
        hot_rows=hot_rows,
    )
