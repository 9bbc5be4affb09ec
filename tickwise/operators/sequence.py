"""Row-ordered windows per ticker that stay balanced when one ticker is huge.

Moving averages, regime changes and crossover actions look back a fixed number
of *rows* in bar time order.  The obvious plan, ``Window.partitionBy("ticker")``,
sends every bar of a ticker to one task, so a single instrument that holds a
third of all rows would run in one task.  ``ordered_windows`` avoids that:

* keys with at most ``hot_rows`` rows (almost all of them) are evaluated with
  the plain per-key window: one shuffle on the key;
* a hot key is cut into contiguous time segments at approximate percentiles
  of its timestamps, each row gets its exact position in the key from segment
  sizes, and the key is re-cut into chunks of a fixed number of rows.  Every
  chunk also receives the ``lookback`` rows before it as read-only "halo"
  rows, so window frames that reach back into the previous chunk see the same
  rows as an unsplit window.  Halo rows are dropped after evaluation.

The result equals the unsplit evaluation exactly, whatever the thresholds are;
the thresholds only decide how work is spread.  Hot keys are collected, and the
table of their split points is broadcast.  Both are bounded by construction: a
key is hot only with more than ``hot_rows`` rows, so there are at most
``total_rows / hot_rows`` of them, each carrying at most ``max_segments`` split points.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from tickwise.session import checkpoint_dir

# A key with more rows than this is split over several tasks.
DEFAULT_HOT_ROWS = 2_000_000
# Upper bound on the number of time segments a hot key is cut into.
DEFAULT_MAX_SEGMENTS = 1024

_HELPERS = ["_n", "_splits", "_seg", "_r", "_start", "_chunk", "_halo", "_part"]


def ordered_windows(
    df: DataFrame,
    build: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    key: str = "ticker",
    order: str = "bar_ts",
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_segments: int = DEFAULT_MAX_SEGMENTS,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Apply ``build(frame, window)`` with ``window`` ordered by ``order`` within ``key``.

    ``df`` must be unique on (key, order).  ``build`` may read at most
    ``lookback`` rows before the current row (``lag`` offsets and frame starts
    included) and must not read rows after it, except through the helper
    column ``seq_last``.  Two helper columns are added before ``build`` runs:
    ``seq_pos`` (0-based position of the row within its key) and ``seq_last``
    (true on the key's last row).

    Whether any key is hot is checked first with a small counting job over
    ``sizing`` (default ``df``), which may be any frame with at least as many
    rows per key as ``df``, such as the raw input before de-duplication; it
    only needs the key column.  When no key is hot the plan is the plain
    per-key window.
    """
    if lookback < 0:
        raise ValueError("lookback must be >= 0")
    hot_keys = _hot_keys(df if sizing is None else sizing, key, hot_rows)
    if hot_keys is None:
        return _whole_keys(df, build, key, order)
    # Ordinary keys: one window per key, straight from the input.
    is_hot = _is_one_of(df, key, hot_keys)
    cold_out = _whole_keys(df.where(~is_hot), build, key, order)
    hot_out = _split_keys(df.where(is_hot), build, lookback, key, order, hot_rows, max_segments)
    return cold_out.unionByName(hot_out.select(*cold_out.columns))


def _is_one_of(df: DataFrame, key: str, keys: list) -> Column:
    """Whether a row has one of ``keys`` (a row without a key has none): a filter that table scans can use."""
    kind = df.schema[key].dataType
    values = [(F.struct(*map(F.lit, k)) if isinstance(k, Row) else F.lit(k)).cast(kind) for k in keys]
    return F.col(key).isNotNull() & F.col(key).isin(values)


def _whole_keys(
    df: DataFrame, build: Callable[[DataFrame, WindowSpec], DataFrame], key: str, order: str
) -> DataFrame:
    """``build`` with the plain window: all rows of a key in one task."""
    w = Window.partitionBy(key).orderBy(order)
    return build(_with_position(df, w, order), w)


def _split_keys(
    df: DataFrame,
    build: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    key: str,
    order: str,
    hot_rows: int,
    max_segments: int = DEFAULT_MAX_SEGMENTS,
) -> DataFrame:
    """``build`` over the rows of hot keys, each key spread over several tasks.

    The rows are written once, and all that follows is derived from that copy.  Exact
    positions come from time segments, then fixed-size chunks with halos.
    """
    chunk_rows = max(lookback + 1, hot_rows // 4)
    ts = _order_value(df, order)
    checkpoint_dir(df.sparkSession)
    hot = df.checkpoint()
    fracs = [i / max_segments for i in range(1, max_segments)]
    picks = F.expr(
        f"transform(sequence(1, greatest(_k - 1, 1)), j -> _q[cast(j * {max_segments} / _k as int) - 1])"
    )
    splits = (
        hot.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(ts, fracs, 16 * max_segments).alias("_q"))
        .withColumn("_k", F.least(F.lit(max_segments), F.ceil(F.col("_n") / F.lit(chunk_rows))).cast("int"))
        .withColumn(
            "_splits",
            F.when(F.col("_k") > 1, F.array_sort(F.array_distinct(picks))).otherwise(
                F.array().cast("array<bigint>")
            ),
        )
        .select(key, "_n", "_splits")
        .checkpoint()
    )
    hot_part = hot.join(F.broadcast(splits), key).withColumn(
        "_seg", F.size(F.filter("_splits", lambda x: x <= ts))
    )
    w_seg = Window.partitionBy(key, "_seg").orderBy(order)
    ranked = hot_part.withColumn("_r", F.row_number().over(w_seg))
    starts = (
        hot_part.groupBy(key, "_seg")
        .agg(F.count(F.lit(1)).alias("_m"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_m").over(
                    Window.partitionBy(key)
                    .orderBy("_seg")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(key, "_seg", "_start")
    )
    positioned = ranked.join(starts, [key, "_seg"]).withColumn(
        "seq_pos", (F.col("_start") + F.col("_r") - 1).cast("long")
    )
    chunk = F.floor(F.col("seq_pos") / F.lit(chunk_rows))
    needs_halo = (F.col("seq_pos") % F.lit(chunk_rows) >= F.lit(chunk_rows - lookback)) & (
        (chunk + 1) * F.lit(chunk_rows) < F.col("_n")
    )
    spread = (
        positioned.withColumn("_chunk", chunk)
        .withColumn(
            "_halo",
            F.explode(
                F.when(needs_halo, F.array(F.lit(False), F.lit(True))).otherwise(
                    F.array(F.lit(False))
                )
            ),
        )
        .withColumn("_part", F.col("_chunk") + F.col("_halo").cast("long"))
        .withColumn("seq_last", F.col("seq_pos") == F.col("_n") - 1)
    )
    w_chunk = Window.partitionBy(key, "_part").orderBy(order)
    hot_out = build(spread, w_chunk).where(~F.col("_halo"))
    return hot_out.drop(*[c for c in _HELPERS if c in hot_out.columns])


# Whether an input has a hot key is remembered per input plan for this long (seconds).
# The answer only picks the plan shape; both shapes give the same exact result,
# so a stale answer can cost balance but never correctness.
HOT_CHECK_TTL_CONF = "spark.tickwise.hotKeyCheckTtlSeconds"
DEFAULT_HOT_CHECK_TTL = 600
_hot_check_cache: dict[tuple, tuple[float, bool]] = {}


def has_hot_key(df: DataFrame, key: str = "ticker", hot_rows: int = DEFAULT_HOT_ROWS) -> bool:
    """Whether any key of ``df`` is so large that its windows are split over tasks."""
    return _hot_keys(df, key, hot_rows) is not None


def _hot_keys(sizing: DataFrame, key: str, hot_rows: int | None) -> list | None:
    """Keys of ``sizing`` with more than ``hot_rows`` rows, or None when there are none.

    The probe is one small job (a partial count per key); that there are none is
    remembered per input plan for a configurable time, like table statistics, so
    repeated queries over the same input skip it.  Rows without a key never count as hot.
    """
    if hot_rows is None:
        return None
    spark = sizing.sparkSession
    ttl = float(spark.conf.get(HOT_CHECK_TTL_CONF, str(DEFAULT_HOT_CHECK_TTL)))
    plan_key = (sizing._jdf.queryExecution().analyzed().semanticHash(), key, hot_rows)
    now = time.monotonic()
    cached = _hot_check_cache.get(plan_key)
    if cached is not None and now - cached[0] <= ttl and not cached[1]:
        return None
    counts = sizing.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n0"))
    keys = [row[0] for row in counts.where(F.col("_n0") > F.lit(hot_rows)).select(key).collect()]
    _hot_check_cache[plan_key] = (now, bool(keys))
    return keys or None


def reduced_windows(
    raw: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    build: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    key: str = "ticker",
    order: str = "bar_ts",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``ordered_windows(reduce(raw), build, ...)`` with a single shuffle of all but hot keys.

    ``reduce`` turns raw rows into rows unique on (key, order) by grouping on
    (key, order).  The raw rows of keys with at most ``hot_rows`` rows are
    hash-partitioned by ``key`` once: the de-duplicating aggregate and the
    windows then run on that one partitioning and sort order, so their plan has
    one exchange and one sort.  Rows of hot keys are told apart before the
    reduction, which for them keeps its own exchange on (key, order) with
    map-side combining, so copies of one row never gather in one task; then each
    hot key is spread over tasks as in ``ordered_windows``.

    ``hot_rows=None`` is for input already cut to a few rows per key: it is
    neither checked nor shuffled again.
    """
    hot_keys = _hot_keys(raw, key, hot_rows)
    if hot_keys is None:
        return _whole_keys(reduce(raw if hot_rows is None else raw.repartition(key)), build, key, order)
    is_hot = _is_one_of(raw, key, hot_keys)
    cold_out = _whole_keys(reduce(raw.where(~is_hot).repartition(key)), build, key, order)
    hot_out = _split_keys(reduce(raw.where(is_hot)), build, lookback, key, order, hot_rows)
    return cold_out.unionByName(hot_out.select(*cold_out.columns))


def _order_value(df: DataFrame, order: str) -> Column:
    """The order column as a long for percentiles: microseconds for times, else the integer."""
    kind = df.schema[order].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(order))
    if isinstance(kind, (ByteType, ShortType, IntegerType, LongType)):
        return F.col(order).cast("long")
    raise TypeError(f"order column {order} must be a timestamp or an integer, not {kind.simpleString()}")


def _with_position(df: DataFrame, w: WindowSpec, order: str) -> DataFrame:
    return df.withColumn("seq_pos", (F.row_number().over(w) - 1).cast("long")).withColumn(
        "seq_last", F.lead(F.col(order)).over(w).isNull()
    )


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_or(c: str | Column, n: int, w: WindowSpec, default) -> Column:
    return F.coalesce(F.lag(c, n).over(w), F.lit(default))
