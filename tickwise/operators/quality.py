"""Ingest and data-quality operators for the bar history and the live feed.

All of them are aggregations keyed by (ticker, bar_ts) or by ticker.  Exact
repeats are collapsed by a partial aggregate over whole rows first, so copies
of one row never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import finite_or_null, is_finite
from tickwise.operators.bars import BAR_COLUMNS, reduce_bars

# A bar version is late when it was ingested more than this many days after its bar time.
LATE_AFTER_DAYS = 7


def clean_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, bar_ts) with restatements resolved and unusable closes flagged."""
    keep = ["open", "high", "low", "volume", "tz"]
    r = reduce_bars(bars, keep=keep, with_versions=True)
    return r.select(
        "ticker",
        "bar_ts",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.coalesce(F.col("tz"), F.lit("UTC")).alias("tz"),
        "ingested_ts",
        "close_valid",
        "n_versions",
    )


def quarantined_bars(bars: DataFrame) -> DataFrame:
    """Raw rows whose close is NULL, NaN or infinite."""
    return bars.where(~is_finite(F.col("close")))


def _versions(bars: DataFrame) -> DataFrame:
    """Distinct whole rows of the raw bars with their multiplicity ``_copies``."""
    return bars.groupBy("ticker", "bar_ts", *BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def _order_key(ts: str) -> Column:
    ok = is_finite(F.col("close"))
    return F.struct(F.col(ts).alias("_t"), ok.alias("_ok"), F.when(ok, F.col("close")).alias("_k"))


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per-ticker counts of rows, bars, repeats, restatements, missing closes and late rows."""
    late = F.col("ingested_ts") > F.col("bar_ts") + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    per_bar = _versions(bars).groupBy("ticker", "bar_ts").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(late).alias("_late"),
        F.max(_order_key("ingested_ts")).alias("_win"),
    )
    return per_bar.groupBy("ticker").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_exact_repeats"),
        F.count_if(F.col("_distinct") > 1).cast("bigint").alias("n_restated"),
        F.count_if(~F.col("_win._ok")).cast("bigint").alias("n_missing_close"),
        F.sum("_late").cast("bigint").alias("n_late"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
    )


def bar_restatements(bars: DataFrame) -> DataFrame:
    """Restated bars with their first and final close and ingestion times."""
    per_bar = _versions(bars).groupBy("ticker", "bar_ts").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(_order_key("ingested_ts")).alias("_first"),
        F.max(_order_key("ingested_ts")).alias("_final"),
    )
    return per_bar.where(F.col("n_versions") > 1).select(
        "ticker",
        "bar_ts",
        F.col("_first._k").alias("first_close"),
        F.col("_first._t").alias("first_ingested_ts"),
        F.col("_final._k").alias("final_close"),
        F.col("_final._t").alias("final_ingested_ts"),
        F.col("n_versions").cast("int"),
    )


def _feed_key() -> Column:
    ok = is_finite(F.col("close"))
    return F.struct(
        F.col("revision").alias("_rev"),
        F.col("arrival_ts").alias("_t"),
        ok.alias("_ok"),
        F.when(ok, F.col("close")).alias("_k"),
    )


def feed_latest_revision(updates: DataFrame) -> DataFrame:
    """Final version of every fed bar: highest revision, then latest arrival, then largest close."""
    g = updates.groupBy("ticker", "bar_ts").agg(
        F.max(_feed_key()).alias("_w"),
        F.count_distinct("revision").cast("int").alias("n_revisions"),
        F.min("arrival_ts").alias("first_arrival_ts"),
    )
    return g.select(
        "ticker",
        "bar_ts",
        F.col("_w._rev").alias("revision"),
        F.col("_w._k").alias("close"),
        F.col("_w._t").alias("arrival_ts"),
        "n_revisions",
        "first_arrival_ts",
    )


def merge_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the final feed version of each bar into the reduced history.

    ``history`` comes from ``reduce_bars`` and ``feed`` from
    ``feed_latest_revision``.  Feed values replace history values for the same
    bar; the full outer join is keyed by (ticker, bar_ts), which spreads evenly.
    """
    h = history.select("ticker", "bar_ts", F.col("close").alias("_hclose"))
    f = feed.select("ticker", "bar_ts", F.col("close").alias("_fclose"), "revision", F.lit(True).alias("_in_feed"))
    j = h.join(f, ["ticker", "bar_ts"], "full_outer")
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    return j.select(
        "ticker",
        "bar_ts",
        finite_or_null(F.when(in_feed, F.col("_fclose")).otherwise(F.col("_hclose"))).alias("close"),
        F.when(in_feed, F.col("revision")).alias("revision"),
        F.when(in_feed, F.lit("feed")).otherwise(F.lit("history")).alias("source"),
    )


def feed_quality(updates: DataFrame) -> DataFrame:
    """Per-ticker delivery statistics of the live feed.

    A correction is out of order when some row of the same bar with a strictly
    earlier arrival already carried a higher revision.  Equivalently, a row
    with revision ``v`` arriving at ``a`` is out of order when some revision
    above ``v`` first arrived before ``a``.  The first arrival of every
    (bar, revision) is a partial aggregate, the earliest first arrival of any
    higher revision is a running minimum over the bar's distinct revisions,
    and rows meet it through a join on (ticker, bar_ts, revision), which
    adaptive execution splits when one key is large.  No task has to hold all
    deliveries of one bar, however many there are.
    """
    whole = updates.groupBy("ticker", "bar_ts", "revision", "close", "arrival_ts").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    keys = ["ticker", "bar_ts", "revision"]
    higher = (
        Window.partitionBy("ticker", "bar_ts")
        .orderBy(F.col("revision").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = (
        whole.groupBy(*keys)
        .agg(F.min("arrival_ts").alias("_first"))
        .withColumn("_higher_first", F.min("_first").over(higher))
        .select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_higher_first")
    )
    flagged = whole.join(
        thresholds,
        [whole[k].eqNullSafe(thresholds[f"_t_{k}"]) for k in keys],
    ).withColumn(
        "_ooo",
        F.coalesce(
            F.col("revision").isNotNull() & (F.col("_higher_first") < F.col("arrival_ts")),
            F.lit(False),
        ),
    )
    per_bar = flagged.groupBy("ticker", "bar_ts").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("revision").alias("_revs"),
        F.count_if("_ooo").alias("_ooo"),
        F.sum(F.when(~is_finite(F.col("close")), F.col("_copies")).otherwise(0)).alias("_nan"),
        F.min("arrival_ts").alias("_first"),
        F.max("arrival_ts").alias("_last"),
    )
    return per_bar.groupBy("ticker").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("_revs") > 1).cast("bigint").alias("n_corrected"),
        F.sum("_ooo").cast("bigint").alias("n_out_of_order"),
        F.sum("_nan").cast("bigint").alias("n_nan_close"),
        F.min("_first").alias("first_arrival_ts"),
        F.max("_last").alias("last_arrival_ts"),
    )
