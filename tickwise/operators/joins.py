"""Join helpers.

Lookup tables such as watchlists are small in practice but not bounded by
construction.  ``broadcast_if_small`` broadcasts a side only when the
optimizer's size estimate for it (from file sizes, after filters and column
pruning) is under a byte limit; no job runs for the check.  Beyond the limit
the join stays a shuffle join, where adaptive execution can still switch to a
broadcast at run time and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated bytes a lookup side may have and still be broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (an upper-bound style estimate)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct ticker texts of all watchlists, compared exactly (case and spaces matter)."""
    return watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def company_names(df: DataFrame, instruments: DataFrame, out: str = "company_name") -> DataFrame:
    """Left-join ``instruments.long_name``; the ticker itself when absent or NULL.

    An empty name is kept as empty.  ``instruments`` has one row per ticker
    and ``df`` is a per-ticker result, so neither side is skewed and the
    optimizer picks the join strategy from their sizes.
    """
    names = instruments.select("ticker", F.col("long_name").alias("_long_name"))
    return (
        df.join(names, "ticker", "left")
        .withColumn(out, F.coalesce(F.col("_long_name"), F.col("ticker")))
        .drop("_long_name")
    )
