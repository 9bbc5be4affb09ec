"""Headline feed: first items per ticker in feed order, with display defaults.

``row_number() <= k`` over a per-ticker window plans as a window group limit:
Spark keeps only ``k`` rows per ticker in every map task before the shuffle,
so a ticker with a huge feed does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_TITLE = "No Title"
NO_LINK = "No Link"
NO_NEWS = "No recent news found."
DEFAULT_TOP_K = 2


def top_news(news: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` items with the smallest feed position per ticker (no re-sort by time)."""
    w = Window.partitionBy("ticker").orderBy("pos")
    ranked = news.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "ticker", "rank", "news_id", "pos", "title", "link", "publisher"
    )


def news_digest(watched: DataFrame, news: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """First ``k`` headlines of every watched ticker with defaults, or one no-news line."""
    top = top_news(news, k).select(
        "ticker",
        "rank",
        F.coalesce(F.col("title"), F.lit(NO_TITLE)).alias("title"),
        F.coalesce(F.col("link"), F.lit(NO_LINK)).alias("link"),
    )
    joined = watched.join(top, "ticker", "left")
    return joined.select(
        "ticker",
        "rank",
        "title",
        "link",
        F.when(F.col("rank").isNull(), F.lit(NO_NEWS)).alias("note"),
    )


def news_clean(news: DataFrame) -> DataFrame:
    """One row per item with display defaults; ``has_title`` is false for blank titles."""
    blank = F.col("title").isNull() | F.col("title").rlike(r"(?U)^\s*$")
    return news.select(
        "news_id",
        "ticker",
        "pos",
        F.coalesce(F.col("title"), F.lit(NO_TITLE)).alias("title"),
        F.coalesce(F.col("link"), F.lit(NO_LINK)).alias("link"),
        "publisher",
        "published_ts",
        (~blank).alias("has_title"),
    )
