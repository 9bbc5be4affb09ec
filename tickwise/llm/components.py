"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (two long columns) with the node that stands for its component.

    In each step a node merges into whichever node of itself and its neighbours
    comes first in a fresh pseudo-random order; links between merged nodes go
    on.  The table shrinks by a constant factor a step, whatever the shape of
    the components, so a long chain needs few steps.  Each step is written to
    the checkpoint folder.  Null ends and links to itself are ignored.
    """
    one, other = links.columns
    links = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a <> b").checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        step = F.lit(len(steps))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(
            F.min(F.struct(F.xxhash64("b", step).alias("place"), F.col("b").alias("node"))).alias("first")
        )
        merged = first.select(
            F.col("a").alias("node"),
            F.when(F.col("first.place") < F.xxhash64("a", step), F.col("first.node")).otherwise(F.col("a")).alias("into"),
        ).checkpoint()
        steps.append(merged)
        links = (
            links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("into", "component")
    while steps:
        later = found.withColumnRenamed("node", "into")
        found = steps.pop().join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
