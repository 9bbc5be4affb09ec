"""Divide documents into shards of near equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side.
Each round counts the exact bytes below a set of candidate boundaries over all
partitions, and narrows the candidates, until every shard's boundary is within
the tolerance.  Only then do documents move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 0.001  # of a shard's size
DIVIDE_FROM = 0.01  # equal texts that together exceed this share of a shard may be divided
_PROBES = 1024  # candidates between the bounds of each boundary and round
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_ROWS_PER_TASK = 200_000


def _bytes_below(rows: DataFrame, probes: list[int]) -> list[int]:
    """Exact sum of ``size`` over the rows with a ``place`` below each probe (ascending)."""
    limits = np.array(probes, dtype=np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(limits) + 1, dtype=np.int64)
        for batch in batches:
            slots = np.searchsorted(limits, batch.column(0).to_numpy(), side="right")
            np.add.at(total, slots, batch.column(1).to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "size": total[used]})

    counted = rows.select("place", "size").mapInArrow(histogram, "slot long, size long")
    sizes = [0] * (len(probes) + 1)
    for slot, size in counted.groupBy("slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return np.cumsum(sizes[:-1]).tolist()


def _boundaries(rows: DataFrame, targets: list[int], slack: float) -> list[tuple[int, int, bool]]:
    """For each target a boundary, the bytes below it, and whether these are within the slack.

    If not, all bytes between the boundary and the target share the boundary's place.
    """
    bounds = [(_LEAST, 0, _MOST) for _ in targets]  # a place, the bytes below it, and a place with too many below
    done = [False] * len(targets)
    while any(not d and high - low > 1 for d, (low, _, high) in zip(done, bounds)):
        open_ = [i for i, (low, _, high) in enumerate(bounds) if not done[i] and high - low > 1]
        steps = {
            i: sorted({bounds[i][0] + (bounds[i][2] - bounds[i][0]) * n // _PROBES for n in range(1, _PROBES)} - {bounds[i][0]})
            for i in open_
        }
        probes = sorted({probe for own in steps.values() for probe in own})
        below = dict(zip(probes, _bytes_below(rows, probes)))
        for i in open_:
            low, under, high = bounds[i]
            for probe in steps[i]:
                if abs(below[probe] - targets[i]) <= slack:
                    low, under, done[i] = probe, below[probe], True
                    break
                if below[probe] > targets[i]:
                    high = probe
                    break
                low, under = probe, below[probe]
            bounds[i] = (low, under, high)
    return [(low, under, d or abs(under - target) <= slack) for (low, under, _), d, target in zip(bounds, done, targets)]


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with ``size`` (UTF-8 bytes plus 1), ``shard`` from 0, and ``slot``, gapless from 0 in each shard.

    Shards differ from the mean by at most the tolerance, or by one document.
    Equal texts share a shard, except for a group too large for that, which is
    divided by id.  A null text counts as empty.  Columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.withColumn("size", F.octet_length(text).cast("long") + 1)
    rows = sized.select(F.xxhash64(text).alias("place"), F.coalesce(F.xxhash64(id_col), F.lit(0)).alias("nth"), "size").checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = [total * n // shards for n in range(1, shards)]
    slack = tolerance * total / shards / 2

    shard = F.lit(0)
    place, nth = F.xxhash64(text), F.coalesce(F.xxhash64(id_col), F.lit(0))
    found = _boundaries(rows, targets, slack) if total else []
    on_bound = rows.where(F.col("place").isin([bound for bound, _, close in found if not close]))
    groups = {row["place"]: row for row in on_bound.groupBy("place").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    for target, (bound, below, close) in zip(targets, found):
        group = None if close else groups.get(bound)
        if group is None:
            after = place >= bound
        elif group["n"] > 1 and group["size"] > DIVIDE_FROM * total / shards:
            same = rows.where(F.col("place") == bound).select(F.col("nth").alias("place"), "size")
            ((within, _, _),) = _boundaries(same, [target - below], slack)
            after = (place > bound) | ((place == bound) & (nth >= within))
        else:  # whole, to the side that leaves the sizes closer
            after = place > bound if target - below > group["size"] / 2 else place >= bound
        shard = shard + after.cast("int")

    # Number the rows of a shard in parts of bounded size.
    parts = max(1, count // (shards * _ROWS_PER_TASK))
    placed = sized.withColumn("shard", shard).withColumn("_part", F.pmod(nth, F.lit(parts)).cast("int"))
    sizes = placed.groupBy("shard", "_part").count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_ahead"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(nth, place))
    return (
        placed.withColumn("_own", own)
        .join(ahead, ["shard", "_part"])
        .withColumn("slot", F.col("_ahead") + F.col("_own") - 1)
        .drop("_part", "_ahead", "_own")
    )
