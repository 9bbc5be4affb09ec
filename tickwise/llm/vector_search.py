"""Exact nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are cut into blocks of bounded size, and each task
multiplies one pair of blocks.  The product is taken of int8 codes first; the
rounding of the codes bounds how far it can be off, so only pairs that may still
reach a query's best k are recomputed from the original vectors.  A heap per query
merges the results of a task, and a ranked window those of all tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
BLOCK_ROWS = 8192
_TILE_ROWS = 1024


class _Codes:
    """Vectors as int8 codes with a scale each, and what is needed to bound the error of a product."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
        # Held as float32, in which sums of int8 products are exact up to a thousand dimensions.
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.float32)
        self.size = np.abs(self.codes).sum(axis=1)

    def upper_bounds(self, others: _Codes) -> np.ndarray:
        """The most that each inner product with the other vectors can be.

        Every component is off its code by at most half a step, on either side.
        """
        off = (self.size[:, None] + others.size[None, :]) / 2 + self.codes.shape[1] / 4
        products = self.codes.astype(np.float64) @ others.codes.T if self.codes.shape[1] > 1000 else self.codes @ others.codes.T
        return (products + off * (1 + 1e-5)) * self.scale[:, None] * others.scale[None, :]


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> Iterator[tuple[int, int, float]]:
    """The k best candidates of each query among two blocks: (query, candidate, score)."""

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return table.column("vec_id").to_numpy(), vectors.astype(np.float64)

    query_ids, query_vectors = read(queries)
    candidate_ids, candidate_vectors = read(candidates)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # worst first; among equals the largest id
    least = np.full(len(query_ids), -np.inf)
    codes = _Codes(query_vectors)
    for at in range(0, len(candidate_ids), _TILE_ROWS):
        tile, ids = _Codes(candidate_vectors[at : at + _TILE_ROWS]), candidate_ids[at : at + _TILE_ROWS]
        bounds = codes.upper_bounds(tile)
        for row in np.flatnonzero((bounds >= least[:, None]).any(axis=1)).tolist():
            near = np.flatnonzero((bounds[row] >= least[row]) & (ids != query_ids[row]))
            scores = (tile.vectors[near] * query_vectors[row]).sum(axis=1)
            if len(near) > k:  # only the best k of the tile can enter the heap
                order = np.lexsort((ids[near], -scores))[:k]
                near, scores = near[order], scores[order]
            heap = heaps[row]
            for score, other in zip(scores.tolist(), ids[near].tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -other))
                elif (score, -other) > heap[0]:
                    heapq.heapreplace(heap, (score, -other))
            if len(heap) == k:
                least[row] = heap[0][0]
    for query, heap in zip(query_ids.tolist(), heaps):
        yield from ((query, -other, score) for score, other in heap)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = NEIGHBOURS,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k vectors with the largest inner product for every row that ``is_query`` (SQL) picks.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    A query never finds its own id.  Vectors that are null, empty or zero, or hold
    null or non-finite components, take no part; vectors meet only those of their
    own length.  Rows that share an id count once, with the largest vector.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = (
        vectors.where(F.col(id_col).isNotNull() & usable)
        .withColumn("_is_query", F.expr(is_query))
        .groupBy(F.col(id_col).cast("long").alias("vec_id"))
        .agg(F.max(values).alias("vector"), F.max("_is_query").alias("is_query"))
        .withColumn("length", F.size("vector"))
        .checkpoint()
    )
    blocks = rows.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks, query_blocks = (max(1, -(-count // block_rows)) for count in blocks)

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.select(
            "vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), others.alias(other)
        )

    def multiply(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = list(_best(queries, candidates, k)) if queries.num_rows and candidates.num_rows else []
        columns = zip(*found) if found else [[]] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    key = ["length", "query_block", "candidate_block"]
    queries = spread(rows.where("is_query"), "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = spread(rows, "candidate_block", candidate_blocks, "query_block", query_blocks)
    found = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(multiply, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
