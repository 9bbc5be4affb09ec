"""Exact top-k search by inner product, with a ball tree for each shard of the vectors.

A node of a tree bounds the product of a query with all vectors below it: the
product with the ball's centre, plus its radius times the query's length.  Nodes
are opened from the highest bound down, and one whose bound is below a query's
kth score is never opened for that query.  A query first searches the shard that
it lies in; the kth score found there goes along to all other shards.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 65_536
QUERY_ROWS = 32_768
_LEAF_ROWS = 256
_AT_ONCE = 2048  # queries that walk through a tree together
_NONE = -(2.0**62)  # below every score
_EXACT = 2.0**53  # whole numbers up to here are exact in doubles


@dataclass(frozen=True)
class Node:
    """A ball around the rows from ``low`` to ``high`` of the tree's tables."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    children: tuple[Node, ...]


class BallTree:
    """Vectors of whole numbers, arranged for searches of the ``k`` largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors only the k + 1 smallest ids can be among the best k of a query other than themselves.
        order = np.argsort(ids, kind="stable")
        ids, vectors, self.k = ids[order], vectors[order].astype(np.float64), k
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by_vector = np.argsort(same.ravel(), kind="stable")
        starts = np.flatnonzero(np.diff(same.ravel()[by_vector], prepend=-1))
        place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
        kept = np.sort(by_vector[place <= k])
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.longest = float(np.sqrt((self.vectors**2).sum(axis=1).max(initial=0)))
        self.root = self._node(0, len(self.ids)) if len(kept) else None

    def _node(self, low: int, high: int) -> Node:
        """Arrange these rows below a ball: halves along the line between two far-off vectors."""
        rows = self.vectors[low:high]
        centre = rows.mean(axis=0)
        apart = ((rows - centre) ** 2).sum(axis=1)
        children: tuple[Node, ...] = ()
        if high - low > _LEAF_ROWS and apart.max() > 0:
            one = rows[apart.argmax()]
            other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
            half = (high - low) // 2
            side = np.argpartition(rows @ (one - other), half)
            order = low + np.concatenate([np.sort(side[:half]), np.sort(side[half:])])  # by id within a leaf
            self.vectors[low:high], self.ids[low:high] = self.vectors[order], self.ids[order]
            children = (self._node(low, low + half), self._node(low + half, high))
        return Node(low, high, centre, float(np.sqrt(apart.max())), children)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k, best first; ``_NONE`` where fewer reach the score ``least``."""
        scores, found = np.full((len(ids), self.k), _NONE), np.full((len(ids), self.k), np.iinfo(np.int64).max)
        for at in range(0, len(ids) if self.root else 0, _AT_ONCE):
            part = slice(at, at + _AT_ONCE)
            self._walk(ids[part], queries[part], least[part].copy(), scores[part], found[part])
        return scores, found

    def _bounds(self, node: Node, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # Scores are whole numbers, so that a little more makes up for rounding.
        return queries @ node.centre + lengths * (node.radius + 1e-12 * self.longest) + 0.01

    def _walk(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        lengths = np.sqrt((queries**2).sum(axis=1))
        if lengths.max(initial=0) * self.longest >= _EXACT:
            raise OverflowError("inner products beyond 2^53 can't be ranked exactly")
        everyone = np.arange(len(own))
        nodes = [(0.0, 0, self.root, everyone, self._bounds(self.root, queries, lengths))]
        opened = 1
        while nodes:
            _, _, node, rows, bounds = heapq.heappop(nodes)
            rows = rows[bounds >= least[rows]]
            if not len(rows):
                continue
            if not node.children:
                self._scan(node, rows, own, queries, least, scores, found)
            for child in node.children:
                bounds = self._bounds(child, queries[rows], lengths[rows])
                heapq.heappush(nodes, (-bounds.max(), opened, child, rows, bounds))
                opened += 1

    def _scan(self, leaf: Node, rows, own, queries, least, scores, found) -> None:
        """Bring the leaf's vectors into the best k of these queries."""
        for low in range(leaf.low, leaf.high, _LEAF_ROWS):
            ids, vectors = (x[low : min(low + _LEAF_ROWS, leaf.high)] for x in (self.ids, self.vectors))
            products = queries[rows] @ vectors.T
            near = products.max(axis=1) >= least[rows]
            asking, products = rows[near], np.rint(products[near])
            products[ids == own[asking][:, None]] = _NONE
            order = np.lexsort((np.broadcast_to(ids, products.shape), -products), axis=1)[:, : self.k]
            both = np.concatenate([scores[asking], np.take_along_axis(products, order, axis=1)], axis=1)
            both_ids = np.concatenate([found[asking], ids[order]], axis=1)
            order = np.lexsort((both_ids, -both), axis=1)[:, : self.k]
            scores[asking], found[asking] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
            least[asking] = np.maximum(least[asking], scores[asking, -1])


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1).astype(np.float64)


def largest_products(
    vectors: DataFrame,
    is_query: Column | str,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The k other vectors with the largest inner product for every row that ``is_query`` picks.

    ``vector_col`` holds arrays of whole numbers (long).  Returns query_id, rank
    (from 1), vec_id and score (long); ties go to the smaller id.  Arrays that are
    null or hold a null take no part, nor do rows without an id; vectors meet only
    those of their own length.  Rows that share an id count once, with the largest
    vector.  Products of 2^53 and more raise an error.
    """
    spark = vectors.sparkSession
    asks = F.expr(is_query) if isinstance(is_query, str) else is_query
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), asks.alias("asks"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("length", F.size("vector"))
        .checkpoint()
    )
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    # As many shards as cores at least, if they hold some leaves each.
    shards = max(1, -(-count // shard_rows), min(spark.sparkContext.defaultParallelism, count // (4 * _LEAF_ROWS)))
    parts = max(1, -(-asking // query_rows))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, least = (queries.column(name).to_numpy() for name in ("vec_id", "least"))
        scores, found = np.zeros((0, k)), np.zeros((0, k), dtype=np.int64)
        if len(ids) and candidates.num_rows:
            tree = BallTree(candidates.column("vec_id").to_numpy(), _matrix(candidates), k)
            scores, found = tree.search(ids, _matrix(queries), least)
        row, column = np.nonzero(scores > _NONE)
        columns = [ids[row], found[row, column], scores[row, column].astype(np.int64)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def searched(queries: DataFrame, parts: int) -> DataFrame:
        """Queries with a shard and a part of the queries each, over the vectors of that shard."""
        key = ["length", "shard", "part"]
        every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        candidates = rows.select("vec_id", "vector", "length", home.alias("shard"), every_part.alias("part"))
        queries = queries.toDF(*queries.columns)  # both sides come from one table: columns of their own
        both = queries.groupBy(*key).cogroup(candidates.groupBy(*key))
        return both.applyInArrow(search, "query_id long, vec_id long, score long")

    queries = rows.where("asks").select("vec_id", "vector", "length", home.alias("home"))
    at_home = queries.select("*", F.col("home").alias("shard"), F.lit(0).alias("part"), F.lit(_NONE).alias("least"))
    found = searched(at_home, 1)
    if shards > 1:
        found = found.checkpoint()
        kth = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("kth"), F.count("*").alias("n"))
        least = F.when(F.col("n") == k, F.col("kth").cast("double")).otherwise(F.lit(_NONE))
        others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("home")))
        part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).cast("int")
        abroad = queries.join(kth, "vec_id", "left").select("*", others.alias("shard"), part.alias("part"), least.alias("least"))
        found = found.union(searched(abroad, parts))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
