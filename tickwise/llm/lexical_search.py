"""Ranked lexical search: the best documents for each of many stated items.

Only words of the items matter, so a document shrinks to its bag: how often it
holds each of those words, and a number that stands for its length.  Documents
with identical bags have identical scores.  They form one class, which is scored
once, however many copies it has, and gives way to its documents in the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir

RESULTS = 10
ITEM_BYTES = 16 << 20
_BROADCAST_BYTES = 32 << 20
_PART = 4 << 20
_CELLS = 4 << 20  # numbers in memory at once
# Words are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z lose their case.
_FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def word_counts(text: bytes | None) -> Counter[bytes]:
    """How often each word occurs in the whole text, given as UTF-8."""
    data, counts, at = (text or b"").translate(_FOLDED), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + _PART)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


@dataclass(frozen=True)
class Items:
    """Items with the numbers of their words, and the number of every word."""

    ids: list[int]
    words: list[np.ndarray]
    numbers: dict[bytes, int]


def _read_items(items: DataFrame) -> Items:
    @F.arrow_udf("array<binary>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([list(word_counts(text.as_py())) for text in texts.cast(pa.large_binary())], pa.list_(pa.binary()))

    numbers: dict[bytes, int] = {}
    own: dict[int, set[int]] = defaultdict(set)
    for row in items.select("item_id", words("text").alias("words")).toLocalIterator():
        own[row.item_id].update(numbers.setdefault(bytes(word), len(numbers)) for word in row.words)
    return Items(list(own), [np.array(sorted(x), dtype=np.int64) for x in own.values()], numbers)


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and count of every entry of these bags."""
    sizes = pc.binary_length(bags).to_numpy(zero_copy_only=False) // 8
    entries = np.frombuffer(b"".join(bags.to_pylist()), dtype="<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), entries[:, 0], entries[:, 1]


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, number of words, and the bag: pairs of word number and count, by word number."""

    @F.arrow_udf("struct<n:long,bag:binary>")
    def bag(texts: pa.Array) -> pa.Array:
        sizes, bags = [], []
        for text in texts.cast(pa.large_binary()):
            counts = word_counts(text.as_py())
            known = sorted((numbers[word], count) for word, count in counts.items() if word in numbers)
            sizes.append(counts.total())
            bags.append(np.array(known, dtype="<i4").tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["n", "bag"])

    return docs.select("doc_id", bag("text").alias("found")).select("doc_id", "found.*")


def _weights(classes: DataFrame, words: int, documents: int) -> np.ndarray:
    """Weight of every word, from the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(words, dtype=np.int64)
        for batch in batches:
            row, word, _ = _entries(batch.column("bag"))
            np.add.at(held, word, batch.column("copies").to_numpy()[row])
        found = np.flatnonzero(held)
        yield pa.record_batch([pa.array(found), pa.array(held[found])], names=["word", "held"])

    held = classes.select("bag", "copies").mapInArrow(count, "word long, held long").groupBy("word").agg(F.sum("held"))
    weights = np.zeros(words, dtype=np.int64)
    for word, df in held.toLocalIterator():
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return weights


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """For every item the k classes with the highest score above 0; equal ones by their smallest doc_id."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int, int]]] = [[] for _ in items.ids]  # score, less the first doc_id, class
        least = np.ones(len(items.ids), dtype=np.int64)
        for batch in batches:
            m, first, own = (batch.column(name).to_numpy() for name in ("m", "first", "class"))
            row, word, count = _entries(batch.column("bag"))
            gains = weights[word] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
            starts, low = np.searchsorted(row, np.arange(len(m) + 1)), 0
            while low < len(m):  # some classes at a time, as a table of words by classes
                high = min(len(m), low + 2048)
                while high > low + 1 and (high - low) * min(len(weights), starts[high] - starts[low]) > _CELLS:
                    high = (low + high) // 2
                at, end = starts[low], starts[high]
                held, place = np.unique(word[at:end], return_inverse=True)
                table = np.zeros((len(held), high - low), dtype=np.int64)
                table[place, row[at:end] - low] = gains[at:end]
                where = np.full(len(weights), -1)
                where[held] = np.arange(len(held))
                for item, words in enumerate(items.words):
                    rows = where[words]
                    scores = table[rows[rows >= 0]].sum(axis=0)
                    near = np.flatnonzero(scores >= least[item])
                    if len(near):
                        new = zip(scores[near].tolist(), (-first[low + near]).tolist(), own[low + near].tolist())
                        best[item] = sorted([*best[item], *new], reverse=True)[:k]
                        if len(best[item]) == k:
                            least[item] = best[item][-1][0]
                low = high
        found = [(item, score, -first, own) for item, rows in zip(items.ids, best) for score, first, own in rows]
        columns = zip(*found) if found else [[]] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item_id", "score", "first", "class"])

    found = classes.select("m", "bag", "first", "class").mapInArrow(score, "item_id long, score long, first long, class long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "first", "class"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("item_id", "score", "class")


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    found = _bags(docs, items.numbers).checkpoint()
    documents, length = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = F.expr(f"(cast(n as decimal(19, 0)) * cast({90 * documents} as decimal(19, 0))) div {max(1, length)}")
    found = found.where(F.length("bag") > 0).withColumn("m", 10 + share)
    # Grouping compares whole bags, not only their hashes.
    classes = found.groupBy("m", "bag").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = classes.withColumn("class", F.monotonically_increasing_id()).checkpoint()
    best = _best_classes(classes, items, _weights(classes, len(items.numbers), documents), k).checkpoint()

    wanted = classes.join(best.select("class").distinct(), "class", "left_semi").select("m", "bag", "class").checkpoint()
    if (wanted.agg(F.sum(F.length("bag") + 16)).first()[0] or 0) <= _BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    by_id = F.row_number().over(Window.partitionBy("class").orderBy("doc_id"))
    members = found.join(wanted, ["m", "bag"]).select("class", "doc_id").withColumn("place", by_id).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = best.join(members, "class").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = RESULTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """The k documents with the highest score above 0 for every item.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id.
    A word weighs more the fewer documents hold it, and counts for less in long
    documents and when it is repeated.  Ids are whole numbers; rows without one
    are left out.  Null and empty texts have no words.  Documents that share an id
    count as so many documents; items that share one are one item with the words
    of them all.

    Items are searched in groups of about ``item_bytes`` of text.  The words of one
    group at a time pass through Spark's driver, and each group reads all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("item_id is not null")
    checkpoint_dir(docs.sparkSession)
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = _search(docs, _read_items(items.where(group == 0)), k)
    for number in range(1, groups):
        found = found.union(_search(docs, _read_items(items.where(group == number)), k))
    return found
