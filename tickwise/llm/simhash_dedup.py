"""Near duplicates by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint takes, bit by bit, the majority of its word
shingles' hashes.  To find fingerprints that differ in at most two bits, each is
entered in an index under every value in the small Hamming ball around its two
segments: one bit changed in one segment, the other segment kept.  Two
fingerprints within two bits always meet under some value, and no value can hold
more than 65 distinct fingerprints, so huge groups of near copies cost no more
than the same number of unrelated texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_AT_ONCE = 1 << 16
_PRINTS_PER_TASK = 10_000


def _fingerprint(data: bytes, words: int) -> int:
    tokens = data.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not tokens:
        return 0
    text, lengths = b" ".join(tokens), np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(tokens) - words + 1)].tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        pairs = zip(starts[at : at + _AT_ONCE], ends[at : at + _AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(text[s:e], _SEED) for s, e in pairs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed long; 0 for a text without words, and for null."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", words) for t in texts.cast(pa.binary())], type=pa.int64())

    return fingerprint(text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` (0 to 2) of each other.

    Not every close pair is listed: under each index value all fingerprints are
    tied to one of them, which leaves the same connected components.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    (name,) = fingerprints.columns
    # One segment of 32 bits with one bit changed, the other as it is; and the fingerprint itself.
    changes = [0] + [1 << bit for bit in range(63)] + [-(1 << 63)] if max_bits else []
    entries = fingerprints.select(
        F.col(name).alias("fingerprint"),
        F.explode(F.array(*map(F.lit, changes)) if changes else F.array().cast("array<long>")).alias("change"),
    ).withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("change")))
    # Within one bit, only the fingerprint that equals the value can stand in the middle.
    middle = F.col("fingerprint") if max_bits == 2 else F.when(F.col("change") == 0, F.col("fingerprint"))
    return (
        entries.groupBy("value")
        .agg(F.min(middle).alias("a"), F.collect_set("fingerprint").alias("found"))
        .where(F.size("found") > 1)
        .select("a", F.explode("found").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id that links of at most ``max_bits`` bits reach.  Texts without
    words, and null texts, share fingerprint 0.  A repeated id keeps a row for
    each of its rows; rows without an id are left out.
    """
    prints = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), simhash(text_col, words).alias("fingerprint"))
        .checkpoint()
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    # Each fingerprint makes 65 entries: spread them by their number, as their own size is small.
    spread = distinct.select("fingerprint").repartition(1 + distinct.count() // _PRINTS_PER_TASK)
    parts = connected_components(fingerprint_links(spread, max_bits))
    placed = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents with the smallest id of each group, with all their columns.

    Rows without an id are left out; of rows that share an id one stays.
    """
    kept = near_duplicates(docs, id_col, text_col, words, max_bits).where(F.col(id_col) == F.col("component_id"))
    return docs.join(kept.select(id_col), id_col, "left_semi").dropDuplicates([id_col])
