"""Score texts by a smoothed bigram model, read as a weighted backoff automaton.

A state stands for the last word.  It has an arc, weighted by log-probability,
for every word seen after it in training, and a failure arc, weighted by what is
left for all others, to the state without context.  A text is scored in one pass
from left to right.

The model grows with the corpus, so no task ever holds all of it.  Documents form
blocks of a few megabytes.  Each block sends its words and word pairs, once each,
with their training counts to the tasks that add them up, and gets back the
totals it asked about: exactly the part of the automaton that its texts can visit.

Words and pairs are told apart by 55 bits of a hash.  Two that agree in them share
their counts, which becomes likely from some hundred million different ones on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_WORDS = 100.0  # the context-free estimate weighs as much as so many words after a state
_BLOCK_BYTES, _BUCKET_BYTES = 4 << 20, 16 << 20
_START, _END = b" ", b"\n"  # no word contains white space
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEY_BITS = 56

REPLIES = "block int, bucket int, totals binary, tokens long, words long"
SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte of their value, so that the empty high bytes compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _folded(text: str) -> Column:
    """The text in lower case, compressed, as whole texts are shuffled twice."""

    @F.arrow_udf("binary")
    def fold(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress((text.as_py() or b"").lower()) for text in texts.cast(pa.large_binary())], pa.binary())

    return fold(text)


class _Block:
    """The texts of a block as word numbers, and the keys of its words and pairs of neighbours."""

    def __init__(self, docs: pa.Table, buckets: int):
        numbers, expand = {_START: 0, _END: 1}, zstandard.ZstdDecompressor().decompress
        self.texts = [
            [numbers.setdefault(word, len(numbers)) for word in [*expand(text.as_py()).split(), _END]]
            for text in docs.column("text")
        ]
        self.words = len(numbers)
        word = np.fromiter((n for text in self.texts for n in text), dtype=np.int64)
        lengths = [len(text) for text in self.texts]
        before = np.append(0, word[:-1])
        before[np.cumsum([0, *lengths[:-1]])] = 0
        learnt = np.repeat(docs.column("learn").to_numpy(), lengths)
        self.pairs, pair = np.unique(before * self.words + word, return_inverse=True)
        self.counts = np.concatenate(
            [np.bincount(word, learnt, minlength=self.words), np.bincount(pair, learnt, minlength=len(self.pairs))]
        )
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], dtype=np.uint64)
        first, second = np.divmod(self.pairs, self.words)
        both = ((hashes[first] * _MIX) ^ (hashes[second] + _MIX2)) * _MIX
        shift, one = np.uint64(64 - _KEY_BITS), np.uint64(1)
        keys = np.concatenate([(hashes >> shift) | one, (both >> shift) & ~one])  # odd: a word
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        bucket = ((self.keys >> np.uint64(_KEY_BITS - 32)) * np.uint64(buckets)) >> np.uint64(32)
        self.bounds = np.searchsorted(bucket, np.arange(buckets + 1))


def _ask(docs: pa.Table, buckets: int) -> pa.Table:
    """For each bucket of keys: the block's keys in it and their counts in training texts."""
    block = _Block(docs, buckets)
    counts, rows = block.counts[block.order], [(b, *block.bounds[b : b + 2]) for b in range(buckets)]
    rows = [(b, low, high) for b, low, high in rows if high > low]
    return pa.table(
        {
            "bucket": pa.array([b for b, _, _ in rows], pa.int32()),
            "block": pa.array([docs.column("block")[0].as_py()] * len(rows), pa.int32()),
            "keys": pa.array([_pack(np.diff(block.keys[low:high], prepend=np.uint64(0))) for _, low, high in rows], pa.binary()),
            "counts": pa.array([_pack(counts[low:high]) for _, low, high in rows], pa.binary()),
        }
    )


def _answer(asked: pa.Table) -> pa.Table:
    """The total of each key over all blocks, to each block that asked."""
    keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in asked.column("keys").to_pylist()]
    counts = np.concatenate([_unpack(x) for x in asked.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts)
    of_words = totals[(distinct & np.uint64(1)) == 1]
    replies = np.split(totals[place], np.cumsum([len(x) for x in keys])[:-1])
    rest = [0] * (len(keys) - 1)
    return pa.table(
        {
            "block": asked.column("block"),
            "bucket": asked.column("bucket"),
            "totals": pa.array(map(_pack, replies), pa.binary()),
            "tokens": pa.array([int(of_words.sum()), *rest], pa.int64()),
            "words": pa.array([int((of_words > 0).sum()), *rest], pa.int64()),
        }
    )


def _score(docs: pa.Table, replies: pa.Table, buckets: int, tokens: int, words: int) -> pa.Table:
    """Build the block's part of the automaton and run its texts through it."""
    block = _Block(docs, buckets)
    replies = replies.sort_by("bucket")
    totals = np.empty(len(block.keys))
    totals[block.order] = np.concatenate([_unpack(x) for x in replies.column("totals").to_pylist()])
    word_totals, pair_totals = totals[: block.words], totals[block.words :]
    alone = (word_totals + 1) / (tokens + words + 1)
    seen = word_totals.copy()
    seen[0] = word_totals[1]  # every text starts once and ends once
    backoff = PRIOR_WORDS / (seen + PRIOR_WORDS)

    known = pair_totals > 0
    first, second = np.divmod(block.pairs[known], block.words)
    weights = np.log10(pair_totals[known] / (seen[first] + PRIOR_WORDS) + backoff[first] * alone[second])
    arcs = dict(zip(block.pairs[known].tolist(), weights.tolist()))
    failure, context_free = np.log10(backoff).tolist(), np.log10(alone).tolist()

    scores = []
    for text in block.texts:
        state, total = 0, 0.0
        for word in text:
            arc = arcs.get(state * block.words + word)
            total += failure[state] + context_free[word] if arc is None else arc
            state = word
        scores.append(total)
    return pa.table(
        {
            "id": docs.column("id"),
            "n_tokens": pa.array([len(text) for text in block.texts], pa.int64()),
            "n_known": pa.array([int((word_totals[text] > 0).sum()) for text in block.texts], pa.int64()),
            "base_score": pa.array([float(np.log10(alone[text]).sum()) for text in block.texts], pa.float64()),
            "score": pa.array(scores, pa.float64()),
        }
    )


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows that ``learn_from`` picks.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (single words with add-one
    smoothing) and ``score`` (the bigram model).  A null text is empty.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks, buckets = size // _BLOCK_BYTES + 1, size // _BUCKET_BYTES + 1
    rows = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_col).cast("long").alias("id"),
        _folded(text_col).alias("text"),
        F.coalesce(learn_from, F.lit(False)).cast("double").alias("learn"),
    )
    asked = rows.groupBy("block").applyInArrow(
        lambda table: _ask(table, buckets), "bucket int, block int, keys binary, counts binary"
    )
    replies = asked.groupBy("bucket").applyInArrow(_answer, REPLIES).checkpoint()
    tokens, words = replies.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    scored = (
        rows.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(lambda own, answers: _score(own, answers, buckets, tokens, words), SCORES)
    )
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(tokens).cast("long"))
