"""Pack tokenised documents into fixed-length training sequences with a controlled source mixture.

The documents of each source form a queue.  Token by token, deficit round-robin
fills windows of many sequences: each source is owed its share of a window, gets
whole runs of tokens, and carries what it is still owed into the next window.
What a source was given up to any window therefore has a closed form, so every
task lays out its own documents without waiting for the windows before them.  No
source is ever a whole run behind its target, and the documents of a small source
stay together instead of being spread over all windows token by token.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tokens import broadcast_if_few, encoder, small_batches, tokenizer_path
from tickwise.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64
END_OF_DOCUMENT = 1

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


@dataclass(frozen=True)
class _Phase:
    """A stretch of windows in which the same sources have tokens left; tuples hold a value per source."""

    begins: int  # output position
    given: tuple[int, ...]  # tokens given out before it
    left: tuple[int, ...]
    weights: tuple[int, ...]
    run: int

    def taken(self, windows: int, size: int) -> list[int]:
        """Tokens that the phase's first windows take of each source: all that is owed, in whole runs or to its end."""
        owed = [windows * size * weight // sum(self.weights) for weight in self.weights]
        return [n if tokens >= n else tokens // self.run * self.run for n, tokens in zip(self.left, owed)]


class Mixture:
    """Where each token of each source queue goes in the output.

    ``totals`` are the tokens per source; ``weights`` the target proportions, by
    default those of the totals, so that all queues end together.  When a source
    runs out, the others share its part by their weights; sources without a
    weight come last.  A source gives ``run`` tokens at a time.
    """

    def __init__(self, totals: dict[str, int], weights: dict[str, float] | None, window: int, run: int = 1):
        sources = sorted(source for source, n in totals.items() if n)
        self.number = {source: i for i, source in enumerate(sources)}
        self.window = window
        left = [totals[source] for source in sources]
        wanted = [Fraction(weights.get(source, 0)) if weights else Fraction(n) for source, n in zip(sources, left)]
        whole = lcm(*(w.denominator for w in wanted))
        given, begins, self.phases = [0] * len(left), 0, []
        while any(left):
            active = [int(w * whole) if n else 0 for w, n in zip(wanted, left)]
            active = active if any(active) else left
            phase = _Phase(begins, tuple(given), tuple(left), tuple(active), run)
            self.phases.append(phase)
            # It ends with the first window that empties a queue.
            windows = min(-(-n * sum(active) // (window * weight)) for n, weight in zip(left, active) if weight)
            taken = phase.taken(windows, window)
            given, left = [g + t for g, t in zip(given, taken)], [n - t for n, t in zip(left, taken)]
            begins += sum(taken)
        self._layouts: dict[tuple[int, int], tuple[list[int], list[int], list[int]]] = {}

    def _layout(self, number: int, window: int) -> tuple[list[int], list[int], list[int]]:
        """Of each source in a window: output position, and tokens taken in the phase before and after it."""
        if (number, window) not in self._layouts:
            if len(self._layouts) > 10_000:
                self._layouts.clear()
            phase = self.phases[number]
            before, after = phase.taken(window, self.window), phase.taken(window + 1, self.window)
            sizes = [b - a for a, b in zip(before, after)]
            places = list(accumulate(sizes[:-1], initial=phase.begins + sum(before)))
            self._layouts[number, window] = places, before, after
        return self._layouts[number, window]

    def runs(self, source: str, start: int, count: int) -> Iterator[tuple[int, int, int]]:
        """(queue position, output position, length) of the runs that tokens of a queue fall into."""
        i, end = self.number[source], start + count
        while start < end:
            number = bisect_right(self.phases, start, key=lambda phase: phase.given[i]) - 1
            phase = self.phases[number]
            nth = start - phase.given[i]
            needed = min(phase.left[i], (nth // phase.run + 1) * phase.run)  # owed when this token is taken
            window = -(-needed * sum(phase.weights) // (self.window * phase.weights[i])) - 1
            places, before, after = self._layout(number, window)
            length = min(end - start, after[i] - nth)
            yield start, places[i] + nth - before[i], length
            start += length


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Token ids of each document, and how many tokens of its source the task has seen before it."""
    seen: dict[str, int] = {}
    task = TaskContext.get().partitionId()
    for batch in small_batches(batches, "text"):
        ids = [np.append(x, np.uint32(END_OF_DOCUMENT)) for x in encoder(path).encode(batch.column("text"))]
        sources, before = batch.column("source").to_pylist(), []
        for source, own in zip(sources, ids):
            before.append(seen.get(source, 0))
            seen[source] = before[-1] + len(own)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "source": pa.array(sources, pa.string()),
                "task": pa.array([task] * len(ids), pa.int32()),
                "before": pa.array(before, pa.int64()),
                "tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
            }
        )


def _cut(batches: Iterator[pa.RecordBatch], mixture: Mixture, sequence: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each document: one for each sequence that a run of its tokens touches."""
    for batch in batches:
        pieces = []
        for doc, source, begins, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "begins", "ids"))):
            count = len(ids) // 4
            own = []
            for start, place, length in mixture.runs(source, begins, count):
                while length:
                    fits = min(length, sequence - place % sequence)
                    if own and own[-1][1] + own[-1][2] == place and place % sequence:
                        own[-1][2] += fits
                    else:
                        own.append([start - begins, place, fits])
                    start, place, length = start + fits, place + fits, length - fits
            for start, place, length in own:
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                pieces.append((doc, start, length, crc, count, place // sequence, place % sequence, source))
        columns = zip(*pieces) if pieces else [[]] * 8
        types = [pa.int64()] * 7 + [pa.string()]
        names = [field.split()[0] for field in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    weights: dict[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Every token lies in exactly one piece.  All sequences are full but the last,
    which is to be padded.  A null text is empty and has only its end token; a
    null source is the source "".  ``weights`` gives target proportions by source.

    Tokenised documents are written once to the shared checkpoint folder.
    """
    spark, path = docs.sparkSession, tokenizer or tokenizer_path("byte_bpe_50k.json")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
    )
    encoded = texts.mapInArrow(
        lambda batches: _encode(batches, path),
        "doc_id long, source string, task int, before long, tokens long, ids binary",
    )
    table = f"{checkpoint_dir(spark)}/packing-{uuid.uuid4().hex}"
    encoded.write.option("compression", "zstd").parquet(table)
    encoded = spark.read.parquet(table)

    by_task = encoded.groupBy("source", "task").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    queues = by_task.select("source", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead"))
    totals = {row["source"]: row["tokens"] for row in by_task.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    mixture = Mixture(totals, weights, sequence_tokens * window_sequences, run=sequence_tokens)
    placed = encoded.join(broadcast_if_few(queues), ["source", "task"]).select(
        "doc_id", "source", (F.col("ahead") + F.col("before")).alias("begins"), "ids"
    )
    return placed.mapInArrow(lambda batches: _cut(batches, mixture, sequence_tokens), PIECES)
