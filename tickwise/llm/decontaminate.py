"""Find benchmark passages, exact or slightly changed, inside documents.

By the q-gram lemma, a place in a document that matches a passage of m bytes
with at most k edits shares at least m + 1 - q(k + 1) of the passage's q-grams
with it, all on neighbouring diagonals (document position minus passage
position).  The matcher counts shared q-grams in overlapping bands of diagonals,
keeps the bands that reach that number, and aligns only those, inside the band.

Case and the kind of white space don't matter.  Edits and lengths count UTF-8
bytes.  q is ``Q``, or less for short passages, so that at least one q-gram is
always shared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.1  # edits allowed, as a share of the passage's length
BLOCK_BYTES = 4 << 20  # passages matched in one pass over a text; more take further passes

_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
_MATCHES_TYPE = "array<struct<item_id:long,start:int,end:int,edits:int>>"
_PART = 1 << 20
_SPREAD, _BITS = np.uint64(0x9E3779B97F4A7C15), 22
_FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _grams(data: bytes, q: int) -> np.ndarray:
    """Every q-gram of the data as one integer, for q up to 8."""
    eight = np.ndarray((max(0, len(data) - q + 1),), dtype="<u8", buffer=data + bytes(8), strides=(1,))
    return eight & np.uint64((1 << 8 * q) - 1)


def _align(pattern: bytes, text: bytes, low: int, high: int, anywhere: bool) -> tuple[int, int]:
    """Fewest edits between the pattern and a stretch of the text, and where that stretch ends.

    Only diagonals ``low`` to ``high`` are filled.  The stretch begins anywhere,
    or at 0 if ``anywhere`` is false.
    """
    lanes = np.arange(low, high + 1)
    before = max(0, -low)  # letters outside the text match nothing
    letters = np.full(before + max(len(text), high + len(pattern)), 256, dtype=np.int16)
    letters[before : before + len(text)] = np.frombuffer(text, dtype=np.uint8)
    costs = np.where(lanes >= 0, 0 if anywhere else lanes, len(pattern))
    for at, letter in enumerate(pattern, before + low):
        step = costs + (letters[at : at + len(lanes)] != letter)
        np.minimum(step[:-1], costs[1:] + 1, out=step[:-1])
        costs = np.minimum.accumulate(step - lanes) + lanes  # letters of the text left over
    best = int(costs.argmin())
    return int(costs[best]), min(len(text), max(0, int(lanes[best]) + len(pattern)))


class _GramIndex:
    """Where the q-grams of some passages, given by number, occur in them."""

    def __init__(self, q: int, passages: dict[int, bytes]):
        self.q, found = q, [_grams(text, q) for text in passages.values()]
        grams, sizes = np.concatenate(found), [len(x) for x in found]
        order = np.argsort(grams, kind="stable")
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))
        self.passage = np.repeat(list(passages), sizes)[order]
        self.offset = np.concatenate([np.arange(size) for size in sizes])[order]
        self.marks = np.zeros(1 << _BITS, dtype=bool)
        self.marks[self._mark(self.grams)] = True

    @staticmethod
    def _mark(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD) >> np.uint64(64 - _BITS)

    def shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, place in it, and diagonal of each q-gram that the data shares with a passage."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.marks[self._mark(grams)])
        slot = np.searchsorted(self.grams, grams[at]).clip(max=len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        found = self.first[slot + 1] - self.first[slot]
        entry = np.arange(found.sum()) + np.repeat(self.first[slot] - np.cumsum(found) + found, found)
        return self.passage[entry], self.offset[entry], np.repeat(at, found) - self.offset[entry]


class PassageMatcher:
    """q-gram indexes over a bounded block of passages."""

    def __init__(self, passages: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        folded = [(item, text.strip().encode("utf-8", "surrogatepass").translate(_FOLD)) for item, text in passages]
        folded = [(item, text) for item, text in folded if text]
        self.items, self.texts = [item for item, _ in folded], [text for _, text in folded]
        lengths = np.array([len(text) for text in self.texts], dtype=np.int64)
        self.budget = (lengths * edit_share).astype(np.int64)
        grams = np.clip(lengths // (self.budget + 1), 1, Q)  # the largest q that leaves a shared q-gram
        self.needed = np.maximum(1, lengths + 1 - grams * (self.budget + 1))
        self.longest = int((lengths + self.budget).max(initial=0))
        self.indexes = [
            _GramIndex(q, {int(i): self.texts[i] for i in np.flatnonzero(grams == q)}) for q in np.unique(grams).tolist()
        ]

    def _bands(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(passage, lowest and highest diagonal) of the bands with enough shared q-grams."""
        for index in self.indexes:
            passage, offset, diagonal = index.shared(data)
            if len(passage):
                yield from self._full_bands(passage, offset, diagonal)

    def _full_bands(self, passage: np.ndarray, offset: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int]]:
        reach = 2 * self.budget[passage] + 1
        for shift in (0, 1):  # any run of `reach` diagonals lies whole in a band of one of the two rows
            band = (diagonal + shift * reach) // (2 * reach)
            keys, group, counts = np.unique((passage << 24) + band + (1 << 23), return_inverse=True, return_counts=True)
            enough = counts >= self.needed[keys >> 24]
            if not enough.any():
                continue
            # A q-gram of the passage counts once, however often the document repeats it there.
            likely = enough[group]
            once = np.unique((group[likely] << 32) + offset[likely]) >> 32
            counts = np.bincount(once, minlength=len(keys))
            for key in keys[counts >= self.needed[keys >> 24]].tolist():
                number, band_number = key >> 24, (key & 0xFFFFFF) - (1 << 23)
                width = 2 * int(self.budget[number]) + 1
                low = 2 * width * band_number - shift * width
                yield number, low, low + 2 * width - 1

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        for number, low, high in self._bands(data):
            passage, budget = self.texts[number], int(self.budget[number])
            begin = max(0, low - budget)
            text = data[begin : high + len(passage) + budget + 1]
            exact = text.find(passage)
            if exact >= 0:
                yield number, begin + exact, begin + exact + len(passage), 0
                continue
            edits, end = _align(passage, text, low - budget - begin, high + budget - begin, anywhere=True)
            if edits <= budget:
                _, used = _align(passage[::-1], text[:end][::-1], -budget, budget, anywhere=False)
                yield number, begin + end - used, begin + end, edits

    def find(self, text: str | None) -> list[dict]:
        """Matches by position; of those of one passage that overlap, the one with the fewest edits."""
        original = (text or "").encode("utf-8", "surrogatepass")
        data, found = original.translate(_FOLD), set()
        for at in range(0, len(data), _PART):
            part = data[at : at + _PART + 2 * self.longest]
            found |= {(number, at + start, at + end, edits) for number, start, end, edits in self._matches(part)}
        kept: list[tuple[int, int, int, int]] = []
        for number, start, end, edits in sorted(found, key=lambda x: (x[3], x)):
            if not any(number == n and start < e and s < end for n, s, e, _ in kept):
                kept.append((number, start, end, edits))
        place = lambda position: len(original[:position].decode("utf-8", "ignore"))
        return [
            {"item_id": self.items[number], "start": place(start), "end": place(end), "edits": edits}
            for number, start, end, edits in sorted(kept, key=lambda x: (x[1], x))
        ]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(id_col, text_col).dropna().distinct().toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_matches(
    text: Column | str,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> Column:
    """All benchmark passages in a text: array of (item_id, start, end, edits), in code points.

    The passages travel with the tasks in blocks of ``BLOCK_BYTES``.  Null and
    empty texts, and an empty benchmark, give an empty array.
    """

    def matches(block: list[tuple[int, str]]) -> Column:
        built: list[PassageMatcher] = []

        @F.arrow_udf(_MATCHES_TYPE)
        def find(texts: pa.Array) -> pa.Array:
            if not built:
                built.append(PassageMatcher(block, edit_share))
            return pa.array([built[0].find(value.as_py()) for value in texts], type=_MATCHES)

        return find(text)

    return reduce(F.concat, map(matches, _blocks(benchmark, item_col, item_text_col)))
