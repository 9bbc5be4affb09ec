"""Token ids of whole texts by the ``tokenizers`` library, one call per distinct piece.

A text is cut at white space where the tokenizer itself always cuts, so the ids
of a text are those of its pieces in a row.  Arrow finds the distinct pieces of a
batch, the library encodes those not seen before, and numpy lays out the ids.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.session import checkpoint_dir

_KNOWN_PIECES = 250_000  # in each of two generations per Python worker, some 120 MB together
_TEXT_AT_ONCE = 2 << 20  # bytes; a worker needs some 20 times as much for a moment
# White space whose pieces depend on what follows: such texts are encoded whole.
_UNUSUAL_SPACE = (
    r"[ \n]{2}| $|[\t\x0b\x0c\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# Punctuation after a letter.  Some letters end in a combining mark once they are normalised, which belongs to the
# punctuation: U+0130 in lower case, and several beyond U+052F.
_TAIL = r"[^\PL\x{130}\x{530}-\x{10ffff}](?P<tail>[.,;:!?]+)$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_if_few(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """A table of short rows, written once; marked for a broadcast if it has few, so that token ids it meets don't move."""
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some megabytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // _TEXT_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def _take(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with the wanted numbers, in a row."""
    count = sizes[wanted]
    ends = np.cumsum(count)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[wanted] - ends + count, count)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes Arrow columns of texts with the file of one byte-level tokenizer.

    ``keeps_space`` tells whether white space is part of the tokens.  If so, a
    piece carries the one space or line break in front of it; else pieces are
    plain words.  A text that holds the string of an added token, such as an end
    mark, is encoded whole, so that the string gets the id of that token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self._tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = "|".join(map(re.escape, added))
        plain, spaced = self._library(["b", " b"])
        self.keeps_space = plain != spaced
        upper, lower = self._library(["QUEUE", "queue"])
        self.ignores_case = upper == lower
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._tails: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [_packed(x.ids) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words with their ids; ASCII letters go straight to the model, as no earlier step changes them."""
        tokenize, front = self._tokenizer.model.tokenize, "\u0120" if self.keeps_space else ""  # how models write a space
        others = []
        for word in words:
            if word.isascii() and word.isalpha():
                yield word, _packed([token.id for token in tokenize(front + word)])
            else:
                others.append(word)
        space = " " if self.keeps_space else ""
        yield from zip(others, self._library([space + x if x[:1] not in ("", "\n") else x for x in others]))

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and their number for each piece.

        Words are looked up without case, if it makes no difference, and without
        the punctuation after them, which is always a token apart.
        """
        tails = pc.struct_field(pc.extract_regex(pieces, _TAIL), "tail")
        words = pc.if_else(pc.is_valid(tails), pc.utf8_rtrim(pieces, characters=".,;:!?"), pieces)
        tails = pc.fill_null(tails, "")
        if self.ignores_case:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        words, tails = words.dictionary_encode(), tails.dictionary_encode()
        wanted, ends = (x.dictionary.to_numpy(zero_copy_only=False).tolist() for x in (words, tails))
        known = self._words(wanted)
        known.update(self._new_words([word for word in wanted if word not in known]))
        new = [tail for tail in ends if tail not in self._tails]
        self._tails.update(zip(new, self._library(new)))
        found = [*map(known.__getitem__, wanted), *map(self._tails.__getitem__, ends)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        both = np.stack([words.indices.to_numpy(), tails.indices.to_numpy() + len(wanted)], axis=1)
        ids = _take(np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(sizes) - sizes, sizes, both.ravel())
        return ids, sizes[both].sum(axis=1)

    def _words(self, wanted: list[str]) -> dict[str, bytes]:
        """Known words, after dropping those not asked for lately if there are too many."""
        if len(self._known) > _KNOWN_PIECES:
            self._known, self._older = {}, self._known
        for word in self._older.keys() & set(wanted) - self._known.keys():
            self._known[word] = self._older[word]
        return self._known

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for null and empty texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self._added, ignore_case=True) if self._added else pc.is_null(texts)
        if self.keeps_space:
            texts = pc.binary_join_element_wise(pa.scalar("\n", pa.large_string()), texts, pa.scalar("", pa.large_string()))
            whole = pc.or_(whole, pc.match_substring_regex(texts, _UNUSUAL_SPACE))
        usual = pc.if_else(whole, pa.scalar("", pa.large_string()), texts)
        if self.keeps_space:
            words = pc.split_pattern(pc.replace_substring(usual, "\n", " \n"), " ")
        else:
            words = pc.ascii_split_whitespace(usual)
        whole = whole.to_numpy(zero_copy_only=False)
        pieces = words.flatten().dictionary_encode()
        ids, sizes = self._pieces(pieces.dictionary)
        begins = np.cumsum(sizes) - sizes
        piece = pieces.indices.to_numpy()
        bounds = words.offsets.to_numpy()
        bounds = bounds - bounds[0]
        encoded = []
        for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            if whole[row]:
                encoded.append(np.frombuffer(self._library([texts[row].as_py()[1 if self.keeps_space else 0 :]])[0], dtype="<u4"))
                continue
            own = _take(ids, begins, sizes, piece[low:high])
            encoded.append(own[1 if self.keeps_space else 0 :])  # without the line break put in front
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept with its known pieces for all tasks of a worker."""
    return TextEncoder(path)
