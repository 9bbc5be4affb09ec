"""Language of a text by nearest centroid over TF-IDF weighted character n-grams.

Each text becomes a unit vector of hashed three-byte sequences, weighted by how
rare they are.  A language is described by several centroids, the clusters of a
sample of its texts; a new text takes the language of the centroid with the
largest cosine, and is rejected when it lies much farther from it than that
language's own texts do, cut to the same length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 6
REJECT_BELOW = 0.5  # of a low cosine of the language's own texts at that length
LOW_QUANTILE = 0.05
UNDETERMINED = "und"

_LENGTH_BANDS = 32
_ROWS_AT_ONCE = 256
_PIECES = 4  # of each text and length, to learn how far texts of that length lie from their language
_LEAST_PIECES = 20
# ASCII letters stay, all other ASCII characters become spaces; other bytes stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_RESULT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def _words(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _counts(words: bytes) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in the words of a text."""
    data = np.frombuffer(b" " + words + b" ", dtype=np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)


def _unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _band(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1) + 1).astype(int).clip(0, _LENGTH_BANDS - 1)


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids by spherical k-means from spread-out starts."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        farthest = int(np.argmin((vectors @ centroids.T).max(axis=1)))
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids).astype(np.float32)
    return centroids


def _pieces(texts: list[bytes], length: int) -> list[bytes]:
    """Pieces of ``length`` n-grams, from word starts spread over each text that is long enough."""
    found = []
    for words in texts:
        room = len(words) - length
        starts = {words.rfind(b" ", 0, room * i // _PIECES + 1) + 1 for i in range(_PIECES)} if room >= 0 else ()
        found += [words[at : at + length] for at in sorted(starts)]
    return found


def _floors(held_out: list[bytes], weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Lowest accepted cosine by length band, from texts that the centroids have not seen.

    Bands that fewer than a tenth of these texts reach take the floor of the band before;
    all are unknown (NaN) if there are too few texts for any.
    """
    floors, last = np.full(_LENGTH_BANDS, np.nan, dtype=np.float32), np.nan
    for band in range(1, _LENGTH_BANDS):
        pieces = _pieces(held_out, 2**band - 1)
        if len(pieces) >= max(_LEAST_PIECES, _PIECES * len(held_out) / 10):
            nearest = [
                (_unit(np.array([_counts(piece) for piece in pieces[at : at + _ROWS_AT_ONCE]]), weights) @ centroids.T).max(axis=1)
                for at in range(0, len(pieces), _ROWS_AT_ONCE)
            ]
            last = REJECT_BELOW * np.quantile(np.concatenate(nearest), LOW_QUANTILE)
        floors[band] = last
    return floors


@dataclass(frozen=True)
class LanguageModel:
    """Everything a prediction needs: a few hundred kilobytes per language at most."""

    languages: tuple[str, ...]  # of each centroid
    centroids: np.ndarray
    floors: np.ndarray  # lowest accepted cosine by centroid and length band
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[dict]:
        known = [i for i, text in enumerate(texts) if _has_letter(text)]
        found = [{"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True} for _ in texts]
        if not self.languages:
            for i in known:
                found[i]["rejected"] = False
            return found
        for at in range(0, len(known), _ROWS_AT_ONCE):
            rows = known[at : at + _ROWS_AT_ONCE]
            counts = np.array([_counts(_words(texts[i])) for i in rows])
            cosines = _unit(counts, self.weights) @ self.centroids.T
            for i, best, band, row in zip(rows, cosines.argmax(axis=1), _band(counts), cosines):
                score = float(min(1.0, max(0.0, row[best])))
                found[i] = {
                    "lang_pred": self.languages[best],
                    "score": score,
                    "rejected": bool(score < self.floors[best, band]),
                }
        return found


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from all rows that have a text and a language.

    Rarity weights count every row.  Centroids come from about
    ``sample_per_language`` rows of each language, picked by a hash of the id;
    each language is clustered in a task of its own.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.dropna(subset=["text", "lang"])
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, DIMENSIONS)), np.zeros((0, _LENGTH_BANDS)), np.zeros(DIMENSIONS))

    def containing(batches):
        total = np.zeros(DIMENSIONS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += _counts(_words(text.as_py())) > 0
        yield pa.RecordBatch.from_pydict({"gram": np.arange(DIMENSIONS), "texts": total})

    seen = rows.select("text").mapInArrow(containing, "gram long, texts long").groupBy("gram").agg(F.sum("texts")).collect()
    containing_texts = np.zeros(DIMENSIONS)
    for gram, texts in seen:
        containing_texts[gram] = texts
    weights = np.log((1 + sum(sizes.values())) / (1 + containing_texts)).astype(np.float32) + np.float32(0.1)

    def centroids(sample: pd.DataFrame) -> pd.DataFrame:
        texts = [_words(text) for text in sample["text"] if _has_letter(text)] or [b""]
        aside = np.array([zlib.crc32(words) % 2 == 1 for words in texts])  # copies stay together
        vectors = _unit(np.array([_counts(words) for words in texts]), weights)
        found, floors = _cluster(vectors, centroids_per_language), np.full(_LENGTH_BANDS, np.nan, dtype=np.float32)
        if aside.any() and not aside.all():
            held_out = [words for words, out in zip(texts, aside) if out]
            floors = _floors(held_out, weights, _cluster(vectors[~aside], centroids_per_language))
        lang = sample["lang"].iloc[0]
        return pd.DataFrame({"lang": lang, "centroid": [x.tobytes() for x in found], "floors": floors.tobytes()})

    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    learned = (
        rows.where(place < shares[F.col("lang")])
        .select("text", "lang")
        .groupBy("lang")
        .applyInPandas(centroids, "lang string, centroid binary, floors binary")
        .orderBy("lang", "centroid")
        .collect()
    )
    floors = np.array([np.frombuffer(row["floors"], dtype=np.float32) for row in learned]).reshape(-1, _LENGTH_BANDS)
    # A language with too few texts takes the lowest floor of the others.
    lowest = np.where(np.isnan(floors), np.inf, floors).min(axis=0)
    floors = np.where(np.isnan(floors), np.where(np.isinf(lowest), 0, lowest), floors)
    return LanguageModel(
        tuple(row["lang"] for row in learned),
        np.array([np.frombuffer(row["centroid"], dtype=np.float32) for row in learned]).reshape(-1, DIMENSIONS),
        floors,
        weights,
    )


def predict_language(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    A model learnt without a labelled text knows no language to compare with:
    all texts are ``und`` then, and only those without a letter are rejected.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(texts.to_pylist()), type=_RESULT)

    return predict(text)
