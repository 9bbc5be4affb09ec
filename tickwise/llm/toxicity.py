"""Toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text is a mixture: mostly harmless, partly toxic.  The risk of calling
harmless text toxic is estimated as the risk over unlabelled texts less the share
that the toxic ones among them cause, given their prior.  Where that difference
turns negative the model has begun to memorise, and the step goes the other way
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir

FEATURES = 1 << 20
SAMPLE_TOXIC = 4000
SAMPLE_UNLABELLED = 12000
MOST_FEATURES = 1 << 16
_GRAMS = (2, 3, 5)  # characters: two or three make a word in Chinese, five the core of one in Latin script
_SPREAD, _SHIFT = np.uint32(0x9E3779B1), np.uint32(12)
# ASCII letters stay, all other ASCII characters become spaces; other bytes stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_PART = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Hashed whole words, and hashed character sequences from every position of the whole text."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.zeros(0, dtype=np.int32)
    data = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    found = np.array([zlib.crc32(word) % FEATURES for word in set(words)], dtype=np.uint32)
    for at in range(0, len(data), _PART):
        part = data[at : at + _PART + max(_GRAMS) - 1].encode("utf-32-le", "surrogatepass")
        code = letters = np.frombuffer(part, dtype=np.uint32)
        hashes = [found]
        for length in range(2, min(max(_GRAMS), len(letters)) + 1):
            code = code[:-1] * _SPREAD + letters[length - 1 :]
            if length in _GRAMS:
                hashes.append((code * _SPREAD) >> _SHIFT)
        found = np.sort(np.concatenate(hashes))
        found = found[np.append(True, found[1:] != found[:-1])]
    return found.astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per feature that the model uses, and what all texts start from."""

    features: np.ndarray
    weights: np.ndarray
    start: float

    def score(self, texts: list[str | None]) -> list[float]:
        dense = np.zeros(FEATURES, dtype=np.float64)
        dense[self.features] = self.weights
        margins = np.array([self.start + dense[text_features(text)].sum() for text in texts])
        return (1 / (1 + np.exp(-np.clip(margins, -500, 500)))).tolist()


def _fit(
    features: np.ndarray,
    scale: np.ndarray,
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    rounds: int = 800,
    rate: float = 0.05,
) -> ToxicityModel:
    """Minimise the class-prior-corrected risk of a linear model by gradient steps (Adam).

    Texts are given as places in ``features``, which enter scaled by ``scale``.
    """
    sizes, rows = (len(toxic), max(1, len(unlabelled))), toxic + unlabelled
    column, row = np.concatenate(rows).astype(int), np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    known = np.arange(len(rows)) < len(toxic)
    weights, start = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, rounds + 1):
        margin = start + np.bincount(row, (weights * scale)[column], minlength=len(rows))
        guess = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        loss = np.logaddexp(0, margin)  # of each text, if it is harmless
        harmless_risk = loss[~known].sum() / sizes[1] - prior * loss[known].mean()
        toxic_slope = np.where(known, prior * (guess - 1) / sizes[0], 0)
        harmless_slope = np.where(known, -prior * guess / sizes[0], guess / sizes[1])
        slope = toxic_slope + harmless_slope if harmless_risk >= 0 else -harmless_slope
        gradient = np.append(np.bincount(column, slope[row], minlength=len(features)) * scale + 1e-4 * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, start = weights - change[:-1], start - change[-1]
    return ToxicityModel(features, weights * scale, start)


def fit_toxicity(
    docs: DataFrame,
    toxic: Column | str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prior: float | None = None,
    sample_toxic: int = SAMPLE_TOXIC,
    sample_unlabelled: int = SAMPLE_UNLABELLED,
    labels: DataFrame | None = None,
) -> ToxicityModel:
    """Learn from about ``sample_toxic`` texts marked 1 and ``sample_unlabelled`` of all texts, picked by a hash of the id.

    ``toxic`` is a column of ``docs``, or of a table of ``labels`` that shares its
    ids.  Marks other than 1 are only used to estimate the prior, the share of toxic
    texts, where none is given.  An id that is marked several times is toxic if one
    mark is 1.  Rows without an id are not learnt from.  Without a toxic text every
    score is the prior.  Only ids and marks are joined; of the texts, those picked
    are read and no others move.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    checkpoint_dir(docs.sparkSession)
    mark = F.expr(toxic) if isinstance(toxic, str) else toxic
    marks = (docs if labels is None else labels).select(F.col(id_col).alias("id"), mark.alias("toxic")).where("id is not null")
    marks = marks.groupBy("id").agg(F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("harmful"), F.count("toxic").alias("judged"))
    marked = docs.select(F.col(id_col).alias("id")).distinct().join(marks, "id", "left")
    total, judged, positives = marked.agg(F.count("*"), F.count_if(F.col("judged") > 0), F.count_if("harmful")).first()
    prior = prior or min(0.9, max(1e-4, positives / max(1, judged)))
    if not positives:
        return ToxicityModel(np.zeros(0, int), np.zeros(0), float(np.log(prior / (1 - prior))))

    def picked(salt: str, share: float) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_000)) < share * 1_000_000

    chosen = marked.select(
        "id",
        (F.coalesce("harmful", F.lit(False)) & picked("toxic", sample_toxic / positives)).alias("as_toxic"),
        picked("unlabelled", sample_unlabelled / total).alias("as_unlabelled"),
    ).where("as_toxic or as_unlabelled")

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py()) for text in texts], type=pa.list_(pa.int32()))

    # The sample sizes bound the number of ids that are broadcast.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = texts.select("as_toxic", "as_unlabelled", features("text").alias("features")).checkpoint()
    telling = _telling_features(sample)
    used = telling["feature"].to_numpy(dtype=np.int32)

    @F.arrow_udf("array<int>")
    def places(found: pa.Array) -> pa.Array:
        number = np.full(FEATURES, -1, dtype=np.int32)
        number[used] = np.arange(len(used))
        rows = [number[row.values.to_numpy()] for row in found]
        return pa.array([row[row >= 0] for row in rows], type=pa.list_(pa.int32()))

    texts = sample.select("as_toxic", "as_unlabelled", places("features").alias("places")).toPandas()
    toxic_texts, unlabelled = (list(texts["places"][texts[kind]]) for kind in ("as_toxic", "as_unlabelled"))
    return _fit(used, telling["ratio"].to_numpy(), toxic_texts, unlabelled, prior)


def _telling_features(sample: DataFrame) -> pd.DataFrame:
    """Features with the logarithm of how much more often toxic texts hold them than unlabelled ones.

    Those that differ by less than a factor e are left out, and only the
    ``MOST_FEATURES`` that differ most count, which bounds the size of a text.
    """
    kinds = ("as_toxic", "as_unlabelled")
    sizes = [max(1, size) for size in sample.agg(*map(F.count_if, map(F.col, kinds))).first()]
    held = sample.select(*kinds, F.explode("features").alias("feature")).groupBy("feature")
    toxic, unlabelled = (F.log((F.col(kind) + 20 * size / sum(sizes)) / size) for kind, size in zip(kinds, sizes))
    counts = held.agg(*[F.count_if(F.col(kind)).alias(kind) for kind in kinds])
    return counts.select("feature", (toxic - unlabelled).alias("ratio")).where("abs(ratio) > 1").orderBy(F.desc(F.abs("ratio")), "feature").limit(MOST_FEATURES).toPandas()


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Estimated probability that a text is toxic; an empty or null text gets the model's starting value."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([text.as_py() for text in texts]), type=pa.float64())

    return score(text)
