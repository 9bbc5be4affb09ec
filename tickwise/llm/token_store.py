"""Token ids of a corpus in ORC files, in the order of the document ids.

ORC run-length encodes the ids, indexes every 10,000 rows and keeps a Bloom
filter on the document id, so tasks read stripes in parallel and a look-up of a
few documents skips almost all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.tokens import broadcast_if_few, encoder, small_batches, tokenizer_path

END_OF_DOCUMENT = 2


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, add ``end_id``, and write the ids in ascending document order.

    Columns: the document's id, its ids, their number, and the number of ids
    before it in the same file.  A null text is empty.  Rows without an id come
    first; rows that share an id stay together.
    """
    model = tokenizer or tokenizer_path("word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in small_batches(batches, "text"):
            ids = [np.append(x, np.uint32(end_id)).astype(np.int32) for x in encoder(model).encode(batch.column(1))]
            ends = np.cumsum([0] + [len(x) for x in ids])
            columns = [
                batch.column(0),
                pa.array(written + ends[:-1], pa.int64()),
                pa.array(np.diff(ends), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids or [np.zeros(0, np.int32)])),
            ]
            written += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "before", "n_tokens", "ids"])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    (
        ordered.mapInArrow(encode, "doc_id long, before long, n_tokens long, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "10000")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents with ``start``, the number of ids before them in the whole store, ``n_tokens`` and ``ids``.

    With ``doc_ids``, indexes and Bloom filters leave out stripes that hold none of them.
    """
    stored = spark.read.schema("doc_id long, before long, n_tokens long, ids array<int>").orc(path)
    stored = stored.select("*", F.col("_metadata.file_path").alias("file"))
    files = stored.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    # One short row per file.
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("ahead"))
    if doc_ids is not None:
        stored = stored.where(F.col("doc_id").isin(list(doc_ids)))
    return stored.join(broadcast_if_few(files), "file").select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column | str) -> Column:
    """Unsigned CRC-32 of an array of ids, taken as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(arrays: pa.Array) -> pa.Array:
        values, bounds = arrays.values.to_numpy().astype("<u4", copy=False), arrays.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())

    return crc(ids)
