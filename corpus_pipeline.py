"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept, and its result is
written as Parquet to the shared checkpoint folder before the next one reads it,
so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.decontaminate import benchmark_matches
from tickwise.llm.language_id import fit_languages, predict_language
from tickwise.llm.packing import pack_documents
from tickwise.llm.secret_scan import redact_secrets
from tickwise.llm.simhash_dedup import MAX_BITS, SHINGLE_WORDS, drop_near_duplicates
from tickwise.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those unlike any language of the corpus, if it has language labels."""
    model = fit_languages(docs)
    return docs.where(~predict_language(model, "text")["rejected"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs, words=SHINGLE_WORDS, max_bits=MAX_BITS).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark, exact or slightly changed."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return docs.where(F.size(benchmark_matches("text", benchmark)) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mask, and count the characters anew."""
    masked = docs.withColumn("text", redact_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out in training sequences with an even mixture of sources."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
