"""Jobs over a folder of tables, one for each training-data operator."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.ball_tree import largest_products
from tickwise.llm.decontaminate import benchmark_matches
from tickwise.llm.language_id import fit_languages, predict_language
from tickwise.llm.language_model import score_texts
from tickwise.llm.lexical_search import ranked_documents
from tickwise.llm.packing import pack_documents
from tickwise.llm.secret_scan import BASE_KINDS, secret_spans
from tickwise.llm.sharding import shard_by_bytes
from tickwise.llm.simhash_dedup import near_duplicates
from tickwise.llm.token_store import ids_crc32, read_tokens, write_tokens
from tickwise.llm.toxicity import fit_toxicity, toxicity_score
from tickwise.llm.vector_search import nearest_neighbours
from tickwise.llm.whitening import whiten
from tickwise.session import checkpoint_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of so many parts a document falls into, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the basic spans, and all spans."""
    found = _table(spark, root, "documents").select("doc_id", secret_spans("text").alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(joined(basic), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def pack_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(_table(spark, root, "documents"))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and the edits between them."""
    matches = benchmark_matches("text", _table(spark, root, "benchmark"))
    found = _table(spark, root, "documents").select("doc_id", F.explode(matches).alias("match"))
    return found.select("doc_id", "match.*")


def shard_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of near equal bytes."""
    docs = _table(spark, root, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_by_bytes(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = _table(spark, root, "documents").withColumn("held_out", _fold(4) == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", predict_language(model, "text").alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report each document from the files."""
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(_table(spark, root, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    return nearest_neighbours(_table(spark, root, "embeddings"), "vec_id % 20 = 0")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    model = fit_toxicity(docs.where(~F.col("held_out")), "toxic", labels=_table(spark, root, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    docs, held_out = _table(spark, root, "documents"), _fold(7) == 2
    scored = score_texts(docs, learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _whole_numbers(spark: SparkSession, root: str, steps: int, offset: int = 0) -> DataFrame:
    """The embeddings that hold finite numbers only, in whole steps of 1 / ``steps``."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * steps) + offset)
    return _table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("vector"))


def largest_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others, in whole numbers."""
    return largest_products(_whole_numbers(spark, root, 256), "vec_id % 50 = 0", k=5)


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 8 leading components, at unit variance."""
    found = whiten(_whole_numbers(spark, root, 1024, 100_000), components=8)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))  # null beyond 64 bits


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)
