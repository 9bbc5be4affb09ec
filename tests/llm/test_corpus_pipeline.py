"""The stages one after the other, on made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_drop_and_mask_what_they_should(spark, docs, rows, tmp_path):
    # A made-up credential in document 8.
    text = F.when(F.col("doc_id") == 8, F.concat("text", F.lit(" token=abcdef123"))).otherwise(F.col("text"))
    docs.withColumn("text", text).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[4][1][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
    found = {r.doc_id: r for r in kept.collect()}
    assert set(range(40)) - {4} <= set(found) | {4} and not {4, 100, 101, 200, 201, 202, 203} & set(found)
    assert found[8].text.endswith(" [secret]") and found[8].n_chars == len(found[8].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(found)


def test_documents_without_language_labels_are_kept(spark, docs, tmp_path):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, str(tmp_path)).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {200, 201, 202, 203}
