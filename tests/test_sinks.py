"""Writers: round trips, idempotent reruns, partition layout and upserts."""

import os
import tempfile

from frames import data_dir, spark_rows
from pyspark.sql import functions as F
from tickwise.operators import quality as q
from tickwise.operators.bars import reduce_bars
from tickwise.plans import pipelines
from tickwise.sources.readers import Tables


def test_merge_feed_upsert_is_idempotent(spark):
    root, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="out-")
    once = spark_rows(pipelines.merge_feed_into_bars(spark, root, out))
    twice = spark_rows(pipelines.merge_feed_into_bars(spark, root, out))
    t = Tables(spark, root)
    want = spark_rows(q.merge_feed(reduce_bars(t.bars), q.feed_latest_revision(t.bar_updates)))
    assert once == want and twice == want


def test_bars_that_land_late_enter_the_merged_table(spark, tmp_path):
    t, root, out = Tables(spark, data_dir("sf0.001")), str(tmp_path / "in"), str(tmp_path / "out")
    t.bar_updates.limit(0).write.parquet(f"{root}/bar_updates.parquet")
    half = F.crc32("ticker") % 2
    late = t.bars.where(half == 1).withColumn("ingested_ts", F.lit("2000-01-01").cast("timestamp"))
    for rows in (t.bars.limit(0), t.bars.where(half == 0), late):
        rows.write.mode("append").parquet(f"{root}/bars.parquet")
        merged = spark_rows(pipelines.merge_feed_into_bars(spark, root, out))
        now = Tables(spark, root)
        assert merged == spark_rows(q.merge_feed(reduce_bars(now.bars), q.feed_latest_revision(now.bar_updates)))
    assert late.count() > 0


def test_merge_without_new_files_reads_no_bars(spark, tmp_path, monkeypatch):
    from tickwise.plans import reports


    bars, feed = (getattr(Tables(spark, data_dir("sf0.001")), name) for name in ("bars", "bar_updates"))
    bars.where("bar_ts < '2025-01-01'").write.parquet(f"{tmp_path}/bars.parquet")
    feed.write.parquet(f"{tmp_path}/bar_updates.parquet")
    first = spark_rows(pipelines.merge_feed_into_bars(spark, str(tmp_path), f"{tmp_path}/out"))

    def refuse(*_):
        raise AssertionError("bars are read")

    with monkeypatch.context() as patch:
        patch.setattr(pipelines, "reduce_bars", refuse)
        patch.setattr(pipelines, "read_files", refuse)
        assert spark_rows(pipelines.merge_feed_into_bars(spark, str(tmp_path), f"{tmp_path}/out")) == first
    bars.where("bar_ts >= '2025-01-01'").write.mode("append").parquet(f"{tmp_path}/bars.parquet")
    got = pipelines.merge_feed_into_bars(spark, str(tmp_path), f"{tmp_path}/out")
    assert spark_rows(got) == spark_rows(reports.bars_merge_feed_job(spark, str(tmp_path)))
