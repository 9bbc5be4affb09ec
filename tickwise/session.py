"""Spark session helpers.

Jobs never create their own session; callers pass one in.  ``local_session``
is a convenience for the command line and the tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Streaming state (one winner per bar for the feed's upsert, a bounded buffer
# per ticker for the decision stream) is kept in RocksDB on local disk and
# checkpointed incrementally, so state that grows with history does not have
# to fit in executor memory.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(
    cores: str | int = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    app_name: str = "tickwise",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    )
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; all instants in the tables are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only where that is unset does a local session get a folder of its own
    (``fallback``, or a new temporary one) for the rest of its life.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if current:
        if not context.getCheckpointDir():
            context.setCheckpointDir(current)
        return current
    if fallback is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints")
        fallback = tempfile.mkdtemp(prefix="tickwise-checkpoint-")
    context.setCheckpointDir(fallback)
    return context.getCheckpointDir()
