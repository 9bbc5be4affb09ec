"""Batch and streaming readers with fixed schemas.

A table folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers are lazy: nothing is scanned until an action, and
Catalyst pushes column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read some files of a table with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(*paths)


# Session setting: the most input bytes one micro-batch of a file stream reads,
# so a backlog (a first run over history, or catching up after a stop) is
# consumed in bounded batches rather than one huge one.
MAX_BYTES_CONF = "spark.tickwise.stream.maxBytesPerTrigger"
DEFAULT_MAX_BYTES = str(64 * 1024**3)  # 64 GiB, as a plain byte count


def read_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``root`` as a stream of new Parquet files.

    ``<root>/<name>.parquet`` may be a folder that new files land in, or a
    single file; a single file is streamed through its parent folder with a
    file-name filter, because a file source watches folders.  Each micro-batch
    reads at most ``max_files_per_trigger`` files when given, otherwise at
    most the bytes named by ``spark.tickwise.stream.maxBytesPerTrigger``
    (a byte count, default 64 GiB; a batch always takes at least one file).
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", spark.conf.get(MAX_BYTES_CONF, DEFAULT_MAX_BYTES))
    path = table_path(root, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


@dataclass
class Tables:
    """Lazy accessors for every table of one folder.

    Each table is read once per ``Tables`` object, so a job that uses a table
    several times lists its files once and plans every use over the same scan.
    """

    spark: SparkSession
    root: str
    _frames: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.root, name)
            return self._frames[name]
        raise AttributeError(name)
