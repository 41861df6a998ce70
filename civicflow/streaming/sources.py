"""Streaming readers over landing folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_parquet_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in folder ``path`` (or of one file),
    with the schema taken from the data already there; files are picked up
    oldest first, ``max_files_per_trigger`` at a time."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state in RocksDB (on local disk, with
    changelog checkpoints) instead of the executor heap, unless the session
    already chose a provider.  Aggregations without a watermark keep every
    group, so their state must be able to outgrow memory."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
