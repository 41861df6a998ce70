"""Writers and readers for the layers a refresh produces: day-partitioned
Silver, one Parquet folder per Gold table, and JSON manifests beside them.

Paths go through Hadoop's FileSystem API, so the same code writes to a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

from pyspark.sql import DataFrame, SparkSession

from civicflow import schema as S

MANIFEST_NAME = "_manifest.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (replace) a small text file, such as a manifest."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A hash of the path, size and time of every file under ``path``:
    changes when the data is replaced, also on stores that keep no times for
    folders."""
    p, fs = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``, as
    they are written in the folder names (``folder_value`` gives the value
    itself)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def folder_value(name: str) -> str:
    """The partition value that Spark wrote as ``name``: characters that folder
    names may not hold stand there as %XX."""
    return re.sub("%([0-9A-Fa-f]{2})", lambda m: chr(int(m[1], 16)), name)


def write_manifest(spark: SparkSession, folder: str, record: dict) -> str:
    """Write ``record`` as ``_manifest.json`` inside ``folder``; Spark's file
    listing skips names starting with an underscore, so the manifest never
    reads as data."""
    path = os.path.join(folder, MANIFEST_NAME)
    write_text(spark, path, json.dumps(record, indent=2, default=str, sort_keys=True))
    return path


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """The manifest beside the data in ``folder``; that of a table kept in
    parts is its record."""
    from civicflow.sources import parts
    if parts.exists(spark, folder):
        return parts.current(spark, folder)["record"]
    return json.loads(read_text(spark, os.path.join(folder, MANIFEST_NAME)))


def by_day(df: DataFrame) -> DataFrame:
    """Rows clustered by creation day for a partitioned write.  Adaptive
    execution splits a day that holds far more rows than the others, so one
    busy day does not become one huge task."""
    return df.hint("rebalance", S.PARTITION_COLUMN)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver with its fixed schema; the day comes from the folder name
    and filters on it prune folders."""
    from civicflow.sources import parts
    return parts.read(spark, path, S.SILVER_SCHEMA).select(*S.SILVER_COLUMNS)


def write_sorted(df: DataFrame, path: str, order, observation=None, metrics=()) -> None:
    """Replace a finished aggregate (a Gold table: one row per district,
    type, day or similar, whatever the input size) with one Parquet file
    sorted on its stored order, so filtered reads skip row groups by their
    min/max statistics.  The aggregation before it keeps its own
    parallelism (a repartition, unlike a coalesce, does not pull the final
    aggregate into one task); only the finished rows are gathered for the
    sorted write.  An ``observation``
    of ``metrics`` counts the rows written."""
    out = df.repartition(1).sortWithinPartitions(*order)
    if observation is not None:
        out = out.observe(observation, *metrics)
    out.write.mode("overwrite").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def lit_row(spark: SparkSession, record: dict, schema) -> DataFrame:
    """A one-row DataFrame from a small driver-side record."""
    return spark.createDataFrame([tuple(record[f.name] for f in schema.fields)], schema)

