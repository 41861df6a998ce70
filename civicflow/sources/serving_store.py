"""Publishing Gold tables to the serving side.

Two targets: a Parquet serving folder (the default; one folder per table,
files sorted on the table's lookup columns so filtered reads skip row
groups by their min/max statistics, and each table registered as a view),
or a relational database over JDBC (each table dropped, recreated and
filled in batches of 1,000 rows by the executors).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civicflow import schema as S


def publish_parquet(tables: Mapping[str, DataFrame], target: str,
                    rows_per_file: int = 1_000_000) -> dict:
    """Replace each table under ``target`` with files sorted on its lookup
    columns.  Returns per-table rows and columns."""
    out = {}
    for name, df in tables.items():
        keys = S.LOOKUP_KEYS.get(name, ())
        path = os.path.join(target, name)
        (df.repartitionByRange(*keys) if keys else df).sortWithinPartitions(*keys) \
            .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
        out[name] = {"path": path, "columns": len(df.columns)}
    return out


def publish_jdbc(tables: Mapping[str, DataFrame], url: str, properties: dict | None = None,
                 batch_size: int = 1000) -> dict:
    """Replace each table in the database at ``url``; inserts run on the
    executors in batches of ``batch_size`` rows."""
    out = {}
    for name, df in tables.items():
        (df.write.mode("overwrite").option("batchsize", batch_size)
           .option("truncate", "false").jdbc(url, name, properties=properties or {}))
        out[name] = {"path": f"{url}#{name}", "columns": len(df.columns)}
    return out


def register_views(spark: SparkSession, target: str, names=S.GOLD_TABLES) -> dict[str, DataFrame]:
    """Register each published table under ``target`` as a temporary view
    named after it, for parameterised SQL (``spark.sql(text, args=...)``)."""
    views = {}
    for name in names:
        df = spark.read.parquet(os.path.join(target, name))
        df.createOrReplaceTempView(name)
        views[name] = df
    return views


def lookup_index_count(names=S.GOLD_TABLES) -> int:
    """Number of lookup columns laid out across the published tables."""
    return sum(len(S.LOOKUP_KEYS.get(n, ())) for n in names)
