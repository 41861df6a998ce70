"""Tables whose partitions are replaced without touching what is stored.

Every write goes to a new ``version=...`` folder.  A numbered file under
``_table`` then lists the current folder of every partition, together with
the table's record (counts, feed position, clock).  Readers follow the newest
list, so a job that stops before it wrote one leaves the old table as it was,
and a rerun repeats the work.  Partitions that nothing changed keep their
files.  Replaced versions stay until someone removes them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicflow.sources import lake

_LISTS = "_table"


# Newest list that this process has seen of each table.  Lists are numbered
# without gaps, so a stream that adds one with every micro-batch need not read
# the names of all of them each time.
_SEEN: dict[str, int] = {}


def _list(path: str, number: int) -> str:
    return os.path.join(path, _LISTS, f"{number:08d}.json")


def _newest(spark: SparkSession, path: str) -> int:
    number = _SEEN.get(path, 0)
    if not number or not lake.exists(spark, _list(path, number)):
        p, fs = lake._fs(spark, os.path.join(path, _LISTS))
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
    while number and lake.exists(spark, _list(path, number + 1)):
        number += 1
    _SEEN[path] = number
    return number


def exists(spark: SparkSession, path: str) -> bool:
    return _newest(spark, path) > 0


def current(spark: SparkSession, path: str) -> dict:
    """``root``, ``parts`` (partition value to folder under the root) and
    ``record`` of the table at ``path``."""
    number = _newest(spark, path)
    if not number:
        raise FileNotFoundError(f"no table at {path}")
    return json.loads(lake.read_text(spark, _list(path, number)))


def commit(spark: SparkSession, path: str, table: dict) -> None:
    """Make ``table`` the current state of the table at ``path``: a complete
    file appears under its name in one step, or not at all."""
    number = _newest(spark, path) + 1
    target = _list(path, number)
    draft = os.path.join(path, _LISTS, f"{uuid.uuid4().hex}.draft")
    lake.write_text(spark, draft, json.dumps(table, indent=2, default=str, sort_keys=True))
    source, fs = lake._fs(spark, draft)
    if lake.exists(spark, target) or not fs.rename(source, lake._fs(spark, target)[0]):
        raise RuntimeError(f"another job has changed the table at {path}")


def write(df: DataFrame, root: str, column: str, **options) -> dict[str, str]:
    """Write ``df`` as a new version under ``root``, partitioned by
    ``column``; returns the folder of each partition value."""
    version = f"version=v{uuid.uuid4().hex[:12]}"
    df.write.options(**options).partitionBy(column).parquet(os.path.join(root, version))
    found = lake.partition_values(df.sparkSession, os.path.join(root, version), column)
    return {value: f"{version}/{column}={value}" for value in found}


def replace(df: DataFrame, path: str, column: str, gone: Collection = (), record: dict | None = None) -> None:
    """Replace the partitions that ``df`` has rows for, and drop those in
    ``gone`` that it has none for.  ``record`` updates the table's record."""
    spark = df.sparkSession
    table = current(spark, path) if exists(spark, path) else {"root": path, "parts": {}, "record": {}}
    kept = {v: folder for v, folder in table["parts"].items() if v not in set(map(str, gone))}
    commit(spark, path, {"root": table["root"], "parts": kept | write(df, table["root"], column),
                         "record": table["record"] | (record or {})})


def branch(spark: SparkSession, source: str, path: str) -> None:
    """A table at ``path`` with the present content of ``source``.  They share
    the files that neither replaces; nothing is copied."""
    commit(spark, path, current(spark, source))


def read(spark: SparkSession, path: str, schema: T.StructType, values: Collection | None = None) -> DataFrame:
    """The table at ``path``, or only its partitions ``values``."""
    table = current(spark, path)
    wanted = None if values is None else set(map(str, values))
    folders = [os.path.join(table["root"], f) for v, f in sorted(table["parts"].items()) if wanted is None or v in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table["root"]).parquet(*folders).select(*schema.names)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the current partitions."""
    table = current(spark, path)
    return sum(lake.size_bytes(spark, os.path.join(table["root"], f)) for f in table["parts"].values())
