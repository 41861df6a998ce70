"""Streaming merge of the change feed into a keyed request-state table.

The state table holds one row per request key, partitioned into hash
buckets of the key.  Each micro-batch rewrites only the buckets its changes
touch: it reads those buckets, keeps the newest version per key (the same
idempotent maximum as the batch upsert) and writes them beside the old ones,
which stay in use until the new ones are complete.  Per-bucket open and
overdue counts per agency are recomputed from the rewritten buckets, so the
live backlog is always the state's own count, never a running delta that a
replayed batch could double.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.plans import changes as C
from civicflow.session import materialize
from civicflow.sources import parts
from civicflow.streaming.sources import read_parquet_stream

BUCKET = "_bucket"
STATE_COLUMNS = (*S.SILVER_COLUMNS, *C.LINEAGE)
STATE_SCHEMA = T.StructType([*C.STATE_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])
COUNTS_SCHEMA = T.StructType([
    T.StructField("agency", T.StringType()),
    T.StructField("open_requests", T.LongType()),
    T.StructField("overdue_requests", T.LongType()),
    T.StructField(BUCKET, T.IntegerType()),
])


# A micro-batch rewrites whole buckets, so they should stay below a few million
# keys.  The number is stored with the state and holds for its lifetime.
BUCKETS = 64


def key_bucket(buckets: int):
    return F.pmod(F.xxhash64("unique_key"), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, path: str, record: dict | None = None) -> None:
    parts.replace(df.hint("rebalance", BUCKET), path, BUCKET, record=record)


def bucket_counts(state_rows: DataFrame) -> DataFrame:
    """Open and overdue requests per agency within each bucket."""
    return state_rows.groupBy(BUCKET, "agency").agg(
        F.count_if(~F.col("is_closed")).cast("long").alias("open_requests"),
        F.count_if(F.col("is_overdue")).cast("long").alias("overdue_requests"))


def init_state(pages: DataFrame, state_path: str, counts_path: str,
               as_of=C.FEED_AS_OF, buckets: int = BUCKETS) -> None:
    """Seed the state table with the newest landed version of every key."""
    versions = C.clean_versions(C.page_versions(pages), as_of)
    _seed(versions, state_path, counts_path, as_of, buckets)


def init_state_from_silver(silver: DataFrame, state_path: str, counts_path: str,
                           as_of=C.FEED_AS_OF, buckets: int = BUCKETS) -> None:
    """Seed the state table from a Silver table, whose rows are the cleaned
    landed versions, without cleaning the pages again."""
    _seed(C.as_page_versions(silver), state_path, counts_path, as_of, buckets)


def _seed(versions: DataFrame, state_path: str, counts_path: str, as_of, buckets: int) -> None:
    state = C.newest_per_key(versions, as_of).withColumn(BUCKET, key_bucket(buckets))
    state = materialize(state)
    _write_buckets(state, state_path, {"buckets": buckets})
    _write_buckets(bucket_counts(state), counts_path)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return parts.read(spark, state_path, STATE_SCHEMA)


class ChangeMerger:
    """``foreachBatch`` handler that folds one micro-batch of changes into
    the bucketed state table and refreshes the touched buckets' counts."""

    def __init__(self, state_path: str, counts_path: str, as_of=C.FEED_AS_OF):
        self.state_path = state_path
        self.counts_path = counts_path
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        buckets = parts.current(spark, self.state_path)["record"]["buckets"]
        versions = C.clean_versions(C.change_versions(batch), self.as_of) \
                    .withColumn(BUCKET, key_bucket(buckets))
        versions = materialize(versions)
        touched = [r[0] for r in versions.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = parts.read(spark, self.state_path, STATE_SCHEMA, touched)
        merged = C.newest_per_key(current.select(*STATE_COLUMNS)
                                  .unionByName(versions.select(*STATE_COLUMNS)), self.as_of)
        merged = materialize(merged.withColumn(BUCKET, key_bucket(buckets)))
        _write_buckets(merged, self.state_path)
        _write_buckets(bucket_counts(merged), self.counts_path)


def start_change_merge(spark: SparkSession, changes_path: str, state_path: str,
                       counts_path: str, checkpoint_path: str, as_of=C.FEED_AS_OF,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the streaming merge of the change files under ``changes_path``.
    Returns the running ``StreamingQuery``."""
    stream = read_parquet_stream(spark, changes_path, max_files_per_trigger)
    writer = (stream.writeStream
                    .foreachBatch(ChangeMerger(state_path, counts_path, as_of))
                    .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merged_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The request-state table in the columns the serving side reads."""
    return read_state(spark, state_path).select(
        "unique_key", "created_date", "closed_date", "resolution_action_updated_date",
        "agency", "complaint_type", "status", "council_district", "is_closed",
        "is_overdue", "resolution_time_hours")


def open_backlog(spark: SparkSession, counts_path: str) -> DataFrame:
    """Live open and overdue requests per agency, summed over buckets."""
    counts = parts.read(spark, counts_path, COUNTS_SCHEMA)
    return counts.groupBy("agency").agg(
        F.sum("open_requests").cast("long").alias("open_requests"),
        F.sum("overdue_requests").cast("long").alias("overdue_requests"))


def state_paths(folder: str) -> dict[str, str]:
    return {"state": os.path.join(folder, "state"), "counts": os.path.join(folder, "counts"),
            "checkpoint": os.path.join(folder, "checkpoint")}
