"""Requests that reach their due time unclosed, from the change feed as a stream.

The state is a stored table of the versions of each request, which starts with
the landing.  Every micro-batch adds its changes as one part, and works out
again, from all versions known so far, which due times the changed requests
reached unclosed.  A change that is delivered late corrects what was reported
before; there is no watermark, which would drop it.

The findings of a micro-batch are one part too, and the newest finding of a
request counts.  A batch that runs again after a stop replaces its own parts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.functions.timecalc import as_ntz
from civicflow.plans import changes as C
from civicflow.plans.history import newest_known, newest_landed
from civicflow.plans.silver import clean_requests
from civicflow.sources import parts
from civicflow.streaming.sources import read_parquet_stream

VERSION = ("unique_key", "resolution_action_updated_date", "is_closed", "due_date", "agency", *C.LINEAGE)
VERSIONS = T.StructType([*(f for f in C.STATE_SCHEMA.fields if f.name in VERSION), T.StructField("batch", T.LongType())])
BREACH = T.StructType().add("due_date", "timestamp_ntz").add("agency", "string")
FINDINGS = (T.StructType().add("unique_key", "string").add("still_open", "boolean")
            .add("breaches", T.ArrayType(BREACH)).add("batch", "long"))
LANDING_BATCH = -1


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    parts.replace(rows.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")


def findings(versions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per request, whether it is open and the due times from ``start`` to
    before ``end`` that came while its newest known version had them and was
    not closed."""
    periods = newest_known(versions, "is_closed", "due_date", "agency").select("unique_key", "valid_from", "valid_to", "version.*")
    due = F.col("due_date")
    reached = (~F.col("is_closed") & (due >= F.greatest("valid_from", as_ntz(start)))
               & (due < F.least("valid_to", as_ntz(end))))
    return periods.groupBy("unique_key").agg(
        F.bool_or(F.col("valid_to").isNull() & ~F.col("is_closed")).alias("still_open"),
        F.collect_list(F.when(reached, F.struct("due_date", "agency"))).alias("breaches"))


class BreachWatch:
    """``foreachBatch`` handler that adds a micro-batch of versions to the
    stored ones and stores the findings of its requests."""

    def __init__(self, versions_path: str, result_path: str, start: dt.datetime, end: dt.datetime):
        self.versions_path, self.result_path = versions_path, result_path
        self.start, self.end = start, end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _store(batch, self.versions_path, batch_id)
        changed = parts.read(spark, self.versions_path, VERSIONS, [batch_id]).select("unique_key").distinct()
        known = parts.read(spark, self.versions_path, VERSIONS).join(changed, "unique_key", "left_semi")
        _store(findings(known, self.start, self.end), self.result_path, batch_id)


def start_sla_breaches(spark: SparkSession, silver: DataFrame, changes_path: str, result_path: str, checkpoint_path: str,
                       start: dt.datetime = S.LANDING_AS_OF, end: dt.datetime = C.FEED_AS_OF,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start watching the change files under ``changes_path`` for requests that
    reach a due time from ``start`` to before ``end`` unclosed.  ``silver``
    holds the landed rows, known from ``start``; the first start stores them as
    the first versions."""
    versions_path = os.path.join(result_path, "versions")
    if not parts.exists(spark, versions_path):
        rows = silver.select(*(c for c in VERSION if c not in C.LINEAGE))
        landed = newest_landed(rows, F.col("is_closed"), F.coalesce("due_date", as_ntz(dt.datetime(9999, 1, 1))), F.col("agency"))
        _store(landed.select("*", F.lit(C.FROM_PAGE).alias("_version_source"), as_ntz(start).alias("_version_fetched_at"),
                             F.lit(None).cast("long").alias("_version_change_id")), versions_path, LANDING_BATCH)
    if not parts.exists(spark, result_path):
        landed = parts.read(spark, versions_path, VERSIONS, [LANDING_BATCH])
        due = landed.where(~F.col("is_closed") & (F.col("due_date") >= as_ntz(start)) & (F.col("due_date") < as_ntz(end)))
        _store(due.select("unique_key", F.lit(True).alias("still_open"), F.array(F.struct("due_date", "agency")).alias("breaches")),
               result_path, LANDING_BATCH)
    stream = read_parquet_stream(spark, changes_path, max_files_per_trigger)
    versions = stream.select(*S.RAW_FIELDS, F.lit(C.FROM_CHANGE).alias("_version_source"),
                             F.col("fetched_at").cast("timestamp_ntz").alias("_version_fetched_at"),
                             F.col("change_id").cast("long").alias("_version_change_id"))
    writer = (clean_requests(versions, end, carry=C.LINEAGE).select(*VERSION).writeStream
              .foreachBatch(BreachWatch(versions_path, result_path, start, end)).option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sla_breaches(spark: SparkSession, result_path: str) -> DataFrame:
    """One row per request and due time that it reached unclosed, as far as the
    stream has come; ``still_open`` is its state now."""
    newest = parts.read(spark, result_path, FINDINGS).groupBy("unique_key").agg(
        F.max_by(F.struct("still_open", "breaches"), "batch").alias("_"))
    each = newest.select("unique_key", "_.still_open", F.explode("_.breaches").alias("breach"))
    return each.select("unique_key", "breach.due_date", "breach.agency", "still_open")
