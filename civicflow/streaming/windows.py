"""Streaming aggregates with results kept as upserted tables: hourly change
windows on fetch time, and daily intake per agency as pages land.

Neither uses a watermark: late rows must still revise their window or day.
The hourly counts are exact under repeated delivery, for which the streaming
state keeps the id of every change; it grows with the feed, on disk.  In update
mode each micro-batch emits the full current values of the hours it changed, and
the handler replaces exactly those in the result table, so replaying a batch is
harmless.  Pages need no such state: each adds its counts to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.plans import silver as SV
from civicflow.plans.silver import clean_label
from civicflow.session import materialize
from civicflow.sources import parts
from civicflow.streaming.sources import read_parquet_stream, use_disk_state


HOURLY = (T.StructType().add("window_start", "timestamp_ntz").add("window_end", "timestamp_ntz")
          .add("changes", "long").add("closures", "long").add("window_day", "date"))
INTAKE = (T.StructType().add(S.PARTITION_COLUMN, "date").add("agency", "string").add("requests", "long").add("closed", "long")
          .add("part", "integer"))


def _replace_groups(batch: DataFrame, path: str, keys: list[str], schema: T.StructType) -> None:
    """Upsert ``batch`` rows into the table at ``path`` by ``keys``, writing
    only the partitions (by the last column) that the batch touches."""
    spark, part = batch.sparkSession, schema.names[-1]
    rows = materialize(batch.select(*schema.names))
    touched = [r[0] for r in rows.select(part).distinct().collect()]
    if not touched:
        return
    if parts.exists(spark, path):
        old = parts.read(spark, path, schema, touched)
        rows = rows.unionByName(old.join(rows.select(*keys), keys, "left_anti"))
    parts.replace(rows.hint("rebalance", part), path, part)


class HourlyChanges:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "changes", "closures", F.col("window.start").cast("date").alias("window_day"))
        _replace_groups(rows, self.path, ["window_start"], HOURLY)


def start_hourly_changes(spark: SparkSession, changes_path: str, result_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Hourly tumbling windows on ``fetched_at``: changes fetched and those
    whose cleaned status is 'Closed'; a feed position delivered twice counts
    once."""
    use_disk_state(spark)
    stream = read_parquet_stream(spark, changes_path, max_files_per_trigger)
    once = stream.dropDuplicates(["change_id"])
    agg = once.groupBy(F.window(F.col("fetched_at").cast("timestamp_ntz"), "1 hour")).agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count_if(clean_label(F.col("status")) == "Closed").cast("long").alias("closures"))
    writer = (agg.writeStream.outputMode("update").foreachBatch(HourlyChanges(result_path))
                 .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_changes(spark: SparkSession, result_path: str) -> DataFrame:
    return parts.read(spark, result_path, HOURLY).select("window_start", "window_end",
                                                  "changes", "closures")


class DailyIntake:
    """``foreachBatch`` handler that adds a micro-batch's rows to the stored
    totals.  The totals and the number of the batch take effect together, so a
    batch that runs again after a stop is not added twice."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch.select(S.PARTITION_COLUMN, "agency", F.lit(1).cast("long").alias("requests"),
                              F.col("is_closed").cast("long").alias("closed"))
        if parts.exists(spark, self.path):
            if parts.current(spark, self.path)["record"]["batch"] >= batch_id:
                return
            totals = totals.unionByName(parts.read(spark, self.path, INTAKE).select(*totals.columns))
        totals = totals.groupBy(S.PARTITION_COLUMN, "agency").agg(F.sum("requests").alias("requests"), F.sum("closed").alias("closed"))
        parts.replace(totals.withColumn("part", F.lit(0)), self.path, "part", record={"batch": batch_id})


def start_daily_intake(spark: SparkSession, pages_path: str, result_path: str,
                       checkpoint_path: str, as_of=S.LANDING_AS_OF,
                       max_files_per_trigger: int = 1, available_now: bool = True):
    """Daily intake per cleaned agency as landed page files arrive, one file
    per micro-batch by default; a row created long before its page still
    counts on its own creation day.  A micro-batch costs its own page and the
    totals, which are one row per day and agency."""
    pages = read_parquet_stream(spark, pages_path, max_files_per_trigger)
    rows = SV.clean_requests(pages, as_of).select(S.PARTITION_COLUMN, "agency", "is_closed")
    writer = (rows.writeStream.foreachBatch(DailyIntake(result_path))
                  .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_intake(spark: SparkSession, result_path: str) -> DataFrame:
    return parts.read(spark, result_path, INTAKE).select(S.PARTITION_COLUMN, "agency",
                                                  "requests", "closed")
