"""Bronze: landed records kept exactly as served, one folder per page,
with a run manifest written after the pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.sources import lake

PAGE_COLUMN = "source_page"


def page_name(slice_index, page_index):
    """``bronze_page_SSSSS_PPPPP.json`` from slice and page numbers."""
    return F.format_string("bronze_page_%05d_%05d.json", slice_index, page_index)


def land_pages(spark: SparkSession, scanned: DataFrame, bronze_path: str, *,
               dataset_id: str | None = None, cutoff: dt.datetime = S.CUTOFF,
               page_size: int = S.PAGE_SIZE) -> dict:
    """Write the scanned JSON records untouched (one line each) into one
    folder per page under ``bronze_path``, replacing earlier pages, then the
    manifest.  Counts are observed during the write."""
    started = dt.datetime.now(dt.timezone.utc)
    seen = Observation("landed")
    pages = scanned.select(page_name(F.col("slice_index"), F.col("page_index")).alias(PAGE_COLUMN),
                           F.col("record").alias("value"))
    pages = pages.observe(seen, F.count(F.lit(1)).alias("records"))
    pages.write.mode("overwrite").partitionBy(PAGE_COLUMN).text(bronze_path)
    files = sorted(map(lake.folder_value, lake.partition_values(spark, bronze_path, PAGE_COLUMN)))
    ended = dt.datetime.now(dt.timezone.utc)
    record = {
        "dataset_id": dataset_id,
        "ingestion_layer": "bronze",
        "schema_version": 1,
        "start_time_utc": started.isoformat(),
        "end_time_utc": ended.isoformat(),
        "duration_seconds": round((ended - started).total_seconds(), 3),
        "cutoff_date": cutoff.isoformat(),
        "page_size": page_size,
        "total_pages": len(files),
        "total_records": int(seen.get.get("records", 0)),
        "page_files": files,
    }
    lake.write_manifest(spark, bronze_path, record)
    return record


class NoPagesLanded(FileNotFoundError):
    """Raised when a Bronze folder holds no landed page."""


def read_bronze(spark: SparkSession, bronze_path: str, array_pages: bool = False) -> DataFrame:
    """Landed records with every field as text (no type inference), the
    nested point as a struct, and the page each came from.

    Pages are JSON Lines in one folder per page, as ``land_pages`` writes
    them; ``array_pages`` reads files that each hold one JSON array, the
    page name then being the file name.  Fails when no page is there.
    """
    if not lake.exists(spark, bronze_path) or lake.size_bytes(spark, bronze_path) == 0:
        raise NoPagesLanded(f"no landed pages under {bronze_path}")
    if array_pages:
        raw = spark.read.schema(S.RAW_SCHEMA).option("multiLine", True).json(bronze_path)
        return raw.withColumn(PAGE_COLUMN, F.col("_metadata.file_name"))
    schema = T.StructType([*S.RAW_SCHEMA.fields, T.StructField(PAGE_COLUMN, T.StringType())])
    return spark.read.schema(schema).json(bronze_path)


def land_records(spark: SparkSession, pages: DataFrame, bronze_path: str) -> dict:
    """Land already-fetched records (a table with a ``source_page`` column)
    as Bronze: each record as one untouched JSON line, one folder per page,
    then the manifest."""
    started = dt.datetime.now(dt.timezone.utc)
    seen = Observation("landed_records")
    fields = [c for c in pages.columns if c != PAGE_COLUMN]
    lines = pages.select(F.col(PAGE_COLUMN), F.to_json(F.struct(*fields)).alias("value"))
    lines = lines.observe(seen, F.count(F.lit(1)).alias("records"))
    lines.write.mode("overwrite").partitionBy(PAGE_COLUMN).text(bronze_path)
    files = sorted(map(lake.folder_value, lake.partition_values(spark, bronze_path, PAGE_COLUMN)))
    ended = dt.datetime.now(dt.timezone.utc)
    record = {
        "ingestion_layer": "bronze", "schema_version": 1,
        "start_time_utc": started.isoformat(), "end_time_utc": ended.isoformat(),
        "duration_seconds": round((ended - started).total_seconds(), 3),
        "cutoff_date": S.CUTOFF.isoformat(), "page_size": S.PAGE_SIZE,
        "total_pages": len(files), "total_records": int(seen.get.get("records", 0)),
        "page_files": files,
    }
    lake.write_manifest(spark, bronze_path, record)
    return record
