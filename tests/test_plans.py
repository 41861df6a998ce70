"""Physical plans: cleaning pipelines with no shuffle and no Python UDF,
Silver reads prune day folders, scans read only the columns a query uses,
and filters reach the Parquet scan."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import audits, gold, silver
from civicflow.sources import lake
from civicflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_cleaning_has_no_shuffle_or_python(spark, small_root):
    text = plan(silver.clean_requests(read_table(spark, small_root, "request_pages")))
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_gold_reads_only_needed_columns(spark, small_root):
    text = plan(gold.g7_hourly_heatmap(jobs.silver_rows(spark, small_root)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "resolution_description" not in scan and "incident_address" not in scan
    assert "created_date" in scan


def test_silver_read_prunes_days(spark, small_root, scratch):
    path = os.path.join(scratch, "silver")
    audits.refresh_silver(spark, read_table(spark, small_root, "request_pages"), path)
    df = lake.read_silver(spark, path).where(
        F.col("created_date_partition") == F.lit(dt.date(2026, 4, 15)))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(created_date_partition" in text
    rows = df.count()
    assert rows == jobs.silver_rows(spark, small_root).where(
        F.col("created_date_partition") == F.lit(dt.date(2026, 4, 15))).count()


def test_filters_reach_the_scan(spark, small_root):
    df = read_table(spark, small_root, "fetch_attempts").where(F.col("http_status") == 200)
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in plan(df)


def test_serving_reads_only_its_stored_table(spark, small_root):
    text = plan(jobs.kpi(spark, small_root))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "/gold/g1_district_performance/" in scans[0] and "median" not in scans[0]


def test_performance_reads_silver_once_and_boards_once(spark, small_root):
    table = gold.g1_district_performance(jobs.silver_rows(spark, small_root))
    table.collect()
    final = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2, final


def test_gold_is_one_shuffle_per_table(spark, small_root):
    spark.catalog.clearCache()
    text = plan(gold.g4_temporal_trends(jobs.silver_rows(spark, small_root)))
    assert text.count("Exchange hashpartitioning") == 1, text
