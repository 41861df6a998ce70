"""Manifests and checks: counts agree with the data, a rerun replaces its
output, and corrupted Silver fails its check."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.plans import audits, silver
from civicflow.sources import lake
from civicflow.sources.tables import read_table


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, f"{data_dir}/odd", "request_pages")


def test_manifest_matches_single_pass_counts(spark, pages, scratch):
    path = os.path.join(scratch, "silver")
    record = audits.refresh_silver(spark, pages, path)
    counts = audits.silver_counts(pages).first().asDict()
    for key in ("source_bronze_record_count", "output_record_count", "partition_count",
                "rows_dropped_null_critical_fields", "rows_flagged_data_quality_issue",
                "rows_closed", "rows_overdue_open"):
        assert record[key] == counts[key], key
    assert lake.read_manifest(spark, path)["output_record_count"] == record["output_record_count"]


def test_rerun_leaves_no_stale_rows(spark, pages, scratch):
    path = os.path.join(scratch, "silver")
    audits.refresh_silver(spark, pages, path)
    half = pages.where(F.col("source_page") == pages.select(F.min("source_page")).first()[0])
    half = half.limit(50)
    record = audits.refresh_silver(spark, half, path)
    assert lake.read_silver(spark, path).count() == record["output_record_count"] <= 50


def test_check_silver_passes_and_catches_corruption(spark, pages, scratch):
    path = os.path.join(scratch, "silver")
    record = audits.refresh_silver(spark, pages, path)
    good = {r["check"]: r["passed"] for r in
            audits.check_silver(lake.read_silver(spark, path), record).collect()}
    assert all(good.values()) and len(good) == 6
    # Corrupt the data: flagged rows regain hours and one column goes missing.
    bad = lake.read_silver(spark, path).withColumn(
        "resolution_time_hours", F.coalesce(F.col("resolution_time_hours"), F.lit(1.0))
    ).drop("borough")
    result = {r["check"]: (r["actual"], r["passed"]) for r in
              audits.check_silver(bad, record).collect()}
    assert result["columns"] == (1, False)
    assert result["all_pass"][1] is False
    if record["rows_flagged_data_quality_issue"]:
        assert result["flagged_nulls"][1] is False


def test_missing_critical_field_fails(spark, pages, scratch):
    with pytest.raises(silver.MissingCriticalField):
        audits.refresh_silver(spark, pages.drop("created_date"), os.path.join(scratch, "s"))
    with pytest.raises(silver.MissingCriticalField):
        audits.refresh_silver(spark, pages.withColumn("unique_key", F.lit(None).cast("string")),
                              os.path.join(scratch, "s"))


def test_gold_refresh_and_manifest(spark, pages, scratch):
    silver_df = silver.clean_requests(pages)
    record = audits.refresh_gold(spark, silver_df, os.path.join(scratch, "gold"))
    assert set(record["tables"]) == set(S.GOLD_TABLES)
    frame = {r["table_name"]: r["row_count"] for r in
             audits.gold_manifest_frame(spark, record).collect()}
    live = {r["table_name"]: r["row_count"] for r in audits.gold_manifest(
        {n: spark.read.parquet(t["path"]) for n, t in record["tables"].items()},
        silver_df).collect()}
    assert frame == live


def test_check_bronze_flags_short_landing(spark, data_dir):
    root = f"{data_dir}/odd"
    attempts = read_table(spark, root, "fetch_attempts")
    pages = read_table(spark, root, "request_pages")
    ok = {r["page_file"]: r["passed"] for r in audits.check_bronze(pages, attempts).collect()}
    short = pages.where(F.col("source_page") != F.lit(sorted(ok)[0])).unionByName(
        pages.where(F.col("source_page") == F.lit(sorted(ok)[0])).limit(3))
    again = {r["page_file"]: r["passed"] for r in audits.check_bronze(short, attempts).collect()}
    assert again[sorted(ok)[0]] is False or ok[sorted(ok)[0]] is False
