"""The paged scan against a scripted in-memory source: retries, fail-fast,
short and exactly-full pages, and landing with a manifest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from civicflow.sources import bronze, lake, paged_api

import fake_source

START = dt.datetime(2026, 4, 1)
END = dt.datetime(2026, 4, 3)


_SHIPPED = []


def run(spark, scratch, script, page_size=10, attempts=3):
    with open(os.path.join(scratch, fake_source.SCRIPT_FILE), "w") as fh:
        json.dump(script, fh)
    if not _SHIPPED:
        spark.sparkContext.addPyFile(fake_source.__file__)
        _SHIPPED.append(True)
    return paged_api.scan(spark, scratch, END, START, slices=2, page_size=page_size,
                          attempts=attempts, backoff=0,
                          transport="fake_source:transport")


def test_pages_until_short_page(spark, scratch):
    df = run(spark, scratch, {"2026-04-01": {"rows": 25}, "2026-04-02": {"rows": 20}})
    pages = sorted((r["slice_index"], r["page_index"]) for r in
                   df.select("slice_index", "page_index").distinct().collect())
    assert df.count() == 45
    # 25 rows: pages of 10, 10, 5.  20 rows: 10, 10, then an empty page ends it.
    assert pages == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert os.path.exists(os.path.join(scratch, "calls-2026-04-02T000000.000-20"))


def test_transient_failures_are_retried(spark, scratch):
    df = run(spark, scratch, {"2026-04-01": {"rows": 3, "fail": [429, "timeout"]},
                              "2026-04-02": {"rows": 1, "fail": [503]}})
    assert df.count() == 4


def test_three_failures_fail_the_scan(spark, scratch):
    with pytest.raises(Exception, match="failed after 3 attempts"):
        run(spark, scratch, {"2026-04-01": {"rows": 3, "fail": [503, 503, 503]}}).count()


def test_client_error_fails_fast(spark, scratch):
    with pytest.raises(Exception, match="refused with HTTP 401"):
        run(spark, scratch, {"2026-04-01": {"rows": 3, "fail": [401]}}).count()
    assert open(os.path.join(scratch, "calls-2026-04-01T000000.000-0")).read() == "1"


def test_fetch_page_backoff():
    waits = []
    calls = iter([(500, ""), (502, ""), (200, "[1]")])
    got = paged_api.fetch_page(lambda *a: next(calls), "u", {}, {}, backoff=1.0,
                               sleep=waits.append)
    assert got == [1] and waits == [1.0, 2.0]


def test_land_and_read_back(spark, scratch):
    df = run(spark, scratch, {"2026-04-01": {"rows": 12}, "2026-04-02": {"rows": 0}})
    target = os.path.join(scratch, "bronze")
    record = bronze.land_pages(spark, df, target)
    assert record["total_records"] == 12 and record["total_pages"] == 2
    back = bronze.read_bronze(spark, target)
    assert back.count() == 12
    assert lake.read_manifest(spark, target)["page_files"] == record["page_files"]
    assert back.where("status = 'Open'").count() == 12


def test_created_date_bounds_reach_the_source(spark, scratch):
    from pyspark.sql import functions as F
    df = run(spark, scratch, {"2026-04-01": {"rows": 30}, "2026-04-02": {"rows": 20}})
    narrowed = df.where(F.col("created_date") >= "2026-04-02T00:00:00")
    assert narrowed.count() == 20
    # The first day was never asked for: the bound became the scan window.
    assert not [n for n in os.listdir(scratch) if n.startswith("calls-2026-04-01")]
    late = df.where(F.col("created_date") > "2026-04-02T00:00:10.000")
    assert sorted(r["created_date"] for r in late.collect())[0] == "2026-04-02T00:00:11.000"
