"""The request log: parsing checked against Python's own form decoding, and
bulk answers checked against answering each request alone."""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import gold, requests_log, serving
from civicflow.sources.tables import read_table

DATE = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}$")
INT = re.compile(r"^[+-]?\d+$")


def py_parse(qs: str):
    pairs = parse_qsl(qs or "", keep_blank_values=True)
    ok = True
    districts = []
    for k, v in pairs:
        if k == "district" and v.strip():
            if INT.match(v.strip()):
                districts.append(int(v.strip()))
            else:
                ok = False
    types = [v for k, v in pairs if k == "complaint_type" and v.strip()]

    def first(name):
        nonlocal ok
        vals = [v for k, v in pairs if k == name]
        if not vals or vals[0] == "":
            return None
        if DATE.match(vals[0]):
            try:
                y, m, d = (int(x) for x in vals[0].split("-"))
                return dt.date(y, m, d)
            except ValueError:
                pass
        ok = False
        return None
    f, t = first("date_from"), first("date_to")
    return districts, types, f, t, ok


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_table(spark, f"{data_dir}/odd", "dashboard_requests")


def test_parse_matches_python(log):
    parsed = {r["request_id"]: r for r in requests_log.parse_filter_requests(log).collect()}
    raw = {r["request_id"]: r["query_string"] for r in log.collect()}
    assert set(parsed) == set(raw)
    for rid, qs in raw.items():
        p = parsed[rid]
        assert (p["districts"], p["complaint_types"], p["date_from"], p["date_to"],
                p["valid"]) == py_parse(qs), qs


def test_hand_typed_query_strings(spark):
    # Query strings made up for the test, in the shapes hand-typed URLs take.
    rows = [(1, "/api/kpi", "district=07&district=%2012%20&district=&complaint_type=Noise%20-%20Street"),
            (2, "/api/kpi", "district=x1&date_from=2026-02-30"),
            (3, "/api/kpi", "date_from=2026-4-1&date_to=&complaint_type=+"),
            (4, "/api/options", "")]
    log = spark.createDataFrame(rows, "request_id long, endpoint string, query_string string")
    got = {r["request_id"]: tuple(r)[2:] for r in requests_log.parse_filter_requests(log).collect()}
    assert got[1] == ([7, 12], ["Noise - Street"], None, None, True)
    assert got[2] == ([], [], None, None, False)
    assert got[3] == ([], [], dt.date(2026, 4, 1), None, True)
    assert got[4] == ([], [], None, None, True)


def test_batch_kpi_equals_one_by_one(spark, data_dir, log):
    root = f"{data_dir}/odd"
    silver = jobs.silver_rows(spark, root)
    g1 = gold.g1_district_performance(silver).cache()
    g10 = gold.g10_open_backlog_aging(silver)
    bulk = {r[0]: tuple(r)[1:] for r in requests_log.batch_kpi_requests(log, g1, g10).collect()}
    aged = serving.kpi_aging_open(g10).first()[0]
    parsed = requests_log.parse_filter_requests(log).where(
        (F.col("endpoint") == "/api/kpi") & F.col("valid")).collect()
    assert len(bulk) == len(parsed)
    for r in parsed[:40]:
        one = serving.kpi(g1, serving.Filters(tuple(r["districts"]))).first()
        assert bulk[r["request_id"]] == (*tuple(one), aged)


def test_batch_districts_equals_one_by_one(spark, data_dir, log):
    silver = jobs.silver_rows(spark, f"{data_dir}/odd")
    g1 = gold.g1_district_performance(silver).cache()
    bulk = requests_log.batch_district_requests(log, g1).collect()
    by_req = {}
    for r in bulk:
        by_req.setdefault(r["request_id"], []).append((r["position"], *tuple(r)[2:]))
    parsed = requests_log.parse_filter_requests(log).where(
        (F.col("endpoint") == "/api/g1_districts") & F.col("valid")).collect()
    for r in parsed[:30]:
        want = [(i + 1, *tuple(x)) for i, x in enumerate(
            serving.serve_districts(g1, serving.Filters(tuple(r["districts"]))).collect())]
        assert sorted(by_req.get(r["request_id"], [])) == want
