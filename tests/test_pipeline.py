"""The whole refresh, the chart labels, and the whole-log replay checked
against answering each request on its own."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow import schema as S
from civicflow.plans import audits, gold, pipeline, requests_log, serving
from civicflow.sources import lake, serving_store
from civicflow.sources.tables import read_table


def test_full_refresh_stages(spark, small_root, scratch):
    pages = read_table(spark, small_root, "request_pages")
    stages = {s["stage"]: s for s in pipeline.full_refresh(spark, pages, scratch)}
    assert stages["bronze"]["rows"] == pages.count()
    assert stages["silver"]["rows"] == jobs.silver_plan(spark, small_root).count()
    assert stages["gold"]["rows"] == stages["publish"]["rows"]
    manifest = lake.read_manifest(spark, stages["publish"]["path"])
    assert manifest["table_count"] == 11 and manifest["index_count"] == 14
    checks = audits.check_published(spark, stages["publish"]["path"])
    assert checks.where(~F.col("passed")).count() == 0
    assert checks.where(F.col("check") == "top_complaint").count() == 5
    views = serving_store.register_views(spark, stages["publish"]["path"])
    assert set(views) == set(S.GOLD_TABLES)


def test_display_labels(spark, small_root):
    s = jobs.silver_rows(spark, small_root)
    b = gold.gold_builders()
    tables = {n: b[n](s) for n in ("g4_temporal_trends", "g7_hourly_heatmap", "g9_hotspot_zips",
                                   "g3_agency_efficiency", "g11_geo_density")}
    rows = serving.display_columns(tables).collect()
    by_chart = {}
    for r in rows:
        by_chart.setdefault(r["chart"], []).append(r)
    heat = sorted(by_chart["heatmap"], key=lambda r: r["position"])
    assert len(heat) == 168
    assert [r["label"] for r in heat[:2]] == ["Monday · 12 am", "Monday · 1 am"]
    assert heat[12]["label"] == "Monday · 12 pm" and heat[13]["label"] == "Monday · 1 pm"
    temporal = sorted(by_chart["temporal"], key=lambda r: r["position"])
    first_day = tables["g4_temporal_trends"].agg(F.min("created_date_partition")).first()[0]
    assert temporal[0]["label"] == first_day.strftime("%b %d")
    assert len(by_chart["hotspots"]) <= 25 and all(" · " in r["label"] for r in by_chart["hotspots"])
    g11 = {f"D{r['council_district']}": r for r in tables["g11_geo_density"].collect()}
    for r in by_chart["map"]:
        assert r["value"] == pytest.approx(g11[r["label"]]["total_volume"] ** 0.5 / 2)
    for r in by_chart["map_closure"]:
        assert r["value"] == pytest.approx(g11[r["label"]]["closure_rate"] * 100)


def test_replay_matches_single_requests(spark, small_root):
    s = jobs.silver_rows(spark, small_root)
    tables = {n: b(s).cache() for n, b in gold.gold_builders().items()}
    log = read_table(spark, small_root, "dashboard_requests")
    try:
        replay = requests_log.batch_serving_requests(log, tables).collect()
        _check_replay(log, tables, replay)
    finally:
        for df in tables.values():
            df.unpersist()


def _check_replay(log, tables, replay):
    got = {}
    for r in replay:
        got.setdefault(r["request_id"], []).append((r["position"], json.loads(r["payload"])))
    parsed = requests_log.parse_filter_requests(log).collect()
    assert set(got) >= {r["request_id"] for r in parsed if r["endpoint"] != "/api/options"
                        and not r["valid"]}
    checked = 0
    for r in parsed:
        if not r["valid"] or r["endpoint"] not in ("/api/g1_districts", "/api/g4_temporal",
                                                   "/api/g2_complaints"):
            continue
        f = serving.Filters(tuple(r["districts"]), tuple(r["complaint_types"]),
                            r["date_from"], r["date_to"])
        want = {"/api/g1_districts": lambda: serving.serve_districts(
                    tables["g1_district_performance"], f),
                "/api/g4_temporal": lambda: serving.serve_temporal(tables["g4_temporal_trends"], f),
                "/api/g2_complaints": lambda: serving.serve_complaints(
                    tables["g2_complaint_distribution"], f)}[r["endpoint"]]()
        expected = [row.asDict() for row in want.collect()]
        answered = [p for _, p in sorted(got.get(r["request_id"], []), key=lambda x: x[0])]
        assert len(answered) == len(expected)
        for a, e in zip(answered, expected):
            assert {k: str(v) for k, v in a.items()} == {k: str(e[k]) for k in a}
        checked += 1
        if checked >= 15:
            break
    assert checked > 0
