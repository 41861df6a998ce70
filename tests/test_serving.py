"""Serving: DataFrame queries and their parameterised SQL agree under
empty, single, multiple and no-match filters; Bronze pages as JSON arrays
read back with their file names."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from civicflow import jobs
from civicflow.operators import union_pages
from civicflow.plans import gold, serving
from civicflow.sources import bronze

from helpers import rows_of

FILTERS = [
    serving.Filters(),
    serving.Filters(districts=(7,)),
    serving.Filters(districts=(3, 12, 40), complaint_types=("Noise - Apartment", "Mold")),
    serving.Filters(districts=(999,), complaint_types=("no such type",)),
    serving.Filters(date_from=dt.date(2026, 4, 10), date_to=dt.date(2026, 4, 20)),
    serving.Filters(date_from=dt.date(2026, 4, 20), date_to=dt.date(2026, 4, 10)),
]


@pytest.fixture(scope="module")
def views(spark, small_root):
    s = jobs.silver_rows(spark, small_root)
    tables = {n: b(s).cache() for n, b in gold.gold_builders().items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    yield tables
    for df in tables.values():
        df.unpersist()


def frame_version(name, t, f):
    calls = {
        "kpi": lambda: serving.kpi(t["g1_district_performance"], f),
        "serve_temporal": lambda: serving.serve_temporal(t["g4_temporal_trends"], f),
        "serve_map": lambda: serving.serve_map(t["g11_geo_density"], f),
        "serve_districts": lambda: serving.serve_districts(t["g1_district_performance"], f),
        "serve_bottlenecks": lambda: serving.serve_bottlenecks(t["g5_bottleneck_analysis"], f),
        "serve_complaints": lambda: serving.serve_complaints(t["g2_complaint_distribution"], f),
        "serve_hotspots": lambda: serving.serve_hotspots(t["g9_hotspot_zips"], f),
        "serve_channels": lambda: serving.serve_channels(t["g8_channel_mix_by_district"], f),
        "serve_heatmap": lambda: serving.serve_heatmap(t["g7_hourly_heatmap"]),
        "serve_agencies": lambda: serving.serve_agencies(t["g3_agency_efficiency"]),
        "serve_sla": lambda: serving.serve_sla(t["g6_sla_compliance"]),
        "serve_aging": lambda: serving.serve_aging(t["g10_open_backlog_aging"]),
        "options_districts": lambda: serving.options_districts(t["g1_district_performance"]),
        "options_complaints": lambda: serving.options_complaints(t["g2_complaint_distribution"]),
        "options_dates": lambda: serving.options_dates(t["g4_temporal_trends"]),
    }
    return calls[name]()


@pytest.mark.parametrize("index", range(len(FILTERS)))
@pytest.mark.parametrize("name", sorted(serving.SERVING_QUERIES))
def test_sql_equals_dataframe(spark, views, name, index):
    f = FILTERS[index]
    got = [tuple(r) for r in serving.serving_sql(spark, name, f).collect()]
    want = [tuple(r) for r in frame_version(name, views, f).collect()]
    assert got == want


def test_filters_from_loose_values():
    f = serving.Filters.of(districts=["07", " ", "12"], complaint_types=["", "Mold"],
                           date_from="2026-04-01", date_to="")
    assert f == serving.Filters((7, 12), ("Mold",), dt.date(2026, 4, 1), None)


def test_no_match_gives_zero_tiles(views):
    one = serving.kpi(views["g1_district_performance"], FILTERS[3]).first()
    assert tuple(one) == (0, 0.0, 0.0)


def test_array_pages_and_union(spark, scratch):
    # Two page files made up for the test, one lacking a field.
    os.makedirs(os.path.join(scratch, "pages"))
    pages = [[{"unique_key": "1", "created_date": "2026-04-01T00:00:00.000", "status": "Open"}],
             [{"unique_key": "2", "created_date": "2026-04-02T00:00:00.000"},
              {"unique_key": "2", "created_date": "2026-04-02T00:00:00.000"}]]
    for i, page in enumerate(pages):
        with open(os.path.join(scratch, "pages", f"bronze_page_{i:05d}.json"), "w") as fh:
            json.dump(page, fh, indent=2)
    df = bronze.read_bronze(spark, os.path.join(scratch, "pages"), array_pages=True)
    got = sorted((r["unique_key"], r["status"], r["source_page"]) for r in df.collect())
    assert got == [("1", "Open", "bronze_page_00000.json"), ("2", None, "bronze_page_00001.json"),
                   ("2", None, "bronze_page_00001.json")]
    a = df.where("unique_key = '1'").select("unique_key", "status")
    b = df.where("unique_key = '2'").select("unique_key", "created_date")
    assert rows_of(union_pages([a, b])) == sorted(
        [("1", "Open", None), ("2", None, "2026-04-02T00:00:00.000"),
         ("2", None, "2026-04-02T00:00:00.000")], key=repr)
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(bronze.NoPagesLanded):
        bronze.read_bronze(spark, os.path.join(scratch, "empty"))
