"""Ten hand-made requests that sit on every rule's edge: bin edges, padded
and mixed-case labels, closures before creation, missing keys and dates,
ties, and a request created after the clock.  The rows are made up for the
test; expected values are worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow import jobs
from civicflow import schema as S
from civicflow.plans import gold, ingest_audit, requests_log, serving, silver
from civicflow.sources import bronze, lake

AS_OF = dt.datetime(2026, 4, 10, 12, 0)


def ts(day: int, hm: str) -> str:
    return f"2026-04-{day:02d}T{hm}" + (":00" if hm.count(":") == 1 else "")


# key, created, closed, due, agency, type, status, borough, district, board,
# zip, lat, lon, channel
EDGE_ROWS = [
    ("1", ts(1, "08:00"), ts(1, "09:00"), ts(1, "09:00"), "DOT", "Pothole", "Closed",
     " brooklyn ", "01", "B1", "11201", "40.70", "-73.90", "phone"),
    ("2", ts(1, "08:30"), ts(2, "08:30"), ts(2, "00:00"), "DOT", " Pothole\t", " Closed ",
     "Brooklyn", "1", "B1", " 11201 ", "40.72", "-73.92", "ONLINE"),
    ("3", ts(2, "10:00"), ts(9, "10:00"), None, "NYPD", "Noise", "Closed", "", "1", "B2",
     "11202", None, None, None),
    ("4", ts(2, "10:00"), ts(2, "09:00"), ts(3, "00:00"), "DOT", "Pothole", "Closed", None,
     "2", "B3", "11203", "40.80", "-73.80", "PHONE"),
    ("5", ts(4, "23:59:59"), None, ts(5, "00:00"), "DOT", "Noise", "Open", "QUEENS", "2",
     "B2", "", "40.82", "-73.82", "MOBILE"),
    ("6", ts(8, "13:00"), None, None, "NYPD", "Noise", None, "QUEENS", "3", None, "11202",
     "abc", "-73.70", ""),
    ("7", ts(1, "00:00"), ts(9, "00:00"), None, "NYPD", "Heat", "CLOSED", "BRONX", "N/A",
     "B4", "10451", "40.85", "-73.88", "PHONE"),
    ("8", ts(11, "00:00"), None, None, None, None, "Open", "BRONX", "1", "B1", None,
     "40.74", "-73.94", "OTHER"),
    (None, ts(3, "00:00"), None, None, None, None, None, None, None, None, None, None, None,
     None),
    ("10", "not-a-date", None, None, None, None, None, None, None, None, None, None, None,
     None),
]
RAW_ORDER = ("unique_key", "created_date", "closed_date", "due_date", "agency",
             "complaint_type", "status", "borough", "council_district", "community_board",
             "incident_zip", "latitude", "longitude", "open_data_channel_type")


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for r in EDGE_ROWS:
        d = dict(zip(RAW_ORDER, r))
        d["agency_name"] = d["agency"]
        d["descriptor"] = None
        d["resolution_action_updated_date"] = None
        rows.append(tuple(d[f] for f in S.RAW_FIELDS))
    schema = ", ".join(f"{f} string" for f in S.RAW_FIELDS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def silver_df(raw):
    return silver.clean_requests(raw, AS_OF).cache()


def by_key(df, *cols):
    return {r["unique_key"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_silver_rows(silver_df):
    got = by_key(silver_df, "resolution_time_hours", "resolution_time_bucket", "is_closed",
                 "is_overdue", "is_data_quality_issue", "borough", "open_data_channel_type")
    assert got == {
        "1": (1.0, "<1h", True, False, False, "BROOKLYN", "PHONE"),
        "2": (24.0, "1-24h", True, False, False, "BROOKLYN", "ONLINE"),
        "3": (168.0, "1-7d", True, False, False, "UNSPECIFIED", "UNKNOWN"),
        "4": (None, "unresolved", True, False, True, "UNSPECIFIED", "PHONE"),
        "5": (None, "unresolved", False, True, False, "QUEENS", "MOBILE"),
        "6": (None, "unresolved", False, False, False, "QUEENS", ""),
        "7": (192.0, ">7d", False, False, False, "BRONX", "PHONE"),
        "8": (None, "unresolved", False, False, False, "BRONX", "OTHER"),
    }


def test_silver_fields(silver_df):
    got = by_key(silver_df, "complaint_type", "status", "incident_zip", "council_district",
                 "latitude", "created_day_of_week", "created_is_weekend", "agency")
    assert got["2"][:4] == ("Pothole", "Closed", "11201", 1)
    assert got["5"][2] is None and got["5"][5] == "Saturday" and got["5"][6] is True
    assert got["6"][1] == "Unknown" and got["6"][4] is None
    assert got["7"][3] is None and got["7"][1] == "CLOSED"
    assert got["8"][7] == "Unknown"
    assert silver_df.columns == list(S.SILVER_COLUMNS)


def test_quarantine(raw):
    rows = {(r["unique_key"], r["reason"]) for r in silver.quarantine_rows(raw).collect()}
    assert rows == {(None, "null_key"), ("10", "bad_created_date")}


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_g1(silver_df):
    cols = S.GOLD_COLUMNS["g1_district_performance"]
    assert collect(gold.g1_district_performance(silver_df), cols) == [
        (1, 4, 3, 64.33, 24.0, "B1"), (2, 2, 1, None, None, "B2"), (3, 1, 0, None, None, None)]


def test_g2(silver_df):
    cols = S.GOLD_COLUMNS["g2_complaint_distribution"]
    got = {r[0]: r[1:] for r in collect(gold.g2_complaint_distribution(silver_df), cols)}
    assert got == {"Noise": (3, 1, 1), "Pothole": (3, 1, 2), "Heat": (1, None, None),
                   "Unknown": (1, 1, 1)}


def test_g3(silver_df):
    cols = S.GOLD_COLUMNS["g3_agency_efficiency"]
    got = {r[0]: r[2:] for r in collect(gold.g3_agency_efficiency(silver_df), cols)}
    assert got == {"DOT": (4, 3, 12.5, 12.5, 0.75), "NYPD": (3, 1, 180.0, 180.0, 0.3333),
                   "Unknown": (1, 0, None, None, 0.0)}


def test_g4(silver_df):
    cols = ("created_date_partition", "total_volume", "closed_volume", "avg_resolution_hours",
            "closure_rate")
    got = [(r[0].day, *r[1:]) for r in collect(gold.g4_temporal_trends(silver_df), cols)]
    assert got == [(1, 3, 2, 72.33, 0.6667), (2, 2, 2, 168.0, 1.0), (4, 1, 0, None, 0.0),
                   (8, 1, 0, None, 0.0), (11, 1, 0, None, 0.0)]


def test_g5(silver_df):
    cols = S.GOLD_COLUMNS["g5_bottleneck_analysis"][:6]
    assert collect(gold.g5_bottleneck_analysis(silver_df), cols) == [
        (1, 1, 3, 0.3333, 0.75, False), (2, 1, 1, 1.0, 0.75, True),
        (3, 1, 0, float("inf"), 0.75, True)]


def test_g6_g7_g8(silver_df):
    assert collect(gold.g6_sla_compliance(silver_df), S.GOLD_COLUMNS["g6_sla_compliance"]) == [
        ("DOT", "DOT", 3, 2, 66.67)]
    assert collect(gold.g7_hourly_heatmap(silver_df), S.GOLD_COLUMNS["g7_hourly_heatmap"]) == [
        ("Saturday", 0, 1), ("Saturday", 23, 1), ("Thursday", 10, 2), ("Wednesday", 0, 1),
        ("Wednesday", 8, 2), ("Wednesday", 13, 1)]
    got = collect(gold.g8_channel_mix_by_district(silver_df),
                  ("council_district", "open_data_channel_type", "volume"))
    assert got == [(1, "ONLINE", 1), (1, "OTHER", 1), (1, "PHONE", 1), (1, "UNKNOWN", 1),
                   (2, "MOBILE", 1), (2, "PHONE", 1), (3, "", 1)]


def test_g9_g10(silver_df):
    assert collect(gold.g9_hotspot_zips(silver_df), S.GOLD_COLUMNS["g9_hotspot_zips"]) == [
        ("Heat", "10451", 1, 1), ("Noise", "11202", 2, 1), ("Pothole", "11201", 2, 1),
        ("Pothole", "11203", 1, 2)]
    got = collect(gold.g10_open_backlog_aging(silver_df, AS_OF), ("age_bucket", "volume"))
    assert got == [("1-7d", 1), ("7-30d", 1), ("<1d", 1), ("nan", 1)]


def test_g11(silver_df):
    rows = collect(gold.g11_geo_density(silver_df), S.GOLD_COLUMNS["g11_geo_density"])
    assert len(rows) == 2
    d1, d2 = rows
    assert d1[0] == 1 and d1[1] == 3 and d1[4:8] == (12.5, 2, 0.6667, "Pothole")
    assert d1[2] == pytest.approx(40.72) and d1[3] == pytest.approx(-73.92)
    assert d2[0] == 2 and d2[1] == 2 and d2[4:8] == (None, 1, 0.5, "Noise")
    assert d2[2] == pytest.approx(40.81) and d2[3] == pytest.approx(-73.81)


def test_kpi_tiles(silver_df):
    g1 = gold.g1_district_performance(silver_df)
    assert tuple(serving.kpi(g1).first()) == (7, 57.14, 64.33)
    assert tuple(serving.kpi(g1, serving.Filters.of(districts=[99])).first()) == (0, 0.0, 0.0)
    g10 = gold.g10_open_backlog_aging(silver_df, AS_OF)
    assert serving.kpi_aging_open(g10).first()[0] == 1


def test_stray_percent_signs_and_newlines(spark):
    from civicflow.functions import parse_iso_timestamp
    from civicflow.plans.requests_log import _decode
    df = spark.createDataFrame([("Noise%20-%20100%", "2026-04-02T00:00:00\n"), ("a+%C3%A9", "2026-04-02T00:00:00")], "q string, t string")
    got = df.select(_decode(df["q"]).alias("q"), parse_iso_timestamp(df["t"]).isNull().alias("bad")).collect()
    assert [tuple(r) for r in got] == [("Noise - 100%", True), ("a é", False)]


def test_profile_of_an_empty_table_has_every_column(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/request_pages.parquet")
    rows = ingest_audit.column_profile(pages.limit(0)).collect()
    assert len(rows) == len([t for _, t in pages.dtypes if t == "string"])
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, None, None)}


def test_manifest_names_pages_as_landed(spark, scratch):
    # Page names made up for the test.
    names = ["a:b 1%.json", "plain.json", "50%3A.json"]
    pages = spark.createDataFrame([("1", n) for n in names], "unique_key string, source_page string")
    bronze.land_records(spark, pages, scratch)
    assert lake.read_manifest(spark, scratch)["page_files"] == sorted(names)


def test_a_request_that_matches_nothing_has_an_empty_answer(spark, small_root):
    # Log lines made up for the test.
    log = spark.createDataFrame([(1, "/api/g1_districts", "district=999"), (2, "/api/g2_complaints", "complaint_type=none+such"),
                                 (3, "/api/g4_temporal", "date_from=2030-01-01"), (4, "/api/g1_districts", "district=x")],
                                "request_id long, endpoint string, query_string string")
    tables = {n: jobs._gold(spark, small_root, n) for n in gold.gold_builders()}
    got = {r.request_id: (r.position, r.payload) for r in requests_log.batch_serving_requests(log, tables).collect()}
    assert got == {1: (0, "[]"), 2: (0, "[]"), 3: (0, "[]"), 4: (0, '{"error":"invalid filters"}')}


def test_replay_parses_each_query_string_once(spark, small_root):
    tables = {n: jobs._gold(spark, small_root, n) for n in gold.gold_builders()}
    log = spark.read.parquet(f"{small_root}/dashboard_requests.parquet")
    plan = requests_log.batch_serving_requests(log, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "query_string" not in plan
