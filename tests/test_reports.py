"""Survival, forecast, profile, panels under filters, daily summaries and missed
requests, against plain versions over the collected rows."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections import Counter, defaultdict

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow import schema as S
from civicflow.plans import changes, estimates, gold, panels, partials, profile, requests_log
from civicflow.sources import lake

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def silver(spark, odd_root):
    return jobs.silver_rows(spark, odd_root)


@pytest.fixture(scope="module")
def rows(silver):
    return silver.collect()


def test_survival(silver, rows):
    lasted = defaultdict(list)
    for r in rows:
        if r.resolution_time_hours is not None:
            lasted[r.agency].append(((r.closed_date - r.created_date) / HOUR, True))
        elif not r.is_closed and r.closed_date is None and r.created_date <= S.LANDING_AS_OF:
            lasted[r.agency].append(((S.LANDING_AS_OF - r.created_date) / HOUR, False))
    found = {r.agency: r for r in estimates.resolution_survival(silver).collect()}
    assert set(found) == set(lasted)
    for agency, times in lasted.items():
        share, steps = 1.0, [(0.0, 1.0)]
        for u in sorted({t for t, done in times if done}):
            share *= 1 - sum(t == u and done for t, done in times) / sum(t >= u for t, _ in times)
            steps.append((u, share))
        got = found[agency]
        assert (got.requests, got.resolved) == (len(times), sum(done for _, done in times))
        for hours in (1, 24, 168):
            assert got[f"unresolved_{hours}h"] == pytest.approx([s for u, s in steps if u <= hours][-1], abs=1e-12)
        median = next((u for u, s in steps[1:] if s <= 0.5 + 1e-9), None)
        assert got.median_hours == (median if median is None else pytest.approx(median))


def test_forecast_beats_last_week_and_sees_nothing_later(spark, data_dir):
    table = jobs.silver_rows(spark, f"{data_dir}/sf0.1")
    found = estimates.forecast_agency_demand(table).collect()
    daily = Counter({(r.agency, r.day): r.n for r in table.groupBy("agency", F.col(S.PARTITION_COLUMN).alias("day")).agg(
        F.count("*").alias("n")).collect()})
    past = [r for r in found if r.day < S.LANDING_AS_OF.date()]
    assert all(r.actual_requests == daily[r.agency, r.day] for r in past) and len(past) * 2 == len(found)
    assert all(r.actual_requests is None for r in found if r not in past)
    error = sum(abs(r.predicted_requests - r.actual_requests) for r in past)
    naive = sum(abs(daily[r.agency, r.day - dt.timedelta(7)] - r.actual_requests) for r in past)
    assert error <= naive
    before = table.where(F.col("created_date") < "2026-05-03")
    again = {(r.agency, r.day): r.predicted_requests for r in estimates.forecast_agency_demand(before).collect()}
    assert all(again[r.agency, r.day] == r.predicted_requests for r in past)


def test_profile(spark, silver, rows, caplog):
    report = profile.profile_silver(silver)
    found = {(r.section, r.name): r for r in report.collect()}
    for field in S.SILVER_SCHEMA.fields:
        values = [r[field.name] for r in rows if r[field.name] is not None]
        got = found["column", field.name]
        assert (got.rows, got.nulls, got.distinct_values) == (len(rows), len(rows) - len(values), len(set(values)))
        if field.dataType.typeName() in ("integer", "double"):
            assert (got.min_value, got.max_value) == (min(values), max(values))
        if field.dataType.typeName() == "string":
            best = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0].encode()))[:5]
            assert got.top_values == [v for v, _ in best]
        else:
            assert got.top_values is None
    assert sum(r.rows for (section, _), r in found.items() if section == "partition") == len(rows)
    assert found["check", "closed_before_created"].rows == sum(bool(r.closed_date and r.closed_date < r.created_date) for r in rows)
    assert {(r.section, r.rows) for r in profile.profile_silver(silver.limit(0)).collect()} == {("column", 0), ("check", 0)}
    pages = spark.createDataFrame([("1", "2026-04-02T10:00:00")], "unique_key string, created_date string")
    with caplog.at_level(logging.WARNING):
        assert "latitude" in profile.warn_about_fields(pages, report)
    assert "latitude is absent" in caplog.text


def test_panels_equal_gold_over_the_selected_rows(spark, odd_root, silver):
    sets = panels.filter_sets(requests_log.parse_filter_requests(spark.read.parquet(f"{odd_root}/dashboard_requests.parquet"))).collect()
    chosen = sorted(sets, key=lambda s: (bool(s.districts) + bool(s.complaint_types) + bool(s.date_from) + bool(s.date_to), str(s)))
    chosen = [*chosen[:3], *chosen[-6:]]
    assert any(s.districts and s.complaint_types for s in chosen)
    got = defaultdict(dict)
    for r in panels.filter_aware_panels(silver, spark.createDataFrame(chosen, "districts array<int>, complaint_types array<string>, "
                                                                      "date_from date, date_to date")).collect():
        got[str(r[:4])][r.panel, tuple(r.labels)] = (r.volume, r.rate, r.avg_resolution_hours)
    day = F.col(S.PARTITION_COLUMN)
    for s in chosen:
        part = silver
        for test in (s.districts and F.col("council_district").isin(s.districts), s.complaint_types and F.col("complaint_type").isin(
                s.complaint_types), s.date_from and day >= F.lit(s.date_from), s.date_to and day <= F.lit(s.date_to)):
            part = part if test is None or isinstance(test, list) else part.where(test)
        want = {("g3_agency_efficiency", (r.agency, r.agency_name)): (r.total_volume, r.closure_rate, r.avg_resolution_hours)
                for r in gold.g3_agency_efficiency(part).collect()}
        want |= {("g6_sla_compliance", (r.agency, r.agency_name)): (r.closed_with_sla, r.sla_compliance_pct, None)
                 for r in gold.g6_sla_compliance(part).collect()}
        want |= {("g7_hourly_heatmap", (r[0], str(r[1]))): (r.volume, None, None) for r in gold.g7_hourly_heatmap(part).collect()}
        want |= {("g10_open_backlog_aging", (r[0],)): (r.volume, None, None) for r in gold.g10_open_backlog_aging(part).collect()}
        found = got[str((s.districts, s.complaint_types, s.date_from, s.date_to))]
        assert set(found) == set(want)
        for key, values in want.items():
            assert all(a == b or math.isclose(a, b, abs_tol=0.00501) for a, b in zip(found[key], values)), (s, key)


def test_partials_add_up_to_gold(spark, silver, scratch):
    partials.refresh_partials(silver, scratch)
    stored = partials.read_partials(spark, scratch)
    assert stored.count() == stored.select(S.PARTITION_COLUMN, "grouping", "labels").distinct().count()
    for name, table in partials.gold_from_partials(stored).items():
        assert rows_of(table) == rows_of(gold.gold_builders()[name](silver)), name
    some = [dt.date(2026, 4, 10), dt.date(2026, 4, 11), dt.date(2026, 4, 12)]
    few = silver.where(F.col(S.PARTITION_COLUMN).isin(some))
    few_gold = partials.gold_from_partials(partials.read_partials(spark, scratch, some))
    for name in ("g1_district_performance", "g3_agency_efficiency"):
        assert rows_of(few_gold[name]) == rows_of(gold.gold_builders()[name](few))


def test_partials_follow_a_merge_by_its_days(spark, odd_root, scratch):
    _, path = jobs._silver_branch(spark, odd_root, "partials-test")
    partials.refresh_partials(lake.read_silver(spark, path), scratch)
    feed = spark.read.parquet(f"{odd_root}/request_changes.parquet")
    delta = f"{scratch}-delta"
    changes.upsert_silver(spark, path, feed, delta_path=delta)
    days = [r[0] for r in spark.read.parquet(f"{delta}/before").unionByName(spark.read.parquet(f"{delta}/after"))
            .select(S.PARTITION_COLUMN).distinct().collect()]
    merged = lake.read_silver(spark, path)
    partials.refresh_partials(merged, scratch, days)
    assert rows_of(partials.read_partials(spark, scratch)) == rows_of(partials.gold_partials(merged))


def test_missed_requests(spark, odd_root):
    pages, feed = (spark.read.parquet(f"{odd_root}/{t}.parquet") for t in ("request_pages", "request_changes"))
    parsed = {r.change_id: r for r in changes.clean_versions(changes.change_versions(feed), S.LANDING_AS_OF).select(
        "unique_key", "created_date", F.col("_version_fetched_at").alias("fetched"), F.col("_version_change_id").alias("change_id")).collect()}
    landed = {r[0] for r in pages.select("unique_key").collect()}
    by_key = defaultdict(list)
    for r in parsed.values():
        by_key[r.unique_key].append(r)
    want = sorted((k, min(r.created_date for r in v), min(r.fetched for r in v), len(v)) for k, v in by_key.items()
                  if k not in landed and S.CUTOFF <= min(r.created_date for r in v) < S.LANDING_AS_OF)
    assert want and sorted(map(tuple, changes.missed_requests(pages, feed).collect())) == want
    first = want[0][0]
    more = pages.unionByName(pages.limit(1).withColumn("unique_key", F.lit(first)))
    assert sorted(map(tuple, changes.missed_requests(more, feed).collect())) == want[1:]
