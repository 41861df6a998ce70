"""Approximate reports checked against their accuracy promises by brute
force: quantiles within 1% of rank, distinct keys within 5%."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import analytics


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    silver = jobs.silver_rows(spark, f"{data_dir}/odd")
    got = analytics.approx_resolution_quantiles(silver, accuracy=10_000).collect()
    values = {}
    for r in silver.where(F.col("resolution_time_hours").isNotNull()).select(
            "agency", "agency_name", "resolution_time_hours").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert {(r["agency"], r["agency_name"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["agency"], r["agency_name"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            assert bisect_right(vals, v) >= (q - 0.01) * n
            assert bisect_left(vals, v) <= (q + 0.01) * n


def test_distinct_keys_within_five_percent(spark, data_dir):
    silver = jobs.silver_rows(spark, f"{data_dir}/sf0.01")
    got = {r[0]: r for r in analytics.approx_daily_distinct_keys(silver).collect()}
    exact = {r[0]: (r[1], r[2]) for r in silver.groupBy("created_date_partition").agg(
        F.count(F.lit(1)), F.count_distinct("unique_key")).collect()}
    assert set(got) == set(exact)
    for day, (rows, distinct) in exact.items():
        r = got[day]
        assert r["rows"] == rows
        assert abs(r["approx_distinct_keys"] - distinct) <= 0.05 * distinct
        assert r["approx_distinct_keys"] <= rows
        assert abs(r["duplicate_share_est"] - (1 - r["approx_distinct_keys"] / rows)) < 1e-12
