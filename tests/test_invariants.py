"""Sums that must hold between Silver and Gold, and results that must not
depend on partitioning or the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import gold

from helpers import rows_of


@pytest.fixture(scope="module")
def silver_df(spark, odd_root):
    return jobs.silver_rows(spark, odd_root).cache()


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_volumes_sum_to_silver(silver_df):
    n = silver_df.count()
    with_district = silver_df.where(F.col("council_district").isNotNull()).count()
    open_rows = silver_df.where(~F.col("is_closed")).count()
    assert total(gold.g2_complaint_distribution(silver_df), "citywide_volume") == n
    assert total(gold.g3_agency_efficiency(silver_df), "total_volume") == n
    assert total(gold.g4_temporal_trends(silver_df), "total_volume") == n
    assert total(gold.g7_hourly_heatmap(silver_df), "volume") == n
    assert total(gold.g1_district_performance(silver_df), "total_volume") == with_district
    assert total(gold.g8_channel_mix_by_district(silver_df), "volume") == with_district
    assert total(gold.g10_open_backlog_aging(silver_df), "volume") == open_rows


def test_results_ignore_partitioning_and_time_zone(spark, odd_root, silver_df):
    base = {n: rows_of(b(silver_df)) for n, b in gold.gold_builders().items()}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moved = jobs.silver_rows(spark, odd_root).repartition(13)
        for name, build in gold.gold_builders().items():
            assert rows_of(build(moved)) == base[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_radix_median_matches_aggregate(spark):
    import random
    rng = random.Random(7)
    rows = [("a", rng.randint(0, 10 ** 12)) for _ in range(500)]
    rows += [("b", rng.choice([5, 5, 5, 9, 2 ** 40])) for _ in range(101)]
    rows += [("c", 42), ("d", None), ("d", 3), ("d", 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    from civicflow.operators.quantiles import exact_median
    rows += [(None, 7), (None, 8)]
    df = df.union(spark.createDataFrame(rows[-2:], df.schema))
    found = rows_of(exact_median(df, ["g"], "v"))
    expected = {}
    for g in (*"abcd", None):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        expected[g] = vals[(n - 1) // 2] + vals[n // 2]
    assert dict(found) == expected
