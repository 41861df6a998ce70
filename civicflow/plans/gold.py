"""Silver to Gold: the eleven aggregate tables behind the dashboard.

Each builder is ``silver -> DataFrame``: a partial aggregate on the map
side, one shuffle on the group keys, a final aggregate, and joins of small
aggregated results after it (adaptive execution broadcasts them when their
measured size allows).  Means and rates are exact ratios of integer sums,
rounded half to even, so they do not depend on task order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import (
    micros_between, right_closed_bins, round_ratio, round_ratio_scaled,
    whole_days_between,
)
from civicflow.functions.timecalc import MICROS_PER_HOUR, as_ntz
from civicflow.operators import top_k_with_ties, top_value_per_group
from civicflow.operators.quantiles import exact_median, join_null_safe

def _district() -> Column:
    return F.col("council_district")


def resolution_micros() -> Column:
    """Resolution time in whole microseconds, null where Silver's hours are."""
    return F.when(F.col("resolution_time_hours").isNotNull(),
                  micros_between(F.col("created_date"), F.col("closed_date")))


def hours_sum_aggs() -> list[Column]:
    """Exact sum and count of resolution microseconds, for a rounded mean."""
    m = resolution_micros()
    return [F.sum(m.cast("decimal(38,0)")).alias("_hsum"), F.count(m).alias("_hcnt")]


def mean_hours(places: int = 2) -> Column:
    """Mean resolution hours from ``hours_sum_aggs``; null without values."""
    return round_ratio(F.col("_hsum"), F.col("_hcnt") * F.lit(MICROS_PER_HOUR),
                       places, wide=True)


def closure_rate(closed: str = "closed_volume", total: str = "total_volume") -> Column:
    return round_ratio(F.col(closed), F.col(total), 4)


def performance(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Volume, closed count, and mean and median resolution hours per group.
    Requests with equal resolution times are counted once; every figure comes
    from these counts, so Silver is read and shuffled once."""
    # Closed requests are told apart by a key, so that both uses below keep the same columns and share one shuffle.
    times = silver.groupBy(*keys, resolution_micros().alias("_m"), "is_closed").agg(F.count(F.lit(1)).alias("_c"))
    agg = times.groupBy(*keys).agg(
        F.sum("_c").alias("total_volume"), F.coalesce(F.sum(F.when(F.col("is_closed"), F.col("_c"))), F.lit(0)).alias("closed_volume"),
        F.sum((F.col("_m").cast("decimal(38,0)") * F.col("_c")).cast("decimal(38,0)")).cast("decimal(38,0)").alias("_hsum"),
        F.coalesce(F.sum(F.when(F.col("_m").isNotNull(), F.col("_c"))), F.lit(0)).alias("_hcnt"))
    return with_hours(agg, times, keys, "_m", F.col("_c"))


def with_hours(agg: DataFrame, times: DataFrame, keys: list[str], time: str, weight: Column) -> DataFrame:
    """``agg`` with its mean resolution hours (see ``hours_sum_aggs``) and the
    exact median over ``times``, each of which counts ``weight`` times."""
    med = exact_median(times, keys, time, "_mx2", weight)
    return join_null_safe(agg, med, keys, "left").withColumns({
        "avg_resolution_hours": mean_hours(),
        "median_resolution_hours": round_ratio(F.col("_mx2"), F.lit(2 * MICROS_PER_HOUR), 2, wide=True)})


def primary_board(silver: DataFrame) -> DataFrame:
    """Most frequent non-null community board per non-null district; ties go
    to the smallest board in binary order.  Districts whose boards are all
    null are absent."""
    pairs = (silver.where(_district().isNotNull() & F.col("community_board").isNotNull())
                   .groupBy("council_district", "community_board").count())
    return top_value_per_group(pairs, ["council_district"], "community_board",
                               "count", "primary_community_board")


def _label_with_board(df: DataFrame, boards: DataFrame) -> DataFrame:
    return df.join(boards, "council_district", "left")


def g1_district_performance(silver: DataFrame, boards: DataFrame | None = None) -> DataFrame:
    """Volume, closed count, and mean and median resolution hours per
    non-null district (whatever the status), with its primary board."""
    boards = primary_board(silver) if boards is None else boards
    out = performance(silver.where(_district().isNotNull()), ["council_district"])
    return _label_with_board(out, boards).select(*S.GOLD_COLUMNS["g1_district_performance"])


def g2_complaint_distribution(silver: DataFrame) -> DataFrame:
    """Citywide volume per complaint type over all rows, and the district
    that reports it most (ties to the smallest), null when no row of the
    type has a district."""
    pairs = silver.groupBy("complaint_type", "council_district").count()
    totals = pairs.groupBy("complaint_type").agg(F.sum("count").alias("citywide_volume"))
    top = top_value_per_group(pairs.where(_district().isNotNull()), ["complaint_type"],
                              "council_district", "count", "top_district",
                              "top_district_volume")
    return (totals.join(top, "complaint_type", "left")
                  .select(*S.GOLD_COLUMNS["g2_complaint_distribution"]))


def g3_agency_efficiency(silver: DataFrame) -> DataFrame:
    """Volume, closed count, mean and median hours and closure rate per
    (agency, agency_name) pair."""
    out = performance(silver, ["agency", "agency_name"]).withColumn("closure_rate", closure_rate())
    return out.select(*S.GOLD_COLUMNS["g3_agency_efficiency"])


def g4_temporal_trends(silver: DataFrame) -> DataFrame:
    """Daily volume, closed count, mean hours and closure rate by creation
    day; days without requests are absent."""
    agg = silver.groupBy("created_date_partition").agg(
        F.count(F.lit(1)).alias("total_volume"),
        F.count_if(F.col("is_closed")).alias("closed_volume"),
        *hours_sum_aggs())
    out = agg.withColumns({
        "avg_resolution_hours": mean_hours(),
        "closure_rate": closure_rate(),
        "day_of_week": F.date_format(F.col("created_date_partition"), "EEEE"),
    })
    return out.select(*S.GOLD_COLUMNS["g4_temporal_trends"])


def g5_bottleneck_analysis(silver: DataFrame, boards: DataFrame | None = None) -> DataFrame:
    """Open-to-closed ratio per district against the pooled ratio of all
    rows with a district.  A district with nothing closed has ratio +inf;
    the flag compares the rounded district ratio with the unrounded
    citywide one and is false when the citywide ratio is undefined."""
    boards = primary_board(silver) if boards is None else boards
    agg = silver.where(_district().isNotNull()).groupBy("council_district").agg(
        F.count_if(~F.col("is_closed")).alias("open_volume"),
        F.count_if(F.col("is_closed")).alias("closed_volume"))
    return _label_with_board(bottlenecks(agg), boards).select(*S.GOLD_COLUMNS["g5_bottleneck_analysis"])


def bottlenecks(agg: DataFrame) -> DataFrame:
    """``agg`` (open and closed volume per district) with the ratio of each
    district and of the city, and whether the district's is higher."""
    # The aggregate has one row per district, so the citywide totals are a
    # window over that small table rather than a second pass over Silver.
    everywhere = Window.partitionBy()
    city_open = F.sum("open_volume").over(everywhere)
    city_closed = F.sum("closed_volume").over(everywhere)
    with_city = agg.withColumns({"_co": city_open, "_cc": city_closed})
    scaled = round_ratio_scaled(F.col("open_volume"), F.col("closed_volume"), 4)
    ratio = F.when(F.col("closed_volume") == 0, F.lit(float("inf"))) \
             .otherwise(scaled.cast("double") / 1e4)
    exceeds = F.when(F.col("_cc") == 0, F.lit(False)) \
               .when(F.col("closed_volume") == 0, F.lit(True)) \
               .otherwise(scaled.cast("decimal(38,0)") * F.col("_cc").cast("decimal(38,0)")
                          > F.col("_co").cast("decimal(38,0)") * F.lit(10_000))
    return with_city.withColumns({
        "open_to_closed_ratio": ratio,
        "citywide_ratio": round_ratio(F.col("_co"), F.col("_cc"), 4),
        "exceeds_citywide": exceeds,
    })


def sla_counts(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Closed rows with both a closing and a due time per group, and those
    closed at or before the due time; flagged rows count."""
    eligible = silver.where(F.col("is_closed") & F.col("closed_date").isNotNull()
                            & F.col("due_date").isNotNull())
    agg = eligible.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("closed_with_sla"),
        F.count_if(F.col("closed_date") <= F.col("due_date")).alias("within_sla_count"))
    return agg.withColumn(
        "sla_compliance_pct",
        round_ratio(F.col("within_sla_count") * F.lit(100), F.col("closed_with_sla"), 2))


def g6_sla_compliance(silver: DataFrame) -> DataFrame:
    """Percent of eligible closed requests closed by their due time, per
    (agency, agency_name); pairs without an eligible row are absent."""
    return sla_counts(silver, ["agency", "agency_name"]).select(*S.GOLD_COLUMNS["g6_sla_compliance"])


def g7_hourly_heatmap(silver: DataFrame) -> DataFrame:
    """Request volume per creation weekday and hour; only occurring cells."""
    return (silver.groupBy("created_day_of_week", "created_hour")
                  .agg(F.count(F.lit(1)).alias("volume")))


def g8_channel_mix_by_district(silver: DataFrame, boards: DataFrame | None = None) -> DataFrame:
    """Request counts per non-null district and cleaned intake channel."""
    boards = primary_board(silver) if boards is None else boards
    agg = (silver.where(_district().isNotNull())
                 .groupBy("council_district", "open_data_channel_type")
                 .agg(F.count(F.lit(1)).alias("volume")))
    return _label_with_board(agg, boards).select(*S.GOLD_COLUMNS["g8_channel_mix_by_district"])


def g9_hotspot_zips(silver: DataFrame, depth: int = 5) -> DataFrame:
    """Per complaint type, every non-null ZIP whose dense rank by volume is
    at most ``depth``; ties can give more rows."""
    counts = (silver.where(F.col("incident_zip").isNotNull())
                    .groupBy("complaint_type", "incident_zip")
                    .agg(F.count(F.lit(1)).alias("volume")))
    return top_k_with_ties(counts, ["complaint_type"], "volume", depth, "rank") \
        .select(*S.GOLD_COLUMNS["g9_hotspot_zips"])


def age_bucket(age_days: Column) -> Column:
    """'<1d' (0-1), '1-7d' (2-7), '7-30d', '30-90d', '>90d'; negative 'nan'."""
    return right_closed_bins(age_days, S.AGE_BINS, S.AGE_OVER, S.AGE_OUTSIDE)


def g10_open_backlog_aging(silver: DataFrame,
                           as_of: dt.datetime | str = S.LANDING_AS_OF) -> DataFrame:
    """Open requests per age bucket at ``as_of``; empty buckets are absent."""
    age = whole_days_between(F.col("created_date"), as_ntz(as_of))
    return (silver.where(~F.col("is_closed"))
                  .groupBy(age_bucket(age).alias("age_bucket"))
                  .agg(F.count(F.lit(1)).alias("volume")))


def g11_geo_density(silver: DataFrame, boards: DataFrame | None = None) -> DataFrame:
    """Per district: centroid, volume, mean hours and closure rate of the
    located rows (district and both coordinates), plus the most frequent
    complaint type over all the district's rows and its primary board.
    The centroid is the plain mean of the coordinates."""
    boards = primary_board(silver) if boards is None else boards
    rows = silver.where(_district().isNotNull())
    located = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    agg = located.groupBy("council_district").agg(
        F.count(F.lit(1)).alias("total_volume"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
        *hours_sum_aggs(),
        F.count_if(F.col("is_closed")).alias("closed_volume"))
    agg = agg.withColumns({"avg_resolution_hours": mean_hours(),
                           "closure_rate": closure_rate()})
    types = rows.groupBy("council_district", "complaint_type").count()
    top = top_value_per_group(types, ["council_district"], "complaint_type", "count",
                              "top_complaint_type")
    out = agg.join(top, "council_district", "left")
    return _label_with_board(out, boards).select(*S.GOLD_COLUMNS["g11_geo_density"])


def gold_builders(as_of: dt.datetime | str = S.LANDING_AS_OF,
                  boards: DataFrame | None = None) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Name -> builder for all eleven Gold tables, in stored order.  Pass a
    precomputed ``boards`` table to share it among the four that use it."""
    return {
        "g1_district_performance": lambda s: g1_district_performance(s, boards),
        "g2_complaint_distribution": g2_complaint_distribution,
        "g3_agency_efficiency": lambda s: g3_agency_efficiency(s),
        "g4_temporal_trends": g4_temporal_trends,
        "g5_bottleneck_analysis": lambda s: g5_bottleneck_analysis(s, boards),
        "g6_sla_compliance": g6_sla_compliance,
        "g7_hourly_heatmap": g7_hourly_heatmap,
        "g8_channel_mix_by_district": lambda s: g8_channel_mix_by_district(s, boards),
        "g9_hotspot_zips": g9_hotspot_zips,
        "g10_open_backlog_aging": lambda s: g10_open_backlog_aging(s, as_of),
        "g11_geo_density": lambda s: g11_geo_density(s, boards),
    }


# Stored sort order of each Gold table: (column, descending).
GOLD_ORDER_SPEC = {
    "g1_district_performance": [("total_volume", True), ("council_district", False)],
    "g2_complaint_distribution": [("citywide_volume", True), ("complaint_type", False)],
    "g3_agency_efficiency": [("total_volume", True), ("agency", False), ("agency_name", False)],
    "g4_temporal_trends": [("created_date_partition", False)],
    "g5_bottleneck_analysis": [("open_to_closed_ratio", True), ("council_district", False)],
    "g6_sla_compliance": [("sla_compliance_pct", True), ("agency", False), ("agency_name", False)],
    "g7_hourly_heatmap": [("created_day_of_week", False), ("created_hour", False)],
    "g8_channel_mix_by_district": [("council_district", False), ("volume", True),
                                   ("open_data_channel_type", False)],
    "g9_hotspot_zips": [("complaint_type", False), ("rank", False), ("incident_zip", False)],
    "g10_open_backlog_aging": [("age_bucket", False)],
    "g11_geo_density": [("total_volume", True), ("council_district", False)],
}


def gold_order(name: str) -> list[Column]:
    """Sort columns of a Gold table's stored order."""
    return [F.desc(c) if desc else F.asc(c) for c, desc in GOLD_ORDER_SPEC[name]]


# ------------------------------------------------------------------ SQL
# DuckDB reference SQL for each builder, over the ``request_pages`` view.

def _gold_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.silver import SILVER_WITH_SQL as W

    hours = Q.round_ratio("hs", "hc * 3600000000", 2)
    median = Q.round_ratio("mx2", "7200000000", 2)
    rate = Q.round_ratio("closed_volume", "total_volume", 4)
    boards = """, board_counts AS (
  SELECT council_district, community_board, count(*) AS n FROM silver
  WHERE council_district IS NOT NULL AND community_board IS NOT NULL GROUP BY ALL
), boards AS (
  SELECT council_district, community_board AS primary_community_board FROM (
    SELECT *, row_number() OVER (PARTITION BY council_district
                                 ORDER BY n DESC, community_board) AS rn FROM board_counts)
  WHERE rn = 1
)"""
    out = {}
    out["primary_board"] = f"{W}{boards}\nSELECT council_district, primary_community_board FROM boards"
    out["g1_district_performance"] = f"""{W}{boards}, g AS (
  SELECT council_district, count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc,
         CAST(median(res_micros) * 2 AS HUGEINT) AS mx2
  FROM silver WHERE council_district IS NOT NULL GROUP BY ALL)
SELECT council_district, CAST(total_volume AS BIGINT) AS total_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {hours} AS avg_resolution_hours,
       {median} AS median_resolution_hours, primary_community_board
FROM g LEFT JOIN boards USING (council_district)"""
    out["g2_complaint_distribution"] = f"""{W}, pairs AS (
  SELECT complaint_type, council_district, count(*) AS n FROM silver GROUP BY ALL
), tops AS (
  SELECT complaint_type, council_district AS top_district, n AS top_district_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_type
                                 ORDER BY n DESC, council_district) AS rn
    FROM pairs WHERE council_district IS NOT NULL) WHERE rn = 1
)
SELECT complaint_type, CAST(sum(n) AS BIGINT) AS citywide_volume,
       any_value(top_district) AS top_district,
       CAST(any_value(top_district_volume) AS BIGINT) AS top_district_volume
FROM pairs LEFT JOIN tops USING (complaint_type) GROUP BY complaint_type"""
    out["g3_agency_efficiency"] = f"""{W}, g AS (
  SELECT agency, agency_name, count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc,
         CAST(median(res_micros) * 2 AS HUGEINT) AS mx2
  FROM silver GROUP BY ALL)
SELECT agency, agency_name, CAST(total_volume AS BIGINT) AS total_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {hours} AS avg_resolution_hours,
       {median} AS median_resolution_hours, {rate} AS closure_rate
FROM g"""
    out["g4_temporal_trends"] = f"""{W}, g AS (
  SELECT created_date_partition, count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc
  FROM silver GROUP BY ALL)
SELECT created_date_partition, CAST(total_volume AS BIGINT) AS total_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {hours} AS avg_resolution_hours,
       {rate} AS closure_rate, dayname(created_date_partition) AS day_of_week
FROM g"""
    ratio_scaled = Q.round_scaled("open_volume", "closed_volume", 4)
    out["g5_bottleneck_analysis"] = f"""{W}{boards}, g AS (
  SELECT council_district, count_if(NOT is_closed) AS open_volume,
         count_if(is_closed) AS closed_volume
  FROM silver WHERE council_district IS NOT NULL GROUP BY ALL
), c AS (SELECT sum(open_volume) AS co, sum(closed_volume) AS cc FROM g)
SELECT council_district, CAST(open_volume AS BIGINT) AS open_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume,
       CASE WHEN closed_volume = 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST({ratio_scaled} AS DOUBLE) / 10000.0 END AS open_to_closed_ratio,
       {Q.round_ratio('co', 'cc', 4)} AS citywide_ratio,
       CASE WHEN cc = 0 THEN false WHEN closed_volume = 0 THEN true
            ELSE {ratio_scaled} * cc > co * 10000 END AS exceeds_citywide,
       primary_community_board
FROM (SELECT * FROM g, c) AS gc LEFT JOIN boards USING (council_district)"""
    pct = Q.round_ratio("within_sla_count * 100", "closed_with_sla", 2)
    out["g6_sla_compliance"] = f"""{W}, g AS (
  SELECT agency, agency_name, count(*) AS closed_with_sla,
         count_if(closed_date <= due_date) AS within_sla_count
  FROM silver WHERE is_closed AND closed_date IS NOT NULL AND due_date IS NOT NULL GROUP BY ALL)
SELECT agency, agency_name, CAST(closed_with_sla AS BIGINT) AS closed_with_sla,
       CAST(within_sla_count AS BIGINT) AS within_sla_count, {pct} AS sla_compliance_pct
FROM g"""
    out["g7_hourly_heatmap"] = f"""{W}
SELECT created_day_of_week, created_hour, CAST(count(*) AS BIGINT) AS volume
FROM silver GROUP BY ALL"""
    out["g8_channel_mix_by_district"] = f"""{W}{boards}
SELECT council_district, open_data_channel_type, CAST(count(*) AS BIGINT) AS volume,
       any_value(primary_community_board) AS primary_community_board
FROM silver LEFT JOIN boards USING (council_district)
WHERE council_district IS NOT NULL GROUP BY council_district, open_data_channel_type"""
    out["g9_hotspot_zips"] = f"""{W}, c AS (
  SELECT complaint_type, incident_zip, count(*) AS volume FROM silver
  WHERE incident_zip IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, dense_rank() OVER (PARTITION BY complaint_type ORDER BY volume DESC) AS rank FROM c)
SELECT complaint_type, incident_zip, CAST(volume AS BIGINT) AS volume,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5"""
    age = Q.floor_div(Q.micros("created_date", "TIMESTAMP '2026-05-10 00:00:00'"), "86400000000")
    out["g10_open_backlog_aging"] = f"""{W}, a AS (
  SELECT {age} AS age FROM silver WHERE NOT is_closed)
SELECT CASE WHEN age <= -1 THEN 'nan' WHEN age <= 1 THEN '<1d' WHEN age <= 7 THEN '1-7d'
            WHEN age <= 30 THEN '7-30d' WHEN age <= 90 THEN '30-90d' ELSE '>90d' END
       AS age_bucket, CAST(count(*) AS BIGINT) AS volume
FROM a GROUP BY ALL"""
    out["g11_geo_density"] = f"""{W}{boards}, g AS (
  SELECT council_district, count(*) AS total_volume, avg(latitude) AS avg_latitude,
         avg(longitude) AS avg_longitude, sum(res_micros) AS hs, count(res_micros) AS hc,
         count_if(is_closed) AS closed_volume
  FROM silver WHERE council_district IS NOT NULL AND latitude IS NOT NULL
                AND longitude IS NOT NULL GROUP BY ALL
), t AS (
  SELECT council_district, complaint_type AS top_complaint_type FROM (
    SELECT *, row_number() OVER (PARTITION BY council_district
                                 ORDER BY n DESC, complaint_type) AS rn FROM (
      SELECT council_district, complaint_type, count(*) AS n FROM silver
      WHERE council_district IS NOT NULL GROUP BY ALL)) WHERE rn = 1)
SELECT council_district, CAST(total_volume AS BIGINT) AS total_volume, avg_latitude,
       avg_longitude, {hours} AS avg_resolution_hours,
       CAST(closed_volume AS BIGINT) AS closed_volume, {rate} AS closure_rate,
       top_complaint_type, primary_community_board
FROM g LEFT JOIN t USING (council_district) LEFT JOIN boards USING (council_district)"""
    return out


GOLD_SQL = _gold_sql()
PRIMARY_BOARD_SQL = GOLD_SQL["primary_board"]
G1_DISTRICT_PERFORMANCE_SQL = GOLD_SQL["g1_district_performance"]
G2_COMPLAINT_DISTRIBUTION_SQL = GOLD_SQL["g2_complaint_distribution"]
G3_AGENCY_EFFICIENCY_SQL = GOLD_SQL["g3_agency_efficiency"]
G4_TEMPORAL_TRENDS_SQL = GOLD_SQL["g4_temporal_trends"]
G5_BOTTLENECK_ANALYSIS_SQL = GOLD_SQL["g5_bottleneck_analysis"]
G6_SLA_COMPLIANCE_SQL = GOLD_SQL["g6_sla_compliance"]
G7_HOURLY_HEATMAP_SQL = GOLD_SQL["g7_hourly_heatmap"]
G8_CHANNEL_MIX_BY_DISTRICT_SQL = GOLD_SQL["g8_channel_mix_by_district"]
G9_HOTSPOT_ZIPS_SQL = GOLD_SQL["g9_hotspot_zips"]
G10_OPEN_BACKLOG_AGING_SQL = GOLD_SQL["g10_open_backlog_aging"]
G11_GEO_DENSITY_SQL = GOLD_SQL["g11_geo_density"]
