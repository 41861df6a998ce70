"""Further reports over Silver: weekly trends, daily SLA compliance,
resolution-time mix, a geographic grid, filter-aware headline figures,
approximate quantiles and distinct counts, and follow-up lists of overdue
and stalled requests."""

from __future__ import annotations



from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import floor_div, micros_between, round_ratio
from civicflow.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR, as_ntz
from civicflow.plans.gold import closure_rate, hours_sum_aggs, mean_hours, performance, sla_counts
from civicflow.plans.serving import NO_FILTER, Filters


def week_start(day: str = "created_date_partition"):
    """The Monday on or before ``day`` (pure date arithmetic, no zone)."""
    return F.date_sub(F.col(day), (F.dayofweek(F.col(day)) + 5) % 7)


def weekly_trends(silver: DataFrame) -> DataFrame:
    """Volume, closures, closure rate and mean hours per Monday-based week."""
    agg = silver.groupBy(week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_volume"),
        F.count_if(F.col("is_closed")).alias("closed_volume"), *hours_sum_aggs())
    return agg.select("week_start", "total_volume", "closed_volume",
                      closure_rate().alias("closure_rate"),
                      mean_hours().alias("avg_resolution_hours"))


def daily_sla_compliance(silver: DataFrame) -> DataFrame:
    """SLA compliance per creation day and (agency, agency_name)."""
    keys = ["created_date_partition", "agency", "agency_name"]
    return sla_counts(silver, keys).select(*keys, "closed_with_sla", "within_sla_count",
                                           "sla_compliance_pct")


def district_sla_compliance(silver: DataFrame) -> DataFrame:
    """SLA compliance per council district (rows with a district), to see
    where due times are missed rather than by which agency."""
    rows = silver.where(F.col("council_district").isNotNull())
    return sla_counts(rows, ["council_district"]).select(
        "council_district", "closed_with_sla", "within_sla_count", "sla_compliance_pct")


def resolution_bucket_mix(silver: DataFrame) -> DataFrame:
    """Each agency's requests per resolution bucket, with the bucket's share
    of the agency.  Shares come from a window over the aggregated table
    (agencies x five buckets), not over Silver."""
    agg = silver.groupBy("agency", "resolution_time_bucket").agg(
        F.count(F.lit(1)).alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("agency"))
    return agg.select("agency", "resolution_time_bucket", "volume",
                      round_ratio(F.col("volume"), total, 4).alias("share"))


def geo_grid_density(silver: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Located requests per grid cell of 1/``cells_per_degree`` degree,
    named by the south-west corner times ``cells_per_degree``."""
    located = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    agg = located.groupBy(
        F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("volume"),
          F.count_if(F.col("is_closed")).alias("closed_volume"), *hours_sum_aggs())
    return agg.select("lat_cell", "lon_cell", "volume", "closed_volume",
                      mean_hours().alias("avg_resolution_hours"))


def filter_aware_kpi(silver: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """Headline figures recomputed from Silver under every filter at once:
    volume, closures, closure rate in percent and row-weighted mean hours;
    0 when nothing matches."""
    agg = silver.where(filters.predicate()).agg(
        F.count(F.lit(1)).alias("total_volume"),
        F.count_if(F.col("is_closed")).alias("closed_volume"), *hours_sum_aggs())
    return agg.select(
        F.col("total_volume").cast("long"), F.col("closed_volume").cast("long"),
        F.coalesce(round_ratio(F.col("closed_volume") * 100, F.col("total_volume"), 2),
                   F.lit(0.0)).alias("closure_rate"),
        F.coalesce(mean_hours(), F.lit(0.0)).alias("avg_resolution_hours"))


def approx_resolution_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile resolution hours per
    (agency, agency_name), from mergeable sketches of bounded size: rank
    error at most n / ``accuracy``, and every answer is an observed value."""
    h = F.col("resolution_time_hours")
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    agg = silver.where(h.isNotNull()).groupBy("agency", "agency_name").agg(
        F.count(h).cast("long").alias("n"), q.alias("_q"))
    return agg.select("agency", "agency_name", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_daily_distinct_keys(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per creation day: rows, an HyperLogLog++ estimate of distinct keys
    (relative standard deviation ``rsd``, never above the row count) and the
    implied duplicate share."""
    agg = silver.groupBy("created_date_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unique_key", rsd).alias("_d"))
    est = F.least(F.col("_d"), F.col("rows")).cast("long")
    return agg.select("created_date_partition", F.col("rows").cast("long"),
                      est.alias("approx_distinct_keys"),
                      (F.lit(1.0) - est / F.col("rows")).alias("duplicate_share_est"))


def borough_performance(silver: DataFrame) -> DataFrame:
    """Per cleaned borough ('UNSPECIFIED' included): volume, closed count,
    closure rate, and mean and median resolution hours."""
    return performance(silver, ["borough"]).select(
        "borough", "total_volume", "closed_volume", closure_rate().alias("closure_rate"),
        "avg_resolution_hours", "median_resolution_hours")


def channel_resolution_mix(silver: DataFrame) -> DataFrame:
    """Per cleaned intake channel and resolution bucket: volume and its
    share of the channel's requests, to compare how fast channels resolve."""
    agg = silver.groupBy("open_data_channel_type", "resolution_time_bucket").agg(
        F.count(F.lit(1)).alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("open_data_channel_type"))
    return agg.select("open_data_channel_type", "resolution_time_bucket",
                      F.col("volume").cast("long"),
                      round_ratio(F.col("volume"), total, 4).alias("share"))


def overdue_open_requests(silver: DataFrame, as_of=S.LANDING_AS_OF) -> DataFrame:
    """Open requests past their due time, with hours overdue at ``as_of``."""
    late = micros_between(F.col("due_date"), as_ntz(as_of))
    return silver.where(F.col("is_overdue")).select(
        "unique_key", "agency", "complaint_type", "council_district", "status",
        "created_date", "due_date",
        round_ratio(late, F.lit(MICROS_PER_HOUR), 2, wide=True).alias("hours_overdue"))


def stale_open_requests(silver: DataFrame, as_of=S.LANDING_AS_OF,
                        stale_days: int = 14) -> DataFrame:
    """Open requests whose last recorded action (or creation, without one)
    is more than ``stale_days`` days before ``as_of``."""
    last = F.coalesce(F.col("resolution_action_updated_date"), F.col("created_date"))
    idle = micros_between(last, as_ntz(as_of))
    return (silver.where(~F.col("is_closed") & (idle > stale_days * MICROS_PER_DAY))
                  .select("unique_key", "agency", "complaint_type", "status",
                          last.alias("last_action"),
                          floor_div(idle, MICROS_PER_DAY).cast("int").alias("days_since_action")))




# ------------------------------------------------------------------ SQL
# DuckDB reference SQL of the reports with exactly stated results.

def _analytics_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.silver import SILVER_WITH_SQL as W

    hours = Q.round_ratio("hs", "hc * 3600000000", 2)
    rate = Q.round_ratio("closed_volume", "total_volume", 4)
    out = {}
    out["weekly_trends"] = f"""{W}, g AS (
  SELECT CAST(created_date_partition - CAST((isodow(created_date_partition) - 1) AS INTEGER)
              AS DATE) AS week_start,
         count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc
  FROM silver GROUP BY ALL)
SELECT week_start, CAST(total_volume AS BIGINT) AS total_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {rate} AS closure_rate,
       {hours} AS avg_resolution_hours FROM g"""
    pct = Q.round_ratio("within_sla_count * 100", "closed_with_sla", 2)
    out["daily_sla_compliance"] = f"""{W}, g AS (
  SELECT created_date_partition, agency, agency_name, count(*) AS closed_with_sla,
         count_if(closed_date <= due_date) AS within_sla_count
  FROM silver WHERE is_closed AND closed_date IS NOT NULL AND due_date IS NOT NULL GROUP BY ALL)
SELECT created_date_partition, agency, agency_name, CAST(closed_with_sla AS BIGINT) AS closed_with_sla,
       CAST(within_sla_count AS BIGINT) AS within_sla_count, {pct} AS sla_compliance_pct FROM g"""
    out["district_sla_compliance"] = f"""{W}, g AS (
  SELECT council_district, count(*) AS closed_with_sla,
         count_if(closed_date <= due_date) AS within_sla_count
  FROM silver WHERE council_district IS NOT NULL AND is_closed AND closed_date IS NOT NULL
                AND due_date IS NOT NULL GROUP BY ALL)
SELECT council_district, CAST(closed_with_sla AS BIGINT) AS closed_with_sla,
       CAST(within_sla_count AS BIGINT) AS within_sla_count, {pct} AS sla_compliance_pct FROM g"""
    out["resolution_bucket_mix"] = f"""{W}, g AS (
  SELECT agency, resolution_time_bucket, count(*) AS volume FROM silver GROUP BY ALL),
t AS (SELECT *, sum(volume) OVER (PARTITION BY agency) AS total FROM g)
SELECT agency, resolution_time_bucket, CAST(volume AS BIGINT) AS volume,
       {Q.round_ratio('volume', 'total', 4)} AS share FROM t"""
    out["geo_grid_density"] = f"""{W}, g AS (
  SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell,
         CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
         count(*) AS volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc
  FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT lat_cell, lon_cell, CAST(volume AS BIGINT) AS volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {hours} AS avg_resolution_hours FROM g"""
    out["filter_aware_kpi"] = f"""{W}, g AS (
  SELECT count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc FROM silver)
SELECT CAST(total_volume AS BIGINT) AS total_volume, CAST(closed_volume AS BIGINT) AS closed_volume,
       coalesce({Q.round_ratio('closed_volume * 100', 'total_volume', 2)}, 0.0) AS closure_rate,
       coalesce({hours}, 0.0) AS avg_resolution_hours FROM g"""
    late = Q.micros("due_date", "TIMESTAMP '2026-05-10 00:00:00'")
    out["overdue_open_requests"] = f"""{W}
SELECT unique_key, agency, complaint_type, council_district, status, created_date, due_date,
       {Q.round_ratio(late, '3600000000', 2)} AS hours_overdue
FROM silver WHERE is_overdue"""
    last = "coalesce(resolution_action_updated_date, created_date)"
    idle = Q.micros(last, "TIMESTAMP '2026-05-10 00:00:00'")
    out["stale_open_requests"] = f"""{W}
SELECT unique_key, agency, complaint_type, status, {last} AS last_action,
       CAST({Q.floor_div(idle, '86400000000')} AS INTEGER) AS days_since_action
FROM silver WHERE NOT is_closed AND {idle} > 14 * 86400000000"""
    median = Q.round_ratio("mx2", "7200000000", 2)
    out["borough_performance"] = f"""{W}, g AS (
  SELECT borough, count(*) AS total_volume, count_if(is_closed) AS closed_volume,
         sum(res_micros) AS hs, count(res_micros) AS hc,
         CAST(median(res_micros) * 2 AS HUGEINT) AS mx2
  FROM silver GROUP BY ALL)
SELECT borough, CAST(total_volume AS BIGINT) AS total_volume,
       CAST(closed_volume AS BIGINT) AS closed_volume, {rate} AS closure_rate,
       {hours} AS avg_resolution_hours, {median} AS median_resolution_hours FROM g"""
    out["channel_resolution_mix"] = f"""{W}, g AS (
  SELECT open_data_channel_type, resolution_time_bucket, count(*) AS volume
  FROM silver GROUP BY ALL),
t AS (SELECT *, sum(volume) OVER (PARTITION BY open_data_channel_type) AS total FROM g)
SELECT open_data_channel_type, resolution_time_bucket, CAST(volume AS BIGINT) AS volume,
       {Q.round_ratio('volume', 'total', 4)} AS share FROM t"""
    out["stream_daily_intake"] = f"""{W}
SELECT created_date_partition, agency, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(is_closed) AS BIGINT) AS closed
FROM silver GROUP BY ALL"""
    return out


ANALYTICS_SQL = _analytics_sql()
