"""Runnable jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``request_pages.parquet`` and friends) and returns the job's result
as a DataFrame.  Jobs that write (Silver, Gold, manifests, streaming state)
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicflow import schema as S
from civicflow.plans import (
    analytics, audits, changes, estimates, gold, history, ingest_audit, panels, partials, pipeline, profile, requests_log,
    serving, silver,
)
from civicflow.plans.serving import NO_FILTER, Filters
from civicflow.session import apply_job_settings, run_dir
from civicflow.sources import bronze, lake, parts
from civicflow.sources.tables import (
    DASHBOARD_REQUESTS, FETCH_ATTEMPTS, REQUEST_CHANGES, REQUEST_PAGES, lake_dir, read_table,
    table_path,
)
from civicflow.streaming import sla_breaches, state_merge, windows


def _pages(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, REQUEST_PAGES)


_STORE_LOCK = threading.RLock()
_POINTER = "_current.json"


def _kept(spark: SparkSession, base: str, source: str, build: Callable[[str], object]) -> str:
    """Path of the table that ``build`` wrote under ``base`` from ``source``,
    written now unless the last one came from the same source.  Each build
    writes a new folder and then a pointer to it, so it never overwrites a
    table being read."""
    pointer = os.path.join(base, _POINTER)
    with _STORE_LOCK:
        current = json.loads(lake.read_text(spark, pointer)) if lake.exists(spark, pointer) else {}
        if current.get("source") != source:
            current = {"source": source, "path": os.path.join(base, uuid.uuid4().hex[:12])}
            build(current["path"])
            lake.write_text(spark, pointer, json.dumps(current))
    return current["path"]


def _silver_base(spark: SparkSession, root: str, as_of=S.LANDING_AS_OF) -> str:
    tag = str(as_of).replace(" ", "T").replace(":", "")
    return os.path.join(lake_dir(spark, root), f"silver-{tag}")


def _stored_silver(spark: SparkSession, root: str) -> str:
    """Path of the stored Silver that ``silver_rows`` built last."""
    return json.loads(lake.read_text(spark, os.path.join(_silver_base(spark, root), _POINTER)))["path"]


def silver_rows(spark: SparkSession, root: str, as_of=S.LANDING_AS_OF) -> DataFrame:
    """Silver over the landed pages under ``root``, read from the stored
    Silver table built from exactly those pages.

    Gold and report jobs read Silver the way the pipeline does: from the
    day-partitioned Parquet table, pruned to the columns and days they use,
    instead of cleaning Bronze again for every query.  The table is built
    on first use, and again whenever the input files change (their size,
    count and modification time are recorded in the manifest).
    """
    apply_job_settings(spark)
    stamp = lake.fingerprint(spark, table_path(root, REQUEST_PAGES))
    path = _kept(spark, _silver_base(spark, root, as_of), stamp, lambda folder: audits.refresh_silver(
        spark, _pages(spark, root), folder, as_of, extra={"source_fingerprint": stamp}))
    return lake.read_silver(spark, path)


def silver_plan(spark: SparkSession, root: str, as_of=S.LANDING_AS_OF) -> DataFrame:
    """Silver over the landed pages under ``root`` as a lazy plan from the
    raw pages, with nothing stored."""
    return silver.clean_requests(_pages(spark, root), as_of)


# ---------------------------------------------------------------- Gold

def primary_board(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent community board of each council district."""
    return gold.primary_board(silver_rows(spark, root))


def g1_district_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per district: volume, closed count, mean and median hours, board."""
    return gold.g1_district_performance(silver_rows(spark, root))


def g2_complaint_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per complaint type: citywide volume and its top district."""
    return gold.g2_complaint_distribution(silver_rows(spark, root))


def g3_agency_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and name: volume, hours and closure rate."""
    return gold.g3_agency_efficiency(silver_rows(spark, root))


def g4_temporal_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, closures, mean hours and closure rate."""
    return gold.g4_temporal_trends(silver_rows(spark, root))


def g5_bottleneck_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per district open-to-closed ratio against the citywide ratio."""
    return gold.g5_bottleneck_analysis(silver_rows(spark, root))


def g6_sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and name: share closed by the due time."""
    return gold.g6_sla_compliance(silver_rows(spark, root))


def g7_hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Volume per weekday and hour of creation."""
    return gold.g7_hourly_heatmap(silver_rows(spark, root))


def g8_channel_mix_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Volume per district and intake channel."""
    return gold.g8_channel_mix_by_district(silver_rows(spark, root))


def g9_hotspot_zips(spark: SparkSession, root: str) -> DataFrame:
    """Top ZIP codes per complaint type, ties kept."""
    return gold.g9_hotspot_zips(silver_rows(spark, root))


def g10_open_backlog_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open requests per age bucket at the landing time."""
    return gold.g10_open_backlog_aging(silver_rows(spark, root))


def g11_geo_density(spark: SparkSession, root: str) -> DataFrame:
    """Per district centroid, volume, hours, closure rate and top type."""
    return gold.g11_geo_density(silver_rows(spark, root))


# ------------------------------------------------------------- Serving

def _gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Gold table, built on first use and again when Silver was."""
    rows = silver_rows(spark, root)
    path = _kept(spark, os.path.join(lake_dir(spark, root), "gold", name), _stored_silver(spark, root), lambda folder:
                 lake.write_sorted(gold.gold_builders()[name](rows), folder, gold.gold_order(name)))
    return spark.read.parquet(path)


def options_districts(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard district options."""
    return serving.options_districts(_gold(spark, root, "g1_district_performance"))


def options_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard complaint-type options: the 50 largest types."""
    return serving.options_complaints(_gold(spark, root, "g2_complaint_distribution"))


def options_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard date-picker bounds."""
    return serving.options_dates(_gold(spark, root, "g4_temporal_trends"))


def kpi(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Headline tiles for the selected districts."""
    return serving.kpi(_gold(spark, root, "g1_district_performance"), filters)


def kpi_aging_open(spark: SparkSession, root: str) -> DataFrame:
    """Headline tile: open requests older than a week."""
    return serving.kpi_aging_open(_gold(spark, root, "g10_open_backlog_aging"))


def serve_temporal(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Daily trend series within a date range."""
    return serving.serve_temporal(_gold(spark, root, "g4_temporal_trends"), filters)


def serve_map(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """District map bubbles."""
    return serving.serve_map(_gold(spark, root, "g11_geo_density"), filters)


def serve_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-hour heatmap cells."""
    return serving.serve_heatmap(_gold(spark, root, "g7_hourly_heatmap"))


def serve_districts(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """The 20 busiest districts."""
    return serving.serve_districts(_gold(spark, root, "g1_district_performance"), filters)


def serve_bottlenecks(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """The 20 districts with the highest open-to-closed ratio."""
    return serving.serve_bottlenecks(_gold(spark, root, "g5_bottleneck_analysis"), filters)


def serve_complaints(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """The 15 largest complaint types."""
    return serving.serve_complaints(_gold(spark, root, "g2_complaint_distribution"), filters)


def serve_hotspots(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Hotspot ZIPs, first 50 by type and rank."""
    return serving.serve_hotspots(_gold(spark, root, "g9_hotspot_zips"), filters)


def serve_agencies(spark: SparkSession, root: str) -> DataFrame:
    """The 15 agencies with the most requests."""
    return serving.serve_agencies(_gold(spark, root, "g3_agency_efficiency"))


def serve_sla(spark: SparkSession, root: str) -> DataFrame:
    """All agencies' SLA compliance, best first."""
    return serving.serve_sla(_gold(spark, root, "g6_sla_compliance"))


def serve_aging(spark: SparkSession, root: str) -> DataFrame:
    """Backlog aging buckets, youngest first."""
    return serving.serve_aging(_gold(spark, root, "g10_open_backlog_aging"))


def serve_channels(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Intake channel counts per district."""
    return serving.serve_channels(_gold(spark, root, "g8_channel_mix_by_district"), filters)


def heatmap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The complete 7 x 24 weekday-hour grid."""
    return serving.heatmap_matrix(_gold(spark, root, "g7_hourly_heatmap"))


def channel_matrix(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """The complete district-by-channel grid."""
    return serving.channel_matrix(_gold(spark, root, "g8_channel_mix_by_district"), filters)


def display_columns(spark: SparkSession, root: str) -> DataFrame:
    """Chart-ready labels and values for every dashboard chart."""
    tables = {n: _gold(spark, root, n) for n in ("g4_temporal_trends", "g7_hourly_heatmap",
                                                 "g9_hotspot_zips", "g3_agency_efficiency", "g11_geo_density")}
    return serving.display_columns(tables)


# ------------------------------------------------------ Refresh and audits

def _attempts(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, FETCH_ATTEMPTS)


def _refreshed_silver(spark: SparkSession, root: str, name: str):
    """Run a Silver refresh of the pages under ``root`` into a new run folder;
    return the folder, the written Silver and its manifest."""
    folder = run_dir(spark, name)
    silver_path = os.path.join(folder, "silver")
    record = audits.refresh_silver(spark, _pages(spark, root), silver_path,
                                   quarantine_path=os.path.join(folder, "quarantine"))
    return folder, lake.read_silver(spark, silver_path), record


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed pages into day-partitioned Silver (replacing it),
    write the quarantined rows and the manifest beside it, and return the
    written Silver."""
    _, written, _ = _refreshed_silver(spark, root, "silver_refresh")
    return written


def silver_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Refresh Silver and return its manifest as one row."""
    _, _, record = _refreshed_silver(spark, root, "silver_manifest")
    return audits.silver_manifest_frame(spark, record)


def check_silver(spark: SparkSession, root: str) -> DataFrame:
    """Refresh Silver, then validate the written table against the manifest
    read back from storage."""
    folder, written, _ = _refreshed_silver(spark, root, "check_silver")
    manifest = lake.read_manifest(spark, os.path.join(folder, "silver"))
    return audits.check_silver(written, manifest)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows the Silver refresh drops, with the reason; written
    beside Silver and returned as read back."""
    folder, _, _ = _refreshed_silver(spark, root, "quarantine_rows")
    return spark.read.parquet(os.path.join(folder, "quarantine"))


def cutoff_filter(spark: SparkSession, root: str) -> DataFrame:
    """Landed records created on or after the scan's cutoff, unchanged."""
    return silver.cutoff_filter(_pages(spark, root))


def bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Land the pages, write the manifest beside them and return it as read
    back: records, pages, page list, settings."""
    folder = run_dir(spark, "bronze_manifest")
    bronze.land_records(spark, _pages(spark, root), folder)
    return audits.bronze_manifest(spark, folder)


def check_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile landed pages with the fetch log."""
    return audits.check_bronze(_pages(spark, root), _attempts(spark, root))


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and store all eleven Gold tables from one Silver read, then the
    Gold manifest; returns where each table was written and its size."""
    folder = run_dir(spark, "gold_refresh")
    record = audits.refresh_gold(spark, silver_rows(spark, root), os.path.join(folder, "gold"))
    rows = [(n, t["path"], int(t["rows"]), int(t["columns"])) for n, t in record["tables"].items()]
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint, column_count int")


def gold_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Refresh Gold and return its manifest: one row per table."""
    folder = run_dir(spark, "gold_manifest")
    gold_root = os.path.join(folder, "gold")
    audits.refresh_gold(spark, silver_rows(spark, root), gold_root)
    return audits.gold_manifest_frame(spark, lake.read_manifest(spark, gold_root))


# ------------------------------------------------------- Landing audits

def ingest_resume_point(spark: SparkSession, root: str) -> DataFrame:
    """Per scan run: progress and the offset to resume from."""
    return ingest_audit.ingest_resume_point(_attempts(spark, root))


def retry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and page: attempts, failures, time and last error."""
    return ingest_audit.retry_audit(_attempts(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed more than once, with copies, versions and pages."""
    return ingest_audit.duplicate_key_report(_pages(spark, root))


def page_field_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per page and source field: present, blank and absent counts."""
    return ingest_audit.page_field_presence(_pages(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every raw text column."""
    return ingest_audit.column_profile(_pages(spark, root))


# ------------------------------------------------------------ Reports

def overdue_open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open requests past their due time."""
    return analytics.overdue_open_requests(silver_rows(spark, root))


def stale_open_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open requests without recorded action for more than 14 days."""
    return analytics.stale_open_requests(silver_rows(spark, root))


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume, closures and mean hours."""
    return analytics.weekly_trends(silver_rows(spark, root))


def daily_sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    """SLA compliance per agency and creation day."""
    return analytics.daily_sla_compliance(silver_rows(spark, root))


def district_sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    """SLA compliance per council district."""
    return analytics.district_sla_compliance(silver_rows(spark, root))


def resolution_bucket_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each agency's requests per resolution bucket."""
    return analytics.resolution_bucket_mix(silver_rows(spark, root))


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Request density on a 0.01-degree grid."""
    return analytics.geo_grid_density(silver_rows(spark, root))


def filter_aware_kpi(spark: SparkSession, root: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Headline figures from Silver under all filters at once."""
    return analytics.filter_aware_kpi(silver_rows(spark, root), filters)


def borough_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per borough: volume, closures, closure rate, mean and median hours."""
    return analytics.borough_performance(silver_rows(spark, root))


def channel_resolution_mix(spark: SparkSession, root: str) -> DataFrame:
    """Resolution-bucket shares per intake channel."""
    return analytics.channel_resolution_mix(silver_rows(spark, root))


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate resolution-hour percentiles per agency."""
    return analytics.approx_resolution_quantiles(silver_rows(spark, root))


def approx_daily_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct keys per creation day."""
    return analytics.approx_daily_distinct_keys(silver_rows(spark, root))


def resolution_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long requests take per agency, counting those still open."""
    return estimates.resolution_survival(silver_rows(spark, root))


def forecast_agency_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests per agency forecast for the coming week, with a backtest
    on the last one."""
    return estimates.forecast_agency_demand(silver_rows(spark, root))


def profile_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write a profile of the Silver table, warn about source fields without
    values, and return the profile as read back."""
    path = run_dir(spark, "profile_silver")
    profile.profile_silver(silver_rows(spark, root)).write.parquet(path)
    report = spark.read.parquet(path)
    profile.warn_about_fields(_pages(spark, root), report)
    return report


def gold_partials(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries that add up to the Gold tables."""
    path = run_dir(spark, "gold_partials")
    partials.refresh_partials(silver_rows(spark, root), path)
    return partials.read_partials(spark, path)


# ---------------------------------------------------------- Change feed

def _changes(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, REQUEST_CHANGES)


REQUEST_STATE_AT = "2026-05-13 12:00:00"


def _silver_branch(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """A new run folder with a Silver table that starts as the stored one for
    ``root`` and can change without it."""
    silver_rows(spark, root)
    folder = run_dir(spark, name)
    path = os.path.join(folder, "silver")
    parts.branch(spark, _stored_silver(spark, root), path)
    return folder, path


def silver_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into a branch of the stored Silver, writing only
    the affected days, and return the merged table."""
    _, path = _silver_branch(spark, root, "silver_upsert")
    changes.upsert_silver(spark, path, _changes(spark, root), changes.FEED_AS_OF)
    return lake.read_silver(spark, path)


def request_state_as_of(spark: SparkSession, root: str, at: str = REQUEST_STATE_AT) -> DataFrame:
    """The state of every request at a chosen moment."""
    return changes.request_state_as_of(_pages(spark, root), _changes(spark, root), at)


def reopened_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests closed and later reopened."""
    return changes.reopened_requests(_pages(spark, root), _changes(spark, root))


def agency_daily_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open requests per agency at the end of each day of the feed week."""
    return changes.agency_daily_backlog(_pages(spark, root), _changes(spark, root))


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after a later-fetched change of the same key."""
    return changes.late_changes(_changes(spark, root))


def request_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each request went through, with the period it was valid."""
    return history.request_history(silver_rows(spark, root), _changes(spark, root))


def missed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests the scan should have landed, known from the change feed only."""
    return changes.missed_requests(_pages(spark, root), _changes(spark, root))


# ------------------------------------------------------ Dashboard log

def _log(spark: SparkSession, root: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, root, DASHBOARD_REQUESTS)


def parse_filter_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged dashboard query strings as typed filter sets."""
    return requests_log.parse_filter_requests(_log(spark, root))


def batch_kpi_requests(spark: SparkSession, root: str) -> DataFrame:
    """Headline tiles for every valid logged KPI request."""
    return requests_log.batch_kpi_requests(_log(spark, root), _gold(spark, root, "g1_district_performance"),
                                           _gold(spark, root, "g10_open_backlog_aging"))


def batch_district_requests(spark: SparkSession, root: str) -> DataFrame:
    """District chart rows for every valid logged district request."""
    return requests_log.batch_district_requests(
        _log(spark, root), _gold(spark, root, "g1_district_performance"))


def batch_serving_requests(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the whole dashboard request log against the stored Gold."""
    return requests_log.batch_serving_requests(_log(spark, root), {n: _gold(spark, root, n) for n in S.GOLD_TABLES})


def filter_aware_panels(spark: SparkSession, root: str) -> DataFrame:
    """Agencies, SLA, heatmap and backlog aging for every logged filter set."""
    sets = panels.filter_sets(parse_filter_requests(spark, root))
    return panels.filter_aware_panels(silver_rows(spark, root), sets)


# ------------------------------------------------------------ Streaming

def _run_change_merge(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    folder = run_dir(spark, name)
    paths = state_merge.state_paths(folder)
    state_merge.init_state_from_silver(silver_rows(spark, root), paths["state"], paths["counts"])
    query = state_merge.start_change_merge(
        spark, table_path(root, REQUEST_CHANGES), paths["state"], paths["counts"],
        paths["checkpoint"])
    query.awaitTermination()
    return paths


def changes_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the change feed into the keyed request-state table seeded from
    the landing; returns the state once every change is processed."""
    paths = _run_change_merge(spark, root, "changes_stream_merge")
    return state_merge.merged_state(spark, paths["state"])


def stream_open_backlog_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Live open and overdue counts per agency, maintained while the change
    feed streams into the request state."""
    paths = _run_change_merge(spark, root, "stream_open_backlog_by_agency")
    return state_merge.open_backlog(spark, paths["counts"])


def stream_hourly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change and closure counts from the change feed as a stream."""
    folder = run_dir(spark, "stream_hourly_changes")
    result = os.path.join(folder, "hourly")
    query = windows.start_hourly_changes(spark, table_path(root, REQUEST_CHANGES), result,
                                         os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return windows.hourly_changes(spark, result)


def stream_daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """Daily intake per agency as landed page files stream in."""
    folder = run_dir(spark, "stream_daily_intake")
    result = os.path.join(folder, "intake")
    query = windows.start_daily_intake(spark, table_path(root, REQUEST_PAGES), result,
                                       os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return windows.daily_intake(spark, result)


def stream_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Requests that reach their due time unclosed during the feed week, found
    while the change feed streams in."""
    folder = run_dir(spark, "stream_sla_breaches")
    result = os.path.join(folder, "breaches")
    query = sla_breaches.start_sla_breaches(spark, silver_rows(spark, root), table_path(root, REQUEST_CHANGES), result,
                                            os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return sla_breaches.sla_breaches(spark, result)


# ----------------------------------------------------- Pipeline and serving

def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the pages as Bronze, build Silver, build Gold and publish, each
    stage replacing its output with a manifest; one row per stage."""
    folder = run_dir(spark, "full_refresh")
    stages = pipeline.full_refresh(spark, _pages(spark, root), folder)
    return spark.createDataFrame([(s["stage"], s["path"], int(s["rows"])) for s in stages],
                                 "stage string, path string, rows bigint")


def _published(spark: SparkSession, root: str, name: str):
    folder = run_dir(spark, name)
    gold_root = os.path.join(folder, "gold")
    record = audits.refresh_gold(spark, silver_rows(spark, root), gold_root)
    tables = {n: spark.read.parquet(t["path"]) for n, t in record["tables"].items()}
    target = os.path.join(folder, "serving")
    return record, target, pipeline.publish(spark, tables, target)


def publish_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish every Gold table to the serving store, sorted on its lookup
    columns; one row per published table."""
    _, _, record = _published(spark, root, "publish_serving_tables")
    return spark.createDataFrame(
        [(n, t["rows"], t["columns"], ",".join(S.LOOKUP_KEYS[n])) for n, t in record["tables"].items()],
        "table_name string, row_count bigint, column_count int, lookup_columns string")


def publish_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Audit record of publishing, read back from beside the published
    tables: target, rows and columns per table, lookup column count."""
    _, target, _ = _published(spark, root, "publish_manifest")
    m = lake.read_manifest(spark, target)
    return spark.createDataFrame(
        [(m["database"], n, int(t["rows"]), int(t["columns"]), int(m["index_count"]))
         for n, t in m["tables"].items()],
        "database string, table_name string, row_count bigint, column_count int, index_count int")


def check_published(spark: SparkSession, root: str) -> DataFrame:
    """Verify every Gold table can be counted where it was published, and
    list the five largest complaint types as served."""
    gold_record, target, _ = _published(spark, root, "check_published")
    expected = {n: t["rows"] for n, t in gold_record["tables"].items()}
    return audits.check_published(spark, target, expected_rows=expected)


def incremental_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build Silver and Gold from the landing, merge the change feed into
    Silver, then refresh Gold by recomputing only the groups the changed
    rows touch; one row per table with the groups recomputed."""
    folder, silver_path = _silver_branch(spark, root, "incremental_gold_refresh")
    gold_root = os.path.join(folder, "gold")
    audits.refresh_gold(spark, lake.read_silver(spark, silver_path), gold_root, changes.FEED_AS_OF)
    delta = os.path.join(folder, "delta")
    changes.upsert_silver(spark, silver_path, _changes(spark, root), changes.FEED_AS_OF,
                          delta_path=delta)
    return pipeline.incremental_gold_refresh(
        spark, gold_root, lake.read_silver(spark, silver_path),
        spark.read.parquet(os.path.join(delta, "before")),
        spark.read.parquet(os.path.join(delta, "after")), changes.FEED_AS_OF)
