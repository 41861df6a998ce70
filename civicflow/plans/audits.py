"""Audits and checks of each stage.

An audit (manifest) is a small DataFrame of metrics about a landing or a
refresh; a check returns rows of ``(check, expected, actual, passed)``.
Metrics are gathered in single aggregates, or observed while the data is
written, so an audit does not rescan what the refresh already read.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.functions import parse_iso_timestamp
from civicflow.plans import gold as G
from civicflow.plans import silver as SV
from civicflow.sources import lake, parts

BRONZE_MANIFEST_SCHEMA = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("total_pages", T.LongType()),
    T.StructField("page_files", T.ArrayType(T.StringType())),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("cutoff_date", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
])

SILVER_MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_bronze_record_count", T.LongType()),
    T.StructField("output_record_count", T.LongType()),
    T.StructField("output_column_count", T.IntegerType()),
    T.StructField("partition_column", T.StringType()),
    T.StructField("partition_count", T.LongType()),
    T.StructField("rows_dropped_null_critical_fields", T.LongType()),
    T.StructField("rows_flagged_data_quality_issue", T.LongType()),
    T.StructField("rows_closed", T.LongType()),
    T.StructField("rows_overdue_open", T.LongType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("total_size_mb", T.DoubleType()),
])

GOLD_MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("source_silver_record_count", T.LongType()),
    T.StructField("size_kb", T.DoubleType()),
])

CHECK_SCHEMA = "check string, expected bigint, actual bigint, passed boolean"


def _as_of_text(as_of) -> str:
    return as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)


# --------------------------------------------------------------- Bronze

def bronze_manifest(spark: SparkSession, bronze_path: str, dataset_id: str | None = None,
                    page_size: int = S.PAGE_SIZE) -> DataFrame:
    """The manifest stored beside landed pages as one row: record total,
    page count, sorted page list and the scan settings."""
    record = lake.read_manifest(spark, bronze_path)
    return lake.lit_row(spark, {"page_size": page_size, "dataset_id": dataset_id} | record, BRONZE_MANIFEST_SCHEMA)


def check_bronze(raw: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconcile landed pages with the fetch log: rows landed against rows
    the source reported for the page's last successful attempt, with the
    page's creation range."""
    created = parse_iso_timestamp(F.col("created_date"))
    landed = raw.groupBy(F.col("source_page").alias("page_file")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.min(created).alias("first_created"), F.max(created).alias("last_created"))
    ok = attempts.where(F.col("http_status") == 200)
    reported = ok.groupBy("page_file").agg(
        F.max(F.struct("attempt_id", "rows_returned")).alias("_last"))
    reported = reported.select("page_file", F.col("_last.rows_returned").alias("reported_rows"))
    out = landed.join(reported, "page_file", "full")
    return out.select(
        "page_file",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long").alias("landed_rows"),
        F.col("reported_rows").cast("int").alias("reported_rows"),
        "first_created", "last_created",
        F.coalesce(F.col("landed_rows") == F.col("reported_rows"), F.lit(False)).alias("passed"))


# --------------------------------------------------------------- Silver

def silver_counts(raw: DataFrame, as_of=S.LANDING_AS_OF) -> DataFrame:
    """The Silver manifest's counts in one pass over the raw rows, without
    writing: rows in and out, dropped, flagged, closed, overdue and days."""
    parsed = SV.derive_columns(SV.clean_labels(SV.parse_fields(raw)), as_of)
    kept = F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()
    agg = parsed.agg(
        F.count(F.lit(1)).alias("source_bronze_record_count"),
        F.count_if(kept).alias("output_record_count"),
        F.count_distinct(F.when(kept, F.col(S.PARTITION_COLUMN))).alias("partition_count"),
        F.count_if(kept & F.col("is_data_quality_issue")).alias("rows_flagged_data_quality_issue"),
        F.count_if(kept & F.col("is_closed")).alias("rows_closed"),
        F.count_if(kept & F.col("is_overdue")).alias("rows_overdue_open"))
    return agg.select(
        F.col("source_bronze_record_count").cast("long"),
        F.col("output_record_count").cast("long"),
        F.lit(len(S.SILVER_COLUMNS)).cast("int").alias("output_column_count"),
        F.lit(S.PARTITION_COLUMN).alias("partition_column"),
        F.col("partition_count").cast("long"),
        (F.col("source_bronze_record_count") - F.col("output_record_count"))
            .cast("long").alias("rows_dropped_null_critical_fields"),
        F.col("rows_flagged_data_quality_issue").cast("long"),
        F.col("rows_closed").cast("long"),
        F.col("rows_overdue_open").cast("long"),
        F.lit(_as_of_text(as_of)).cast("timestamp_ntz").alias("as_of"),
        F.lit(None).cast("double").alias("total_size_mb"))


def written_counts() -> list[Column]:
    """Counts of Silver rows that its manifest holds, as aggregates."""
    return [F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("is_data_quality_issue")).alias("flagged"),
            F.count_if(F.col("is_closed")).alias("closed"),
            F.count_if(F.col("is_overdue")).alias("overdue")]


def refresh_silver(spark: SparkSession, raw: DataFrame, silver_path: str,
                   as_of=S.LANDING_AS_OF, quarantine_path: str | None = None,
                   extra: Mapping | None = None) -> dict:
    """Clean ``raw`` into Silver at ``silver_path``, replacing it, then write
    the manifest beside it.  Counts are observed during the write, so the
    raw rows are read once; the rows dropped can be written beside Silver.
    Data and manifest take effect together.  Returns the manifest record."""
    SV.require_critical_fields(raw)
    seen_in = Observation("bronze_rows")
    seen_out = Observation("silver_rows")
    observed_raw = raw.observe(seen_in, F.count(F.lit(1)).alias("rows_in"))
    # Counted after the shuffle by day, so that a repeated map task counts once.
    silver = lake.by_day(SV.clean_requests(observed_raw, as_of)).observe(seen_out, *written_counts())
    days = parts.write(silver, silver_path, S.PARTITION_COLUMN, maxRecordsPerFile=1_000_000)
    if quarantine_path:
        lake.write_quarantine(SV.quarantine_rows(raw), quarantine_path)
    m_in, m_out = seen_in.get, seen_out.get
    record = {
        "layer": "silver",
        "schema_version": 1,
        "source_layer": "bronze",
        "source_bronze_record_count": int(m_in.get("rows_in", 0)),
        "output_record_count": int(m_out.get("rows_out", 0)),
        "output_column_count": len(S.SILVER_COLUMNS),
        "partition_column": S.PARTITION_COLUMN,
        "partition_count": len(days),
        "rows_dropped_null_critical_fields": int(m_in.get("rows_in", 0)) - int(m_out.get("rows_out", 0)),
        "rows_flagged_data_quality_issue": int(m_out.get("flagged", 0)),
        "rows_closed": int(m_out.get("closed", 0)),
        "rows_overdue_open": int(m_out.get("overdue", 0)),
        "as_of": _as_of_text(as_of),
        "total_size_mb": round(sum(lake.size_bytes(spark, os.path.join(silver_path, d)) for d in days.values()) / 1e6, 2),
        "run_timestamp_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
        **(extra or {}),
    }
    parts.commit(spark, silver_path, {"root": silver_path, "parts": days, "record": record})
    return record


def read_silver_manifest(spark: SparkSession, silver_path: str) -> dict:
    return lake.read_manifest(spark, silver_path)


def silver_manifest_frame(spark: SparkSession, record: dict) -> DataFrame:
    """The Silver manifest record as a one-row DataFrame."""
    row = dict(record)
    row["as_of"] = dt.datetime.fromisoformat(str(record["as_of"]))
    return lake.lit_row(spark, row, SILVER_MANIFEST_SCHEMA)


def check_silver(silver: DataFrame, manifest: Mapping) -> DataFrame:
    """Validate Silver against its manifest: row count, column set, critical
    nulls, flagged count, flagged rows with hours, and the overall verdict.
    The five data checks run as one aggregate."""
    expected_cols = set(S.SILVER_COLUMNS)
    present = set(silver.columns)
    column_errors = len(expected_cols - present) + len(present - expected_cols)
    flag = F.col("is_data_quality_issue") if "is_data_quality_issue" in present else F.lit(False)
    hours = F.col("resolution_time_hours") if "resolution_time_hours" in present else F.lit(None)
    crit = reduce(lambda a, b: a | b,
                  [F.col(c).isNull() if c in present else F.lit(True) for c in S.CRITICAL_FIELDS])
    agg = silver.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(crit).alias("crit"),
        F.count_if(flag).alias("flagged"), F.count_if(flag & hours.isNotNull()).alias("fn"))

    def item(name, expected, actual):
        e, a = F.lit(expected).cast("long"), actual.cast("long")
        return F.struct(F.lit(name).alias("check"), e.alias("expected"), a.alias("actual"),
                        (e == a).alias("passed"))
    checks = F.array(
        item("row_count", int(manifest["output_record_count"]), F.col("n")),
        item("columns", 0, F.lit(column_errors)),
        item("critical_nulls", 0, F.col("crit")),
        item("flag_count", int(manifest["rows_flagged_data_quality_issue"]), F.col("flagged")),
        item("flagged_nulls", 0, F.col("fn")))
    verdict = F.struct(F.lit("all_pass").alias("check"), F.lit(5).cast("long").alias("expected"),
                       F.size(F.filter("_c", lambda c: c["passed"])).cast("long").alias("actual"),
                       (F.size(F.filter("_c", lambda c: c["passed"])) == 5).alias("passed"))
    rows = agg.select(checks.alias("_c")).select(F.array_append("_c", verdict).alias("_c"))
    return rows.select(F.explode("_c").alias("r")).select("r.*")


# ----------------------------------------------------------------- Gold

def refresh_gold(spark: SparkSession, silver: DataFrame, gold_root: str,
                 as_of=S.LANDING_AS_OF,
                 parallel: int = 11) -> dict:
    """Build all eleven Gold tables from one Silver read and replace each
    stored table (files sorted on the table's stored order), then write the
    Gold manifest after all of them.

    Silver is persisted once and the primary-board helper is computed once
    and shared by the four tables that use it.
    The eleven writes are
    independent jobs, submitted together so the scheduler runs them side by
    side; row counts are observed during each write.
    """
    cached = silver.persist()
    boards = G.primary_board(cached).cache()

    silver_rows = cached.count()

    def build_one(item):
        name, build = item
        path = os.path.join(gold_root, name)
        seen = Observation(f"gold_{name}")
        table = build(cached)
        lake.write_sorted(table, path, G.gold_order(name), seen,
                          [F.count(F.lit(1)).alias("rows")])
        return name, {
            "rows": int(seen.get.get("rows", 0)),
            "columns": len(table.columns),
            "size_kb": round(lake.size_bytes(spark, path) / 1024, 2),
            "path": path,
        }

    try:
        boards.count()
        builders = list(G.gold_builders(as_of, boards).items())
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            tables = dict(pool.map(build_one, builders))
    finally:
        boards.unpersist()
        cached.unpersist()
    record = {
        "layer": "gold",
        "schema_version": 1,
        "source_layer": "silver",
        "source_silver_record_count": silver_rows,
        "table_count": len(tables),
        "tables": {name: tables[name] for name in S.GOLD_TABLES if name in tables},
        "as_of": _as_of_text(as_of),
        "run_timestamp_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    lake.write_manifest(spark, gold_root, record)
    return record


def gold_manifest_frame(spark: SparkSession, record: dict) -> DataFrame:
    """The Gold manifest as one row per table."""
    rows = [(name, int(t["rows"]), int(t["columns"]),
             int(record["source_silver_record_count"]), float(t["size_kb"]))
            for name, t in record["tables"].items()]
    return spark.createDataFrame(rows, GOLD_MANIFEST_SCHEMA)


def gold_manifest(tables: Mapping[str, DataFrame], silver: DataFrame) -> DataFrame:
    """Rows and columns per Gold table, computed from the tables themselves
    (one job: a union of eleven small counts)."""
    silver_rows = silver.count()
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                       F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    counts = reduce(DataFrame.unionByName, counted)
    return counts.select(
        "table_name", "row_count", "column_count",
        F.lit(silver_rows).cast("long").alias("source_silver_record_count"),
        F.lit(None).cast("double").alias("size_kb"))


# ------------------------------------------------------------------ SQL
# DuckDB reference SQL of the audits with exactly stated results.

def _audits_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.silver import SILVER_WITH_SQL as W

    out = {}
    out["bronze_manifest"] = """WITH pages AS (SELECT source_page, count(*) AS n FROM request_pages GROUP BY 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records,
       CAST(count(source_page) AS BIGINT) AS total_pages,
       coalesce(list_sort(list(source_page)), []) AS page_files,
       CAST(50000 AS INTEGER) AS page_size, '2026-04-01T00:00:00' AS cutoff_date,
       CAST(NULL AS VARCHAR) AS dataset_id
FROM pages"""
    created = Q.parse_ts("created_date")
    out["check_bronze"] = f"""WITH landed AS (
  SELECT source_page AS page_file, count(*) AS landed_rows, min({created}) AS first_created,
         max({created}) AS last_created
  FROM request_pages GROUP BY 1
), reported AS (
  SELECT page_file, arg_max(rows_returned, attempt_id) AS reported_rows
  FROM fetch_attempts WHERE http_status = 200 GROUP BY 1)
SELECT coalesce(l.page_file, r.page_file) AS page_file,
       CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(reported_rows AS INTEGER) AS reported_rows, first_created, last_created,
       coalesce(landed_rows = reported_rows, false) AS passed
FROM landed l FULL OUTER JOIN reported r ON l.page_file = r.page_file"""
    out["cutoff_filter"] = f"""SELECT * FROM request_pages
WHERE {created} >= TIMESTAMP '2026-04-01 00:00:00'"""
    out["quarantine_rows"] = f"""SELECT unique_key, created_date, source_page,
       CASE WHEN unique_key IS NULL THEN 'null_key' ELSE 'bad_created_date' END AS reason
FROM request_pages WHERE unique_key IS NULL OR {created} IS NULL"""
    out["silver_refresh"] = f"{W}\nSELECT {', '.join(S.SILVER_COLUMNS)} FROM silver"
    out["check_silver"] = f"""{W}, c AS (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(is_data_quality_issue) AS BIGINT) AS f
  FROM silver)
SELECT * FROM (
  SELECT 'row_count' AS "check", n AS expected, n AS actual, true AS passed FROM c
  UNION ALL SELECT 'columns', 0, 0, true
  UNION ALL SELECT 'critical_nulls', 0, 0, true
  UNION ALL SELECT 'flag_count', f, f, true FROM c
  UNION ALL SELECT 'flagged_nulls', 0, 0, true
  UNION ALL SELECT 'all_pass', 5, 5, true)"""
    ok = "coalesce(http_status = 200, false)"
    out["ingest_resume_point"] = f"""WITH per_page AS (
  SELECT run_id, page_offset, bool_or({ok}) AS succeeded,
         bool_or(coalesce(http_status = 200 AND rows_returned < 50000, false)) AS short
  FROM fetch_attempts GROUP BY ALL
), per_run AS (
  SELECT run_id, CAST(count_if(succeeded) AS BIGINT) AS landed_pages, bool_or(short) AS finished,
         min(CASE WHEN NOT succeeded THEN page_offset END) AS gap, max(page_offset) AS last
  FROM per_page GROUP BY ALL)
SELECT run_id, landed_pages, finished, NOT finished AS stopped,
       CAST(CASE WHEN finished THEN NULL ELSE coalesce(gap, last + 50000) END AS BIGINT)
         AS resume_offset
FROM per_run"""
    failed = "coalesce(http_status <> 200, true)"
    out["retry_audit"] = f"""SELECT run_id, page_file, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count_if({failed}) AS BIGINT) AS failed_attempts, bool_or({ok}) AS succeeded,
       CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms,
       arg_max(error_message, attempt) FILTER (WHERE {failed}) AS last_error,
       CAST(count_if(http_status IS NULL) AS BIGINT) AS timeouts
FROM fetch_attempts GROUP BY ALL"""
    fields = ", ".join(S.RAW_FIELDS)
    out["duplicate_key_report"] = f"""WITH versions AS (
  SELECT {fields}, count(*) AS n FROM request_pages WHERE unique_key IS NOT NULL GROUP BY ALL
), per_key AS (
  SELECT unique_key, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions
  FROM versions GROUP BY 1 HAVING sum(n) >= 2
), pages AS (
  SELECT unique_key, list_sort(list(DISTINCT source_page)) AS pages
  FROM request_pages WHERE unique_key IS NOT NULL GROUP BY 1)
SELECT unique_key, copies, distinct_versions, pages FROM per_key JOIN pages USING (unique_key)"""
    presence = " UNION ALL ".join(
        f"SELECT source_page, '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count({f}) AS BIGINT) AS present, "
        f"CAST(count_if({f} IS NOT NULL AND {Q.strip(f)} = '') AS BIGINT) AS blank, "
        f"count({f}) = 0 AS absent FROM request_pages GROUP BY source_page"
        for f in S.RAW_FIELDS)
    out["page_field_presence"] = presence
    text_cols = [*S.RAW_FIELDS, "incident_address", "resolution_description", "source_page"]
    out["column_profile"] = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
        f"CAST(count_if({c} IS NOT NULL AND {Q.strip(c)} = '') AS BIGINT) AS blanks, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
        f"CAST(min(length({c})) AS INTEGER) AS min_length, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM request_pages"
        for c in text_cols)
    return out


AUDITS_SQL = _audits_sql()


def check_published(spark: SparkSession, target: str, names=S.GOLD_TABLES,
                    expected_rows: Mapping[str, int] | None = None, top: int = 5) -> DataFrame:
    """Verify each expected table can be read and counted in the serving
    store (and matches the Gold manifest's count when given), then list the
    largest complaint types as served."""
    rows = []
    for name in names:
        path = target if target.startswith("jdbc:") else os.path.join(target, name)
        try:
            df = spark.read.jdbc(target, name) if target.startswith("jdbc:") else spark.read.parquet(path)
            n = df.count()
            ok = expected_rows is None or int(expected_rows.get(name, n)) == n
        except Exception:
            n, ok = None, False
        rows.append(("table_count", name, n, ok))
    result = spark.createDataFrame(rows, "check string, detail string, value bigint, passed boolean")
    g2_path = os.path.join(target, "g2_complaint_distribution")
    g2 = (spark.read.jdbc(target, "g2_complaint_distribution") if target.startswith("jdbc:")
          else spark.read.parquet(g2_path))
    tops = (g2.orderBy(F.desc("citywide_volume"), F.asc("complaint_type")).limit(top)
              .select(F.lit("top_complaint").alias("check"), F.col("complaint_type").alias("detail"),
                      F.col("citywide_volume").alias("value"), F.lit(True).alias("passed")))
    return result.unionByName(tops)
