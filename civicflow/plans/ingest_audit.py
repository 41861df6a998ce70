"""Audits of what the paged scan did and what it landed: resume points and
retries from the fetch log, duplicate keys, field presence per page, and a
profile of every raw column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import is_blank


def ingest_resume_point(attempts: DataFrame, page_size: int = S.PAGE_SIZE) -> DataFrame:
    """Per scan run: pages landed, whether the run reached the end (a short
    or empty page), and the offset a restart should resume from."""
    ok = F.col("http_status") == 200
    per_page = attempts.groupBy("run_id", "page_offset").agg(
        F.bool_or(F.coalesce(ok, F.lit(False))).alias("succeeded"),
        F.bool_or(F.coalesce(ok & (F.col("rows_returned") < page_size), F.lit(False))).alias("short"))
    per_run = per_page.groupBy("run_id").agg(
        F.count_if("succeeded").cast("long").alias("landed_pages"),
        F.bool_or("short").alias("finished"),
        F.min(F.when(~F.col("succeeded"), F.col("page_offset"))).alias("_gap"),
        F.max("page_offset").alias("_last"))
    resume = F.when(F.col("finished"), F.lit(None)) \
              .otherwise(F.coalesce(F.col("_gap"), F.col("_last") + page_size))
    return per_run.select("run_id", "landed_pages", "finished",
                          (~F.col("finished")).alias("stopped"),
                          resume.cast("long").alias("resume_offset"))


def retry_audit(attempts: DataFrame) -> DataFrame:
    """Per run and page: attempts, failures (a timeout has no status and
    counts as failed), success, time spent, the last error and timeouts."""
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    last_failure = F.max(F.when(failed, F.struct("attempt", "error_message")))
    return attempts.groupBy("run_id", "page_file").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(failed).cast("long").alias("failed_attempts"),
        F.bool_or(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("succeeded"),
        F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms"),
        last_failure["error_message"].alias("last_error"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("timeouts"))


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Keys landed more than once: copies, distinct versions of the 17
    source fields (nulls equal to nulls) and the pages that hold them.

    Exact copies collapse in the map-side partial aggregate, so a key served
    many times costs one row per distinct version in the shuffle.
    """
    keyed = raw.where(F.col("unique_key").isNotNull())
    versions = keyed.groupBy(*S.RAW_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (versions.groupBy("unique_key")
                       .agg(F.sum("_n").cast("long").alias("copies"),
                            F.count(F.lit(1)).cast("long").alias("distinct_versions"))
                       .where(F.col("copies") >= 2))
    pages = keyed.select("unique_key", "source_page").distinct() \
                 .join(per_key.select("unique_key"), "unique_key", "left_semi") \
                 .groupBy("unique_key").agg(F.array_sort(F.collect_list("source_page")).alias("pages"))
    return per_key.join(pages, "unique_key").select("unique_key", "copies",
                                                    "distinct_versions", "pages")


def _unpivot_fields(df: DataFrame, keep: list[str], fields) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.field", "_p.value")


def page_field_presence(raw: DataFrame) -> DataFrame:
    """Per landed page and each of the 17 source fields: rows, rows carrying
    a value, blank values, and whether the field is absent from the page.
    One aggregate per page, then unpivoted to 17 rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in S.RAW_FIELDS:
        aggs.append(F.count(f).alias(f"p_{f}"))
        aggs.append(F.count_if(is_blank(F.col(f))).alias(f"b_{f}"))
    per_page = raw.groupBy("source_page").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"p_{f}").alias("present"),
                               F.col(f"b_{f}").alias("blank")) for f in S.RAW_FIELDS])
    out = per_page.select("source_page", "rows", F.explode(cells).alias("_c"))
    return out.select("source_page", "_c.field", F.col("rows").cast("long"),
                      F.col("_c.present").cast("long").alias("present"),
                      F.col("_c.blank").cast("long").alias("blank"),
                      (F.col("_c.present") == 0).alias("absent"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile of every text column: nulls, blanks, exact distinct values
    and character lengths.

    Columns are unpivoted to (column, value) and counted per distinct pair,
    so each column's distinct count is one grouped count after a single
    shuffle of distinct values, instead of one expanded copy of the table
    per column.  An empty table has a row for each column too.
    """
    text_cols = [f for f, t in raw.dtypes if t == "string"]
    long = _unpivot_fields(raw, [], text_cols)
    pairs = long.groupBy(F.col("field").alias("column_name"), "value").agg(
        F.count(F.lit(1)).alias("_n"))
    v = F.col("value")
    prof = pairs.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("_n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(is_blank(v), F.col("_n")).otherwise(0)).cast("long").alias("blanks"),
        F.count(v).cast("long").alias("distinct_values"),
        F.min(F.length(v)).cast("int").alias("min_length"),
        F.max(F.length(v)).cast("int").alias("max_length"))
    names = raw.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name string")
    counts = ("rows", "nulls", "blanks", "distinct_values")
    return names.join(prof, "column_name", "left").select(
        "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), "min_length", "max_length")


def unpivot_union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
