"""The dashboard's panels under any filters: agencies, SLA, heatmap and backlog
aging, for many filter sets in one pass over Silver.

Silver is first summed up by what filters can tell apart (district, complaint
type, day) and by panel row; that table does not grow with the number of
requests.  The filter sets are then turned around into an index from a value of
each filter, or any value, to the sets that name it.  Every summed row looks up
the sets that select it there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import whole_days_between
from civicflow.functions.timecalc import MICROS_PER_HOUR, as_ntz
from civicflow.operators.quantiles import join_null_safe
from civicflow.plans.gold import age_bucket, resolution_micros

SET = ["districts", "complaint_types", "date_from", "date_to"]


def filter_sets(parsed: DataFrame) -> DataFrame:
    """The different filter sets of valid requests; the order of a list and
    repeats in it make no difference."""
    return parsed.where("valid").select(F.sort_array(F.array_distinct("districts")).alias("districts"), F.sort_array(
        F.array_distinct("complaint_types")).alias("complaint_types"), "date_from", "date_to").distinct()


def _panel_rows(as_of: dt.datetime) -> Column:
    """The panel rows that a request counts in; ``part`` is what a rate is of."""
    def row(panel: str, keys: list[Column], part: Column, counts: Column | None = None) -> Column:
        found = F.struct(F.lit(panel).alias("panel"), F.array(*(k.cast("string") for k in keys)).alias("labels"), part.cast("int").alias("part"))
        return found if counts is None else F.when(counts, found)
    agency = [F.col("agency"), F.col("agency_name")]
    eligible = F.col("is_closed") & F.col("closed_date").isNotNull() & F.col("due_date").isNotNull()
    age = age_bucket(whole_days_between(F.col("created_date"), as_ntz(as_of)))
    return F.array_compact(F.array(
        row("g3_agency_efficiency", agency, F.col("is_closed")),
        row("g6_sla_compliance", agency, F.col("closed_date") <= F.col("due_date"), eligible),
        row("g7_hourly_heatmap", [F.col("created_day_of_week"), F.col("created_hour")], F.lit(0)),
        row("g10_open_backlog_aging", [age], F.lit(0), ~F.col("is_closed"))))


def filter_aware_panels(silver: DataFrame, sets: DataFrame, as_of: dt.datetime = S.LANDING_AS_OF) -> DataFrame:
    """One row per filter set, panel and row of that panel over the requests
    that the set selects.  An empty list or a null date does not filter; a
    request without a district is only in sets without districts."""
    day, sums = S.PARTITION_COLUMN, ("volume", "part", "micros", "timed")
    micros = resolution_micros()
    cells = (silver.select("council_district", "complaint_type", day, micros.alias("micros"), F.explode(_panel_rows(as_of)).alias("_"))
             .groupBy("council_district", "complaint_type", day, "_.panel", "_.labels")
             .agg(F.count("*").alias("volume"), F.sum("_.part").alias("part"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"),
                  F.count("micros").alias("timed")))
    # Null stands for any value on both sides.
    either = [F.explode(F.array_distinct(F.array(F.col(c), F.lit(None)))).alias(k) for c, k in
              (("council_district", "district"), ("complaint_type", "type"))]
    looked_up = cells.select("*", either[0]).select("*", either[1]).groupBy("district", "type", day, "panel", "labels").agg(
        *(F.sum(c).alias(c) for c in sums))
    index = sets.select(*SET, F.explode_outer("districts").alias("district")).select("*", F.explode_outer("complaint_types").alias("type"))
    inside = F.coalesce(F.col(day) >= F.col("date_from"), F.lit(True)) & F.coalesce(F.col(day) <= F.col("date_to"), F.lit(True))
    found = join_null_safe(looked_up, index, ["district", "type"]).where(inside).groupBy(*SET, "panel", "labels").agg(
        *(F.sum(c).alias(c) for c in sums))
    agencies, share = F.col("panel") == "g3_agency_efficiency", F.col("part") / F.col("volume")
    return found.select(
        *SET, "panel", "labels", "volume", F.when(agencies, share).when(F.col("panel") == "g6_sla_compliance", 100 * share).alias("rate"),
        F.when(agencies & (F.col("timed") > 0), F.col("micros").cast("double") / F.col("timed") / MICROS_PER_HOUR).alias("avg_resolution_hours"))
