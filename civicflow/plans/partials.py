"""Daily summaries that add up to the Gold tables.

Each row sums up one day and group of Silver: counts, and how many requests
took each resolution time, which gives exact means and medians.  Rows of any
days can be added up, so a date range reaches every table without another
look at Silver, and after a change only its days are summed up again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.functions import round_ratio
from civicflow.operators import top_k_with_ties, top_value_per_group
from civicflow.plans import gold
from civicflow.sources import parts

GROUPINGS = (("council_district",), ("council_district", "community_board"), ("council_district", "open_data_channel_type"),
             ("complaint_type",), ("complaint_type", "council_district"), ("complaint_type", "incident_zip"),
             ("agency", "agency_name"), ("created_hour",))
PARTIALS = (T.StructType().add(S.PARTITION_COLUMN, "date").add("grouping", "string").add("labels", T.ArrayType(T.StringType()))
            .add("volume", "long").add("closed_volume", "long").add("closed_with_sla", "long").add("within_sla_count", "long")
            .add("durations", T.ArrayType(T.LongType())).add("duration_rows", T.ArrayType(T.LongType())))


def gold_partials(silver: DataFrame) -> DataFrame:
    """One row per day, grouping and combination of its columns' values; rows
    with a null among them are not in that grouping.  Rows with equal
    resolution times are added up before they are listed."""
    each = F.explode(F.filter(F.array(*(F.struct(
        F.lit("+".join(g)).alias("grouping"), F.array(*(F.col(c).cast("string") for c in g)).alias("labels")) for g in GROUPINGS)),
        lambda x: F.forall(x["labels"], lambda v: v.isNotNull())))
    eligible = F.col("is_closed") & F.col("closed_date").isNotNull() & F.col("due_date").isNotNull()
    rows = silver.select(S.PARTITION_COLUMN, each.alias("_"), gold.resolution_micros().alias("duration"), "is_closed",
                         eligible.alias("eligible"), (eligible & (F.col("closed_date") <= F.col("due_date"))).alias("within"))
    keys = [S.PARTITION_COLUMN, "grouping", "labels"]
    equal = rows.select(S.PARTITION_COLUMN, "_.*", "duration", "is_closed", "eligible", "within").groupBy(*keys, "duration").agg(
        F.count("*").alias("volume"), F.count_if("is_closed").alias("closed_volume"),
        F.count_if("eligible").alias("closed_with_sla"), F.count_if("within").alias("within_sla_count"))
    times = F.sort_array(F.collect_list(F.when(F.col("duration").isNotNull(), F.struct("duration", F.col("volume").alias("rows")))))
    return (equal.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("volume", "closed_volume", "closed_with_sla", "within_sla_count")),
                                     times.alias("_t"))
            .withColumns({"durations": F.col("_t.duration"), "duration_rows": F.col("_t.rows")}).select(*PARTIALS.names))


def refresh_partials(silver: DataFrame, path: str, days: Collection | None = None) -> None:
    """Store the summaries of ``silver`` at ``path``: of all days, or only of
    the ``days`` that changed, which must be whole in ``silver``."""
    rows = silver if days is None else silver.where(F.col(S.PARTITION_COLUMN).isin(list(days)))
    gone = parts.current(silver.sparkSession, path)["parts"] if days is None and parts.exists(silver.sparkSession, path) else days or ()
    parts.replace(gold_partials(rows).hint("rebalance", S.PARTITION_COLUMN), path, S.PARTITION_COLUMN, gone=gone)


def read_partials(spark: SparkSession, path: str, days: Collection | None = None) -> DataFrame:
    return parts.read(spark, path, PARTIALS, days)


def _group(partials: DataFrame, *columns: str) -> DataFrame:
    """The rows of one grouping, with its columns typed as in Silver."""
    kinds = {f.name: f.dataType for f in S.SILVER_SCHEMA.fields}
    return partials.where(F.col("grouping") == "+".join(columns)).select(
        *(F.col("labels")[k].cast(kinds[c]).alias(c) for k, c in enumerate(columns)), "*")


def _time_sums(keys: list[str], rows: DataFrame) -> DataFrame:
    """Counts per group of ``keys``, and the sum and number of resolution times."""
    spent = F.aggregate(F.arrays_zip("durations", "duration_rows"), F.lit(0).cast("decimal(38,0)"), lambda total, x: (
        total + (x["durations"].cast("decimal(38,0)") * x["duration_rows"]).cast("decimal(38,0)")).cast("decimal(38,0)"))
    timed = F.aggregate("duration_rows", F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.groupBy(*keys).agg(F.sum("volume").alias("total_volume"), F.sum("closed_volume").alias("closed_volume"),
                                   F.sum(spent).cast("decimal(38,0)").alias("_hsum"), F.sum(timed).alias("_hcnt"))


def gold_from_partials(partials: DataFrame) -> dict[str, DataFrame]:
    """The Gold tables g1 to g9 over the days in ``partials``; each equals the
    one built from the Silver rows of these days."""
    def volumes(*columns: str, name: str = "volume") -> DataFrame:
        return _group(partials, *columns).groupBy(*columns).agg(F.sum("volume").alias(name))

    def times(*columns: str) -> DataFrame:
        rows, keys = _group(partials, *columns), list(columns)
        listed = rows.select(*keys, F.explode(F.arrays_zip("durations", "duration_rows")).alias("_")).select(*keys, "_.*")
        return gold.with_hours(_time_sums(keys, rows), listed, keys, "durations", F.col("duration_rows"))

    boards = top_value_per_group(volumes("council_district", "community_board"), ["council_district"], "community_board", "volume",
                                 "primary_community_board")
    types = volumes("complaint_type", "council_district")
    top = top_value_per_group(types, ["complaint_type"], "council_district", "volume", "top_district", "top_district_volume")
    agencies = _group(partials, "agency", "agency_name")  # neither is ever null, so these hold every request
    sla = agencies.groupBy("agency", "agency_name").agg(
        F.sum("closed_with_sla").alias("closed_with_sla"), F.sum("within_sla_count").alias("within_sla_count"))
    days = _time_sums([S.PARTITION_COLUMN], agencies)
    weekday = F.date_format(S.PARTITION_COLUMN, "EEEE")
    districts = times("council_district").join(boards, "council_district", "left")

    def rate(part: str, whole: str, scale: int, places: int) -> Column:
        return round_ratio(F.col(part) * scale, F.col(whole), places)

    tables = {
        "g1_district_performance": districts,
        "g2_complaint_distribution": volumes("complaint_type", name="citywide_volume").join(top, "complaint_type", "left"),
        "g3_agency_efficiency": times("agency", "agency_name").withColumn("closure_rate", gold.closure_rate()),
        "g4_temporal_trends": days.withColumns({
            "avg_resolution_hours": gold.mean_hours(), "closure_rate": gold.closure_rate(), "day_of_week": weekday}),
        "g5_bottleneck_analysis": gold.bottlenecks(
            districts.withColumn("open_volume", F.col("total_volume") - F.col("closed_volume"))),
        "g6_sla_compliance": sla.where("closed_with_sla > 0").withColumn(
            "sla_compliance_pct", rate("within_sla_count", "closed_with_sla", 100, 2)),
        "g7_hourly_heatmap": _group(partials, "created_hour").groupBy(weekday.alias("created_day_of_week"), "created_hour").agg(
            F.sum("volume").alias("volume")),
        "g8_channel_mix_by_district": volumes("council_district", "open_data_channel_type").join(boards, "council_district", "left"),
        "g9_hotspot_zips": top_k_with_ties(volumes("complaint_type", "incident_zip"), ["complaint_type"], "volume", 5, "rank"),
    }
    return {name: table.select(*S.GOLD_COLUMNS[name]) for name, table in tables.items()}
