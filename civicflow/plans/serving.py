"""Serving queries: what each dashboard endpoint returns, as a function of
a finished Gold table and a filter set.

A filter selects rows of a Gold table; nothing is recomputed from Silver.
Each query honours only the filter that applies to it: district lists for
district tables, complaint types for type tables, the date range for the
daily series.  Orders are total (metric, then keys ascending in binary
order), so a limit always keeps the same rows.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import round_ratio
from civicflow.operators import complete_grid


@dataclass(frozen=True)
class Filters:
    """Dashboard filters; an empty list or a missing date means no filter."""

    districts: tuple[int, ...] = field(default_factory=tuple)
    complaint_types: tuple[str, ...] = field(default_factory=tuple)
    date_from: dt.date | None = None
    date_to: dt.date | None = None

    @classmethod
    def of(cls, districts=(), complaint_types=(), date_from=None, date_to=None) -> "Filters":
        """Build from loose values: blank entries are skipped, districts are
        read as integers and dates as ``yyyy-mm-dd``."""
        ds = tuple(int(str(d).strip()) for d in districts if str(d).strip())
        ts = tuple(t for t in complaint_types if t is not None and t.strip())

        def day(v):
            if v in (None, ""):
                return None
            return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))
        return cls(ds, ts, day(date_from), day(date_to))

    def district_predicate(self, col: str = "council_district") -> Column:
        if not self.districts:
            return F.lit(True)
        return F.col(col).isin(list(self.districts))

    def type_predicate(self, col: str = "complaint_type") -> Column:
        if not self.complaint_types:
            return F.lit(True)
        return F.col(col).isin(list(self.complaint_types))

    def date_predicate(self, col: str = "created_date_partition") -> Column:
        clauses = []
        if self.date_from is not None:
            clauses.append(F.col(col) >= F.lit(self.date_from))
        if self.date_to is not None:
            clauses.append(F.col(col) <= F.lit(self.date_to))
        return reduce(lambda a, b: a & b, clauses, F.lit(True))

    def predicate(self) -> Column:
        """All filters at once, for tables that carry every filter column."""
        return self.district_predicate() & self.type_predicate() & self.date_predicate()


NO_FILTER = Filters()


def options_districts(g1: DataFrame) -> DataFrame:
    """Every district in the district performance table, ascending."""
    return g1.select("council_district").distinct().orderBy("council_district")


def options_complaints(g2: DataFrame, limit: int = 50) -> DataFrame:
    """The complaint types with the largest citywide volume."""
    return (g2.orderBy(F.desc("citywide_volume"), F.asc("complaint_type"))
              .limit(limit).select("complaint_type"))


def options_dates(g4: DataFrame) -> DataFrame:
    """First and last creation day of the daily trends table."""
    return g4.agg(F.min("created_date_partition").alias("date_min"),
                  F.max("created_date_partition").alias("date_max"))


def kpi(g1: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """Headline tiles over the selected districts: total volume, closure
    rate in percent, and the unweighted mean of the (already rounded)
    district mean hours.  Every value is 0 when nothing matches."""
    hundredths = F.rint(F.col("avg_resolution_hours") * 100).cast("long")
    agg = g1.where(filters.district_predicate()).agg(
        F.sum("total_volume").alias("_t"), F.sum("closed_volume").alias("_c"),
        F.sum(hundredths).alias("_h"), F.count(hundredths).alias("_n"))
    return agg.select(
        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce(round_ratio(F.col("_c") * 100, F.col("_t"), 2), F.lit(0.0)).alias("closure_rate"),
        F.coalesce(round_ratio(F.col("_h"), F.col("_n") * 100, 2), F.lit(0.0)).alias("avg_resolution_hours"))


def kpi_aging_open(g10: DataFrame) -> DataFrame:
    """Open requests older than a week: the three oldest age buckets."""
    return (g10.where(F.col("age_bucket").isin(*S.AGED_OPEN_BUCKETS))
               .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("overdue_open")))


def serve_temporal(g4: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """The daily series within the date range, ascending."""
    return (g4.where(filters.date_predicate())
              .select("created_date_partition", "total_volume", "closed_volume",
                      "closure_rate", "avg_resolution_hours", "day_of_week")
              .orderBy("created_date_partition"))


def serve_map(g11: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """District bubbles for the map, largest first."""
    return (g11.where(filters.district_predicate())
               .select("council_district", "primary_community_board", "avg_latitude",
                       "avg_longitude", "total_volume", "avg_resolution_hours",
                       "closure_rate", "top_complaint_type")
               .orderBy(F.desc("total_volume"), F.asc("council_district")))


def serve_heatmap(g7: DataFrame) -> DataFrame:
    """Weekday-by-hour cells, weekday names in binary order, then hour."""
    return g7.select("created_day_of_week", "created_hour", "volume") \
             .orderBy("created_day_of_week", "created_hour")


def serve_districts(g1: DataFrame, filters: Filters = NO_FILTER, limit: int = 20) -> DataFrame:
    """The busiest districts among the selected ones."""
    return (g1.where(filters.district_predicate())
              .orderBy(F.desc("total_volume"), F.asc("council_district")).limit(limit)
              .select("council_district", "primary_community_board", "total_volume",
                      "closed_volume", "avg_resolution_hours", "median_resolution_hours"))


def serve_bottlenecks(g5: DataFrame, filters: Filters = NO_FILTER, limit: int = 20) -> DataFrame:
    """Districts with the highest open-to-closed ratio (+inf first); the
    citywide ratio stays citywide under the filter."""
    return (g5.where(filters.district_predicate())
              .orderBy(F.desc("open_to_closed_ratio"), F.asc("council_district")).limit(limit)
              .select("council_district", "primary_community_board", "open_volume",
                      "closed_volume", "open_to_closed_ratio", "citywide_ratio",
                      "exceeds_citywide"))


def serve_complaints(g2: DataFrame, filters: Filters = NO_FILTER, limit: int = 15) -> DataFrame:
    """The largest complaint types among the selected ones."""
    return (g2.where(filters.type_predicate())
              .orderBy(F.desc("citywide_volume"), F.asc("complaint_type")).limit(limit)
              .select("complaint_type", "citywide_volume", "top_district",
                      "top_district_volume"))


def serve_hotspots(g9: DataFrame, filters: Filters = NO_FILTER, limit: int = 50) -> DataFrame:
    """Hotspot ZIPs by type name, rank and ZIP."""
    return (g9.where(filters.type_predicate())
              .orderBy("complaint_type", "rank", "incident_zip").limit(limit)
              .select("complaint_type", "incident_zip", "volume", "rank"))


def serve_agencies(g3: DataFrame, limit: int = 15) -> DataFrame:
    """The agencies with the most requests."""
    return (g3.orderBy(F.desc("total_volume"), F.asc("agency"), F.asc("agency_name"))
              .limit(limit)
              .select("agency", "agency_name", "total_volume", "closed_volume",
                      "closure_rate", "avg_resolution_hours", "median_resolution_hours"))


def serve_sla(g6: DataFrame) -> DataFrame:
    """Every agency's SLA compliance, best first."""
    return g6.orderBy(F.desc("sla_compliance_pct"), F.asc("agency"), F.asc("agency_name")) \
             .select(*S.GOLD_COLUMNS["g6_sla_compliance"])


def age_position(col: str = "age_bucket") -> Column:
    """Position of an age label from youngest to oldest; other labels last."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, label in enumerate(S.AGE_ORDER):
        expr = expr.when(F.col(col) == label, F.lit(i))
    return expr.otherwise(F.lit(len(S.AGE_ORDER)))


def serve_aging(g10: DataFrame) -> DataFrame:
    """Backlog buckets from youngest to oldest, other labels last."""
    return g10.orderBy(age_position(), F.asc("age_bucket")).select("age_bucket", "volume")


def serve_channels(g8: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """Channel counts per selected district."""
    return (g8.where(filters.district_predicate())
              .select("council_district", "primary_community_board",
                      "open_data_channel_type", "volume")
              .orderBy(F.asc("council_district"), F.desc("volume"),
                       F.asc("open_data_channel_type")))


def heatmap_matrix(g7: DataFrame) -> DataFrame:
    """The full 7 x 24 grid, Monday first, zero where nothing was created."""
    spark: SparkSession = g7.sparkSession
    names = F.array(*[F.lit(n) for n in S.WEEKDAYS])
    grid = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_index"),
        (F.col("id") % 24).cast("int").alias("created_hour"))
    grid = grid.withColumn("created_day_of_week", F.element_at(names, F.col("day_index")))
    cells = g7.select("created_day_of_week", "created_hour", "volume")
    out = grid.join(cells, ["created_day_of_week", "created_hour"], "left")
    return (out.select("day_index", "created_day_of_week", "created_hour",
                       F.coalesce(F.col("volume"), F.lit(0)).cast("long").alias("volume"))
               .orderBy("day_index", "created_hour"))


def channel_matrix(g8: DataFrame, filters: Filters = NO_FILTER) -> DataFrame:
    """District-by-channel grid of the selected districts, zero in the gaps;
    a null board shows as the empty string."""
    rows = serve_channels(g8, filters).withColumn(
        "primary_community_board", F.coalesce(F.col("primary_community_board"), F.lit("")))
    grid = complete_grid(rows, "council_district", "open_data_channel_type", "volume",
                         fill=0, carry=("primary_community_board",))
    return (grid.select("council_district", "primary_community_board",
                        "open_data_channel_type", F.col("volume").cast("long").alias("volume"))
                .orderBy("council_district", "open_data_channel_type"))


def hour_label(col: str = "created_hour") -> Column:
    """'12 am', '1 am' ... '12 pm', '1 pm' ... '11 pm'."""
    h = F.col(col)
    return (F.when(h == 0, F.lit("12 am")).when(h == 12, F.lit("12 pm"))
             .when(h < 12, F.concat(h.cast("string"), F.lit(" am")))
             .otherwise(F.concat((h - 12).cast("string"), F.lit(" pm"))))


def display_columns(gold: dict[str, DataFrame]) -> DataFrame:
    """Chart-ready labels and values, one long table for every chart:
    short day labels ('Apr 01') for the daily series, 12-hour labels for
    the heatmap, 'type · zip' captions for the first 25 hotspots, closure
    rates in percent, and map bubble sizes (square root of volume / 2)."""
    def part(df, chart, label, value, kind, order):
        return df.select(F.lit(chart).alias("chart"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         label.alias("label"), value.cast("double").alias("value"),
                         F.lit(kind).alias("value_kind"))
    g4, g7 = gold["g4_temporal_trends"], gold["g7_hourly_heatmap"]
    g9, g3, g11 = gold["g9_hotspot_zips"], gold["g3_agency_efficiency"], gold["g11_geo_density"]
    temporal = part(g4, "temporal", F.date_format("created_date_partition", "MMM dd"),
                    F.col("total_volume"), "volume", [F.col("created_date_partition")])
    heat = heatmap_matrix(g7)
    heatmap = part(heat, "heatmap",
                   F.concat_ws(" · ", F.col("created_day_of_week"), hour_label()),
                   F.col("volume"), "volume", [F.col("day_index"), F.col("created_hour")])
    hot = serve_hotspots(g9, limit=25)
    hotspots = part(hot, "hotspots",
                    F.concat_ws(" · ", F.col("complaint_type"), F.col("incident_zip")),
                    F.col("volume"), "volume",
                    [F.col("complaint_type"), F.col("rank"), F.col("incident_zip")])
    agencies = part(serve_agencies(g3), "agencies", F.col("agency"),
                    F.col("closure_rate") * 100, "percent",
                    [F.desc("total_volume"), F.asc("agency"), F.asc("agency_name")])
    bubbles = part(serve_map(g11), "map",
                   F.concat(F.lit("D"), F.col("council_district").cast("string")),
                   F.sqrt(F.col("total_volume")) / 2, "bubble_size",
                   [F.desc("total_volume"), F.asc("council_district")])
    rates = part(serve_map(g11), "map_closure",
                 F.concat(F.lit("D"), F.col("council_district").cast("string")),
                 F.col("closure_rate") * 100, "percent",
                 [F.desc("total_volume"), F.asc("council_district")])
    return reduce(DataFrame.unionByName, [temporal, heatmap, hotspots, agencies, bubbles, rates])


# ------------------------------------------------------------------ SQL
# DuckDB reference SQL of each query with no filter, over the Gold SQL.

def _serving_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.gold import GOLD_SQL as G

    def t(name):
        return f"({G[name]}) AS {name.split('_')[0]}"
    out = {
        "options_districts": f"SELECT DISTINCT council_district FROM {t('g1_district_performance')}",
        "options_complaints": f"""SELECT complaint_type FROM {t('g2_complaint_distribution')}
ORDER BY citywide_volume DESC, complaint_type LIMIT 50""",
        "options_dates": f"""SELECT min(created_date_partition) AS date_min,
       max(created_date_partition) AS date_max FROM {t('g4_temporal_trends')}""",
        "kpi": f"""SELECT CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume,
       coalesce({Q.round_ratio('sum(closed_volume) * 100', 'sum(total_volume)', 2)}, 0.0) AS closure_rate,
       coalesce({Q.round_ratio('sum(CAST(round(avg_resolution_hours * 100) AS BIGINT))',
                               'count(avg_resolution_hours) * 100', 2)}, 0.0) AS avg_resolution_hours
FROM {t('g1_district_performance')}""",
        "kpi_aging_open": f"""SELECT CAST(coalesce(sum(volume), 0) AS BIGINT) AS overdue_open
FROM {t('g10_open_backlog_aging')} WHERE age_bucket IN ('7-30d', '30-90d', '>90d')""",
        "serve_temporal": f"""SELECT created_date_partition, total_volume, closed_volume, closure_rate,
       avg_resolution_hours, day_of_week FROM {t('g4_temporal_trends')}""",
        "serve_map": f"""SELECT council_district, primary_community_board, avg_latitude, avg_longitude,
       total_volume, avg_resolution_hours, closure_rate, top_complaint_type
FROM {t('g11_geo_density')}""",
        "serve_heatmap": f"SELECT created_day_of_week, created_hour, volume FROM {t('g7_hourly_heatmap')}",
        "serve_districts": f"""SELECT council_district, primary_community_board, total_volume, closed_volume,
       avg_resolution_hours, median_resolution_hours FROM {t('g1_district_performance')}
ORDER BY total_volume DESC, council_district LIMIT 20""",
        "serve_bottlenecks": f"""SELECT council_district, primary_community_board, open_volume, closed_volume,
       open_to_closed_ratio, citywide_ratio, exceeds_citywide FROM {t('g5_bottleneck_analysis')}
ORDER BY open_to_closed_ratio DESC, council_district LIMIT 20""",
        "serve_complaints": f"""SELECT complaint_type, citywide_volume, top_district, top_district_volume
FROM {t('g2_complaint_distribution')} ORDER BY citywide_volume DESC, complaint_type LIMIT 15""",
        "serve_hotspots": f"""SELECT complaint_type, incident_zip, volume, rank FROM {t('g9_hotspot_zips')}
ORDER BY complaint_type, rank, incident_zip LIMIT 50""",
        "serve_agencies": f"""SELECT agency, agency_name, total_volume, closed_volume, closure_rate,
       avg_resolution_hours, median_resolution_hours FROM {t('g3_agency_efficiency')}
ORDER BY total_volume DESC, agency, agency_name LIMIT 15""",
        "serve_sla": f"""SELECT agency, agency_name, closed_with_sla, within_sla_count, sla_compliance_pct
FROM {t('g6_sla_compliance')}""",
        "serve_aging": f"SELECT age_bucket, volume FROM {t('g10_open_backlog_aging')}",
        "serve_channels": f"""SELECT council_district, primary_community_board, open_data_channel_type, volume
FROM {t('g8_channel_mix_by_district')}""",
        "heatmap_matrix": f"""WITH grid AS (
  SELECT CAST(d AS INTEGER) AS day_index,
         ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d]
           AS created_day_of_week, CAST(h AS INTEGER) AS created_hour
  FROM range(1, 8) AS r(d), range(0, 24) AS s(h))
SELECT day_index, grid.created_day_of_week, grid.created_hour,
       CAST(coalesce(volume, 0) AS BIGINT) AS volume
FROM grid LEFT JOIN {t('g7_hourly_heatmap')}
  ON grid.created_day_of_week = g7.created_day_of_week AND grid.created_hour = g7.created_hour""",
        "channel_matrix": f"""WITH c AS (SELECT * FROM {t('g8_channel_mix_by_district')}),
ds AS (SELECT DISTINCT council_district, coalesce(primary_community_board, '') AS primary_community_board FROM c),
chs AS (SELECT DISTINCT open_data_channel_type FROM c)
SELECT ds.council_district, ds.primary_community_board, chs.open_data_channel_type,
       CAST(coalesce(c.volume, 0) AS BIGINT) AS volume
FROM ds CROSS JOIN chs LEFT JOIN c ON c.council_district = ds.council_district
  AND c.open_data_channel_type = chs.open_data_channel_type""",
    }
    return out


SERVING_SQL = _serving_sql()


# ---------------------------------------------------- Parameterised SQL
# The serving queries as Spark SQL over views named after the Gold tables,
# with named parameters, for callers that serve SQL text.  An empty list or
# a null date means no filter.

_IN_DISTRICTS = "(NOT :by_district OR array_contains(:districts, council_district))"
_IN_TYPES = "(NOT :by_type OR array_contains(:complaint_types, complaint_type))"

SERVING_QUERIES = {
    "options_districts": "SELECT DISTINCT council_district FROM g1_district_performance "
                         "ORDER BY council_district",
    "options_complaints": "SELECT complaint_type FROM g2_complaint_distribution "
                          "ORDER BY citywide_volume DESC, complaint_type LIMIT 50",
    "options_dates": "SELECT min(created_date_partition) AS date_min, "
                     "max(created_date_partition) AS date_max FROM g4_temporal_trends",
    "kpi": f"""SELECT CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS total_volume,
       coalesce(CAST(bround(CAST(sum(closed_volume) * 100 AS DECIMAL(20, 0)) / sum(total_volume), 2) AS DOUBLE), 0.0D)
         AS closure_rate,
       coalesce(CAST(bround(CAST(sum(CAST(rint(avg_resolution_hours * 100) AS BIGINT)) AS DECIMAL(20, 0))
         / (count(avg_resolution_hours) * 100), 2) AS DOUBLE), 0.0D) AS avg_resolution_hours
FROM g1_district_performance WHERE {_IN_DISTRICTS}""",
    "serve_temporal": """SELECT created_date_partition, total_volume, closed_volume, closure_rate,
       avg_resolution_hours, day_of_week FROM g4_temporal_trends
WHERE (:date_from IS NULL OR created_date_partition >= :date_from)
  AND (:date_to IS NULL OR created_date_partition <= :date_to)
ORDER BY created_date_partition""",
    "serve_map": f"""SELECT council_district, primary_community_board, avg_latitude, avg_longitude,
       total_volume, avg_resolution_hours, closure_rate, top_complaint_type
FROM g11_geo_density WHERE {_IN_DISTRICTS}
ORDER BY total_volume DESC, council_district""",
    "serve_heatmap": """SELECT created_day_of_week, created_hour, volume FROM g7_hourly_heatmap
ORDER BY created_day_of_week, created_hour""",
    "serve_districts": f"""SELECT council_district, primary_community_board, total_volume, closed_volume,
       avg_resolution_hours, median_resolution_hours FROM g1_district_performance
WHERE {_IN_DISTRICTS} ORDER BY total_volume DESC, council_district LIMIT 20""",
    "serve_bottlenecks": f"""SELECT council_district, primary_community_board, open_volume, closed_volume,
       open_to_closed_ratio, citywide_ratio, exceeds_citywide FROM g5_bottleneck_analysis
WHERE {_IN_DISTRICTS} ORDER BY open_to_closed_ratio DESC, council_district LIMIT 20""",
    "serve_complaints": f"""SELECT complaint_type, citywide_volume, top_district, top_district_volume
FROM g2_complaint_distribution WHERE {_IN_TYPES}
ORDER BY citywide_volume DESC, complaint_type LIMIT 15""",
    "serve_hotspots": f"""SELECT complaint_type, incident_zip, volume, rank FROM g9_hotspot_zips
WHERE {_IN_TYPES} ORDER BY complaint_type, rank, incident_zip LIMIT 50""",
    "serve_agencies": """SELECT agency, agency_name, total_volume, closed_volume, closure_rate,
       avg_resolution_hours, median_resolution_hours FROM g3_agency_efficiency
ORDER BY total_volume DESC, agency, agency_name LIMIT 15""",
    "serve_sla": """SELECT agency, agency_name, closed_with_sla, within_sla_count, sla_compliance_pct
FROM g6_sla_compliance ORDER BY sla_compliance_pct DESC, agency, agency_name""",
    "serve_aging": """SELECT age_bucket, volume FROM g10_open_backlog_aging
ORDER BY CASE age_bucket WHEN '<1d' THEN 0 WHEN '1-7d' THEN 1 WHEN '7-30d' THEN 2
              WHEN '30-90d' THEN 3 WHEN '>90d' THEN 4 ELSE 5 END, age_bucket""",
    "serve_channels": f"""SELECT council_district, primary_community_board, open_data_channel_type, volume
FROM g8_channel_mix_by_district WHERE {_IN_DISTRICTS}
ORDER BY council_district, volume DESC, open_data_channel_type""",
}


def sql_args(filters: Filters = NO_FILTER) -> dict:
    """Named parameters of the serving SQL for a filter set.  A list filter
    that is off gets a one-element placeholder list, since an empty typed
    list cannot be bound as a parameter."""
    return {
        "by_district": F.lit(bool(filters.districts)),
        "districts": F.array(*[F.lit(d) for d in (filters.districts or (0,))]),
        "by_type": F.lit(bool(filters.complaint_types)),
        "complaint_types": F.array(*[F.lit(t) for t in (filters.complaint_types or ("",))]),
        "date_from": F.lit(filters.date_from),
        "date_to": F.lit(filters.date_to),
    }


def serving_sql(spark: SparkSession, name: str, filters: Filters = NO_FILTER) -> DataFrame:
    """Run serving query ``name`` as parameterised SQL over the Gold views
    (see ``sources.serving_store.register_views``).  Parameters the text
    does not use are left out."""
    text = SERVING_QUERIES[name]
    args = {k: v for k, v in sql_args(filters).items() if re.search(rf":{k}\b", text)}
    return spark.sql(text, args=args)
