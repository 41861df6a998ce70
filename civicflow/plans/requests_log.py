"""The dashboard's request log: logged query strings parsed into typed
filter sets, and every logged request answered in bulk from Gold.

Requests that share a filter set share an answer, so answers are computed
once per distinct set and joined back to the requests; a set held by many
requests is one small result row set, and adaptive execution splits a join
partition that one popular set makes large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import round_ratio, strip
from civicflow.plans import serving
from civicflow.session import materialize

KPI_ENDPOINT = "/api/kpi"
DISTRICTS_ENDPOINT = "/api/g1_districts"
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _decode(c: Column) -> Column:
    """Form decoding: '+' is a space and %XX are UTF-8 bytes; any other '%'
    stands for itself."""
    c = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(c), F.regexp_replace(c, r"\+", " "))


def _form_pairs(qs: Column) -> Column:
    """The query string as an ordered array of decoded (k, v) structs."""
    parts = F.filter(F.split(F.coalesce(qs, F.lit("")), "&"), lambda p: p != "")
    def pair(p):
        cut = F.instr(p, "=")
        key = F.when(cut > 0, p.substr(F.lit(1), cut - 1)).otherwise(p)
        value = F.when(cut > 0, p.substr(cut + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(_decode(key).alias("k"), _decode(value).alias("v"))
    return F.transform(parts, pair)


def _values(pairs: Column, name: str) -> Column:
    return F.transform(F.filter(pairs, lambda x: x["k"] == name), lambda x: x["v"])


def _date(value: Column) -> Column:
    """A year-month-day text (1-2 digit month and day) as a real date."""
    return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-M-d"))


def parse_filter_requests(log: DataFrame) -> DataFrame:
    """One row per logged request (a line shipped twice counts once): the
    typed filter set it carries and whether the dashboard would accept it.

    Districts are the non-blank 'district' values read as integers, in
    order; complaint types the non-blank 'complaint_type' values, unchanged;
    each date is the first value given, null when absent or empty.  A
    request is valid when every district value reads and every given date
    is a real calendar day.  Parsing is array functions on each row, inside
    one projection.
    """
    once = log.dropDuplicates(["request_id"])
    pairs = _form_pairs(F.col("query_string"))
    given = F.filter(_values(pairs, "district"), lambda v: strip(v) != "")
    read = F.transform(given, lambda v: F.when(strip(v).rlike(INTEGER_PATTERN),
                                               strip(v).try_cast("int")))
    types = F.filter(_values(pairs, "complaint_type"), lambda v: strip(v) != "")
    first_from = F.try_element_at(_values(pairs, "date_from"), F.lit(1))
    first_to = F.try_element_at(_values(pairs, "date_to"), F.lit(1))
    given_from = F.when(first_from != "", first_from)
    given_to = F.when(first_to != "", first_to)
    parsed = once.select(
        "request_id", "endpoint", read.alias("_read"), types.alias("complaint_types"),
        given_from.alias("_from_text"), given_to.alias("_to_text"))
    date_from, date_to = _date(F.col("_from_text")), _date(F.col("_to_text"))
    valid = (F.forall("_read", lambda x: x.isNotNull())
             & (F.col("_from_text").isNull() | date_from.isNotNull())
             & (F.col("_to_text").isNull() | date_to.isNotNull()))
    return parsed.select(
        "request_id", "endpoint",
        F.filter("_read", lambda x: x.isNotNull()).alias("districts"),
        "complaint_types", date_from.alias("date_from"), date_to.alias("date_to"),
        valid.alias("valid"))


def _district_sets(requests: DataFrame) -> DataFrame:
    """Requests with a canonical district set (sorted, without repeats)."""
    return requests.withColumn("_set", F.array_sort(F.array_distinct("districts")))


def _set_members(sets: DataFrame, table: DataFrame, list_col: str = "_set",
                 key_col: str = "council_district") -> DataFrame:
    """Rows of ``table`` for each distinct set in ``sets``: the rows whose
    ``key_col`` is in a non-empty set, and every row for the empty set
    (no filter).  Both are equi-joins on small aggregated inputs."""
    distinct = sets.select(list_col).distinct()
    chosen = (distinct.where(F.size(list_col) > 0)
                      .select(list_col, F.explode(list_col).alias(key_col))
                      .join(table, key_col))
    empty = F.array().cast(distinct.schema[list_col].dataType)
    every = table.withColumn(list_col, empty).join(
        distinct.where(F.size(list_col) == 0), list_col, "left_semi")
    return chosen.unionByName(every.select(chosen.columns))


def batch_kpi_requests(log: DataFrame, g1: DataFrame, g10: DataFrame) -> DataFrame:
    """The headline tiles every valid logged KPI request would have shown:
    volume, closure rate and mean hours for its district list, and the aged
    open backlog, which is the same for every request."""
    return _kpi_answers(parse_filter_requests(log), g1, g10)


def _kpi_answers(parsed: DataFrame, g1: DataFrame, g10: DataFrame) -> DataFrame:
    reqs = _district_sets(parsed.where((F.col("endpoint") == KPI_ENDPOINT) & F.col("valid")))
    members = _set_members(reqs, g1)
    hundredths = F.rint(F.col("avg_resolution_hours") * 100).cast("long")
    per_set = members.groupBy("_set").agg(
        F.sum("total_volume").alias("_t"), F.sum("closed_volume").alias("_c"),
        F.sum(hundredths).alias("_h"), F.count(hundredths).alias("_n"))
    aged = serving.kpi_aging_open(g10).scalar()
    out = reqs.select("request_id", "_set").join(per_set, "_set", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce(round_ratio(F.col("_c") * 100, F.col("_t"), 2), F.lit(0.0)).alias("closure_rate"),
        F.coalesce(round_ratio(F.col("_h"), F.col("_n") * 100, 2), F.lit(0.0))
            .alias("avg_resolution_hours"),
        aged.cast("long").alias("overdue_open"))


def batch_district_requests(log: DataFrame, g1: DataFrame, limit: int = 20) -> DataFrame:
    """The district rows every valid logged district-chart request would
    have shown: the ``limit`` busiest districts of its list, in order."""
    parsed = parse_filter_requests(log)
    reqs = _district_sets(parsed.where((F.col("endpoint") == DISTRICTS_ENDPOINT) & F.col("valid")))
    members = _set_members(reqs, g1)
    w = Window.partitionBy("_set").orderBy(F.desc("total_volume"), F.asc("council_district"))
    top = members.withColumn("position", F.row_number().over(w).cast("int")) \
                 .where(F.col("position") <= limit)
    out = reqs.select("request_id", "_set").join(top, "_set")
    return out.select("request_id", "position", "council_district", "primary_community_board",
                      "total_volume", "closed_volume", "avg_resolution_hours",
                      "median_resolution_hours")


# ------------------------------------------------------ Whole-log replay

# Endpoint -> (Gold table, filter it honours, columns, order as
# (column, descending), row limit).
ENDPOINTS = {
    "/api/g11_map": ("g11_geo_density", "district",
                     ["council_district", "primary_community_board", "avg_latitude",
                      "avg_longitude", "total_volume", "avg_resolution_hours",
                      "closure_rate", "top_complaint_type"],
                     [("total_volume", True), ("council_district", False)], None),
    "/api/g1_districts": ("g1_district_performance", "district",
                          ["council_district", "primary_community_board", "total_volume",
                           "closed_volume", "avg_resolution_hours", "median_resolution_hours"],
                          [("total_volume", True), ("council_district", False)], 20),
    "/api/g5_bottleneck": ("g5_bottleneck_analysis", "district",
                           ["council_district", "primary_community_board", "open_volume",
                            "closed_volume", "open_to_closed_ratio", "citywide_ratio",
                            "exceeds_citywide"],
                           [("open_to_closed_ratio", True), ("council_district", False)], 20),
    "/api/g8_channels": ("g8_channel_mix_by_district", "district",
                         ["council_district", "primary_community_board",
                          "open_data_channel_type", "volume"],
                         [("council_district", False), ("volume", True),
                          ("open_data_channel_type", False)], None),
    "/api/g2_complaints": ("g2_complaint_distribution", "type",
                           ["complaint_type", "citywide_volume", "top_district",
                            "top_district_volume"],
                           [("citywide_volume", True), ("complaint_type", False)], 15),
    "/api/g9_hotspots": ("g9_hotspot_zips", "type",
                         ["complaint_type", "incident_zip", "volume", "rank"],
                         [("complaint_type", False), ("rank", False), ("incident_zip", False)], 50),
    "/api/g4_temporal": ("g4_temporal_trends", "date",
                         ["created_date_partition", "total_volume", "closed_volume",
                          "closure_rate", "avg_resolution_hours", "day_of_week"],
                         [("created_date_partition", False)], None),
    "/api/g7_heatmap": ("g7_hourly_heatmap", None,
                        ["created_day_of_week", "created_hour", "volume"],
                        [("created_day_of_week", False), ("created_hour", False)], None),
    "/api/g3_agencies": ("g3_agency_efficiency", None,
                         ["agency", "agency_name", "total_volume", "closed_volume",
                          "closure_rate", "avg_resolution_hours", "median_resolution_hours"],
                         [("total_volume", True), ("agency", False), ("agency_name", False)], 15),
    "/api/g6_sla": ("g6_sla_compliance", None,
                    list(S.GOLD_COLUMNS["g6_sla_compliance"]),
                    [("sla_compliance_pct", True), ("agency", False), ("agency_name", False)], None),
    "/api/g10_aging": ("g10_open_backlog_aging", None, ["age_bucket", "volume"],
                       [("_age_position", False), ("age_bucket", False)], None),
}
REPLAY_SCHEMA = "request_id bigint, endpoint string, position int, payload string"


def _ranked(rows: DataFrame, part: list[str], order, limit) -> DataFrame:
    if "age_bucket" in rows.columns:
        rows = rows.withColumn("_age_position", serving.age_position())
    order = [F.desc(c) if desc else F.asc(c) for c, desc in order]
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    out = rows.withColumn("position", F.row_number().over(w).cast("int"))
    return out.where(F.col("position") <= limit) if limit else out


def _payload(cols: list[str]) -> Column:
    return F.to_json(F.struct(*cols))


def _answer(endpoint: str, reqs: DataFrame, table: DataFrame) -> DataFrame:
    """The rows that ``endpoint`` returns for each of ``reqs``.  They become
    JSON once per filter set, before they are joined to its requests."""
    _, kind, cols, order, limit = ENDPOINTS[endpoint]
    answer = ("position", _payload(cols).alias("payload"))
    if kind in ("district", "type"):
        list_col, key_col = (("districts", "council_district") if kind == "district"
                             else ("complaint_types", "complaint_type"))
        sets = reqs.withColumn("_set", F.array_sort(F.array_distinct(list_col)))
        ranked = _ranked(_set_members(sets, table, "_set", key_col), ["_set"], order, limit)
        keyed = sets.select("request_id", "_set").join(ranked.select("_set", *answer), "_set", "left")
    elif kind == "date":
        # Each distinct range becomes the days it covers within the table's
        # own span, so ranges join on the day instead of by comparison.
        span_lo = table.agg(F.min("created_date_partition")).scalar()
        span_hi = table.agg(F.max("created_date_partition")).scalar()
        keyed_reqs = reqs.select("request_id", F.coalesce(F.col("date_from"), span_lo).alias("_lo"),
                                 F.coalesce(F.col("date_to"), span_hi).alias("_hi"))
        ranges = keyed_reqs.select("_lo", "_hi").distinct()
        lo, hi = F.greatest(F.col("_lo"), span_lo), F.least(F.col("_hi"), span_hi)
        days = ranges.where(lo <= hi).select(
            "_lo", "_hi", F.explode(F.sequence(lo, hi)).alias("created_date_partition"))
        ranked = _ranked(days.join(table, "created_date_partition"), ["_lo", "_hi"], order, limit)
        keyed = keyed_reqs.join(ranked.select("_lo", "_hi", *answer), ["_lo", "_hi"], "left")
    else:
        # Unfiltered endpoints give every request the same rows; the answer
        # is bounded by the table (at most a few hundred rows), so it joins
        # to the requests on the endpoint as the small side.
        ranked = _ranked(table, [], order, limit).withColumn("endpoint", F.lit(endpoint))
        keyed = reqs.select("request_id", "endpoint").join(ranked.select("endpoint", *answer), "endpoint", "left")
    return keyed.select("request_id", F.lit(endpoint).alias("endpoint"), F.coalesce("position", F.lit(0)).alias("position"),
                        F.coalesce("payload", F.lit("[]")).alias("payload"))


def batch_serving_requests(log: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Replay the whole request log: for every logged request, the rows its
    endpoint returns under its own filters, one JSON payload per row with
    its position.  Options and KPI answers are one row each.  At position 0,
    a request whose filters match nothing has an empty list, and one that the
    dashboard would reject an error."""
    parsed = materialize(parse_filter_requests(log))  # every endpoint reads it
    valid = parsed.where(F.col("valid"))
    parts = []
    for endpoint, (name, *_rest) in ENDPOINTS.items():
        reqs = valid.where(F.col("endpoint") == endpoint)
        parts.append(_answer(endpoint, reqs, gold[name]))
    kpi = _kpi_answers(parsed, gold["g1_district_performance"], gold["g10_open_backlog_aging"])
    parts.append(kpi.select("request_id", F.lit(KPI_ENDPOINT).alias("endpoint"),
                            F.lit(1).alias("position"),
                            _payload(["total_volume", "closure_rate", "avg_resolution_hours",
                                      "overdue_open"]).alias("payload")))
    options = F.to_json(F.struct(
        F.lit(serving.options_districts(gold["g1_district_performance"])
              .agg(F.collect_list("council_district")).scalar()).alias("districts"),
        F.lit(serving.options_complaints(gold["g2_complaint_distribution"])
              .agg(F.collect_list("complaint_type")).scalar()).alias("complaint_types"),
        F.lit(serving.options_dates(gold["g4_temporal_trends"])
              .select(F.col("date_min").cast("string")).scalar()).alias("date_min"),
        F.lit(serving.options_dates(gold["g4_temporal_trends"])
              .select(F.col("date_max").cast("string")).scalar()).alias("date_max")))
    parts.append(valid.where(F.col("endpoint") == "/api/options").select(
        "request_id", "endpoint", F.lit(1).alias("position"), options.alias("payload")))
    parts.append(parsed.where(~F.col("valid")).select(
        "request_id", "endpoint", F.lit(0).alias("position"),
        F.lit('{"error":"invalid filters"}').alias("payload")))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ SQL
# DuckDB reference SQL of the parsed request log and the bulk answers.

def _requests_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.gold import GOLD_SQL

    def dec(x: str) -> str:
        return f"url_decode(replace({x}, '+', ' '))"
    key = "CASE WHEN strpos(x, '=') > 0 THEN x[1:strpos(x, '=') - 1] ELSE x END"
    val = "CASE WHEN strpos(x, '=') > 0 THEN x[strpos(x, '=') + 1:] ELSE '' END"

    def values(name: str) -> str:
        return (f"list_transform(list_filter(pairs, lambda e: e.k = '{name}'), "
                f"lambda e: e.v)")

    def day(x: str) -> str:
        return (f"CAST(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
                f"THEN try_strptime({x}, '%Y-%m-%d') END AS DATE)")
    parsed = f"""WITH once AS (
  SELECT DISTINCT ON (request_id) request_id, endpoint, query_string FROM dashboard_requests
), pairs AS (
  SELECT request_id, endpoint,
         list_transform(list_filter(string_split(coalesce(query_string, ''), '&'),
                                    lambda x: x <> ''),
                        lambda x: {{'k': {dec(key)}, 'v': {dec(val)}}}) AS pairs
  FROM once
), picked AS (
  SELECT request_id, endpoint,
         list_filter({values('district')}, lambda v: {Q.strip('v')} <> '') AS given,
         list_filter({values('complaint_type')}, lambda v: {Q.strip('v')} <> '') AS types,
         nullif({values('date_from')}[1], '') AS from_text,
         nullif({values('date_to')}[1], '') AS to_text
  FROM pairs
), read AS (
  SELECT *, list_transform(given, lambda v: CASE WHEN regexp_full_match({Q.strip('v')}, '[+-]?\\d+')
                                                 THEN TRY_CAST({Q.strip('v')} AS INTEGER) END) AS dread
  FROM picked
), parsed AS (
  SELECT request_id, endpoint,
         CAST(list_filter(dread, lambda x: x IS NOT NULL) AS INTEGER[]) AS districts,
         CAST(types AS VARCHAR[]) AS complaint_types,
         {day('from_text')} AS date_from, {day('to_text')} AS date_to,
         len(list_filter(dread, lambda x: x IS NULL)) = 0
           AND (from_text IS NULL OR {day('from_text')} IS NOT NULL)
           AND (to_text IS NULL OR {day('to_text')} IS NOT NULL) AS valid
  FROM read
)"""
    out = {"parse_filter_requests": f"{parsed}\nSELECT * FROM parsed"}
    g1 = GOLD_SQL["g1_district_performance"]
    g10 = GOLD_SQL["g10_open_backlog_aging"]
    hundredths = "CAST(round(avg_resolution_hours * 100) AS BIGINT)"
    out["batch_kpi_requests"] = f"""{parsed}, reqs AS (
  SELECT request_id, list_distinct(districts) AS ds FROM parsed
  WHERE endpoint = '{KPI_ENDPOINT}' AND valid
), g1 AS ({g1}), aged AS (
  SELECT CAST(coalesce(sum(volume), 0) AS BIGINT) AS overdue_open FROM ({g10}) AS g10
  WHERE age_bucket IN ('7-30d', '30-90d', '>90d')
), sums AS (
  SELECT request_id, sum(total_volume) AS t, sum(closed_volume) AS c,
         sum({hundredths}) AS h, count({hundredths}) AS n
  FROM reqs LEFT JOIN g1 ON len(ds) = 0 OR list_contains(ds, g1.council_district)
  GROUP BY request_id)
SELECT request_id, CAST(coalesce(t, 0) AS BIGINT) AS total_volume,
       coalesce({Q.round_ratio('c * 100', 't', 2)}, 0.0) AS closure_rate,
       coalesce({Q.round_ratio('h', 'n * 100', 2)}, 0.0) AS avg_resolution_hours,
       overdue_open
FROM sums, aged"""
    out["batch_district_requests"] = f"""{parsed}, reqs AS (
  SELECT request_id, list_distinct(districts) AS ds FROM parsed
  WHERE endpoint = '{DISTRICTS_ENDPOINT}' AND valid
), g1 AS ({g1}), ranked AS (
  SELECT request_id, g1.*,
         row_number() OVER (PARTITION BY request_id
                            ORDER BY total_volume DESC, council_district) AS position
  FROM reqs JOIN g1 ON len(ds) = 0 OR list_contains(ds, g1.council_district))
SELECT request_id, CAST(position AS INTEGER) AS position, council_district,
       primary_community_board, total_volume, closed_volume, avg_resolution_hours,
       median_resolution_hours
FROM ranked WHERE position <= 20"""
    return out


REQUESTS_SQL = _requests_sql()
