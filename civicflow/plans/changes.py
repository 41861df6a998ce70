"""The change feed: later versions of requests folded into request state.

Every landed page row and every delivered change is a *version* of a
request.  A key's newest version is the one with the latest last-action
time (none counts as oldest); ties go to a change over a page row, then to
the later fetch, then to the later feed position.  Picking the newest is a
maximum, so merging is idempotent and order-free: a change delivered twice
or out of order can never move a key back to an older state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.functions import floor_div, micros_between, parse_iso_timestamp
from civicflow.functions.timecalc import as_ntz
from civicflow.plans import audits
from civicflow.plans import silver as SV
from civicflow.session import materialize
from civicflow.sources import lake, parts

FEED_AS_OF = dt.datetime(2026, 5, 17)

FROM_PAGE = 0
FROM_CHANGE = 1
# Version lineage kept with each stored state row: where the version came
# from, when it was fetched and its feed position.
LINEAGE = ("_version_source", "_version_fetched_at", "_version_change_id")
STATE_SCHEMA = T.StructType(
    list(S.SILVER_SCHEMA.fields)
    + [T.StructField("_version_source", T.IntegerType()),
       T.StructField("_version_fetched_at", T.TimestampNTZType()),
       T.StructField("_version_change_id", T.LongType())])
_EPOCH = dt.datetime(1, 1, 1)


def _moment(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def page_versions(pages: DataFrame, known_since: dt.datetime | None = None) -> DataFrame:
    """Landed page rows as raw versions."""
    return pages.select(
        *[F.col(c) for c in S.RAW_FIELDS],
        F.lit(FROM_PAGE).alias("_version_source"),
        (as_ntz(known_since) if known_since else F.lit(None).cast("timestamp_ntz"))
            .alias("_version_fetched_at"),
        F.lit(None).cast("long").alias("_version_change_id"))


def change_versions(changes: DataFrame) -> DataFrame:
    """Delivered changes as raw versions; a feed position delivered twice is
    one version (the copies are identical)."""
    once = changes.dropDuplicates(["change_id"])
    return once.select(
        *[F.col(c) for c in S.RAW_FIELDS],
        F.lit(FROM_CHANGE).alias("_version_source"),
        F.col("fetched_at").cast("timestamp_ntz").alias("_version_fetched_at"),
        F.col("change_id").cast("long").alias("_version_change_id"))


def as_page_versions(silver: DataFrame) -> DataFrame:
    """Silver rows (cleaned landed rows) as versions from the landing."""
    return silver.select(
        *S.SILVER_COLUMNS, F.lit(FROM_PAGE).alias("_version_source"),
        F.lit(None).cast("timestamp_ntz").alias("_version_fetched_at"),
        F.lit(None).cast("long").alias("_version_change_id"))


def clean_versions(raw_versions: DataFrame, as_of) -> DataFrame:
    """Versions cleaned and filtered by the Silver rules, lineage kept."""
    return SV.clean_requests(raw_versions, as_of, carry=LINEAGE)


def version_order() -> list[Column]:
    """Sort key of versions, oldest to newest.  The Silver source fields
    close it, so even page rows that tie on every rule order the same way on
    every run."""
    rau = F.col("resolution_action_updated_date")
    return [
        rau.isNotNull().alias("o_has_action"),
        F.coalesce(rau, as_ntz(_EPOCH)).alias("o_action"),
        F.coalesce(F.col("_version_source"), F.lit(FROM_PAGE)).alias("o_source"),
        F.coalesce(F.col("_version_fetched_at"), as_ntz(_EPOCH)).alias("o_fetched"),
        F.coalesce(F.col("_version_change_id"), F.lit(-1).cast("long")).alias("o_change"),
        *[F.col(c).alias(f"o_{c}") for c in S.RAW_FIELDS if c != "unique_key"],
    ]


_PAYLOAD = tuple(c for c in S.RAW_FIELDS if c != "unique_key") + LINEAGE


def newest_per_key(versions: DataFrame, as_of) -> DataFrame:
    """One row per key: its newest version, with derived columns recomputed
    at ``as_of``.

    A single grouped maximum over (order, payload) structs: map-side partial
    aggregation keeps one candidate per key per task, so a key with many
    versions costs one row per task in the shuffle.
    """
    best = F.max(F.struct(*version_order(), *[F.col(c).alias(f"p{c}") for c in _PAYLOAD]))
    picked = versions.groupBy("unique_key").agg(best.alias("_b"))
    typed = picked.select("unique_key", *[F.col(f"_b.p{c}").alias(c) for c in _PAYLOAD])
    return SV.derive_columns(typed, as_of).select(*S.SILVER_COLUMNS, *LINEAGE)


def merge_changes(pages: DataFrame, changes: DataFrame, as_of=FEED_AS_OF) -> DataFrame:
    """Newest known state of every request from the landing plus the change
    feed, as Silver rows (a plan; nothing is written)."""
    versions = clean_versions(page_versions(pages).unionByName(change_versions(changes)), as_of)
    return newest_per_key(versions, as_of).select(*S.SILVER_COLUMNS)


def read_state(spark: SparkSession, silver_path: str, days=None) -> DataFrame:
    """Silver with version lineage; rows written before any merge read as
    page versions."""
    return parts.read(spark, silver_path, STATE_SCHEMA, days)


_COUNTED = {"rows_out": "output_record_count", "flagged": "rows_flagged_data_quality_issue",
            "closed": "rows_closed", "overdue": "rows_overdue_open"}


def _silver_totals(rows: DataFrame) -> dict[str, int]:
    found = rows.agg(*audits.written_counts()).first()
    return {field: found[name] for name, field in _COUNTED.items()}


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Different rows that ``before`` and ``after`` do not hold equally often."""
    signed = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").drop("_n")


def upsert_silver(spark: SparkSession, silver_path: str, changes: DataFrame,
                  as_of=FEED_AS_OF, previous_as_of=S.LANDING_AS_OF,
                  delta_path: str | None = None) -> dict:
    """Merge ``changes`` into the Silver table at ``silver_path``.

    Only changes past the recorded feed position are read.  The days to
    write are those that gain, lose or change a row, and those whose overdue
    flags move because the clock moved from the previous ``as_of``; a change
    that is older than the held version writes nothing.  Their new content,
    the manifest's counts and the feed position take effect together, so a
    merge that stops before that leaves the table as it was, and a rerun
    repeats it.  Keys held twice are looked for on the first merge only; it
    leaves each key once.  With ``delta_path``, the old and new rows of the
    changed requests, and of those whose overdue flag the clock may move, are
    kept there (``before``, ``after``) for incremental downstream refreshes.
    Returns the table's record.
    """
    held = lake.read_manifest(spark, silver_path)
    position = held.get("max_change_id")
    fresh = changes if position is None else changes.where(F.col("change_id") > position)
    top = fresh.agg(F.max("change_id")).first()[0]
    key, day = "unique_key", S.PARTITION_COLUMN
    state = read_state(spark, silver_path)
    t0, t1 = sorted((_moment(held.get("as_of", previous_as_of)), _moment(as_of)))

    if top is None and t0 == t1 and held.get("keys_unique"):
        return held | {"days_rewritten": 0}

    # Small pieces, each computed once: the new versions, the keys they and
    # any duplicated key touch, and those keys' current rows.
    fresh_versions = materialize(clean_versions(change_versions(fresh), as_of))
    keys = fresh_versions.select(key)
    if not held.get("keys_unique"):
        keys = keys.unionByName(state.groupBy(key).count().where(F.col("count") > 1).select(key))
    keys = materialize(keys.distinct())
    old = materialize(state.join(keys, key, "left_semi"))
    merged = materialize(newest_per_key(old.unionByName(fresh_versions), as_of))
    clock = ~F.col("is_closed") & (F.col("due_date") >= as_ntz(t0)) & (F.col("due_date") < as_ntz(t1))
    days = differing_rows(old, merged).select(day).unionByName(state.where(clock).select(day)).distinct()
    day_list = [r[0] for r in days.collect()]
    before = read_state(spark, silver_path, day_list)
    kept = before.join(keys, key, "left_anti")
    turned = materialize(kept.where(clock))

    def derived(rows: DataFrame) -> DataFrame:
        return SV.derive_columns(rows, as_of).select(*S.SILVER_COLUMNS, *LINEAGE)

    # All other rows of these days stay as they are, so they count for nothing here.
    removed, added = old.unionByName(turned), merged.unionByName(derived(turned))
    if delta_path:
        for name, part in (("before", removed), ("after", added)):
            part.select(*S.SILVER_COLUMNS).write.mode("overwrite").parquet(os.path.join(delta_path, name))
    lost, gained = _silver_totals(removed), _silver_totals(added)
    record = {field: held[field] + gained[field] - lost[field] for field in lost if field in held} | {
        "max_change_id": int(top) if top is not None else position,
        "as_of": str(as_of),
        "keys_unique": True,
        "days_rewritten": len(day_list),
        "run_timestamp_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    rows = derived(kept).unionByName(merged.where(F.col(day).isin(day_list)))
    parts.replace(lake.by_day(rows), silver_path, day, gone=day_list, record=record)
    return lake.read_manifest(spark, silver_path)


def request_state_as_of(pages: DataFrame, changes: DataFrame, at,
                        landed_at: dt.datetime = S.LANDING_AS_OF) -> DataFrame:
    """The state each request had at ``at``: the landing (known from
    ``landed_at``) plus the changes fetched by then, newest version per key."""
    at_t = _moment(at)
    known = change_versions(changes.where(F.col("fetched_at") <= as_ntz(at_t)))
    if at_t >= landed_at:
        known = page_versions(pages, landed_at).unionByName(known)
    newest = newest_per_key(clean_versions(known, at_t), at_t)
    return newest.select(
        "unique_key", "status", (F.col("status") == "Closed").alias("is_closed"),
        "closed_date", "resolution_action_updated_date",
        F.col("_version_fetched_at").alias("known_since"))


def _order_chunk(width_micros: int) -> Column:
    """A coarse, order-preserving chunk of ``version_order``: versions with
    a last-action time by its ``width_micros`` slot, the rest (which sort
    first) by source and fetch slot."""
    action = F.col("resolution_action_updated_date")
    fetched = F.col("_version_fetched_at")
    epoch = as_ntz(dt.datetime(1970, 1, 1))
    slot = lambda ts: floor_div(micros_between(epoch, ts), width_micros)
    c1 = (F.when(action.isNotNull(), slot(action))
           .when(F.coalesce(F.col("_version_source"), F.lit(FROM_PAGE)) == FROM_PAGE,
                 F.lit(None).cast("long"))
           .otherwise(F.coalesce(slot(fetched), F.lit(-1).cast("long"))))
    return F.struct(action.isNotNull().alias("c0"), c1.alias("c1"))


def agency_daily_backlog(pages: DataFrame, changes: DataFrame,
                         first_day: dt.date = dt.date(2026, 5, 10),
                         last_day: dt.date = dt.date(2026, 5, 16),
                         landed_at: dt.datetime = S.LANDING_AS_OF) -> DataFrame:
    """Open requests per cleaned agency at the end of each day of the feed
    week, from the versions known by then (pages from the landing, changes
    from their fetch).

    The newest version that became known on each day is one grouped maximum.
    A running maximum over these few rows of a key gives the days on which each
    was its newest one, and only the counts of such periods are spread over
    their days.
    """
    versions = clean_versions(page_versions(pages, landed_at).unionByName(change_versions(changes)),
                              landed_at)
    known = F.col("_version_fetched_at") - F.expr("INTERVAL 1 MICROSECOND")
    start = F.greatest(known.cast("date"), F.lit(first_day))
    daily = versions.where(start <= F.lit(last_day)).groupBy("unique_key", start.alias("day")).agg(
        F.max(F.struct(*version_order())).alias("_b"))
    # Rows that tie in rank are landed rows, which all became known on one day.
    rank = ("o_has_action", "o_action", "o_source", "o_fetched", "o_change", "o_agency", "o_status")
    over = Window.partitionBy("unique_key").orderBy("day")
    newest = daily.select("unique_key", "day", F.struct(*(F.col(f"_b.{c}") for c in rank)).alias("_b")).select(
        "day", F.max("_b").over(over).alias("_b"), F.date_sub(F.coalesce(F.lead("day").over(over), F.lit(last_day + dt.timedelta(1))), 1).alias("until"))
    periods = newest.groupBy("day", "until", F.col("_b.o_agency").alias("agency")).agg(F.count_if(F.col("_b.o_status") != "Closed").alias("n"))
    return periods.select(F.explode(F.sequence("day", "until")).alias("day"), "agency", "n").groupBy("day", "agency").agg(
        F.sum("n").alias("open_requests"))


def reopened_requests(pages: DataFrame, changes: DataFrame, as_of=FEED_AS_OF,
                      chunk_micros: int = 1_000_000) -> DataFrame:
    """Requests closed and later reopened: how often, when first, and their
    current status.  Exact repeats of a page row count once.

    A reopening is a version not 'Closed' right after a 'Closed' one in the
    key's version order.  So that a key with a huge number of versions does
    not land in one task, each key's sequence is cut into order-preserving
    chunks (by last-action second): adjacent pairs inside a chunk come from
    a window over (key, chunk), pairs across chunk boundaries from a small
    table of each chunk's first and last version.
    """
    page_once = pages.dropDuplicates(list(S.RAW_FIELDS))
    versions = clean_versions(page_versions(page_once).unionByName(change_versions(changes)), as_of)
    key = "unique_key"
    closed = F.col("status") == "Closed"
    rows = versions.select(key, "status", "resolution_action_updated_date",
                           F.struct(*version_order()).alias("_o"),
                           _order_chunk(chunk_micros).alias("_chunk"))
    inside = Window.partitionBy(key, "_chunk").orderBy("_o")
    flagged = rows.withColumn(
        "_reopen", ~closed & F.coalesce(F.lag(closed).over(inside), F.lit(False)))
    ends = rows.groupBy(key, "_chunk").agg(
        F.min(F.struct("_o", "status", "resolution_action_updated_date")).alias("_first"),
        F.max(F.struct("_o", "status")).alias("_last"))
    across = Window.partitionBy(key).orderBy("_chunk")
    boundary = ends.select(
        key, "_first",
        ((F.col("_first.status") != "Closed")
         & F.coalesce(F.lag(F.col("_last.status") == "Closed").over(across), F.lit(False)))
        .alias("_reopen"))
    inner = flagged.groupBy(key).agg(
        F.count_if("_reopen").alias("_n"),
        F.min(F.when(F.col("_reopen"), F.struct("_o", "resolution_action_updated_date")))
            .alias("_f"),
        F.max(F.struct("_o", "status")).alias("_last"))
    edges = boundary.where("_reopen").groupBy(key).agg(
        F.count(F.lit(1)).alias("_m"),
        F.min(F.struct(F.col("_first._o").alias("_o"),
                       F.col("_first.resolution_action_updated_date")
                        .alias("resolution_action_updated_date"))).alias("_g"))
    per_key = inner.join(edges, key, "left")
    count = (F.col("_n") + F.coalesce(F.col("_m"), F.lit(0))).cast("int")
    first = F.least(F.col("_f"), F.col("_g"))
    return per_key.where(count > 0).select(
        key, count.alias("reopen_count"),
        first["resolution_action_updated_date"].alias("first_reopened_at"),
        F.col("_last.status").alias("current_status"))


def late_changes(changes: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Changes delivered after a change of the same key that was fetched
    later: their fetch time, the newest earlier-delivered fetch time, and
    the lateness in whole seconds.

    The newest earlier fetch is a running maximum along each key's feed.
    To keep a key with a huge number of changes from landing in one task,
    the feed is cut into chunks of ``chunk`` positions: a running maximum
    within each (key, chunk), plus a prefix maximum over the far smaller
    table of chunk maxima, joined back on (key, chunk).
    """
    key = "unique_key"
    once = (changes.where(F.col(key).isNotNull()).dropDuplicates(["change_id"])
                   .select("change_id", key, "fetched_at",
                           F.floor(F.col("change_id") / chunk).alias("_chunk")))
    within = Window.partitionBy(key, "_chunk").orderBy("change_id") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    local = once.withColumn("_local", F.max("fetched_at").over(within))
    tops = once.groupBy(key, "_chunk").agg(F.max("fetched_at").alias("_top"))
    before = Window.partitionBy(key).orderBy("_chunk") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select(key, "_chunk", F.max("_top").over(before).alias("_prefix"))
    joined = local.join(prefix, [key, "_chunk"])
    newest = F.greatest(F.col("_local"), F.col("_prefix"))
    late = joined.withColumn("newest_earlier_fetched_at", newest) \
                 .where(F.col("newest_earlier_fetched_at") > F.col("fetched_at"))
    secs = floor_div(micros_between(F.col("fetched_at"), F.col("newest_earlier_fetched_at")), 1_000_000)
    return late.select("change_id", key, "fetched_at", "newest_earlier_fetched_at",
                       secs.alias("lateness_seconds"))


def missed_requests(pages: DataFrame, changes: DataFrame, scan_from: dt.datetime = S.CUTOFF,
                    landed_at: dt.datetime = S.LANDING_AS_OF) -> DataFrame:
    """Requests the scan should have landed and did not: the change feed has
    them with a creation time inside the scan, and no landed row has their key.

    Few changes belong here, so the landed keys are first cut down to those of
    such changes.  That join takes its small side as a broadcast, or a Bloom
    filter of it in front of the shuffle, as Spark sees fit; the exact check
    then joins two small tables.
    """
    once = changes.dropDuplicates(["change_id"]).select(
        "unique_key", parse_iso_timestamp(F.col("created_date")).alias("created_date"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
    keys = materialize(once.where("unique_key is not null and created_date is not null").groupBy("unique_key").agg(
        F.min("created_date").alias("created_date"), F.min("fetched_at").alias("first_fetched_at"), F.count("*").alias("changes"))
        .where((F.col("created_date") >= as_ntz(scan_from)) & (F.col("created_date") < as_ntz(landed_at))))
    landed = pages.select("unique_key").join(keys.select("unique_key"), "unique_key", "left_semi").distinct()
    return keys.join(landed, "unique_key", "left_anti")


# ------------------------------------------------------------------ SQL
# DuckDB reference SQL of the change-feed queries.

def _changes_sql() -> dict[str, str]:
    from civicflow.functions import sql_text as Q
    from civicflow.plans.silver import _silver_sql

    fields = ", ".join(S.RAW_FIELDS)
    ties = [c for c in S.RAW_FIELDS if c != "unique_key"]
    epoch = "TIMESTAMP '0001-01-01 00:00:00'"

    def order(direction: str) -> str:
        nulls = "NULLS LAST" if direction == "DESC" else "NULLS FIRST"
        keys = [f"(resolution_action_updated_date IS NOT NULL) {direction}",
                f"coalesce(resolution_action_updated_date, {epoch}) {direction}",
                f"src {direction}", f"coalesce(fetched, {epoch}) {direction}",
                f"coalesce(cid, -1) {direction}"]
        keys += [f"{c} {direction} {nulls}" for c in ties]
        return ", ".join(keys)

    def versions(page_source: str, change_filter: str = "") -> str:
        return (f"raw_versions AS (SELECT {fields}, 0 AS src, CAST(NULL AS TIMESTAMP) AS fetched, "
                f"CAST(NULL AS BIGINT) AS cid FROM {page_source} UNION ALL "
                f"SELECT {fields}, 1, fetched_at, change_id FROM (SELECT DISTINCT ON (change_id) * "
                f"FROM request_changes {change_filter})), ")
    carry = ("src", "fetched", "cid")
    upsert_with = _silver_sql("raw_versions", "2026-05-17 00:00:00", carry,
                              versions("request_pages"))
    out = {}
    out["silver_upsert"] = f"""{upsert_with}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {order('DESC')}) AS rn FROM silver)
SELECT {", ".join(S.SILVER_COLUMNS)} FROM ranked WHERE rn = 1"""
    state_with = _silver_sql("raw_versions", "2026-05-13 12:00:00", carry,
                             versions("request_pages",
                                      "WHERE fetched_at <= TIMESTAMP '2026-05-13 12:00:00'"))
    out["request_state_as_of"] = f"""{state_with}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {order('DESC')}) AS rn FROM silver)
SELECT unique_key, status, status = 'Closed' AS is_closed, closed_date,
       resolution_action_updated_date,
       coalesce(fetched, TIMESTAMP '2026-05-10 00:00:00') AS known_since
FROM ranked WHERE rn = 1"""
    reopen_with = _silver_sql("raw_versions", "2026-05-17 00:00:00", carry,
                              versions(f"(SELECT DISTINCT {fields} FROM request_pages)"))
    out["reopened_requests"] = f"""{reopen_with}, seq AS (
  SELECT unique_key, status, resolution_action_updated_date,
         row_number() OVER (PARTITION BY unique_key ORDER BY {order('ASC')}) AS pos,
         lag(status = 'Closed') OVER (PARTITION BY unique_key ORDER BY {order('ASC')}) AS prev_closed
  FROM silver
), marked AS (
  SELECT *, status <> 'Closed' AND coalesce(prev_closed, false) AS reopen FROM seq
), per_key AS (
  SELECT unique_key, CAST(count_if(reopen) AS INTEGER) AS reopen_count,
         min(CASE WHEN reopen THEN pos END) AS first_pos, max(pos) AS last_pos
  FROM marked GROUP BY unique_key
)
SELECT p.unique_key, p.reopen_count, f.resolution_action_updated_date AS first_reopened_at,
       l.status AS current_status
FROM per_key p
JOIN marked f ON f.unique_key = p.unique_key AND f.pos = p.first_pos
JOIN marked l ON l.unique_key = p.unique_key AND l.pos = p.last_pos
WHERE p.reopen_count > 0"""
    secs = Q.floor_div(Q.micros("fetched_at", "newest_earlier_fetched_at"), "1000000")
    out["late_changes"] = f"""WITH once AS (
  SELECT DISTINCT ON (change_id) * FROM request_changes WHERE unique_key IS NOT NULL
), prev AS (
  SELECT change_id, unique_key, fetched_at,
         max(fetched_at) OVER (PARTITION BY unique_key ORDER BY change_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_earlier_fetched_at
  FROM once)
SELECT change_id, unique_key, fetched_at, newest_earlier_fetched_at, {secs} AS lateness_seconds
FROM prev WHERE newest_earlier_fetched_at > fetched_at"""
    backlog_with = _silver_sql("raw_versions", "2026-05-10 00:00:00", carry,
                               versions("request_pages").replace(
                                   "CAST(NULL AS TIMESTAMP) AS fetched",
                                   "TIMESTAMP '2026-05-10 00:00:00' AS fetched"))
    out["agency_daily_backlog"] = f"""{backlog_with}, spread AS (
  SELECT *, unnest(generate_series(
           greatest(CAST(fetched - INTERVAL 1 MICROSECOND AS DATE), DATE '2026-05-10'),
           DATE '2026-05-16', INTERVAL 1 DAY)) AS day_ts
  FROM silver
), ranked AS (
  SELECT *, CAST(day_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY unique_key, CAST(day_ts AS DATE)
                            ORDER BY {order('DESC')}) AS rn
  FROM spread)
SELECT day, agency, CAST(count_if(status <> 'Closed') AS BIGINT) AS open_requests
FROM ranked WHERE rn = 1 GROUP BY ALL"""
    return out


CHANGES_SQL = _changes_sql()
SILVER_UPSERT_SQL = CHANGES_SQL["silver_upsert"]
REQUEST_STATE_AS_OF_SQL = CHANGES_SQL["request_state_as_of"]
REOPENED_REQUESTS_SQL = CHANGES_SQL["reopened_requests"]
LATE_CHANGES_SQL = CHANGES_SQL["late_changes"]


def _strip_sql(x: str) -> str:
    from civicflow.functions import sql_text as Q
    return Q.strip(x)


STREAM_SQL = {
    "changes_stream_merge": f"""SELECT unique_key, created_date, closed_date,
       resolution_action_updated_date, agency, complaint_type, status, council_district,
       is_closed, is_overdue, resolution_time_hours FROM ({SILVER_UPSERT_SQL}) AS merged""",
    "stream_open_backlog_by_agency": f"""SELECT agency,
       CAST(count_if(NOT is_closed) AS BIGINT) AS open_requests,
       CAST(count_if(is_overdue) AS BIGINT) AS overdue_requests
FROM ({SILVER_UPSERT_SQL}) AS merged GROUP BY agency""",
    "stream_hourly_changes": f"""WITH once AS (SELECT DISTINCT ON (change_id) * FROM request_changes)
SELECT date_trunc('hour', fetched_at) AS window_start,
       date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count_if({_strip_sql("coalesce(status, 'Unknown')")} = 'Closed') AS BIGINT) AS closures
FROM once GROUP BY ALL""",
}
