"""Bronze to Silver: typed, cleaned requests with derived time, resolution
and status columns.

Cleaning is a chain of projections and one filter, so it pipelines inside a
single stage with no shuffle; Catalyst prunes the raw columns a consumer
does not need.  Bad data is handled in three tiers: rows without a key or a
parseable creation time are dropped (and can be listed with
``quarantine_rows``), missing labels get a placeholder, and a closure
before creation is flagged with its resolution time nulled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import (
    hours_between, null_if_blank, parse_decimal, parse_integral,
    parse_iso_timestamp, right_closed_bins, strip,
)
from civicflow.functions.timecalc import as_ntz
from civicflow.functions import sql_text as Q
from civicflow.operators.conform import conform_schema, missing_fields


class MissingCriticalField(ValueError):
    """Raised when the key or creation time is absent from non-empty input."""


def resolution_bucket(hours: Column) -> Column:
    """'<1h', '1-24h', '1-7d', '>7d' on right-closed hour edges; null is
    'unresolved'."""
    return right_closed_bins(hours, S.RESOLUTION_BINS, S.RESOLUTION_OVER,
                             S.RESOLUTION_NONE)


def clean_label(c: Column, placeholder: str = "Unknown") -> Column:
    """Strip a label; a null label becomes ``placeholder``.  A blank label
    stays blank."""
    return strip(F.coalesce(c, F.lit(placeholder)))


def parse_fields(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 17 source fields with their Silver types; bad values are null.
    ``carry`` columns are passed through unchanged after them."""
    df = conform_schema(raw, S.RAW_FIELDS, carry=carry)
    return df.withColumns({
        **{c: parse_iso_timestamp(F.col(c)) for c in S.TIMESTAMP_FIELDS},
        "latitude": parse_decimal(F.col("latitude")),
        "longitude": parse_decimal(F.col("longitude")),
        "council_district": parse_integral(F.col("council_district")),
    })


def keep_identified(parsed: DataFrame) -> DataFrame:
    """Drop rows with a null key or an unparseable creation time.  A blank
    key is kept: it is a value, only a missing one is dropped."""
    return parsed.where(F.col("unique_key").isNotNull()
                        & F.col("created_date").isNotNull())


def clean_labels(df: DataFrame) -> DataFrame:
    """Label cleaning: borough upper-cased with blank or null as
    'UNSPECIFIED'; status and the four text labels stripped with null as
    'Unknown'; the channel upper-cased with null as 'UNKNOWN'; ZIP stripped
    with blank as null.  Key and community board stay as served."""
    borough = F.coalesce(F.nullif(F.upper(strip(F.col("borough"))), F.lit("")),
                         F.lit("UNSPECIFIED"))
    return df.withColumns({
        "borough": borough,
        "status": clean_label(F.col("status")),
        "complaint_type": clean_label(F.col("complaint_type")),
        "descriptor": clean_label(F.col("descriptor")),
        "agency": clean_label(F.col("agency")),
        "agency_name": clean_label(F.col("agency_name")),
        "open_data_channel_type": F.upper(clean_label(F.col("open_data_channel_type"), "UNKNOWN")),
        "incident_zip": null_if_blank(F.col("incident_zip")),
    })


def derive_columns(df: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Add the nine derived Silver columns, computed with clock ``as_of``."""
    created = F.col("created_date")
    closed = F.col("closed_date")
    flagged = F.coalesce(closed < created, F.lit(False))
    hours = F.when(~flagged, hours_between(created, closed))
    is_closed = F.col("status") == "Closed"
    overdue = F.coalesce(~is_closed & (F.col("due_date") < as_ntz(as_of)), F.lit(False))
    return df.withColumns({
        "created_date_partition": created.cast("date"),
        "created_hour": F.hour(created),
        "created_day_of_week": F.date_format(created, "EEEE"),
        "created_is_weekend": F.dayofweek(created).isin(1, 7),
        "resolution_time_hours": hours,
        "is_data_quality_issue": flagged,
        "resolution_time_bucket": resolution_bucket(hours),
        "is_closed": is_closed,
        "is_overdue": overdue,
    })


def clean_requests(raw: DataFrame, as_of: dt.datetime | str | Column = S.LANDING_AS_OF,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The whole Silver transform: conform, parse, drop unidentified rows,
    clean labels, derive.  Duplicate keys are kept: a request served twice
    is two rows.  ``carry`` columns (such as a change's feed position) are
    kept after the Silver columns."""
    parsed = keep_identified(parse_fields(raw, carry))
    return derive_columns(clean_labels(parsed), as_of).select(*S.SILVER_COLUMNS, *carry)


def require_critical_fields(raw: DataFrame) -> None:
    """Fail when the key or creation time is absent, or is null in every row
    of non-empty input.  Each probe stops at the first matching row, so a
    healthy table costs a few rows of I/O."""
    absent = missing_fields(raw, S.CRITICAL_FIELDS)
    if absent:
        raise MissingCriticalField(f"critical fields absent: {absent}")
    for name in S.CRITICAL_FIELDS:
        if raw.where(F.col(name).isNotNull()).limit(1).count():
            continue
        if raw.limit(1).count():
            raise MissingCriticalField(f"critical field {name} is null in every row")
        return


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that ``clean_requests`` drops, with the reason:
    'null_key', else 'bad_created_date'.  With Silver, every input row is
    accounted for exactly once."""
    key = F.col("unique_key")
    created_ok = parse_iso_timestamp(F.col("created_date")).isNotNull()
    df = conform_schema(raw, ("unique_key", "created_date", "source_page"))
    return (df.where(key.isNull() | ~created_ok)
              .select("unique_key", "created_date", "source_page",
                      F.when(key.isNull(), F.lit("null_key"))
                       .otherwise(F.lit("bad_created_date")).alias("reason")))


def cutoff_filter(raw: DataFrame, cutoff: dt.datetime | str = S.CUTOFF) -> DataFrame:
    """Raw rows created at or after ``cutoff``, every column unchanged; rows
    whose creation time does not parse are left out.  This is the filter the
    source query applies; on a Parquet landing it is pushed to the scan as
    far as text statistics allow."""
    created = parse_iso_timestamp(F.col("created_date"))
    # The dates sort as text, so a plain bound on the day can reach the scan.
    return raw.where((F.col("created_date") >= str(cutoff)[:10]) & (created >= as_ntz(cutoff)))


def _silver_sql(source: str = "request_pages", as_of: str = "2026-05-10 00:00:00",
                carry: tuple[str, ...] = (), prefix: str = "") -> str:
    """DuckDB SQL of ``clean_requests`` over relation ``source``: a ``WITH``
    prefix ending in a ``silver`` relation.  ``carry`` columns pass through;
    ``prefix`` holds earlier CTEs (``name AS (...), ``) it may read."""
    extra = "".join(f", {c}" for c in carry)
    def label(c, placeholder="Unknown"):
        return Q.strip(f"coalesce({c}, '{placeholder}')")
    res_hours = (f"CASE WHEN NOT coalesce(closed_date < created_date, false) THEN "
                 f"{Q.micros('created_date', 'closed_date')} / 1e6 / 3600.0 END")
    return f"""WITH {prefix}parsed_pages AS (
  SELECT unique_key,
    {Q.parse_ts('created_date')} AS created_date,
    {Q.parse_ts('closed_date')} AS closed_date,
    {Q.parse_ts('due_date')} AS due_date,
    {Q.parse_ts('resolution_action_updated_date')} AS resolution_action_updated_date,
    agency, agency_name, complaint_type, descriptor, status, borough,
    {Q.parse_integral('council_district')} AS council_district,
    community_board, incident_zip,
    {Q.parse_decimal('latitude')} AS latitude,
    {Q.parse_decimal('longitude')} AS longitude,
    open_data_channel_type{extra}
  FROM {source}
), cleaned_pages AS (
  SELECT unique_key, created_date, closed_date, due_date, resolution_action_updated_date,
    {label('agency')} AS agency, {label('agency_name')} AS agency_name,
    {label('complaint_type')} AS complaint_type, {label('descriptor')} AS descriptor,
    {label('status')} AS status,
    coalesce(nullif(upper({Q.strip('borough')}), ''), 'UNSPECIFIED') AS borough,
    council_district, community_board,
    nullif({Q.strip('incident_zip')}, '') AS incident_zip,
    latitude, longitude,
    upper({label('open_data_channel_type', 'UNKNOWN')}) AS open_data_channel_type{extra}
  FROM parsed_pages
  WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
), timed_pages AS (
  SELECT *, {res_hours} AS resolution_time_hours FROM cleaned_pages
), silver AS (
  SELECT unique_key, created_date, closed_date, due_date, resolution_action_updated_date,
    agency, agency_name, complaint_type, descriptor, status, borough, council_district,
    community_board, incident_zip, latitude, longitude, open_data_channel_type,
    CAST(created_date AS DATE) AS created_date_partition,
    CAST(hour(created_date) AS INTEGER) AS created_hour,
    dayname(created_date) AS created_day_of_week,
    isodow(created_date) IN (6, 7) AS created_is_weekend,
    resolution_time_hours,
    coalesce(closed_date < created_date, false) AS is_data_quality_issue,
    CASE WHEN resolution_time_hours IS NULL THEN 'unresolved'
         WHEN resolution_time_hours <= 1 THEN '<1h'
         WHEN resolution_time_hours <= 24 THEN '1-24h'
         WHEN resolution_time_hours <= 168 THEN '1-7d' ELSE '>7d' END AS resolution_time_bucket,
    status = 'Closed' AS is_closed,
    coalesce(status <> 'Closed' AND due_date < TIMESTAMP '{as_of}', false) AS is_overdue,
    CASE WHEN resolution_time_hours IS NOT NULL
         THEN {Q.micros('created_date', 'closed_date')} END AS res_micros{extra}
  FROM timed_pages
)"""


# DuckDB reference SQL: the Silver rows as a WITH prefix (relation
# ``silver``, with an extra ``res_micros`` column), and the Silver table.
SILVER_WITH_SQL = _silver_sql()
SILVER_COLUMNS_SQL = ", ".join(S.SILVER_COLUMNS)
SILVER_REFRESH_SQL = f"{SILVER_WITH_SQL}\nSELECT {SILVER_COLUMNS_SQL} FROM silver"
