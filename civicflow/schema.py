"""Schemas and fixed settings of the request pipeline.

Raw pages carry every source field as text; Silver has 17 typed source
columns and 9 derived ones; each Gold table has a fixed column order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 17 source fields of a service request, in source order.
RAW_FIELDS = (
    "unique_key", "created_date", "closed_date", "due_date",
    "resolution_action_updated_date", "agency", "agency_name",
    "complaint_type", "descriptor", "status", "borough",
    "council_district", "community_board", "incident_zip",
    "latitude", "longitude", "open_data_channel_type",
)

# Landed records also carry these extra fields, which cleaning drops.
EXTRA_FIELDS = ("incident_address", "resolution_description", "location")

LOCATION_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# Read schema for landed JSON pages: every source field as text, so no value
# is lost to type inference; the nested point stays a struct.
RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
    + [T.StructField("incident_address", T.StringType()),
       T.StructField("resolution_description", T.StringType()),
       T.StructField("location", LOCATION_TYPE)]
)

# A row without either of these cannot be placed in time or identified.
CRITICAL_FIELDS = ("unique_key", "created_date")

TIMESTAMP_FIELDS = ("created_date", "closed_date", "due_date",
                    "resolution_action_updated_date")

SILVER_SCHEMA = T.StructType([
    T.StructField("unique_key", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("closed_date", T.TimestampNTZType()),
    T.StructField("due_date", T.TimestampNTZType()),
    T.StructField("resolution_action_updated_date", T.TimestampNTZType()),
    T.StructField("agency", T.StringType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("council_district", T.IntegerType()),
    T.StructField("community_board", T.StringType()),
    T.StructField("incident_zip", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("open_data_channel_type", T.StringType()),
    T.StructField("created_date_partition", T.DateType()),
    T.StructField("created_hour", T.IntegerType()),
    T.StructField("created_day_of_week", T.StringType()),
    T.StructField("created_is_weekend", T.BooleanType()),
    T.StructField("resolution_time_hours", T.DoubleType()),
    T.StructField("is_data_quality_issue", T.BooleanType()),
    T.StructField("resolution_time_bucket", T.StringType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("is_overdue", T.BooleanType()),
])
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
PARTITION_COLUMN = "created_date_partition"

# Scan settings of the paged source.
PAGE_SIZE = 50_000
CUTOFF = dt.datetime(2026, 4, 1)

# Default clock of a refresh: the moment the full scan landed.
LANDING_AS_OF = dt.datetime(2026, 5, 10)

# Gold tables, their output columns in stored order, and the columns the
# serving layer filters on (files are sorted on them so Parquet statistics
# skip row groups).
GOLD_COLUMNS = {
    "g1_district_performance": (
        "council_district", "total_volume", "closed_volume",
        "avg_resolution_hours", "median_resolution_hours",
        "primary_community_board"),
    "g2_complaint_distribution": (
        "complaint_type", "citywide_volume", "top_district",
        "top_district_volume"),
    "g3_agency_efficiency": (
        "agency", "agency_name", "total_volume", "closed_volume",
        "avg_resolution_hours", "median_resolution_hours", "closure_rate"),
    "g4_temporal_trends": (
        "created_date_partition", "total_volume", "closed_volume",
        "avg_resolution_hours", "closure_rate", "day_of_week"),
    "g5_bottleneck_analysis": (
        "council_district", "open_volume", "closed_volume",
        "open_to_closed_ratio", "citywide_ratio", "exceeds_citywide",
        "primary_community_board"),
    "g6_sla_compliance": (
        "agency", "agency_name", "closed_with_sla", "within_sla_count",
        "sla_compliance_pct"),
    "g7_hourly_heatmap": ("created_day_of_week", "created_hour", "volume"),
    "g8_channel_mix_by_district": (
        "council_district", "open_data_channel_type", "volume",
        "primary_community_board"),
    "g9_hotspot_zips": ("complaint_type", "incident_zip", "volume", "rank"),
    "g10_open_backlog_aging": ("age_bucket", "volume"),
    "g11_geo_density": (
        "council_district", "total_volume", "avg_latitude", "avg_longitude",
        "avg_resolution_hours", "closed_volume", "closure_rate",
        "top_complaint_type", "primary_community_board"),
}
GOLD_TABLES = tuple(GOLD_COLUMNS)

LOOKUP_KEYS = {
    "g1_district_performance": ("council_district",),
    "g2_complaint_distribution": ("complaint_type",),
    "g3_agency_efficiency": ("agency",),
    "g4_temporal_trends": ("created_date_partition",),
    "g5_bottleneck_analysis": ("council_district",),
    "g6_sla_compliance": ("agency",),
    "g7_hourly_heatmap": ("created_day_of_week", "created_hour"),
    "g8_channel_mix_by_district": ("council_district", "open_data_channel_type"),
    "g9_hotspot_zips": ("complaint_type", "incident_zip"),
    "g10_open_backlog_aging": ("age_bucket",),
    "g11_geo_density": ("council_district",),
}

# Resolution-time bins (hours, right-closed) and backlog-age bins (whole
# days, right-closed, lowest edge open at -1).
RESOLUTION_BINS = ((1.0, "<1h"), (24.0, "1-24h"), (168.0, "1-7d"))
RESOLUTION_OVER = ">7d"
RESOLUTION_NONE = "unresolved"
AGE_BINS = ((-1, None), (1, "<1d"), (7, "1-7d"), (30, "7-30d"), (90, "30-90d"))
AGE_OVER = ">90d"
AGE_OUTSIDE = "nan"
AGE_ORDER = ("<1d", "1-7d", "7-30d", "30-90d", ">90d")
AGED_OPEN_BUCKETS = ("7-30d", "30-90d", ">90d")

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
            "Saturday", "Sunday")
