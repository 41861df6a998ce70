"""The refresh pipeline end to end, and the incremental Gold refresh.

``full_refresh`` runs the stages in order (land, Silver, Gold, publish),
each replacing its output and writing its manifest after the data.
``incremental_gold_refresh`` recomputes, after a change merge, only the
Gold groups that the changed rows touch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from civicflow import schema as S
from civicflow.plans import audits, changes, gold
from civicflow.session import materialize
from civicflow.sources import bronze, lake, serving_store

# Group columns of each Gold table whose rows depend only on their own
# group's Silver rows; those tables can be refreshed group by group.
GROUP_KEYS = {
    "g1_district_performance": ("council_district",),
    "g2_complaint_distribution": ("complaint_type",),
    "g3_agency_efficiency": ("agency", "agency_name"),
    "g4_temporal_trends": ("created_date_partition",),
    "g6_sla_compliance": ("agency", "agency_name"),
    "g7_hourly_heatmap": ("created_day_of_week", "created_hour"),
    "g8_channel_mix_by_district": ("council_district",),
    "g9_hotspot_zips": ("complaint_type",),
    "g11_geo_density": ("council_district",),
}
# Tables with a citywide or clock-dependent part, rebuilt whole (each is
# one small aggregate).
WHOLE_TABLES = ("g5_bottleneck_analysis", "g10_open_backlog_aging")


def full_refresh(spark: SparkSession, pages: DataFrame, lake_root: str,
                 as_of=S.LANDING_AS_OF, publish_to: str | None = None) -> list[dict]:
    """Land ``pages`` as Bronze, clean them into Silver, build Gold and
    publish it; every stage replaces its output.  Returns one record per
    stage."""
    paths = {k: os.path.join(lake_root, k) for k in ("bronze", "silver", "quarantine", "gold",
                                                      "serving")}
    stages = []
    landed = bronze.land_records(spark, pages, paths["bronze"])
    stages.append({"stage": "bronze", "path": paths["bronze"], "rows": landed["total_records"]})
    raw = bronze.read_bronze(spark, paths["bronze"])
    silver_record = audits.refresh_silver(spark, raw, paths["silver"], as_of, paths["quarantine"])
    stages.append({"stage": "silver", "path": paths["silver"],
                   "rows": silver_record["output_record_count"]})
    silver = lake.read_silver(spark, paths["silver"])
    gold_record = audits.refresh_gold(spark, silver, paths["gold"], as_of)
    stages.append({"stage": "gold", "path": paths["gold"],
                   "rows": sum(t["rows"] for t in gold_record["tables"].values())})
    target = publish_to or paths["serving"]
    tables = {n: spark.read.parquet(t["path"]) for n, t in gold_record["tables"].items()}
    published = publish(spark, tables, target)
    stages.append({"stage": "publish", "path": target,
                   "rows": sum(t["rows"] for t in published["tables"].values())})
    return stages


def publish(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> dict:
    """Publish Gold tables to ``target`` (a folder, or a ``jdbc:`` URL) and
    write the publish manifest beside a folder target."""
    if target.startswith("jdbc:"):
        written = serving_store.publish_jdbc(tables, target)
        counts = {n: spark.read.jdbc(target, n).count() for n in written}
    else:
        written = serving_store.publish_parquet(tables, target)
        counts = {n: spark.read.parquet(w["path"]).count() for n, w in written.items()}
    record = {
        "layer": "serving",
        "source_layer": "gold",
        "database": target,
        "table_count": len(written),
        "tables": {n: {"rows": int(counts[n]), "columns": w["columns"]} for n, w in written.items()},
        "index_count": serving_store.lookup_index_count(written),
        "run_timestamp_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
    }
    if not target.startswith("jdbc:"):
        lake.write_manifest(spark, target, record)
    return record


def changed_groups(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct group keys of the rows that differ between two versions of
    the same Silver days (rows added or removed, counted with repeats)."""
    cols = list(S.SILVER_COLUMNS)
    removed = before.select(cols).exceptAll(after.select(cols))
    added = after.select(cols).exceptAll(before.select(cols))
    return removed.unionByName(added).select(*keys).distinct()


def incremental_gold_refresh(spark: SparkSession, gold_root: str, silver: DataFrame,
                             before: DataFrame, after: DataFrame,
                             as_of=S.LANDING_AS_OF) -> DataFrame:
    """Refresh the stored Gold tables after Silver changed from ``before``
    to ``after`` (old and new rows; those that both hold change nothing).

    For each table keyed by its own groups, only groups touched by a
    changed row are recomputed, from Silver rows of those groups (a
    semi-join on the small set of keys); the other stored rows are kept.
    The two tables with citywide or clock-dependent values are rebuilt
    whole.  Each new table is checkpointed before it replaces the stored
    one; the Gold manifest follows.  Returns one row per table with the groups
    recomputed.
    """
    delta = materialize(changes.differing_rows(before.select(*S.SILVER_COLUMNS), after.select(*S.SILVER_COLUMNS)))
    boards = gold.primary_board(silver)
    builders = gold.gold_builders(as_of, boards)
    report, manifest = [], lake.read_manifest(spark, gold_root)
    for name, build in builders.items():
        path = os.path.join(gold_root, name)
        if name in GROUP_KEYS:
            keys = list(GROUP_KEYS[name])
            touched = materialize(delta.select(*keys).distinct())
            fresh = build(silver.join(touched, keys, "left_semi"))
            stored = spark.read.parquet(path)
            table = stored.join(touched, keys, "left_anti").unionByName(fresh)
            groups = touched.count()
        else:
            table = build(silver)
            groups = None
        table = materialize(table)
        lake.write_sorted(table, path, gold.gold_order(name))
        rows = table.count()
        manifest["tables"][name] |= {"rows": rows, "size_kb": round(lake.size_bytes(spark, path) / 1024, 2)}
        report.append((name, groups, rows))
    manifest |= {"as_of": str(as_of), "source_silver_record_count": silver.count(),
                 "run_timestamp_utc": dt.datetime.now(dt.timezone.utc).isoformat()}
    lake.write_manifest(spark, gold_root, manifest)
    return spark.createDataFrame(report, "table_name string, groups_recomputed bigint, "
                                         "row_count bigint")


