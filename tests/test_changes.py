"""The change merge: in-place upsert, idempotent reruns, incremental Gold
equal to a full rebuild, and the streaming merge surviving restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.plans import audits, changes, gold, pipeline
from civicflow.plans.silver import clean_label, clean_requests
from civicflow.sources import lake, parts
from civicflow.sources.tables import read_table
from civicflow.streaming import state_merge, windows

from helpers import rows_of


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = f"{data_dir}/odd"
    return read_table(spark, root, "request_pages"), read_table(spark, root, "request_changes")


def test_upsert_in_place_is_idempotent(spark, inputs, scratch):
    pages, feed = inputs
    path = os.path.join(scratch, "silver")
    audits.refresh_silver(spark, pages, path)
    first = changes.upsert_silver(spark, path, feed)
    after_first = rows_of(lake.read_silver(spark, path))
    expected = rows_of(changes.merge_changes(pages, feed))
    assert after_first == expected
    again = changes.upsert_silver(spark, path, feed)
    assert again["max_change_id"] == first["max_change_id"]
    assert rows_of(lake.read_silver(spark, path)) == after_first
    keys = lake.read_silver(spark, path).groupBy("unique_key").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_incremental_gold_equals_full_rebuild(spark, inputs, scratch):
    pages, feed = inputs
    path, gold_root, delta = (os.path.join(scratch, x) for x in ("silver", "gold", "delta"))
    audits.refresh_silver(spark, pages, path)
    audits.refresh_gold(spark, lake.read_silver(spark, path), gold_root, changes.FEED_AS_OF)
    changes.upsert_silver(spark, path, feed, delta_path=delta)
    merged = lake.read_silver(spark, path)
    pipeline.incremental_gold_refresh(
        spark, gold_root, merged, spark.read.parquet(os.path.join(delta, "before")),
        spark.read.parquet(os.path.join(delta, "after")), changes.FEED_AS_OF)
    for name, build in gold.gold_builders(changes.FEED_AS_OF).items():
        stored = spark.read.parquet(os.path.join(gold_root, name))
        assert rows_of(stored) == rows_of(build(merged)), name


def split_feed(spark, feed, folder, parts=4):
    """Write the change feed as several files, in feed order, so a stream
    sees it arrive in pieces."""
    ids = sorted(r[0] for r in feed.select("change_id").distinct().collect())
    cuts = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    for i in range(parts):
        part = feed.where((F.col("change_id") >= cuts[i]) & (F.col("change_id") < cuts[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i}"))
    return [os.path.join(folder, f"tmp{i}") for i in range(parts)]


def land(src_folder, dst_folder):
    """Move one written part file into the stream's landing folder."""
    os.makedirs(dst_folder, exist_ok=True)
    for name in os.listdir(src_folder):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src_folder, name),
                       os.path.join(dst_folder, os.path.basename(src_folder) + ".parquet"))


def test_stream_merge_survives_restarts(spark, inputs, scratch):
    pages, feed = inputs
    pieces = split_feed(spark, feed, scratch)
    landing = os.path.join(scratch, "landing")
    paths = state_merge.state_paths(os.path.join(scratch, "stream"))
    state_merge.init_state(pages, paths["state"], paths["counts"], buckets=8)
    for i, piece in enumerate(pieces):
        land(piece, landing)
        # A new query object each time: a stop and restart between pieces.
        q = state_merge.start_change_merge(spark, landing, paths["state"], paths["counts"],
                                           paths["checkpoint"])
        q.awaitTermination()
        if i == 1:
            # Replaying already-merged changes must not move any key back.
            q2 = state_merge.start_change_merge(
                spark, landing, paths["state"], paths["counts"],
                os.path.join(scratch, "replay-checkpoint"))
            q2.awaitTermination()
    expected = changes.merge_changes(pages, feed).select(
        *state_merge.merged_state(spark, paths["state"]).columns)
    assert rows_of(state_merge.merged_state(spark, paths["state"])) == rows_of(expected)
    backlog = rows_of(state_merge.open_backlog(spark, paths["counts"]))
    want = rows_of(changes.merge_changes(pages, feed).groupBy("agency").agg(
        F.count_if(~F.col("is_closed")).cast("long"), F.count_if("is_overdue").cast("long")))
    assert backlog == want


def test_hourly_stream_restarts_without_recounting(spark, inputs, scratch):
    _, feed = inputs
    pieces = split_feed(spark, feed, scratch, parts=3)
    landing = os.path.join(scratch, "landing")
    result, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly-ck")
    for piece in pieces:
        land(piece, landing)
        windows.start_hourly_changes(spark, landing, result, ck).awaitTermination()
    once = feed.dropDuplicates(["change_id"])
    closed = clean_label(F.col("status")) == "Closed"
    want = (once.groupBy(F.window("fetched_at", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).cast("long").alias("changes"),
                     F.count_if(closed).cast("long").alias("closures"))
                .select("w.start", "w.end", "changes", "closures"))
    assert rows_of(windows.hourly_changes(spark, result)) == rows_of(want)


def test_daily_intake_stream_skips_processed_pages(spark, inputs, scratch):
    pages, _ = inputs
    landing = os.path.join(scratch, "pages")
    names = sorted(r[0] for r in pages.select("source_page").distinct().collect())
    halves = [names[: len(names) // 2 or 1], names[len(names) // 2 or 1:]]
    result, ck = os.path.join(scratch, "intake"), os.path.join(scratch, "intake-ck")
    for i, chosen in enumerate(halves):
        part = pages.where(F.col("source_page").isin(chosen)).repartition(3)
        part.write.mode("overwrite").parquet(os.path.join(scratch, f"batch{i}"))
        for j, name in enumerate(sorted(os.listdir(os.path.join(scratch, f"batch{i}")))):
            if name.endswith(".parquet"):
                os.makedirs(landing, exist_ok=True)
                os.replace(os.path.join(scratch, f"batch{i}", name),
                           os.path.join(landing, f"b{i}-{j}.parquet"))
        windows.start_daily_intake(spark, landing, result, ck).awaitTermination()
    silver = clean_requests(pages)
    want = silver.groupBy(S.PARTITION_COLUMN, "agency").agg(
        F.count(F.lit(1)).cast("long"), F.count_if("is_closed").cast("long"))
    assert rows_of(windows.daily_intake(spark, result)) == rows_of(want)


def test_intake_of_a_page_writes_one_part_and_counts_once(spark, inputs, scratch):
    pages, _ = inputs
    landing, result = os.path.join(scratch, "pages"), os.path.join(scratch, "intake")
    pages.repartition(2).write.parquet(landing)
    query = windows.start_daily_intake(spark, landing, result, os.path.join(scratch, "ck"))
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress] == [0, 1]
    assert not any(p["stateOperators"] for p in query.recentProgress)
    assert len(parts.current(spark, result)["parts"]) == 1
    before = rows_of(windows.daily_intake(spark, result))
    windows.DailyIntake(result)(clean_requests(pages), 1)  # runs again after a stop
    assert rows_of(windows.daily_intake(spark, result)) == before


def test_backlog_spreads_counts_and_not_versions_over_days(spark, inputs):
    plan = changes.agency_daily_backlog(*inputs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan
    assert "Generate" not in plan[plan.index("unique_key"):]


def test_delta_holds_changed_requests_only(spark, inputs, scratch):
    pages, feed = inputs
    path, delta = os.path.join(scratch, "silver"), os.path.join(scratch, "delta")
    audits.refresh_silver(spark, pages, path)
    changes.upsert_silver(spark, path, feed)
    # A made-up later state of one request.
    one = (feed.join(lake.read_silver(spark, path).select("unique_key"), "unique_key", "left_semi").select(*feed.columns).limit(1)
               .withColumns({"change_id": F.lit(1 << 40), "created_date": F.lit("2026-04-05T00:00:00"),
                             "resolution_action_updated_date": F.lit("2030-01-01T00:00:00")}))
    record = changes.upsert_silver(spark, path, one, delta_path=delta)
    assert [spark.read.parquet(os.path.join(delta, n)).count() for n in ("before", "after")] == [1, 1]
    assert all(r["passed"] for r in audits.check_silver(lake.read_silver(spark, path), record).collect())


def test_late_changes_chunking_is_exact(spark, inputs):
    _, feed = inputs
    whole = rows_of(changes.late_changes(feed, chunk=1 << 40))
    assert rows_of(changes.late_changes(feed, chunk=7)) == whole
    assert rows_of(changes.late_changes(feed, chunk=1)) == whole


def test_reopened_chunking_is_exact(spark, inputs):
    pages, feed = inputs
    whole = rows_of(changes.reopened_requests(pages, feed, chunk_micros=1 << 62))
    assert whole
    assert rows_of(changes.reopened_requests(pages, feed, chunk_micros=1)) == whole
    assert rows_of(changes.reopened_requests(pages, feed, chunk_micros=3_600_000_000)) == whole


def test_stopped_merge_leaves_silver_and_reruns(spark, inputs, scratch, monkeypatch):
    pages, feed = inputs
    path = os.path.join(scratch, "silver")
    audits.refresh_silver(spark, pages, path)
    before = rows_of(lake.read_silver(spark, path))
    with monkeypatch.context() as stopped:
        stopped.setattr(parts, "commit", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            changes.upsert_silver(spark, path, feed)
    assert rows_of(lake.read_silver(spark, path)) == before
    record = changes.upsert_silver(spark, path, feed)
    merged = lake.read_silver(spark, path)
    assert rows_of(merged) == rows_of(changes.merge_changes(pages, feed))
    assert all(r["passed"] for r in audits.check_silver(merged, record).collect())


def test_stale_change_writes_no_day(spark, inputs, scratch):
    pages, feed = inputs
    path = os.path.join(scratch, "silver")
    audits.refresh_silver(spark, pages, path)
    changes.upsert_silver(spark, path, feed)
    files = parts.current(spark, path)["parts"]
    # A made-up late delivery: an old state of a request under a new feed position.
    acted = lake.read_silver(spark, path).where("resolution_action_updated_date > '2002-01-01'").select("unique_key")
    late = (feed.join(acted, "unique_key", "left_semi").select(*feed.columns).limit(1)
                .withColumn("change_id", F.lit(1 << 40))
                .withColumn("resolution_action_updated_date", F.lit("2001-01-01T00:00:00")))
    assert changes.upsert_silver(spark, path, late)["days_rewritten"] == 0
    assert parts.current(spark, path)["parts"] == files
