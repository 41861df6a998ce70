"""Request history and SLA breaches against plain versions that look at every
moment at which something became known."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from civicflow import jobs
from civicflow import schema as S
from civicflow.plans import changes as C
from civicflow.plans.history import request_history
from civicflow.sources import parts
from civicflow.streaming import sla_breaches

FAR = dt.datetime(9999, 1, 1)
EARLY = dt.datetime(1, 1, 1)


def _versions(spark, root) -> dict[str, list]:
    """All cleaned versions of each request, from the raw tables."""
    pages = spark.read.parquet(f"{root}/request_pages.parquet")
    changes = spark.read.parquet(f"{root}/request_changes.parquet")
    raw = C.page_versions(pages, S.LANDING_AS_OF).unionByName(C.change_versions(changes))
    out = defaultdict(list)
    for r in C.clean_versions(raw, S.LANDING_AS_OF).collect():
        out[r.unique_key].append(r)
    return out


def _rank(r) -> tuple:
    action = r.resolution_action_updated_date
    return (action is not None, action or EARLY, r._version_source, r._version_fetched_at, r._version_change_id or -1)


def _newest(versions: list, at: dt.datetime, ties):
    known = [r for r in versions if r._version_fetched_at <= at]
    if not known:
        return None
    top = max(map(_rank, known))
    return min((r for r in known if _rank(r) == top), key=ties)


def _by_status(r) -> tuple:
    return (not r.is_closed, r.closed_date or FAR, r.status.encode())


def _by_due(r) -> tuple:
    return (r.is_closed, r.due_date or FAR, r.agency.encode())


@pytest.fixture(scope="module")
def versions(spark, odd_root):
    return _versions(spark, odd_root)


def test_history_is_the_newest_known_version_at_every_moment(spark, odd_root, versions):
    want = []
    for key, rows in versions.items():
        periods = []
        for at in sorted({r._version_fetched_at for r in rows}):
            r = _newest(rows, at, _by_status)
            row = (r._version_change_id, r.status, r.is_closed, r.closed_date)
            if not periods or periods[-1][1] != row or r._version_fetched_at == at:
                periods.append((at, row))
        want += [(key, at, after, *row) for (at, row), after in zip(periods, [p[0] for p in periods[1:]] + [None])]
    got = [tuple(r) for r in jobs.request_history(spark, odd_root).collect()]
    assert len({w[0] for w in want}) < len(want)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_history_does_not_depend_on_chunks_order_or_repeats(spark, odd_root):
    silver, changes = jobs.silver_rows(spark, odd_root), spark.read.parquet(f"{odd_root}/request_changes.parquet")
    whole = sorted(map(str, request_history(silver, changes).collect()))
    again = changes.unionByName(changes.limit(200)).orderBy("fetched_at")
    assert sorted(map(str, request_history(silver, again, chunk="year").collect())) == whole


def _breaches(versions: dict) -> list[tuple]:
    out = []
    for key, rows in versions.items():
        for due in {r.due_date for r in rows if r.due_date and S.LANDING_AS_OF <= r.due_date < C.FEED_AS_OF}:
            state = _newest(rows, due, _by_due)
            if state and not state.is_closed and state.due_date == due:
                out.append((key, due, state.agency, not _newest(rows, FAR, _by_due).is_closed))
    return sorted(out)


def test_breaches_equal_the_state_at_each_due_time(spark, odd_root, versions):
    want = _breaches(versions)
    assert len(want) > 100 and len({w[3] for w in want}) == 2
    assert sorted(map(tuple, jobs.stream_sla_breaches(spark, odd_root).collect())) == want


def test_stream_goes_on_after_a_stop(spark, small_root, scratch):
    changes = spark.read.parquet(f"{small_root}/request_changes.parquet")
    feed, result, progress = (os.path.join(scratch, n) for n in ("feed", "breaches", "progress"))
    silver = jobs.silver_rows(spark, small_root)
    for part in (changes.where("change_id % 2 = 0"), changes.where("change_id % 2 = 1"), changes.limit(20)):  # late and repeated ones
        part.coalesce(1).write.mode("append").parquet(feed)
        sla_breaches.start_sla_breaches(spark, silver, feed, result, progress).awaitTermination()
    got = sorted(map(tuple, sla_breaches.sla_breaches(spark, result).collect()))
    assert got and got == _breaches(_versions(spark, small_root))


def test_a_batch_finds_again_only_for_its_own_requests(spark, small_root, scratch):
    feed, result = f"{small_root}/request_changes.parquet", os.path.join(scratch, "breaches")
    query = sla_breaches.start_sla_breaches(spark, jobs.silver_rows(spark, small_root), feed, result, os.path.join(scratch, "progress"))
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]  # landed requests without changes take no part
    found = spark.read.parquet(*(f"{result}/{p}" for b, p in parts.current(spark, result)["parts"].items() if b == "0"))
    changed = spark.read.parquet(feed).where("unique_key is not null").select("unique_key").distinct()
    assert 0 < found.count() <= changed.count() and found.join(changed, "unique_key", "left_anti").count() == 0
