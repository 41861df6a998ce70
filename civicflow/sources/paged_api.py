"""A Spark data source for the remote request API, read in ordered pages.

The scan window ``[cutoff, end)`` is split into half-open time slices, one
input partition each, so slices are fetched in parallel on executors while
each slice is paged in the source's stable order (creation time, then key)
with ``$limit``/``$offset``.  A slice ends at the first short or empty
page.  Transient failures (429, 5xx gateway errors, timeouts and network
errors) are retried with exponential backoff; any other client error fails
at once.  Records are returned untouched, one JSON text per row.

The transport is pluggable: the default speaks HTTP with an app token read
from an environment variable on the executor (never from a plan option);
``transport`` may name another ``module:function`` with the same signature.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan,
    LessThanOrEqual,
)

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})
ORDER = "created_date, unique_key"
SCAN_SCHEMA = ("slice_index int, slice_start string, page_index int, page_offset bigint, "
               "created_date string, record string")


class SourceError(RuntimeError):
    """The source refused a request, or kept failing after every retry."""


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body).  Network
    failures and timeouts raise ``OSError``."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def resolve_transport(spec: str | None) -> Callable:
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch_page(transport: Callable, url: str, params: dict, headers: dict, *,
               attempts: int = 3, backoff: float = 1.0, timeout: float = 60.0,
               sleep: Callable[[float], None] = time.sleep) -> list:
    """One page of records, retrying transient failures: waits of
    ``backoff``, 2x and 4x between attempts."""
    last = "no attempt made"
    for attempt in range(attempts):
        try:
            status, body = transport(url, params, headers, timeout)
        except (OSError, TimeoutError) as err:
            status, body, last = None, "", f"network error: {err}"
        else:
            if status == 200:
                return json.loads(body)
            last = f"HTTP {status}"
            if status not in RETRY_STATUSES:
                raise SourceError(f"request refused with {last}: {body[:200]}")
        if attempt + 1 < attempts:
            sleep(backoff * (2 ** attempt))
    raise SourceError(f"page failed after {attempts} attempts: {last}")


def time_slices(start: dt.datetime, end: dt.datetime, slices: int) -> list[tuple[str, str]]:
    """``slices`` half-open ISO intervals covering ``[start, end)``."""
    step = (end - start) / max(1, slices)
    edges = [start + step * i for i in range(slices)] + [end]
    fmt = "%Y-%m-%dT%H:%M:%S.%f"
    return [(edges[i].strftime(fmt)[:-3], edges[i + 1].strftime(fmt)[:-3]) for i in range(slices)]


class SlicePartition(InputPartition):
    def __init__(self, index: int, start: str, end: str):
        super().__init__(index)
        self.index, self.start, self.end = index, start, end


class PagedRequestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.start = dt.datetime.fromisoformat(self.options.get("cutoff", "2026-04-01T00:00:00"))
        self.end = dt.datetime.fromisoformat(self.options["end"])

    def pushFilters(self, filters):
        """Narrow the scan window with bounds on ``created_date``, so the
        source filters (``$where``) instead of Spark.  ``>=`` and ``<`` are
        exactly the window's own bounds and are taken over; ``>`` and
        ``<=`` narrow it too but stay for Spark to apply."""
        for f in filters:
            bound = None
            value = getattr(f, "value", None)
            if getattr(f, "attribute", None) == ("created_date",) and isinstance(value, str):
                try:
                    bound = dt.datetime.fromisoformat(value.replace(" ", "T"))
                except ValueError:
                    bound = None
            if bound is None:
                yield f
            elif isinstance(f, (GreaterThanOrEqual, GreaterThan)):
                self.start = max(self.start, bound)
                if isinstance(f, GreaterThan):
                    yield f
            elif isinstance(f, (LessThan, LessThanOrEqual)):
                # The window ends on a whole millisecond, the source's unit.
                rest = bound.microsecond % 1000
                if isinstance(f, LessThan) and not rest:
                    self.end = min(self.end, bound)
                else:
                    self.end = min(self.end, bound + dt.timedelta(microseconds=1000 - rest))
                    yield f
            else:
                yield f

    def partitions(self):
        if self.end <= self.start:
            return [SlicePartition(0, self.start.isoformat(), self.start.isoformat())]
        slices = int(self.options.get("slices", "1"))
        return [SlicePartition(i, a, b)
                for i, (a, b) in enumerate(time_slices(self.start, self.end, slices))]

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        o = self.options
        transport = resolve_transport(o.get("transport"))
        size = int(o.get("page_size", "50000"))
        headers = {"Accept": "application/json"}
        token = os.environ.get(o.get("token_env", "APP_TOKEN"))
        if token:
            headers["X-App-Token"] = token
        if partition.start >= partition.end:
            return
        where = f"created_date >= '{partition.start}' AND created_date < '{partition.end}'"
        offset, page = 0, 0
        while True:
            params = {"$where": where, "$order": ORDER, "$limit": size, "$offset": offset}
            records = fetch_page(transport, o.get("url", ""), params, headers,
                                 attempts=int(o.get("attempts", "3")),
                                 backoff=float(o.get("backoff", "1.0")),
                                 timeout=float(o.get("timeout", "60")))
            for record in records:
                yield (partition.index, partition.start, page, offset,
                       record.get("created_date"), json.dumps(record, ensure_ascii=False))
            if len(records) < size:
                return
            offset += size
            page += 1


class PagedRequestSource(DataSource):
    """``spark.read.format("paged_requests")``: options ``url``, ``end``,
    ``cutoff``, ``slices``, ``page_size``, ``attempts``, ``backoff``,
    ``timeout``, ``token_env`` and ``transport``."""

    @classmethod
    def name(cls) -> str:
        return "paged_requests"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema) -> PagedRequestReader:
        return PagedRequestReader(self.options)


def scan(spark, url: str, end: dt.datetime, cutoff: dt.datetime, slices: int = 1,
         **options):
    """The paged scan as a DataFrame of untouched JSON records."""
    from civicflow.session import ship_library
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedRequestSource)
    reader = spark.read.format(PagedRequestSource.name()).option("url", url) \
        .option("end", end.isoformat()).option("cutoff", cutoff.isoformat()) \
        .option("slices", str(slices))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
