"""Every query with reference SQL is compared, row for row, with DuckDB
running that SQL over the same tables: the smallest scale and the odd copy
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import math

import pytest

from civicflow import jobs
from civicflow.plans import analytics, audits, changes, gold, requests_log, serving, silver

from conftest import duck_for
from helpers import duck_rows, norm, rows_of

REFERENCE_SQL = {
    **{name: gold.GOLD_SQL[name] for name in gold.GOLD_SQL},
    **serving.SERVING_SQL,
    **changes.CHANGES_SQL,
    **changes.STREAM_SQL,
    **analytics.ANALYTICS_SQL,
    **audits.AUDITS_SQL,
    **requests_log.REQUESTS_SQL,
    "silver_refresh": silver.SILVER_REFRESH_SQL,
}


def _same(a, b) -> bool:
    """Equal, where sums of doubles may differ by the order of addition."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, root_name, name):
    root = f"{data_dir}/{root_name}"
    job = getattr(jobs, name)
    df = job(spark, root)
    rel = duck_for(root).sql(REFERENCE_SQL[name])
    assert df.columns == rel.columns
    got, want = (sorted(rows, key=lambda r: repr(norm(r, 6))) for rows in (rows_of(df, 15), duck_rows(rel, 15)))
    assert _same(tuple(got), tuple(want))
