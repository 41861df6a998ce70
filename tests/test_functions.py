"""Column expressions: whitespace, guarded parsing, exact rounding, bins."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow.functions import (
    parse_decimal, parse_integral, parse_iso_timestamp, right_closed_bins, round_ratio, strip,
)


def one(spark, value, fn, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(fn(F.col("v"))).first()[0]


def test_strip_matches_python(spark):
    samples = [" a ", "\ta\n", " Noise ", "\x1ctext\x1f", " x　", "", None,
               "in side", "​zero-width"]
    got = [one(spark, s, strip) for s in samples]
    assert got == [None if s is None else s.strip() for s in samples]


def test_parse_timestamps(spark):
    cases = {
        "2026-04-01T08:00:00.123": dt.datetime(2026, 4, 1, 8, 0, 0, 123000),
        "2026-04-01 08:00:00": dt.datetime(2026, 4, 1, 8),
        "2026-04-01T08:00:00": dt.datetime(2026, 4, 1, 8),
        "2026-02-30T10:00:00": None, "2026": None, "04/12/2026 10:15:00 AM": None,
        "N/A": None, "": None, "not-a-date": None, "2026-04-01T25:00:00": None,
    }
    for text, expected in cases.items():
        assert one(spark, text, parse_iso_timestamp) == expected, text


def test_parse_numbers(spark):
    assert [one(spark, v, parse_decimal) for v in ["41.5", "-72.25", "0", "NaN", "UNKNOWN", "1d", " 3.5 "]] \
        == [41.5, -72.25, 0.0, None, None, None, 3.5]
    assert [one(spark, v, parse_integral) for v in ["07", "7.0", "7.5", "N/A", "51", None, "1e3"]] \
        == [7, 7, None, None, 51, None, None]


def test_bins_are_right_closed(spark):
    edges = ((1.0, "<1h"), (24.0, "1-24h"), (168.0, "1-7d"))
    fn = lambda c: right_closed_bins(c, edges, ">7d", "unresolved")
    got = [one(spark, v, fn, "double") for v in [0.5, 1.0, 1.0001, 24.0, 168.0, 168.01, None]]
    assert got == ["<1h", "<1h", "1-24h", "1-24h", "1-7d", ">7d", "unresolved"]


def exact(num: int, den: int, places: int) -> float:
    """num / den rounded half to even at ``places``, in exact decimals."""
    scaled = Decimal(num * 10 ** places) / Decimal(den)
    return float(scaled.to_integral_value(ROUND_HALF_EVEN) / Decimal(10 ** places))


def test_round_ratio_ties_go_to_even(spark):
    rows = [(1, 8), (3, 8), (5, 8), (1, 20000), (3, 20000), (2, 3), (0, 5)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()][:3]
    assert got == [0.12, 0.38, 0.62]
    got4 = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 4)).collect()]
    assert got4[3:] == [0.0, 0.0002, 0.6667, 0.0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 15), st.integers(1, 10 ** 9)), min_size=1,
                max_size=20), st.integers(0, 4))
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    rounded = round_ratio(F.col("n"), F.col("d"), places, wide=True)
    got = [r[0] for r in df.select(rounded).collect()]
    assert got == [exact(n, d, places) for n, d in pairs]
