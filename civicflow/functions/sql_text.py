"""DuckDB SQL fragments that state the same rules as the Spark expressions.

They build the reference SQL kept beside each query, which tests run in
DuckDB over the same tables to check the Spark plans.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace defines it.
WS_CLASS = (r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
ISO_TS = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)"
INTEGRAL = r"[+-]?\d+(\.0*)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def parse_ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_TS}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


def parse_decimal(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def parse_integral(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{INTEGRAL}') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?\\d+)', 1) AS INTEGER) END)")


def micros(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a}))"


def floor_div(n: str, d: str) -> str:
    return f"CAST(floor(CAST({n} AS HUGEINT) / CAST({d} AS HUGEINT)) AS BIGINT)"


def round_scaled(num: str, den: str, places: int) -> str:
    """num/den * 10^places rounded half to even, for den > 0."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** places})"
    d = f"NULLIF(CAST({den} AS HUGEINT), 0)"
    r = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {r}) // {d})"
    return (f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} < {d} THEN {q} "
            f"ELSE {q} + ({q} % 2) END)")


def round_ratio(num: str, den: str, places: int) -> str:
    return f"(CAST({round_scaled(num, den, places)} AS DOUBLE) / {float(10 ** places)})"
