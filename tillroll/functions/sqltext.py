"""DuckDB spellings of the column functions, for the SQL that states expected rows in tests.

Each helper returns SQL text that computes in DuckDB what the like-named Spark
expression computes, so SQL statements can give exact expected rows,
derived attributes and surrogate keys included.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from tillroll.operators.keys import DEFAULT_BUCKETS


def h32(expr: str) -> str:
    """``hash32``: first 8 hex digits of md5 as a bigint."""
    return f"(('0x' || substr(md5(CAST({expr} AS VARCHAR)), 1, 8))::BIGINT)"


def pick(expr: str, values: Sequence[str]) -> str:
    items = ", ".join("'" + v + "'" for v in values)
    return f"list_value({items})[{h32(expr)} % {len(values)} + 1]"


def date_key(expr: str) -> str:
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)"


def surrogate_key(natural_key: str, tie_breakers: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                  spread: Sequence[str] = ()) -> str:
    """``with_surrogate_key``: row number over (bucket, natural key, tie breakers), NULLs first."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in [natural_key, *tie_breakers])
    hashed = f"concat_ws('|', {', '.join([natural_key, *spread])})" if spread else natural_key
    return f"row_number() OVER (ORDER BY coalesce({h32(hashed)} % {buckets}, 0), {order})"


def round_ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
                precision: int = 18) -> str:
    """``round_ratio``: exact ``num / den`` rounded half away from zero, NULL when ``den`` is 0."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    shift = places + den_scale - num_scale
    if shift >= 0:
        n = f"({n} * {10 ** shift})"
    else:
        d = f"({d} * {10 ** -shift})"
    d = f"NULLIF({d}, 0)"
    sign = f"(CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * (CASE WHEN {d} < 0 THEN -1 ELSE 1 END)"
    q = f"({sign} * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST('{Decimal(1).scaleb(-places)}' AS DECIMAL({places + 1},{places}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places}))"


def mean_money(total: str, count: str, precision: int = 18) -> str:
    return round_ratio(total, count, 2, num_scale=2, den_scale=0, precision=precision)
