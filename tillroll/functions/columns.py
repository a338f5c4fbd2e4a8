"""Column expressions shared by every layer of the warehouse.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
the expressions stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Order statuses that the order validity rule accepts.
ORDER_STATUSES = ("PENDING", "PROCESSING", "SHIPPED", "DELIVERED")
# Purchase statuses that the purchase validity rule accepts.
PURCHASE_STATUSES = ("ORDERED", "IN_TRANSIT", "DELIVERED", "CANCELLED")

# Lists that derived dimension attributes are picked from by a hash of the natural key.
CITIES = (
    "London", "Manchester", "Birmingham", "Leeds", "Glasgow",
    "Liverpool", "Bristol", "Sheffield", "Edinburgh", "Cardiff",
)
CUSTOMER_SEGMENTS = ("Premium", "Standard", "Basic")
SUPPLIER_COUNTRIES = ("GB", "DE", "FR", "US")
PAYMENT_TERMS = ("Net30", "Net60", "Net90")
STORE_REGIONS = ("North", "South", "East", "West")
STORE_TYPES = ("Flagship", "Standard")


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: dt.datetime | str) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal (one clock per run).

    Built from text, so neither the Python process's nor the session's time
    zone can shift the wall-clock value.
    """
    return ntz_lit(as_datetime(as_of))


def ntz_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the given wall-clock value."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_datetime(as_of: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def hash32(c: ColumnOrName) -> Column:
    """Engine-independent 32-bit hash: the first 8 hex digits of ``md5`` as a bigint.

    DuckDB computes the same value with ``('0x' || substr(md5(x), 1, 8))::BIGINT``,
    which lets SQL tests reproduce derived attributes and surrogate keys.
    NULL in, NULL out.
    """
    return F.conv(F.substring(F.md5(col(c).cast("string")), 1, 8), 16, 10).cast("bigint")


def pick(c: ColumnOrName, values: Sequence[str]) -> Column:
    """``values[hash32(c) mod len(values)]``: a stable attribute that depends on ``c`` alone."""
    idx = F.pmod(hash32(c), F.lit(len(values))) + F.lit(1)
    return F.try_element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def date_key(ts: ColumnOrName) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp; NULL stays NULL."""
    c = col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def week_of_year(d: ColumnOrName) -> Column:
    """Week number with week 1 starting on 1 January and each new week on a Sunday.

    Not ISO: ``(day of year + weekday of 1 January - 2) div 7 + 1``, reaching 54.
    """
    c = col(d)
    jan1 = F.trunc(c, "year")
    return (F.floor((F.dayofyear(c) + F.dayofweek(jan1) - F.lit(2)) / F.lit(7)) + F.lit(1)).cast("int")


def _sign(c: Column) -> Column:
    return F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))


def _pow10(k: int) -> Column:
    return F.lit(Decimal(10) ** k)


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative integral decimals, exact (no decimal rounding)."""
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def round_ratio(num: ColumnOrName, den: ColumnOrName, places: int, num_scale: int = 0,
                den_scale: int = 0, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, computed exactly.

    ``num`` and ``den`` are integers or decimals with at most ``num_scale`` /
    ``den_scale`` fractional digits. Both are scaled to integers and divided with
    integer arithmetic, so no intermediate rounding happens (Spark's decimal
    division rounds to six places first, which can flip a half-cent). A zero or
    NULL ``den`` gives NULL. Returns ``decimal(precision, places)``.
    """
    n = (col(num) * _pow10(num_scale)).cast("decimal(38,0)")
    d = (col(den) * _pow10(den_scale)).cast("decimal(38,0)")
    shift = places + den_scale - num_scale
    if shift >= 0:
        n = (n * _pow10(shift)).cast("decimal(38,0)")
    else:
        d = (d * _pow10(-shift)).cast("decimal(38,0)")
    d = F.when(d != 0, d)
    q = _sign(n) * _sign(d) * _int_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return (q.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal({precision},{places})")


def mean_money(total: ColumnOrName, count: ColumnOrName, precision: int = 18) -> Column:
    """Mean of money values (scale 2) from their exact sum and count, rounded to cents."""
    return round_ratio(total, count, 2, num_scale=2, den_scale=0, precision=precision)


def money(c: ColumnOrName) -> Column:
    return col(c).cast("decimal(18,2)")


def line_net_amount() -> Column:
    """``round(quantity x unit_price x (1 - discount_pct/100), 2)`` of a sales line, exact; NULL in, NULL out."""
    exact = F.col("quantity") * F.col("unit_price") * (F.lit(100) - F.col("discount_pct"))
    return round_ratio(exact, F.lit(100), 2, num_scale=4)


def purchase_total_cost() -> Column:
    """``quantity x unit_cost`` of a purchase; exact, since the product already has two places."""
    return (F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)")
