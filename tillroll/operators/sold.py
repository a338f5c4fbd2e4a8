"""The sales fact's rows straight from the raw tables, for reports that need no surrogate keys.

Building the star schema only to count its rows would read and shuffle the raw
tables several times. Here each raw table is read once, and only the columns in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_datetime, ntz_lit
from tillroll.operators.cleanse import valid_orders, valid_purchases, valid_sales
from tillroll.operators.dimensions import CALENDAR_DAYS


def within_calendar(time: str, as_of: dt.datetime | str, days: int = CALENDAR_DAYS) -> Column:
    """Whether a time falls on one of the ``days`` days ending on the load date; a plain range, so scans can use it."""
    after = dt.datetime.combine(as_datetime(as_of).date(), dt.time()) + dt.timedelta(days=1)
    return (F.col(time) >= ntz_lit(after - dt.timedelta(days=days))) & (F.col(time) < ntz_lit(after))


def stored_orders(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The orders that reach the order fact: valid ones with a store, one row per copy."""
    return valid_orders(orders, as_of).filter(F.col("store_id").isNotNull())


def sold_lines(lines: DataFrame, orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The lines that reach the sales fact, each with ``copies``, the number of rows that it has there.

    A line has one row for each copy of its order. Orders are counted per order_id before
    the join, so a line never multiplies and a very frequent order_id can be split.
    """
    copies = stored_orders(orders, as_of).groupBy("order_id").agg(F.count("*").alias("copies"))
    sellable = valid_sales(lines).filter(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
    return sellable.join(copies, "order_id")


def received_purchases(purchases: DataFrame) -> DataFrame:
    """Valid purchases that brought goods in: delivered at a known time, with a quantity above zero and a product."""
    return valid_purchases(purchases).filter(
        "purchase_status = 'DELIVERED' AND quantity > 0 AND actual_delivery IS NOT NULL AND product_id IS NOT NULL")
