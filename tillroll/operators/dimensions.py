"""The five dimensions of the star schema.

Each dimension is one aggregation over a raw table (partial aggregation on the
map side, so a hot customer or product collapses to one row per task before the
shuffle), followed by derived attributes and a surrogate key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    CITIES,
    CUSTOMER_SEGMENTS,
    PAYMENT_TERMS,
    STORE_REGIONS,
    STORE_TYPES,
    SUPPLIER_COUNTRIES,
    as_datetime,
    as_of_lit,
    date_key,
    mean_money,
    ntz_lit,
    pick,
    week_of_year,
)
from tillroll.operators.cleanse import valid_orders
from tillroll.operators.keys import with_surrogate_key

# Calendar length: the marts that join the calendar see only these days.
CALENDAR_DAYS = 730

# Category -> subcategory of the product dimension; anything else is "General".
SUBCATEGORIES = {
    "Electronics": "Computers",
    "Accessories": "Peripherals",
    "Storage": "Data Storage",
    "Networking": "Infrastructure",
}

# Far-future end of validity for the current version of a customer.
OPEN_END = dt.datetime(9999, 12, 31)


def dim_date(spark: SparkSession, as_of: dt.datetime | str, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``as_of - (days - 1)`` to ``as_of``, with calendar attributes.

    ``day_of_week`` is 1 for Sunday; ``week_of_year`` starts week 1 on 1 January
    and a new week each Sunday.
    """
    last = as_datetime(as_of).date()
    d = F.date_sub(F.lit(last), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            week_of_year("full_date").alias("week_of_year"),
            F.dayofmonth("full_date").alias("day_of_month"),
            F.dayofweek("full_date").alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        )
    )


def dim_customer(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per customer with a valid order; ``first_order_date`` is its earliest valid order."""
    firsts = valid_orders(orders, as_of).groupBy("customer_id").agg(F.min("order_date").alias("first_ts"))
    dim = firsts.select(
        "customer_id",
        F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_name"),
        pick("customer_id", CITIES).alias("city"),
        F.lit("GB").alias("country"),
        pick("customer_id", CUSTOMER_SEGMENTS).alias("customer_segment"),
        F.to_date("first_ts").alias("first_order_date"),
        as_of_lit(as_of).alias("valid_from"),
        ntz_lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return with_surrogate_key(dim, "customer_key", "customer_id", tie_breakers=[])


def subcategory(category) -> F.Column:
    expr = F.lit("General")
    for cat, sub in reversed(list(SUBCATEGORIES.items())):
        expr = F.when(category == cat, F.lit(sub)).otherwise(expr)
    return expr


def dim_product(lines: DataFrame) -> DataFrame:
    """One row per product on lines with positive quantity (a NULL product forms its own row).

    Name and category are the greatest values by binary order, taken separately;
    ``list_price`` is the unweighted mean unit price rounded to cents.
    """
    agg = (
        lines.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.max("category").alias("category"),
            F.sum("unit_price").alias("__price_sum"),
            F.count("unit_price").alias("__price_n"),
        )
    )
    dim = agg.select(
        "product_id",
        "product_name",
        "category",
        subcategory(F.col("category")).alias("subcategory"),
        F.lit("BrandX").alias("brand"),
        mean_money("__price_sum", "__price_n").alias("list_price"),
        F.lit(True).alias("is_active"),
    )
    return with_surrogate_key(dim, "product_key", "product_id", tie_breakers=[])


def dim_supplier(purchases: DataFrame) -> DataFrame:
    """One row per non-NULL supplier in the raw purchases, valid purchases or not."""
    agg = (
        purchases.filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.max("supplier_name").alias("supplier_name"))
    )
    dim = agg.select(
        "supplier_id",
        "supplier_name",
        pick("supplier_id", SUPPLIER_COUNTRIES).alias("country"),
        pick("supplier_id", PAYMENT_TERMS).alias("payment_terms"),
        F.lit(True).alias("is_active"),
    )
    return with_surrogate_key(dim, "supplier_key", "supplier_id", tie_breakers=[])


def dim_store(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per non-NULL store named on any order or sales line; purchases are not consulted."""
    ids = (
        orders.select("store_id")
        .unionByName(lines.select("store_id"))
        .filter(F.col("store_id").isNotNull())
        .distinct()
    )
    dim = ids.select(
        "store_id",
        F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"),
        pick("store_id", CITIES).alias("city"),
        pick("store_id", STORE_REGIONS).alias("region"),
        F.lit("GB").alias("country"),
        pick("store_id", STORE_TYPES).alias("store_type"),
    )
    return with_surrogate_key(dim, "store_key", "store_id", tie_breakers=[])
