"""The three facts of the star schema.

Facts are cleansed raw rows with dimension keys attached by equi-joins
(``operators.joins.lookup``). A dimension whose row count the caller knows to
be small is broadcast; otherwise adaptive execution decides from measured
sizes, and large dimensions (customers, products) stay sort-merge joins whose
hot keys adaptive skew handling splits. Surrogate keys are assigned last, so
they are dense over the final rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_lit, date_key
from tillroll.operators.cleanse import valid_orders, valid_purchases, valid_sales
from tillroll.operators.joins import lookup
from tillroll.operators.keys import details_of_repeated, with_surrogate_key

# Raw columns that order rows sharing an identifier when keys are assigned.
ORDER_TIE_BREAKERS = [
    "customer_id", "order_date", "order_status", "payment_method", "total_amount", "currency",
    "store_id", "channel", "source_system", "ingested_at",
]
SALE_TIE_BREAKERS = [
    "order_key", "order_id", "product_id", "product_name", "category", "quantity", "unit_price",
    "discount_pct", "net_amount", "sale_date", "store_id", "region", "ingested_at",
]
PURCHASE_TIE_BREAKERS = [
    "supplier_id", "supplier_name", "product_id", "product_name", "quantity", "unit_cost",
    "total_cost", "purchase_date", "expected_delivery", "actual_delivery", "purchase_status",
    "store_id", "ingested_at",
]
# Text columns that deal rows with the same identifier over several key buckets.
ORDER_SPREAD = ["customer_id", "order_status"]
SALE_SPREAD = ["order_id", "product_id"]
PURCHASE_SPREAD = ["supplier_id", "product_id"]


def line_counts(lines: DataFrame) -> DataFrame:
    """Raw lines per order_id, invalid lines and repeats included (one row per id after partial aggregation)."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("item_count"))


def fact_orders(orders: DataFrame, lines: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                as_of: dt.datetime | str, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Valid orders with a store, keyed to their customer and store, with the raw line count.

    Repeated orders give one row each. ``order_date_key`` is computed from the
    date, also for dates outside the calendar. ``dim_rows`` gives known
    dimension sizes, which let small dimensions be broadcast.
    """
    n = dim_rows or {}
    valid = details_of_repeated(valid_orders(orders, as_of).filter(F.col("store_id").isNotNull()), "order_id",
                                ["currency", "source_system", "ingested_at"], ["order_date"])
    joined = valid.join(line_counts(lines), "order_id", "left")
    joined = lookup(joined, dim_customer, "customer_id", ["customer_key"], n.get("dim_customer"))
    joined = lookup(joined, dim_store, "store_id", ["store_key"], n.get("dim_store"))
    keyed = with_surrogate_key(
        joined.select("order_id", *ORDER_TIE_BREAKERS, "customer_key", "store_key", "item_count"),
        "order_key", "order_id", tie_breakers=ORDER_TIE_BREAKERS, spread=ORDER_SPREAD,
        keep=["order_id", "customer_key", "customer_id", "store_key", "store_id", "order_date", "order_status", "payment_method",
              "channel", "total_amount", "item_count"],
    )
    return keyed.select(
        "order_key", "order_id", "customer_key", "customer_id", "store_key", "store_id",
        date_key("order_date").alias("order_date_key"),
        "order_status", "payment_method", "channel", "total_amount",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        as_of_lit(as_of).alias("loaded_at"),
    )


def fact_sales(lines: DataFrame, fact_orders_df: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
               as_of: dt.datetime | str, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Valid lines paired with each order-fact row of their order_id, keyed to product and line store.

    A line of an order that is present twice appears twice, with different
    ``order_key``. Lines without a known product or store are dropped.
    """
    n = dim_rows or {}
    sales = details_of_repeated(valid_sales(lines), "sale_id", ["product_name", "category", "region", "ingested_at"], ["sale_date"])
    joined = sales.join(fact_orders_df.select("order_id", "order_key"), "order_id")
    joined = lookup(joined, dim_product, "product_id", ["product_key"], n.get("dim_product"))
    joined = lookup(joined, dim_store, "store_id", ["store_key"], n.get("dim_store"))
    keyed = with_surrogate_key(
        joined.select("sale_id", *SALE_TIE_BREAKERS, "product_key", "store_key"),
        "sale_key", "sale_id", tie_breakers=SALE_TIE_BREAKERS, spread=SALE_SPREAD,
        keep=["sale_id", "order_key", "order_id", "product_key", "product_id", "store_key", "store_id", "sale_date", "quantity",
              "unit_price", "discount_pct", "net_amount"],
    )
    return keyed.select(
        "sale_key", "sale_id", "order_key", "order_id", "product_key", "product_id", "store_key", "store_id",
        date_key("sale_date").alias("sale_date_key"),
        "quantity", "unit_price", "discount_pct", "net_amount",
        as_of_lit(as_of).alias("loaded_at"),
    )


def fact_purchases(purchases: DataFrame, dim_supplier: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                   as_of: dt.datetime | str, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Valid purchases with supplier, product and store keys and delivery time in calendar days.

    Purchases of never-sold products or of stores seen only on purchases drop out
    of the inner joins. ``delivery_days`` counts midnights from purchase to
    delivery; it may be negative, and is NULL when either time is NULL.
    """
    n = dim_rows or {}
    valid = details_of_repeated(valid_purchases(purchases), "purchase_id", ["supplier_name", "product_name", "expected_delivery", "ingested_at"],
                                ["purchase_date", "actual_delivery"])
    joined = lookup(valid, dim_supplier, "supplier_id", ["supplier_key"], n.get("dim_supplier"))
    joined = lookup(joined, dim_product, "product_id", ["product_key"], n.get("dim_product"))
    joined = lookup(joined, dim_store, "store_id", ["store_key"], n.get("dim_store"))
    keyed = with_surrogate_key(
        joined.select("purchase_id", *PURCHASE_TIE_BREAKERS, "supplier_key", "product_key", "store_key"),
        "purchase_key", "purchase_id", tie_breakers=PURCHASE_TIE_BREAKERS, spread=PURCHASE_SPREAD,
        keep=["purchase_id", "supplier_key", "supplier_id", "product_key", "product_id", "store_key", "store_id", "purchase_date",
              "actual_delivery", "quantity", "unit_cost", "total_cost", "purchase_status"],
    )
    return keyed.select(
        "purchase_key", "purchase_id", "supplier_key", "supplier_id", "product_key", "product_id",
        "store_key", "store_id",
        date_key("purchase_date").alias("purchase_date_key"),
        "quantity", "unit_cost", "total_cost", "purchase_status",
        F.datediff(F.to_date("actual_delivery"), F.to_date("purchase_date")).cast("int").alias("delivery_days"),
        as_of_lit(as_of).alias("loaded_at"),
    )
