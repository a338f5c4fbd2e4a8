"""Cleansing: which raw rows may enter the star schema, and why the others may not.

The raw layer is never modified. A cleansed table is a filter of its raw table
(``valid_*``); the matching quarantine keeps the rejected rows with every reason
that applies, so the two together account for each raw row once. A NULL in a
tested column rejects the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ORDER_STATUSES, PURCHASE_STATUSES, as_of_lit
from tillroll.operators.star_sql import star_query


def _ok(c: Column) -> Column:
    """NULL-safe truth: a NULL predicate counts as failed."""
    return F.coalesce(c, F.lit(False))


def order_is_valid(as_of: dt.datetime | str) -> Column:
    return (
        F.col("customer_id").isNotNull()
        & (F.col("total_amount") >= 0)
        & (F.col("order_date") <= as_of_lit(as_of))
        & F.col("order_status").isin(*ORDER_STATUSES)
    )


def sale_is_valid() -> Column:
    return (F.col("quantity") > 0) & (F.col("net_amount") >= 0)


def purchase_is_valid() -> Column:
    return (
        (F.col("total_cost") >= 0)
        & F.col("supplier_id").isNotNull()
        & F.col("purchase_status").isin(*PURCHASE_STATUSES)
    )


def cleanse(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``df`` that satisfy ``predicate``; NULL counts as not satisfied.

    The predicate goes to ``filter`` as it is (a filter already drops NULL), so
    its conjuncts reach the Parquet scan as pushed filters.
    """
    return df.filter(predicate)


def valid_orders(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Orders with a customer, a non-negative amount, a date not after ``as_of`` and an allowed status."""
    return cleanse(orders, order_is_valid(as_of))


def valid_sales(lines: DataFrame) -> DataFrame:
    """Sales lines with positive quantity and non-negative net amount."""
    return cleanse(lines, sale_is_valid())


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with a supplier, a non-negative cost and an allowed status (CANCELLED included)."""
    return cleanse(purchases, purchase_is_valid())


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose failure condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(_ok(bad), F.lit(name)) for name, bad in checks]),
        lambda x: x.isNotNull(),
    )


def with_reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows failing at least one check, with a ``reasons`` array naming every failed one."""
    return df.withColumn("reasons", _reasons(checks)).filter(F.size("reasons") > 0)


def order_rejections(as_of: dt.datetime | str) -> list[tuple[str, Column]]:
    return [
        ("missing_customer", F.col("customer_id").isNull()),
        ("bad_amount", F.col("total_amount").isNull() | (F.col("total_amount") < 0)),
        ("bad_date", F.col("order_date").isNull() | (F.col("order_date") > as_of_lit(as_of))),
        ("bad_status", ~_ok(F.col("order_status").isin(*ORDER_STATUSES))),
        ("missing_store", F.col("store_id").isNull()),
    ]


def sale_rejections(known_order: Column) -> list[tuple[str, Column]]:
    """``known_order`` is true when the line's order reached the order fact."""
    return [
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("bad_net_amount", F.col("net_amount").isNull() | (F.col("net_amount") < 0)),
        ("no_order", ~_ok(known_order)),
        ("missing_product", F.col("product_id").isNull()),
        ("missing_store", F.col("store_id").isNull()),
    ]


def purchase_rejections(known_product: Column, known_store: Column) -> list[tuple[str, Column]]:
    return [
        ("bad_cost", F.col("total_cost").isNull() | (F.col("total_cost") < 0)),
        ("missing_supplier", F.col("supplier_id").isNull()),
        ("bad_status", ~_ok(F.col("purchase_status").isin(*PURCHASE_STATUSES))),
        ("unknown_product", ~_ok(known_product)),
        ("unknown_store", ~_ok(known_store)),
    ]


def rejected_orders(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Raw orders that do not reach the order fact, with their reasons."""
    return with_reasons(orders, order_rejections(as_of)).select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount", "store_id",
        "ingested_at", "reasons",
    )


def _flag_membership(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in the one-column ``keys``.

    ``keys`` is reduced to distinct values first, so the left join never
    multiplies rows; a NULL key never matches.
    """
    distinct = keys.select(F.col(keys.columns[0]).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return (
        df.join(distinct.withColumn(flag, F.lit(True)), df[key] == F.col("__k"), "left")
        .drop("__k")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def rejected_sales(lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Raw lines that do not reach the sales fact, with their reasons."""
    flagged = _flag_membership(lines, "order_id", fact_orders.select("order_id"), "__known_order")
    return with_reasons(flagged, sale_rejections(F.col("__known_order"))).select(
        "sale_id", "order_id", "product_id", "quantity", "net_amount", "store_id", "ingested_at", "reasons",
    )


def rejected_purchases(purchases: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Raw purchases that do not reach the purchase fact, with their reasons."""
    flagged = _flag_membership(purchases, "product_id", dim_product.select("product_id"), "__known_product")
    flagged = _flag_membership(flagged, "store_id", dim_store.select("store_id"), "__known_store")
    return with_reasons(flagged, purchase_rejections(F.col("__known_product"), F.col("__known_store"))).select(
        "purchase_id", "supplier_id", "product_id", "total_cost", "purchase_status", "store_id",
        "ingested_at", "reasons",
    )


# Expected rows stated in DuckDB SQL for the quarantines.
_ORDER_BAD_STATUS = "(order_status IS NULL OR order_status NOT IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED'))"
REJECTED_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT order_id, customer_id, order_date, order_status, total_amount, store_id, ingested_at,
         list_filter([CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
                      CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_amount' END,
                      CASE WHEN order_date IS NULL OR order_date > TIMESTAMP '{{as_of}}' THEN 'bad_date' END,
                      CASE WHEN {_ORDER_BAD_STATUS} THEN 'bad_status' END,
                      CASE WHEN store_id IS NULL THEN 'missing_store' END], lambda x: x IS NOT NULL) AS reasons
  FROM shop_orders)
WHERE len(reasons) > 0
"""

REJECTED_SALES_SQL = star_query("""
SELECT * FROM (
  SELECT sale_id, order_id, product_id, quantity, net_amount, store_id, ingested_at,
         list_filter([CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
                      CASE WHEN net_amount IS NULL OR net_amount < 0 THEN 'bad_net_amount' END,
                      CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM fact_orders)
                           THEN 'no_order' END,
                      CASE WHEN product_id IS NULL THEN 'missing_product' END,
                      CASE WHEN store_id IS NULL THEN 'missing_store' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines)
WHERE len(reasons) > 0
""")

REJECTED_PURCHASES_SQL = star_query("""
SELECT * FROM (
  SELECT purchase_id, supplier_id, product_id, total_cost, purchase_status, store_id, ingested_at,
         list_filter([CASE WHEN total_cost IS NULL OR total_cost < 0 THEN 'bad_cost' END,
                      CASE WHEN supplier_id IS NULL THEN 'missing_supplier' END,
                      CASE WHEN purchase_status IS NULL OR purchase_status NOT IN
                           ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED') THEN 'bad_status' END,
                      CASE WHEN product_id IS NULL OR product_id NOT IN
                           (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
                           THEN 'unknown_product' END,
                      CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM dim_store)
                           THEN 'unknown_store' END], lambda x: x IS NOT NULL) AS reasons
  FROM purchase_orders)
WHERE len(reasons) > 0
""")
