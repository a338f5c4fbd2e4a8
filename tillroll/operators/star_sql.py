"""The star schema stated in DuckDB SQL over the raw tables, to state expected rows in tests.

``STAR_SQL`` is a ``WITH`` prefix defining the cleansed tables, the five
dimensions and the three facts under their own names; an expected-result query appends
its ``SELECT``. Surrogate keys follow the same ordering as ``with_surrogate_key``,
so key values agree with the Spark build. ``{as_of}`` is the run's load time.
"""

from __future__ import annotations

from tillroll.functions import sqltext as q
from tillroll.functions.columns import (
    CITIES,
    CUSTOMER_SEGMENTS,
    PAYMENT_TERMS,
    STORE_REGIONS,
    STORE_TYPES,
    SUPPLIER_COUNTRIES,
)

AS_OF = "TIMESTAMP '{as_of}'"

VALID_ORDERS_SQL = f"""
SELECT * FROM shop_orders
WHERE customer_id IS NOT NULL AND total_amount >= 0 AND order_date <= {AS_OF}
  AND order_status IN ('PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED')
"""

VALID_SALES_SQL = """
SELECT * FROM order_lines WHERE quantity > 0 AND net_amount >= 0
"""

VALID_PURCHASES_SQL = """
SELECT * FROM purchase_orders
WHERE total_cost >= 0 AND supplier_id IS NOT NULL
  AND purchase_status IN ('ORDERED', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED')
"""

DIM_DATE_SQL = f"""
SELECT {q.date_key('d')} AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(CAST({AS_OF} AS DATE) - CAST(i AS INTEGER) AS DATE) AS d FROM range(730) t(i))
"""

DIM_CUSTOMER_SQL = f"""
SELECT CAST({q.surrogate_key('customer_id')} AS BIGINT) AS customer_key, customer_id,
       'Customer ' || customer_id AS customer_name, {q.pick('customer_id', CITIES)} AS city,
       'GB' AS country, {q.pick('customer_id', CUSTOMER_SEGMENTS)} AS customer_segment,
       CAST(first_ts AS DATE) AS first_order_date, {AS_OF} AS valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM (SELECT customer_id, min(order_date) AS first_ts FROM valid_orders GROUP BY customer_id)
"""

DIM_PRODUCT_SQL = f"""
SELECT CAST({q.surrogate_key('product_id')} AS BIGINT) AS product_key, product_id, product_name, category,
       CASE category WHEN 'Electronics' THEN 'Computers' WHEN 'Accessories' THEN 'Peripherals'
            WHEN 'Storage' THEN 'Data Storage' WHEN 'Networking' THEN 'Infrastructure'
            ELSE 'General' END AS subcategory,
       'BrandX' AS brand, {q.mean_money('price_sum', 'price_n')} AS list_price, true AS is_active
FROM (SELECT product_id, max(product_name) AS product_name, max(category) AS category,
             sum(unit_price) AS price_sum, count(unit_price) AS price_n
      FROM order_lines WHERE quantity > 0 GROUP BY product_id)
"""

DIM_SUPPLIER_SQL = f"""
SELECT CAST({q.surrogate_key('supplier_id')} AS BIGINT) AS supplier_key, supplier_id, supplier_name,
       {q.pick('supplier_id', SUPPLIER_COUNTRIES)} AS country,
       {q.pick('supplier_id', PAYMENT_TERMS)} AS payment_terms, true AS is_active
FROM (SELECT supplier_id, max(supplier_name) AS supplier_name FROM purchase_orders
      WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
"""

DIM_STORE_SQL = f"""
SELECT CAST({q.surrogate_key('store_id')} AS BIGINT) AS store_key, store_id, 'Store ' || store_id AS store_name,
       {q.pick('store_id', CITIES)} AS city, {q.pick('store_id', STORE_REGIONS)} AS region,
       'GB' AS country, {q.pick('store_id', STORE_TYPES)} AS store_type
FROM (SELECT store_id FROM shop_orders WHERE store_id IS NOT NULL
      UNION SELECT store_id FROM order_lines WHERE store_id IS NOT NULL)
"""

_ORDER_TIES = ["o.customer_id", "o.order_date", "o.order_status", "o.payment_method", "o.total_amount",
               "o.currency", "o.store_id", "o.channel", "o.source_system", "o.ingested_at"]
FACT_ORDERS_SQL = f"""
SELECT CAST({q.surrogate_key('o.order_id', _ORDER_TIES, spread=['o.customer_id', 'o.order_status'])} AS BIGINT) AS order_key, o.order_id,
       c.customer_key, o.customer_id, s.store_key, o.store_id, {q.date_key('o.order_date')} AS order_date_key,
       o.order_status, o.payment_method, o.channel, o.total_amount,
       CAST(coalesce(lc.n, 0) AS INTEGER) AS item_count, {AS_OF} AS loaded_at
FROM valid_orders o
JOIN dim_customer c ON c.customer_id = o.customer_id
JOIN dim_store s ON s.store_id = o.store_id
LEFT JOIN (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id) lc ON lc.order_id = o.order_id
"""

_SALE_TIES = ["fo.order_key", "l.order_id", "l.product_id", "l.product_name", "l.category", "l.quantity",
              "l.unit_price", "l.discount_pct", "l.net_amount", "l.sale_date", "l.store_id", "l.region",
              "l.ingested_at"]
FACT_SALES_SQL = f"""
SELECT CAST({q.surrogate_key('l.sale_id', _SALE_TIES, spread=['l.order_id', 'l.product_id'])} AS BIGINT) AS sale_key, l.sale_id, fo.order_key, l.order_id,
       p.product_key, l.product_id, s.store_key, l.store_id, {q.date_key('l.sale_date')} AS sale_date_key,
       l.quantity, l.unit_price, l.discount_pct, l.net_amount, {AS_OF} AS loaded_at
FROM valid_sales l
JOIN fact_orders fo ON fo.order_id = l.order_id
JOIN dim_product p ON p.product_id = l.product_id
JOIN dim_store s ON s.store_id = l.store_id
"""

_PURCHASE_TIES = ["v.supplier_id", "v.supplier_name", "v.product_id", "v.product_name", "v.quantity",
                  "v.unit_cost", "v.total_cost", "v.purchase_date", "v.expected_delivery", "v.actual_delivery",
                  "v.purchase_status", "v.store_id", "v.ingested_at"]
FACT_PURCHASES_SQL = f"""
SELECT CAST({q.surrogate_key('v.purchase_id', _PURCHASE_TIES, spread=['v.supplier_id', 'v.product_id'])} AS BIGINT) AS purchase_key, v.purchase_id,
       su.supplier_key, v.supplier_id, p.product_key, v.product_id, s.store_key, v.store_id,
       {q.date_key('v.purchase_date')} AS purchase_date_key, v.quantity, v.unit_cost, v.total_cost,
       v.purchase_status,
       CAST(CAST(v.actual_delivery AS DATE) - CAST(v.purchase_date AS DATE) AS INTEGER) AS delivery_days,
       {AS_OF} AS loaded_at
FROM valid_purchases v
JOIN dim_supplier su ON su.supplier_id = v.supplier_id
JOIN dim_product p ON p.product_id = v.product_id
JOIN dim_store s ON s.store_id = v.store_id
"""

STAR_SQL = f"""
WITH valid_orders AS ({VALID_ORDERS_SQL}),
valid_sales AS ({VALID_SALES_SQL}),
valid_purchases AS ({VALID_PURCHASES_SQL}),
dim_date AS ({DIM_DATE_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
dim_supplier AS ({DIM_SUPPLIER_SQL}),
dim_store AS ({DIM_STORE_SQL}),
fact_orders AS ({FACT_ORDERS_SQL}),
fact_sales AS ({FACT_SALES_SQL}),
fact_purchases AS ({FACT_PURCHASES_SQL})
"""


def star_query(select: str) -> str:
    """A complete expected-result query: the star-schema prefix followed by ``select``."""
    return STAR_SQL + select


_RAW_ORDER_TIES = ["customer_id", "order_date", "order_status", "payment_method", "total_amount", "currency",
                   "store_id", "channel", "source_system", "ingested_at"]
SURROGATE_KEY_ASSIGN_SQL = f"""
SELECT order_id, CAST({q.surrogate_key('order_id', _RAW_ORDER_TIES, spread=['customer_id', 'order_status'])} AS BIGINT) AS order_key FROM shop_orders
"""

STAR_ROW_COUNTS_SQL = star_query("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["dim_date", "dim_customer", "dim_product", "dim_supplier", "dim_store",
              "fact_orders", "fact_sales", "fact_purchases"]
))

CUSTOMER_DIMENSION_MERGE_SQL = f"""
WITH v AS ({VALID_ORDERS_SQL}),
s AS (SELECT customer_id, min(order_date) AS first_ts,
             min(coalesce(CAST(ingested_at AS DATE), DATE '1900-01-01')) AS first_batch
      FROM v GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY (first_batch - DATE '1900-01-01') * 1024
                                        + coalesce({q.h32('customer_id')} % 1024, 0),
                               customer_id NULLS FIRST) AS BIGINT) AS customer_key,
       customer_id, 'Customer ' || customer_id AS customer_name, {q.pick('customer_id', CITIES)} AS city,
       'GB' AS country, {q.pick('customer_id', CUSTOMER_SEGMENTS)} AS customer_segment,
       CAST(first_ts AS DATE) AS first_order_date, {AS_OF} AS valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM s
"""
