"""The seven reporting marts, built from the star schema.

Every mart aggregates its fact first and joins dimensions afterwards, so the
joins see one row per group instead of one per fact row, and hot keys (one
store, one product) collapse in the map-side partial aggregation. The calendar
is the only explicit broadcast: it has exactly ``days`` rows by construction.
Means and ratios are computed from exact sums and counts and rounded half away
from zero once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.columns import as_of_lit, mean_money, round_ratio
from tillroll.operators.joins import lookup
from tillroll.operators.star_sql import AS_OF, STAR_ROW_COUNTS_SQL, star_query

# Lifetime-value tiers by total spend, highest first.
LTV_TIERS = (("Gold", 5000), ("Silver", 2000), ("Bronze", 500))
# Deliveries within this many days count as on time.
ON_TIME_DAYS = 14


def _calendar(dim_date: DataFrame, cols: list[str]) -> DataFrame:
    return F.broadcast(dim_date.select("date_key", *cols))


def _daily_order_grain(fact_sales: DataFrame, fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per (sale date, order) in the calendar, with the order's line totals and amount."""
    per_order = (
        fact_sales.join(_calendar(dim_date, ["full_date"]), F.col("sale_date_key") == F.col("date_key"))
        .groupBy("full_date", "order_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("qty"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"),
            F.sum("net_amount").alias("net"),
        )
    )
    return per_order.join(fact_orders.select("order_key", "total_amount"), "order_key")


def daily_sales_summary(fact_sales: DataFrame, fact_orders: DataFrame, dim_date: DataFrame,
                        as_of: dt.datetime | str, order_grain: bool = False) -> DataFrame:
    """Orders, units, gross and net revenue and average order value per sale date in the calendar.

    By default the average weighs each order by its number of lines that day
    (an order total repeated once per line); ``order_grain=True`` counts each
    order once per day.
    """
    return daily_summary_from_orders(_daily_order_grain(fact_sales, fact_orders, dim_date), as_of, order_grain)


def daily_summary_from_orders(per_order: DataFrame, as_of: dt.datetime | str, order_grain: bool = False) -> DataFrame:
    """The daily mart from one row per (full_date, order_key) with ``lines``, ``qty``, ``gross``,
    ``net`` and the order's ``total_amount``."""
    if order_grain:
        amount, weight = F.col("total_amount"), F.lit(1)
    else:
        amount, weight = F.col("total_amount") * F.col("lines"), F.col("lines")
    agg = per_order.groupBy("full_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("qty").alias("total_quantity"),
        F.sum("gross").alias("gross_revenue"),
        F.sum("net").alias("net_revenue"),
        F.sum(amount).alias("__amount"),
        F.sum(weight).alias("__weight"),
    )
    return agg.select(
        "full_date",
        F.col("total_orders").cast("bigint"),
        F.col("total_quantity").cast("bigint"),
        F.col("gross_revenue").cast("decimal(18,2)"),
        F.col("net_revenue").cast("decimal(18,2)"),
        mean_money("__amount", "__weight").alias("avg_order_value"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def monthly_revenue(fact_sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                    as_of: dt.datetime | str, products: int | None = None) -> DataFrame:
    """Orders, units and net revenue per calendar month and the product dimension's category.

    ``total_orders`` counts distinct orders per group, so it does not add up
    across categories. Every sales fact's order is in the order fact, so that
    table need not be joined. ``products`` gives the known size of the product
    dimension, which lets a small one be broadcast.
    """
    cal = _calendar(dim_date, ["year", "month", "month_name"])
    dated = fact_sales.join(cal, F.col("sale_date_key") == F.col("date_key"))
    agg = (
        lookup(dated, dim_product, "product_key", ["category"], products)
        .groupBy("year", "month", "month_name", "category")
        .agg(
            F.count_distinct("order_key").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("net_amount").alias("net_revenue"),
        )
    )
    return agg.select(
        "year", "month", "month_name", "category",
        F.col("total_orders").cast("bigint"),
        F.col("total_quantity").cast("bigint"),
        F.col("net_revenue").cast("decimal(18,2)"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def ltv_tier(spend) -> F.Column:
    expr = F.lit("Standard")
    for name, floor in reversed(LTV_TIERS):
        expr = F.when(spend >= floor, F.lit(name)).otherwise(expr)
    return expr


def customer_lifetime_value(fact_orders: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                            as_of: dt.datetime | str) -> DataFrame:
    """Orders, spend, mean order, first and last order date and value tier per customer.

    Only orders dated within the calendar count. A repeated order counts once per copy.
    """
    cal = _calendar(dim_date, ["full_date"])
    agg = (
        fact_orders.join(cal, F.col("order_date_key") == F.col("date_key"))
        .groupBy("customer_key")
        .agg(
            # order_key is unique in the order fact, so counting rows counts distinct orders.
            F.count("order_key").alias("total_orders"),
            F.sum("total_amount").alias("total_spend"),
            F.count("total_amount").alias("__n"),
            F.min("full_date").alias("first_purchase_date"),
            F.max("full_date").alias("last_purchase_date"),
        )
    )
    joined = agg.join(dim_customer.select("customer_key", "customer_id", "customer_name", "customer_segment"),
                      "customer_key")
    return joined.select(
        "customer_key", "customer_id", "customer_name", "customer_segment",
        F.col("total_orders").cast("bigint"),
        F.col("total_spend").cast("decimal(18,2)"),
        mean_money("total_spend", "__n").alias("avg_order_value"),
        "first_purchase_date", "last_purchase_date",
        ltv_tier(F.col("total_spend")).alias("ltv_tier"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def product_sales_totals(fact_sales: DataFrame, dim_product: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Units, net revenue, mean unit price and distinct orders for every sold product, any date, unranked."""
    agg = fact_sales.groupBy("product_key").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("net_amount").alias("total_revenue"),
        F.sum("unit_price").alias("__price_sum"),
        F.count("unit_price").alias("__price_n"),
        F.count_distinct("order_key").alias("order_count"),
    )
    joined = agg.join(dim_product.select("product_key", "product_id", "product_name", "category"), "product_key")
    return joined.select(
        "product_key", "product_id", "product_name", "category",
        F.col("total_quantity_sold").cast("bigint"),
        F.col("total_revenue").cast("decimal(18,2)"),
        mean_money("__price_sum", "__price_n").alias("avg_unit_price"),
        F.col("order_count").cast("bigint"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def store_performance(fact_orders: DataFrame, dim_store: DataFrame, fact_sales: DataFrame,
                      as_of: dt.datetime | str, order_grain: bool = False) -> DataFrame:
    """Orders, revenue, mean order value and units per order's store, no date filter.

    By default each order's total counts once per sales line (an order without
    lines once), as a line-level join would count it; ``order_grain=True`` counts
    each order once, giving true store revenue.
    """
    lines = fact_sales.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")
    )
    per_order = fact_orders.select("order_key", "store_key", "total_amount").join(lines, "order_key", "left")
    if order_grain:
        weight = F.lit(1)
    else:
        weight = F.greatest(F.coalesce(F.col("lines"), F.lit(0)), F.lit(1))
    agg = per_order.groupBy("store_key").agg(
        F.count("order_key").alias("total_orders"),
        F.sum(F.col("total_amount") * weight).alias("total_revenue"),
        F.sum(F.when(F.col("total_amount").isNotNull(), weight)).alias("__weight"),
        F.sum("qty").alias("total_quantity"),
    )
    joined = agg.join(dim_store.select("store_key", "store_id", "store_name", "region"), "store_key")
    return joined.select(
        "store_key", "store_id", "store_name", "region",
        F.col("total_orders").cast("bigint"),
        F.col("total_revenue").cast("decimal(18,2)"),
        mean_money("total_revenue", "__weight").alias("avg_order_value"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def supplier_performance(fact_purchases: DataFrame, dim_supplier: DataFrame, as_of: dt.datetime | str,
                         on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Purchases, spend, mean delivery days and on-time share per supplier, cancelled purchases included.

    The on-time share is over DELIVERED purchases only: negative days count as
    on time, NULL days as late; NULL when nothing was delivered.
    """
    delivered = F.col("purchase_status") == "DELIVERED"
    agg = fact_purchases.groupBy("supplier_key").agg(
        F.count("purchase_key").alias("total_purchases"),
        F.sum("total_cost").alias("total_spend"),
        F.sum("delivery_days").alias("__days"),
        F.count("delivery_days").alias("__days_n"),
        F.count_if(delivered & (F.col("delivery_days") <= on_time_days)).alias("__on_time"),
        F.count_if(delivered).alias("__delivered"),
    )
    joined = agg.join(dim_supplier.select("supplier_key", "supplier_id", "supplier_name"), "supplier_key")
    return joined.select(
        "supplier_key", "supplier_id", "supplier_name",
        F.col("total_purchases").cast("bigint"),
        F.col("total_spend").cast("decimal(18,2)"),
        round_ratio("__days", "__days_n", 2, precision=10).alias("avg_delivery_days"),
        round_ratio(F.col("__on_time") * 100, "__delivered", 2, precision=5).alias("on_time_pct"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


def sales_vs_purchases(fact_sales: DataFrame, fact_purchases: DataFrame, dim_date: DataFrame,
                       dim_product: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Units and money sold versus purchased per calendar month and product, with margin.

    A side with no rows counts as 0. ``margin_pct`` is 100 x margin / revenue
    when revenue is positive, else 0; values below -999.99 are kept.
    Cost is that month's purchasing, not the cost of the goods sold.
    """
    cal = _calendar(dim_date, ["year", "month"])
    sold = (
        fact_sales.join(cal, F.col("sale_date_key") == F.col("date_key"))
        .groupBy("year", "month", "product_key")
        .agg(F.sum("quantity").alias("total_sold"), F.sum("net_amount").alias("revenue"))
    )
    bought = (
        fact_purchases.join(cal, F.col("purchase_date_key") == F.col("date_key"))
        .groupBy("year", "month", "product_key")
        .agg(F.sum("quantity").alias("total_purchased"), F.sum("total_cost").alias("cost"))
    )
    both = sold.join(bought, ["year", "month", "product_key"], "full")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)")
    cost = F.coalesce(F.col("cost"), F.lit(0)).cast("decimal(18,2)")
    filled = both.select(
        "year", "month", "product_key",
        F.coalesce(F.col("total_sold"), F.lit(0)).cast("bigint").alias("total_sold"),
        F.coalesce(F.col("total_purchased"), F.lit(0)).cast("bigint").alias("total_purchased"),
        revenue.alias("revenue"),
        cost.alias("cost"),
    ).withColumn("gross_margin", (F.col("revenue") - F.col("cost")).cast("decimal(18,2)"))
    joined = filled.join(dim_product.select("product_key", "product_id", "product_name", "category"), "product_key")
    margin_pct = F.when(
        F.col("revenue") > 0,
        round_ratio(F.col("gross_margin") * 100, "revenue", 2, num_scale=2, den_scale=2),
    ).otherwise(F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        "year", "month", "product_key", "product_id", "product_name", "category",
        "total_sold", "total_purchased", "revenue", "cost", "gross_margin",
        margin_pct.alias("margin_pct"),
        as_of_lit(as_of).alias("refreshed_at"),
    )


# Expected rows of each mart stated in DuckDB SQL over the raw tables, for the tests.
DAILY_SALES_SUMMARY_SQL = star_query(f"""
SELECT d.full_date, CAST(count(DISTINCT fs.order_key) AS BIGINT) AS total_orders,
       CAST(sum(fs.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(fs.quantity * fs.unit_price) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(fs.net_amount) AS DECIMAL(18,2)) AS net_revenue,
       {q.mean_money('sum(fo.total_amount)', 'count(fo.total_amount)')} AS avg_order_value,
       {AS_OF} AS refreshed_at
FROM fact_sales fs JOIN fact_orders fo ON fo.order_key = fs.order_key
JOIN dim_date d ON d.date_key = fs.sale_date_key
GROUP BY d.full_date
""")

DAILY_SALES_SUMMARY_ORDER_GRAIN_SQL = star_query(f"""
, lines AS (
  SELECT d.full_date, fs.order_key, sum(fs.quantity) AS qty, sum(fs.quantity * fs.unit_price) AS gross,
         sum(fs.net_amount) AS net
  FROM fact_sales fs JOIN dim_date d ON d.date_key = fs.sale_date_key GROUP BY d.full_date, fs.order_key)
SELECT l.full_date, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(l.qty) AS BIGINT) AS total_quantity,
       CAST(sum(l.gross) AS DECIMAL(18,2)) AS gross_revenue, CAST(sum(l.net) AS DECIMAL(18,2)) AS net_revenue,
       {q.mean_money('sum(fo.total_amount)', 'count(fo.total_amount)')} AS avg_order_value,
       {AS_OF} AS refreshed_at
FROM lines l JOIN fact_orders fo ON fo.order_key = l.order_key
GROUP BY l.full_date
""")

MONTHLY_REVENUE_SQL = star_query(f"""
SELECT d.year, d.month, d.month_name, p.category, CAST(count(DISTINCT fs.order_key) AS BIGINT) AS total_orders,
       CAST(sum(fs.quantity) AS BIGINT) AS total_quantity, CAST(sum(fs.net_amount) AS DECIMAL(18,2)) AS net_revenue,
       {AS_OF} AS refreshed_at
FROM fact_sales fs JOIN dim_date d ON d.date_key = fs.sale_date_key
JOIN dim_product p ON p.product_key = fs.product_key
GROUP BY d.year, d.month, d.month_name, p.category
""")

CUSTOMER_LIFETIME_VALUE_SQL = star_query(f"""
SELECT c.customer_key, c.customer_id, c.customer_name, c.customer_segment,
       CAST(count(DISTINCT fo.order_key) AS BIGINT) AS total_orders,
       CAST(sum(fo.total_amount) AS DECIMAL(18,2)) AS total_spend,
       {q.mean_money('sum(fo.total_amount)', 'count(fo.total_amount)')} AS avg_order_value,
       min(d.full_date) AS first_purchase_date, max(d.full_date) AS last_purchase_date,
       CASE WHEN sum(fo.total_amount) >= 5000 THEN 'Gold' WHEN sum(fo.total_amount) >= 2000 THEN 'Silver'
            WHEN sum(fo.total_amount) >= 500 THEN 'Bronze' ELSE 'Standard' END AS ltv_tier,
       {AS_OF} AS refreshed_at
FROM fact_orders fo JOIN dim_customer c ON c.customer_key = fo.customer_key
JOIN dim_date d ON d.date_key = fo.order_date_key
GROUP BY c.customer_key, c.customer_id, c.customer_name, c.customer_segment
""")

PRODUCT_SALES_TOTALS_SQL = star_query(f"""
SELECT p.product_key, p.product_id, p.product_name, p.category,
       CAST(sum(fs.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(fs.net_amount) AS DECIMAL(18,2)) AS total_revenue,
       {q.mean_money('sum(fs.unit_price)', 'count(fs.unit_price)')} AS avg_unit_price,
       CAST(count(DISTINCT fs.order_key) AS BIGINT) AS order_count, {AS_OF} AS refreshed_at
FROM fact_sales fs JOIN dim_product p ON p.product_key = fs.product_key
GROUP BY p.product_key, p.product_id, p.product_name, p.category
""")

STORE_PERFORMANCE_SQL = star_query(f"""
SELECT s.store_key, s.store_id, s.store_name, s.region, CAST(count(DISTINCT fo.order_key) AS BIGINT) AS total_orders,
       CAST(sum(fo.total_amount) AS DECIMAL(18,2)) AS total_revenue,
       {q.mean_money('sum(fo.total_amount)', 'count(fo.total_amount)')} AS avg_order_value,
       CAST(coalesce(sum(fs.quantity), 0) AS BIGINT) AS total_quantity, {AS_OF} AS refreshed_at
FROM fact_orders fo JOIN dim_store s ON s.store_key = fo.store_key
LEFT JOIN fact_sales fs ON fs.order_key = fo.order_key
GROUP BY s.store_key, s.store_id, s.store_name, s.region
""")

STORE_PERFORMANCE_ORDER_GRAIN_SQL = star_query(f"""
, qty AS (SELECT order_key, sum(quantity) AS q FROM fact_sales GROUP BY order_key)
SELECT s.store_key, s.store_id, s.store_name, s.region, CAST(count(DISTINCT fo.order_key) AS BIGINT) AS total_orders,
       CAST(sum(fo.total_amount) AS DECIMAL(18,2)) AS total_revenue,
       {q.mean_money('sum(fo.total_amount)', 'count(fo.total_amount)')} AS avg_order_value,
       CAST(coalesce(sum(qty.q), 0) AS BIGINT) AS total_quantity, {AS_OF} AS refreshed_at
FROM fact_orders fo JOIN dim_store s ON s.store_key = fo.store_key
LEFT JOIN qty ON qty.order_key = fo.order_key
GROUP BY s.store_key, s.store_id, s.store_name, s.region
""")

SUPPLIER_PERFORMANCE_SQL = star_query(f"""
SELECT su.supplier_key, su.supplier_id, su.supplier_name, CAST(count(fp.purchase_key) AS BIGINT) AS total_purchases,
       CAST(sum(fp.total_cost) AS DECIMAL(18,2)) AS total_spend,
       {q.round_ratio('sum(fp.delivery_days)', 'count(fp.delivery_days)', 2, precision=10)} AS avg_delivery_days,
       {q.round_ratio("100 * count(*) FILTER (WHERE fp.purchase_status = 'DELIVERED' AND fp.delivery_days <= 14)",
                      "count(*) FILTER (WHERE fp.purchase_status = 'DELIVERED')", 2, precision=5)} AS on_time_pct,
       {AS_OF} AS refreshed_at
FROM fact_purchases fp JOIN dim_supplier su ON su.supplier_key = fp.supplier_key
GROUP BY su.supplier_key, su.supplier_id, su.supplier_name
""")

SALES_VS_PURCHASES_SQL = star_query(f"""
, s AS (SELECT d.year, d.month, fs.product_key, sum(fs.quantity) AS total_sold, sum(fs.net_amount) AS revenue
        FROM fact_sales fs JOIN dim_date d ON d.date_key = fs.sale_date_key GROUP BY 1, 2, 3),
p AS (SELECT d.year, d.month, fp.product_key, sum(fp.quantity) AS total_purchased, sum(fp.total_cost) AS cost
      FROM fact_purchases fp JOIN dim_date d ON d.date_key = fp.purchase_date_key GROUP BY 1, 2, 3),
m AS (SELECT coalesce(s.year, p.year) AS year, coalesce(s.month, p.month) AS month,
             coalesce(s.product_key, p.product_key) AS product_key,
             CAST(coalesce(s.total_sold, 0) AS BIGINT) AS total_sold,
             CAST(coalesce(p.total_purchased, 0) AS BIGINT) AS total_purchased,
             CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(p.cost, 0) AS DECIMAL(18,2)) AS cost
      FROM s FULL OUTER JOIN p ON p.year = s.year AND p.month = s.month AND p.product_key = s.product_key)
SELECT m.year, m.month, m.product_key, dp.product_id, dp.product_name, dp.category, m.total_sold,
       m.total_purchased, m.revenue, m.cost, CAST(m.revenue - m.cost AS DECIMAL(18,2)) AS gross_margin,
       CASE WHEN m.revenue > 0 THEN {q.round_ratio('(m.revenue - m.cost) * 100', 'm.revenue', 2, 2, 2)}
            ELSE CAST(0 AS DECIMAL(18,2)) END AS margin_pct,
       {AS_OF} AS refreshed_at
FROM m JOIN dim_product dp ON dp.product_key = m.product_key
""")

MART_SQL = {
    "mv_daily_sales_summary": DAILY_SALES_SUMMARY_SQL,
    "mv_monthly_revenue": MONTHLY_REVENUE_SQL,
    "mv_customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "mv_top_products": PRODUCT_SALES_TOTALS_SQL,
    "mv_store_performance": STORE_PERFORMANCE_SQL,
    "mv_supplier_performance": SUPPLIER_PERFORMANCE_SQL,
    "mv_sales_vs_purchases": SALES_VS_PURCHASES_SQL,
}
MARTS_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in MART_SQL.items()
)
WAREHOUSE_ROW_COUNTS_SQL = (
    "SELECT 'quality_log' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dq_rules\nUNION ALL\n"
    + "SELECT * FROM (" + STAR_ROW_COUNTS_SQL + ")\nUNION ALL\n" + MARTS_ROW_COUNTS_SQL
)
STAR_AND_MARTS_ROW_COUNTS_SQL = "SELECT * FROM (" + STAR_ROW_COUNTS_SQL + ")\nUNION ALL\n" + MARTS_ROW_COUNTS_SQL
