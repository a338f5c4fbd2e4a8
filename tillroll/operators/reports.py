"""Operational reports over the raw tables, the star schema and the marts.

Each report is one or two aggregations. Reports that look for rare rows (repeated
order ids, orphan references, conflicting product labels) aggregate per key
first, so a key shared by a large share of the rows is one row before any
shuffle join, and never a single oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.columns import as_of_lit, line_net_amount, purchase_total_cost, round_ratio
from tillroll.operators.sold import within_calendar
from tillroll.operators.star_sql import star_query


def supplier_delivery_lateness(purchases: DataFrame) -> DataFrame:
    """Deliveries after their expected date per supplier, from valid purchases.

    Compares calendar dates of DELIVERED purchases with both dates known. The mean
    is over late deliveries only, so early ones don't offset them.
    """
    delivered = purchases.filter("purchase_status = 'DELIVERED' AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL")
    days = F.datediff(F.to_date("actual_delivery"), F.to_date("expected_delivery"))
    totals = delivered.withColumn("days", F.greatest(days, F.lit(0))).groupBy("supplier_id").agg(
        F.count("*").alias("delivered_count"), F.count_if(F.col("days") > 0).alias("late_count"), F.sum("days").alias("days"))
    return totals.select("supplier_id", "delivered_count", "late_count",
                         round_ratio("days", "late_count", 2, precision=10).alias("avg_days_late"))


def margin_by_category_month(margins: DataFrame) -> DataFrame:
    """The margin mart added up by month and product category; the percentage comes from the sums."""
    totals = margins.groupBy("year", "month", "category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_sold", "total_purchased")],
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("revenue", "cost", "gross_margin")])
    percent = round_ratio(F.col("gross_margin") * 100, "revenue", 2, num_scale=2, den_scale=2)
    return totals.withColumn("margin_pct", F.when(F.col("revenue") > 0, percent).otherwise(F.lit(0).cast("decimal(18,2)")))


def customer_cohort_retention(orders: DataFrame, as_of, calendar_days: int = 730) -> DataFrame:
    """Customers by the month of their first order, and how many of them ordered again in each later month.

    ``orders`` are the valid orders with a store; only dates within the calendar,
    the ``calendar_days`` days ending on the load date, count.
    """
    day, last = F.to_date("order_date"), F.to_date(as_of_lit(as_of))
    months = (orders.filter((day <= last) & (day > F.date_sub(last, calendar_days)))
              .select("customer_id", F.trunc(day, "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(first, "customer_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
            .withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    round_ratio(F.col("active_customers") * 100, "cohort_size", 2, precision=5).alias("retention_pct")))


def duplicate_orders_report(orders: DataFrame) -> DataFrame:
    """Order ids delivered on two or more rows, with row count, distinct versions and load-time span.

    A version is a distinct row over all columns, NULLs equal to each other. Repeated
    ids are found first, so only their rows are compared in full.
    """
    repeated = orders.groupBy(F.col("order_id").alias("__id")).agg(F.count("*").alias("__n")).filter("__n > 1")
    return (
        orders.join(repeated, F.col("order_id").eqNullSafe(F.col("__id")), "left_semi").groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in orders.columns])).alias("version_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .select("order_id", F.col("row_count").cast("bigint"), F.col("version_count").cast("bigint"),
                "first_ingested_at", "last_ingested_at")
    )


def orphan_order_ids(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids on sales lines that no raw order carries, with line count and net amount."""
    per_id = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("net_amount").alias("net_amount_total"))
    )
    known = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return per_id.join(known, "order_id", "left_anti").select(
        "order_id", F.col("line_count").cast("bigint"), F.col("net_amount_total").cast("decimal(18,2)")
    )


def top_products_by_revenue(product_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest revenue, ties broken by product_id, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; only the final ``k`` rows are numbered.
    """
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = product_totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("product_rank"),
        "product_id", "product_name", "total_revenue", F.col("total_quantity_sold").cast("bigint"),
    )


def ltv_tier_counts(clv: DataFrame) -> DataFrame:
    """Customers and their total spend per lifetime-value tier."""
    return clv.groupBy("ltv_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("total_spend").cast("decimal(18,2)").alias("total_spend"),
    )


def revenue_subtotals(sold: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Orders, units and net revenue by region, store and category, with a row for every subtotal and the grand total.

    ``all_regions``, ``all_stores`` and ``all_categories`` tell a total over a column
    from a group in which its value is NULL. An order counts once per row, so orders
    don't add up across rows. ``sold`` comes from ``sold_lines``; a product's category is
    the greatest one on its ``lines``, as in the product dimension.
    """
    groups = ["region", "store_id", "category"]
    flags = [F.col("level").bitwiseAND(1 << i) > 0 for i in range(3)]
    totals = ("all_regions", "all_stores", "all_categories")
    category = lines.filter("quantity > 0 AND product_id IS NOT NULL").groupBy("product_id").agg(F.max("category").alias("category"))
    sums = lambda: (F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("net_amount"))
    orders = (sold.filter(within_calendar("sale_date", as_of)).drop("category").join(category, "product_id")
              .groupBy("order_id", "copies", *groups).agg(*sums()))
    # Each order becomes one row per group and subtotal that it belongs to, so that it can be counted there once. The
    # rows of an order are brought together before there are eight times as many, not after.
    levels = (orders.repartition("order_id").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(7))))
              .select("order_id", "copies", *[F.when(~all_of, F.col(g)).alias(g) for g, all_of in zip(groups, flags)],
                      *[all_of.alias(total) for total, all_of in zip(totals, flags)], "quantity", "net_amount")
              .groupBy("order_id", "copies", *groups, *totals).agg(*sums()))
    weighed = lambda c: F.sum(F.col(c) * F.col("copies"))
    return levels.groupBy(*groups, *totals).agg(
        F.sum("copies").alias("total_orders"), weighed("quantity").alias("total_quantity"), weighed("net_amount").cast("decimal(18,2)").alias("net_revenue"))


def revenue_reconciliation(daily: DataFrame, monthly: DataFrame, margin: DataFrame,
                           fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Total net revenue of the three date-filtered marts against the sales fact within the calendar."""
    totals = (
        daily.agg(F.lit("mv_daily_sales_summary").alias("mart_name"), F.sum("net_revenue").alias("t"))
        .unionByName(monthly.agg(F.lit("mv_monthly_revenue").alias("mart_name"), F.sum("net_revenue").alias("t")))
        .unionByName(margin.agg(F.lit("mv_sales_vs_purchases").alias("mart_name"), F.sum("revenue").alias("t")))
        .withColumn("__k", F.lit(1))
    )
    cal = F.broadcast(dim_date.select("date_key"))
    expected = (
        fact_sales.join(cal, F.col("sale_date_key") == F.col("date_key"))
        .agg(F.sum("net_amount").alias("e"))
        .withColumn("__k", F.lit(1))
    )
    total = F.coalesce(F.col("t"), F.lit(0)).cast("decimal(18,2)")
    expect = F.coalesce(F.col("e"), F.lit(0)).cast("decimal(18,2)")
    return totals.join(expected, "__k").select(
        "mart_name", total.alias("net_revenue_total"), (total == expect).alias("matches")
    )


def facts_outside_calendar(fact_orders: DataFrame, fact_sales: DataFrame, fact_purchases: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """Per fact, all rows and rows whose date key is NULL or not a calendar day."""
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("__cal"), F.lit(True).alias("__in")))

    def one(name: str, df: DataFrame, key: str) -> DataFrame:
        return (
            df.select(key).join(cal, F.col(key) == F.col("__cal"), "left")
            .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("__in").isNull()).alias("outside_rows"))
            .select(F.lit(name).alias("fact_name"), F.col("total_rows").cast("bigint"),
                    F.col("outside_rows").cast("bigint"))
        )

    return (
        one("fact_orders", fact_orders, "order_date_key")
        .unionByName(one("fact_sales", fact_sales, "sale_date_key"))
        .unionByName(one("fact_purchases", fact_purchases, "purchase_date_key"))
    )


# Fields that decide which version of an order is the latest, in priority order.
LATEST_VERSION_ORDER = ("ingested_at", "order_status", "total_amount", "order_date")


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """The most recently loaded row of each order id.

    Ties on load time go to the greatest status, then amount, then order date,
    NULL lowest; remaining columns break any further tie, so the choice is
    deterministic. ``max`` over a struct is an ordinary aggregate with map-side
    partial aggregation: a heavily repeated id is reduced within each task
    instead of being gathered into one window partition.
    """
    rest = [c for c in orders.columns if c not in LATEST_VERSION_ORDER and c != "order_id"]
    fields = list(LATEST_VERSION_ORDER) + rest
    latest = orders.groupBy("order_id").agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__v"))
    return latest.select("order_id", *[F.col(f"__v.{c}").alias(c) for c in fields]).select(*orders.columns)


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Products whose lines carry more than one distinct name or more than one distinct category."""
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct("product_name").alias("name_count"),
            F.count_distinct("category").alias("category_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .filter((F.col("name_count") > 1) | (F.col("category_count") > 1))
        .select("product_id", F.col("name_count").cast("bigint"), F.col("category_count").cast("bigint"),
                F.col("line_count").cast("bigint"))
    )


def net_amount_recompute(lines: DataFrame) -> DataFrame:
    """``round(quantity x unit_price x (1 - discount_pct/100), 2)`` exactly, and whether the source agrees."""
    net = line_net_amount()
    return lines.select(
        "sale_id", net.alias("net_amount"), net.eqNullSafe(F.col("net_amount")).alias("matches_source")
    )


def total_cost_recompute(purchases: DataFrame) -> DataFrame:
    """``quantity x unit_cost`` (exact at two places), and whether the source agrees."""
    total = purchase_total_cost()
    return purchases.select(
        "purchase_id", total.alias("total_cost"), total.eqNullSafe(F.col("total_cost")).alias("matches_source")
    )


# Expected rows stated in DuckDB SQL for the reports.
DUPLICATE_ORDERS_REPORT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (customer_id, order_date, order_status, payment_method, total_amount, currency,
                            store_id, channel, source_system, ingested_at)) AS BIGINT) AS version_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM shop_orders GROUP BY order_id HAVING count(*) >= 2
"""

ORPHAN_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_amount_total
FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
GROUP BY order_id
"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT product_id, CAST(count(DISTINCT product_name) AS BIGINT) AS name_count,
       CAST(count(DISTINCT category) AS BIGINT) AS category_count, CAST(count(*) AS BIGINT) AS line_count
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1
"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT order_id, customer_id, order_date, order_status, payment_method, total_amount, currency, store_id,
       channel, source_system, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
        order_status DESC NULLS LAST, total_amount DESC NULLS LAST, order_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, payment_method DESC NULLS LAST, currency DESC NULLS LAST,
        store_id DESC NULLS LAST, channel DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
      FROM shop_orders)
WHERE rn = 1
"""

NET_AMOUNT_RECOMPUTE_SQL = f"""
SELECT sale_id, n AS net_amount, n IS NOT DISTINCT FROM net_amount AS matches_source
FROM (SELECT sale_id, net_amount,
             {q.round_ratio('quantity * unit_price * (100 - discount_pct)', '100', 2, num_scale=4)} AS n
      FROM order_lines)
"""

TOTAL_COST_RECOMPUTE_SQL = """
SELECT purchase_id, t AS total_cost, t IS NOT DISTINCT FROM total_cost AS matches_source
FROM (SELECT purchase_id, total_cost, CAST(quantity * unit_cost AS DECIMAL(18,2)) AS t FROM purchase_orders)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = star_query("""
, totals AS (SELECT p.product_id, p.product_name, CAST(sum(fs.net_amount) AS DECIMAL(18,2)) AS total_revenue,
                    CAST(sum(fs.quantity) AS BIGINT) AS total_quantity_sold
             FROM fact_sales fs JOIN dim_product p ON p.product_key = fs.product_key
             GROUP BY p.product_key, p.product_id, p.product_name)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id ASC) AS INTEGER) AS product_rank,
       product_id, product_name, total_revenue, total_quantity_sold
FROM totals ORDER BY total_revenue DESC, product_id ASC LIMIT 10
""")

REVENUE_SUBTOTALS_SQL = star_query("""
SELECT l.region, l.store_id, p.category, GROUPING(l.region) = 1 AS all_regions, GROUPING(l.store_id) = 1 AS all_stores,
       GROUPING(p.category) = 1 AS all_categories, count(DISTINCT o.order_key) AS total_orders, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.net_amount) AS DECIMAL(18,2)) AS net_revenue
FROM valid_sales l JOIN fact_orders o ON o.order_id = l.order_id JOIN dim_product p ON p.product_id = l.product_id
JOIN dim_date d ON d.full_date = CAST(l.sale_date AS DATE)
WHERE l.store_id IS NOT NULL GROUP BY CUBE (l.region, l.store_id, p.category)
""")

FACTS_OUTSIDE_CALENDAR_SQL = star_query("""
SELECT 'fact_orders' AS fact_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE order_date_key IS NULL OR order_date_key NOT IN (SELECT date_key FROM dim_date))
            AS BIGINT) AS outside_rows FROM fact_orders
UNION ALL
SELECT 'fact_sales', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE sale_date_key IS NULL OR sale_date_key NOT IN (SELECT date_key FROM dim_date))
            AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'fact_purchases', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE purchase_date_key IS NULL
                             OR purchase_date_key NOT IN (SELECT date_key FROM dim_date)) AS BIGINT)
FROM fact_purchases
""")

LTV_TIER_COUNTS_SQL = star_query("""
, clv AS (SELECT fo.customer_key, sum(fo.total_amount) AS spend
          FROM fact_orders fo JOIN dim_date d ON d.date_key = fo.order_date_key GROUP BY fo.customer_key)
SELECT CASE WHEN spend >= 5000 THEN 'Gold' WHEN spend >= 2000 THEN 'Silver' WHEN spend >= 500 THEN 'Bronze'
            ELSE 'Standard' END AS ltv_tier,
       CAST(count(*) AS BIGINT) AS customer_count, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend
FROM clv GROUP BY 1
""")

REVENUE_RECONCILIATION_SQL = star_query("""
, t AS (SELECT CAST(sum(fs.net_amount) AS DECIMAL(18,2)) AS total
        FROM fact_sales fs JOIN dim_date d ON d.date_key = fs.sale_date_key)
SELECT m.mart_name, t.total AS net_revenue_total, true AS matches
FROM t, (VALUES ('mv_daily_sales_summary'), ('mv_monthly_revenue'), ('mv_sales_vs_purchases')) m(mart_name)
""")
