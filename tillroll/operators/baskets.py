"""Products bought together: how often each pair of products shares an order, against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.star_sql import star_query
from tillroll.sources.tables import stored

# An order with more products is cut into parts of about this size, which are paired part by part.
PART_PRODUCTS = 500


def product_pairs(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """All pairs of products with the number of orders that hold both: product_a, product_b, orders_together.

    ``baskets`` holds each order_id and product_id once. An order of n products has
    n(n-1)/2 pairs, too many for one task when n is large. Its products are dealt into
    parts, and each two parts (and each part with itself) meet under a key of their own.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("n")).filter("n > 1").select(
        "order_id", F.ceil(F.col("n") / part_products).alias("parts"))
    dealt = baskets.join(sizes, "order_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "parts")).select(
        "order_id", "product_id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("order_id", "product_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    pairs = dealt.alias("a").join(dealt.alias("b"), ["order_id", "low", "high"]).filter(
        (F.col("a.product_id") < F.col("b.product_id")) & ((F.col("low") == F.col("high")) | (F.col("a.part") != F.col("b.part"))))
    return pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")).agg(
        F.count("*").alias("orders_together"))


def products_bought_together(sold: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Each pair of products that some order holds, with its orders and its lift.

    ``lift`` is how many times more often the two are bought together than if orders
    picked products independently. ``sold`` comes from ``sold_lines``; repeated lines
    and copies of an order count once.
    """
    baskets = stored(sold.select("order_id", "product_id").distinct(), "baskets")
    orders = baskets.select(F.count_distinct("order_id")).first()[0]
    alone = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (product_pairs(baskets, part_products)
             .join(alone.toDF("product_a", "orders_a"), "product_a").join(alone.toDF("product_b", "orders_b"), "product_b"))
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = star_query("""
, b AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS orders FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together, nx.n AS orders_a, ny.n AS orders_b,
       CAST(count(*) AS DOUBLE) * t.orders / (CAST(nx.n AS DOUBLE) * ny.n) AS lift
FROM t, b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY x.product_id, y.product_id, nx.n, ny.n, t.orders
""")
