"""Approximate aggregates for dashboards over very large facts.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and shuffle a fixed-size sketch per group instead of every
distinct value. Quantiles use ``percentile_approx`` (a mergeable quantile
summary) whose rank error is at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_distinct_orders_approx(fact_sales: DataFrame, dim_date: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders per sale date within the calendar."""
    cal = F.broadcast(dim_date.select("date_key", "full_date"))
    return (
        fact_sales.join(cal, F.col("sale_date_key") == F.col("date_key"))
        .groupBy("full_date")
        .agg(F.approx_count_distinct("order_key", rsd).cast("bigint").alias("approx_orders"))
    )


def product_order_count_approx(fact_sales: DataFrame, dim_product: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders per sold product."""
    per_product = fact_sales.groupBy("product_key").agg(
        F.approx_count_distinct("order_key", rsd).cast("bigint").alias("approx_order_count")
    )
    return per_product.join(dim_product.select("product_key", "product_id"), "product_key").select(
        "product_id", "approx_order_count"
    )


def supplier_delivery_quantiles(fact_purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact delivered count and approximate median and 90th percentile of delivery days per supplier."""
    delivered = fact_purchases.filter(
        (F.col("purchase_status") == "DELIVERED") & F.col("delivery_days").isNotNull()
    )
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        delivered.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("delivered_count"), q.alias("__q"))
        .select("supplier_id", "delivered_count", F.col("__q")[0].cast("int").alias("median_days"),
                F.col("__q")[1].cast("int").alias("p90_days"))
    )
