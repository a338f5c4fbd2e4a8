"""Customers over time: the history of their value tiers, and how many were active in any span of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_datetime
from tillroll.operators.dimensions import CALENDAR_DAYS
from tillroll.operators.marts import ltv_tier
from tillroll.operators.sold import stored_orders, within_calendar
from tillroll.operators.star_sql import star_query

# Registers of a daily customer sketch, as a power of two: 8 KiB a day, relative standard error about 1.2 percent.
SKETCH_SIZE = 13


def customer_tier_history(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The tiers that each customer held at the end of a day, as periods without gaps.

    The tier follows from all that the customer has spent up to that day; one that is
    passed within a day has no row. Each day counts once per customer, so even a very
    busy customer has no more rows to put in order than the calendar has days.
    """
    days = (stored_orders(orders, as_of).filter(within_calendar("order_date", as_of))
            .groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.sum("total_amount").alias("spent")))
    spend = F.sum("spent").over(Window.partitionBy("customer_id").orderBy("day"))
    periods = (days.select("customer_id", "day", ltv_tier(spend).alias("ltv_tier"))
               .groupBy("customer_id", "ltv_tier").agg(F.min("day").alias("valid_from")))
    until = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.withColumn("until", until).select(
        "customer_id", "ltv_tier", "valid_from", F.coalesce("until", F.lit(dt.date(9999, 12, 31))).alias("valid_to"),
        F.col("until").isNull().alias("is_current"))


def daily_customers(orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One small summary per day of the customers who ordered: full_date and customers (a HyperLogLog sketch)."""
    return (stored_orders(orders, as_of).filter(within_calendar("order_date", as_of))
            .groupBy(F.to_date("order_date").alias("full_date")).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")))


def _union(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_customers_by_period(summaries: DataFrame, as_of: dt.datetime | str, spans: Sequence[int] = (1, 7, 30, 365),
                               days: int = CALENDAR_DAYS) -> DataFrame:
    """About how many different customers ordered in the ``span_days`` days up to each day of the calendar.

    ``summaries`` are the stored rows of ``daily_customers``. A customer in two summaries
    counts once in their union, so a span of any length is the union of two blocks of
    days that may overlap. Blocks of 1, 2, 4, 8... days are built from one another. The
    table has one row per calendar day, so a single task puts it in order.
    """
    calendar = summaries.sparkSession.range(days).select(
        F.date_sub(F.lit(as_datetime(as_of).date()), F.col("id").cast("int")).alias("full_date"))
    by_day = Window.orderBy("full_date")
    rows, width = calendar.join(summaries.withColumnRenamed("customers", "of_1"), "full_date", "left"), 1
    while 2 * width <= max(spans):
        block = F.col(f"of_{width}")
        rows, width = rows.withColumn(f"of_{2 * width}", _union(block, F.lag(block, width).over(by_day))), 2 * width
    counts = []
    for span in spans:
        width = 1 << span.bit_length() - 1
        block = F.col(f"of_{width}")
        whole = _union(block, F.lag(block, span - width).over(by_day)) if span > width else block
        counts.append(F.struct(F.lit(span).alias("span_days"), F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).alias("approx_customers")))
    return rows.select("full_date", F.array(*counts).alias("counts")).select("full_date", F.inline("counts"))


CUSTOMER_TIER_HISTORY_SQL = star_query("""
, ends AS (SELECT o.customer_id, d.full_date AS day, sum(sum(o.total_amount)) OVER (PARTITION BY o.customer_id ORDER BY d.full_date) AS spend
           FROM fact_orders o JOIN dim_date d ON d.date_key = o.order_date_key GROUP BY o.customer_id, d.full_date),
tiers AS (SELECT customer_id, day, CASE WHEN spend >= 5000 THEN 'Gold' WHEN spend >= 2000 THEN 'Silver' WHEN spend >= 500 THEN 'Bronze'
                                        ELSE 'Standard' END AS ltv_tier FROM ends),
changes AS (SELECT * FROM tiers QUALIFY ltv_tier IS DISTINCT FROM lag(ltv_tier) OVER (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, ltv_tier, day AS valid_from, coalesce(lead(day) OVER w, DATE '9999-12-31') AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY day)
""")
