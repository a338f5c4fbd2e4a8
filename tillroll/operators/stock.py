"""Goods received and sold: what sold units cost, daily stock levels, and sales below cost.

Each of these follows a product through time. To keep a product with a large share of
all rows from filling one task, totals are carried from day to day on one row per
product and day, and single purchases and sales are put in order only within their day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.columns import as_datetime, money
from tillroll.operators.dimensions import CALENDAR_DAYS
from tillroll.operators.sold import received_purchases, within_calendar
from tillroll.operators.star_sql import star_query


def earlier_days() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)


def receipt_ranges(purchases: DataFrame) -> DataFrame:
    """Each purchase received with the range of units it covers: ``first`` to ``last``, counted per product from 1.

    Units count by delivery time, then purchase_id, then unit_cost. Purchases without a
    unit cost take no part.
    """
    received = received_purchases(purchases).filter("unit_cost IS NOT NULL").withColumn("day", F.to_date("actual_delivery"))
    days = received.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))
    before = days.select("product_id", "day", F.coalesce(F.sum("units").over(earlier_days()), F.lit(0)).alias("before"))
    within = Window.partitionBy("product_id", "day").orderBy("actual_delivery", "purchase_id", "unit_cost").rowsBetween(
        Window.unboundedPreceding, 0)
    last = F.col("before") + F.sum("quantity").over(within)
    return received.join(before, ["product_id", "day"]).select(
        "product_id", "unit_cost", (last - F.col("quantity") + 1).alias("first"), last.alias("last"))


def cost_of_goods_sold(sold: DataFrame, purchases: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Units sold, revenue, cost and margin per month and product, first in, first out.

    The n-th unit sold of a product costs what its n-th unit received did, even if that
    arrived later. ``uncosted_units`` are those beyond all units received; the margin is
    NULL if there are any. ``sold`` comes from ``sold_lines``.
    """
    units, revenue = F.sum(F.col("quantity") * F.col("copies")), F.sum(F.col("net_amount") * F.col("copies"))
    months = (sold.filter(within_calendar("sale_date", as_of))
              .groupBy("product_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
              .agg(units.alias("total_sold"), revenue.alias("revenue")))
    # At most one row per calendar month and product.
    until = F.sum("total_sold").over(Window.partitionBy("product_id").orderBy("year", "month"))
    months = months.withColumn("until", until).withColumn("since", F.col("until") - F.col("total_sold") + 1)
    shared = (months.select("product_id", "year", "month", "since", "until")
              .join(receipt_ranges(purchases), "product_id")
              .filter((F.col("first") <= F.col("until")) & (F.col("last") >= F.col("since")))
              .withColumn("units", F.least("last", "until") - F.greatest("first", "since") + 1))
    costs = shared.groupBy("product_id", "year", "month").agg(
        F.sum("units").alias("costed"), F.sum(F.col("units") * F.col("unit_cost")).alias("cost"))
    uncosted = F.col("total_sold") - F.coalesce("costed", F.lit(0))
    cost = money(F.coalesce("cost", F.lit(0)))
    return months.join(costs, ["product_id", "year", "month"], "left").select(
        "year", "month", "product_id", "total_sold", uncosted.alias("uncosted_units"), money("revenue").alias("revenue"),
        cost.alias("cost"), F.when(uncosted == 0, money(F.col("revenue") - cost)).alias("gross_margin"))


def daily_stock_levels(sold: DataFrame, purchases: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Units received, sold and left per product and day, from its first movement to the load date.

    Stock starts from zero at the first movement within the calendar, so it may be
    negative. Days without movement have a row too. ``sold`` comes from ``sold_lines``.
    """
    moved = (sold.filter(within_calendar("sale_date", as_of))
             .select("product_id", F.to_date("sale_date").alias("full_date"), F.lit(0).alias("received"),
                     (F.col("quantity") * F.col("copies")).alias("sold"))
             .union(received_purchases(purchases).filter(within_calendar("actual_delivery", as_of))
                    .select("product_id", F.to_date("actual_delivery"), "quantity", F.lit(0)))
             .groupBy("product_id", "full_date").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold")))
    # Each movement's row also stands for the days up to the next one.
    by_day = Window.partitionBy("product_id").orderBy("full_date")
    following = F.coalesce(F.lead("full_date").over(by_day), F.date_add(F.lit(as_datetime(as_of).date()), 1))
    closing = F.sum(F.col("received") - F.col("sold")).over(by_day)
    spans = moved.select("*", closing.alias("closing_stock"), F.sequence("full_date", F.date_sub(following, 1)).alias("days"))
    return spans.select("product_id", F.posexplode("days").alias("later", "day"), "received", "sold", "closing_stock").select(
        "product_id", F.col("day").alias("full_date"),
        *[F.when(F.col("later") == 0, F.col(c)).otherwise(0).alias(c) for c in ("received", "sold")], "closing_stock")


def sales_at_last_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each valid sale with the unit cost of the product's latest delivery at or before it, and the margin.

    Of deliveries at the same time the greatest purchase_id counts, then the greatest
    unit cost. Sales without an earlier delivery, a product or a date have no cost.
    """
    sales = sales.select("sale_id", "product_id", "sale_date", "quantity", "net_amount")
    known = F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
    costs = received_purchases(purchases).filter("unit_cost IS NOT NULL").select(
        "product_id", F.to_date("actual_delivery").alias("day"), F.col("actual_delivery").alias("time"), "purchase_id", "unit_cost")
    dated = sales.filter(known).withColumn("day", F.to_date("sale_date"))

    # The cost in force when a day begins, for each day with a sale or a delivery.
    newest = costs.groupBy("product_id", "day").agg(F.max_by("unit_cost", F.struct("time", "purchase_id", "unit_cost")).alias("newest"))
    days = newest.unionByName(dated.select("product_id", "day").distinct(), allowMissingColumns=True).groupBy("product_id", "day").agg(
        F.max("newest").alias("newest"))
    opening = days.select("product_id", "day", F.last("newest", ignorenulls=True).over(earlier_days()).alias("opening_cost"))

    # Within a day sales follow the deliveries made at the same time.
    events = costs.withColumn("is_sale", F.lit(False)).unionByName(
        dated.withColumns({"time": F.col("sale_date"), "is_sale": F.lit(True)}), allowMissingColumns=True)
    so_far = Window.partitionBy("product_id", "day").orderBy("time", "is_sale", "purchase_id", "unit_cost").rowsBetween(
        Window.unboundedPreceding, 0)
    costed = (events.withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far)).filter("is_sale")
              .join(opening, ["product_id", "day"]).withColumn("unit_cost", F.coalesce("unit_cost", "opening_cost")))
    out = costed.select(*sales.columns, "unit_cost").union(
        sales.filter(~known).withColumn("unit_cost", F.lit(None).cast("decimal(18,2)")))
    margin = money(F.col("net_amount") - F.col("quantity") * F.col("unit_cost"))
    return out.withColumn("margin", margin).withColumn("sold_at_loss", F.col("margin") < 0)


# Expected rows stated in DuckDB SQL.
_RECEIVED = "purchase_status = 'DELIVERED' AND quantity > 0 AND actual_delivery IS NOT NULL AND product_id IS NOT NULL"

COST_OF_GOODS_SOLD_SQL = star_query(f"""
, sold AS (SELECT d.year, d.month, f.product_id, sum(f.quantity) AS units, sum(f.net_amount) AS revenue
           FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key GROUP BY ALL),
s AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY year, month) AS until FROM sold),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY actual_delivery, purchase_id, unit_cost
                                    ROWS UNBOUNDED PRECEDING) AS upto
      FROM valid_purchases WHERE {_RECEIVED} AND unit_cost IS NOT NULL),
m AS (SELECT s.*, CASE WHEN r.upto IS NULL THEN 0 ELSE least(s.until, r.upto) - greatest(s.until - s.units, r.upto - r.quantity) END AS n,
             r.unit_cost
      FROM s LEFT JOIN r ON r.product_id = s.product_id AND r.upto > s.until - s.units AND r.upto - r.quantity < s.until)
SELECT year, month, product_id, CAST(units AS BIGINT) AS total_sold, CAST(units - sum(n) AS BIGINT) AS uncosted_units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(n * unit_cost), 0) AS DECIMAL(18,2)) AS cost,
       CASE WHEN units = sum(n) THEN CAST(revenue - coalesce(sum(n * unit_cost), 0) AS DECIMAL(18,2)) END AS gross_margin
FROM m GROUP BY year, month, product_id, units, revenue
""")

DAILY_STOCK_LEVELS_SQL = star_query(f"""
, moved AS (
  SELECT f.product_id, d.full_date, 0 AS received, f.quantity AS sold FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key
  UNION ALL
  SELECT product_id, d.full_date, quantity, 0 FROM valid_purchases JOIN dim_date d ON d.full_date = CAST(actual_delivery AS DATE)
  WHERE {_RECEIVED}),
days AS (SELECT p.product_id, d.full_date FROM (SELECT product_id, min(full_date) AS first FROM moved GROUP BY product_id) p
         JOIN dim_date d ON d.full_date >= p.first),
sums AS (SELECT product_id, full_date, coalesce(sum(received), 0) AS received, coalesce(sum(sold), 0) AS sold
         FROM days LEFT JOIN moved USING (product_id, full_date) GROUP BY product_id, full_date)
SELECT product_id, full_date, CAST(received AS BIGINT) AS received, CAST(sold AS BIGINT) AS sold,
       CAST(sum(received - sold) OVER (PARTITION BY product_id ORDER BY full_date) AS BIGINT) AS closing_stock
FROM sums
""")

SALES_AT_LAST_COST_SQL = star_query(f"""
, costs AS (SELECT product_id, actual_delivery, unit_cost FROM valid_purchases WHERE {_RECEIVED} AND unit_cost IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY product_id, actual_delivery ORDER BY purchase_id DESC, unit_cost DESC) = 1)
SELECT s.sale_id, s.product_id, s.sale_date, s.quantity, s.net_amount, c.unit_cost,
       CAST(s.net_amount - s.quantity * c.unit_cost AS DECIMAL(18,2)) AS margin, s.net_amount < s.quantity * c.unit_cost AS sold_at_loss
FROM valid_sales s ASOF LEFT JOIN costs c ON c.product_id = s.product_id AND c.actual_delivery <= s.sale_date
""")
