"""Sales lines with the customer, channel and status of their order, while both still arrive.

Lines and orders are one stream. Every micro-batch is kept, so whichever comes first
waits for the other however long that takes, and its rows are matched by one join with
everything that arrived before. Each pair of a line and an order version is written
once: a batch has its own folders and writes the same rows to them when it is repeated
after a stop. Orders may be corrected later, so readers take the latest version that has
arrived for each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import ORDER_LINES, SHOP_ORDERS
from tillroll.streaming.sources import read_stream

LINE = ["sale_id", "order_id", "product_id", "quantity", "net_amount", "sale_date"]
# The fields that tell versions of an order apart; the greatest version counts, compared in this order.
VERSION = ["ingested_at", "order_status", "total_amount", "order_date", "customer_id", "channel"]
# An order_id with more than OFTEN lines is matched in PARTS tasks; the order goes to each of them.
OFTEN, PARTS = 1_000_000, 8


def match(lines: DataFrame, orders: DataFrame, parts: int = PARTS, often: int = OFTEN) -> DataFrame:
    """Each line with each version of its order."""
    # At most one id for every ``often`` lines, so this stays small enough to broadcast.
    hot = F.broadcast(lines.groupBy("order_id").count().filter(F.col("count") > often).select("order_id", F.lit(parts).alias("parts")))
    split = F.coalesce("parts", F.lit(1))
    lines = lines.join(hot, "order_id", "left").withColumn("part", F.pmod(F.xxhash64("sale_id"), split).cast("int"))
    orders = orders.join(hot, "order_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), split - 1)))
    return lines.drop("parts").join(orders.drop("parts"), ["order_id", "part"]).select(*LINE, "version")


def order_lines_enriched_stream(spark: SparkSession, source_root: str, pairs: str, checkpoint: str, available_now: bool = True,
                                parts: int = PARTS):
    """Start writing pairs of lines and order versions to ``pairs``; returns the started query.

    The rows that have arrived are kept in the folder ``arrived`` of ``checkpoint``.
    """
    lines = read_stream(spark, source_root, "order_lines", ORDER_LINES).select(F.struct(*LINE).alias("line"))
    orders = read_stream(spark, source_root, "shop_orders", SHOP_ORDERS).select(F.struct("order_id", F.struct(*VERSION).alias("version")).alias("order"))
    both = lines.unionByName(orders, allowMissingColumns=True).filter("coalesce(line.order_id, order.order_id) IS NOT NULL")
    kept = checkpoint.rstrip("/") + "/arrived"

    def add(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept}/batch={number}")
        rows = spark.read.schema(batch.schema.add("batch", "long")).parquet(kept)
        now, before = F.col("batch") == number, F.col("batch") < number
        lines_of = lambda when: rows.filter(when & F.col("line").isNotNull()).select("line.*")
        orders_of = lambda when: rows.filter(when & F.col("order").isNotNull()).select("order.*").distinct()
        found = match(lines_of(now), orders_of(now | before), parts)
        if number:
            # A version that arrives again has its pairs already.
            found = found.union(match(lines_of(before), orders_of(now).subtract(orders_of(before)), parts))
        found.write.mode("overwrite").parquet(f"{pairs}/batch={number}")

    writer = both.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def enriched_lines(spark: SparkSession, pairs: str) -> DataFrame:
    """One row per line whose order has arrived, with the fields of the order's latest version."""
    found = spark.read.parquet(pairs)
    latest = found.groupBy("order_id").agg(F.max("version").alias("latest"))
    return (found.join(latest, "order_id").filter(F.col("version").eqNullSafe(F.col("latest")))
            .select(*LINE, *[f"version.{c}" for c in ("customer_id", "order_date", "order_status", "channel")]))


ENRICHED_LINES_SQL = """
SELECT l.sale_id, l.order_id, l.product_id, l.quantity, l.net_amount, l.sale_date, o.customer_id, o.order_date, o.order_status, o.channel
FROM order_lines l JOIN (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, order_status DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST, channel DESC NULLS LAST) = 1) o USING (order_id)
"""
