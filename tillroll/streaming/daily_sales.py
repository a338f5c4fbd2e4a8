"""The daily sales mart, kept current while sales lines stream in.

Each micro-batch reduces its valid lines to one contribution per sale date and
order_id, written to a folder of its own. A batch that is replayed after a stop
replaces that folder and so isn't counted twice. The months that the batch touched are
then recomputed from all their contributions and replace those months of the mart.

Contributions don't depend on orders: a line whose order is unknown is kept, and
counts once the order is there. Orders are read whole at each start, and the mart is
rebuilt from the contributions then, so orders that were added, corrected or
repeated since the last start take effect. A new load time does so in the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import as_datetime
from tillroll.operators.dimensions import CALENDAR_DAYS
from tillroll.operators.marts import daily_summary_from_orders
from tillroll.operators.sold import stored_orders
from tillroll.sources.schemas import MV_DAILY_SALES_SUMMARY, ORDER_LINES
from tillroll.sources.tables import path_exists, replace_table
from tillroll.streaming.sources import read_stream

CONTRIBUTION = "order_id string, lines long, qty long, gross decimal(38,2), net decimal(38,2), full_date date, batch long"


def _contributions(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("sale_date").alias("full_date"), "order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("qty"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("gross"), F.sum("net_amount").cast("decimal(38,2)").alias("net"))


def daily_sales_stream(spark: SparkSession, source_root: str, orders: DataFrame, mart: str, state: str,
                       as_of: dt.datetime | str, available_now: bool = True, days: int = CALENDAR_DAYS):
    """Start the streaming maintenance of the daily mart at ``mart``; returns the started query."""
    orders_path, contrib_path = state + "/orders", state + "/contrib"
    replace_table(stored_orders(orders, as_of).select("order_id", "total_amount"), orders_path)
    known = spark.read.parquet(orders_path)
    last = as_datetime(as_of).date()
    calendar = F.col("full_date").between(F.lit(last - dt.timedelta(days=days - 1)), F.lit(last))

    def kept() -> DataFrame:
        return spark.read.schema(CONTRIBUTION).parquet(contrib_path).withColumn("month", F.trunc("full_date", "month"))

    def publish(contributions: DataFrame, replaced: str) -> None:
        per_order = contributions.filter(calendar).groupBy("full_date", "order_id").agg(
            *[F.sum(c).alias(c) for c in ("lines", "qty", "gross", "net")])
        # At most one row per calendar day: one task writes them, one file per month.
        (daily_summary_from_orders(per_order.join(known, "order_id"), as_of).withColumn("month", F.trunc("full_date", "month"))
         .repartition(1).write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("month").parquet(mart))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Files hold ranges of dates, so later reads of some months skip most of them.
        _contributions(batch).repartitionByRange("full_date", "order_id").write.mode("overwrite").parquet(f"{contrib_path}/batch={batch_id}")
        # At most one row per calendar month, so the broadcast is small.
        touched = kept().filter((F.col("batch") == batch_id) & calendar).select("month").distinct()
        publish(kept().join(F.broadcast(touched), "month"), "dynamic")

    if path_exists(spark, contrib_path):
        publish(kept(), "static")
    lines = read_stream(spark, source_root, "order_lines", ORDER_LINES).filter(
        "quantity > 0 AND net_amount >= 0 AND order_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL")
    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", state + "/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The streamed mart with its columns in the declared order."""
    return spark.read.schema(MV_DAILY_SALES_SUMMARY).parquet(mart).select(*MV_DAILY_SALES_SUMMARY.names)
