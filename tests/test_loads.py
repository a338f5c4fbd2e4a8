"""Loads keep every delivered row unchanged and refuse rows without an identifier."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_compare import rows_of_spark
from tillroll.sources.loads import LoadRejected, load_raw_table
from tillroll.sources.tables import read_raw, shared_dir


def test_load_round_trip_and_rerun(spark, odd_dir):
    target = f"{shared_dir(spark)}/load-{uuid.uuid4().hex}/order_lines"
    src = os.path.join(odd_dir, "order_lines.parquet")
    first = rows_of_spark(load_raw_table(spark, src, "order_lines", target))
    again = rows_of_spark(load_raw_table(spark, src, "order_lines", target))
    assert first == rows_of_spark(read_raw(spark, odd_dir)["order_lines"]) == again


def test_null_identifier_rejects_and_keeps_earlier_table(spark, sf001):
    root = f"{shared_dir(spark)}/load-{uuid.uuid4().hex}"
    good = load_raw_table(spark, os.path.join(sf001, "shop_orders.parquet"), "shop_orders", root + "/shop_orders")
    before = good.count()
    # A delivery with one order missing its identifier, made up for the test.
    bad_src = root + "/delivery"
    read_raw(spark, sf001)["shop_orders"].limit(5).withColumn(
        "order_id", F.when(F.col("order_id") == F.lit("ORD-000001"), F.lit("x")).otherwise(F.lit(None))
    ).write.parquet(bad_src)
    with pytest.raises(LoadRejected):
        load_raw_table(spark, bad_src, "shop_orders", root + "/shop_orders")
    assert spark.read.parquet(root + "/shop_orders").count() == before
