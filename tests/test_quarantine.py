"""Quarantines and facts together account for every raw row exactly once."""

from __future__ import annotations

from table_compare import rows_of_spark
from tillroll.operators import cleanse
from tillroll.plans import jobs
from tillroll.plans.star import build_star
from tillroll.sources.tables import read_raw


def test_orders_split_between_fact_and_quarantine(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    star = build_star(spark, raw, jobs.DEFAULT_AS_OF)
    rejected = cleanse.rejected_orders(raw["shop_orders"], jobs.DEFAULT_AS_OF)
    assert rejected.count() + star["fact_orders"].count() == raw["shop_orders"].count()
    kept = star["fact_orders"].select("order_id", "customer_id", "store_id", "total_amount")
    dropped = rejected.select("order_id", "customer_id", "store_id", "total_amount")
    assert rows_of_spark(kept.unionByName(dropped)) == rows_of_spark(
        raw["shop_orders"].select("order_id", "customer_id", "store_id", "total_amount"))


def test_lines_reach_fact_or_quarantine(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    star = build_star(spark, raw, jobs.DEFAULT_AS_OF)
    rejected = cleanse.rejected_sales(raw["order_lines"], star["fact_orders"])
    reached = star["fact_sales"].select("sale_id").distinct()
    never = raw["order_lines"].select("sale_id").subtract(reached)
    assert never.subtract(rejected.select("sale_id")).count() == 0
