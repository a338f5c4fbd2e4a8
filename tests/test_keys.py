"""Surrogate keys are dense, unique and independent of partitioning."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.keys import details_of_repeated, with_surrogate_key
from tillroll.sources.tables import read_raw


def test_keys_do_not_depend_on_layout(spark, sf001):
    orders = read_raw(spark, sf001)["shop_orders"]
    one = with_surrogate_key(orders.coalesce(1), "order_key", "order_id")
    many = with_surrogate_key(orders.repartition(13), "order_key", "order_id", buckets=97)
    many_default = with_surrogate_key(orders.repartition(7, "store_id"), "order_key", "order_id")
    rows_one = sorted(one.collect())
    assert rows_one == sorted(many_default.collect())
    keys = sorted(r["order_key"] for r in many.collect())
    assert keys == list(range(1, orders.count() + 1))


def test_copies_get_distinct_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "k string, v int")
    keyed = with_surrogate_key(df, "key", "k").collect()
    assert sorted(r["key"] for r in keyed) == [1, 2, 3, 4, 5]


def test_details_that_only_order_copies_are_left_out_for_single_rows(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("b", 2, "w"), (None, 3, "z"), ("c", 4, None)], "id string, v int, detail string")
    short = details_of_repeated(df, "id", ["detail"])
    assert sorted(short.collect(), key=str) == sorted([("a", 1, None), ("b", 2, "y"), ("b", 2, "w"), (None, 3, None), ("c", 4, None)], key=str)
    assert details_of_repeated(df, "id", ["detail"], many=0) is df
    keyed = [{tuple(r) for r in with_surrogate_key(t, "key", "id", keep=["id", "v"]).collect()} for t in (df, short)]
    assert keyed[0] == keyed[1] and len(keyed[0]) == 5


def test_times_are_kept_as_days_for_single_rows(spark):
    a, b = dt.datetime(2026, 1, 2, 3, 4, 5), dt.datetime(2026, 1, 2)
    df = spark.createDataFrame([("a", a), ("b", a), ("b", a), ("c", None)], "id string, at timestamp_ntz")
    short = details_of_repeated(df, "id", [], ["at"])
    assert short.schema["at"].dataType == df.schema["at"].dataType
    assert sorted(short.collect(), key=str) == sorted([("a", b), ("b", a), ("b", a), ("c", None)], key=str)
