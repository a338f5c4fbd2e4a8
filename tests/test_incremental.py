"""Batch-by-batch merges end equal to one merge of everything, and reapplying a batch changes nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from table_compare import assert_same, duck, rows_of_spark
from tillroll.operators import star_sql
from tillroll.operators.dimensions import dim_customer
from tillroll.plans import incremental, jobs
from tillroll.plans.star import build_marts, build_star
from tillroll.sources.tables import new_run_dir, read_raw, shared_dir

AS_OF = jobs.DEFAULT_AS_OF


def test_customer_merge_in_steps_equals_one_merge(spark, odd_dir):
    orders = read_raw(spark, odd_dir)["shop_orders"]
    dates = sorted(r[0] for r in orders.select(incremental.batch_date()).distinct().collect())
    cuts = [dates[len(dates) // 3], dates[2 * len(dates) // 3], dates[-1]]
    state = f"{shared_dir(spark)}/merge-{uuid.uuid4().hex}"
    snapshots = []
    for cut in cuts:
        arrived = orders.filter(incremental.batch_date() <= F.lit(cut))
        snapshots.append(rows_of_spark(incremental.customer_dimension_merge(spark, arrived, state, AS_OF)))
    # Running again with nothing new changes nothing.
    again = rows_of_spark(incremental.customer_dimension_merge(spark, orders, state, AS_OF))
    assert again == snapshots[-1]
    # Keys given in an early batch are kept later.
    early = {r[1]: r[0] for r in snapshots[0]}
    late = {r[1]: r[0] for r in snapshots[-1]}
    assert all(late[c] == k for c, k in early.items())
    sql = star_sql.CUSTOMER_DIMENSION_MERGE_SQL.replace("{as_of}", AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
    assert_same(incremental.customer_dimension_merge(spark, orders, state, AS_OF), duck(odd_dir), sql)


def _without_keys(df):
    keep = [c for c in df.columns if not c.endswith("_key") or c.endswith("date_key")]
    return rows_of_spark(df.select(*keep))


def test_incremental_refresh_ends_equal_to_full_refresh(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    dates = sorted(r[0] for r in raw["shop_orders"].select(incremental.batch_date()).distinct().collect())
    state = f"{shared_dir(spark)}/incr-{uuid.uuid4().hex}"
    for cut in [dates[len(dates) // 3], dates[2 * len(dates) // 3], dates[-1]]:
        arrived = {t: (df.filter(incremental.batch_date() <= F.lit(cut)) if t != "dq_rules" else df)
                   for t, df in raw.items()}
        incremental.incremental_warehouse_refresh(spark, arrived, state, AS_OF)
    counts = rows_of_spark(incremental.incremental_warehouse_refresh(spark, raw, state, AS_OF))
    assert len(counts) == 15
    _assert_equals_full_refresh(spark, raw, state)


def _assert_equals_full_refresh(spark, raw, state):
    star = build_star(spark, raw, AS_OF)
    latest = incremental.latest_tables(spark, state)
    for name, df in {**star, **build_marts(star, AS_OF)}.items():
        assert latest[name].columns == df.columns, name
        assert _without_keys(latest[name]) == _without_keys(df), name


def test_late_rows_and_a_later_load_time_end_equal_to_full_refresh(spark, odd_dir):
    raw = read_raw(spark, odd_dir)
    state = f"{shared_dir(spark)}/late-{uuid.uuid4().hex}"
    # Every load date arrives in parts, and purchases a run late.
    some = {"shop_orders": raw["shop_orders"].filter(F.crc32("order_id") % 3 == 0),
            "order_lines": raw["order_lines"].filter(F.crc32("sale_id") % 2 == 0),
            "purchase_orders": raw["purchase_orders"].filter("false")}
    incremental.incremental_warehouse_refresh(spark, some, state, AS_OF - dt.timedelta(days=60))
    more = {**some, "purchase_orders": raw["purchase_orders"]}
    incremental.incremental_warehouse_refresh(spark, more, state, AS_OF)
    incremental.incremental_warehouse_refresh(spark, raw, state, AS_OF)
    _assert_equals_full_refresh(spark, raw, state)


def test_customer_merge_takes_late_orders_and_a_later_load_time(spark, odd_dir):
    orders = read_raw(spark, odd_dir)["shop_orders"]
    state = f"{shared_dir(spark)}/merge-{uuid.uuid4().hex}"
    half = orders.filter(F.crc32("order_id") % 2 == 0)
    incremental.customer_dimension_merge(spark, half, state, AS_OF - dt.timedelta(days=60))
    incremental.customer_dimension_merge(spark, half, state, AS_OF)
    merged = incremental.customer_dimension_merge(spark, orders, state, AS_OF)
    assert _without_keys(merged) == _without_keys(dim_customer(orders, AS_OF))


def test_the_first_batch_is_computed_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    df = spark.range(100).selectExpr("id", "1 AS batch").mapInArrow(counted, "id long, batch int")
    path = new_run_dir(spark, "batches")
    incremental._replace_batches(df, path, True, 1)
    assert spark.read.parquet(path).count() == rows.value == 100
