"""Streaming jobs over files that arrive in several deliveries, across stops, restarts and replays."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck, rows_of_spark
from tillroll.operators import marts, quality
from tillroll.plans import jobs
from tillroll.sources.tables import read_raw, shared_dir
from tillroll.streaming import daily_sales, enriched_lines, ingest, order_quality

AS_OF = jobs.DEFAULT_AS_OF


def _deliver(df, folder: str, part: int, parts: int) -> None:
    """Append one delivery: the rows whose hash falls in slice ``part`` of ``parts``."""
    df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed micro-batch, as a crash after the sink write but before the commit would."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def root(spark):
    return f"{shared_dir(spark)}/stream-{uuid.uuid4().hex}"


def test_ingest_survives_restart(spark, sf001, root):
    lines = read_raw(spark, sf001)["order_lines"]
    # Extra rows without a sale_id, made up for the test, must go to the quarantine.
    orphans = lines.limit(3).withColumn("sale_id", F.lit(None).cast("string"))
    src = root + "/src/order_lines"
    _deliver(lines, src, 0, 3)
    _deliver(lines, src, 1, 3)
    for q in ingest.order_lines_stream_ingest(spark, root + "/src", root + "/t", root + "/q", root + "/cp"):
        q.awaitTermination()
    _deliver(lines, src, 2, 3)
    orphans.write.mode("append").parquet(src)
    for q in ingest.order_lines_stream_ingest(spark, root + "/src", root + "/t", root + "/q", root + "/cp"):
        q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(root + "/t")) == rows_of_spark(lines)
    assert spark.read.parquet(root + "/q").count() == 3


def test_dedup_drops_late_copies(spark, sf001, root):
    lines = read_raw(spark, sf001)["order_lines"]
    src = root + "/src/order_lines"
    _deliver(lines, src, 0, 2)
    q = ingest.order_lines_stream_dedup(spark, root + "/src", root + "/t", root + "/cp")
    q.awaitTermination()
    _deliver(lines, src, 1, 2)
    _deliver(lines, src, 0, 2)
    q = ingest.order_lines_stream_dedup(spark, root + "/src", root + "/t", root + "/cp")
    q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(root + "/t")) == rows_of_spark(lines.distinct())


def test_daily_mart_stream_equals_batch_after_replay(spark, sf001, root):
    raw = read_raw(spark, sf001)
    src = root + "/src/order_lines"
    mart, state = root + "/mart", root + "/state"
    for part in range(3):
        _deliver(raw["order_lines"], src, part, 3)
        daily_sales.daily_sales_stream(spark, root + "/src", raw["shop_orders"], mart, state, AS_OF).awaitTermination()
    _drop_last_commit(state + "/checkpoint")
    daily_sales.daily_sales_stream(spark, root + "/src", raw["shop_orders"], mart, state, AS_OF).awaitTermination()
    sql = marts.DAILY_SALES_SUMMARY_SQL.replace("{as_of}", AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
    assert_same(daily_sales.read_daily_mart(spark, mart), duck(sf001), sql)


def test_daily_mart_takes_up_orders_that_change_between_starts(spark, sf001, root):
    """Lines arrive before their orders, and orders are added, corrected and repeated between the starts."""
    raw = read_raw(spark, sf001)
    orders, mart, state = raw["shop_orders"], root + "/mart", root + "/state"
    early = orders.filter("crc32(order_id) % 3 > 0").withColumn("total_amount", F.col("total_amount") + 1)
    for part, known in enumerate([early.limit(0), early, orders]):
        _deliver(raw["order_lines"], root + "/src/order_lines", part, 3)
        daily_sales.daily_sales_stream(spark, root + "/src", known, mart, state, AS_OF).awaitTermination()
    sql = marts.DAILY_SALES_SUMMARY_SQL.replace("{as_of}", AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
    assert_same(daily_sales.read_daily_mart(spark, mart), duck(sf001), sql)


def test_lines_and_orders_find_each_other_across_restarts(spark, odd_dir, root):
    raw = read_raw(spark, odd_dir)
    pairs, checkpoint = root + "/pairs", root + "/cp"
    for deliveries in ([("order_lines", 0)], [("shop_orders", 0), ("order_lines", 1)], [("shop_orders", 1)]):
        for table in ("order_lines", "shop_orders"):
            _deliver(raw[table].limit(0), f"{root}/src/{table}", 0, 2)
        for table, part in deliveries:
            _deliver(raw[table], f"{root}/src/{table}", part, 2)
        enriched_lines.order_lines_enriched_stream(spark, root + "/src", pairs, checkpoint, parts=2).awaitTermination()
    assert_same(enriched_lines.enriched_lines(spark, pairs), duck(odd_dir), enriched_lines.ENRICHED_LINES_SQL)


def test_held_orders_are_kept_once_and_a_repeated_batch_adds_nothing(spark, sf001, root):
    raw = read_raw(spark, sf001)
    for table in ("order_lines", "shop_orders"):
        _deliver(raw[table], f"{root}/src/{table}", 0, 1)
    for _ in range(2):
        query = enriched_lines.order_lines_enriched_stream(spark, root + "/src", root + "/pairs", root + "/cp")
        query.awaitTermination()
        held = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
        assert max(held) <= raw["order_lines"].count() + raw["shop_orders"].count()
        assert_same(enriched_lines.enriched_lines(spark, root + "/pairs"), duck(sf001), enriched_lines.ENRICHED_LINES_SQL)
        _drop_last_commit(root + "/cp")


def test_lines_of_a_very_frequent_order_are_split(spark):
    # Rows made up for the test: order A has 40 lines, B has 2.
    lines = spark.createDataFrame([(f"S{i}", "A" if i < 40 else "B", None, i, None, None) for i in range(42)],
                                  "sale_id string, order_id string, product_id string, quantity int, net_amount decimal(18,2), sale_date timestamp_ntz")
    orders = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("C", 4)], "order_id string, version int")
    found = enriched_lines.match(lines, orders, parts=4, often=10).select("sale_id", "version").collect()
    assert sorted(map(tuple, found)) == sorted([(f"S{i}", v) for i in range(40) for v in (1, 2)] + [("S40", 3), ("S41", 3)])


def test_order_quality_stream_counts(spark, odd_dir, root):
    raw = read_raw(spark, odd_dir)
    src = root + "/src/shop_orders"
    for part in range(2):
        _deliver(raw["shop_orders"], src, part, 2)
        for q in order_quality.order_quality_stream(spark, root + "/src", raw["dq_rules"], root + "/s", AS_OF):
            q.awaitTermination()
    sql = quality.ORDER_QUALITY_STREAM_SQL.replace("{as_of}", AS_OF.strftime("%Y-%m-%d %H:%M:%S"))
    assert_same(order_quality.order_quality_counts(spark, raw["dq_rules"], root + "/s"), duck(odd_dir), sql)
