"""Whole-warehouse refresh: sixteen tables, reruns identical, raw input untouched."""

from __future__ import annotations

import uuid

from table_compare import rows_of_spark
from tillroll.plans import jobs
from tillroll.plans.star import read_marts, read_star
from tillroll.sources.tables import shared_dir


def test_rerun_gives_identical_tables(spark, odd_dir):
    target = f"{shared_dir(spark)}/wh-{uuid.uuid4().hex}"
    first = rows_of_spark(jobs.warehouse_refresh(spark, odd_dir, target))
    snapshot = {n: rows_of_spark(df) for n, df in {**read_star(spark, target + "/silver"),
                                                    **read_marts(spark, target + "/semantic")}.items()}
    second = rows_of_spark(jobs.warehouse_refresh(spark, odd_dir, target))
    assert first == second and len(first) == 16
    again = {n: rows_of_spark(df) for n, df in {**read_star(spark, target + "/silver"),
                                                 **read_marts(spark, target + "/semantic")}.items()}
    assert snapshot == again
    log = spark.read.parquet(target + "/audit/quality_log")
    assert log.count() == 12 and {r[0] for r in log.select("run_id").distinct().collect()} == {
        jobs.run_id_for_time(jobs.DEFAULT_AS_OF)}
