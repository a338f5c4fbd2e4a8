"""Whole-warehouse runs: raw layer generation and the full refresh.

A refresh runs the quality audit, the star schema and the marts in order with
one load time. Every table is written with overwrite semantics and every value
is deterministic, so rerunning after a stop at any point, or after success,
leaves the same tables; no table keeps rows of an earlier run. A FAIL in the
audit is logged and does not stop the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import generate, quality
from tillroll.plans.star import marts_refresh, row_counts, star_schema_build
from tillroll.sources.schemas import QUALITY_LOG, RAW_TABLES
from tillroll.sources.tables import replace_table, table_path


def warehouse_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], target: str,
                      as_of: dt.datetime | str, run_id: str) -> DataFrame:
    """Audit, then star schema, then marts under ``target``; one row count per written table (16)."""
    log_path = table_path(target + "/audit", "quality_log")
    replace_table(quality.quality_audit(raw, raw["dq_rules"], run_id, as_of), log_path, QUALITY_LOG)
    audit_counts = row_counts({"quality_log": spark.read.parquet(log_path)})
    star_counts = star_schema_build(spark, raw, target + "/silver", as_of)
    mart_counts = marts_refresh(spark, target + "/silver", target + "/semantic", as_of)
    return audit_counts.unionByName(star_counts).unionByName(mart_counts)


def raw_layer_generate(spark: SparkSession, target: str, as_of: dt.datetime | str, seed: int = 42,
                       n_orders: int = 30_000, n_sales: int = 60_000, n_purchases: int = 10_000) -> DataFrame:
    """Generate and write the three raw tables under ``target``; one row count per table."""
    tables = {
        "shop_orders": generate.generate_orders(spark, as_of, n_orders, seed),
        "order_lines": generate.generate_sales(spark, as_of, n_sales, n_orders, seed),
        "purchase_orders": generate.generate_purchases(spark, as_of, n_purchases, seed),
    }
    stored = {}
    for name, df in tables.items():
        path = table_path(target, name)
        replace_table(df, path, RAW_TABLES[name][0])
        stored[name] = spark.read.parquet(path)
    return row_counts(stored)
