"""Results stay exact when one key holds a third of all rows.

The tables are derived from the test data with made-up hot keys: a third of
the orders move to one customer and store, a third of the lines to one product
and a third to an order id that no order carries, a third of the purchases to
one supplier.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck
from tillroll.operators import cleanse, marts, quality, reports, star_sql
from tillroll.plans import jobs
from tillroll.sources.tables import read_raw, shared_dir

AS_OF = jobs.DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S")


def _third(*cols):
    return F.pmod(F.xxhash64(*cols), F.lit(3)) == 0


@pytest.fixture(scope="module")
def hot_root(spark, sf001):
    raw = read_raw(spark, sf001)
    root = f"{shared_dir(spark)}/skew-{uuid.uuid4().hex}"
    o = raw["shop_orders"]
    o = (o.withColumn("customer_id", F.when(_third("order_id"), F.lit("CUST-00001")).otherwise(F.col("customer_id")))
         .withColumn("store_id", F.when(_third("order_id", "total_amount"), F.lit("STORE-001"))
                     .otherwise(F.col("store_id"))))
    ln = raw["order_lines"]
    ln = (ln.withColumn("product_id", F.when(_third("sale_id"), F.lit("PROD-00001")).otherwise(F.col("product_id")))
          .withColumn("order_id", F.when(_third("sale_id", "quantity"), F.lit("ORD-000000"))
                      .otherwise(F.col("order_id"))))
    p = raw["purchase_orders"]
    p = p.withColumn("supplier_id", F.when(_third("purchase_id"), F.lit("SUPP-001")).otherwise(F.col("supplier_id")))
    for name, df in {"shop_orders": o, "order_lines": ln, "purchase_orders": p, "dq_rules": raw["dq_rules"]}.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


CASES = {
    "sale_facts": (jobs.sale_facts, star_sql.star_query("SELECT * FROM fact_sales")),
    "order_facts": (jobs.order_facts, star_sql.star_query("SELECT * FROM fact_orders")),
    "monthly_revenue": (jobs.monthly_revenue, marts.MONTHLY_REVENUE_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, marts.CUSTOMER_LIFETIME_VALUE_SQL),
    "store_performance": (jobs.store_performance, marts.STORE_PERFORMANCE_SQL),
    "supplier_performance": (jobs.supplier_performance, marts.SUPPLIER_PERFORMANCE_SQL),
    "product_sales_totals": (jobs.product_sales_totals, marts.PRODUCT_SALES_TOTALS_SQL),
    "orphan_order_ids": (jobs.orphan_order_ids, reports.ORPHAN_ORDER_IDS_SQL),
    "rejected_sales_quarantine": (jobs.rejected_sales_quarantine, cleanse.REJECTED_SALES_SQL),
    "orphan_reference_check": (jobs.orphan_reference_check, quality.ORPHAN_REFERENCE_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_keys_give_exact_results(spark, hot_root, name):
    job, sql = CASES[name]
    assert_same(job(spark, hot_root), duck(hot_root), sql.replace("{as_of}", AS_OF))
