"""Approximate queries against their exact answers, within the stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.star import build_star
from tillroll.sources.tables import read_raw


def _within(approx: int, exact: int, share: float) -> bool:
    return abs(approx - exact) <= max(share * exact, 2)


def test_distinct_order_estimates(spark, sf001):
    star = build_star(spark, read_raw(spark, sf001), jobs.DEFAULT_AS_OF)
    cal = star["dim_date"].select("date_key", "full_date")
    exact = dict(star["fact_sales"].join(cal, F.col("sale_date_key") == F.col("date_key"))
                 .groupBy("full_date").agg(F.countDistinct("order_key")).collect())
    approx = dict(jobs.daily_distinct_orders_approx(spark, sf001).collect())
    assert approx.keys() == exact.keys()
    assert all(_within(approx[d], exact[d], 0.15) for d in exact)
    assert sum(_within(approx[d], exact[d], 0.10) for d in exact) >= 0.9 * len(exact)

    exact_p = dict(star["fact_sales"].groupBy("product_id").agg(F.countDistinct("order_key")).collect())
    approx_p = dict(jobs.product_order_count_approx(spark, sf001).collect())
    assert approx_p.keys() == exact_p.keys()
    assert all(_within(approx_p[p], exact_p[p], 0.15) for p in exact_p)


def test_delivery_quantiles_take_values_near_the_exact_rank(spark, odd_dir):
    star = build_star(spark, read_raw(spark, odd_dir), jobs.DEFAULT_AS_OF)
    days = {}
    rows = (star["fact_purchases"].filter((F.col("purchase_status") == "DELIVERED") & F.col("delivery_days").isNotNull())
            .select("supplier_id", "delivery_days").collect())
    for s, d in rows:
        days.setdefault(s, []).append(d)
    got = {r["supplier_id"]: r for r in jobs.supplier_delivery_quantiles(spark, odd_dir).collect()}
    assert got.keys() == days.keys()
    for s, values in days.items():
        values.sort()
        n = len(values)
        assert got[s]["delivered_count"] == n
        for p, col in ((0.5, "median_days"), (0.9, "p90_days")):
            lo, hi = max(1, math.floor(p * n - 0.01 * n)), min(n, math.ceil(p * n + 0.01 * n))
            assert got[s][col] in values[lo - 1:hi], (s, p, values, got[s][col])
