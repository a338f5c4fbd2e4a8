"""Hand-written edge cases run through the quality audit, the star schema and every mart.

The rows below are made up for the test: each one isolates one rule (a
boundary, a NULL, a duplicate, a rounding tie) and the expected values are
worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans.star import build_marts, build_star
from tillroll.sources.schemas import DQ_RULES, ORDER_LINES, PURCHASE_ORDERS, SHOP_ORDERS

AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0)

ORDERS_CSV = """order_id,customer_id,order_date,order_status,total_amount,store_id
O1,C1,2024-03-01 10:00:00,DELIVERED,3000.00,S1
O2,C1,2024-03-02 10:00:00,SHIPPED,2000.00,S1
O3,C2,2024-03-15 12:00:00,PENDING,499.99,S2
O4,C2,2022-03-16 10:00:00,DELIVERED,100.00,S2
O5,,2024-03-01 10:00:00,PENDING,10.00,S1
O6,C3,2024-03-01 10:00:00,PENDING,-5.00,S1
O7,C3,2024-03-15 12:00:01,PENDING,10.00,S3
O8,C3,2024-03-01 10:00:00,UNKNOWN,10.00,S1
O9,C3,2024-03-01 10:00:00,,10.00,S1
O10,C4,2024-03-03 10:00:00,PROCESSING,250.00,S2
O10,C4,2024-03-03 10:00:00,PROCESSING,250.00,S2
"""

LINES_CSV = """sale_id,order_id,product_id,product_name,category,quantity,unit_price,discount_pct,net_amount,sale_date,store_id
L1,O1,P1,Alpha,Storage,2,10.00,0.00,20.00,2024-03-01 10:00:00,S1
L2,O1,P1,Beta,Electronics,1,10.01,50.00,5.01,2024-03-01 10:00:00,S2
L3,O2,P2,Gamma,Networking,1,100.00,10.00,90.00,2024-03-01 10:00:00,S1
L4,O1,P2,Gamma,Networking,0,100.00,0.00,0.00,2024-03-01 10:00:00,S1
L5,OX,P2,Gamma,Networking,1,50.00,0.00,50.00,2024-03-02 10:00:00,S1
L6,,P2,Gamma,Networking,1,30.00,0.00,30.00,2024-03-02 10:00:00,S1
L7,O5,P2,Gamma,Networking,1,20.00,0.00,20.00,2024-03-02 10:00:00,S1
L8,O10,P3,Delta,Computing,1,1.00,0.00,1.00,2024-03-03 10:00:00,S2
L9,O2,P3,Delta,Computing,1,-2.00,0.00,-2.00,2024-03-03 10:00:00,S1
L10,O4,P1,Alpha,Storage,3,10.00,0.00,30.00,2022-03-16 10:00:00,S2
"""

PURCHASES_CSV = """purchase_id,supplier_id,supplier_name,product_id,quantity,unit_cost,total_cost,purchase_date,actual_delivery,purchase_status,store_id
B1,U1,Acme,P1,1,5.00,5.00,2024-03-01 23:59:00,2024-03-15 00:01:00,DELIVERED,S1
B2,U1,Zenith,P3,10,10.00,100.00,2024-03-01 23:59:00,2024-03-16 00:01:00,DELIVERED,S1
B3,U1,Acme,P1,2,5.00,10.00,2024-02-10 10:00:00,2024-02-08 10:00:00,DELIVERED,S1
B4,U2,Bolt,P1,1,7.00,7.00,2024-03-05 10:00:00,,CANCELLED,S1
B5,,Acme,P1,1,1.00,1.00,2024-03-05 10:00:00,,ORDERED,S1
B6,U3,Core,P1,1,1.00,1.00,2024-03-05 10:00:00,,LOST,S1
B7,U3,Core,P1,1,-1.00,-1.00,2024-03-05 10:00:00,,ORDERED,S1
B8,U3,Core,P9,1,1.00,1.00,2024-03-05 10:00:00,,ORDERED,S1
B9,U3,Core,P1,1,1.00,1.00,2024-03-05 10:00:00,,ORDERED,S9
"""

RULES = [
    (1, "shop_orders", "NULL customer_id", "Completeness", "customer_id", "not_null", None, None, None, None, None),
    (2, "shop_orders", "Negative amount", "Validity", "total_amount", "below", Decimal("0.00"), False, None, None,
     None),
    (3, "shop_orders", "Future order_date", "Validity", "order_date", "after_as_of", None, None, None, None, None),
    (4, "shop_orders", "Invalid status", "Validity", "order_status", "allowed", None, None,
     ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED"], None, None),
    (5, "shop_orders", "Duplicate order_id", "Uniqueness", "order_id", "unique", None, None, None, None, None),
    (6, "order_lines", "NULL order_id", "Completeness", "order_id", "not_null", None, None, None, None, None),
    (7, "order_lines", "Orphaned order_id", "Ref. Integrity", "order_id", "exists_in", None, None, None,
     "shop_orders", "order_id"),
    (8, "order_lines", "Zero/neg quantity", "Validity", "quantity", "below", Decimal("0.00"), True, None, None, None),
    (9, "order_lines", "Negative net_amount", "Validity", "net_amount", "below", Decimal("0.00"), False, None, None,
     None),
    (10, "purchase_orders", "NULL supplier_id", "Completeness", "supplier_id", "not_null", None, None, None, None,
     None),
    (11, "purchase_orders", "Invalid status", "Validity", "purchase_status", "allowed", None, None,
     ["ORDERED", "IN_TRANSIT", "DELIVERED", "CANCELLED"], None, None),
    (12, "purchase_orders", "Negative cost", "Validity", "total_cost", "below", Decimal("0.00"), False, None, None,
     None),
]


def _frame(spark, text: str, schema):
    """A DataFrame of ``schema`` from CSV text; omitted columns and empty fields are NULL."""
    lines = io.StringIO(text).read().strip().splitlines()
    header = lines[0].split(",")
    rows = [dict(zip(header, ln.split(","), strict=True)) for ln in lines[1:]]
    strings = spark.createDataFrame(
        [tuple(r.get(f.name) or None for f in schema.fields) for r in rows],
        ", ".join(f"{f.name} string" for f in schema.fields),
    )
    return strings.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "shop_orders": _frame(spark, ORDERS_CSV, SHOP_ORDERS),
        "order_lines": _frame(spark, LINES_CSV, ORDER_LINES),
        "purchase_orders": _frame(spark, PURCHASES_CSV, PURCHASE_ORDERS),
        "dq_rules": spark.createDataFrame(RULES, DQ_RULES),
    }


@pytest.fixture(scope="module")
def star(spark, raw):
    return build_star(spark, raw, AS_OF)


@pytest.fixture(scope="module")
def mart(star):
    return build_marts(star, AS_OF)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_audit_grades_each_rule(raw):
    log = quality.quality_audit(raw, raw["dq_rules"], "run-1", AS_OF)
    got = {r["log_id"]: (r["failed_records"], r["total_records"], r["pass_rate"], r["status"]) for r in log.collect()}
    for rid in range(1, 6):
        assert got[rid] == (1, 11, Decimal("90.9091"), "WARN")
    for rid in range(6, 10):
        assert got[rid] == (1, 10, Decimal("90.0000"), "FAIL")
    for rid in range(10, 13):
        assert got[rid] == (1, 9, Decimal("88.8889"), "FAIL")
    assert {r["run_id"] for r in log.collect()} == {"run-1"}


def test_audit_of_empty_tables_passes(spark, raw):
    empty = {k: (v.limit(0) if k != "dq_rules" else v) for k, v in raw.items()}
    log = quality.quality_audit(empty, raw["dq_rules"], "run-2", AS_OF).collect()
    assert len(log) == 12
    assert {(r["total_records"], r["failed_records"], r["pass_rate"], r["status"]) for r in log} == {
        (1, 0, Decimal("100.0000"), "PASS")}


def test_empty_inputs_give_calendar_only(spark, raw):
    empty = {k: v.limit(0) for k, v in raw.items()}
    s = build_star(spark, empty, AS_OF)
    assert s["dim_date"].count() == 730
    for name in ["dim_customer", "dim_product", "dim_supplier", "dim_store", "fact_orders", "fact_sales",
                 "fact_purchases"]:
        assert s[name].count() == 0
    assert all(df.count() == 0 for df in build_marts(s, AS_OF).values())


def test_calendar_bounds(star):
    d = star["dim_date"]
    assert d.agg(F.min("full_date"), F.max("full_date")).first() == (dt.date(2022, 3, 17), dt.date(2024, 3, 15))


def test_dimensions(star):
    assert _rows(star["dim_customer"], "customer_id", "first_order_date") == [
        ("C1", dt.date(2024, 3, 1)), ("C2", dt.date(2022, 3, 16)), ("C4", dt.date(2024, 3, 3))]
    assert _rows(star["dim_product"], "product_id", "product_name", "category", "subcategory", "list_price") == [
        ("P1", "Beta", "Storage", "Data Storage", Decimal("10.00")),
        ("P2", "Gamma", "Networking", "Infrastructure", Decimal("50.00")),
        ("P3", "Delta", "Computing", "General", Decimal("-0.50")),
    ]
    assert _rows(star["dim_supplier"], "supplier_id", "supplier_name") == [
        ("U1", "Zenith"), ("U2", "Bolt"), ("U3", "Core")]
    assert _rows(star["dim_store"], "store_id") == [("S1",), ("S2",), ("S3",)]


def test_keys_are_dense(star):
    for name, key in [("dim_customer", "customer_key"), ("fact_orders", "order_key"), ("fact_sales", "sale_key")]:
        keys = sorted(r[0] for r in star[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_facts(star):
    assert _rows(star["fact_orders"], "order_id", "item_count") == [
        ("O1", 3), ("O10", 1), ("O10", 1), ("O2", 2), ("O3", 0), ("O4", 1)]
    assert sorted(r[0] for r in star["fact_sales"].select("sale_id").collect()) == [
        "L1", "L10", "L2", "L3", "L8", "L8"]
    assert _rows(star["fact_purchases"], "purchase_id", "delivery_days") == [
        ("B1", 14), ("B2", 15), ("B3", -2), ("B4", None)]


def test_daily_sales_summary(mart):
    assert _rows(mart["mv_daily_sales_summary"], "full_date", "total_orders", "total_quantity", "gross_revenue",
                 "net_revenue", "avg_order_value") == [
        (dt.date(2024, 3, 1), 2, 4, Decimal("130.01"), Decimal("115.01"), Decimal("2666.67")),
        (dt.date(2024, 3, 3), 2, 2, Decimal("2.00"), Decimal("2.00"), Decimal("250.00")),
    ]


def test_monthly_revenue(mart):
    got = _rows(mart["mv_monthly_revenue"].filter("year = 2024 AND month = 3"), "category", "total_orders",
                "total_quantity", "net_revenue")
    assert got == [("Computing", 2, 2, Decimal("2.00")), ("Networking", 1, 1, Decimal("90.00")),
                   ("Storage", 1, 3, Decimal("25.01"))]


def test_customer_lifetime_value(mart):
    assert _rows(mart["mv_customer_lifetime_value"], "customer_id", "total_orders", "total_spend", "avg_order_value",
                 "first_purchase_date", "last_purchase_date", "ltv_tier") == [
        ("C1", 2, Decimal("5000.00"), Decimal("2500.00"), dt.date(2024, 3, 1), dt.date(2024, 3, 2), "Gold"),
        ("C2", 1, Decimal("499.99"), Decimal("499.99"), dt.date(2024, 3, 15), dt.date(2024, 3, 15), "Standard"),
        ("C4", 2, Decimal("500.00"), Decimal("250.00"), dt.date(2024, 3, 3), dt.date(2024, 3, 3), "Bronze"),
    ]


def test_product_sales_totals(mart):
    assert _rows(mart["mv_top_products"], "product_id", "total_quantity_sold", "total_revenue", "avg_unit_price",
                 "order_count") == [
        ("P1", 6, Decimal("55.01"), Decimal("10.00"), 2),
        ("P2", 1, Decimal("90.00"), Decimal("100.00"), 1),
        ("P3", 2, Decimal("2.00"), Decimal("1.00"), 2),
    ]


def test_store_performance(mart, star):
    assert _rows(mart["mv_store_performance"], "store_id", "total_orders", "total_revenue", "avg_order_value",
                 "total_quantity") == [
        ("S1", 2, Decimal("8000.00"), Decimal("2666.67"), 4),
        ("S2", 4, Decimal("1099.99"), Decimal("275.00"), 5),
    ]


def test_supplier_performance(mart):
    assert _rows(mart["mv_supplier_performance"], "supplier_id", "total_purchases", "total_spend",
                 "avg_delivery_days", "on_time_pct") == [
        ("U1", 3, Decimal("115.00"), Decimal("9.00"), Decimal("66.67")),
        ("U2", 1, Decimal("7.00"), None, None),
    ]


def test_sales_vs_purchases(mart):
    assert _rows(mart["mv_sales_vs_purchases"], "year", "month", "product_id", "total_sold", "total_purchased",
                 "revenue", "cost", "gross_margin", "margin_pct") == [
        (2024, 2, "P1", 0, 2, Decimal("0.00"), Decimal("10.00"), Decimal("-10.00"), Decimal("0.00")),
        (2024, 3, "P1", 3, 2, Decimal("25.01"), Decimal("12.00"), Decimal("13.01"), Decimal("52.02")),
        (2024, 3, "P2", 1, 0, Decimal("90.00"), Decimal("0.00"), Decimal("90.00"), Decimal("100.00")),
        (2024, 3, "P3", 2, 10, Decimal("2.00"), Decimal("100.00"), Decimal("-98.00"), Decimal("-4900.00")),
    ]
