"""Reports on small hand-worked rows, which are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tillroll.operators import reports


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lateness_counts_days_of_late_deliveries_only(spark):
    purchases = spark.sql("""
        SELECT supplier_id, purchase_status, CAST(expected AS TIMESTAMP_NTZ) AS expected_delivery, CAST(actual AS TIMESTAMP_NTZ) AS actual_delivery
        FROM VALUES ('A', 'DELIVERED', '2026-01-10 08:00:00', '2026-01-10 23:00:00'), ('A', 'DELIVERED', '2026-01-10 23:00:00', '2026-01-11 01:00:00'),
                    ('A', 'DELIVERED', '2026-01-10 08:00:00', '2026-01-14 08:00:00'), ('A', 'DELIVERED', '2026-01-10 08:00:00', '2026-01-01 08:00:00'),
                    ('A', 'ORDERED', '2026-01-10 08:00:00', '2026-01-30 08:00:00'), ('B', 'DELIVERED', '2026-01-10 08:00:00', '2026-01-09 08:00:00'),
                    ('C', 'DELIVERED', NULL, '2026-01-09 08:00:00') AS t(supplier_id, purchase_status, expected, actual)""")
    assert rows(reports.supplier_delivery_lateness(purchases)) == [("A", 4, 2, Decimal("2.50")), ("B", 1, 0, None)]


def test_category_margin_comes_from_sums(spark):
    margins = spark.sql("""
        SELECT 2026 AS year, 1 AS month, category, sold AS total_sold, bought AS total_purchased, CAST(revenue AS DECIMAL(18,2)) AS revenue,
               CAST(cost AS DECIMAL(18,2)) AS cost, CAST(revenue - cost AS DECIMAL(18,2)) AS gross_margin
        FROM VALUES ('X', 1L, 0L, 100.00, 0.00), ('X', 2L, 5L, 200.00, 250.00), (NULL, 0L, 1L, 0.00, 9.00) AS t(category, sold, bought, revenue, cost)""")
    got = {r.category: tuple(r)[3:] for r in reports.margin_by_category_month(margins).collect()}
    assert got == {"X": (3, 5, Decimal("300.00"), Decimal("250.00"), Decimal("50.00"), Decimal("16.67")),
                   None: (0, 1, Decimal("0.00"), Decimal("9.00"), Decimal("-9.00"), Decimal("0.00"))}


def test_cohorts_start_with_the_first_order_in_the_calendar(spark):
    orders = spark.sql("""SELECT customer_id, CAST(day AS TIMESTAMP_NTZ) AS order_date FROM VALUES
        ('a', '2026-01-31'), ('a', '2026-03-01'), ('a', '2026-03-02'), ('b', '2026-01-01'), ('c', '2026-01-05'), ('c', '2026-02-01'),
        ('d', '2023-01-01'), ('d', '2026-03-01') AS t(customer_id, day)""")
    jan, mar = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert rows(reports.customer_cohort_retention(orders, dt.datetime(2026, 7, 1))) == [
        (jan, 0, 3, 3, Decimal("100.00")), (jan, 1, 3, 1, Decimal("33.33")), (jan, 2, 3, 1, Decimal("33.33")),
        (mar, 0, 1, 1, Decimal("100.00"))]


def test_subtotals_tell_a_total_from_a_missing_value(spark):
    sold = spark.sql("""SELECT order_id, region, store_id, product_id, quantity, CAST(net AS DECIMAL(18,2)) AS net_amount, copies,
        TIMESTAMP_NTZ '2026-05-01' AS sale_date FROM VALUES ('o1', 'N', 's', 'p', 1, 5, 1L), ('o1', NULL, 's', 'p', 2, 7, 1L), ('o2', 'N', 's', 'q', 3, 9, 2L)
        AS t(order_id, region, store_id, product_id, quantity, net, copies)""")
    lines = spark.sql("SELECT * FROM VALUES ('p', 'A', 1), ('p', 'B', 1), ('p', 'Z', 0), ('q', NULL, 1) AS t(product_id, category, quantity)")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in reports.revenue_subtotals(sold, lines, dt.datetime(2026, 7, 1)).collect()}
    assert got[None, None, None, True, True, True] == (3, 9, Decimal(30))
    assert got[None, None, None, False, True, True] == (1, 2, Decimal(7))
    assert got["N", None, None, False, True, True] == (3, 7, Decimal(23)) and got["N", None, None, False, True, False] == (2, 6, Decimal(18))
    assert got[None, "s", "B", True, False, False] == (1, 3, Decimal(12)) and len(got) == 16
