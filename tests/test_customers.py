"""Tier history, active customers and the stored quality log on small rows, which are made up for the tests."""

import datetime as dt
from collections import defaultdict

from tillroll.operators import customers
from tillroll.operators.quality import quality_audit
from tillroll.plans import jobs, quality_history
from tillroll.sources.tables import new_run_dir, read_raw, stored

AS_OF = dt.datetime(2026, 7, 1)
ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, order_status string, total_amount decimal(18,2), store_id string"


def orders(spark, rows):
    return spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"('o{i}', '{who}', TIMESTAMP_NTZ '{time}', 'SHIPPED', CAST({amount} AS DECIMAL(18,2)), 'st')" for i, (who, time, amount) in enumerate(rows))
        + " AS t(order_id, customer_id, order_date, order_status, total_amount, store_id)")


def test_tiers_follow_the_spend_at_the_end_of_each_day(spark):
    table = orders(spark, [("a", "2024-07-01", 9000), ("a", "2025-01-01 08:00", 100), ("a", "2025-01-03 08:00", 400), ("a", "2025-01-03 23:00", 1500),
                           ("a", "2025-01-09", 10), ("b", "2025-05-05", 5000), ("a", "2026-07-01", 3000)])
    day, end = dt.date, dt.date(9999, 12, 31)
    assert sorted(map(tuple, customers.customer_tier_history(table, AS_OF).collect())) == [
        ("a", "Gold", day(2026, 7, 1), end, True), ("a", "Silver", day(2025, 1, 3), day(2026, 7, 1), False),
        ("a", "Standard", day(2025, 1, 1), day(2025, 1, 3), False), ("b", "Gold", day(2025, 5, 5), end, True)]


def test_last_tier_is_the_one_of_the_lifetime_value(spark, sf001):
    held = {r.customer_id: r.ltv_tier for r in jobs.customer_tier_history(spark, sf001).filter("is_current").collect()}
    assert held == {r.customer_id: r.ltv_tier for r in jobs.customer_lifetime_value(spark, sf001).select("customer_id", "ltv_tier").collect()}


def test_any_span_is_answered_from_daily_summaries(spark, sf001):
    seen = defaultdict(set)
    for r in jobs.valid_orders(spark, sf001).filter("store_id IS NOT NULL").select("customer_id", "order_date").collect():
        seen[r.order_date.date()].add(r.customer_id)
    summaries = stored(customers.daily_customers(jobs.valid_orders(spark, sf001), AS_OF), "summaries")
    got = customers.active_customers_by_period(summaries, AS_OF, (1, 2, 7, 30, 100, 365)).collect()
    assert len(got) == 6 * 730
    first = dt.date(2024, 7, 2)
    for r in got:
        days = [r.full_date - dt.timedelta(days=i) for i in range(r.span_days)]
        exact = len(set().union(*(seen[d] for d in days if d >= first)))
        assert abs(r.approx_customers - exact) <= max(2, exact / 10) and bool(r.approx_customers) == bool(exact)


def test_a_repeated_run_replaces_only_its_own_log_rows(spark, data_dir):
    raw = read_raw(spark, f"{data_dir}/sf0.001")
    rules, path = raw.pop("dq_rules"), new_run_dir(spark, "log")
    log = lambda: {(r.run_id, r.log_id): tuple(r) for r in quality_history.read_history(spark, path).collect()}
    quality_history.audit_runs(raw, rules, [("7", "2026-01-01"), ("last", AS_OF)], path)
    first = log()
    assert len(first) == quality_history.read_history(spark, path).count() == 24
    latest = {r.log_id: tuple(r) for r in quality_audit(raw, rules, "last", AS_OF).collect()}
    assert {i: row for (run, i), row in first.items() if run == "last"} == latest
    assert all(first["7", i][5] < first["last", i][5] for i in range(1, 13))  # fewer rows had been loaded by then
    quality_history.audit_runs(raw, rules, [("7", "2026-03-01")], path)
    second = log()
    assert len(second) == 24 and {k: v for k, v in second.items() if k[0] == "last"} == {k: v for k, v in first.items() if k[0] == "last"}
    assert all(second["7", i] != first["7", i] for i in range(1, 13))


def test_months_are_counted_back_over_the_year(spark):
    assert [f"{m:%Y-%m}" for m in quality_history.month_starts("2026-02-15", 4)] == ["2025-11", "2025-12", "2026-01", "2026-02"]
