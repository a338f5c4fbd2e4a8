"""Stock, cost and basket reports on small rows, which are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

from tillroll.operators import baskets, stock
from tillroll.operators.sold import sold_lines

AS_OF = dt.datetime(2026, 7, 1)
SOLD = "sale_id string, order_id string, product_id string, quantity int, net_amount decimal(18,2), sale_date timestamp_ntz, store_id string, copies long"
BOUGHT = ("purchase_id string, supplier_id string, product_id string, quantity int, unit_cost decimal(18,2), total_cost decimal(18,2), "
          "actual_delivery timestamp_ntz, purchase_status string")


def sale(product, quantity, amount, time, copies=1):
    return ("s", "o", product, quantity, Decimal(amount), dt.datetime.fromisoformat(time), "st", copies)


def purchase(number, product, quantity, cost, time, status="DELIVERED"):
    cost = None if cost is None else Decimal(cost)
    return (number, "sup", product, quantity, cost, Decimal(1), time and dt.datetime.fromisoformat(time), status)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_first_units_received_are_the_first_sold(spark):
    sold = spark.createDataFrame([sale("A", 3, "30", "2026-01-05"), sale("A", 2, "50", "2026-02-01 10:00"), sale("A", 1, "20", "2026-02-03", 2),
                                  sale("B", 1, "9", "2026-02-03"), sale("A", 5, "1", "2020-01-01")], SOLD)
    bought = spark.createDataFrame([
        purchase("p2", "A", 2, "4", "2026-03-01"), purchase("p1", "A", 2, "1", "2026-03-01"), purchase("p9", "A", 2, "2.50", "2025-12-31"),
        purchase("p8", "A", 9, None, "2025-12-31"), purchase("p7", "A", 9, "7", None), purchase("p6", "A", 9, "7", "2025-12-01", "ORDERED")], BOUGHT)
    money = Decimal
    # Costs of the units of A in order of receipt: 2.50, 2.50, 1, 1, 4, 4, and none for the seventh sold.
    assert rows(stock.cost_of_goods_sold(sold, bought, AS_OF)) == [
        (2026, 1, "A", 3, 0, money("30.00"), money("6.00"), money("24.00")),
        (2026, 2, "A", 4, 1, money("90.00"), money("9.00"), None),
        (2026, 2, "B", 1, 1, money("9.00"), money("0.00"), None)]


def test_costs_equal_a_unit_by_unit_loop_with_one_product_on_most_lines(spark):
    draw = random.Random(6)
    product = lambda: "HOT" if draw.random() < 0.6 else f"P{draw.randrange(4)}"
    time = lambda: f"2026-0{draw.randrange(1, 6)}-{draw.randrange(10, 13)} {draw.randrange(10, 12)}:00"
    sales = [sale(product(), draw.randrange(1, 9), str(draw.randrange(1, 99)), time(), draw.choice([1, 1, 2])) for _ in range(600)]
    bought = [purchase(f"p{draw.randrange(400)}", product(), draw.randrange(1, 12), str(draw.randrange(1, 50)), time()) for _ in range(500)]
    units = {}
    for p in sorted(bought, key=lambda p: (p[6], p[0], p[4])):
        units.setdefault(p[2], []).extend([p[4]] * p[3])
    months = {}
    for s in sales:
        month = months.setdefault((s[5].year, s[5].month, s[2]), [0, 0])
        month[0] += s[3] * s[7]
        month[1] += s[4] * s[7]
    want = []
    for (year, month, item), (total, revenue) in sorted(months.items()):
        stack = units.get(item, [])
        taken, units[item] = stack[:total], stack[total:]
        cost = Decimal(sum(taken))
        want.append((year, month, item, total, total - len(taken), revenue, cost, revenue - cost if total == len(taken) else None))
    got = rows(stock.cost_of_goods_sold(spark.createDataFrame(sales, SOLD), spark.createDataFrame(bought, BOUGHT), AS_OF))
    assert got == sorted(want, key=str) and any(w[4] for w in want)


def test_stock_is_carried_over_days_without_movement(spark):
    sold = spark.createDataFrame([sale("A", 3, "1", "2026-06-28 09:00"), sale("B", 1, "1", "2026-07-01 23:59", 2), sale("B", 1, "1", "2026-07-02")], SOLD)
    bought = spark.createDataFrame([purchase("p", "A", 5, None, "2026-06-30 01:00"), purchase("p", None, 5, "1", "2026-06-30"),
                                    purchase("p", "C", 2, "1", "2024-07-01")], BOUGHT)
    day = lambda d: dt.date(2026, 6, d) if d > 1 else dt.date(2026, 7, 1)
    assert rows(stock.daily_stock_levels(sold, bought, AS_OF)) == [
        ("A", day(28), 0, 3, -3), ("A", day(29), 0, 0, -3), ("A", day(30), 5, 0, 2), ("A", day(1), 0, 0, 2), ("B", day(1), 0, 2, -2)]


def test_a_sale_uses_the_latest_delivery_before_it(spark):
    times = ["2026-01-02 09:59", "2026-01-02 10:00", "2026-01-02 12:00", "2026-02-01 00:00"]
    sold = spark.createDataFrame([sale("A", 2, "10", t) for t in times] + [("s", "o", None, 1, Decimal(1), dt.datetime(2026, 3, 1), "st", 1),
                                                                         ("s", "o", "A", 1, Decimal(1), None, "st", 1)], SOLD)
    bought = spark.createDataFrame([purchase("p1", "A", 1, "4", "2026-01-02 10:00"), purchase("p3", "A", 1, "5", "2026-01-02 10:00"),
                                    purchase("p3", "A", 1, "4.50", "2026-01-02 10:00"), purchase("p0", "A", 1, "6", "2026-01-02 11:00"),
                                    purchase("p0", "A", 1, "1", "2026-02-01 00:01")], BOUGHT)
    got = stock.sales_at_last_cost(sold, bought).orderBy("product_id", "sale_date").collect()
    assert [(r.unit_cost, r.margin, r.sold_at_loss) for r in got] == [
        (None, None, None), (None, None, None), (None, None, None), (5, 0, False), (6, -2, True), (6, -2, True)]


def test_pairs_of_a_large_order_are_all_counted_once(spark):
    orders = {"big": [f"p{i}" for i in range(60)], "two": ["p1", "p2"], "one": ["p1"], "same": ["p2", "p1"]}
    table = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products * 2], "order_id string, product_id string")
    want = {pair: 1 for pair in combinations(sorted(orders["big"]), 2)} | {("p1", "p2"): 3}
    for part in (7, 500):
        got = baskets.products_bought_together(table, part).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in got} == want and len(got) == len(want)
    top = next(r for r in got if (r.product_a, r.product_b) == ("p1", "p2"))
    assert (top.orders_a, top.orders_b, round(top.lift, 9)) == (4, 3, 1.0)


def test_sold_lines_count_copies_of_their_order(spark):
    orders = spark.createDataFrame([("o1", "c", 1, AS_OF, "SHIPPED", "st")] * 2 + [("o2", None, 1, AS_OF, "SHIPPED", "st"), ("o3", "c", 1, AS_OF, "SHIPPED", None)],
                                   "order_id string, customer_id string, total_amount int, order_date timestamp_ntz, order_status string, store_id string")
    lines = spark.createDataFrame([("s1", "o1", "p", 1, 1, "st"), ("s2", "o2", "p", 1, 1, "st"), ("s3", "o3", "p", 1, 1, "st"), ("s4", "o1", None, 1, 1, "st"),
                                   ("s5", "o1", "p", 0, 1, "st"), ("s6", None, "p", 1, 1, "st")],
                                  "sale_id string, order_id string, product_id string, quantity int, net_amount int, store_id string")
    assert [(r.sale_id, r.copies) for r in sold_lines(lines, orders, AS_OF).collect()] == [("s1", 2)]
