"""Column functions: exact rounding, stable hashing, week numbers and calendar keys."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.columns import CITIES, date_key, hash32, pick, round_ratio, week_of_year


def _half_away(n: int, d: int, places: int) -> Decimal:
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return q


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r["n"], r["d"], r["r"]) for r in df.select("n", "d", round_ratio("n", "d", 2).alias("r")).collect()]
    for n, d, r in got:
        # Decimal's ROUND_HALF_UP rounds ties away from zero, as the warehouse does.
        assert r == _half_away(n, d, 2), (n, d, r)


def test_round_ratio_edges(spark):
    df = spark.createDataFrame([(100, 20001), (125, 128), (-5, 2), (3, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 4, precision=8)).collect()]
    assert got == [Decimal("0.0050"), Decimal("0.9766"), Decimal("-2.5000"), None, None]


def test_hash_matches_published_md5_prefix(spark):
    # The first 8 hex digits of md5('CUST-00001'), read as a number.
    assert spark.range(1).select(hash32(F.lit("CUST-00001"))).first()[0] == 3237775961
    assert spark.range(1).select(pick(F.lit("CUST-00001"), CITIES)).first()[0] in CITIES


def test_week_of_year_counts_sundays(spark):
    days = [dt.date(1999, 1, 1) + dt.timedelta(days=i) for i in range(0, 365 * 12, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: (r[1], r[2]) for r in df.select("d", week_of_year("d"), date_key("d")).collect()}
    for d in days:
        jan1 = dt.date(d.year, 1, 1)
        week, day = 1, jan1
        while day < d:
            day += dt.timedelta(days=1)
            if day.isoweekday() == 7:
                week += 1
        assert got[d] == (week, d.year * 10000 + d.month * 100 + d.day)
