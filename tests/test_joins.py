"""Dimension lookups broadcast only under a known, small row count."""

from __future__ import annotations

from tillroll.operators.joins import lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_broadcast_follows_known_size(spark):
    # Made-up facts and a made-up dimension for the test.
    facts = spark.range(1000).selectExpr("cast(id % 7 as string) as k", "id as v")
    dim = spark.range(7).selectExpr("cast(id as string) as k", "id + 100 as key")
    small = lookup(facts, dim, "k", ["key"], dim_rows=7, max_rows=10)
    large = lookup(facts, dim, "k", ["key"], dim_rows=70, max_rows=10)
    assert "BroadcastHashJoin" in _plan(small)
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.count() == 1000
