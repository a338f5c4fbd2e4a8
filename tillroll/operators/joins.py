"""Dimension lookups with an explicit, size-checked broadcast.

A fact gets a dimension's surrogate key by an equi-join on the natural key. When
the caller knows the dimension's row count (it has just written the table) and
the count is under ``BROADCAST_ROWS``, the dimension is broadcast: each task joins
its rows locally and the fact is not shuffled for this join. Otherwise the
planner decides from measured sizes at run time, falling back to a sort-merge
join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on a known row count: key plus a natural key of a few
# dozen bytes, so at most a few tens of megabytes per executor.
BROADCAST_ROWS = 1_000_000


def lookup(df: DataFrame, dim: DataFrame, on: str, cols: list[str], dim_rows: int | None = None,
           max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner-join ``df`` to ``dim[on, *cols]`` on ``on``; broadcast ``dim`` when ``dim_rows <= max_rows``."""
    side = dim.select(on, *cols)
    if dim_rows is not None and dim_rows <= max_rows:
        side = F.broadcast(side)
    return df.join(side, on)
