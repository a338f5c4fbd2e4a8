"""Seeded random draws that do not depend on partitioning.

A draw is a hash of (seed, purpose, row identity): the same inputs give the
same value on any cluster layout and after any task retry, unlike ``rand()``,
whose stream depends on the partition a row lands in. Each purpose string
gives an independent draw for the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, purpose: str, identity: Sequence[Column], modulus: int) -> Column:
    """Uniform integer in ``[0, modulus)`` for this row and purpose."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *identity)
    return F.pmod(h, F.lit(modulus))


def chance(seed: int, purpose: str, identity: Sequence[Column], percent: float) -> Column:
    """True with probability ``percent`` / 100 (resolution 0.01%)."""
    return draw(seed, purpose, identity, 10_000) < F.lit(int(round(percent * 100)))


def choose(seed: int, purpose: str, identity: Sequence[Column], values: Sequence[str]) -> Column:
    """One of ``values``, uniformly."""
    idx = draw(seed, purpose, identity, len(values)) + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def cents(seed: int, purpose: str, identity: Sequence[Column], low: int, count: int) -> Column:
    """Money uniform over ``low, low+1, ..., low+count-1`` cents, as ``decimal(18,2)``."""
    c = draw(seed, purpose, identity, count) + F.lit(low)
    return (c.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(18,2)")
