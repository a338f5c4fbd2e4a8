"""Column expressions for words and word shingles, built from Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits; NULL texts have none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def word_codes(text: str | Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def shingles(codes: str | Column, size: int) -> Column:
    """Hashes of every run of ``size`` word codes, by position; fewer words give one shingle, none give none."""
    codes = F.col(codes) if isinstance(codes, str) else codes
    many = F.greatest(F.size(codes) - size + 1, F.least(F.size(codes), F.lit(1)))
    return F.when(many > 0, F.transform(F.sequence(F.lit(0), many - 1), lambda i: F.xxhash64(
        *[F.get(codes, i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))
