"""Dense surrogate keys that do not depend on how the cluster lays out the data.

``monotonically_increasing_id`` changes with the partitioning and an unpartitioned
``row_number()`` pulls every row into one task. Instead each row gets a bucket
from a hash of its natural key; rows are numbered within their bucket (many
small, independent window partitions, spread over all tasks), and each bucket's
offset is the running total of the sizes of the buckets before it. The offset
table has at most ``buckets`` rows, so broadcasting it is bounded by
construction. The result equals ``row_number() OVER (ORDER BY bucket,
natural key, other columns)``: keys run from 1 to n, each once, and a rerun or a
recomputed task gives the same assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import hash32
from tillroll.sources.tables import stored

# Default bucket count: far more buckets than tasks, so each window partition stays small
# (about 8 million rows per bucket for a two-trillion-row fact) while the offset table
# (one row per non-empty bucket) stays small enough to broadcast.
DEFAULT_BUCKETS = 1 << 18
# Most repeated natural keys that are broadcast: eight bytes each.
MANY_REPEATED = 1_000_000


def key_bucket(natural_key: str, buckets: int = DEFAULT_BUCKETS, leading: str | None = None, spread: Sequence[str] = ()):
    """Bucket of a row: ``hash32(natural key) mod buckets``; a NULL key goes to bucket 0.

    With ``spread`` (text columns) the hash is taken of all of them, joined by ``|``
    without NULLs.

    With ``leading`` (a non-negative integer column), buckets are ordered by it
    first: ``leading * buckets + hash bucket``.
    """
    hashed = F.concat_ws("|", natural_key, *spread) if spread else natural_key
    b = F.coalesce(F.pmod(hash32(hashed), F.lit(buckets)), F.lit(0)).cast("long")
    if leading is not None:
        b = F.col(leading).cast("long") * F.lit(buckets) + b
    return b


def details_of_repeated(df: DataFrame, natural_key: str, details: Sequence[str], times: Sequence[str] = (),
                        many: int = MANY_REPEATED) -> DataFrame:
    """``df`` with the columns ``details`` kept only in rows whose natural key occurs more than once.

    Columns that do nothing but order rows with the same natural key needn't be shuffled
    for all the others. Of ``times`` the other rows keep the day. With more than ``many`` repeated keys ``df`` stays as it is.
    """
    code = F.xxhash64(natural_key)
    repeated = stored(df.groupBy(code.alias("__code")).count().filter("count > 1").select("__code", F.lit(True).alias("__repeated")), "repeated")
    if repeated.count() > many:
        return df
    others = {**dict.fromkeys(details, F.lit(None)), **{c: F.to_date(c).cast(df.schema[c].dataType) for c in times}}
    return df.join(F.broadcast(repeated), code == F.col("__code"), "left").select(
        *[F.when(F.col("__repeated"), F.col(c)).otherwise(others[c]).alias(c) if c in others else c for c in df.columns])


def with_surrogate_key(df: DataFrame, name: str, natural_key: str,
                       tie_breakers: Sequence[str] | None = None,
                       buckets: int = DEFAULT_BUCKETS, leading: str | None = None,
                       offset: str | None = None, spread: Sequence[str] = (),
                       keep: Sequence[str] | None = None) -> DataFrame:
    """Prepend a ``name`` column of unique integer keys 1..n, one per row.

    Rows are ordered by ``leading`` (if given), then bucket, then
    ``natural_key`` (NULLs first), then ``tie_breakers`` (default: every other
    column), all ascending with NULLs first. Rows equal on all of these are
    interchangeable copies. ``offset`` names a column (constant over the rows)
    added to every key, so new rows can be numbered after existing keys. ``keep`` names
    the columns to return besides the key (default: all); the others only order the rows
    and aren't written with the numbers.
    """
    skip = {natural_key, leading, offset}
    others = [c for c in df.columns if c not in skip] if tie_breakers is None else list(tie_breakers)
    order = [F.col(natural_key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    b = "__key_bucket"
    with_b = df.withColumn(b, key_bucket(natural_key, buckets, leading, spread))
    kept = [c for c in df.columns if c not in (leading, offset)] if keep is None else list(keep)
    ranked = with_b.withColumn("__rn", F.row_number().over(Window.partitionBy(b).orderBy(*order)))
    numbered = stored(ranked.select(b, "__rn", *([offset] if offset else []), *kept), name)
    sizes = numbered.groupBy(b).agg(F.max("__rn").alias("__n"))
    # Running total over the non-empty buckets (at most `buckets` per leading value): a small
    # single-partition window whose size does not grow with the rows.
    offsets = sizes.select(
        b, (F.sum("__n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias("__off")
    )
    base = F.col("__off") + F.col("__rn") + (F.col(offset) if offset else F.lit(0))
    keyed = numbered.join(F.broadcast(offsets), b).withColumn(name, base.cast("bigint"))
    return keyed.select(name, *kept)

