"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold; groups are the connected components.

1. A sketch per document: 256 minima of its shingle set under different
   permutations. Six minima at a time form 42 band keys; of all minima only the
   two lowest bits are kept, packed into words.
2. Documents with equal shingle sets collapse to one representative.
3. Representatives that share a band key form a bucket. Two sets with similarity
   0.8 share none of the 42 buckets with a probability below 0.000003.
4. Each bucket has a random pivot that its members are compared with: first by the
   packed bits, whose number of equal pairs gives the similarity once chance
   collisions (one in four) are taken off, then exactly on the full sets.
5. Buckets that aren't one component yet are gone through again: members outside the
   bucket's largest component are compared with eight random members of it, and those
   that are still outside with all others. This last comparison is part of a join's
   condition, so only true links become rows. A bucket of thousands of near copies
   costs a few comparisons for most members, and no link that would join two
   components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import distinct_per_run, mix, shingle_hashes, slices, texts_of, word_hashes
from tillroll.llm.components import connected_components
from tillroll.llm.documents import read_documents, stored, stored_by

BANDS, ROWS, MINIMA = 42, 6, 256
THRESHOLD_PERCENT = 80
# Equal two-bit minima, of 256, that two sets at the threshold reach but once in millions of cases:
# five standard deviations under the 218 expected.
LEAST_EQUAL = 189
PLANES = [f"p{i}" for i in range(MINIMA // 32)]

_draws = np.random.default_rng(7)
_XOR = _draws.integers(0, 2**32, MINIMA, dtype=np.uint32)
_FACTOR = _draws.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and their numbers."""
    words, _, counts = word_hashes(texts)
    return distinct_per_run(*shingle_hashes(words, counts, shingle_words))


def minima(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MINIMA x texts: the least permuted shingle of each set; sets must not be empty."""
    starts = np.cumsum(sizes) - sizes
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((top ^ x) * f, starts) for x, f in zip(_XOR, _FACTOR)])


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit code of the shingle set, band keys and packed low bits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, sizes = shingle_sets(texts_of(part), shingle_words)
                full = np.flatnonzero(sizes)
                low = np.zeros((len(PLANES), len(sizes)), np.uint64)
                keys = np.zeros((len(sizes), BANDS), np.uint64)
                codes = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    starts = (np.cumsum(sizes) - sizes)[full]
                    codes[0, full] = np.add.reduceat(mix(shingles), starts)
                    codes[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), starts)
                    least = minima(shingles, sizes[full]).astype(np.uint64)
                    for band in range(BANDS):
                        key = np.full(len(full), band + 1, np.uint64)
                        for row in least[band * ROWS:(band + 1) * ROWS]:
                            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
                        keys[full, band] = key
                    for plane in range(len(PLANES)):
                        lanes = least[(plane // 2) * 64:(plane // 2) * 64 + 64] >> np.uint64(plane % 2) & np.uint64(1)
                        low[plane, full] = np.bitwise_or.reduce(lanes << np.arange(64, dtype=np.uint64)[:, None])
                bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.where(sizes > 0, BANDS, 0)]), pa.int32()),
                                                 pa.array(keys[full].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *(pa.array(c.view(np.int64)) for c in codes), bands,
                     *(pa.array(p.view(np.int64)) for p in low)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", *PLANES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
              + ", ".join(f"{p} long" for p in PLANES))


def _equal_minima(a: str, b: str) -> Column:
    """How many of the two-bit minima of the rows ``a`` and ``b`` agree."""
    differ = [F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))
                          .bitwiseOR(F.col(f"{a}.p{i + 1}").bitwiseXOR(F.col(f"{b}.p{i + 1}"))))
              for i in range(0, len(PLANES), 2)]
    return F.lit(MINIMA) - sum(differ[1:], differ[0])


def _full_sets(texts: DataFrame, needed: DataFrame, shingle_words: int) -> DataFrame:
    """id and the full shingle set of each of the ``texts`` (id, text) in ``needed`` (id)."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, sizes = shingle_sets(texts_of(part), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                                                 pa.array(shingles.view(np.int64)))], ["id", "shingles"])

    return stored(texts.join(needed.distinct(), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>"), "shingle-sets")


def _similar(percent: int) -> Column:
    """Whether the full sets of the rows ``x`` and ``y`` reach the similarity."""
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return common * (100 + percent) >= (F.size("x.shingles") + F.size("y.shingles")) * percent


def _confirmed(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose packed bits allow the similarity and whose full shingle sets reach it."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stored(pairs.join(firsts.alias("x"), F.col("a") == F.col("x.doc_id")).join(firsts.alias("y"), F.col("b") == F.col("y.doc_id"))
                   .filter(_equal_minima("x", "y") >= LEAST_EQUAL).select("a", "b"), "pairs")
    full = _full_sets(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), shingle_words)
    return stored(pairs.join(full.alias("x"), F.col("a") == F.col("x.id")).join(full.alias("y"), F.col("b") == F.col("y.id"))
                  .filter(_similar(percent)).select("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's smallest doc_id), kept.

    Words are runs of characters other than ASCII white space, A-Z taken as a-z. A
    text with fewer words than a shingle is one shingle as a whole. Documents with
    a NULL, empty or blank text have no shingles and are linked with nothing. A
    repeated doc_id gives one row per occurrence; rows with a NULL doc_id are left
    out. ``percent`` may be 80 or more, which the bands are laid out for.
    """
    if percent < THRESHOLD_PERCENT:
        raise ValueError(f"the bands find links from {THRESHOLD_PERCENT} percent on")
    docs = docs.filter("doc_id IS NOT NULL")
    sketch = stored(sketches(docs, shingle_words), "sketches")
    filled = sketch.filter("n_shingles > 0")
    code = ["n_shingles", "set_a", "set_b"]
    sets = filled.groupBy(*code).agg(F.min("doc_id").alias("first"))
    firsts = stored(filled.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]).select("doc_id", "bands", *PLANES), "representatives")

    buckets = firsts.select("doc_id", F.explode("bands").alias("key"))
    pivots = (buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "doc_id"), "doc_id")).alias("least"),
                                         F.count("*").alias("n"))
              .filter("n > 1").select("key", F.col("least.doc_id").alias("pivot")))
    starred = stored(buckets.join(pivots, "key"), "buckets")
    # Full sets are taken from the texts up to three times; split by id once, they aren't shuffled again.
    texts = stored_by(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", "texts",
                      starred.select(F.col("doc_id").alias("id")).distinct())
    links = _confirmed(starred.filter("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")),
                       firsts, texts, shingle_words, percent)
    groups = connected_components(links)

    outside = _open_buckets(starred, groups)
    if not outside.isEmpty():
        links = links.union(_confirmed(_with_main_members(outside), firsts, texts, shingle_words, percent))
        groups = connected_components(links)
        outside = _open_buckets(starred, groups)
    if not outside.isEmpty():
        groups = connected_components(links.union(_across_components(outside, firsts, texts, shingle_words, percent)))

    member = (sketch.join(sets, code, "left").join(groups, F.col("first") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
    return member.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _open_buckets(starred: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that span several components, with their own and the bucket's largest component."""
    placed = starred.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    main = (placed.groupBy("key", "component").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts"))
            .filter("parts > 1").select("key", F.col("top.component").alias("main")))
    return stored(placed.join(main, "key"), "open-buckets")


def _with_main_members(rows: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's largest component with eight random members inside."""
    heads = (rows.filter("component = main").groupBy("key")
             .agg(*[F.min(F.struct(F.xxhash64("doc_id", F.lit(i)), "doc_id")).alias(f"h{i}") for i in range(8)])
             .select("key", F.array_distinct(F.array(*[F.col(f"h{i}.doc_id") for i in range(8)])).alias("heads")))
    return (rows.filter("component <> main").join(heads, "key").select(F.col("doc_id").alias("a"), "heads").distinct()
            .select("a", F.explode("heads").alias("b")))


def _across_components(rows: DataFrame, firsts: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All links (a, b) between members of a bucket in different components.

    The packed bits leave few members with a possible partner; only these get their full sets.
    """
    def meeting(x: DataFrame, y: DataFrame, how: str, *conditions: Column) -> DataFrame:
        return x.alias("x").join(y.alias("y"), reduce(Column.__and__, conditions, (F.col("x.key") == F.col("y.key")) & (
            F.col("x.component") != F.col("y.component")) & (_equal_minima("x", "y") >= LEAST_EQUAL)), how)

    packed = stored(rows.join(firsts.drop("bands"), "doc_id"), "open-bits")
    outside = stored(meeting(packed.filter("component <> main"), packed, "left_semi"), "open-bits")
    partners = stored(meeting(packed, outside, "left_semi"), "open-bits")
    full = _full_sets(texts, outside.select(F.col("doc_id").alias("id")).union(partners.select("doc_id")), shingle_words)
    outside, partners = (side.join(full.withColumnRenamed("id", "doc_id"), "doc_id") for side in (outside, partners))
    return stored(meeting(outside, partners, "inner", _similar(percent))
                  .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), "links")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The rows of ``docs`` without those that have an earlier near duplicate; rows without a doc_id stay."""
    extra = near_duplicate_groups(docs, shingle_words).filter(~F.col("kept")).select("doc_id")
    return docs.join(extra.distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus by near duplicates on two-word shingles."""
    return near_duplicate_groups(read_documents(spark, root), shingle_words=2)
