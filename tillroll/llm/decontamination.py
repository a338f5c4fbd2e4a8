"""Finding benchmark items in training documents, by SimHash over item-sized windows.

1. A window can only resemble an item if they share a five-word shingle. Every
   shared shingle says where the item would begin in the document; a window of the
   item's length is laid there.
2. Each window and item gets a 64-bit SimHash of its words. The fingerprints are cut
   into 16 blocks and looked up block by block among the items of that length. Two
   fingerprints that differ in at most 15 bits agree on some block, so none within
   that radius is missed.
3. Candidates are confirmed on the exact shingle sets: the weight of the common
   shingles over the weight of all, where a shingle weighs its number of letters, so
   that runs of short function words count less.

Only DataFrame functions are used, and only windows around shared shingles leave
the scan. Words are runs of letters and digits in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import shingles, words
from tillroll.llm.documents import read_documents, stored
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 5
RADIUS = 15
SIMILARITY = 0.8
# Item shingles up to this number (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def simhash(codes: Column) -> Column:
    """Bit i is set if more word codes have it set than not."""
    def bit(i: Column) -> Column:
        ones = F.size(F.filter(codes, lambda c: F.call_function("getbit", c, i) == 1))
        return F.when(2 * ones > F.size(codes), F.expr("1L")).otherwise(F.expr("0L"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.expr("0L"),
                       lambda acc, i: F.shiftleft(acc, 1).bitwiseOR(bit(i)))


def _blocks(fingerprint: Column) -> Column:
    """The 16 blocks of four bits, each tagged with its number."""
    return F.array(*[F.shiftrightunsigned(fingerprint, 4 * k).bitwiseAND(15) + 16 * k for k in range(RADIUS + 1)])


def _weighted(ws: Column) -> Column:
    """Distinct shingles as hashes whose low eight bits hold the weight (letters, 255 at most)."""
    many = F.greatest(F.size(ws) - SHINGLE_WORDS + 1, F.lit(1))
    def code(i: Column) -> Column:
        run = F.array_join(F.slice(ws, i + 1, SHINGLE_WORDS), " ")
        return F.xxhash64(run).bitwiseAND(F.expr("-256L")).bitwiseOR(F.least(F.length(run), F.lit(255)).cast("long"))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), many - 1), code))


def _weight(codes: Column) -> Column:
    return F.aggregate(codes, F.expr("0L"), lambda acc, c: acc + c.bitwiseAND(255))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, start_word and similarity of each document's best window for each item it contains.

    Items or documents without words, NULL texts included, match nothing. An item with
    fewer than five words is one shingle as a whole and matches a document that
    consists of the same words. Equal items under several ids each match; rows with a
    NULL id on either side are left out; repeated rows and other columns don't matter.
    """
    items = (benchmark.filter("item_id IS NOT NULL").select("item_id", words("text").alias("ws")).filter(F.size("ws") > 0)
             .distinct().withColumn("n", F.size("ws")).withColumn("codes", F.transform("ws", lambda w: F.xxhash64(w))))
    items = stored(items.withColumn("print", simhash(F.col("codes"))), "items")
    starts = items.select("n", F.posexplode(shingles("codes", SHINGLE_WORDS)).alias("at", "shingle")).distinct()
    if starts.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)

    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    codes = F.transform(words("text"), lambda w: F.xxhash64(w))
    places = texts.select("doc_id", codes.alias("codes")).select(
        "doc_id", F.posexplode(shingles("codes", SHINGLE_WORDS)).alias("place", "shingle"))
    windows = stored(places.join(starts, "shingle").select("doc_id", "n", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"))
                     .distinct(), "windows")

    # Windows are cut from the texts of the documents concerned, one row per document and window.
    cut = (texts.join(windows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words("text").alias("all"))
           .join(windows, "doc_id").select("doc_id", "n", "start", F.slice("all", F.col("start") + 1, F.col("n")).alias("window")))
    printed = stored(cut.withColumn("print", simhash(F.transform("window", lambda w: F.xxhash64(w)))), "fingerprints")
    index = items.select("item_id", "n", F.col("ws").alias("item"), F.col("print").alias("item_print"),
                         F.explode(_blocks(F.col("print"))).alias("block"))
    near = (printed.withColumn("block", F.explode(_blocks(F.col("print")))).join(index, ["n", "block"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            # A pair that agrees on several blocks is kept at the first of them.
            .filter(F.col("block") == F.get(F.array_intersect(_blocks(F.col("print")), _blocks(F.col("item_print"))), F.lit(0))))
    sets = near.select("doc_id", "item_id", "start", _weighted(F.col("window")).alias("x"), _weighted(F.col("item")).alias("y"))
    common = _weight(F.array_intersect("x", "y"))
    scored = sets.withColumn("similarity", common / (_weight(F.col("x")) + _weight(F.col("y")) - common))
    return (scored.filter(F.col("similarity") >= similarity).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.start")).alias("start_word"), F.col("best.similarity").alias("similarity")))


def document_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Find every item of the ``benchmark`` table in the whole corpus."""
    return benchmark_matches(read_documents(spark, root), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without a doc_id stay."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
