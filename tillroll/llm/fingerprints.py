"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit set where more than half of the text's word shingles have it
set in their hash. Finding all pairs of fingerprints within a radius r takes
2^(r+1) - 1 tables, each of which looks at the bits under its mask only:

* Every bit gets a non-zero code of r+1 bits, and every non-zero vector v of r+1 bits
  makes a mask of the bits whose code has an odd number of ones in common with v.
* The codes of any r differing bits leave a vector v that has an even number of ones
  in common with each of them. So the mask of v holds none of the differing bits, and
  the pair agrees in that table. No pair within the radius is missed.

Each mask holds about half of the bits. A bucket with many fingerprints is dealt out
again under masks with other codes, which guarantee the same, until its parts are
small. As few different fingerprints lie close together, the extra work is bounded.
Equal fingerprints count once, however many documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import slices, texts_of
from tillroll.llm.components import connected_components
from tillroll.llm.documents import read_documents, stored

BITS = 64
# A bucket with more fingerprints is dealt out again; in others all pairs are compared.
BUCKET = 200


def shingle_codes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` words, in lower case and joined by spaces; fewer words make one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(len(words) - size + 1, 1)
    starts = np.concatenate([[0], ends[:runs - 1] + 1])
    parts = map(b" ".join(words).__getitem__, map(slice, starts.tolist(), ends[-runs:].tolist()))
    return np.fromiter(map(xxh64_intdigest, parts, repeat(42)), np.uint64, runs)


def fingerprint(codes: np.ndarray, step: int = 1 << 16) -> int:
    """The bits that are set in more than half of the codes, as a signed 64-bit integer; 0 for no codes."""
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(codes), step):
        votes += np.unpackbits(codes[i:i + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(codes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (long) of each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = [fingerprint(shingle_codes(t, shingle_words)) for t in texts_of(part).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Masks (signed 64-bit) of which at least one leaves out any ``radius`` given bits."""
    vectors = 2 ** (radius + 1) - 1
    codes = np.random.default_rng(seed).permutation(np.arange(BITS) % vectors + 1)
    odd = np.bitwise_count(codes[None, :] & np.arange(1, vectors + 1)[:, None]) % 2 == 1
    return np.packbits(odd, axis=1, bitorder="little").view(np.int64).ravel().tolist()


def shared_keys(dealt: DataFrame) -> DataFrame:
    """The rows of ``dealt`` whose key occurs more than once, with ``n``, how often it does.

    There are many keys for each fingerprint, so the join is never a broadcast: the
    counts would pass through the memory of one machine.
    """
    return dealt.join(dealt.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").hint("merge"), "key")


def close_pairs(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Pairs (a, b) of fingerprints that differ in at most ``radius`` bits; ``prints`` holds each ``fingerprint`` once."""
    pairs, rows = [], prints.select("fingerprint", F.lit(0).cast("long").alias("key"))
    for deal in count():
        keys = [F.xxhash64("key", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                for i, mask in enumerate(covering_masks(radius, deal))]
        dealt = rows.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        rows = stored(shared_keys(dealt), "fingerprint-buckets")
        few = rows.filter(F.col("n") <= bucket)
        a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
        pairs.append(few.alias("x").join(few.alias("y").hint("merge"), (F.col("x.key") == F.col("y.key")) & (a < b)
                                         & (F.bit_count(a.bitwiseXOR(b)) <= radius)).select(a.alias("a"), b.alias("b")))
        rows = rows.filter(F.col("n") > bucket)
        if rows.isEmpty():
            return reduce(DataFrame.union, pairs).distinct()


def fingerprint_groups(docs: DataFrame, radius: int = 4, shingle_words: int = 4, bucket: int = BUCKET) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (its group's smallest doc_id).

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    groups are what links connect. Words are runs of characters other than ASCII white
    space, A-Z taken as a-z. NULL, empty and blank texts have the fingerprint zero and
    are linked like any other. Texts may be of any length. A repeated doc_id gives one
    row per occurrence; rows with a NULL doc_id are left out, and so are other columns.
    """
    marked = stored(fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = connected_components(close_pairs(prints, radius, bucket))
    placed = prints.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(placed.join(least.hint("merge"), "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(ids.hint("merge"), "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the corpus by fingerprints of four-word shingles within four bits."""
    return fingerprint_groups(read_documents(spark, root))
