"""Resharding a stored corpus with the fewest bytes moved.

A corpus lies in shards, each a set of files. Given the shards' sizes and the
capacities wanted, a minimum-cost flow says how many bytes go from which shard to
which; bytes that stay cost nothing. Each shard's files are then laid end to end,
large documents first, and cut where the flow says: the beginning stays, the rest
leaves. Only files that lose documents are written again, all others are kept in
place. As the cuts fall among small documents, the new sizes miss the capacities
by little more than such a document.

Layout of a corpus folder::

    files/shard=/size_class=/part=   documents as first placed
    moved/shard=                     documents of rewritten files, by their new shard
    rewritten                        the files that ``moved`` replaces

A document's size is the UTF-8 length of its text plus 8 bytes for its id.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import read_documents
from tillroll.sources.tables import new_run_dir, table_path

SHARDS = 24
FILE_BYTES = 256 << 20
FILE = ["shard", "size_class", "part"]
STORED = "doc_id long, text string, size long, shard int"


def least_cost_flow(supply: list[int], demand: list[int], cost: np.ndarray) -> np.ndarray:
    """Whole amounts to send from each source to each target, at the least total cost.

    The sums of ``supply`` and ``demand`` must be equal. Sends as much as fits along
    the cheapest path left, which may take back earlier amounts, until all is sent.
    """
    left, room = list(supply), list(demand)
    flow = np.zeros(cost.shape, np.int64)
    while any(left):
        source = np.where(np.array(left) > 0, 0.0, np.inf)  # cost to reach each source and each target
        target = np.full(len(room), np.inf)
        came, back = np.full(len(room), -1), np.full(len(left), -1)
        while True:
            through = source[:, None] + cost
            nearer = through.min(0) < target - 1e-9  # ties keep the path found first, so paths have no cycles
            came[nearer], target[nearer] = through.argmin(0)[nearer], through.min(0)[nearer]
            undo = np.where(flow > 0, target[None, :] - cost, np.inf)
            better = undo.min(1) < source - 1e-9
            if not better.any():
                break
            back[better], source[better] = undo.argmin(1)[better], undo.min(1)[better]
        j = int(np.where(np.array(room) > 0, target, np.inf).argmin())
        steps, end = [], j
        while True:
            i = int(came[j])
            steps.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            steps.append((i, j, -1))
        amount = min(left[i], room[end], *(int(flow[a, b]) for a, b, way in steps if way < 0))
        for a, b, way in steps:
            flow[a, b] += way * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, file_bytes: int = FILE_BYTES) -> None:
    """Place the documents in shards by a hash, in files of about ``file_bytes`` at most."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(total / (shards * file_bytes)))
    code = F.xxhash64("doc_id", "text")
    (rows.withColumn("shard", F.pmod(code, F.lit(shards)).cast("int"))
     .withColumn("size_class", F.floor(F.log2("size") / 2).cast("int"))
     .withColumn("part", F.pmod(F.xxhash64(code), F.lit(parts)).cast("int"))
     .repartition(*FILE).write.partitionBy(*FILE).parquet(table_path(path, "files")))


def plan_cuts(files: list[tuple[int, int, int, int]], capacities: list[int]) -> list[tuple]:
    """The files that lose documents: (shard, size_class, part, [(up to byte, new shard), ...]).

    ``files`` lists (shard, size_class, part, bytes), one row per file.
    """
    sizes = np.zeros(max([len(capacities), *(f[0] + 1 for f in files)]), np.int64)
    for shard, _, _, size in files:
        sizes[shard] += size
    cost = 1.0 - np.eye(len(sizes), len(capacities))
    flow = least_cost_flow(sizes.tolist(), capacities, cost)
    out = []
    for shard in range(len(sizes)):
        goals = [shard] * (shard < len(capacities)) + [j for j in np.flatnonzero(flow[shard]).tolist() if j != shard]
        ends = np.cumsum([flow[shard, j] for j in goals])
        at = 0
        for key in sorted((f for f in files if f[0] == shard), key=lambda f: (-f[1], f[2])):
            cuts = [(int(end - at), j) for end, j in zip(ends, goals) if end > at]
            if cuts and (cuts[0][1] != shard or cuts[0][0] < key[3]):
                out.append((*key[:3], cuts))
            at += key[3]
    return out


def reshard(spark: SparkSession, path: str, weights: list[float]) -> None:
    """Bring the shards under ``path`` to sizes in proportion to ``weights``, moving the fewest bytes.

    There may be more or fewer new shards than old ones. The driver handles one row
    per file.
    """
    files = spark.read.schema(STORED + ", size_class int, part int").parquet(table_path(path, "files"))
    sizes = [tuple(r) for r in files.groupBy(*FILE).agg(F.sum("size")).collect()]
    total = sum(f[3] for f in sizes)
    bounds = [round(total * x / sum(weights)) for x in np.cumsum([0, *weights])]
    schema = "shard int, size_class int, part int, cuts array<struct<upto: long, goal: int>>"
    plan = spark.createDataFrame(plan_cuts(sizes, [b - a for a, b in zip(bounds, bounds[1:])]), schema)
    plan.coalesce(1).write.parquet(table_path(path, "rewritten"))

    # A document goes where its middle byte lies; the documents of one file meet in one task.
    before = Window.partitionBy(*FILE).orderBy(F.desc("size"), "doc_id", F.crc32("text"))
    middle = F.sum("size").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    (_rewritten(files, plan, True).join(F.broadcast(plan), FILE).withColumn("middle", middle)
     .withColumn("shard", F.coalesce(F.get(F.filter("cuts", lambda c: c["upto"] > F.col("middle")), F.lit(0))["goal"],
                                     F.element_at("cuts", -1)["goal"]))
     .select("doc_id", "text", "size", "shard", "part").repartition("shard", "part").drop("part")
     .write.partitionBy("shard").parquet(table_path(path, "moved")))


def _rewritten(files: DataFrame, plan: DataFrame, wanted: bool) -> DataFrame:
    """The files in the plan, or all others; a test on partition columns, so other files aren't opened."""
    names = ["/".join(map(str, r)) for r in plan.select(*FILE).collect()]
    return files.filter(F.concat_ws("/", *FILE).isin(names) == F.lit(wanted))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path`` with their present ``shard`` and the file group (``held_in``) they lie in."""
    files = spark.read.schema(STORED + ", size_class int, part int").parquet(table_path(path, "files"))
    kept = _rewritten(files, spark.read.parquet(table_path(path, "rewritten")), False)
    moved = spark.read.schema(STORED).parquet(table_path(path, "moved"))
    # Moved documents of a shard are numbered in groups as well, so no task numbers all of them.
    group = F.concat_ws("/", F.lit("moved"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(64)))
    return (kept.select("doc_id", "text", "size", "shard", F.concat_ws("/", "size_class", "part").alias("held_in"))
            .union(moved.select("doc_id", "text", "size", "shard", group)))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps: within each group, after the sizes of the groups before."""
    counts = rows.groupBy("shard", "held_in").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("held_in").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "held_in", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "held_in").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(starts, ["shard", "held_in"])
            .withColumn("slot", F.col("before") + F.col("place") - 1))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to 24 shards by hash, even out their bytes, and give each document's shard and slot.

    NULL texts count 8 bytes, NULL ids and repeated rows are placed like others, and
    columns other than doc_id and text are not stored.
    """
    path = new_run_dir(spark, "shards")
    write_shards(read_documents(spark, root), path)
    reshard(spark, path, [1.0] * SHARDS)
    rows = read_shards(spark, path).select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                                           "shard", "held_in")
    return with_slots(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
