"""Ranked lexical search: the best documents for each of many items, by two trees.

A document's score for an item is a sum over the terms that they share: the weight of
the term times its impact in the document. Neither is ever negative. So for a group of
items and a group of documents the sum of the greatest weights times the greatest
impacts, term by term, is a bound on every score between them.

Items and documents are therefore held in trees whose nodes store these maxima. Two
nodes are compared first. Only if their bound reaches the weakest score that any of the
items still lists do their children meet. What is left out can't enter any list, so the
results are exact. Each task searches its own documents, block by block, with lists that
fill up as it goes; the lists of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import distinct_per_run, slices, texts_of, word_hashes
from tillroll.llm.documents import read_documents, stored
from tillroll.sources.tables import read_table

FAN = 16
# Items are searched in blocks of about so many terms, documents in blocks of about so many cells (documents x terms).
ITEM_TERMS, CELLS = 50_000, 4_000_000

# Terms are runs of letters, digits and anything beyond ASCII; all else becomes a space.
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts, end to end, and the terms per text."""
    spaced = pa.array([t.translate(_LETTERS) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    hashes, _, counts = word_hashes(spaced, lower=False)
    return hashes, counts


def item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item: item_id and term."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                terms, counts = distinct_per_run(*term_hashes(texts_of(part)))
                ids = part.column("item_id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(terms.view(np.int64))], ["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(rows, "item_id long, term long").distinct()


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (all its terms), and which of the given terms (sorted hashes) occur in it, by place, and how often."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, counts = term_hashes(texts_of(part))
                place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                hit = terms[place] == found
                cells, times = np.unique((np.repeat(np.arange(len(counts)), counts) * len(terms) + place)[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(counts) + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(ends, pa.array(cells % len(terms), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n", "places", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n long, places array<int>, times array<int>")


@dataclass
class Node:
    """Items with the greatest weight that any of them gives each term."""

    items: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    children: list[Node] = field(default_factory=list)


def item_tree(owner: np.ndarray, place: np.ndarray, weights: np.ndarray) -> Node:
    """The tree over items, given their terms (item number and place) and the weight of each place."""
    order = np.argsort(owner, kind="stable")
    items, starts = np.unique(owner[order], return_index=True)
    nodes = [Node(np.array([i]), p, weights[p]) for i, p in zip(items, np.split(place[order], starts[1:]))]
    nodes.sort(key=lambda node: int(node.places[np.argmax(node.weights)]))  # items with the same heaviest term become siblings
    while len(nodes) > 1:
        groups = [nodes[i:i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = []
        for group in groups:
            places = np.unique(np.concatenate([n.places for n in group]))
            nodes.append(Node(np.concatenate([n.items for n in group]), places, weights[places], group))
    return nodes[0]


class BestLists:
    """The ``k`` best documents per item so far: greatest score first, then smallest doc_id."""

    def __init__(self, root: Node, k: int):
        self.root, self.k = root, k
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.least = np.ones(int(root.items.max()) + 1, np.int64)  # what a score must reach to be listed

    def search(self, doc_ids: np.ndarray, impacts: np.ndarray) -> None:
        """Compare all items with a block of documents, ``impacts`` being documents x terms."""
        levels = [impacts]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
        self._descend(self.root, doc_ids, levels, len(levels) - 1, np.array([0]))

    def _descend(self, node: Node, doc_ids: np.ndarray, levels: list[np.ndarray], level: int, groups: np.ndarray) -> None:
        bounds = levels[level][groups[:, None], node.places] @ node.weights
        reach = bounds >= self.least[node.items].min()
        groups = groups[reach]
        if not len(groups):
            return
        if not level and not node.children:
            self._add(int(node.items[0]), doc_ids[groups], bounds[reach])
            return
        if level:
            groups = (groups[:, None] * FAN + np.arange(FAN)).ravel()
            groups = groups[groups < len(levels[level - 1])]
        for child in node.children or [node]:
            self._descend(child, doc_ids, levels, max(level - 1, 0), groups)

    def _add(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if item in self.lists:
            doc_ids, scores = (np.concatenate(both) for both in zip(self.lists[item], (doc_ids, scores)))
        best = np.lexsort((doc_ids, -scores))[:self.k]
        self.lists[item] = doc_ids[best], scores[best]
        if len(best) == self.k:
            self.least[item] = scores[best[-1]]


def _best_of_block(docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    """item_id, doc_id and score of each task's best documents for the items whose terms ``rows`` holds."""
    ids = rows.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    terms, place = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
    counted = stored(term_counts(docs, terms), "term-counts")
    filled, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for at, number in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        holding[at] = number
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    root = item_tree(ids.indices.to_numpy(), place, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = BestLists(root, k), max(CELLS // len(terms), FAN)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                each = part.column("places").value_lengths().to_numpy()
                places, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("places", "times"))
                length = 10 + 90 * part.column("n").to_numpy() * filled // max(total, 1)
                impacts = np.zeros((len(part), len(terms)), np.int64)
                impacts[np.repeat(np.arange(len(part)), each), places] = 10**9 * times // (1000 * times + 8 * np.repeat(length, each))
                heaviest = np.argmax(impacts * weights, axis=1)
                order = np.argsort(heaviest, kind="stable")  # documents with the same heaviest term become siblings
                best.search(part.column("doc_id").to_numpy()[order], impacts[order])
        for item, (doc_ids, scores) in best.lists.items():
            yield pa.RecordBatch.from_arrays([pa.array([ids.dictionary[item].as_py()] * len(doc_ids), pa.int64()), pa.array(doc_ids),
                                              pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.filter(F.size("places") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score; only scores above 0 count.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z taken as a-z. A
    term weighs more the fewer documents hold it, and counts more the more often it
    occurs and the shorter the document is. Equal scores rank by ascending doc_id. An
    item uses each of its terms once; rows that repeat an item_id make one item. Texts
    that are NULL or have no terms match nothing. Rows that repeat a doc_id are ranked
    one by one; rows with a NULL doc_id are left out, and so are other columns. Texts may
    be of any length. Items are searched in blocks, each of which reads all documents.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    terms = stored(item_terms(items), "item-terms")
    blocks = -(-terms.count() // ITEM_TERMS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_best_of_block(docs, terms.filter(block == b).toArrow(), k) for b in range(blocks)]
    best = reduce(DataFrame.union, found, items.sparkSession.createDataFrame([], "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the corpus for each item of ``benchmark``."""
    return ranked_documents(read_table(spark, root, "benchmark"), read_documents(spark, root))
