"""Token ids in compressed blocks (range asymmetric numeral system).

A corpus is stored as a Parquet table of blocks and a small table of token
frequencies. Each block holds whole documents in ascending doc_id order and can be
decoded on its own:

=============  =============================================================
first_id       ids of all documents before the block
doc_ids, lengths   the block's documents and their numbers of ids
payload        32-bit words of the coder, in the order they are read
states         the coder's states at the block's start
checkpoints    for every ``CHECKPOINT_STEPS`` steps: words read so far, then all states
crc32          checksum of the ids as little-endian unsigned 32-bit integers
=============  =============================================================

All blocks share one static frequency table, scaled to 2^20, in which every id of
the vocabulary has a frequency of one at least, so later documents can be coded
with it too. ``LANES`` coders take turns, id i going to coder i mod LANES, which
lets numpy run them side by side. From a checkpoint, decoding can begin in the
middle of a block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import ragged_take, slices, texts_of
from tillroll.llm.bpe import read_tokenizer
from tillroll.llm.documents import read_documents, stored
from tillroll.llm.pieces import PieceEncoder
from tillroll.sources.tables import new_run_dir, read_table, table_path

END_ID = 2
LANES = 1024
BLOCK_IDS = 1 << 18  # a block is closed once it has so many ids
SLICE_BYTES = 1 << 21  # of text encoded at once: the more, the fewer pieces are looked up again
CHECKPOINT_STEPS = 128
SCALE = 20
LOW = np.uint64(1 << 31)
JOINED = 32

U64 = np.uint64


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """Whole-text encoding with the ``tokenizers`` library, which is given each distinct piece once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # In a byte-level vocabulary every letter of a token stands for one byte.
    widths = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], np.int64)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces that begin with their space and end in no white space may follow each other in one text.
        free = [len(p) > 1 and p[0] == " " and not p[1].isspace() and not p[-1].isspace() for p in pieces]
        order = np.argsort(~np.array(free), kind="stable")
        ordered, many = [pieces[i] for i in order.tolist()], sum(free)
        texts = ["".join(ordered[i:min(i + JOINED, many)]) for i in range(0, many, JOINED)] + ordered[many:]
        coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(c.ids, np.uint32) for c in coded)])
        ends = np.cumsum([len(p.encode()) for p in ordered])
        bounds = np.searchsorted(np.cumsum(widths[ids]), ends, "right")
        return ragged_take(ids, np.diff(bounds, prepend=0), np.argsort(order))

    return PieceEncoder(encode)


def token_runs(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """Uncoded blocks: part, before (ids of the part's earlier blocks), doc_ids, lengths, ids.

    Parts are ranges of doc_id in ascending order, and so are the blocks in them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = worker_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        lengths: list[int] = []
        held: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()), "before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "ids": pa.array([np.concatenate(held).astype("<u4").tobytes()], pa.binary())})

        for batch in batches:
            for rows_ in slices(batch, most=SLICE_BYTES):
                ids, counts = encode(texts_of(rows_))
                ends = np.cumsum(counts)
                held.append(np.insert(ids, ends, end_id))
                doc_ids += rows_.column("doc_id").to_pylist()
                lengths += (counts + 1).tolist()
                size += len(ids) + len(counts)
                if size >= BLOCK_IDS:
                    yield block()
                    before, size = before + size, 0
                    doc_ids, lengths, held = [], [], []
        if size:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(rows, "part long, before long, doc_ids array<long>, lengths array<long>, ids binary")


def frequencies(runs: DataFrame, vocabulary: int) -> np.ndarray:
    """Frequencies of all ids over the whole corpus, scaled to 2^20; the driver gets one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                total += np.bincount(np.frombuffer(raw.as_buffer(), "<u4"), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(vocabulary)
    for r in runs.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    spare = (1 << SCALE) - vocabulary
    scaled = 1 + np.floor(counts / max(1.0, counts.sum()) * spare).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << SCALE) - scaled.sum()
    return scaled


def encode_ids(ids: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code one block: the payload's words, the states to start from, and the checkpoints."""
    starts = (np.cumsum(freq) - freq).astype(U64)
    width, begin = freq.astype(U64)[ids], starts[ids]
    state = np.full(LANES, LOW, U64)
    words: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    written = 0
    steps = -(-len(ids) // LANES)
    for step in range(steps - 1, -1, -1):  # the last id is coded first, so that decoding runs forward
        f, c = width[step * LANES:(step + 1) * LANES], begin[step * LANES:(step + 1) * LANES]
        x = state[:len(f)]
        full = x >= f << U64(63 - SCALE)
        words.append((x[full] & U64(0xFFFFFFFF)).astype("<u4"))
        written += len(words[-1])
        x = np.where(full, x >> U64(32), x)
        quotient = x // f
        state[:len(f)] = (quotient << U64(SCALE)) + (x - quotient * f) + c
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((written, state.copy()))
    payload = np.concatenate([*words[::-1], np.empty(0, "<u4")])
    points = [np.concatenate([[U64(written - at)], s]) for at, s in marks[::-1]]
    return payload, state, np.concatenate([*points, np.empty(0, U64)])


def decode_ids(payload: np.ndarray, state: np.ndarray, count: int, freq: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The first ``count`` ids from the coder's words and states; ``slots`` maps each slot of the scale to its id."""
    starts, freq = (np.cumsum(freq) - freq).astype(U64), freq.astype(U64)
    state, at, out = state.copy(), 0, np.empty(count, np.uint32)
    for first in range(0, count, LANES):
        x = state[:min(LANES, count - first)]
        slot = x & U64((1 << SCALE) - 1)
        ids = slots[slot]
        x = freq[ids] * (x >> U64(SCALE)) + slot - starts[ids]
        low = np.flatnonzero(x < LOW)
        x[low] = x[low] << U64(32) | payload[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
        out[first:first + len(x)] = ids
    return out


def decode_from(payload: np.ndarray, checkpoints: np.ndarray, number: int, count: int, freq: np.ndarray,
                slots: np.ndarray) -> np.ndarray:
    """``count`` ids from the ``number``-th checkpoint (from 0) of a block on."""
    point = checkpoints.reshape(-1, LANES + 1)[number]
    return decode_ids(payload[int(point[0]):], point[1:], count, freq, slots)


BLOCKS = ("first_id long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary, states binary, "
          "checkpoints binary, crc32 long")


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each document, and write the blocks and frequencies under ``path``.

    A NULL text counts as empty and gives the end id alone. Rows with a NULL doc_id
    come first, repeated rows are written as often as they occur, other columns are
    ignored, and an empty table gives a table without blocks.
    """
    spark = docs.sparkSession
    runs = stored(token_runs(docs, tokenizer_json, end_id), "token-runs")
    from tokenizers import Tokenizer

    freq = frequencies(runs, Tokenizer.from_str(tokenizer_json).get_vocab_size())
    # One number per written part, so as many as the write had tasks.
    parts = runs.groupBy("part").agg(F.sum(F.length("ids") / 4).cast("long").alias("n")).orderBy("part").collect()
    offsets = dict(zip([p["part"] for p in parts], np.cumsum([0, *[p["n"] for p in parts]]).tolist()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in (batch.slice(i, 1) for i in range(batch.num_rows)):
                raw = r.column("ids")[0].as_buffer()
                ids = np.frombuffer(raw, "<u4")
                payload, states, points = encode_ids(ids, freq)
                first = offsets[r.column("part")[0].as_py()] + r.column("before")[0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()), r.column("doc_ids"), r.column("lengths"),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (payload, states, points)),
                     pa.array([zlib.crc32(raw)], pa.int64())], [c.split()[0] for c in BLOCKS.split(", ")])

    (runs.mapInArrow(rows, BLOCKS).write.option("compression", "uncompressed").parquet(table_path(path, "blocks")))
    (spark.createDataFrame([(i, int(n)) for i, n in enumerate(freq)], "id long, n long").coalesce(1)
     .write.parquet(table_path(path, "frequencies")))


def read_token_blocks(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode all blocks under ``path``: doc_id, start, n_tokens, ids_crc32 and, if asked, the ids of each document.

    Raises an error if a block's ids don't match its checksum.
    """
    table = read_table(spark, path, "frequencies").orderBy("id").collect()  # one row per id of the vocabulary
    freq = np.array([r["n"] for r in table], np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.repeat(np.arange(len(freq)), freq)
        for batch in batches:
            for r in batch.to_pylist():
                ids = decode_ids(np.frombuffer(r["payload"], "<u4"), np.frombuffer(r["states"], U64), r["n_ids"], freq, slots)
                raw = memoryview(ids.astype("<u4").tobytes())
                if zlib.crc32(raw) != r["crc32"]:
                    raise ValueError(f"the block from id {r['first_id']} on is damaged")
                ends = np.cumsum([0, *r["lengths"]])
                columns = {"doc_id": pa.array(r["doc_ids"], pa.int64()), "start": pa.array(r["first_id"] + ends[:-1]),
                           "n_tokens": pa.array(r["lengths"], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return (read_table(spark, path, "blocks").drop("checkpoints")
            .mapInArrow(rows, schema + ", ids array<int>" * with_ids))


def document_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of the whole corpus as blocks, read them back, and give each document's place and checksum."""
    path = new_run_dir(spark, "token-blocks")
    write_token_blocks(read_documents(spark, root), path, read_tokenizer())
    return read_token_blocks(spark, path)
