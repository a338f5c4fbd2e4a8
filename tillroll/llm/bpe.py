"""Byte-level BPE encoding and decoding by speculation and verification.

For each distinct word the longest vocabulary entries are taken greedily from the
left. Such a proposal is the true encoding exactly if every two neighbouring
tokens would also come out as these two when encoded on their own, which is
tested for all pairs of a batch at once. Only words with a failing pair are
merged step by step.

The tokenizer is a JSON file of the ``tokenizers`` library with a byte-level BPE
model; ids are those the library gives without adding special tokens. A special
token's string inside a text is encoded as that token, as the library does.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrays import ragged_take, slices, texts_of
from tillroll.llm.documents import read_documents
from tillroll.llm.pieces import PieceEncoder

# The byte-level split: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class no Unicode version disputes; other texts are split by the library itself.
SETTLED = regex.compile(r"[\x00-ɏ‐-‧]*")
NEVER = np.int64(2**40)
# Words of at most so many bytes are merged together, longer ones by themselves.
SHORT_WORD = 64


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable bytes as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes words and decodes ids with the vocabulary and merges of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.longest = max(map(len, self.ids))
        self.library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.born = np.full(size, -1, np.int64)  # the merge that makes a token; -1 for single bytes
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(as_bytes, pair if isinstance(pair, list) else pair.split(" "))
            token = self.ids[a + b]
            self.merges[self.ids[a], self.ids[b]] = rank, token
            if self.born[token] < 0:
                self.born[token], self.left[token], self.right[token] = rank, self.ids[a], self.ids[b]
        codes = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        ranks, merged = np.array(list(self.merges.values()), np.int64).T
        self.pair_codes, self.pair_ranks, self.merged = codes[order], ranks[order], merged[order]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

        names = [b""] * size
        for raw, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            names[i] = raw
        self.bytes_of = _runs(names)
        self.digits_of = _runs([b"%d," % i for i in range(size)])

    def longest_match(self, word: bytes) -> list[int]:
        out, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := self.ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, NEVER if there is none."""
        code = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where(self.pair_codes[at] == code, self.pair_ranks[at], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether no merge would ever cross the border between them.

        Undoes the merges next to the border, latest first. Two tokens that face each
        other at some time are merged if their own merge comes before the next one
        that uses up either of them; of equal merges the leftmost comes first.
        """
        good = np.ones(len(first), bool)
        a, b, row = first.astype(np.int64), second.astype(np.int64), np.arange(len(first))
        limit = np.full(len(first), 2 * NEVER)
        while len(row):
            rank = self.ranks(a, b)
            crossed = 2 * rank < limit
            good[row[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            left = born_a > born_b
            limit = np.where(left, 2 * born_a, 2 * born_b + 1)
            going = ~crossed & (np.maximum(born_a, born_b) >= 0)
            a, b = np.where(left, self.right[a], a)[going], np.where(left, b, self.left[b])[going]
            row, limit = row[going], limit[going]
        return good

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """The exact encoding of short words, each round applying the earliest merge of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.ranks(tokens[:-1], tokens[1:]), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(tokens))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            final = least == NEVER
            done.append((owner[final], tokens[final]))
            hit = (rank == least) & ~final
            # In a run of overlapping pairs (a a a) every other one is merged, from the left.
            place = np.arange(len(tokens))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            tokens[hit] = self.merged[np.searchsorted(self.pair_codes, tokens[hit] << 32 | tokens[np.flatnonzero(hit) + 1])]
            stay = ~final
            stay[1:] &= ~hit[:-1]
            tokens, owner = tokens[stay], owner[stay]
        owners, flat = map(np.concatenate, zip(*done))
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(words) + 1)).tolist()
        flat = flat[order].tolist()
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding of a word of any length: the earliest merge first, from the left, until none applies."""
        tokens: list[int | None] = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(tokens) and (found := self.merges.get((tokens[i], tokens[j]))):
                heapq.heappush(heap, (found[0], i, tokens[i], tokens[j], found[1]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while heap:
            _, i, a, b, token = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = token, None
            after[i] = after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [t for t in tokens if t is not None]

    def words(self, piece: str) -> list[str]:
        if SETTLED.fullmatch(piece):
            return SPLIT.findall(piece)
        return [piece[a:b] for _, (a, b) in self.library.pre_tokenize_str(piece)]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of text end to end, and the ids per piece."""
        numbers: dict[str, int] = {}
        parts = []
        for piece in pieces:
            found = self.specials.split(piece) if self.specials and self.specials.search(piece) else [piece]
            parts.append([-1 - self.special[s] if i % 2 else numbers.setdefault(w, len(numbers))
                          for i, s in enumerate(found) for w in ([s] if i % 2 else self.words(s))])
        coded = [w.encode() for w in numbers]
        tokens = [self.longest_match(w) for w in coded]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((t for ts in tokens for t in ts), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(tokens)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
        short = [i for i in failing if len(coded[i]) <= SHORT_WORD]
        for i, found in zip(short, self.merge_all([coded[i] for i in short]) if short else []):
            tokens[i] = found
        for i in failing:
            if len(coded[i]) > SHORT_WORD:
                tokens[i] = self.merge(coded[i])
        found = [t for ns in parts for n in ns for t in (tokens[n] if n >= 0 else (-1 - n,))]
        each = [sum(len(tokens[n]) if n >= 0 else 1 for n in ns) for ns in parts]
        return np.array(found, np.uint32), np.array(each, np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids; bytes that form no character become U+FFFD."""
        raw = _joined(self.bytes_of, ids, counts)
        return [r.decode("utf-8", "replace").encode() for r in raw]

    def digits(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The decimal ids of each run, joined by commas."""
        return [r[:-1] for r in _joined(self.digits_of, ids, counts)]


def _runs(names: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(names), np.uint8), np.array([len(n) for n in names], np.int64)


def _joined(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    flat, taken = ragged_take(*table, ids)
    ends = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(counts)])]
    raw = flat.tobytes()
    return [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(maxsize=1)
def worker_codec(tokenizer_json: str) -> tuple[BytePairCodec, PieceEncoder]:
    """One codec per Python worker, with the pieces it has met."""
    codec = BytePairCodec(tokenizer_json)
    return codec, PieceEncoder(codec.encode_pieces)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file (a few MB at most) in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def round_trip(docs: DataFrame, tokenizer_json: str, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked, ids and decoded.

    ``ids_sha256`` is taken over the decimal ids joined by commas. A NULL or empty
    text has no tokens. Repeated rows and NULL doc_ids are kept as they are, other
    columns are ignored, and an empty table gives an empty result.
    """
    sha = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encode = worker_codec(tokenizer_json)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encode(texts_of(part))
                decoded = codec.decode(ids, counts)
                columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(counts),
                           "ids_sha256": sha(codec.digits(ids, counts)), "decoded_sha256": sha(decoded)}
                if with_ids:
                    ends = pa.array(np.cumsum([0, *counts]), pa.int32())
                    columns |= {"ids": pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32))),
                                "decoded": pa.array(decoded, pa.binary()).cast(pa.string())}
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, schema + ", ids array<int>, decoded string" * with_ids)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer of 50,000 merges."""
    return round_trip(read_documents(spark, root), read_tokenizer())
