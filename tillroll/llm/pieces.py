"""Cutting texts into pieces that a byte-level BPE tokenizer encodes independently.

Such a tokenizer attaches a single space to the word after it, so a text may be
cut before any space that stands between two other characters than white space.
Most pieces of a corpus repeat, so only the distinct ones need encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import ragged_take

CUT = re.compile(r"(?<!\s) (?!\s)")
# A space that is not between two other characters than white space (the engine's own \s is ASCII only).
_WIDE = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNEVEN = rf"^ | $|[{_WIDE}] | [{_WIDE}]"
# Pieces kept for later batches by one Python worker, and the longest kept.
KEPT_PIECES, KEPT_LENGTH = 400_000, 32


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Piece numbers of all texts end to end, the pieces per text, and the distinct pieces.

    Every piece but a text's first begins with its space.
    """
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    if pc.any(uneven).as_py():
        even = pc.split_pattern(texts.filter(pc.invert(uneven)), " ")
        odd = pa.array([CUT.split(t) for t in texts.filter(uneven).to_pylist()], pa.list_(pa.string()))
        order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        lists = pa.concat_arrays([even, odd]).take(pa.array(order))
    else:
        lists = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    first = np.cumsum(counts) - counts
    coded, heads = flat.dictionary_encode(), flat.take(pa.array(first)).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64)
    numbers[first] = heads.indices.to_numpy() + len(coded.dictionary)
    # By way of numpy, as it makes the strings of a long array many times faster.
    rest, begins = (d.dictionary.to_numpy(zero_copy_only=False).tolist() for d in (coded, heads))
    return numbers, counts, [" " + p for p in rest] + begins


class PieceEncoder:
    """Token ids of whole texts, from an encoder of distinct pieces whose results are kept between batches."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        """``encode`` gives the ids of all pieces end to end, and the ids per piece."""
        self.encode = encode
        self.kept: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts end to end, and the ids per text."""
        numbers, counts, pieces = split_pieces(texts)
        coded = list(map(self.kept.get, pieces))
        new = [i for i, c in enumerate(coded) if c is None]
        if new:
            ids, each = self.encode([pieces[i] for i in new])
            raw, end = ids.astype(np.uint32).tobytes(), 0
            for i, stop in zip(new, (4 * np.cumsum(each)).tolist()):
                coded[i], end = raw[end:stop], stop
                # Frequent pieces come early, so once the store is full it stays as it is.
                if len(self.kept) < KEPT_PIECES and len(pieces[i]) <= KEPT_LENGTH:
                    self.kept[pieces[i]] = coded[i]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        ids, taken = ragged_take(np.frombuffer(b"".join(coded), np.uint32), lengths, numbers)
        ends = np.concatenate([[0], np.cumsum(taken)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[bounds])
