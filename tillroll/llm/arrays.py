"""Numpy helpers for texts in Arrow batches: bounded slices, ragged gathers, word hashes.

Everything here works on one slice of a batch at a time, so memory follows the
slice size (or the longest single text), not the batch or partition size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Random odd 64-bit constants: one per byte value, and the base of the positional weights.
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += int(size)
    if at < len(sizes):
        yield batch.slice(at)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, NULL as the empty text."""
    return pc.fill_null(batch.column(column), "")


def ragged_take(flat: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ``picks``-th runs of ``flat``, whose runs have ``lengths``; also return the picked lengths."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[picks]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    index = np.arange(total) + np.repeat(starts[picks] - (ends - taken), taken)
    return flat[index], taken


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty run."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes at which the words of a text begin and end."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, each word's byte offset in its text, and the words per text.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form
    feed and carriage return. With ``lower`` the letters A-Z count as a-z.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"\n".join([*texts.cast(pa.binary()).to_pylist(), b""]), np.uint8)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    inside = ~_SPACE[raw]
    edges = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    starts = np.flatnonzero(edges == 1)
    text_ends = np.cumsum(sizes + 1)
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts, text_ends)])).astype(np.int64)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), counts
    lengths = np.flatnonzero(edges == -1) - starts
    letters = raw[inside]
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64), dtype=np.uint64)
    hashes = np.add.reduceat(_BYTE_CODES[letters] * powers[place], np.cumsum(lengths) - lengths)
    offsets = starts - np.repeat(text_ends - sizes - 1, counts)
    return mix(hashes + lengths.astype(np.uint64)), offsets, counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within each text, and their number per text.

    A text with fewer words gives its whole word sequence as its one shingle; a
    text without words gives none.
    """
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(counts)
    first = ends - counts
    total = int(many.sum())
    at = np.arange(total) + np.repeat(first - (np.cumsum(many) - many), many)
    last = np.repeat(ends, many)
    out = np.full(total, 0, np.uint64)
    for k in range(size):
        there = at + k < last
        word = words[np.minimum(at + k, len(words) - 1)] if total else words[:0]
        out = np.where(there, mix(out * _BASE + word), out)
    return out, many


def distinct_per_run(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run and drop its repeats; return the values left and the new lengths."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.bincount(owner[keep], minlength=len(lengths)).astype(np.int64)
