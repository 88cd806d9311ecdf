"""Words, lines and shingles of whole text columns as numpy arrays.

Texts are handled as the UTF-8 bytes of an Arrow column, many rows at a time,
so that no Python object is made per word.  A word is a run of characters
other than blank and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_END = np.zeros(256, dtype=bool)
LINE_END[10] = True

#: Maps the bytes of A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def numbered_hashes(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers, the same in every process."""
    return mix64((np.arange(n, dtype=np.uint64) + np.uint64(1)) * _ODD + np.uint64(seed))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset of each row (one more than rows); null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(total):
        before = total[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


@dataclass
class Runs:
    """Runs of bytes between separators: words, or lines without their ends."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each row's first run, and the number of runs at the end.
    first: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each run's bytes."""
        lengths = self.ends - self.starts
        out = np.empty(len(lengths), np.uint64)
        if not len(lengths):
            return out
        keys = numbered_hashes(int(lengths.max()), 977 + seed)
        total = np.cumsum(lengths)
        run = 0
        while run < len(lengths):  # bounded parts of one very long text
            before = total[run - 1] if run else 0
            stop = max(run + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            part = lengths[run:stop]
            heads = np.cumsum(part) - part
            inner = np.arange(heads[-1] + part[-1]) - np.repeat(heads, part)
            taken = self.data[inner + np.repeat(self.starts[run:stop], part)]
            out[run:stop] = np.add.reduceat((taken.astype(np.uint64) + np.uint64(1)) * keys[inner], heads)
            run = stop
        return mix64(out + lengths.astype(np.uint64) * _ODD)


def find_runs(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Runs:
    """Maximal runs of non-separator bytes; no run crosses from one row into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Runs(data, none, none, np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    tails = heads[heads > 0] - 1
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Runs(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each row, and each row's first window.

    With ``short``, a row of fewer words (but at least one) has its whole
    sequence as its only window.
    """
    counts = np.diff(first)
    per_row = np.maximum(counts - size + 1, 0)
    at = np.concatenate([[0], np.cumsum(per_row)])
    steps = numbered_hashes(size, 31) | np.uint64(1)
    index = np.arange(at[-1]) - np.repeat(at[:-1], per_row) + np.repeat(first[:-1], per_row)
    values = np.zeros(len(index), np.uint64)
    for k in range(size):
        values += hashes[index + k] * steps[k]
    values = mix64(values)
    if not short:
        return values, at
    rows = np.flatnonzero((counts > 0) & (counts < size))
    if not len(rows):
        return values, at
    whole = np.array(
        [np.sum(hashes[first[r] : first[r + 1]] * steps[: counts[r]]) + np.uint64(counts[r]) for r in rows], np.uint64
    )
    values = np.insert(values, at[rows], mix64(whole))
    per_row[rows] = 1
    return values, np.concatenate([[0], np.cumsum(per_row)])
