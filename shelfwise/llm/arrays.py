"""Text columns as flat NumPy arrays, and Arrow batches regrouped by key.

The operators that look at every word or byte of a corpus work on whole
batches: one byte array holding all texts back to back, with offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the rolling word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Space and the control characters tab to carriage return separate words.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one UTF-8 byte array, and its n + 1 offsets. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(parts: list[np.ndarray]) -> pa.Array:
    """Arrays of any type as one binary value each."""
    return pa.array([p.tobytes() for p in parts], pa.binary())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that any of their bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n, kept for the next batch."""
    if len(_POWERS[0]) < n:
        for slot, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[slot] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of other bytes than ``separators``) of each text.

    Returns the words' start and end bytes and, per text, how many words lie
    before it (n + 1 numbers).
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    starts = word[:-1].copy()
    starts[1:] &= ~word[:-2]
    ends = word[:-1] & ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never runs on into the next text
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes, of their images under ``fold`` if given."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + block, side="right")))
        piece = data[base : ends[last - 1]]
        up, down = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(((piece if fold is None else fold[piece]).astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by start."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * np.uint64(BASE) + hashes[j : j + n]
    return mix(out)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows that never split a run of equal ``keys``.

    The input must be sorted by the keys.  A run longer than ``rows`` is
    still given whole, so callers bound their groups beforehand.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            cut = _last_start(table, keys)
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                count -= cut
    if held:
        yield pa.Table.from_batches(held)


def _last_start(table: pa.Table, keys: list[str]) -> int:
    """First row of the last run of equal keys."""
    start = 0
    for key in keys:
        column = table[key].combine_chunks().to_numpy(zero_copy_only=False)
        start = max(start, int(np.flatnonzero(np.append(True, column[1:] != column[:-1]))[-1]))
    return start


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``size`` bytes of text each, one text at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))[: batch.num_rows]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
