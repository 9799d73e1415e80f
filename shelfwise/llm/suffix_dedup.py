"""Removing byte strings that already occur in an earlier document.

The suffixes of all texts are ordered only as far as the threshold: a
most-significant-digit radix sort over eight-byte digits stops after
``length`` bytes, and the groups it leaves equal are exactly the repeated
windows.  Groups that come down to one document drop out after every pass, so
most suffixes are looked at once.  ``repeats`` brings together the suffixes
that can be equal and carries the answers back.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import BASE, mix
from shelfwise.llm.columns import rest_of, restore
from shelfwise.llm.repeats import Rule, Texts, find_repeats

ANCHOR_BYTES = 20
ADDED = ["n_bytes", "n_removed", "removed_spans", "kept"]


def _eight_bytes(data: np.ndarray, kind: str) -> np.ndarray:
    """The eight bytes from every position on, as one number (``data`` has seven bytes to spare)."""
    return np.ndarray(shape=(max(0, len(data) - 7),), dtype=kind, buffer=data, strides=(1,))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR_BYTES bytes from every position on."""
    eight = _eight_bytes(np.ascontiguousarray(data), "<u8")
    n = len(data) - ANCHOR_BYTES + 1
    base = np.uint64(BASE)
    return mix((eight[:n] * base + eight[8 : 8 + n]) * base + eight[ANCHOR_BYTES - 8 : ANCHOR_BYTES - 8 + n])


def _read(data: np.ndarray, offsets: np.ndarray) -> Texts:
    return Texts(data, None, None, offsets, lambda low, high: _anchor_hashes(data[low : high + ANCHOR_BYTES - 1]))


def order_equal(group: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which rows equal in both stand together, and where each such run begins.

    One pass of the radix sort.  Which of two different digits comes first does
    not matter, so rows are sorted as single numbers: a scrambled digit and
    group in the upper bits, the row in the lower ones.  Where different rows
    agree in the upper bits, their run is sorted again by its real values.
    """
    bits = np.uint64(max(1, len(digit).bit_length()))
    packed = (mix(digit ^ (group.astype(np.uint64) * np.uint64(BASE))) >> bits << bits) | np.arange(len(digit), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    upper, sorted_digit, sorted_group = packed >> bits, digit[order], group[order]
    change = (sorted_digit[1:] != sorted_digit[:-1]) | (sorted_group[1:] != sorted_group[:-1])
    clash = np.flatnonzero(change & (upper[1:] == upper[:-1]))
    if len(clash):
        rows = np.flatnonzero(np.isin(upper, upper[clash]))
        order[rows] = order[rows[np.lexsort((sorted_digit[rows], sorted_group[rows], upper[rows]))]]
        sorted_digit, sorted_group = digit[order], group[order]
        change = (sorted_digit[1:] != sorted_digit[:-1]) | (sorted_group[1:] != sorted_group[:-1])
    return order, np.append(True, change)[: len(order)]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each suffix start: does a smaller owner hold the same ``length`` bytes?"""
    digits = _eight_bytes(np.append(data, np.zeros(8, np.uint8)), ">u8")
    alive, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    out = np.zeros(len(starts), bool)
    depths = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    for depth in depths:
        if not len(alive):
            break
        order, new = order_equal(group, digits[starts[alive] + depth].astype(np.uint64))
        first, owner = np.flatnonzero(new), owners[alive][order]
        least = np.minimum.reduceat(owner, first)
        shared = least != np.maximum.reduceat(owner, first)
        number = np.cumsum(new) - 1
        if depth == depths[-1]:
            out[alive[order]] = owner > least[number]
        # Back in the order of the text, where the next digits are read one after the other.
        group[order], keep = number, np.empty(len(order), bool)
        keep[order] = shared[number]
        alive, group = alive[keep], group[keep]
    return out


def _compare(length: int, data: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    windows = sizes - length + 1
    which = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(sizes) - sizes)[which] + offset
    hit = repeated_suffixes(data, starts, marks[which], length)
    bits = np.zeros(len(sizes), np.uint64)
    np.bitwise_or.at(bits, which[hit], np.uint64(1) << offset[hit].astype(np.uint64))
    return bits


def _finish(texts: Texts, removed: np.ndarray, first: np.ndarray) -> dict[str, pa.Array]:
    """Per text: its size, the bytes removed, their spans, and what is left."""
    before = np.append(0, np.cumsum(removed))
    edge = np.diff(np.concatenate(([0], removed.astype(np.int8), [0])))
    cuts = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(removed))]
    cuts = np.unique(cuts[removed[cuts - 1] & removed[cuts]])  # a span ends where its text does
    starts = np.sort(np.append(np.flatnonzero(edge == 1), cuts))
    ends = np.sort(np.append(np.flatnonzero(edge == -1), cuts))
    at = np.searchsorted(starts, first)
    home = first[np.searchsorted(first, starts, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(starts - home, pa.int64()), pa.array(ends - home, pa.int64())], ["start", "end"])
    kept = texts.data[~removed]
    left = first - before[first]
    return {
        "n_bytes": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(np.diff(before[first]), pa.int64()),
        "removed_spans": pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans),
        "kept": pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(kept)]),
    }


def remove_earlier_copies(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are judged as UTF-8 bytes on the input, whatever is removed
    elsewhere, and a string never crosses documents.  The rows come back with
    all columns but the text and, replacing columns of the same names:
    ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs, as byte
    offsets) and ``kept`` (the bytes left, which can begin or end inside a
    character).

    A null text is empty.  A null id counts as larger than any other, and
    rows with equal ids as one document, which never shortens itself.
    ``length`` lies between 28 and 83.
    """
    if not ANCHOR_BYTES + 8 <= length <= ANCHOR_BYTES + 63:
        raise ValueError("length must lie between 28 and 83 bytes")
    rule = Rule(length, ANCHOR_BYTES, True, _read, lambda *a: _compare(length, *a), _finish)
    schema = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest_of(docs, [id_col, text_col], ADDED).alias("rest"))
    found = find_repeats(rows, rule, schema)
    return restore(found, docs.drop(text_col).columns, {id_col: "id"}, ADDED, "rest")
