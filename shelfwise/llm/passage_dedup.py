"""Removing passages of words that occur more than once in a corpus.

Windows of consecutive words that share a minimiser travel together as one
packed string to the minimiser's bucket (``repeats``), where sorting names
every window exactly and counts it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import WHITE_SPACE, find_words, sequence_hashes, word_hashes
from shelfwise.llm.columns import rest_of, restore
from shelfwise.llm.repeats import Rule, Texts, find_repeats

ANCHOR_WORDS = 6
ADDED = ["n_words", "n_removed"]
SPACE = 0x20


def _read(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Words joined by single spaces, so that equal word sequences are equal strings."""
    starts, ends, first = find_words(data, offsets)
    keep = np.zeros(len(data) + 1, bool)
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    keep[:-1] = inside[data]
    gaps = ends[~keep[ends]]
    keep[gaps] = True
    keep = keep[:-1]
    spaced = data.copy()
    spaced[gaps[gaps < len(data)]] = SPACE
    moved = np.append(0, np.cumsum(keep))
    hashes = word_hashes(data, starts, ends)
    return Texts(spaced[keep], moved[starts], moved[ends], first, lambda low, high: sequence_hashes(hashes[low : high + ANCHOR_WORDS - 1], ANCHOR_WORDS))


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs, by sorting them."""
    return np.unique((left.astype(np.int64) << 32) | right, return_inverse=True)[1]


def _compare(length: int, data: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Windows occurring twice or more, for strings of words with the number of times each occurs."""
    ends = np.cumsum(sizes)
    starts, stops, first = find_words(data, np.append(0, ends))
    blob = data.tobytes()
    numbers: dict[bytes, int] = {}
    name = np.fromiter((numbers.setdefault(blob[a:b], len(numbers)) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)), np.int64, len(starts))
    width = 1
    while width < length:  # name ever longer word sequences by pairs of named halves, which may overlap
        step = min(width, length - width)
        name = _pairs(name[:-step], name[step:])
        width += step
    windows = np.diff(first) - length + 1
    which = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(which)) - np.repeat(np.cumsum(windows) - windows, windows)
    own = name[first[:-1][which] + offset]
    hit = np.bincount(own, marks[which])[own] > 1
    bits = np.zeros(len(sizes), np.uint64)
    np.bitwise_or.at(bits, which[hit], np.uint64(1) << offset[hit].astype(np.uint64))
    return bits


def _finish(texts: Texts, removed: np.ndarray, first: np.ndarray) -> dict[str, pa.Array]:
    """Per text: its number of words, how many go, and the others joined by single spaces."""
    before = np.append(0, np.cumsum(removed))
    kept = ~removed
    sizes = np.where(kept, texts.ends - texts.starts + 1, 0)  # each kept word with a space after it
    total = np.append(0, np.cumsum(sizes))
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[texts.starts[kept]] += 1
    change[texts.ends[kept]] -= 1
    out = np.full(int(total[-1]), SPACE, np.uint8)
    filled = np.ones(len(out), bool)
    filled[total[1:][kept] - 1] = False
    out[filled] = texts.data[np.cumsum(change, dtype=np.int8)[:-1] > 0]
    cut = total[first]
    drop = cut[1:][cut[1:] > cut[:-1]] - 1  # no space after a text's last word
    offsets = cut - np.searchsorted(drop, cut)
    text = np.delete(out, drop)
    return {
        "kept": pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)]),
        "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(np.diff(before[first]), pa.int64()),
    }


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts anywhere else.

    Words are runs of characters other than space and tab to carriage return,
    compared unchanged.  All windows are judged on the input, the same
    document included, so no copy of a repeated passage stays.  The rows come
    back with all their columns: the text is now the kept words joined by
    single spaces, and ``n_words`` and ``n_removed`` replace columns of the
    same names.  A null or blank text has no words and comes back empty.  Ids
    may be null or repeated.  ``length`` lies between 12 and 69.
    """
    if not 2 * ANCHOR_WORDS <= length <= ANCHOR_WORDS + 63:
        raise ValueError("length must lie between 12 and 69 words")
    rule = Rule(length, ANCHOR_WORDS, False, _read, lambda *a: _compare(length, *a), _finish)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), rest_of(docs, [id_col, text_col], ADDED).alias("rest"))
    found = find_repeats(rows, rule, "kept string, n_words long, n_removed long")
    return restore(found, docs.columns, {id_col: "id", text_col: "kept"}, ADDED, "rest")
