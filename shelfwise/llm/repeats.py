"""Finding every window of tokens that occurs elsewhere in a corpus, exactly.

Texts are dealt into shards of a few megabytes.  Every window of ``length``
tokens has a minimiser: the run of ``anchor`` tokens inside it with the
smallest hash.  Equal windows have equal minimisers, and neighbouring windows
mostly share theirs, which keeps the traffic small:

1. Each shard sends the distinct hashes of its minimisers, packed, to hash
   buckets, and hears back one bit for each: does it occur anywhere else?
   Most text ends here.
2. Consecutive windows that share a repeated minimiser travel as one packed
   string to its bucket, each distinct string once per shard.  There the
   windows themselves are compared, and one bit per window comes back.
3. The shard turns the bits into the tokens to remove.

A hash collision in step 1 costs an extra comparison in step 2 and never
changes the result.  A passage shared by very many texts reaches its bucket
once per shard, not once per text.  Where a very common minimiser would bring
too many strings to one bucket, its windows travel one by one instead, each to
a bucket chosen by its own content.

Shards and buckets both grow in number with the corpus, and each pair of them
may exchange a message.  Shards therefore grow in size too, which keeps the
messages in proportion to the corpus up to some 30 GB and worth sending beyond.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.arrays import binary_array, mix, text_bytes

#: Text in a shard of a corpus of up to 256 shards; in larger ones it grows by up to LARGEST times.
SHARD_BYTES = 2 << 20
LARGEST = 8
#: Shards that a minimiser may occur in before its windows are dealt one by one.
HOT = 20_000
#: Windows handled at a time; with the anchors of one window it must stay below 2**POSITION_BITS.
BLOCK = 1 << 20
POSITION_BITS = np.uint64(21)
NO_ID = np.iinfo(np.int64).max

MESSAGE = "bucket int, shard int, keys binary, flags binary, sizes binary, marks binary"
REPLY = "shard int, bucket int, step int, bits binary"


@dataclass
class Texts:
    """The texts of a shard as tokens: ``first`` counts the tokens before each text."""

    data: np.ndarray
    starts: np.ndarray | None  # None: every byte is a token
    ends: np.ndarray | None
    first: np.ndarray
    anchors: Callable[[int, int], np.ndarray]  # hashes of the anchors that start in [low, high)

    def piece(self, low: int, high: int) -> bytes:
        """The bytes of tokens low to high - 1."""
        if self.starts is None:
            return self.data[low:high].tobytes()
        return self.data[self.starts[low] : self.ends[high - 1]].tobytes()


@dataclass
class Rule:
    """What a window is, when it counts as repeated, and what to return for a shard.

    ``compare`` takes the packed strings of one bucket, their lengths and
    marks, and returns a 64-bit set of repeated windows for each string.
    With ``across`` only windows of texts with different ids count; a string's
    mark is then the smallest id holding it, else how often it occurs.
    """

    length: int
    anchor: int
    across: bool
    read: Callable[[np.ndarray, np.ndarray], Texts]
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[Texts, np.ndarray, np.ndarray], dict[str, Any]]


def _window_runs(texts: Texts, rule: Rule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser hash of each run of windows sharing one."""
    span = rule.length - rule.anchor + 1
    total = int(texts.first[-1]) - rule.length + 1
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if total > 0:
        own = np.maximum(np.diff(texts.first) - rule.length + 1, 0)
        change = np.zeros(total + rule.length, np.int8)
        change[texts.first[:-1][own > 0]] += 1
        change[(texts.first[:-1] + own)[own > 0]] -= 1
        inside = np.cumsum(change, dtype=np.int8)[:total].astype(bool)  # the window ends in the text it starts in
    place = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    for low in range(0, total, BLOCK):
        high = min(total, low + BLOCK)
        hashes = texts.anchors(low, high + span - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < span:  # minimum over ever wider ranges
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & place).astype(np.int32)
        valid = inside[low:high]
        new = np.append(True, (at[1:] != at[:-1]) | (valid[1:] != valid[:-1]))
        runs = np.flatnonzero(new)
        sizes = np.diff(np.append(runs, high - low))
        real = valid[runs]
        runs, sizes = runs[real], sizes[real]
        parts.append((runs + low, sizes, mix(hashes[at[runs]])))  # minimisers have small hashes; spread them again
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the hash's upper bits, so that sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _slices(buckets: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of each run in a sorted array."""
    if not len(buckets):
        return []
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    return [(int(buckets[a]), int(a), int(b)) for a, b in zip(starts, np.append(starts[1:], len(buckets)), strict=True)]


@dataclass
class Strings:
    """Runs of windows, by first window, number of windows and owning id, and the distinct strings that they make up."""

    first: np.ndarray
    size: np.ndarray
    owner: np.ndarray
    which: np.ndarray  # each run's string
    strings: list[bytes]
    marks: np.ndarray
    home: np.ndarray  # each string's bucket, ascending


class _Shard:
    """One shard's texts in a fixed order, its window runs and their distinct minimisers."""

    def __init__(self, table: pa.Table, rule: Rule):
        order = pc.sort_indices(table, sort_keys=[("id", "ascending"), ("text", "ascending")])
        self.table = table.take(order)
        self.rule = rule
        self.ids = pc.fill_null(self.table["id"].cast(pa.int64()), NO_ID).to_numpy()
        self.texts = rule.read(*text_bytes(self.table["text"]))
        self.run, self.size, self.hash = _window_runs(self.texts, rule)
        self.owner = self.ids[np.searchsorted(self.texts.first, self.run, side="right") - 1]
        self.distinct, self.key = np.unique(self.hash, return_inverse=True)

    def repeated_here(self) -> np.ndarray:
        """For each distinct minimiser: does this shard alone hold it twice?"""
        if not self.rule.across:
            return np.bincount(self.key, minlength=len(self.distinct)) > 1
        low = np.full(len(self.distinct), NO_ID)
        high = np.full(len(self.distinct), np.iinfo(np.int64).min)
        np.minimum.at(low, self.key, self.owner)
        np.maximum.at(high, self.key, self.owner)
        return low != high

    def strings(self, replies: pa.Table, buckets: int) -> Strings:
        """The runs of windows with a repeated minimiser as distinct strings."""
        bits, hot = np.zeros((2, len(self.distinct)), bool)
        answers = {b: v for b, s, v in zip(*(replies[c].to_pylist() for c in ("bucket", "step", "bits")), strict=True) if s == 1}
        for bucket, a, b in _slices(_bucket_of(self.distinct, buckets)):
            bits[a:b], hot[a:b] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8).reshape(2, -1), axis=1, count=b - a)
        runs = np.flatnonzero(bits[self.key])
        runs = runs[np.argsort(self.key[runs], kind="stable")]
        common = runs[hot[self.key[runs]]]
        runs = runs[~hot[self.key[runs]]]
        first, size, owner = self.run[runs], self.size[runs], self.owner[runs]
        if len(common):  # one run for each window
            sizes = self.size[common]
            windows = np.repeat(self.run[common] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            first, size = np.append(first, windows), np.append(size, np.ones(len(windows), size.dtype))
            owner = np.append(owner, np.repeat(self.owner[common], sizes))
        found: dict[bytes, int] = {}
        lows, highs = first.tolist(), (first + size + self.rule.length - 1).tolist()
        piece = self.texts.piece
        which = np.fromiter((found.setdefault(piece(a, b), len(found)) for a, b in zip(lows, highs, strict=True)), np.int64, len(first))
        strings = list(found)
        home = np.zeros(len(strings), np.uint64)
        home[which[: len(runs)]] = _bucket_of(self.hash[runs], buckets)
        if len(common):
            dealt = np.unique(which[len(runs) :])
            home[dealt] = _bucket_of(np.array([crc32(strings[i]) for i in dealt], np.uint64) << np.uint64(32), buckets)
            order = np.argsort(home, kind="stable")
            strings, home = [strings[i] for i in order], home[order]
            which = np.argsort(order)[which]
        if self.rule.across:
            marks = np.full(len(strings), NO_ID)
            np.minimum.at(marks, which, owner)
        else:
            marks = np.bincount(which, minlength=len(strings)).astype(np.int64)
        return Strings(first, size, owner, which, strings, marks, home)


def _message(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    names = ["bucket", "shard", "keys", "flags", "sizes", "marks"]
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def _reply(table: pa.Table, step: int, parts: list[np.ndarray]) -> pa.Table:
    steps = pa.array([step] * table.num_rows, pa.int32())
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "step": steps, "bits": binary_array(parts)})


def shard_count(total: int, shard_bytes: int) -> int:
    """Number of shards for so many bytes of text."""
    growth = min(LARGEST, max(1.0, math.sqrt(total / (256 * shard_bytes))))
    return int(total // (shard_bytes * growth)) + 1


def find_repeats(docs: DataFrame, rule: Rule, schema: str, shard_bytes: int | None = None) -> DataFrame:
    """Apply ``rule`` to (id, text, rest) rows; returns id, rest and the columns ``schema`` that it makes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = shard_count(total, shard_bytes or SHARD_BYTES)
    buckets = shards // 2 + 1
    dealt = docs.select(F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(shards)).cast("int").alias("shard"), "id", "text", "rest")

    def offer(table: pa.Table) -> pa.Table:
        shard = _Shard(table, rule)
        here = shard.repeated_here()
        number = table["shard"][0].as_py()
        return _message(
            [
                (bucket, number, shard.distinct[a:b].tobytes(), np.packbits(here[a:b]).tobytes(), None, None)
                for bucket, a, b in _slices(_bucket_of(shard.distinct, buckets))
            ]
        )

    def match(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(table["flags"].to_pylist(), keys, strict=True)]
        _, which, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        flagged = np.bincount(which, np.concatenate(flags), minlength=len(count)) > 0
        bits = np.stack([(count > 1) | flagged, count > HOT])[:, which]
        return _reply(table, 1, [np.packbits(x, axis=1) for x in np.split(bits, np.cumsum([len(k) for k in keys])[:-1], axis=1)])

    def send(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows or not replies.num_rows:
            return _message([])
        out = _Shard(texts, rule).strings(replies, buckets)
        number = texts["shard"][0].as_py()
        return _message(
            [
                (bucket, number, b"".join(out.strings[a:b]), None, np.array([len(x) for x in out.strings[a:b]], np.int32).tobytes(), out.marks[a:b].tobytes())
                for bucket, a, b in _slices(out.home)
            ]
        )

    def compare(table: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x, np.int32) for x in table["sizes"].to_pylist()]
        marks = np.concatenate([np.frombuffer(x, np.int64) for x in table["marks"].to_pylist()])
        data = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8)
        bits = rule.compare(data, np.concatenate(sizes).astype(np.int64), marks)
        return _reply(table, 2, np.split(bits, np.cumsum([len(x) for x in sizes])[:-1]))

    def finish(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return nothing
        shard = _Shard(texts, rule)
        cover = np.zeros(int(shard.texts.first[-1]) + 1, np.int32)
        if replies.num_rows:
            runs = shard.strings(replies, buckets)
            answers = {b: v for b, s, v in zip(*(replies[c].to_pylist() for c in ("bucket", "step", "bits")), strict=True) if s == 2}
            bits = np.zeros(len(runs.strings), np.uint64)
            for bucket, a, b in _slices(runs.home):
                bits[a:b] = np.frombuffer(answers[bucket], np.uint64)
            sets = bits[runs.which]
            if rule.across:  # another text of this shard has the same string and a smaller id
                sets[runs.owner > runs.marks[runs.which]] = np.iinfo(np.uint64).max
            for offset in range(rule.length - rule.anchor + 1):
                hit = runs.first[(runs.size > offset) & ((sets >> np.uint64(offset)) & np.uint64(1) > 0)] + offset
                cover[hit] += 1  # each window is in one run
                cover[hit + rule.length] -= 1
        removed = np.cumsum(cover[:-1]) > 0
        made = rule.finish(shard.texts, removed, shard.texts.first)
        return pa.table({"id": shard.table["id"], "rest": shard.table["rest"], **made})

    kinds = StructType([*docs.select("id", "rest").schema.fields, *StructType.fromDDL(schema).fields])
    nothing = to_arrow_schema(kinds).empty_table()
    known = dealt.groupBy("shard").applyInArrow(offer, MESSAGE).groupBy("bucket").applyInArrow(match, REPLY)
    sent = dealt.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(send, MESSAGE)
    checked = sent.groupBy("bucket").applyInArrow(compare, REPLY)
    return dealt.groupBy("shard").cogroup(known.unionByName(checked).groupBy("shard")).applyInArrow(finish, kinds)

