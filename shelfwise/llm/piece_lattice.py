"""Encoding text into vocabulary pieces with the n best segmentations, and decoding it.

The pieces that fit a word form a lattice.  A forward Viterbi pass gives the
best score up to every position; taken as heuristic it is exact, so an A*
search from the end backwards meets complete segmentations in order of their
score.  Pieces never run from a word into the next space, so a text's
segmentations combine those of its words.  The forward pass runs over all
different words of a batch at once.  It also tells how much a word's second
best way loses, and only the few words of a text that lose least are searched
for more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.arrays import text_bytes

#: Bytes of text whose words are solved together; a longer text is taken alone.
#: The search needs up to two hundred times as much memory, in every task at once.
TOGETHER = 1_000_000
#: Words of more bytes than this are solved one by one.
LONG_WORD = 1_000
#: Score of a character without a piece, which is written as its bytes.
BYTES_SCORE = -30.0
CHANGES = "array<struct<score: double, changes: array<struct<start: int, length: int, ids: array<int>>>>>"
ENCODED = f"id long, ids array<int>, score double, others {CHANGES}"

Way = tuple[float, tuple[int, ...]]


class Pieces:
    """The pieces of a SentencePiece model with log-probabilities.

    A byte-pair model stores merge ranks instead; a piece of rank r then
    counts as if it had a share of 1 / r of the text (Zipf's law).
    """

    def __init__(self, model: bytes):
        read = SentencePieceProcessor(model_proto=model)
        size = read.vocab_size()
        plain = [i for i in range(size) if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i) or read.is_unused(i))]
        scores = {i: read.get_score(i) for i in plain}
        if all(score == int(score) for score in scores.values()):
            whole = math.log(math.log(size) + 0.58)
            scores = {i: -math.log(1 - score) - whole for i, score in scores.items()}
        names = {i: read.id_to_piece(i).replace("▁", " ") for i in plain}
        self.known = {name: (scores[i], i) for i, name in names.items() if " " not in name.lstrip(" ")}
        self.bytes = np.zeros(256, np.int32)
        self.text = [names.get(i, "").encode() for i in range(size)]
        for i in range(size):
            if read.is_byte(i):
                byte = int(read.id_to_piece(i)[1:-1], 16)
                self.bytes[byte], self.text[i] = i, bytes([byte])
        self.longest: dict[str, int] = {}  # by the first two characters
        for name in self.known:
            self.longest[name[:2]] = max(len(name), self.longest.get(name[:2], 0))
        self._grow_tree()
        self.segment_short = lru_cache(maxsize=100_000)(self.segment)

    def _grow_tree(self) -> None:
        """The pieces' bytes as a tree: node * 256 + byte leads to the next node."""
        steps: dict[int, int] = {}
        ends = {}
        for name, piece in self.known.items():
            node = 0
            for byte in name.encode():
                node = steps.setdefault(node * 256 + byte, len(steps) + 1)
            ends[node] = piece
        self.steps = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.id_at, self.score_at = np.full(len(steps) + 1, -1, np.int32), np.zeros(len(steps) + 1)
        for node, (score, i) in ends.items():
            self.id_at[node], self.score_at[node] = i, score

    def _arrows(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that fits somewhere, as its start, length, score and id.

        ``ends`` tells per byte where its word ends.  A character without a
        piece has one arrow over its bytes, with id -1.
        """
        begin = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.select([data[begin] < 0xC0, data[begin] < 0xE0, data[begin] < 0xF0], [1, 2, 3], 4)
        alone = np.ones(len(data), bool)
        at, node, size = begin, np.zeros(len(begin), np.int64), 0
        char = width
        found = []
        while len(at):
            key = node * 256 + data[at + size]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            fits = self.steps[step] == key
            at, node, char, size = at[fits], self.next[step[fits]], char[fits], size + 1
            whole = self.id_at[node] >= 0
            found.append((at[whole], np.full(whole.sum(), size), self.score_at[node[whole]], self.id_at[node[whole]]))
            alone[at[whole & (char == size)]] = False
            more = at + size < ends[at]
            at, node, char = at[more], node[more], char[more]
        bare = alone[begin]
        found.append((begin[bare], width[bare], np.full(bare.sum(), BYTES_SCORE), np.full(bare.sum(), -1, np.int32)))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _best_short(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """``best_ways`` of words that lie back to back in ``data``, as ids, their number per word, score and loss."""
        sizes = np.diff(offsets)
        word = np.repeat(np.arange(len(sizes)), sizes)
        start, length, value, ids = self._arrows(data, offsets[1:][word])
        # Arrows of one start (counted from the word's) and one length end at different places.
        place = (start - offsets[word[start]]) * 64 + length
        order = np.argsort(place.astype(np.uint16 if place.max(initial=0) < 65536 else np.int64), kind="stable")
        start, length, value, ids, place = (column[order] for column in (start, length, value, ids, place))
        source = start + word[start]  # a word of n bytes has n + 1 positions
        target = source + length
        best, second = np.full(len(data) + len(sizes), -np.inf), np.full(len(data) + len(sizes), -np.inf)
        back = np.zeros(len(best), np.int64)
        first, last = offsets[:-1] + np.arange(len(sizes)), offsets[1:] + np.arange(len(sizes))
        best[first] = 0.0
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for low, high in zip(cuts, cuts[1:]):
            to = target[low:high]
            new, old = best[source[low:high]] + value[low:high], best[to]
            better = new > old
            second[to] = np.maximum(second[to], np.minimum(new, old))
            best[to] = np.maximum(new, old)
            back[to[better]] = np.flatnonzero(better) + low
        # Another way leaves the best one somewhere, and is best from there to the start.
        loss = np.full(len(sizes), np.inf)
        out = np.full(len(data), -1, np.int32)
        going, at = np.arange(len(sizes)), last
        while len(going):
            loss[going] = np.minimum(loss[going], best[at] - second[at])
            arrow = back[at]
            out[start[arrow]] = ids[arrow]
            bare = arrow[ids[arrow] < 0]
            for byte in range(4):
                inside = start[bare[length[bare] > byte]] + byte
                out[inside] = self.bytes[data[inside]]
            at = source[arrow]
            more = at > first[going]
            going, at = going[more], at[more]
        return out[out >= 0], np.bincount(word[out >= 0], minlength=len(sizes)), best[last], loss

    def best_ways(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Per word the ids and score of the best segmentation, and what the second best loses."""
        long = pc.greater(pc.binary_length(words), LONG_WORD).to_numpy(zero_copy_only=False)
        ids, number, score, loss = self._best_short(*text_bytes(words.filter(pa.array(~long))))
        if not long.any():
            return _lists(ids, number), score, loss
        alone = [self.segment(word, 2) for word in words.filter(pa.array(long)).to_pylist()]
        ids = np.concatenate([ids, *(np.array(ways[0][1], np.int32) for ways in alone)])
        number = np.append(number, [len(ways[0][1]) for ways in alone])
        score = np.append(score, [ways[0][0] for ways in alone])
        loss = np.append(loss, [ways[0][0] - ways[1][0] if len(ways) > 1 else math.inf for ways in alone])
        order = np.argsort(np.append(np.flatnonzero(~long), np.flatnonzero(long)))
        return _lists(ids, number).take(pa.array(order)), score[order], loss[order]

    def segment(self, word: str, number: int) -> list[Way]:
        """The ``number`` best segmentations of a word, best first, as (score, ids)."""
        size = len(word)
        best = [0.0] + [-math.inf] * size
        arrows: list[list] = [[] for _ in range(size + 1)]  # pieces by where they end
        known, longest = self.known, self.longest
        for start in range(size):
            here = best[start]
            one = known.get(word[start]) or (BYTES_SCORE, -1)
            arrows[start + 1].append((start, *one))
            best[start + 1] = max(best[start + 1], here + one[0])
            for end in range(start + 2, min(size, start + longest.get(word[start : start + 2], 0)) + 1):
                piece = known.get(word[start:end])
                if piece is not None:
                    arrows[end].append((start, *piece))
                    if here + piece[0] > best[end]:
                        best[end] = here + piece[0]
        found: list[Way] = []
        turn = count()  # settles ties, so that ways are never compared
        open_ways: list[tuple] = [(-best[size], size, 0, 0.0, None)]
        while open_ways and len(found) < number:
            cost, at, _, tail, way = heappop(open_ways)
            if at == 0:
                found.append((-cost, self._ids(word, way)))
                continue
            for start, score, piece in arrows[at]:
                heappush(open_ways, (-(best[start] + score + tail), start, next(turn), score + tail, (start, piece, way)))
        return found

    def _ids(self, word: str, way: tuple | None) -> tuple[int, ...]:
        """The ids of a chain of (start, id, rest)."""
        ids: list[int] = []
        while way is not None:
            start, piece, way = way
            ids += [piece] if piece >= 0 else self.bytes[list(word[start].encode())].tolist()
        return tuple(ids)

    def encode(self, texts: pa.Array, number: int) -> tuple[pa.ListArray, pa.Array, list[list[dict]]]:
        """Per text the ids and score of its best segmentation, and how each of the next best differs from it."""
        empty = pa.scalar("", pa.large_string())
        data, edges = text_bytes(pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.large_string()), empty), pa.scalar(" ", pa.large_string())))
        # A word is a run of spaces and what follows up to the next space.
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[edges[:-1]] = True
        starts = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        codes = words.indices.to_numpy()
        ids, score, loss = self.best_ways(words.dictionary)
        first = np.searchsorted(starts, edges)
        sizes = pc.list_value_length(ids).to_numpy()[codes]
        begin = np.append(0, np.cumsum(sizes))
        scores = np.add.reduceat(score[codes], first[:-1])
        others: list[list[dict]] = [[] for _ in range(len(texts))]
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        for text in np.flatnonzero(~missing).tolist() if number > 1 else ():
            low, high = first[text], first[text + 1]
            losses = loss[codes[low:high]]
            few = np.argpartition(losses, number - 2)[: number - 1] if len(losses) >= number else np.arange(len(losses))
            ways = {}
            for at in sorted((few + low).tolist()):
                best = score[codes[at]], tuple(ids[codes[at]].as_py())
                word = words.dictionary[codes[at]].as_py()
                near = (self.segment_short if len(word) < 32 else self.segment)(word, number)
                ways[at] = [best, *(way for way in near if way[1] != best[1])]
            others[text] = [
                {
                    "score": scores[text] - lost,
                    "changes": [{"start": begin[at] - begin[low], "length": sizes[at], "ids": ways[at][rank][1]} for at, rank in changed],
                }
                for lost, changed in _combine(ways, number)
            ]
        lists = pa.ListArray.from_arrays(pa.array(begin[first], pa.int32()), ids.take(words.indices).flatten(), mask=pa.array(missing))
        return lists, pa.array(scores, mask=missing), others

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts before it."""
        text = self.text
        return b"".join([text[i] for i in ids]).decode(errors="replace")[1:]


def _lists(values: np.ndarray, number: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(number)), pa.int32()), pa.array(values, pa.int32()))


def _combine(ways: dict[int, list[Way]], number: int) -> list[tuple[float, tuple]]:
    """What the best combinations of the words' ways lose, without the very best, and which words they change."""
    ranked: list[tuple[float, tuple]] = [(0.0, ())]
    for at, own in ways.items():
        choices = [(max(0.0, own[0][0] - way[0]), ((at, rank),) if rank else ()) for rank, way in enumerate(own)]
        ranked = sorted((a + b, x + y) for a, x in ranked for b, y in choices)[:number]
    return ranked[1:]


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    """The pieces of a model file's content, read once by each worker process."""
    return Pieces(model)


def encode_batches(pieces: Pieces, batches: Iterator[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
    """Encode the texts of each batch, at most ``TOGETHER`` bytes at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + TOGETHER, side="right")))
            part = batch.slice(start, end - start)
            ids, score, others = pieces.encode(part["text"], number)
            yield pa.RecordBatch.from_arrays([part["id"], ids, score, pa.array(others, _OTHERS)], ["id", "ids", "score", "others"])
            start = end


def encode_pieces(docs: DataFrame, model_file: str, number: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``number`` best segmentations of every whole text.

    Columns: the id, ``ids`` and ``score`` of the best one, and ``others``: for
    each of the next best its score and the ``changes`` that turn the best
    into it (``length`` ids from ``start`` on give way to other ``ids``).  A
    null text has null ids and no others; an empty one is a single space
    piece.  Any text comes back unchanged from ``decode_pieces``; characters
    without a piece are written as bytes.  ``model_file`` is read on Spark's
    driver and sent to the tasks once.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(load_pieces(model.value), batches, number)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, ENCODED).withColumnRenamed("id", id_col)


_CHANGE = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """Add the text of each list of ids; null stays null."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        pieces = load_pieces(model.value)
        return column.map(lambda ids: None if ids is None else pieces.decode(ids.tolist()))

    return encoded.withColumn(name, decode(ids_col))
