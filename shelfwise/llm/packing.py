"""Packing tokenized documents into training sequences of a fixed size.

Bounded-space online packing: a partition streams its documents past a fixed
number of open windows.  Each document goes where it leaves the least room;
if it fits nowhere, the fullest window is topped up with its head and
emitted.  What is open at the end is merged, so nothing has to be shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_WINDOWS = 32
#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def byte_of_character() -> dict[str, int]:
    """The printable stand-ins that vocabulary files of this family use for the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE vocabulary, given as its JSON text."""
    parsed = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    of = byte_of_character()
    ranks = {bytes(of[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Packer:
    """The open windows of one partition, and the pieces of closed ones ready to be returned."""

    def __init__(self, size: int, first_id: int, open_windows: int = OPEN_WINDOWS):
        self.size, self.limit, self.next_id = size, open_windows, first_id
        self.open: list[tuple[int, list[tuple]]] = []  # tokens and pieces of each window
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Place a document; whole windows of it are emitted at once."""
        total, start = len(ids), 0
        while total - start >= self.size:
            self._emit([(doc, start, ids[start : start + self.size], total)])
            start += self.size
        while start < total:
            left = total - start
            fits = [i for i, (used, _) in enumerate(self.open) if used + left <= self.size]
            if fits:
                at = max(fits, key=lambda i: self.open[i][0])
                used, pieces = self.open[at]
            elif len(self.open) < self.limit:
                at, used, pieces = len(self.open), 0, []
                self.open.append((used, pieces))
            else:
                at = max(range(len(self.open)), key=lambda i: self.open[i][0])
                used, pieces = self.open[at]
            end = min(total, start + self.size - used)
            pieces.append((doc, start, ids[start:end], total))
            used += end - start
            start = end
            if used == self.size:
                self._emit(pieces)
                self.open.pop(at)
            else:
                self.open[at] = (used, pieces)

    def close(self) -> None:
        """Merge the open windows, cutting the last tokens into sequences of powers of two."""
        waiting = [piece for _, pieces in self.open for piece in pieces]
        left = sum(len(ids) for _, _, ids, _ in waiting)
        self.open = []
        waiting.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc, start, ids, total = waiting.pop()
                pieces.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    waiting.append((doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._emit(pieces)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [[]] * len(NAMES)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(NAMES, columns, strict=True)], NAMES)


def pack_documents(
    docs: DataFrame, vocabulary_file: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", plain_text: bool = False
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all tokens into sequences.

    Sequences hold exactly ``size`` tokens, except for at most a dozen short
    ones per partition whose lengths are powers of two; none needs padding.
    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``
    (all its tokens with the end), ``sequence_id`` and ``offset`` there.

    A null or empty text is its end id alone.  Ids may be null or repeated.
    A special token of the vocabulary that stands in a text gets its own id,
    as the tokenizer does it; with ``plain_text`` it is ordinary text.
    ``vocabulary_file`` is read on Spark's driver and sent to the tasks once.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        special = () if plain_text else tuple(encoding.special_tokens_set)
        encode = lambda text: encoding.encode(text, allowed_special="all") if any(s in text for s in special) else encoding.encode_ordinary(text)
        packer = Packer(size, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    packer.add(doc, np.array([*encode(text), end_id], np.uint32) if text else end)
                yield packer.take()
        packer.close()
        yield packer.take()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PACKED).withColumnRenamed("id", id_col)
