"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and put in another order.

Cuts fall between units (a run of Latin letters, or any other character), so
no word is torn.  Texts are read in fixed blocks of bytes.  A Fenwick tree
over the blocks stores how many units and characters begin in each; descending
it by powers of two finds the block of a cut, and only that block is searched
for the very place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.arrays import text_bytes, text_slices
from shelfwise.llm.columns import rest_of, restore

BLOCK_BYTES = 512
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
MADE = "n_units long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class BlockCounts:
    """Units and characters of many texts, counted by blocks of their bytes in a Fenwick tree."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, block: int = BLOCK_BYTES):
        self.block = block
        letter = _LETTER[data]
        self.character = (data & 0xC0) != 0x80
        self.unit = self.character.copy()
        self.unit[1:] &= ~(letter[1:] & letter[:-1])
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        self.unit[first] = True  # a text never goes on with the unit before it
        starts = np.arange(0, len(data), block)
        self.blocks = len(starts)
        counts = np.zeros((self.blocks + 1, 2), np.int64)
        if self.blocks:
            counts[1:, 0] = np.add.reduceat(self.unit, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.character, starts, dtype=np.int64)
        sums = np.cumsum(counts, axis=0)
        node = np.arange(self.blocks + 1)
        self.tree = sums - sums[node & (node - 1)]  # node i counts the last (i & -i) blocks up to i

    def before(self, places: np.ndarray) -> np.ndarray:
        """Units and characters that begin before each byte."""
        node = places // self.block
        inside = [(self.unit[a:b].sum(), self.character[a:b].sum()) for a, b in zip((node * self.block).tolist(), places.tolist(), strict=True)]
        found = np.array(inside, np.int64).reshape(-1, 2)
        while node.any():
            found += self.tree[node]
            node = node & (node - 1)
        return found

    def find(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte at which the unit with so many units before it begins, and the characters before it."""
        block = np.zeros(len(units), np.int64)
        passed = np.zeros((len(units), 2), np.int64)
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            ahead = np.minimum(block + step, self.blocks)
            further = passed + self.tree[ahead]
            fits = (block + step <= self.blocks) & (further[:, 0] <= units)
            block[fits], passed[fits] = ahead[fits], further[fits]
        places = block * self.block
        for i, (start, left) in enumerate(zip(places.tolist(), (units - passed[:, 0]).tolist(), strict=True)):
            if start < len(self.unit):  # else the cut is at the end of the last text
                at = int(np.flatnonzero(self.unit[start : start + self.block])[left])
                places[i] += at
                passed[i, 1] += np.count_nonzero(self.character[start : start + at])
        return np.minimum(places, len(self.unit)), passed[:, 1]


def _arrange(batch: pa.RecordBatch, plain_share: int, suffix_first_share: int, block: int) -> dict[str, pa.Array]:
    data, offsets = text_bytes(batch["text"])
    counts = BlockCounts(data, offsets, block)
    before = counts.before(offsets)
    units = np.diff(before[:, 0])
    draws = [batch["draws"].field(i).to_numpy() for i in range(4)]
    ends = np.sort(np.stack([draws[0] % (units + 1), draws[1] % (units + 1)]), axis=0)
    (first, first_chars), (second, second_chars) = (counts.find(before[:-1, 0] + end) for end in ends)
    blob = data.tobytes()
    marks = p, s, m = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    forms, outputs = [], []
    plain, turned = (draws[2] % 100 >= 100 - plain_share).tolist(), (draws[3] % 100 < suffix_first_share).tolist()
    for i, (start, a, b, end) in enumerate(zip(offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist(), strict=True)):
        text = blob[start:end]
        if plain[i] or not text or any(mark in text for mark in marks):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = blob[start:a], blob[a:b], blob[b:end]
        forms.append("spm" if turned[i] else "psm")
        outputs.append(b"".join([s, suffix, p, prefix, m, middle] if turned[i] else [p, prefix, s, suffix, m, middle]))
    whole = np.array([form == "plain" for form in forms], bool)
    return {
        "n_units": pa.array(units),
        "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(first_chars - before[:-1, 1], mask=whole),
        "middle_chars": pa.array(second_chars - first_chars, mask=whole),
        "output": pa.array(outputs, pa.binary()).cast(pa.string()),
    }


def _draws(id_col: str, seed: int) -> Column:
    """Four numbers of 32 bits that depend on the seed and the row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.struct(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)])


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_share: int = 10,
    suffix_first_share: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = BLOCK_BYTES,
) -> DataFrame:
    """Cut every text in three at two drawn places and put the middle last, behind marks.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first_share`` percent) or ``plain``: the text as it is, for
    ``plain_share`` percent and for texts that are empty or hold a mark.  The
    rows come back with all columns but the text; ``n_units``, ``form``,
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output`` replace
    columns of the same names.

    Draws depend on the seed and the id alone, so repeated ids are cut alike
    if their texts are, and a null id counts as an empty one.  A null text is
    empty.  ``block`` is the size of the counted blocks in bytes.
    """
    rows = docs.select(F.col(text_col).alias("text"), _draws(id_col, seed).alias("draws"), rest_of(docs, [text_col], ADDED).alias("rest"))
    kinds = StructType([rows.schema["rest"], *StructType.fromDDL(MADE).fields])
    arrow = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            made = {"rest": batch["rest"], **_arrange(batch, plain_share, suffix_first_share, block)}
            yield pa.RecordBatch.from_arrays(list(made.values()), names=arrow.names)

    return restore(rows.mapInArrow(run, kinds), docs.drop(text_col).columns, {}, ADDED, "rest")


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )
