"""Formatting conversations for training, with a loss mask on the assistant's words.

A whole conversation is rendered and encoded once.  The encoder's tokens tell
where each lies in the text, the template where each turn does, and a binary
search in the sorted turns tells which tokens the loss covers.

The template puts the tokenizer's control string around every role and text:

    <mark>user<mark>Hello<mark>assistant<mark>Hi<mark>

No token crosses a control string, so turns and tokens always line up.
Control strings inside a text are escaped with backslashes, reversibly.
All offsets count UTF-8 bytes, since a token can end inside a character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.packing import load_encoding

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"
FORMATTED = "conv_id long, formatted string, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>"
DIGESTS = "conv_id long, n_turns long, turns string, loss string, formatted_chars long"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The formatted conversation, with the bytes at which each text starts and ends in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = MARK + escape(role) + MARK, escape(text)
        parts += [head, body]
        starts.append(at + len(head.encode()))
        at = starts[-1] + len(body.encode())
        ends.append(at)
    return "".join(parts) + MARK, np.array(starts, np.int64), np.array(ends, np.int64)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    parts = [unescape(part) for part in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2], strict=True))


def mask_tokens(token_starts: np.ndarray, token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Which tokens lie inside a learned turn; turns are sorted and do not overlap."""
    turn = np.searchsorted(starts, token_starts, side="right") - 1
    return (turn >= 0) & learned[turn] & (token_ends <= ends[turn])


def format_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows.

    Turns are ordered by ``turn``, a null first, equal ones by role and text.
    Null roles and texts are empty; rows without a ``conv_id`` make up one
    conversation, and further columns are left out.  ``token_ends`` says up to
    which byte of ``formatted`` each token reaches, and ``loss_mask`` which
    tokens belong to the assistant's texts.  ``tokenizer_file`` is read on
    Spark's driver and sent to the tasks once; its special token must be the
    control string.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = rows.sparkSession.sparkContext.broadcast(file.read())
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        sizes = np.zeros(encoding.n_vocab, np.int64)
        for piece in encoding.token_byte_values():
            sizes[encoding.encode_single_token(piece)] = len(piece)
        sizes[encoding.encode_single_token(MARK)] = len(MARK)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                out = []
                for conv, roles, texts in zip(*(part[c].to_pylist() for c in ("conv_id", "roles", "texts")), strict=True):
                    formatted, starts, ends = render(list(zip(roles, texts, strict=True)))
                    ids = np.array(encoding.encode(formatted, allowed_special={MARK}, disallowed_special=()), np.int32)
                    reach = np.cumsum(sizes[ids])
                    mask = mask_tokens(reach - sizes[ids], reach, starts, ends, np.array([r == LEARNED_ROLE for r in roles]))
                    out.append((conv, formatted, ids, reach, mask))
                yield _batch(out, [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.bool_())], ["conv_id", "formatted", "token_ids", "token_ends", "loss_mask"])

    return grouped.mapInArrow(encode, FORMATTED)


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def learned_text(formatted: str, token_ends: np.ndarray, loss_mask: np.ndarray) -> str:
    """All text under the loss mask, unescaped."""
    edges = np.diff(np.concatenate(([0], loss_mask.astype(np.int8), [0])))
    reach = np.append(0, token_ends)
    data = formatted.encode()
    spans = zip(reach[np.flatnonzero(edges == 1)].tolist(), reach[np.flatnonzero(edges == -1)].tolist(), strict=True)
    return unescape(b"".join(data[a:b] for a, b in spans).decode())


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: their turns and the text that the loss covers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, conv in enumerate(batch["conv_id"].to_pylist()):
                text = batch["formatted"][i].as_py()
                turns = parse(text)
                ends = batch["token_ends"][i].values.to_numpy()
                mask = batch["loss_mask"][i].values.to_numpy(zero_copy_only=False)
                out.append((conv, len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), learned_text(text, ends, mask), len(text)))
            yield _batch(out, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], ["conv_id", "n_turns", "turns", "loss", "formatted_chars"])

    return formatted.mapInArrow(read, DIGESTS)
