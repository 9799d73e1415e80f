"""Removing lines that many documents share, with an index that can forget documents again.

The index keeps three tables.  ``references`` says which document holds which
line (as a digest), ``counts`` how many documents hold it.  ``filters`` has a
cuckoo filter per shard of the lines that enough documents hold: only lines
that it lets through are looked at exactly, and a line leaves it when
documents are deleted and too few are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.arrays import text_slices
from shelfwise.llm.columns import rest_of, restore
from shelfwise.llm.cuckoo import CuckooFilter
from shelfwise.session import cut_lineage

#: Different lines of a shard, and references that one task looks up.
SHARD_LINES = 1 << 20
ADDED = ["n_lines", "n_dropped"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and with small Latin letters; None if it is short."""
    line = line.strip().lower()  # of bytes: only ASCII blanks and letters
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return hashlib.sha256(line).digest()[:16]


@dataclass(frozen=True)
class LineIndex:
    """Which lines the indexed documents hold; see ``index_lines``."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def _document(id_col: str, text_col: str) -> Column:
    """What counts as one document: rows with the same id; without an id, the same text."""
    return F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("text"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _references(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """One row for each document and different line of it that is long enough."""
    rows = docs.select(_document(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    kinds = StructType([rows.schema["doc"], *StructType.fromDDL("key binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [{line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None} for text in batch["text"].to_pylist()]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(rows)), pa.array([k for own in keys for k in own], pa.binary())], ["doc", "key"])

    return rows.mapInArrow(run, kinds).distinct()


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _changed_filters(old: DataFrame, counts: DataFrame, min_docs: int) -> DataFrame:
    """Each shard's filter after some of its lines passed ``min_docs`` upwards or downwards."""
    crossed = counts.where((F.col("before") >= min_docs) != (F.col("docs") >= min_docs))

    def change(stored: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        known = CuckooFilter(stored["tables"].iloc[0] if len(stored) else ())
        more = (lines["docs"] >= min_docs).to_numpy(bool)
        hashes = _hashes(lines["key"])
        known.remove(hashes[~more])
        known.insert(hashes[more])
        shard = (stored if len(stored) else lines)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "tables": [known.stored()]})

    return old.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(change, "shard int, tables array<binary>")


def _changed(index: LineIndex, references: DataFrame, changes: DataFrame, sign: int) -> LineIndex:
    """The index with new references, and with the documents of ``changes`` counted or no longer counted."""
    signed = changes.groupBy("shard", "key").agg(F.lit(0).cast("long").alias("before"), (F.count(F.lit(1)) * sign).alias("docs"))
    old = index.counts.select("shard", "key", F.col("docs").alias("before"), "docs")
    counts = cut_lineage(old.unionByName(signed).groupBy("shard", "key").agg(F.sum("before").alias("before"), F.sum("docs").alias("docs")))
    filters = cut_lineage(_changed_filters(index.filters, counts, index.min_docs))
    return replace(index, references=references, counts=counts.where("docs > 0").select("shard", "key", "docs"), filters=filters)


def index_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Index the lines of ``docs`` that have ``min_chars`` characters or more."""
    found = cut_lineage(_references(docs, min_chars, id_col, text_col))
    shards = int(found.count() // SHARD_LINES) + 1
    references = found.select(_shard(shards), "key", "doc")
    spark = docs.sparkSession
    counts = spark.createDataFrame([], "shard int, key binary, docs long")
    filters = spark.createDataFrame([], "shard int, tables array<binary>")
    return _changed(LineIndex(references, counts, filters, shards, min_chars, min_docs), references, references, 1)


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with more documents; lines that a document already has in it are not counted again."""
    fresh = _references(docs, index.min_chars, id_col, text_col).select(_shard(index.shards), "key", "doc")
    fresh = cut_lineage(fresh.join(index.references, ["shard", "key", "doc"], "left_anti"))
    return _changed(index, cut_lineage(index.references.unionByName(fresh)), fresh, 1)


def remove_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index as if ``docs`` had never been added; unknown documents change nothing."""
    gone = docs.select(_document(id_col, text_col).alias("doc")).distinct()
    removed = cut_lineage(index.references.join(gone, "doc", "left_semi"))
    return _changed(index, cut_lineage(index.references.join(gone, "doc", "left_anti")), removed, -1)


def _possible(index: LineIndex) -> DataFrame:
    """References to lines that a filter lets through.

    A shard is looked up in as many pieces as its references need, so a line
    that very many documents hold is no more work for a task than others.
    """
    pieces = F.ceil(F.sum("docs") / SHARD_LINES).cast("int").alias("pieces")
    sizes = index.counts.groupBy("shard").agg(pieces)  # a row per SHARD_LINES lines
    filters = index.filters.join(sizes, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "tables")
    dealt = index.references.join(F.broadcast(sizes), "shard").withColumn("piece", F.pmod(F.xxhash64("doc"), F.col("pieces")).cast("int")).drop("pieces")
    kinds = index.references.select("key", "doc").schema

    def look_up(key: tuple, stored: pa.Table, lines: pa.Table) -> pa.Table:
        known = CuckooFilter(stored["tables"][0].as_py() if stored.num_rows else ())
        keys = lines["key"].combine_chunks()
        hashes = np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]
        return lines.select(["key", "doc"]).filter(pa.array(known.contains(hashes)))

    return filters.groupBy("shard", "piece").cogroup(dealt.groupBy("shard", "piece")).applyInArrow(look_up, kinds)


def common_lines(index: LineIndex) -> DataFrame:
    """(doc, key) of each line to drop: held by ``min_docs`` documents or more, and not by this one last."""
    possible = cut_lineage(_possible(index))
    exact = possible.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
    # Stored, so that the references to a very common line can be split over several tasks of the join.
    shared = cut_lineage(exact.where(F.col("docs") >= index.min_docs).select("key", "last"))
    return possible.join(shared, "key").where(F.col("doc") != F.col("last")).select("doc", "key")


def drop_common_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The indexed documents without lines that ``min_docs`` documents or more hold.

    Lines are compared without outer blanks (space, tab to carriage return)
    and with A-Z in lower case; shorter ones than ``min_chars`` characters
    always stay.  A common line stays in the document with the largest id that
    holds it, with all its repetitions there.  The rows come back with all
    columns; the text is what is left, joined by line feeds, and ``n_lines``
    (before) and ``n_dropped`` replace columns of the same names.

    A null text is one empty line.  Rows with equal ids are one document.
    Rows without an id are one if their texts are equal, and any id is larger.
    """
    gone = common_lines(index).groupBy("doc").agg(F.collect_list("key").alias("gone"))  # no more than the document has lines
    used = docs.select(_document(id_col, text_col).alias("_doc"), F.col(text_col).alias("text"), rest_of(docs, [text_col], ADDED).alias("rest"))
    rows = used.join(gone, F.col("_doc") == F.col("doc"), "left").select("text", "gone", "rest")
    kinds = StructType([*StructType.fromDDL("text string, n_lines long, n_dropped long").fields, rows.schema["rest"]])
    names, min_chars = to_arrow_schema(kinds).names, index.min_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, counts, dropped = [], [], []
            for text, keys in zip(batch["text"].to_pylist(), batch["gone"].to_pylist(), strict=True):
                lines = kept = (text or "").encode().split(b"\n")
                if keys:
                    drop = set(keys)
                    kept = [line for line in lines if line_key(line, min_chars) not in drop]
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), batch["rest"]], names)

    return restore(rows.mapInArrow(run, kinds), docs.columns, {text_col: "text"}, ADDED, "rest")
