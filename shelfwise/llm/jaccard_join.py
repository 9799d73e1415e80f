"""Documents that share most of their word n-grams, by a chosen-path similarity join.

A document is the set of its five-word sequences, sketched by minhash values
that serve as sampled tokens.  Each run splits all documents on one token:
similar sets are likely to have it in common and land in the same bucket.
Crowded buckets are split again on further tokens, along several paths
(compare Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity
Join", 2018), small ones compared by their sketches.  There are as many runs as
it takes to miss a pair at the threshold less than once in a thousand times,
even if all its buckets are crowded up to the last split.  (Below a threshold
of 0.8 the runs have to share tokens, and such pairs are missed more often.)
What this links is then compared exactly, on the whole sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.graph import connected_components
from shelfwise.llm.arrays import BASE, find_words, mix, sequence_hashes, text_bytes, word_hashes
from shelfwise.llm.near_groups import link_within
from shelfwise.session import cut_lineage

TOKENS = 64
#: Splits of a crowded bucket, and the size up to which a bucket is compared at once.
DEPTH, CROWDED = 4, 500
MISSED = 1e-3
#: Paths on which a run goes on from its first bucket if that is crowded, and the tokens that a run uses on all of them.
PATHS = 3
RUN_TOKENS = 1 + PATHS * (DEPTH - 1)
#: Tokens that splits use: enough for six runs without a common one, and a prime, so that more runs combine them anew.
PLACES = 61
PLACE_BITS = np.uint64(63)
#: Documents compared at a time when whole sets are.
SET_BLOCK = 1000
TEXTS = 256
MULTIPLIERS, SHIFTS = (np.random.default_rng(41).integers(0, 2**63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(i) for i in (1, 0))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word sequences of each text, and where each text's begin.

    A text with fewer words has one, of all its words; one without words none.
    """
    starts, ends, first = find_words(data, offsets)
    words = word_hashes(data, starts, ends)
    number = np.diff(first)
    counts = np.where(number >= size, number - size + 1, np.minimum(number, 1))
    begin = np.append(0, np.cumsum(counts))
    whole = np.append(sequence_hashes(words, size), np.uint64(0))
    place = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    values = whole[np.minimum(place, len(whole) - 1)]
    for text in np.flatnonzero((number > 0) & (number < size)):
        values[begin[text]] = sequence_hashes(words[first[text] : first[text + 1]], int(number[text]))[0]
    return values, begin


def sketches(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """TOKENS minhash values of each set; no set may be empty."""
    out = np.empty((len(begin) - 1, TOKENS), np.uint32)
    for j in range(TOKENS):
        out[:, j] = np.minimum.reduceat(values * MULTIPLIERS[j] + SHIFTS[j], begin[:-1]) >> np.uint64(32)
    return out


def runs_needed(threshold: float) -> int:
    """How many runs miss a pair at the threshold with a chance of at most MISSED, however crowded its buckets are."""
    missed = 1 - threshold * (1 - (1 - threshold ** (DEPTH - 1)) ** PATHS)
    return next(n for n in itertools.count(1) if missed**n <= MISSED)


def split(paths: np.ndarray, tokens: np.ndarray, ways: int, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by one token in each of ``ways`` ways: the rows they come from and the longer paths.

    The lowest bits of a path say which token is next; those of two ways lie ``apart``.
    """
    rows = np.repeat(np.arange(len(paths)), ways)
    way = np.tile(np.arange(ways, dtype=np.uint64), len(paths))
    place = ((paths[rows] & PLACE_BITS) + way * np.uint64(apart)) % np.uint64(PLACES)
    token = tokens[rows, place.astype(np.int64)].astype(np.uint64)
    hashed = mix(mix((paths[rows] * np.uint64(BASE)) ^ mix(token | ((way + np.uint64(1)) << np.uint64(32)))) + np.uint64(1))
    return rows, (hashed & ~PLACE_BITS) | ((place + np.uint64(1)) % np.uint64(PLACES))


def jaccard_at_least(threshold: float, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which of the sets, packed as sorted hashes, reach the threshold with which."""
    same = left is right
    sets = [np.frombuffer(x, np.uint64) for x in (left if same else [*left, *right])]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.flatnonzero(count[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    row, column = row[shared], np.cumsum(np.diff(column[shared], prepend=-1) > 0) - 1
    cut = 0 if same else len(left)
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has[: len(left)] @ has[cut:].T
    # The union times the threshold, with room for rounding only.
    return common >= threshold * (sizes[: len(left), None] + sizes[None, cut:] - common) - 1e-3


def _alike(level: float, left: list[bytes], right: list[bytes]) -> np.ndarray:
    a, b = (np.frombuffer(b"".join(x), np.uint32).reshape(-1, TOKENS) for x in (left, right))
    agree = np.zeros((len(a), len(b)), np.uint8)
    for j in range(TOKENS):
        agree += a[:, None, j] == b[None, :, j]
    return agree >= level * TOKENS


def _content(text_col: str) -> Column:
    return F.unhex(F.md5(F.col(text_col).cast("binary")))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            values, begin = shingles(*text_bytes(part["text"]))
            full = np.diff(begin) > 0
            items = sketches(values, np.append(begin[:-1][full], begin[-1])) if full.any() else []
            known = iter(items)
            yield pa.RecordBatch.from_arrays([part["id"], part["content"], pa.array([next(known).tobytes() if x else None for x in full], pa.binary())], ["id", "content", "item"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            values, begin = shingles(*text_bytes(part["text"]))
            items = [np.unique(values[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(items, pa.binary())], ["id", "item"])


def _candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Edges (id, label) that connect whatever the runs find alike."""
    runs = runs_needed(threshold)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _extended(batch, np.zeros(batch.num_rows, np.uint64), runs, RUN_TOKENS)

    def fork(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _extended(batch, batch["group"].to_numpy().view(np.uint64), PATHS, DEPTH - 1)

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _extended(batch, batch["group"].to_numpy().view(np.uint64), 1, 1)

    def _extended(batch: pa.RecordBatch, paths: np.ndarray, ways: int, apart: int) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(batch["item"].to_pylist()), np.uint32).reshape(-1, TOKENS)
        rows, longer = split(paths, tokens, ways, apart)
        return pa.RecordBatch.from_arrays([pa.array(longer.view(np.int64)), *(batch[c].take(pa.array(rows)) for c in ("id", "weight"))], ["group", "id", "weight"])

    schema = "group long, id long, weight long"
    items = texts.select("id", "item")
    level = threshold - 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    bucketed = texts.select("id", "weight", "item").mapInArrow(start, schema)
    found = []
    for depth in range(DEPTH):
        crowded = cut_lineage(bucketed.groupBy("group").count().where(F.col("count") > CROWDED).select("group"))
        found.append(link_within(bucketed.join(crowded, "group", "left_anti"), items, lambda a, b: _alike(level, a, b)).select("id", "label"))
        if crowded.isEmpty():
            break
        bucketed = bucketed.join(crowded, "group", "left_semi")
        if depth < DEPTH - 1:
            bucketed = cut_lineage(bucketed.join(items, "id").mapInArrow(further if depth else fork, schema))
        else:  # these share several sampled tokens; the exact comparison tells them apart
            centres = bucketed.groupBy("group").agg(F.min("id").alias("label"))
            found.append(bucketed.join(centres, "group").select("id", "label"))
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    return edges.distinct()


def link_similar_documents(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, how many others share five-word sequences with a Jaccard index of at least ``threshold``.

    Columns: the id, ``n_links``, ``class_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the row's own).  Words are runs of
    characters other than white space, unchanged.  A text of fewer than five
    words is one sequence; null and blank texts, and rows with a null id, link
    with nothing.  Equal texts are compared once, however many there are, and
    count as links of each other.  Rows that share an id get one class.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), _content(text_col).alias("content"))
    sketched = cut_lineage(rows.mapInArrow(_sketch, "id long, content binary, item binary"))
    usable = sketched.where("id IS NOT NULL AND item IS NOT NULL")
    texts = cut_lineage(usable.groupBy("content", "item").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    near = connected_components(_candidates(texts, threshold), "id", "label")
    members = cut_lineage(texts.join(near, F.col("id") == F.col("node")).select("id", "content", "weight", F.col("component").alias("group")))
    # Members grow with the corpus, so both sides are dealt by id, at every size.
    whole = rows.join(members.select("id", "content").hint("merge"), ["id", "content"]).select("id", "text")
    sets = whole.mapInArrow(_sets, "id long, item binary").dropDuplicates(["id"])
    links = cut_lineage(link_within(members, sets, lambda a, b: jaccard_at_least(threshold, a, b), SET_BLOCK))
    classes = connected_components(links, "id", "label").withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("links"))
    known = texts.join(counts, "id", "left").join(classes, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id")
    )
    return (
        sketched.withColumn("content", F.when(F.col("id").isNotNull() & F.col("item").isNotNull(), F.col("content")))
        .join(known, "content", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("class_id", "id").alias("class_id"),
            F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_similar(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``link_similar_documents`` keeps: one document of each class."""
    dropped = link_similar_documents(docs, threshold, id_col, text_col).where("NOT kept").select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
