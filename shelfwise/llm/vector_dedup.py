"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions and the projections
rounded down to buckets (p-stable hashing; Datar, Immorlica, Indyk and
Mirrokni, 2004).  Close vectors share a bucket in at least one of several
tables, where their cosine is computed exactly.  A pair that shares several
buckets counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.graph import connected_components
from shelfwise.llm.near_groups import link_within
from shelfwise.session import cut_lineage

#: Bucket width, for vectors of length one.
WIDTH = 2.0
#: Unrelated vectors that may share a bucket, on average.
BUCKET = 500
#: Share of the pairs at the very threshold that some table brings together.
RECALL = 0.9999
SEED = 20240229
#: Steps per unit in which vectors and directions are rounded, so that their products add up exactly in any order.
STEPS = 2.0**20


def collision_chance(distance: float) -> float:
    """Chance that two vectors this far apart round to the same bucket."""
    c = WIDTH / distance
    return math.erf(c / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors."""
    far, near = collision_chance(math.sqrt(2)), collision_chance(math.sqrt(2 - 2 * threshold))
    width = max(4, math.ceil(math.log(max(1, vectors / BUCKET)) / -math.log(far)))
    return width, math.ceil(math.log(1 - RECALL) / math.log(1 - near**width))


def _unit(items: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(items), np.float32).reshape(len(items), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of very large and small ones in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def _directions(size: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of one size, as columns, and the shift of each projection."""
    rng = np.random.default_rng([SEED, size])
    return np.rint(rng.normal(size=(size, number)) * STEPS), np.rint(rng.uniform(0, WIDTH, number) * STEPS**2)


def bucket_keys(items: list[bytes], width: int, tables: int) -> np.ndarray:
    """The bucket of each vector in each table; a vector's are the same whatever it is hashed with."""
    mixers = np.random.default_rng(SEED).integers(1, 2**62, width) * 2 + 1
    sizes = np.array([len(item) // 4 for item in items])
    keys = np.empty((len(items), tables), np.int64)
    for size in np.unique(sizes):
        of_size = np.flatnonzero(sizes == size)
        directions, shifts = _directions(int(size), tables * width)
        placed = np.rint(_unit([items[i] for i in of_size]) * STEPS) @ directions + shifts
        cells = np.floor(placed / (WIDTH * STEPS**2)).astype(np.int64).reshape(-1, tables, width)
        keys[of_size] = ((cells * mixers).sum(axis=2) * 1_000_003 + np.arange(tables)) * 1_000_003 + size
    return keys


def link_similar_vectors(rows: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector, how many others have a cosine of at least ``threshold`` and its component.

    Columns: the id, ``n_links``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the row's own).  Vectors that are
    null, empty or zero or hold null or non-finite numbers link with nothing,
    nor do rows with a null id, whose component is null.  Only vectors of
    the same size are compared, as 32-bit numbers in double precision.  Equal
    vectors are compared once, however many there are.
    """
    items = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = items.where(F.col("id").isNotNull() & sound)
    distinct = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    width, tables = table_plan(distinct.count(), threshold)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = bucket_keys(batch["item"].to_pylist(), width, tables) if batch.num_rows else np.empty((0, tables), np.int64)
            for table in range(tables):
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, table]), batch["id"], batch["weight"]], ["group", "id", "weight"])

    def met_before(items: list[bytes], group: int) -> np.ndarray:
        keys = bucket_keys(items, width, tables)
        met = np.zeros((len(items), len(items)), bool)
        for table in range(int(np.argmax(keys[0] == group))):
            met |= keys[:, None, table] == keys[None, :, table]
        return met

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        if len(set(map(len, (*left, *right)))) > 1:  # sizes differ only where two hashes collide
            return np.array([[len(a) == len(b) and (_unit([a]) @ _unit([b]).T)[0, 0] >= threshold for b in right] for a in left])
        return _unit(left) @ _unit(right).T >= threshold

    packed = cut_lineage(distinct.mapInArrow(_pack, "id long, weight long, item binary"))
    bucketed = packed.mapInArrow(hashed, "group long, id long, weight long")
    links = cut_lineage(link_within(bucketed, packed.select("id", "item"), compare, met_before=met_before))
    components = connected_components(links, "id", "label")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("links"))
    known = distinct.join(components, F.col("id") == F.col("node"), "left").join(counts, "id", "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    usable_vector = F.when(F.col("id").isNotNull() & sound, F.col("vector"))
    return items.join(known, usable_vector == F.col("same"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes."""
    for batch in batches:
        items = [np.asarray(v, np.float32).tobytes() for v in batch["vector"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["weight"], pa.array(items, pa.binary())], ["id", "weight", "item"])
