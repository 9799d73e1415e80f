"""Comparing all members of groups with each other, in blocks, and counting their links.

Only counts and labels leave a task, never the pairs.  A group larger than
one block is compared block by block, so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrays import whole_groups

BLOCK = 2000
LINKS = "id long, n_links long, label long"
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]
MetBefore = Callable[[list[bytes], int], np.ndarray]


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that links lead to."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    while True:
        near = np.minimum(rank, np.where(linked, rank, len(ids)).min(axis=1))
        near = np.minimum(near, near[order[near]])  # follow the neighbour's own label
        if (near == rank).all():
            return ids[order[near]]
        rank = near


def _links(
    ids: np.ndarray, weights: np.ndarray, items: list[bytes], side: np.ndarray, group: int, compare: Compare, met_before: MetBefore | None
) -> tuple[np.ndarray, np.ndarray]:
    """Weighted number of links and label of each item: within one block, or between two."""
    if side[0] == side[-1]:
        linked = compare(items, items)
        np.fill_diagonal(linked, False)
    else:
        cut = int(np.searchsorted(side, side[-1]))
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[:cut, cut:] = compare(items[:cut], items[cut:])
        linked[cut:, :cut] = linked[:cut, cut:].T
    if met_before is not None:
        _drop_known(linked, items, group, met_before)
    return linked @ weights, smallest_reachable(linked, ids)


def _drop_known(linked: np.ndarray, items: list[bytes], group: int, met_before: MetBefore) -> None:
    """Take out the links between items that an earlier group brought together."""
    some = np.flatnonzero(linked.any(axis=1))
    if len(some):
        linked[np.ix_(some, some)] &= ~met_before([items[i] for i in some], group)


def link_within(rows: DataFrame, items: DataFrame, compare: Compare, block: int = BLOCK, *, met_before: MetBefore | None = None) -> DataFrame:
    """Compare the (id, item) rows of ``items`` that (group, id, weight) rows bring together.

    The items themselves, which are large, only travel where a group has two.
    Where two items can share several groups, ``met_before(items, group)``
    tells which of them share an earlier one, so that a link counts once.

    Returns (id, n_links, label) rows, one per linked item and pair of blocks:
    the sum of ``n_links`` over an item's rows is the weight of the items it
    is linked to, and the edges (id, label) connect what the links connect.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(mine, j).alias("low"), F.greatest(mine, j).alias("high")))
    dealt = (
        rows.join(sizes, "group")
        .select("group", "id", "weight", mine.alias("side"), F.explode(others).alias("pair"))
        .join(items.hint("merge"), "id")
        .select("group", "pair.low", "pair.high", "side", "id", "weight", "item")
    )
    keys = ["group", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, rows=2 * block):
            group, low, high, side, ids, weights = (table[c].to_numpy() for c in ("group", "low", "high", "side", "id", "weight"))
            items = table["item"].to_pylist()
            new = (group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            starts = np.flatnonzero(np.append(True, new))
            counts, labels = np.zeros(len(ids), np.int64), ids.copy()
            for a, b in zip(starts, np.append(starts[1:], len(ids)), strict=True):
                if b - a > 1:
                    counts[a:b], labels[a:b] = _links(ids[a:b], weights[a:b], items[a:b], side[a:b], int(group[a]), compare, met_before)
            found = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[found], pa.int64()) for x in (ids, counts, labels)], ["id", "n_links", "label"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(run, LINKS)
