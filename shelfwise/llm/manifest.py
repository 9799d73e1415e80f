"""A Merkle tree over a dataset, with a witness for every row.

Each row is hashed into a leaf.  Leaves of one group, in order of their ids,
form a tree; the groups' roots form a tree of their own.  The witness of a row
is what else is needed to compute the root from its leaf, so one digest vouches
for the dataset, and any row can be checked against it alone.

Trees grow by appending.  Leaves are dealt into aligned blocks; within a block
a node that completes a subtree extends the partial witnesses of the leaves
below its siblings.  Block roots are then appended in the same way, one level
of blocks above the other, so no task sees more than a block of any group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranks import with_positions
from shelfwise.session import cut_lineage

FANOUT = 3
BLOCK_LEVELS = 8
NODE = "tree long, at long, size long, digest string"


def digest_of(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(leaves: int) -> int:
    """How often runs of FANOUT nodes are joined until one is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


class OpenTree:
    """The subtrees of a growing tree that still wait for siblings."""

    def __init__(self, levels: int):
        self.witnesses: list[list[str]] = []
        self.waiting: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]  # by level: digest and leaves of each subtree

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._place(0, leaf, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _place(self, level: int, digest: str, leaves: range) -> None:
        self.waiting[level].append((digest, leaves))
        if len(self.waiting[level]) == FANOUT and level + 1 < len(self.waiting):
            self._join(level)

    def _join(self, level: int) -> None:
        """Make the waiting subtrees of a level one; each learns of its siblings."""
        nodes, self.waiting[level] = self.waiting[level], []
        for own, (_, leaves) in enumerate(nodes):
            siblings = [digest for other, (digest, _) in enumerate(nodes) if other != own]
            for leaf in leaves:
                self.witnesses[leaf] += siblings
        self._place(level + 1, digest_of([digest for digest, _ in nodes]), range(nodes[0][1].start, nodes[-1][1].stop))

    def close(self) -> str:
        """Join what is left in shorter runs and return the root."""
        for level in range(len(self.waiting) - 1):
            if self.waiting[level]:
                self._join(level)
        return self.waiting[-1][0][0]


def _append_block(nodes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Witnesses within one block of a tree, and the block's root."""
    nodes = nodes.sort_values("at")
    tree = OpenTree(min(most, levels_above(int(nodes["size"].iloc[0]))))
    for digest in nodes["digest"]:
        tree.append(digest)
    root = tree.close()
    return nodes.assign(witness=[bytes.fromhex("".join(w)) for w in tree.witnesses], root=root)


def _with_witnesses(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to (tree, at, size, digest) rows the witness of each and the root of its tree."""
    block = FANOUT**levels
    widest = nodes.agg(F.max("size")).first()[0] or 0
    up = F.floor(F.col("at") / block).cast("long")
    grown = cut_lineage(
        nodes.groupBy("tree", up.alias("block")).applyInPandas(lambda rows: _append_block(rows, levels), f"{NODE}, witness binary, root string")
    )
    if widest <= block:
        return grown
    roots = grown.where(F.col("at") % block == 0).select("tree", up.alias("at"), F.ceil(F.col("size") / block).cast("long").alias("size"), F.col("root").alias("digest"))
    above = _with_witnesses(roots, levels).select("tree", F.col("at").alias("_block"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    joined = grown.withColumn("_block", up).join(above, ["tree", "_block"])
    return joined.select("tree", "at", "size", "digest", F.concat("witness", "_above").alias("witness"), F.col("_root").alias("root"))


def leaf_of(columns: Sequence[str]) -> Column:
    """Digest of a row's values: ``-`` for null, else byte count, ``:`` and the value as text."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _leaves(rows: DataFrame, columns: Sequence[str], group_col: str, id_col: str) -> DataFrame:
    """Leaf of every row; ``nth`` tells rows with the same id apart."""
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_of(columns).alias("leaf"))
    return leaves.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy("leaf")))


def build_manifest(rows: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash the ``columns`` of every row into one tree per group and the groups' roots into one root.

    Within a group leaves ascend by id (null first, equal ids by leaf).
    While more than one node is left, every three consecutive ones, the last
    run possibly fewer, become the digest of their concatenated digests.
    Groups ascend by their value, null first, and are joined in the same way.

    One row per row: the id, ``nth`` (1 unless the id is repeated), ``leaf``,
    ``subroot`` (of its group), ``root``, ``witness`` (the digests of all
    siblings up to the root, from below and from left to right, 32 bytes each) and ``place``
    (position and number of nodes, in the group and among groups).  Other
    columns don't matter, and an empty table has no rows.  Blocks hold three to
    the power of ``levels`` nodes.
    """
    leaves = cut_lineage(_leaves(rows, columns, group_col, id_col))
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf", "nth")]
    ordered = with_positions(leaves, order, F.lit(0), kind="long")
    sizes = cut_lineage(ordered.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")))
    groups = cut_lineage(with_positions(sizes, [F.col("first").asc()], F.lit(0), name="tree", kind="long"))
    placed = cut_lineage(
        ordered.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
            "id", "nth", "tree", (F.col("position") - F.col("first")).alias("at"), "size", F.col("leaf").alias("digest")
        )
    )
    inner = _with_witnesses(placed.select("tree", "at", "size", "digest"), levels)
    count = groups.count()
    subroots = inner.where("at = 0").select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(count).cast("long").alias("size"), F.col("root").alias("digest"))
    outer = _with_witnesses(subroots, levels).select((F.col("at") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    return (
        placed.drop("size", "digest")
        .join(inner, ["tree", "at"])
        .join(outer, "tree")
        .select(
            F.col("id").alias(id_col),
            "nth",
            F.col("digest").alias("leaf"),
            "subroot",
            F.col("_root").alias("root"),
            F.concat("witness", "_above").alias("witness"),
            F.array("at", "size", F.col("tree") - 1, F.lit(count).cast("long")).alias("place"),
        )
    )


def fold(leaf: str, witness: bytes, place: Sequence[int]) -> str:
    """The root that a leaf leads to, given its siblings and its place."""
    used, digests = 0, witness.hex()
    for at, size in (place[:2], place[2:]):
        while size > 1:
            start = at - at % FANOUT
            others = min(FANOUT, size - start) - 1
            siblings = [digests[i : i + 64] for i in range(used, used + 64 * others, 64)]
            siblings.insert(at - start, leaf)
            leaf, used = digest_of(siblings), used + 64 * others
            at, size = at // FANOUT, -(-size // FANOUT)
    return leaf


def verify(rows: DataFrame, manifest: DataFrame, columns: Sequence[str], group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Check the present rows against a manifest, each by its own witness.

    One row per row of the manifest, with its columns and ``folded_root`` (what
    the present row leads to; null if it is missing) and ``verified``.  Rows
    with equal ids are told apart by the order of their leaves.
    """
    now = _leaves(rows, columns, group_col, id_col).select(F.col("id").alias("_id"), F.col("nth").alias("_nth"), F.col("leaf").alias("_now"))
    both = manifest.join(now, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("nth") == F.col("_nth")), "left").drop("_id", "_nth")

    @F.pandas_udf("string")
    def folded(leaf: pd.Series, witness: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else fold(x, w, p.tolist()) for x, w, p in zip(leaf, witness, place, strict=True)], dtype=object)

    checked = both.withColumn("folded_root", folded("_now", "witness", "place"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_now")
