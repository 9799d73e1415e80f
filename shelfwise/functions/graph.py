"""Connected components of an undirected edge list, by alternating star steps.

Each round rewires the edges twice (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014):

- large star: every node links its larger neighbours to the smallest node it
  knows of;
- small star: every node links itself and its smaller neighbours to the
  smallest of them.

Neither step changes which nodes are connected or adds edges, and
O(log^2 n) rounds turn every component into a star around its smallest node,
whatever the order of the ids.  The loop runs until that holds.  A node's
minimum is an aggregate combined before the shuffle and joined back, by
broadcast for the few nodes that hold many edges, so neither a giant component
nor all edges of a hub ever have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, discard


#: A node with more than one edge in so many is a hub; there are fewer hubs than this.
HUB_SHARE = 1000


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("hi").agg(F.min("lo").alias("root"), F.count(F.lit(1)).alias("degree"))


def _with_root(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour of its ``hi`` end; edges of hubs stay where they are."""
    total = least.agg(F.sum("degree").alias("total"))
    hubs = F.broadcast(least.join(F.broadcast(total), F.col("degree") * HUB_SHARE > F.col("total")).select("hi", "root"))
    others = edges.join(hubs, "hi", "left_anti").join(least.select("hi", "root"), "hi")
    return edges.join(hubs, "hi").unionByName(others)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    moved = _with_root(both, _least_neighbours(both)).where(F.col("lo") > F.col("hi"))
    return moved.select(F.col("lo").alias("hi"), F.least("hi", "root").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbours(edges)
    moved = _with_root(edges, least).where(F.col("lo") != F.col("root")).select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("root").alias("lo"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """True if every node is either a centre or a leaf with exactly one centre."""
    roles = edges.select(F.col("hi").alias("node"), F.lit(1).alias("leaf")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("leaf"))
    )
    odd = roles.groupBy("node").agg(F.sum("leaf").alias("centres"), F.min("leaf").alias("is_leaf_only"))
    return odd.where((F.col("centres") > 1) | ((F.col("centres") == 1) & (F.col("is_leaf_only") == 0))).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    Edges with a null end are ignored; a node linked only to itself is its
    own component.
    """
    given = cut_lineage(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .distinct()
    )
    stars = given.where("hi != lo")
    stored = None
    while not _all_stars(stars):
        wide = cut_lineage(_large_star(stars), replaces=stored)
        stars = stored = cut_lineage(_small_star(wide), replaces=wide)
    leaves = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    alone = given.where("hi = lo").select(F.col("hi").alias("node"), F.col("hi").alias("component"))
    # A node with a self-link may also be a leaf; its centre is then the smaller label.
    labels = cut_lineage(leaves.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component")))
    for table in (given, stored):
        if table is not None:
            discard(table)
    return labels


def groups_with_revenue(edges: DataFrame, rollup: DataFrame, money_type) -> DataFrame:
    """Per node of the pair graph: group id, group size and the group's summed revenue."""
    comp = connected_components(edges, "sku1", "sku2")
    rev = rollup.select(F.col("sku").alias("node"), "revenue")
    nodes = comp.join(rev, "node", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(money_type)))
    sizes = nodes.groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"), F.sum("revenue").cast(money_type).alias("group_revenue")
    )
    return nodes.join(sizes, "component").select(
        F.col("node").alias("sku"), F.col("component").alias("group_id"), "group_size", "group_revenue"
    )
