"""Co-occurrence counting of item pairs within baskets, safe for huge baskets.

A self-join on the basket key costs the sum of squared basket sizes, which
is the size of the answer itself.  What must not happen is one task
producing all pairs of one giant basket (a wholesale account, a bot
session).  Baskets larger than ``block`` items are therefore split into
``k = ceil(size / block)`` salt classes by a hash of the item, and the
self-join runs on (basket, salt of the left item, salt of the right item):
k * k tasks, each emitting at most about ``block`` squared pairs.  Every
pair is still produced exactly once.  Pair counts are then summed with a
map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2048


def distinct_memberships(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct non-null (basket, item) rows."""
    return df.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(basket, item).distinct()


def item_counts(members: DataFrame, item: str, name: str) -> DataFrame:
    """Number of distinct baskets per item."""
    return members.groupBy(item).agg(F.count(F.lit(1)).alias(name))


def basket_pairs(members: DataFrame, basket: str, item: str, carry: Sequence[str] = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every unordered pair of items once for each basket they share, item1 < item2.

    ``members`` must hold distinct (basket, item) rows.  Their columns
    ``carry`` come along, followed by 1 for the first item and 2 for the second.
    """
    sizes = members.groupBy(basket).agg(F.count(F.lit(1)).alias("_size"))
    salted = members.join(sizes, basket).select(
        basket,
        item,
        *carry,
        F.ceil(F.col("_size") / F.lit(block)).cast("int").alias("_k"),
    ).withColumn("_salt", F.pmod(F.xxhash64(F.col(item)), F.col("_k")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))

    def side(n: int, own: str, other: str) -> DataFrame:
        carried = [F.col(c).alias(f"{c}{n}") for c in carry]
        return salted.select(F.col(basket).alias(f"_b{n}"), F.col(item).alias(f"item{n}"), F.col("_salt").alias(own), every.alias(other), *carried)

    same = (F.col("_b1") == F.col("_b2")) & (F.col("_own1") == F.col("_other2")) & (F.col("_other1") == F.col("_own2"))
    return side(1, "_own1", "_other1").join(side(2, "_own2", "_other2"), same & (F.col("item1") < F.col("item2")))


def similar_size(n1: str, n2: str, ratio: float) -> Column:
    """Whether the smaller count is ``ratio`` of the larger one or more.

    A hair of slack keeps pairs whose ratio equals the bound despite float rounding.
    """
    return F.least(n1, n2) >= F.lit(ratio * (1 - 1e-12)) * F.greatest(n1, n2)


def pair_counts(
    members: DataFrame,
    basket: str,
    item: str,
    block: int = DEFAULT_BLOCK,
    min_size_ratio: float | None = None,
) -> DataFrame:
    """(item1, item2, shared) for every unordered pair sharing a basket, item1 < item2.

    ``members`` must hold distinct (basket, item) rows.  With
    ``min_size_ratio`` r, pairs whose basket counts n1, n2 have
    min(n1, n2) < r * max(n1, n2) are dropped before counting: no such pair
    can reach a Jaccard index of r (Bayardo, Ma and Srikant, "Scaling Up All
    Pairs Similarity Search", 2007), so a threshold query loses nothing.
    """
    if min_size_ratio is None:
        pairs = basket_pairs(members, basket, item, block=block)
    else:
        counted = members.join(item_counts(members, item, "_n"), item)
        pairs = basket_pairs(counted, basket, item, ["_n"], block).where(similar_size("_n1", "_n2", min_size_ratio))
    return pairs.groupBy("item1", "item2").agg(F.count(F.lit(1)).alias("shared"))
