"""Product pairs that hold over time: overlap and co-view measures over rolling periods."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import ts_lit
from shelfwise.functions.pairs import basket_pairs, similar_size
from shelfwise.params import Params

PERIODS, STEP_DAYS, MOST = 10, 30, 6


def _periods(date: str, params: Params) -> Column:
    """The periods that contain a time, as bits; bit 0 is the latest period."""
    bits = []
    for i in range(PERIODS):
        end = params.as_of - timedelta(days=i * STEP_DAYS)
        inside = F.col(date).between(ts_lit(end - timedelta(days=params.days_back)), ts_lit(end))
        bits.append(F.when(inside, F.lit(1 << i)).otherwise(F.lit(0)))
    return reduce(add, bits)


def _bit(mask: Column, i: int) -> Column:
    return F.shiftright(mask, i).bitwiseAND(F.lit(1))


def lasting_pairs(
    rows: DataFrame, basket: str, date: str, params: Params, score: Callable[[Column, Column, Column], Column], threshold: float, size_ratio: float
) -> DataFrame:
    """Pairs of SKUs whose ``score`` reaches ``threshold`` in at least MOST of the periods.

    Each (basket, SKU) keeps a bit for every period it occurs in, so all
    periods together need one pair join: a pair shares a basket in the periods
    whose bit both have.  ``score`` takes the shared baskets and those of
    either SKU; no pair reaches the threshold in a period where the smaller
    SKU has less than ``size_ratio`` of the larger one's baskets.
    """
    known = rows.where(F.col(basket).isNotNull() & F.col("sku").isNotNull())
    members = known.groupBy(basket, "sku").agg(F.bit_or(_periods(date, params)).alias("mask")).where("mask != 0")
    counts = members.groupBy("sku").agg(*[F.sum(_bit(F.col("mask"), i)).cast("int").alias(f"n{i}_") for i in range(PERIODS)])
    carried = ["mask", *[f"n{i}_" for i in range(PERIODS)]]
    pairs = basket_pairs(members.join(counts, "sku"), basket, "sku", carried)
    able = [(F.least(f"n{i}_1", f"n{i}_2") > 0) & similar_size(f"n{i}_1", f"n{i}_2", size_ratio) for i in range(PERIODS)]
    both = F.col("mask1").bitwiseAND(F.col("mask2"))
    shared = (
        pairs.where(reduce(add, [a.cast("int") for a in able]) >= MOST)
        .groupBy("item1", "item2")
        .agg(*[F.sum(_bit(both, i)).alias(f"shared{i}") for i in range(PERIODS)])
        .where(reduce(add, [(F.col(f"shared{i}") > 0).cast("int") for i in range(PERIODS)]) >= MOST)
    )
    for n in (1, 2):
        shared = shared.join(counts.select(F.col("sku").alias(f"item{n}"), *[F.col(c).alias(f"{c}{n}") for c in carried[1:]]), f"item{n}")
    scores = [F.when(F.col(f"shared{i}") > 0, score(F.col(f"shared{i}"), F.col(f"n{i}_1"), F.col(f"n{i}_2"))) for i in range(PERIODS)]
    holding = shared.select("item1", "item2", *[F.when(s >= threshold, s).alias(f"score{i}") for i, s in enumerate(scores)])
    held = reduce(add, [F.col(f"score{i}").isNotNull().cast("bigint") for i in range(PERIODS)])
    total = reduce(add, [F.coalesce(f"score{i}", F.lit(0.0)) for i in range(PERIODS)])
    return holding.where(held >= MOST).select(
        F.col("item1").alias("sku1"),
        F.col("item2").alias("sku2"),
        held.alias("periods_held"),
        (total / held).alias("mean_score"),
        F.col("score0").isNotNull().alias("holds_now"),
    )


def pair_stability(purchases: DataFrame, views: DataFrame, params: Params) -> DataFrame:
    """Cannibalization and bundle pairs that hold in at least six of ten rolling periods.

    The latest period ends at ``as_of`` and each other one 30 days before the
    next; all last ``days_back`` days.  Both tables come uncut.
    """
    jaccard = lambda both, n1, n2: both.cast("double") / (n1 + n2 - both).cast("double")
    coview = lambda both, n1, n2: (both.cast("double") / n1 + both.cast("double") / n2) / 2
    overlap, bundle = params.overlap_threshold, params.bundle_threshold
    kinds = {
        "cannibalization": lasting_pairs(purchases, "customer_id", "purchase_date", params, jaccard, overlap, overlap),
        # With s of l baskets, s < l, the mean of both shares is at most (1 + s / l) / 2.
        "bundle": lasting_pairs(views, "session_id", "date", params, coview, bundle, max(0.0, 2 * bundle - 1)),
    }
    return reduce(DataFrame.unionByName, [pairs.select(F.lit(kind).alias("kind"), "*") for kind, pairs in kinds.items()])
