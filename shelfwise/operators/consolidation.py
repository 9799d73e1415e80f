"""Which products to drop: a plan that uses every product once, and the list it leads to."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, money, money_or_zero
from shelfwise.operators.cannibalization import buyer_sets
from shelfwise.params import Params
from shelfwise.session import cut_lineage

#: So many pairs fit into one task.
ONE_TASK = 200_000


def _in_turn(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs that are taken when they come by in order, each SKU once."""
    pairs = pairs.sort_values(["revenue_at_risk", "position"], ascending=[False, True])
    used: set[str] = set()
    taken = []
    for pair in zip(pairs["stronger_sku"], pairs["weaker_sku"], strict=True):
        taken.append(used.isdisjoint(pair))
        if taken[-1]:
            used.update(pair)
    return pairs[taken]


def _first_of_both(pairs: DataFrame) -> DataFrame:
    """Pairs that come first for either of their SKUs; no order of taking could leave them out."""
    turn = F.struct(-F.col("revenue_at_risk"), "position")
    ends = pairs.select(turn.alias("turn"), F.explode(F.array("stronger_sku", "weaker_sku")).alias("sku"))
    first = ends.groupBy("sku").agg(F.min("turn").alias("turn")).groupBy("turn").count().where("count = 2")
    return pairs.join(first.select(F.col("turn.position").alias("position")), "position", "left_semi")


def consolidation_plan(pairs: DataFrame, params: Params, one_task: int = ONE_TASK) -> DataFrame:
    """Keep the stronger and drop the weaker SKU of cannibalizing pairs, using every SKU once.

    Pairs are taken by revenue at risk, largest first, then by position,
    unless one of their SKUs is in the plan already; so no revenue is counted
    twice.  While there are more than ``one_task`` pairs, all that come first
    for both of their SKUs are taken at once, which changes nothing in the
    result; the rest is gone through in order.
    """
    left = cut_lineage(pairs.select("position", "stronger_sku", "weaker_sku", "overlap_pct", "revenue_at_risk"))
    plan = left.limit(0)
    while left.count() > one_task:
        taken = cut_lineage(_first_of_both(left))
        used = taken.select(F.explode(F.array("stronger_sku", "weaker_sku")).alias("sku"))
        rest = left.join(used.withColumnRenamed("sku", "stronger_sku"), "stronger_sku", "left_anti")
        rest = rest.join(used.withColumnRenamed("sku", "weaker_sku"), "weaker_sku", "left_anti")
        plan, left = plan.unionByName(taken), cut_lineage(rest)
    plan = plan.unionByName(left.groupBy().applyInPandas(_in_turn, left.schema))
    return plan.select(
        F.col("stronger_sku").alias("keep_sku"),
        F.col("weaker_sku").alias("drop_sku"),
        "overlap_pct",
        "revenue_at_risk",
        money(F.col("revenue_at_risk") * dec_lit(params.consolidation_saving)).alias("savings"),
    )


def cut_plan(zombies: DataFrame, plan: DataFrame, metrics: DataFrame, margins: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every product to drop, which one takes over, the money involved and the buyers at stake.

    The list holds the discontinuation candidates and what the consolidation
    ``plan`` drops in favour of a product that stays.  A buyer is lost if all
    they bought is on the list.
    """
    zombie = zombies.select("sku", F.lit(True).alias("zombie"))
    heirs = plan.select(F.col("drop_sku").alias("sku"), F.col("keep_sku").alias("heir_sku")).join(
        zombies.select(F.col("sku").alias("heir_sku")), "heir_sku", "left_anti"
    )
    reason = F.when(F.col("zombie"), "zombie").otherwise("consolidated")
    cut = cut_lineage(zombie.join(heirs, "sku", "full").select("sku", reason.alias("reason"), "heir_sku"))
    bought = buyer_sets(purchases).join(cut.select("sku", F.lit(True).alias("cut")), "sku", "left")
    lost = bought.groupBy("customer_id").agg(F.every(F.col("cut").isNotNull()).alias("lost"))
    buyers = bought.where("cut").join(lost, "customer_id").groupBy("sku").agg(F.count(F.lit(1)).alias("buyers"), F.count_if("lost").alias("lost_buyers"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (
        cut.join(metrics.select("sku", "working_capital"), "sku", "left")
        .join(margins.select("sku", "revenue", "contribution_margin"), "sku", "left")
        .join(buyers, "sku", "left")
        .select(
            "sku",
            "reason",
            "heir_sku",
            *[money_or_zero(name).alias(name) for name in ("working_capital", "revenue", "contribution_margin")],
            count("buyers"),
            count("lost_buyers"),
        )
    )
