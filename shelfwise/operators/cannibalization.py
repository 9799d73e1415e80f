"""Cannibalization: SKU pairs bought by largely the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, empty_skus, fmt_money, fmt_pct, money
from shelfwise.functions.pairs import distinct_memberships, item_counts, pair_counts
from shelfwise.functions.ranks import with_positions
from shelfwise.params import Params
from shelfwise.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def buyer_sets(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, sku) of period purchases; repeats change nothing."""
    return distinct_memberships(purchases, "customer_id", "sku")


def customer_overlap(purchases: DataFrame, min_overlap: float | None = None) -> DataFrame:
    """Per pair of SKUs with a shared buyer: buyer counts and the Jaccard index.

    Only co-purchased pairs exist in the output; the pair count is produced
    by a basket self-join, never by a cross product of all SKUs.  With
    ``min_overlap`` only pairs that can reach that overlap are counted (a
    lossless size filter inside the self-join); callers still apply the
    threshold itself.
    """
    members = buyer_sets(purchases)
    counts = item_counts(members, "sku", "n")
    pairs = pair_counts(members, "customer_id", "sku", min_size_ratio=min_overlap)
    c1 = counts.select(F.col("sku").alias("item1"), F.col("n").alias("customers_sku1"))
    c2 = counts.select(F.col("sku").alias("item2"), F.col("n").alias("customers_sku2"))
    joined = pairs.join(c1, "item1").join(c2, "item2")
    union = F.col("customers_sku1") + F.col("customers_sku2") - F.col("shared")
    return joined.select(
        F.col("item1").alias("sku1"),
        F.col("item2").alias("sku2"),
        "customers_sku1",
        "customers_sku2",
        F.col("shared").alias("overlap_count"),
        (F.col("shared").cast("double") / union.cast("double")).alias("overlap_pct"),
    )


def _side(rollup: DataFrame, n: int, cols: list[str]) -> DataFrame:
    return rollup.select(F.col("sku").alias(f"sku{n}"), *[F.col(c).alias(f"{c}{n}") for c in cols])


def cannibalization_pairs(overlap: DataFrame, rollup: DataFrame, params: Params) -> DataFrame:
    """Pairs at or above the overlap threshold with the stronger seller and revenue at risk."""
    flagged = overlap.where(F.col("overlap_pct") >= params.overlap_threshold)
    m = flagged.join(_side(rollup, 1, ["revenue", "units"]), "sku1", "left").join(
        _side(rollup, 2, ["revenue", "units"]), "sku2", "left"
    )
    r1 = F.coalesce("revenue1", _zero())
    r2 = F.coalesce("revenue2", _zero())
    m = m.select(
        "sku1",
        "sku2",
        "overlap_count",
        "overlap_pct",
        r1.alias("revenue1"),
        F.coalesce("units1", F.lit(0).cast("bigint")).alias("units1"),
        r2.alias("revenue2"),
        F.coalesce("units2", F.lit(0).cast("bigint")).alias("units2"),
    )
    first_wins = F.col("revenue1") >= F.col("revenue2")
    m = m.select(
        "*",
        F.when(first_wins, F.col("sku1")).otherwise(F.col("sku2")).alias("stronger_sku"),
        F.when(first_wins, F.col("sku2")).otherwise(F.col("sku1")).alias("weaker_sku"),
        F.least("revenue1", "revenue2").alias("revenue_at_risk"),
    )
    ordered = with_positions(
        m, [F.col("overlap_pct").desc(), F.col("sku1").asc(), F.col("sku2").asc()], -F.col("overlap_pct")
    )
    return ordered.select(
        "position", "sku1", "sku2", "overlap_count", "overlap_pct", "revenue1", "units1", "revenue2", "units2",
        "stronger_sku", "weaker_sku", "revenue_at_risk",
    )


def cannibalization_impact(pairs: DataFrame, purchases: DataFrame, params: Params) -> DataFrame:
    """One row: revenue at risk, mean overlap, savings and the number of pairs analyzed."""
    risk = pairs.agg(
        F.coalesce(F.sum("revenue_at_risk"), _zero()).cast(MONEY).alias("total_revenue_at_risk"),
        F.coalesce(F.avg("overlap_pct"), F.lit(0.0)).alias("average_overlap"),
        F.count(F.lit(1)).alias("cannibalization_pairs_count"),
    )
    skus = buyer_sets(purchases).select("sku").distinct().agg(F.count(F.lit(1)))
    return risk.withColumn("s", skus.scalar()).select(
        "total_revenue_at_risk",
        "average_overlap",
        money(F.col("total_revenue_at_risk") * dec_lit(params.consolidation_saving)).alias("potential_consolidation_savings"),
        "cannibalization_pairs_count",
        F.col("cannibalization_pairs_count").alias("high_risk_pairs"),
        (F.col("s") * (F.col("s") - 1) / 2).cast("bigint").alias("total_pairs_analyzed"),
    )


def _names(products: DataFrame, n: int) -> DataFrame:
    return products.select(F.col("sku").alias(f"sku{n}"), F.col("product_name").alias(f"name{n}"))


def cannibalization_actions(pairs: DataFrame, impact: DataFrame, products: DataFrame) -> DataFrame:
    """A headline and one action for each of the ten most overlapping pairs."""
    headline = impact.where(F.col("cannibalization_pairs_count") > 0).select(
        F.lit(1).alias("order"),
        F.lit("cannibalization_warning").alias("type"),
        F.lit("high").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Review %d SKU pairs that share most of their buyers", "cannibalization_pairs_count").alias("action"),
        F.concat(fmt_money("total_revenue_at_risk"), F.lit(" of revenue at risk")).alias("impact"),
        F.concat(F.lit("Mean buyer overlap "), fmt_pct("average_overlap")).alias("details"),
    )
    top = pairs.where(F.col("position") <= 10).join(_names(products, 1), "sku1", "left").join(_names(products, 2), "sku2", "left")
    n1 = F.coalesce("name1", "sku1")
    n2 = F.coalesce("name2", "sku2")
    rows = top.select(
        (F.col("position") + 1).alias("order"),
        F.lit("cannibalization_pair").alias("type"),
        F.when(F.col("overlap_pct") >= 0.9, "high").otherwise("medium").alias("priority"),
        F.array("sku1", "sku2").alias("skus"),
        F.concat(F.lit("Consider consolidating "), n1, F.lit(" and "), n2).alias("action"),
        F.concat(fmt_pct("overlap_pct"), F.lit(" buyer overlap")).alias("impact"),
        F.concat(F.lit("Keep "), F.col("stronger_sku"), F.lit(", review "), F.col("weaker_sku")).alias("details"),
    )
    all_rows = headline.unionByName(rows)
    seq = F.row_number().over(Window.orderBy("order")).cast("int")
    return all_rows.select(seq.alias("seq"), "type", "priority", "skus", "action", "impact", "details")
