"""Cross-analysis reports: the action feed, traffic lights and report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranks import top_n, with_positions
from shelfwise.params import Params
from shelfwise.schemas import MONEY

# Feed sources in their fixed order, with the tag each row carries.
FEED_SOURCES = (
    "sku_rationalization",
    "slow_mover_detection",
    "cannibalization",
    "new_product_scoring",
    "bundle_opportunities",
)
PRIORITY_ORDER = ("critical", "high", "medium", "low")


def consolidated_recommendations(feeds: dict[str, DataFrame]) -> DataFrame:
    """One prioritized feed from the five analyses' action rows.

    Ordered by priority (unknown counts as low), then source order, then
    each source's ``seq``.  Each source contributes at most a dozen rows, so
    the numbering window covers a bounded set.
    """
    rows = None
    for i, name in enumerate(FEED_SOURCES):
        part = feeds[name].select(F.lit(name).alias("source_analysis"), F.lit(i).alias("_src"), "*")
        rows = part if rows is None else rows.unionByName(part)
    prio = F.coalesce(
        F.array_position(F.array(*[F.lit(p) for p in PRIORITY_ORDER]), F.col("priority")).cast("int"),
        F.lit(len(PRIORITY_ORDER)),
    )
    prio = F.when(prio == 0, F.lit(len(PRIORITY_ORDER))).otherwise(prio)
    w = Window.orderBy(prio, F.col("_src"), F.col("seq"))
    return rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        "source_analysis", "seq", "type", "priority", "skus", "action", "impact", "details",
    )


def traffic_light(
    rollup: DataFrame,
    inventory: DataFrame,
    new: DataFrame,
    zombies: DataFrame,
    margins: DataFrame,
    supply: DataFrame,
    launch: DataFrame,
    params: Params,
) -> DataFrame:
    """Red, yellow or green per SKU in play, with its list of issues.

    Red: a discontinuation candidate or a critical slow mover (a year or more
    of supply).  Yellow: a money loser or a weak launch.  Only membership
    matters, so the flags come straight from the unnumbered tables, as a
    union of flag rows and one ``groupBy`` on the SKU.
    """
    losers = margins.where(F.col("contribution_margin") < 0)
    critical = supply.where((F.col("days_of_supply") >= params.slow_days) & (F.col("days_of_supply") >= 365))
    weak = launch.where(F.col("performance_category").isin("underperforming", "poor"))

    def flags(df: DataFrame, z=False, lose=False, c=False, w=False) -> DataFrame:
        return df.select(
            "sku", F.lit(z).alias("z"), F.lit(lose).alias("l"), F.lit(c).alias("c"), F.lit(w).alias("w")
        )

    rows = (
        flags(rollup)
        .unionByName(flags(inventory))
        .unionByName(flags(new))
        .unionByName(flags(zombies, z=True))
        .unionByName(flags(losers, lose=True))
        .unionByName(flags(critical, c=True))
        .unionByName(flags(weak, w=True))
    )
    g = rows.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.bool_or("z").alias("z"), F.bool_or("l").alias("l"), F.bool_or("c").alias("c"), F.bool_or("w").alias("w")
    )
    status = F.when(F.col("z") | F.col("c"), "red").when(F.col("l") | F.col("w"), "yellow").otherwise("green")
    main = F.array_compact(
        F.array(
            F.when(F.col("z"), F.lit("Zombie product")),
            F.when(F.col("l"), F.lit("Losing money")),
            F.when(F.col("c"), F.lit("Critical slow mover")),
        )
    )
    issues = F.when(F.size(main) == 0, F.when(F.col("w"), F.array(F.lit("Underperforming new product")))).otherwise(main)
    return g.select("sku", status.alias("status"), F.coalesce(issues, F.array().cast("array<string>")).alias("issues"))


def sku_recommendations(lights: DataFrame, feed: DataFrame) -> DataFrame:
    """Every SKU's status with the feed positions whose ``skus`` name it exactly."""
    named = (
        feed.select("position", F.explode("skus").alias("sku"))
        .groupBy("sku")
        .agg(F.sort_array(F.collect_set("position")).alias("recommendation_positions"))
    )
    # The feed holds at most a few dozen rows, so its SKU list is bounded.
    return lights.join(F.broadcast(named), "sku", "left").select(
        "sku",
        "status",
        F.coalesce("recommendation_positions", F.array().cast("array<int>")).alias("recommendation_positions"),
    )


def traffic_light_counts(lights: DataFrame) -> DataFrame:
    """SKUs per status, zeros included (always three rows)."""
    c = lights.agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("red", "yellow", "green")])
    return c.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("skus")) for s in ("red", "yellow", "green")])
        ).alias("r")
    ).select("r.status", "r.skus")


def executive_summary(
    impact: DataFrame,
    margin_sum: DataFrame,
    slow_sum: DataFrame,
    cannibal: DataFrame,
    launch_sum: DataFrame,
    bundle_sum: DataFrame,
    params: Params,
) -> DataFrame:
    """One row of headline figures of a run (all inputs are one-row tables, read as scalars)."""
    def one(df: DataFrame, c: str):
        return df.select(c).scalar()

    return (
        impact.select(
            F.col("total_zombies").alias("zombie_products"),
            F.col("working_capital_freed").alias("capital_freed"),
            one(margin_sum, "profitable_skus").alias("profitable_skus"),
            one(margin_sum, "losing_skus").alias("losing_skus"),
            one(margin_sum, "total_profit").alias("total_profit"),
            one(slow_sum, "slow_movers_count").alias("slow_movers"),
            one(cannibal, "cannibalization_pairs_count").alias("cannibalization_pairs"),
            one(launch_sum, "new_products_count").alias("new_products"),
            one(launch_sum, "underperformers_count").alias("underperforming_new"),
            one(bundle_sum, "opportunities_count").alias("bundle_opportunities"),
            one(bundle_sum, "total_potential_revenue").alias("potential_bundle_revenue"),
        )
        .select(
            F.lit(params.as_of.date()).alias("report_date"),
            F.lit(params.source.lower()).alias("source"),
            "zombie_products", "capital_freed", "profitable_skus", "losing_skus", "slow_movers",
            "cannibalization_pairs", "new_products", "underperforming_new", "bundle_opportunities",
            "potential_bundle_revenue", "total_profit",
        )
    )


def executive_actions(feed: DataFrame, n: int = 10) -> DataFrame:
    """The top of the action feed delivered with the executive summary."""
    return feed.where(F.col("position") <= n)


def headline_kpis(impact: DataFrame, margin_sum: DataFrame, slow_sum: DataFrame, bundle_sum: DataFrame) -> DataFrame:
    def kpi(df: DataFrame, name: str, count: str, amount) -> DataFrame:
        return df.select(F.lit(name).alias("kpi"), F.col(count).cast("bigint").alias("count"), amount.cast(MONEY).alias("amount"))

    return (
        kpi(impact, "zombies", "total_zombies", F.col("working_capital_freed"))
        .unionByName(kpi(margin_sum, "money_losers", "losing_skus", F.abs("total_losses")))
        .unionByName(kpi(slow_sum, "slow_movers", "slow_movers_count", F.col("total_slow_inventory_value")))
        .unionByName(kpi(bundle_sum, "bundles", "opportunities_count", F.col("total_potential_revenue")))
    )


def assortment_review(scores: DataFrame, metrics: DataFrame, zombies: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` lowest-scoring SKUs with their metrics, labelled Zombie or Active."""
    flagged = zombies.select("sku", F.lit(True).alias("_z"))
    rows = scores.join(metrics.select("sku", "product_name", "revenue", "profit", "units"), "sku").join(
        flagged, "sku", "left"
    )
    top = top_n(rows, [F.col("composite_score").asc(), F.col("sku").asc()], n)
    return top.select(
        "position", "sku", "product_name", "revenue", "profit", "units", "composite_score",
        F.when(F.col("_z"), "Zombie").otherwise("Active").alias("label"),
    )


def report_extracts(
    ranking: DataFrame,
    slow: DataFrame,
    cannibal_pairs: DataFrame,
    bundles: DataFrame,
    feed: DataFrame,
    launch: DataFrame,
) -> DataFrame:
    """The leading rows of each result for the report tabs, as one tagged table."""
    null_sku = F.lit(None).cast("string")

    def tag(df: DataFrame, name: str, pos: str, sku: str, sku2=None) -> DataFrame:
        return df.select(
            F.lit(name).alias("extract"),
            F.col(pos).cast("int").alias("position"),
            F.col(sku).alias("sku"),
            (F.col(sku2) if sku2 else null_sku).alias("sku2"),
        )

    launch_pos = with_positions(launch, [F.col("overall_score").asc(), F.col("sku").asc()], F.col("overall_score"))
    recs = feed.where(F.col("position") <= 20).select(
        F.lit("recommendations").alias("extract"),
        "position",
        F.get(F.col("skus"), 0).alias("sku"),
        F.get(F.col("skus"), 1).alias("sku2"),
    )
    return (
        tag(ranking.where(F.col("rank") <= 30), "margin_ranking", "rank", "sku")
        .unionByName(tag(slow.where(F.col("position") <= 50), "slow_movers", "position", "sku"))
        .unionByName(tag(cannibal_pairs.where(F.col("position") <= 50), "cannibalization_pairs", "position", "sku1", "sku2"))
        .unionByName(tag(bundles.where(F.col("position") <= 50), "bundle_opportunities", "position", "sku1", "sku2"))
        .unionByName(recs)
        .unionByName(tag(launch_pos, "launch_scores", "position", "sku"))
    )


def sku_scorecard(
    lights: DataFrame,
    products: DataFrame,
    scores: DataFrame,
    ranking: DataFrame,
    supply: DataFrame,
    launch: DataFrame,
) -> DataFrame:
    """One wide row per SKU: status, issues, score, margin tier, stock age and launch label."""
    return (
        lights.join(products.select("sku", "product_name"), "sku", "left")
        .join(scores.select("sku", "composite_score"), "sku", "left")
        .join(ranking.select("sku", "margin_tier"), "sku", "left")
        .join(supply.select("sku", "inventory_age_category"), "sku", "left")
        .join(launch.select("sku", "performance_category"), "sku", "left")
        .select(
            "sku", "product_name", "status", "issues", "composite_score", "margin_tier",
            "inventory_age_category", "performance_category",
        )
    )
