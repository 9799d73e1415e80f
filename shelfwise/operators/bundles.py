"""Bundles: SKU pairs viewed in the same browsing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, empty_skus, fmt_2, fmt_money, money
from shelfwise.functions.pairs import distinct_memberships, item_counts, pair_counts
from shelfwise.functions.ranks import with_positions
from shelfwise.params import Params
from shelfwise.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def view_sessions(views: DataFrame) -> DataFrame:
    """Distinct (session_id, sku) of period views; daily rollups without a session drop out."""
    return distinct_memberships(views, "session_id", "sku")


def coview_affinity(sessions: DataFrame) -> DataFrame:
    """Per co-viewed pair: session counts and the Kulczynski measure (mean of both conditionals)."""
    counts = item_counts(sessions, "sku", "n")
    pairs = pair_counts(sessions, "session_id", "sku")
    c1 = counts.select(F.col("sku").alias("item1"), F.col("n").alias("views_sku1"))
    c2 = counts.select(F.col("sku").alias("item2"), F.col("n").alias("views_sku2"))
    m = pairs.join(c1, "item1").join(c2, "item2")
    a = F.col("shared").cast("double")
    return m.select(
        F.col("item1").alias("sku1"),
        F.col("item2").alias("sku2"),
        "views_sku1",
        "views_sku2",
        F.col("shared").alias("co_views"),
        (a / F.col("views_sku1")).alias("correlation_1_to_2"),
        (a / F.col("views_sku2")).alias("correlation_2_to_1"),
    ).withColumn("correlation", (F.col("correlation_1_to_2") + F.col("correlation_2_to_1")) / 2)


def bundle_opportunities(affinity: DataFrame, rollup: DataFrame, params: Params) -> DataFrame:
    """Pairs at or above the bundle threshold, with each side's sales (null if unsold)."""
    strong = affinity.where(F.col("correlation") >= params.bundle_threshold)

    def side(n: int) -> DataFrame:
        return rollup.select(
            F.col("sku").alias(f"sku{n}"),
            F.col("revenue").alias(f"revenue{n}"),
            F.col("revenue_mean").alias(f"revenue_mean{n}"),
            F.col("units").alias(f"units{n}"),
        )

    m = strong.join(side(1), "sku1", "left").join(side(2), "sku2", "left").withColumn(
        "combined_revenue", money(F.col("revenue1") + F.col("revenue2"))
    )
    order = [
        F.col("correlation").desc(),
        F.col("combined_revenue").desc_nulls_last(),
        F.col("sku1").asc(),
        F.col("sku2").asc(),
    ]
    return with_positions(m, order, -F.col("correlation")).select(
        "position", "sku1", "sku2", "co_views", "correlation", "revenue1", "revenue_mean1", "units1",
        "revenue2", "revenue_mean2", "units2", "combined_revenue",
    )


def bundle_potential(opportunities: DataFrame, params: Params) -> DataFrame:
    """Bundle price (the pair's period revenue, discounted) and expected extra revenue."""
    price = money(F.col("combined_revenue") * (F.lit(1) - dec_lit(params.bundle_discount)))
    return opportunities.select(
        "position", "sku1", "sku2", "co_views", "combined_revenue", price.alias("bundle_price")
    ).select(
        "*",
        money(F.col("bundle_price") * F.col("co_views").cast("decimal(20,0)") * dec_lit(params.bundle_conversion)).alias(
            "potential_revenue"
        ),
        (F.col("position") <= 10).alias("is_top"),
    ).select("position", "sku1", "sku2", "co_views", "combined_revenue", "bundle_price", "potential_revenue", "is_top")


def bundle_summary(potential: DataFrame, params: Params) -> DataFrame:
    return potential.agg(
        F.coalesce(F.sum("potential_revenue"), _zero()).cast(MONEY).alias("total_potential_revenue"),
        (F.coalesce(F.sum("co_views"), F.lit(0)) * F.lit(float(params.bundle_conversion))).cast("double").alias(
            "estimated_bundle_conversions"
        ),
        F.lit(float(params.bundle_discount)).alias("average_bundle_discount"),
        F.count(F.lit(1)).alias("opportunities_count"),
    ).withColumn("high_potential_bundles", F.col("opportunities_count"))


def bundle_actions(potential: DataFrame, summary: DataFrame, opportunities: DataFrame, products: DataFrame) -> DataFrame:
    """A headline and one action for each of the ten best pairs."""
    headline = summary.where(F.col("opportunities_count") > 0).select(
        F.lit(1).alias("order"),
        F.lit("bundle_opportunity").alias("type"),
        F.lit("medium").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Create bundles from %d frequently co-viewed pairs", "opportunities_count").alias("action"),
        F.concat(fmt_money("total_potential_revenue"), F.lit(" potential revenue")).alias("impact"),
        F.concat(F.lit("About "), fmt_2("estimated_bundle_conversions"), F.lit(" expected bundle conversions")).alias("details"),
    )
    names1 = products.select(F.col("sku").alias("sku1"), F.col("product_name").alias("name1"))
    names2 = products.select(F.col("sku").alias("sku2"), F.col("product_name").alias("name2"))
    top = (
        opportunities.where(F.col("position") <= 10)
        .select("position", "sku1", "sku2", "correlation", "co_views", "combined_revenue")
        .join(names1, "sku1", "left")
        .join(names2, "sku2", "left")
    )
    def named(name: str, sku: str):
        """Both the product's name and its SKU; the SKU alone without a name."""
        return F.coalesce(F.concat(F.col(name), F.lit(" ("), F.col(sku), F.lit(")")), F.col(sku))

    rows = top.select(
        (F.col("position") + 1).alias("order"),
        F.lit("create_bundle").alias("type"),
        F.lit("medium").alias("priority"),
        F.array("sku1", "sku2").alias("skus"),
        F.concat(F.lit("Bundle "), named("name1", "sku1"), F.lit(" with "), named("name2", "sku2")).alias("action"),
        F.concat(F.lit("Co-view correlation "), fmt_2("correlation"), F.lit(" over "), F.col("co_views").cast("string"), F.lit(" sessions")).alias("impact"),
        F.concat(F.lit("Combined revenue "), F.coalesce(fmt_money("combined_revenue"), F.lit("unknown"))).alias("details"),
    )
    all_rows = headline.unionByName(rows)
    seq = F.row_number().over(Window.orderBy("order")).cast("int")
    return all_rows.select(seq.alias("seq"), "type", "priority", "skus", "action", "impact", "details")


def with_stand_in_sessions(views: DataFrame) -> DataFrame:
    """Views whose session is made of their exact time and visitor count."""
    return views.withColumn("session_id", F.struct("date", F.coalesce("unique_visitors", F.lit(0)).alias("visitors")))


def sessionless_bundles(views: DataFrame, rollup: DataFrame, params: Params) -> DataFrame:
    """Co-viewed SKU pairs of a view table without session ids.

    Rows with the same exact time and visitor count stand in for a session.
    """
    affinity = coview_affinity(view_sessions(with_stand_in_sessions(views)))
    revenue = [rollup.select(F.col("sku").alias(f"sku{n}"), F.col("revenue").alias(f"revenue{n}")) for n in (1, 2)]
    return (
        affinity.join(revenue[0], "sku1", "left")
        .join(revenue[1], "sku2", "left")
        .select(
            "sku1",
            "sku2",
            "co_views",
            "correlation",
            money(F.col("revenue1") + F.col("revenue2")).alias("combined_revenue"),
            (F.col("correlation") >= params.bundle_threshold).alias("is_opportunity"),
        )
    )
