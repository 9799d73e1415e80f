"""SKU rationalization: composite scores and discontinuation candidates ("zombies")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, empty_skus, fmt_money, money, money_times_count, ratio
from shelfwise.functions.ranks import top_n, with_ranks
from shelfwise.params import Params
from shelfwise.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def sku_metrics(rollup: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per SKU sold or stocked: revenue, profit, margin, working capital and velocity.

    Sales and stock are matched with a full outer join on the SKU; product
    attributes come from a left join.  Missing amounts are 0.  ``profit``
    leaves out cost of goods and returns (the contribution margin analysis
    includes them).
    """
    sold = rollup.select("sku", "revenue", "units", "fees", "shipping_cost")
    stock = inventory.select("sku", "quantity_on_hand", "cost_per_unit")
    dims = products.select("sku", "product_name", "category", "launch_date")
    m = sold.join(stock, "sku", "full").join(dims, "sku", "left")
    revenue = F.coalesce("revenue", _zero())
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    fees = F.coalesce("fees", _zero())
    shipping = F.coalesce("shipping_cost", _zero())
    qty = F.coalesce("quantity_on_hand", F.lit(0).cast("bigint"))
    cost = F.coalesce("cost_per_unit", _zero())
    profit = money(revenue - fees - shipping)
    return m.select(
        "sku",
        "product_name",
        "category",
        "launch_date",
        revenue.alias("revenue"),
        units.alias("units"),
        fees.alias("fees"),
        shipping.alias("shipping_cost"),
        qty.alias("quantity_on_hand"),
        cost.alias("cost_per_unit"),
        profit.alias("profit"),
        ratio(profit, revenue).alias("profit_margin"),
        money_times_count(cost, qty).alias("working_capital"),
        ratio(revenue, units).alias("revenue_per_unit"),
        units.alias("velocity_score"),
    )


_MEASURES = ("revenue", "profit", "units")


def _score_parts(metrics: DataFrame, params: Params) -> DataFrame:
    """Per SKU: the three percentile ranks, the composite score and its exact key.

    For a measure x over all n rows, the doubled mean rank is
    ``2 * below + t + 1`` (t ties, itself included), an integer; the
    percentile is that over 2n.  The weighted sum of doubled ranks is kept
    as an exact decimal (``score_key``) so cutoffs never depend on float
    rounding.  With ``literal_scoring`` ranks run from the largest value.
    """
    long = metrics.select(
        "sku",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,7)").alias("value"))
                    for m in _MEASURES
                ]
            )
        ).alias("mv"),
    ).select("sku", "mv.measure", "mv.value")
    ranks = with_ranks(long, "value", ["measure"])
    smaller = F.col("below")
    if params.literal_scoring:
        smaller = F.col("n") - F.col("below") - F.col("t")
    doubled = (2 * smaller + F.col("t") + 1).cast("decimal(38,0)")
    ranked = ranks.select("sku", "measure", doubled.alias("r2"), "n")
    weights = dict(zip(_MEASURES, params.score_weights))
    wide = ranked.groupBy("sku").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("r2"))).alias(f"{m}_r2") for m in _MEASURES],
        F.max("n").alias("n"),
    )
    key = sum((dec_lit(weights[m]) * F.col(f"{m}_r2") for m in _MEASURES), F.lit(0).cast("decimal(38,0)"))
    two_n = (2 * F.col("n")).cast("double")
    return wide.select(
        "sku",
        *[(F.col(f"{m}_r2").cast("double") / two_n).alias(f"{m}_pct") for m in _MEASURES],
        (key.cast("double") / two_n).alias("composite_score"),
        key.alias("score_key"),
    )


def sku_composite_score(metrics: DataFrame, params: Params) -> DataFrame:
    """Weighted percentile ranks of revenue, profit and units; higher is better."""
    return _score_parts(metrics, params).select(
        "sku", "revenue_pct", "profit_pct", "units_pct", "composite_score"
    )


def zombie_skus(metrics: DataFrame, params: Params, scores: DataFrame | None = None) -> DataFrame:
    """Active SKUs (revenue > 0 or stock > 0) in the bottom percentile by score.

    The cutoff is the active score at zero-based index floor(p (m - 1)) of the
    ascending order; every active SKU scoring at or below it is a candidate,
    ties included.  That is the same as "at most index active SKUs score
    strictly lower", which the rank helper answers row by row without a
    global sort.
    """
    parts = scores if scores is not None else _score_parts(metrics, params)
    active = metrics.where((F.col("revenue") > 0) | (F.col("quantity_on_hand") > 0)).join(parts, "sku")
    ranked = with_ranks(active, "score_key")
    cutoff_index = F.floor((F.col("n") - 1) * params.zombie_percentile / 100).cast("long")
    return ranked.where(F.col("below") <= cutoff_index).select(
        "sku",
        "product_name",
        "revenue",
        "units",
        "profit",
        "profit_margin",
        "quantity_on_hand",
        "working_capital",
        "composite_score",
        F.lit("zombie").alias("status"),
    )


def zombie_reasons(zombies: DataFrame) -> DataFrame:
    """Why each candidate was flagged: first matching tag of four groups, joined by "; "."""
    revenue, profit, units = F.col("revenue"), F.col("profit"), F.col("units")
    tags = [
        F.when(revenue == 0, "No revenue").when(revenue < 100, "Very low revenue"),
        F.when(profit < 0, "Negative profit").when(F.col("profit_margin") < 0.1, "Low profit margin"),
        F.when(units == 0, "No units sold").when(units < 5, "Very slow moving"),
        F.when((F.col("quantity_on_hand") > 0) & (units == 0), "Dead inventory"),
    ]
    joined = F.concat_ws("; ", *tags)
    return zombies.select("sku", F.when(joined == "", "Bottom performer").otherwise(joined).alias("reasons"))


def discontinuation_impact(zombies: DataFrame, params: Params) -> DataFrame:
    """One row: count of candidates, capital freed, annualized revenue and profit lost."""
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    agg = zombies.agg(
        F.count(F.lit(1)).alias("total_zombies"),
        total("working_capital").alias("working_capital_freed"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
    )
    factor = F.lit(params.annualization).cast("decimal(10,0)")
    return agg.select(
        "total_zombies",
        F.lit(params.zombie_percentile).cast("int").alias("bottom_percentile"),
        "working_capital_freed",
        money(F.col("revenue") * factor).alias("annual_revenue_lost"),
        money(F.col("profit") * factor).alias("annual_profit_lost"),
        money(F.col("working_capital_freed") - F.col("profit") * factor).alias("net_benefit"),
    )


def discontinuation_actions(zombies: DataFrame, reasons: DataFrame, impact: DataFrame, params: Params) -> DataFrame:
    """A headline row and one row for each of the ten lowest-scoring candidates."""
    headline = impact.where(F.col("total_zombies") > 0).select(
        F.lit(1).alias("seq"),
        F.lit("discontinue").alias("type"),
        F.lit("high").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string(
            "Discontinue %d SKUs in the bottom %d%% by composite score", "total_zombies", "bottom_percentile"
        ).alias("action"),
        F.concat(F.lit("Frees "), fmt_money("working_capital_freed"), F.lit(" of working capital")).alias("impact"),
        F.format_string(
            "%d active SKUs score at or below the %dth percentile of revenue, profit and units",
            "total_zombies",
            "bottom_percentile",
        ).alias("details"),
    )
    worst = top_n(
        zombies.join(reasons, "sku", "left"), [F.col("composite_score").asc(), F.col("sku").asc()], 10
    ).select(
        (F.col("position") + 1).cast("int").alias("seq"),
        F.lit("discontinue_sku").alias("type"),
        F.lit("high").alias("priority"),
        F.array("sku").alias("skus"),
        F.concat(F.lit("Discontinue SKU "), F.col("sku")).alias("action"),
        F.concat(F.lit("Frees "), fmt_money("working_capital"), F.lit(" of working capital")).alias("impact"),
        F.concat(
            F.lit("Reasons: "), F.col("reasons"), F.lit(". Revenue "), fmt_money("revenue"),
            F.lit(", profit "), fmt_money("profit"), F.lit(" in the period."),
        ).alias("details"),
    )
    return headline.unionByName(worst)
