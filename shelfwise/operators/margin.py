"""Contribution margin: what each sold SKU earns after all variable costs."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, fmt_money, money, money_times_count, ratio, ts_lit
from shelfwise.functions.ranks import exact_quantiles, with_positions, with_ranks
from shelfwise.operators.rollup import sku_sales_rollup
from shelfwise.params import Params
from shelfwise.schemas import MONEY, SALES


def _zero():
    return F.lit(0).cast(MONEY)


def contribution_margin(
    rollup: DataFrame, inventory: DataFrame, products: DataFrame, params: Params, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per sold SKU: revenue minus fees, shipping, cost of goods and lost returns.

    Aggregates first, then joins the per-SKU dimensions, so the joins see
    one row per SKU.  Refund lines (negative units or revenue) are used as
    they are.
    """
    m = (
        rollup.join(inventory.select("sku", "cost_per_unit"), "sku", "left")
        .join(products.select("sku", "product_name", "category", "price"), "sku", "left")
        .withColumn("cost_per_unit", F.coalesce("cost_per_unit", _zero()))
    )
    cogs = money_times_count("cost_per_unit", "units")
    return_cost = money(F.col("returns") * dec_lit(params.return_loss))
    m = m.withColumn("cogs", cogs).withColumn("return_cost", return_cost)
    m = m.withColumn("total_costs", money(F.col("fees") + F.col("shipping_cost") + F.col("cogs") + F.col("return_cost")))
    m = m.withColumn("contribution_margin", money(F.col("revenue") - F.col("total_costs")))
    return m.select(
        *keys,
        "sku",
        "product_name",
        "category",
        "price",
        "revenue",
        "units",
        "fees",
        "shipping_cost",
        "returns",
        "cost_per_unit",
        "cogs",
        "return_cost",
        "total_costs",
        "contribution_margin",
        ratio("contribution_margin", "revenue").alias("contribution_margin_pct"),
        ratio("contribution_margin", "units").alias("profit_per_unit"),
    )


def margin_ranking(margins: DataFrame) -> DataFrame:
    """Rank by margin (1 = largest, ties by SKU), mean-rank percentile and a margin tier."""
    pct = (F.col("below") + (F.col("t") + 1) / 2) / F.col("n")
    ranked = with_positions(
        with_ranks(margins, "contribution_margin"),
        [F.col("contribution_margin").desc(), F.col("sku").asc()],
        -F.col("contribution_margin"),
        name="rank",
    ).withColumn("profit_percentile", pct.cast("double"))
    tier = (
        F.when(F.col("contribution_margin") < 0, "money_loser")
        .when(F.col("profit_percentile") >= 0.8, "top_performer")
        .when(F.col("profit_percentile") >= 0.5, "solid_performer")
        .when(F.col("profit_percentile") >= 0.2, "marginal")
        .otherwise("poor_performer")
    )
    return ranked.select(
        "sku",
        "product_name",
        "category",
        "revenue",
        "contribution_margin",
        "contribution_margin_pct",
        "rank",
        "profit_percentile",
        tier.alias("margin_tier"),
    )


def money_losers(ranking: DataFrame) -> DataFrame:
    """SKUs with a negative margin, most negative first (position 1..k)."""
    losers = ranking.where(F.col("contribution_margin") < 0)
    return with_positions(
        losers, [F.col("contribution_margin").asc(), F.col("sku").asc()], F.col("contribution_margin")
    ).select("position", "sku", "product_name", "revenue", "contribution_margin", "contribution_margin_pct")


def profit_concentration(margins: DataFrame, top: int = 30) -> DataFrame:
    """Share of the net total margin earned by the ``top`` largest margins.

    One row only when there are more than ``top`` SKUs.  The top set is a
    bounded top-k (``TakeOrderedAndProject``) summed in a scalar subquery;
    the total is a global sum.
    """
    top_sum = (
        margins.orderBy(F.col("contribution_margin").desc(), F.col("sku").asc())
        .limit(top)
        .agg(F.sum("contribution_margin").cast(MONEY))
        .scalar()
    )
    totals = margins.agg(
        F.coalesce(F.sum("contribution_margin"), _zero()).cast(MONEY).alias("total_margin"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        totals.withColumn("top_margin", top_sum)
        .where(F.col("n") > top)
        .select(
            "top_margin",
            "total_margin",
            (F.lit(100.0) * ratio("top_margin", "total_margin")).alias("concentration_pct"),
        )
    )


def low_margin_bestsellers(margins: DataFrame, quantile: float = 0.7, max_share: float = 0.1) -> DataFrame:
    """SKUs with revenue above the 70th percentile and a margin share under 10%."""
    cutoff = exact_quantiles(margins, "revenue", [quantile]).select("q").scalar()
    return (
        margins.withColumn("revenue_cutoff", cutoff)
        .where((F.col("revenue").cast("double") > F.col("revenue_cutoff")) & (F.col("contribution_margin_pct") < max_share))
        .select("sku", "revenue", "contribution_margin", "contribution_margin_pct", "revenue_cutoff")
    )


def margin_summary(margins: DataFrame) -> DataFrame:
    """One row: SKU counts and net and negative margin totals."""
    cm = F.col("contribution_margin")
    return margins.agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_if(cm > 0).alias("profitable_skus"),
        F.count_if(cm < 0).alias("losing_skus"),
        F.coalesce(F.sum(cm), _zero()).cast(MONEY).alias("total_profit"),
        F.coalesce(F.sum(F.when(cm < 0, cm)), _zero()).cast(MONEY).alias("total_losses"),
    )


def margin_insights(concentration: DataFrame, losers: DataFrame, bestsellers: DataFrame, top: int = 30) -> DataFrame:
    """Up to three margin messages, each only when its input has rows."""
    focus = concentration.select(
        F.lit(1).alias("order"),
        F.lit("focus_opportunity").alias("type"),
        F.lit("profit_concentration").alias("subject"),
        F.lit(top).cast("bigint").alias("count"),
        F.col("concentration_pct").alias("figure"),
        F.lit("Profit is concentrated").alias("title"),
        F.format_string("The top %d SKUs earn %.1f%% of the net margin", F.lit(top), "concentration_pct").alias("description"),
        F.lit("High").alias("impact"),
        F.lit("Protect stock and visibility of the top earners").alias("action"),
    )
    lose = losers.agg(
        F.count(F.lit(1)).alias("count"), F.abs(F.sum("contribution_margin")).cast("double").alias("figure")
    ).where(F.col("count") > 0).select(
        F.lit(2).alias("order"),
        F.lit("warning").alias("type"),
        F.lit("money_losers").alias("subject"),
        "count",
        "figure",
        F.lit("Products losing money").alias("title"),
        F.concat(F.col("count").cast("string"), F.lit(" SKUs lose "), fmt_money("figure"), F.lit(" in total")).alias("description"),
        F.lit("High").alias("impact"),
        F.lit("Reprice, renegotiate costs or discontinue them").alias("action"),
    )
    best = bestsellers.agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 0).select(
        F.lit(3).alias("order"),
        F.lit("warning").alias("type"),
        F.lit("low_margin_bestsellers").alias("subject"),
        "count",
        F.lit(None).cast("double").alias("figure"),
        F.lit("Bestsellers with thin margins").alias("title"),
        F.concat(F.col("count").cast("string"), F.lit(" high-revenue SKUs keep under 10% of revenue")).alias("description"),
        F.lit("Medium").alias("impact"),
        F.lit("Review their prices and costs").alias("action"),
    )
    rows = focus.unionByName(lose).unionByName(best)
    # At most three rows: a window over them is bounded.
    seq = F.row_number().over(Window.orderBy("order")).cast("int")
    return rows.select(seq.alias("seq"), "type", "subject", "count", "figure", "title", "description", "impact", "action")


def category_margin_rollup(margins: DataFrame) -> DataFrame:
    """Margin totals per category text (null category is one group)."""
    cm = F.col("contribution_margin")
    return (
        margins.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("sku_count"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum(cm).cast(MONEY).alias("contribution_margin"),
            F.count_if(cm < 0).alias("losing_skus"),
        )
        .withColumn("margin_pct", ratio("contribution_margin", "revenue"))
    )


def multi_period_margin(
    sales: DataFrame, inventory: DataFrame, products: DataFrame, params: Params, periods=(30, 90, 365)
) -> DataFrame:
    """Contribution margin per SKU for several look-back periods, in one pass.

    Each line is tagged with every period that contains it (at most
    ``len(periods)`` copies) and one ``groupBy(days_back, sku)`` rolls all
    periods up together, instead of scanning the sales once per period.
    """
    longest = params.as_of - timedelta(days=max(periods))
    starts = F.array(
        *[F.struct(F.lit(d).alias("d"), ts_lit(params.as_of - timedelta(days=d)).alias("start")) for d in periods]
    )
    lines = sales.where(F.col("date").between(ts_lit(longest), ts_lit(params.as_of)))
    tagged = lines.select("*", F.explode(starts).alias("_p")).where(F.col("date") >= F.col("_p.start"))
    tagged = tagged.withColumn("days_back", F.col("_p.d").cast("int")).drop("_p")
    rollup = sku_sales_rollup(tagged, keys=("days_back",))
    cm = contribution_margin(rollup, inventory, products, params, keys=("days_back",))
    return cm.select("days_back", "sku", "revenue", "units", "contribution_margin", "contribution_margin_pct")


def margin_trend(sales: DataFrame, inventory: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Contribution margin per SKU and calendar month over the year before ``as_of``.

    ``losing_months`` is the length of the run of losing months that ends with
    the row's month, counting only months with sales; it tells a steady money
    loser from a recent one.  The window holds at most 13 rows per SKU.
    """
    end = ts_lit(params.as_of)
    year = sales.where((F.col("date") >= end - F.make_ym_interval(F.lit(1))) & (F.col("date") < end))
    rollup = sku_sales_rollup(year.withColumn("month", F.trunc("date", "month")), keys=("month",))
    months = contribution_margin(rollup, inventory, products, params, keys=("month",))
    so_far = Window.partitionBy("sku").orderBy("month")
    number = F.row_number().over(so_far)
    last_good = F.max(F.when(F.col("contribution_margin") >= 0, F.col("_number"))).over(so_far)
    return months.withColumn("_number", number).select(
        "sku",
        "month",
        "revenue",
        "units",
        "contribution_margin",
        "contribution_margin_pct",
        (F.col("_number") - F.coalesce(last_good, F.lit(0))).cast("bigint").alias("losing_months"),
    )


def channel_margin(channels: dict[str, DataFrame], inventory: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Contribution margin per sales channel and SKU, with the channel's share of the SKU's revenue.

    ``channels`` names the sales lines of each channel.  Costs come from the
    one stock table, since storefront payloads hold none.
    """
    columns = [f.name for f in SALES.fields]
    tagged = [lines.select(F.lit(name).alias("channel"), *columns) for name, lines in channels.items()]
    rollup = sku_sales_rollup(reduce(DataFrame.unionByName, tagged), keys=("channel",))
    margins = contribution_margin(rollup, inventory, products, params, keys=("channel",))
    total = F.sum("revenue").over(Window.partitionBy("sku"))  # one row per channel
    return margins.select(
        "channel",
        "sku",
        "revenue",
        "units",
        "contribution_margin",
        "contribution_margin_pct",
        ratio("revenue", total).alias("revenue_share"),
    )


LEVELS = ("channel", "month", "department")


def margin_subtotals(channels: dict[str, DataFrame], inventory: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Contribution margin of the year before ``as_of`` for every choice of channel, month and department.

    Lines are first rolled up per channel, month and SKU, and the eight levels
    of subtotals are then counted from those rows in one pass.  ``level`` names
    the columns that a row is about; a department is what stands before the
    first comma of a SKU's category.
    """
    end = ts_lit(params.as_of)
    columns = [f.name for f in SALES.fields]
    tagged = reduce(DataFrame.unionByName, [lines.select(F.lit(name).alias("channel"), *columns) for name, lines in channels.items()])
    year = tagged.where((F.col("date") >= end - F.make_ym_interval(F.lit(1))) & (F.col("date") < end))
    rollup = sku_sales_rollup(year.withColumn("month", F.trunc("date", "month")), keys=("channel", "month"))
    margins = contribution_margin(rollup, inventory, products, params, keys=("channel", "month"))
    chosen = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS]))
    return (
        margins.withColumn("department", F.substring_index("category", ",", 1))
        .cube(*LEVELS)
        .agg(
            chosen.alias("chosen"),
            F.count_distinct("sku").alias("skus"),
            money(F.sum("revenue")).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            money(F.sum("contribution_margin")).alias("contribution_margin"),
        )
        .where("skus > 0")  # without any line there is no total either
        .select(
            F.when(F.size("chosen") == 0, "total").otherwise(F.array_join("chosen", ",")).alias("level"),
            *LEVELS,
            "skus",
            "revenue",
            "units",
            "contribution_margin",
            ratio("contribution_margin", "revenue").alias("contribution_margin_pct"),
        )
    )
