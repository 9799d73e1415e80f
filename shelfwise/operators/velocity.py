"""Slow movers: sales pace, days of supply and markdown candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import empty_skus, fmt_2, fmt_money, money_times_count, ratio, whole_days
from shelfwise.functions.ranks import with_positions
from shelfwise.params import Params
from shelfwise.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)
INF = float("inf")


def sales_span_days(sales: DataFrame) -> F.Column:
    """Whole days between the first and last sale of the period, at least 1.

    A scalar subquery: computed once and used as a constant by every row.
    """
    return sales.agg(F.min("date").alias("a"), F.max("date").alias("b")).select(
        F.greatest(F.coalesce(whole_days("b", "a"), F.lit(1)), F.lit(1)).cast("bigint")
    ).scalar()


def sales_velocity(
    sales: DataFrame, rollup: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Units and revenue per day over the observed sales span, and stock turnover.

    The span is one global figure (a scalar subquery over the period's lines).
    SKUs without sales keep a null revenue.
    """
    span = sales_span_days(sales)
    m = (
        rollup.select("sku", "revenue", "units")
        .join(inventory.select("sku", "quantity_on_hand", "cost_per_unit"), "sku", "full")
        .join(products.select("sku", "product_name", "category", "price"), "sku", "left")
        .withColumn("span_days", span)
    )
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    qty = F.coalesce("quantity_on_hand", F.lit(0).cast("bigint"))
    days = F.col("span_days").cast("double")
    return m.select(
        "sku",
        "product_name",
        "category",
        "price",
        "revenue",
        units.alias("units"),
        qty.alias("quantity_on_hand"),
        F.coalesce("cost_per_unit", _zero()).alias("cost_per_unit"),
        "span_days",
        (units.cast("double") / days).alias("units_per_day"),
        (F.col("revenue").cast("double") / days).alias("revenue_per_day"),
        ratio(units, qty).alias("inventory_turnover"),
    )


def days_of_supply(velocity: DataFrame, params: Params) -> DataFrame:
    """Days until stock sells out at the current pace (infinite without sales), with an age class."""
    pace = F.col("units_per_day")
    supply = F.when(pace > 0, F.col("quantity_on_hand").cast("double") / pace).otherwise(F.lit(INF))
    d = F.col("days_of_supply")
    age = (
        F.when((d == F.lit(INF)) | (d == 0), "no_sales")
        .when(d >= params.slow_days, "critical")
        .when(d >= 90, "slow")
        .when(d >= 30, "normal")
        .otherwise("fast")
    )
    return velocity.select(
        "sku",
        "quantity_on_hand",
        "units_per_day",
        supply.alias("days_of_supply"),
        money_times_count("cost_per_unit", "quantity_on_hand").alias("inventory_value"),
    ).withColumn("inventory_age_category", age)


def slow_movers(supply: DataFrame, params: Params) -> DataFrame:
    """SKUs with at least ``slow_days`` of supply, longest first, with markdown urgency."""
    slow = supply.where(F.col("days_of_supply") >= params.slow_days).withColumn(
        "urgency", F.when(F.col("days_of_supply") >= 365, "critical").otherwise("high")
    )
    # Infinite supply sorts first; map it to a large finite lead for bucketing.
    lead = -F.least(F.col("days_of_supply"), F.lit(1e29))
    return with_positions(slow, [F.col("days_of_supply").desc(), F.col("sku").asc()], lead).select(
        "position", "sku", "days_of_supply", "inventory_value", "units_per_day", "urgency"
    )


def slow_inventory_summary(supply: DataFrame, params: Params) -> DataFrame:
    """One row: SKUs analyzed, slow movers and the value of their stock (one aggregate pass)."""
    slow = F.col("days_of_supply") >= params.slow_days
    return supply.agg(
        F.count(F.lit(1)).alias("total_skus_analyzed"),
        F.count_if(slow).alias("slow_movers_count"),
        F.coalesce(F.sum(F.when(slow, F.col("inventory_value"))), _zero()).cast(MONEY).alias("total_slow_inventory_value"),
    ).withColumn("threshold_days", F.lit(params.slow_days).cast("int"))


def markdown_actions(slow: DataFrame, params: Params) -> DataFrame:
    """Urgency headlines, then one action for each of the ten slowest SKUs."""
    by_urgency = slow.groupBy("urgency").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("inventory_value"), _zero()).alias("value")
    )
    urgent = by_urgency.where(F.col("urgency") == "critical").select(
        F.lit(1).alias("order"),
        F.lit("markdown_urgent").alias("type"),
        F.lit("critical").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Mark down %d SKUs with a year or more of stock", "n").alias("action"),
        F.concat(F.lit("Releases up to "), fmt_money("value"), F.lit(" tied up in stock")).alias("impact"),
        F.lit("Clearance pricing or bundling is advised for stock that will not sell within a year").alias("details"),
    )
    high = by_urgency.where(F.col("urgency") == "high").select(
        F.lit(2).alias("order"),
        F.lit("markdown").alias("type"),
        F.lit("high").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Plan markdowns for %d slow-moving SKUs", "n").alias("action"),
        F.concat(F.lit("Frees "), fmt_money("value"), F.lit(" of inventory value")).alias("impact"),
        F.format_string("These SKUs hold more than %d days of supply", F.lit(params.slow_days)).alias("details"),
    )
    supply_text = F.when(
        F.col("days_of_supply") == F.lit(INF), F.lit("no sales in the period")
    ).otherwise(F.concat(F.col("days_of_supply").cast("long").cast("string"), F.lit(" days of supply")))
    top = slow.where(F.col("position") <= 10).select(
        (F.col("position") + 2).alias("order"),
        F.lit("sku_action").alias("type"),
        F.col("urgency").alias("priority"),
        F.array("sku").alias("skus"),
        F.concat(F.lit("Mark down SKU "), F.col("sku"), F.lit(": "), supply_text).alias("action"),
        F.concat(F.lit("Inventory value "), fmt_money("inventory_value")).alias("impact"),
        F.concat(F.lit("Selling "), fmt_2("units_per_day"), F.lit(" units per day")).alias("details"),
    )
    rows = urgent.unionByName(high).unionByName(top)
    return _number(rows)


def _number(rows: DataFrame) -> DataFrame:
    """Renumber at most a dozen rows 1.. by their ``order`` column."""
    from pyspark.sql import Window

    seq = F.row_number().over(Window.orderBy("order")).cast("int")
    return rows.select(seq.alias("seq"), "type", "priority", "skus", "action", "impact", "details")


def reorder_plan(
    velocity: DataFrame, supply: DataFrame, products: DataFrame, zombies: DataFrame, losers: DataFrame, params: Params
) -> DataFrame:
    """Catalogue products worth restocking that sell out within ``params.fast_days``, with units and cost.

    Discontinuation candidates and money losers are left out.  The order
    lifts stock to as many days of supply as the analysis period has; both
    limits are compared in whole numbers, so rounding never moves a SKU.
    """
    needed = F.col("units") * params.days_back
    soon = F.col("quantity_on_hand") * F.col("span_days") < F.col("units") * params.fast_days
    target = F.expr("(_needed + span_days - 1) div span_days")
    return (
        velocity.where((F.col("units") > 0) & soon)
        .join(products.select("sku"), "sku", "left_semi")
        .join(zombies.select("sku"), "sku", "left_anti")
        .join(losers.select("sku"), "sku", "left_anti")
        .join(supply.select("sku", "days_of_supply"), "sku")
        .withColumn("_needed", needed)
        .withColumn("reorder_units", (target - F.col("quantity_on_hand")).cast("bigint"))
        .select(
            "sku",
            "product_name",
            "quantity_on_hand",
            "days_of_supply",
            "reorder_units",
            money_times_count("cost_per_unit", "reorder_units").alias("reorder_cost"),
        )
    )
