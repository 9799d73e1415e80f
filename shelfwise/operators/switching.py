"""Customers who went over from older products to a new launch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import ts_lit
from shelfwise.params import Params


def launch_switching(purchases: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Per launch and older SKU: buyers of the older one who took up the launch, and who then left the older one.

    A buyer bought the older SKU in the longest launch window before the
    launch, and the new one in that window after it; they switched if they
    did not buy the older one after it.  Only launches whose window is over
    count.  ``purchases`` comes uncut.
    """
    days = max(params.launch_windows)
    window = F.make_dt_interval(F.lit(days))
    known = F.col("sku").isNotNull() & F.col("purchase_date").isNotNull() & (F.col("customer_id") != "")
    bought = purchases.where(known).select("customer_id", "sku", "purchase_date").distinct()
    launches = products.where(F.col("launch_date") <= ts_lit(params.as_of - timedelta(days=days))).select(F.col("sku").alias("new_sku"), "launch_date")
    date, launch = F.col("purchase_date"), F.col("launch_date")
    adopters = (
        bought.join(launches, F.col("sku") == F.col("new_sku"))
        .where(date.between(launch, launch + window))
        .select("customer_id", "new_sku", "launch_date")
        .distinct()
    )
    others = (
        adopters.join(bought, "customer_id")
        .where((F.col("sku") != F.col("new_sku")) & date.between(launch - window, launch + window))
        .groupBy("new_sku", "customer_id", F.col("sku").alias("old_sku"))
        .agg(F.bool_or(date < launch).alias("before"), F.bool_or(date >= launch).alias("after"))
        .where("before")
    )
    pairs = others.groupBy("new_sku", "old_sku").agg(F.count(F.lit(1)).alias("shared_buyers"), F.count_if(~F.col("after")).alias("switched_buyers"))
    return pairs.withColumn("switch_rate", F.col("switched_buyers") / F.col("shared_buyers"))
