"""Demand forecast per SKU: a damped linear trend over weekly units.

The days-of-supply pace assumes each SKU keeps selling at its average rate
over the observed span.  This forecast instead fits, per SKU, a least
squares line to its weekly units over a history window (weeks without
sales count as zero) and sums the line over the coming horizon, clipped at
zero.  The fit needs only five sums per SKU, so it is one aggregate with a
map-side combine, however many lines a SKU has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import ts_lit, whole_days
from shelfwise.params import Params


def sku_demand_forecast(sales: DataFrame, products: DataFrame, params: Params, history_weeks: int = 26, damping: float = 0.5) -> DataFrame:
    """Units forecast for the next ``days_back`` days per SKU sold in the history window.

    Week t runs -history_weeks+1 .. 0 (0 ends at ``as_of``).  The slope is
    damped by ``damping`` towards the mean level, which guards against
    extrapolating a short burst.  ``pace_units`` is the naive average-rate
    figure for comparison.  A SKU's history starts with the week of its launch
    if that lies in the window, so the weeks before do not count as empty.
    """
    horizon_weeks = params.days_back / 7.0
    start = params.as_of - timedelta(days=7 * history_weeks)
    lines = sales.where(
        F.col("sku").isNotNull() & (F.col("date") > ts_lit(start)) & (F.col("date") <= ts_lit(params.as_of))
    )
    age = whole_days(ts_lit(params.as_of), F.col("date"))
    weekly = lines.groupBy("sku", (-F.floor(age / 7)).cast("int").alias("t")).agg(
        F.sum("units").cast("double").alias("y")
    )
    since = F.floor(whole_days(ts_lit(params.as_of), F.col("launch_date")) / 7) + 1
    weeks = F.when(since.between(1, history_weeks), since).otherwise(history_weeks).cast("double")
    launched = products.select("sku", weeks.alias("n"))
    known = weekly.join(launched, "sku", "left").withColumn("n", F.coalesce("n", F.lit(float(history_weeks))))
    fit = known.where(F.col("t") > -F.col("n")).groupBy("sku", "n").agg(
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"), F.count(F.lit(1)).alias("active_weeks")
    )
    n = F.col("n")
    st = -n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st)).otherwise(0.0)
    level = F.col("sy") / n
    mid_t = st / n
    intercept = level - slope * mid_t
    # Mean of the fitted line over future weeks 1..H is at t = (H + 1) / 2.
    future_mid = (horizon_weeks + 1) / 2.0
    trend_mean = intercept + F.lit(damping) * slope * F.lit(future_mid) + F.lit(1 - damping) * slope * mid_t
    return fit.select(
        "sku",
        F.col("active_weeks").cast("int").alias("active_weeks"),
        level.alias("weekly_mean"),
        slope.alias("weekly_trend"),
        F.lit(params.days_back).cast("int").alias("horizon_days"),
        F.greatest(F.lit(0.0), trend_mean * F.lit(horizon_weeks)).alias("forecast_units"),
        F.greatest(F.lit(0.0), level * F.lit(horizon_weeks)).alias("pace_units"),
    )
