"""An early warning for launches: 90-day revenue foretold from the first month's sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import money_or_zero, ts_lit
from shelfwise.operators.launches import launch_window_history
from shelfwise.params import Params
from shelfwise.session import cut_lineage

HALF, MONTH, QUARTER = 15, 30, 90
#: Days of the quarter's window over days of the month's: the guess without anything to learn from.
STEADY = (QUARTER + 1) / (MONTH + 1)


def fit_outlook(launches: DataFrame) -> tuple[float, float]:
    """Factors of the first month's revenue and of its trend, by weighted least squares.

    Revenue varies more for larger launches, so each is weighted by the
    inverse of its first month.  The trend counts for less than its own
    weight (a ridge of its own size), which keeps it small where few launches
    are known.  Only five sums leave the executors.
    """
    x, trend, y = F.col("level"), F.col("trend"), F.col("revenue_90").cast("double")
    weight = 1 / (F.abs(x) + 1)
    products = {"xx": x * x, "xt": x * trend, "tt": 2 * trend * trend, "xy": x * y, "ty": trend * y}
    sums = launches.agg(*[F.coalesce(F.sum(weight * v), F.lit(0.0)).alias(name) for name, v in products.items()]).first()
    det = sums.xx * sums.tt - sums.xt**2
    if det > 1e-9 * sums.xx * sums.tt:
        return (sums.xy * sums.tt - sums.ty * sums.xt) / det, (sums.ty * sums.xx - sums.xy * sums.xt) / det
    return (sums.xy / sums.xx if sums.xx > 0 else STEADY), 0.0


def launch_outlook(sales: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Launches of the year before ``as_of`` whose first month is over, with their expected 90-day revenue.

    Launches of the year's first half teach the model (``train``), later ones
    whose 90 days are over show its error (``test``), the others are the
    forecast.  A prediction uses the launch's first 31 days alone: their
    revenue, and how much more the second half of them brought than the first.
    """
    end = ts_lit(params.as_of)
    launched = F.col("launch_date")
    year = products.where(launched.between(end - F.make_ym_interval(F.lit(1)), ts_lit(params.as_of - timedelta(days=MONTH + 1))))
    role = (
        F.when(launched < end - F.make_ym_interval(F.lit(0), F.lit(6)), "train")
        .when(launched <= ts_lit(params.as_of - timedelta(days=QUARTER + 1)), "test")
        .otherwise("forecast")
    )
    sold = launch_window_history(sales, year, params.with_(launch_windows=(HALF, MONTH, QUARTER)))
    known = [F.max(F.when(F.col("window") == days, F.col("revenue"))).alias(f"{days}") for days in (HALF, MONTH, QUARTER)]
    windows = sold.groupBy("sku").agg(*known)
    revenue = {days: money_or_zero(F.col(f"`{days}`")) for days in (HALF, MONTH, QUARTER)}
    rows = cut_lineage(
        year.join(windows, "sku", "left").select(
            "sku",
            role.alias("role"),
            revenue[MONTH].alias("revenue_30"),
            F.when(role != "forecast", revenue[QUARTER]).alias("revenue_90"),
            revenue[MONTH].cast("double").alias("level"),
            (revenue[MONTH] - 2 * revenue[HALF]).cast("double").alias("trend"),
        )
    )
    level, trend = fit_outlook(rows.where("role = 'train'"))
    return rows.select("sku", "role", "revenue_30", "revenue_90", (level * F.col("level") + trend * F.col("trend")).alias("predicted_90"))
