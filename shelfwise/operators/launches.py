"""New-product scoring: early sales of recent launches against launch benchmarks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import empty_skus, fmt_2, ts_lit, whole_days
from shelfwise.functions.ranks import exact_quantiles, with_positions
from shelfwise.params import Params
from shelfwise.schemas import MONEY

PERCENTILES = (0.5, 0.75, 0.9)


def new_products(products: DataFrame, params: Params) -> DataFrame:
    """Products launched on or after ``as_of`` minus the longest launch window.

    Future launches stay in with a negative age; null launches drop out.
    """
    return products.where(F.col("launch_date") >= ts_lit(params.launch_start)).withColumn(
        "days_since_launch", whole_days(ts_lit(params.as_of), F.col("launch_date"))
    )


def launch_window_sales(sales: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Revenue and units per SKU within each launch window (cumulative, w + 1 days) from the period's sales."""
    # No other launch has a window day in the period, so the rest never reaches the join.
    first = params.period_start - timedelta(days=max(params.launch_windows) + 1)
    return _window_sales(sales, products.where(F.col("launch_date") >= ts_lit(first)), params)


def launch_window_history(sales: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """``launch_window_sales`` over all sales up to ``as_of``, however old.

    Launches early in the analysis period or before it are not under-counted.
    """
    return _window_sales(sales.where(F.col("date") <= ts_lit(params.as_of)), products, params)


def _window_sales(sales: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """Sales meet launches by SKU and week, each launch being listed once for
    every week that its windows touch.  The lines of a hot SKU are so spread
    over many tasks, and since the launches are hashed, no task sorts or holds
    lines.  What a task has summed per SKU is all that is shuffled afterwards.
    """
    windows = sorted(params.launch_windows)
    launches = products.where(F.col("launch_date") <= ts_lit(params.as_of)).select("sku", "launch_date")
    last = F.col("launch_date") + F.make_dt_interval(F.lit(windows[-1] + 1))
    weeks = F.explode(F.sequence(_week(F.col("launch_date")), _week(last))).alias("week")
    age = F.col("age")
    sums = [
        F.struct(
            F.lit(w).cast("int").alias("window"),
            F.sum(F.when(age <= w, F.col("revenue"))).cast(MONEY).alias("revenue"),
            F.sum(F.when(age <= w, F.col("units"))).cast("bigint").alias("units"),
            F.count_if(age <= w).alias("lines"),
        )
        for w in windows
    ]
    return (
        sales.where(F.col("sku").isNotNull())
        .select("sku", "date", "revenue", "units", _week(F.col("date")).alias("week"))
        .join(launches.select("*", weeks).hint("shuffle_hash"), ["sku", "week"])
        .withColumn("age", whole_days(F.col("date"), F.col("launch_date")))
        .where(age.between(0, windows[-1]))
        .groupBy("sku")
        .agg(F.array(*sums).alias("sums"))
        .select("sku", F.inline("sums"))
        .where(F.col("lines") > 0)
        .drop("lines")
    )


def _week(time: Column) -> Column:
    """Number of the seven-day block that ``time`` lies in."""
    return F.floor(F.unix_date(time.cast("date")) / 7)


def launch_benchmarks(window_sales: DataFrame, params: Params) -> DataFrame:
    """Per window: exact 50th, 75th and 90th percentiles of launch revenue and units.

    Always one row per configured window; null figures when it has no sales.
    """
    long = window_sales.select(
        "window",
        F.explode(
            F.array(
                F.struct(F.lit("revenue").alias("measure"), F.col("revenue").cast("double").alias("value")),
                F.struct(F.lit("units").alias("measure"), F.col("units").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("window", "m.measure", "m.value")
    q = exact_quantiles(long, "value", PERCENTILES, ["window", "measure"])
    wide = q.groupBy("window").agg(
        *[
            F.max(F.when((F.col("measure") == m) & (F.col("p") == p), F.col("q"))).alias(f"{m}_p{int(round(p * 100))}")
            for m in ("revenue", "units")
            for p in PERCENTILES
        ]
    )
    spark = window_sales.sparkSession
    all_windows = spark.createDataFrame([(int(w),) for w in sorted(params.launch_windows)], "window int")
    return all_windows.join(wide, "window", "left")


def launch_scores(new: DataFrame, window_sales: DataFrame, benchmarks: DataFrame, params: Params) -> DataFrame:
    """Score each new product's window sales against the 75th percentile, capped at 1."""
    windows = sorted(params.launch_windows)
    per = (
        new.select("sku", "product_name", "days_since_launch", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window"))
        .join(window_sales, ["sku", "window"], "left")
        .join(F.broadcast(benchmarks), "window", "left")
    )

    def score(value: str, measure: str) -> F.Column:
        p50, p75 = F.col(f"{measure}_p50"), F.col(f"{measure}_p75")
        v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
        return F.when((p50 > 0) & (p75 > 0), F.least(v / p75, F.lit(1.0))).otherwise(F.lit(0.0))

    per = per.select(
        "sku",
        "product_name",
        "days_since_launch",
        "window",
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        score("revenue", "revenue").alias("revenue_score"),
        score("units", "units").alias("units_score"),
    )
    aggs = []
    for w in windows:
        at = F.col("window") == w
        aggs += [
            F.max(F.when(at, F.col("revenue"))).alias(f"{w}_revenue"),
            F.max(F.when(at, F.col("units"))).alias(f"{w}_units"),
            F.max(F.when(at, F.col("revenue_score"))).alias(f"{w}_revenue_score"),
            F.max(F.when(at, F.col("units_score"))).alias(f"{w}_units_score"),
        ]
    rw, uw = params.launch_weights
    aggs += [F.avg("revenue_score").alias("_rev_mean"), F.avg("units_score").alias("_units_mean")]
    wide = per.groupBy("sku", "product_name", "days_since_launch").agg(*aggs)
    overall = F.lit(rw) * F.col("_rev_mean") + F.lit(uw) * F.col("_units_mean")
    s = F.col("overall_score")
    category = (
        F.when(s.isNull(), "insufficient_data")
        .when(s >= 0.8, "winner")
        .when(s >= 0.6, "solid")
        .when(s >= 0.4, "underperforming")
        .otherwise("poor")
    )
    cols = ["sku", "product_name", "days_since_launch"]
    for w in windows:
        cols += [f"{w}_revenue", f"{w}_units", f"{w}_revenue_score", f"{w}_units_score"]
    return wide.withColumn("overall_score", overall).select(*cols, "overall_score", category.alias("performance_category"))


def launch_underperformers(scores: DataFrame) -> DataFrame:
    """New products labelled underperforming or poor, weakest first."""
    weak = scores.where(F.col("performance_category").isin("underperforming", "poor"))
    return with_positions(weak, [F.col("overall_score").asc(), F.col("sku").asc()], F.col("overall_score")).select(
        "position", "sku", "product_name", "overall_score", "performance_category"
    )


def launch_summary(scores: DataFrame) -> DataFrame:
    """One row of counts; winners count from 0.7 although the label needs 0.8."""
    return scores.agg(
        F.count(F.lit(1)).alias("new_products_count"),
        F.count_if(F.col("performance_category").isin("underperforming", "poor")).alias("underperformers_count"),
        F.count_if(F.col("overall_score") >= 0.7).alias("winners_count"),
    )


def launch_actions(scores: DataFrame, weak: DataFrame) -> DataFrame:
    """Winner and underperformer headlines, then the ten weakest launches."""
    winners = scores.agg(F.count_if(F.col("performance_category") == "winner").alias("n")).where(F.col("n") > 0).select(
        F.lit(1).alias("order"),
        F.lit("success").alias("type"),
        F.lit("low").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Scale up %d winning new products", "n").alias("action"),
        F.lit("Growth from launches that beat their peers").alias("impact"),
        F.lit("Increase stock and promotion of launches scoring 0.8 or more").alias("details"),
    )
    warn = weak.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0).select(
        F.lit(2).alias("order"),
        F.lit("warning").alias("type"),
        F.lit("high").alias("priority"),
        empty_skus().alias("skus"),
        F.format_string("Review %d underperforming new products", "n").alias("action"),
        F.lit("Launch budget at risk").alias("impact"),
        F.lit("These launches sell below the 75th percentile of recent launches").alias("details"),
    )
    named = weak.where(F.col("position") <= 10)
    name = F.coalesce(F.col("product_name"), F.col("sku"))
    top = named.select(
        (F.col("position") + 2).alias("order"),
        F.lit("new_product_action").alias("type"),
        F.when(F.col("overall_score") < 0.3, "high").otherwise("medium").alias("priority"),
        F.array("sku").alias("skus"),
        F.concat(F.lit("Rework launch of "), name, F.lit(" ("), F.col("sku"), F.lit(")")).alias("action"),
        F.concat(F.lit("Launch score "), fmt_2("overall_score")).alias("impact"),
        F.concat(F.lit("Performance: "), F.col("performance_category")).alias("details"),
    )
    rows = winners.unionByName(warn).unionByName(top)
    seq = F.row_number().over(Window.orderBy("order")).cast("int")
    return rows.select(seq.alias("seq"), "type", "priority", "skus", "action", "impact", "details")
