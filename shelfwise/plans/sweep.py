"""How many items each analysis flags at several settings of its threshold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import bundles, rationalization
from shelfwise.params import Params
from shelfwise.plans.analysis import analyze
from shelfwise.schemas import MONEY
from shelfwise.sources.flat import Inputs

ZOMBIE_PERCENTILES = (5, 10, 20, 30)
SLOW_DAYS = (90, 120, 180, 365)
OVERLAPS = (0.5, 0.7, 0.85, 0.95)
BUNDLE_CORRELATIONS = (0.5, 0.6, 0.7, 0.9)
LAUNCH_WINDOWS = (30, 60, 90)


def _row(threshold: str, value: float, flagged: DataFrame, amount: str) -> DataFrame:
    return flagged.agg(
        F.lit(threshold).alias("threshold"),
        F.lit(float(value)).alias("value"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("amount"),
    )


def threshold_sweep(inputs: Inputs, params: Params) -> DataFrame:
    """Flagged items and the money involved, one row per threshold and value.

    Only one threshold differs from ``params`` in each row.  Overlaps, bundles
    and days of supply are computed once at their loosest setting and then
    filtered; a launch window setting covers the windows up to that value.
    """
    run = analyze(inputs, params.with_(overlap_threshold=min(OVERLAPS), bundle_threshold=min(BUNDLE_CORRELATIONS)))
    tables = run.tables(
        ["sku_metrics", "score_parts", "days_of_supply", "cannibalization_pairs", "bundle_opportunities"]
    )
    rows = []
    for percentile in ZOMBIE_PERCENTILES:
        changed = params.with_(zombie_percentile=percentile)
        zombies = rationalization.zombie_skus(tables["sku_metrics"], changed, tables["score_parts"])
        rows.append(_row("zombie_percentile", percentile, zombies, "working_capital"))
    for days in SLOW_DAYS:
        rows.append(_row("slow_days", days, tables["days_of_supply"].where(F.col("days_of_supply") >= days), "inventory_value"))
    for overlap in OVERLAPS:
        pairs = tables["cannibalization_pairs"].where(F.col("overlap_pct") >= overlap)
        rows.append(_row("overlap_threshold", overlap, pairs, "revenue_at_risk"))
    for correlation in BUNDLE_CORRELATIONS:
        strong = tables["bundle_opportunities"].where(F.col("correlation") >= correlation)
        rows.append(_row("bundle_threshold", correlation, bundles.bundle_potential(strong, params), "potential_revenue"))
    for window in LAUNCH_WINDOWS:
        windows = tuple(days for days in LAUNCH_WINDOWS if days <= window)
        scores = analyze(inputs, params.with_(launch_windows=windows))["launch_scores"]
        weak = scores.where(F.col("performance_category").isin("underperforming", "poor"))
        rows.append(_row("launch_windows", window, weak, f"{window}_revenue"))
    return reduce(DataFrame.unionByName, rows)
