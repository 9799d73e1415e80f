"""Whole runs, the export round trip, storefront runs and the approximate analyses."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.approx import approx_customer_overlap, approx_distinct_buyers
from shelfwise.operators.cannibalization import customer_overlap
from shelfwise.operators.forecast import sku_demand_forecast
from shelfwise.params import Params
from shelfwise.plans.analysis import RESULT_TABLES
from shelfwise.plans.run import full_analysis, result_export, write_run
from shelfwise.schemas import SALES
from shelfwise.sources.flat import normalize_table
from tests.fixtures import golden


def test_full_run_writes_every_table_once(spark, scratch):
    inputs, params = golden(spark)
    first = {r.table_name: r.row_count for r in full_analysis(inputs, params, scratch).collect()}
    assert list(first) == list(RESULT_TABLES) or set(first) == set(RESULT_TABLES)
    assert first["consolidated_recommendations"] == 16 and first["zombie_skus"] == 1
    again = {r.table_name: r.row_count for r in full_analysis(inputs, params, scratch).collect()}
    assert again == first


def test_export_round_trip_is_exact(spark, scratch):
    inputs, params = golden(spark)
    analysis, _ = write_run(inputs, params, f"{scratch}/run")
    rows = result_export(analysis, f"{scratch}/export").collect()
    assert len(rows) == len(RESULT_TABLES)
    assert all(r.same for r in rows), [r.table_name for r in rows if not r.same]


def test_storefront_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    manifest = {r.table_name: r for r in jobs.storefront_analysis(spark, folder, "WooCommerce").collect()}
    assert manifest["bundle_summary"].row_count == 1 and manifest["bundle_opportunities"].row_count == 0
    assert manifest["sku_sales_rollup"].source == "woocommerce"
    with pytest.raises(ValueError):
        jobs.storefront_analysis(spark, folder, "amazon")


def test_approximate_overlap_keeps_its_promises(spark, data_root):
    p = jobs.run_params(spark)
    purchases = jobs.flat.period_scan(spark, f"{data_root}/sf0.01", p).purchases
    exact = {(r.sku1, r.sku2): r.overlap_pct for r in customer_overlap(purchases).collect()}
    approx = {(r.sku1, r.sku2): r.overlap_estimate for r in approx_customer_overlap(purchases).collect()}
    assert all(pair in approx for pair, j in exact.items() if j >= 0.9)
    assert all(exact.get(pair, 0) >= 0.75 for pair in approx)
    close = sum(1 for pair, e in approx.items() if abs(e - exact[pair]) <= 0.05)
    assert close >= 0.95 * len(approx)


def test_approximate_distinct_buyers_within_five_percent(spark, data_root):
    p = jobs.run_params(spark)
    purchases = jobs.flat.period_scan(spark, f"{data_root}/sf0.01", p).purchases
    rows = purchases.where(F.col("customer_id").isNotNull() & F.col("sku").isNotNull())
    exact = {r.sku: r.n for r in rows.groupBy("sku").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.sku: r.buyers_estimate for r in approx_distinct_buyers(purchases).collect()}
    assert set(est) == set(exact)
    good = sum(1 for s, n in exact.items() if abs(est[s] - n) <= 0.05 * n)
    assert good >= 0.95 * len(exact) and min(est.values()) > 0


def test_forecast_follows_trend_and_level(spark):
    as_of = datetime(2026, 1, 1)
    rows = []
    for week in range(26):
        day = as_of - timedelta(days=7 * week + 3)
        rows.append(("flat", day, Decimal(10), 10, Decimal(0), Decimal(0), Decimal(0)))
        rows.append(("rising", day, Decimal(10), 2 * (26 - week), Decimal(0), Decimal(0), Decimal(0)))
    sales = normalize_table(spark.createDataFrame(rows, SALES), "sales")
    products = spark.createDataFrame([("flat", None)], "sku string, launch_date timestamp_ntz")
    params = Params(as_of=as_of, days_back=14)
    got = {r.sku: r for r in sku_demand_forecast(sales, products, params, damping=1.0).collect()}
    assert got["flat"].forecast_units == pytest.approx(20.0) and got["flat"].weekly_trend == pytest.approx(0.0)
    # Held-out truth of the rising series: weeks 27 and 28 sell 54 and 56 units.
    assert got["rising"].forecast_units == pytest.approx(110.0)
    assert got["rising"].pace_units < got["rising"].forecast_units


def test_few_buyers_are_estimated_exactly(spark):
    from shelfwise.operators.approx import approx_distinct_buyers

    # Made-up buyers: 40 of each of 300 SKUs.
    rows = spark.range(12_000).selectExpr("concat('b', id) AS customer_id", "concat('s', id % 300) AS sku")
    assert {r.buyers_estimate for r in approx_distinct_buyers(rows).collect()} == {40}
