"""Plan shape: no Cartesian or nested-loop joins, no Python UDFs, filters reach the scans."""

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from shelfwise import jobs
from shelfwise.operators import outlook
from shelfwise.operators.launches import launch_window_history
from shelfwise.params import Params
from shelfwise.plans.analysis import analyze
from shelfwise.plans.sweep import threshold_sweep
from shelfwise.schemas import PRODUCTS, SALES
from shelfwise.sources import flat

CHECKED = [
    "sku_metrics",
    "zombie_skus",
    "margin_ranking",
    "money_losers",
    "low_margin_bestsellers",
    "profit_concentration",
    "slow_movers",
    "slow_inventory_summary",
    "customer_overlap",
    "cannibalization_impact",
    "coview_affinity",
    "launch_scores",
    "traffic_light",
    "executive_summary",
]


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def analysis(spark, data_root):
    params = jobs.run_params(spark)
    return analyze(flat.period_scan(spark, f"{data_root}/sf0.01", params), params, keep=lambda name, df: df)


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_cartesian_join_or_python(analysis, capsys, name):
    text = plan_text(analysis[name], capsys)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text, f"{name} plan contains {node}"


def test_period_filter_and_pruning_reach_the_scan(analysis, capsys):
    text = plan_text(analysis["sku_sales_rollup"], capsys)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in text
    assert "ReadSchema: struct<sku:string,date:timestamp_ntz,revenue:" in text
    narrow = plan_text(analysis.inputs.sales.select("sku", "units"), capsys)
    assert "ReadSchema: struct<sku:string,date:timestamp_ntz,units:bigint>" in narrow


def test_lines_of_a_hot_launch_are_never_sorted(spark, capsys):
    launch = datetime(2023, 6, 7, 12)
    # One line an hour from the day before the launch until after its longest window.
    times = [launch + timedelta(hours=h) for h in range(-24, 24 * 95)]
    sales = spark.createDataFrame([("hot", t, D(1), 2, D(0), D(0), D(0)) for t in times], SALES)
    products = spark.createDataFrame([("hot", None, None, launch, None), ("unsold", None, None, launch, None)], PRODUCTS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a catalogue too large to broadcast
    try:
        got = launch_window_history(sales, products, Params(datetime(2024, 4, 1)))
        text = plan_text(got, capsys)
        rows = {tuple(r) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text
    assert rows == {("hot", w, D(24 * (w + 1)), 48 * (w + 1)) for w in (30, 60, 90)}


def test_outlook_streams_lines_past_its_launches(spark, capsys, monkeypatch):
    launch = datetime(2023, 11, 1)
    sales = spark.createDataFrame([("hot", launch + timedelta(days=d), D(1), 1, D(0), D(0), D(0)) for d in range(95)], SALES)
    products = spark.createDataFrame([("hot", None, None, launch, None)], PRODUCTS)
    stored = []
    monkeypatch.setattr(outlook, "cut_lineage", lambda df: stored.append(df) or df)
    row = outlook.launch_outlook(sales, products, Params(datetime(2024, 4, 1))).first()
    text = plan_text(stored[0], capsys)
    assert "ShuffledHashJoin" in text
    assert (row.role, row.revenue_30, row.revenue_90) == ("test", D(31), D(91))


def test_sweep_holds_the_default_run(spark, data_root):
    params = jobs.run_params(spark)
    inputs = flat.period_scan(spark, f"{data_root}/sf0.001", params)
    rows = {(r.threshold, r.value): (r.items, r.amount) for r in threshold_sweep(inputs, params).collect()}
    assert len(rows) == 19
    default = analyze(inputs, params)
    for key, name, amount in (
        (("zombie_percentile", 20), "zombie_skus", "working_capital"),
        (("slow_days", 180), "slow_movers", "inventory_value"),
        (("overlap_threshold", 0.85), "cannibalization_pairs", "revenue_at_risk"),
        (("bundle_threshold", 0.7), "bundle_potential", "potential_revenue"),
    ):
        found = [r[amount] or 0 for r in default[name].collect()]
        assert rows[key] == (len(found), sum(found)), key
    assert rows["launch_windows", 90][0] == default["launch_underperformers"].count()
    assert [rows["zombie_percentile", p][0] for p in (5, 10, 20, 30)] == sorted(rows["zombie_percentile", p][0] for p in (5, 10, 20, 30))
