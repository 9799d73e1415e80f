"""The five-SKU example: every analysis against values worked out by hand."""

import math

import pytest

from shelfwise.plans.analysis import analyze
from tests.fixtures import golden


@pytest.fixture(scope="module")
def run(spark):
    inputs, params = golden(spark)
    return analyze(inputs, params)


def by_sku(df, col):
    return {r["sku"]: r[col] for r in df.collect()}


def test_composite_scores(run):
    s = by_sku(run["sku_composite_score"], "composite_score")
    assert {k: round(v, 2) for k, v in s.items()} == {"A": 1.0, "B": 0.68, "C": 0.72, "D": 0.32, "E": 0.28}


def test_zombies_and_impact(run):
    z = run["zombie_skus"].collect()
    assert [r.sku for r in z] == ["E"]
    impact = run["discontinuation_impact"].first()
    assert impact.total_zombies == 1 and float(impact.working_capital_freed) == 140


def test_literal_scoring_flags_the_best_seller(spark):
    inputs, params = golden(spark, literal_scoring=True)
    inputs = inputs.with_(inventory=inputs.inventory.where("sku != 'E'"), products=inputs.products.where("sku != 'E'"))
    z = analyze(inputs, params)["zombie_skus"].collect()
    assert [(r.sku, round(r.composite_score, 2)) for r in z] == [("A", 0.25)]


def test_margins_and_ranking(run):
    m = {k: float(v) for k, v in by_sku(run["contribution_margin"], "contribution_margin").items()}
    assert m == {"A": 480, "B": -120, "C": 255, "D": -32}
    ranked = {r.sku: (r.rank, r.margin_tier) for r in run["margin_ranking"].collect()}
    assert ranked == {"A": (1, "top_performer"), "B": (4, "money_loser"), "C": (2, "solid_performer"), "D": (3, "money_loser")}
    summary = run["margin_summary"].first()
    assert float(summary.total_profit) == 583 and float(summary.total_losses) == -152
    assert [r.sku for r in run["money_losers"].orderBy("position").collect()] == ["B", "D"]


def test_supply_and_slow_movers(run):
    supply = {r.sku: (r.days_of_supply, r.inventory_age_category) for r in run["days_of_supply"].collect()}
    assert supply["A"] == (30.0, "normal") and supply["B"] == (270.0, "critical")
    assert supply["C"] == (0.0, "no_sales") and supply["D"] == (450.0, "critical")
    assert math.isinf(supply["E"][0]) and supply["E"][1] == "no_sales"
    slow = {r.sku: (r.position, r.urgency) for r in run["slow_movers"].collect()}
    assert slow == {"E": (1, "critical"), "D": (2, "critical"), "B": (3, "high")}
    s = run["slow_inventory_summary"].first()
    assert s.slow_movers_count == 3 and float(s.total_slow_inventory_value) == 2040


def test_launch_benchmarks_and_scores(run):
    b = {r.window: (r.revenue_p75, r.units_p75) for r in run["launch_benchmarks"].collect()}
    assert b == {30: (387.5, 34.25), 60: (500.0, 27.5), 90: (500.0, 27.5)}
    scores = {k: round(v, 6) for k, v in by_sku(run["launch_scores"], "overall_score").items()}
    assert scores == {"B": 0.49697, "C": 1.0, "D": 0.092986, "E": 0.0}


def test_pairs(run):
    overlap = {(r.sku1, r.sku2): r.overlap_pct for r in run["customer_overlap"].collect()}
    assert overlap == {("A", "B"): 1.0, ("C", "D"): 0.5}
    impact = run["cannibalization_impact"].first()
    assert impact.total_pairs_analyzed == 6 and impact.cannibalization_pairs_count == 1
    assert float(impact.total_revenue_at_risk) == 500 and float(impact.potential_consolidation_savings) == 100
    affinity = {(r.sku1, r.sku2): round(r.correlation, 6) for r in run["coview_affinity"].collect()}
    assert affinity[("A", "C")] == round(5 / 6, 6) and affinity[("B", "D")] == round(2 / 3, 6)
    potential = run["bundle_potential"].collect()
    assert [(r.sku1, r.sku2, float(r.bundle_price), float(r.potential_revenue)) for r in potential] == [("A", "C", 1260.0, 378.0)]


def test_feed_and_status(run):
    feed = run["consolidated_recommendations"].collect()
    prios = [r.priority for r in sorted(feed, key=lambda r: r.position)]
    assert len(feed) == 16
    assert (prios.count("critical"), prios.count("high"), prios.count("medium"), prios.count("low")) == (3, 9, 3, 1)
    assert prios == sorted(prios, key=["critical", "high", "medium", "low"].index)
    status = by_sku(run["traffic_light"], "status")
    assert status == {"A": "green", "B": "yellow", "C": "green", "D": "red", "E": "red"}
    counts = {r.status: r.skus for r in run["traffic_light_counts"].collect()}
    assert counts == {"red": 2, "yellow": 1, "green": 2}
    recs = by_sku(run["sku_recommendations"], "recommendation_positions")
    for sku, positions in recs.items():
        for p in positions:
            assert sku in next(r.skus for r in feed if r.position == p)
