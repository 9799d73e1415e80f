"""Message tables, report extracts, rough benchmarks and groups of linked SKUs, by values worked out by hand."""

from decimal import Decimal

import pytest

from shelfwise.functions.graph import groups_with_revenue
from shelfwise.operators.approx import approx_launch_benchmarks
from shelfwise.operators.margin import margin_insights
from shelfwise.plans.analysis import analyze
from shelfwise.schemas import MONEY
from tests.fixtures import golden


@pytest.fixture(scope="module")
def run(spark):
    inputs, params = golden(spark)
    return analyze(inputs, params)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_margin_messages(run, spark):
    # B loses 120 and D 32; four SKUs are too few for a top thirty.
    assert rows(run["margin_insights"], "seq", "subject", "count", "figure", "description") == [
        (1, "money_losers", 2, 152.0, "2 SKUs lose $152 in total")
    ]
    share = spark.createDataFrame([(81.25,)], "concentration_pct double")
    nobody = spark.createDataFrame([], "contribution_margin decimal(24,7)")
    thin = spark.createDataFrame([("x",), ("y",)], "sku string")
    assert rows(margin_insights(share, nobody, thin), "seq", "subject", "count", "figure", "description") == [
        (1, "profit_concentration", 30, 81.25, "The top 30 SKUs earn 81.3% of the net margin"),
        (2, "low_margin_bestsellers", 2, None, "2 high-revenue SKUs keep under 10% of revenue"),
    ]


TEXTS = {
    "discontinuation_actions": [  # 20 units of E at 7 each
        ([], "Discontinue 1 SKUs in the bottom 20% by composite score", "Frees $140 of working capital"),
        (["E"], "Discontinue SKU E", "Frees $140 of working capital"),
    ],
    "markdown_actions": [  # E 140 and D 100; B has 30 units at 60
        ([], "Mark down 2 SKUs with a year or more of stock", "Releases up to $240 tied up in stock"),
        ([], "Plan markdowns for 1 slow-moving SKUs", "Frees $1,800 of inventory value"),
        (["E"], "Mark down SKU E: no sales in the period", "Inventory value $140"),
        (["D"], "Mark down SKU D: 450 days of supply", "Inventory value $100"),
        (["B"], "Mark down SKU B: 270 days of supply", "Inventory value $1,800"),
    ],
    "launch_actions": [
        ([], "Scale up 1 winning new products", "Growth from launches that beat their peers"),
        ([], "Review 3 underperforming new products", "Launch budget at risk"),
        (["E"], "Rework launch of Product E (E)", "Launch score 0.00"),
        (["D"], "Rework launch of Product D (D)", "Launch score 0.09"),
        (["B"], "Rework launch of Product B (B)", "Launch score 0.50"),
    ],
    "cannibalization_actions": [  # A and B share both buyers; B is the weaker seller with 500
        ([], "Review 1 SKU pairs that share most of their buyers", "$500 of revenue at risk"),
        (["A", "B"], "Consider consolidating Product A and Product B", "100.0% buyer overlap"),
    ],
    "bundle_actions": [  # 10% off 900 + 500, bought in 15% of two sessions
        ([], "Create bundles from 1 frequently co-viewed pairs", "$378 potential revenue"),
        (["A", "C"], "Bundle Product A (A) with Product C (C)", "Co-view correlation 0.83 over 2 sessions"),
    ],
}


@pytest.mark.parametrize("table", TEXTS)
def test_action_texts(run, table):
    assert rows(run[table].orderBy("seq"), "skus", "action", "impact") == TEXTS[table]


def test_executive_actions_are_the_top_of_the_feed(run):
    top = rows(run["executive_actions"].orderBy("position"), "position", "priority", "source_analysis", "seq")
    slow, cuts = "slow_mover_detection", "sku_rationalization"
    assert top == [
        (1, "critical", slow, 1), (2, "critical", slow, 3), (3, "critical", slow, 4),
        (4, "high", cuts, 1), (5, "high", cuts, 2), (6, "high", slow, 2), (7, "high", slow, 5),
        (8, "high", "cannibalization", 1), (9, "high", "cannibalization", 2), (10, "high", "new_product_scoring", 2),
    ]


def test_report_extracts(run):
    found = {}
    for extract, position, sku, sku2 in sorted(rows(run["report_extracts"], "extract", "position", "sku", "sku2"), key=lambda r: r[:2]):
        assert position == len(found.setdefault(extract, [])) + 1
        found[extract].append((sku or "") + (sku2 or ""))
    assert found.pop("recommendations") == ["", "E", "D", "", "E", "", "B", "", "AB", "", "E", "D", "B", "", "AC", ""]
    assert found == {
        "margin_ranking": ["A", "C", "D", "B"], "slow_movers": ["E", "D", "B"], "launch_scores": ["E", "D", "B", "C"],
        "cannibalization_pairs": ["AB"], "bundle_opportunities": ["AC"],
    }


def test_rough_launch_benchmarks_are_values_that_occur(run):
    # Within 30 days C earned 500 with 45 units and D 50 with 2; B follows later with 500 and 10 units.
    got = {r[0]: tuple(r)[1:] for r in approx_launch_benchmarks(run["launch_window_sales"], run.params).collect()}
    later = (500.0, 500.0, 500.0, 10.0, 45.0, 45.0)
    assert got == {30: (50.0, 500.0, 500.0, 2.0, 45.0, 45.0), 60: later, 90: later}


def test_groups_follow_chains_of_pairs(spark):
    chain = [(f"s{i:02}", f"s{i + 1:02}") for i in range(20)]
    hub = [("a", f"x{i}") for i in range(30)]
    pairs = spark.createDataFrame([*chain, *hub, ("p", "q"), ("p", "q")], "sku1 string, sku2 string")
    revenue = spark.createDataFrame([(f"s{i:02}", Decimal(i)) for i in range(21)] + [("p", Decimal(5)), ("alone", Decimal(9))], "sku string, revenue decimal(24,7)")
    got = {r.sku: (r.group_id, r.group_size, float(r.group_revenue)) for r in groups_with_revenue(pairs, revenue, MONEY).collect()}
    expected = {f"s{i:02}": ("s00", 21, 210.0) for i in range(21)}
    expected |= {s: ("a", 31, 0.0) for s in ["a", *(f"x{i}" for i in range(30))]}
    assert got == expected | {"p": ("p", 2, 5.0), "q": ("p", 2, 5.0)}
