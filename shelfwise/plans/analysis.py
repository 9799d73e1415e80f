"""The full assortment analysis as one graph of lazy DataFrames.

``analyze`` builds every result table in dependency order.  Each table
passes through ``keep`` before later tables use it: the default keeps the
lazy plan (Spark then shares exchanges inside one query), while a run that
writes its results hands in a function that writes the table and reads it
back, so each expensive table (the per-SKU rollup, the pair counts) is
computed once and later stages start from stored data instead of lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwise.operators import bundles, cannibalization, launches, margin, rationalization, reports, velocity
from shelfwise.operators.rollup import sku_sales_rollup
from shelfwise.params import Params
from shelfwise.session import cut_lineage
from shelfwise.sources.flat import Inputs

# Result tables of a full run, in the order they are produced.
RESULT_TABLES = (
    "sku_sales_rollup",
    "sku_metrics",
    "sku_composite_score",
    "zombie_skus",
    "zombie_reasons",
    "discontinuation_impact",
    "discontinuation_actions",
    "contribution_margin",
    "margin_ranking",
    "money_losers",
    "margin_insights",
    "margin_summary",
    "sales_velocity",
    "days_of_supply",
    "slow_movers",
    "slow_inventory_summary",
    "markdown_actions",
    "customer_overlap",
    "cannibalization_pairs",
    "cannibalization_impact",
    "cannibalization_actions",
    "new_products",
    "launch_benchmarks",
    "launch_scores",
    "launch_underperformers",
    "launch_summary",
    "launch_actions",
    "coview_affinity",
    "bundle_opportunities",
    "bundle_potential",
    "bundle_summary",
    "bundle_actions",
    "consolidated_recommendations",
    "traffic_light",
    "sku_recommendations",
)

# What each table is built from (tables only; the five inputs are implied).
DEPS: dict[str, tuple[str, ...]] = {
    "sku_sales_rollup": (),
    "sku_metrics": ("sku_sales_rollup",),
    "score_parts": ("sku_metrics",),
    "sku_composite_score": ("score_parts",),
    "zombie_skus": ("sku_metrics", "score_parts"),
    "zombie_reasons": ("zombie_skus",),
    "discontinuation_impact": ("zombie_skus",),
    "discontinuation_actions": ("zombie_skus", "zombie_reasons", "discontinuation_impact"),
    "contribution_margin": ("sku_sales_rollup",),
    "margin_ranking": ("contribution_margin",),
    "money_losers": ("margin_ranking",),
    "profit_concentration": ("contribution_margin",),
    "low_margin_bestsellers": ("contribution_margin",),
    "margin_insights": ("profit_concentration", "money_losers", "low_margin_bestsellers"),
    "margin_summary": ("contribution_margin",),
    "category_margin_rollup": ("contribution_margin",),
    "sales_velocity": ("sku_sales_rollup",),
    "days_of_supply": ("sales_velocity",),
    "slow_movers": ("days_of_supply",),
    "slow_inventory_summary": ("days_of_supply",),
    "markdown_actions": ("slow_movers",),
    "customer_overlap": (),
    "cannibalization_pairs": ("sku_sales_rollup",),
    "cannibalization_impact": ("cannibalization_pairs",),
    "cannibalization_actions": ("cannibalization_pairs", "cannibalization_impact"),
    "new_products": (),
    "launch_window_sales": (),
    "launch_benchmarks": ("launch_window_sales",),
    "launch_scores": ("new_products", "launch_window_sales", "launch_benchmarks"),
    "launch_underperformers": ("launch_scores",),
    "launch_summary": ("launch_scores",),
    "launch_actions": ("launch_scores", "launch_underperformers"),
    "view_sessions": (),
    "coview_affinity": ("view_sessions",),
    "bundle_opportunities": ("coview_affinity", "sku_sales_rollup"),
    "bundle_potential": ("bundle_opportunities",),
    "bundle_summary": ("bundle_potential",),
    "bundle_actions": ("bundle_potential", "bundle_summary", "bundle_opportunities"),
    "consolidated_recommendations": (
        "discontinuation_actions", "markdown_actions", "cannibalization_actions", "launch_actions", "bundle_actions",
    ),
    "traffic_light": (
        "sku_sales_rollup", "new_products", "zombie_skus", "contribution_margin", "days_of_supply", "launch_scores",
    ),
    "sku_recommendations": ("traffic_light", "consolidated_recommendations"),
    "traffic_light_counts": ("traffic_light",),
    "executive_summary": (
        "discontinuation_impact", "margin_summary", "slow_inventory_summary", "cannibalization_impact",
        "launch_summary", "bundle_summary",
    ),
    "executive_actions": ("consolidated_recommendations",),
    "headline_kpis": ("discontinuation_impact", "margin_summary", "slow_inventory_summary", "bundle_summary"),
    "assortment_review": ("sku_composite_score", "sku_metrics", "zombie_skus"),
    "report_extracts": (
        "margin_ranking", "slow_movers", "cannibalization_pairs", "bundle_opportunities",
        "consolidated_recommendations", "launch_scores",
    ),
    "sku_scorecard": ("traffic_light", "sku_composite_score", "margin_ranking", "days_of_supply", "launch_scores"),
}


def consumers(targets) -> dict[str, int]:
    """How many tables in the dependency closure of ``targets`` read each table."""
    seen: set[str] = set()
    stack = list(targets)
    while stack:
        t = stack.pop()
        if t not in seen:
            seen.add(t)
            stack.extend(DEPS.get(t, ()))
    counts: dict[str, int] = {t: 0 for t in seen}
    for t in seen:
        for d in set(DEPS.get(t, ())):
            counts[d] += 1
    return counts


Keep = Callable[[str, DataFrame], DataFrame]


class ShareAware:
    """Default policy: write out a table only when several tables of the run read it.

    A table read once stays part of its reader's lazy plan (Spark reuses
    identical exchanges inside one query); a table read by two or more
    tables is computed once, stored in the shared folder, and read back.
    """

    def __init__(self):
        self.readers: dict[str, int] = {}
        self.targets: set[str] = set()
        self.stored: set[str] = set()

    def plan_for(self, targets) -> None:
        self.targets |= set(targets)
        self.readers = consumers(self.targets)

    def shared(self, name: str) -> bool:
        return self.readers.get(name, 0) >= 2

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if self.shared(name):
            self.stored.add(name)
            return cut_lineage(df)
        return df


def checkpoint_shared(name: str, df: DataFrame) -> DataFrame:
    """Write out any table that several tables of a full run read."""
    return cut_lineage(df) if consumers(DEPS).get(name, 0) >= 2 else df


class Analysis:
    """Lazily built result tables of one run; each is computed on first access."""

    def __init__(self, inputs: Inputs, params: Params, keep: Keep | None = None):
        self.inputs = inputs
        self.params = params
        self._keep = keep if keep is not None else ShareAware()
        self._tables: dict[str, DataFrame] = {}
        self._depth = 0

    def __getitem__(self, name: str) -> DataFrame:
        if self._depth == 0 and isinstance(self._keep, ShareAware):
            self._replan([name])
        if name not in self._tables:
            build = getattr(self, f"_{name}", None)
            if build is None:
                raise KeyError(name)
            self._depth += 1
            try:
                df = build()
            finally:
                self._depth -= 1
            self._tables[name] = self._keep(name, df)
        return self._tables[name]

    def _replan(self, targets) -> None:
        """Widen the share plan; tables built lazily that are now shared get stored."""
        policy = self._keep
        policy.plan_for(targets)
        for built in list(self._tables):
            if policy.shared(built) and built not in policy.stored:
                policy.stored.add(built)
                self._tables[built] = cut_lineage(self._tables[built])

    def tables(self, names=RESULT_TABLES) -> dict[str, DataFrame]:
        if isinstance(self._keep, ShareAware):
            self._replan(names)
        return {n: self[n] for n in names}

    # Shared rollup -------------------------------------------------------
    def _sku_sales_rollup(self):
        return sku_sales_rollup(self.inputs.sales)

    # Rationalization -----------------------------------------------------
    def _sku_metrics(self):
        i = self.inputs
        return rationalization.sku_metrics(self["sku_sales_rollup"], i.inventory, i.products)

    def _score_parts(self):
        return rationalization._score_parts(self["sku_metrics"], self.params)

    def _sku_composite_score(self):
        return self["score_parts"].select("sku", "revenue_pct", "profit_pct", "units_pct", "composite_score")

    def _zombie_skus(self):
        return rationalization.zombie_skus(self["sku_metrics"], self.params, self["score_parts"])

    def _zombie_reasons(self):
        return rationalization.zombie_reasons(self["zombie_skus"])

    def _discontinuation_impact(self):
        return rationalization.discontinuation_impact(self["zombie_skus"], self.params)

    def _discontinuation_actions(self):
        return rationalization.discontinuation_actions(
            self["zombie_skus"], self["zombie_reasons"], self["discontinuation_impact"], self.params
        )

    # Margin ----------------------------------------------------------------
    def _contribution_margin(self):
        i = self.inputs
        return margin.contribution_margin(self["sku_sales_rollup"], i.inventory, i.products, self.params)

    def _margin_ranking(self):
        return margin.margin_ranking(self["contribution_margin"])

    def _money_losers(self):
        return margin.money_losers(self["margin_ranking"])

    def _profit_concentration(self):
        return margin.profit_concentration(self["contribution_margin"])

    def _low_margin_bestsellers(self):
        return margin.low_margin_bestsellers(self["contribution_margin"])

    def _margin_insights(self):
        return margin.margin_insights(self["profit_concentration"], self["money_losers"], self["low_margin_bestsellers"])

    def _margin_summary(self):
        return margin.margin_summary(self["contribution_margin"])

    def _category_margin_rollup(self):
        return margin.category_margin_rollup(self["contribution_margin"])

    # Slow movers -------------------------------------------------------------
    def _sales_velocity(self):
        i = self.inputs
        return velocity.sales_velocity(i.sales, self["sku_sales_rollup"], i.inventory, i.products)

    def _days_of_supply(self):
        return velocity.days_of_supply(self["sales_velocity"], self.params)

    def _slow_movers(self):
        return velocity.slow_movers(self["days_of_supply"], self.params)

    def _slow_inventory_summary(self):
        return velocity.slow_inventory_summary(self["days_of_supply"], self.params)

    def _markdown_actions(self):
        return velocity.markdown_actions(self["slow_movers"], self.params)

    # Cannibalization ---------------------------------------------------------
    def _customer_overlap(self):
        return cannibalization.customer_overlap(self.inputs.purchases)

    def _wants(self, name: str) -> bool:
        """Whether ``name`` is needed by what this run was asked for."""
        policy = self._keep
        if isinstance(policy, ShareAware):
            return name in policy.readers or name in self._tables
        return True

    def _cannibalization_pairs(self):
        if self._wants("customer_overlap"):
            overlap = self["customer_overlap"]
        else:
            # Only the flagged pairs are needed: count just the pairs that can reach the threshold.
            threshold = self.params.overlap_threshold
            overlap = cannibalization.customer_overlap(self.inputs.purchases, threshold if threshold > 0 else None)
        return cannibalization.cannibalization_pairs(overlap, self["sku_sales_rollup"], self.params)

    def _cannibalization_impact(self):
        return cannibalization.cannibalization_impact(self["cannibalization_pairs"], self.inputs.purchases, self.params)

    def _cannibalization_actions(self):
        return cannibalization.cannibalization_actions(
            self["cannibalization_pairs"], self["cannibalization_impact"], self.inputs.products
        )

    # New products ------------------------------------------------------------
    def _new_products(self):
        return launches.new_products(self.inputs.products, self.params)

    def _launch_window_sales(self):
        return launches.launch_window_sales(self.inputs.sales, self.inputs.products, self.params)

    def _launch_benchmarks(self):
        return launches.launch_benchmarks(self["launch_window_sales"], self.params)

    def _launch_scores(self):
        return launches.launch_scores(
            self["new_products"], self["launch_window_sales"], self["launch_benchmarks"], self.params
        )

    def _launch_underperformers(self):
        return launches.launch_underperformers(self["launch_scores"])

    def _launch_summary(self):
        return launches.launch_summary(self["launch_scores"])

    def _launch_actions(self):
        return launches.launch_actions(self["launch_scores"], self["launch_underperformers"])

    # Bundles -----------------------------------------------------------------
    def _view_sessions(self):
        return bundles.view_sessions(self.inputs.views)

    def _coview_affinity(self):
        return bundles.coview_affinity(self["view_sessions"])

    def _bundle_opportunities(self):
        return bundles.bundle_opportunities(self["coview_affinity"], self["sku_sales_rollup"], self.params)

    def _bundle_potential(self):
        return bundles.bundle_potential(self["bundle_opportunities"], self.params)

    def _bundle_summary(self):
        return bundles.bundle_summary(self["bundle_potential"], self.params)

    def _bundle_actions(self):
        return bundles.bundle_actions(
            self["bundle_potential"], self["bundle_summary"], self["bundle_opportunities"], self.inputs.products
        )

    # Reports -----------------------------------------------------------------
    def _consolidated_recommendations(self):
        feeds = {
            "sku_rationalization": self["discontinuation_actions"],
            "slow_mover_detection": self["markdown_actions"],
            "cannibalization": self["cannibalization_actions"],
            "new_product_scoring": self["launch_actions"],
            "bundle_opportunities": self["bundle_actions"],
        }
        return reports.consolidated_recommendations(feeds)

    def _traffic_light(self):
        return reports.traffic_light(
            self["sku_sales_rollup"],
            self.inputs.inventory,
            self["new_products"],
            self["zombie_skus"],
            self["contribution_margin"],
            self["days_of_supply"],
            self["launch_scores"],
            self.params,
        )

    def _sku_recommendations(self):
        return reports.sku_recommendations(self["traffic_light"], self["consolidated_recommendations"])

    def _traffic_light_counts(self):
        return reports.traffic_light_counts(self["traffic_light"])

    def _executive_summary(self):
        return reports.executive_summary(
            self["discontinuation_impact"],
            self["margin_summary"],
            self["slow_inventory_summary"],
            self["cannibalization_impact"],
            self["launch_summary"],
            self["bundle_summary"],
            self.params,
        )

    def _executive_actions(self):
        return reports.executive_actions(self["consolidated_recommendations"])

    def _headline_kpis(self):
        return reports.headline_kpis(
            self["discontinuation_impact"], self["margin_summary"], self["slow_inventory_summary"], self["bundle_summary"]
        )

    def _assortment_review(self):
        return reports.assortment_review(self["sku_composite_score"], self["sku_metrics"], self["zombie_skus"])

    def _report_extracts(self):
        return reports.report_extracts(
            self["margin_ranking"],
            self["slow_movers"],
            self["cannibalization_pairs"],
            self["bundle_opportunities"],
            self["consolidated_recommendations"],
            self["launch_scores"],
        )

    def _sku_scorecard(self):
        return reports.sku_scorecard(
            self["traffic_light"],
            self.inputs.products,
            self["sku_composite_score"],
            self["margin_ranking"],
            self["days_of_supply"],
            self["launch_scores"],
        )


def analyze(inputs: Inputs, params: Params, keep: Keep | None = None) -> Analysis:
    """All result tables of one run over period-cut, per-SKU-reduced inputs."""
    return Analysis(inputs, params, keep)
