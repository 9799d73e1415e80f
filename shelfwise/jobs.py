"""Batch job entry points: each takes a Spark session and a data folder.

A data folder holds the flat inputs (``order_lines``, ``stock_levels``,
``product_catalog``, ``buyer_lines``, ``view_log``) and the landed storefront
payloads (``shop_payloads``, ``woo_payloads``) as Parquet.  Every job reads
what it needs, runs one analysis with the run parameters and returns a lazy
DataFrame (shared intermediate tables are checkpointed on the way).

Run parameters come from the session: ``spark.shelfwise.asOf`` (default
2026-01-01 00:00:00, the close of the reviewed sales year),
``spark.shelfwise.daysBack`` (default 90) and ``spark.shelfwise.source``
(default ``demo``, the flat tables).  ``THRESHOLDS`` lists the settings that
change an analysis threshold.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwise.params import Params
from shelfwise.plans.analysis import Analysis, analyze
from shelfwise.sources.flat import flat_inputs, normalize_table, read_flat
from shelfwise.sources import flat
from shelfwise.operators import margin, quality

DEFAULT_AS_OF = "2026-01-01 00:00:00"


#: Session settings of the analysis thresholds, and the parameter that each one sets.
THRESHOLDS = {
    "spark.shelfwise.zombiePercentile": ("zombie_percentile", int),
    "spark.shelfwise.slowDays": ("slow_days", int),
    "spark.shelfwise.overlapThreshold": ("overlap_threshold", float),
    "spark.shelfwise.bundleThreshold": ("bundle_threshold", float),
    "spark.shelfwise.launchWindows": ("launch_windows", lambda text: tuple(int(days) for days in text.split(","))),
}


def run_params(spark: SparkSession, **overrides) -> Params:
    """Parameters of a run, read from the session configuration."""
    conf = spark.conf
    as_of = datetime.fromisoformat(conf.get("spark.shelfwise.asOf", DEFAULT_AS_OF))
    p = Params(
        as_of=as_of,
        days_back=int(conf.get("spark.shelfwise.daysBack", "90")),
        source=conf.get("spark.shelfwise.source", "demo"),
    )
    given = {name: read(conf.get(key)) for key, (name, read) in THRESHOLDS.items() if conf.get(key, None) is not None}
    return p.with_(**given | overrides)


def _analysis(spark: SparkSession, folder: str, params: Params | None = None) -> Analysis:
    p = params or run_params(spark)
    return analyze(flat.period_scan(spark, folder, p), p)


def _table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _analysis(spark, folder)[name]

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` result table of an analysis of ``folder``."
    return job


# Sources ---------------------------------------------------------------------

def normalize_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines coerced to the fixed sales schema (no period cut)."""
    return normalize_table(spark.read.parquet(f"{folder}/order_lines.parquet"), "sales")


def period_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized order lines of the analysis period (all five inputs are loaded and checked)."""
    return flat.period_scan(spark, folder, run_params(spark)).sales


def stock_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return flat.inventory_snapshot(read_flat(spark, folder, "inventory"))


def catalogue_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return flat.product_dimension(read_flat(spark, folder, "products"))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder)["sku_sales_rollup"]


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blank texts and repeated rows of the five flat inputs exactly as stored.

    The report is also written beside the run's result tables.
    """
    stored = {kind: spark.read.parquet(f"{folder}/{table}.parquet") for kind, table in flat.FLAT_TABLES.items()}
    return _beside_results(spark, folder, "input_validation", quality.input_validation(flat.Inputs(**stored)))


def unmatched_skus(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_skus(flat_inputs(spark, folder))


# Analyses --------------------------------------------------------------------

sku_metrics = _table("sku_metrics")
sku_composite_score = _table("sku_composite_score")
zombie_skus = _table("zombie_skus")
zombie_reasons = _table("zombie_reasons")
discontinuation_impact = _table("discontinuation_impact")
discontinuation_actions = _table("discontinuation_actions")
contribution_margin = _table("contribution_margin")
margin_ranking = _table("margin_ranking")
money_losers = _table("money_losers")
profit_concentration = _table("profit_concentration")
low_margin_bestsellers = _table("low_margin_bestsellers")
margin_insights = _table("margin_insights")
margin_summary = _table("margin_summary")
category_margin_rollup = _table("category_margin_rollup")
sales_velocity = _table("sales_velocity")
days_of_supply = _table("days_of_supply")
slow_movers = _table("slow_movers")
slow_inventory_summary = _table("slow_inventory_summary")
markdown_actions = _table("markdown_actions")
new_products = _table("new_products")
launch_window_sales = _table("launch_window_sales")
launch_benchmarks = _table("launch_benchmarks")
launch_scores = _table("launch_scores")
launch_underperformers = _table("launch_underperformers")
launch_summary = _table("launch_summary")
launch_actions = _table("launch_actions")
customer_overlap = _table("customer_overlap")
cannibalization_pairs = _table("cannibalization_pairs")
cannibalization_impact = _table("cannibalization_impact")
cannibalization_actions = _table("cannibalization_actions")
view_sessions = _table("view_sessions")
coview_affinity = _table("coview_affinity")
bundle_opportunities = _table("bundle_opportunities")
bundle_potential = _table("bundle_potential")
bundle_summary = _table("bundle_summary")
bundle_actions = _table("bundle_actions")
consolidated_recommendations = _table("consolidated_recommendations")
traffic_light = _table("traffic_light")
sku_recommendations = _table("sku_recommendations")
traffic_light_counts = _table("traffic_light_counts")
executive_actions = _table("executive_actions")
headline_kpis = _table("headline_kpis")
assortment_review = _table("assortment_review")
report_extracts = _table("report_extracts")
sku_scorecard = _table("sku_scorecard")


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures; the top of the action feed is delivered beside them in the run folder."""
    analysis = _analysis(spark, folder)
    _beside_results(spark, folder, "executive_actions", analysis["executive_actions"])
    return _beside_results(spark, folder, "executive_summary", analysis["executive_summary"])


def zombie_skus_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Discontinuation candidates with ranks taken from the largest value down."""
    p = run_params(spark, literal_scoring=True)
    return _analysis(spark, folder, p)["zombie_skus"].select(
        "sku", "revenue", "units", "profit", "working_capital", "composite_score", "status"
    )


def multi_period_margin(spark: SparkSession, folder: str, periods=(30, 90, 365)) -> DataFrame:
    """Contribution margin per SKU for several look-back periods side by side."""
    base = run_params(spark)
    raw = flat_inputs(spark, folder)
    inventory = flat.inventory_snapshot(raw.inventory)
    products = flat.product_dimension(raw.products)
    return margin.multi_period_margin(raw.sales, inventory, products, base, periods)


def margin_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin per SKU and month over the sales year."""
    inventory, products = stock_snapshot(spark, folder), catalogue_dimension(spark, folder)
    return margin.margin_trend(read_flat(spark, folder, "sales"), inventory, products, run_params(spark))


def _channels(spark: SparkSession, folder: str, params: Params) -> dict[str, DataFrame]:
    """Sales lines of every channel in the period; unusable payloads go to quarantine."""
    from shelfwise.sources import storefront

    lines = {"demo": flat.period_scan(spark, folder, params).sales}
    for platform in ("shopify", "woocommerce"):
        quarantine(spark, folder, platform)
        lines[platform] = storefront.sales(_payloads(spark, folder, platform), platform, params)
    return lines


def channel_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin per SKU in the flat sales lines and in each storefront."""
    p = run_params(spark)
    return margin.channel_margin(_channels(spark, folder, p), stock_snapshot(spark, folder), catalogue_dimension(spark, folder), p)


def margin_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution margin of the sales year by channel, month and department, with all subtotals."""
    p = run_params(spark, days_back=366)
    return margin.margin_subtotals(_channels(spark, folder, p), stock_snapshot(spark, folder), catalogue_dimension(spark, folder), p)


def launch_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Expected 90-day revenue of the year's launches, from their first month."""
    from shelfwise.operators.outlook import launch_outlook as run

    return run(read_flat(spark, folder, "sales"), catalogue_dimension(spark, folder), run_params(spark))


def launch_switching(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whom each launch took from older products."""
    from shelfwise.operators.switching import launch_switching as run

    return run(read_flat(spark, folder, "purchases"), catalogue_dimension(spark, folder), run_params(spark))


def pair_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Cannibalization and bundle pairs that hold in most of ten rolling periods."""
    from shelfwise.operators.stability import pair_stability as run

    return run(read_flat(spark, folder, "purchases"), read_flat(spark, folder, "views"), run_params(spark))


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose traffic light changed since the period before."""
    from datetime import timedelta

    from shelfwise.operators.changes import status_changes as run

    p = run_params(spark)
    before = p.with_(as_of=p.as_of - timedelta(days=p.days_back))
    raw = flat_inputs(spark, folder)
    lights = [analyze(flat.period_inputs(raw, each), each)["traffic_light"] for each in (p, before)]
    return run(*lights, flat.product_dimension(raw.products), before.as_of)


def larger_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles of three or more products that sessions viewed together."""
    from shelfwise.operators.itemsets import larger_bundles as run

    p = run_params(spark)
    return run(_analysis(spark, folder, p)["view_sessions"], p)


def sku_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that match the catalogue but for case and outer white space; repaired tables are written beside the results."""
    from shelfwise.sources.repair import code_repairs, repaired

    stored = {table: spark.read.parquet(f"{folder}/{table}.parquet") for table in flat.FLAT_TABLES.values()}
    catalogue = stored.pop("product_catalog")
    repairs = _beside_results(spark, folder, "sku_repair", code_repairs(stored, catalogue))
    for name, table in stored.items():
        repaired(table, repairs).write.mode("overwrite").parquet(f"{repaired_dir(spark, folder)}/{name}.parquet")
    return repairs


def repaired_dir(spark: SparkSession, folder: str) -> str:
    """Where ``sku_repair`` writes the tables of a folder with repaired codes."""
    return f"{_runs_dir(spark, folder)}/repaired"


def consolidation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which SKU of each cannibalizing pair to keep and which to drop, every SKU once."""
    from shelfwise.operators.consolidation import consolidation_plan as run

    a = _analysis(spark, folder)
    return run(a["cannibalization_pairs"], a.params)


def cut_plan(spark: SparkSession, folder: str) -> DataFrame:
    """All products to drop, with what takes over, the money and the buyers at stake."""
    from shelfwise.operators import consolidation

    a = _analysis(spark, folder)
    tables = a.tables(("zombie_skus", "cannibalization_pairs", "sku_metrics", "contribution_margin"))
    plan = consolidation.consolidation_plan(tables["cannibalization_pairs"], a.params)
    return consolidation.cut_plan(tables["zombie_skus"], plan, tables["sku_metrics"], tables["contribution_margin"], a.inputs.purchases)


def launch_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Launch-window sales over the full sales history."""
    from shelfwise.operators.launches import launch_window_history as run

    return run(read_flat(spark, folder, "sales"), catalogue_dimension(spark, folder), run_params(spark))


def reorder_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Products worth restocking that will soon sell out."""
    from shelfwise.operators.velocity import reorder_plan as run

    a = _analysis(spark, folder)
    tables = (a[name] for name in ("zombie_skus", "money_losers"))
    return run(a["sales_velocity"], a["days_of_supply"], a.inputs.products, *tables, a.params)


def sessionless_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Co-viewed pairs found without using session ids."""
    from shelfwise.operators.bundles import sessionless_bundles as run

    a = _analysis(spark, folder)
    return run(a.inputs.views, a["sku_sales_rollup"], a.params)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged items and money at several settings of each analysis threshold."""
    from shelfwise.plans.sweep import threshold_sweep as run

    params = run_params(spark)
    return run(flat.period_scan(spark, folder, params), params)


# Storefront payloads -----------------------------------------------------------

def _payloads(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    from shelfwise.sources.storefront import PLATFORMS

    if platform not in PLATFORMS:
        raise ValueError(f"the {platform} source has no landed payloads")
    return spark.read.parquet(f"{folder}/{PLATFORMS[platform]}.parquet")


def shopify_sales(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    quarantine(spark, folder, "shopify")
    return storefront.sales(_payloads(spark, folder, "shopify"), "shopify", run_params(spark))


def shopify_purchases(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.purchases(_payloads(spark, folder, "shopify"), "shopify", run_params(spark))


def shopify_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.shopify_inventory(_payloads(spark, folder, "shopify"))


def shopify_products(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.shopify_products(_payloads(spark, folder, "shopify"))


def woo_sales(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    quarantine(spark, folder, "woocommerce")
    return storefront.sales(_payloads(spark, folder, "woocommerce"), "woocommerce", run_params(spark))


def woo_purchases(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.purchases(_payloads(spark, folder, "woocommerce"), "woocommerce", run_params(spark))


def woo_inventory(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.woo_inventory(_payloads(spark, folder, "woocommerce"))


def woo_products(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.sources import storefront

    return storefront.woo_products(_payloads(spark, folder, "woocommerce"))


def quarantine(spark: SparkSession, folder: str, platform: str) -> DataFrame:
    """Write a storefront's unusable payloads to its quarantine table and return it.

    There is one table for each input folder and platform; a repeated run replaces it.
    """
    from shelfwise.sources import storefront

    found = storefront.payload_quarantine(_payloads(spark, folder, platform), platform)
    path = f"{_runs_dir(spark, folder)}/quarantine/{platform}"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable landed payloads of both storefronts, with the reason."""
    return quarantine(spark, folder, "shopify").unionByName(quarantine(spark, folder, "woocommerce"))


def storefront_inputs(spark: SparkSession, folder: str, params: Params) -> flat.Inputs:
    """The five analysis inputs built from one platform's landed payloads."""
    from shelfwise.schemas import VIEWS
    from shelfwise.sources import storefront

    platform = flat.check_source(params.source)
    payloads = _payloads(spark, folder, platform)
    if platform == "shopify":
        inventory, products = storefront.shopify_inventory(payloads), storefront.shopify_products(payloads)
    else:
        inventory, products = storefront.woo_inventory(payloads), storefront.woo_products(payloads)
    return flat.Inputs(
        sales=storefront.sales(payloads, platform, params).drop("order_id"),
        purchases=storefront.purchases(payloads, platform, params),
        inventory=flat.inventory_snapshot(inventory),
        products=flat.product_dimension(products),
        views=spark.createDataFrame([], VIEWS),
    )


# Whole runs --------------------------------------------------------------------

def _runs_dir(spark: SparkSession, folder: str) -> str:
    """Run folders of one input folder, under the shared folder of the session."""
    import hashlib

    from shelfwise.session import shared_dir

    return f"{shared_dir(spark)}/assortment_runs/{hashlib.sha1(folder.encode()).hexdigest()[:16]}"


def _beside_results(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Write a report table into the folder of the session's run and continue from it."""
    from shelfwise.plans.run import run_folder

    path = f"{run_folder(_runs_dir(spark, folder), run_params(spark))}/reports/{name}"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def full_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Run every analysis over the flat tables, write each result table, return the manifest."""
    from shelfwise.plans import run

    p = run_params(spark)
    return run.full_analysis(flat.period_scan(spark, folder, p), p, _runs_dir(spark, folder))


def marketplace_analysis(spark: SparkSession, exports: str) -> DataFrame:
    """The full run from a marketplace seller's CSV exports in the folder ``exports``.

    Views come without session ids: rows of the same time and visitor count
    stand in for a session.
    """
    from shelfwise.operators.bundles import with_stand_in_sessions
    from shelfwise.plans import run
    from shelfwise.sources.exports import export_inputs

    p = run_params(spark, source="amazon")
    inputs = flat.period_inputs(export_inputs(spark, exports), p)
    return run.full_analysis(inputs.with_(views=with_stand_in_sessions(inputs.views)), p, _runs_dir(spark, exports))


def storefront_analysis(spark: SparkSession, folder: str, platform: str | None = None) -> DataFrame:
    """The full run from one storefront's landed payloads (``spark.shelfwise.platform``)."""
    from shelfwise.plans import run

    name = platform or spark.conf.get("spark.shelfwise.platform", "shopify")
    p = run_params(spark, source=flat.check_source(name))
    quarantine(spark, folder, p.source)
    return run.full_analysis(storefront_inputs(spark, folder, p), p, _runs_dir(spark, folder))


def result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every result table of a run to JSON datasets and check the round trip."""
    from shelfwise.plans import run

    p = run_params(spark)
    analysis, run_dir = run.write_run(flat.period_scan(spark, folder, p), p, _runs_dir(spark, folder))
    return run.result_export(analysis, f"{run_dir}/export")


# Landed orders and streams -------------------------------------------------------

# Bumped whenever a stream's state layout changes, so old checkpoints are not resumed.
STATE_VERSION = 3


def _state_dir(spark: SparkSession, name: str, *sources: str) -> str:
    import hashlib

    from shelfwise.session import shared_dir

    tag = hashlib.sha1("|".join(sources).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{name}/v{STATE_VERSION}-{tag}"


def _glob(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet*"


def landed_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed order version of both storefronts into the current-orders table."""
    from shelfwise.streaming.jobs import run_order_upsert

    shop, woo = _glob(folder, "shop_payloads"), _glob(folder, "woo_payloads")
    return run_order_upsert(spark, shop, woo, _state_dir(spark, "current_orders", shop, woo))


def streaming_order_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales lines of landed orders, maintained by a stream over both payload feeds."""
    from shelfwise.streaming.jobs import run_order_landing, run_quarantine

    shop, woo = _glob(folder, "shop_payloads"), _glob(folder, "woo_payloads")
    run_quarantine(spark, shop, woo, _state_dir(spark, "payload_quarantine", shop, woo))
    return run_order_landing(spark, shop, woo, _state_dir(spark, "order_lines", shop, woo), run_params(spark))


def live_sku_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per SKU over the latest versions of all landed storefront orders, kept by a stream."""
    from shelfwise.streaming.jobs import run_quarantine
    from shelfwise.streaming.live import run_live_sku_sales

    shop, woo = _glob(folder, "shop_payloads"), _glob(folder, "woo_payloads")
    run_quarantine(spark, shop, woo, _state_dir(spark, "payload_quarantine", shop, woo))
    return run_live_sku_sales(spark, shop, woo, _state_dir(spark, "live_sku_sales", shop, woo), run_params(spark))


def streaming_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.streaming.jobs import run_sales_rollup

    src = _glob(folder, "order_lines")
    return run_sales_rollup(spark, src, _state_dir(spark, "sales_rollup", src))


def streaming_daily_sku_sales(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.streaming.jobs import run_daily_sku_sales

    src = _glob(folder, "order_lines")
    return run_daily_sku_sales(spark, src, _state_dir(spark, "daily_sku_sales", src))


def streaming_view_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.streaming.jobs import run_view_sessions

    src = _glob(folder, "view_log")
    return run_view_sessions(spark, src, _state_dir(spark, "view_sessions", src))


# Approximate, graph and statistical analyses -------------------------------------

def approx_customer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.operators.approx import approx_customer_overlap as run

    return run(flat.period_scan(spark, folder, run_params(spark)).purchases)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.operators.approx import approx_distinct_buyers as run

    return run(flat.period_scan(spark, folder, run_params(spark)).purchases)


def approx_launch_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.operators.approx import approx_launch_benchmarks as run

    a = _analysis(spark, folder)
    return run(a["launch_window_sales"], a.params)


def cannibalization_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs linked by chains of cannibalizing pairs, grouped as consolidation candidates."""
    from shelfwise.functions.graph import groups_with_revenue
    from shelfwise.schemas import MONEY

    a = _analysis(spark, folder)
    return groups_with_revenue(a["cannibalization_pairs"], a["sku_sales_rollup"], MONEY)


def bundle_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs linked by chains of strong co-view pairs, grouped into bundle families."""
    from shelfwise.functions.graph import groups_with_revenue
    from shelfwise.schemas import MONEY

    a = _analysis(spark, folder)
    return groups_with_revenue(a["bundle_opportunities"], a["sku_sales_rollup"], MONEY)


def coview_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    from shelfwise.operators.affinity_stats import coview_chi_square as run

    a = _analysis(spark, folder)
    return run(a["coview_affinity"], a["view_sessions"])


def sku_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units forecast per SKU for the coming period from a damped weekly trend."""
    from shelfwise.operators.forecast import sku_demand_forecast as run

    products = flat.product_dimension(read_flat(spark, folder, "products"))
    return run(read_flat(spark, folder, "sales"), products, run_params(spark))
