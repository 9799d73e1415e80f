"""Forecasts, changes and plans: hand-worked cases, plain versions and the laws they keep."""

from datetime import datetime, timedelta
from decimal import Decimal as D

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.changes import status_changes
from shelfwise.operators.consolidation import consolidation_plan
from shelfwise.operators.outlook import STEADY, launch_outlook
from shelfwise.oracles import oracle_queries
from shelfwise.params import Params
from shelfwise.schemas import PRODUCTS, SALES
from tests.compare import assert_same_rows


def test_outlook_beats_the_median(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.launch_outlook(spark, folder).toPandas()
    history = jobs.launch_window_history(spark, folder).toPandas().pivot(index="sku", columns="window", values="revenue")
    for row in rows.itertuples():
        known = history.loc[row.sku].fillna(0) if row.sku in history.index else {30: 0, 90: 0}
        assert row.revenue_30 == known[30] and (row.revenue_90 == known[90] or row.role == "forecast")
    assert np.isfinite(rows.predicted_90).all() and set(rows.role) == {"train", "test", "forecast"}
    test, train = (rows[rows.role == role] for role in ("test", "train"))
    error = lambda guess: (test.revenue_90.astype(float) - guess).abs().mean()
    assert error(test.predicted_90) < 0.5 * error(train.revenue_90.astype(float).median())


def test_outlook_with_nothing_to_learn_from(spark):
    launched = [("new", datetime(2023, 11, 1)), ("old", datetime(2023, 4, 1)), ("late", datetime(2024, 3, 30)), ("?", None)]
    products = spark.createDataFrame([(s, None, None, d, None) for s, d in launched], PRODUCTS)
    sales = spark.createDataFrame([("new", datetime(2023, 11, 1), D(10), 1, D(0), D(0), D(0))], SALES)
    got = {r.sku: (r.role, r.revenue_90, r.predicted_90) for r in launch_outlook(sales, products, Params(datetime(2024, 4, 1))).collect()}
    assert got == {"new": ("test", D(10), pytest.approx(10 * STEADY)), "old": ("train", D(0), 0.0)}


def test_each_kind_of_status_change(spark):
    schema = "sku string, status string, issues array<string>"
    now = [("same", "red", ["a"]), ("worse", "red", ["b", "a"]), ("better", "green", []), ("new", "green", []), ("launched", "yellow", ["c"])]
    before = [("same", "red", ["b"]), ("worse", "yellow", ["a"]), ("better", "red", ["a", "b"]), ("gone", "red", ["a"]), ("launched", "yellow", ["c"])]
    products = spark.createDataFrame([("launched", None, None, datetime(2024, 2, 2), None), ("worse", None, None, datetime(2024, 1, 1), None)], PRODUCTS)
    got = status_changes(spark.createDataFrame(now, schema), spark.createDataFrame(before, schema), products, datetime(2024, 1, 1))
    assert {r.sku: tuple(r)[1:] for r in got.collect()} == {
        "worse": ("yellow", "red", ["b"], []),
        "better": ("red", "green", [], ["a", "b"]),
        "new": (None, "green", [], []),
        "gone": ("red", None, [], ["a"]),
        "launched": (None, "yellow", ["c"], []),
    }


def test_status_changes_compare_two_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for table in ("order_lines", "stock_levels", "product_catalog", "buyer_lines", "view_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    sql = oracle_queries()["traffic_light"]
    day = lambda date, days: (datetime.fromisoformat(date) - timedelta(days=days)).isoformat(sep=" ")
    lights = {r[0]: (r[1], r[2]) for r in con.execute(sql).fetchall()}
    shifted = sql.replace("2025-10-03 00:00:00", "@").replace("2026-01-01 00:00:00", "2025-10-03 00:00:00").replace("@", day("2025-10-03", 90))
    launched = dict(con.execute(f"SELECT sku, launch_date FROM ({oracle_queries()['product_dimension']})").fetchall())
    before = {r[0]: (r[1], r[2]) for r in con.execute(shifted).fetchall() if not (launched.get(r[0]) and launched[r[0]] > datetime(2025, 10, 3))}
    none = (None, [])
    want = []
    for sku in lights.keys() | before.keys():
        (new, issues), (old, past) = lights.get(sku, none), before.get(sku, none)
        if new != old:
            want.append((sku, old, new, [i for i in issues if i not in past], [i for i in past if i not in issues]))
    assert_same_rows(jobs.status_changes(spark, folder).collect(), want)


def greedy(pairs):
    used, plan = set(), set()
    for p in sorted(pairs, key=lambda p: (-p.revenue_at_risk, p.position)):
        if not used & {p.stronger_sku, p.weaker_sku}:
            used |= {p.stronger_sku, p.weaker_sku}
            plan.add((p.stronger_sku, p.weaker_sku, p.overlap_pct, p.revenue_at_risk, p.revenue_at_risk * D("0.2")))
    return plan


@pytest.mark.parametrize("one_task", [0, 20, 10_000])
def test_consolidation_equals_a_plain_greedy_version(spark, one_task):
    rng = np.random.default_rng(2)
    # Chains, stars and ties: SKUs of a small pool, few different amounts, some zero or negative.
    pairs = {tuple(sorted(rng.choice(60, 2, replace=False).tolist())) for _ in range(150)}
    rows = [(i + 1, f"s{a}", f"s{b}", 0.9, D(int(rng.integers(-1, 6)))) for i, (a, b) in enumerate(sorted(pairs))]
    df = spark.createDataFrame(rows, "position int, stronger_sku string, weaker_sku string, overlap_pct double, revenue_at_risk decimal(24,7)")
    plan = consolidation_plan(df, Params(datetime(2024, 1, 1)), one_task).collect()
    assert {tuple(r) for r in plan} == greedy(df.collect()) and len(plan) > 15
    assert consolidation_plan(df.where("false"), Params(datetime(2024, 1, 1)), one_task).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_plans_of_a_folder(spark, data_root, data):
    folder = f"{data_root}/{data}"
    plan = {tuple(r) for r in jobs.consolidation_plan(spark, folder).collect()}
    assert plan == greedy(jobs.cannibalization_pairs(spark, folder).collect())
    zombies = {r.sku for r in jobs.zombie_skus(spark, folder).collect()}
    heirs = {drop: keep for keep, drop, *_ in plan if keep not in zombies}
    listed = zombies | set(heirs)
    capital = {r.sku: r.working_capital for r in jobs.sku_metrics(spark, folder).collect()}
    margins = {r.sku: (r.revenue, r.contribution_margin) for r in jobs.contribution_margin(spark, folder).collect()}
    bought = {}
    for r in jobs.flat.period_scan(spark, folder, jobs.run_params(spark)).purchases.where("customer_id IS NOT NULL AND sku IS NOT NULL").collect():
        bought.setdefault(r.customer_id, set()).add(r.sku)
    want = []
    for sku in listed:
        buyers = [own for own in bought.values() if sku in own]
        money = (capital.get(sku, 0), *margins.get(sku, (0, 0)))
        want.append((sku, "zombie" if sku in zombies else "consolidated", heirs.get(sku), *map(D, money), len(buyers), sum(own <= listed for own in buyers)))
    assert_same_rows(jobs.cut_plan(spark, folder).collect(), want)


def test_margin_subtotals_add_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.margin_subtotals(spark, folder).cache()
    sums = rows.groupBy("level").agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "contribution_margin")]).collect()
    assert len(sums) == 8 and len({tuple(r)[1:] for r in sums}) == 1
    # The flat channel's months are those of the yearly trend.
    trend = jobs.margin_trend(spark, folder).groupBy("month").agg(F.count("sku"), F.sum("revenue"), F.sum("units"), F.sum("contribution_margin"))
    flat = rows.where("level = 'channel,month' AND channel = 'demo'").select("month", "skus", "revenue", "units", "contribution_margin")
    assert_same_rows(flat.collect(), trend.collect())
    names = rows.where("level = 'department'").select("department").collect()
    assert len(names) == len({r.department for r in names}) and not any("," in (r.department or "") for r in names)


def test_quarantine_is_one_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = jobs.quarantine(spark, folder, "shopify").count()
    second = jobs.quarantine(spark, folder, "shopify")
    assert second.count() == first > 0
    path = second.inputFiles()[0].rsplit("/", 1)[0]
    assert spark.read.parquet(path).count() == first
