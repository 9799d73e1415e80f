"""Cases at the edge of a definition, with values worked out by hand on made-up rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from shelfwise.functions.ranks import exact_quantiles
from shelfwise.jobs import run_params
from shelfwise.operators.forecast import sku_demand_forecast
from shelfwise.operators.margin import channel_margin, contribution_margin, margin_trend
from shelfwise.operators.rollup import sku_sales_rollup
from shelfwise.params import Params
from shelfwise.plans.run import result_export
from shelfwise.schemas import MONEY, SALES
from shelfwise.sources.flat import normalize_table, product_dimension
from shelfwise.sources.storefront import is_json_object
from tests.fixtures import golden


def test_quantile_position_is_exact(spark):
    values = spark.createDataFrame([(float(i),) for i in range(1, 92)], "v double")
    assert exact_quantiles(values, "v", [0.7]).first().q == 64.0


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a": 1}', True),
        (' {"a": {"b": [1, "}"]}}\n', True),
        ("{}", True),
        ('{"a":1} xx', False),
        ('{"a":1}{"b":2}', False),
        ('{"a":1}, {"b":2}', False),
        ('{"a":1}]', False),
        ('{"a":', False),
        ("[1]", False),
        (None, False),
    ],
)
def test_payload_is_one_json_object(spark, text, valid):
    assert spark.createDataFrame([(text,)], "p string").select(is_json_object(F.col("p")).alias("ok")).first().ok is valid


def test_known_price_comes_before_a_missing_one(spark):
    launch = datetime(2025, 1, 1)
    rows = [("A", "n", "c", launch, None), ("A", "n", "c", launch, Decimal(10)), ("B", "n", "c", launch, None)]
    raw = spark.createDataFrame(rows, "sku string, product_name string, category string, launch_date timestamp_ntz, price decimal(18,2)")
    got = {r.sku: float(r.price) for r in product_dimension(normalize_table(raw, "products")).collect()}
    assert got == {"A": 10.0, "B": 0.0}


def test_forecast_starts_at_the_launch(spark):
    as_of = datetime(2026, 1, 1)
    days = [datetime(2025, 12, d) for d in (12, 19, 26)]
    sales = spark.createDataFrame([(s, d, 7) for s in ("new", "old") for d in days], "sku string, date timestamp_ntz, units long")
    products = spark.createDataFrame([("new", days[0]), ("old", datetime(2020, 1, 1))], "sku string, launch_date timestamp_ntz")
    got = {r.sku: r for r in sku_demand_forecast(sales, products, Params(as_of=as_of, days_back=70)).collect()}
    assert got["new"].weekly_mean == pytest.approx(7) and got["new"].forecast_units == pytest.approx(70)
    assert got["old"].weekly_mean == pytest.approx(21 / 26)


def test_export_tells_null_from_empty_arrays(spark, monkeypatch, scratch):
    monkeypatch.setattr("shelfwise.plans.run.RESULT_TABLES", ["t"])
    table = spark.createDataFrame([(None, "a", None)], "x string, y string, z array<string>")
    changed = spark.createDataFrame([("a", None, [])], table.schema)

    class Run(dict):
        inputs = type("Inputs", (), {"sales": table})

    assert result_export(Run(t=table), f"{scratch}/right").first().same
    # A faulty store: other rows come back than were written.
    changed.write.option("ignoreNullFields", "false").json(f"{scratch}/changed")
    real = DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", lambda self, path: real(self, f"{scratch}/changed"))
    assert not result_export(Run(t=table), f"{scratch}/wrong").first().same


def test_channels_are_separate_and_shares_sum_to_one(spark):
    inputs, params = golden(spark)
    shop = inputs.sales.where("sku = 'A'").limit(1).withColumn("revenue", F.lit(Decimal(100)).cast(MONEY))
    got = channel_margin({"flat": inputs.sales, "shop": shop}, inputs.inventory, inputs.products, params).collect()
    alone = contribution_margin(sku_sales_rollup(inputs.sales), inputs.inventory, inputs.products, params).collect()
    flat = {r.sku: (r.revenue, r.contribution_margin) for r in got if r.channel == "flat"}
    assert flat == {r.sku: (r.revenue, r.contribution_margin) for r in alone}
    assert {(r.channel, r.sku): r.revenue_share for r in got if r.sku in "AB"} == {
        ("flat", "A"): pytest.approx(0.9),
        ("shop", "A"): pytest.approx(0.1),
        ("flat", "B"): 1.0,
    }


def test_losing_months_count_back_to_the_last_good_one(spark):
    earned = {1: -1, 2: 5, 4: -2, 5: -3, 7: 0, 9: -4}  # months without sales don't break a run
    rows = [("A", datetime(2025, month, 3), Decimal(money), 1, Decimal(0), Decimal(0), Decimal(0)) for month, money in earned.items()]
    inputs, params = golden(spark)
    trend = margin_trend(spark.createDataFrame(rows, SALES), inputs.inventory.limit(0), inputs.products, params.with_(as_of=datetime(2026, 1, 1)))
    assert {r.month.month: r.losing_months for r in trend.collect()} == {1: 1, 2: 0, 4: 1, 5: 2, 7: 0, 9: 1}


def test_thresholds_are_session_settings(spark):
    spark.conf.set("spark.shelfwise.slowDays", "120")
    spark.conf.set("spark.shelfwise.launchWindows", "30,60")
    try:
        params = run_params(spark, bundle_threshold=0.5)
    finally:
        spark.conf.unset("spark.shelfwise.slowDays")
        spark.conf.unset("spark.shelfwise.launchWindows")
    assert (params.slow_days, params.launch_windows, params.bundle_threshold) == (120, (30, 60), 0.5)
    assert run_params(spark).slow_days == 180
