"""Sources: CSV exports, schema normalization and landed storefront payloads."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.params import Params
from shelfwise.schemas import PAYLOADS, PRODUCTS, SALES
from shelfwise.sources import storefront
from shelfwise.sources.exports import export_inputs, export_rows, read_export, write_export
from shelfwise.sources.flat import FLAT_TABLES, flat_inputs, inventory_snapshot, normalize_table, product_dimension
from tests.compare import assert_same_rows


def test_csv_source_reads_text_and_normalizes(spark, scratch):
    path = f"{scratch}/sales_csv"
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write("sku,date,revenue,units,fees,shipping_cost,returns\n")
        fh.write("A,2025-01-02 03:04:05.123456,10.50,2,0.30,1,0\n")
        fh.write(',2025-01-02 00:00:00.000000,N/A,,x,,\n')  # unquoted empty sku is null; bad numbers are 0
        fh.write('"",not a time,3.0,3.0,,,\n')  # quoted empty sku stays ''
    rows = read_export(spark, path, "sales").collect()
    by = {r.sku: r for r in rows}
    assert set(by) == {"A", None, ""}
    assert by["A"].date == datetime(2025, 1, 2, 3, 4, 5, 123456) and by["A"].revenue == Decimal("10.5000000")
    assert by[None].revenue == 0 and by[None].units == 0 and by[None].fees == 0
    assert by[""].date is None and by[""].units == 3
    assert read_export(spark, f"{scratch}/missing", "sales").count() == 0


def test_exports_keep_every_text(spark, scratch):
    # Made-up names with whatever could break a CSV file, in every column position.
    texts = ["", None, " ", "\t a\t", "a,b", 'say ""hi""', '"', '""', "a\nb", "a\r\nb", "\r", "\n", "\\", '\\"', "a\\,b", "#c", "漢字 😀", "null", "'", 'x"y,\n"z']
    rows = [(t, texts[-i], texts[i // 2], datetime(2025, 1, 1, 0, 0, 0, i + 1) if i % 3 else None, Decimal(i)) for i, t in enumerate(texts)] * 2
    products = spark.createDataFrame(rows, PRODUCTS).repartition(3)
    write_export(products, f"{scratch}/product_catalog.csv")
    inputs = export_inputs(spark, scratch)
    assert_same_rows(inputs.products.collect(), rows)
    assert inputs.sales.count() == inputs.views.count() == 0
    both = export_rows(inputs)
    assert both.count() == len(rows) and {r.table_name for r in both.collect()} == {"product_catalog"}


def test_exports_of_odd_tables_come_back(spark, data_root, scratch):
    stored = flat_inputs(spark, f"{data_root}/odd")
    for kind, table in FLAT_TABLES.items():
        write_export(spark.read.parquet(f"{data_root}/odd/{table}.parquet"), f"{scratch}/{table}.csv")
        assert_same_rows(getattr(export_inputs(spark, scratch), kind).collect(), getattr(stored, kind).collect())


def test_normalize_is_idempotent(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/order_lines.parquet")
    once = normalize_table(raw, "sales")
    twice = normalize_table(once, "sales")
    assert once.schema == twice.schema
    assert once.schema.simpleString() == SALES.simpleString()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dimensions_reduce_to_one_row_per_sku(spark, data_root):
    inv = inventory_snapshot(normalize_table(spark.read.parquet(f"{data_root}/odd/stock_levels.parquet"), "inventory"))
    prod = product_dimension(normalize_table(spark.read.parquet(f"{data_root}/odd/product_catalog.parquet"), "products"))
    for df in (inv, prod):
        assert df.count() == df.select("sku").distinct().count()
        assert df.where(F.col("sku").isNull()).count() == 0


def _payloads(spark, rows):
    return spark.createDataFrame([(datetime(2025, 12, 1, h), feed, p) for h, feed, p in rows], PAYLOADS)


def test_latest_order_version_and_quarantine(spark):
    # Made-up storefront orders for the test.
    v1 = {"id": 1, "created_at": "2025-11-30T23:30:00-02:00", "updated_at": "2025-12-01T00:00:00Z",
          "customer": {"id": 7}, "financial_status": "pending",
          "total_shipping_price_set": {"shop_money": {"amount": "9.00"}},
          "line_items": [{"sku": "A", "price": "10.00", "quantity": 2}, {"sku": "B", "price": "N/A", "quantity": 1}]}
    v2 = dict(v1, updated_at="2025-12-02T00:00:00Z", financial_status="paid",
              line_items=[{"sku": "A", "price": "10.00", "quantity": 3}])
    guest = {"id": 2, "created_at": "2025-12-05T10:00:00Z", "updated_at": "2025-12-05T10:00:00Z", "customer": None,
             "line_items": [{"sku": "C", "price": "1.00", "quantity": 1}]}
    bad_time = {"id": 3, "created_at": "31/02/2025 25:61", "line_items": [{"sku": "D", "price": "1", "quantity": 1}]}
    rows = [
        (1, "orders", json.dumps(v2)),
        (2, "orders", json.dumps(v1)),
        (3, "orders", json.dumps(v2)),
        (4, "orders", json.dumps(guest)),
        (5, "orders", json.dumps(bad_time)),
        (6, "orders", json.dumps(v1)[:40]),
    ]
    payloads = _payloads(spark, rows)
    params = Params(as_of=datetime(2026, 1, 1))
    sales = storefront.sales(payloads, "shopify", params).orderBy("order_id").collect()
    assert [(r.order_id, r.sku, r.units, float(r.revenue), float(r.shipping_cost)) for r in sales] == [
        (1, "A", 3, 30.0, 9.0),
        (2, "C", 1, 1.0, 0.0),
    ]
    assert sales[0].date == datetime(2025, 12, 1, 1, 30)
    assert float(sales[0].fees) == 30 * 0.029 + 0.30
    buyers = {r.customer_id for r in storefront.purchases(payloads, "shopify", params).collect()}
    assert buyers == {"7", "guest_2"}
    q = {(r.reason, r.landed_at.hour) for r in storefront.payload_quarantine(payloads, "shopify").collect()}
    assert q == {("bad_created_at", 5), ("unparseable", 6)}
    current = {r.order_id: (r.status, r.versions) for r in storefront.current_orders(payloads, _payloads(spark, [])).collect()}
    assert current[1] == ("paid", 2)


def test_plugin_catalogue_rows(spark):
    # Made-up plugin products and variations for the test.
    simple = {"id": 10, "sku": "S", "name": "Simple", "date_created": "2025-01-01T00:00:00", "regular_price": "",
              "stock_quantity": None, "categories": [{"name": "Home"}, {"name": "Sale"}], "variations": []}
    parent = {"id": 11, "sku": "P", "name": "Parent", "date_created": "bad", "regular_price": "5",
              "stock_quantity": 1, "categories": [], "variations": [100, 101]}
    var = {"product_id": 11, "id": 100, "sku": "V1", "regular_price": "7.25", "stock_quantity": 4}
    rows = [(1, "products", json.dumps(simple)), (2, "products", json.dumps(parent)), (3, "variations", json.dumps(var)),
            (4, "variations", json.dumps(var))]
    payloads = _payloads(spark, rows)
    inv = {r.sku: (r.quantity_on_hand, float(r.cost_per_unit)) for r in storefront.woo_inventory(payloads).collect()}
    assert inv == {"S": (0, 0.0), "V1": (4, 7.25)}
    prods = {r.sku: (r.product_name, r.category, r.launch_date) for r in storefront.woo_products(payloads).collect()}
    assert prods == {"S": ("Simple", "Home, Sale", datetime(2025, 1, 1)), "V1": ("Parent", "", None)}
