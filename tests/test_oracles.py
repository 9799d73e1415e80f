"""Each query with reference SQL matches it on the sf0.01 tables, and on a copy with nulls and repeated rows."""

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.oracles import oracle_queries
from tests.compare import assert_same_rows

TABLES = ("order_lines", "stock_levels", "product_catalog", "buyer_lines", "view_log", "shop_payloads", "woo_payloads")

# Query names whose job function has another name.
JOB_NAMES = {
    "normalize_table": "normalize_sales",
    "period_scan": "period_sales",
    "inventory_snapshot": "stock_snapshot",
    "product_dimension": "catalogue_dimension",
    "sku_sales_rollup": "sales_rollup",
    "input_validation": "input_profile",
}

QUERIES = sorted(oracle_queries())



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    df = job(spark, folder)
    expected = duck.execute(oracle_queries()[name])
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == exp_cols
    assert_same_rows(df.collect(), exp_rows, name)
