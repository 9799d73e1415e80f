"""Bundles of several products against brute force, and repaired SKU codes."""

from collections import defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from shelfwise import jobs
from shelfwise.operators.itemsets import larger_bundles
from shelfwise.params import Params
from shelfwise.sources.repair import code_repairs
from tests.compare import assert_same_rows


def bundles_by_hand(baskets):
    """All subsets of all baskets, their sessions, and the rules of the closed ones."""
    holders = defaultdict(set)
    for session, basket in baskets.items():
        for size in range(1, len(basket) + 1):
            for subset in combinations(sorted(basket), size):
                holders[subset].add(session)
    for skus, sessions in holders.items():
        closed = set.intersection(*[baskets[s] for s in sessions]) == set(skus)
        if len(skus) >= 3 and len(sessions) >= 3 and closed:
            for then in skus:
                others = tuple(s for s in skus if s != then)
                confidence = len(sessions) / len(holders[others])
                yield list(others), then, len(sessions), confidence, confidence * len(baskets) / len(holders[(then,)]), confidence >= 0.7


def test_larger_bundles_equal_brute_force(spark):
    # Made-up sessions: random ones, copies of long ones, and one SKU that nearly all have.
    rng = np.random.default_rng(3)
    pool = ["", "a", "B", "é", "漢", "c1", "c2", "d", "z"]
    baskets = {f"s{i}": set(rng.choice(pool, rng.integers(1, 7), replace=False).tolist()) | ({"a"} if i % 10 else set()) for i in range(60)}
    baskets |= {f"long{i}": {f"x{j:02}" for j in range(12)} for i in range(4)}
    rows = [(s, sku) for s, basket in baskets.items() for sku in basket]
    sessions = spark.createDataFrame(rows, "session_id string, sku string").repartition(3)
    got = larger_bundles(sessions, Params(datetime(2024, 1, 1)))
    assert_same_rows(got.collect(), list(bundles_by_hand(baskets)))
    assert larger_bundles(sessions.where("sku = 'none'"), Params(datetime(2024, 1, 1))).count() == 0


def test_larger_bundles_of_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.01"
    baskets = defaultdict(set)
    for row in jobs.view_sessions(spark, folder).collect():
        baskets[row.session_id].add(row.sku)
    assert_same_rows(jobs.larger_bundles(spark, folder).collect(), list(bundles_by_hand(baskets)))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_repaired_tables_have_ambiguous_codes_only(spark, data_root, data):
    folder = f"{data_root}/{data}"
    found = jobs.sku_repair(spark, folder).collect()
    names = ("order_lines", "stock_levels", "buyer_lines", "view_log")
    written = {name: spark.read.parquet(f"{jobs.repaired_dir(spark, folder)}/{name}.parquet") for name in names}
    again = code_repairs(written, spark.read.parquet(f"{folder}/product_catalog.parquet"))
    assert_same_rows(again.collect(), [r for r in found if r.catalogue_sku is None])
    assert len(found) > 0
    for name, table in written.items():
        stored = spark.read.parquet(f"{folder}/{name}.parquet")
        others = [c for c in stored.columns if c != "sku"]
        assert table.columns == stored.columns and table.count() == stored.count()
        assert table.select(others).exceptAll(stored.select(others)).count() == 0
