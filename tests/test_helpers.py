"""Scalable helpers against brute-force versions on small made-up rows."""

import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions import graph
from shelfwise.functions.graph import connected_components
from shelfwise.functions.pairs import pair_counts
from shelfwise.functions.ranks import exact_quantiles, with_positions, with_ranks


@pytest.fixture(scope="module")
def values():
    rng = random.Random(7)
    pool = [0.0, 0.0, 0.0, -5.5, 1e-15, 3.0, 3.0, 3.0, 1e6, -1e6, 2.5, 17.0]
    rows = [(g, rng.choice(pool) if rng.random() < 0.5 else round(rng.uniform(-1000, 1000), 2)) for g in "ab" for _ in range(150)]
    rows.append(("a", None))
    return rows


def test_ranks_match_brute_force(spark, values):
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: (r.t, r.below, r.n) for r in with_ranks(df, "v", ["g"]).collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        vs = [x for _, gg, x in rows if gg == g and x is not None]
        want = (None, None, None) if v is None else (vs.count(v), sum(1 for x in vs if x < v), len(vs))
        assert got[i] == want


def test_rows_of_one_common_value_are_spread(spark, request):
    for key, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")):
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        request.addfinalizer(partial(spark.conf.set, key, before))
    df = spark.range(6000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).cast("double").alias("v"))
    got = with_ranks(df, "v").withColumn("task", F.spark_partition_id()).toPandas()
    common, others = got[got.v == 0], got[got.v > 0]
    assert len(common) == 3000 and set(zip(common.t, common.below, common.n)) == {(3000, 0, 6000)}
    assert len(others) == 3000 and (others.below == others.v).all() and (others.t == 1).all()
    assert common.task.value_counts().max() < 1000


def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame(values, "g string, v double")
    probs = [0.0, 0.2, 0.5, 0.7, 0.75, 0.9, 1.0]
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in "ab":
        vs = [v for gg, v in values if gg == g and v is not None]
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vs, p)), rel=1e-12, abs=1e-9)


def test_positions_match_sorted_order(spark, values):
    rows = [(i, g, v) for i, (g, v) in enumerate(values) if v is not None]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: r.position for r in with_positions(df, [F.col("v").desc(), F.col("id")], -F.col("v"), ["g"]).collect()}
    for g in "ab":
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_global_positions_split_a_hot_tie(spark):
    rng = random.Random(9)
    # A third of the rows share one sort value; the rest are spread.
    rows = [(i, 1.0 if i % 3 == 0 else round(rng.uniform(0, 5), 1)) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    got = {r.id: r.position for r in with_positions(df, [F.col("v").desc(), F.col("id")], -F.col("v")).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [got[r[0]] for r in ordered] == list(range(1, len(rows) + 1))


def test_salted_pair_counts_match_brute_force(spark):
    rng = random.Random(3)
    members = {(f"b{rng.randint(0, 30)}", f"i{rng.randint(0, 25)}") for _ in range(300)}
    # One very large basket, split into salt classes by the tiny block size.
    members |= {("big", f"i{i}") for i in range(40)}
    df = spark.createDataFrame(sorted(members), "basket string, item string")
    got = {(r.item1, r.item2): r.shared for r in pair_counts(df, "basket", "item", block=4).collect()}
    by_basket = defaultdict(set)
    for b, i in members:
        by_basket[b].add(i)
    want = defaultdict(int)
    for items in by_basket.values():
        for x in items:
            for y in items:
                if x < y:
                    want[(x, y)] += 1
    assert got == dict(want)


def test_size_pruned_pairs_keep_every_pair_above_the_threshold(spark):
    rng = random.Random(5)
    members = sorted({(f"c{rng.randint(0, 40)}", f"s{rng.randint(0, 15)}") for _ in range(220)})
    df = spark.createDataFrame(members, "basket string, item string")
    full = {(r.item1, r.item2): r.shared for r in pair_counts(df, "basket", "item").collect()}
    pruned = {(r.item1, r.item2): r.shared for r in pair_counts(df, "basket", "item", min_size_ratio=0.5).collect()}
    sizes = defaultdict(int)
    for _, i in members:
        sizes[i] += 1
    for pair, c in full.items():
        jaccard = c / (sizes[pair[0]] + sizes[pair[1]] - c)
        if jaccard >= 0.5:
            assert pruned.get(pair) == c
    assert set(pruned) <= set(full) and all(pruned[p] == full[p] for p in pruned)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randint(0, 60):02d}", f"n{rng.randint(0, 60):02d}") for _ in range(45)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(set)
    for n in {x for e in edges for x in e}:
        comps[find(n)].add(n)
    want = {n: min(c) for c in comps.values() for n in c}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_shuffled_chain_is_one_component(spark):
    names = list(range(1000))
    random.Random(4).shuffle(names)
    df = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "src int, dst int")
    got = connected_components(df).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}


def test_self_links_and_null_ends(spark):
    df = spark.createDataFrame([(5, 5), (7, 6), (7, 7), (None, 3), (4, None)], "src int, dst int")
    assert {r.node: r.component for r in connected_components(df).collect()} == {5: 5, 7: 6, 6: 6}


def test_components_with_few_hubs_among_many_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_SHARE", 6)
    star = [(500, i) for i in range(600, 700)] + [(499, 650)]
    chain = [(i, i + 1) for i in range(1000, 1030)]
    df = spark.createDataFrame(star + chain + star[:5], "src long, dst long")
    want = {n: 499 for n in (499, 500, *range(600, 700))} | {n: 1000 for n in range(1000, 1031)}
    assert {r.node: r.component for r in connected_components(df).collect()} == want
