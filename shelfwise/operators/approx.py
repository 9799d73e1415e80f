"""Approximate analyses for very large catalogues: sketches instead of exact sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.pairs import distinct_memberships, item_counts
from shelfwise.operators.launches import PERCENTILES
from shelfwise.params import Params

# MinHash signature: BANDS bands of ROWS hashes.  A pair with Jaccard J
# becomes a candidate with probability 1 - (1 - J^ROWS)^BANDS: about
# 1 - 3e-12 at J = 0.9, 0.9998 at J = 0.75 and 0.0025 at J = 0.1.
BANDS, ROWS = 25, 4


def approx_distinct_buyers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per SKU (relative error about ``rsd``).

    A sketch takes a few bytes for a SKU with few buyers and grows with them,
    so a large catalogue of slow sellers stays small.
    """
    rows = purchases.where(F.col("customer_id").isNotNull() & F.col("sku").isNotNull())
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # the error is 1.04 / sqrt(2 ** lg_k)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id").cast("string"), lg_k))
    return rows.groupBy("sku").agg(F.greatest(estimate, F.lit(1)).cast("bigint").alias("buyers_estimate"))


def approx_launch_benchmarks(window_sales: DataFrame, params: Params, accuracy: int = 10_000) -> DataFrame:
    """Launch benchmarks from ``percentile_approx`` (rank error about 1 / accuracy)."""
    probs = F.array(*[F.lit(p) for p in PERCENTILES])
    q = window_sales.groupBy("window").agg(
        F.percentile_approx(F.col("revenue").cast("double"), probs, accuracy).alias("r"),
        F.percentile_approx(F.col("units").cast("double"), probs, accuracy).alias("u"),
    )
    cols = []
    for i, p in enumerate(PERCENTILES):
        cols.append(F.col("r")[i].alias(f"revenue_p{int(round(p * 100))}"))
    for i, p in enumerate(PERCENTILES):
        cols.append(F.col("u")[i].alias(f"units_p{int(round(p * 100))}"))
    spark = window_sales.sparkSession
    windows = spark.createDataFrame([(int(w),) for w in sorted(params.launch_windows)], "window int")
    return windows.join(q.select("window", *cols), "window", "left")


def minhash_bands(members: DataFrame, basket: str, item: str) -> DataFrame:
    """Per (item, band): a hash of the band's ROWS minimum hashes of the item's baskets.

    Minimums are plain aggregates (combined map-side), so an item with a
    huge basket set costs no single task more than its share of rows.
    """
    mins = members.groupBy(item).agg(*[F.min(F.xxhash64(F.col(basket), F.lit(i))).alias(f"h{i}") for i in range(BANDS * ROWS)])
    bands = [
        F.struct(F.lit(band).alias("band"), F.xxhash64(*[f"h{band * ROWS + row}" for row in range(ROWS)]).alias("bucket"))
        for band in range(BANDS)
    ]
    return mins.select(item, F.inline(F.array(*bands)))


def approx_customer_overlap(purchases: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Highly overlapping SKU pairs found by MinHash locality-sensitive hashing.

    Candidate pairs share at least one band bucket; only candidates are
    verified, by counting their shared buyers exactly, and kept when the
    verified overlap is at least ``min_overlap``.  The estimate is that
    verified Jaccard index.
    """
    members = distinct_memberships(purchases, "customer_id", "sku")
    bands = minhash_bands(members, "customer_id", "sku")
    a = bands.select(F.col("sku").alias("sku1"), "band", "bucket")
    b = bands.select(F.col("sku").alias("sku2"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("sku1") < F.col("sku2")).select("sku1", "sku2").distinct()
    m1 = members.select(F.col("sku").alias("sku1"), "customer_id")
    m2 = members.select(F.col("sku").alias("sku2"), "customer_id")
    shared = (
        candidates.join(m1, "sku1")
        .join(m2, ["sku2", "customer_id"])
        .groupBy("sku1", "sku2")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    n = item_counts(members, "sku", "n")
    j = (
        shared.join(n.select(F.col("sku").alias("sku1"), F.col("n").alias("n1")), "sku1")
        .join(n.select(F.col("sku").alias("sku2"), F.col("n").alias("n2")), "sku2")
        .select("sku1", "sku2", (F.col("c") / (F.col("n1") + F.col("n2") - F.col("c"))).alias("overlap_estimate"))
    )
    return j.where(F.col("overlap_estimate") >= min_overlap)
