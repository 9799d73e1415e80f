"""Bundles of three or more products: closed sets of SKUs that whole sessions share.

A set is closed if no further SKU is in all of its sessions; smaller sets with
the same sessions say nothing new, and there can be exponentially many.  Closed
sets are found by extending others (Uno, Asai, Uchida and Arimura, "LCM: An
Efficient Algorithm for Enumerating Frequent Closed Item Sets", 2003): add one
SKU, then all that its sessions have in common.  An extension counts only if
that brought no SKU that sorts before the added one, so each closed set comes
from a single other one, and none is found twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.params import Params
from shelfwise.session import cut_lineage

LEAST_SESSIONS = 3


def closed_sets(sessions: DataFrame, least: int = LEAST_SESSIONS) -> DataFrame:
    """(skus, sessions) of every closed set of SKUs that at least ``least`` sessions viewed in full.

    ``sessions`` has distinct (session_id, sku) rows.  Every round extends all
    sets of the round before, so there are no more rounds than a shared set has SKUs.
    """
    views = cut_lineage(sessions)
    none = F.array().cast("array<string>")
    # The first extensions start from the empty set, which every session holds.
    grown = views.select(none.alias("skus"), F.col("sku").alias("added"), "session_id")
    found = []
    while True:
        enough = grown.groupBy("skus", "added").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= least)
        holders = cut_lineage(grown.join(enough, ["skus", "added"]))
        common = (
            holders.join(views, "session_id")
            .groupBy("skus", "added", "sessions", "sku")
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n = sessions")
            .groupBy("skus", "added", "sessions")
            .agg(F.array_sort(F.collect_list("sku")).alias("closed"))
        )
        before = F.filter("closed", lambda sku: (sku < F.col("added")) & ~F.array_contains("skus", sku))
        new = cut_lineage(common.where(F.size(before) == 0))
        if new.isEmpty():
            break
        found.append(new.select(F.col("closed").alias("skus"), "sessions"))
        grown = (
            holders.join(new, ["skus", "added", "sessions"])
            .join(views, "session_id")
            .where((F.col("sku") > F.col("added")) & ~F.array_contains("closed", F.col("sku")))
            .select(F.col("closed").alias("skus"), F.col("sku").alias("added"), "session_id")
        )
    return reduce(DataFrame.unionByName, found) if found else new.select(F.col("closed").alias("skus"), "sessions")


def larger_bundles(sessions: DataFrame, params: Params) -> DataFrame:
    """Closed sets of three or more SKUs, with how surely the others lead to each member.

    ``confidence`` is the share of the sessions with ``if_skus`` that viewed
    ``then_sku`` too, and ``lift`` that share over the SKU's share of all sessions.
    """
    sets = cut_lineage(closed_sets(sessions))
    counts = sessions.groupBy("sku").agg(F.count(F.lit(1)).alias("viewed"))
    total = sessions.agg(F.count_distinct("session_id")).scalar()
    members = (
        sets.where(F.size("skus") >= 3)
        .select("skus", "sessions", F.explode("skus").alias("sku"))
        .join(counts, "sku")
        .groupBy("skus", "sessions")
        .agg(F.array_sort(F.collect_list(F.struct("viewed", "sku"))).alias("members"))
    )
    rules = members.select("sessions", "skus", "members", F.explode("members").alias("then")).select(
        F.array_remove("skus", F.col("then.sku")).alias("if_skus"),
        F.col("then.sku").alias("then_sku"),
        F.col("then.viewed").alias("viewed"),
        "sessions",
        # The rarest of the others leads to the fewest sets.
        F.when(F.col("members")[0].sku == F.col("then.sku"), F.col("members")[1].sku).otherwise(F.col("members")[0].sku).alias("rarest"),
    )
    # As many sessions hold if_skus as hold the smallest closed set around them.
    around = sets.select(F.explode("skus").alias("rarest"), F.col("skus").alias("_set"), F.col("sessions").alias("_sessions"))
    holding = rules.join(around, "rarest").where(F.size(F.array_except("if_skus", "_set")) == 0)
    confidence = F.col("sessions") / F.max("_sessions")
    return (
        holding.groupBy("if_skus", "then_sku", "sessions", "viewed")
        .agg(confidence.alias("confidence"))
        .withColumn("_total", total)
        .select(
            "if_skus",
            "then_sku",
            "sessions",
            "confidence",
            (F.col("confidence") * F.col("_total") / F.col("viewed")).alias("lift"),
            (F.col("confidence") >= params.bundle_threshold).alias("is_opportunity"),
        )
    )
