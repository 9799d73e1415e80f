"""What changed between two runs of the traffic light."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import ts_lit


def status_changes(now: DataFrame, before: DataFrame, products: DataFrame, before_as_of: datetime) -> DataFrame:
    """SKUs whose status differs between two traffic lights, with the issues that came and went.

    A SKU that a run does not have is null there, and so is the earlier status
    of one launched only after ``before_as_of``: the earlier run may list it
    from a catalogue of today.
    """
    later = products.where(F.col("launch_date") > ts_lit(before_as_of)).select("sku")
    earlier = before.join(later, "sku", "left_anti").select("sku", F.col("status").alias("previous_status"), F.col("issues").alias("old"))
    none = F.array().cast("array<string>")
    new, old = F.coalesce("issues", none), F.coalesce("old", none)
    return (
        now.join(earlier, "sku", "full")
        .where(~F.col("status").eqNullSafe(F.col("previous_status")))
        .select("sku", "previous_status", "status", F.array_except(new, old).alias("new_issues"), F.array_except(old, new).alias("resolved_issues"))
    )
