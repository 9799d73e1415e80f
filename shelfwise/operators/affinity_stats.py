"""Statistical tests on co-viewed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coview_chi_square(affinity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pearson chi-square (no continuity correction) and lift of each co-viewed pair.

    The 2x2 table of a pair counts sessions with both SKUs, with one only
    and with neither, out of all N distinct sessions.
    """
    total = sessions.agg(F.count_distinct("session_id")).scalar()
    n = F.col("N").cast("double")
    n1, n2, a = (F.col(c).cast("double") for c in ("views_sku1", "views_sku2", "co_views"))
    b, c = n1 - a, n2 - a
    d = n - n1 - n2 + a
    denom = n1 * (n - n1) * n2 * (n - n2)
    chi = F.when(denom != 0, n * F.pow(a * d - b * c, 2) / denom)
    return affinity.withColumn("N", total).select(
        "sku1", "sku2", F.col("N").alias("sessions_total"), chi.alias("chi_square"), (a * n / (n1 * n2)).alias("lift")
    )
