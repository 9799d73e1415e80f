"""Global ranks, order statistics and row positions without a one-task window.

A window with no ``partitionBy`` sends every row to a single task.  The
helpers here instead split the value range into order-preserving buckets
that are a fixed function of the value (so every branch of a plan agrees
on them without a sampling pass), take running counts inside each bucket,
and add the running total of the earlier buckets.  The per-bucket table has
at most ``bucket_bound()`` rows per group, a constant, so it is safe to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per decade of magnitude, and the magnitudes covered (1e-12 .. 1e30).
PER_DECADE = 64
MIN_EXP, MAX_EXP = -12, 30


def bucket_bound() -> int:
    """Largest number of distinct buckets ``order_bucket`` can produce."""
    return 2 * ((MAX_EXP - MIN_EXP) * PER_DECADE + 1) + 2


def order_bucket(value: Column) -> Column:
    """Integer bucket, non-decreasing in ``value``: sign times log-magnitude slot.

    Values of the same magnitude slot (a ratio of about 1.04) share a bucket;
    zero has its own; nulls map to the largest bucket (they sort last).
    """
    v = value.cast("double")
    mag = F.least(F.greatest(F.abs(v), F.lit(10.0**MIN_EXP)), F.lit(10.0**MAX_EXP))
    slot = F.floor(F.log10(mag) * PER_DECADE).cast("long") + (-MIN_EXP * PER_DECADE + 1)
    top = bucket_bound()
    return (
        F.when(v.isNull(), F.lit(top))
        .when(v == 0, F.lit(0))
        .when(v > 0, slot)
        .otherwise(-slot)
        .cast("long")
    )


def _bucket_offsets(counts: DataFrame, by: Sequence[str], count_col: str) -> DataFrame:
    """Per (group, bucket): rows in earlier buckets (``_off``) and group size (``_n``)."""
    per = counts.groupBy(*by, "_b").agg(F.sum(count_col).alias("_bt"))
    group = Window.partitionBy(*by)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bt").over(running), F.lit(0)).alias("_off"),
        F.sum("_bt").over(group).alias("_n"),
    )


# A value held by more than one in this many rows of its group is joined by broadcast.
HEAVY_SHARE = 1_000


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank statistics of each different non-null ``value`` within its ``by`` group.

    Columns: ``by...``, the value, ``t`` (rows that have it), ``below`` (rows
    with a smaller value) and ``n`` (non-null rows of the group).  Rows are
    counted per value with map-side combining before anything is sorted, so
    a value shared by most rows is a single row here.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("t"))
    counts = counts.withColumn("_b", order_bucket(F.col(value)))
    earlier = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("_in", F.coalesce(F.sum("t").over(earlier), F.lit(0)))
        .join(F.broadcast(_bucket_offsets(counts, by, "t")), [*by, "_b"])
        .select(*by, value, "t", (F.col("_off") + F.col("_in")).alias("below"), F.col("_n").alias("n"))
    )


def with_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Attach the ``value_ranks`` of its value to every row.

    All three statistics are null where the value is null.  The mean 1-based
    rank of a value is ``below + (t + 1) / 2``.  A group has fewer than
    ``HEAVY_SHARE`` heavy values, so those are broadcast; their rows and the
    null ones are then spread over all tasks of the join with the other values.
    """
    keys = [*by, value]
    ranks = value_ranks(df, value, by)
    heavy = F.col("t") * HEAVY_SHARE > F.col("n")
    statistics = F.struct("t", "below", "n")
    common = ranks.where(heavy).select(*keys, statistics.alias("_heavy"))
    # 0 for every light value; as a literal it would be optimized out of the join key.
    other = ranks.where(~heavy).select(*keys, heavy.cast("long").alias("_spread"), statistics.alias("_light"))
    settled = F.col("_heavy").isNotNull() | F.col(value).isNull()
    marked = df.join(F.broadcast(common), keys, "left").withColumn("_row", F.monotonically_increasing_id() + 1)
    joined = marked.withColumn("_spread", F.when(settled, F.col("_row")).otherwise(0)).join(other, [*keys, "_spread"], "left")
    found = F.coalesce("_heavy", "_light")
    return joined.select(*df.columns, *[found[name].alias(name) for name in ("t", "below", "n")])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per (group, p).

    The p quantile of m sorted values v is v[k] + (p(m-1) - k)(v[k+1] - v[k])
    with k = floor(p(m-1)).  Order statistics are read off ``value_ranks``, so
    no task ever holds a whole group.  Columns: ``by...``, ``p``, ``q``.
    """
    by = list(by)
    ranks = value_ranks(df, value, by)
    # Decimals keep p(m-1) exact: 0.7 * 90 is 63, not a hair below it.
    exact = [F.struct(F.lit(float(x)).alias("p"), F.lit(Decimal(str(x))).cast("decimal(18,9)").alias("_p")) for x in probs]
    r = ranks.select("*", F.explode(F.array(*exact)).alias("_at")).select("*", "_at.p", "_at._p")
    pos = F.col("_p") * (F.col("n") - 1).cast("decimal(18,0)")
    k = F.floor(pos).cast("long")
    lo_hit = (F.col("below") <= k) & (k < F.col("below") + F.col("t"))
    hi_hit = (F.col("below") <= k + 1) & (k + 1 < F.col("below") + F.col("t"))
    v = F.col(value).cast("double")
    hits = r.where(lo_hit | hi_hit).groupBy(*by, "p").agg(
        F.max(F.when(lo_hit, v)).alias("_lo"),
        F.max(F.when(hi_hit, v)).alias("_hi"),
        F.first((pos - k).cast("double")).alias("_frac"),
    )
    q = F.col("_lo") + F.col("_frac") * (F.coalesce(F.col("_hi"), F.col("_lo")) - F.col("_lo"))
    return hits.select(*by, "p", F.when(F.col("_frac") == 0, F.col("_lo")).otherwise(q).alias("q"))


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    lead: Column,
    by: Sequence[str] = (),
    name: str = "position",
    kind: str = "int",
) -> DataFrame:
    """Add 1-based ``name`` numbering rows by ``order`` within each ``by`` group.

    The order must be total (end it with a unique key) for the positions to
    be deterministic.  Without groups the rows are range-partitioned on the
    whole sort key, so even one tie value shared by a large share of the rows
    is split by its tie-breakers across tasks; the range each row fell in is
    stored once (so a retried task cannot move a row to another range), and
    each range adds the running count of the ranges before it.  With groups,
    ``lead`` (a numeric expression non-decreasing along ``order``) splits each
    group into value buckets instead.  ``kind`` is the column's type; tables of
    over two billion rows need ``long``.
    """
    by = list(by)
    if not by:
        return _global_positions(df, order, name, kind)
    marked = df.withColumn("_b", order_bucket(lead))
    counts = marked.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = _bucket_offsets(counts, by, "_c")
    inside = Window.partitionBy(*by, "_b").orderBy(*order)
    return (
        marked.withColumn("_r", F.row_number().over(inside))
        .join(F.broadcast(offsets), [*by, "_b"])
        .withColumn(name, (F.col("_off") + F.col("_r")).cast(kind))
        .drop("_b", "_r", "_off", "_n")
    )


def _global_positions(df: DataFrame, order: Sequence[Column], name: str, kind: str) -> DataFrame:
    from shelfwise.session import cut_lineage

    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_b", F.spark_partition_id()))
    # One row per range partition: bounded by the shuffle partition count.
    counts = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = _bucket_offsets(counts, [], "_c")
    inside = Window.partitionBy("_b").orderBy(*order)
    return (
        ranged.withColumn("_r", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_b")
        .withColumn(name, (F.col("_off") + F.col("_r")).cast(kind))
        .drop("_b", "_r", "_off", "_n")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``position`` 1..n (a top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn("position", F.row_number().over(w).cast("int"))
