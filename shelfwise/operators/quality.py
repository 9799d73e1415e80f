"""Input checks: column profiles and SKUs missing from the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.sources.flat import FLAT_TABLES, Inputs


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows per column (nulls, blank texts) plus a ``*`` row with the repeated-row count.

    One aggregate pass yields every column's counts; repeated rows come from
    a ``groupBy`` over all columns (each distinct row once, with its count).
    """
    fields = df.schema.fields
    stats = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        stats.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            stats.append(F.count_if(c.isNotNull() & c.rlike(r"^\s*$")).alias(f"_b{i}"))
    one = df.agg(*stats)
    repeated = (
        df.groupBy(*[F.col(f"`{f.name}`") for f in fields])
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint"))
        .scalar()
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            (F.col(f"_b{i}") if isinstance(f.dataType, StringType) else F.lit(None)).cast("bigint").alias("blank_count"),
            F.lit(None).cast("bigint").alias("repeated_rows"),
        )
        for i, f in enumerate(fields)
    ]
    rows.append(
        F.struct(
            F.lit("*").alias("column_name"),
            F.lit(0).cast("bigint").alias("null_count"),
            F.lit(None).cast("bigint").alias("blank_count"),
            F.col("_rep").alias("repeated_rows"),
        )
    )
    return one.withColumn("_rep", repeated).select(
        F.lit(table).alias("table_name"), F.col("_total").alias("total_rows"), F.explode(F.array(*rows)).alias("r")
    ).select("table_name", "r.column_name", "total_rows", "r.null_count", "r.blank_count", "r.repeated_rows")


def input_validation(raw: Inputs) -> DataFrame:
    """Profile of the five flat inputs as stored (before normalization, no period cut)."""
    out = None
    for kind, table in FLAT_TABLES.items():
        part = profile_table(getattr(raw, kind), table)
        out = part if out is None else out.unionByName(part)
    return out


def unmatched_skus(raw: Inputs) -> DataFrame:
    """SKUs present in a fact or stock table but absent from a dimension they need."""
    catalogue = raw.products.where(F.col("sku").isNotNull()).select("sku").distinct()
    stock = raw.inventory.where(F.col("sku").isNotNull()).select("sku").distinct()

    def counted(df: DataFrame) -> DataFrame:
        return df.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("rows"))

    checks = [
        (raw.sales, "order_lines", catalogue, "product_catalog"),
        (raw.purchases, "buyer_lines", catalogue, "product_catalog"),
        (raw.views, "view_log", catalogue, "product_catalog"),
        (raw.inventory, "stock_levels", catalogue, "product_catalog"),
        (raw.sales, "order_lines", stock, "stock_levels"),
    ]
    out = None
    for source, name, dim, dim_name in checks:
        part = counted(source).join(dim, "sku", "left_anti").select(
            "sku", F.lit(name).alias("source_table"), F.lit(dim_name).alias("missing_from"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
