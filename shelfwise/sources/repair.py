"""SKU codes that differ from the catalogue's only in case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bare(sku: str) -> Column:
    return F.translate(F.btrim(F.col(sku), F.lit(" \t\n\r")), UPPER, LOWER)


def code_repairs(tables: dict[str, DataFrame], catalogue: DataFrame) -> DataFrame:
    """Codes that the catalogue lacks but for case and outer white space, per table.

    ``catalogue_sku`` is the catalogue's code if exactly one matches, else
    null; ``candidates`` says how many do and ``row_count`` how many rows have
    the code.
    """
    known = catalogue.where("sku IS NOT NULL").select("sku").distinct()
    counted = [t.where("sku IS NOT NULL").groupBy("sku").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()]
    unknown = reduce(DataFrame.unionByName, counted).join(known, "sku", "left_anti")
    matches = known.groupBy(_bare("sku").alias("bare")).agg(F.count(F.lit(1)).alias("candidates"), F.min("sku").alias("first"))
    return (
        unknown.withColumn("bare", _bare("sku"))
        .where("bare != ''")
        .join(matches, "bare")
        .select("table_name", "sku", F.when(F.col("candidates") == 1, F.col("first")).alias("catalogue_sku"), "candidates", "row_count")
    )


def repaired(table: DataFrame, repairs: DataFrame) -> DataFrame:
    """The table with every code that ``repairs`` knows the catalogue's code of replaced by it."""
    new = repairs.where("catalogue_sku IS NOT NULL").select("sku", F.col("catalogue_sku").alias("_new")).distinct()
    return table.join(new, "sku", "left").withColumn("sku", F.coalesce("_new", "sku")).select(table.columns)
