"""Headed CSV exports of the five flat tables, written and read without loss.

Fields are quoted where they need it and quotes are doubled, so commas, line
breaks, quotes and backslashes in texts survive.  An unquoted empty field is
null, a quoted one an empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.functions.exprs import money_or_zero
from shelfwise.sources.flat import FLAT_TABLES, SCHEMAS, Inputs, normalize_table

# Read a quoted empty field as this marker, so that it stays distinct from null.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"

FORMAT = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(table: DataFrame, path: str) -> None:
    """Write a flat table as a headed CSV export; times become ISO text in UTC."""
    table.write.mode("overwrite").options(
        **FORMAT, emptyValue='""', timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)


def read_export(spark: SparkSession, path: str, kind: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV export of one kind (``sales``, ``inventory``, ...) as text and normalize it.

    Columns are found by their names in the header, in any order; the
    optional ones may be absent.  A missing or empty path gives an empty
    table.  As texts may hold line breaks, each file is read by one task; for
    large files without any, set ``line_breaks`` to False to have them split.
    """
    # With a separator of its own, the parser leaves the line breaks inside of quotes as they are.
    reader = spark.read.options(**FORMAT, emptyValue=_QUOTED_EMPTY, multiLine=line_breaks, lineSep="\n")
    try:
        raw = reader.csv(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raw = None
    if raw is None or not raw.columns:
        raw = spark.createDataFrame([], StructType([StructField(f.name, StringType()) for f in SCHEMAS[kind].fields]))
    text = raw.select(*[F.when(F.col(f"`{c}`") == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    return normalize_table(text, kind)


def export_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The five flat inputs from the exports ``<folder>/<table>.csv``, normalized but not yet cut."""
    return Inputs(**{kind: read_export(spark, f"{folder}/{table}.csv", kind) for kind, table in FLAT_TABLES.items()})


def export_rows(inputs: Inputs) -> DataFrame:
    """Stock, catalogue, buyer lines and views in one table, one row per input row.

    ``event_time`` is a row's own time; missing prices count as 0.
    """
    time = {"products": "launch_date", "purchases": "purchase_date", "views": "date"}
    parts = []
    for kind in ("inventory", "products", "purchases", "views"):
        table = getattr(inputs, kind)
        if kind in time:
            table = table.withColumnRenamed(time[kind], "event_time")
        if kind == "products":
            table = table.withColumn("price", money_or_zero("price"))
        parts.append(table.withColumn("table_name", F.lit(FLAT_TABLES[kind])))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        "table_name", "sku", "event_time", "customer_id", "session_id", "product_name", "category", "price",
        "quantity_on_hand", "cost_per_unit", "days_of_supply", "views", "sessions", "unique_visitors",
    )
