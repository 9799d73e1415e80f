"""Flat table sources: schema enforcement, period cut and one-row-per-SKU dimensions."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType, TimestampType

from shelfwise.functions.exprs import parse_instant_utc, to_utc_ntz, ts_lit
from shelfwise.params import Params
from shelfwise.schemas import INVENTORY, MONEY, PRODUCTS, PURCHASES, SALES, VIEWS

# File names of the five flat inputs inside a data folder.
FLAT_TABLES = {
    "sales": "order_lines",
    "inventory": "stock_levels",
    "products": "product_catalog",
    "purchases": "buyer_lines",
    "views": "view_log",
}

SCHEMAS = {"sales": SALES, "inventory": INVENTORY, "products": PRODUCTS, "purchases": PURCHASES, "views": VIEWS}

_TIME_COLUMNS = {"date", "purchase_date", "launch_date"}
_MONEY_COLUMNS = {"revenue", "fees", "shipping_cost", "returns", "cost_per_unit", "price"}
_COUNT_COLUMNS = {"units", "quantity_on_hand", "views", "sessions", "unique_visitors"}


@dataclass(frozen=True)
class Inputs:
    """The five tables one analysis reads, already normalized."""

    sales: DataFrame
    inventory: DataFrame
    products: DataFrame
    purchases: DataFrame
    views: DataFrame

    def with_(self, **changes) -> "Inputs":
        return replace(self, **changes)


def _time(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, TimestampType):
        return to_utc_ntz(c)
    return parse_instant_utc(c.cast("string"))


def _count(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        # Text such as "3.0" parses through decimal; bad text becomes 0.
        c = F.trim(c).try_cast("decimal(38,7)")
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def _money(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        c = F.trim(c)
    return F.coalesce(c.try_cast(MONEY), F.lit(0).cast(MONEY))


def normalize_table(df: DataFrame, kind: str) -> DataFrame:
    """Coerce a raw table to the fixed schema of ``kind`` (sales, inventory, ...).

    Times become TIMESTAMP_NTZ in UTC, bad ones null.  Money and count
    columns become exact decimals and longs, with missing or bad values 0
    (a product's ``price`` stays null).
    Other columns are cast to their declared type.  Idempotent.
    """
    schema: StructType = SCHEMAS[kind]
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name = field.name
        if name not in types:
            if name == "session_id" or name == "days_of_supply":
                cols.append(F.lit(None).cast(field.dataType).alias(name))
                continue
            raise ValueError(f"{kind} input lacks column {name!r}")
        c, t = F.col(name), types[name]
        if name in _TIME_COLUMNS:
            c = _time(c, t)
        elif name == "price":  # stays null until product_dimension has chosen a SKU's row
            c = (F.trim(c) if isinstance(t, StringType) else c).try_cast(MONEY)
        elif name in _MONEY_COLUMNS:
            c = _money(c, t)
        elif name in _COUNT_COLUMNS:
            c = _count(c, t)
        elif name == "days_of_supply":
            c = c.try_cast("double")
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_flat(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read one flat Parquet input of ``folder`` with its declared schema and normalize it.

    The declared schema is given to the reader, so no file footers are read
    to infer one, narrower stored decimals are widened exactly, and an
    absent optional column (``session_id``) reads as null.
    """
    path = f"{folder}/{FLAT_TABLES[kind]}.parquet"
    return normalize_table(spark.read.schema(SCHEMAS[kind]).parquet(path), kind)


def in_period(c: str | Column, params: Params) -> Column:
    """Rows whose time lies in [as_of - days_back, as_of]; null times are outside."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(ts_lit(params.period_start), ts_lit(params.as_of))


def inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """One row per SKU: summed stock (null as 0), highest cost (null as 0).

    The stale ``days_of_supply`` of the source is not carried; analyses
    recompute it from sales.
    """
    return (
        inventory.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.sum(F.coalesce("quantity_on_hand", F.lit(0))).cast("bigint").alias("quantity_on_hand"),
            F.max(F.coalesce("cost_per_unit", F.lit(0).cast(MONEY))).cast(MONEY).alias("cost_per_unit"),
        )
        .withColumn("days_of_supply", F.lit(None).cast("double"))
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per SKU: the earliest launch, ties by name, category, price.

    Nulls sort last at each step.  ``min`` over a struct is a plain
    aggregate, so a SKU with many rows is combined map-side.
    """

    def key(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]

    pick = F.struct(*key("launch_date"), *key("product_name"), *key("category"), *key("price"))
    return (
        products.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min(pick).alias("p"))
        .select(
            "sku",
            F.col("p.product_name").alias("product_name"),
            F.col("p.category").alias("category"),
            F.col("p.launch_date").alias("launch_date"),
            F.coalesce(F.col("p.price"), F.lit(0).cast(MONEY)).cast(MONEY).alias("price"),
        )
    )


def flat_inputs(spark: SparkSession, folder: str) -> Inputs:
    """The five flat inputs of ``folder``, normalized but not yet cut or reduced."""
    return Inputs(**{kind: read_flat(spark, folder, kind) for kind in FLAT_TABLES})


def period_inputs(raw: Inputs, params: Params) -> Inputs:
    """Cut facts to the analysis period and reduce the dimensions to one row per SKU."""
    return Inputs(
        sales=raw.sales.where(in_period("date", params)),
        purchases=raw.purchases.where(in_period("purchase_date", params)),
        views=raw.views.where(in_period("date", params)),
        inventory=inventory_snapshot(raw.inventory),
        products=product_dimension(raw.products),
    )


KNOWN_SOURCES = ("demo", "shopify", "woocommerce", "amazon")


def check_source(name: str) -> str:
    """Lower-case source name; unknown names raise ``ValueError``."""
    source = (name or "").strip().lower()
    if source not in KNOWN_SOURCES:
        raise ValueError(f"unknown source {name!r}; expected one of {', '.join(KNOWN_SOURCES)}")
    return source


def period_scan(spark: SparkSession, folder: str, params: Params) -> Inputs:
    """Load the five flat inputs of the ``demo`` source for one analysis period."""
    if check_source(params.source) != "demo":
        raise ValueError(f"source {params.source!r} is read from landed payloads, not flat tables")
    return period_inputs(flat_inputs(spark, folder), params)
