"""Fixed schemas of the five flat inputs and shared type names."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money is exact: 17 integer digits and 7 decimals.
MONEY = DecimalType(24, 7)
MONEY_SQL = "decimal(24,7)"
TS = TimestampNTZType()

SALES = StructType([
    StructField("sku", StringType()),
    StructField("date", TS),
    StructField("revenue", MONEY),
    StructField("units", LongType()),
    StructField("fees", MONEY),
    StructField("shipping_cost", MONEY),
    StructField("returns", MONEY),
])

INVENTORY = StructType([
    StructField("sku", StringType()),
    StructField("quantity_on_hand", LongType()),
    StructField("cost_per_unit", MONEY),
    StructField("days_of_supply", DoubleType()),
])

PRODUCTS = StructType([
    StructField("sku", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("launch_date", TS),
    StructField("price", MONEY),
])

PURCHASES = StructType([
    StructField("customer_id", StringType()),
    StructField("sku", StringType()),
    StructField("purchase_date", TS),
])

VIEWS = StructType([
    StructField("sku", StringType()),
    StructField("date", TS),
    StructField("views", LongType()),
    StructField("sessions", LongType()),
    StructField("unique_visitors", LongType()),
    StructField("session_id", StringType()),
])

PAYLOADS = StructType([
    StructField("landed_at", TS),
    StructField("feed", StringType()),
    StructField("payload", StringType()),
])

# Recommendation rows shared by every analysis' action feed.
ACTION_COLUMNS = ["seq", "type", "priority", "skus", "action", "impact", "details"]
