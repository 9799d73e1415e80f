"""Per-SKU sales rollup shared by every analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY


def sku_sales_rollup(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null SKU: sums of revenue, units, fees, shipping and returns,
    mean line revenue, line count and first and last sale time.

    A plain ``groupBy`` aggregate: partial sums are combined map-side, so a
    SKU that holds a large share of all lines costs no more than any other.
    Decimal sums are exact, which keeps ranks and ties independent of
    partitioning.
    """
    return (
        sales.where(F.col("sku").isNotNull())
        .groupBy(*keys, "sku")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("fees").cast(MONEY).alias("fees"),
            F.sum("shipping_cost").cast(MONEY).alias("shipping_cost"),
            F.sum("returns").cast(MONEY).alias("returns"),
            F.avg(F.col("revenue").cast("double")).alias("revenue_mean"),
            F.count(F.lit(1)).alias("line_count"),
            F.min("date").alias("first_sale"),
            F.max("date").alias("last_sale"),
        )
    )
