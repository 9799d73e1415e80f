"""A full run: compute every result table once, write it, report what was written.

Each result table is written to its own dataset under the run folder
``<out>/source=<s>/as_of=<t>/days_back=<d>/<table>`` with the run stamp as
three columns, then read back, so later tables build on stored rows
(lineage is cut and nothing is computed twice).  Writing uses overwrite:
a rerun after a stop replaces any partial table, never doubles it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import ts_lit
from shelfwise.params import Params
from shelfwise.plans.analysis import RESULT_TABLES, Analysis, analyze, checkpoint_shared
from shelfwise.session import shared_dir
from shelfwise.sources.flat import Inputs

STAMP = ("source", "as_of", "days_back")

# Text formats keep full microsecond precision of times.
EXPORT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def run_folder(out_dir: str, params: Params) -> str:
    return (
        f"{out_dir.rstrip('/')}/source={params.source.lower()}"
        f"/as_of={params.as_of:%Y%m%dT%H%M%S}/days_back={params.days_back}"
    )


def _stamp(df: DataFrame, params: Params) -> DataFrame:
    return df.select(
        "*",
        F.lit(params.source.lower()).alias("source"),
        ts_lit(params.as_of).alias("as_of"),
        F.lit(params.days_back).cast("int").alias("days_back"),
    )


def write_run(inputs: Inputs, params: Params, out_dir: str | None = None) -> tuple[Analysis, str]:
    """Compute and write every result table; returns the analysis over the stored tables."""
    spark = inputs.sales.sparkSession
    folder = run_folder(out_dir or f"{shared_dir(spark)}/assortment_runs", params)

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name not in RESULT_TABLES:
            return checkpoint_shared(name, df)
        path = f"{folder}/{name}"
        stamped = _stamp(df, params)
        stamped.write.mode("overwrite").parquet(path)
        return spark.read.schema(stamped.schema).parquet(path).drop(*STAMP)

    analysis = analyze(inputs, params, keep)
    for name in RESULT_TABLES:
        analysis[name]
    return analysis, folder


def manifest(spark: SparkSession, folder: str, params: Params) -> DataFrame:
    """One row per written result table with its row count and the run stamp."""
    counts = None
    for name in RESULT_TABLES:
        part = spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return _stamp(counts, params)


def full_analysis(inputs: Inputs, params: Params, out_dir: str | None = None) -> DataFrame:
    """Run everything for one source and period and return the manifest of written tables."""
    _, folder = write_run(inputs, params, out_dir)
    spark = inputs.sales.sparkSession
    return manifest(spark, folder, params)


def result_export(analysis: Analysis, out_dir: str, fmt: str = "json") -> DataFrame:
    """Write every result table to its own dataset and read it back with its declared schema.

    ``same`` compares the two sides as multisets by row count and the sum of
    a 64-bit hash of every row (summed exactly as a decimal), with
    identical column names and types.
    """
    spark = analysis.inputs.sales.sparkSession
    parts = None
    for name in RESULT_TABLES:
        table = analysis[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        table.write.mode("overwrite").format(fmt).options(**EXPORT_OPTIONS).save(path)
        back = spark.read.schema(table.schema).format(fmt).options(**EXPORT_OPTIONS).load(path)
        same_schema = [(f.name, f.dataType) for f in back.schema.fields] == [
            (f.name, f.dataType) for f in table.schema.fields
        ]

        def fingerprint(df: DataFrame, side: str) -> DataFrame:
            # As text, nulls, empty arrays and the columns that hold them stay apart.
            row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false", **EXPORT_OPTIONS})
            h = F.xxhash64(row).cast("decimal(38,0)")
            return df.select(F.lit(side).alias("side"), h.alias("h"))

        both = fingerprint(table, "w").unionByName(fingerprint(back, "r"))
        agg = both.agg(
            F.count_if(F.col("side") == "w").alias("rows_written"),
            F.count_if(F.col("side") == "r").alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("side") == "w", F.col("h"))), F.lit(0)).alias("hw"),
            F.coalesce(F.sum(F.when(F.col("side") == "r", F.col("h"))), F.lit(0)).alias("hr"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows_written",
            "rows_read",
            (F.lit(same_schema) & (F.col("rows_written") == F.col("rows_read")) & (F.col("hw") == F.col("hr"))).alias("same"),
        )
        parts = agg if parts is None else parts.unionByName(agg)
    return parts
