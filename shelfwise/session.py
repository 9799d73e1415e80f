"""Where a job keeps shared intermediate data: the cluster's checkpoint folder."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set by the cluster).

    Raises when the session has none: intermediate and output tables must
    live on storage every executor can reach, never on one machine's disk.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def cut_lineage(df: DataFrame, replaces: DataFrame | None = None, under: str = "shelfwise-tables") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and continue from it.

    Later plans start from the stored rows, so a lost executor re-reads
    them instead of recomputing the upstream stages, query plans stay small
    however many analyses build on the table, and scans of it get column
    pruning and real size statistics.  (A plain ``checkpoint()`` would run
    the plan twice: once to count and once to save.)

    ``replaces`` names an earlier result of this function that nothing will
    read again once ``df`` is stored, such as the previous step of a loop;
    its folder is then deleted.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{under}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if replaces is not None:
        discard(replaces)
    stored = spark.read.schema(df.schema).parquet(path)
    _MADE[stored] = path
    return stored


# Folders made by cut_lineage in this process, by the DataFrame that reads them.
_MADE: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(stored: DataFrame) -> None:
    """Delete the folder behind a ``cut_lineage`` result; other DataFrames are left alone."""
    path = _MADE.pop(stored, None)
    if path is not None:
        spark = stored.sparkSession
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
