"""Materialise an intermediate result once and cut its lineage.

A job that reads the same parsed records in several branches (aggregates,
windows, joins) would otherwise parse the raw topic once per branch.
Writing the parsed records once - the detail layer of the warehouse - and
reading them back gives every branch a columnar, prunable input, and a lost
executor costs a re-read instead of a re-parse.

The table goes under the shared folder named by ``spark.checkpoint.dir``.
Where that is not configured the records are persisted (memory, then local
disk) instead: still computed once, recomputed from lineage on loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def stage_folder(spark: SparkSession, name: str) -> str:
    """A new folder for stored tables, in the shared one that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may do without that setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemart-")
    return f"{root.rstrip('/')}/tidemart-stage/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and return a reader of the written table.

    ``cluster_by`` sorts each task's rows by those columns before writing, so
    the Parquet row groups of one file hold contiguous values and a filter on
    them skips the rest by row-group statistics - pruning like a partitioned
    table, without one file per value and task.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = stage_folder(spark, name)
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
