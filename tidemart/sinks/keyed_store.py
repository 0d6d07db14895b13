"""Tables merged by key, on plain Parquet.

One store holds the rows of many tables, spread over buckets by table and key.  A merge rewrites
only the buckets that its changes touch, into a folder of its own version, and then publishes
them in one small file: which version each bucket has, and the tables' columns.  Readers
take the latest published file, so they see all of a merge or nothing.  A version that is
published already is not merged again, so a replayed batch changes nothing.

Folders of replaced buckets stay, for readers that still use them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
ROWS = "sink_table string, pk string, seq bigint, deleted boolean, data map<string,string>"


class Published(NamedTuple):
    """The state of a store: the version of each bucket, and of each table its key, columns and options."""

    version: int
    buckets: int
    versions: dict[int, int]
    tables: dict[str, dict]


def published(spark: SparkSession, path: str) -> Published | None:
    """What readers of the store see now; None before the first merge."""
    try:
        files = spark.read.schema("value string, version bigint").text(f"{path}/published")
        last = files.orderBy(F.col("version").desc()).first()
    except AnalysisException:
        return None
    if last is None:
        return None
    state = json.loads(last.value)
    return Published(last.version, state["buckets"], {int(b): v for b, v in state["versions"].items()}, state["tables"])


def _rows(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).parquet(*[f"{path}/rows/version={v}/bucket={b}" for b, v in sorted(versions.items())])


def _with_specs(tables: dict[str, dict], specs: DataFrame) -> dict[str, dict]:
    """Add the tables and columns of ``specs`` (a row per table and column, so as small as configuration)."""
    tables = {name: {**t, "columns": list(t["columns"])} for name, t in tables.items()}
    for r in specs.orderBy("sink_table", F.desc("is_pk"), "column_name").collect():
        table = tables.setdefault(r.sink_table, {"columns": []})
        if r.is_pk:
            table["pk"] = r.column_name
        table["options"] = r.sink_extend
        if r.column_name not in table["columns"]:
            table["columns"].append(r.column_name)
    return tables


def _latest(rows: DataFrame) -> DataFrame:
    """The row with the largest ``seq`` of each key."""
    return (rows.groupBy("sink_table", "pk").agg(F.max_by(F.struct("seq", "deleted", "data"), "seq").alias("r"))
            .select("sink_table", "pk", "r.*"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sink_table", "pk"), F.lit(buckets)).cast("int").alias("bucket")


def merge(changes: DataFrame, path: str, version: int, specs: DataFrame | None = None, buckets: int = BUCKETS,
          combine: Callable[[DataFrame], DataFrame] = _latest) -> None:
    """Merge ``changes`` (``sink_table``, ``pk``, ``seq``, ``data`` and, if any are deletes, ``deleted``) into the store.

    Of all changes to a key, those of earlier merges included, the one with the largest ``seq`` replaces the
    row or removes it.  ``version`` has to rise from merge to merge.  ``specs`` (``sink_table``, ``column_name``,
    ``is_pk``, ``sink_extend``) creates tables and adds columns; none are ever dropped.  ``buckets`` counts for a new store only.
    ``combine`` makes one row per key out of several in another way; it is also given rows that it made before.
    """
    spark = changes.sparkSession
    now = published(spark, path) or Published(-1, buckets, {}, {})
    if version <= now.version:
        return
    if "deleted" not in changes.columns:
        changes = changes.withColumn("deleted", F.lit(False))
    bucket = _bucket(now.buckets)
    changes = combine(changes.where("sink_table IS NOT NULL AND pk IS NOT NULL")).persist()
    try:
        touched = [r.bucket for r in changes.select(bucket).distinct().collect()]
        if touched:
            before = _rows(spark, path, {b: v for b, v in now.versions.items() if b in touched})
            # A file per bucket and task of the shuffle that merges its keys.
            (combine(before.unionByName(changes.select(before.columns))).select("*", bucket).repartition("bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/rows/version={version}"))
    finally:
        changes.unpersist()
    state = {"buckets": now.buckets, "versions": {**now.versions, **dict.fromkeys(touched, version)},
             "tables": _with_specs(now.tables, specs) if specs is not None else now.tables}
    (spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/published/version={version}"))


def without_stored(rows: DataFrame, path: str) -> DataFrame:
    """The ``rows`` whose ``sink_table`` and ``pk`` the store doesn't have; only buckets that may hold them are read."""
    now = published(rows.sparkSession, path)
    if now is None:
        return rows
    touched = {r.bucket for r in rows.select(_bucket(now.buckets)).distinct().collect()}
    there = _rows(rows.sparkSession, path, {b: v for b, v in now.versions.items() if b in touched})
    return rows.join(there.where("NOT deleted").select("sink_table", "pk"), ["sink_table", "pk"], "left_anti")


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """``sink_table``, ``pk``, ``seq`` and ``data`` of every row of every table."""
    now = published(spark, path)
    return _rows(spark, path, now.versions if now else {}).where("NOT deleted").drop("deleted")


def read_keyed_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table with the columns it was created with or got later, all text; rows from before a column have null."""
    now = published(spark, path)
    if now is None or table not in now.tables:
        raise ValueError(f"no table {table} in {path}")
    spec = now.tables[table]
    key = lambda c: F.coalesce(F.col("data")[c], F.col("pk")) if c == spec["pk"] else F.col("data")[c]
    return current_rows(spark, path).where(F.col("sink_table") == table).select(*[key(c).alias(c) for c in spec["columns"]])
