"""Snapshot of a live database table, read in chunks beside its change log.

The table is never locked.  Each chunk of ids is read between two positions of the change
log, and :func:`changes_from_snapshot` reconciles the chunk with the changes in between, so
rows may change while they are read.  A snapshot that was stopped goes on behind the
last chunk it finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_IDS = 1_000_000


def take_snapshot(spark: SparkSession, out: str, table: str, read: Callable[[int, int], DataFrame],
                  position: Callable[[], int], first: int, last: int, width: int = CHUNK_IDS) -> None:
    """Store the rows of ``table`` with ids from ``first`` to ``last`` under ``out``, ``width`` ids at a time.

    ``read(a, b)`` gives the rows with ids from a to b as a DataFrame with ``id`` (over JDBC, with
    ``spark.read.jdbc``), ``position()`` the largest ``seq`` that the change log has now.
    ``width`` has to stay the same for all of ``out``.  Ids that are added behind ``last`` are in
    the change log alone.
    """
    try:
        done = {r.chunk for r in read_marks(spark, out).where(F.col("table_name") == table).select("chunk").collect()}
    except AnalysisException:  # no chunk has been finished yet
        done = set()
    for chunk in range(first // width, last // width + 1):
        if chunk in done:
            continue
        low = position()
        rows = read(chunk * width, (chunk + 1) * width - 1)
        part = f"table_name={table}/chunk={chunk}"
        (rows.select(F.col("id").cast("bigint").alias("row_id"), F.to_json(F.struct(*rows.columns)).alias("data"))
         .write.mode("overwrite").parquet(f"{out}/rows/{part}"))
        # Written last: a chunk without its marks is read again.
        (spark.createDataFrame([(low, position(), width)], "low bigint, high bigint, width bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/marks/{part}"))


def read_marks(spark: SparkSession, out: str) -> DataFrame:
    """The finished chunks: ``table_name``, ``chunk``, ``width`` and the log positions ``low`` and ``high`` around their reading."""
    return spark.read.schema("low bigint, high bigint, width bigint, table_name string, chunk bigint").parquet(f"{out}/marks")


def read_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows as they were read, those of unfinished chunks included: ``table_name``, ``chunk``, ``row_id``, ``data``."""
    return spark.read.schema("row_id bigint, data string, table_name string, chunk bigint").parquet(f"{out}/rows")


def changes_from_snapshot(rows: DataFrame, marks: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot's rows and the changes that follow them, without gap or overlap.

    A change counts if it came after ``low`` of its row's chunk.  A row that changed while its chunk
    was read is left to those changes; so no row is older or newer than the first change after it.
    Rows outside all chunks count from when their table's snapshot began, tables without
    a snapshot from the start.  ``changes`` needs ``seq``, ``table_name`` and ``row_id``.
    """
    def chunk(width: Column) -> Column:
        return F.floor((F.col("row_id") - F.pmod("row_id", width)) / width)

    tables = marks.groupBy("table_name").agg(F.min("low").alias("began"), F.min("width").alias("width"))
    after = (changes.join(tables, "table_name", "left").withColumn("chunk", chunk(F.col("width")))
             .join(marks.select("table_name", "chunk", "low", "high"), ["table_name", "chunk"], "left")
             .where(F.coalesce(F.col("seq") > F.coalesce("low", "began"), F.lit(True))))
    during = after.where(F.col("seq") <= F.col("high")).select("table_name", "row_id").distinct()
    whole = rows.join(marks.select("table_name", "chunk"), ["table_name", "chunk"], "left_semi")
    return whole.join(during, ["table_name", "row_id"], "left_anti").select(rows.columns), after.select(changes.columns)
