"""Change capture: a snapshot of the shop database, then every row change.

The snapshot's rows become ``read`` envelopes ahead of the captured change log, so a
consumer that starts from nothing can rebuild every table from the topic alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources import snapshot as S
from tidemart.sources import tables as T

DATABASE = "mall_oltp"
# Stored dimension tables and the source tables they mirror.
SNAPSHOT_TABLES = {
    T.DIM_SKU: "sku_info", T.DIM_SPU: "spu_info", T.DIM_TRADEMARK: "base_trademark",
    T.DIM_CATEGORY3: "base_category3", T.DIM_PROVINCE: "base_province", T.DIM_USER: "user_info",
}


def _read_envelopes(rows: DataFrame, table: Column, data: Column) -> DataFrame:
    """``rows`` (``row_id``) as envelopes of type ``read``; ``data`` is the row as JSON."""
    value = F.concat(F.lit(f'{{"database":"{DATABASE}","tableName":"'), table, F.lit('","data":'), data,
                     F.lit(',"before":{},"type":"read"}'))
    return rows.select(F.lit("snapshot").alias("phase"), F.lit(None).cast("bigint").alias("seq"),
                       F.lit(None).cast("timestamp").alias("captured_at"), table.alias("table_name"), "row_id",
                       value.alias("value"))


def snapshot_envelopes(spark: SparkSession, base_dir: str, tables: list[str] | None = None) -> DataFrame:
    """The stored dimension tables, all or those that mirror ``tables``, as ``read`` envelopes."""
    parts = []
    for stored, source in SNAPSHOT_TABLES.items():
        df = T.read_table(spark, base_dir, stored)
        df = df if tables is None or source in tables else df.limit(0)
        parts.append(_read_envelopes(df.withColumn("row_id", F.col("id")), F.lit(source), F.to_json(F.struct(*df.columns))))
    return reduce(DataFrame.unionByName, parts)


def change_capture(spark: SparkSession, base_dir: str, tables: list[str] | None = None, start: str = "initial",
                   snapshot: str | None = None) -> DataFrame:
    """The change topic: snapshot envelopes (``phase`` 'snapshot'), then the
    captured changes (``phase`` 'change', ordered by ``seq``).

    ``tables`` keeps only those source tables.  ``start`` 'initial' begins with a snapshot, 'changes' leaves
    it out.  ``snapshot`` names a folder that :func:`sources.snapshot.take_snapshot` filled while the
    log went on; without it the stored dimension tables are taken, which are older than the log.
    """
    if start not in ("initial", "changes"):
        raise ValueError(f"start is 'initial' or 'changes', not {start!r}")
    image = lambda name: F.get_json_object("value", f"$.{name}.id").try_cast("bigint")
    changes = T.read_table(spark, base_dir, T.CHANGE_TOPIC).select(
        F.lit("change").alias("phase"), "seq", "captured_at",
        F.get_json_object("value", "$.tableName").alias("table_name"),
        F.lit(None).cast("bigint").alias("row_id"), "value")
    if tables is not None:
        changes = changes.where(F.col("table_name").isin(tables))
    if start == "changes":
        return changes
    if snapshot is None:
        return snapshot_envelopes(spark, base_dir, tables).unionByName(changes)
    rows, marks = S.read_rows(spark, snapshot), S.read_marks(spark, snapshot)
    if tables is not None:
        rows = rows.where(F.col("table_name").isin(tables))
    rows, changes = S.changes_from_snapshot(rows, marks, changes.withColumn("row_id", F.coalesce(image("data"), image("before"))))
    return (_read_envelopes(rows, F.col("table_name"), F.col("data"))
            .unionByName(changes.withColumn("row_id", F.lit(None).cast("bigint"))))
