"""Intermediate tables in the cluster's shared folder, and row packing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may lack it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemart-stages-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


# Whether Spark deletes a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The table outlives lost executors.  It is deleted when the application ends; the
    shuffle files behind it go at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tidemart-llm/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, carried: list[str] | None = None, **columns: Column) -> DataFrame:
    """The row, or its ``carried`` columns, as one struct ``row`` beside new columns.

    So no input name can clash with those of an operator.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in carried or df.columns]).alias("row"),
                     *[c.alias(name) for name, c in columns.items()])


def unpacked(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """Undo :func:`packed`; an added column replaces an input column of its name."""
    taken = {a.lower() for a in added}
    return df.select(*[F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken],
                     *added)


def marked(df: DataFrame, ids: DataFrame, name: str = "marked") -> DataFrame:
    """Add the column ``name``: whether the row's ``id`` (long) is among ``ids``.

    The ids travel as bitmaps, 32,768 to a row of 4 KB.  While those are small, Spark
    sends them to every executor, and the rows of ``df`` stay where they are.
    """
    maps = stored(ids.where("id IS NOT NULL").groupBy(F.bitmap_bucket_number("id").alias("_block"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("_bits")))
    place = "cast(bitmap_bit_position(id) as int)"
    byte = f"cast(conv(hex(substring(_bits, {place} div 8 + 1, 1)), 16, 10) as int)"
    hit = F.coalesce(F.expr(f"getbit({byte}, {place} % 8) = 1"), F.lit(False))
    return (df.join(maps, F.bitmap_bucket_number("id") == F.col("_block"), "left")
            .withColumn(name, hit).drop("_block", "_bits"))
