"""Exact distinct counts that add up: bitmaps of numbered ids.

A stored count of distinct devices can't be added to that of another day.  A bitmap can: bits of
several days are joined with *or* and then counted.  Ids are numbered without gaps, and a bitmap
covers 32,768 numbers (4 KB), so a day of a million ids takes 124 KB a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers are dealt within so many parts, so that no task ranks all ids.
PARTS = 256


def numbered(values: DataFrame, name: str, known: DataFrame | None = None, parts: int = PARTS) -> DataFrame:
    """``name`` and a ``number`` from 0 for each distinct value, null included, without gaps.

    With ``known`` (an earlier result) those values keep their numbers and new ones follow.
    """
    new, start = values.select(name).distinct(), F.lit(0).cast("bigint")
    if known is not None:
        k = known.select(F.col(name).alias("_known"))
        new = new.join(k, F.col(name).eqNullSafe(F.col("_known")), "left_anti")
        start = F.lit((known.agg(F.max("number")).first()[0] or -1) + 1 if not known.isEmpty() else 0).cast("bigint")
    ranked = (new.withColumn("_part", F.pmod(F.xxhash64(name), F.lit(parts)))
              .withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(name)) - 1))
    before = (ranked.groupBy("_part").count().withColumn("_before", F.coalesce(
        F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count"))
    found = ranked.join(before, "_part").select(name, (start + F.col("_before") + F.col("_rank")).alias("number"))
    return found if known is None else known.select(name, "number").unionByName(found)


def bitmaps(rows: DataFrame, keys: list[str], number: str = "number") -> DataFrame:
    """The numbers of each group as bitmaps: ``keys``, ``block``, ``bits``.  Repeats change nothing."""
    return (rows.groupBy(*keys, F.bitmap_bucket_number(number).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))


def distinct_over(maps: DataFrame, keys: list[str], **counts: Column) -> DataFrame:
    """Exact distinct numbers per ``keys``, over all bitmaps of a group for which each condition holds."""
    # Bits of each count are joined on their own; no bits at all count 0.
    joined = maps.groupBy(*keys, "block").agg(*[
        F.bitmap_count(F.bitmap_or_agg(F.when(condition, F.col("bits")).otherwise(F.lit(b"")))).alias(name)
        for name, condition in counts.items()])
    return joined.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts])
