"""Split a table into shards of near-equal size.

Sampled splitters: a size-weighted sample of the keys gives quantile
boundaries, every row falls into the range of its key, and ranges that turn out
overfull (a key that many rows share) are subdivided.  Exact totals of the
ranges then place each row on one line of bytes, which the shards cut evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import packed, stored, unpacked

RANGES_PER_SHARD = 8
SAMPLE_ROWS = 20_000


def shard_by_size(rows: DataFrame, size: Column, key: Column, shards: int,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows of equal ``key`` stay next to each other; where they outgrow a range
    they spread over several shards.  A shard's size differs from the mean by
    about one row at most.  Null sizes count as 0, a null key is a key like any
    other, repeated rows are placed one by one, and an empty table stays empty.
    ``sample_rows`` only sets how even the ranges are, never the result's balance.
    """
    t = stored(packed(rows, _size=F.coalesce(size.cast("long"), F.lit(0)), _key=F.xxhash64(key))
               .withColumn("_tie", F.xxhash64("row", F.lit(7))))
    total = t.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    ranges = shards * RANGES_PER_SHARD

    # A row is drawn with a chance in proportion to its size.
    draw = F.pmod(F.xxhash64("_tie", F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    cuts = (t.where(draw * F.lit(float(max(total, 1))) < F.col("_size") * F.lit(sample_rows))
            .agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 10_000)).first()[0])
    bounds = F.lit(sorted(set(cuts or []))).cast("array<bigint>")
    t = t.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col("_key"))))

    # Overfull ranges: as many parts as they hold fair shares of bytes.  At most one row a range.
    parts = t.groupBy("_range").agg(
        F.ceil(F.sum("_size") * F.lit(ranges) / F.lit(2.0 * max(total, 1))).alias("_parts"))
    t = (t.join(F.broadcast(parts), "_range")
         .withColumn("_part", F.pmod("_tie", F.greatest("_parts", F.lit(1)))))

    # Where each part begins on the line of all bytes; the number of parts is bounded by the ranges.
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (t.groupBy("_range", "_part").agg(F.sum("_size").alias("_b"), F.count("*").alias("_n"))
              .select("_range", "_part", F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_bytes0"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows0")))
    inside = Window.partitionBy("_range", "_part").orderBy("_key", "_tie").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("_bytes0") + F.sum("_size").over(inside) - F.col("_size") / 2
    placed = (t.join(F.broadcast(begins), ["_range", "_part"])
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                  middle * F.lit(shards) / F.lit(float(max(total, 1))))).cast("int"))
              .withColumn("_at", F.col("_rows0") + F.count("*").over(inside) - 1))
    first = placed.groupBy("shard").agg(F.min("_at").alias("_first"))
    placed = (placed.join(F.broadcast(first), "shard")
              .withColumn("slot", (F.col("_at") - F.col("_first")).cast("long")))
    return unpacked(placed, rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard: sizes in UTF-8 bytes plus 16 for the record, copies side by side."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"))
    placed = shard_by_size(sized, F.col("size"), F.col("copies"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
