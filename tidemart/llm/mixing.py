"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight
(Efraimidis and Spirakis).  A source first gives as many complete epochs as its
target holds; the rest is filled in key order.  What a source gives is one small
rule - epochs, the last key that still fits, and one document that closes the
gap - so the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.quality import COUNTS, text_counts
from tidemart.llm.storage import packed, stored, unpacked

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
# Slices of the key line in which sizes are summed before any row is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_quality(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``quality``, a weight from 0 to 1 by the whole text.

    It is the share of words outside repeated passages, less for symbols and copied lines
    among the words, and half of that for a text that does not end like a sentence.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    ends = F.rtrim(F.substring(text, -8, 8)).rlike(r"""[.!?…。]["'”»)]*$""")
    clean = (1 - F.col("n_repeat_words") / n) / (1 + 10 * (F.col("n_symbols") + F.col("n_dup_lines")) / n)
    return text_counts(docs, text).withColumn("quality", clean * F.when(ends, 1.0).otherwise(0.5)).drop(*COUNTS)


def _source_key(source: Column) -> Column:
    """Text that sorts as the sources do, by code point with null last."""
    return F.when(source.isNull(), F.lit("t")).otherwise(F.concat(F.lit("s"), source.cast("string")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int = MAX_EPOCHS) -> DataFrame:
    """Targets for ``_source``, ``source_size``: shares by weight of the sum of all sizes.

    No target exceeds ``most`` times its source; what is above goes to the others by
    weight until none is above.  That is one common level: a target is the smaller of
    its cap and level x weight.  One row a source.
    """
    line = Window.orderBy("_source")
    n = F.lit(len(weights))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(line) - 1, n) + 1).cast("int"))
    s = sizes.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), "_source")
    capped = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_w = F.sum("_w").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    s = s.withColumn("_level", (F.sum("source_size").over(everything) - capped) / open_w)
    below = F.when(F.col("_level") < F.col("_cap") / F.col("_w"), F.struct(F.col("_cap") / F.col("_w"), "_source", "_level"))
    s = s.withColumn("_common", F.min(below).over(everything)["_level"])
    return s.select("_source", "source_size",
                    F.coalesce(F.least("_cap", F.col("_common") * F.col("_w")), "_cap").alias("target"))


def mix_sources(docs: DataFrame, id: Column, source: Column, size: Column, quality: Column,
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the row.

    ``weights`` go to the sources in code point order, null last, repeating.  Null
    sizes count as 0 and null or non-positive qualities as very small.  Rows of one
    id are taken together.  An empty table stays empty.  The same rows give the same mix.
    """
    u = (F.pmod(F.xxhash64(id, F.lit(seed)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    w = F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-6))
    # 1 - exp(-key): the same order as the exponential key, but between 0 and 1.
    t = packed(docs, _source=_source_key(source), size=F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)),
               _key=F.struct((1 - F.pow(u, 1 / w)).alias("k"), F.coalesce(id.cast("string"), F.lit("")).alias("id")))
    lean = stored(t.select("_source", "size", "_key", F.floor(F.col("_key.k") * SLICES).alias("_slice")))

    slices = lean.groupBy("_source", "_slice").agg(F.sum("size").alias("_sum"))
    targets = source_targets(slices.groupBy("_source").agg(F.sum("_sum").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("_epochs", epochs.cast("int"))
                     .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))

    # The slice in which a source's rest runs out, then the last row in it that still fits.
    so_far = F.sum("_sum").over(Window.partitionBy("_source").orderBy("_slice"))
    edge = (slices.withColumn("_before", so_far - F.col("_sum")).join(targets, "_source")
            .where(F.col("_before") + F.col("_sum") > F.col("_rest"))
            .groupBy("_source").agg(F.min(F.struct("_slice", "_before", "_rest")).alias("_e"))
            .select("_source", "_e.*"))
    running = F.col("_before") + F.sum("size").over(Window.partitionBy("_source").orderBy("_key"))
    last = (lean.join(edge, ["_source", "_slice"]).withColumn("_run", running)
            .where(F.col("_run") <= F.col("_rest"))
            .groupBy("_source").agg(F.max(F.struct("_key", "_run")).alias("_last")))
    cuts = stored(edge.join(last, "_source", "left").select(
        "_source",
        F.coalesce(F.col("_last._key"), F.struct((F.col("_slice") / F.lit(float(SLICES))).alias("k"), F.lit("").alias("id"))).alias("_cut"),
        (F.col("_rest") - F.coalesce("_last._run", "_before")).alias("_gap")))

    # One more document, if its size comes nearer to the target than leaving the gap open.
    off = F.abs(F.col("size") - F.col("_gap"))
    closing = (lean.join(cuts, "_source").where((F.col("_key") > F.col("_cut")) & (off < F.col("_gap")))
               .groupBy("_source").agg(F.min(F.struct(off.alias("off"), "_key")).alias("_c"))
               .select("_source", F.col("_c._key").alias("_closing")))
    rules = stored(targets.join(cuts, "_source", "left").join(closing, "_source", "left"))
    more = F.coalesce((F.col("_key") <= F.col("_cut")) | F.col("_key").eqNullSafe(F.col("_closing")), F.lit(False))
    mixed = t.join(rules, "_source").withColumn("copies", F.col("_epochs") + (more & (F.col("_rest") > 0)).cast("int"))
    return unpacked(mixed, docs.columns, "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes; sizes are words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lean = stored(with_quality(docs, F.col("text")).select("doc_id", "source", word_count(F.col("text")).alias("words"),
                                                           "quality"))
    mixed = mix_sources(lean, F.col("doc_id"), F.col("source"), F.col("words"), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
