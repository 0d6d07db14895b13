"""Near-duplicate documents by min-max hashing, with every link confirmed on full sets.

Each hash permutation gives two signature values, its minimum and its maximum over
the text's shingles, so half the hash evaluations make a signature.  Documents that
agree on a band of values are candidates; a candidate pair becomes a link only when
the whole shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components
from tidemart.llm.shingles import mixed, shingle_sets
from tidemart.llm.storage import marked, packed, stored, unpacked

# 40 permutations give 80 values: 20 bands of 4.  A pair of similarity 0.8 shares no
# band with a chance of 3 in 100,000, one of 0.9 with less than 1 in 10^9.
PERMUTATIONS = 40
ROWS = 4
STEP = 4096
# Rounds in which each document is held against one leader of its buckets, before
# all pairs that are still apart are.
LEADER_ROUNDS = 2
# Of the 320 bits of two sketches about 32 differ at a similarity of 0.8.  More than 76 do
# with a chance of about one in a million.
SKETCH_BITS = 4
MOST_DIFFERENT = 76
# Bits of the bitmap of a whole set, 64 to a number.
BITMAP_NUMBERS = 16


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(factors), dtype=np.uint64)
    for i in range(0, len(shingles), STEP):
        h = factors[:, None] * shingles[None, i:i + STEP]
        np.minimum(low, h.min(axis=1), out=low)
        np.maximum(high, h.max(axis=1), out=high)
    return np.concatenate([low, high])


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, two hashes of the whole set, ``bands``, a ``sketch`` of the signature and ``bits``.

    The sketch has the lowest :data:`SKETCH_BITS` of every value, 64 to a number.  Each shingle flips one of the
    ``bits``, so two sets differ by as many shingles as bits, or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
        band = np.arange(2 * PERMUTATIONS // ROWS, dtype=np.uint64)
        for batch in batches:
            sizes, keys, bands, sketches, maps = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                keys.append((mixed(s).sum(), mixed(~s).sum()))
                odd = np.bincount((mixed(s) & np.uint64(64 * BITMAP_NUMBERS - 1)).astype(np.int64), minlength=64 * BITMAP_NUMBERS)
                maps.append(np.packbits((odd & 1).astype(np.uint8)).view(np.int64))
                if len(s):
                    values = _signature(s, factors)
                    bits = np.unpackbits(values.astype(np.uint8)[:, None], axis=1, count=SKETCH_BITS, bitorder="little")
                    sketches.append(np.packbits(bits).view(np.int64).tolist())
                    rows = values.reshape(-1, ROWS)
                    h = band.copy()
                    for i in range(ROWS):
                        h = mixed(h * np.uint64(31) + rows[:, i])
                    bands.append(h.view(np.int64))
                else:
                    sketches.append([])
                    bands.append(band[:0].view(np.int64))
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(maps, pa.list_(pa.int64()))],
                ["id", "n_shingles", "k1", "k2", "bands", "sketch", "bits"])

    return docs.mapInArrow(run, "id long, n_shingles long, k1 long, k2 long, bands array<long>, sketch array<long>, bits array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id`` and all distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["id", "s"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, s array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets have a similarity of ``percent`` or more."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    # A set of both ends: rows that repeat an id bring the same entry twice.
    together = ends.join(sets, "id").groupBy("a", "b").agg(F.collect_set(F.struct("id", "s")).alias("s"))
    one, other = F.col("s")[0]["s"], F.col("s")[1]["s"]
    common = F.size(F.array_intersect(one, other))
    union = F.size(one) + F.size(other) - common
    return together.where(F.size("s") > 1).where(100 * common >= percent * union).select("a", "b")


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 80, carried: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to documents.

    A text is its set of distinct ``words``-word shingles (lower-cased A-Z; a shorter
    text is one shingle).  Documents with a set similarity of ``percent`` or more are
    linked; ``component_id`` is the smallest id that links lead to and only that
    document is ``kept``.  Null, empty and blank texts are linked with nothing.  Rows
    with a null id are linked with nothing, have no component and are kept.  Rows that
    repeat an id share its component.  An empty table stays empty.
    """
    lean = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    lean = lean.where(F.col("id").isNotNull())
    signed = stored(signatures(lean, words))
    # Equal sets are one class, which its smallest id stands for.
    classes = (signed.where(F.col("n_shingles") > 0).groupBy("k1", "k2", "n_shingles")
               .agg(F.min("id").alias("rep")))
    lone = signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    buckets = lone.select("id", F.explode("bands").alias("bucket"))
    several = buckets.groupBy("bucket").agg((F.min("id") != F.max("id")).alias("several")).where("several")
    buckets = stored(buckets.join(several, "bucket", "left_semi"))
    sketches = stored(lone.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "sketch", "bits"))
    components = linked_buckets(buckets, lean, sketches, words, percent)

    named = classes.join(components.withColumnsRenamed({"a": "rep", "b": "root"}), "rep", "left").select(
        "k1", "k2", "n_shingles", F.coalesce("root", "rep").alias("root"))
    found = signed.join(named, ["k1", "k2", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("root", "id").alias("component_id")).distinct()
    if carried == [id]:
        return found.select(F.col("id").alias(id), "n_shingles", "component_id",
                            (F.col("id") == F.col("component_id")).alias("kept"))
    rows = packed(docs, carried, id=F.col(id).cast("long")).join(found, "id", "left")
    rows = rows.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    return unpacked(rows, carried or docs.columns, "n_shingles", "component_id", "kept")


def pairs_with_leaders(placed: DataFrame) -> DataFrame:
    """Each document with one leader from its buckets that is in another component (``root``).

    The leader is the document that shares the most buckets with documents outside their
    bucket's largest component: the text that a family of edited copies goes back to
    shares more of them than its copies do.
    """
    outside = (placed.groupBy("bucket", "root").count().groupBy("bucket")
               .agg((F.sum("count") - F.max("count")).alias("outside")).where("outside > 0"))
    open_ = placed.join(outside, "bucket")
    reach = open_.groupBy("id").agg(F.sum("outside").alias("reach"))
    leaders = (open_.join(reach, "id").groupBy("bucket")
               .agg(F.min(F.struct((-F.col("reach")).alias("rank"), "id", "root")).alias("lead")))
    return (open_.join(leaders, "bucket").where(F.col("root") != F.col("lead.root"))
            .groupBy("id").agg(F.min("lead").alias("lead"))
            .select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")))


def may_be_similar(percent: int) -> Column:
    """Whether sizes, bitmaps and sketches of the documents ``one`` and ``other`` allow a link."""
    n, m = F.col("one.n_shingles"), F.col("other.n_shingles")
    differ = lambda column, numbers: sum((F.bit_count(F.col(f"one.{column}")[i].bitwiseXOR(F.col(f"other.{column}")[i]))
                                          for i in range(numbers)), F.lit(0))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * differ("bits", BITMAP_NUMBERS) <= (100 - percent) * (n + m))
            & (differ("sketch", 2 * PERMUTATIONS * SKETCH_BITS // 64) <= MOST_DIFFERENT))


def pairs_apart(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket but in different components (``root``) that may be similar enough.

    Only documents outside a bucket's largest component look for partners.  Set sizes
    and sketches rule out most pairs inside the join, before they become rows.
    """
    parts = placed.groupBy("bucket", "root").count()
    main = (parts.groupBy("bucket").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    known = placed.join(main, "bucket").join(sketches, "id")
    one, other = known.where("root != main").alias("one"), known.alias("other")
    return one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.root") != F.col("other.root"))
                    & may_be_similar(percent)).select(
        F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))


def linked_buckets(buckets: DataFrame, texts: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of the documents that share buckets and are similar enough.

    First each document is held against one leader at a time, which ties large groups
    together by as many pairs as they have members.  Then all pairs in a bucket whose
    ends are still in different components are tested, so no link between components
    is lost.  Pairs inside a component need no test.
    """
    spark = buckets.sparkSession
    edges = spark.createDataFrame([], "a long, b long")
    for turn in range(LEADER_ROUNDS + 1):
        roots = edges.withColumnsRenamed({"a": "id", "b": "root"})
        placed = buckets.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
        if turn < LEADER_ROUNDS:
            one, other = (sketches.select(F.col("id").alias(end), F.struct("n_shingles", "sketch", "bits").alias(side))
                          for end, side in (("a", "one"), ("b", "other")))
            pairs = pairs_with_leaders(placed).distinct().join(one, "a").join(other, "b").where(may_be_similar(percent))
        else:
            pairs = pairs_apart(placed, sketches, percent)
        pairs = stored(pairs.select("a", "b").distinct())
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        new = stored(confirmed(pairs, full_sets(marked(texts, ends).where("marked"), words), percent))
        if not new.isEmpty():
            edges = connected_components(edges.union(new))
    return edges


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_copies(docs, words=2, carried=["doc_id"])
