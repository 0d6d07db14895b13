"""Documents linked by the Jaccard similarity of their word n-grams, by a grouped prefix join.

A document is its set of distinct shingles.  Shingles are ordered by how rare they are in
the corpus; two sets can only be similar if they share one of their rarest few (the
prefix).  Documents with the same size and the same shared part of the prefix form a
group.  Groups are joined instead of documents, and a pair of groups is dropped when sizes
and bitmaps prove that no two of their members are similar.  What is left is expanded to
members and verified on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components
from tidemart.llm.near_copies import confirmed, full_sets, pairs_with_leaders
from tidemart.llm.shingles import mixed, shingle_sets
from tidemart.llm.storage import marked, packed, stored, unpacked

# Rarity is counted over all documents in this many hashed counters (2 to this power).
COUNTER_BITS = 18
# Bits of a document's bitmap, 64 to a number.
BITMAP_NUMBERS = 16
# Rounds in which each document meets one leader, which ties large families together by as
# many pairs as they have members, before groups are joined.
LEADER_ROUNDS = 2


def shingle_rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall to each counter."""
    counters = 1 << COUNTER_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, dtype=np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), words):
                np.add.at(total, (s % np.uint64(counters)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["c", "n"])

    table = docs.select("text").mapInArrow(run, "c long, n long").groupBy("c").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(counters, dtype=np.int64)
    counts[table["c"].to_numpy()] = table["n"].to_numpy()
    return counts


def rarest_shingles(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles``, two hashes of the whole set, its ``bits`` and its rarest shingles (``prefix``).

    Each shingle flips one bit, so two sets differ by as many shingles as bits, or more.
    """
    # The counter's rank stands above the rest of the hash, so that numbers sort as rarity does; none is negative.
    top, low = np.uint64(64 - COUNTER_BITS), np.uint64(COUNTER_BITS)
    rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text"), words):
                first = (rank[(s % np.uint64(len(rank))).astype(np.int64)].astype(np.uint64) << top | s >> low) >> np.uint64(1)
                length = len(s) - -(-len(s) * percent // 100) + 1 if len(s) else 0
                odd = np.bincount((mixed(s) & np.uint64(64 * BITMAP_NUMBERS - 1)).astype(np.int64),
                                  minlength=64 * BITMAP_NUMBERS) & 1
                rows.append({"n_shingles": len(s), "k1": mixed(s).sum().view(np.int64), "k2": mixed(~s).sum().view(np.int64),
                             "bits": np.packbits(odd.astype(np.uint8)).view(np.int64),
                             "prefix": np.sort(np.partition(first, length - 1)[:length] if length else first).view(np.int64)})
            made = pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("n_shingles", pa.int64()), ("k1", pa.int64()), ("k2", pa.int64()),
                ("bits", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made.columns], ["id", *made.schema.names])

    return docs.mapInArrow(run, "id long, n_shingles long, k1 long, k2 long, bits array<long>, prefix array<long>")


def _may_be_similar(differ: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sizes, and the least number of shingles by which two sets differ, allow a link."""
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * differ <= (100 - percent) * (n + m)))


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP_NUMBERS)), F.lit(0))


def _most_in_common(a: str, b: str) -> Column:
    """What two sets share of the prefixes, as far as both reach, and all of the smaller rest."""
    one, other = F.col(f"{a}.prefix"), F.col(f"{b}.prefix")
    reach = F.least(F.element_at(one, -1), F.element_at(other, -1))
    rest = lambda side, prefix: F.col(f"{side}.n_shingles") - F.size(F.filter(prefix, lambda token: token <= reach))
    return F.size(F.array_intersect(one, other)) + F.least(rest(a, one), rest(b, other))


def possible_pairs(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that sizes, bitmaps and whole prefixes don't rule out."""

    def with_ends(pairs: DataFrame, *columns: str) -> DataFrame:
        one, other = (members.select(F.col("id").alias(end), F.struct("n_shingles", *columns).alias(side))
                      for end, side in (("a", "one"), ("b", "other")))
        return pairs.join(one, "a").join(other, "b")

    n, m = F.col("one.n_shingles"), F.col("other.n_shingles")
    pairs = with_ends(pairs, "bits").where(_may_be_similar(_differing_bits("one", "other"), n, m, percent)).select("a", "b")
    # Prefixes are long, so few pairs should carry them.
    return (with_ends(pairs, "prefix").where((100 + percent) * _most_in_common("one", "other") >= percent * (n + m))
            .select("a", "b"))


def pairs_of_groups(members: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (``id``, ``group``, ``root``, ``n_shingles``, ``bits``) that are apart and may be similar.

    Groups meet where they share a prefix token.  ``all`` and ``any`` hold the bits that all
    or some members have: a bit that all of one group and none of the other have differs for
    each of their pairs.  Groups that lie in one component (``root``) as a whole don't meet.
    """
    # Halves of a bitmap laid over each other still differ by no more bits than the sets by shingles.
    numbers = range(BITMAP_NUMBERS // 2)
    folded = [F.col("bits")[i].bitwiseXOR(F.col("bits")[i + BITMAP_NUMBERS // 2]) for i in numbers]
    groups = members.groupBy("group").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.min("root").alias("from"), F.max("root").alias("to"),
        F.array(*[F.bit_and(b) for b in folded]).alias("all"), F.array(*[F.bit_or(b) for b in folded]).alias("any"))
    placed = tokens.join(members.select("id", "group", "root"), "id")
    apart = placed.groupBy("token").agg((F.min("root") != F.max("root")).alias("apart")).where("apart")
    placed = placed.join(apart, "token", "left_semi").select("token", "group").distinct().join(groups, "group")
    a, b = placed.alias("a"), placed.alias("b")
    sure = sum((F.bit_count(F.col("a.all")[i].bitwiseAND(F.bitwise_not(F.col("b.any")[i])).bitwiseOR(
        F.col("b.all")[i].bitwiseAND(F.bitwise_not(F.col("a.any")[i])))) for i in numbers), F.lit(0))
    apart = (F.least("a.from", "b.from") != F.greatest("a.to", "b.to"))
    met = stored(a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.group") <= F.col("b.group")) & apart
                        & (100 * F.least("a.most", "b.most") >= percent * F.greatest("a.least", "b.least"))
                        & ((100 + percent) * sure <= (100 - percent) * (F.col("a.most") + F.col("b.most"))))
                 .select(F.col("a.group").alias("g"), F.col("b.group").alias("h")).distinct())
    one, other = members.alias("one"), members.alias("other")
    return (met.join(one, F.col("g") == F.col("one.group")).join(other, (F.col("h") == F.col("other.group"))
            & (F.col("one.root") != F.col("other.root"))
            & _may_be_similar(_differing_bits("one", "other"), F.col("one.n_shingles"), F.col("other.n_shingles"), percent))
            .select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")).distinct())


def linked_groups(docs: DataFrame, ones: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of ``ones``, documents of which no two have the same set; ``docs`` has their texts."""
    tokens = ones.select("id", F.explode("prefix").alias("token"))
    several = tokens.groupBy("token").agg((F.min("id") != F.max("id")).alias("several")).where("several")
    tokens = stored(tokens.join(several, "token", "left_semi"))
    # Equal hashes of different groups only make a larger group, which loses no pair.
    own = tokens.groupBy("id").agg(F.sort_array(F.collect_list("token")).alias("shared"))
    members = stored(ones.join(own, "id").select("id", "n_shingles", "bits", "prefix", F.xxhash64("n_shingles", "shared").alias("group")))

    edges = docs.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(LEADER_ROUNDS + 1):
        roots = edges.withColumnsRenamed({"a": "id", "b": "root"})
        rooted = lambda df: df.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        if turn < LEADER_ROUNDS:
            placed = rooted(tokens).select(F.col("token").alias("bucket"), "id", "root")
            pairs = pairs_with_leaders(placed).distinct()
        else:
            pairs = pairs_of_groups(rooted(members.drop("prefix")), tokens, percent)
        pairs = stored(possible_pairs(pairs, members, percent))
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        new = stored(confirmed(pairs, full_sets(marked(docs, ends).where("marked"), words), percent))
        if not new.isEmpty():
            edges = connected_components(edges.union(new))
    return edges


def join_by_ngrams(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80, carried: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to documents.

    A text is its set of distinct ``words``-word shingles (lower-cased A-Z; a shorter
    text is one shingle).  Documents whose sets have a Jaccard similarity of ``percent`` or
    more are linked; ``component_id`` is the smallest id that links lead to.  Null, empty and
    blank texts are linked with nothing.  Rows with a null id are linked with nothing and have
    no component.  Rows that repeat an id share its component; if their texts differ, each of
    them links.  An empty table stays empty.
    """
    lean = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id IS NOT NULL")
    signed = stored(rarest_shingles(lean, shingle_rarity(lean, words), words, percent))
    whole = ["k1", "k2", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*whole).agg(F.min("id").alias("rep"))
    ones = signed.join(classes.select(F.col("rep").alias("id"), *whole), ["id", *whole], "left_semi")
    edges = linked_groups(lean, ones, words, percent)

    named = classes.join(edges.withColumnsRenamed({"a": "rep", "b": "root"}), "rep", "left").select(
        *whole, F.coalesce("root", "rep").alias("root"))
    found = (signed.join(named, whole, "left").groupBy("id")
             .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("root", "id")).alias("component_id")))
    if carried == [id]:
        return found.withColumnRenamed("id", id)
    rows = packed(docs, carried, id=F.col(id).cast("long")).join(found, "id", "left")
    return unpacked(rows, carried or docs.columns, "n_shingles", "component_id")


def documents_joined_by_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's component by links of 0.9 and more on three-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return join_by_ngrams(docs, words=3, percent=90, carried=["doc_id"])
