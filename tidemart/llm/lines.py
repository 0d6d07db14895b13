"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles; a shorter one is a single shingle.  Shingles are ordered by how rare they
are in the corpus, and two lines can only be similar if they share one of their
rarest few (the prefix) at fitting places and have fitting sizes.  A bitmap of each
line bounds how many shingles two lines differ by, which rules out most other pairs
inside the join; the rest are verified on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.near_copies import confirmed, full_sets
from tidemart.llm.shingles import mixed, shingles, short_shingles, text_pieces, word_hashes
from tidemart.llm.storage import marked, packed, stored, unpacked

WORDS = 5
PERCENT = 80
# Rarity is counted over all documents in this many hashed counters.
COUNTERS = 1 << 16
# Every executor knows this many of the lines that repeat most often.
COMMON = 10_000
# The numbers of a text's lines that are not blank.
WORDY_LINES = r"""filter(transform(split(text, '\n'), (x, i) -> if(x rlike '[^\\x20\\x09-\\x0D]', i, -1)), i -> i >= 0)"""


def _line_shingles(texts: pa.Array):
    """``(text number, line number, shingles, their line)`` of the lines that are not blank."""
    for first, last, data, offsets in text_pieces(texts):
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.union1d(offsets[:-1], breaks[breaks < len(data)]) if len(data) else offsets[:1]
        doc = np.searchsorted(offsets, starts, side="right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, offsets)[doc]
        words, at = word_hashes(data, np.append(starts, len(data)))
        line, found = short_shingles(words, at, WORDS)
        if len(words) >= WORDS:
            of = np.repeat(np.arange(len(starts)), np.diff(at))
            inside = of[:-WORDS + 1] == of[WORDS - 1:]
            line = np.r_[line, of[:-WORDS + 1][inside]]
            found = np.r_[found, shingles(words, WORDS)[inside]]
        yield first + doc, number, found, line


def _distinct(line: np.ndarray, found: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where each line's distinct shingles are, line by line and sorted by ``rank``."""
    order = np.lexsort((rank, line))
    line, found = line[order], found[order]
    return order[np.r_[True, (line[1:] != line[:-1]) | (found[1:] != found[:-1])][:len(line)]]


def _set_hashes(line: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line's distinct shingles begin, and a hash of its whole set."""
    begin = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    return begin, np.add.reduceat(mixed(found), begin)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all lines fall to each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, found, _ in _line_shingles(batch.column("text")):
                total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["c", "n"])

    counts = np.zeros(COUNTERS, dtype=np.int64)
    for c, n in docs.select("text").mapInArrow(run, "c long, n long").groupBy("c").agg(F.sum("n")).collect():
        counts[c] = n
    return counts


def line_prefixes(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Every line's place (``id``, ``line``), set hash, set size, bitmap and rarest shingles, rarest first.

    Each shingle flips one of the 128 bits of ``low`` and ``high``, so the bits in which two
    lines differ are never more than the shingles in which they do.  Sets so small that one
    shingle more or less is too much resemble only equal ones and get no prefix.
    """
    # The counter's rank stands above the hash, so that numbers sort as rarity does.
    rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable").astype(np.uint64) << np.uint64(47)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, number, found, line in _line_shingles(batch.column("text")):
                token = rank[(found % np.uint64(COUNTERS)).astype(np.int64)] | (found >> np.uint64(17))
                new = _distinct(line, found, token)
                token, line, found = token[new], line[new], found[new]
                if not len(line):
                    continue
                begin, whole = _set_hashes(line, found)
                size = np.diff(np.r_[begin, len(line)])
                flip, upper = np.uint64(1) << (found & np.uint64(63)), (found & np.uint64(64)) > 0
                low, high = (np.bitwise_xor.reduceat(np.where(half, flip, np.uint64(0)), begin) for half in (~upper, upper))
                prefix = np.where(100 * size < percent * (size + 1), 0, size - -(-size * percent // 100) + 1)
                keep = np.arange(len(line)) - np.repeat(begin, size) < np.repeat(prefix, size)
                at = line[begin]
                offsets = pa.array(np.r_[0, np.cumsum(prefix)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc[at])), pa.array(number[at].astype(np.int32)),
                     pa.array(whole.view(np.int64)), pa.array(size.astype(np.int32)),
                     pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(token[keep].view(np.int64)))],
                    ["id", "line", "whole", "size", "low", "high", "prefix"])

    return docs.select("id", "text").mapInArrow(
        run, "id long, line int, whole long, size int, low long, high long, prefix array<long>")


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether sizes, places of a shared shingle and bitmaps allow two lines to be similar."""
    n, m = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = 1 + F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos")) - 1 + F.least(F.col(f"{a}.pos"), F.col(f"{b}.pos"))
    differ = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))
            & ((100 + percent) * differ <= (100 - percent) * (n + m)))


def repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    """``id``, ``line`` of all lines of ``docs`` (``id``, ``text``) with a similar earlier line.

    If an earlier line has the same shingles, ``whole`` is their hash and ``first`` the first such line.
    """
    lines = stored(line_prefixes(docs, shingle_counts(docs), percent).withColumn("n", F.monotonically_increasing_id()))
    first = lines.groupBy("whole", "size").agg(F.min(F.struct("id", "line", "n")).alias("first"))
    equal = (lines.join(first, ["whole", "size"])
             .where(F.struct("id", "line") > F.struct("first.id", "first.line"))
             .select("id", "line", "whole", F.struct("first.id", "first.line").alias("first")))

    # Lines without a prefix have met all that they resemble.
    lines = lines.where(F.size("prefix") > 0)
    ones = lines.join(first.select("first.n"), "n", "left_semi")
    group = Window.partitionBy("token")
    # Most tokens occur once, so they travel with a line's number alone; the rest of the line joins those that stay.
    several = stored(ones.select("n", F.posexplode("prefix").alias("pos", "token"))
                     .withColumn("lines", F.count("*").over(group)).where("lines > 1"))
    here = F.struct("id", "line", "size", "pos", "low", "high")
    shared = stored(several.join(lines.select("n", "id", "line", "size", "low", "high"), "n")
                    .select("token", "lines", here.alias("it"), F.min(here).over(group).alias("lead")))

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs.select(F.struct("it.id", "it.line").alias("a"), F.struct("by.id", "by.line").alias("b"))
                       .distinct())
        asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("at"))
                       .groupBy("at.id").agg(F.collect_set("at.line").alias("asked")))
        # Only the texts that are asked for may be shuffled.
        texts = (marked(docs, asked).where("marked").join(asked, "id").select("id", F.split("text", "\n").alias("all"), F.explode("asked").alias("line"))
                 .select(F.struct("id", "line").alias("id"), F.expr("get(all, line)").alias("text")))
        return stored(confirmed(pairs, full_sets(texts, WORDS), percent).select("a").distinct())

    # Most repeats are near the first line that has the shingle; the others meet all earlier ones.
    earlier = F.struct("by.id", "by.line") < F.struct("it.id", "it.line")
    near = similar(shared.withColumnRenamed("lead", "by").where(earlier & _fits("it", "by", percent)))
    # Where only two lines have a shingle, the later one has met the first.
    more = shared.where("lines > 2")
    left = more.join(near, F.struct("it.id", "it.line") == F.col("a"), "left_anti")
    rest = (left.join(more.select("token", F.col("it").alias("by")), "token")
            .where(earlier & (F.col("by") != F.col("lead")) & _fits("it", "by", percent)))
    return equal.unionByName(near.union(similar(rest)).select("a.*"), allowMissingColumns=True)


def places_by_document(repeated: DataFrame, common: DataFrame, docs: DataFrame) -> DataFrame:
    """``id``, its ``gone`` lines, and whether its text alone tells them.

    It does if all lines that are not blank go (``all_go``), or else if all that go are ``common`` (``only_common``).
    """
    known = F.broadcast(common.select("whole", F.lit(True).alias("common")))
    gone = (repeated.join(known, "whole", "left").groupBy("id")
            .agg(F.collect_set("line").alias("gone"), F.bool_and(F.coalesce("common", F.lit(False))).alias("common")))
    # Rows that repeat an id lose each other's lines, which their own text doesn't tell.
    sizes = docs.groupBy("id").agg(F.count("*").alias("rows"), F.max(F.size(F.expr(WORDY_LINES))).alias("lines"))
    every = F.size("gone") == F.col("lines")
    return gone.join(sizes, "id").select("id", "gone", (every & (F.col("rows") == 1)).alias("all_go"),
                                         (~every & F.col("common") & (F.col("rows") == 1)).alias("only_common"))


def common_places(id: Column, text: Column, common: list) -> Column:
    """The numbers of a text's lines that are ``common`` (``whole``, ``first``), without the first of each."""
    common = sorted((r.whole, r.first.id, r.first.line) for r in common)
    whole, first_id, first_line = np.array(common, dtype=np.int64).reshape(-1, 3).T

    def run(ids: pa.Array, texts: pa.Array) -> pa.Array:
        ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
        rows, places = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for doc, number, found, line in _line_shingles(texts):
            new = _distinct(line, found, found)
            line, found = line[new], found[new]
            if len(line):
                begin, hashes = _set_hashes(line, found)
                doc, number, hashes = doc[line[begin]], number[line[begin]], hashes.view(np.int64)
                at = np.minimum(np.searchsorted(whole, hashes), len(whole) - 1)
                again = (whole[at] == hashes) & ((first_id[at] != ids[doc]) | (first_line[at] != number))
                rows.append(doc[again])
                places.append(number[again])
        offsets = np.r_[0, np.cumsum(np.bincount(np.concatenate(rows), minlength=len(texts)))]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(places).astype(np.int32)))

    return F.arrow_udf(run, "array<int>")(id, text)


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT,
                          carried: list[str] | None = None) -> DataFrame:
    """Replace the text by its lines that no earlier line resembles; add ``n_lines`` and ``n_removed``.

    Lines are similar if their sets of five-word shingles (lower-cased A-Z) are by
    ``percent`` or more; a line of fewer words is one shingle, so only its repeats go.
    Earlier means a smaller id, then a smaller line number.  Blank lines always stay.  A
    null text stays null and has no lines; documents with a null id stay as they are; rows
    that repeat an id count as one document; an empty table stays empty.
    """
    names = carried or docs.columns
    rows = packed(docs, carried, id=F.col(id).cast("long"), text=F.col(text).cast("string"))
    lean = rows.select("id", "text").where("id IS NOT NULL")
    repeated = stored(repeated_lines(lean, percent))
    common = (repeated.where("whole IS NOT NULL").groupBy("whole").agg(F.count("*").alias("n"), F.min("first").alias("first"))
              .orderBy(F.desc("n"), "whole").limit(COMMON).select("whole", "first").collect())
    known = docs.sparkSession.createDataFrame([(r.whole,) for r in common], "whole long")
    gone = stored(places_by_document(repeated, known, lean))
    # Most repeats are common lines or copies of whole texts: those texts stay where they are, only the others are shuffled.
    rows = marked(rows, gone.where("NOT all_go AND NOT only_common"))
    here = marked(marked(rows.where("NOT marked"), gone.where("all_go"), "all_go"), gone.where("only_common"), "only_common")
    here = here.withColumn("common", common_places(F.col("id"), F.when(F.col("only_common"), F.col("text")), common))
    here = here.withColumn("gone", F.when(F.col("all_go"), F.expr(WORDY_LINES)).when(F.col("only_common"), F.col("common")))
    columns = ["row", "id", "text", "gone"]
    rows = rows.where("marked").join(gone, "id", "left").select(columns).union(here.select(columns))
    done = (rows.withColumn("all", F.split("text", "\n"))
            .withColumn("n_lines", F.coalesce(F.size("all"), F.lit(0)))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
            .withColumn("n_removed", F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))))
    stay = F.expr("array_join(transform(array_except(sequence(0, size(all) - 1), gone), i -> get(all, i)), '\n')")
    done = done.withColumn(text, F.when(F.col("gone").isNull(), F.col("text")).otherwise(stay))
    return unpacked(done.drop("text") if text != "text" else done, names, text, "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the lines that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_lines(docs, carried=["doc_id"])
