"""Find licence notices in documents.

Every text is cut into overlapping windows of four five-word shingles.  A window's
minimum under each of 24 orders is a band of its own; windows that agree with a
template on any band retrieve it, and the share of the template's shingles that stand
around the window decides.  Related licences share much of their wording, so a notice
counts only if no better one has all that was found of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.notices import usual_notices
from tidemart.llm.storage import packed, stored, unpacked

NOTICES = usual_notices()
CONTAINED = 0.8
WINDOW, STEP = 4, 2
# A notice of one shingle is in two windows of four: it is missed with a chance of
# (3/4)^48, or one in a million.  Longer notices share more windows.
# Of long texts about as many minima are looked up as ``MARKED`` shingles have.
MARKED = 64
BANDS = [(i * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63) for i in range(1, 25)]


def with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Add ``h``: hashes of all five-word shingles, letters and digits only, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return rows.withColumn("w", words).withColumn("h", F.expr(
        "transform(slice(w, 1, greatest(size(w) - 4, 0)), (x, i) -> "
        "xxhash64(x, get(w, i + 1), get(w, i + 2), get(w, i + 3), get(w, i + 4)))")).drop("w")


def windows(step: int) -> Column:
    return F.expr(f"explode(transform(sequence(0, greatest(size(h) - 1, 0), {step}), i -> struct(i AS at, "
                  + ", ".join(f"get(h, i + {j}) AS h{j}" for j in range(WINDOW)) + ")))")


def minima(windows: DataFrame, *keep: str) -> DataFrame:
    """A row ``m`` for each band of a window ``x``: its least shingle in that band's order.

    Orders are rows, not 24 columns, so that the compiled loop stays short.
    """
    ordered = windows.select(*keep, "x", F.explode(F.array(*[F.lit(order) for order in BANDS])).alias("o"))
    return ordered.select(*keep, F.least(*[F.col(f"x.h{j}").bitwiseXOR(F.col("o")) for j in range(WINDOW)]).alias("m"))


def scan_licences(docs: DataFrame, templates: DataFrame, text: str = "text", contained: float = CONTAINED,
                  carried: list[str] | None = None) -> DataFrame:
    """One row for each document and licence found in it.

    ``templates`` has ``licence`` and ``notice``, of five words or more; it must be small
    enough to broadcast.  Adds ``licence``, ``containment`` (the best of its notices: the share
    of shingles found) and ``word`` (near which word, the first place).  A licence is left out
    if all that was found of it belongs to a longer or closer notice of another.  Null and short
    texts have no licence; repeated rows are found once; an empty table gives no rows.
    """
    # Filtered after it is stored: a filter moved below the shingles would split a text once for each word.
    known = stored(with_shingles(templates.distinct(), "notice")).where(F.size("h") > 0)
    known = known.select("licence", F.xxhash64("licence", "notice").alias("t"), F.array_distinct("h").alias("all"), "h")
    marks = minima(known.select(F.struct("t", F.size("all").alias("n")).alias("t"), windows(1).alias("x")), "t").distinct()
    marks = marks.where(F.expr(f"pmod(xxhash64(m), greatest(t.n div {MARKED}, 1)) = 0")).select("t.t", "t.n", "m")

    names = carried or docs.columns
    rows = packed(docs, carried, text=F.col(text).cast("string"))
    rows = rows.withColumn("k", F.xxhash64("row", "text"))
    cut = with_shingles(rows, "text").select("k", windows(STEP).alias("x")).select("k", "x.at", "x")
    # A long notice is compared once for each stretch of its own length, not at every place.
    stretch = F.when(F.col("n") > MARKED, F.col("n")).otherwise(1)
    found = stored(minima(cut, "k", "at").join(F.broadcast(marks), "m")
                   .select("k", "t", "at", stretch.alias("step"), F.floor(F.col("at") / stretch).cast("int").alias("part"))
                   .groupBy("k", "t", "step", "part").agg(F.min("at").alias("at")))

    full = with_shingles(rows.join(found.groupBy("k").agg(F.collect_set(F.struct("at", "t", "step", "part")).alias("found")), "k"), "text")
    full = full.select("row", "k", "h", F.explode("found").alias("f")).join(
        F.broadcast(known.select("t", "licence", "all")), F.col("f.t") == F.col("t"))
    around = F.expr(f"slice(h, greatest(f.part * f.step - size(all), 0) + 1, 2 * size(all) + f.step + {WINDOW - 1})")
    full = full.select("k", "row", "licence", "t", F.size("all").alias("n"), F.col("f.at").alias("word"),
                       F.array_intersect("all", around).alias("has"))
    full = full.where(F.size("has") >= contained * F.col("n"))
    place = F.struct(F.size("has").alias("common"), (F.size("has") / F.col("n")).alias("containment"))
    each = full.groupBy("k", "licence", "t").agg(F.first("row").alias("row"), F.max(place).alias("fit"),
                                                 F.max_by("has", F.size("has")).alias("has"), F.min("word").alias("word"))
    each = each.groupBy("k").agg(F.first("row").alias("row"), F.collect_list(F.struct("licence", "fit", "has", "word")).alias("all"))
    each = each.select("k", "row", F.explode(F.expr("""filter(all, x -> NOT exists(all, y -> y.licence != x.licence
        AND y.fit > x.fit AND size(array_except(x.has, y.has)) = 0))""")).alias("x"))
    best = each.groupBy("k", "x.licence").agg(F.first("row").alias("row"), F.max("x.fit.containment").alias("containment"),
                                              F.min("x.word").alias("word"))
    return unpacked(best, names, "licence", "containment", "word")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents name."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan_licences(docs, spark.createDataFrame(NOTICES, "licence string, notice string"), carried=["doc_id"])
