"""Quality rules: plain limits, then robust multivariate outliers per language and source.

The statistics of a text are turned into four shares.  For every language and
source the minimum-covariance-determinant method finds the mean and covariance of
the most compact part of its documents by concentration steps; documents far from
it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import packed, stored, unpacked

SPACES = " \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Smallest standard deviation that each feature is taken to have.  Most texts have no
# symbols or copied lines, and a spread of nothing would reject the first that has.
LEAST_SPREAD = (0.12, 0.08, 0.10, 0.06)
CORE = 0.75
STEPS = 3
# The median of squared distances of four normal features (chi-square, 4 degrees).
MEDIAN_SQUARE = 3.3567
FARTHEST = 7.0


def text_counts(docs: DataFrame, text: Column) -> DataFrame:
    """Add the :data:`COUNTS` of a whole text; a null text counts as empty.

    ``n_repeat_words`` are the words inside three-word windows that occur twice or
    more.  Windows sort as long integers, 36 bits of hash and 28 of place; those with
    an equal neighbour are then sorted by their words, so hashes decide nothing.
    """
    t = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = docs.select("*", F.array_remove(F.split(F.translate(t, SPACES, " " * len(SPACES)), " "), "").alias("_w"),
                    F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"))
    d = d.select("*", F.size("_w").cast("long").alias("n_words"),
                 F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                 F.expr("""CASE WHEN size(_w) > 3 THEN sort_array(transform(slice(_w, 1, size(_w) - 2),
                     (x, i) -> (xxhash64(x, get(_w, i + 1), get(_w, i + 2)) & -268435456L) | i)) END""").alias("_k")
                 ).drop("_lines")
    d = d.withColumn("_near", F.expr("""transform(filter(_k, (x, i) -> shiftright(x, 28) <=> shiftright(get(_k, i - 1), 28)
        OR shiftright(x, 28) <=> shiftright(get(_k, i + 1), 28)), x -> CAST(x & 268435455L AS INT))""")).drop("_k")
    d = d.withColumn("_near", F.expr("""sort_array(transform(_near, i ->
        struct(struct(get(_w, i) AS a, get(_w, i + 1) AS b, get(_w, i + 2) AS c) AS w, i AS i)))""")).drop("_w")
    d = d.withColumn("_at", F.expr("""sort_array(transform(filter(_near, (x, i) -> x.w <=> get(_near, i - 1).w
        OR x.w <=> get(_near, i + 1).w), x -> x.i))""")).drop("_near")
    return d.withColumn("n_repeat_words", F.expr("""coalesce(aggregate(transform(_at,
        (x, i) -> least(3, coalesce(get(_at, i + 1) - x, 3))), 0L, (a, x) -> a + x), 0L)""")).drop("_at")


def shares() -> list[Column]:
    """The four features, each near normal among ordinary texts of one kind."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log((F.col("word_chars") + 1) / (n + 1)), F.sqrt(F.col("n_symbols") / n),
            F.sqrt(F.col("n_dup_lines") * 10 / (n + 100)), F.col("n_repeat_words") / n]


def _whitened(stats: DataFrame) -> DataFrame:
    """Add the inverse Cholesky factor ``r_ij`` of the covariance ``c_ij``, row by row."""
    n = len(LEAST_SPREAD)
    for i in range(n):
        for j in range(i):
            inner = reduce(add, [F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}") for k in range(j)], F.lit(0.0))
            stats = stats.withColumn(f"l_{i}{j}", (F.col(f"c_{j}{i}") - inner) / F.col(f"l_{j}{j}"))
        inner = reduce(add, [F.col(f"l_{i}{k}") * F.col(f"l_{i}{k}") for k in range(i)], F.lit(0.0))
        stats = stats.withColumn(f"l_{i}{i}", F.sqrt(F.greatest(F.col(f"c_{i}{i}") - inner, F.lit(1e-6))))
    for i in range(n):
        for j in range(i):
            inner = reduce(add, [F.col(f"l_{i}{k}") * F.col(f"r_{k}{j}") for k in range(j, i)])
            stats = stats.withColumn(f"r_{i}{j}", -inner / F.col(f"l_{i}{i}"))
        stats = stats.withColumn(f"r_{i}{i}", 1 / F.col(f"l_{i}{i}"))
    return stats.select("_group", *[f"m_{i}" for i in range(n)],
                        *[f"r_{i}{j}" for i in range(n) for j in range(i + 1)])


def _square_distance() -> Column:
    off = [F.col("_x")[i] - F.col(f"m_{i}") for i in range(len(LEAST_SPREAD))]
    rows = [reduce(add, [F.col(f"r_{i}{j}") * off[j] for j in range(i + 1)]) for i in range(len(off))]
    return reduce(add, [r * r for r in rows])


def core_estimates(points: DataFrame, core: float = CORE, steps: int = STEPS) -> DataFrame:
    """Centre and whitening of the compact core of each ``_group`` of ``points`` (``_x``).

    Starts from medians and quartiles; each concentration step keeps the ``core``
    part of a group nearest to the last estimate and estimates again.  ``scale`` makes
    the median squared distance that of normal data.  All sums are partial
    aggregates, so a group of any size costs no single task more.
    """
    n = len(LEAST_SPREAD)
    quartiles = points.groupBy("_group").agg(*[F.percentile_approx(F.col("_x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q_{i}")
                                               for i in range(n)])
    spread = lambda i: F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i]))
    now = stored(_whitened(quartiles.select(
        "_group", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(n)],
        *[(spread(i) * spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}{j}") for i in range(n) for j in range(i, n)])))
    for _ in range(steps):
        far = points.join(now, "_group").select("_group", "_x", _square_distance().alias("_d"))
        edge = far.groupBy("_group").agg(F.percentile_approx("_d", core, 1000).alias("_edge"))
        least = lambda i, j: F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0)
        now = stored(_whitened(
            far.join(edge, "_group").where(F.col("_d") <= F.col("_edge")).groupBy("_group").agg(
                *[F.avg(F.col("_x")[i]).alias(f"m_{i}") for i in range(n)],
                *[(F.covar_pop(F.col("_x")[i], F.col("_x")[j]) + least(i, j)).alias(f"c_{i}{j}")
                  for i in range(n) for j in range(i, n)])))
    middle = points.join(now, "_group").groupBy("_group").agg(F.percentile_approx(_square_distance(), 0.5, 1000).alias("_mid"))
    return now.join(middle, "_group").withColumn("scale", F.greatest(F.col("_mid") / MEDIAN_SQUARE, F.lit(1.0))).drop("_mid")


def judge_documents(docs: DataFrame, farthest: float = FARTHEST,
                    carried: list[str] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``distance`` and ``kept`` to documents.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.
    The others are held against their ``lang`` and ``source`` (null is a group too);
    ``kept`` says that the distance is at most ``farthest`` standard deviations.  A
    document that is alone in its group is its centre and stays.  Null texts are empty
    and fail, repeated rows are judged alike, an empty table stays empty.  Only the
    ``carried`` columns of the input are returned, if given.
    """
    group = F.xxhash64(F.struct(F.col("lang"), F.col("source")), F.col("lang").isNull(), F.col("source").isNull())
    t = packed(docs, carried, _group=group, _text=F.col("text"))
    counted = text_counts(t, F.col("_text")).drop("_text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed).withColumn("_x", F.array(*shares())))
    # Stored, so that Spark knows its size and need not shuffle the documents to join it.
    core = stored(core_estimates(counted.where(~F.col("base_failed")).select("_group", "_x")))
    judged = (counted.join(core, "_group", "left")
              .withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(_square_distance() / F.col("scale"))))
              .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= farthest, F.lit(True))))
    return unpacked(judged, carried or docs.columns, *COUNTS, "base_failed", "distance", "kept")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_documents(docs, carried=["doc_id"]).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
