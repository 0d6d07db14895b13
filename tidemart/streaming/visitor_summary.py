"""First visits, bounces and the visitor summary as a stream that loses no late page.

A windowed aggregate has to wait for late rows or drop them.  This job does neither: each
micro-batch adds to the summary what its pages change, whichever windows they belong to.  Pages
that come later than a 10-second watermark would allow are marked and also kept in a side table.

Page views, sessions and durations only add up.  A late page can also change what was
counted before: it may be its device's first visit of a day, or follow an entry that
looked like a bounce.  Only those devices and times are looked at again, and the summary gets
one row that takes back the old count and one that adds the new.  So its rows of one window
and key add up to what a batch job over the whole log gives.

Tables under ``out``, each with a folder per batch that a replay overwrites: ``pages``, ``late``, ``firsts``
(first visits), ``bounces``, ``marks`` (high mark) and ``summary``; all but ``marks`` are partitioned by day.
Batches have to come in the order of arrival.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.time import local_date, tumbling
from tidemart.operators import clickstream as C
from tidemart.operators.stats import VISITOR_KEYS, VISITOR_MEASURES

PAGE_FIELDS = ["mid", "seq", "ts_ms", "dt", "page_id", "uid", "is_entry", "during_time", *VISITOR_KEYS]
VISIT_FIELDS = ["page_id", "uid", "ts", *VISITOR_KEYS, "late_ms"]


def _earlier(spark: SparkSession, out: str, table: str, like: DataFrame, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` left in a table; none before the first."""
    try:
        return spark.read.parquet(f"{out}/{table}").where(F.col("batch_id") < batch_id).select(like.columns)
    except AnalysisException:
        return like.limit(0)


def _keep(df: DataFrame, out: str, table: str, batch_id: int) -> DataFrame:
    """Write a batch's rows of a table, in place of those of an earlier attempt, and read them back."""
    path = f"{out}/{table}/batch_id={batch_id}"
    by_day = ["dt"] if "dt" in df.columns else []
    df.write.mode("overwrite").partitionBy(*by_day).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _counts(rows: DataFrame, name: str, change: int | Column) -> DataFrame:
    return rows.select("ts", *VISITOR_KEYS, "late_ms", F.lit(change).cast("bigint").alias(name))


def first_visit_changes(new: DataFrame, firsts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First visits of a device and day that ``new`` pages bring, and those of ``firsts`` that they replace."""
    found = C.daily_unique_visits(new, VISIT_FIELDS)
    known = (firsts.join(found.select("mid", "dt"), ["mid", "dt"], "left_semi").groupBy("mid", "dt")
             .agg(F.min(F.struct("ts_ms", "seq", *VISIT_FIELDS)).alias("old")))
    both = found.join(known, ["mid", "dt"], "left").where(
        F.col("old").isNull() | (F.struct("ts_ms", "seq") < F.struct("old.ts_ms", "old.seq")))
    return both.drop("old"), both.where("old IS NOT NULL").select("old.*")


def bounce_changes(new: DataFrame, pages: DataFrame, timeout_ms: int = C.BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Entries that bounce only with (``change`` 1) or only without (-1) the ``new`` pages beside the stored ones.

    Only a page within the timeout decides over an entry, so a device's pages in the time slices
    around a new one are enough; at their edges both results err alike and cancel out.
    """
    at = F.floor(F.col("ts_ms") / F.lit(timeout_ms))
    touched = new.select("mid", F.explode(F.array(at - 1, at, at + 1)).alias("_at")).distinct()
    near = pages.withColumn("_at", at).join(touched, ["mid", "_at"], "left_semi").drop("_at")
    now, before = (C.bounces(p, timeout_ms).withColumn("change", F.lit(sign)) for p, sign in ((near.unionByName(new), 1), (near, -1)))
    return _added_up(now.unionByName(before)).where("change != 0")


def _added_up(bounces: DataFrame) -> DataFrame:
    rest = [c for c in bounces.columns if c not in ("seq", "change")]
    return (bounces.groupBy("seq").agg(F.any_value(F.struct(*rest)).alias("r"), F.sum("change").cast("int").alias("change"))
            .select("seq", "r.*", "change"))


def summarise_batch(batch: DataFrame, batch_id: int, out: str, width: str = "10 seconds") -> None:
    """Add one micro-batch of page records to the tables under ``out``."""
    spark = batch.sparkSession
    batch = batch.select(*PAGE_FIELDS, F.timestamp_millis("ts_ms").alias("ts"))
    marks = batch.agg(F.max("ts_ms").alias("ts_ms"))
    seen = _earlier(spark, out, "marks", marks, batch_id).agg(F.max("ts_ms")).first()[0]
    new = _keep(C.mark_late(batch, seen_ms=seen), out, "pages", batch_id)
    _keep(new.where("late_ms IS NOT NULL"), out, "late", batch_id)

    # A batch touches few days, and only these are read again.
    days = [r.dt for r in new.select("dt").distinct().collect()]
    around = F.col("dt").isin(days) | F.date_add("dt", 1).isin(days) | F.date_sub("dt", 1).isin(days)
    found, replaced = first_visit_changes(
        new, _earlier(spark, out, "firsts", C.daily_unique_visits(new, VISIT_FIELDS), batch_id)
        .where(F.col("dt").isin(days)))
    found = _keep(found, out, "firsts", batch_id)
    bounces = _keep(bounce_changes(new, _earlier(spark, out, "pages", new, batch_id).where(around)), out, "bounces", batch_id)

    views = new.select("ts", *VISITOR_KEYS, "late_ms", F.lit(1).cast("bigint").alias("pv_ct"),
                       F.col("is_entry").cast("bigint").alias("sv_ct"), F.coalesce("during_time", F.lit(0)).alias("dur_sum"),
                       F.col("ts_ms").alias("page_ms"))
    changes = views
    for rows in (_counts(found, "uv_ct", 1), _counts(replaced, "uv_ct", -1), _counts(bounces, "uj_ct", F.col("change"))):
        changes = changes.unionByName(rows, allowMissingColumns=True)
    late = F.col("late_ms").isNotNull().alias("late")
    summed = changes.groupBy(tumbling(F.col("ts"), width).alias("w"), *VISITOR_KEYS, late).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in VISITOR_MEASURES],
        F.max(F.when(F.col("pv_ct") == 1, F.col("late_ms"))).alias("max_lag_ms"), F.max("page_ms").alias("ts"))
    changed = F.col("ts").isNotNull() | (F.col("uv_ct") != 0) | (F.col("uj_ct") != 0)
    _keep(summed.where(changed).select(F.col("w.start").alias("stt"), F.col("w.end").alias("edt"),
                                       local_date(F.col("w.start")).alias("dt"), *VISITOR_KEYS, "late", *VISITOR_MEASURES,
                                       "max_lag_ms", "ts"), out, "summary", batch_id)
    # Last, so that it stands for the whole batch.
    _keep(marks, out, "marks", batch_id)


def start_visitor_summary(pages: DataFrame, out: str, checkpoint: str, width: str = "10 seconds") -> StreamingQuery:
    """Keep the summary under ``out`` current from a stream of page records (the split's ``page`` output)."""
    return (pages.writeStream.foreachBatch(lambda batch, batch_id: summarise_batch(batch, batch_id, out.rstrip("/"), width))
            .option("checkpointLocation", checkpoint).start())


def read_first_visits(spark: SparkSession, out: str) -> DataFrame:
    """Each device's first entry page of each local day, as known so far."""
    return C.daily_unique_visits(spark.read.parquet(f"{out.rstrip('/')}/firsts").withColumn("is_entry", F.lit(True)), VISIT_FIELDS)


def read_bounces(spark: SparkSession, out: str) -> DataFrame:
    """Entry pages that nothing followed within the timeout, as known so far."""
    return _added_up(spark.read.parquet(f"{out.rstrip('/')}/bounces").drop("batch_id")).where("change > 0").drop("change")


def read_visitor_summary(spark: SparkSession, out: str, only: Column | None = None) -> DataFrame:
    """The summary with late pages where they belong.  ``only`` picks days or windows before anything is read."""
    rows = _summary(spark, out, only)
    return (rows.groupBy("stt", "edt", "dt", *VISITOR_KEYS)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in VISITOR_MEASURES], F.max("ts").alias("ts")))


def read_summary_in_time(spark: SparkSession, out: str, only: Column | None = None) -> DataFrame:
    """The summary of pages in time, with ``late_ct`` and ``max_lag_ms`` of the late ones aside."""
    in_time = lambda c: F.coalesce(F.sum(F.when(~F.col("late"), F.col(c))), F.lit(0)).cast("bigint").alias(c)
    return _summary(spark, out, only).groupBy("stt", "edt", *VISITOR_KEYS).agg(
        *[in_time(c) for c in VISITOR_MEASURES],
        F.coalesce(F.sum(F.when(F.col("late"), F.col("pv_ct"))), F.lit(0)).cast("bigint").alias("late_ct"),
        F.max("max_lag_ms").alias("max_lag_ms"))


def _summary(spark: SparkSession, out: str, only: Column | None) -> DataFrame:
    rows = spark.read.parquet(f"{out.rstrip('/')}/summary")
    return rows if only is None else rows.where(only)
