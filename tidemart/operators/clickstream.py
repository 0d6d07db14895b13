"""Click-log operators: quarantine, split, new-visitor repair, unique visits,
bounces and late-row detection.

Ordering rules follow arrival: ``seq`` is the arrival position.  Per-device
state of a streaming job becomes, in batch, either an aggregate (partial
aggregation map-side, so a hot device costs no more than any other key) or a
window over a bounded slice of a device's time line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BOUNCE_TIMEOUT_MS = 10_000
WINDOW_MS = 10_000
# Width of the time slices a device's pages are ordered in.  Slicing bounds
# the rows one window task sorts even for a device holding a large share of
# all traffic; the first page of the following slice stitches slices together.
DEVICE_SLICE_MS = 600_000


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be used, verbatim: ``seq``, ``line``."""
    return parsed.where(~F.col("valid")).select("seq", "line")


def first_claims(valid: DataFrame) -> DataFrame:
    """Per device, the ``seq`` of its first record claiming ``is_new = "1"``."""
    return (valid.where(F.col("claimed") == "1")
            .groupBy("mid").agg(F.min("seq").alias("first_claim_seq")))


def repair_new_flag(valid: DataFrame) -> DataFrame:
    """Add ``is_new``: per device, in arrival order, only the first "1" claim stays "1".

    Later "1" claims become "0"; any other value (null, "", "true", "0")
    passes unchanged and sets nothing.  ``seq`` only has to be unique within a
    device, so first claims are joined on both; that spreads evenly however many
    lines one device sends.
    """
    keep = (first_claims(valid)
            .select("mid", F.col("first_claim_seq").alias("seq"), F.lit(True).alias("_first_claim")))
    return (valid.join(keep, ["mid", "seq"], "left")
            .withColumn("is_new", F.when(F.col("claimed") == "1",
                                         F.when(F.col("_first_claim"), "1").otherwise("0"))
                        .otherwise(F.col("claimed")))
            .drop("_first_claim"))


def repair_new_flag_day_scope(valid: DataFrame) -> DataFrame:
    """Variant of :func:`repair_new_flag`: "1" claims stand through the device's
    first claimed day (the local date of its first "1" claim by arrival); "1"
    claims on other days become "0".
    """
    first_day = (valid.where(F.col("claimed") == "1")
                 .groupBy("mid").agg(F.min_by("dt", "seq").alias("dt"))
                 .withColumn("_first_day", F.lit(True)))
    return (valid.join(first_day, ["mid", "dt"], "left")
            .withColumn("is_new", F.when(F.col("claimed") == "1",
                                         F.when(F.col("_first_day"), "1").otherwise("0"))
                        .otherwise(F.col("claimed")))
            .drop("_first_day"))


def start_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "start")


def page_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "page")


def display_rows(pages: DataFrame) -> DataFrame:
    """One row per element of a page's ``displays`` array, ``pos`` 1-based.

    Null and empty arrays give no rows.  Page fields stay on the row; the
    element is ``d``.
    """
    return pages.select("*", F.posexplode("displays").alias("_pos", "d")) \
        .withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def daily_unique_visits(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Each device's first entry page of each local day, by (ts, seq).

    An aggregate, not a window: partial aggregation collapses a device's
    entries map-side, so one very active device does not load one task.
    ``fields`` are carried from the chosen entry.
    """
    first = F.min(F.struct(F.col("ts_ms"), F.col("seq"), *[F.col(f) for f in fields]))
    return (pages.where(F.col("is_entry"))
            .groupBy("mid", "dt").agg(first.alias("_first"))
            .select("mid", "dt", "_first.*"))


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS,
            slice_ms: int = DEVICE_SLICE_MS) -> DataFrame:
    """Entry pages whose device's next page by (ts, seq) is absent, an entry,
    or at least ``timeout_ms`` later.  Returns those entry rows unchanged.

    The next page is found with ``lead`` inside (device, time slice); an entry
    that is last in its slice takes the first page of the device's next
    non-empty slice instead (one small row per slice).
    """
    p = pages.withColumn("_slice", F.floor(F.col("ts_ms") / F.lit(slice_ms)))
    w = Window.partitionBy("mid", "_slice").orderBy("ts_ms", "seq")
    nxt = F.lead(F.struct(F.col("ts_ms").alias("n_ts"), F.col("is_entry").alias("n_entry"))).over(w)
    p = p.withColumn("_next", nxt)
    entries = p.where(F.col("is_entry"))

    def is_bounce(n_ts, n_entry):
        return n_ts.isNull() | n_entry | ((n_ts - F.col("ts_ms")) >= F.lit(timeout_ms))

    inner = entries.where(F.col("_next").isNotNull()) \
        .where(is_bounce(F.col("_next.n_ts"), F.col("_next.n_entry")))
    firsts = (pages.withColumn("_slice", F.floor(F.col("ts_ms") / F.lit(slice_ms)))
              .groupBy("mid", "_slice")
              .agg(F.min(F.struct("ts_ms", "seq", "is_entry")).alias("_first")))
    stitched = firsts.withColumn(
        "_follow", F.lead("_first").over(Window.partitionBy("mid").orderBy("_slice")))
    tails = (entries.where(F.col("_next").isNull())
             .join(stitched.select("mid", "_slice", "_follow"), ["mid", "_slice"], "left")
             .where(is_bounce(F.col("_follow.ts_ms"), F.col("_follow.is_entry")))
             .drop("_follow"))
    return inner.unionByName(tails).drop("_slice", "_next")


def with_high_mark(records: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Add ``mark_ms``: the largest ts among records that arrived earlier
    (smaller seq), over all devices; null for the first.

    A running maximum over the whole arrival order, computed in two levels so
    no task sees the whole input: ``seq`` is cut into chunks; each chunk's
    maximum is rolled up over earlier chunks (one row per chunk), and inside a
    chunk a running window adds the rows before.
    """
    v = records.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    per_chunk = v.groupBy("_chunk").agg(F.max("ts_ms").alias("_chunk_max"))
    before = per_chunk.withColumn(
        "_prior_max", F.max("_chunk_max").over(
            Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
    in_chunk = Window.partitionBy("_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("_run_max", F.max("ts_ms").over(in_chunk))
    # One row per chunk; adaptive execution broadcasts it once it sees the size.
    v = v.join(before.select("_chunk", "_prior_max"), "_chunk", "left")
    return v.withColumn("mark_ms", F.greatest("_run_max", "_prior_max")).drop("_chunk", "_run_max", "_prior_max")


def late_records(valid: DataFrame, allowance_ms: int = BOUNCE_TIMEOUT_MS,
                 chunk: int = 1 << 20) -> DataFrame:
    """Records whose ts is more than ``allowance_ms`` below the high mark of
    :func:`with_high_mark`.  Adds ``lag_ms``."""
    return (with_high_mark(valid, chunk).withColumn("lag_ms", F.col("mark_ms") - F.col("ts_ms"))
            .where(F.col("lag_ms") > F.lit(allowance_ms)).drop("mark_ms"))


def mark_late(pages: DataFrame, delay_ms: int = BOUNCE_TIMEOUT_MS, width_ms: int = WINDOW_MS,
              seen_ms: int | None = None) -> DataFrame:
    """Add ``late_ms``: by how much the high mark had passed the end of a page's
    window when the page arrived, from ``delay_ms`` on; null for pages in time.
    ``seen_ms`` is the high mark of what arrived before all ``pages``."""
    end = (F.floor(F.col("ts_ms") / F.lit(width_ms)) + 1) * width_ms
    lag = F.greatest(F.col("mark_ms"), F.lit(seen_ms).cast("bigint")) - end
    return with_high_mark(pages).withColumn("late_ms", F.when(lag >= delay_ms, lag)).drop("mark_ms")
