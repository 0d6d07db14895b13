"""Visits as sequences of pages: whole sessions, and the visit before an order.

Both walk along one device's or user's time line.  The line is cut into slices, so that
one very active device or user never sits in one task: rows are ordered within a slice,
and one small row per slice carries what later slices need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.clickstream import DEVICE_SLICE_MS

EARLIER = (Window.unboundedPreceding, -1)


def sessions(pages: DataFrame, slice_ms: int = DEVICE_SLICE_MS) -> DataFrame:
    """One row per entry page: it and its device's pages before the next entry, by (ts, seq).

    ``pages`` has ``mid``, ``ts_ms``, ``seq``, ``is_entry``, ``page_id``, ``during_time`` and ``ch``.  Pages before a
    device's first entry belong to no visit.  Visits are numbered by a running count of
    entries: within a slice of the device's time line, plus the entries of earlier slices.
    """
    p = pages.withColumn("_slice", F.floor(F.col("ts_ms") / F.lit(slice_ms)))
    entry = F.col("is_entry").cast("bigint")
    before = (p.groupBy("mid", "_slice").agg(F.sum(entry).alias("_n"))
              .withColumn("_before", F.coalesce(
                  F.sum("_n").over(Window.partitionBy("mid").orderBy("_slice").rowsBetween(*EARLIER)), F.lit(0))))
    inside = Window.partitionBy("mid", "_slice").orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (p.withColumn("_inside", F.sum(entry).over(inside)).join(before.drop("_n"), ["mid", "_slice"])
                .withColumn("visit", F.col("_inside") + F.col("_before")).where("visit > 0"))
    visits = numbered.groupBy("mid", "visit").agg(
        F.sort_array(F.collect_list(F.struct("ts_ms", "seq", "page_id"))).alias("p"),
        F.min_by("ch", F.struct("ts_ms", "seq")).alias("ch"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("bigint").alias("dur_sum"))
    first, last = F.element_at("p", 1), F.element_at("p", -1)
    return visits.select(
        first["seq"].alias("seq"), "mid", "ch", F.timestamp_millis(first["ts_ms"]).alias("start_ts"),
        F.timestamp_millis(last["ts_ms"]).alias("end_ts"), F.size("p").cast("bigint").alias("pages"), "dur_sum",
        F.transform("p", lambda x: x["page_id"]).alias("path"),
        first["page_id"].alias("landing_page"), last["page_id"].alias("exit_page"))


def last_visit_before(orders: DataFrame, pages: DataFrame, slice_ms: int = DEVICE_SLICE_MS) -> DataFrame:
    """Add the last page its user viewed at or before ``create_time``: ``visit_seq``, ``visit_ts``, ``mid``, ``ch``.

    A page belongs to the user whose number its ``uid`` is.  Of pages with the same time the one that
    arrived last counts.  Orders without such a page, user or time keep nulls.
    """
    visit = F.struct("ts_ms", F.col("seq").alias("visit_seq"), "mid", "ch")
    seen = (pages.where(F.col("uid").rlike("^[0-9]+$"))
            .select(F.col("uid").try_cast("bigint").alias("_user"), F.col("ts_ms").alias("_t"), visit.alias("_visit"))
            .where("_user IS NOT NULL"))
    placed = F.col("user_id").isNotNull() & F.col("create_time").isNotNull()
    asked = orders.where(placed).select(
        F.col("user_id").alias("_user"), F.unix_millis("create_time").alias("_t"), F.struct(*orders.columns).alias("_order"))
    line = (seen.unionByName(asked, allowMissingColumns=True)
            .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_ms))))
    # Visits come before orders of the same time; the largest one so far is the last.
    so_far = (Window.partitionBy("_user", "_slice").orderBy("_t", F.col("_order").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    carried = (line.groupBy("_user", "_slice").agg(F.max("_visit").alias("_own"))
               .withColumn("_carried", F.max("_own").over(Window.partitionBy("_user").orderBy("_slice").rowsBetween(*EARLIER)))
               .drop("_own"))
    found = (line.withColumn("_last", F.max("_visit").over(so_far)).where(F.col("_order").isNotNull())
             .join(carried, ["_user", "_slice"]).select("_order", F.coalesce("_last", "_carried").alias("v")))
    out = found.unionByName(orders.where(~placed).select(F.struct(*orders.columns).alias("_order")), allowMissingColumns=True)
    return out.select("_order.*", "v.visit_seq", F.timestamp_millis("v.ts_ms").alias("visit_ts"), "v.mid", "v.ch")


def display_clicks(pages: DataFrame, slice_ms: int = DEVICE_SLICE_MS) -> DataFrame:
    """How often products shown on a page are opened on the device's next page, by (ts, seq), however much later.

    One row per day of the showing page, ``display_type`` and ``pos_id``, null ones included.  The last page of a
    slice of the device's time line is followed by the first page of the next slice that has any.
    """
    shown = F.filter("displays", lambda d: (d["item_type"] == "sku_id") & d["item"].isNotNull())
    opened = F.when((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"), F.col("item"))
    page = F.struct(opened.alias("item"), F.col("last_page_id").alias("source"))
    p = pages.select("mid", "ts_ms", "seq", "dt", "page_id", shown.alias("_shown"), page.alias("_page"),
                     F.floor(F.col("ts_ms") / F.lit(slice_ms)).alias("_slice"))
    follow = (p.groupBy("mid", "_slice").agg(F.min_by("_page", F.struct("ts_ms", "seq")).alias("_first"))
              .select("mid", "_slice", F.lead("_first").over(Window.partitionBy("mid").orderBy("_slice")).alias("_follow")))
    after = F.lead("_page").over(Window.partitionBy("mid", "_slice").orderBy("ts_ms", "seq"))
    shows = (p.withColumn("_after", after).where(F.size("_shown") > 0).join(follow, ["mid", "_slice"])
             .select("dt", "page_id", F.coalesce("_after", "_follow").alias("_next"), F.explode("_shown").alias("d")))
    clicked = (F.col("_next.item") == F.col("d.item")) & (F.col("_next.source") == F.col("page_id"))
    return (shows.groupBy("dt", "d.display_type", "d.pos_id")
            .agg(F.count("*").alias("impressions"), F.count_if(clicked).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))
