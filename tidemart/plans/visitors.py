"""Visitor summaries and reports: windows, daily comparisons, the hourly
curve, per-channel rates and approximate device counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.lineage import materialize
from tidemart.functions.time import local_hour
from tidemart.operators import clickstream as C
from tidemart.operators import distinct as D
from tidemart.operators import identities as I
from tidemart.operators import reports as R
from tidemart.operators import stats as S
from tidemart.operators import visits as V
from tidemart.plans.clicks import ClickFlow
from tidemart.plans.common import log_lines
from tidemart.sources.logs import page_records, valid_records

VISITOR_COLUMNS = ["stt", "edt", "dt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct",
                   "uj_ct", "dur_sum", "ts"]


def visitor_summary(flow: ClickFlow, width: str = "10 seconds") -> DataFrame:
    """:func:`visitor_stats` of a log that is parsed already."""
    pages = flow.pages
    g = S.visitor_window_stats(pages, flow.unique_visits(pages), flow.bounces(pages), width)
    return g.select(*VISITOR_COLUMNS)


def visitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-second window and (version, channel, area, new flag): unique
    visitors, page views, sessions, bounces and total duration."""
    return visitor_summary(ClickFlow(spark, base_dir, with_displays=False))


def visitor_stats_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visitor summary as a stream emits it that waits 10 s past the end of a
    window: pages that come later are counted aside, with their largest lag.
    Which visit is a device's first, and what follows it, counts late pages too."""
    flow = ClickFlow(spark, base_dir, with_displays=False)
    pages = materialize(C.mark_late(flow.pages), "marked_pages")
    g = S.visitor_window_stats_in_time(pages, C.daily_unique_visits(pages, ["ts", *S.VISITOR_KEYS, "late_ms"]), flow.bounces(pages))
    return g.select("stt", "edt", *S.VISITOR_KEYS, *S.VISITOR_MEASURES, "late_ct", "max_lag_ms")


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app visit: an entry page and what its device viewed until the next entry."""
    pages = page_records(log_lines(spark, base_dir))
    return V.sessions(pages.select("mid", "ts_ms", "seq", "is_entry", "page_id", "during_time", "ch"))


def visitor_stats_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visitor summary over one-hour windows, for sparse traffic."""
    return visitor_summary(ClickFlow(spark, base_dir, with_displays=False), "1 hour")


def _daily_totals(flow: ClickFlow, keys: list, names: list[str]) -> DataFrame:
    pages = flow.pages
    return S.visitor_totals(pages, flow.unique_visits(pages), flow.bounces(pages), keys, names)


METRICS = ["uv", "pv", "bounce_rate", "sec_per_session", "pages_per_session"]


def visitor_new_old_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, new versus returning visitors: uv, pv and three session rates."""
    flow = ClickFlow(spark, base_dir, with_displays=False)
    grp = F.when(F.col("is_new") == "1", "new").otherwise("old").alias("grp")
    g = _daily_totals(flow, [F.col("dt"), grp], ["dt", "grp"])
    rates = R.visitor_rates(F.col("uv_ct"), F.col("pv_ct"), F.col("sv_ct"), F.col("uj_ct"), F.col("dur_sum"))
    g = g.select("dt", "grp", F.col("uv_ct").alias("uv"), F.col("pv_ct").alias("pv"),
                 *[c.alias(n) for n, c in rates.items()])
    dec = "decimal(20,2)"
    wide = g.groupBy("dt").agg(*[
        F.coalesce(F.sum(F.when(F.col("grp") == side, F.col(m))), F.lit(0)).cast(dec).alias(f"{side}_{m}")
        for m in METRICS for side in ("new", "old")])
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"new_{m}").alias("new_value"),
                 F.col(f"old_{m}").alias("old_value")) for m in METRICS]))
    return wide.select("dt", rows.alias("r")).select("dt", "r.*")


def visitors_by_hour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly visitor curve, exactly 24 rows per day with traffic."""
    flow = ClickFlow(spark, base_dir, with_displays=False)
    pages = flow.pages
    hr = local_hour(F.col("ts")).alias("hr")
    pv = pages.groupBy("dt", hr).agg(F.count(F.lit(1)).alias("pv"))
    uv = flow.unique_visits(pages).groupBy("dt", hr).agg(
        F.count(F.lit(1)).alias("uv"), F.sum((F.col("is_new") == "1").cast("bigint")).alias("new_uv"))
    uj = flow.bounces(pages).groupBy("dt", hr).agg(F.count(F.lit(1)).alias("uj"))
    hours = (pages.select("dt").distinct()
             .select("dt", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
             .select("dt", F.lpad(F.col("h").cast("string"), 2, "0").alias("hr")))
    out = hours.join(pv, ["dt", "hr"], "left").join(uv, ["dt", "hr"], "left").join(uj, ["dt", "hr"], "left")
    return out.select("dt", "hr", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ["uv", "pv", "uj", "new_uv"]])


def visitor_rates_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and channel: visitors, sessions and the three session rates."""
    flow = ClickFlow(spark, base_dir, with_displays=False)
    g = _daily_totals(flow, [F.col("dt"), F.col("ch")], ["dt", "ch"])
    rates = R.visitor_rates(F.col("uv_ct"), F.col("pv_ct"), F.col("sv_ct"), F.col("uj_ct"), F.col("dur_sum"))
    return g.select("dt", "ch", F.col("uv_ct").alias("uv"), F.col("pv_ct").alias("pv"),
                    F.col("sv_ct").alias("sv"), F.col("uj_ct").alias("uj"), "dur_sum",
                    rates["bounce_rate"].cast("decimal(10,2)").alias("bounce_rate"),
                    rates["sec_per_session"].cast("decimal(10,1)").alias("sec_per_session"),
                    rates["pages_per_session"].cast("decimal(10,2)").alias("pages_per_session"))


def approx_daily_unique_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices with an entry page per day and channel
    (HyperLogLog++, 1% target error) - constant memory per group."""
    pages = ClickFlow(spark, base_dir).valid.where((F.col("kind") == "page") & F.col("is_entry"))
    return pages.groupBy("dt", "ch").agg(F.approx_count_distinct("mid", 0.01).cast("double").alias("devices"))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices first seen on a day come back on each later day.

    A device belongs to the day of its earliest page; ``day_n`` counts days from then.
    """
    seen = page_records(log_lines(spark, base_dir)).select("mid", "dt").distinct()
    days = seen.groupBy("mid").agg(F.min("dt").alias("cohort_dt"), F.collect_set("dt").alias("days"))
    counts = (days.select("cohort_dt", F.explode("days").alias("dt"))
              .groupBy("cohort_dt", F.datediff("dt", "cohort_dt").alias("day_n")).agg(F.count("*").alias("devices")))
    first = F.col("day_n") == 0
    whole = F.max(F.when(first, F.col("devices"))).over(Window.partitionBy("cohort_dt"))
    return counts.withColumn("cohort_devices", whole).withColumn("rate", F.col("devices") / F.col("cohort_devices"))


def active_devices_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices active on each day, in the 7 and in the 30 days up to it, by channel.

    Counted from one stored bitmap per day and channel, which gives the exact number for any range
    of days without the log.
    """
    seen = materialize(page_records(log_lines(spark, base_dir)).select("dt", "ch", "mid").distinct(), "active_devices")
    maps = materialize(D.bitmaps(seen.join(D.numbered(seen, "mid"), "mid"), ["dt", "ch"]), "device_bitmaps")
    days = maps.select("dt").distinct()
    # Each bitmap goes to the days whose 30 days it is in.
    reach = maps.withColumn("of", F.explode(F.sequence("dt", F.date_add("dt", 29)))).join(days.withColumnRenamed("dt", "of"), "of")
    ago = F.datediff("of", "dt")
    counts = D.distinct_over(reach, ["of", "ch"], active_1d=ago < 1, active_7d=ago < 7, active_30d=ago < 30)
    return counts.withColumnRenamed("of", "dt")


def visitor_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and accounts united into the persons that used them together."""
    return I.identities(valid_records(log_lines(spark, base_dir)))


def display_click_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, kind of display and position: how many products were shown and opened next."""
    return V.display_clicks(page_records(log_lines(spark, base_dir)))
