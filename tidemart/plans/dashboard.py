"""The dashboard: eight reports on one day, answered from stored summary tables.

``store_summaries`` keeps the four summary tables, partitioned by day.  Each report filters on
the day before anything else, so it reads that day's partition and no raw topic.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.lineage import stage_folder
from tidemart.functions.time import local_hour, offset_ms
from tidemart.operators import clickstream as C
from tidemart.operators import reports as R
from tidemart.operators import search as Q
from tidemart.operators.stats import VISITOR_MEASURES
from tidemart.plans import products, sales, search, visitors
from tidemart.plans.clicks import ClickFlow
from tidemart.plans.common import OrderFlow
from tidemart.sinks.tables import replace_days

VALUE = "decimal(20,2)"
# What a keyword counts by where it comes from; others count nothing.
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def today() -> datetime.date:
    """The current day where the shop is."""
    return (datetime.datetime.now(datetime.timezone.utc) + datetime.timedelta(milliseconds=offset_ms())).date()


def store_summaries(spark: SparkSession, base_dir: str, root: str) -> None:
    """Write the summary tables of all days of the topics under ``base_dir``; other stored days stay.

    Both topics are parsed once for all four tables.
    """
    clicks, orders = ClickFlow(spark, base_dir), OrderFlow(spark, base_dir)
    pages = C.page_rows(clicks.records)
    summaries = {"visitor_stats": visitors.visitor_summary(clicks.without_displays()),
                 "product_stats": products.product_summary(orders, pages),
                 "province_stats": sales.province_summary(orders),
                 "keyword_stats": search.keyword_summary(Q.search_phrases(pages))}
    for name, rows in summaries.items():
        replace_days(rows, f"{root}/{name}")


def summary(spark: SparkSession, root: str, name: str, day: datetime.date | None) -> DataFrame:
    """One day of a stored summary table, today unless ``day`` is given."""
    return spark.read.parquet(f"{root}/{name}").where(F.col("dt") == F.lit(day or today()))


def gmv(spark: SparkSession, root: str, day: datetime.date | None = None) -> DataFrame:
    """The day's order amount; 0 without orders."""
    total = F.coalesce(F.sum("order_amount"), F.lit(0)).cast(VALUE)
    return summary(spark, root, "product_stats", day).agg(total.alias("gmv"))


def top_products(spark: SparkSession, root: str, by: str, name: str, day: datetime.date | None = None,
                 limit: int = 10) -> DataFrame:
    """The day's best-selling brands, categories or product families (``by`` their id), with order counts."""
    g = summary(spark, root, "product_stats", day).groupBy("dt", by).agg(
        F.max(name).alias(name), F.sum("order_amount").cast(VALUE).alias("order_amount"), F.sum("order_ct").alias("order_ct"))
    return R.top_n(g, "order_amount", by, limit).select("rank", by, name, "order_amount", "order_ct")


def province_sales(spark: SparkSession, root: str, day: datetime.date | None = None) -> DataFrame:
    """The day's order amount by province."""
    return (summary(spark, root, "province_stats", day).groupBy("province_id", "province_name")
            .agg(F.sum("order_amount").cast(VALUE).alias("order_amount")))


def visitor_comparison(spark: SparkSession, root: str, day: datetime.date | None = None) -> DataFrame:
    """New and returning visitors side by side: uv, pv and three session rates; 0 for a missing side."""
    rows = summary(spark, root, "visitor_stats", day)
    values = []
    new = F.coalesce(F.col("is_new") == "1", F.lit(False))
    sums = rows.agg(*[F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
                      for name, side in (("new", new), ("old", ~new)) for c in VISITOR_MEASURES])
    rates = {side: {"uv": F.col(f"{side}_uv_ct"), "pv": F.col(f"{side}_pv_ct"),
                    **R.visitor_rates(*[F.col(f"{side}_{c}") for c in VISITOR_MEASURES])} for side in ("new", "old")}
    for metric in rates["new"]:
        values.append(F.struct(F.lit(metric).alias("metric"), *[rates[s][metric].cast(VALUE).alias(f"{s}_value") for s in rates]))
    return sums.select(F.explode(F.array(*values)).alias("v")).select("v.*")


def visitors_by_hour(spark: SparkSession, root: str, day: datetime.date | None = None) -> DataFrame:
    """24 rows: unique visitors, page views, bounces and new visitors of each hour of the day."""
    new = F.when(F.col("is_new") == "1", F.col("uv_ct"))
    found = summary(spark, root, "visitor_stats", day).groupBy(local_hour(F.col("stt")).alias("hr")).agg(
        F.sum("uv_ct").alias("uv"), F.sum("pv_ct").alias("pv"), F.sum("uj_ct").alias("uj"), F.sum(new).alias("new_uv"))
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hr"))
    return hours.join(found, "hr", "left").select("hr", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("uv", "pv", "uj", "new_uv")])


def top_keywords(spark: SparkSession, root: str, day: datetime.date | None = None, limit: int = 20,
                 rank_by: str = "ct") -> DataFrame:
    """The day's keywords by how often they occur, or by their weighted ``score``."""
    weight = reduce(lambda rest, w: F.when(F.col("source") == w[0], w[1]).otherwise(rest), KEYWORD_WEIGHTS.items(), F.lit(0))
    g = summary(spark, root, "keyword_stats", day).groupBy("dt", "keyword").agg(
        F.sum("ct").alias("ct"), F.sum(F.col("ct") * weight).alias("score"))
    return R.top_n(g, rank_by, "keyword", limit).select("rank", "keyword", "ct", "score")


def _rows(df: DataFrame, report: str, key: str | None, name: str | None, *metrics: str) -> DataFrame:
    """A report as rows of ``report``, ``rank``, ``key``, ``name``, ``metric`` and ``value``."""
    text = lambda c: (F.lit(None) if c is None else F.col(c)).cast("string")
    values: list[Column] = [F.struct(F.lit(m).alias("metric"), F.col(m).cast(VALUE).alias("value")) for m in metrics]
    rank = F.col("rank") if "rank" in df.columns else F.lit(None)
    return df.select(F.lit(report).alias("report"), rank.cast("int").alias("rank"), text(key).alias("key"),
                     text(name).alias("name"), F.explode(F.array(*values)).alias("v")).select("report", "rank", "key", "name", "v.*")


def dashboard(spark: SparkSession, root: str, day: datetime.date | None = None, limit: int = 10) -> DataFrame:
    """All eight reports on one day (today by default) in one table, a row per value.

    ``limit`` is the length of the rankings.  A day without data gives a total of 0, the 24 hours
    and the comparison, all 0, and no rankings.
    """
    ranked = [("top_trademarks", "tm_id", "tm_name"), ("top_categories", "category3_id", "category3_name"),
              ("top_spus", "spu_id", "spu_name")]
    parts = [
        _rows(gmv(spark, root, day), "gmv", None, None, "gmv"),
        *[_rows(top_products(spark, root, by, name, day, limit), report, by, name, "order_amount", "order_ct")
          for report, by, name in ranked],
        _rows(province_sales(spark, root, day), "province_sales", "province_id", "province_name", "order_amount"),
        _rows(visitor_comparison(spark, root, day), "visitor_comparison", "metric", None, "new_value", "old_value"),
        _rows(visitors_by_hour(spark, root, day), "visitors_by_hour", "hr", None, "uv", "pv", "uj", "new_uv"),
        _rows(top_keywords(spark, root, day, limit), "top_keywords", "keyword", None, "ct", "score")]
    return reduce(DataFrame.unionByName, parts)


def dashboard_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the summaries of all topics, then report on the last day with orders."""
    root = stage_folder(spark, "summaries")
    store_summaries(spark, base_dir, root)
    last = spark.read.parquet(f"{root}/province_stats").agg(F.max("dt")).first()[0]
    return dashboard(spark, root, last)
