"""Windowed summary statistics (the time-series tables behind the dashboards).

Each summary groups by an epoch-aligned tumbling window and a key, and works
on batch and streaming DataFrames alike.  Exact distinct counts use
``count(distinct)`` in batch and the set size in a stream, where Spark
rejects ``count(distinct)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.time import local_date, tumbling

SUM_TYPE = "decimal(20,2)"


def distinct_count(df: DataFrame, col: str) -> Column:
    if df.isStreaming:
        return F.size(F.collect_set(col)).cast("bigint")
    return F.countDistinct(col)


def window_bounds(df: DataFrame) -> DataFrame:
    """Flatten a ``w`` window struct into ``stt``, ``edt`` and the local day ``dt``."""
    return (df.withColumn("stt", F.col("w.start")).withColumn("edt", F.col("w.end"))
            .withColumn("dt", local_date(F.col("w.start"))).drop("w"))


def province_window_stats(joined: DataFrame, amount_col: str = "split_total_amount",
                          width: str = "10 seconds") -> DataFrame:
    """Per window of order time and province: order amount, distinct orders and
    the latest order time (epoch ms).  ``amount_col="total_amount"`` adds the
    whole order's total once per line instead of the line's share."""
    g = (joined.groupBy(tumbling(F.col("create_time"), width).alias("w"), "province_id")
         .agg(F.sum(amount_col).cast(SUM_TYPE).alias("order_amount"),
              distinct_count(joined, "order_id").alias("order_count"),
              F.max(F.unix_millis("create_time")).alias("ts")))
    return window_bounds(g)


def keyword_window_stats(tokens: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Per window of search time and keyword: occurrences, source 'SEARCH' and
    the latest search time (epoch ms)."""
    g = (tokens.groupBy(tumbling(F.col("ts"), width).alias("w"), "keyword")
         .agg(F.count(F.lit(1)).alias("ct"), F.max("ts_ms").alias("ts")))
    return window_bounds(g).withColumn("source", F.lit("SEARCH"))


VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def visitor_totals(pages: DataFrame, unique_visits: DataFrame, bounce_rows: DataFrame,
                   keys: list[Column], names: list[str]) -> DataFrame:
    """Visitor measures per group: ``uv_ct`` (first visits of the day),
    ``pv_ct`` (page records), ``sv_ct`` (entries), ``uj_ct`` (bounces),
    ``dur_sum`` (page duration, null as 0) and ``ts`` (latest page, epoch ms).

    The three measure streams - pages, first visits and bounces - are
    aggregated separately, so each collapses map-side, then unioned and
    summed.  ``keys`` are aliased columns computed the same way on each
    stream; ``names`` are their aliases.
    """
    zero = F.lit(0).cast("bigint")
    pv = pages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pv_ct"),
        F.sum(F.col("is_entry").cast("bigint")).alias("sv_ct"),
        F.sum(F.coalesce(F.col("during_time"), zero)).cast("bigint").alias("dur_sum"),
        F.max("ts_ms").alias("ts"))
    uv = unique_visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("uv_ct"))
    uj = bounce_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("uj_ct"))
    allm = pv.unionByName(uv, allowMissingColumns=True).unionByName(uj, allowMissingColumns=True)
    return allm.groupBy(*names).agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in VISITOR_MEASURES],
        F.max("ts").alias("ts"))


def visitor_window_stats(pages: DataFrame, unique_visits: DataFrame, bounce_rows: DataFrame,
                         width: str = "10 seconds") -> DataFrame:
    """Per window and (vc, ch, ar, is_new): uv, pv, sessions, bounces, duration
    and the latest page time.  Every group has a page record."""
    keys = [tumbling(F.col("ts"), width).alias("w")] + [F.col(k) for k in VISITOR_KEYS]
    g = visitor_totals(pages, unique_visits, bounce_rows, keys, ["w", *VISITOR_KEYS])
    return window_bounds(g)


def visitor_window_stats_in_time(pages: DataFrame, unique_visits: DataFrame, bounce_rows: DataFrame,
                                 width: str = "10 seconds") -> DataFrame:
    """:func:`visitor_window_stats` of the rows in time, with late ones counted aside.

    Late rows have ``late_ms``; ``late_ct`` counts those of a window and ``max_lag_ms`` is
    the largest.  A window that only late pages reach has a row too.
    """
    keys = [tumbling(F.col("ts"), width).alias("w")] + [F.col(k) for k in VISITOR_KEYS]
    names = ["w", *VISITOR_KEYS]
    in_time = [rows.where("late_ms IS NULL") for rows in (pages, unique_visits, bounce_rows)]
    late = pages.where("late_ms IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("late_ct"), F.max("late_ms").alias("max_lag_ms"))
    both = visitor_totals(*in_time, keys, names).drop("ts").unionByName(late, allowMissingColumns=True)
    return window_bounds(both.groupBy(*names).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in [*VISITOR_MEASURES, "late_ct"]],
        F.max("max_lag_ms").alias("max_lag_ms")))
