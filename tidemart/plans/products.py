"""Product jobs: windowed product statistics (event time, arrival time and
whole-order variants) and daily product engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.time import local_date, tumbling
from tidemart.operators import clickstream as C
from tidemart.operators import orders as O
from tidemart.operators import products as P
from tidemart.operators.stats import window_bounds
from tidemart.plans.common import OrderFlow, log_lines
from tidemart.sources import tables as T
from tidemart.sources.logs import parse_log_lines

PRODUCT_COLUMNS = ["stt", "edt", "dt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id",
                   "tm_name", "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct",
                   "cart_ct", "order_sku_num", "order_amount", "order_ct", "payment_amount",
                   "paid_order_ct", "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct"]


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parse_log_lines(log_lines(spark, base_dir))
    return C.page_rows(parsed.where(F.col("valid")))


def _with_names(df: DataFrame, f: OrderFlow) -> DataFrame:
    out = O.lookup(df, "sku_id", f.dim(T.DIM_SKU), {
        "sku_name": "sku_name", "price": "sku_price", "spu_id": "spu_id", "tm_id": "tm_id",
        "category3_id": "category3_id"})
    out = O.lookup(out, "spu_id", f.dim(T.DIM_SPU), {"spu_name": "spu_name"})
    out = O.lookup(out, "tm_id", f.dim(T.DIM_TRADEMARK), {"tm_name": "tm_name"})
    return O.lookup(out, "category3_id", f.dim(T.DIM_CATEGORY3), {"name": "category3_name"})


def product_summary(f: OrderFlow, pages: DataFrame, arrival: bool = False, width: str = "10 seconds") -> DataFrame:
    """:func:`product_stats` of a change log and pages that are parsed already."""
    joined = f.joined
    streams = (P.engagement_streams(pages, f.changes, arrival)
               + P.sales_streams(joined, O.pair_payments(f.payments, joined), O.refunds(f.changes),
                                 arrival=arrival))
    g = P.product_totals(streams, lambda: tumbling(F.col("t"), width), "w",
                         P.COUNT_MEASURES, P.AMOUNT_MEASURES)
    return _with_names(window_bounds(g), f).select(*PRODUCT_COLUMNS)


def product_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-second window (event time) and SKU: impressions, clicks,
    favourites, carts, orders, payments, refunds and comments, with names."""
    return product_summary(OrderFlow(spark, base_dir), _pages(spark, base_dir))


def product_stats_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product statistics windowed by arrival time - log receipt and change
    capture - instead of event time."""
    return product_summary(OrderFlow(spark, base_dir), _pages(spark, base_dir), arrival=True)


def product_stats_whole_order_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and payment amounts summed from whole order and payment totals
    once per line - the inflated figures of that way of counting."""
    f = OrderFlow(spark, base_dir)
    joined = f.joined
    pairs = O.pair_payments(f.payments, joined)
    streams = P.sales_streams(joined, pairs, O.refunds(f.changes), amount_col="total_amount",
                              payment_amount_col="p_total_amount")[:2]
    g = P.product_totals(streams, lambda: tumbling(F.col("t"), "10 seconds"), "w",
                         ["order_ct"], ["order_amount", "payment_amount"])
    return window_bounds(g).select("stt", "edt", "dt", "sku_id", "order_amount", "payment_amount", "order_ct")


def product_engagement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day and SKU: impressions, clicks, favourites, carts, comments."""
    f = OrderFlow(spark, base_dir)
    streams = P.engagement_streams(_pages(spark, base_dir), f.changes)
    g = P.product_totals(streams, lambda: local_date(F.col("t")), "dt", P.ENGAGEMENT, [])
    return g.select("dt", "sku_id", *P.ENGAGEMENT)
