"""Product measures: impressions, clicks, favourites, carts, comments,
refunds, orders and payments per SKU, for windowed and daily summaries.

Each measure stream is aggregated on its own (collapsing map-side, which is
what keeps a hot SKU cheap), then the partial results are unioned and summed.
Distinct order counts come from exactly one stream each, so summing them
after the union is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.images import local_time, long_, text
from tidemart.operators import orders as O
from tidemart.operators.stats import SUM_TYPE, distinct_count

COUNT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_ct",
                  "paid_order_ct", "refund_order_ct", "comment_ct", "good_comment_ct"]
AMOUNT_MEASURES = ["order_amount", "payment_amount", "refund_amount"]
ENGAGEMENT = ["display_ct", "click_ct", "favor_ct", "cart_ct", "comment_ct", "good_comment_ct"]


def _inserts(changes: DataFrame, table: str, extra: dict[str, Column]) -> DataFrame:
    typed = O.table_changes(changes, table).select(
        long_("id").alias("row_id"), long_("sku_id").alias("sku_id"),
        local_time("create_time").alias("event_time"), *[c.alias(n) for n, c in extra.items()],
        "seq", "captured_at")
    return O.first_per_id(typed, "row_id")


def engagement_streams(pages: DataFrame, changes: DataFrame, arrival: bool = False
                       ) -> list[tuple[DataFrame, list[Column]]]:
    """(rows with ``t`` and ``sku_id``, aggregates) for the browsing measures.

    Page SKUs are the item read as an integer; other items are ignored.
    ``arrival`` dates events by when they arrived (log receipt, change
    capture) instead of when they happened.
    """
    page_t = F.col("received_at") if arrival else F.col("ts")
    # One pass over the pages: each page yields its click (a product detail
    # page of one SKU) and its SKU impressions as one array of events.
    click = F.when((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"),
                   F.array(F.struct(F.col("item").alias("item"), F.lit(True).alias("click"))))
    shown = F.transform(F.filter(F.coalesce(F.col("displays"), F.array()), lambda d: d["item_type"] == "sku_id"),
                        lambda d: F.struct(d["item"].alias("item"), F.lit(False).alias("click")))
    events = F.concat(F.coalesce(click, F.array().cast("array<struct<item:string,click:boolean>>")), shown)
    page_events = (pages.select(page_t.alias("t"), F.explode(events).alias("e"))
                   .select("t", F.col("e.item").try_cast("bigint").alias("sku_id"), F.col("e.click").alias("click"))
                   .where(F.col("sku_id").isNotNull()))

    def fact_t() -> Column:
        return F.col("captured_at") if arrival else F.col("event_time")

    favors = _inserts(changes, "favor_info", {}).select(fact_t().alias("t"), "sku_id")
    carts = _inserts(changes, "cart_info", {}).select(fact_t().alias("t"), "sku_id")
    comments = _inserts(changes, "comment_info", {"appraise": text("appraise")}) \
        .select(fact_t().alias("t"), "sku_id", "appraise")
    one = F.count(F.lit(1))
    return [
        (page_events, [F.sum((~F.col("click")).cast("bigint")).alias("display_ct"),
                       F.sum(F.col("click").cast("bigint")).alias("click_ct")]),
        (favors, [one.alias("favor_ct")]),
        (carts, [one.alias("cart_ct")]),
        (comments, [one.alias("comment_ct"),
                    F.sum((F.col("appraise") == "1201").cast("bigint")).alias("good_comment_ct")]),
    ]


def sales_streams(joined: DataFrame, pairs: DataFrame, refunds: DataFrame,
                  amount_col: str = "split_total_amount", payment_amount_col: str = "split_total_amount",
                  arrival: bool = False) -> list[tuple[DataFrame, list[Column]]]:
    """Order, payment and refund measures: joined lines at order time, paid
    (payment, line) pairs at payment time, refunds at refund time."""
    o_t = F.col("captured_at") if arrival else F.col("create_time")
    p_t = F.col("payment_captured_at") if arrival else F.col("payment_create_time")
    r_t = F.col("captured_at") if arrival else F.col("refund_time")
    o = joined.select(o_t.alias("t"), "sku_id", "order_id", "sku_num", F.col(amount_col).alias("_amt"))
    p = pairs.select(p_t.alias("t"), "sku_id", "order_id", F.col(payment_amount_col).alias("_amt"))
    r = refunds.select(r_t.alias("t"), "sku_id", "order_id", "refund_amount")
    return [
        (o, [F.sum("sku_num").alias("order_sku_num"), F.sum("_amt").alias("order_amount"),
             distinct_count(o, "order_id").alias("order_ct")]),
        (p, [F.sum("_amt").alias("payment_amount"), distinct_count(p, "order_id").alias("paid_order_ct")]),
        (r, [F.sum("refund_amount").alias("refund_amount"),
             distinct_count(r, "order_id").alias("refund_order_ct")]),
    ]


def product_totals(streams: list[tuple[DataFrame, list[Column]]], key: Callable[[], Column],
                   key_name: str, counts: list[str], amounts: list[str]) -> DataFrame:
    """Aggregate each stream by (``key()``, sku_id), union, and sum."""
    parts = [df.groupBy(key().alias(key_name), "sku_id").agg(*aggs) for df, aggs in streams]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p, allowMissingColumns=True)
    zero = F.lit(0)
    return allp.groupBy(key_name, "sku_id").agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.sum(c), zero).cast(SUM_TYPE).alias(c) for c in amounts])
