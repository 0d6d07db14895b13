"""Streaming product statistics: every measure stream unioned into one
windowed aggregate per (10-second window, SKU).

Page impressions and clicks come from the log topic; favourites, carts,
comments, refunds, joined order lines and paid pairs from the change topic.
Distinct order counts are exact set sizes (a stream rejects
``count(distinct)``); short windows keep those sets small even for a hot SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.images import local_time, long_, money, text
from tidemart.functions.time import tumbling
from tidemart.operators import orders as O
from tidemart.operators.stats import SUM_TYPE, window_bounds
from tidemart.sources.changes import normalize_changes
from tidemart.sources.logs import parse_log_lines
from tidemart.streaming.orders import EVENT_DELAY, joined_order_stream, payment_wide_stream

MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "comment_ct", "good_comment_ct"]
AMOUNTS = ["order_amount", "payment_amount", "refund_amount"]
ORDER_SETS = ["order_oid", "paid_oid", "refund_oid"]


def _row(t, sku, **vals):
    cols = [t.alias("t"), sku.alias("sku_id")]
    for m in MEASURES:
        cols.append((vals.get(m, F.lit(0))).cast("bigint").alias(m))
    for a in AMOUNTS:
        cols.append((vals.get(a, F.lit(None))).cast(SUM_TYPE).alias(a))
    for s in ORDER_SETS:
        cols.append((vals.get(s, F.lit(None))).cast("bigint").alias(s))
    return cols


def product_measure_stream(lines: DataFrame, changes: DataFrame, delay: str = EVENT_DELAY) -> DataFrame:
    pages = parse_log_lines(lines).where(F.col("valid") & (F.col("kind") == "page"))
    shown = pages.select("ts", F.explode(F.coalesce(F.col("displays"), F.array())).alias("d")) \
        .where(F.col("d.item_type") == "sku_id")
    disp = shown.select(*_row(F.col("ts"), F.col("d.item").try_cast("bigint"), display_ct=F.lit(1)))
    clicks = pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")) \
        .select(*_row(F.col("ts"), F.col("item").try_cast("bigint"), click_ct=F.lit(1)))
    ch = normalize_changes(changes)

    def facts(table: str, **vals):
        typed = O.table_changes(ch, table).select(
            long_("id").alias("row_id"), long_("sku_id").alias("sku_id"), local_time("create_time").alias("t"),
            text("appraise").alias("appraise"), long_("order_id").alias("order_id"),
            money("refund_amount").alias("refund_amount"))
        first = (typed.where(F.col("row_id").isNotNull() & F.col("t").isNotNull())
                 .withWatermark("t", delay).dropDuplicatesWithinWatermark(["row_id"]))
        return first.select(*_row(F.col("t"), F.col("sku_id"), **vals))

    favors = facts("favor_info", favor_ct=F.lit(1))
    carts = facts("cart_info", cart_ct=F.lit(1))
    comments = facts("comment_info", comment_ct=F.lit(1),
                     good_comment_ct=(F.col("appraise") == "1201").cast("bigint"))
    refunds = facts("order_refund_info", refund_amount=F.col("refund_amount"), refund_oid=F.col("order_id"))
    ordered = joined_order_stream(changes, delay).select(*_row(
        F.col("create_time"), F.col("sku_id"), order_sku_num=F.col("sku_num"),
        order_amount=F.col("split_total_amount"), order_oid=F.col("order_id")))
    paid = payment_wide_stream(changes, delay).select(*_row(
        F.col("payment_create_time"), F.col("sku_id"), payment_amount=F.col("split_total_amount"),
        paid_oid=F.col("order_id")))
    parts = [disp.where(F.col("sku_id").isNotNull()).withWatermark("t", delay),
             clicks.where(F.col("sku_id").isNotNull()).withWatermark("t", delay),
             favors, carts, comments, refunds, ordered, paid]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_window_stream(measures: DataFrame, width: str = "10 seconds") -> DataFrame:
    zero = F.lit(0).cast(SUM_TYPE)
    g = measures.groupBy(tumbling(F.col("t"), width).alias("w"), "sku_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        *[F.coalesce(F.sum(a), zero).cast(SUM_TYPE).alias(a) for a in AMOUNTS],
        F.size(F.collect_set("order_oid")).cast("bigint").alias("order_ct"),
        F.size(F.collect_set("paid_oid")).cast("bigint").alias("paid_order_ct"),
        F.size(F.collect_set("refund_oid")).cast("bigint").alias("refund_order_ct"))
    return window_bounds(g)


def start_product_stats(lines: DataFrame, changes: DataFrame, dims: dict[str, str], out: str,
                        checkpoint: str, delay: str = EVENT_DELAY) -> StreamingQuery:
    """Append finished product windows, with product names looked up in the
    dimension rows current at each micro-batch, to the day-partitioned
    product table (one folder per batch, so a replay overwrites itself).
    ``dims`` maps 'sku', 'spu', 'trademark', 'category3' to Parquet paths."""
    stats = product_window_stream(product_measure_stream(lines, changes, delay))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        d = {k: spark.read.parquet(v) for k, v in dims.items()}
        named = O.lookup(batch, "sku_id", d["sku"], {"sku_name": "sku_name", "price": "sku_price",
                                                      "spu_id": "spu_id", "tm_id": "tm_id",
                                                      "category3_id": "category3_id"})
        named = O.lookup(named, "spu_id", d["spu"], {"spu_name": "spu_name"})
        named = O.lookup(named, "tm_id", d["trademark"], {"tm_name": "tm_name"})
        named = O.lookup(named, "category3_id", d["category3"], {"name": "category3_name"})
        named.write.mode("overwrite").partitionBy("dt").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return (stats.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(write).start())
