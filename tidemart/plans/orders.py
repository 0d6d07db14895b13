"""Order jobs: typed headers, wide orders and payments, dropped rows,
dimension misses and daily reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import lifecycle as L
from tidemart.operators import orders as O
from tidemart.operators import visits as V
from tidemart.plans.common import OrderFlow, changes, log_lines
from tidemart.sources import tables as T
from tidemart.sources.logs import page_records

SUM_TYPE = "decimal(20,2)"

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "sku_num",
    "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
    "total_amount", "order_status", "create_time", "create_date", "create_hour",
    "province_name", "province_area_code", "province_iso_code", "province_3166_2_code",
    "user_age", "user_gender", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name"]


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order headers, one per order (first delivery of its insert)."""
    o = OrderFlow(spark, base_dir).orders
    return o.select("order_id", "user_id", "province_id", "order_status", "total_amount",
                    "original_total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                    "feight_fee", "create_time", "expire_time", "create_date", "create_hour")


def order_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order line joined to its order within 5 s, with user,
    province and product dimensions (users, SKUs, brands as of the line's
    capture time)."""
    f = OrderFlow(spark, base_dir)
    wide = O.enrich_order_lines(
        f.joined, f.changes, f.dim(T.DIM_USER), f.dim(T.DIM_PROVINCE), f.dim(T.DIM_SKU),
        f.dim(T.DIM_SPU), f.dim(T.DIM_TRADEMARK), f.dim(T.DIM_CATEGORY3))
    return wide.select(*ORDER_WIDE_COLUMNS)


def payment_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (payment, joined line) paid 0-15 min after the order."""
    f = OrderFlow(spark, base_dir)
    pairs = O.pair_payments(f.payments, f.joined)
    return pairs.select(
        "payment_id", "detail_id", "order_id", F.col("p_user_id").alias("user_id"), "sku_id",
        "sku_num", "province_id", "split_total_amount", F.col("p_total_amount").alias("total_amount"),
        "payment_type", "subject", F.col("create_time").alias("order_create_time"),
        "payment_create_time", "callback_time")


def order_lines_unjoined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the ±5 s order join drops, with the reason and the time gap."""
    f = OrderFlow(spark, base_dir)
    return O.unjoined_lines(f.lines, f.orders)


def payments_unjoined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments without a paired line, with the reason and the time gap."""
    f = OrderFlow(spark, base_dir)
    return O.unpaired_payments(f.payments, f.orders, f.joined)


def dim_lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dimension and key, joined lines whose lookup finds no row."""
    f = OrderFlow(spark, base_dir)
    joined = f.joined.select("user_id", "province_id", "sku_id")
    new_users = O.table_changes(f.changes, "user_info").select(
        F.col("data")["id"].try_cast("bigint").alias("id"))
    users = f.dim(T.DIM_USER).select("id").unionByName(new_users).distinct()
    skus = f.dim(T.DIM_SKU).select(F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id")
    with_sku = joined.join(skus, "sku_id", "inner")

    def misses(df: DataFrame, key: str, dim: DataFrame, label: str) -> DataFrame:
        ids = dim.select(F.col("id").alias(key))
        return (df.where(F.col(key).isNotNull()).join(ids, key, "left_anti")
                .groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("lines"))
                .select(F.lit(label).alias("dim"), "key", "lines"))

    parts = [
        misses(joined, "user_id", users, "user"),
        misses(joined, "province_id", f.dim(T.DIM_PROVINCE), "province"),
        misses(joined, "sku_id", f.dim(T.DIM_SKU), "sku"),
        misses(with_sku, "spu_id", f.dim(T.DIM_SPU), "spu"),
        misses(with_sku, "tm_id", f.dim(T.DIM_TRADEMARK), "trademark"),
        misses(with_sku, "category3_id", f.dim(T.DIM_CATEGORY3), "category3"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day, order value at each stage: all lines, joined lines, paid
    lines and order totals net of freight."""
    from tidemart.functions.time import local_date
    f = OrderFlow(spark, base_dir)
    joined = f.joined
    zero = F.lit(0).cast(SUM_TYPE)
    lines = f.lines.groupBy(local_date(F.col("line_time")).alias("dt")) \
        .agg(F.sum("split_total_amount").alias("lines_amount"))
    j = joined.groupBy(F.col("create_date").alias("dt")).agg(F.sum("split_total_amount").alias("joined_amount"))
    paid_orders = (f.payments.select("order_id", "payment_create_time")
                   .join(f.orders.select("order_id", "create_time"), "order_id")
                   .where((F.unix_millis("payment_create_time") >= F.unix_millis("create_time"))
                          & (F.unix_millis("payment_create_time")
                             <= F.unix_millis("create_time") + F.lit(O.PAYMENT_WINDOW_MS)))
                   .select("order_id").distinct())
    paid = (joined.join(paid_orders, "order_id", "left_semi")
            .groupBy(F.col("create_date").alias("dt")).agg(F.sum("split_total_amount").alias("paid_amount")))
    ords = f.orders.groupBy(F.col("create_date").alias("dt")).agg(
        F.sum(F.col("total_amount") - F.coalesce(F.col("feight_fee"), zero)).alias("orders_amount"))
    cols = ["lines_amount", "joined_amount", "paid_amount", "orders_amount"]
    allp = lines.unionByName(j, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True) \
        .unionByName(ords, allowMissingColumns=True)
    return (allp.where(F.col("dt").isNotNull()).groupBy("dt")
            .agg(*[F.coalesce(F.sum(c), zero).cast(SUM_TYPE).alias(c) for c in cols]))


def order_visit_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the app visit its buyer last made before ordering, to
    credit sales to channels."""
    orders = O.orders(changes(spark, base_dir)).select("order_id", "user_id", "total_amount", "create_time")
    return V.last_visit_before(orders, page_records(log_lines(spark, base_dir)))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order with the time of each milestone and the sum refunded."""
    return L.order_lifecycle(L.order_events(changes(spark, base_dir)))
