"""Streaming order jobs: wide order lines and province windows.

Orders and lines come from the change topic.  Each side is typed, keeps the
first delivery of every id (state bounded by the watermark), and the two are
joined by the same ±5 s interval condition as the batch job, with watermarks
on both sides so Spark can drop join state once no partner can arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.images import local_time, long_, money, text
from tidemart.functions.time import local_date, local_hour
from tidemart.operators import orders as O
from tidemart.operators import stats as S
from tidemart.sources.changes import normalize_changes

# How far behind the newest event time a row may arrive and still be joined
# and counted.  Changes can be captured hours late, so the default is wide.
EVENT_DELAY = "6 hours"


def order_streams(changes: DataFrame, delay: str = EVENT_DELAY) -> tuple[DataFrame, DataFrame]:
    """Typed order headers and order lines from a stream of change envelopes."""
    ch = normalize_changes(changes)
    orders = (O.table_changes(ch, "order_info").select(
        long_("id").alias("order_id"), long_("user_id").alias("user_id"),
        long_("province_id").alias("province_id"), text("order_status").alias("order_status"),
        money("total_amount").alias("total_amount"), local_time("create_time").alias("create_time"),
        F.col("captured_at").alias("order_captured_at"))
        .where(F.col("order_id").isNotNull() & F.col("create_time").isNotNull())
        .withWatermark("create_time", delay)
        .dropDuplicatesWithinWatermark(["order_id"]))
    lines = (O.table_changes(ch, "order_detail").select(
        long_("id").alias("detail_id"), long_("order_id").alias("line_order_id"),
        long_("sku_id").alias("sku_id"), text("sku_name").alias("sku_name"),
        long_("sku_num").alias("sku_num"), money("order_price").alias("order_price"),
        money("split_total_amount").alias("split_total_amount"),
        local_time("create_time").alias("line_time"), "captured_at")
        .where(F.col("detail_id").isNotNull() & F.col("line_time").isNotNull())
        .withWatermark("line_time", delay)
        .dropDuplicatesWithinWatermark(["detail_id"]))
    return orders, lines


def joined_order_stream(changes: DataFrame, delay: str = EVENT_DELAY,
                        window_ms: int = O.LINE_WINDOW_MS) -> DataFrame:
    """Lines joined to their order within ``window_ms`` (ends included)."""
    orders, lines = order_streams(changes, delay)
    secs = window_ms // 1000
    cond = ((F.col("line_order_id") == F.col("order_id"))
            & (F.col("line_time") >= F.col("create_time") - F.expr(f"INTERVAL {secs} SECONDS"))
            & (F.col("line_time") <= F.col("create_time") + F.expr(f"INTERVAL {secs} SECONDS")))
    return (lines.join(orders, cond, "inner").drop("line_order_id")
            .withColumn("create_date", local_date(F.col("create_time")))
            .withColumn("create_hour", local_hour(F.col("create_time"))))


# Dimension tables the routing rules write user, SKU and brand versions to.
VERSION_TABLES = {"user": "dim_user_info", "sku": "dim_sku_info", "trademark": "dim_base_trademark"}


def enrich_as_of(batch: DataFrame, d: dict[str, DataFrame], versions: DataFrame) -> DataFrame:
    """Wide lines with users, SKUs and brands as of each line's capture time:
    the latest routed version captured no later, else the stored row - the
    batch job's rule, fed by the routing stream's version table."""
    def typed(table: str, fields: dict) -> DataFrame:
        v = versions.where(F.col("sink_table") == VERSION_TABLES[table])
        return v.select(F.col("pk").try_cast("bigint").alias("id"), "seq", "captured_at",
                        *[c.alias(n) for n, c in fields.items()]).where(F.col("id").isNotNull())
    out = O.as_of_lookup(batch, "user_id", "captured_at", typed("user", O.user_fields()),
                         d["user"].select("id", "gender", "birthday"), ["gender", "birthday"], "_u_")
    out = out.withColumn("user_age", F.expr("datediff(create_date, _u_birthday) div 365").cast("int")) \
        .withColumnRenamed("_u_gender", "user_gender").drop("_u_birthday")
    out = O.lookup(out, "province_id", d["province"], {
        "name": "province_name", "area_code": "province_area_code",
        "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"})
    out = O.as_of_lookup(out, "sku_id", "captured_at", typed("sku", O.sku_fields()),
                         d["sku"].select("id", "sku_name", "spu_id", "tm_id", "category3_id", "price"),
                         ["sku_name", "spu_id", "tm_id", "category3_id"], "_k_")
    out = (out.withColumn("sku_name", F.coalesce(F.col("_k_sku_name"), F.col("sku_name")))
           .withColumnRenamed("_k_spu_id", "spu_id").withColumnRenamed("_k_tm_id", "tm_id")
           .withColumnRenamed("_k_category3_id", "category3_id").drop("_k_sku_name"))
    out = O.lookup(out, "spu_id", d["spu"], {"spu_name": "spu_name"})
    out = O.as_of_lookup(out, "tm_id", "captured_at", typed("trademark", O.trademark_fields()),
                         d["trademark"].select("id", "tm_name"), ["tm_name"], "_t_")
    out = out.withColumnRenamed("_t_tm_name", "tm_name")
    return O.lookup(out, "category3_id", d["category3"], {"name": "category3_name"})


def start_order_wide(changes: DataFrame, dims: dict[str, str], out: str, checkpoint: str,
                     delay: str = EVENT_DELAY, versions: str | None = None) -> StreamingQuery:
    """Join lines to orders as they arrive and enrich each micro-batch.

    ``dims`` maps 'user', 'province', 'sku', 'spu', 'trademark', 'category3'
    to Parquet paths of the stored dimensions.  With ``versions`` (the
    routing stream's version table) users, SKUs and brands are taken as of
    each line's capture time; without it, the rows current at the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        d = {k: spark.read.parquet(v) for k, v in dims.items()}
        if versions is not None:
            enrich_as_of(batch, d, spark.read.parquet(versions)) \
                .write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
            return
        wide = O.lookup(batch, "user_id", d["user"].select("id", F.col("gender").alias("user_gender"),
                                                           "birthday"), {"user_gender": "user_gender",
                                                                         "birthday": "birthday"})
        wide = wide.withColumn("user_age", F.expr("datediff(create_date, birthday) div 365").cast("int")) \
            .drop("birthday")
        wide = O.lookup(wide, "province_id", d["province"], {"name": "province_name", "area_code": "province_area_code",
                                                              "iso_code": "province_iso_code",
                                                              "iso_3166_2": "province_3166_2_code"})
        wide = O.lookup(wide, "sku_id", d["sku"], {"sku_name": "_sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
                                                    "category3_id": "category3_id"})
        wide = wide.withColumn("sku_name", F.coalesce("_sku_name", "sku_name")).drop("_sku_name")
        wide = O.lookup(wide, "spu_id", d["spu"], {"spu_name": "spu_name"})
        wide = O.lookup(wide, "tm_id", d["trademark"], {"tm_name": "tm_name"})
        wide = O.lookup(wide, "category3_id", d["category3"], {"name": "category3_name"})
        wide.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    joined = joined_order_stream(changes, delay)
    return joined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def start_province_stats(changes: DataFrame, provinces: str, out: str, checkpoint: str,
                         width: str = "10 seconds", delay: str = EVENT_DELAY) -> StreamingQuery:
    """Province windows chained on the interval join: each window is emitted
    once, when the watermark passes its end, and appended to its day."""
    stats = S.province_window_stats(joined_order_stream(changes, delay), width=width)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        named = O.lookup(batch, "province_id", spark.read.parquet(provinces), {
            "name": "province_name", "area_code": "province_area_code",
            "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"})
        named.write.mode("overwrite").partitionBy("dt").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return (stats.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(write).start())


def payment_stream(changes: DataFrame, delay: str = EVENT_DELAY) -> DataFrame:
    """Typed payments from a stream of change envelopes, first delivery per id."""
    ch = normalize_changes(changes)
    return (O.table_changes(ch, "payment_info").select(
        long_("id").alias("payment_id"), long_("order_id").alias("p_order_id"),
        long_("user_id").alias("p_user_id"), money("total_amount").alias("p_total_amount"),
        text("payment_type").alias("payment_type"), text("subject").alias("subject"),
        local_time("create_time").alias("payment_create_time"),
        local_time("callback_time").alias("callback_time"))
        .where(F.col("payment_id").isNotNull() & F.col("payment_create_time").isNotNull())
        .withWatermark("payment_create_time", delay)
        .dropDuplicatesWithinWatermark(["payment_id"]))


def payment_wide_stream(changes: DataFrame, delay: str = EVENT_DELAY,
                        window_ms: int = O.PAYMENT_WINDOW_MS) -> DataFrame:
    """Each payment with every joined line of its order, paid from order time
    to ``window_ms`` later: a second interval join chained on the first."""
    joined = joined_order_stream(changes, delay)
    pays = payment_stream(changes, delay)
    secs = window_ms // 1000
    cond = ((F.col("p_order_id") == F.col("order_id"))
            & (F.col("payment_create_time") >= F.col("create_time"))
            & (F.col("payment_create_time") <= F.col("create_time") + F.expr(f"INTERVAL {secs} SECONDS")))
    return pays.join(joined, cond, "inner").select(
        "payment_id", "detail_id", "order_id", F.col("p_user_id").alias("user_id"), "sku_id", "sku_num",
        "province_id", "split_total_amount", F.col("p_total_amount").alias("total_amount"),
        "payment_type", "subject", F.col("create_time").alias("order_create_time"),
        "payment_create_time", "callback_time")


def start_payment_wide(changes: DataFrame, out: str, checkpoint: str, delay: str = EVENT_DELAY) -> StreamingQuery:
    """Write (payment, line) rows to the payment-wide topic folder as they pair."""
    return (payment_wide_stream(changes, delay).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
