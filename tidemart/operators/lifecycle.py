"""Milestones of an order: placed, paid or cancelled, commented on, refunded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.images import local_time, long_, money, text

TIMES = {"placed": "placed_at", "paid": "paid_at", "cancelled": "cancelled_at", "commented": "commented_at", "refunded": "refunded_at"}
# An order can change its state several times; each of the other events has a row of its own.
STATES = ("paid", "cancelled")


def order_events(changes: DataFrame) -> DataFrame:
    """Each event of an order once: ``kind``, ``id`` of its row, ``order_id``, ``user_id``, ``at``, ``amount``, ``seq``.

    Of an event delivered more than once the first delivery counts, of a state reached more than once the earliest time.
    """
    def change(table: str, type: str) -> Column:
        return (F.col("table_name") == table) & (F.col("type") == type)

    state = change("order_info", "update")
    kind = (F.when(change("order_info", "insert"), "placed").when(state & (text("order_status") == "1002"), "paid")
            .when(state & (text("order_status") == "1003"), "cancelled").when(change("comment_info", "insert"), "commented")
            .when(change("order_refund_info", "insert"), "refunded"))
    order = F.when(F.col("table_name") == "order_info", long_("id")).otherwise(long_("order_id"))
    events = changes.select(kind.alias("kind"), long_("id").alias("id"), order.alias("order_id"), long_("user_id").alias("user_id"),
                            F.when(state, local_time("operate_time")).otherwise(local_time("create_time")).alias("at"),
                            money("refund_amount").alias("amount"), "seq")
    once = (events.where("kind IS NOT NULL AND id IS NOT NULL").groupBy("kind", "id")
            .agg(F.min_by(F.struct("order_id", "user_id", "at", "amount", "seq"), "seq").alias("first"), F.min("at").alias("earliest")))
    at = F.when(F.col("kind").isin(*STATES), F.col("earliest")).otherwise(F.col("first.at"))
    return (once.select("kind", "id", "first.order_id", "first.user_id", at.alias("at"), "first.amount", "first.seq")
            .where("order_id IS NOT NULL"))


def order_lifecycle(events: DataFrame) -> DataFrame:
    """One row per order that was placed: its user, the time of each milestone (null if not reached) and the sum refunded."""
    of = lambda kind, column: F.when(F.col("kind") == kind, F.col(column))
    orders = events.groupBy("order_id").agg(
        F.max(of("placed", "user_id")).alias("user_id"), *[F.min(of(k, "at")).alias(name) for k, name in TIMES.items()],
        F.sum(of("refunded", "amount")).alias("refund_amount"), F.count_if(F.col("kind") == "placed").alias("placed"))
    return (orders.where("placed > 0").drop("placed")
            .withColumn("refund_amount", F.coalesce("refund_amount", F.lit(0)).cast("decimal(20,2)")))


def as_stored(events: DataFrame) -> DataFrame:
    """Events as rows of the keyed store of orders, which :func:`combined` unites by order."""
    entry = lambda c: F.struct(F.concat_ws(" ", "kind", F.lit(c)).alias("k"), F.col(c if c != "at" else "ms").cast("string").alias("v"))
    placed = F.struct(F.lit("placed").alias("k"), (F.col("kind") == "placed").cast("string").alias("v"))
    fields = F.array(entry("at"), placed, *[F.when(F.col("kind") == k, entry(c)) for k, c in (("placed", "user_id"), ("refunded", "amount"))])
    return events.withColumn("ms", F.unix_millis("at")).select(
        F.lit("orders").alias("sink_table"), F.col("order_id").cast("string").alias("pk"), "seq",
        F.map_from_entries(F.filter(fields, lambda f: f.isNotNull())).alias("data"))


def combined(rows: DataFrame) -> DataFrame:
    """One row per order out of several: earliest times, refunds added up."""
    times = [F.min(F.col("data")[f"{k} at"].cast("bigint")).cast("string") for k in TIMES]
    united = F.map_from_arrays(
        F.array(*[F.lit(f"{k} at") for k in TIMES], F.lit("placed user_id"), F.lit("refunded amount"), F.lit("placed")),
        F.array(*times, F.max(F.col("data")["placed user_id"]), F.sum(F.col("data")["refunded amount"].cast("decimal(20,2)")).cast("string"),
                F.max(F.coalesce(F.col("data")["placed"], F.lit("false")))))
    return rows.groupBy("sink_table", "pk").agg(F.max("seq").alias("seq"), F.lit(False).alias("deleted"), united.alias("data"))


def from_stored(rows: DataFrame) -> DataFrame:
    """Rows of the keyed store as :func:`order_lifecycle` gives them."""
    field = lambda name: F.col("data")[name]
    return rows.where(field("placed") == "true").select(
        F.col("pk").cast("bigint").alias("order_id"), field("placed user_id").cast("bigint").alias("user_id"),
        *[F.timestamp_millis(field(f"{k} at").cast("bigint")).alias(name) for k, name in TIMES.items()],
        F.coalesce(field("refunded amount").cast("decimal(20,2)"), F.lit(0)).cast("decimal(20,2)").alias("refund_amount"))
