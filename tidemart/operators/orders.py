"""Order-side operators: typed orders, lines and payments from the change
stream, the interval joins that build wide orders and payments, dimension
lookups as of a fact's capture time, and the rows those joins drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.images import date_, local_time, long_, money, text
from tidemart.functions.joins import in_force_at, in_force_intervals
from tidemart.functions.time import local_date, local_hour

LINE_WINDOW_MS = 5_000          # a line joins its order within +-5 s, ends included
PAYMENT_WINDOW_MS = 15 * 60_000  # a payment counts from order time to 15 min later


def table_changes(changes: DataFrame, table: str, types: tuple[str, ...] = ("insert",)) -> DataFrame:
    return changes.where((F.col("table_name") == table) & F.col("type").isin(*types))


def first_per_id(typed: DataFrame, id_col: str) -> DataFrame:
    """One row per id: the copy with the lowest ``seq`` (repeated deliveries collapse).

    A partial aggregate, so repeated keys never gather in one task.
    """
    others = [c for c in typed.columns if c != id_col]
    return (typed.where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.min_by(F.struct(*others), F.col("seq")).alias("_r"))
            .select(id_col, "_r.*"))


def orders(changes: DataFrame) -> DataFrame:
    """Order headers from ``order_info`` inserts, one per id, typed."""
    typed = table_changes(changes, "order_info").select(
        long_("id").alias("order_id"), long_("user_id").alias("user_id"),
        long_("province_id").alias("province_id"), text("order_status").alias("order_status"),
        money("total_amount").alias("total_amount"),
        money("original_total_amount").alias("original_total_amount"),
        money("activity_reduce_amount").alias("activity_reduce_amount"),
        money("coupon_reduce_amount").alias("coupon_reduce_amount"),
        money("feight_fee").alias("feight_fee"),
        local_time("create_time").alias("create_time"),
        local_time("expire_time").alias("expire_time"),
        local_time("operate_time").alias("operate_time"),
        "seq", "captured_at")
    out = first_per_id(typed, "order_id")
    return (out.withColumn("create_date", local_date(F.col("create_time")))
            .withColumn("create_hour", local_hour(F.col("create_time"))))


def order_lines(changes: DataFrame) -> DataFrame:
    """Order lines from ``order_detail`` inserts, one per id, typed."""
    typed = table_changes(changes, "order_detail").select(
        long_("id").alias("detail_id"), long_("order_id").alias("order_id"),
        long_("sku_id").alias("sku_id"), text("sku_name").alias("sku_name"),
        long_("sku_num").alias("sku_num"), money("order_price").alias("order_price"),
        money("split_total_amount").alias("split_total_amount"),
        money("split_activity_amount").alias("split_activity_amount"),
        money("split_coupon_amount").alias("split_coupon_amount"),
        local_time("create_time").alias("line_time"), "seq", "captured_at")
    return first_per_id(typed, "detail_id")


def payments(changes: DataFrame) -> DataFrame:
    """Payments from ``payment_info`` inserts, one per id; paid at ``create_time``."""
    typed = table_changes(changes, "payment_info").select(
        long_("id").alias("payment_id"), long_("order_id").alias("order_id"),
        long_("user_id").alias("user_id"), money("total_amount").alias("total_amount"),
        text("payment_type").alias("payment_type"), text("subject").alias("subject"),
        local_time("create_time").alias("payment_create_time"),
        local_time("callback_time").alias("callback_time"), "seq", "captured_at")
    return first_per_id(typed, "payment_id")


def _ms(c: str | Column) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def join_lines_to_orders(lines: DataFrame, orders_df: DataFrame,
                         window_ms: int = LINE_WINDOW_MS) -> DataFrame:
    """Inner interval join: a line joins its order when
    ``order.create_time - window <= line time <= order.create_time + window``.

    An equi-join on ``order_id`` with the time range as a join condition;
    a stream gets the same plan with watermarks bounding the state.
    """
    o = orders_df.withColumnRenamed("seq", "order_seq").withColumnRenamed("captured_at", "order_captured_at")
    cond = ((F.col("l.order_id") == F.col("o.order_id"))
            & (_ms("l.line_time") >= _ms("o.create_time") - F.lit(window_ms))
            & (_ms("l.line_time") <= _ms("o.create_time") + F.lit(window_ms)))
    joined = lines.alias("l").join(o.alias("o"), cond, "inner")
    line_cols = [F.col(f"l.{c}") for c in lines.columns if c != "order_id"]
    order_cols = [F.col(f"o.{c}") for c in o.columns]
    return joined.select(*order_cols, *line_cols)


def pair_payments(payments_df: DataFrame, joined: DataFrame,
                  window_ms: int = PAYMENT_WINDOW_MS) -> DataFrame:
    """Each payment with every joined line of its order, paid from order time
    to ``window_ms`` later, ends included.  One row per (payment, line)."""
    p = payments_df.select(
        "payment_id", F.col("order_id").alias("p_order_id"), F.col("user_id").alias("p_user_id"),
        F.col("total_amount").alias("p_total_amount"), "payment_type", "subject",
        "payment_create_time", "callback_time", F.col("captured_at").alias("payment_captured_at"))
    cond = ((F.col("p_order_id") == F.col("order_id"))
            & (_ms("payment_create_time") >= _ms("create_time"))
            & (_ms("payment_create_time") <= _ms("create_time") + F.lit(window_ms)))
    return p.join(joined, cond, "inner").drop("p_order_id")


def unjoined_lines(lines: DataFrame, orders_df: DataFrame,
                   window_ms: int = LINE_WINDOW_MS) -> DataFrame:
    """Lines the interval join drops: ``no_order`` or ``out_of_range`` with ``gap_ms``."""
    o = orders_df.select("order_id", F.col("create_time").alias("order_time"))
    j = lines.join(o, "order_id", "left")
    gap = _ms("line_time") - _ms("order_time")
    within = F.coalesce(F.abs(gap) <= F.lit(window_ms), F.lit(False))
    reason = (F.when(F.col("order_time").isNull(), "no_order")
              .when(~within, "out_of_range"))
    return (j.withColumn("reason", reason)
            .withColumn("gap_ms", F.when(F.col("order_time").isNotNull(), gap))
            .where(F.col("reason").isNotNull())
            .select("detail_id", "order_id", "reason", "gap_ms"))


def unpaired_payments(payments_df: DataFrame, orders_df: DataFrame, joined: DataFrame,
                      window_ms: int = PAYMENT_WINDOW_MS) -> DataFrame:
    """Payments without a (payment, line) pair, with the reason and ``gap_ms``."""
    paired = pair_payments(payments_df, joined, window_ms).select("payment_id").distinct() \
        .withColumn("_paired", F.lit(True))
    has_line = joined.select("order_id").distinct().withColumn("_has_line", F.lit(True))
    o = orders_df.select("order_id", F.col("create_time").alias("order_time"))
    j = (payments_df.join(paired, "payment_id", "left_anti")
         .join(o, "order_id", "left").join(has_line, "order_id", "left"))
    gap = _ms("payment_create_time") - _ms("order_time")
    reason = (F.when(F.col("order_time").isNull(), "no_order")
              .when(gap < 0, "early")
              .when(gap > F.lit(window_ms), "late")
              .otherwise("no_joined_line"))
    return j.select("payment_id", "order_id", reason.alias("reason"),
                    F.when(F.col("order_time").isNotNull(), gap).alias("gap_ms"),
                    "total_amount")


# ---------------------------------------------------------------- dimensions

def dim_versions(changes: DataFrame, table: str, fields: dict[str, Column]) -> DataFrame:
    """Insert and update images of a dimension table, typed, with ``seq`` and
    ``captured_at`` - the versions an as-of lookup chooses from."""
    return table_changes(changes, table, ("insert", "update")).select(
        long_("id").alias("id"), "seq", "captured_at",
        *[c.alias(name) for name, c in fields.items()]).where(F.col("id").isNotNull())


def as_of_lookup(facts: DataFrame, key: str, at: str, versions: DataFrame,
                 snapshot: DataFrame, fields: list[str], prefix: str) -> DataFrame:
    """Add ``prefix + field`` for each field: the key's latest version (by seq)
    captured no later than the fact's ``at``; else the snapshot row; else null.

    A version replaces the whole row, so a field absent from it is null even
    if the snapshot has it.  Versions carry disjoint in-force intervals, so
    each fact matches at most one version.
    """
    v = in_force_intervals(versions, ["id"]).select(
        F.col("id").alias("_v_id"), "valid_from", "valid_to", F.lit(True).alias("_v_hit"),
        *[F.col(f).alias(f"_v_{f}") for f in fields])
    s = snapshot.select(F.col("id").alias("_s_id"), *[F.col(f).alias(f"_s_{f}") for f in fields])
    out = facts.join(v, (F.col(key) == F.col("_v_id")) & in_force_at(F.col(at)), "left")
    out = out.join(s, F.col(key) == F.col("_s_id"), "left")
    for f in fields:
        out = out.withColumn(prefix + f, F.when(F.col("_v_hit"), F.col(f"_v_{f}"))
                             .otherwise(F.col(f"_s_{f}")))
    return out.drop("_v_id", "valid_from", "valid_to", "_v_hit", "_s_id",
                    *[f"_v_{f}" for f in fields], *[f"_s_{f}" for f in fields])


def lookup(facts: DataFrame, key: str, dim: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Left join of a stored dimension by ``id``: ``mapping`` is dim column -> output name."""
    d = dim.select(F.col("id").alias(f"_{key}_id"), *[F.col(c).alias(o) for c, o in mapping.items()])
    return facts.join(d, F.col(key) == F.col(f"_{key}_id"), "left").drop(f"_{key}_id")


def user_fields() -> dict[str, Column]:
    return {"gender": text("gender"), "birthday": date_("birthday")}


def sku_fields() -> dict[str, Column]:
    return {"sku_name": text("sku_name"), "spu_id": long_("spu_id"), "tm_id": long_("tm_id"),
            "category3_id": long_("category3_id"), "price": money("price")}


def trademark_fields() -> dict[str, Column]:
    return {"tm_name": text("tm_name")}


def enrich_order_lines(joined: DataFrame, changes: DataFrame, users: DataFrame,
                       provinces: DataFrame, skus: DataFrame, spus: DataFrame,
                       trademarks: DataFrame, categories: DataFrame) -> DataFrame:
    """Wide order lines: user, province and product dimensions added.

    Users, SKUs and brands are taken as of the line's capture time (latest
    change image captured no later, else the stored row).  The user dimension
    grows with the business, so it is joined by shuffle (adaptive execution
    may still broadcast it when small); the other stored dimensions are
    broadcast after a size check.
    """
    out = as_of_lookup(joined, "user_id", "captured_at",
                       dim_versions(changes, "user_info", user_fields()),
                       users.select("id", "gender", "birthday"),
                       ["gender", "birthday"], "_u_")
    out = out.withColumn("user_age", F.expr("datediff(create_date, _u_birthday) div 365").cast("int")) \
        .withColumnRenamed("_u_gender", "user_gender").drop("_u_birthday")
    out = lookup(out, "province_id", provinces, {
        "name": "province_name", "area_code": "province_area_code",
        "iso_code": "province_iso_code", "iso_3166_2": "province_3166_2_code"})
    out = as_of_lookup(out, "sku_id", "captured_at",
                       dim_versions(changes, "sku_info", sku_fields()),
                       skus.select("id", "sku_name", "spu_id", "tm_id", "category3_id", "price"),
                       ["sku_name", "spu_id", "tm_id", "category3_id"], "_k_")
    out = (out.withColumn("sku_name", F.coalesce(F.col("_k_sku_name"), F.col("sku_name")))
           .withColumnRenamed("_k_spu_id", "spu_id").withColumnRenamed("_k_tm_id", "tm_id")
           .withColumnRenamed("_k_category3_id", "category3_id").drop("_k_sku_name"))
    out = lookup(out, "spu_id", spus, {"spu_name": "spu_name"})
    out = as_of_lookup(out, "tm_id", "captured_at",
                       dim_versions(changes, "base_trademark", trademark_fields()),
                       trademarks.select("id", "tm_name"), ["tm_name"], "_t_")
    out = out.withColumnRenamed("_t_tm_name", "tm_name")
    out = lookup(out, "category3_id", categories, {"name": "category3_name"})
    return out


def refunds(changes: DataFrame) -> DataFrame:
    """Refunds from ``order_refund_info`` inserts, one per id."""
    typed = table_changes(changes, "order_refund_info").select(
        long_("id").alias("refund_id"), long_("order_id").alias("order_id"),
        long_("sku_id").alias("sku_id"), money("refund_amount").alias("refund_amount"),
        local_time("create_time").alias("refund_time"), "seq", "captured_at")
    return first_per_id(typed, "refund_id")


def paid_order_ids(payments_df: DataFrame, orders_df: DataFrame,
                   window_ms: int = PAYMENT_WINDOW_MS) -> DataFrame:
    """Orders with a payment from order time to ``window_ms`` later."""
    return (payments_df.select("order_id", "payment_create_time")
            .join(orders_df.select("order_id", "create_time"), "order_id")
            .where((_ms("payment_create_time") >= _ms("create_time"))
                   & (_ms("payment_create_time") <= _ms("create_time") + F.lit(window_ms)))
            .select("order_id").distinct())
