"""Streaming jobs: log landing, log split, keyword windows, running SKU-token
counts and change routing.

Outputs are Parquet folders; on a cluster they are tables or topics in
shared storage.  ``checkpoint`` must be a folder in shared storage (for
example below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.time import local_date
from tidemart.operators import cdc as X
from tidemart.operators import clickstream as C
from tidemart.operators import lifecycle as L
from tidemart.operators import search as Q
from tidemart.operators import stats as S
from tidemart.sinks.keyed_store import current_rows, merge, without_stored
from tidemart.sources.changes import normalize_changes
from tidemart.sources.logs import parse_log_lines


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def start_log_landing(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep every raw line verbatim, one folder per arrival day (UTC+08:00).

    The file sink records each committed batch in its metadata log, so a
    restart neither loses nor repeats lines; readers of ``out`` see only
    committed files.
    """
    landed = lines.select(local_date(F.col("received_at")).alias("dt"), "seq", "line")
    return (landed.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).partitionBy("dt").outputMode("append").start())


def start_log_forwarding(lines: DataFrame, topic: str, checkpoint: str, kafka_servers: str | None = None) -> StreamingQuery:
    """Forward raw lines unchanged to the log topic: a Kafka topic, or a folder that :func:`sources.file_topic` reads."""
    if kafka_servers:
        sink = (lines.select(F.col("line").alias("value")).writeStream.format("kafka")
                .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic))
    else:
        sink = lines.select("seq", "received_at", "line").writeStream.format("parquet").option("path", topic)
    return sink.option("checkpointLocation", checkpoint).start()


def split_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """One micro-batch of the log split.

    The new-visitor repair needs every device's first "1" claim across all
    batches; those are kept as a table (``out/first_claims``, one folder per
    batch).  A batch's claims are compared with the claims of earlier
    batches only, so replaying a batch after a failure gives the same rows,
    which overwrite its own folders.
    """
    spark = batch.sparkSession
    parsed = parse_log_lines(batch).persist()
    try:
        valid = parsed.where(F.col("valid")).drop("line")
        claims_path = f"{out}/first_claims"
        batch_claims = C.first_claims(valid)
        try:
            earlier = spark.read.parquet(claims_path).where(F.col("batch_id") < batch_id) \
                .select("mid").distinct()
        except AnalysisException:  # no earlier batch has written claims yet
            earlier = None
        new_claims = batch_claims if earlier is None else batch_claims.join(earlier, "mid", "left_anti")
        new_claims.write.mode("overwrite").parquet(_batch_path(claims_path, batch_id))
        keep = new_claims.select("mid", F.col("first_claim_seq").alias("seq"), F.lit(True).alias("_first"))
        rec = (valid.join(keep, ["mid", "seq"], "left")
               .withColumn("is_new", F.when(F.col("claimed") == "1",
                                            F.when(F.col("_first"), "1").otherwise("0"))
                           .otherwise(F.col("claimed"))).drop("_first"))
        C.quarantine(parsed).write.mode("overwrite").parquet(_batch_path(f"{out}/dirty", batch_id))
        C.start_rows(rec).drop("displays").write.mode("overwrite").parquet(_batch_path(f"{out}/start", batch_id))
        pages = C.page_rows(rec)
        pages.drop("displays").write.mode("overwrite").parquet(_batch_path(f"{out}/page", batch_id))
        C.display_rows(pages).select("seq", "pos", "mid", "ts", "is_new", "page_id", "d.*") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/display", batch_id))
    finally:
        parsed.unpersist()


def start_log_split(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Quarantine, repair the new-visitor flag and split into start, page and
    display tables, micro-batch by micro-batch."""
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: split_batch(df, bid, out)).start())


def start_keyword_stats(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Add each micro-batch's keyword counts to the day-partitioned keyword table.

    Counts of a window add up over batches, so late searches count however late they come.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        pages = C.page_rows(parse_log_lines(batch).where("valid"))
        stats = S.keyword_window_stats(Q.keyword_tokens(Q.search_phrases(pages)))
        (stats.select("stt", "edt", "dt", "keyword", "ct", "source", "ts")
         .write.mode("overwrite").partitionBy("dt").parquet(_batch_path(out, batch_id)))
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def read_keyword_stats(spark: SparkSession, out: str) -> DataFrame:
    """Keyword windows with the counts of all batches."""
    return (spark.read.parquet(out).groupBy("stt", "edt", "dt", "keyword", "source")
            .agg(F.sum("ct").alias("ct"), F.max("ts").alias("ts")))


def running_token_stream(lines: DataFrame) -> DataFrame:
    parsed = parse_log_lines(lines).where(F.col("valid") & (F.col("kind") == "page"))
    return Q.running_token_count(Q.sku_list_tokens(parsed))


def start_running_token_count(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Emit the updated count of every token a trigger saw (update mode); each
    trigger's updates land in their own batch folder, the latest per token
    being the current count."""
    def write(df: DataFrame, bid: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(out, bid))
    return (running_token_stream(lines).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(write).start())


def route_batch(batch: DataFrame, batch_id: int, rules_path: str, out: str) -> None:
    """Route one micro-batch of changes by the rules in force.

    The rule feed is re-read on every batch, so rule edits apply from the
    next batch on.  Fact rows go to one folder per target topic, dimension
    rows are merged by key into the dimension store (and every version is
    kept with its capture time), unrouted changes are kept aside; every output
    is keyed by batch id, so a replay overwrites itself.
    """
    spark = batch.sparkSession
    rules = normalize_changes(spark.read.parquet(rules_path))
    with_rules = X.attach_rules(normalize_changes(batch), rules).persist()
    try:
        routed = X.route(with_rules)
        (routed.where(F.col("sink_type") == "kafka")
         .select("sink_table", "seq", F.to_json("data").alias("value"))
         .write.mode("overwrite").partitionBy("sink_table").parquet(_batch_path(f"{out}/facts", batch_id)))
        dims = routed.where((F.col("sink_type") == "hbase") & F.col("type").isin("insert", "update"))
        # Tables are created, and get new columns, when a rule first asks for them.
        merge(X.dimension_upserts(routed), f"{out}/dimensions", batch_id, X.dim_table_specs(rules))
        # Every version with its capture time, for lookups as of a fact's time.
        (dims.select("sink_table", F.col("full_data")[F.col("sink_pk")].alias("pk"), "seq", "captured_at", "data")
         .where(F.col("pk").isNotNull())
         .write.mode("overwrite").parquet(_batch_path(f"{out}/dim_versions", batch_id)))
        X.unrouted(with_rules).select("seq", "captured_at", "table_name", "type") \
            .write.mode("overwrite").parquet(_batch_path(f"{out}/unrouted", batch_id))
    finally:
        with_rules.unpersist()


def start_db_route(changes: DataFrame, rules_path: str, out: str, checkpoint: str) -> StreamingQuery:
    return (changes.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: route_batch(df, bid, rules_path, out)).start())


def dimension_store(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all dimension tables as routed so far: ``sink_table``, ``pk``, ``seq``, ``data``."""
    return current_rows(spark, f"{out}/dimensions")


def start_current_state(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the current row of every source table's keys, deletes applied, in the keyed store under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge(X.keyed_changes(normalize_changes(batch)), out, batch_id)
    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def start_order_lifecycle(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per order under ``out``, updated when one of its milestones arrives, however late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        events = L.order_events(normalize_changes(batch)).persist()
        try:
            # Events of earlier batches count no more.  They are noted last: a batch that stops in
            # between finds its events new again, and its orders merged already.
            keyed = events.withColumns({"sink_table": F.col("kind"), "pk": F.col("id").cast("string")})
            states = F.col("kind").isin(*L.STATES)
            new = without_stored(keyed.where(~states), f"{out}/events").select(events.columns)
            merge(L.as_stored(new.union(events.where(states))), f"{out}/orders", batch_id, combine=L.combined)
            noted = keyed.where(~states).select("sink_table", "pk", "seq", F.create_map().cast("map<string,string>").alias("data"))
            merge(noted, f"{out}/events", batch_id)
        finally:
            events.unpersist()
    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def read_order_lifecycle(spark: SparkSession, out: str) -> DataFrame:
    """The orders placed so far with their milestones."""
    return L.from_stored(current_rows(spark, f"{out}/orders"))
