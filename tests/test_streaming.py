"""Streaming jobs give the batch results, also across a restart from their
checkpoint.  Inputs are the smallest stored tables cut into files that
arrive one per trigger; the keyword lines are made up for the test."""

import json
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import data_dir
from tidemart.operators import clickstream as C
from tidemart.operators import search as Q
from tidemart.operators import stats as S
from tidemart.sources.logs import parse_log_lines
from tidemart.streaming import jobs as J
from tidemart.streaming import sources as SRC


def cut(src, dest, parts):
    """Write ``src`` sorted by seq as ``parts`` files, oldest first."""
    t = pq.read_table(src).sort_by("seq")
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")
        os.utime(f"{dest}/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_log_split_stream_equals_batch_across_restart(spark, tmp_path):
    src = f"{data_dir('sf0.001')}/app_log_lines.parquet"
    staged, topic = str(tmp_path / "staged"), str(tmp_path / "topic")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut(src, staged, 4)
    os.makedirs(topic)
    files = sorted(os.listdir(staged))
    for f in files[:2]:
        shutil.copy2(f"{staged}/{f}", f"{topic}/{f}")
    q = J.start_log_split(SRC.file_topic(spark, topic, SRC.LOG_TOPIC_SCHEMA, 1), out, ckpt)
    q.processAllAvailable()
    q.stop()
    # More files arrive while the job is down; the restart resumes from its
    # checkpoint without repeating the committed batches.
    for f in files[2:]:
        shutil.copy2(f"{staged}/{f}", f"{topic}/{f}")
    q = J.start_log_split(SRC.file_topic(spark, topic, SRC.LOG_TOPIC_SCHEMA, 1), out, ckpt)
    q.processAllAvailable()
    q.stop()
    batch = C.repair_new_flag(parse_log_lines(spark.read.parquet(src)).where("valid"))
    got = spark.read.parquet(f"{out}/page")
    cols = ["seq", "mid", "is_new", "page_id", "is_entry"]
    assert rows(got, cols) == rows(C.page_rows(batch), cols)
    dirty = spark.read.parquet(f"{out}/dirty")
    assert rows(dirty, ["seq"]) == rows(C.quarantine(parse_log_lines(spark.read.parquet(src))), ["seq"])


def test_landing_reads_back_exactly(spark, tmp_path):
    src = f"{data_dir('sf0.001')}/app_log_lines.parquet"
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut(src, topic, 3)
    q = J.start_log_landing(SRC.file_topic(spark, topic, SRC.LOG_TOPIC_SCHEMA, 1), out, ckpt)
    q.processAllAvailable()
    q.stop()
    back = spark.read.parquet(out)
    want = spark.read.parquet(src)
    assert rows(back, ["seq", "line"]) == rows(want, ["seq", "line"])


def test_forwarded_lines_are_unchanged(spark, tmp_path):
    src = f"{data_dir('sf0.001')}/app_log_lines.parquet"
    landed, topic = str(tmp_path / "landed"), str(tmp_path / "topic")
    cut(src, landed, 2)
    q = J.start_log_forwarding(SRC.file_topic(spark, landed, SRC.LOG_TOPIC_SCHEMA, 1), topic, str(tmp_path / "ckpt"))
    q.processAllAvailable()
    q.stop()
    back = spark.read.schema(SRC.LOG_TOPIC_SCHEMA).parquet(topic)
    assert rows(back, ["seq", "received_at", "line"]) == rows(spark.read.parquet(src), ["seq", "received_at", "line"])


def test_running_token_count_final_counts(spark, tmp_path):
    src = f"{data_dir('sf0.001')}/app_log_lines.parquet"
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut(src, topic, 3)
    q = J.start_running_token_count(SRC.file_topic(spark, topic, SRC.LOG_TOPIC_SCHEMA, 1), out, ckpt)
    q.processAllAvailable()
    q.stop()
    updates = spark.read.parquet(out)
    final = updates.groupBy("token").agg(F.max("ct").alias("ct"))
    pages = parse_log_lines(spark.read.parquet(src)).where("valid and kind = 'page'")
    assert rows(final, ["token", "ct"]) == rows(Q.running_token_count(Q.sku_list_tokens(pages)), ["token", "ct"])


def test_order_lifecycle_stream_equals_batch_across_restart(spark, tmp_path):
    from tidemart.plans import orders as PO
    base = data_dir("sf0.001")
    staged, topic = str(tmp_path / "staged"), str(tmp_path / "topic")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut(f"{base}/db_change_log.parquet", staged, 3)
    os.makedirs(topic)
    # The last file repeats the first one: all its changes are delivered twice.
    for arriving in ([0], [1, 2, 3]):
        for i in arriving:
            shutil.copy(f"{staged}/part-{i % 3:03d}.parquet", f"{topic}/{i}.parquet")
            os.utime(f"{topic}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        q = J.start_order_lifecycle(SRC.file_topic(spark, topic, SRC.CHANGE_TOPIC_SCHEMA, 1), out, ckpt)
        q.processAllAvailable()
        q.stop()
    want = PO.order_lifecycle(spark, base)
    assert rows(J.read_order_lifecycle(spark, out), want.columns) == rows(want, want.columns)


def search_line(seq, mid, ts, phrase):
    rec = {"common": {"mid": mid}, "ts": ts,
           "page": {"page_id": "good_list", "last_page_id": "home", "item": phrase, "item_type": "keyword"}}
    return (seq, None, json.dumps(rec))


@pytest.mark.parametrize("parts", [1, 3])
def test_keyword_windows_stream_equals_batch(spark, tmp_path, parts):
    t0 = 1_772_400_000_000
    lines = [search_line(i + 1, "m%d" % (i % 3), t0 + i * 1500, ["pro case", "水杯 pro", "Case"][i % 3])
             for i in range(40)]
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = SRC.LOG_TOPIC_SCHEMA
    df = spark.createDataFrame(lines, schema)
    step = -(-len(lines) // parts)
    for i in range(parts):
        spark.createDataFrame(lines[i * step:(i + 1) * step], schema).coalesce(1) \
            .write.mode("overwrite").parquet(f"{topic}/p{i}")
    q = J.start_keyword_stats(SRC.file_topic(spark, f"{topic}/*", schema, 1), out, ckpt)
    q.processAllAvailable()
    # A search of days ago, sent late, and one that was counted already, after a restart.
    q.stop()
    late = [search_line(998, "m1", t0 - 300_000_000, "pro"), search_line(999, "m0", t0, "pro case")]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{topic}/p9")
    df = df.union(spark.createDataFrame(late, schema))
    q = J.start_keyword_stats(SRC.file_topic(spark, f"{topic}/*", schema, 1), out, ckpt)
    q.processAllAvailable()
    q.stop()
    got = J.read_keyword_stats(spark, out)
    pages = parse_log_lines(df).where("valid and kind = 'page'")
    want = S.keyword_window_stats(Q.keyword_tokens(Q.search_phrases(pages)))
    cols = ["stt", "keyword", "ct", "ts"]
    assert rows(got, cols) == rows(want, cols)


def change_row(seq, table, data):
    import datetime as dt
    return (seq, dt.datetime(2030, 1, 1), json.dumps({"database": "shop", "tableName": table, "data": data,
                                                      "before": {}, "type": "insert"}))


def write_changes(rows_, path):
    import pyarrow as pa
    t = pa.table({"seq": [r[0] for r in rows_], "captured_at": [r[1] for r in rows_],
                  "value": [r[2] for r in rows_]},
                 schema=pa.schema([("seq", pa.int64()), ("captured_at", pa.timestamp("us", tz="UTC")),
                                   ("value", pa.string())]))
    pq.write_table(t, path)


def test_payment_wide_stream_equals_batch(spark, tmp_path):
    from tidemart.plans import orders as PO
    from tidemart.streaming import orders as SO
    base = data_dir("sf0.001")
    topic, out, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut(f"{base}/db_change_log.parquet", topic, 3)
    q = SO.start_payment_wide(SRC.file_topic(spark, topic, SRC.CHANGE_TOPIC_SCHEMA, 1), out, ckpt, delay="3 days")
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(out)
    want = PO.payment_wide(spark, base)
    cols = ["payment_id", "detail_id", "order_id", "user_id", "sku_id", "split_total_amount", "total_amount",
            "order_create_time", "payment_create_time", "callback_time"]
    assert rows(got, cols) == rows(want, cols)


def test_product_stats_stream_equals_batch(spark, tmp_path):
    from tidemart.plans import products as PP
    from tidemart.streaming import products as SP
    base = data_dir("sf0.001")
    logs, chg = str(tmp_path / "logs"), str(tmp_path / "chg")
    cut(f"{base}/app_log_lines.parquet", logs, 1)
    cut(f"{base}/db_change_log.parquet", chg, 1)
    dims = {k: f"{base}/{v}.parquet" for k, v in [("sku", "dim_sku_info"), ("spu", "dim_spu_info"),
                                                   ("trademark", "dim_base_trademark"),
                                                   ("category3", "dim_base_category3")]}
    out = str(tmp_path / "out")
    # All real rows arrive in the first trigger; the later made-up rows only
    # move the watermark, so the fastest input may lead it here.
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    try:
        q = SP.start_product_stats(SRC.file_topic(spark, logs, SRC.LOG_TOPIC_SCHEMA),
                                   SRC.file_topic(spark, chg, SRC.CHANGE_TOPIC_SCHEMA), dims, out,
                                   str(tmp_path / "ckpt"), delay="3 days")
        q.processAllAvailable()
        for i, day in enumerate(["2030-01-01", "2030-01-10"]):
            write_changes([change_row(10**9 + i, "favor_info", {"id": 10**9 + i, "sku_id": -1,
                                                                 "create_time": f"{day} 00:00:00"})],
                          f"{chg}/part-90{i}.parquet")
            q.processAllAvailable()
        q.stop()
    finally:
        spark.conf.unset("spark.sql.streaming.multipleWatermarkPolicy")
    got = spark.read.parquet(out).where("sku_id <> -1")
    want = PP.product_stats(spark, base)
    cols = ["stt", "sku_id", "sku_name", "tm_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
            "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
            "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct"]
    assert rows(got, cols) == rows(want, cols)


def test_order_wide_stream_as_of_routed_versions_equals_batch(spark, tmp_path):
    from tidemart.plans import orders as PO
    from tidemart.streaming import orders as SO
    base = data_dir("sf0.001")
    topic = str(tmp_path / "topic")
    cut(f"{base}/db_change_log.parquet", topic, 2)
    routed = str(tmp_path / "routed")
    q = J.start_db_route(SRC.file_topic(spark, topic, SRC.CHANGE_TOPIC_SCHEMA, 1),
                         f"{base}/rule_change_log.parquet", routed, str(tmp_path / "c1"))
    q.processAllAvailable()
    q.stop()
    dims = {k: f"{base}/{v}.parquet" for k, v in [
        ("user", "dim_user_info"), ("province", "dim_base_province"), ("sku", "dim_sku_info"),
        ("spu", "dim_spu_info"), ("trademark", "dim_base_trademark"), ("category3", "dim_base_category3")]}
    out = str(tmp_path / "wide")
    q = SO.start_order_wide(SRC.file_topic(spark, topic, SRC.CHANGE_TOPIC_SCHEMA, 1), dims, out,
                            str(tmp_path / "c2"), delay="3 days", versions=f"{routed}/dim_versions")
    q.processAllAvailable()
    q.stop()
    cols = ["detail_id", "order_id", "user_id", "sku_id", "sku_name", "split_total_amount", "create_time",
            "province_name", "user_age", "user_gender", "spu_name", "tm_id", "tm_name", "category3_name"]
    assert rows(spark.read.parquet(out), cols) == rows(PO.order_wide(spark, base), cols)
