"""The incremental visitor summary equals the batch jobs, late pages included, also
across a restart and after a replayed batch."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from support import data_dir
from test_streaming import cut, rows
from tidemart.plans import clicks, visitors
from tidemart.plans.clicks import ClickFlow
from tidemart.streaming import visitor_summary as VS

KEYS = ["stt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def test_summary_stream_equals_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    topic, out, ckpt = (str(tmp_path / p) for p in ("topic", "out", "ckpt"))
    ClickFlow(spark, base, with_displays=False).pages.select(VS.PAGE_FIELDS).coalesce(1).write.parquet(str(tmp_path / "pages"))
    cut(next((tmp_path / "pages").glob("*.parquet")), topic, 5)
    schema = spark.read.parquet(topic).schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(topic)
    # The last file comes after a stop; the job resumes from its checkpoint.
    last = tmp_path / "topic" / "part-004.parquet"
    for held in (last.rename(tmp_path / "held"), None):
        query = VS.start_visitor_summary(stream(), out, ckpt)
        query.processAllAvailable()
        query.stop()
        if held:
            shutil.copy2(held, last)

    whole = visitors.visitor_stats(spark, base)
    assert rows(VS.read_visitor_summary(spark, out), [*KEYS, "ts"]) == rows(whole, [*KEYS, "ts"])
    aside = visitors.visitor_stats_late_rows(spark, base)
    columns = [*KEYS, "late_ct", "max_lag_ms"]
    assert rows(VS.read_summary_in_time(spark, out), columns) == rows(aside, columns)
    visits = ["mid", "dt", "seq", "page_id", "uid", "ar", "ch", "vc", "is_new"]
    assert rows(VS.read_first_visits(spark, out), visits) == rows(clicks.daily_unique_visits(spark, base), visits)
    bounced = ["seq", "mid", "dt", "page_id", "ar", "ch", "vc"]
    assert rows(VS.read_bounces(spark, out), bounced) == rows(clicks.bounce_detection(spark, base), bounced)
    late = aside.agg(F.sum("late_ct")).first()[0]
    assert spark.read.parquet(f"{out}/late").count() == late > 0

    # The last batch again, as after a crash before its commit.
    batch = spark.read.parquet(f"{topic}/part-004.parquet")
    VS.summarise_batch(batch, 4, out)
    assert rows(VS.read_visitor_summary(spark, out), KEYS) == rows(whole, KEYS)
    # A report on one day reads that day alone.
    day = F.col("dt") == dt.date(2026, 3, 4)
    plan = VS.read_visitor_summary(spark, out, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert rows(VS.read_visitor_summary(spark, out, day), KEYS) == rows(whole.where(day), KEYS)
