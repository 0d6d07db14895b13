"""Edge cases of the click-log operators on small hand-built lines.

All device ids, times and pages here are made up for the tests.
"""

import json
import random

from pyspark.sql import functions as F

from tidemart.operators import clickstream as C
from tidemart.sources.logs import parse_log_lines

T0 = 1_772_400_000_000  # an arbitrary epoch-ms origin


def line(mid, ts, *, start=False, last=None, is_new=None, page_id="home", item=None,
         item_type=None, displays=None, during=None):
    rec = {"common": {"mid": mid}, "ts": ts}
    if is_new is not None:
        rec["common"]["is_new"] = is_new
    if start:
        rec["start"] = {"entry": "icon"}
    else:
        rec["page"] = {"page_id": page_id}
        if last is not None:
            rec["page"]["last_page_id"] = last
        if item is not None:
            rec["page"]["item"] = item
            rec["page"]["item_type"] = item_type
        if during is not None:
            rec["page"]["during_time"] = during
    if displays is not None:
        rec["displays"] = displays
    return json.dumps(rec)


def frame(spark, lines):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "seq bigint, line string")


def test_quarantine_keeps_bad_lines_verbatim(spark):
    bad = ['{"common":{"mid":"a"},"ts":1', "", "{}", "null", "[1,2]", "<html>",
           '{"ts":5}', '{"common":{},"ts":5}', '{"common":{"mid":""},"ts":5}',
           '{"common":{"mid":7},"ts":5}', '{"common":{"mid":"a"}}',
           '{"common":{"mid":"a"},"ts":"5"}', '{"common":{"mid":"a"},"ts":5.5}', None]
    good = [line("a", T0), line("b", T0, start=True)]
    parsed = parse_log_lines(frame(spark, bad + good))
    q = C.quarantine(parsed).orderBy("seq").collect()
    assert [r.line for r in q] == bad
    assert parsed.where("valid").count() == 2


def test_only_one_whole_object_is_a_line(spark):
    whole = line("a", T0, displays=[{"item": "1", "order": 1}])
    # Deliberately broken: text or another object behind, cut short, single quotes.
    bad = [whole + " xx", whole + "] x", whole + "],[1", whole + "]}", whole + whole, whole + "," + whole, whole[:-30], whole.replace('"', "'"), f"[{whole}]"]
    parsed = parse_log_lines(frame(spark, [whole, f" {whole} ", *bad]))
    assert [r.seq for r in parsed.where("valid").orderBy("seq").collect()] == [1, 2]
    assert [r.line for r in C.quarantine(parsed).orderBy("seq").collect()] == bad


def test_lines_are_parsed_once(spark):
    plan = parse_log_lines(frame(spark, [line("a", T0)])).where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_start_with_null_value_is_still_a_start(spark):
    parsed = parse_log_lines(frame(spark, ['{"common":{"mid":"a"},"ts":1,"start":null}']))
    assert parsed.select("kind").first().kind == "start"


def test_displays_only_from_pages_and_never_from_empty_arrays(spark):
    d = [{"item": "1", "item_type": "sku_id", "order": 1, "pos_id": 1}]
    lines = [line("a", T0, start=True, displays=d), line("a", T0, displays=[]),
             line("a", T0, displays=d + d)]
    pages = C.page_rows(parse_log_lines(frame(spark, lines)).where("valid"))
    rows = C.display_rows(pages).select("seq", "pos").orderBy("seq", "pos").collect()
    assert [(r.seq, r.pos) for r in rows] == [(3, 1), (3, 2)]


def repaired(spark, claims):
    lines = [line("m", T0 + i, is_new=c) for i, c in enumerate(claims)]
    valid = parse_log_lines(frame(spark, lines)).where("valid")
    return [r.is_new for r in C.repair_new_flag(valid).orderBy("seq").collect()]


def test_new_flag_repair(spark):
    assert repaired(spark, ["1", "1", "0", "1"]) == ["1", "0", "0", "0"]
    assert repaired(spark, ["0", "1", "1"]) == ["0", "1", "0"]
    assert repaired(spark, ["", "true", None, "1"]) == ["", "true", None, "1"]


def test_new_flag_repair_where_devices_share_positions(spark):
    lines = [(1, line("a", T0, is_new="1")), (1, line("b", T0, is_new="1")), (2, line("a", T0, is_new="1"))]
    valid = parse_log_lines(spark.createDataFrame(lines, "seq bigint, line string")).where("valid")
    rows = C.repair_new_flag(valid).select("mid", "seq", "is_new").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "1"), ("a", 2, "0"), ("b", 1, "1")]


def test_new_flag_repair_day_scope(spark):
    day = 86_400_000
    lines = [line("m", T0, is_new="1"), line("m", T0 + 60_000, is_new="1"),
             line("m", T0 + 2 * day, is_new="1"), line("m", T0 + 2 * day, is_new="0")]
    valid = parse_log_lines(frame(spark, lines)).where("valid")
    got = [r.is_new for r in C.repair_new_flag_day_scope(valid).orderBy("seq").collect()]
    assert got == ["1", "1", "0", "0"]


def test_unique_visit_day_boundary_at_local_midnight(spark):
    # 2026-03-02 23:59:59, 2026-03-03 00:00:00 and 00:00:01 at UTC+08:00.
    midnight = 1_772_467_200_000
    lines = [line("m", midnight - 1000), line("m", midnight), line("m", midnight + 1000),
             line("m", midnight + 5000, last="")]
    pages = C.page_rows(parse_log_lines(frame(spark, lines)).where("valid"))
    uv = C.daily_unique_visits(pages, ["page_id"]).orderBy("seq").collect()
    assert [r.seq for r in uv] == [1, 2]


def bounce_seqs(spark, lines, **kw):
    pages = C.page_rows(parse_log_lines(frame(spark, lines)).where("valid"))
    return sorted(r.seq for r in C.bounces(pages, **kw).collect())


def test_bounce_timeout_edges(spark):
    assert bounce_seqs(spark, [line("a", T0), line("a", T0 + 9_999, last="home")]) == []
    assert bounce_seqs(spark, [line("a", T0), line("a", T0 + 10_000, last="home")]) == [1]
    assert bounce_seqs(spark, [line("a", T0), line("a", T0 + 1000), line("a", T0 + 2000)]) == [1, 2, 3]
    assert bounce_seqs(spark, [line("a", T0)]) == [1]
    # Equal times: arrival order decides which page comes next.
    assert bounce_seqs(spark, [line("a", T0), line("a", T0, last="home")]) == []
    assert bounce_seqs(spark, [line("a", T0, last="home"), line("a", T0)]) == [2]


def brute_bounces(rows, timeout=10_000):
    out = []
    by_mid = {}
    for r in rows:
        by_mid.setdefault(r[0], []).append(r)
    for pages in by_mid.values():
        pages.sort(key=lambda r: (r[1], r[3]))
        for i, (_, ts, entry, seq) in enumerate(pages):
            if not entry:
                continue
            nxt = pages[i + 1] if i + 1 < len(pages) else None
            if nxt is None or nxt[2] or nxt[1] - ts >= timeout:
                out.append(seq)
    return sorted(out)


def test_bounces_across_time_slices_match_brute_force(spark):
    rng = random.Random(7)
    rows, lines = [], []
    for seq in range(1, 400):
        mid = rng.choice(["a", "b", "c"])
        ts = T0 + rng.randrange(0, 200_000)
        entry = rng.random() < 0.4
        rows.append((mid, ts, entry, seq))
        lines.append(line(mid, ts, last=None if entry else "home"))
    # Tiny slices force many next pages to come from a later slice.
    assert bounce_seqs(spark, lines, slice_ms=3_000) == brute_bounces(rows)
    assert bounce_seqs(spark, lines) == brute_bounces(rows)


def test_late_records_match_brute_force_across_chunks(spark):
    rng = random.Random(3)
    lines, ts_list = [], []
    for seq in range(1, 300):
        ts = T0 + rng.randrange(0, 60_000)
        ts_list.append(ts)
        lines.append(line("a", ts))
    valid = parse_log_lines(frame(spark, lines)).where("valid")
    got = sorted((r.seq, r.lag_ms) for r in C.late_records(valid, chunk=16).collect())
    want, mark = [], None
    for i, ts in enumerate(ts_list):
        if mark is not None and mark - ts > 10_000:
            want.append((i + 1, mark - ts))
        mark = ts if mark is None else max(mark, ts)
    assert got == want


def test_entry_mark(spark):
    lines = [line("a", T0), line("a", T0, last=""), line("a", T0, last="home")]
    recs = parse_log_lines(frame(spark, lines)).orderBy("seq").collect()
    assert [r.is_entry for r in recs] == [True, False, False]


def test_window_edges(spark):
    from tidemart.functions.time import tumbling
    df = spark.createDataFrame([(T0 + 9_999,), (T0 + 10_000,)], "ms bigint") \
        .select(tumbling(F.timestamp_millis("ms")).alias("w"))
    starts = [r.w.start for r in df.collect()]
    assert starts[0] != starts[1]
