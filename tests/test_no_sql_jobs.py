"""Jobs without SQL checked against plain Python over the same rows:
search tokens and keyword counts, approximate counts against exact ones, and
change capture by round trip."""

import datetime as dt
import json
import unicodedata
from collections import Counter

import pytest
import regex

from support import data_dir
from tidemart.functions.images import text
from tidemart.operators import clickstream as C
from tidemart.plans import capture, search, visitors
from tidemart.plans.clicks import ClickFlow

PY_TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{Nd}--\p{Han}]+", regex.V1)


def py_tokens(phrase):
    return PY_TOKEN.findall(unicodedata.normalize("NFKC", phrase).lower())


def searches(spark, base):
    rows = search.search_phrases(spark, base).collect()
    return [(r.seq, r.ts, r.phrase) for r in rows]


def test_keyword_tokens_and_top_keywords_match_python(spark):
    base = data_dir("sf0.01")
    s = searches(spark, base)
    want = sorted((seq, i + 1, t) for seq, _, p in s for i, t in enumerate(py_tokens(p)))
    got = sorted((r.seq, r.pos, r.keyword) for r in search.keyword_tokens(spark, base).collect())
    assert got == want
    per_day = Counter()
    for _, ts, p in s:
        day = (ts + dt.timedelta(hours=8)).date()
        for t in py_tokens(p):
            per_day[(day, t)] += 1
    tops = {}
    for (day, t), n in per_day.items():
        tops.setdefault(day, []).append((-n, t))
    want_top = sorted((day, i + 1, t, -n, -n * 10) for day, xs in tops.items()
                      for i, (n, t) in enumerate(sorted(xs)[:20]))
    got_top = sorted((r.dt, r.rank, r.keyword, r.ct, r.score) for r in search.top_keywords(spark, base).collect())
    assert got_top == want_top


def test_keyword_windows_match_python(spark):
    base = data_dir("sf0.001")
    want = Counter()
    for _, ts, p in searches(spark, base):
        stt = int(ts.timestamp() * 1000) // 10_000 * 10_000
        for t in py_tokens(p):
            want[(stt, t)] += 1
    got = {(int(r.stt.timestamp() * 1000), r.keyword): r.ct for r in search.keyword_stats(spark, base).collect()}
    assert got == dict(want)


def test_change_capture_round_trip(spark):
    base = data_dir("sf0.001")
    out = capture.change_capture(spark, base)
    snap = out.where("phase = 'snapshot'").collect()
    brands = {r.row_id: json.loads(r.value)["data"] for r in snap if r.table_name == "base_trademark"}
    stored = {r.id: r.asDict() for r in spark.read.parquet(f"{base}/dim_base_trademark.parquet").collect()}
    assert {k: {f: v.get(f) for f in ("id", "tm_name", "logo_url")} for k, v in brands.items()} == \
        {k: {f: v[f] for f in ("id", "tm_name", "logo_url")} for k, v in stored.items()}
    changes = out.where("phase = 'change'")
    raw = spark.read.parquet(f"{base}/db_change_log.parquet")
    assert sorted((r.seq, r.value) for r in changes.collect()) == sorted((r.seq, r.value) for r in raw.collect())


def test_device_retention_matches_python(spark):
    base = data_dir("sf0.01")
    days = {}
    for r in ClickFlow(spark, base).pages.select("mid", "dt").collect():
        days.setdefault(r.mid, set()).add(r.dt)
    expected = Counter((min(d), (x - min(d)).days) for d in days.values() for x in d)
    found = visitors.device_retention(spark, base).collect()
    assert {(r.cohort_dt, r.day_n): r.devices for r in found} == expected
    assert all(r.rate == r.devices / expected[r.cohort_dt, 0] for r in found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyword_popularity_matches_python(spark, scale):
    base = data_dir(scale)
    names = {r.id: r.sku_name for r in spark.read.parquet(f"{base}/dim_sku_info.parquet").collect()}
    texts = []
    for r in C.page_rows(ClickFlow(spark, base).valid).select("dt", "page_id", "item_type", "item").collect():
        if r.item_type == "keyword":
            texts.append((r.dt, 0, r.item))
        elif (r.page_id, r.item_type) == ("good_detail", "sku_id") and regex.fullmatch("[0-9]+", r.item or ""):
            texts.append((r.dt, 3, names.get(int(r.item))))
    seen = set()
    for r in spark.read.parquet(f"{base}/db_change_log.parquet").orderBy("seq").collect():
        try:
            c = json.loads(r.value)
            place = {"order_detail": 1, "cart_info": 2}[c["tableName"]]
            data = c["data"]
            key = place, int(data["id"])
        except (ValueError, KeyError, TypeError):
            continue
        if c["type"] == "insert" and key not in seen:
            seen.add(key)
            if data.get("create_time") and data.get("sku_id") is not None:
                texts.append((dt.date.fromisoformat(data["create_time"][:10]), place, names.get(int(data["sku_id"]))))
    want = {}
    for day, place, t in texts:
        for k in py_tokens(t) if t is not None else []:
            want.setdefault((day, k), [0] * 4)[place] += 1
    found = search.keyword_popularity(spark, base).collect()
    assert {tuple(r) for r in found} == {(*k, *n, 10 * n[0] + 3 * n[1] + 2 * n[2] + n[3]) for k, n in want.items()}
    assert len(found) == len(want)
