"""Sessions and visits before orders against plain Python, with visits across many slices.

All devices, users, times and orders are made up for the tests.
"""

import datetime as dt
import random

from support import data_dir
from tidemart.operators import visits as V
from tidemart.plans import visitors
from tidemart.plans.common import log_lines
from tidemart.sources.logs import page_records

PAGES = "mid string, ts_ms bigint, seq bigint, is_entry boolean, page_id string, during_time bigint, ch string, uid string"


def pages(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        # One busy device and user; few distinct times, so ties are common; seq isn't the order of time.
        who = rng.choice("aaaabc")
        rows.append((who, rng.randrange(80) * 500, seq, rng.random() < 0.1, rng.choice(["home", "cart", None]),
                     rng.choice([None, 5]), rng.choice(["x", None]), rng.choice(["1", "01", "2", "x1", None, "9" * 40])))
    return rows


def test_sessions_equal_plain_python(spark):
    rows = pages(1)
    want = {}
    for who in "abc":
        visit = None
        for r in sorted((r for r in rows if r[0] == who), key=lambda r: r[1:3]):
            if r[3]:
                visit = want[r[2]] = [who, r[6], r[1], r[1], 0, 0, []]
            if visit:
                visit[3], visit[4], visit[5] = r[1], visit[4] + 1, visit[5] + (r[5] or 0)
                visit[6].append(r[4])
    got = V.sessions(spark.createDataFrame(rows, PAGES).repartition(7), slice_ms=3000).collect()
    ms = lambda t: round(t.timestamp() * 1000)
    assert {r.seq: [r.mid, r.ch, ms(r.start_ts), ms(r.end_ts), r.pages, r.dur_sum, r.path] for r in got} == want
    assert all((r.landing_page, r.exit_page) == (r.path[0], r.path[-1]) for r in got)


def test_last_visit_equals_plain_python(spark):
    rows, rng = pages(2), random.Random(3)
    start = dt.datetime.fromtimestamp(0)
    orders = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, start + dt.timedelta(seconds=rng.randrange(60))]) if i % 9 == 0
               else start + dt.timedelta(seconds=rng.randrange(60))) for i in range(150)]
    want = {}
    for i, user, at in orders:
        own = [r for r in rows if user and at and r[7] and r[7].isdigit() and int(r[7]) == user
               and r[1] <= (at - start).total_seconds() * 1000]
        last = max(own, key=lambda r: r[1:3], default=None)
        want[i] = (last[2], last[0], last[6]) if last else (None, None, None)
    table = spark.createDataFrame(orders, "order_id bigint, user_id bigint, create_time timestamp")
    got = V.last_visit_before(table, spark.createDataFrame(rows, PAGES).repartition(7), slice_ms=3000).collect()
    assert {r.order_id: (r.visit_seq, r.mid, r.ch) for r in got} == want and len(got) == len(orders)


def plain_clicks(pages):
    """``pages``: mid, ts_ms, seq, dt, page_id, last_page_id, item_type, item, displays."""
    lines, want = {}, {}
    for r in pages:
        lines.setdefault(r[0], []).append(r)
    for line in lines.values():
        line.sort(key=lambda r: r[1:3])
        for r, after in zip(line, [*line[1:], None]):
            for display_type, item, item_type, _, pos_id in r[8] or []:
                if item_type != "sku_id" or item is None:
                    continue
                hit = after is not None and r[4] is not None and tuple(after[4:8]) == ("good_detail", r[4], "sku_id", item)
                n = want.setdefault((r[3], display_type, pos_id), [0, 0])
                n[0] += 1
                n[1] += hit
    return {(*k, n, hits, hits / n) for k, (n, hits) in want.items()}


CLICK_PAGES = ("mid string, ts_ms bigint, seq bigint, dt date, page_id string, last_page_id string, item_type string, item string, "
               "displays array<struct<display_type:string,item:string,item_type:string,order:int,pos_id:int>>")


def test_clicks_on_displays_equal_plain_python(spark):
    rng = random.Random(8)
    shown = lambda: (rng.choice(["query", None]), rng.choice(["1", "2", None]), rng.choice(["sku_id", "sku_id", "activity_id"]), 1, rng.choice([1, 2, None]))
    rows = [(rng.choice("aaab"), rng.randrange(300) * 500, seq, dt.date(2026, 3, rng.choice([2, 3])), rng.choice(["home", "good_detail", None]),
             rng.choice(["home", "good_detail", None]), "sku_id", rng.choice(["1", "2", None]),
             rng.choice([None, [], [shown() for _ in range(3)]])) for seq in range(1500)]
    found = V.display_clicks(spark.createDataFrame(rows, CLICK_PAGES), slice_ms=2000).collect()
    assert {tuple(r) for r in found} == plain_clicks(rows) and any(r.clicks for r in found)
    assert V.display_clicks(spark.createDataFrame([], CLICK_PAGES)).count() == 0


def test_clicks_on_displays_over_stored_tables(spark):
    for scale in ("sf0.01", "odd"):
        pages = page_records(log_lines(spark, data_dir(scale))).select(
            "mid", "ts_ms", "seq", "dt", "page_id", "last_page_id", "item_type", "item", "displays").collect()
        found = visitors.display_click_through(spark, data_dir(scale)).collect()
        assert {tuple(r) for r in found} == plain_clicks(pages) and found
