"""Edge cases of the order joins and reports on hand-built change rows.

Order ids, times and amounts here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemart.operators import orders as O
from tidemart.operators import reports as R
from tidemart.sources.changes import normalize_changes

BASE = dt.datetime(2026, 3, 2, 12, 0, 0)


def t(seconds):
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def change(table, data, typ="insert"):
    return json.dumps({"database": "shop", "tableName": table, "data": data, "before": {}, "type": typ})


def changes(spark, values):
    rows = [(i + 1, dt.datetime(2026, 3, 2, 4, 0, 0), v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "seq bigint, captured_at timestamp, value string")
    return normalize_changes(raw)


def test_line_join_bounds_are_inclusive(spark):
    vals = [change("order_info", {"id": 1, "create_time": t(0), "total_amount": 10})]
    for i, off in enumerate([-6, -5, 0, 5, 6]):
        vals.append(change("order_detail", {"id": 10 + i, "order_id": 1, "create_time": t(off),
                                            "split_total_amount": 1}))
    ch = changes(spark, vals)
    joined = O.join_lines_to_orders(O.order_lines(ch), O.orders(ch))
    assert sorted(r.detail_id for r in joined.collect()) == [11, 12, 13]
    un = O.unjoined_lines(O.order_lines(ch), O.orders(ch)).orderBy("detail_id").collect()
    assert [(r.detail_id, r.reason, r.gap_ms) for r in un] == [(10, "out_of_range", -6000),
                                                              (14, "out_of_range", 6000)]


def test_payment_bounds_and_one_row_per_line(spark):
    vals = [change("order_info", {"id": 1, "create_time": t(0), "total_amount": 30}),
            change("order_detail", {"id": 10, "order_id": 1, "create_time": t(0), "split_total_amount": 10}),
            change("order_detail", {"id": 11, "order_id": 1, "create_time": t(1), "split_total_amount": 20})]
    for i, off in enumerate([-1, 0, 900, 901]):
        vals.append(change("payment_info", {"id": 100 + i, "order_id": 1, "create_time": t(off),
                                            "total_amount": 30}))
    ch = changes(spark, vals)
    joined = O.join_lines_to_orders(O.order_lines(ch), O.orders(ch))
    pairs = O.pair_payments(O.payments(ch), joined)
    assert sorted((r.payment_id, r.detail_id) for r in pairs.collect()) == [
        (101, 10), (101, 11), (102, 10), (102, 11)]
    un = O.unpaired_payments(O.payments(ch), O.orders(ch), joined).orderBy("payment_id").collect()
    assert [(r.payment_id, r.reason) for r in un] == [(100, "early"), (103, "late")]


def test_repeated_delivery_keeps_lowest_seq(spark):
    vals = [change("order_info", {"id": 1, "create_time": t(0), "total_amount": 12.5}),
            change("order_info", {"id": 1, "create_time": t(0), "total_amount": 99})]
    o = O.orders(changes(spark, vals)).collect()
    assert len(o) == 1 and o[0].total_amount == Decimal("12.50")
    assert o[0].create_hour == "12"


def test_unknown_sku_keeps_line_name(spark):
    vals = [change("order_info", {"id": 1, "create_time": t(0), "user_id": 5, "province_id": 1}),
            change("order_detail", {"id": 10, "order_id": 1, "sku_id": 999, "sku_name": "own name",
                                    "create_time": t(0)})]
    ch = changes(spark, vals)
    joined = O.join_lines_to_orders(O.order_lines(ch), O.orders(ch))
    empty_user = spark.createDataFrame([], "id bigint, gender string, birthday date")
    prov = spark.createDataFrame([(1, "P", "r", "a", "i", "i2")],
                                 "id bigint, name string, region_id string, area_code string, iso_code string, iso_3166_2 string")
    sku = spark.createDataFrame([], "id bigint, sku_name string, price decimal(16,2), spu_id bigint, tm_id bigint, category3_id bigint")
    spu = spark.createDataFrame([], "id bigint, spu_name string")
    tm = spark.createDataFrame([], "id bigint, tm_name string")
    c3 = spark.createDataFrame([], "id bigint, name string")
    wide = O.enrich_order_lines(joined, ch, empty_user, prov, sku, spu, tm, c3).collect()
    assert len(wide) == 1
    r = wide[0]
    assert (r.sku_name, r.spu_id, r.tm_id, r.category3_id, r.province_name) == ("own name", None, None, None, "P")


def test_visitor_rates(spark):
    df = spark.createDataFrame([(1, 4, 2, 1, 2099), (0, 3, 2, 1, 10), (1, 3, 0, 0, 10)],
                               "uv long, pv long, sv long, uj long, dur long")
    rates = R.visitor_rates(F.col("uv"), F.col("pv"), F.col("sv"), F.col("uj"), F.col("dur"))
    rows = df.select(*[c.alias(n) for n, c in rates.items()]).collect()
    assert rows[0].sec_per_session == Decimal("1.1")
    assert rows[0].bounce_rate == Decimal("50.00") and rows[0].pages_per_session == Decimal("2.00")
    assert all(v == 0 for v in rows[1]) and all(v == 0 for v in rows[2])


def test_top_n_ties_and_positive_only(spark):
    g = spark.createDataFrame([(1, None, 5), (1, 2, 5), (1, 1, 5), (1, 3, 0)], "dt int, k bigint, amt int")
    rows = R.top_n(g, "amt", "k", 10).orderBy("rank").collect()
    assert [(r.k, r.rank) for r in rows] == [(1, 1), (2, 2), (None, 3)]


def test_top_n_two_step_equals_plain_ranking(spark):
    import random
    rng = random.Random(5)
    data = [(d, k, rng.randrange(0, 50)) for d in range(3) for k in range(400)]
    g = spark.createDataFrame(data, "dt int, k bigint, amt int")
    got = [(r.dt, r.rank, r.k) for r in R.top_n(g, "amt", "k", 20, buckets=7).collect()]
    want = []
    for d in range(3):
        rows = sorted([x for x in data if x[0] == d and x[2] > 0], key=lambda x: (-x[2], x[1]))[:20]
        want += [(d, i + 1, x[1]) for i, x in enumerate(rows)]
    assert sorted(got) == sorted(want)
