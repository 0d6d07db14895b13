"""Dictionary words and persons against plain Python.  All texts, products, devices and accounts are made up for the tests."""

import json
import random
import unicodedata
from collections import Counter

import regex
from pyspark.sql import functions as F

from support import data_dir
from tidemart.operators import identities as I
from tidemart.operators import words as W
from tidemart.plans import search, visitors

RUN = regex.compile(r"\p{Han}+|[\p{L}\p{Nd}--\p{Han}]+", regex.V1)


def plain_runs(text):
    return RUN.findall(unicodedata.normalize("NFKC", text).lower()) if text is not None else []


def plain_pieces(run, words):
    if not regex.match(r"\p{Han}", run):
        return [run]
    out, i = [], 0
    while i < len(run):
        size = next((n for n in range(len(run) - i, 1, -1) if run[i:i + n] in words), 1)
        out.append(run[i:i + size])
        i += size
    return out


def plain_gap(phrases, products):
    offered = Counter(r for p in products for r in set(plain_runs(p)))
    words = {w for w in offered if len(w) > 1 and regex.match(r"\p{Han}", w)}
    searched = Counter(k for p in phrases for k in {x for r in plain_runs(p) for x in plain_pieces(r, words)})
    return {(k, n, offered[k]) for k, n in searched.items()}


def test_longest_words_are_cut_in_order(spark):
    rng = random.Random(5)
    # The last character lies outside the basic plane.
    text = lambda most: "".join(rng.choice("水杯手机𠀀") for _ in range(rng.randint(1, most)))
    words = {text(5) for _ in range(40)} - set("水杯手机𠀀")
    runs = sorted({text(30) for _ in range(200)} | {text(3000)})
    table = spark.createDataFrame(list(enumerate(runs)), "key int, run string")
    found = W.cut_words(table, spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.key: r.pieces for r in found} == {i: plain_pieces(r, words) for i, r in enumerate(runs)}
    none = W.cut_words(table, spark.createDataFrame([], "word string")).collect()
    assert all(r.pieces == list(r.run) for r in none)


def test_supply_gap_on_odd_texts(spark):
    phrases = ["保温水杯", "保温水杯", "水杯 水杯", "PRO水杯", "ｐｒｏ　水", "", "!!", "水杯手机壳pro", "手", None, "水" * 2000]
    products = ["水杯 Pro", "保温", "手机，手机壳", "手机 手机", None, "", "水"]
    found = W.supply_gap(spark.createDataFrame(list(enumerate(phrases)), "seq long, phrase string"),
                         spark.createDataFrame(list(enumerate(products)), "id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_gap(phrases, products))
    assert W.supply_gap(spark.createDataFrame([], "seq long, phrase string"),
                        spark.createDataFrame([], "id long, text string")).count() == 0


def test_supply_gap_over_stored_tables(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        phrases = [r.phrase for r in search.search_phrases(spark, base).collect()]
        sku = spark.read.parquet(f"{base}/dim_sku_info.parquet").select(F.concat_ws("\n", "sku_name", "sku_desc")).collect()
        found = search.search_supply_gap(spark, base).collect()
        assert sorted(map(tuple, found)) == sorted(plain_gap(phrases, [r[0] for r in sku]))


def plain_persons(pairs):
    lead = {}

    def root(x):
        while lead.setdefault(x, x) != x:
            x = lead[x]
        return x
    for mid, uid in pairs:
        a = root(("device", mid))
        if uid:
            lead[a] = root(("account", uid))
    groups = {}
    for x in list(lead):
        groups.setdefault(root(x), []).append(x)
    return {(kind, id, min(i for k, i in g if k == "device"), sum(k == "device" for k, _ in g), sum(k == "account" for k, _ in g))
            for g in groups.values() for kind, id in g}


def test_persons_of_long_chains_and_shared_accounts(spark):
    rng = random.Random(3)
    chain = [(f"c{i:03d}", f"u{i + d}") for i in range(120) for d in (0, 1)]
    shared = [(f"s{i}", "kiosk") for i in range(300)]
    loose = [("x", None), ("y", ""), ("kiosk", None), ("é", "A"), ("z", "a"), ("Z", "a "), ("😀", "A"), ("￮", "A")]
    pairs = chain + shared + loose + [(f"r{rng.randrange(90)}", f"v{rng.randrange(90)}") for _ in range(60)]
    rng.shuffle(pairs)
    found = I.identities(spark.createDataFrame(pairs + pairs[:50], "mid string, uid string")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_persons(pairs)
    assert I.identities(spark.createDataFrame([], "mid string, uid string")).count() == 0


def test_persons_over_stored_tables(spark):
    for scale in ("sf0.01", "odd"):
        pairs = []
        for r in spark.read.parquet(f"{data_dir(scale)}/app_log_lines.parquet").select("line").collect():
            try:
                rec = json.loads(r.line)
                mid, ts, uid = rec["common"]["mid"], rec["ts"], rec["common"].get("uid")
            except (TypeError, ValueError, KeyError):
                continue
            if isinstance(mid, str) and mid and type(ts) is int:
                pairs.append((mid, uid))
        found = visitors.visitor_identities(spark, data_dir(scale)).collect()
        assert sorted(map(tuple, found)) == sorted(plain_persons(pairs))
