"""Keyword tokens against a plain Python tokenizer, and change-stream edge
cases.  Phrases, rules and rows here are made up for the tests."""

import datetime as dt
import json
import unicodedata

import regex

from tidemart.functions.text import tokens
from tidemart.sources.changes import normalize_changes

PY_TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{Nd}--\p{Han}]+", regex.V1)


def py_tokens(phrase):
    return PY_TOKEN.findall(unicodedata.normalize("NFKC", phrase).lower())


PHRASES = ["PRO  Case", "pro case", "ｐｒｏ case", "无线耳机 pro2", "  ", "", "a-b_c.d",
           "Ｘ１０ 手机壳!!", "ÉCOLE café", "x" * 5000 + " 水杯", "12,34;56", "ǅungla ﬁsh"]


def test_tokens_match_plain_python_tokenizer(spark):
    df = spark.createDataFrame([(p,) for p in PHRASES], "phrase string")
    got = [r.t for r in df.select(tokens(df.phrase).alias("t")).collect()]
    assert got == [py_tokens(p) for p in PHRASES]
    assert got[0] == got[1] == got[2] == ["pro", "case"]


def env(table, typ, data, before=None):
    return json.dumps({"database": "cfg", "tableName": table, "data": data, "before": before or {}, "type": typ})


def rule(src, op, sink_type="kafka", sink_table="t", cols="id,a"):
    return {"source_table": src, "operate_type": op, "sink_type": sink_type, "sink_table": sink_table,
            "sink_columns": cols}


def frame(spark, values, start_hour=0):
    rows = [(i + 1, dt.datetime(2026, 3, 2, start_hour + i), v) for i, v in enumerate(values)]
    return normalize_changes(spark.createDataFrame(rows, "seq bigint, captured_at timestamp, value string"))


def test_normalize_types_and_images(spark):
    df = frame(spark, [env("t", "create", {"a": 1.5, "b": None}), "[1]", env("t", "read", None)])
    r = df.orderBy("seq").collect()
    assert r[0].type == "insert" and r[0].data["b"] is None and r[0].before == {}
    assert r[1].table_name is None and r[1].data is None
    assert r[2].type == "insert" and r[2].data == {}
