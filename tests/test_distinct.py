"""Bitmap counts against sets, on made-up ids."""

import random

from pyspark.sql import functions as F

from tidemart.operators.distinct import bitmaps, distinct_over, numbered


def test_numbers_have_no_gaps_and_stay(spark):
    names = spark.createDataFrame([(f"d{i % 300}",) for i in range(900)] + [(None,), ("",)], "mid string")
    first = numbered(names, "mid", parts=7)
    known = {r.mid: r.number for r in first.collect()}
    assert sorted(known.values()) == list(range(302))
    more = names.union(spark.createDataFrame([("new",), ("newer",), ("new",)], "mid string"))
    again = {r.mid: r.number for r in numbered(more, "mid", first, parts=7).collect()}
    assert {m: again[m] for m in known} == known and {again["new"], again["newer"]} == {302, 303}


def test_counts_add_up_over_days(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9), rng.choice(["a", "b", None]), rng.randrange(100_000)) for _ in range(4000)]
    rows += rows[:500]
    maps = bitmaps(spark.createDataFrame(rows, "day int, ch string, number bigint"), ["day", "ch"])
    found = distinct_over(maps, ["ch"], early=F.col("day") < 4, all=F.lit(True), none=F.col("day") > 50).collect()
    for ch in ("a", "b", None):
        ids = lambda days: len({n for d, c, n in rows if c == ch and d in days})
        assert [(r.early, r.all, r.none) for r in found if r.ch == ch] == [(ids(range(4)), ids(range(9)), 0)]
