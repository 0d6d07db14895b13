"""Writers: day-partitioned re-runs, tables merged by key.
Rules and rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tidemart.sinks.keyed_store import current_rows, merge, published, read_keyed_table
from tidemart.sinks.tables import replace_days


def test_replace_days_rerun_replaces_days(spark, tmp_path):
    path = str(tmp_path / "stats")
    df = spark.createDataFrame([(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 3), 2)], "dt date, v int")
    replace_days(df, path)
    replace_days(df.where("v = 2"), path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2]


SPECS = "sink_table string, column_name string, is_pk boolean, sink_extend string"
CHANGES = "sink_table string, pk string, seq bigint, deleted boolean, data map<string,string>"


def test_keyed_tables_are_created_merged_and_widened(spark, tmp_path):
    path = str(tmp_path / "dims")
    specs = spark.createDataFrame([("dim_a", "id", True, "engine=x"), ("dim_a", "name", False, "engine=x")], SPECS)
    change = lambda *rows: spark.createDataFrame([("dim_a", *r) for r in rows], CHANGES)
    merge(change(("1", 1, False, {"id": "1", "name": "a"}), ("2", 2, False, {"id": "2", "name": "b"}),
                 ("1", 4, False, {"id": "1", "name": "c"}), (None, 5, False, {})), path, 0, specs)
    table = lambda: sorted(map(tuple, read_keyed_table(spark, path, "dim_a").collect()))
    assert table() == [("1", "c"), ("2", "b")]
    assert published(spark, path).tables == {"dim_a": {"columns": ["id", "name"], "pk": "id", "options": "engine=x"}}

    more = specs.unionByName(spark.createDataFrame([("dim_a", "level", False, "engine=x")], SPECS))
    # An older change of a key loses; a delete removes the row; a later insert brings it back.
    merge(change(("1", 3, False, {"id": "1", "name": "old"}), ("2", 6, True, {}), ("3", 7, False, {"id": "3", "level": "9"})), path, 1, more)
    assert table() == [("1", "c", None), ("3", None, "9")]
    merge(change(("2", 8, False, {"id": "2", "name": "back"})), path, 2)
    assert table() == [("1", "c", None), ("2", "back", None), ("3", None, "9")]


def test_merge_rewrites_touched_buckets_once(spark, tmp_path):
    path = str(tmp_path / "dims")
    rows = spark.range(200).selectExpr("'t' AS sink_table", "cast(id AS string) AS pk", "id AS seq", "map('n', 'x') AS data")
    merge(rows, path, 0, buckets=16)
    one = rows.where("pk = '7'").selectExpr("sink_table", "pk", "1000 AS seq", "map('n', 'y') AS data")
    merge(one, path, 1)
    versions = published(spark, path).versions
    assert len(versions) == 16 and list(versions.values()).count(1) == 1
    # The same batch again, even with other rows, changes nothing.
    merge(rows.withColumn("seq", F.lit(5000)), path, 1)
    assert published(spark, path).versions == versions
    found = {r.pk: r.data["n"] for r in current_rows(spark, path).collect()}
    assert found == {str(i): "y" if i == 7 else "x" for i in range(200)}


def test_unpublished_merge_is_not_seen(spark, tmp_path):
    path = str(tmp_path / "dims")
    assert published(spark, path) is None and current_rows(spark, path).collect() == []
    row = spark.createDataFrame([("t", "1", 1, False, {"n": "x"})], CHANGES)
    merge(row, path, 0)
    # As a merge leaves it that stops before it publishes.
    row.withColumn("data", F.create_map(F.lit("n"), F.lit("lost"))).write.parquet(f"{path}/rows/version=1/bucket=0")
    assert [r.data for r in current_rows(spark, path).collect()] == [{"n": "x"}]
