"""Snapshots of a table that changes while it is read.  The database and its rows are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tidemart.plans import capture
from tidemart.sources.snapshot import take_snapshot


class ChangingTable:
    """A table in memory that logs its changes and never rests."""

    def __init__(self, spark, seed):
        self.spark, self.rng, self.rows, self.log = spark, random.Random(seed), {}, []
        self.change(60)

    def change(self, n):
        for _ in range(n):
            id = self.rng.randrange(-10, 50 + len(self.log) // 10)
            before = self.rows.pop(id, None)
            kind = "insert" if before is None else self.rng.choice(["update", "delete"])
            if kind != "delete":
                self.rows[id] = {"id": id, "v": self.rng.randrange(10**6)}
            self.log.append({"database": "shop", "tableName": "goods", "type": kind,
                             "data": self.rows.get(id, {}), "before": before or {}})

    def position(self):
        self.change(1)
        return len(self.log)

    def read(self, first, last):
        """Half of the rows as they are now, the others as they are some changes later."""
        found = []
        for half in (0, 1):
            self.change(8)
            found += [(r["id"], r["v"]) for r in self.rows.values() if first <= r["id"] <= last and r["id"] % 2 == half]
        self.change(8)
        return self.spark.createDataFrame(found, "id long, v long")


@pytest.mark.parametrize("seed", [1, 2])
def test_rows_that_change_during_the_snapshot(spark, tmp_path, seed):
    table, out = ChangingTable(spark, seed), str(tmp_path / "snapshot")

    def stops(first, last):
        if first >= 20:
            raise ConnectionError
        return table.read(first, last)
    args = (table.position, -10, 49, 10)
    with pytest.raises(ConnectionError):
        take_snapshot(spark, out, "goods", stops, *args)
    table.change(20)
    take_snapshot(spark, out, "goods", table.read, *args)
    table.change(20)
    logged = [(i + 1, dt.datetime(2026, 3, 2), json.dumps(c)) for i, c in enumerate(table.log)]
    other = (0, dt.datetime(2026, 3, 2), json.dumps({"tableName": "shops", "type": "insert", "data": {"id": 1}}))
    spark.createDataFrame([other, *logged], "seq long, captured_at timestamp, value string").write.parquet(f"{tmp_path}/db_change_log.parquet")

    found = capture.change_capture(spark, str(tmp_path), snapshot=out).collect()
    assert [r.seq for r in found if r.table_name == "shops"] == [0]
    state = {r.row_id: json.loads(r.value)["data"] for r in found if r.phase == "snapshot"}
    assert len(state) == sum(r.phase == "snapshot" for r in found) > 0
    for r in sorted((r for r in found if r.phase == "change" and r.table_name == "goods"), key=lambda r: r.seq):
        c = json.loads(r.value)
        # A change meets the very row that it changed, unless the row is in the log alone.
        id = (c["data"] or c["before"])["id"]
        assert id not in state or state[id] == c["before"]
        state.pop(id, None)
        if c["type"] != "delete":
            state[id] = c["data"]
    assert state == table.rows
    assert len([r for r in found if r.phase == "change"]) < len(logged)


def test_chosen_tables_and_changes_only(spark):
    base = data_dir("sf0.001")
    everything = capture.change_capture(spark, base)
    some = capture.change_capture(spark, base, tables=["user_info", "order_info"])
    kept = everything.where(F.col("table_name").isin("user_info", "order_info"))
    assert sorted(some.collect(), key=str) == sorted(kept.collect(), key=str)
    later = capture.change_capture(spark, base, ["user_info"], start="changes")
    assert {(r.phase, r.table_name) for r in later.collect()} == {("change", "user_info")}
    with pytest.raises(ValueError):
        capture.change_capture(spark, base, start="later")
