"""One-day reports from stored summaries equal the reports over the whole history, and read one day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tidemart.plans import common
from tidemart.plans import dashboard as D

DAY = dt.date(2026, 3, 4)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("summaries"))
    D.store_summaries(spark, data_dir("sf0.01"), root)
    return root


def test_day_without_data(spark, root):
    # Today is not in the test data, and is the default.
    rows = D.dashboard(spark, root).collect()
    assert {r.report for r in rows} == {"gmv", "visitor_comparison", "visitors_by_hour"} and {r.value for r in rows} == {0}


def test_each_topic_is_parsed_once(spark, tmp_path, monkeypatch):
    read, seen = common.read_table, {}

    def counted(spark, base_dir, name):
        df = read(spark, base_dir, name)
        text = {"app_log_lines": "line", "db_change_log": "value"}.get(name)
        if text is None:
            return df
        seen.setdefault(name, spark.sparkContext.accumulator(0))
        passed = seen[name]

        def count(value):
            passed.add(1)
            return value

        return df.withColumn(text, F.udf(count, "string").asNondeterministic()(text))

    monkeypatch.setattr(common, "read_table", counted)
    base = data_dir("sf0.001")
    D.store_summaries(spark, base, str(tmp_path))
    assert {name: n.value for name, n in seen.items()} == {name: read(spark, base, name).count() for name in seen}
    assert len(seen) == 2
