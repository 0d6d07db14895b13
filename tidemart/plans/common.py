"""Shared first stages of the jobs: typed changes, logs and joined orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.lineage import materialize
from tidemart.operators import orders as O
from tidemart.sources.changes import normalize_changes
from tidemart.sources.tables import CHANGE_TOPIC, LOG_TOPIC, RULE_TOPIC, read_table


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_changes(read_table(spark, base_dir, CHANGE_TOPIC))


def rule_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_changes(read_table(spark, base_dir, RULE_TOPIC))


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOG_TOPIC)


class OrderFlow:
    """Orders, lines, payments and the ±5 s line join of one change log."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir
        # Orders, lines, payments and dimension versions all come from the
        # one change log: parse it once, clustered by source table so each
        # branch skips the other tables' row groups.
        # Only the after-image is read downstream (inserts and updates).
        self.changes = materialize(changes(spark, base_dir).drop("database", "before"), "changes",
                                   ["table_name"])
        self.orders = O.orders(self.changes)
        self.lines = O.order_lines(self.changes)
        self.payments = O.payments(self.changes)

    @property
    def joined(self) -> DataFrame:
        return O.join_lines_to_orders(self.lines, self.orders)

    def dim(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
