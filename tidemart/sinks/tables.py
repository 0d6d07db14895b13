"""Batch writers of the warehouse outputs.

Summary tables are partitioned by day (``dt``) so every report reads only
the days it asks for.  Topic-shaped outputs are JSON rows filed by target
topic.  Dimension tables are in ``keyed_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_days(df: DataFrame, path: str) -> None:
    """Write whole days of a summary to its day-partitioned table.  The days in
    ``df`` replace what the table holds of them; other days stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))


def write_topics(routed: DataFrame, path: str, topic_col: str = "sink_table",
                 payload_col: str = "data") -> None:
    """Write each row's payload as JSON into the folder of its target topic."""
    (routed.select(F.col(topic_col).alias("topic"), "seq", F.to_json(payload_col).alias("value"))
     .write.mode("append").partitionBy("topic").parquet(path))
