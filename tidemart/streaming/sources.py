"""Streaming readers of the raw topics.

Offline, a topic is a folder of Parquet files (``seq``, time, payload)
read as a file stream; on a cluster it is a Kafka topic.  Both give the
same columns, so every downstream operator is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TOPIC_SCHEMA = "seq bigint, received_at timestamp, line string"
CHANGE_TOPIC_SCHEMA = "seq bigint, captured_at timestamp, value string"


def file_topic(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, payload: str, time_col: str) -> DataFrame:
    """A Kafka topic as (``seq``, time, payload).

    ``seq`` is the offset, which orders records within a partition; producers
    key records by device or primary key so that order holds per key.  Needs
    the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("offset").alias("seq"), F.col("timestamp").alias(time_col),
                      F.col("value").cast("string").alias(payload))
