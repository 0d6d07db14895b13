"""Read the warehouse's stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw topics and the dimension store as they land in the table folder.
LOG_TOPIC = "app_log_lines"
CHANGE_TOPIC = "db_change_log"
RULE_TOPIC = "rule_change_log"
DIM_SKU = "dim_sku_info"
DIM_SPU = "dim_spu_info"
DIM_TRADEMARK = "dim_base_trademark"
DIM_CATEGORY3 = "dim_base_category3"
DIM_PROVINCE = "dim_base_province"
DIM_USER = "dim_user_info"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (filters and columns push down)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
