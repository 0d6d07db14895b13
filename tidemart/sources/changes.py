"""Database change envelopes: parse them into typed rows with string-map images.

An envelope is ``{database, tableName, data, before, type}``; ``data`` is the
row after the change and ``before`` the row before.  Images become
``map<string,string>``: JSON scalars as text (numbers keep their digits,
booleans become true/false), a JSON null keeps its key with a null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _image(name: str, is_obj: Column) -> Column:
    got = F.expr(f"try_variant_get(v, '$.{name}', 'map<string,string>')")
    return F.when(is_obj, F.coalesce(got, F.create_map().cast("map<string,string>")))


def normalize_changes(raw: DataFrame, source: str | None = None) -> DataFrame:
    """Envelope text (``seq``, ``captured_at``, ``value``) -> typed change rows.

    Columns: [source,] seq, captured_at, database, table_name, type, data,
    before.  ``create`` and ``read`` (snapshot) become ``insert``; other types
    pass unchanged.  A missing or null image becomes an empty map.  A value
    that is not a JSON object yields null database, table, type and images.
    """
    v = F.col("v")
    # A parsed JSON value is an object exactly when its first non-blank
    # character is '{' - far cheaper than deriving the variant's schema.
    is_obj = v.isNotNull() & F.col("value").rlike(r"^[ \t\r\n]*\{")
    typ = F.expr("try_variant_get(v, '$.type', 'string')")
    cols = []
    if source is not None:
        cols.append(F.lit(source).alias("source"))
    cols += [
        F.col("seq"), F.col("captured_at"),
        F.when(is_obj, F.expr("try_variant_get(v, '$.database', 'string')")).alias("database"),
        F.when(is_obj, F.expr("try_variant_get(v, '$.tableName', 'string')")).alias("table_name"),
        F.when(is_obj, F.when(typ.isin("create", "read"), "insert").otherwise(typ)).alias("type"),
        _image("data", is_obj).alias("data"),
        _image("before", is_obj).alias("before"),
    ]
    return raw.withColumn("v", F.expr("try_parse_json(value)")).select(*cols)


def image_key_image() -> Column:
    """The image that identifies a change's row: ``before`` for deletes, else ``data``."""
    return F.when(F.col("type") == "delete", F.col("before")).otherwise(F.col("data"))
