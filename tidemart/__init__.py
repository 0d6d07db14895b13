"""tidemart: a Spark-native real-time shop warehouse.

Raw app click logs and database change events become detail tables (starts,
pages, impressions, routed facts and dimensions), derived tables (unique
visits, bounces, wide orders and payments) and windowed visitor, product,
province and keyword statistics, with daily reports on top.  Every operator is
a plain ``DataFrame -> DataFrame`` function that works on batch and, where it
makes sense, streaming DataFrames.
"""

__version__ = "0.1.0"
