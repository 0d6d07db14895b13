"""Search jobs: phrases, tokens, keyword windows, the daily word cloud and the
running SKU-token count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.lineage import materialize
from tidemart.operators import clickstream as C
from tidemart.operators import reports as R
from tidemart.operators import search as Q
from tidemart.operators import stats as S
from tidemart.operators import words as W
from tidemart.plans.clicks import ClickFlow
from tidemart.plans.common import changes
from tidemart.sources.tables import DIM_SKU, read_table

SEARCH_WEIGHT = Q.KEYWORD_WEIGHTS["search"]


def _searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.search_phrases(C.page_rows(ClickFlow(spark, base_dir).valid))


def search_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per search page: the phrase exactly as typed."""
    return _searches(spark, base_dir).select("seq", "mid", "ts", "phrase")


def keyword_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search phrase split into keyword tokens, one row per occurrence."""
    return Q.keyword_tokens(_searches(spark, base_dir)).select("seq", "pos", "keyword")


def keyword_summary(searches: DataFrame) -> DataFrame:
    """:func:`keyword_stats` of search phrases."""
    t = Q.keyword_tokens(searches)
    return S.keyword_window_stats(t).select("stt", "edt", "dt", "keyword", "ct", "source", "ts")


def keyword_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-second window and keyword: how often it was searched."""
    return keyword_summary(_searches(spark, base_dir))


def top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's twenty most searched keywords, with the weighted score.
    Ranked by the raw count; ties by keyword in code-point order."""
    t = Q.keyword_tokens(_searches(spark, base_dir))
    g = t.groupBy("dt", "keyword").agg(F.count(F.lit(1)).alias("ct"))
    g = g.withColumn("score", F.col("ct") * F.lit(SEARCH_WEIGHT))
    top = R.top_n(g, "ct", "keyword", 20)
    return top.select("dt", "rank", "keyword", "ct", "score")


def running_sku_token_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token of the comma-separated SKU lists of pages."""
    pages = C.page_rows(ClickFlow(spark, base_dir).valid)
    return Q.running_token_count(Q.sku_list_tokens(pages)).select("token", "ct")


def search_supply_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords of searches, with product words kept whole: how often they are searched and how many products have them."""
    products = read_table(spark, base_dir, DIM_SKU).select("id", F.concat_ws("\n", "sku_name", "sku_desc").alias("text"))
    return W.supply_gap(_searches(spark, base_dir), products)


def keyword_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily popularity of keywords in searches and in the names of products opened, put in carts and ordered."""
    texts = materialize(Q.texts_of_pages(C.page_rows(ClickFlow(spark, base_dir).valid)), "page_texts")
    return Q.keyword_popularity(texts, Q.products_of_changes(changes(spark, base_dir)), read_table(spark, base_dir, DIM_SKU))
