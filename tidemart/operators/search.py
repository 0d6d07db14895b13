"""Search operators: phrases typed by users, their tokens, and the running
count of SKU-id tokens in SKU lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.images import local_time, long_
from tidemart.functions.text import tokens
from tidemart.functions.time import local_date

# What one occurrence of a keyword counts for, by where its text comes from.
KEYWORD_WEIGHTS = {"search": 10, "order": 3, "cart": 2, "click": 1}


def search_phrases(pages: DataFrame) -> DataFrame:
    """Pages whose ``item_type`` is exactly 'keyword' with a non-null item;
    ``phrase`` is the item verbatim.  The page id is not tested."""
    return (pages.where((F.col("item_type") == "keyword") & F.col("item").isNotNull())
            .withColumn("phrase", F.col("item")))


def keyword_tokens(searches: DataFrame) -> DataFrame:
    """One row per token occurrence: ``pos`` (1-based) and ``keyword``."""
    return (searches.select("*", F.posexplode(tokens(F.col("phrase"))).alias("_p", "keyword"))
            .withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p"))


def sku_list_tokens(pages: DataFrame) -> DataFrame:
    """Tokens of comma-separated SKU lists (``item_type`` 'sku_ids'), verbatim:
    no trimming, empty tokens kept."""
    return (pages.where((F.col("item_type") == "sku_ids") & F.col("item").isNotNull())
            .select("*", F.explode(F.split(F.col("item"), ",", -1)).alias("token")))


def running_token_count(token_rows: DataFrame) -> DataFrame:
    """Occurrences per token; as a stream in update mode, each trigger emits
    the tokens it changed."""
    return token_rows.groupBy("token").agg(F.count(F.lit(1)).alias("ct"))


def texts_of_pages(pages: DataFrame) -> DataFrame:
    """Searches (``phrase``) and opened products (``sku_id``) per day: ``dt``, ``source`` and how often (``n``)."""
    click = (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id") & F.col("item").rlike(r"^[0-9]+\z")
    source = F.when(F.col("item_type") == "keyword", "search").when(click, "click")
    return (pages.select("dt", source.alias("source"), "item").where("source IS NOT NULL AND item IS NOT NULL")
            .select("dt", "source", F.when(F.col("source") == "search", F.col("item")).alias("phrase"),
                    F.when(F.col("source") == "click", F.col("item").try_cast("bigint")).alias("sku_id"))
            .groupBy("dt", "source", "phrase", "sku_id").agg(F.count("*").alias("n")))


def products_of_changes(changes: DataFrame) -> DataFrame:
    """Products put in carts and ordered per day: ``dt``, ``source``, ``sku_id`` and by how many rows (``n``)."""
    source = F.when(F.col("table_name") == "cart_info", "cart").when(F.col("table_name") == "order_detail", "order")
    rows = (changes.where(F.col("type") == "insert")
            .select(source.alias("source"), long_("id").alias("id"), long_("sku_id").alias("sku_id"), local_time("create_time").alias("at"), "seq")
            .where("source IS NOT NULL AND id IS NOT NULL"))
    first = rows.groupBy("source", "id").agg(F.min_by(F.struct("sku_id", "at"), "seq").alias("r"))
    return (first.groupBy(local_date(F.col("r.at")).alias("dt"), "source", F.col("r.sku_id").alias("sku_id"))
            .agg(F.count("*").alias("n")).where("dt IS NOT NULL"))


def keyword_popularity(page_texts: DataFrame, changed_products: DataFrame, names: DataFrame) -> DataFrame:
    """Per day and keyword, its occurrences by source and their weighted ``score``.

    Texts are counted first and cut into keywords afterwards, each product name (``id``, ``sku_name``) once,
    so a popular product or search costs no more than any other.
    """
    searched = (page_texts.where("source = 'search'")
                .select("dt", "source", "n", F.explode(tokens(F.col("phrase"))).alias("keyword")))
    named = names.select(F.col("id").alias("sku_id"), F.explode(tokens(F.col("sku_name"))).alias("keyword"))
    products = page_texts.where("source = 'click'").select("dt", "source", "sku_id", "n").unionByName(changed_products)
    found = searched.unionByName(products.join(named, "sku_id").select("dt", "source", "n", "keyword"))
    counts = found.groupBy("dt", "keyword").agg(*[
        F.coalesce(F.sum(F.when(F.col("source") == s, F.col("n"))), F.lit(0)).alias(f"{s}_ct") for s in KEYWORD_WEIGHTS])
    return counts.withColumn("score", sum(F.col(f"{s}_ct") * w for s, w in KEYWORD_WEIGHTS.items()))
