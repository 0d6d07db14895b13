"""Dictionary words in text that is written without spaces.

Han text is cut from left to right into the longest dictionary word that starts at each
place, or one character where none does.  Words are looked up by joins, so neither the
dictionary nor the texts have to fit into one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.lineage import materialize
from tidemart.functions.text import runs


def is_han(run: Column) -> Column:
    return run.rlike(r"^\p{IsHan}")


def _word_places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Per ``key``, the places where words start (``at``, from 1) with minus their length, in order."""
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    # Only lengths of words that begin with the same two characters are tried.
    heads = words.select(F.substring("word", 1, 2).alias("head"), F.length("word").alias("size")).distinct()
    starts = (texts.where(F.length("run") > 1)
              .select("key", "run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("at"))
              .select("key", "at", F.col("run").substr(F.col("at"), F.lit(longest)).alias("rest"))
              .withColumn("head", F.substring("rest", 1, 2)))
    tried = (starts.join(heads, "head").where(F.length("rest") >= F.col("size"))
             .select("key", "at", "size", F.col("rest").substr(F.lit(1), F.col("size")).alias("word")))
    found = tried.join(words.select("word").distinct(), "word", "left_semi")
    return found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", (-F.col("size")).alias("less")))).alias("places"))


def cut_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Cut each ``run`` of ``texts`` (``key``, unique, and ``run``) into ``pieces``, in order.

    ``words`` has the dictionary as ``word``; words of one character change nothing.
    """
    # The first place at or behind the end of the last word is the next word; the longest comes first.
    end = lambda p: p["at"] - p["less"]
    start = F.expr("named_struct('end', 1, 'kept', cast(array() AS array<struct<at:int,less:int>>))")
    kept = F.aggregate(
        F.coalesce("places", F.expr("cast(array() AS array<struct<at:int,less:int>>)")), start,
        lambda acc, p: F.when(p["at"] >= acc["end"], F.struct(end(p).alias("end"), F.concat(acc["kept"], F.array(p)).alias("kept")))
        .otherwise(acc), lambda acc: acc["kept"])
    behind = F.array(F.struct((F.size("chars") + 1).alias("at"), F.lit(0).alias("less")))

    def piece(p: Column, i: Column) -> Column:
        """The single characters before a word, and the word."""
        begin = F.when(i == 0, 1).otherwise(end(F.get("kept", i - 1)))
        word = F.array_join(F.slice("chars", p["at"], -p["less"]), "")
        return F.concat(F.slice("chars", begin, p["at"] - begin), F.when(p["less"] < 0, F.array(word)).otherwise(F.array().cast("array<string>")))

    return (texts.join(_word_places(texts, words), "key", "left")
            .select("key", "run", F.split("run", "").alias("chars"), F.concat(kept, behind).alias("kept"))
            .select("key", "run", F.flatten(F.transform("kept", piece)).alias("pieces")))


def supply_gap(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Per keyword of ``searches`` (``seq``, ``phrase``): how many searches and how many ``products`` have it.

    The dictionary is every run of two or more Han characters in ``products`` (``id``, ``text``).
    A product has a keyword only as a whole run.
    """
    offered = materialize(products.select(F.explode(F.array_distinct(runs(F.col("text")))).alias("keyword"))
                          .groupBy("keyword").agg(F.count("*").alias("products")), "product_words")
    # Equal phrases are cut once, and so are equal runs of different phrases.
    phrases = (searches.select("seq", F.array_distinct(runs(F.col("phrase"))).alias("runs"))
               .groupBy("runs").agg(F.min("seq").alias("id"), F.count("*").alias("searches")))
    parts = materialize(phrases.select("id", "searches", F.posexplode("runs").alias("pos", "run")), "phrase_runs")
    han = (parts.where(is_han(F.col("run")) & (F.length("run") > 1))
           .groupBy("run").agg(F.min(F.struct("id", "pos")).alias("key")))
    words = offered.where(is_han(F.col("keyword")) & (F.length("keyword") > 1)).select(F.col("keyword").alias("word"))
    cut = cut_words(materialize(han, "han_runs"), words).select("run", "pieces")
    keywords = (parts.join(cut, "run", "left")
                .select("id", "searches", F.explode(F.coalesce("pieces", F.array("run"))).alias("keyword")).distinct())
    return (keywords.groupBy("keyword").agg(F.sum("searches").alias("searches")).join(offered, "keyword", "left")
            .select("keyword", "searches", F.coalesce("products", F.lit(0)).cast("bigint").alias("products")))
