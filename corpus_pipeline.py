"""Turn raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.lines import remove_repeated_lines
from tidemart.llm.mixing import mix_sources, with_quality, word_count
from tidemart.llm.near_copies import near_copies
from tidemart.llm.packing import pack_pieces, vocabulary_path, token_pieces
from tidemart.llm.quality import judge_documents
from tidemart.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_documents(docs).where("kept").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier one resembles, and documents of which nothing is left."""
    done = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies(docs).where("kept").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that sources meet their target weights."""
    mixed = mix_sources(with_quality(docs, F.col("text")), F.col("doc_id"), F.col("source"), word_count(F.col("text")),
                        F.col("quality"))
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack: token ids with their sequence and place in it."""
    return pack_pieces(stored(token_pieces(docs, vocabulary_path())))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
