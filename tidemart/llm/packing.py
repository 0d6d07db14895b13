"""Pack tokenized documents into as few fixed-length sequences as best fit can.

Documents are taken longest first, all of one length in one step.  Every document
asks for the smallest gap that holds it; several that ask for the same gaps get them
by rank, the gaps shrink, and the next step begins.  Documents of one length differ
only in rank and sequences with one gap only in number, so a step works on runs of
both.  There are at most as many lengths as a sequence has tokens, which bounds the
work of the steps, however many documents there are; Spark ranks the documents and
hands each its place.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemart.llm.storage import stored

CAPACITY = 2048
END_OF_DOCUMENT = bytes(4)
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def _patient_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(f"{vocabulary}.json")


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a whole text.

    The fast encoder gives up on runs of a million spaces or more; a slower one with the
    same vocabulary takes such texts.
    """
    try:
        return _encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def vocabulary_path() -> str:
    """The byte-level vocabulary of 50,257 tokens in the tokenizer folder, without a file's ending."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def token_pieces(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    One row a piece: the id, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (unsigned little-endian 32-bit).  Id 0 ends a document.
    Only a document's first piece may be shorter than the capacity.  A null text is
    empty and still has its end; a null id and repeated rows are documents like others.
    ``part`` and ``nth`` number the pieces of one length in each task.
    """
    lean = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = Counter(), TaskContext.get().partitionId()
        names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(token_ids(text.as_py(), vocabulary), dtype="<u4").tobytes() + END_OF_DOCUMENT
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    end = start + ((n - start - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append((doc, piece, start, end - start, ids[4 * start:4 * end], task, seen[end - start]))
                    seen[end - start] += 1
                    start, piece = end, piece + 1
                held += n
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return lean.mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` documents of each length.

    A run ``(length, rank, many, sequence, each, offset)`` places the documents of one
    length from ``rank`` on: ``each`` of them side by side from ``offset`` in every
    sequence from ``sequence`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, fresh = [], 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, many))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left, at = counts[length] - rank, bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, sequence, many = capacity, fresh, -(-left // (capacity // length))
                fresh += many
            each = gap // length
            full = min(many, left // each)
            if full:
                runs.append((length, rank, full * each, sequence, each, capacity - gap))
                leave(gap - each * length, sequence, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left and left < each:
                runs.append((length, rank, left, sequence + full, left, capacity - gap))
                leave(gap - left * length, sequence + full, 1)
                rank, full = rank + left, full + 1
            leave(gap, sequence + full, many - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of :func:`token_pieces`.

    The pieces of a sequence lie side by side from offset 0.  ``pieces`` must be a
    stored table, because ``part`` and ``nth`` belong to one run of its tasks.
    """
    cells = pieces.groupBy("length", "part").count()
    counts = {r.length: r.n for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "length long, _rank0 long, _many long, _sequence long, _each long, _offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(cells.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")),
                          ["length", "part"])
              .withColumn("_rank", F.col("_before") + F.col("nth")))
    at = F.col("_rank") - F.col("_rank0")
    # Runs are bounded by the capacity, not by the documents.
    placed = ranked.join(F.broadcast(runs), "length").where((at >= 0) & (at < F.col("_many")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")],
                         (F.col("_sequence") + F.floor(at / F.col("_each"))).cast("long").alias("sequence_id"),
                         (F.col("_offset") + at % F.col("_each") * F.col("length")).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, vocabulary_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
