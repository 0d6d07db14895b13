"""Remove passages that repeat, to the byte, anywhere in the corpus.

Induced from anchors: as in induced suffix sorting, only locally least positions are
sorted and the rest follows from them.  Equal strings have equal anchors, so the runs
of strings that share an anchor are sorted by its hash through Spark's spilling
shuffle.  Runs that are equal as a whole settle all their strings at once; only runs
that agree in part are compared string by string.  Shards of any size pass through
in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.shingles import prefix_hashes, spans, text_pieces
from tidemart.llm.storage import packed, stored, unpacked

PASSAGE = 400
GRAM = 64
# Longer texts are anchored in segments, as places have 24 bits.
SEGMENT = 1 << 23
# Anchors with more different runs than this have their strings compared as rows.
MANY_RUNS = 2000
RANGES = "k long, lo long, hi long"
_PLACE = np.uint64((1 << 24) - 1)


def induced_runs(data: np.ndarray, offsets: np.ndarray, passage: int):
    """Anchors of all strings of ``passage`` bytes inside texts.

    A string's anchor is the least hashed gram in it, so equal strings have equal
    anchors at equal places.  Strings that start side by side mostly share one: a run
    ``(anchor, first start, last start)``.
    """
    width = passage - GRAM + 1
    n = len(data) - GRAM + 1
    if len(data) < passage:
        return (np.zeros(0, dtype=np.int64),) * 3, None, None
    prefix = prefix_hashes(data)
    grams = spans(prefix, np.arange(n), np.arange(GRAM, n + GRAM))
    keys = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - width + 1
    least = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & _PLACE).astype(np.int64)
    whole = np.ones(starts, dtype=bool)
    for end in offsets[1:-1]:
        whole[max(0, end - passage + 1):end] = False
    at = np.flatnonzero(whole)
    least = least[at]
    new = np.flatnonzero(np.r_[True, (np.diff(least) != 0) | (np.diff(at) != 1)]) if len(at) else at
    last = np.r_[new[1:], len(at)] - 1 if len(at) else at
    return (least[new], at[new], at[last]), prefix, grams


def anchored_runs(docs: DataFrame, passage: int) -> DataFrame:
    """Every run of strings: hashes of its anchor and of all it covers, and where it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("k").to_numpy()
            for first, last, data, offsets in text_pieces(batch.column("text")):
                for base in range(0, max(len(data), 1), SEGMENT):
                    part = data[base:base + SEGMENT + passage - 1] if last - first == 1 else data
                    (anchor, lo, hi), prefix, grams = induced_runs(
                        part, np.array([0, len(part)]) if last - first == 1 else offsets, passage)
                    if len(anchor):
                        doc = np.searchsorted(offsets, lo, side="right") - 1 if last - first > 1 else np.zeros(len(lo), int)
                        cover = spans(prefix, lo, hi + passage) + (anchor - lo).astype(np.uint64)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(grams[anchor].view(np.int64)), pa.array(cover.view(np.int64)),
                            pa.array(keys[first:last][doc]), pa.array(lo - offsets[doc] + base),
                            pa.array(hi - offsets[doc] + base)], ["gram", "cover", "k", "lo", "hi"])
                    if last - first > 1:
                        break

    return docs.select("k", "text").mapInArrow(run, "gram long, cover long, k long, lo long, hi long")


def _string_hashes(texts: pa.Array, passage: int):
    """Hash, text number and start of every string of a batch of covered texts."""
    for first, last, data, offsets in text_pieces(texts):
        whole = np.ones(max(len(data) - passage + 1, 0), dtype=bool)
        for end in offsets[1:-1]:
            whole[max(0, end - passage + 1):end] = False
        at = np.flatnonzero(whole)
        doc = np.searchsorted(offsets, at, side="right") - 1
        yield spans(prefix_hashes(data), at, at + passage), first + doc, at - offsets[doc]


def _repeated_ranges(table: pa.Table, passage: int) -> pa.RecordBatch:
    """Ranges of starts whose string occurs twice or more among the rows of ``table``."""
    parts = list(_string_hashes(table.column("text").combine_chunks(), passage))
    h, row, at = (np.concatenate([p[i] for p in parts]) for i in range(3))
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    twice = np.zeros(len(h), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    row, at = row[twice], at[twice]
    new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(at) != 1)]) if len(at) else at
    last = (np.r_[new[1:], len(at)] - 1).astype(int) if len(at) else at
    lo = table.column("lo").to_numpy()[row[new]]
    return pa.RecordBatch.from_arrays([pa.array(table.column("k").to_numpy()[row[new]]),
                                       pa.array(lo + at[new]), pa.array(lo + at[last])], ["k", "lo", "hi"])


def partly_equal(docs: DataFrame, asked: DataFrame, passage: int) -> DataFrame:
    """Ranges of repeated starts in the ``asked`` runs (``gram``, ``many``, ``k``, ``lo``, ``hi``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text, runs in zip(*(batch.column(c) for c in ("k", "text", "runs"))):
                text, runs = text.as_buffer(), runs.as_py()
                view = memoryview(text)
                yield pa.RecordBatch.from_pylist(
                    [{"gram": r["gram"], "many": r["many"], "k": k.as_py(), "lo": r["lo"],
                      "text": bytes(view[r["lo"]:r["hi"] + passage])} for r in runs],
                    pa.schema({"gram": pa.int64(), "many": pa.bool_(), "k": pa.int64(), "lo": pa.int64(), "text": pa.binary()}))

    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by anchor; whole anchors are compared together, many at a time.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > 4_000_000:
                table = pa.Table.from_batches(held)
                grams = table.column("gram").to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield _repeated_ranges(table.slice(0, whole), passage)
                held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield _repeated_ranges(pa.Table.from_batches(held), passage)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, row, at in _string_hashes(batch.column("text"), passage):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(batch.column("k").to_numpy()[row]),
                     pa.array(batch.column("lo").to_numpy()[row] + at)], ["h", "k", "lo"])

    runs = asked.groupBy("k").agg(F.collect_list(F.struct("gram", "many", "lo", "hi")).alias("runs"))
    texts = stored(docs.join(runs, "k").select("k", "text", "runs").mapInArrow(
        cut, "gram long, many boolean, k long, lo long, text binary"))
    by_anchor = (texts.where("NOT many").repartition("gram").sortWithinPartitions("gram").mapInArrow(few, RANGES))
    rows = texts.where("many").mapInArrow(hashes, "h long, k long, lo long")
    twice = rows.groupBy("h").agg(F.count("*").alias("n")).where("n > 1")
    return by_anchor.union(rows.join(twice, "h", "left_semi").select("k", "lo", F.col("lo").alias("hi")))


def remove_repeats(docs: DataFrame, text: str = "text", passage: int = PASSAGE,
                   carried: list[str] | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``passage`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes and judged as given; strings never cross documents, may
    overlap, and count within one document too.  Adds ``n_bytes``, ``removed`` (an array
    of maximal ``start``, ``end``) and ``kept`` (binary, as a cut may split a character).
    A null text is empty.  Repeated rows are repeats.  An empty table stays empty.
    """
    text_bytes = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    names = carried or docs.columns
    lean = packed(docs, carried, text=text_bytes)
    lean = lean.withColumn("k", F.xxhash64("row", "text"))
    runs = stored(anchored_runs(lean, passage))
    kinds = runs.groupBy("gram", "cover").agg(F.count("*").alias("n"), F.min(F.struct("k", "lo", "hi")).alias("one"))
    anchors = kinds.groupBy("gram").agg(F.count("*").alias("c"), F.min("n").alias("least")).where("c > 1 AND least = 1")
    asked = kinds.join(anchors, "gram").select("gram", (F.col("c") > MANY_RUNS).alias("many"), "one.*")
    whole = runs.join(kinds.where("n > 1").select("gram", "cover"), ["gram", "cover"], "left_semi").select("k", "lo", "hi")
    found = whole.union(partly_equal(lean.select("k", "text"), asked, passage))
    found = found.groupBy("k").agg(F.sort_array(F.collect_set(F.struct("lo", "hi"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                view, spans_, out, at = memoryview(text.as_buffer()), [], [], 0
                for r in found.as_py() or []:
                    start, end = r["lo"], r["hi"] + passage
                    if spans_ and start <= spans_[-1]["end"]:
                        spans_[-1]["end"] = max(spans_[-1]["end"], end)
                    else:
                        spans_.append({"start": start, "end": end})
                for s in spans_:
                    out.append(view[at:s["start"]])
                    at = s["end"]
                removed.append(spans_)
                kept.append(b"".join([*out, view[at:]]))
            span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()),
                 pa.array(removed, span), pa.array(kept, pa.binary())], ["row", "n_bytes", "removed", "kept"])

    kind = lean.select("row").schema[0].dataType.simpleString()
    done = lean.join(found, "k", "left").select("row", "text", "found").mapInArrow(
        cut, f"row {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    return unpacked(done, names, "n_bytes", "removed", "kept")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes that occur twice."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    done = remove_repeats(docs, carried=["doc_id"])
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return done.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
