"""Approximate nearest neighbours through learned partitions.

A bounded sample's neighbour graph is cut into balanced parts that keep neighbours
together.  A small classifier learns the parts, files every vector under its most
probable one and sends a query to several; the vectors found there are ranked by
exact cosine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.storage import stored

# The classifier is fitted on at most this many distinct vectors; all are indexed.
SAMPLE = 8_000
PARTS = 64
# More than half, because neighbours at a cosine of 0.45 in 64 dimensions lie in many parts.
PROBES = 40
GRAPH_NEIGHBOURS = 10
BLOCK = 20_000
# Cosines that agree in so many places are ties.
DIGITS = 13


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each vector."""
    k, found = min(k, len(units) - 1), []
    for i in range(0, len(units), 1000):
        near = units[i:i + 1000] @ units.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -2
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(units: np.ndarray, graph: np.ndarray, parts: int, turns: int = 12) -> np.ndarray:
    """Cut the graph into ``parts`` of near-equal size with few edges between them.

    Starts from the nearest of spread-out centres; then nodes move to the part in
    which most of their neighbours are, largest gain first, while it has room.
    """
    rng, n = np.random.default_rng(5), len(units)
    room = int(np.ceil(1.1 * n / parts))
    centres = units[rng.choice(n, parts, replace=False)]
    for turn in range(turns):
        if turn < 6:
            pull = units @ centres.T
        else:
            pull = np.zeros((n, parts))
            np.add.at(pull, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1.0)
            pull[np.arange(n), part] += 0.5
        part, free = np.full(n, -1), np.full(parts, room)
        wish = np.argsort(-pull, axis=1)
        for choice in range(parts):
            open_ = np.flatnonzero(part < 0)
            if not len(open_):
                break
            want = wish[open_, choice]
            order = np.lexsort((-pull[open_, want], want))
            rank = np.arange(len(open_)) - np.searchsorted(want[order], want[order])
            wins = order[rank < free[want[order]]]
            part[open_[wins]] = want[wins]
            free -= np.bincount(want[wins], minlength=parts)
        if turn < 6:
            sums = np.zeros_like(centres)
            np.add.at(sums, part, units)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return part


def fit_router(sample: np.ndarray, parts: int = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression from unit vectors to the parts of their graph neighbours."""
    units = _units(sample)
    parts = max(1, min(parts, len(units) // (4 * GRAPH_NEIGHBOURS)))
    if parts == 1:
        return np.zeros((units.shape[1], 1)), np.zeros(1)
    graph = neighbour_graph(units, GRAPH_NEIGHBOURS)
    part = balanced_parts(units, graph, parts)
    # A query should go where its neighbours are, so they are the labels, and itself.
    goal = np.eye(parts)[part] + np.eye(parts)[part[graph]].mean(axis=1)
    goal /= goal.sum(axis=1, keepdims=True)
    w, b = np.zeros((units.shape[1], parts)), np.zeros(parts)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(300):
        p = np.exp(units @ w + b)
        off = (p / p.sum(axis=1, keepdims=True) - goal) / len(units)
        speed_w, speed_b = 0.9 * speed_w + units.T @ off, 0.9 * speed_b + off.sum(axis=0)
        w, b = w - 10 * speed_w, b - speed_b
    return w, b


def usable_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id``, ``v`` (the doubles' bytes), ``key`` (a digest of them), without unusable vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, v in zip(batch.column("id").to_pylist(), batch.column("v")):
                x = np.array([np.nan if a is None else a for a in v.as_py()], dtype="<f8") if v.is_valid else np.zeros(0)
                if i is not None and len(x) and np.isfinite(x).all() and np.linalg.norm(x) > 0:
                    rows.append({"id": i, "v": x.tobytes(), "key": hashlib.blake2b(x.tobytes(), digest_size=16).digest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"id": pa.int64(), "v": pa.binary(), "key": pa.binary()}))

    lean = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return lean.mapInArrow(run, "id long, v binary, key binary")


def nearest(vectors: DataFrame, is_query, k: int = 5, id: str = "vec_id", vector: str = "embedding",
            parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest others by cosine of each vector whose id ``is_query`` picks.

    ``query_id``, ``rank`` from 1, the neighbour's id and ``score``; ties go to the
    smaller id.  Vectors that are null, zero or hold a null or non-finite component, and
    rows without id, take no part.  Vectors are compared with those of their own length.
    Rows that repeat an id count once.  An empty table gives no rows.
    """
    usable = stored(usable_vectors(vectors, id, vector))
    lengths = sorted(r.n for r in usable.select(F.length("v").alias("n")).distinct().collect())
    found = [_nearest_of_length(usable.where(F.length("v") == n), is_query, k, id, parts, probes) for n in lengths or [8]]
    return reduce(DataFrame.union, found)


def _nearest_of_length(usable: DataFrame, is_query, k: int, id: str, parts: int, probes: int) -> DataFrame:
    """What :func:`nearest` returns, for usable vectors of one length."""
    # Equal vectors are searched as one; more than k + 1 of them can't all be in a result.
    order = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    kinds = (usable.groupBy("key", "id").agg(F.first("v").alias("v")).withColumn("at", order).where(F.col("at") <= k + 1)
             .groupBy("key").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")))
    sample = [r.v for r in kinds.orderBy("key").limit(SAMPLE).select("v").collect()]
    sample = np.array([np.frombuffer(v) for v in sample])
    w, b = fit_router(sample, parts) if len(sample) else (np.zeros((1, 1)), np.zeros(1))

    def routed(several: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    units = _units(np.frombuffer(b"".join(batch.column("v").to_pylist())).reshape(batch.num_rows, -1))
                    best = np.argsort(-(units @ w + b), axis=1)[:, :several].astype(np.int32)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(len(best) + 1, dtype=np.int32) * best.shape[1]), pa.array(best.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "parts"])
        return run

    index = stored(kinds.mapInArrow(routed(1), "key binary, v binary, ids array<long>, parts array<int>")
                   .select("key", "v", "ids", F.col("parts")[0].alias("part")))
    wanted = usable.where(is_query(F.col("id")))
    asked = stored(wanted.groupBy("key").agg(F.first("v").alias("v"))
                   .mapInArrow(routed(probes), "key binary, v binary, parts array<int>")
                   .select("key", "v", F.explode("parts").alias("part")))

    # Both sides of a part are cut into blocks, so that no task gets more than two blocks.
    cuts = (index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"))
            .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("queries")), "part"))
    cuts = F.broadcast(cuts)
    block = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(cuts, "part").select("key", "v", "part", block("queries").alias("q"), every("rows").alias("r"))
    right = index.join(cuts, "part").select("v", "ids", "part", block("rows").alias("r"), every("queries").alias("q"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            units = _units(np.frombuffer(b"".join(rows.v)).reshape(len(rows), -1))
            least = rows.ids.str[0].to_numpy()
            for i in range(0, len(queries), 500):
                some = queries.iloc[i:i + 500]
                near = _units(np.frombuffer(b"".join(some.v)).reshape(len(some), -1)) @ units.T
                # Rounding makes cosines that are equal but for the last bits equal, so that ids decide.
                near = near.round(DIGITS)
                edge = -np.partition(-near, min(k, len(rows) - 1), axis=1)[:, min(k, len(rows) - 1)]
                query, row = np.nonzero(near >= edge[:, None])
                score = near[query, row]
                order = np.lexsort((least[row], -score, query))
                order = order[np.arange(len(order)) - np.searchsorted(query, query[order]) <= k]
                found.append(pd.DataFrame({"key": some.key.to_numpy()[query[order]], "score": score[order],
                                           "ids": rows.ids.to_numpy()[row[order]]}))
        return pd.concat(found) if found else pd.DataFrame({"key": [], "score": [], "ids": []})

    blocks = ["part", "q", "r"]
    found = (left.groupBy(*blocks).cogroup(right.groupBy(*blocks))
             .applyInPandas(search, "key binary, score double, ids array<long>")
             .select("key", "score", F.explode("ids").alias("id")))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    top = (found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
           .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "id", "score"))).alias("top")))
    others = F.slice(F.filter("top", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (wanted.select(F.col("id").alias("query_id"), "key").distinct().join(top, "key")
            .select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(id), F.col("x.score").alias("score")))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, lambda id: id % 50 == 0)
