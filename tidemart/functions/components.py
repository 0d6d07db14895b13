"""Connected components of an edge table, in Spark jobs over the edges alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.lineage import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger neighbours (or, else, itself and its smaller ones) to the least of them all."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where(F.col("b") < F.col("a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = both.join(least, "a")
    if large:
        tied = tied.where(F.col("b") > F.col("a")).select("b", "m")
    else:
        tied = tied.select("b", "m").union(least.select(F.col("a").alias("b"), "m"))
    return tied.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``a``, ``b`` for every node ``a`` that is not the least of its component ``b``.

    ``edges`` has ``a`` and ``b`` of one type that can be ordered; direction, repeats and
    loops don't matter.  Large and small stars alternate until nothing changes, which takes
    about as many turns as the logarithm of the number of nodes.  ``store`` keeps the edges of
    each turn and cuts their lineage.
    """
    store = store or (lambda df: materialize(df, "components"))
    state = None
    while True:
        edges = store(_stars(_stars(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
