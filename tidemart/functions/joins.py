"""In-force intervals of versions, for as-of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def in_force_intervals(versions: DataFrame, keys: list[str], seq: str = "seq",
                       at: str = "captured_at") -> DataFrame:
    """Add ``valid_from`` / ``valid_to`` so that a version is in force at time t
    exactly when it is the latest version by ``seq`` among those with
    ``at <= t``.

    A version with sequence s and time c is that latest one at t when c <= t and
    every version of the same key with a larger sequence came after t, i.e.
    t < min(c' of later versions).  The intervals of one key are disjoint, so an
    as-of lookup joins each fact to at most one version without a later
    de-duplication.  The window runs over versions only (few per key).
    """
    later = (Window.partitionBy(*keys).orderBy(F.col(seq))
             .rowsBetween(1, Window.unboundedFollowing))
    return (versions
            .withColumn("valid_from", F.col(at))
            .withColumn("valid_to", F.min(F.col(at)).over(later)))


def in_force_at(t: Column, prefix: str = "") -> Column:
    """Predicate: the version (columns ``valid_from``/``valid_to``) is in force at ``t``."""
    vf, vt = F.col(prefix + "valid_from"), F.col(prefix + "valid_to")
    return (vf <= t) & (vt.isNull() | (t < vt))
