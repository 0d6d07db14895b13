"""Daily reports over the detail and summary tables: totals, rankings,
visitor rates and the hourly curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"


def fill_days(daily: DataFrame, value_cols: dict[str, Column]) -> DataFrame:
    """Every date from the first to the last ``dt`` of ``daily``, gaps filled."""
    span = daily.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("dt"))
    out = span.join(daily, "dt", "left")
    return out.select("dt", *[F.coalesce(F.col(c), fill).alias(c) for c, fill in value_cols.items()])


TOP_BUCKETS = 64


def top_n(grouped: DataFrame, amount: str, key: str, n: int, by: str = "dt",
          buckets: int = TOP_BUCKETS) -> DataFrame:
    """Rank groups with ``amount > 0`` per ``by``: amount descending, then key
    ascending with nulls last; keep ranks 1..n.

    Exact top-k in two steps, so a day with very many groups (keywords, say)
    is never sorted in one task: groups are hashed into buckets and each
    bucket keeps its own top n; the day's top n is among those candidates
    (at most n per bucket), which are ranked again.
    """
    order = [F.col(amount).desc(), F.col(key).asc_nulls_last()]
    pos = grouped.where(F.col(amount) > 0)
    local = Window.partitionBy(by, "_bucket").orderBy(*order)
    candidates = (pos.withColumn("_bucket", F.pmod(F.hash(F.col(key)), F.lit(buckets)))
                  .withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= n).drop("_bucket", "_r"))
    w = Window.partitionBy(by).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def visitor_rates(uv: Column, pv: Column, sv: Column, uj: Column, dur: Column) -> dict[str, Column]:
    """Bounce rate (uj*100/sv, 2 places), seconds per session
    (round(dur/sv, 0)/1000, 1 place) and pages per session (pv/sv, 2 places),
    half-up on exact decimals; all 0 when uv or sv is 0."""
    d = "decimal(20,0)"
    ok = (uv != 0) & (sv != 0)
    svd = sv.cast(d)
    bounce = F.round(uj.cast(d) * 100 / svd, 2)
    secs = F.round(F.round(dur.cast(d) / svd, 0) / 1000, 1)
    pages = F.round(pv.cast(d) / svd, 2)
    zero = F.lit(0)
    return {
        "bounce_rate": F.when(ok, bounce).otherwise(zero),
        "sec_per_session": F.when(ok, secs).otherwise(zero),
        "pages_per_session": F.when(ok, pages).otherwise(zero),
    }
