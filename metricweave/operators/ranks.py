"""Exact nearest-rank percentiles per group, without holding a group in memory.

``percentile_disc`` keeps every distinct value of a group in one buffer and
returns DOUBLE, which cannot hold all BIGINT values. Here equal values are
counted before the shuffle, and a window over the distinct values, which spills
to disk, finds each one's rank. Values keep their type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group and distinct ``value``: how many rows hold it (``n``),
    how many hold it or a smaller one (``rank``) and how many hold any
    (``ranked``). NULL values are counted in ``n`` alone."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    held = F.sum(F.when(F.col(value).isNotNull(), F.col("n")))
    group = Window.partitionBy(*keys).orderBy(value)
    return counts.withColumn("rank", held.over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "ranked", held.over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )


def nearest_rank(value: str, share: float) -> Column:
    """Aggregate over ``ranked_values``: the smallest value that at least ``share`` of the group's values don't exceed."""
    return F.min(F.when(F.col("rank") >= F.col("ranked") * F.lit(share), F.col(value)))
