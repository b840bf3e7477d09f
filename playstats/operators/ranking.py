"""Ranking helpers: per-group maxima with ties, per-group top-n and global top-n.

``rank() == 1`` and ``row_number() <= n`` filters let Spark insert a
``WindowGroupLimit`` before the shuffle, so each map task forwards at most the
leading rows of every group and a huge group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_top_ties(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Rows whose ordering value equals the best of their group; all ties kept."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(_RANK, F.rank().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int, position: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group in a total order; optionally numbered 1..n."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) <= n)
    if position:
        return ranked.withColumnRenamed(_RANK, position).withColumn(position, F.col(position).cast("int"))
    return ranked.drop(_RANK)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Global top ``n``; planned as TakeOrderedAndProject (no full sort)."""
    return df.orderBy(*order_by).limit(n)
