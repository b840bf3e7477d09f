"""Fallback tiers decided inside the plan, not in a driver-side branch.

``first_nonempty(a, b, c)`` returns the rows of the first relation that has
any. Each later tier is guarded by uncorrelated ``NOT EXISTS`` subqueries on
the earlier ones, which Spark rewrites to one-row ``LIMIT 1`` scalar
subqueries, so a fallback costs at most one extra small job and never a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_nonempty(*tiers: DataFrame) -> DataFrame:
    """Rows of the first non-empty relation; all relations share one schema."""
    if not tiers:
        raise ValueError("at least one tier is required")
    columns = tiers[0].columns
    guarded = []
    for i, tier in enumerate(tiers):
        part = tier.select(*columns)
        for earlier in tiers[:i]:
            part = part.where(~earlier.exists())
        guarded.append(part)
    return reduce(lambda a, b: a.unionByName(b), guarded)


def when_count_below(rows: DataFrame, minimum: int, fallback: DataFrame) -> DataFrame:
    """``rows`` if it has at least ``minimum`` rows, else ``fallback``.

    The count is a scalar subquery over ``rows``; both branches keep one schema.
    """
    n = rows.agg(F.count(F.lit(1))).scalar()
    enough = rows.where(n >= minimum)
    instead = fallback.select(*rows.columns).where(n < minimum)
    return enough.unionByName(instead)
