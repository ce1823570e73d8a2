"""Joins against small dimensions, broadcast only behind a size check.

A dimension such as the product catalog is usually tiny, but nothing stops
it from growing. Its row count is checked first; within the limit the
dimension is broadcast (no shuffle of the large side), beyond it the join
falls back to a shuffle join that adaptive execution may still re-plan, with
skew-join splitting for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its checked size allows one."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def with_dimension(facts: DataFrame, dimension: DataFrame, key: str,
                   how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``facts`` to ``dimension`` on ``key``, broadcasting a small dimension."""
    return facts.join(small_side(dimension, limit), key, how)
