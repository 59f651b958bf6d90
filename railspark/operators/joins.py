"""Joins against small sides whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it provably has at most this many rows; beyond
# it the join stays a shuffle join (which adaptive execution may still turn
# into a broadcast once it has measured the real size).
BROADCAST_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops scanning after limit + 1."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
