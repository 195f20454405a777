"""Joins that move the smaller side when its measured size allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows (or elements) of a few dozen bytes: at most some 50 MB in each executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_within(df: DataFrame, elements: Column | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows, or ``elements`` in total; else unchanged.

    Without the hint the join shuffles both sides, with the same result. Pass
    a stored table, since it is read once to measure it.
    """
    size = df.agg(F.count("*") if elements is None else F.sum(elements)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
