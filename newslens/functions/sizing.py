"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest lookup table we hand to every task as a broadcast.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The row count is checked with one small job (``limit(max_rows + 1)``), so a
    lookup side that grows with the data falls back to a shuffle join instead of
    being shipped whole to every executor.  Use it on stored lookup tables;
    for a table derived from a large input the check would recompute it, so
    derive a static bound instead or leave the choice to AQE.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
