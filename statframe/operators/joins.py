"""Attaching small per-key tables (fitted models) to large ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A per-key side of at most this many rows is broadcast; beyond it Spark's
# shuffle joins take over, so the broadcast never grows with the data.
BROADCAST_ROWS = 1_000_000


def attach_by_key(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left", small_rows: int | None = None) -> DataFrame:
    """Join ``small`` onto ``big`` on ``keys``, null keys matching null keys.

    ``small`` is broadcast when its row count (counted here unless given) is
    at most ``BROADCAST_ROWS``.  The result keeps ``big``'s key columns.
    """
    if small_rows is None:
        small_rows = small.count()
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    side = F.broadcast(renamed) if small_rows <= BROADCAST_ROWS else renamed
    if not keys:
        raise ValueError("attach_by_key needs at least one key")
    cond = reduce(lambda a, b: a & b, [big[k].eqNullSafe(side[f"__key_{k}"]) for k in keys])
    joined = big.join(side, cond, how)
    return joined.drop(*[f"__key_{k}" for k in keys])
