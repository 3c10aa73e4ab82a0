"""Repeatable random draws keyed by data, not by row order.

``rand(seed)`` depends on how rows are partitioned and ordered, so a rerun on
a cluster with other partitioning gives other numbers.  Here a draw is a hash
of (salt, seed, key): equal keys get equal draws, and the value is the same on
any cluster, in any row order, after any executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT = 2.0 ** -53
BITS = 53


def keyed_bits(seed: int, *keys, salt: str = "") -> Column:
    """A 53-bit non-negative integer drawn from (salt, seed, keys)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}|{seed}"), *keys), 64 - BITS)


def keyed_uniform(seed: int, *keys, salt: str = "") -> Column:
    """A uniform double in [0, 1) drawn from (salt, seed, keys)."""
    return keyed_bits(seed, *keys, salt=salt).cast("double") * F.lit(UNIT)


def uniform_index(u: Column, n: int) -> Column:
    """Map a uniform ``u`` in [0, 1) to an integer uniform on 1..n."""
    return F.least(F.floor(u * F.lit(float(n))), F.lit(n - 1)).cast("long") + F.lit(1)
