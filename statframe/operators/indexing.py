"""Dense row numbering and round-robin grouping without a single-task window.

``row_number() OVER ()`` with no partitioning runs in one task.  Instead each
row gets its position inside its scan partition (from
``monotonically_increasing_id``, whose high bits carry the partition index),
and a per-partition running count supplies the offset.  The counts table has
one row per input partition, a bound fixed by the input size and split size,
so it is broadcast; no data row moves.

The numbering is a function of the input's partitioning and row order.  For a
Parquet scan (or a checkpointed frame) both are fixed, so recomputing the
plan, in the same job or after an executor loss, yields the same pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
# Above this many input partitions the offsets table is joined by a shuffle
# instead of broadcast.
MAX_BROADCAST_PARTITIONS = 2_000_000


def dense_row_index(df: DataFrame, name: str = "rownum") -> DataFrame:
    """Add ``name`` numbering the rows of ``df`` 1..N, each number used once."""
    tag, part, offset = "__mid", "__part", "__offset"
    tagged = df.withColumn(tag, F.monotonically_increasing_id()).withColumn(part, F.shiftright(tag, _ROW_BITS))
    counts = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias(offset))
    n_parts = df.rdd.getNumPartitions()
    side = F.broadcast(offsets) if n_parts <= MAX_BROADCAST_PARTITIONS else offsets
    local = F.col(tag).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = tagged.join(side, part).withColumn(name, F.col(offset) + local + F.lit(1))
    return numbered.drop(tag, part, offset)


def round_robin_groups(indexed: DataFrame, groups: int, index: str = "rownum", name: str = "groupnum") -> DataFrame:
    """Deal rows into ``groups`` groups by ``index mod groups`` (sizes differ by at most one)."""
    return indexed.withColumn(name, F.pmod(F.col(index), F.lit(groups)).cast("int"))
