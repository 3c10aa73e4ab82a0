"""Work on groups of rows inside tasks, with groups of any size cut into bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.llm.tables import small_side, stored

BLOCK_BYTES = 16 << 20
ACROSS = 8  # how much larger blocks are when the rest of a group is compared with all of it

Near = Callable[[int, np.ndarray], np.ndarray]


def _groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        if pending and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(pending)
            pending = []
        last = tuple(c[-1] for c in columns)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            pending.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def map_groups(rows: DataFrame, keys: Sequence[str], function: Callable[[pa.Table], dict[str, np.ndarray] | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each combination of ``keys`` (never null), streaming through sorted partitions.

    Unlike a grouped Pandas function this has next to no cost per group, so
    it suits millions of groups of a few rows.
    """
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: list[dict[str, np.ndarray]] = []
        size = 0
        for group in _groups(batches, keys):
            if (found := function(group)) is not None:
                made.append(found)
                size += len(found[names[0]])
                if size > 10_000:
                    yield pa.RecordBatch.from_pydict({n: np.concatenate([m[n] for m in made]) for n in names})
                    made, size = [], 0
        if made:
            yield pa.RecordBatch.from_pydict({n: np.concatenate([m[n] for m in made]) for n in names})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def first_reached(order: np.ndarray, near: Near) -> np.ndarray:
    """For each item the first one, in ``order``, of those that links connect it with.

    Every link between items not yet reached is looked at, so none is lost.
    """
    first, waiting = np.arange(len(order)), order
    while len(waiting) > 1:
        start, waiting = waiting[0], waiting[1:]
        queue = [int(start)]
        while queue and len(waiting):
            hit = near(queue.pop(), waiting)
            found = waiting[hit]
            first[found] = start
            queue += found.tolist()
            waiting = waiting[~hit]
    return first


def group_links(rows: DataFrame, group: str, member: str, value: str, compare: Callable[[pa.Table], Near], size: int) -> DataFrame:
    """Links ``a``, ``b`` between members that connect whatever is connected within each group.

    ``compare`` makes, from some rows of a group, a function that tells which of
    them are linked with one of them.  ``member`` is unique within a group.

    A group of more than ``size`` rows, or of very long values, is dealt into
    blocks, and its smallest member, the leader, goes into each.  Most members
    of a group of near copies are then connected with the leader inside their
    own block, so the work grows with the group, not with its square.  Only the
    others are compared with all blocks, so that no connection is lost.
    """

    def blocks(scale: int) -> Column:
        return F.greatest(F.ceil(F.col("n") / (size * scale)), F.ceil(F.col("bytes") / (BLOCK_BYTES * scale))).cast("int")

    def within(block: pa.Table) -> dict[str, np.ndarray] | None:
        if block.num_rows < 2:
            return None
        nodes, leader = block.column(member).to_numpy(), block.column("leader")[0].as_py()
        first = nodes[first_reached(np.argsort(nodes, kind="stable"), compare(block))]
        apart = np.full(len(nodes), leader is not None) & (first != leader)
        told = (first != nodes) | apart
        return {"a": nodes[told], "b": first[told], "apart": apart[told], "member_of": block.column(group).to_numpy()[told]} if told.any() else None

    def across(block: pa.Table) -> dict[str, np.ndarray] | None:
        asks = block.column("asks").to_numpy(zero_copy_only=False)
        others = np.flatnonzero(~asks)
        if not asks.any() or not len(others):
            return None
        known, near, a, b = block.column("known").to_numpy(), compare(block), [], []
        for item in np.flatnonzero(asks).tolist():
            reached = np.unique(known[others[near(item, others)]])
            a.append(np.full(len(reached), known[item]))
            b.append(reached)
        return {"a": np.concatenate(a), "b": np.concatenate(b)}

    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(F.length(value)).alias("bytes"), F.min(member).alias("leader"))
    large = small_side(sizes.withColumn("blocks", blocks(1)).filter("n > 1 and blocks > 1"))
    own = F.pmod(F.xxhash64(member), "blocks").cast("int")
    places = F.when(F.col("leader").isNull(), F.array(F.lit(0))).when(F.col(member) == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = rows.join(large.select(group, "leader", "blocks"), group, "left").withColumn("block", F.explode(places)).drop("blocks")
    found = stored(map_groups(dealt, [group, "block"], within, "a long, b long, apart boolean, member_of long"), "links-within")
    links = found.select("a", "b")
    apart = found.filter("apart").select(F.col("member_of").alias(group), F.col("a").alias(member), F.col("b").alias("first"))
    if apart.isEmpty():
        return links

    asking = apart.groupBy(group).agg(F.ceil(F.count("*") / (size * ACROSS)).cast("int").alias("parts"))
    wide = large.select(group, "leader", blocks(ACROSS).alias("blocks")).join(asking, group)
    all_rows = rows.join(small_side(wide), group).join(small_side(apart), [group, member], "left").withColumn("known", F.coalesce("first", "leader"))
    part = F.pmod(F.xxhash64(member), "parts").cast("int")
    asked = all_rows.withColumns({"asks": F.lit(False), "block": own}).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asks = all_rows.filter("first is not null").withColumns({"asks": F.lit(True), "part": part}).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = asked.unionByName(asks.select(asked.columns)).select(group, "part", "block", value, "known", "asks")
    return links.unionByName(map_groups(pairs, [group, "part", "block"], across, "a long, b long"))
