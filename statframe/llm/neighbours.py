"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves the space again and again at planes midway between two random
vectors.  The planes are fitted on a bounded sample; every vector is then
routed to one leaf per tree.  A query searches all trees through one shared
priority queue that always opens the branch whose planes it is closest to.  The
vectors in the opened leaves are scored exactly.

Equal vectors are searched once, as one, and told apart at the end, so a vector
that fills a third of the table costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.llm.groups import map_groups
from statframe.llm.tables import small_side, stored

SAMPLE_ROWS = 10_000
TREES, DEPTH = 8, 8
# Leaves with vectors opened per query, of TREES * 2**DEPTH.  Vectors without any structure need this many for a
# recall above 0.9; for clustered embeddings far fewer do.
OPENED = 288
BLOCK_ROWS = 4096


class Forest:
    """Trees as arrays: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.inner = 2**depth - 1
        self.planes = random.standard_normal((trees, self.inner, sample.shape[1]))
        self.middle = np.zeros((trees, self.inner))
        for planes, middle in zip(self.planes, self.middle, strict=True):
            rows = {0: np.arange(len(sample))}
            for node in range(self.inner):
                own = rows.pop(node)
                if len(own) > 1:
                    a, b = sample[random.choice(own, 2, replace=False)]
                    if (a != b).any():
                        planes[node] = a - b
                planes[node] /= np.linalg.norm(planes[node])
                side = sample[own] @ planes[node]
                middle[node] = np.median(side) if len(own) else 0.0
                rows[2 * node + 1], rows[2 * node + 2] = own[side < middle[node]], own[side >= middle[node]]

    def leaves(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        out = np.empty((len(units), len(self.planes)), np.int64)
        for tree, (planes, middle) in enumerate(zip(self.planes, self.middle, strict=True)):
            node = np.zeros(len(units), np.int64)
            while len(node) and node[0] < self.inner:
                node = 2 * node + 1 + ((units * planes[node]).sum(axis=1) >= middle[node])
            out[:, tree] = tree * (self.inner + 1) + node - self.inner
        return out

    def search(self, unit: np.ndarray, opened: int, held: np.ndarray, least: int) -> list[int]:
        """The most promising leaves of all trees, leaving out empty ones.

        ``held`` has the number of vectors in each leaf.  ``opened`` leaves are
        returned, or as many more as it takes to reach ``least`` different
        vectors; all of them if there are no more.
        """
        side = self.planes @ unit - self.middle
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        found: list[int] = []
        reached = [0] * len(self.planes)  # leaves of one tree have no vector in common
        while queue and (len(found) < opened or max(reached) < least):
            distance, tree, node = heapq.heappop(queue)
            while node < self.inner:
                right = side[tree, node] >= 0
                heapq.heappush(queue, (max(distance, abs(side[tree, node])), tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            leaf = tree * (self.inner + 1) + node - self.inner
            if held[leaf]:
                found.append(leaf)
                reached[tree] += held[leaf]
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _best(count: int):
    def score(group: pa.Table) -> dict[str, np.ndarray] | None:
        """The ``count`` nearest vectors of a leaf for each query that opened it."""
        asks = group.column("asks").to_numpy()
        ids, vectors = group.column("id").to_numpy(), _matrix(group.column("vector"))
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(rows) or not len(queries):
            return None
        out: dict[str, list[np.ndarray]] = {"query": [], "id": [], "score": []}
        for q in queries:
            # Row by row sums, so that a pair has the same score in every leaf.
            scores = (vectors[rows] * vectors[q]).sum(axis=1) / (lengths[rows] * lengths[q])
            # Ties at the last place go to the smaller id.
            least = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
            top = np.flatnonzero(scores >= least)
            top = top[np.lexsort((ids[rows[top]], -scores[top]))[:count]]
            out["query"].append(np.full(len(top), ids[q]))
            out["id"].append(ids[rows[top]])
            out["score"].append(scores[top])
        return {k: np.concatenate(v) for k, v in out.items()}

    return score


def nearest_neighbours(vectors: DataFrame, queried: Column, count: int = 5, opened: int = OPENED) -> DataFrame:
    """The ``count`` nearest other rows of every row for which ``queried`` holds.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the cosine in double precision; ties go to the smaller
    vec_id.  Vectors that are null, empty, zero, or hold a null or non-finite
    number take no part, nor do those of another length than most.  ``vec_id``
    must be unique; other columns are left out.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", value.alias("vector"), queried.alias("asks")).filter(usable)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.filter(F.size("vector") == (size["size"] if size else 0))

    # Of equal vectors the smallest ids suffice: one of them may be the query itself.
    same = Window.partitionBy("vector").orderBy("vec_id")
    lowest = rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= count + 1)
    classes = lowest.groupBy("vector").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("members"))
    asked = rows.filter("asks").select("vec_id", "vector")
    classes = stored(classes.join(asked.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left"), "vectors")

    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    forest = Forest(_units(_matrix(sample))) if len(sample) else None

    def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                yield batch, _units(_matrix(batch.column("vector")))

    def routed(batch: pa.RecordBatch, row: np.ndarray, leaf: np.ndarray, asks: bool) -> pa.RecordBatch:
        taken = [batch.column(c).take(pa.array(row)) for c in ("id", "vector")]
        return pa.RecordBatch.from_arrays([*taken, pa.array(leaf), pa.array(np.full(len(row), asks))], names=["id", "vector", "leaf", "asks"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, units in units_of(batches):
            yield routed(batch, np.repeat(np.arange(len(units)), TREES), forest.leaves(units).ravel(), False)

    schema = f"id long, vector {dict(classes.dtypes)['vector']}, leaf long, asks boolean"
    placed = stored(classes.select("id", "vector").mapInArrow(place, schema), "leaves")
    held = np.zeros(TREES << DEPTH, np.int64)
    for r in placed.groupBy("leaf").count().collect():
        held[r["leaf"]] = r["count"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, units in units_of(batches):
            searched = [forest.search(unit, opened, held, count + 1) for unit in units]
            yield routed(batch, np.repeat(np.arange(len(units)), [len(x) for x in searched]), np.concatenate(searched), True)

    routed_rows = placed.unionByName(stored(classes.filter("asked").select("id", "vector").mapInArrow(ask, schema), "opened-leaves"))
    # Leaves of any size: both sides are dealt into blocks, and each block of queries meets each block of rows.
    blocks = routed_rows.groupBy("leaf").agg(*[F.ceil((F.count_if(c) + 1) / BLOCK_ROWS).cast("int").alias(n) for c, n in ((F.col("asks"), "a"), (~F.col("asks"), "b"))])
    dealt = routed_rows.join(small_side(blocks), "leaf")
    for side, stays in (("a", F.col("asks")), ("b", ~F.col("asks"))):
        own = F.array(F.pmod(F.xxhash64("id"), F.col(side)).cast("int"))
        dealt = dealt.withColumn(side, F.explode(F.when(stays, own).otherwise(F.sequence(F.lit(0), F.col(side) - 1))))
    scored = map_groups(dealt, ["leaf", "a", "b"], _best(count + 1), "query long, id long, score double").distinct()
    best = scored.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).filter(F.col("n") <= count + 1)

    members = classes.select("id", "vector", "members")
    found = best.join(members.select("id", "members"), "id").select("query", "score", F.explode("members").alias("vec_id"))
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).filter(F.col("n") <= count + 1)
    queries = asked.join(members.select(F.col("id").alias("query"), "vector"), "vector").select("query", F.col("vec_id").alias("query_id"))
    ranked = queries.join(found.drop("n"), "query").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= count)
