"""Clustering around medians, which outlying measurements do not drag along.

Distances are sums of absolute differences, and a centre is the exact median of its
members, element by element.  All medians of a round are found together: tasks
count their values in bins, the bin that holds a wanted rank is divided
again, and once few values are left they are fetched and the right one is
picked.  What moves is counts and those few values, never whole columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions.arrays import complete_vector
from statframe.functions.random import keyed_uniform

BINS = 1024
FETCHED = 10_000  # values left for one rank when they are fetched


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)


def nearest_by_sum(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest centre, ties to the lower one, and the sum of absolute differences to it."""
    distances = np.column_stack([np.abs(x - c).sum(axis=1) for c in centres])
    at = distances.argmin(axis=1)
    return at, distances[np.arange(len(x)), at]


def _usable(df: DataFrame, col: str, dim: int) -> DataFrame:
    return df.where(complete_vector(col, dim) & F.forall(col, lambda v: F.abs(v) < float("inf")))


def _seeds(vectors: DataFrame, col: str, k: int, seed: int) -> list[list[float]]:
    """The first centre is drawn uniformly, each next one in proportion to the distance from those chosen."""
    centres: list[list[float]] = []
    for number in range(k):
        u = keyed_uniform(seed, F.col("key"), salt=f"kmedians-{number}")
        apart = [reduce(lambda a, b: a + b, [F.abs(F.col(col)[i] - v) for i, v in enumerate(c)]) for c in centres]
        apart = F.least(*apart) if len(apart) > 1 else apart[0] if apart else F.lit(1.0)
        time = F.when(apart > 0, -F.log1p(-u) / apart).otherwise(float("inf"))
        drawn = vectors.agg(F.min_by(col, F.struct(time, u))).first()[0]
        if drawn is None:
            return []
        centres.append([float(v) for v in drawn])
    return centres


def _edges(low: float, high: float) -> np.ndarray:
    """Bounds of bins from ``low`` to ``high``; at least one lies between them if any number does."""
    unit = 1.0 if high - low < np.inf else 2.0  # the difference of two numbers can be too large for a double
    return np.unique(np.linspace(low / unit, high / unit, BINS + 1) * unit)


def _middle(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Element-wise exact medians of the vectors nearest to each centre; a centre without any stays."""
    k, dim = centres.shape
    sizes = np.zeros(k, np.int64)
    low, high = np.full((k, dim), np.inf), np.full((k, dim), -np.inf)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), dim)
            at = nearest_by_sum(x, centres)[0]
            for c in np.unique(at).tolist():
                own = x[at == c]
                yield pa.RecordBatch.from_pydict({"c": [c], "n": [len(own)], "low": [own.min(0)], "high": [own.max(0)]})

    ends = [f(F.col(name)[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(dim)]
    for row in vectors.mapInArrow(ranges, "c long, n long, low array<double>, high array<double>").groupBy("c").agg(F.sum("n").alias("n"), *ends).collect():
        sizes[row["c"]] = row["n"]
        low[row["c"]], high[row["c"]] = row[2 : 2 + dim], row[2 + dim :]

    # The median lies between two ranks, which are the same if the number of members is odd.
    wanted = {(c, i, rank): [low[c, i], np.nextafter(high[c, i], np.inf), 0, sizes[c]] for c in np.flatnonzero(sizes).tolist() for i in range(dim) for rank in {int(sizes[c] - 1) // 2, int(sizes[c]) // 2}}
    while wide := {key: _edges(a, b) for key, (a, b, _, n) in wanted.items() if n > FETCHED and np.nextafter(a, np.inf) < b}:

        def count(batches: Iterator[pa.RecordBatch], wide=wide) -> Iterator[pa.RecordBatch]:
            total = {key: np.zeros(len(edges) + 1, np.int64) for key, edges in wide.items()}
            for batch in batches:
                x = _matrix(batch.column(0), dim)
                at = nearest_by_sum(x, centres)[0]
                for (c, i, rank), edges in wide.items():
                    total[c, i, rank] += np.bincount(np.searchsorted(edges, x[at == c, i], "right"), minlength=len(edges) + 1)
            for (c, i, rank), found in total.items():
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_pydict({"c": np.full(len(used), c), "i": np.full(len(used), i), "rank": np.full(len(used), rank), "bin": used, "n": found[used]})

        counts = defaultdict(dict)
        for row in vectors.mapInArrow(count, "c long, i long, rank long, bin long, n long").groupBy("c", "i", "rank", "bin").agg(F.sum("n")).collect():
            counts[tuple(row[:3])][row[3]] = row[4]
        for key, edges in wide.items():
            below = 0
            for place, n in sorted(counts[key].items()):
                if below + n > key[2]:
                    wanted[key] = [edges[place - 1], edges[place], below, n]
                    break
                below += n

    few = {key: (a, b) for key, (a, b, _, n) in wanted.items() if np.nextafter(a, np.inf) < b}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), dim)
            at = nearest_by_sum(x, centres)[0]
            for (c, i, rank), (a, b) in few.items():
                own = x[at == c, i]
                if len(own := own[(own >= a) & (own < b)]):
                    yield pa.RecordBatch.from_pydict({"c": [c], "i": [i], "rank": [rank], "left": [own]})

    left = defaultdict(list)
    for row in vectors.mapInArrow(fetch, "c long, i long, rank long, left array<double>").collect() if few else []:
        left[tuple(row[:3])] += row[3]
    found = defaultdict(list)
    for (c, i, rank), (a, _, below, _) in wanted.items():
        found[c, i].append(sorted(left[c, i, rank])[rank - below] if (c, i, rank) in few else a)
    out = centres.copy()
    for (c, i), values in found.items():
        out[c, i] = sum(v / len(values) for v in values)
    return out


def kmedians(df: DataFrame, col: str, k: int, dim: int, *, key: str, seed: int = 0, max_iter: int = 20, min_frac_reassigned: float = 0.001) -> dict:
    """Cluster the complete, finite ``dim``-element vectors of ``col`` into ``k`` groups around medians.

    Each round assigns every vector to its nearest centre and moves the centres
    to their members' medians; an empty group keeps its centre.  It stops when a
    further assignment would move under ``min_frac_reassigned`` of the vectors, or after ``max_iter`` rounds.
    Returns ``assigned_by`` (the centres that the last round assigned by),
    ``centres`` (the medians of those groups) and ``num_iterations``; no centres
    without a usable vector.
    """
    vectors = _usable(df, col, dim).select(F.col(key).alias("key"), F.col(col).cast("array<double>").alias(col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = np.array(_seeds(vectors, col, k, seed), float).reshape(-1, dim)
        if not len(before):
            return {"assigned_by": [], "centres": [], "num_iterations": 0}
        for rounds in range(1, max_iter + 1):
            centres = _middle(vectors.select(col), before)

            def moves(batches: Iterator[pa.RecordBatch], old=before, new=centres) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    x = _matrix(batch.column(0), dim)
                    yield pa.RecordBatch.from_pydict({"moved": [int((nearest_by_sum(x, old)[0] != nearest_by_sum(x, new)[0]).sum())], "n": [len(x)]})

            moved, n = vectors.select(col).mapInArrow(moves, "moved long, n long").agg(F.sum("moved"), F.sum("n")).first()
            if moved < min_frac_reassigned * n or rounds == max_iter:
                return {"assigned_by": before.tolist(), "centres": centres.tolist(), "num_iterations": rounds}
            before = centres
    finally:
        vectors.unpersist()


def median_clusters(df: DataFrame, key: str, col: str, dim: int, fit: dict) -> DataFrame:
    """``key``, ``cluster`` in the fit's last round and ``distance`` to that cluster's median, for every vector used."""
    old, new = (np.array(fit[name], float).reshape(-1, dim) for name in ("assigned_by", "centres"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(col), dim)
            at = nearest_by_sum(x, old)[0]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(at, pa.int32()), pa.array(np.abs(x - new[at]).sum(axis=1))], names=[key, "cluster", "distance"])

    schema = T.StructType([df.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    return _usable(df, col, dim).select(key, col).mapInArrow(assign, schema)
