"""k-means with k-means++ seeding over an array column.

Seeding draws the first centre uniformly and each next one with probability
proportional to the squared distance to the nearest chosen centre.  Both are
exact one-pass selections: each row gets a keyed uniform ``u``, and the row
minimising ``-ln(1 - u) / D^2`` wins (an exponential race, which picks rows
in proportion to ``D^2``), found by ``min_by`` with partial aggregation.

Each Lloyd round is one pass over the vectors: every task assigns its own with
NumPy (ties to the lower centroid), adds them up and returns one row per
cluster, so no vector leaves the task.  The sums give the new means; an empty
cluster keeps its centre.  The same pass assigns under the previous centroids
too, so the share of vectors that changed cluster, and the objective, need no
extra pass.  Only k centroids travel between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions.arrays import complete_vector
from statframe.functions.random import keyed_uniform


DISTANCES = ("squared_euclidean", "cosine")


def _matrix(batch: pa.RecordBatch, col: str, dim: int, distance: str) -> np.ndarray:
    x = batch.column(col).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
    return x / np.sqrt((x * x).sum(axis=1))[:, None] if distance == "cosine" else x


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre of each row, ties to the lower one, and the squared distance to it."""
    best, at = np.full(len(x), np.inf), np.zeros(len(x), np.int64)
    for j, centre in enumerate(centres):
        d = x - centre
        d = np.einsum("ij,ij->i", d, d)
        closer = d < best
        best[closer], at[closer] = d[closer], j
    return at, best


def _seed(vecs: DataFrame, col: str, k: int, dim: int, seed: int, distance: str) -> tuple[int, list[list[float]]]:
    """(number of vectors, k seeds); the count rides on the first seeding pass."""
    head = vecs.agg(F.count(F.lit(1)).alias("n"), F.min_by(col, keyed_uniform(seed, F.col("__key"), salt="kmeans-0")).alias("c")).first()
    if head["n"] == 0:
        return 0, []
    centres = [list(head["c"])]
    for j in range(1, k):
        known = np.array(centres, float)
        if distance == "cosine":
            known /= np.sqrt((known * known).sum(axis=1))[:, None]

        def race(batches, known=known):
            """A task's winner of the race, and its smallest draw for when all distances are 0."""
            for batch in batches:
                if not batch.num_rows:
                    continue
                u, d2 = batch.column("u").to_numpy(), nearest(_matrix(batch, col, dim, distance), known)[1]
                time = np.divide(-np.log1p(-u), d2, out=np.full(len(u), np.inf), where=d2 > 0)
                i, a = int(time.argmin()), int(u.argmin())
                rows = batch.column(col).take(pa.array([i, a]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([time[i], np.inf]), pa.array([u[i], u[a]])], names=["v", "time", "u"])

        drawn = vecs.select(col, keyed_uniform(seed, F.col("__key"), salt=f"kmeans-{j}").alias("u"))
        winners = drawn.mapInArrow(race, T.StructType([T.StructField("v", vecs.schema[col].dataType), T.StructField("time", T.DoubleType()), T.StructField("u", T.DoubleType())]))
        centres.append(list(winners.agg(F.min_by("v", F.struct("time", "u"))).first()[0]))
    return int(head["n"]), centres


def _round(vecs: DataFrame, col: str, dim: int, current, previous, distance: str) -> list:
    """Per cluster: ``n`` vectors, ``obj`` sum of squared distances, ``moved`` since ``previous`` and sums ``s{i}``.

    Tasks add up their own vectors and return one row per cluster.
    """
    now, before = np.array(current, float), None if previous is None else np.array(previous, float)
    k, names = len(now), ["a", "n", "obj", "moved", *[f"s{i}" for i in range(dim)]]

    def add(batches):
        total = np.zeros((k, dim + 3))
        for batch in batches:
            x = _matrix(batch, col, dim, distance)
            at, d2 = nearest(x, now)
            moved = at != nearest(x, before)[0] if before is not None else np.ones(len(x), bool)
            for j, v in enumerate((np.ones(len(x)), d2, moved, *x.T)):
                total[:, j] += np.bincount(at, v, k)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in np.ascontiguousarray(total[used].T)]], names=names)

    partial = vecs.select(col).mapInArrow(add, "a long, " + ", ".join(f"{n} double" for n in names[1:]))
    return partial.groupBy("a").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect()


def kmeanspp(
    df: DataFrame,
    col: str,
    k: int,
    dim: int,
    *,
    key: str | None = None,
    seed: int = 0,
    max_iter: int = 20,
    min_frac_reassigned: float = 0.001,
    distance: str = "squared_euclidean",
) -> dict:
    """Cluster the complete ``dim``-element vectors of ``col`` into ``k`` groups.

    ``distance`` is ``squared_euclidean``, with means as centroids, or
    ``cosine``, with means of the vectors' directions scaled to length 1 (zero
    vectors have no direction and are skipped).  Rows whose vector is null, of
    another length or holding a null element are skipped.  ``key`` identifies
    rows for the seeding draws; without it each row draws by its vector and its
    place in the input.  Stops after ``max_iter`` rounds, or earlier when a
    further round would reassign under ``min_frac_reassigned`` of the vectors.
    Returns ``centroids``, ``objective`` (sum of distances to the nearest
    returned centroid), ``frac_reassigned`` (share of vectors a further round
    would move) and ``num_iterations``.
    """
    if distance not in DISTANCES:
        raise ValueError(f"distance must be one of {DISTANCES}")
    identity = F.col(key) if key else F.xxhash64(F.col(col), F.monotonically_increasing_id())
    usable = complete_vector(col, dim)
    if distance == "cosine":
        usable = usable & F.exists(col, lambda v: v != 0)
    vecs = df.select(identity.alias("__key"), col).where(usable).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total, current = _seed(vecs, col, k, dim, seed, distance)
        if total == 0:
            return {"centroids": [], "objective": None, "frac_reassigned": None, "num_iterations": 0}
        if distance == "cosine":
            current = [_unit(c) for c in current]
        previous = None
        rounds = 0
        while True:
            stats = _round(vecs, col, dim, current, previous, distance)
            objective = float(sum(r["obj"] for r in stats))
            frac = sum(r["moved"] for r in stats) / total
            if (previous is not None and frac < min_frac_reassigned) or rounds == max_iter:
                break
            by_cluster = {r["a"]: r for r in stats}
            updated = []
            for j in range(k):
                r = by_cluster.get(j)
                mean = [r[f"s{i}"] / r["n"] for i in range(dim)] if r else list(current[j])
                updated.append(_unit(mean) if distance == "cosine" else mean)
            previous, current = current, updated
            rounds += 1
        if distance == "cosine":
            objective /= 2  # half the squared distance of two directions is 1 - cosine
        return {"centroids": current, "objective": objective, "frac_reassigned": frac, "num_iterations": rounds}
    finally:
        vecs.unpersist()


def assign_clusters(df: DataFrame, key: str, col: str, dim: int, centroids: Sequence[Sequence[float]], distance: str = "squared_euclidean") -> DataFrame:
    """``key``, ``cluster`` and ``distance`` to its centroid for every vector that ``kmeanspp`` uses."""
    usable = complete_vector(col, dim)
    if distance == "cosine":
        usable = usable & F.exists(col, lambda v: v != 0)
    centres = np.array(centroids, float).reshape(-1, dim)

    def assign(batches):
        for batch in batches:
            at, d2 = nearest(_matrix(batch, col, dim, distance), centres)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(at, pa.int32()), pa.array(d2 / 2 if distance == "cosine" else d2)], names=[key, "cluster", "distance"])

    schema = T.StructType([df.schema[key], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    return df.select(key, col).where(usable).mapInArrow(assign, schema)


def _unit(v: Sequence[float]) -> list[float]:
    """``v`` scaled to length 1; a zero mean stays as it is."""
    length = float(np.sqrt(np.dot(v, v)))
    return [float(x) / length for x in v] if length else list(v)


KMEANS_SCHEMA = T.StructType(
    [
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("objective", T.DoubleType()),
        T.StructField("frac_reassigned", T.DoubleType()),
        T.StructField("num_iterations", T.IntegerType()),
    ]
)


def kmeans_result_frame(spark: SparkSession, result: dict) -> DataFrame:
    row = (
        [[float(v) for v in c] for c in result["centroids"]],
        result["objective"],
        result["frac_reassigned"],
        int(result["num_iterations"]),
    )
    return spark.createDataFrame([row], KMEANS_SCHEMA)


def vector_mean(df: DataFrame, col: str, dim: int, groups: Sequence[str] = ()) -> DataFrame:
    """Element-wise mean of the complete ``dim``-element vectors per group, with their count."""
    vecs = df.where(complete_vector(col, dim))
    means = [F.avg(F.col(col)[i]) for i in range(dim)]
    return vecs.groupBy(*groups).agg(F.array(*means).alias("mean_vector"), F.count(F.lit(1)).alias("num_vectors"))
