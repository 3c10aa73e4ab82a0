"""Sampling with replacement: draw indices, bootstrap samples and bags.

Draws are generated by ``spark.range`` (one row per draw, spread over tasks)
and each draw's row number is a keyed hash of (seed, draw id), so the same
seed always gives the same draws on any cluster.  All bags are drawn in one
pass and looked up with one join against the densely numbered candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statframe.functions.random import keyed_uniform, uniform_index
from statframe.operators.indexing import dense_row_index

# Draw tables up to this many rows are broadcast into the lookup join; larger
# ones are joined by a shuffle on the row number.
BROADCAST_DRAWS = 4_000_000
_SALT = "draw"


def draw_indices(spark: SparkSession, n_candidates: int, n_draws: int, seed: int = 0) -> DataFrame:
    """``n_draws`` rows (``draw_id``, ``rownum``), each ``rownum`` uniform on 1..n_candidates."""
    draws = spark.range(n_draws).withColumnRenamed("id", "draw_id")
    if n_candidates <= 0:
        return draws.where(F.lit(False)).withColumn("rownum", F.lit(None).cast("long"))
    u = keyed_uniform(seed, F.col("draw_id"), salt=_SALT)
    return draws.withColumn("rownum", uniform_index(u, n_candidates))


def bag_draws(spark: SparkSession, n_candidates: int, bags: int, bag_size: int, seed: int = 0) -> DataFrame:
    """All draws of ``bags`` bags of exactly ``bag_size`` draws: (``groupnum``, ``draw_id``, ``rownum``)."""
    draws = draw_indices(spark, n_candidates, bags * bag_size, seed)
    return draws.withColumn("groupnum", F.pmod(F.col("draw_id"), F.lit(bags)).cast("int"))


def lookup_draws(numbered: DataFrame, draws: DataFrame, n_draws: int, index: str = "rownum") -> DataFrame:
    """Join draws to the numbered candidates; a candidate drawn k times appears k times.

    Bounded draw tables are broadcast.  Otherwise both sides are hash
    partitioned on the row number into at least as many partitions as the
    candidates have input splits, so a table-sized join gets table-sized
    parallelism; row numbers are unique, so no partition is hot.
    """
    if n_draws <= BROADCAST_DRAWS:
        return numbered.join(F.broadcast(draws), index)
    spark = numbered.sparkSession
    parts = max(numbered.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return numbered.repartition(parts, index).join(draws.repartition(parts, index), index)


def bootstrap_sample(df: DataFrame, n_draws: int | None = None, seed: int = 0, numbered: DataFrame | None = None) -> DataFrame:
    """Exactly ``n_draws`` rows drawn uniformly with replacement (default: as many as ``df``).

    Returns ``draw_id``, ``rownum`` (the candidate's number) and the
    candidate's columns.
    """
    spark = df.sparkSession
    numbered = numbered if numbered is not None else dense_row_index(df)
    n = df.count()
    m = n if n_draws is None else n_draws
    draws = draw_indices(spark, n, m, seed)
    return lookup_draws(numbered, draws, m)


def resample_in_place(df: DataFrame, seed: int = 0) -> DataFrame:
    """As many rows as ``df`` has, drawn uniformly with replacement, without moving any.

    One multinomial draw gives each input partition its share of the draws, and
    each task then draws that many of its own rows and repeats them where
    they lie.  Together this is the same as drawing from the whole table.

    Adds ``rownum``, the drawn row's number as in ``dense_row_index``.  Like that
    number, the draws are a function of the partitions of ``df``, which must be
    the same each time it is computed: a scan or a checkpointed frame.
    """
    sizes = {r["part"]: r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = sorted(sizes)
    rows = np.array([sizes[p] for p in parts], np.int64)
    shares = np.random.default_rng(seed).multinomial(rows.sum(), rows / max(rows.sum(), 1)) if parts else rows
    plan = dict(zip(parts, zip((np.cumsum(rows) - rows).tolist(), rows.tolist(), shares.tolist(), strict=True), strict=True))

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, size, draws = plan.get(part, (0, 0, 0))
        times = np.bincount(np.random.default_rng([seed, part]).integers(0, max(size, 1), draws), minlength=size)
        place = 0
        for batch in batches:
            drawn = np.repeat(np.arange(batch.num_rows), times[place : place + batch.num_rows])
            yield pa.RecordBatch.from_arrays([pa.array(before + place + drawn + 1), *batch.take(pa.array(drawn)).columns], names=["rownum", *batch.schema.names])
            place += batch.num_rows

    return df.mapInArrow(repeat, T.StructType([T.StructField("rownum", T.LongType()), *df.schema]))


def bootstrap_bags(df: DataFrame, bags: int, bag_size: int, seed: int = 0) -> DataFrame:
    """``bags`` bootstrap bags of ``bag_size`` draws each, in long form.

    One row per draw: ``groupnum``, ``draw_id``, ``rownum`` and the drawn
    candidate's columns.  Candidates are numbered once.
    """
    spark = df.sparkSession
    n = df.count()
    draws = bag_draws(spark, n, bags, bag_size, seed)
    return lookup_draws(dense_row_index(df), draws, bags * bag_size)


def pack_bags(long_bags: DataFrame, columns: Sequence[str], bag: str = "groupnum", order: str = "draw_id") -> DataFrame:
    """One row per bag holding position-aligned arrays of ``columns``.

    Each bag is collected as one sorted array of structs, then split per
    field, so element i of every array comes from the same draw and null
    values stay in place.  Bag sizes are fixed by the draw, so every packed
    row has a known, bounded size.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(order), *[F.col(c) for c in columns])))
    packed = long_bags.groupBy(bag).agg(rows.alias("__rows"))
    return packed.select(bag, *[F.col(f"__rows.{c}").alias(c) for c in columns])
